"""Align the tokens of two tokenizers over the same texts and count which tokens meet.

Both tokenizers cut a text at byte offsets. The offsets where both end a token part it
into groups, and every token of one tokenizer is linked with every token of the other in
its group. An inverted index keeps, for each pair of token ids, a compressed bitmap of the
documents that hold it linked, and more bitmaps for the binary digits of how often beyond
once. Blocks of documents don't overlap, so the popcounts of a pair's bitmaps add up to its
number of documents. The postings then carry that number back to their documents.

Texts are taken with a space in front. Null and empty texts, and those that a tokenizer
doesn't give back byte for byte, have no tokens. Texts of any length are read whole.
Repeated rows count each. An empty table gives an empty result. Columns other than the id
and the text are not read.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sootcast.llm.store import stored
from sootcast.session import ship_package

#: A block of documents ends at so many documents or tokens.
BLOCK_DOCS, BLOCK_TOKENS = 1 << 15, 1 << 21
#: Tokens are aligned in this many runs for each block; a run may end within a long text.
RUNS = 16
#: Characters of words whose tokens a Python worker remembers; beyond it, the worker forgets all and starts anew.
REMEMBERED = 6 << 20
#: Groups with more links than this are counted by distinct ids instead of link by link.
LARGE_GROUP = 64
#: A bitmap of a whole block; shorter ones are lists of 16-bit places.
FULL_BITMAP = BLOCK_DOCS // 8

#: Ids of the second tokenizer take up the lower bits of a pair.
_PAIR_BITS, _PLACE_BITS = 20, 15
#: No token of either tokenizer reaches across such a place.
_UNIT = re.compile(r"(?<=\S)(?=[ \n])")

_DOCS = "place int, n_a long, n_b long, n_groups long, n_links long, groups string"
_POSTINGS = "pair long, digit int, n long, docs binary"


class TokenPairs:
    """Tokenises texts by two tokenizers, remembering the ids of each word with the white space before it."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self._bytes = Tokenizer.from_str(byte_vocabulary)
        self._bytes.encode_special_tokens = True
        self._pieces = SentencePieceProcessor(model_proto=piece_model)
        names = self._bytes.get_vocab()  # byte-level tokens have one character for each byte
        self.a_sizes = np.zeros(max(names.values()) + 1, dtype=np.int64)
        self.a_sizes[list(names.values())] = [len(name) for name in names]
        sp = self._pieces
        pieces = [(i, sp.id_to_piece(i)) for i in range(sp.get_piece_size())]
        self._texts = [bytes([int(p[1:-1], 16)]) if sp.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.b_sizes = np.array([len(t) for t in self._texts], dtype=np.int64)
        if any(_UNIT.search(t.decode()) or b"\n" in t for (i, _), t in zip(pieces, self._texts) if not sp.is_byte(i)):
            raise ValueError("a piece of the model reaches across a word's end")
        self.a: dict[str, bytes] = {}  # the ids of each word
        self.b: dict[str, bytes] = {}
        self._changed: set[str] = set()  # words that the second tokenizer doesn't give back
        self._size = 0

    def _learn(self, units: list[str]) -> None:
        """Tokenise words that end in no white space as one text, which is faster, and cut the ids by byte offsets."""
        text = "".join(units)
        a = np.array(self._bytes.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        b = self._pieces.encode("\n" + text)[2:]  # the tokenizer's own leading space goes with the line end
        if b"".join(map(self._texts.__getitem__, b)) != text.encode():  # byte-level tokens always give the text back
            if len(units) == 1:
                self._changed.add(text)
            else:
                for unit in units:
                    self._learn([unit])
            return
        b, ends = np.array(b, dtype="<u4"), np.cumsum([len(u.encode()) for u in units])
        for known, ids, sizes in ((self.a, a, self.a_sizes), (self.b, b, self.b_sizes)):
            cuts = (4 * (np.searchsorted(np.cumsum(sizes[ids]), ends) + 1)).tolist()
            data = ids.tobytes()
            known.update((u, data[x:y]) for u, x, y in zip(units, [0, *cuts], cuts))

    def split(self, texts: list[str | None]) -> list[list[str]]:
        """Every text's words, whose ids are then known; none if a tokenizer changes the text."""
        if self._size > REMEMBERED:
            self.a.clear(), self.b.clear(), self._changed.clear()
            self._size = 0
        found = [_UNIT.split(" " + t) if t else [] for t in texts]
        new = list(set().union(*found).difference(self.a, self._changed))
        self._size += sum(map(len, new))
        whole = [u for u in new if not u[-1].isspace()]
        for k in range(0, len(whole), 1000):
            self._learn(whole[k: k + 1000])
        for unit in new:
            if unit[-1].isspace():
                self._learn([unit])
        return [[] if self._changed and not self._changed.isdisjoint(units) else units for units in found]


@functools.cache
def _token_pairs(byte_vocabulary: str, piece_model: bytes) -> TokenPairs:
    """One for each Python worker, which runs many tasks."""
    return TokenPairs(byte_vocabulary, piece_model)


def _links(a: np.ndarray, b: np.ndarray, a_counts: np.ndarray, b_counts: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of linked ids with their document's place, and how often each is linked.

    Group g has the next ``a_counts[g]`` ids of ``a`` and ``b_counts[g]`` of ``b``, and lies in document ``place[g]``.
    """
    a_starts, b_starts, sizes = np.cumsum(a_counts) - a_counts, np.cumsum(b_counts) - b_counts, a_counts * b_counts
    key = lambda one, other, where: ((one << _PAIR_BITS | other) << _PLACE_BITS) | where
    small = np.flatnonzero(sizes <= LARGE_GROUP)
    group = np.repeat(small, sizes[small])
    k = np.arange(len(group)) - np.repeat(np.cumsum(sizes[small]) - sizes[small], sizes[small])
    keys, counts = np.unique(key(a[a_starts[group] + k // b_counts[group]], b[b_starts[group] + k % b_counts[group]], place[group]), return_counts=True)
    keys, counts = [keys], [counts]
    for g in np.flatnonzero(sizes > LARGE_GROUP):
        one, n = np.unique(a[a_starts[g]: a_starts[g] + a_counts[g]], return_counts=True)
        other, m = np.unique(b[b_starts[g]: b_starts[g] + b_counts[g]], return_counts=True)
        keys.append(key(one[:, None], other, place[g]).ravel())
        counts.append((n[:, None] * m).ravel())
    return np.concatenate(keys), np.concatenate(counts)


def _joined(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The ids of each group in decimal, parted by commas."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(ids).cast(pa.string())), ",")


def bitmap(places: np.ndarray) -> bytes:
    """A set of places within a block, in the shorter of two forms."""
    if 2 * len(places) < FULL_BITMAP:
        return places.astype("<u2").tobytes()
    bits = np.zeros(BLOCK_DOCS, dtype=bool)
    bits[places] = True
    return np.packbits(bits).tobytes()


def places_in(found: bytes) -> np.ndarray:
    """The places of a bitmap, ascending."""
    return np.frombuffer(found, "<u2") if len(found) < FULL_BITMAP else np.flatnonzero(np.unpackbits(np.frombuffer(found, np.uint8)))


class _Block:
    """Documents of one task, their aligned tokens and the links between these."""

    def __init__(self, pairs: TokenPairs, most_tokens: int):
        self._pairs, self._most, self._run_tokens = pairs, most_tokens, most_tokens // RUNS
        self.ids: list = []
        self.tokens = 0
        self._run: list[tuple[int, bytes, bytes]] = []  # parts of documents not yet aligned
        self._waiting = 0
        self._counts: list[np.ndarray] = []  # place, tokens, tokens, groups and links of parts of documents
        self._groups: list[list[str]] = []
        self._links: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, doc_id: object, words: list[str]) -> None:
        place = len(self.ids)
        self.ids.append(doc_id)
        self._groups.append([])
        for k in range(0, len(words), self._run_tokens):
            part = words[k: k + self._run_tokens]
            a, b = (b"".join(map(known.__getitem__, part)) for known in (self._pairs.a, self._pairs.b))
            self._run.append((place, a, b))
            self._waiting += len(a) // 4
            if self._waiting >= self._run_tokens:
                self._align()

    def _align(self) -> None:
        run, self.tokens, self._run, self._waiting = self._run, self.tokens + self._waiting, [], 0
        if not run:
            return
        a, b = (np.frombuffer(b"".join(x), "<u4").astype(np.int64) for x in list(zip(*run))[1:])
        a_ends, b_ends = np.cumsum(self._pairs.a_sizes[a]), np.cumsum(self._pairs.b_sizes[b])
        ends = np.zeros((2, a_ends[-1] + 1), dtype=bool)
        ends[0, a_ends] = ends[1, b_ends] = True
        a_last, b_last = np.flatnonzero(ends[1, a_ends]), np.flatnonzero(ends[0, b_ends])  # tokens that end a group
        a_counts, b_counts = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        places, a_sizes, b_sizes = np.array([p for p, _, _ in run]), *(np.array([len(r[k]) // 4 for r in run]) for k in (1, 2))
        until = np.searchsorted(a_last, np.cumsum(a_sizes) - 1, side="right")  # groups up to the end of each part
        groups = np.diff(until, prepend=0)
        links = np.add.reduceat(a_counts * b_counts, until - groups)
        self._counts.append(np.stack([places, a_sizes, b_sizes, groups, links]))
        texts = pc.binary_join_element_wise(_joined(a, a_counts), _joined(b, b_counts), "|")
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], until)), pa.int32()), texts), ";")
        for place, text in zip(places, texts.to_pylist()):
            self._groups[place].append(text)
        self._links.append(_links(a, b, a_counts, b_counts, np.repeat(places, groups)))

    def full(self) -> bool:
        return len(self.ids) >= BLOCK_DOCS or self.tokens + self._waiting >= self._most

    def rows(self, number: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """A row for each document, then one for each posting."""
        self._align()
        totals = np.zeros((4, len(self.ids)), dtype=np.int64)
        for part in self._counts:
            np.add.at(totals, (slice(None), part[0]), part[1:])
        columns = {"id": self.ids, "place": np.arange(len(self.ids)), "groups": [";".join(g) for g in self._groups]}
        yield _filled(schema, number, columns | dict(zip(("n_a", "n_b", "n_groups", "n_links"), totals)))
        if not self._links:
            return
        keys, counts = (np.concatenate(x) for x in zip(*self._links))
        keys, order = np.unique(keys, return_inverse=True)
        more = np.zeros(len(keys), dtype=np.int64)
        np.add.at(more, order, counts)
        more -= 1
        for digit in range(1 + int(more.max()).bit_length()):
            held = keys if not digit else keys[more >> (digit - 1) & 1 == 1]
            pairs, places = held >> _PLACE_BITS, held & (BLOCK_DOCS - 1)
            starts = np.flatnonzero(np.diff(pairs, prepend=-1))
            bounds = [*starts.tolist(), len(pairs)]
            yield _filled(schema, number, {"pair": pairs[starts], "digit": np.full(len(starts), digit), "n": np.diff(bounds),
                                           "docs": [bitmap(places[x: y]) for x, y in zip(bounds, bounds[1:])]})


def _filled(schema: pa.Schema, number: int, columns: dict) -> pa.RecordBatch:
    """The columns given, with nulls for all others."""
    n = len(next(iter(columns.values())))
    columns["block"] = np.full(n, number)
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


def index_links(docs: DataFrame, byte_vocabulary: str, piece_model: bytes, groups: Column | None = None,
                block_tokens: int = BLOCK_TOKENS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The inverted index of token pairs, stored: rows of documents and rows of postings.

    ``byte_vocabulary`` is the JSON text of a byte-level tokenizer, ``piece_model`` the
    content of a model of word pieces with byte fallback. The column ``groups`` lists a
    document's groups as ``a1,a2|b1;a3|b2,b3``; to store less, give an expression over it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((byte_vocabulary, piece_model))
    kind = StructField("id", docs.schema[id_column].dataType)
    schema = StructType([kind, *StructType.fromDDL(f"block long, {_DOCS}, {_POSTINGS}").fields])
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    arrow = rows.select("id").limit(0).toArrow().schema.field("id").type

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, number = _token_pairs(*shared.value), TaskContext.get().partitionId() << 24
        types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
        fields = pa.schema([("id", arrow), *((n, types[t]) for n, t in (c.split() for c in f"block long, {_DOCS}, {_POSTINGS}".split(", ")))])
        block = _Block(pairs, block_tokens)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                for doc_id, words in zip(part["id"].to_pylist(), pairs.split(part["text"].to_pylist())):
                    block.add(doc_id, words)
                    if block.full():
                        yield from block.rows(number, fields)
                        block, number = _Block(pairs, block_tokens), number + 1
        if block.ids:
            yield from block.rows(number, fields)

    found = rows.mapInArrow(indexed, schema)
    return stored(found if groups is None else found.withColumn("groups", groups), "token-links")


def pair_counts(index: DataFrame) -> DataFrame:
    """For each pair of linked token ids ``a`` and ``b``: ``documents`` that hold it linked, and ``links`` in them."""
    times = F.when(F.col("digit") == 0, F.col("n")).otherwise(F.col("n") * F.pow(F.lit(2.0), F.col("digit") - 1).cast("long"))
    counts = index.where("pair IS NOT NULL").groupBy("pair").agg(F.sum(F.when(F.col("digit") == 0, F.col("n"))).alias("documents"), F.sum(times).alias("links"))
    return counts.select(F.shiftright("pair", _PAIR_BITS).alias("a"), F.col("pair").bitwiseAND((1 << _PAIR_BITS) - 1).alias("b"), "documents", "links")


def _scored(docs: pa.Table, postings: pa.Table) -> pa.Table:
    """The documents of one block with what their postings give them."""
    docs = docs.sort_by("place")
    scores = np.zeros((2, len(docs)), dtype=np.int64)
    digit = postings["digit"].to_numpy()
    times = np.where(digit == 0, 1, 1 << np.maximum(digit.astype(np.int64) - 1, 0))
    worth = np.stack([times * postings["best"].to_numpy(), times * postings["documents"].to_numpy()])
    places = [places_in(found) for found in postings["docs"].to_pylist()]
    if places:
        where, sizes = np.concatenate(places), np.array([len(p) for p in places])
        for total, part in zip(scores, worth):
            np.add.at(total, where, np.repeat(part, sizes))
    kept = docs.select(["id", "n_a", "n_b", "n_groups", "n_links"])
    return kept.append_column("n_best", pa.array(scores[0])).append_column("count_sum", pa.array(scores[1])).append_column("groups", docs["groups"])


def document_scores(index: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """For every document: tokens by either tokenizer, groups and links, and how usual its links are.

    ``count_sum`` adds up, over the document's links, the number of documents that hold the
    pair linked; ``n_best`` counts the links whose pair is in the most documents of all
    pairs with the same ``a``, ties included.
    """
    counts = pair_counts(index)
    best = (F.col("documents") == F.max("documents").over(Window.partitionBy("a"))).cast("long")  # at most one row for each id of the other tokenizer
    counts = counts.select(F.shiftleft("a", _PAIR_BITS).bitwiseOR(F.col("b")).alias("pair"), "documents", best.alias("best"))
    postings = index.where("pair IS NOT NULL").select(F.col("block").alias("held_in"), "pair", "digit", "docs").join(counts, "pair").drop("pair")
    docs = index.where("place IS NOT NULL").select("block", "id", *(c.split()[0] for c in _DOCS.split(", ")))
    kind = index.schema["id"].dataType.simpleString()
    found = docs.groupBy("block").cogroup(postings.groupBy("held_in")).applyInArrow(
        _scored, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
    return found.withColumnRenamed("id", id_column)
