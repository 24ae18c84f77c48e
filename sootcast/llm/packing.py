"""Pack tokenised documents into training sequences by concatenation and cutting.

All documents' tokens form one long run, which is cut every ``length`` tokens; only the
last sequence of all may be short. A first pass tokenises, stores the ids and sums them
by task; prefix sums over the tasks' totals then give every document its place in the
run, and a second pass cuts each document at the window borders.

A null or empty text has the end token alone. A text of any length is tokenised whole
and cut as often as needed. Repeated rows are packed each. An empty table gives an
empty result. Columns other than the id and the text are not read.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from sootcast.llm.store import stored
from sootcast.session import ship_package

#: Words whose tokens a Python worker remembers; beyond it, the worker forgets all and starts anew.
REMEMBERED_WORDS = 1_000_000
_TEXTS_AT_ONCE = 256
#: Characters that str.split takes for white space and a tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _stem_before_sign(word: str) -> str | None:
    """The word without a full stop or comma after its last letter.

    Letters and such signs never share a token, so the two can be looked up apart.
    """
    if len(word) > 1 and word[-1] in ".," and unicodedata.normalize("NFC", word[-2]).lower()[-1].isalpha():
        return word[:-1]
    return None


class WordTokens:
    """Tokenises texts word by word, remembering each word's ids.

    Right for tokenizers that drop white space and never join characters across it.
    A special token's string in a text becomes that token, as in the tokenizer's plain call.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._ids: dict[str, bytes] = {}
        pieces = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(pieces.values(), default=0) + 1, dtype=bool)
        self._ends_word[[i for piece, i in pieces.items() if piece.endswith("</w>")]] = True

    def _remember(self, words: list[str]) -> None:
        """Encode plain words as one text, which is faster, if the word-end tokens then tell them apart."""
        letters = [w for w in words if w.isalpha()]
        ids = np.array(self._tokenizer.encode(" ".join(letters), add_special_tokens=False).ids, dtype="<u4")
        ends = 4 * (np.flatnonzero(self._ends_word[ids]) + 1)
        if len(ends) == len(letters):
            joined, ends = ids.tobytes(), ends.tolist()
            self._ids.update((w, joined[a:b]) for w, a, b in zip(letters, [0, *ends], ends))
            words = [w for w in words if not w.isalpha()]
        self._ids.update(zip(words, self._encode(words)))

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit numbers."""
        if len(self._ids) > REMEMBERED_WORDS:
            self._ids.clear()
        words = [None if _SEPARATORS.search(t) else t.split() for t in texts]
        new = list({w for ws in words if ws for w in ws}.difference(self._ids))
        stems = {w: stem for w in new if (stem := _stem_before_sign(w))}
        plain = list({*stems.values(), *".,", *(w for w in new if w not in stems)}.difference(self._ids))
        self._remember(plain)
        self._ids.update((w, self._ids[stem] + self._ids[w[-1]]) for w, stem in stems.items())
        look = self._ids.__getitem__
        return [self._encode([t])[0] if ws is None else b"".join(map(look, ws)) for t, ws in zip(texts, words)]


@functools.cache
def _word_tokens(vocabulary: str) -> WordTokens:
    """One for each Python worker, which runs many tasks."""
    return WordTokens(vocabulary)


def tokenised(docs: DataFrame, vocabulary: str, end_token: int, id_column: str, text_column: str) -> DataFrame:
    """Every document's ids, its number of tokens, the task that read it and its place within that task."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_token], dtype="<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, place = _word_tokens(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for k in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                rows = batch.slice(k, _TEXTS_AT_ONCE)
                ids = [x + end for x in words.encode([t or "" for t in rows[text_column].to_pylist()])]
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                begins = place + np.cumsum(sizes) - sizes
                place += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows[id_column], pa.array([part] * len(ids), pa.int32()), pa.array(begins), pa.array(sizes), pa.array(ids, pa.binary())],
                    [id_column, "part", "place", "size", "ids"])

    ship_package(docs.sparkSession)
    schema = StructType([docs.schema[id_column], *StructType.fromDDL("part int, place long, size long, ids binary").fields])
    return docs.select(id_column, text_column).mapInArrow(encoded, schema)


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 4096, end_token: int = 2,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut the documents' tokens into pieces that fill sequences of ``length`` tokens.

    ``vocabulary`` is the JSON text of a tokenizer that drops white space. One row for
    each piece: the document's id, ``start`` (its tokens before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` within the sequence. The pieces of a sequence in order of offset, joined,
    are the sequence.
    """
    tokens = stored(tokenised(docs, vocabulary, end_token, id_column, text_column), "tokens")
    # one row for each task that tokenised, so the window and the broadcast stay small
    totals = tokens.groupBy("part").agg(F.sum("size").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = tokens.join(F.broadcast(totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))), "part")
    begin = F.col("before") + F.col("place")
    placed = placed.withColumn("begin", begin).withColumn("end", begin + F.col("size"))

    def piece(window):
        first = F.greatest(window * length, F.col("begin"))
        size = F.least((window + 1) * length, F.col("end")) - first
        start = first - F.col("begin")
        return F.struct(start.alias("start"), size.alias("length"),
                        F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
                        F.col("size").alias("doc_tokens"), window.alias("sequence_id"), (first - window * length).alias("offset"))

    windows = F.sequence(F.floor(F.col("begin") / length), F.floor((F.col("end") - 1) / length))
    return placed.select(id_column, F.inline(F.transform(windows, piece)))
