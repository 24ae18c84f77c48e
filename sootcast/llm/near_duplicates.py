"""Group near-duplicate texts: SetSketch registers find candidates, full shingle sets decide.

A text stands for its set of distinct word shingles. Texts with equal sets form one class
and are compared once. Every class gets a SetSketch: exponentially spaced, truncated
minima, which merge by maximum and agree between two sets about as often as the sets
overlap. Registers are banded; in each bucket of a band, all classes are held against the
smallest one, and the overlap of such a pair is estimated from both sketches by maximum
likelihood. Where many texts share a passage, a bucket's smallest class is often a stranger
to near copies in it. Classes that aren't clearly near copies of it are therefore grouped
again, by runs of their shingles in hash order, which hold more than the shared passage.
Pairs that may overlap by half or more join into families, and inside each family all full
sets are compared. Large families are compared in tiles of bounded size, and only tiles whose
set sizes allow a link.

A null or empty text, and one without words, has an empty set and is linked with nothing.
A text with fewer words than a shingle has its whole sequence as one shingle. Texts of any
length are read whole. Rows with the same id are judged each by their own text. An empty
table gives an empty result. Columns other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sootcast.llm.graph import components
from sootcast.llm.hashing import distinct_by_text, hashed_words, mixed, shingles
from sootcast.llm.store import stored
from sootcast.session import ship_package

#: Bands of registers. Two sets with an overlap of 0.8 share a band with probability 0.26,
#: and miss all of them once in 18,000 pairs.
BANDS, BAND_REGISTERS = 32, 6
REGISTERS = BANDS * BAND_REGISTERS
#: Spacing of register values, and the value of a minimum of 1.
SPACING, OFFSET = 1.12, 24
#: Estimated overlap from which classes count as one family.
FAMILY_OVERLAP = 0.5
#: From this overlap with a bucket's smallest class on, a near copy of a class reaches FAMILY_OVERLAP with it too.
SURE_OVERLAP = 0.75
#: The other classes are grouped again by so many runs of so many shingles.
RUNS, RUN_SHINGLES = 64, 3
#: A tile's block holds at most about so many shingles; each set counts as SET_COST more.
BLOCK_SHINGLES, SET_COST = 1 << 20, 1 << 10

_MULTIPLIERS = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The SetSketch of every set; set i has the hashes from bounds[i] to bounds[i + 1] and isn't empty."""
    out = np.empty((len(bounds) - 1, REGISTERS), dtype=np.uint8)
    for k, multiplier in enumerate(_MULTIPLIERS):
        least = np.minimum.reduceat(hashes * multiplier, bounds[:-1])
        minimum = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64)
        out[:, k] = np.clip(np.floor(1 + OFFSET - np.log(minimum) / np.log(SPACING)), 0, 255)
    return out


def estimated_overlap(one: np.ndarray, other: np.ndarray, n_one: np.ndarray, n_other: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of pairs of sets, from their registers and sizes (Ertl, SetSketch, 2021)."""
    above, below = (one > other).sum(axis=1)[:, None], (one < other).sum(axis=1)[:, None]
    u = (n_one / (n_one + n_other))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    p = lambda x: -np.log1p(-np.clip(x, 0, 1) * (SPACING - 1) / SPACING) / np.log(SPACING)
    more, less = p(u - v * grid), p(v - u * grid)
    floor = 1e-12
    likelihood = above * np.log(more + floor) + below * np.log(less + floor) + (REGISTERS - above - below) * np.log(np.maximum(1 - more - less, floor))
    return np.take_along_axis(np.broadcast_to(grid, likelihood.shape), likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def text_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of texts: the first one's index, all distinct shingle hashes and their bounds."""
    for words in hashed_words(texts):
        yield words.first, *distinct_by_text(*shingles(words, size), len(words.bounds) - 1)


def _digests(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two sums over differently mixed hashes: equal for equal sets, and 128 bits apart for others."""
    sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(k)), dtype=np.uint64))) for k in (1, 2)]
    return tuple((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)


def sketched(docs: DataFrame, size: int, id_column: str, text_column: str) -> DataFrame:
    """For every row: the id, ``n`` (size of the set), ``d1`` and ``d2`` (digest) and ``sketch`` (null for an empty set)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in text_sets(batch[text_column], size):
                n = np.diff(bounds)
                sketches = np.full(len(n), None, dtype=object)
                if n.any():
                    filled = np.flatnonzero(n)
                    sketches[filled] = [row.tobytes() for row in registers(hashes, np.append(bounds[filled], bounds[-1]))]
                d1, d2 = _digests(hashes, bounds)
                yield pa.RecordBatch.from_arrays([batch[id_column].slice(first, len(n)), pa.array(n.astype(np.int64)), pa.array(d1), pa.array(d2),
                                                  pa.array(sketches, pa.binary())], [id_column, "n", "d1", "d2", "sketch"])

    ship_package(docs.sparkSession)
    schema = StructType([docs.schema[id_column], *StructType.fromDDL("n long, d1 long, d2 long, sketch binary").fields])
    return docs.select(id_column, text_column).mapInArrow(read, schema)


def shingle_runs(hashes: np.ndarray) -> np.ndarray:
    """Hashes of the first RUNS runs of RUN_SHINGLES neighbours in a set's ascending hashes; a smaller set is one run."""
    hashes = hashes[: RUNS + RUN_SHINGLES - 1]
    width = min(RUN_SHINGLES, len(hashes))
    out = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
    for k in range(width):
        out = mixed(out + hashes[k: k + len(out)])
    return out


def _by_bands(classes: DataFrame) -> DataFrame:
    places = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.substring("sketch", k * BAND_REGISTERS + 1, F.lit(BAND_REGISTERS)))
    return classes.select("class", F.posexplode(places).alias("band", "key"))


def _by_runs(docs: DataFrame, classes: DataFrame, size: int, id_column: str, text_column: str) -> DataFrame:
    texts = docs.select(F.col(id_column).alias("class"), F.col(text_column).alias("text")).join(classes.select("class", "d1", "d2"), "class")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in text_sets(batch["text"], size):
                rows = batch.slice(first, len(bounds) - 1)
                d1, d2 = _digests(hashes, bounds)
                own = np.flatnonzero((rows["d1"].to_numpy() == d1) & (rows["d2"].to_numpy() == d2))  # not another text with the same id
                runs = [shingle_runs(hashes[bounds[k]: bounds[k + 1]]) for k in own]
                keys = np.concatenate([np.zeros(0, np.uint64), *runs]).view(np.int64)
                at = np.repeat(own, [len(r) for r in runs]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([rows["class"].take(pa.array(at)), pa.array(np.zeros(len(at), np.int32)), pa.array(keys)], ["class", "band", "key"])

    return texts.mapInArrow(read, StructType([texts.schema["class"], *StructType.fromDDL("band int, key long").fields]))


def _estimates(keyed: DataFrame, classes: DataFrame) -> DataFrame:
    """Each class with the smallest class (``least``) of each of its buckets, and their estimated ``overlap``."""
    smallest = keyed.groupBy("band", "key").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most").drop("most")
    pairs = keyed.join(smallest, ["band", "key"]).where("class <> least").select("class", "least").distinct()
    pairs = pairs.join(classes.select("class", "n", "sketch"), "class")
    pairs = pairs.join(classes.select(F.col("class").alias("least"), F.col("n").alias("n2"), F.col("sketch").alias("sketch2")), "least")

    def estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = lambda column: np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, REGISTERS)
        for batch in batches:
            for k in range(0, batch.num_rows, 2000):
                b = batch.slice(k, 2000)
                overlap = estimated_overlap(matrix(b["sketch"]), matrix(b["sketch2"]), b["n"].to_numpy(), b["n2"].to_numpy())
                yield pa.RecordBatch.from_arrays([b["class"], b["least"], pa.array(overlap, pa.float64())], ["class", "least", "overlap"])

    return pairs.mapInArrow(estimated, StructType([*pairs.select("class", "least").schema.fields, *StructType.fromDDL("overlap double").fields]))


def _candidates(docs: DataFrame, classes: DataFrame, size: int, id_column: str, text_column: str) -> DataFrame:
    """Pairs of classes with an estimated overlap of FAMILY_OVERLAP or more, which link near copies directly or by way of others."""
    first = stored(_estimates(_by_bands(classes), classes), "estimates")
    unsure = classes.join(first.where(F.col("overlap") < SURE_OVERLAP).select("class").distinct(), "class", "left_semi")
    second = _estimates(_by_runs(docs, unsure, size, id_column, text_column), unsure)
    return first.unionByName(second).where(F.col("overlap") >= FAMILY_OVERLAP).select("class", "least")


def linked_pairs(sets: list[np.ndarray], split: int | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the pairs of sets that overlap by ``percent`` of their union or more.

    With ``split``, only pairs of one of the first ``split`` sets and one of the others.
    """
    n = np.array([len(s) for s in sets])
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), n)
    shared = count[element] > 1
    renumbered = np.cumsum(count > 1) - 1
    element, row = renumbered[element[shared]], row[shared]
    order = np.argsort(element, kind="stable")
    element, row = element[order], row[order]
    cut = len(sets) if split is None else split
    rest = 0 if split is None else split
    common = np.zeros((cut, len(sets) - rest), dtype=np.float32)
    width = max(64, (1 << 23) // len(sets))
    for first in range(0, int(renumbered[-1]) + 1, width):
        a, b = np.searchsorted(element, (first, first + width))
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[row[a:b], element[a:b] - first] = 1
        common += held[:cut] @ held[rest:].T
    one, other = np.nonzero(common * 100 >= percent * (n[:cut, None] + n[None, rest:] - common))
    other = other + rest
    keep = one < other
    return one[keep], other[keep]


def _trees(nodes: np.ndarray, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked node with the smallest one it reaches: as many links as nodes, however many pairs."""
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        np.minimum.at(label, one, label[other])
        np.minimum.at(label, other, label[one])
        label = label[label]
        if (label == before).all():
            break
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def _links(docs: DataFrame, members: DataFrame, size: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """Links between classes, found by comparing the full sets inside every family.

    ``members`` has ``class``, ``family``, ``n``, ``d1`` and ``d2``.
    """
    cost = F.col("n") + SET_COST
    families = members.groupBy("family").agg(F.ceil(F.sum(cost) / BLOCK_SHINGLES).alias("parts"), F.sum(cost).alias("cost"))
    bins = families.agg(F.greatest(F.lit(1), F.ceil(F.sum(F.when(F.col("parts") == 1, F.col("cost"))) / BLOCK_SHINGLES)).alias("bins"))
    members = members.join(families.drop("cost"), "family").crossJoin(F.broadcast(bins))
    # sets that differ by more than one size step of 1.25 can't overlap by 0.8
    step = F.floor(F.log(F.col("n")) / F.log(F.lit(100.0 / percent)) + 1e-9).cast("int")
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    text = lambda *xs: F.concat_ws("/", *(x.cast("string") for x in xs))

    def tiles(q):
        return F.array(
            F.struct(text(F.col("family"), step, F.least(part, q), step, F.greatest(part, q)).alias("tile"), (part > q).cast("int").alias("side"), (part == q).alias("whole")),
            F.struct(text(F.col("family"), step, part, step + 1, q).alias("tile"), F.lit(0).alias("side"), F.lit(False).alias("whole")),
            F.struct(text(F.col("family"), step - 1, q, step, part).alias("tile"), F.lit(1).alias("side"), F.lit(False).alias("whole")))

    alone = F.array(F.struct(F.pmod(F.xxhash64("family"), F.coalesce("bins", F.lit(1))).cast("string").alias("tile"), F.lit(0).alias("side"), F.lit(True).alias("whole")))
    spread = F.when(F.col("parts") == 1, alone).otherwise(F.flatten(F.transform(F.sequence(F.lit(0), F.col("parts").cast("int") - 1), tiles)))
    members = members.select("class", "family", "d1", "d2", spread.alias("tiles"))
    texts = docs.select(F.col(id_column).alias("class"), F.col(text_column).alias("text")).join(members, "class")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in text_sets(batch["text"], size):
                rows = batch.slice(first, len(bounds) - 1)
                d1, d2 = _digests(hashes, bounds)
                own = pa.array((rows["d1"].to_numpy() == d1) & (rows["d2"].to_numpy() == d2))  # not another text with the same id
                found = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([rows["class"], rows["family"], rows["tiles"], found], ["class", "family", "tiles", "set"]).filter(own)

    schema = StructType([*texts.select("class", "family", "tiles").schema.fields, *StructType.fromDDL("set binary").fields])
    dealt = texts.mapInArrow(sets, schema).select("class", "family", "set", F.inline("tiles"))
    kind = docs.schema[id_column].dataType.simpleString()

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("side", "ascending"), ("class", "ascending")])
        family, side, node = table["family"].to_numpy(), table["side"].to_numpy(), table["class"].to_numpy()
        held, whole = table["set"], table["whole"][0].as_py()
        found = [(node[:0], node[:0])]
        begins = np.flatnonzero(np.append(True, family[1:] != family[:-1]))
        for a, b in zip(begins, np.append(begins[1:], len(family))):
            rows = a + np.flatnonzero(np.append(True, node[a + 1: b] != node[a: b - 1]))  # a repeated row counts once
            split = None if whole else int((side[rows] == 0).sum())
            if len(rows) > 1 and split not in (0, len(rows)):
                pairs = linked_pairs([np.frombuffer(held[int(r)].as_buffer(), dtype=np.uint64) for r in rows], split, percent)
                found.append(_trees(node[rows], *pairs))
        return pa.table({"a": np.concatenate([x for x, _ in found]), "b": np.concatenate([y for _, y in found])})

    return dealt.groupBy("tile").applyInArrow(compared, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of texts linked by near-duplication.

    Texts are linked if the intersection of their sets of ``size``-word shingles makes up
    ``percent`` (80 or more) of the union. For every row: the id, ``n_shingles``,
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether that is its own).
    """
    profiles = stored(sketched(docs, size, id_column, text_column), "sketches")
    digest = ["n", "d1", "d2"]
    classes = stored(profiles.where("n > 0").groupBy(*digest).agg(F.min(id_column).alias("class"), F.min("sketch").alias("sketch")), "classes")
    families = components(_candidates(docs, classes, size, id_column, text_column), "families").withColumnRenamed("component", "family")
    members = classes.drop("sketch").join(families.withColumnRenamed("node", "class"), "class")
    groups = components(_links(docs, members, size, percent, id_column, text_column), "groups")
    of_class = classes.drop("sketch").join(groups.withColumnRenamed("node", "class"), "class", "left")
    of_class = of_class.select(*digest, F.coalesce("component", "class").alias("component_id"))
    rows = profiles.drop("sketch").join(of_class, digest, "left").withColumn("component_id", F.coalesce("component_id", id_column))
    return rows.select(id_column, F.col("n").alias("n_shingles"), "component_id", (F.col(id_column) == F.col("component_id")).alias("kept"))
