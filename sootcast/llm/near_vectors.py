"""Link near-duplicate embeddings by counting collisions on one-dimensional projections.

Vectors are projected on many random directions. On each direction, a vector stands in
the sorted line only if it is among the directions on which it lies farthest out: there
the line is sparse, so its window holds few strangers, while near vectors lie out on the
same directions. Two vectors collide where one is in the window around the other. Pairs
that collide often enough have their cosine computed in double precision. How many
directions a vector joins and how many collisions a pair needs are calibrated by
simulation, so that pairs just at the least cosine are found with the wanted recall.

The number of directions grows with the number of vectors, which keeps the lines short.
A line that is long all the same (many near copies of one vector) is compared in tiles
of bounded size. Equal vectors form one class, which is compared once.

A null vector, one of zeros only and one with a null, NaN or infinite component is linked
with nothing, and so are vectors of different lengths. Repeated rows count as vectors of
their own. An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sootcast.llm.graph import components
from sootcast.llm.store import stored
from sootcast.session import ship_package

#: The mean number of vectors wanted on one end of a direction, and the most in a tile's block.
LINE, BLOCK = 256, 2048
#: The share of pairs at the least cosine that the calibration wants found.
RECALL = 0.97
#: One collision says little, so vectors join enough directions for near pairs to collide twice.
LEAST_COLLISIONS = 2
_JOINED = (4, 6, 8, 10, 12, 16, 20, 24, 32, 48, 64, 96, 128)


class Plan(NamedTuple):
    """How vectors of one length are projected and compared."""

    dimension: int
    directions: int
    joined: int  # directions on which a vector stands in line
    window: float  # half its width
    collisions: int  # that a pair needs

    def ends(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For unit vectors, the ends of directions that each joins, ascending, and its distance out there."""
        matrix = np.random.default_rng(self.dimension).standard_normal((self.dimension, self.directions))
        values = unit @ matrix
        joined = min(self.joined, self.directions)
        chosen = np.sort(np.argpartition(-np.abs(values), joined - 1, axis=1)[:, :joined], axis=1)
        values = np.take_along_axis(values, chosen, axis=1)
        return (2 * chosen + (values < 0)).astype(np.int32), np.abs(values).astype(np.float32)


def calibrated(count: int, dimension: int, least: float, recall: float = RECALL, pairs: int = 2000) -> Plan:
    """The cheapest plan that finds simulated pairs of cosine ``least`` with the wanted recall."""
    rng = np.random.default_rng(11)
    one, other = rng.standard_normal((2, pairs, dimension))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    if dimension > 1:
        other -= (other * one).sum(axis=1, keepdims=True) * one
        other = least * one + math.sqrt(1 - least * least) * other / np.linalg.norm(other, axis=1, keepdims=True)
    else:
        other = one
    window = 3 * math.sqrt(2 - 2 * least)
    for joined in _JOINED:
        directions = 1 << max(5, math.ceil(math.log2(max(count * joined / (2 * LINE), 1))))
        plan = Plan(dimension, min(directions, 1 << 14), joined, window, 1)
        (a, p), (b, q) = plan.ends(one), plan.ends(other)
        met = ((a[:, :, None] == b[:, None, :]) & (np.abs(p[:, :, None] - q[:, None, :]) <= window)).sum(axis=(1, 2))
        enough = [c for c in range(LEAST_COLLISIONS, joined + 1) if (met >= c).mean() >= recall]
        if enough:
            return plan._replace(collisions=max(enough))
    raise ValueError(f"no plan finds {recall:.0%} of pairs of cosine {least} among {count} vectors of length {dimension}")


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision; scaled first, so that no square overflows."""
    x = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _lined_up(classes: DataFrame, plan: Plan) -> DataFrame:
    """A row for each class and end of a direction that it joins."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                rows = batch.slice(k, 1024)
                unit = _unit(rows["vector"])
                ends, out = plan.ends(unit)
                packed = lambda x: pa.array([row.tobytes() for row in x], pa.binary())
                yield pa.RecordBatch.from_arrays([rows["class"], rows["copies"], pa.array(ends.tolist(), pa.list_(pa.int32())), packed(ends), packed(out), packed(unit)],
                                                 ["class", "copies", "joined", "ends", "out", "unit"])

    kind = classes.schema["class"].dataType.simpleString()
    rows = classes.select("class", "copies", "vector").mapInArrow(placed, f"class {kind}, copies long, joined array<int>, ends binary, out binary, unit binary")
    return rows.withColumn("end", F.explode("joined")).drop("joined")


def _compared(table: pa.Table, plan: Plan, least: float) -> pa.Table:
    """Links between the vectors of one end of a direction, or between two blocks of it.

    A pair that collides on several directions is counted on the first of them.
    """
    table = table.sort_by([("class", "ascending")])
    node, copies, side = table["class"].to_numpy(), table["copies"].to_numpy(), table["side"].to_numpy()
    end, whole = table["end"][0].as_py(), table["whole"][0].as_py()
    matrix = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind).reshape(len(node), -1)
    ends, out, unit = matrix("ends", np.int32), matrix("out", np.float32), matrix("unit", np.float64)
    own = out[ends == end]
    order = np.argsort(own, kind="stable")
    links, label = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
    upper = np.searchsorted(own[order], own[order] + np.float32(plan.window), side="right")
    names, dense = np.unique(ends, return_inverse=True)
    line = np.full((len(node), len(names)), np.inf, dtype=np.float32)
    np.put_along_axis(line, dense.reshape(ends.shape), out, axis=1)
    first, second = [], []
    for k, i in enumerate(order):
        near = order[k + 1: upper[k]]
        if not whole:
            near = near[side[near] != side[i]]
        if not len(near):
            continue
        places = dense.reshape(ends.shape)[i]
        hit = np.abs(line[np.ix_(near, places)] - out[i]) <= plan.window
        near = near[(hit.sum(axis=1) >= plan.collisions) & (ends[i][hit.argmax(axis=1)] == end)]
        near = near[unit[near] @ unit[i] >= least]
        if len(near):
            links[i] += copies[near].sum()
            links[near] += copies[i]
            first.append(np.full(len(near), i))
            second.append(near)
    if first:
        one, other = np.concatenate(first), np.concatenate(second)
        while True:
            before = label.copy()
            np.minimum.at(label, one, label[other])
            np.minimum.at(label, other, label[one])
            label = label[label]
            if (label == before).all():
                break
    linked = np.flatnonzero(links)
    return pa.table({"class": node[linked], "links": links[linked], "least": node[label[linked]]})


def _links(classes: DataFrame, plan: Plan, least: float) -> DataFrame:
    """For each class and place where it has links: their number, and the smallest class reachable there."""
    lined = _lined_up(classes, plan)
    # one row for each end of a direction: at most 32,768
    parts = lined.groupBy("end").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    tile = lambda q: F.struct(F.least(part, q).alias("low"), F.greatest(part, q).alias("high"), (part > q).cast("int").alias("side"), (part == q).alias("whole"))
    dealt = lined.join(F.broadcast(parts), "end").select("class", "copies", "ends", "out", "unit", "end", F.inline(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), tile)))
    kind = classes.schema["class"].dataType.simpleString()
    return dealt.groupBy("end", "low", "high").applyInArrow(lambda table: _compared(table, plan, least), f"class {kind}, links long, least {kind}")


def near_vectors(vectors: DataFrame, least: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of ``least`` or more.

    For every row: the id, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable by links) and ``kept`` (whether that is its own).
    """
    ship_package(vectors.sparkSession)
    vector = F.col("vector")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).withColumn("sound", F.coalesce(sound, F.lit(False)))
    classes = stored(rows.where("sound").groupBy("vector").agg(F.min("id").alias("class"), F.count("*").alias("copies")), "vectors")
    found = None
    for length, count in sorted((r[0], r[1]) for r in classes.groupBy(F.size("vector")).count().collect()):
        part = _links(classes.where(F.size("vector") == length), calibrated(count, length, least), least)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    groups = components(found.select("class", "least"), "vector-groups")
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    known = classes.join(links, "class", "left").join(groups.withColumnRenamed("node", "class"), "class", "left")
    known = known.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "class").alias("component"))
    joined = rows.where("sound").join(known, "vector").select("id", "links", "component")
    alone = rows.where("NOT sound").select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    return joined.unionByName(alone).select(F.col("id").alias(id_column), F.col("links").alias("n_links"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
