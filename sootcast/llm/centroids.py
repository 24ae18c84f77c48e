"""Cluster vectors around centroids, each found by the threshold algorithm.

For every dimension the centroids stand in a list sorted by their value there. A vector
enters each list at its own value and walks outward, nearest value first; every centroid
met gets its exact distance. No centroid not yet met can be nearer than the sum of the
squared distances to the next values of all lists, so the walk stops once that sum
exceeds the smallest exact distance.

Components are scaled and rounded down to whole numbers first, so distances, sums and new
centroids are exact and the same for any partitioning. Each task adds up its own vectors
by cluster; one sum for each centroid and dimension reaches the driver.

Vectors of another length, null ones and those with null or non-finite components are
left out. Components too large for exact distances count as the largest allowed ones. Of
equally near centroids the one with the smaller number wins. Repeated rows count each. A
null id never begins a centroid while there are others. With fewer vectors than centroids,
each vector begins one. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sootcast.llm.store import stored
from sootcast.session import ship_package


def largest_component(dimension: int) -> int:
    """Up to this size of components, a squared distance fits a signed 64-bit number."""
    return min(math.isqrt((1 << 62) // dimension) // 2, (1 << 31) - 1)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every point, the number of its nearest centroid and the squared distance."""
    order = np.argsort(centroids, axis=0, kind="stable")
    label, best = np.zeros(len(points), dtype=np.int64), np.zeros(len(points), dtype=np.int64)
    step = max(1, (1 << 22) // centroids.size)
    for k in range(0, len(points), step):
        label[k: k + step], best[k: k + step] = _walked(points[k: k + step], centroids, order)
    return label, best


def _walked(points: np.ndarray, centroids: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``nearest`` for a few points; ``order`` has every dimension's list of centroids."""
    k, dimension = centroids.shape
    columns, values = np.arange(dimension), np.take_along_axis(centroids, order, axis=0)
    none, beyond = np.iinfo(np.int64).max, 2 * largest_component(dimension) + 1
    high = np.stack([np.searchsorted(values[:, d], points[:, d]) for d in columns], axis=1)  # next value of each list upward
    low = high - 1  # and downward
    distances, met = np.full((len(points), k), none), np.zeros((len(points), k), dtype=bool)
    walking = np.arange(len(points))
    while len(walking):
        x, a, b = points[walking], low[walking], high[walking]
        down = np.where(a >= 0, x - values[a.clip(0), columns], beyond)
        up = np.where(b < k, values[b.clip(None, k - 1), columns] - x, beyond)
        frontier = np.minimum(down, up)
        on = ~met[walking].all(axis=1) & ((frontier * frontier).sum(axis=1) <= distances[walking].min(axis=1))
        walking, x, a, b, downward = walking[on], x[on], a[on], b[on], (down <= up)[on]
        new = np.zeros((len(walking), k), dtype=bool)
        np.put_along_axis(new, order[np.where(downward, a, b).clip(0, k - 1), columns], True, axis=1)
        row, centroid = np.nonzero(new & ~met[walking])
        apart = x[row] - centroids[centroid]
        distances[walking[row], centroid] = (apart * apart).sum(axis=1)
        met[walking[row], centroid] = True
        low[walking], high[walking] = a - downward, b + ~downward
    label = distances.argmin(axis=1)
    return label, distances[np.arange(len(points)), label]


def _points(column: pa.Array, dimension: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.int64).reshape(len(column), dimension)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down; one without vectors stays."""
    k, dimension = centroids.shape

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, dtype=np.int64), np.zeros((k, dimension), dtype=np.int64)
        for batch in batches:
            x = _points(batch["point"], dimension)
            label, _ = nearest(x, centroids)
            np.add.at(counts, label, 1)
            np.add.at(sums, label, x)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = points.select("point").mapInArrow(added, "cluster long, n long, sums array<long>")
    totals = (parts.select("cluster", "n", F.posexplode("sums").alias("place", "value")).groupBy("cluster", "place")
              .agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total")))
    moved = centroids.copy()
    for row in totals.collect():  # one for each centroid and dimension
        moved[row["cluster"], row["place"]] = int(row["total"]) // int(row["n"])
    return moved


def cluster_vectors(vectors: DataFrame, dimension: int, centroids: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Assign every vector of ``dimension`` components to the nearest of ``centroids`` centroids.

    Components become floor(scale * x). The centroids begin as the vectors whose ids,
    written after the seed and a colon, have the smallest SHA-256 digests, and move to the
    mean of their vectors in each of ``rounds`` rounds. For every vector: its id,
    ``cluster``, ``distance`` (squared), ``centroid``, and ``cluster_inertia`` and
    ``inertia``, the distances summed over its cluster and over all (null beyond 64 bits).
    """
    ship_package(vectors.sparkSession)
    vector, most = F.col("vector"), largest_component(dimension)
    sound = (F.size(vector) == dimension) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    # kept in range before rounding, as whole numbers of Spark end at 64 bits
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(most))), F.lit(float(-most)))).cast("int")
    points = stored(vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where(sound)
                    .select("id", F.transform(vector, whole).alias("point")), "points")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(digest.asc_nulls_last(), "point").limit(centroids).collect()
    places = np.array([row["point"] for row in first], dtype=np.int64).reshape(len(first), dimension)
    for _ in range(rounds if first else 0):
        places = _moved(points, places)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, distance = nearest(_points(batch["point"], dimension), places)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(label, pa.int32()), pa.array(distance, pa.int64())], ["id", "cluster", "distance"])

    kind = points.schema["id"].dataType.simpleString()
    found = stored(points.mapInArrow(assigned, f"id {kind}, cluster int, distance long"), "clusters")
    sums = {row["cluster"]: int(row["sum"]) for row in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    fitting = lambda total: total if total < 1 << 63 else None
    table = [(k, row.tolist(), fitting(sums.get(k, 0)), fitting(sum(sums.values()))) for k, row in enumerate(places)]
    table = vectors.sparkSession.createDataFrame(table, "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    # one row for each centroid
    return (found.join(F.broadcast(table), "cluster")
            .select(F.col("id").alias(id_column), "cluster", "distance", "centroid", "cluster_inertia", "inertia"))
