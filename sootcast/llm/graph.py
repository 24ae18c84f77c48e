"""Connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sootcast.llm.store import stored


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that has a link.

    ``links`` has two columns of ids; direction, repetition and links of a node to itself
    don't matter. Alternates large-star and small-star steps (Kiveris et al., Connected
    Components in MapReduce and Beyond, 2014) until every node is linked to the smallest
    one of its component alone. Each step's links are stored, so their lineage stays short.
    """
    one, other = links.columns
    a, b = F.col(one), F.col(other)
    links = stored(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), job)
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.inline(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        links = stored(small.where("a <> b").distinct(), job)
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31)), F.sum("b")).first()
    return row[0], row[1], row[2]
