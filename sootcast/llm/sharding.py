"""Deal records into weighted shards by rendezvous hashing.

Every shard draws a score for a record's key from a hash of both, and the highest score
wins. So a record's shard follows from its key and the shards alone, a shard of twice the
weight gets twice the records, a new shard takes records only into itself, and the
records of a removed one alone move. Numbers within a shard come from prefix sums over
the tasks that read the records, so that no task sees a whole shard.

Records with a null key all go to one shard, as do those with equal keys. Repeated rows
are dealt each. An empty table gives an empty result. Columns with a result's name are
replaced, all others are kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sootcast.llm.store import stored


def winning_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a key, among shards with positive weights."""
    def draw(shard: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, shard["shard"]), 12) + 0.5) / float(1 << 52)
        return F.struct((shard["weight"] / -F.log(even)).alias("score"), shard["shard"].alias("shard"))

    shards = F.array(*[F.struct(F.lit(int(s)).alias("shard"), F.lit(float(w)).alias("weight")) for s, w in sorted(weights.items())])
    return F.array_max(F.transform(shards, draw))["shard"]


def shard_records(records: DataFrame, weights: Mapping[int, float], key_column: str = "doc_id") -> DataFrame:
    """``records`` with their ``shard`` and ``slot``, a number within the shard from 0 without gaps."""
    records = records.drop(*({"shard", "slot"} - {key_column}))
    dealt = stored(records.withColumns({"_shard": winning_shard(F.col(key_column), weights), "_part": F.spark_partition_id()}), "shards")
    counts = dealt.groupBy("_shard", "_part").agg(F.count(F.lit(1)).alias("_n"))  # a row for each shard and task
    before = F.sum("_n").over(Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("_shard", "_part", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_shard", "_part").orderBy(key_column))
    placed = dealt.withColumn("_within", within).join(counts, ["_shard", "_part"])
    return placed.select(*records.columns, F.col("_shard").alias("shard"), (F.col("_before") + F.col("_within") - 1).alias("slot"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a new table with a folder for each shard, whose files hold consecutive slots in order."""
    block = F.floor(F.col("slot") / rows_per_file)
    (sharded.repartition("shard", block).sortWithinPartitions("shard", "slot")
     .write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path))
