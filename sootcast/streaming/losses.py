"""Per-run, per-epoch loss kept current while training logs stream in.

State per (run, epoch) holds the distinct log rows. Of every (split, shard) the latest one
counts: a restart's rows (later ``logged_at``, ties to the larger ``log_id``) replace the
earlier ones. Each micro-batch emits the changed epochs' row-weighted losses,
which are upserted into the loss table by (run, epoch).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sootcast.plans import reports_sql
from sootcast.streaming.upserts import keep_current

# Once the whole log has been read the table equals the batch loss table.
STREAMED_LOSSES_SQL = reports_sql.EPOCH_LOSS_SQL


def _loss(split: str) -> Column:
    """Summed errors over summed rows of a split's latest logs; null without rows or with an undefined error."""
    logs = F.filter("latest", lambda e: e["split"] == split)
    total = F.aggregate(logs, F.lit(0.0), lambda acc, e: acc + e["sse"])
    rows = F.aggregate(logs, F.lit(0).cast("long"), lambda acc, e: acc + e["n_rows"])
    return F.when((rows > 0) & ~F.isnan(total), F.try_divide(total, rows))


def loss_updates(stream: DataFrame) -> DataFrame:
    """Streaming DataFrame of changed epochs: ``(run_id, epoch, train_loss, val_loss)``."""
    log = F.struct("split", "shard", "logged_at", "log_id", "sse", "n_rows")
    logs = stream.groupBy("run_id", "epoch").agg(F.sort_array(F.collect_set(log), asc=False).alias("logs"))

    def first_of_shard(e: Column, i: Column) -> Column:
        newer = F.get("logs", i - 1)
        return (i == 0) | (e["split"] != newer["split"]) | (e["shard"] != newer["shard"])

    return (logs.withColumn("latest", F.filter("logs", first_of_shard))
            .select("run_id", "epoch", _loss("train").alias("train_loss"), _loss("val").alias("val_loss")))


def run_loss_stream(spark: SparkSession, source_dir: str, log_schema, table_path: str, checkpoint_path: str) -> DataFrame:
    """Process the log files that are new under ``source_dir``; returns the maintained loss table."""
    stream = spark.readStream.schema(log_schema).parquet(source_dir)
    return keep_current(loss_updates(stream), table_path, checkpoint_path, ["run_id", "epoch"])
