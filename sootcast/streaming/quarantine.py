"""Stream validation of readings: rejected rows to a quarantine table as they arrive.

Reasons are row-local: unknown channel, unknown sensor (static sensor table), no
value, and no rule valid at the raw timestamp. So the stream needs no state, rows may
arrive in any order, and a resent copy gets the verdict of the first; copies count once in
the table returned. Every micro-batch writes its quarantined rows, and the rows
that hourly means can use, into folders named by batch id: a replayed batch overwrites
its own output and nothing is lost or doubled. The hourly stream reads the second folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sootcast.operators.quarantine import with_reasons
from sootcast.plans import ingest_sql

QUARANTINE_SCHEMA = "source string, row_id long, station_id long, reason string"

# Once the whole stream has been read: the batch quarantine rows of readings
# with row-local reasons (superseded depends on later rows and is left out).
STREAMED_QUARANTINE_SQL = ingest_sql.QUARANTINE_SQL + """
WHERE source = 'readings' AND reason <> 'superseded'"""


def usable_folder(out_root: str) -> str:
    """Where the quarantine stream puts the rows for the hourly stream."""
    return f"{out_root}/usable"


def run_quarantine_stream(spark: SparkSession, source_dir: str, reading_schema, rules: DataFrame,
                          sensors: DataFrame, out_root: str, checkpoint_path: str) -> DataFrame:
    """Validate the readings files that are new under ``source_dir``; returns the quarantine table.

    Rows of a known channel with a valid rule go on to ``usable_folder(out_root)``, also
    those without a value or of an unlisted sensor, which hourly means take into account.
    """
    stream = spark.readStream.schema(reading_schema).parquet(source_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (batch.select(F.lit("readings").alias("source"), F.col("reading_id").alias("row_id"),
                          "station_id", F.explode("reasons").alias("reason"))
             .write.mode("overwrite").parquet(f"{out_root}/quarantine/batch={batch_id}"))
            usable = ~F.arrays_overlap("reasons", F.array(F.lit("unknown_channel"), F.lit("no_rule")))
            (batch.where(usable).select(*stream.columns)
             .write.mode("overwrite").parquet(f"{usable_folder(out_root)}/batch={batch_id}"))
        finally:
            batch.unpersist()

    q = (with_reasons(stream, rules, sensors).writeStream.option("checkpointLocation", checkpoint_path)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
    return (spark.read.schema(QUARANTINE_SCHEMA + ", batch long").parquet(f"{out_root}/quarantine")
            .drop("batch").dropDuplicates())
