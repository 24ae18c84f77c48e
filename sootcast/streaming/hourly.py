"""Hourly means per station and channel maintained from a readings stream.

Readings arrive in ingestion order. Each is normalised, matched to its rule
(broadcast static table), snapped and cleaned as in batch ingest, and accepted
only if it was ingested before its snapped hour's end plus the allowed
lateness. Of each (sensor, timestamp) in an hour the latest version counts, so a
correction replaces the value it corrects and a resent copy changes nothing. The
versions of hours that may still change are kept as a table for each micro-batch,
which the next one reads: a replayed batch starts from the same versions. Changed hours
are upserted by key. An hour's versions are dropped once readings ingested two days
(``OUT_OF_ORDER_HOURS``) after its acceptance deadline have been seen; rows may arrive
that much out of order and still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sootcast.plans import ingest_sql
from sootcast.operators import ingest
from sootcast.sources.store import table_exists
from sootcast.streaming.upserts import by_day, keep_current

OUT_OF_ORDER_HOURS = 48

# What the maintained table holds once the whole stream has been read
# (DuckDB dialect, raw tables as views): accepted rows only, latest version
# per sensor and timestamp, mean of non-null cleaned values per hour.
STREAMED_HOURS_SQL = ("WITH " + """
accepted AS (
    SELECT * FROM (
        SELECT DISTINCT r.*, k.channel AS canon
        FROM readings r
        JOIN (SELECT DISTINCT channel FROM channel_rules) k
          ON upper(k.channel) = upper(replace(trim(r.channel), '.', ''))
    )
),
ruled_readings AS (
    SELECT k.station_id, k.sensor_id, k.reading_id, k.ingested_at, k.canon AS channel, k.ts, k.value,
           c.snap_minutes, c.unit_factor
    FROM accepted k JOIN channel_rules c
      ON c.channel = k.canon AND c.valid_from <= k.ts AND (c.valid_to IS NULL OR k.ts < c.valid_to)
)""" + "," + ingest_sql._SNAP.format(name="readings") + """,
in_time AS (SELECT * FROM hourly_readings WHERE ingested_at < hour + INTERVAL 49 HOUR),
latest AS (SELECT * FROM in_time QUALIFY row_number() OVER (PARTITION BY sensor_id, ts
                                    ORDER BY ingested_at DESC, reading_id DESC) = 1)
SELECT station_id, channel, hour AS ts, avg(v) AS mean_value, count(v) AS n_values
FROM latest GROUP BY ALL""")

HOUR = ["station_id", "channel", "hour"]


def accepted_readings(stream: DataFrame, rules: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """Rule-matched, snapped, cleaned readings ingested within the allowed lateness."""
    r = ingest.snapped(ingest.attach_rules(ingest.normalise_readings(stream, rules), rules))
    r = r.withColumn("deadline", F.timestamp_add("HOUR", F.lit(1 + lateness_hours), F.col("hour")))
    return r.where("ingested_at < deadline").select(*HOUR, "sensor_id", "ts", "ingested_at", "reading_id", F.col("value_clean").alias("value"), "deadline")


def changed_hours(batch: DataFrame, before: DataFrame | None, open_path: str | None) -> DataFrame:
    """Means of the hours that ``batch`` adds readings to, with the versions of hours still open stored at ``open_path``.

    ``before`` holds the open hours' versions as the previous batch left them.
    """
    rows = batch.withColumn("is_new", F.lit(True))
    passed = None if before is None else before.agg(F.timestamp_add("HOUR", F.lit(-OUT_OF_ORDER_HOURS), F.max("ingested_at")).alias("t")).first()["t"]
    if passed is not None:
        rows = rows.where(F.col("deadline") > F.lit(passed).cast("timestamp_ntz")).unionByName(before.withColumn("is_new", F.lit(False)))
    version = F.struct("ingested_at", "reading_id", "value", "deadline")
    latest = (rows.groupBy(*HOUR, "sensor_id", "ts").agg(F.max_by(version, F.struct("ingested_at", "reading_id")).alias("v"), F.max("is_new").alias("is_new"))
              .select(*HOUR, "sensor_id", "ts", "v.*", "is_new"))
    if open_path:
        latest = latest.checkpoint()
        newest = latest.agg(F.max("ingested_at").alias("t")).first()["t"]
        still_open = F.col("deadline") > F.timestamp_add("HOUR", F.lit(-OUT_OF_ORDER_HOURS), F.lit(newest).cast("timestamp_ntz"))
        latest.where(still_open).select(*batch.columns).write.mode("overwrite").parquet(open_path)
    means = latest.groupBy(*HOUR).agg(F.avg("value").alias("mean_value"), F.count("value").alias("n_values"), F.max("is_new").alias("is_new"))
    return means.where("is_new").select("station_id", "channel", F.col("hour").alias("ts"), "mean_value", "n_values")


def run_hourly_stream(spark: SparkSession, source_dir: str, rules: DataFrame, table_path: str,
                      checkpoint_path: str, reading_schema) -> DataFrame:
    """Process the readings files that are new under ``source_dir`` and return the hourly table.

    Each run takes up where the last one ended (see ``keep_current``). The table is
    partitioned by day, so a batch rewrites only the days it changes.
    """
    readings = accepted_readings(spark.readStream.schema(reading_schema).parquet(source_dir), rules)

    def merged(batch: DataFrame, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return changed_hours(batch, None, None)
        last, now = (f"{table_path}_open/batch={k}" for k in (batch_id - 1, batch_id))
        session = batch.sparkSession
        before = session.read.schema(batch.schema).parquet(last) if batch_id and table_exists(session, last) else None
        return changed_hours(batch, before, now)

    return keep_current(readings, table_path, checkpoint_path, ["station_id", "channel", "ts"], by_day(), merged)
