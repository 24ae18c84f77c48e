"""Validation of raw rows: every rejected or suspect row with its reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sootcast.functions.values import channel_key
from sootcast.operators.ingest import ANY_CHANNEL, parsed_gas_sheets, rule_names, rule_periods
from sootcast.operators.lookup import lookup_side

QUARANTINE_COLUMNS = ["source", "row_id", "station_id", "reason"]


def with_reasons(readings: DataFrame, rules: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings, in a batch or a stream, with the array of ``reasons`` that can be told from the row alone.

    ``unknown_channel``: the normalised channel text matches no rule channel.
    ``unknown_sensor``: not in the sensor table. ``no_value``: null or NaN.
    ``no_rule``: no rule of the reading's channel is valid at its raw timestamp; for an
    unknown channel, no rule of any.
    """
    names = lookup_side(rule_names(rules).select("channel_key").withColumn("_known", F.lit(True)), bounded_by=rules)
    # disjoint spans, so the left join keeps one row per reading
    periods = lookup_side(rule_periods(rules), bounded_by=rules)
    listed = sensors.select("sensor_id").distinct().withColumn("_listed", F.lit(True))
    valid = (F.col("_key") == F.col("_rule_key")) & (F.col("_vf") <= F.col("ts")) & (F.col("_vt").isNull() | (F.col("ts") < F.col("_vt")))
    r = (readings.withColumn("channel_key", channel_key("channel")).join(names, "channel_key", "left")
         .withColumn("_key", F.when(F.col("_known"), F.col("channel_key")).otherwise(F.lit(ANY_CHANNEL)))
         .join(listed, "sensor_id", "left").join(periods, valid, "left"))
    reasons = F.array_compact(F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_channel")),
        F.when(F.col("_listed").isNull(), F.lit("unknown_sensor")),
        F.when(F.col("value").isNull() | F.isnan("value"), F.lit("no_value")),
        F.when(F.col("_vf").isNull(), F.lit("no_rule"))))
    return r.withColumn("reasons", reasons).select(*readings.columns, "reasons")


def reading_row_checks(readings: DataFrame, rules: DataFrame, sensors: DataFrame) -> DataFrame:
    """A row per distinct reading and reason (see ``with_reasons``)."""
    r = readings.select("reading_id", "station_id", "sensor_id", "channel", "ts", "value").distinct()
    return with_reasons(r, rules, sensors).select(
        F.lit("readings").alias("source"), F.col("reading_id").alias("row_id"), "station_id", F.explode("reasons").alias("reason"))


def unknown_channel_readings(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings whose normalised channel text matches no rule channel (each reading once)."""
    names = lookup_side(rule_names(rules).select("channel_key"), bounded_by=rules)
    return (readings.select("reading_id", "station_id", "channel").distinct()
            .withColumn("channel_key", channel_key("channel"))
            .join(names, "channel_key", "left_anti")
            .select(F.lit("readings").alias("source"), F.col("reading_id").alias("row_id"),
                    "station_id", F.lit("unknown_channel").alias("reason")))


def superseded_readings(readings: DataFrame) -> DataFrame:
    """Readings replaced by a later correction of the same sensor and timestamp."""
    order = F.struct("ingested_at", "reading_id")
    one = F.struct("reading_id", "station_id")
    versions = readings.groupBy("sensor_id", "ts").agg(F.max_by("reading_id", order).alias("kept"), F.collect_set(one).alias("all"))
    return (versions.where(F.size("all") > 1).select("kept", F.inline("all")).where("reading_id <> kept")
            .select(F.lit("readings").alias("source"), F.col("reading_id").alias("row_id"),
                    "station_id", F.lit("superseded").alias("reason")))


def bad_gas_dates(gas: DataFrame) -> DataFrame:
    return (parsed_gas_sheets(gas).where(F.col("ts").isNull())
            .select(F.lit("gas").alias("source"), "row_id", "station_id",
                    F.lit("bad_date").alias("reason")))


def quarantine(readings: DataFrame, gas: DataFrame, rules: DataFrame,
               sensors: DataFrame) -> DataFrame:
    return (reading_row_checks(readings, rules, sensors)
            .unionByName(superseded_readings(readings))
            .unionByName(bad_gas_dates(gas)))
