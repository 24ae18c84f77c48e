"""Cleaning raw readings and sheets into long-form rows ready for hourly means.

Every source ends as rows of ``(station_id, channel, ts, ts_snapped, hour,
value_clean, unit_factor)``: the canonical channel name, the raw timestamp,
the timestamp snapped to the channel's grid by the rule valid at the raw
timestamp, its hour, and the absolute value (NaN as missing).

The rules table (``channel_rules``) is a small fixed table, one row per channel
and validity period, so it is broadcast to every task once its size is checked
(``sootcast.operators.lookup``); nothing else is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sootcast.channels import GAS_SHEET_COLUMNS, METEO_SHEET_COLUMNS
from sootcast.functions.timeexpr import hour_start, parse_sheet_date, snap
from sootcast.functions.values import channel_key, clean_channel_value, missing_as_null
from sootcast.operators.lookup import lookup_side


def rule_names(rules: DataFrame) -> DataFrame:
    """Canonical channels with their match key and column position."""
    return (rules.select(channel_key("channel").alias("channel_key"),
                         F.col("channel").alias("canonical"), "position")
            .dropDuplicates(["channel_key"]))


def sheet_names(rules: DataFrame) -> DataFrame:
    """Raw sheet column name to canonical channel (``TEMP`` is ``T`` and so on)."""
    return (rules.select("source_name", F.col("channel").alias("canonical"), "position")
            .dropDuplicates(["source_name"]))


#: Key of the spans in which a rule of any channel is valid.
ANY_CHANNEL = ""


def rule_periods(rules: DataFrame) -> DataFrame:
    """Disjoint time spans ``(_vf, _vt)`` in which a rule is valid, per ``_rule_key``.

    The key is a channel's match key, or ``ANY_CHANNEL`` for rules of any channel.
    Overlapping and touching validity periods are merged, so a timestamp falls
    in at most one span of a key (a null ``_vt`` is open-ended).
    """
    end = F.coalesce(F.col("valid_to"), F.lit("9999-12-31 00:00:00").cast("timestamp_ntz"))
    p = rules.select(F.explode(F.array(channel_key("channel"), F.lit(ANY_CHANNEL))).alias("_rule_key"),
                     F.col("valid_from").alias("_f"), end.alias("_e")).distinct()
    w = Window.partitionBy("_rule_key").orderBy("_f", "_e")
    reach = F.max("_e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = p.withColumn("_new", F.when(reach.isNull() | (F.col("_f") > reach), 1).otherwise(0))
    spans = (starts.withColumn("_g", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("_rule_key", "_g").agg(F.min("_f").alias("_vf"), F.max("_e").alias("_vt")))
    return spans.select("_rule_key", "_vf", F.when(F.year("_vt") < 9999, F.col("_vt")).alias("_vt"))


def normalise_readings(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings whose channel text matches a rule channel, with ``channel`` made canonical.

    Text is trimmed, upper-cased and stripped of '.', then compared without case;
    unmatched rows are dropped.
    """
    names = lookup_side(rule_names(rules).select("channel_key", "canonical"), bounded_by=rules)
    return (readings.withColumn("channel_key", channel_key("channel"))
            .join(names, "channel_key")
            .drop("channel_key", "channel")
            .withColumnRenamed("canonical", "channel"))


def latest_versions(readings: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per ``(sensor_id, ts)``: the latest ``ingested_at``, ties to the largest id.

    Resent copies and older corrections disappear. The reduction is a max over a
    struct, so each task pre-aggregates before the shuffle on ``(sensor_id, ts)``.
    """
    cols = readings.columns
    aggs = [F.max_by(F.struct(*cols), F.struct("ingested_at", "reading_id")).alias("r")]
    if with_versions:
        aggs.append(F.count_distinct("reading_id").alias("n_versions"))
    out = readings.groupBy("sensor_id", "ts").agg(*aggs)
    extra = ["n_versions"] if with_versions else []
    return out.select("r.*", *extra)


def attach_rules(rows: DataFrame, rules: DataFrame, channel: str = "channel",
                 ts: str = "ts", keep_unruled: bool = False) -> DataFrame:
    """Join each row to the rule of its channel valid at its raw timestamp.

    Validity is half-open, ``valid_from <= ts < valid_to``, with a null
    ``valid_to`` open-ended. Rows with no valid rule are dropped, or with
    ``keep_unruled`` stay with a null rule.
    """
    r = lookup_side(rules.select(
        F.col("channel").alias("_rule_channel"), F.col("valid_from").alias("_valid_from"),
        F.col("valid_to").alias("_valid_to"), "snap_minutes", "unit_factor"), bounded_by=rules)
    cond = ((F.col(channel) == F.col("_rule_channel"))
            & (F.col("_valid_from") <= F.col(ts))
            & (F.col("_valid_to").isNull() | (F.col(ts) < F.col("_valid_to"))))
    return rows.join(r, cond, "left" if keep_unruled else "inner").drop("_rule_channel", "_valid_from", "_valid_to")


def snapped(rows: DataFrame, negatives: dict[str, str] | None = None) -> DataFrame:
    """Add ``ts_snapped``, its ``hour`` and ``value_clean`` from the attached rule.

    ``negatives`` names channels whose negative values aren't made absolute.
    """
    return (rows.withColumn("ts_snapped", snap("ts", "snap_minutes"))
            .withColumn("hour", hour_start("ts_snapped"))
            .withColumn("value_clean", clean_channel_value("channel", "value", negatives or {})))


READING_COLUMNS = ["reading_id", "sensor_id", "station_id", "channel", "ts", "value", "ingested_at"]


def clean_readings(readings: DataFrame, rules: DataFrame, negatives: dict[str, str] | None = None) -> DataFrame:
    """Current, rule-matched, snapped and cleaned readings (one row per sensor and ts).

    Only the columns ingest needs enter the dedup, so the scan skips the rest.
    """
    current = latest_versions(normalise_readings(readings.select(*READING_COLUMNS), rules))
    return snapped(attach_rules(current, rules), negatives)


def once_per_id(df: DataFrame) -> DataFrame:
    """Drop resent copies. Rows sharing an id are whole-row copies, so a plain
    ``distinct`` (a hash aggregation on all columns) keeps one of each."""
    return df.distinct()


def parsed_gas_sheets(gas: DataFrame) -> DataFrame:
    """Gas sheet rows once per ``row_id`` with the text date parsed to ``ts`` (null if bad)."""
    return once_per_id(gas).withColumn("ts", parse_sheet_date("date"))


def sheets_long(gas: DataFrame, meteo: DataFrame, rules: DataFrame) -> DataFrame:
    """Sheet cells as long-form readings: ``(sheet, row_id, station_id, ts, channel, value)``.

    Rows repeated with one ``row_id`` count once, gas rows whose date does not
    parse are left out, NaN cells become null, and sheet column names become
    canonical channel names. Spare weather columns are never read.
    """
    g = (parsed_gas_sheets(gas).where(F.col("ts").isNotNull())
         .select("row_id", "station_id", "ts", *GAS_SHEET_COLUMNS)
         .unpivot(["row_id", "station_id", "ts"], GAS_SHEET_COLUMNS, "source_name", "value")
         .withColumn("sheet", F.lit("gas")))
    m = (once_per_id(meteo.select("row_id", "station_id", "date", *METEO_SHEET_COLUMNS))
         .select("row_id", "station_id", F.col("date").alias("ts"), *METEO_SHEET_COLUMNS)
         .unpivot(["row_id", "station_id", "ts"], METEO_SHEET_COLUMNS, "source_name", "value")
         .withColumn("sheet", F.lit("meteo")))
    names = lookup_side(sheet_names(rules).select("source_name", "canonical"), bounded_by=rules)
    return (g.unionByName(m).join(names, "source_name")
            .select("sheet", "row_id", "station_id", "ts",
                    F.col("canonical").alias("channel"),
                    missing_as_null("value").alias("value")))


def clean_sheets(gas: DataFrame, meteo: DataFrame, rules: DataFrame, negatives: dict[str, str] | None = None) -> DataFrame:
    return snapped(attach_rules(sheets_long(gas, meteo, rules), rules), negatives)


HOURLY_COLUMNS = ["station_id", "channel", "ts", "ts_snapped", "hour", "value_clean", "unit_factor"]


def clean_sources(readings: DataFrame, gas: DataFrame, meteo: DataFrame,
                  rules: DataFrame, negatives: dict[str, str] | None = None) -> DataFrame:
    """All kept source values, readings and sheet cells alike, in one long table."""
    return (clean_readings(readings, rules, negatives).select(*HOURLY_COLUMNS)
            .unionByName(clean_sheets(gas, meteo, rules, negatives).select(*HOURLY_COLUMNS)))
