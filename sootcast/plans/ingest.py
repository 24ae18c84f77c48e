"""Ingest jobs: raw readings and sheets to the hourly station table.

Every job takes the Spark session and the folder of raw tables and returns a
lazy DataFrame. Jobs that must leave a stored table behind write it under the
session's shared checkpoint folder (see ``sootcast.session.workspace``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sootcast.channels import GAS_SHEET_COLUMNS, METEO_SHEET_COLUMNS, METEO_SPARE_COLUMNS, STATION_CHANNELS
from sootcast.functions.timeexpr import hour_start, ntz
from sootcast.functions.values import channel_key, clean_value
from sootcast.operators import hourly, ingest
from sootcast.operators.lookup import lookup_side
from sootcast.operators.quarantine import QUARANTINE_COLUMNS, bad_gas_dates, quarantine, unknown_channel_readings
from sootcast.session import input_state, kept_folder, workspace
from sootcast.sources.store import (MONTH_PARTS, empty_stations, month_parts, read_station_table, table_exists, write_station_months,
                                    write_station_table)
from sootcast.sources.tables import Tables


def fix_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading with its cleaned value: absolute, NaN as missing."""
    r = Tables(spark, data_dir).readings.select("reading_id", "value").distinct()
    return r.select("reading_id", "value", clean_value("value").alias("value_clean"))


def snap_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading of a known channel with its timestamp snapped by its rule (null if none is valid)."""
    t = Tables(spark, data_dir)
    rules = t.channel_rules
    r = ingest.normalise_readings(t.readings.select("reading_id", "channel", "ts", "value").distinct(), rules)
    r = ingest.snapped(ingest.attach_rules(r, rules, keep_unruled=True))
    return r.select("reading_id", "channel", "ts", F.when(F.col("snap_minutes").isNotNull(), F.col("ts_snapped")).alias("ts_snapped"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas sheet dates parsed to timestamps; text that does not parse gives null."""
    g = ingest.parsed_gas_sheets(Tables(spark, data_dir).gas_sheets)
    return g.select("row_id", F.col("date").alias("date_text"), "ts")


def read_sheets(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Gas and weather sheets as long-form readings with canonical channel names.

    Gas rows whose date does not parse are written to a quarantine table.
    """
    t = Tables(spark, data_dir)
    path = quarantine_path or workspace(spark, data_dir, "sheet_quarantine")
    bad_gas_dates(t.gas_sheets).write.mode("overwrite").parquet(path)
    return ingest.sheets_long(t.gas_sheets, t.meteo_sheets, t.channel_rules)


def rename_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw channel name seen, the canonical name and position it maps to, and its row count."""
    t = Tables(spark, data_dir)
    rules = t.channel_rules
    raw = (t.readings.select("reading_id", "channel").distinct()
           .groupBy(F.col("channel").alias("raw_name")).agg(F.count(F.lit(1)).alias("n_rows"))
           .withColumn("channel_key", channel_key("raw_name"))
           .join(lookup_side(ingest.rule_names(rules), bounded_by=rules), "channel_key", "left")
           .select("raw_name", "canonical", "position", "n_rows"))
    # every distinct sheet row carries each of its sheet's column names once
    gas_cols = t.gas_sheets.select("row_id").distinct().select(
        F.explode(F.array(*[F.lit(c) for c in GAS_SHEET_COLUMNS])).alias("raw_name"))
    meteo_cols = t.meteo_sheets.select("row_id").distinct().select(
        F.explode(F.array(*[F.lit(c) for c in METEO_SHEET_COLUMNS + METEO_SPARE_COLUMNS]))
        .alias("raw_name"))
    sheet_cols = (gas_cols.unionByName(meteo_cols).groupBy("raw_name")
                  .agg(F.count(F.lit(1)).alias("n_rows")))
    names = ingest.sheet_names(rules).withColumnRenamed("source_name", "raw_name")
    sheets = (sheet_cols.join(lookup_side(names, bounded_by=rules), "raw_name", "left")
              .select("raw_name", "canonical", "position", "n_rows"))
    return (raw.unionByName(sheets).groupBy("raw_name")
            .agg(F.first("canonical", ignorenulls=True).alias("canonical"),
                 F.first("position", ignorenulls=True).alias("position"),
                 F.sum("n_rows").alias("n_rows")))


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current raw readings: one per sensor and timestamp, latest correction wins."""
    r = Tables(spark, data_dir).readings
    return ingest.latest_versions(r, with_versions=True).select(
        "reading_id", "sensor_id", "station_id", "channel", "ts", "value", "unit",
        "ingested_at", "n_versions")


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean of cleaned readings per station and channel, in logged units."""
    t = Tables(spark, data_dir)
    return hourly.hourly_means(ingest.clean_readings(t.readings, t.channel_rules))


def densify_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly reading means with an explicit null row for every empty hour inside a series."""
    means = resample_mean(spark, data_dir)
    return (hourly.densify(means.select("station_id", "channel", "ts", "value_mean"),
                           ["station_id", "channel"], present_flag="filled")
            .select("station_id", "channel", "ts", "value_mean", "filled"))


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly reading means converted to reporting units by each channel's factor."""
    return hourly.convert_units(resample_mean(spark, data_dir),
                                Tables(spark, data_dir).channel_rules)


def _clean_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingest.clean_sources(t.readings, t.gas_sheets, t.meteo_sheets, t.channel_rules)


def align_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per station and hour with any kept source row, in logged units."""
    return (hourly.wide_hourly(_clean_sources(spark, data_dir))
            .select("station_id", "ts", *STATION_CHANNELS))


def union_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aligned table built per calendar year of the raw timestamps, years stacked.

    A station-hour reached from both years (a late-December reading snapped to
    January 1st) appears once per year.
    """
    clean = _clean_sources(spark, data_dir).withColumn("year", F.year("ts"))
    return (hourly.wide_hourly(clean, keys=["year", "station_id"])
            .select(F.col("year").cast("int").alias("year"), "station_id", "ts",
                    *STATION_CHANNELS))


def station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly station table computed from raw data (not stored)."""
    return hourly.station_hourly(_clean_sources(spark, data_dir))


def station_table_path(spark: SparkSession, data_dir: str) -> str:
    """Where the folder's station table is kept: new files change its rows by ingest, backfill or merge, not its place."""
    return kept_folder(spark, data_dir, "station_hourly")


def ingest_station_hourly(spark: SparkSession, data_dir: str, out_path: str | None = None,
                          quarantine_path: str | None = None) -> DataFrame:
    """Build and store the hourly station table, with rejected raw rows quarantined.

    Writes the station table partitioned by station and the rows with unknown
    channels or unparseable dates to a quarantine table, then returns the
    stored table.
    """
    t = Tables(spark, data_dir)
    out_path = out_path or station_table_path(spark, data_dir)
    quarantine_path = quarantine_path or workspace(spark, data_dir, "ingest_quarantine")
    rules = t.channel_rules  # one object, so its size is checked once for both writes
    rejected = (unknown_channel_readings(t.readings, rules)
                .unionByName(bad_gas_dates(t.gas_sheets)))
    rejected.select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(quarantine_path)
    clean = ingest.clean_sources(t.readings, t.gas_sheets, t.meteo_sheets, rules)
    write_station_table(hourly.station_hourly(clean), out_path)
    return read_station_table(spark, out_path)


#: Series of one station and period that a task sorts and writes, on average.
SERIES_A_TASK = 20


def prepare_periods(spark: SparkSession, data_dir: str, periods: list[int] | None = None,
                    negatives: dict[str, str] | None = None, out_path: str | None = None) -> DataFrame:
    """The station table at several resampling periods, stored so that one period can be read alone.

    ``periods`` are minutes that divide a day: half-hours, hours and days by default.
    ``negatives`` treats negative values per channel (see ``clean_value``); by default
    temperatures keep their sign and all other values are made absolute.
    """
    t = Tables(spark, data_dir)
    periods = periods or [30, 60, 1440]
    negatives = {"T": "keep"} if negatives is None else negatives
    clean = ingest.clean_sources(t.readings, t.gas_sheets, t.meteo_sheets, t.channel_rules, negatives)
    table = hourly.station_periods(clean, periods)
    settings = hashlib.sha1(repr((sorted(set(periods)), sorted(negatives.items()))).encode()).hexdigest()[:10]
    path = out_path or workspace(spark, data_dir, f"station_periods-{settings}")
    # filled buckets are many: a task gets a number of stations' periods that doesn't grow with the network
    stations = t.readings.select("station_id").unionByName(t.gas_sheets.select("station_id")).unionByName(t.meteo_sheets.select("station_id")).distinct().count()
    tasks = 1 + stations * len(set(periods)) // SERIES_A_TASK
    (table.repartition(tasks, "period_minutes", "station_id").sortWithinPartitions("period_minutes", "station_id", "ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("period_minutes").parquet(path))
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def stored_station_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored station table, built first if this folder has none yet."""
    path = station_table_path(spark, data_dir)
    if not table_exists(spark, path):
        return ingest_station_hourly(spark, data_dir, out_path=path)
    return read_station_table(spark, path)


def read_prepared(spark: SparkSession, data_dir: str, station: int | None = None) -> DataFrame:
    """Read the stored station table with its declared schema, one station or all."""
    path = station_table_path(spark, data_dir)
    stored_station_table(spark, data_dir)
    return read_station_table(spark, path, station)


def backfill_station(spark: SparkSession, data_dir: str,
                     stations: list[int] | None = None) -> DataFrame:
    """Recompute chosen stations from raw data and replace only their stored partitions."""
    stations = stations or [100001]
    path = station_table_path(spark, data_dir)
    stored_station_table(spark, data_dir)
    t = Tables(spark, data_dir)
    keep = F.col("station_id").isin([int(s) for s in stations])
    clean = ingest.clean_sources(t.readings.where(keep), t.gas_sheets.where(keep),
                                 t.meteo_sheets.where(keep), t.channel_rules)
    fresh = hourly.station_hourly(clean).checkpoint()
    found = {r.station_id for r in fresh.select("station_id").distinct().collect()}
    write_station_table(fresh, path, only_written_stations=True)
    empty_stations(spark, path, [s for s in stations if s not in found])
    return read_station_table(spark, path).where(keep)


def quarantine_readings(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every rejected or suspect raw row with its reason, also written as a table."""
    t = Tables(spark, data_dir)
    q = quarantine(t.readings, t.gas_sheets, t.channel_rules, t.sensors).select(*QUARANTINE_COLUMNS)
    out_path = out_path or workspace(spark, data_dir, "quarantine")
    q.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def merge_late_readings(spark: SparkSession, data_dir: str, cutoff: str = "2019-07-01 00:00:00",
                        root: str | None = None) -> DataFrame:
    """Merge readings ingested at or after ``cutoff`` into the stored station table.

    If there is no stored table yet, it is first built from readings ingested
    before the cutoff (sheets in full). The merge finds the station-hours the late
    rows touch, aggregates the current raw rows of exactly those hours (late rows,
    repeats and corrections included), fills empty hours where a station's range
    has grown, and rewrites only the months concerned of those groups of stations. All cutoffs
    share one table and one log, also when files are added later; a cutoff that the
    log has for the files as they are is not merged again, and a restart after a stop
    computes the same values.
    """
    t = Tables(spark, data_dir)
    root = root or kept_folder(spark, data_dir, "merge")
    table_path, log_path = f"{root}/station_months", f"{root}/_merged_months"
    cut, state = ntz(cutoff), input_state(spark, data_dir)
    rules, gas, meteo = t.channel_rules, t.gas_sheets, t.meteo_sheets
    if not table_exists(spark, table_path):
        early = t.readings.where(F.col("ingested_at") < cut)
        write_station_months(hourly.station_hourly(ingest.clean_sources(early, gas, meteo, rules)), table_path)
    done = (F.col("cutoff") == cutoff) & (F.col("input_state") == state)
    if table_exists(spark, log_path) and not spark.read.parquet(log_path).where(done).isEmpty():
        return read_station_table(spark, table_path)
    late = t.readings.where(F.col("ingested_at") >= cut)
    late = ingest.snapped(ingest.attach_rules(ingest.normalise_readings(late, rules), rules))
    touched = late.select("station_id", "hour").distinct().checkpoint()
    # snapping moves a reading by less than an hour, so the hours around a touched one hold all its raw rows
    near = touched.select("station_id", F.explode(F.array(*[F.timestamp_add("HOUR", F.lit(k), F.col("hour")) for k in (-1, 0, 1)])).alias("_hour")).distinct()
    raw = t.readings.withColumn("_hour", hour_start("ts")).join(near, ["station_id", "_hour"], "left_semi").drop("_hour")
    stations = touched.select("station_id").distinct()
    clean = ingest.clean_sources(raw, gas.join(stations, "station_id", "left_semi"), meteo.join(stations, "station_id", "left_semi"), rules)
    fresh = hourly.wide_hourly(clean.join(touched, ["station_id", "hour"], "left_semi"), apply_factor=True).checkpoint()
    stored = read_station_table(spark, table_path, month_table=True)
    # only the hours of whole stations are read, to find those newly inside their range
    hours = stored.select("station_id", "ts").join(stations, "station_id", "left_semi").unionByName(fresh.select("station_id", "ts")).distinct()
    added = hourly.densify(hours, ["station_id"], present_flag="present").where("NOT present").drop("present")
    changed = fresh.select("station_id", "ts", *STATION_CHANNELS).unionByName(added, allowMissingColumns=True)
    months = changed.withColumns(month_parts()).select(*MONTH_PARTS).distinct()
    kept = stored.join(months, list(MONTH_PARTS), "left_semi").join(changed.select("station_id", "ts"), ["station_id", "ts"], "left_anti")
    write_station_months(kept.select(*changed.columns).unionByName(changed).checkpoint(), table_path, only_written_months=True)
    (spark.createDataFrame([(cutoff, state)], "cutoff string, input_state string")
     .withColumn("merged_at", F.localtimestamp()).write.mode("append").parquet(log_path))
    return read_station_table(spark, table_path)
