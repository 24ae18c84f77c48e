"""Model-input jobs: channel selection, complete rows, calendar splits and scaling.

All jobs start from the hourly station table computed from raw data. Jobs
that only look at complete rows skip the empty-hour filling: a filled hour is
all null and can never be complete, so the result is the same and the grid
join is saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sootcast.channels import DEFAULT_CHANNELS, DEFAULT_PREDICTORS, DEFAULT_TARGET, STATION_CHANNELS
from sootcast.operators import hourly, ingest, scaling, splits
from sootcast.plans.ingest import station_hourly
from sootcast.sources.tables import Tables


def station_rows(spark: SparkSession, data_dir: str, station: int | None = None) -> DataFrame:
    """Hourly station-table rows that hold at least one value (no filled empty hours), of one station or all.

    For one station, rows of other stations are dropped as they are read, but for those of
    its own sensors: one of them may be the correction of a reading.
    """
    t = Tables(spark, data_dir)
    readings, gas, meteo, keep = t.readings, t.gas_sheets, t.meteo_sheets, F.lit(True)
    if station is not None:
        keep = F.col("station_id") == F.lit(int(station)).cast("long")
        readings = readings.join(readings.where(keep).select("sensor_id").distinct(), "sensor_id", "left_semi")
        gas, meteo = gas.where(keep), meteo.where(keep)
    clean = ingest.clean_sources(readings, gas, meteo, t.channel_rules).where(keep)
    return hourly.wide_hourly(clean, apply_factor=True).select("station_id", "ts", *STATION_CHANNELS)


def complete_rows(spark: SparkSession, data_dir: str, channels: list[str] | None = None, station: int | None = None) -> DataFrame:
    channels = channels or DEFAULT_CHANNELS
    return splits.drop_incomplete(splits.select_channels(station_rows(spark, data_dir, station), channels),
                                  channels)


def split_rows(spark: SparkSession, data_dir: str, channels: list[str] | None = None,
               train_months: int = 12, val_months: int = 6, station: int | None = None) -> DataFrame:
    return splits.calendar_split(complete_rows(spark, data_dir, channels, station), train_months, val_months)


def scaled_rows(spark: SparkSession, data_dir: str, scaler: str = "standard",
                channels: list[str] | None = None, train_months: int = 12, val_months: int = 6,
                station: int | None = None) -> DataFrame:
    channels = channels or DEFAULT_CHANNELS
    labelled = split_rows(spark, data_dir, channels, train_months, val_months, station)
    return scaling.scale_splits(labelled, channels, scaler).select(
        "station_id", "ts", "split", *channels)


def select_channels(spark: SparkSession, data_dir: str, predictors: list[str] | None = None) -> DataFrame:
    """The station table projected to the target and predictors, in order; every row kept."""
    return splits.select_channels(station_hourly(spark, data_dir), predictors or DEFAULT_CHANNELS)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-hours where every model channel has a value."""
    return complete_rows(spark, data_dir)


def filter_time_grid(spark: SparkSession, data_dir: str, start: str = "2018-03-01 00:00:00",
                     end: str = "2018-09-01 00:00:00", step_hours: int = 3,
                     closed: bool = False) -> DataFrame:
    """Complete station-hours inside a time range and on a grid anchored at its start."""
    return splits.filter_time_grid(complete_rows(spark, data_dir), start, end, step_hours, closed)


def calendar_bounds(spark: SparkSession, data_dir: str, train_months: int = 12,
                    val_months: int = 6) -> DataFrame:
    """Per station, the boundaries of its train, validation and test periods."""
    return splits.calendar_bounds(complete_rows(spark, data_dir), train_months, val_months)


def calendar_split(spark: SparkSession, data_dir: str, train_months: int = 12,
                   val_months: int = 6) -> DataFrame:
    """Every complete station-hour labelled train, val, test or unassigned."""
    return split_rows(spark, data_dir, None, train_months, val_months).select(
        "station_id", "ts", "split", *DEFAULT_CHANNELS)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and valid counts per channel, per station and split and over all rows.

    Rows are those of the projected station table (nulls kept), labelled by the
    boundaries of the complete rows.
    """
    table = splits.select_channels(station_hourly(spark, data_dir))
    return splits.missing_report(splits.label_complete_bounds(table, DEFAULT_CHANNELS))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and first and last hour of every split, per station."""
    return splits.split_summary(split_rows(spark, data_dir))


def fit_scaler(spark: SparkSession, data_dir: str, scaler: str = "standard",
               out_root: str | None = None) -> DataFrame:
    """Per-station, per-channel offset and scale fitted on train rows only.

    The labelled splits (partitioned by split) and the scaler table are
    written side by side under ``out_root``; the stored scaler is returned.
    """
    from sootcast.session import shared_dir, workspace

    shared_dir(spark)
    labelled = split_rows(spark, data_dir).checkpoint()
    root = out_root or workspace(spark, data_dir, f"scaled_inputs_{scaler}")
    labelled.write.mode("overwrite").partitionBy("split").parquet(f"{root}/splits")
    table = scaling.fit_scaler(labelled, DEFAULT_CHANNELS, scaler)
    table.write.mode("overwrite").parquet(f"{root}/scaler")
    return spark.read.schema(table.schema).parquet(f"{root}/scaler")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split standardised by its station's train mean and population deviation."""
    return scaled_rows(spark, data_dir, "standard")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split scaled by its station's train minimum and range, unclipped."""
    return scaled_rows(spark, data_dir, "minmax")


def mask_features(spark: SparkSession, data_dir: str, p: float = 0.1, seed: int = 92) -> DataFrame:
    """Standardised rows with each predictor cell zeroed with probability ``p`` (seeded)."""
    return scaling.mask_features(scaled_rows(spark, data_dir), DEFAULT_PREDICTORS, p, seed)


def assemble_features(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET,
                      predictors: list[str] | None = None, scaler: str = "standard",
                      train_months: int = 12, val_months: int = 6, station: int | None = None) -> DataFrame:
    """Tabular model rows: label and ordered feature array per station-hour, of one station or all."""
    predictors = predictors or DEFAULT_PREDICTORS
    rows = scaled_rows(spark, data_dir, scaler, [target] + predictors, train_months, val_months, station)
    return scaling.assemble_features(rows, target, predictors)


def inverse_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scaled predictions of every run returned to physical units."""
    t = Tables(spark, data_dir)
    preds = t.run_predictions.distinct()
    runs = t.runs.select("run_id", "target_offset", "target_scale")
    j = preds.join(runs, "run_id")
    off, sc = F.col("target_offset"), F.col("target_scale")
    return j.select("pred_id", "run_id",
                    scaling.inverse(F.col("actual_scaled"), off, sc).alias("actual"),
                    scaling.inverse(F.col("predicted_scaled"), off, sc).alias("predicted"))


def row_sequences(spark: SparkSession, data_dir: str, length: int = 2, label: str = "next") -> DataFrame:
    """Windows of consecutive standardised rows per station and split, gaps ignored."""
    from sootcast.operators.sequences import row_sequences as build
    return build(scaled_rows(spark, data_dir), length, label)


def time_sequences(spark: SparkSession, data_dir: str, length: int = 6, horizon: int = 0) -> DataFrame:
    """Complete gap-aware lookback windows of standardised rows per station and split."""
    from sootcast.operators.sequences import time_sequences as build
    return build(scaled_rows(spark, data_dir), length, horizon)


def autoregressive_sequences(spark: SparkSession, data_dir: str, length: int = 6,
                             horizon: int = 1) -> DataFrame:
    """Time windows whose steps also carry the target's own history as the first feature."""
    from sootcast.operators.sequences import time_sequences as build
    return build(scaled_rows(spark, data_dir), length, horizon, autoregressive=True)
