"""Report jobs over model runs, loss logs and raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sootcast.channels import DEFAULT_CHANNELS
from sootcast.functions.timeexpr import MICROS_PER_HOUR, ntz, to_micros
from sootcast.operators import ingest, results
from sootcast.plans.ingest import station_hourly
from sootcast.plans.prepare import split_rows
from sootcast.sources.tables import Tables


def _table(spark, data_dir):
    t = Tables(spark, data_dir)
    return results.prediction_table(t.run_predictions, t.runs)


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored prediction of a known run, scaled and in physical units."""
    return _table(spark, data_dir)


def train_test_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test actuals and predictions side by side, physical units."""
    return results.train_test_table(_table(spark, data_dir))


def score_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of every run on every split, scaled and physical."""
    return results.score_rmse(_table(spark, data_dir))


def score_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2 and adjusted R2 of every run on every split."""
    t = Tables(spark, data_dir)
    return results.score_r2(results.prediction_table(t.run_predictions, t.runs), t.runs)


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-weighted train and validation loss per run and epoch, restarts superseding."""
    return results.epoch_loss(Tables(spark, data_dir).epoch_log)


def early_stop(spark: SparkSession, data_dir: str, patience: int = 10) -> DataFrame:
    """Epoch at which each run stops for lack of validation improvement."""
    return results.early_stop(epoch_loss(spark, data_dir), patience)


def best_epoch(spark: SparkSession, data_dir: str, patience: int = 10) -> DataFrame:
    """Epoch a checkpoint keeper would keep for each run."""
    losses = epoch_loss(spark, data_dir)
    return results.best_epoch(losses, results.early_stop(losses, patience))


def rank_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ranked within each station by validation RMSE (physical units)."""
    t = Tables(spark, data_dir)
    return results.rank_trials(results.score_rmse(results.prediction_table(t.run_predictions, t.runs)),
                               t.runs)


def family_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model families compared by validation and test error, with their best run."""
    t = Tables(spark, data_dir)
    return results.family_leaderboard(results.prediction_table(t.run_predictions, t.runs), t.runs)


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five prediction rows of every run, by time."""
    return results.preview_predictions(_table(spark, data_dir))


def series_by_split(spark: SparkSession, data_dir: str, channel: str = "BC") -> DataFrame:
    """Daily mean, minimum and maximum of a channel per station and split."""
    return results.series_by_split(split_rows(spark, data_dir), channel)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean actual and predicted target per run and split."""
    return results.actual_vs_predicted(_table(spark, data_dir))


def prediction_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-D histogram of test actual against predicted per run."""
    return results.prediction_scatter(_table(spark, data_dir))


def skill_vs_persistence(spark: SparkSession, data_dir: str, lag_hours: int = 3) -> DataFrame:
    """Each run's RMSE against the actual value of ``lag_hours`` earlier as a forecast."""
    return results.skill_vs_persistence(_table(spark, data_dir), lag_hours)


def adaboost_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """One AdaBoost.R2 round over each run's stored train predictions."""
    return results.adaboost_round(Tables(spark, data_dir).run_predictions)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day, readings by lateness band and the largest delay."""
    return results.late_arrival_report(Tables(spark, data_dir).readings)


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month, hours present and hours complete for the model channels."""
    return results.station_coverage(station_hourly(spark, data_dir),
                                    Tables(spark, data_dir).stations, DEFAULT_CHANNELS)


def sensor_uptime(spark: SparkSession, data_dir: str, period_start: str = "2018-01-01 00:00:00",
                  period_end: str = "2020-01-01 00:00:00") -> DataFrame:
    """Share of each sensor's installed hours holding at least one kept reading.

    The installed period runs from ``installed_at`` to ``removed_at`` (or the
    period end), clipped to the period; hours are those starting inside it.
    """
    t = Tables(spark, data_dir)
    lo_p, hi_p = ntz(period_start), ntz(period_end)
    s = t.sensors.select(
        "sensor_id", "station_id",
        F.greatest(F.col("installed_at"), lo_p).alias("_lo"),
        F.least(F.coalesce(F.col("removed_at"), hi_p), hi_p).alias("_hi"))
    lo_us, hi_us = to_micros(F.col("_lo")), to_micros(F.col("_hi"))
    first = lo_us + F.pmod(-lo_us, F.lit(MICROS_PER_HOUR))  # first hour start at or after _lo
    expected = F.when(hi_us > first, F.floor((hi_us - first - 1) / MICROS_PER_HOUR) + 1).otherwise(F.lit(0))
    s = s.withColumn("_first", first).withColumn("n_hours_expected", expected.cast("long"))
    kept = ingest.clean_readings(t.readings, t.channel_rules)
    per_hour = (kept.groupBy("sensor_id", F.col("hour")).agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_h", to_micros(F.col("hour"))))
    j = per_hour.join(s.select("sensor_id", "_first", "_hi"), "sensor_id")
    inside = (F.col("_h") >= F.col("_first")) & (F.col("_h") < to_micros(F.col("_hi")))
    seen = j.groupBy("sensor_id").agg(F.count_if(inside).alias("n_hours_seen"),
                                      F.sum(F.when(~inside, F.col("_n")).otherwise(0)).alias("n_outside"))
    out = s.join(seen, "sensor_id", "left")
    seen_n = F.coalesce(F.col("n_hours_seen"), F.lit(0)).cast("long")
    return out.select("sensor_id", "station_id", "n_hours_expected", seen_n.alias("n_hours_seen"),
                      F.when(F.col("n_hours_expected") > 0,
                             seen_n / F.col("n_hours_expected")).alias("uptime"),
                      F.coalesce(F.col("n_outside"), F.lit(0)).cast("long").alias("n_outside"))


def station_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day, instrument health seen in the raw readings."""
    t = Tables(spark, data_dir)
    return results.station_health(t.readings, t.channel_rules)
