"""Reports over model runs: predictions, scores, loss histories and chart data.

Inputs are the run table (one row per run), the scored rows kept from runs
and the sharded epoch-loss log. Per-run statistics are grouped aggregations
(pre-aggregated in every task), and per-run values are joined back through
the small per-run result, never through a window holding a whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sootcast.functions.metrics import adjusted_r2, r2, rmse
from sootcast.functions.timeexpr import MICROS_PER_HOUR, day_start, month_start


def prediction_table(preds: DataFrame, runs: DataFrame) -> DataFrame:
    """Stored predictions of known runs, scaled and in physical units (copies once)."""
    r = runs.select("run_id", "target_offset", "target_scale")
    j = preds.distinct().join(r, "run_id")
    off, sc = F.col("target_offset"), F.col("target_scale")
    return j.select("pred_id", "run_id", "station_id", "ts", "split", "actual_scaled",
                    (F.col("actual_scaled") * sc + off).alias("actual"), "predicted_scaled",
                    (F.col("predicted_scaled") * sc + off).alias("predicted"))


def train_test_table(table: DataFrame) -> DataFrame:
    rows = table.where(F.col("split").isin("train", "test"))
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    return rows.select("pred_id", "run_id", "ts",
                       F.when(is_train, F.col("predicted")).alias("train_pred"),
                       F.when(is_train, F.col("actual")).alias("train_true"),
                       F.when(is_test, F.col("predicted")).alias("test_pred"),
                       F.when(is_test, F.col("actual")).alias("test_true"))


def _scored(table: DataFrame) -> DataFrame:
    return table.where(F.col("actual").isNotNull() & F.col("predicted").isNotNull())


def score_rmse(table: DataFrame) -> DataFrame:
    return _scored(table).groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        rmse("actual_scaled", "predicted_scaled").alias("rmse_scaled"),
        rmse("actual", "predicted").alias("rmse"))


def score_r2(table: DataFrame, runs: DataFrame) -> DataFrame:
    k = runs.select("run_id", F.size("predictors").alias("_k"))
    s = _scored(table).groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("n_rows"), r2("actual_scaled", "predicted_scaled").alias("r2"))
    return (s.join(k, "run_id", "left")
            .select("run_id", "split", "n_rows", "r2",
                    adjusted_r2("r2", "n_rows", "_k").alias("adj_r2")))


def run_scores(table: DataFrame) -> DataFrame:
    """Physical RMSE and R2 per run and split, one row per run with split columns."""
    s = _scored(table).groupBy("run_id", "split").agg(
        rmse("actual", "predicted").alias("rmse"), r2("actual_scaled", "predicted_scaled").alias("r2"))
    return s.groupBy("run_id").agg(*[
        F.first(F.when(F.col("split") == sp, F.col(m)), ignorenulls=True).alias(f"{m}_{sp}")
        for sp in ("train", "val", "test") for m in ("rmse", "r2")])


def epoch_loss(log: DataFrame) -> DataFrame:
    """Row-weighted loss per run, epoch and split from the latest log of every shard.

    A restart's rows supersede earlier rows of the same run, epoch, split and
    shard (latest ``logged_at``, ties to the largest ``log_id``). A split's loss
    is null when any kept shard diverged (NaN) or no shard exists.
    """
    latest = log.groupBy("run_id", "epoch", "split", "shard").agg(
        F.max_by(F.struct("sse", "n_rows"), F.struct("logged_at", "log_id")).alias("k"))

    def loss(split):
        mine = F.col("split") == split
        bad = F.max(F.when(mine, F.isnan("k.sse").cast("int")))
        value = F.try_divide(F.sum(F.when(mine, F.col("k.sse"))),
                             F.sum(F.when(mine, F.col("k.n_rows"))).cast("double"))
        return F.when(bad == 0, value).alias(f"{split}_loss")

    return latest.groupBy("run_id", "epoch").agg(loss("train"), loss("val"))


def early_stop(losses: DataFrame, patience: int = 10) -> DataFrame:
    """The epoch where validation loss has not improved for ``patience`` epochs.

    An epoch improves when its validation loss is below every earlier one.
    Windows are per run over its epochs only (a few thousand rows at most).
    """
    w = Window.partitionBy("run_id").orderBy("epoch")
    best_before = F.min("val_loss").over(w.rowsBetween(Window.unboundedPreceding, -1))
    improves = F.col("val_loss").isNotNull() & (best_before.isNull() | (F.col("val_loss") < best_before))
    e = (losses.withColumn("_imp", improves)
         .withColumn("_last", F.max(F.when(F.col("_imp"), F.col("epoch")))
                     .over(w.rowsBetween(Window.unboundedPreceding, 0))))
    stop = F.min(F.when(F.col("epoch") - F.col("_last") >= patience, F.col("epoch")))
    return (e.groupBy("run_id").agg(stop.alias("stop_epoch"), F.max("epoch").alias("last_epoch"))
            .withColumn("stopped", F.col("stop_epoch").isNotNull()))


def best_epoch(losses: DataFrame, stops: DataFrame) -> DataFrame:
    """Lowest validation loss up to the early stop, ties to the earlier epoch.

    Runs without any usable validation loss keep a row of nulls.
    """
    j = losses.join(stops.select("run_id", "stop_epoch"), "run_id")
    ok = F.col("val_loss").isNotNull() & (F.col("stop_epoch").isNull()
                                          | (F.col("epoch") <= F.col("stop_epoch")))
    best = (j.where(ok).groupBy("run_id")
            .agg(F.min_by(F.struct("epoch", "val_loss", "train_loss"),
                          F.struct("val_loss", "epoch")).alias("b")))
    return (losses.select("run_id").distinct().join(best, "run_id", "left")
            .select("run_id", F.col("b.epoch").alias("best_epoch"),
                    F.col("b.val_loss").alias("val_loss"), F.col("b.train_loss").alias("train_loss")))


def rank_trials(scores: DataFrame, runs: DataFrame) -> DataFrame:
    val = scores.where(F.col("split") == "val").select("run_id", F.col("rmse").alias("rmse_val"))
    j = val.join(runs.select("run_id", "station_id", "family"), "run_id")
    w = Window.partitionBy("station_id").orderBy("rmse_val", "run_id")
    return j.select("station_id", "run_id", "family", "rmse_val",
                    F.row_number().over(w).alias("rank"))


def family_leaderboard(table: DataFrame, runs: DataFrame) -> DataFrame:
    s = run_scores(table).join(runs.select("run_id", "family"), "run_id")
    s = s.where(F.col("rmse_val").isNotNull())
    best = F.min_by(F.struct("run_id", "rmse_val", "rmse_test", "r2_test"),
                    F.struct("rmse_val", "run_id"))
    return s.groupBy("family").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("rmse_val").alias("mean_rmse_val"),
        best.alias("b")).select(
        "family", "n_runs", "mean_rmse_val", F.col("b.run_id").alias("best_run_id"),
        F.col("b.rmse_val").alias("best_rmse_val"), F.col("b.rmse_test").alias("best_rmse_test"),
        F.col("b.r2_test").alias("best_r2_test"))


def preview_predictions(table: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest rows of every run (ties by ``pred_id``).

    ``row_number() <= n`` lets Spark keep only the top rows of each run in every
    task before the shuffle, so a huge run never travels whole.
    """
    w = Window.partitionBy("run_id").orderBy("ts", "pred_id")
    return (table.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
            .select("run_id", F.col("rn").cast("int").alias("rn"), "pred_id", "ts", "actual", "predicted"))


def series_by_split(labelled: DataFrame, channel: str = "BC") -> DataFrame:
    x = F.col(channel)
    return labelled.groupBy("station_id", "split", day_start("ts").alias("day")).agg(
        F.avg(x).alias("mean_value"), F.min(x).alias("min_value"), F.max(x).alias("max_value"),
        F.count(F.lit(1)).alias("n_rows"))


def actual_vs_predicted(table: DataFrame) -> DataFrame:
    return table.groupBy("run_id", "split", day_start("ts").alias("day")).agg(
        F.avg("actual").alias("mean_actual"), F.avg("predicted").alias("mean_predicted"),
        F.greatest(F.max("actual"), F.max("predicted")).alias("max_value"),
        F.count(F.lit(1)).alias("n_rows"))


def prediction_scatter(table: DataFrame, bins: int = 20) -> DataFrame:
    """2-D histogram of test actual against predicted per run over ``bins`` equal bins."""
    rows = _scored(table).where(F.col("split") == "test")
    rng = rows.groupBy("run_id").agg(F.min(F.least("actual", "predicted")).alias("_lo"),
                                     F.max(F.greatest("actual", "predicted")).alias("_hi"))
    j = rows.join(rng, "run_id")

    def bin_of(x):
        width = F.col("_hi") - F.col("_lo")
        b = F.floor((F.col(x) - F.col("_lo")) / F.when(width > 0, width) * bins)
        return F.when(width > 0, F.least(b, F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")

    return j.groupBy("run_id", bin_of("actual").alias("actual_bin"),
                     bin_of("predicted").alias("predicted_bin")).agg(F.count(F.lit(1)).alias("n_rows"))


def skill_vs_persistence(table: DataFrame, lag_hours: int = 3) -> DataFrame:
    """RMSE of each run against repeating the station's actual value of ``lag_hours`` earlier."""
    prev = (table.where(F.col("actual").isNotNull())
            .groupBy("run_id", "station_id", F.timestamp_add("HOUR", F.lit(lag_hours), F.col("ts")).alias("ts"))
            .agg(F.avg("actual").alias("_prev")))
    rows = _scored(table).join(prev, ["run_id", "station_id", "ts"])
    s = rows.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("n_rows"), rmse("actual", "predicted").alias("rmse"),
        rmse("actual", "_prev").alias("rmse_persistence"))
    return s.withColumn("skill", F.when(F.col("rmse_persistence") != 0,
                                        1 - F.col("rmse") / F.col("rmse_persistence")))


def adaboost_round(preds: DataFrame, learning_rate: float = 1.0) -> DataFrame:
    """One AdaBoost.R2 round (square loss) over each run's stored train predictions.

    Per-run quantities (largest error, average loss, weight normaliser) are
    grouped aggregates joined back, so a run of any size is pre-aggregated in
    every task rather than held by one.
    """
    rows = (preds.distinct()
            .where((F.col("split") == "train") & F.col("actual_scaled").isNotNull()
                   & F.col("predicted_scaled").isNotNull())
            .select("pred_id", "run_id",
                    F.abs(F.col("actual_scaled") - F.col("predicted_scaled")).alias("_err")))
    per_run = rows.groupBy("run_id").agg(F.max("_err").alias("_max"), F.count(F.lit(1)).alias("_n"))
    rows = rows.join(per_run, "run_id").withColumn(
        "loss", F.when(F.col("_max") > 0, F.pow(F.col("_err") / F.col("_max"), 2)).otherwise(F.lit(0.0)))
    avg = rows.groupBy("run_id").agg(F.avg("loss").alias("avg_loss"))
    rows = rows.join(avg, "run_id")
    go = (F.col("avg_loss") > 0) & (F.col("avg_loss") < 0.5)
    beta = F.col("avg_loss") / (1 - F.col("avg_loss"))
    rows = rows.withColumn("_u", F.when(go, F.pow(beta, (1 - F.col("loss")) * learning_rate))
                           .otherwise(F.lit(1.0)) / F.col("_n"))
    z = rows.groupBy("run_id").agg(F.sum("_u").alias("_z"))
    return (rows.join(z, "run_id")
            .select("pred_id", "run_id", "loss", "avg_loss",
                    F.when(go, learning_rate * F.log(1 / beta)).alias("vote"),
                    (F.col("_u") / F.col("_z")).alias("weight")))


def late_arrival_report(readings: DataFrame) -> DataFrame:
    r = readings.select("reading_id", "station_id", "ts", "ingested_at").distinct()
    delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("ingested_at"))
    return r.groupBy("station_id", day_start("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > MICROS_PER_HOUR).alias("n_late_1h"),
        F.count_if(delay > 48 * MICROS_PER_HOUR).alias("n_late_48h"),
        F.floor(F.max(delay) / 1_000_000).cast("long").alias("max_delay_s"))


def station_coverage(table: DataFrame, stations: DataFrame, channels: list[str]) -> DataFrame:
    complete = F.lit(True)
    for c in channels:
        complete = complete & F.col(c).isNotNull()
    m = table.groupBy("station_id", month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.count_if(complete).alias("n_complete"),
        F.count("BC").alias("n_bc"))
    return (m.join(stations.select("station_id", "station_kind", "city"), "station_id", "left")
            .select("station_id", "month", "station_kind", "city", "n_hours", "n_complete", "n_bc"))


def station_health(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Per station and day of raw readings: how healthy the instruments look.

    Counts each reading once; reports channels reporting (canonical names),
    the share of negative and of missing (null or NaN) values, corrections
    (extra versions of a sensor and timestamp) and rows with channel text no
    rule knows. All grouped aggregates, pre-aggregated per task.
    """
    from sootcast.functions.values import channel_key
    from sootcast.operators.ingest import rule_names
    from sootcast.operators.lookup import lookup_side

    names = lookup_side(rule_names(rules).select("channel_key", "canonical"), bounded_by=rules)
    needed = readings.select("reading_id", "station_id", "sensor_id", "channel", "ts", "value")
    r = (needed.distinct().withColumn("channel_key", channel_key("channel"))
         .join(names, "channel_key", "left"))
    v = F.col("value")
    missing = v.isNull() | F.isnan(v)
    return r.groupBy("station_id", day_start("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("canonical").alias("n_channels"),
        F.avg(F.when(~missing, (v < 0).cast("double")).otherwise(F.lit(0.0))).alias("share_negative"),
        F.avg(missing.cast("double")).alias("share_missing"),
        (F.count(F.lit(1)) - F.count_distinct("sensor_id", "ts")).alias("n_corrections"),
        F.count_if(F.col("canonical").isNull()).alias("n_unknown_channel"))
