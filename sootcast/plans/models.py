"""Per-station model jobs: fit on a station's train rows, score all its rows.

Every job starts from the tabular model input (standardised target as
``label``, ordered predictors as ``features``) and returns
``(station_id, ts, split, label, prediction)`` in scaled units, one row per
input row of each station with enough train rows. A ``ModelInput`` chooses target,
predictors, scaler and split months.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sootcast.channels import DEFAULT_PREDICTORS, DEFAULT_TARGET
from sootcast.functions.metrics import r2, rmse
from sootcast.models import boosting, kernel, linear, trees
from sootcast.models.trees import RESULT_COLUMNS
from sootcast.operators import scaling
from sootcast.plans.prepare import assemble_features, split_rows
from sootcast.session import kept_folder, shared_dir, workspace
from sootcast.sources.store import load_run, save_run, table_exists, upsert_rows

MIN_TRAIN_ROWS = 200


@dataclass(frozen=True)
class ModelInput:
    """What the models of a job learn: a target from predictors, ``standard`` or ``minmax`` scaled, over calendar splits."""

    target: str = DEFAULT_TARGET
    predictors: tuple[str, ...] = tuple(DEFAULT_PREDICTORS)
    scaler: str = "standard"
    train_months: int = 12
    val_months: int = 6

    @property
    def channels(self) -> list[str]:
        return [self.target, *self.predictors]

    @property
    def tag(self) -> str:
        """A short name of these settings, for folders of stored results."""
        return hashlib.sha1(repr(self).encode()).hexdigest()[:10]


USUAL_INPUT = ModelInput()


def model_rows(spark: SparkSession, data_dir: str, source: ModelInput = USUAL_INPUT, station: int | None = None) -> DataFrame:
    """The tabular model input of one station or all, materialised once in the shared checkpoint folder.

    Fitting and scoring both read it, so the ingest and preparation plan runs
    once per job, and a lost executor recomputes nothing upstream of it.
    """
    shared_dir(spark)
    return assemble_features(spark, data_dir, source.target, list(source.predictors), source.scaler,
                             source.train_months, source.val_months, station).checkpoint()


def linear_proxy(spark: SparkSession, data_dir: str, source: ModelInput = USUAL_INPUT) -> DataFrame:
    """Ordinary least squares with intercept per station, fitted on its train rows."""
    rows = model_rows(spark, data_dir, source)
    coef = linear.fit(rows, len(source.predictors), MIN_TRAIN_ROWS)
    return linear.predict(rows, coef).select(*RESULT_COLUMNS)


SKILL_HORIZONS = list(range(7))


def horizon_skill(rows: DataFrame, horizons: list[int], n_features: int,
                  min_train_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Test error of a per-station linear proxy that predicts the target ``h`` hours ahead.

    For horizon ``h`` the features of hour ``ts`` predict the label of hour
    ``ts + h`` (both hours in the same split, so no pair straddles the
    train/test boundary). Label rows are replicated once per horizon with
    ``explode`` and meet their feature rows in one shuffle join on the
    station-hour key; each (station, horizon) is then fitted from aggregated
    moments and scored on its test pairs. ``persistence_rmse`` is the error of
    carrying the label of hour ``ts`` forward, the baseline a forecast must beat.
    """
    labels = (rows.select("station_id", F.col("ts").alias("label_ts"), F.col("split").alias("label_split"),
                          "label")
              .withColumn("horizon", F.explode(F.array(*[F.lit(int(h)) for h in horizons])))
              .withColumn("ts", F.timestamp_add("HOUR", -F.col("horizon"), F.col("label_ts"))))
    pairs = (rows.select("station_id", "ts", "split", "features", F.col("label").alias("label_now"))
             .join(labels, ["station_id", "ts"])
             .where(F.col("split") == F.col("label_split"))
             .drop("label_split", "label_ts"))
    coef = linear.fit(pairs, n_features, min_train_rows, extra_keys=["horizon"])
    test = linear.predict(pairs.where(F.col("split") == "test"), coef, extra_keys=["horizon"],
                          carry=("n_train",))
    return (test.groupBy("station_id", "horizon")
            .agg(F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
                 rmse("label", "prediction").alias("rmse"),
                 r2("label", "prediction").alias("r2"),
                 rmse("label", "label_now").alias("persistence_rmse"))
            .select("station_id", "horizon", "n_train", "n_test", "rmse", "r2", "persistence_rmse"))


def forecast_horizon_skill(spark: SparkSession, data_dir: str, horizons: list[int] | None = None,
                           source: ModelInput = USUAL_INPUT) -> DataFrame:
    """Per station, how the linear proxy's test error grows with the forecast horizon (0 to 6 hours)."""
    return horizon_skill(model_rows(spark, data_dir, source), horizons or SKILL_HORIZONS, len(source.predictors))


def tree_proxy(spark: SparkSession, data_dir: str, max_depth: int = 5, min_leaf: int = 1,
               source: ModelInput = USUAL_INPUT) -> DataFrame:
    """One squared-error regression tree per station."""
    return trees.fit_score(model_rows(spark, data_dir, source), max_depth, min_leaf, MIN_TRAIN_ROWS)


def forest_proxy(spark: SparkSession, data_dir: str, n_trees: int = 100, max_depth: int = 10,
                 min_leaf: int = 2, sample_share: float = 1.0, seed: int = 92,
                 source: ModelInput = USUAL_INPUT, feature_share: float = 1.0) -> DataFrame:
    """Bootstrap random forest of squared-error trees per station, whose nodes try a share of the features."""
    return trees.fit_score(model_rows(spark, data_dir, source), max_depth, min_leaf, MIN_TRAIN_ROWS,
                           trees.bootstrap_weight(sample_share, seed), n_trees, feature_share, seed)


def adaboost_tree(spark: SparkSession, data_dir: str, rounds: int = 50, rate: float = 0.1, loss: str = "square", max_depth: int = 5,
                  source: ModelInput = USUAL_INPUT, state_root: str | None = None) -> DataFrame:
    """Boosted regression trees per station by AdaBoost.R2, with weighted-median prediction."""
    root = state_root or workspace(spark, data_dir, f"boosting-{source.tag}-{rate}-{loss}-{max_depth}")
    return boosting.boosted_trees(model_rows(spark, data_dir, source), root, rounds, rate, loss, max_depth, MIN_TRAIN_ROWS)


def svr_proxy(spark: SparkSession, data_dir: str, penalty: float = 1.0, gamma: float = 0.1, epsilon: float = 0.1,
              source: ModelInput = USUAL_INPUT, state_root: str | None = None) -> DataFrame:
    """Support-vector regression with a Gaussian kernel per station; a stopped fit goes on after its last complete round."""
    root = state_root or workspace(spark, data_dir, f"svr-{source.tag}-{penalty}-{gamma}-{epsilon}")
    rows = trees.eligible(model_rows(spark, data_dir, source), MIN_TRAIN_ROWS)
    return kernel.fit_score(rows, [(penalty, gamma, epsilon)], root).select(*RESULT_COLUMNS)


def physical_scores(scored: DataFrame, scaler: DataFrame, count_name: str = "n_rows") -> DataFrame:
    """RMSE in physical units and R2 per station and split."""
    j = scored.join(scaler, "station_id")
    actual = F.col("label") * F.col("_sc") + F.col("_off")
    pred = F.col("prediction") * F.col("_sc") + F.col("_off")
    return j.groupBy("station_id", "split").agg(
        F.count(F.lit(1)).alias(count_name), rmse(actual, pred).alias("rmse"),
        r2(F.col("label"), F.col("prediction")).alias("r2"))


def evaluate_holdout(spark: SparkSession, data_dir: str, reload: bool = False,
                     run_id: int = 1, source: ModelInput = USUAL_INPUT) -> DataFrame:
    """Fit the linear proxy on train only (or reload it), score, write results.

    Saves the model by run id with the scaler it was fitted on, writes the test
    predictions, appends per-split metrics to the run report and returns them. A
    reloaded model scores the folder's rows as they are now, also new ones, by its own
    scaler; on unchanged rows the results are identical.
    """
    root = kept_folder(spark, data_dir, f"holdout-{source.tag}")
    labelled = split_rows(spark, data_dir, source.channels, source.train_months, source.val_months).where("split <> 'unassigned'").checkpoint()
    if not reload:
        fitted = scaling.fit_scaler(labelled, source.channels, source.scaler).checkpoint()
        rows = scaling.assemble_features(scaling.apply_scaler(labelled, fitted, source.channels), source.target, list(source.predictors))
        linear.save(linear.fit(rows, len(source.predictors), MIN_TRAIN_ROWS), f"{root}/models", run_id)
        save_run(fitted, f"{root}/scalers", run_id)
    if not table_exists(spark, f"{root}/models") or (coef := linear.load(spark, f"{root}/models", run_id)).isEmpty():
        raise ValueError(f"no stored model of run {run_id} under {root}/models")
    table = load_run(spark, f"{root}/scalers", run_id)
    rows = scaling.assemble_features(scaling.apply_scaler(labelled, table, source.channels), source.target, list(source.predictors))
    scored = linear.predict(rows, coef).select(*RESULT_COLUMNS)
    scaler = table.where(F.col("channel") == source.target).select("station_id", F.col("offset").alias("_off"), F.col("scale").alias("_sc"))
    test = (scored.where(F.col("split") == "test").join(scaler, "station_id")
            .select("station_id", "ts", "label", "prediction",
                    (F.col("label") * F.col("_sc") + F.col("_off")).alias("actual_phys"),
                    (F.col("prediction") * F.col("_sc") + F.col("_off")).alias("predicted_phys"))
            .withColumn("run_id", F.lit(int(run_id)).cast("long")))
    (test.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id")
     .parquet(f"{root}/test_predictions"))
    metrics = physical_scores(scored, scaler).where(F.col("split").isin("train", "val", "test"))
    report = metrics.withColumn("run_id", F.lit(int(run_id)).cast("long"))
    stored = upsert_rows(spark, report, f"{root}/report", ["run_id", "station_id", "split"])
    return stored.where(F.col("run_id") == run_id).select("station_id", "split", "n_rows", "rmse", "r2")


def model_roundtrip(spark: SparkSession, data_dir: str, run_id: int = 1, source: ModelInput = USUAL_INPUT) -> DataFrame:
    """Save per-station linear models, reload them by run id and compare scores row by row."""
    rows = model_rows(spark, data_dir, source)
    path = f"{workspace(spark, data_dir, f'roundtrip-{source.tag}')}/models"
    coef = linear.fit(rows, len(source.predictors), MIN_TRAIN_ROWS).checkpoint()
    before = linear.predict(rows, coef)
    linear.save(coef, path, run_id)
    after = linear.predict(rows, linear.load(spark, path, run_id))
    j = (before.select("station_id", "ts", F.col("prediction").alias("_p0"))
         .join(after.select("station_id", "ts", F.col("prediction").alias("_p1")), ["station_id", "ts"], "full"))
    return j.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.max(F.coalesce(F.abs(F.col("_p0") - F.col("_p1")), F.lit(float("inf")))).alias("max_abs_diff"))
