"""Jobs that leave tables behind: predictions, run reports, search results, experiments.

Stored tables live under the session's shared checkpoint folder (or a path
given by the caller). Rewrites replace only what they own: predictions by run
partition, reports and search results by key, experiments by committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sootcast.channels import DEFAULT_CHANNELS
from sootcast.operators import results, scaling
from sootcast.operators.sequences import time_sequences
from sootcast.plans.prepare import split_rows
from sootcast.session import kept_folder, workspace
from sootcast.sources.store import commit_version, latest_version, upsert_rows
from sootcast.sources.tables import Tables

PARAM_FIELDS = ["C", "gamma", "epsilon", "n_estimators", "max_depth", "kernel", "loss"]
RUN_SETTINGS = ["lookback", "horizon", "hidden_layers", "hidden_nodes", "learning_rate"]


def write_predictions(spark: SparkSession, data_dir: str, out_path: str | None = None,
                      runs: list[int] | None = None) -> DataFrame:
    """Write predictions in physical and scaled units, one folder per run.

    Only the runs being written are replaced (dynamic partition overwrite);
    ``runs`` limits the rewrite to those runs.
    """
    t = Tables(spark, data_dir)
    table = results.prediction_table(t.run_predictions, t.runs)
    if runs:
        table = table.where(F.col("run_id").isin([int(r) for r in runs]))
    out_path = out_path or workspace(spark, data_dir, "predictions")
    # a rebalanced shuffle splits the rows of a large run over several tasks
    (table.hint("rebalance", "run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(out_path))
    stored = spark.read.parquet(out_path)
    return stored.select("pred_id", F.col("run_id").cast("long").alias("run_id"), "station_id", "ts",
                         "split", "actual_scaled", "actual", "predicted_scaled", "predicted")


def run_report(table: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run: its description and train, validation and test scores."""
    scores = results.run_scores(table)
    return (runs.join(scores, "run_id", "left")
            .select("run_id", "family", "station_id", "scaler", "lookback", "horizon",
                    F.array_join("predictors", ",").alias("predictors"),
                    "rmse_train", "r2_train", "rmse_val", "r2_val", "rmse_test", "r2_test"))


def append_metrics(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Append every run's report row to the run report, replacing rows of runs already there.

    The report keeps the rows of runs that the folder no longer holds; returned are those it holds now.
    """
    t = Tables(spark, data_dir)
    report = run_report(results.prediction_table(t.run_predictions, t.runs), t.runs)
    stored = upsert_rows(spark, report, out_path or report_path(spark, data_dir), ["run_id"])
    return stored.join(t.runs.select("run_id"), "run_id", "left_semi")


def report_path(spark: SparkSession, data_dir: str) -> str:
    """Where the folder's run report is kept."""
    return kept_folder(spark, data_dir, "run_report")


def params_map(runs: DataFrame) -> DataFrame:
    """Hyperparameters of every run as a name-to-text map of its non-null settings."""
    entries = ([F.struct(F.lit(f).alias("k"), F.col(f"params.{f}").cast("string").alias("v"))
                for f in PARAM_FIELDS]
               + [F.struct(F.lit(f).alias("k"), F.col(f).cast("string").alias("v"))
                  for f in RUN_SETTINGS])
    kept = F.filter(F.array(*entries), lambda e: e["v"].isNotNull())
    return runs.select("run_id", "family", F.map_from_entries(kept).alias("params"))


def write_search_results(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One row per trial with scores and hyperparameters, written as a table and as JSON text."""
    t = Tables(spark, data_dir)
    scores = results.run_scores(results.prediction_table(t.run_predictions, t.runs))
    rows = (params_map(t.runs).join(scores, "run_id", "left")
            .select("run_id", "family", "rmse_train", "r2_train", "rmse_val", "r2_val", "params"))
    out_path = out_path or workspace(spark, data_dir, "search_results")
    rows.write.mode("overwrite").parquet(f"{out_path}/table")
    (rows.withColumn("params", F.to_json("params"))
     .write.mode("overwrite").option("header", "true").csv(f"{out_path}/text"))
    return spark.read.parquet(f"{out_path}/table")


def write_experiment(spark: SparkSession, data_dir: str, out_root: str | None = None,
                     length: int = 6, horizon: int = 0) -> DataFrame:
    """Prepare and save one experiment's model input as one atomically committed version.

    Writes the scaled rows partitioned by split, the scaler table and the
    lookback windows, commits them together, and returns per station and split
    the counts read back from the committed version.
    """
    channels = DEFAULT_CHANNELS
    labelled = split_rows(spark, data_dir, channels).checkpoint()
    scaled = scaling.scale_splits(labelled, channels, "standard").select(
        "station_id", "ts", "split", *channels)
    scaler = scaling.fit_scaler(labelled, channels, "standard")
    windows = time_sequences(scaled, length, horizon)
    root = out_root or workspace(spark, data_dir, "experiment")
    commit_version(spark, root, {"scaled": (scaled, ["split"]), "scaler": (scaler, None),
                                 "sequences": (windows, None)})
    base = latest_version(spark, root)
    s = spark.read.parquet(f"{base}/scaled")
    n_rows = s.groupBy("station_id", "split").agg(F.count(F.lit(1)).alias("n_rows"))
    n_win = (spark.read.parquet(f"{base}/sequences").groupBy("station_id", "split")
             .agg(F.count(F.lit(1)).alias("n_windows")))
    n_sc = spark.read.parquet(f"{base}/scaler").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_scaler_rows"))
    return (n_rows.join(n_win, ["station_id", "split"], "left").join(n_sc, "station_id", "left")
            .select("station_id", "split", "n_rows",
                    F.coalesce("n_windows", F.lit(0)).cast("long").alias("n_windows"),
                    F.coalesce("n_scaler_rows", F.lit(0)).cast("long").alias("n_scaler_rows")))
