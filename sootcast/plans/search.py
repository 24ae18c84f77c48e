"""Hyperparameter search: every setting of a grid fitted in the same passes over the rows."""

from __future__ import annotations

import hashlib
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sootcast.functions.metrics import r2, rmse
from sootcast.models import kernel
from sootcast.plans.models import USUAL_INPUT, ModelInput, model_rows
from sootcast.session import workspace

DECADES = [1e-3, 1e-2, 1e-1, 1.0, 1e1, 1e2, 1e3]
TUBES = [0.1, 0.275, 0.45, 0.625, 0.8]


def tube_grid(penalties: list[float], widths: list[float], tubes: list[float]) -> list[tuple[float, float, float]]:
    """Every ``(C, gamma, epsilon)``, the last changing fastest."""
    return list(product(penalties, widths, tubes))


def ranked_trials(scored: DataFrame, grid: list[tuple[float, float, float]]) -> DataFrame:
    """Train and validation scores of each trial, ranked by validation error; equal errors by trial number.

    A trial without validation rows has null scores there and comes last.
    """
    params = F.create_map(*[v for k, name in enumerate(("C", "gamma", "epsilon")) for v in (F.lit(name), F.col("settings")[k].cast("string"))])
    trials = scored.sparkSession.createDataFrame([(k + 1, list(s)) for k, s in enumerate(grid)], "trial_id int, settings array<double>")
    of = lambda split, c: F.when(F.col("split") == split, F.col(c))
    sides = (scored.groupBy("trial", "split").agg(rmse("label", "prediction").alias("rmse"), r2("label", "prediction").alias("r2"))
             .groupBy(F.col("trial").alias("trial_id"))
             .agg(*[F.max(of(split, c)).alias(f"{c}_{split}") for split in ("train", "val") for c in ("rmse", "r2")]))
    place = F.row_number().over(Window.orderBy(F.col("rmse_val").asc_nulls_last(), "trial_id"))
    return (sides.join(trials, "trial_id").withColumn("rank", place)
            .select("trial_id", "rmse_train", "r2_train", "rmse_val", "r2_val", "rank", params.alias("params")))


def grid_search(spark: SparkSession, data_dir: str, station: int = 100001, penalties: list[float] | None = None,
                widths: list[float] | None = None, tubes: list[float] | None = None, source: ModelInput = USUAL_INPUT) -> DataFrame:
    """Fit support-vector regressions of a whole grid on one station's train rows and rank them.

    The report is written as a table and returned. A search that was stopped goes on
    after its last complete round.
    """
    grid = tube_grid(penalties or DECADES, widths or DECADES, tubes or TUBES)
    rows = model_rows(spark, data_dir, source, station)
    tag = hashlib.sha1(repr(grid).encode()).hexdigest()[:10]
    root = workspace(spark, data_dir, f"search-{source.tag}-{station}-{tag}")
    ranked_trials(kernel.fit_score(rows.where("split IN ('train', 'val')"), grid, f"{root}/models"), grid).write.mode("overwrite").parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")
