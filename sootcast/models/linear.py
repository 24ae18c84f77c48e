"""Ordinary least squares per station, fitted from aggregated moments.

Training rows stay on the executors: Spark sums the cross products of the
features per station (pre-aggregated in every task), and only those sums, one
row per station, reach a small grouped step that solves the centred normal
equations. Scoring is a column expression joined to the coefficient table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sootcast.session import ship_package
from sootcast.sources.store import load_run, save_run

COEF_SCHEMA = "station_id long, n_train long, intercept double, coefficients array<double>"


def moments(train: DataFrame, n_features: int, key: str | list[str] = "station_id") -> DataFrame:
    """Count, sums, and cross-product sums of features and label per station (or per ``key``)."""
    x = [F.element_at("features", i + 1) for i in range(n_features)]
    y = F.col("label")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs.append(F.array(*[F.sum(xi) for xi in x]).alias("sx"))
    aggs.append(F.array(*[F.sum(xi * y) for xi in x]).alias("sxy"))
    aggs.append(F.array(*[F.sum(x[i] * x[j]) for i in range(n_features)
                          for j in range(n_features)]).alias("sxx"))
    return train.groupBy(*([key] if isinstance(key, str) else key)).agg(*aggs)


def solve_moments(m: pd.DataFrame, rel_tol: float = 1e-10) -> pd.DataFrame:
    """Coefficients from one station's moments; empty when predictors are collinear."""
    out = []
    for _, r in m.iterrows():
        n = float(r["n"])
        sx, sxy = np.asarray(r["sx"], float), np.asarray(r["sxy"], float)
        k = len(sx)
        sxx = np.asarray(r["sxx"], float).reshape(k, k)
        mx, my = sx / n, float(r["sy"]) / n
        cxx = sxx - n * np.outer(mx, mx)
        cxy = sxy - n * mx * my
        eig = np.linalg.eigvalsh(cxx)
        if n <= k or eig.min() <= rel_tol * max(eig.max(), 1e-300):
            continue
        b = np.linalg.solve(cxx, cxy)
        out.append((int(r["station_id"]), int(n), float(my - mx @ b), b.tolist()))
    return pd.DataFrame(out, columns=["station_id", "n_train", "intercept", "coefficients"])


def fit(rows: DataFrame, n_features: int, min_train_rows: int = 200,
        extra_keys: list[str] | None = None) -> DataFrame:
    """Coefficient table ``(station_id, n_train, intercept, coefficients)`` from train rows.

    ``extra_keys`` fit one model per station and value of those columns (which
    then lead the table, after ``station_id``).
    """
    extra = list(extra_keys or [])
    train = rows.where((F.col("split") == "train") & F.col("label").isNotNull())
    ship_package(rows.sparkSession)
    m = moments(train, n_features, ["station_id", *extra]).where(F.col("n") >= min_train_rows)
    if not extra:
        return m.groupBy("station_id").applyInPandas(lambda pdf: solve_moments(pdf), COEF_SCHEMA)
    types = dict(m.dtypes)
    schema = ", ".join(["station_id long", *[f"{k} {types[k]}" for k in extra]] + COEF_SCHEMA.split(", ")[1:])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = solve_moments(pdf)
        for k in extra:
            out[k] = pdf[k].iloc[0]
        return out[["station_id", *extra, "n_train", "intercept", "coefficients"]]

    return m.groupBy("station_id", *extra).applyInPandas(solve, schema)


def predict(rows: DataFrame, coef: DataFrame, extra_keys: list[str] | None = None,
            carry: tuple[str, ...] = ()) -> DataFrame:
    """``intercept + coefficients . features`` for rows of stations with a model.

    ``carry`` names coefficient-table columns (such as ``n_train``) kept on the rows.
    """
    keys = ["station_id", *(extra_keys or [])]
    dot = F.aggregate(F.zip_with("features", "coefficients", lambda a, b: a * b),
                      F.col("intercept"), lambda acc, v: acc + v)
    return (rows.join(coef.select(*keys, *carry, "intercept", "coefficients"), keys)
            .withColumn("prediction", dot).drop("intercept", "coefficients"))


def save(coef: DataFrame, path: str, run_id: int) -> None:
    """Store the coefficient table of one run (replacing only that run's folder)."""
    save_run(coef, path, run_id)


def load(spark: SparkSession, path: str, run_id: int) -> DataFrame:
    """The coefficient table of one run."""
    return load_run(spark, path, run_id)
