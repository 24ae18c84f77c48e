"""Support-vector models against an exact small solver, in blocks, trials and after a stop."""

from __future__ import annotations

import datetime as dt
import tempfile
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from sootcast.models import kernel
from sootcast.plans import search
from sootcast.plans.prepare import assemble_features

FEATURE_ROWS = "station_id long, ts timestamp_ntz, split string, label double, features array<double>"


def _solved(X, y, Z, C, gamma, epsilon, steps=1500):
    """Predictions for ``Z`` of the dual problem, solved on the whole kernel by alternating directions."""
    n = len(y)
    K = kernel.similarity(X, X, gamma)
    system = np.block([[K + np.eye(n), np.ones((n, 1))], [np.ones((1, n)), np.zeros((1, 1))]])
    inverse, z, u = np.linalg.inv(system), np.zeros(n), np.zeros(n)
    for _ in range(steps):
        found = inverse @ np.append(y + z - u, 0)
        v = found[:n] + u
        z = np.clip(np.sign(v) * np.maximum(np.abs(v) - epsilon, 0), -C, C)
        u = v - z
    return kernel.similarity(Z, X, gamma) @ z + found[n]


def _exact(*problem):
    """The same in a process of its own: NumPy's threads can stall in one that has started a JVM."""
    with ProcessPoolExecutor(1, mp_context=get_context("spawn")) as pool:
        return pool.submit(_solved, *problem).result(timeout=120)


def _station(number, n, seed):
    """Hours of one station, two thirds of them for training, with a curved signal."""
    rng = np.random.default_rng(seed)
    X = rng.standard_normal((n, 3))
    y = np.sin(2 * X[:, 0]) + 0.5 * X[:, 1] * X[:, 2] + 0.3 * rng.standard_normal(n)
    train = np.arange(n) < 2 * n // 3
    start = dt.datetime(2018, 11, 1)
    rows = [(number, start + dt.timedelta(hours=i), "train" if train[i] else "val", float(y[i]), X[i].tolist()) for i in range(n)]
    return X, y, train, rows


def _rmse(a, b):
    return float(np.sqrt(np.mean((a - b) ** 2)))


def test_models_come_near_an_exact_solver_at_several_sizes(spark):
    stations = {k: _station(k, n, k) for k, n in enumerate((90, 600, 3000), 1)}
    rows = spark.createDataFrame([r for s in stations.values() for r in s[3]], FEATURE_ROWS)
    got = kernel.fit_score(rows, [(1.0, 0.1, 0.1)], tempfile.mkdtemp(prefix="sootcast-")).orderBy("ts").toPandas()
    assert len(got) == 3690
    for k, (X, y, train, _) in stations.items():
        exact = _exact(X[train], y[train], X[~train], 1.0, 0.1, 0.1)
        found = got[(got.station_id == k) & (got.split == "val")].prediction.to_numpy()
        assert _rmse(found, y[~train]) <= 1.05 * _rmse(exact, y[~train])
        if train.sum() <= 256:
            assert np.abs(found - exact).max() < 0.05


def test_trials_share_their_passes_and_a_stopped_search_goes_on(spark):
    X, y, train, rows = _station(1, 240, 7)
    df, root = spark.createDataFrame(rows, FEATURE_ROWS), tempfile.mkdtemp(prefix="sootcast-")
    grid = search.tube_grid([0.01, 1.0, 100.0], [0.1, 10.0], [0.1, 0.4])
    kernel.fit_score(df, grid, root, most_rounds=2).count()
    kept = {f: f.stat().st_mtime_ns for f in Path(root).rglob("*.parquet")}
    scored = kernel.fit_score(df, grid, root).persist()
    assert kept and all(f.stat().st_mtime_ns == t for f, t in kept.items())
    assert len(list(Path(root).glob("round=*"))) <= 30
    for trial in (1, 6, 12):
        found = scored.where((F.col("trial") == trial) & (F.col("split") == "val")).orderBy("ts").toPandas().prediction
        exact = _exact(X[train], y[train], X[~train], *grid[trial - 1])
        assert _rmse(found, y[~train]) == pytest.approx(_rmse(exact, y[~train]), rel=0.05)
    report = search.ranked_trials(scored, grid).orderBy("rank").toPandas()
    assert sorted(report.trial_id) == list(range(1, 13)) and list(report["rank"]) == list(range(1, 13))
    assert report.rmse_val.is_monotonic_increasing
    assert dict(report.set_index("trial_id").params[6]) == {"C": "1.0", "gamma": "0.1", "epsilon": "0.4"}


def test_equal_rows_and_constant_features_do_no_harm(spark):
    start = dt.datetime(2019, 12, 31)
    rows = [(1, start + dt.timedelta(hours=i), "train" if i < 40 else "val", 1.0, [0.0, 2.0]) for i in range(60)]
    got = kernel.fit_score(spark.createDataFrame(rows, FEATURE_ROWS), [(1.0, 0.1, 0.1)], tempfile.mkdtemp(prefix="sootcast-")).toPandas()
    assert len(got) == 60 and np.abs(got.prediction - 1.0).max() <= 0.11
    none = spark.createDataFrame([], FEATURE_ROWS)
    assert kernel.fit_score(none, [(1.0, 0.1, 0.1)], tempfile.mkdtemp(prefix="sootcast-")).count() == 0


def test_one_stations_rows_are_those_among_all(spark, sf001):
    """Only its sensors' readings are aggregated."""
    every = assemble_features(spark, sf001).where("station_id = 100002")
    alone = assemble_features(spark, sf001, station=100002)
    columns = ["ts", "split", "label", "features"]
    want, got = (df.select(columns).orderBy("ts").toPandas() for df in (every, alone))
    assert len(want) and want[["ts", "split"]].equals(got[["ts", "split"]])
    assert np.allclose(np.stack(want.features), np.stack(got.features)) and np.allclose(want.label, got.label)
