"""Boosted trees and the network forest: plain versions, restarts and stored models."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from sootcast.models import  trees
from test_models import _plain_tree


def _plain_boosting(X, y, train, rounds, rate, depth, shape):
    """AdaBoost.R2 with weighted trees, prediction by weighted median."""
    w, found, votes = np.where(train, 1.0, 0.0), [], []
    for _ in range(rounds):
        p = _plain_tree(X, y, w, depth, 1)
        e = np.where(train, np.abs(y - p), 0)
        loss = shape(e / e.max())
        mean = (w * loss).sum() / w.sum()
        found.append(p)
        if mean >= 0.5:
            votes.append(0.0)
            break
        beta = mean / (1 - mean)
        votes.append(rate * np.log(1 / beta))
        w = w * beta ** ((1 - loss) * rate)
        w /= w.sum()
    found, votes = np.array(found), np.array(votes)
    order = np.argsort(found, axis=0, kind="stable")
    reached = np.cumsum(votes[order], axis=0) >= votes.sum() / 2
    return np.take_along_axis(found, order, axis=0)[reached.argmax(axis=0), np.arange(len(y))]


def _rows(spark, n=120):
    rng = np.random.default_rng(5)
    X = rng.integers(0, 12, (n, 2)).astype(float)
    y = np.sin(X[:, 0]) + 0.3 * X[:, 1] + 0.2 * rng.standard_normal(n)
    train = np.arange(n) < 0.7 * n
    start = dt.datetime(2018, 1, 1)
    table = [(1, start + dt.timedelta(hours=i), "train" if train[i] else "test", float(y[i]), X[i].tolist()) for i in range(n)]
    return X, y, train, spark.createDataFrame(table, "station_id long, ts timestamp_ntz, split string, label double, features array<double>")


def test_nodes_try_their_share_of_the_features(spark):
    tried = spark.range(3000).withColumn("features", F.array(*[F.lit(1.0)] * 6)).select(trees.tried_features(["id"], 0.5, 1).alias("f")).collect()
    assert all(len(set(r.f)) == 3 for r in tried)
    assert all(abs(sum(k in r.f for r in tried) - 1500) < 150 for k in range(6))
    _, _, _, rows = _rows(spark)
    assert trees.fit_score(rows, 3, min_train_rows=50, trees=4, weight=trees.bootstrap_weight(1.0, 1), feature_share=0.5).count() == 120


def test_a_level_of_a_forest_exchanges_rows_but_no_sums(spark):
    _, _, _, rows = _rows(spark)
    rows = rows.selectExpr("*", "explode(sequence(1, 5)) AS tree", "1.0D AS weight", "1L AS node", "true AS open").checkpoint()
    for _ in range(3):
        level = trees.next_level(rows, 1)
        assert "ENSURE_REQUIREMENTS" not in level._jdf.queryExecution().executedPlan().toString()
        rows = level.checkpoint()
    assert rows.count() == 600 and rows.select("node").distinct().count() > 4
