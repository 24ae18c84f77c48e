"""Streams that fail in the middle of a batch and start again lose and double nothing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import duck
from sootcast.functions.timeexpr import ntz
from sootcast.sources.tables import SCHEMAS, Tables
from sootcast.streaming import upserts
from sootcast.streaming.estimates import run_estimate_stream, station_models
from sootcast.streaming.hourly import STREAMED_HOURS_SQL, run_hourly_stream
from sootcast.streaming.losses import STREAMED_LOSSES_SQL, run_loss_stream


def _run_with_failure(monkeypatch, parts, folder, run):
    """Stream ``parts`` one after the other; the second one's batch fails once after it was written."""
    write, calls = upserts.upsert_rows, []

    def failing(*args, **kwargs):
        write(*args, **kwargs)
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("executor lost")

    monkeypatch.setattr(upserts, "upsert_rows", failing)
    parts[0].write.parquet(f"{folder}/part=0")
    run()
    parts[1].write.parquet(f"{folder}/part=1")
    with pytest.raises(StreamingQueryException):
        run()
    return run()


def test_hourly_means_after_a_failure(spark, sf0001, tmp_path, monkeypatch):
    t = Tables(spark, sf0001)
    rules, cut = t.channel_rules, ntz("2019-01-01 00:00:00")
    parts = [t.readings.where(F.col("ingested_at") < cut), t.readings.where(F.col("ingested_at") >= cut)]
    hours = _run_with_failure(monkeypatch, parts, f"{tmp_path}/in", lambda: run_hourly_stream(
        spark, f"{tmp_path}/in", rules, f"{tmp_path}/table", f"{tmp_path}/checkpoint", SCHEMAS["readings"]))
    assert assert_same_rows(hours, duck(sf0001), STREAMED_HOURS_SQL, ["station_id", "channel", "ts"]) > 0


def test_losses_after_a_failure(spark, sf0001, tmp_path, monkeypatch):
    log = Tables(spark, sf0001).epoch_log
    parts = [log.where("log_id % 2 = 0"), log.where("log_id % 2 = 1")]  # out of order: restarts' rows may come first
    losses = _run_with_failure(monkeypatch, parts, f"{tmp_path}/in", lambda: run_loss_stream(
        spark, f"{tmp_path}/in", SCHEMAS["epoch_log"], f"{tmp_path}/table", f"{tmp_path}/checkpoint"))
    assert assert_same_rows(losses, duck(sf0001), STREAMED_LOSSES_SQL, ["run_id", "epoch"]) > 0


def test_estimates_follow_revisions(spark, tmp_path, monkeypatch):
    """Made-up hours of two stations, of which one has too few rows for a model."""
    rng = np.random.default_rng(5)
    old = pd.DataFrame({"station_id": [1] * 300 + [2] * 10, "x": rng.normal(1e6, 50, 310)})
    old["y"] = 3 + 0.5 * old.x + rng.normal(0, 0.1, 310)
    slope, intercept = np.polyfit(old.x[:300] - 1e6, old.y[:300], 1)
    models = station_models(spark.createDataFrame(old), "y", ["x"]).checkpoint()
    rows = lambda *found: spark.createDataFrame(
        [(i, s, h, x, y) for i, s, h, x, y in found], "row_id long, station_id long, h int, x double, y double").select(
        "row_id", "station_id", F.timestamp_add("HOUR", F.col("h"), ntz("2019-01-01 00:00:00")).alias("ts"), "x", "y")
    first = rows((1, 1, 0, 1e6, 2.0), (2, 1, 1, 1e6 + 9, None), (5, 1, 2, 1e6, 1.0), (3, 2, 0, 1e6, float("nan")))
    second = rows((4, 1, 0, 1e6 + 4, 7.0), (1, 1, 0, 1e6, 2.0), (0, 1, 2, 5.0, 5.0), (6, 1, 3, float("nan"), 1.0))

    def run():
        stream = spark.readStream.schema(first.schema).parquet(f"{tmp_path}/in")
        return run_estimate_stream(stream, models, "y", ["x"], f"{tmp_path}/table", f"{tmp_path}/checkpoint")

    got = {(r.station_id, r.ts.hour): (r.row_id, r.y, r.estimate, r.n_versions) for r in _run_with_failure(monkeypatch, [first, second], f"{tmp_path}/in", run).collect()}
    at = lambda shift: pytest.approx(intercept + slope * shift, rel=1e-9)
    assert got == {(1, 0): (4, 7.0, at(4), 2), (1, 1): (2, None, at(9), 1), (1, 2): (5, 1.0, at(0), 2), (1, 3): (6, 1.0, None, 1), (2, 0): (3, None, None, 1)}
