"""Plan shape: no row-at-a-time Python, nothing funnelled into one partition,
scans pruned to the columns used, and results independent of partitioning."""

from __future__ import annotations

import pytest

from sootcast.operators import sequences, splits
from sootcast.plans import ingest, prepare, reports, scoring

JOBS = [ingest.station_hourly, ingest.resample_mean, ingest.dedup_readings, ingest.quarantine_readings,
        prepare.calendar_split, prepare.missing_report, prepare.standard_scale, prepare.time_sequences,
        prepare.row_sequences, reports.score_r2, reports.best_epoch, reports.preview_predictions,
        reports.adaboost_round, reports.sensor_uptime, scoring.predict_fixed_rnn]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_rows_and_no_single_partition(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_readings_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(ingest.resample_mean(spark, sf001))
    scans = [line for line in plan.split("\n") if "readings.parquet" in line and "ReadSchema" in line]
    assert scans and all("unit:" not in s for s in scans)


def test_split_and_windows_do_not_depend_on_partitioning(spark, sf001):
    rows = prepare.complete_rows(spark, sf001).cache()
    one = splits.calendar_split(rows.repartition(1))
    many = splits.calendar_split(rows.repartition(13, "ts"))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    scaled = prepare.scaled_rows(spark, sf001).cache()
    w1 = sequences.time_sequences(scaled.repartition(1), 6, 0)
    w2 = sequences.time_sequences(scaled.repartition(11, "ts"), 6, 0)
    assert w1.exceptAll(w2).count() == 0 and w2.exceptAll(w1).count() == 0


def test_horizon_pairs_meet_in_one_equi_join(spark):
    from pyspark.sql import functions as F

    from sootcast.plans.models import horizon_skill

    # made-up hourly rows of two stations
    rows = spark.range(600).select((F.col("id") % 2).alias("station_id"),
                                   F.timestamp_add("HOUR", F.col("id"), F.lit("2020-01-01 00:00:00")
                                                   .cast("timestamp_ntz")).alias("ts"),
                                   F.when(F.col("id") < 400, "train").otherwise("test").alias("split"),
                                   F.sin("id").alias("label"),
                                   F.array(F.cos("id"), F.sin(F.col("id") / 3)).alias("features"))
    plan = _plan(horizon_skill(rows, [0, 1, 2], 2, min_train_rows=10))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
