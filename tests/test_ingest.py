"""Ingest jobs against independent DuckDB statements, on regular and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import duck
from sootcast.operators import hourly
from sootcast.plans import ingest
from sootcast.plans import ingest_sql as q

CASES = [
    ("fix_negatives", q.CLEAN_VALUES_SQL, ["reading_id"]),
    ("snap_timestamp", q.SNAPPED_TIMES_SQL, ["reading_id"]),
    ("parse_timestamp", q.PARSED_GAS_DATES_SQL, ["row_id"]),
    ("dedup_readings", q.LATEST_READINGS_SQL, ["sensor_id", "ts"]),
    ("resample_mean", q.RESAMPLE_MEAN_SQL, ["station_id", "channel", "ts"]),
    ("align_channels", q.ALIGNED_HOURS_SQL, ["station_id", "ts"]),
    ("station_hourly", q.STATION_HOURLY_SQL, ["station_id", "ts"]),
    ("union_periods", q.YEARLY_ALIGNED_HOURS_SQL, ["year", "station_id", "ts"]),
    ("densify_buckets", q.FILLED_HOURS_SQL, ["station_id", "channel", "ts"]),
    ("convert_units", q.CONVERTED_MEANS_SQL, ["station_id", "channel", "ts"]),
    ("rename_channels", q.RAW_NAMES_SQL, ["raw_name"]),
    ("read_sheets", q.SHEET_CELLS_SQL, ["sheet", "row_id", "channel"]),
    ("quarantine_readings", q.QUARANTINE_SQL, ["source", "row_id", "reason"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    n = assert_same_rows(getattr(ingest, job)(spark, data_dir), duck(data_dir), sql, key)
    assert n > 0


def test_periods_are_added_up_from_shared_buckets(spark):
    """A day's mean is that of its single values; values are summed up before they are repeated for each period."""
    values = [("2018-01-01 00:05:00", 1.0), ("2018-01-01 00:10:00", 2.0), ("2018-01-01 00:40:00", 6.0)]
    clean = spark.createDataFrame(values, "ts string, value_clean double").select(
        F.lit(1).cast("long").alias("station_id"), F.lit("BC").alias("channel"), F.col("ts").cast("timestamp_ntz").alias("ts_snapped"), "value_clean", F.lit(1.0).alias("unit_factor"))
    table = hourly.station_periods(clean, [30, 1440])
    assert [(r.period_minutes, r.BC) for r in table.orderBy("period_minutes", "ts").collect()] == [(30, 1.5), (30, 6.0), (1440, 3.0)]
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") > plan.rindex("Generate explode")
