"""Stored tables: round trips, keyed upserts, committed versions and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sootcast.channels import STATION_CHANNELS
from sootcast.sources.store import (commit_version, latest_version, read_station_table, upsert_rows,
                                    write_station_table)


def _folder():
    return tempfile.mkdtemp(prefix="sootcast-store-")


def _station_rows(spark, stations=(1, 2), hours=5, value=1.0):
    rows = [(s, dt.datetime(2018, 1, 1, h), *[value if i % 3 else None for i in range(len(STATION_CHANNELS))])
            for s in stations for h in range(hours)]
    schema = "station_id long, ts timestamp_ntz, " + ", ".join(f"{c} double" for c in STATION_CHANNELS)
    return spark.createDataFrame(rows, schema)


def test_station_table_round_trip_and_partition_replace(spark):
    path = _folder() + "/table"
    df = _station_rows(spark)
    write_station_table(df, path)
    back = read_station_table(spark, path)
    assert back.columns == df.columns
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    write_station_table(_station_rows(spark, stations=(2,), hours=3, value=7.0), path, only_written_stations=True)
    after = read_station_table(spark, path)
    assert after.where("station_id = 1").count() == 5
    assert after.where("station_id = 1").exceptAll(df.where("station_id = 1")).count() == 0
    assert after.where("station_id = 2").count() == 3
    assert read_station_table(spark, path, station=2).select(F.max("N")).first()[0] == 7.0


def test_station_table_rejects_missing_or_mistyped_columns(spark):
    path = _folder() + "/bad"
    df = _station_rows(spark).drop("Vmax")
    df.write.partitionBy("station_id").parquet(path)
    with pytest.raises(ValueError, match="lacks column Vmax"):
        read_station_table(spark, path)
    path2 = _folder() + "/typed"
    _station_rows(spark).withColumn("BC", F.col("BC").cast("string")).write.partitionBy("station_id").parquet(path2)
    with pytest.raises(ValueError, match="stored column BC"):
        read_station_table(spark, path2)


def test_upsert_replaces_by_key_and_is_idempotent(spark):
    path = _folder() + "/report"
    first = spark.createDataFrame([(i, float(i)) for i in range(50)], "run_id long, score double")
    upsert_rows(spark, first, path, ["run_id"])
    again = upsert_rows(spark, first, path, ["run_id"])
    assert again.count() == 50
    change = spark.createDataFrame([(3, -1.0), (60, 6.0)], "run_id long, score double")
    out = {r.run_id: r.score for r in upsert_rows(spark, change, path, ["run_id"]).collect()}
    assert len(out) == 51 and out[3] == -1.0 and out[60] == 6.0 and out[4] == 4.0


def test_committed_versions(spark):
    root = _folder()
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    first = commit_version(spark, root, {"t": (a, None)})
    second = commit_version(spark, root, {"t": (b, None)})
    assert latest_version(spark, root) == second
    assert spark.read.parquet(f"{first}/t").first().x == 1
    assert spark.read.parquet(f"{second}/t").first().x == 2


def test_write_predictions_rewrites_only_given_runs(spark, sf001):
    from sootcast.plans.sinks import write_predictions

    path = _folder() + "/preds"
    before = sorted(tuple(r) for r in write_predictions(spark, sf001, out_path=path).collect())
    runs = sorted({r[1] for r in before})[:2]
    after = sorted(tuple(r) for r in write_predictions(spark, sf001, out_path=path, runs=runs).collect())
    assert after == before


def test_holdout_reload_gives_identical_rows(spark, sf001):
    from sootcast.plans.models import evaluate_holdout

    fitted = evaluate_holdout(spark, sf001, reload=False, run_id=7).collect()
    reloaded = evaluate_holdout(spark, sf001, reload=True, run_id=7).collect()
    def key(r):
        return (r.station_id, r.split)

    assert sorted(fitted, key=key) == sorted(reloaded, key=key)


def test_holdout_reload_without_a_stored_model_fails(spark, sf001):
    from sootcast.plans.models import evaluate_holdout

    evaluate_holdout(spark, sf001, run_id=7)
    with pytest.raises(ValueError):
        evaluate_holdout(spark, sf001, reload=True, run_id=12345)


def _copied(spark, source, change=lambda name, df: df):
    folder = _folder()
    for name in ("readings", "gas_sheets", "meteo_sheets", "channel_rules"):
        change(name, spark.read.parquet(f"{source}/{name}.parquet")).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def _files(path):
    """Every data file under a folder with its time of change."""
    return {str(f): f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}


def _add_readings(spark, folder, station, value, ingested):
    """One more file, with a made-up correction of one of the station's readings; its month."""
    old = spark.read.parquet(f"{folder}/readings.parquet")
    row = old.where((F.col("station_id") == station) & (F.upper(F.trim("channel")) == "BC")).orderBy("reading_id").limit(1)
    new = row.withColumns({"reading_id": F.lit(10**12 + int(value)), "value": F.lit(float(value)),
                           "ingested_at": F.lit(ingested).cast("timestamp_ntz")}).select([F.col(f.name).cast(f.dataType) for f in old.schema.fields])
    new.write.mode("append").parquet(f"{folder}/readings.parquet")
    return row.select(F.date_format("ts", "yyyyMM")).first()[0]


def _same(one, other):
    rounded = lambda df: df.select("station_id", "ts", *[F.round(c, 6).alias(c) for c in STATION_CHANNELS])
    return rounded(one).exceptAll(rounded(other)).isEmpty() and one.count() == other.count()


def test_new_files_change_kept_tables_in_place(spark, sf0001):
    """After a file arrives, a backfill rewrites its station alone and a merge the months it touches."""
    from sootcast.plans import ingest
    from sootcast.session import kept_folder

    folder = _copied(spark, sf0001)
    ingest.read_prepared(spark, folder).count()
    ingest.merge_late_readings(spark, folder).count()
    table, merged = ingest.station_table_path(spark, folder), f"{kept_folder(spark, folder, 'merge')}/station_months"
    station = spark.read.parquet(f"{folder}/readings.parquet").where(F.upper(F.trim("channel")) == "BC").agg(F.min("station_id")).first()[0]
    month = _add_readings(spark, folder, station, 777_000, dt.datetime(2021, 2, 1))
    assert ingest.station_table_path(spark, folder) == table

    before = _files(table)
    got = ingest.backfill_station(spark, folder, [station])
    want = ingest.station_hourly(spark, folder).checkpoint()
    assert _same(got, want.where(F.col("station_id") == station)) and _same(ingest.read_prepared(spark, folder), want)
    assert all(f"station_id={station}/" in f for f, _ in before.items() ^ _files(table).items())

    before = _files(merged)
    assert _same(ingest.merge_late_readings(spark, folder, "2021-01-15 00:00:00"), want)
    changed = {f for f, _ in before.items() ^ _files(merged).items()}
    assert changed and all(f"month={month}/station_group={station % 16}/" in f for f in changed)


def test_more_stations_need_no_more_month_folders(spark):
    from sootcast.sources.store import read_station_table, write_station_months

    path = f"{_folder()}/table"
    hours = spark.range(200).select(F.col("id").alias("station_id"), F.lit(dt.datetime(2019, 3, 1)).cast("timestamp_ntz").alias("ts"),
                                    *[F.lit(1.0).alias(c) for c in STATION_CHANNELS])
    write_station_months(hours, path)
    assert read_station_table(spark, path).exceptAll(hours).isEmpty() and read_station_table(spark, path).count() == 200
    assert len({f.rsplit("/", 1)[0] for f in _files(path) if f.endswith(".parquet")}) == 16


def test_a_backfill_leaves_no_rows_of_a_station_without_data(spark, sf0001):
    from sootcast.plans import ingest

    folder = _copied(spark, sf0001)
    gone = ingest.read_prepared(spark, folder).agg(F.min("station_id")).first()[0]
    for name in ("readings", "gas_sheets", "meteo_sheets"):
        rest = spark.read.parquet(f"{folder}/{name}.parquet").where(F.col("station_id") != gone).checkpoint()
        rest.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    assert ingest.backfill_station(spark, folder, [gone]).count() == 0
    assert gone not in {r.station_id for r in ingest.read_prepared(spark, folder).select("station_id").distinct().collect()}


def test_the_run_report_keeps_older_runs(spark, sf0001):
    from sootcast.plans import sinks

    folder = _folder()
    runs, scored = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("runs", "run_predictions"))
    last = runs.agg(F.max("run_id")).first()[0]
    scored.write.parquet(f"{folder}/run_predictions.parquet")
    runs.where(F.col("run_id") < last).write.parquet(f"{folder}/runs.parquet")
    first = sinks.append_metrics(spark, folder).collect()
    runs.where(F.col("run_id") == last).write.mode("overwrite").parquet(f"{folder}/runs.parquet")
    second = sinks.append_metrics(spark, folder).collect()
    assert [r.run_id for r in second] == [last] and len(first) == runs.count() - 1
    report = spark.read.parquet(sinks.report_path(spark, folder)).drop("_bucket").collect()
    assert sorted(report, key=lambda r: r.run_id) == sorted(first + second, key=lambda r: r.run_id)


def test_a_saved_model_scores_new_data(spark, sf001):
    """On new files the reloaded model predicts as before, so a single new hour changes the counts alone."""
    from sootcast.plans.models import evaluate_holdout

    folder = _copied(spark, sf001)
    fitted = {(r.station_id, r.split): r for r in evaluate_holdout(spark, folder, run_id=3).collect()}
    station = next(iter(fitted))[0]
    _add_readings(spark, folder, station, 1, dt.datetime(2020, 2, 1))
    again = {(r.station_id, r.split): r for r in evaluate_holdout(spark, folder, reload=True, run_id=3).collect()}
    assert again.keys() == fitted.keys() and all(abs(again[k].n_rows - fitted[k].n_rows) <= 1 for k in fitted)
    assert all(again[k].rmse == pytest.approx(fitted[k].rmse) for k in fitted if k[0] != station)


def test_search_results_hold_every_setting_as_text(spark, sf0001):
    import json

    from sootcast.plans import sinks

    folder = _folder()
    got = {r.run_id: r for r in sinks.write_search_results(spark, sf0001, out_path=folder).collect()}
    report = {r.run_id: r for r in sinks.append_metrics(spark, sf0001).collect()}
    runs = spark.read.parquet(f"{sf0001}/runs.parquet").collect()
    assert len(got) == len(runs)
    for run in runs:
        settings = run.params.asDict() | {k: run[k] for k in sinks.RUN_SETTINGS}
        found = got[run.run_id]
        assert {k: type(settings[k])(v) for k, v in found.params.items()} == {k: v for k, v in settings.items() if v is not None}
        assert [found[c] for c in ("rmse_train", "r2_train", "rmse_val", "r2_val")] == [report[run.run_id][c] for c in ("rmse_train", "r2_train", "rmse_val", "r2_val")]
    text = spark.read.option("header", "true").option("escape", "\\").csv(f"{folder}/text").collect()
    assert {int(r.run_id): json.loads(r.params) for r in text} == {k: r.params for k, r in got.items()}


def test_reloaded_models_score_identically(spark, sf001):
    from sootcast.plans.models import model_rows, model_roundtrip

    rows = model_roundtrip(spark, sf001).collect()
    assert rows and all(r.max_abs_diff == 0 for r in rows)
    counts = {r.station_id: r["count"] for r in model_rows(spark, sf001).groupBy("station_id").count().collect()}
    assert all(counts[r.station_id] == r.n_scored for r in rows)


def test_backfill_empties_a_station_without_rows(spark):
    from sootcast.sources.store import empty_stations

    path = _folder() + "/t"
    write_station_table(_station_rows(spark), path)
    empty_stations(spark, path, [1])
    assert {r.station_id for r in read_station_table(spark, path).collect()} == {2}


def test_mistyped_stored_table_and_missing_raw_column_fail(spark, sf0001):
    from sootcast.plans import ingest

    folder = _copied(spark, sf0001, lambda name, df: df.drop("value") if name == "readings" else df)
    with pytest.raises(ValueError, match="value"):
        ingest.fix_negatives(spark, folder)
    folder = _copied(spark, sf0001)
    stored = ingest.read_prepared(spark, folder).withColumn("BC", F.col("BC").cast("string")).checkpoint()
    stored.write.mode("overwrite").partitionBy("station_id").parquet(ingest.station_table_path(spark, folder))
    with pytest.raises(ValueError, match="BC"):
        ingest.read_prepared(spark, folder)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_two_merges_give_the_full_ingest(spark, request, folder):
    from sootcast.plans import ingest

    data, root = request.getfixturevalue(folder), _folder()
    ingest.merge_late_readings(spark, data, "2018-09-01 00:00:00", root).count()
    merged = ingest.merge_late_readings(spark, data, "2019-03-01 00:00:00", root)
    want = ingest.station_hourly(spark, data).select(merged.columns)
    rounded = lambda df: df.select("station_id", "ts", *[F.round(c, 6).alias(c) for c in df.columns[2:]])
    assert rounded(merged).exceptAll(rounded(want)).isEmpty() and merged.count() == want.count()


def test_a_large_run_is_written_by_several_tasks(spark):
    from sootcast.plans.sinks import write_predictions

    folder = _folder()
    spark.range(400_000).selectExpr("id AS pred_id", "1L AS run_id", "1L AS station_id", "timestamp_ntz'2018-01-01' AS ts", "'test' AS split",
                                    "rand(1) AS actual_scaled", "rand(2) AS predicted_scaled").write.parquet(f"{folder}/run_predictions.parquet")
    from sootcast.sources.tables import SCHEMAS
    run = {f.name: None for f in SCHEMAS["runs"].fields} | {"run_id": 1, "family": "MLR", "target": "BC", "target_offset": 0.0, "target_scale": 1.0}
    spark.createDataFrame([tuple(run.values())], SCHEMAS["runs"]).write.parquet(f"{folder}/runs.parquet")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        stored = write_predictions(spark, folder)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert stored.count() == 400_000 and len(stored.inputFiles()) > 1
