"""Hand-worked cases for the time, split, scaling, window and metric rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from sootcast.functions.timeexpr import hour_start, ntz, parse_sheet_date, snap
from sootcast.models.fixed_nets import score_fixed_rnn, score_fixed_tdnn
from sootcast.operators import hourly, results, scaling, sequences, splits

T0 = dt.datetime(2018, 1, 1)


def ts(h=0, m=0, s=0, day=0):
    return T0 + dt.timedelta(days=day, hours=h, minutes=m, seconds=s)


def test_snap_five_minutes_half_to_even(spark):
    df = spark.createDataFrame([(ts(0, 2, 30),), (ts(0, 7, 30),), (ts(0, 57, 30),), (ts(0, 58),)],
                               "ts timestamp_ntz")
    got = [r[0] for r in df.select(snap(F.col("ts"), F.lit(5))).collect()]
    assert got == [ts(0, 0), ts(0, 10), ts(1, 0), ts(1, 0)]
    zero = df.select(snap(F.col("ts"), F.lit(0))).collect()
    assert [r[0] for r in zero] == [r[0] for r in df.collect()]


def test_parse_sheet_dates(spark):
    rows = [(" 2018-01-05 16:00:22 ",), ("05/01/2018 17:02",), ("#VALUE!",), ("",), ("n/a",),
            ("2018-02-30 10:00:00",)]
    df = spark.createDataFrame(rows, "d string")
    got = [r[0] for r in df.select(parse_sheet_date("d")).collect()]
    assert got == [dt.datetime(2018, 1, 5, 16, 0, 22), dt.datetime(2018, 1, 5, 17, 2), None, None, None, None]


def test_clean_mean_and_fill_hours(spark):
    rows = [(1, "BC", ts(0, 10), -2.0), (1, "BC", ts(0, 50), 4.0), (1, "BC", ts(0, 55), None),
            (1, "BC", ts(2, 0), 6.0)]
    df = (spark.createDataFrame(rows, "station_id long, channel string, ts timestamp_ntz, value double")
          .withColumn("hour", hour_start(F.col("ts")))
          .withColumn("value_clean", F.abs("value")))
    means = hourly.hourly_means(df).orderBy("ts").collect()
    assert [(r.ts, r.value_mean, r.n_values, r.n_rows) for r in means] == [
        (ts(0), 3.0, 2, 3), (ts(2), 6.0, 1, 1)]
    dense = (hourly.densify(hourly.hourly_means(df).select("station_id", "channel", "ts", "value_mean"),
                            ["station_id", "channel"], present_flag="filled").orderBy("ts").collect())
    assert [(r.ts, r.value_mean, r.filled) for r in dense] == [
        (ts(0), 3.0, True), (ts(1), None, False), (ts(2), 6.0, True)]


def _hourly(spark, start, end, drop=()):
    n = int((end - start).total_seconds() // 3600) + 1
    df = spark.range(n).select(F.lit(1).cast("long").alias("station_id"),
                               F.timestamp_add("HOUR", F.col("id"), ntz(str(start))).alias("ts"),
                               F.lit(1.0).alias("BC"))
    for lo, hi in drop:
        df = df.where(~((F.col("ts") >= ntz(str(lo))) & (F.col("ts") <= ntz(str(hi)))))
    return df


def _counts(df):
    got = dict((r.split, r[1]) for r in splits.calendar_split(df).groupBy("split").count().collect())
    return tuple(got.get(s, 0) for s in ("train", "val", "test", "unassigned"))


@pytest.mark.parametrize("start,drop,expected", [
    (dt.datetime(2018, 1, 1), (), (8760, 4344, 4416, 0)),
    (dt.datetime(2018, 1, 15), (), (8760, 4344, 3672, 408)),
    (dt.datetime(2018, 1, 1), [(dt.datetime(2018, 12, 31, 1), dt.datetime(2018, 12, 31, 23))], (8737, 4344, 4416, 0)),
    (dt.datetime(2018, 1, 1), [(dt.datetime(2019, 6, 30, 1), dt.datetime(2019, 6, 30, 23))], (8760, 4321, 4416, 0)),
])
def test_calendar_split_counts(spark, start, drop, expected):
    df = _hourly(spark, start, dt.datetime(2019, 12, 31, 23), drop)
    assert _counts(df) == expected


def test_splits_never_overlap_and_bounds_match(spark):
    df = _hourly(spark, dt.datetime(2018, 1, 15), dt.datetime(2019, 12, 31, 23))
    b = splits.calendar_bounds(df).first()
    assert b.val_start == dt.datetime(2019, 2, 1) and b.test_start == dt.datetime(2019, 8, 1)
    labelled = splits.calendar_split(df)
    assert labelled.count() == df.count() == labelled.select("ts").distinct().count()


@pytest.mark.parametrize("kind,expected", [
    ("standard", [(-1.0, 1.0, None, 3.0), (0.0, 0.0, 2.0)]),
    ("minmax", [(0.0, 1.0, None, 2.0), (0.0, 0.0, 2.0)]),
])
def test_scaling_examples(spark, kind, expected):
    rows = [(1, ts(0), "train", 1.0), (1, ts(1), "train", 3.0), (1, ts(2), "train", None), (1, ts(3), "test", 5.0),
            (2, ts(0), "train", 5.0), (2, ts(1), "train", 5.0), (2, ts(2), "test", 7.0)]
    df = spark.createDataFrame(rows, "station_id long, ts timestamp_ntz, split string, x double")
    out = scaling.scale_splits(df, ["x"], kind).orderBy("station_id", "ts").collect()
    assert tuple(r.x for r in out if r.station_id == 1) == expected[0]
    assert tuple(r.x for r in out if r.station_id == 2) == expected[1]
    sc = {(r.station_id, r.channel): (r.offset, r.scale) for r in scaling.fit_scaler(df, ["x"], kind).collect()}
    restored = scaling.inverse(F.lit(-1.0), F.lit(sc[(1, "x")][0]), F.lit(sc[(1, "x")][1]))
    assert spark.range(1).select(restored).first()[0] == 1.0 if kind == "standard" else True


def _seq_input(spark):
    hours = [0, 1, 2, 4, 5, 6]
    rows = [(1, "train", ts(h), 10.0 + h, float(h)) for h in hours]
    return spark.createDataFrame(rows, "station_id long, split string, ts timestamp_ntz, BC double, x double")


def _windows(df):
    return sorted(([s[0] for s in r.features], r.label) for r in df.collect())


def test_row_sequences_examples(spark):
    df = _seq_input(spark)
    nxt = sequences.row_sequences(df, 2, "next", "BC", ["x"])
    assert _windows(nxt) == [([0, 1], 12), ([1, 2], 14), ([2, 4], 15), ([4, 5], 16)]
    first = sequences.row_sequences(df, 2, "first", "BC", ["x"])
    assert _windows(first) == [([0, 1], 10), ([1, 2], 11), ([2, 4], 12), ([4, 5], 14)]


@pytest.mark.parametrize("horizon,expected", [
    (0, [([0, 1], 11), ([1, 2], 12), ([4, 5], 15), ([5, 6], 16)]),
    (1, [([0, 1], 12), ([4, 5], 16)]),
    (2, [([1, 2], 14)]),
    (3, [([0, 1], 14), ([1, 2], 15)]),
])
def test_time_sequences_examples(spark, horizon, expected):
    w = sequences.time_sequences(_seq_input(spark), 2, horizon, "BC", ["x"])
    assert _windows(w) == expected
    for r in w.collect():
        assert r.window_end == r.label_ts - dt.timedelta(hours=horizon)


def test_autoregressive_rejects_label_in_features(spark):
    with pytest.raises(ValueError):
        sequences.time_sequences(_seq_input(spark), 2, 0, "BC", ["x"], autoregressive=True)


def test_early_stop_and_best_epoch(spark):
    losses = spark.createDataFrame([(1, e, 1.0, v) for e, v in enumerate([0.9, 0.7, 0.7, 0.8, 0.6])],
                                   "run_id long, epoch int, train_loss double, val_loss double")
    stop = results.early_stop(losses, patience=2).first()
    assert (stop.stop_epoch, stop.last_epoch, stop.stopped) == (3, 4, True)
    best = results.best_epoch(losses, results.early_stop(losses, 2)).first()
    assert best.best_epoch == 1 and best.val_loss == 0.7


def test_adaboost_round_example(spark):
    rows = [(i, 1, 1, ts(i), "train", float(e), 0.0) for i, e in enumerate([0, 0, 1, 2])]
    preds = spark.createDataFrame(rows, "pred_id long, run_id long, station_id long, ts timestamp_ntz, "
                                        "split string, actual_scaled double, predicted_scaled double")
    out = results.adaboost_round(preds).orderBy("pred_id").collect()
    assert math.isclose(out[0].avg_loss, 0.3125)
    assert math.isclose(out[0].vote, math.log(2.2))
    assert math.isclose(sum(r.weight for r in out), 1.0)


def test_fixed_networks(spark):
    w = spark.createDataFrame([(1, "train", ts(0), 0.0, [[1.0], [2.0], [4.0]])],
                              "station_id long, split string, label_ts timestamp_ntz, label double, "
                              "features array<array<double>>")
    steps = score_fixed_rnn(w, w_in=1.0, w_rec=0.5, per_step=True).orderBy("step").collect()
    assert [r.output for r in steps] == [3.0, 6.0, 11.5]
    assert score_fixed_rnn(w, w_in=1.0, w_rec=0.5).first().prediction == 11.5
    tdnn = spark.createDataFrame([(1, "train", ts(0), 0.0, [[1.0], [2.0], [4.0]])], w.schema)
    from pyspark.sql import functions as G
    s = G.transform("features", lambda x: G.aggregate(x, G.lit(0.0), lambda a, v: a + v))
    conv = G.zip_with(G.slice(s, 1, 2), G.slice(s, 2, 2), lambda a, b: G.greatest(G.lit(0.0), b - a - 1.5))
    pred = tdnn.select((G.element_at(conv, 1) * 3 + G.element_at(conv, 2) * 2 + 1).alias("p")).first().p
    assert pred == 2.0
    assert score_fixed_tdnn(tdnn).first().prediction == 1.5


def test_mask_features_share_and_reproducible(spark):
    df = spark.range(20000).select(F.col("id").alias("station_id"), F.lit(dt.datetime(2018, 1, 1)).cast("timestamp_ntz").alias("ts"),
                                   *[F.lit(1.0).alias(c) for c in ["BC", "NO2", "O3", "N", "PM25", "T", "RH"]])
    m = scaling.mask_features(df, p=0.1, seed=92)
    zeros = m.select(sum(F.when(F.col(c) == 0, 1).otherwise(0) for c in ["NO2", "O3", "N", "PM25", "T", "RH"])
                     .alias("z")).agg(F.sum("z")).first()[0]
    assert abs(zeros / (20000 * 6) - 0.1) < 0.005
    assert m.where(F.col("BC") == 0).count() == 0
    again = scaling.mask_features(df.repartition(7), p=0.1, seed=92)
    assert m.exceptAll(again).count() == 0


def test_rule_periods_merge_overlaps(spark):
    from sootcast.operators.ingest import ANY_CHANNEL, rule_periods

    rules = spark.createDataFrame(
        [("A", ts(day=0), ts(day=2)), ("B", ts(day=1), ts(day=3)), ("C", ts(day=3), ts(day=4)),
         ("A", ts(day=6), ts(day=7)), ("B", ts(day=8), None), ("C", ts(day=9), ts(day=10))],
        "channel string, valid_from timestamp, valid_to timestamp")
    got = {}
    for r in rule_periods(rules).orderBy("_vf").collect():
        got.setdefault(r["_rule_key"], []).append((r["_vf"], r["_vt"]))
    assert got == {ANY_CHANNEL: [(ts(day=0), ts(day=4)), (ts(day=6), ts(day=7)), (ts(day=8), None)],
                   "A": [(ts(day=0), ts(day=2)), (ts(day=6), ts(day=7))], "B": [(ts(day=1), ts(day=3)), (ts(day=8), None)],
                   "C": [(ts(day=3), ts(day=4)), (ts(day=9), ts(day=10))]}


def test_reading_without_a_valid_rule_of_its_channel(spark):
    from sootcast.operators.quarantine import reading_row_checks

    rules = spark.createDataFrame([("PM25", 1, ts(day=0), ts(day=2)), ("BC", 2, ts(day=1), None)],
                                  "channel string, position int, valid_from timestamp, valid_to timestamp")
    sensors = spark.createDataFrame([(1,)], "sensor_id long")
    rows = [(1, " pm2.5", 1), (2, "pm2.5", 2), (3, "bc", 0), (4, "XX", 0), (5, "XX", -1), (5, "XX", -1)]
    readings = spark.createDataFrame([(i, 1, 1, c, ts(day=d) if d >= 0 else ts(day=0).replace(year=1999), 1.0) for i, c, d in rows],
                                     "reading_id long, station_id long, sensor_id long, channel string, ts timestamp, value double")
    got = sorted((r.row_id, r.reason) for r in reading_row_checks(readings, rules, sensors).collect())
    assert got == [(2, "no_rule"), (3, "no_rule"), (4, "unknown_channel"), (5, "no_rule"), (5, "unknown_channel")]


def test_skill_against_an_earlier_value(spark):
    from sootcast.operators.results import skill_vs_persistence

    hour = lambda h: ts(day=0).replace(hour=h)
    rows = [(1, 7, hour(0), "train", 1.0, 1.0), (1, 7, hour(3), "test", 3.0, 2.0), (1, 8, hour(6), "test", 9.0, 9.0),
            (1, 7, hour(6), "test", 3.0, None), (2, 7, hour(3), "test", 5.0, 5.0)]
    table = spark.createDataFrame(rows, "run_id long, station_id long, ts timestamp, split string, actual double, predicted double")
    scaled = table.withColumns({"actual_scaled": F.col("actual"), "predicted_scaled": F.col("predicted")})
    # only the second row has an earlier value of its run and station, and a prediction
    assert [tuple(r) for r in skill_vs_persistence(scaled).collect()] == [(1, "test", 1, 1.0, 2.0, 0.5)]


def test_lookup_side_broadcasts_only_within_bound(spark):
    from sootcast.operators.lookup import fits_broadcast, lookup_side

    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    assert fits_broadcast(small, 10) and not fits_broadcast(big, 999)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = big.join(lookup_side(small, 10), "k")._jdf.queryExecution().executedPlan().toString()
        beyond = small.join(lookup_side(big, 999), "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in within
    assert "BroadcastHashJoin" not in beyond
    assert within and big.join(lookup_side(small, 10), "k").count() == 10


def test_lookup_side_counts_a_bounding_table_once(spark, monkeypatch):
    from sootcast.operators import lookup

    calls = []
    real = lookup.fits_broadcast
    monkeypatch.setattr(lookup, "fits_broadcast", lambda df, n: calls.append(n) or real(df, n))
    rules = spark.range(5).withColumnRenamed("id", "k")
    a = lookup.lookup_side(rules.select("k"), 10, bounded_by=rules)
    b = lookup.lookup_side(rules.distinct(), 10, bounded_by=rules)
    assert calls == [10]
    assert a.join(b, "k").count() == 5


def test_treatments_of_negative_values(spark):
    from sootcast.functions.values import clean_channel_value

    rows = spark.createDataFrame([(c, v) for c in ("BC", "T", "O3", "N") for v in (-5.0, 2.0, float("nan"), None)], "channel string, value double")
    treated = rows.select("channel", clean_channel_value("channel", "value", {"T": "keep", "O3": "zero", "N": "missing"}).alias("v"))
    found = {}
    for row in treated.collect():
        found.setdefault(row.channel, []).append(row.v)
    assert found == {"BC": [5.0, 2.0, None, None], "T": [-5.0, 2.0, None, None], "O3": [0.0, 2.0, None, None], "N": [None, 2.0, None, None]}


def test_snapped_hours_repeat_their_timestamp_little(spark):
    """A filter on an hour is evaluated on raw readings, so its work is that of the whole expression."""
    assert str(hour_start(snap("ts", "minutes"))).lower().count("timestampdiff") <= 3
