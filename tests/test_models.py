"""Models on a planted signal: every model must beat predicting the train mean.

Rows are generated with Spark: per station, hourly predictors from daily and
yearly sine waves plus seeded hash noise, and a target that depends on them
(linear part plus an interaction). Validation rows follow the train rows.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sootcast.models import linear
from sootcast.models import trees
from sootcast.models.lstm import Lstm
from sootcast.operators.sequences import time_sequences
from sootcast.functions.timeexpr import ntz

N_TRAIN, N_VAL = 2400, 600


def _noise(seed, *cols):
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 30)).cast("double") / float(1 << 30) - 0.5


@pytest.fixture(scope="module")
def planted(spark):
    n = N_TRAIN + N_VAL
    base = spark.range(2 * n).select((F.col("id") / n).cast("long").alias("station_id"),
                                     (F.col("id") % n).alias("i"))
    xs = [F.sin(F.col("i") * (2 * np.pi / (24 + 7 * k))) + 0.3 * _noise(k, "station_id", "i") for k in range(6)]
    df = base.select("station_id", "i", *[x.alias(f"x{k}") for k, x in enumerate(xs)])
    label = (0.8 * F.col("x0") - 0.5 * F.col("x1") + 0.3 * F.col("x2") + 0.6 * F.col("x3") * F.col("x4")
             + 0.05 * _noise(99, "station_id", "i"))
    return df.select("station_id", F.timestamp_add("HOUR", F.col("i"), ntz("2018-01-01 00:00:00")).alias("ts"),
                     F.when(F.col("i") < N_TRAIN, "train").otherwise("val").alias("split"),
                     label.alias("label"), F.array(*[F.col(f"x{k}") for k in range(6)]).alias("features")).cache()


def _val_rmse_vs_mean(scored, rows):
    s = scored.toPandas()
    r = rows.toPandas()
    out = {}
    for sid, g in s.groupby("station_id"):
        v = g[g.split == "val"]
        train_mean = r[(r.station_id == sid) & (r.split == "train")].label.mean()
        out[sid] = (float(np.sqrt(np.mean((v.label - v.prediction) ** 2))),
                    float(np.sqrt(np.mean((v.label - train_mean) ** 2))))
    return out


def test_linear_matches_least_squares_and_its_laws(planted):
    coef = linear.fit(planted, 6, 200)
    scored = linear.predict(planted, coef)
    pdf = planted.toPandas()
    for r in coef.collect():
        tr = pdf[(pdf.station_id == r.station_id) & (pdf.split == "train")]
        X = np.column_stack([np.ones(len(tr)), np.vstack(tr.features.to_numpy())])
        ref = np.linalg.lstsq(X, tr.label.to_numpy(), rcond=None)[0]
        assert np.allclose([r.intercept, *r.coefficients], ref, atol=1e-8)
        resid = tr.label.to_numpy() - X @ np.array([r.intercept, *r.coefficients])
        assert abs(resid.sum()) < 1e-6 and np.all(np.abs(X[:, 1:].T @ resid) < 1e-6)
    assert scored.count() == planted.count()


def test_collinear_station_is_left_out(spark, planted):
    dup = planted.withColumn("features", F.array(F.col("features")[0], F.col("features")[0] * 2.0))
    assert linear.fit(dup, 2, 200).count() == 0


def _plain_tree(X, y, w, depth, min_leaf):
    """Predictions of a greedy tree grown by trying every threshold."""
    def grow(rows, depth):
        best = (1e-12 * w[rows].sum(), None)
        total = (w[rows] * y[rows]).sum() ** 2 / w[rows].sum()
        for f in range(X.shape[1]) if depth else ():
            for v in np.unique(X[rows, f])[:-1]:
                left = X[rows, f] <= v
                a, b = rows[left], rows[~left]
                if min(len(a), len(b)) >= min_leaf:
                    gain = sum((w[r] * y[r]).sum() ** 2 / w[r].sum() for r in (a, b)) - total
                    if gain > best[0] + 1e-9:
                        best = (gain, (a, b))
        if best[1]:
            for part in best[1]:
                grow(part, depth - 1)
        else:
            out[rows] = (w[rows] * y[rows]).sum() / w[rows].sum()

    out = np.zeros(len(y))
    grow(np.arange(len(y)), depth)
    return out


@pytest.mark.parametrize("min_leaf", [1, 7])
def test_tree_equals_one_grown_by_trying_every_threshold(spark, min_leaf):
    rng = np.random.default_rng(1)
    X, y = np.round(rng.standard_normal((120, 3)), 1), rng.standard_normal(120)
    w = rng.integers(1, 4, 120).astype(float)
    rows = spark.createDataFrame([(1, i, "train", float(y[i]), X[i].tolist(), float(w[i])) for i in range(120)],
                                 "station_id long, i int, split string, label double, features array<double>, weight double")
    rows = rows.withColumn("ts", F.timestamp_add("HOUR", "i", ntz("2018-01-01 00:00:00")))
    got = trees.fit_score(rows, 4, min_leaf, 100, F.col("weight")).orderBy("ts").toPandas()
    assert np.allclose(got.prediction, _plain_tree(X, y, w, 4, min_leaf))


def test_tree_and_forest_beat_the_train_mean(planted):
    tree = trees.fit_score(planted, 5).checkpoint()
    assert tree.count() == planted.count()
    assert max(r[0] for r in tree.groupBy("station_id").agg(F.count_distinct("prediction")).select("count(DISTINCT prediction)").collect()) <= 32
    forest = trees.fit_score(planted, 5, 2, weight=trees.bootstrap_weight(1.0, 3), trees=8).checkpoint()
    assert forest.count() == planted.count()
    one, many = _val_rmse_vs_mean(tree, planted), _val_rmse_vs_mean(forest, planted)
    assert all(error < mean for error, mean in one.values()) and all(many[k][0] < one[k][0] for k in one)


def test_bootstrap_draws_each_row_once_on_average(spark):
    rows = spark.range(20_000).select(F.col("id").alias("station_id"), F.lit(1).alias("ts"), F.lit(1).alias("tree"))
    drawn = rows.select(trees.bootstrap_weight(1.0, 5).alias("n")).agg(F.avg("n"), F.avg((F.col("n") == 0).cast("int"))).first()
    assert abs(drawn[0] - 1) < 0.03 and abs(drawn[1] - np.exp(-1)) < 0.02


def test_lstm_gradient_equals_finite_differences():
    rng = np.random.default_rng(2)
    net, x, y = Lstm(3, 4, seed=1), rng.standard_normal((5, 6, 3)), rng.standard_normal(5)
    gradient, flat = net.gradient(x, y), net.flat
    for k in rng.choice(len(flat), 40, replace=False):
        loss = []
        for step in (1e-5, -1e-5):
            net.flat = flat.copy()
            net.flat[k] += step
            loss.append(np.mean((net.predict(x) - y) ** 2))
        assert abs((loss[0] - loss[1]) / 2e-5 - gradient[k]) < 1e-6


def test_distributed_training_learns_and_resumes(spark):
    """The target is a predictor of two hours before. Arrow batches are smaller than a shard."""
    import tempfile

    from sootcast.plans import forecast

    base = spark.range(1200).select(F.lit(1).cast("long").alias("station_id"), F.col("id").alias("i"))
    x0 = F.sin(F.col("i") * 0.7) + 0.2 * _noise(5, "i")
    rows = base.select("station_id", "i", x0.alias("NO2"), *[(0.1 * _noise(k, "i")).alias(c) for k, c in enumerate(["O3", "N", "PM25", "T", "RH"])])
    rows = rows.withColumn("BC", F.lag("NO2", 2).over(Window.orderBy("i"))).where(F.col("BC").isNotNull()).select(
        "station_id", F.timestamp_add("HOUR", F.col("i"), ntz("2018-01-01 00:00:00")).alias("ts"),
        F.when(F.col("i") < 1000, "train").otherwise("val").alias("split"), "BC", "NO2", "O3", "N", "PM25", "T", "RH")
    windows, root = time_sequences(rows, 6, 0), tempfile.mkdtemp(prefix="sootcast-")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        shards = windows.where("split = 'train'").withColumn("shard", F.lit(0))
        net = Lstm(6, 8, seed=1)
        alone = Lstm(6, 8, seed=1)
        own = shards.toPandas().sort_values("label_ts")
        alone.train_epoch(forecast.windows_array(own), own["label"].to_numpy(float), 1e-2, 16, np.random.default_rng((7, 0, 0)))
        assert np.allclose(forecast.averaged_weights(shards, net, 1e-2, 16, (7, 0)), alone.flat)
        forecast.fit_on_windows(windows, root, hidden=8, rate=1e-2, epochs=3, batch=16)
        history = forecast.fit_on_windows(windows, root, hidden=8, rate=1e-2, epochs=10, batch=16).toPandas().sort_values("epoch")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    val = windows.where("split = 'val'").toPandas().label
    assert history.epoch.tolist() == list(range(10)) and set(history.n_val) == {len(val)}
    assert history.val_loss.min() < val.var()


def test_training_reads_each_shard_as_one_packed_row(spark):
    """And the losses of packed windows are those of the windows."""
    from sootcast.plans import forecast

    rng = np.random.default_rng(4)
    rows = [("train" if k % 3 else "val", k % 2, 1, k, rng.standard_normal((6, 3)).tolist(), float(rng.standard_normal())) for k in range(1300)]
    windows = spark.createDataFrame(rows, "split string, shard long, station_id long, label_ts long, features array<array<double>>, label double")
    shards, net, pdf = forecast.packed(windows).persist(), Lstm(3, 5, seed=1), windows.toPandas()
    assert shards.count() == 4
    one = shards.where("split = 'val' AND shard = 1").first()
    own = pdf[(pdf.split == "val") & (pdf.shard == 1)]
    assert one.n == len(own) and np.array_equal(np.frombuffer(one.x).reshape(-1, 6, 3), forecast.windows_array(own))
    found = forecast.losses(shards, net)
    for split, part in pdf.groupby("split"):
        assert found[split] == (len(part), pytest.approx(np.mean((net.predict(forecast.windows_array(part)) - part.label) ** 2)))
    assert np.allclose(forecast.averaged_weights(shards, net, 1e-2, 16, (7, 0)), forecast.averaged_weights(windows, net, 1e-2, 16, (7, 0)))


def test_horizon_skill_matches_brute_force(spark):
    from sootcast.plans.models import horizon_skill

    # made-up hourly rows: two stations with a gap each, and one station too short to fit
    n, gap = 360, {100, 101, 250}
    rows = []
    rng = np.random.default_rng(5)
    for sid, length in [(1, n), (2, n), (3, 40)]:
        x = rng.normal(size=(length, 3))
        y = np.convolve(x[:, 0], [0.5, 0.3, 0.2], mode="same") + 0.1 * rng.normal(size=length)
        for i in range(length):
            if sid < 3 and i in gap:
                continue
            split = "train" if i < int(length * 0.7) else "test"
            rows.append((sid, np.datetime64("2020-03-01T00") + np.timedelta64(i, "h"), split,
                         float(y[i]), [float(v) for v in x[i]]))
    df = spark.createDataFrame([(a, b.astype("datetime64[s]").item(), c, d, e) for a, b, c, d, e in rows],
                               "station_id long, ts timestamp_ntz, split string, label double, features array<double>")
    got = {(r["station_id"], r["horizon"]): r for r in horizon_skill(df, [0, 1, 3], 3, min_train_rows=50).collect()}

    by_key = {(a, b.astype("datetime64[s]").item()): (c, d, e) for a, b, c, d, e in rows}
    expected = {}
    for sid in (1, 2, 3):
        for h in (0, 1, 3):
            pairs = [(c, e, by_key[(s, t + np.timedelta64(h, "h").item())][1], d)
                     for (s, t), (c, d, e) in by_key.items()
                     if s == sid and (s, t + np.timedelta64(h, "h").item()) in by_key
                     and by_key[(s, t + np.timedelta64(h, "h").item())][0] == c]
            tr = [p for p in pairs if p[0] == "train"]
            te = [p for p in pairs if p[0] == "test"]
            if len(tr) < 50:
                continue
            X = np.array([[1.0, *p[1]] for p in tr])
            b = np.linalg.lstsq(X, np.array([p[2] for p in tr]), rcond=None)[0]
            Xt = np.array([[1.0, *p[1]] for p in te])
            yt, now = np.array([p[2] for p in te]), np.array([p[3] for p in te])
            err = Xt @ b - yt
            expected[(sid, h)] = (len(tr), len(te), np.sqrt(np.mean(err ** 2)),
                                  1 - (err ** 2).sum() / ((yt - yt.mean()) ** 2).sum(),
                                  np.sqrt(np.mean((now - yt) ** 2)))
    assert set(got) == set(expected) and (3, 0) not in got
    for k, (ntr, nte, e_rmse, e_r2, e_pers) in expected.items():
        r = got[k]
        assert (r["n_train"], r["n_test"]) == (ntr, nte)
        assert r["rmse"] == pytest.approx(e_rmse, rel=1e-6)
        assert r["r2"] == pytest.approx(e_r2, rel=1e-6)
        assert r["persistence_rmse"] == pytest.approx(e_pers, abs=1e-9)


def test_jobs_take_target_predictors_scaler_and_months(spark, sf001):
    """The same model from the prepared rows, in NumPy."""
    from sootcast.plans import models, prepare

    source = models.ModelInput("NO2", ("NO", "O3"), "minmax", 9, 3)
    rows = prepare.split_rows(spark, sf001, source.channels, 9, 3).toPandas()
    got = models.evaluate_holdout(spark, sf001, source=source).toPandas().set_index(["station_id", "split"])
    scored = models.linear_proxy(spark, sf001, source).toPandas()
    assert len(got) and scored[scored.split == "train"].label.between(0, 1).all()
    for station in got.index.get_level_values(0).unique():
        mine = rows[rows.station_id == station]
        design = lambda r: np.column_stack([np.ones(len(r)), r[["NO", "O3"]]])
        train = mine[mine.split == "train"]
        found = np.linalg.lstsq(design(train), train.NO2, rcond=None)[0]
        for split, part in mine[mine.split != "unassigned"].groupby("split"):
            want = np.sqrt(np.mean((part.NO2 - design(part) @ found) ** 2))
            assert got.rmse[station, split] == pytest.approx(want, rel=1e-6) and got.n_rows[station, split] == len(part)
