"""Data-parallel training of one network on the lookback windows of all stations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sootcast.channels import DEFAULT_PREDICTORS
from sootcast.models.lstm import Lstm
from sootcast.operators.sequences import time_sequences
from sootcast.plans.prepare import scaled_rows
from sootcast.session import ship_package, workspace
from sootcast.sources.store import table_exists

#: Train windows in a shard, which one task holds in memory. The number of shards follows
#: from the data alone, so results are the same on any cluster.
SHARD_WINDOWS = 10_000
#: Windows that the network scores at a time, few enough for the processor's cache.
SCORED_WINDOWS = 500
HISTORY = "epoch int, n_train long, n_val long, train_loss double, val_loss double"


def windows_array(pdf: pd.DataFrame) -> np.ndarray:
    return np.stack([np.stack([np.asarray(s, float) for s in w]) for w in pdf["features"]])


def packed(windows: DataFrame) -> DataFrame:
    """The windows of each ``split`` and ``shard`` as one row of flat numbers, by station and hour, so that no epoch unpacks them again."""
    def flat(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["station_id", "label_ts"], kind="stable")
        return pd.DataFrame({"split": pdf["split"].iloc[:1], "shard": pdf["shard"].iloc[:1], "n": [len(pdf)],
                             "x": [windows_array(pdf).tobytes()], "y": [pdf["label"].to_numpy(float).tobytes()]})

    return windows.select("split", "shard", "station_id", "label_ts", "features", "label").groupBy("split", "shard").applyInPandas(flat, "split string, shard long, n long, x binary, y binary")


def _opened(batches: Iterator[pd.DataFrame], features: int) -> Iterator[tuple]:
    """Each packed shard with its windows and labels."""
    for row in (row for pdf in batches for row in pdf.itertuples()):
        yield row, np.frombuffer(row.x).reshape(row.n, -1, features), np.frombuffer(row.y)


def averaged_weights(shards: DataFrame, net: Lstm, rate: float, batch: int, seed: tuple[int, ...]) -> np.ndarray:
    """Train a copy of the network on every shard once; the mean of their weights by number of windows.

    ``shards`` are windows with a ``shard``, or such windows packed. Each shard yields one
    set of weights. Spark averages them, so one set reaches the driver.
    """
    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard, x, y in _opened(batches, net.features):
            own = Lstm(net.features, net.hidden)
            own.flat = net.flat
            own.train_epoch(x, y, rate, batch, np.random.default_rng((*seed, shard.shard)))
            yield pd.DataFrame({"n": [shard.n], "w": [own.flat.tolist()]})

    parts = (shards if "x" in shards.columns else packed(shards)).mapInPandas(trained, "n long, w array<double>")
    mean = parts.select("n", F.posexplode("w").alias("place", "value")).groupBy("place").agg((F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("value"))
    found = mean.toPandas().sort_values("place")
    return found["value"].to_numpy() if len(found) else net.flat


def losses(shards: DataFrame, net: Lstm) -> dict[str, tuple[int, float]]:
    """Number of windows and mean squared error of each split, from packed windows."""
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard, x, y in _opened(batches, net.features):
            error = np.concatenate([net.predict(x[k: k + SCORED_WINDOWS]) for k in range(0, len(y), SCORED_WINDOWS)]) - y
            yield pd.DataFrame({"split": [shard.split], "sse": [float(error @ error)], "n": [len(y)]})

    rows = shards.mapInPandas(scored, "split string, sse double, n long").groupBy("split").agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"))
    return {r["split"]: (r["n"], r["sse"] / r["n"]) for r in rows.collect()}


def fit_on_windows(windows: DataFrame, root: str, hidden: int = 50, rate: float = 1e-3, epochs: int = 50, batch: int = 128,
                   seed: int = 92, shard_windows: int = SHARD_WINDOWS) -> DataFrame:
    """Train one LSTM on all windows and return a row of losses for each of ``epochs`` epochs.

    Every epoch trains each shard's copy of the network and averages the weights, which
    are stored with the losses in one row; a restart resumes after the last such row.
    """
    spark = windows.sparkSession
    ship_package(spark)
    data = windows.select("station_id", "split", "label_ts", "features", "label").checkpoint()
    counts = {r["split"]: r["count"] for r in data.groupBy("split").count().collect()}
    count, shards = counts.get("train", 0), {split: max(2, -(-n // shard_windows)) for split, n in counts.items()}
    number = F.coalesce(*[F.when(F.col("split") == split, F.lit(n)) for split, n in shards.items()], F.lit(1))
    data = packed(data.withColumn("shard", F.pmod(F.xxhash64("station_id", "label_ts"), number))).checkpoint()
    # a task for each shard
    data = data.repartitionByRange(max(1, sum(shards.values())), "split", "shard").persist()
    train = data.where("split = 'train'")
    net, start, path = Lstm(len(DEFAULT_PREDICTORS), hidden, seed), 0, f"{root}/epochs"
    asked = F.col("epoch") < epochs
    if table_exists(spark, path) and (last := spark.read.parquet(path).where(asked).orderBy(F.desc("epoch")).first()):
        net.flat, start = np.asarray(last["weights"]), last["epoch"] + 1
    for epoch in range(start, epochs if count else 0):
        net.flat = averaged_weights(train, net, rate, batch, (seed, epoch))
        found = losses(data, net)
        (n, loss), (n_val, val_loss) = found["train"], found.get("val", (0, None))
        row = (epoch, n, n_val, loss, val_loss, net.flat.tolist())
        spark.createDataFrame([row], f"{HISTORY}, weights array<double>").write.mode("append").parquet(path)
    gates, head = net._split(net.flat)
    final = [("gates", list(gates.shape), gates.ravel().tolist()), ("head", list(head.shape), head.tolist())]
    spark.createDataFrame(final, "name string, shape array<int>, values array<double>").write.mode("overwrite").parquet(f"{root}/final_weights")
    return spark.read.parquet(path).where(asked).drop("weights") if count else spark.createDataFrame([], HISTORY)


def fit_distributed(spark: SparkSession, data_dir: str, hidden: int = 50, length: int = 6, rate: float = 1e-3, epochs: int = 50,
                    batch: int = 128, seed: int = 92, state_root: str | None = None) -> DataFrame:
    """Train one LSTM on all stations' windows across workers; one row per epoch."""
    root = state_root or workspace(spark, data_dir, f"distributed_h{hidden}_L{length}_r{rate}_b{batch}_s{seed}")
    return fit_on_windows(time_sequences(scaled_rows(spark, data_dir), length, 0), root, hidden, rate, epochs, batch, seed)
