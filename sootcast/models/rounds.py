"""Models of all stations improved together, round by round, from sums that merge.

Rows lie in blocks of a station's year (8,784 hours at most). In a round every block
meets all unfinished models of its station and yields a vector of sums for each; the sums
of a model's blocks are added up and give its next state. So a round reads the rows once,
however many models there are, and no task holds more than one block of rows.

The models that a round worked on are stored as its table. A restart goes on after the last complete
round, no round depends on the plan of those before, and the tables are the history of
the models' losses. Spark broadcasts the models to the blocks only while they are small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sootcast.session import ship_package
from sootcast.sources.store import table_exists

#: One model: its settings, its state (doubles as bytes), the losses that its last sums showed, and whether it is finished.
MODEL_SCHEMA = "station_id long, trial int, settings array<double>, state binary, losses array<double>, done boolean"

#: ``(x, y, part, points, settings, state)`` of a block and a model to its vector of sums.
Sums = Callable[[np.ndarray, np.ndarray, str, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
#: ``(sums, settings, state)`` to the next state, the losses and whether the model is finished.
Step = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, list[float], bool]]
#: ``(x, points, settings, state)`` to one prediction a row.
Predict = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def year_blocks(rows: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """Rows ``(station_id, part, ts, label, features)`` as one row of flat arrays per station, part and year.

    ``points`` holds an array of values per station that every block of it carries along.
    """
    row = F.struct("ts", F.col("label").cast("double").alias("label"), "features")
    blocks = (rows.groupBy("station_id", "part", F.year("ts").alias("year")).agg(F.array_sort(F.collect_list(row)).alias("rows"))
              .select("station_id", "part", "year", F.col("rows.ts").alias("ts"), F.col("rows.label").alias("label"), F.flatten("rows.features").alias("x")))
    return blocks.withColumn("points", F.array().cast("array<double>")) if points is None else blocks.join(points, "station_id")


def new_models(stations: DataFrame, settings: list[tuple[float, ...]]) -> DataFrame:
    """An untrained model for each station and each of the settings, numbered from 1."""
    trials = F.array(*[F.struct(F.lit(k + 1).alias("trial"), F.array(*[F.lit(float(v)) for v in s]).alias("settings")) for k, s in enumerate(settings)])
    return stations.select("station_id", F.inline(trials)).selectExpr("*", "X'' AS state", "CAST(array() AS array<double>) AS losses", "false AS done")


def _with_models(blocks: DataFrame, models: DataFrame) -> DataFrame:
    return blocks.join(models.groupBy("station_id").agg(F.collect_list(F.struct("trial", "settings", "state")).alias("models")), "station_id")


def _numbers(values: pa.Array, row: int) -> np.ndarray:
    return values[row].values.to_numpy(zero_copy_only=False)


def _opened(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Every block of a batch: its place, matrix of features, labels, part, points and models."""
    for i in range(batch.num_rows):
        y = _numbers(batch["label"], i)
        models = [(m["trial"], np.asarray(m["settings"]), np.frombuffer(m["state"])) for m in batch["models"][i].as_py()]
        yield i, _numbers(batch["x"], i).reshape(len(y), -1), y, batch["part"][i].as_py(), _numbers(batch["points"], i), models


def improved(blocks: DataFrame, models: DataFrame, sums: Sums, step: Step, root: str, rounds: int) -> DataFrame:
    """The models after at most ``rounds`` rounds, whose tables are kept under ``root``."""
    spark = blocks.sparkSession
    ship_package(spark)

    def block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, x, y, part, points, opened in _opened(batch):
                order = f"{part} {batch['year'][i]}"
                for trial, settings, state in opened:
                    found = np.asarray(sums(x, y, part, points, settings, state), float)
                    yield pa.RecordBatch.from_pydict({
                        "station_id": pa.array([batch["station_id"][i].as_py()], pa.int64()), "trial": pa.array([trial], pa.int32()),
                        "settings": pa.array([settings.tolist()], pa.list_(pa.float64())), "state": pa.array([state.tobytes()], pa.binary()),
                        "block": pa.array([order]), "sums": pa.array([found.tobytes()], pa.binary())})

    def next_state(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("block")
        one, total = pdf.iloc[0], np.sum([np.frombuffer(s) for s in pdf["sums"]], axis=0)
        state, losses, done = step(total, np.asarray(one["settings"]), np.frombuffer(one["state"]))
        return pd.DataFrame({"station_id": [one["station_id"]], "trial": [one["trial"]], "settings": [one["settings"]],
                             "state": [np.asarray(state, float).tobytes()], "losses": [losses], "done": [bool(done)]})

    last = 0
    for k in range(rounds):
        path, last = f"{root}/round={k}", k
        if not table_exists(spark, path):
            (_with_models(blocks, models)
             .mapInArrow(block_sums, "station_id long, trial int, settings array<double>, state binary, block string, sums binary")
             .groupBy("station_id", "trial").applyInPandas(next_state, MODEL_SCHEMA).write.mode("overwrite").parquet(path))
        models = spark.read.schema(MODEL_SCHEMA).parquet(path).where("NOT done")
        if models.isEmpty():
            break
    tables = spark.read.schema(f"{MODEL_SCHEMA}, round int").option("basePath", root).parquet(*[f"{root}/round={k}" for k in range(last + 1)])
    return tables.where(F.col("done") | (F.col("round") == last)).drop("round")


def predicted(blocks: DataFrame, models: DataFrame, predict: Predict) -> DataFrame:
    """``(station_id, trial, part, ts, label, prediction)`` for every row of the blocks and every model of its station."""
    ship_package(blocks.sparkSession)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, x, _, _, points, opened in _opened(batch):
                for trial, settings, state in opened:
                    kept = {c: batch[c].slice(i, 1) for c in ("station_id", "part", "ts", "label")}
                    yield pa.RecordBatch.from_pydict({**kept, "trial": pa.array([trial], pa.int32()),
                                                      "prediction": pa.array([predict(x, points, settings, state)], pa.list_(pa.float64()))})

    types = "station_id long, part string, ts array<timestamp_ntz>, label array<double>, trial int, prediction array<double>"
    return (_with_models(blocks, models).mapInArrow(scored, types)
            .select("station_id", "trial", "part", F.inline(F.arrays_zip("ts", "label", "prediction"))))
