"""Support-vector regression with a Gaussian kernel, for many stations and settings at once.

The kernel is expressed by features: a row's similarities to a number of landmarks, train
rows of its station, made independent of each other. A station with no more train rows
than landmarks gets the exact kernel. On such features the model is linear, and its loss,
``0.5 |w|^2 + C * sum(max(0, |y - f(x)| - epsilon))``, is lowered by least squares whose
weights follow from the last errors. These need only sums of products of the features.

The squares lie above the loss and touch it at the last errors, so no step raises it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sootcast.models import rounds

#: Added to the landmarks' similarity with themselves, so that equal landmarks do no harm.
JITTER = 1e-6
#: The least distance from the edge of the tube that a row's weight is taken from.
LEAST_DISTANCE = 1e-4
#: How far to go in the direction of the least squares; up to 2 the loss still falls.
STRIDE = 1.7
#: A model is finished when a round lowers its loss by less than this share.
TOLERANCE = 1e-4


def landmarks(rows: DataFrame, count: int) -> DataFrame:
    """The features of ``count`` train rows of every station, chosen by a hash of their hour, as one flat array."""
    drawn = Window.partitionBy("station_id").orderBy(F.xxhash64("ts"), "ts")
    return (rows.where("split = 'train'").withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= count)
            .groupBy("station_id").agg(F.array_sort(F.collect_list(F.struct("place", "features"))).alias("rows"))
            .select("station_id", F.flatten("rows.features").alias("points")))


def similarity(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    """``exp(-gamma |x - z|^2)`` of every row of ``a`` with every row of ``b``."""
    return np.exp(-gamma * np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def kernel_features(x: np.ndarray, points: np.ndarray, gamma: float) -> np.ndarray:
    """One feature per landmark, whose products approximate the kernel, and a last one of 1."""
    points = points.reshape(-1, x.shape[1])
    root = np.linalg.cholesky(similarity(points, points, gamma) + JITTER * np.eye(len(points)))
    return np.column_stack([np.linalg.solve(root, similarity(points, x, gamma)).T, np.ones(len(x))])


def tube_sums(x: np.ndarray, y: np.ndarray, part: str, points: np.ndarray, settings: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Loss outside the tube, and products of the features with themselves and the targets of the least squares."""
    _, gamma, epsilon = settings
    features = kernel_features(x, points, gamma)
    error = y - features @ state if len(state) else y
    above, below = (np.maximum(np.abs(e), LEAST_DISTANCE) for e in (error - epsilon, error + epsilon))
    weight = 0.5 / above + 0.5 / below
    aim = (y - epsilon + above) * 0.5 / above + (y + epsilon - below) * 0.5 / below
    products = (features.T * weight) @ features
    return np.concatenate([[np.maximum(0, np.abs(error) - epsilon).sum()], features.T @ aim, products[np.triu_indices(len(products))]])


def next_weights(sums: np.ndarray, settings: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list[float], bool]:
    """The weights after one step of least squares, and the loss before it."""
    size = int((np.sqrt(8 * len(sums) + 1) - 3) / 2)
    products = np.zeros((size, size))
    products[np.triu_indices(size)] = sums[1 + size:]
    products += np.triu(products, 1).T
    now = state if len(state) else np.zeros(size)
    penalty = np.append(np.ones(size - 1), 0.0)
    loss = 0.5 * float(penalty @ now**2) + settings[0] * sums[0]
    found = np.linalg.solve(settings[0] * products + np.diag(penalty), settings[0] * sums[1:1 + size])
    step = STRIDE * (found - now)
    gain = 0.5 * float(step @ (settings[0] * products + np.diag(penalty)) @ step)
    return now + step, [loss], gain <= TOLERANCE * max(loss, 1e-12)


def predict(x: np.ndarray, points: np.ndarray, settings: np.ndarray, state: np.ndarray) -> np.ndarray:
    return kernel_features(x, points, settings[1]) @ state


def fit_score(rows: DataFrame, settings: list[tuple[float, float, float]], root: str, count: int = 256, most_rounds: int = 30) -> DataFrame:
    """Fit every ``(C, gamma, epsilon)`` on each station's train rows and score all its rows.

    ``rows`` has ``station_id, ts, split, label, features``. Returned are ``station_id,
    trial, split, ts, label, prediction``, trials numbered from 1 in the order of ``settings``.
    """
    points = landmarks(rows, count)
    blocks = rounds.year_blocks(rows.withColumnRenamed("split", "part"), points).checkpoint()
    models = rounds.new_models(blocks.select("station_id").distinct(), settings)
    fitted = rounds.improved(blocks.where("part = 'train'"), models, tube_sums, next_weights, root, most_rounds)
    return rounds.predicted(blocks, fitted, predict).withColumnRenamed("part", "split")
