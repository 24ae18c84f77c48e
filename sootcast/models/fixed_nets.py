"""Scoring lookback windows with stored small networks, entirely in Spark SQL.

The recurrent and convolution passes are folds over the window's steps with
``aggregate``/``zip_with`` higher-order functions, so scoring stays inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def step_sum(weight: float = 1.0):
    """Weighted sum of one step's inputs, nulls counting as 0."""
    return lambda x: F.aggregate(x, F.lit(0.0), lambda s, v: s + F.coalesce(v, F.lit(0.0)) * weight)


def rnn_states(features: Column, w_in: float, w_rec: float, bias: float = 0.0) -> Column:
    """Hidden states of a one-unit ReLU RNN, one per step, oldest first (state starts at 0)."""
    x = step_sum(w_in)

    def step(acc, xt):
        prev = F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0))
        h = F.greatest(F.lit(0.0), x(xt) + bias + w_rec * prev)
        return F.concat(acc, F.array(h))

    return F.aggregate(features, F.array().cast("array<double>"), step)


def score_fixed_rnn(windows: DataFrame, w_in: float = 0.1, w_rec: float = 0.5,
                    head_w: float = 2.0, head_b: float = 1.0, per_step: bool = False) -> DataFrame:
    """Prediction ``head_w * h + head_b`` after the last step (or after every step)."""
    outs = F.transform(rnn_states(F.col("features"), w_in, w_rec), lambda h: h * head_w + head_b)
    keys = ["station_id", "split", "label_ts"]
    if per_step:
        return (windows.select(*keys, F.posexplode(outs).alias("step", "output"))
                .withColumn("step", F.col("step").cast("int")))
    return windows.select(*keys, "label", F.element_at(outs, -1).alias("prediction"))


def score_fixed_tdnn(windows: DataFrame, kernel: tuple[float, float] = (-1.0, 1.0),
                     bias: float = -1.5, head_w: float = 1.0, head_b: float = 1.0) -> DataFrame:
    """One-filter, kernel-2 convolution over step sums, ReLU, then a linear head."""
    s = F.transform("features", step_sum(1.0))
    n = F.size(s)
    conv = F.zip_with(F.slice(s, 1, n - 1), F.slice(s, 2, n - 1),
                      lambda a, b: F.greatest(F.lit(0.0), a * kernel[0] + b * kernel[1] + bias))
    pred = F.aggregate(conv, F.lit(head_b), lambda acc, v: acc + v * head_w)
    return windows.select("station_id", "split", "label_ts", "label", pred.alias("prediction"))
