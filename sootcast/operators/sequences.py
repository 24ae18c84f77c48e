"""Lookback windows for sequence models.

A window never crosses a station or a split. Both kinds are window-function
frames over ``(station_id, split)`` partitions ordered by time; a partition
holds at most one row per hour of one station's split period, so the frame
buffers stay bounded however many stations or readings there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sootcast.channels import DEFAULT_PREDICTORS, DEFAULT_TARGET
from sootcast.functions.timeexpr import MICROS_PER_HOUR, to_micros

SEQUENCE_COLUMNS = ["station_id", "split", "label_ts", "window_end", "features", "label"]


def _step(predictors: list[str]):
    return F.array(*[F.col(c).cast("double") for c in predictors])


def row_sequences(df: DataFrame, length: int = 2, label: str = "next",
                  target: str = DEFAULT_TARGET, predictors: list[str] | None = None) -> DataFrame:
    """Windows of ``length`` consecutive rows, ignoring time gaps.

    For ``n`` rows of a station and split there are ``max(n - length, 0)``
    windows; window ``i`` holds rows ``i .. i+length-1`` (oldest first) and is
    labelled by row ``i+length`` (``label='next'``) or by row ``i``
    (``label='first'``).
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    if label not in ("next", "first"):
        raise ValueError("label is 'next' or 'first'")
    predictors = predictors or DEFAULT_PREDICTORS
    part = Window.partitionBy("station_id", "split")
    w = part.orderBy("ts")
    frame = w.rowsBetween(0, length - 1)
    out = (df.withColumn("_step", _step(predictors))
           .withColumn("_rn", F.row_number().over(w))
           .withColumn("_n", F.count(F.lit(1)).over(part))
           .withColumn("features", F.collect_list("_step").over(frame))
           .withColumn("window_end", F.lead("ts", length - 1).over(w)))
    if label == "next":
        out = (out.withColumn("label", F.lead(target, length).over(w))
               .withColumn("label_ts", F.lead("ts", length).over(w)))
    else:
        out = out.withColumn("label", F.col(target)).withColumn("label_ts", F.col("ts"))
    return out.where(F.col("_rn") <= F.col("_n") - length).select(*SEQUENCE_COLUMNS)


def time_sequences(df: DataFrame, length: int = 6, horizon: int = 0,
                   target: str = DEFAULT_TARGET, predictors: list[str] | None = None,
                   autoregressive: bool = False) -> DataFrame:
    """Gap-aware windows: the ``length`` hours ending ``horizon`` hours before each label hour.

    For a label at ``t`` the window is the rows of the same station and split
    with ``ts`` in ``(t - horizon - length, t - horizon]`` hours; it is kept only
    when all ``length`` hours exist (null values inside are kept) and is never
    padded. With ``autoregressive`` each step starts with the target's own
    value, which needs ``horizon >= 1`` so the label is never a feature.
    """
    if length < 1 or horizon < 0:
        raise ValueError("length must be at least 1 and horizon at least 0")
    if autoregressive and horizon < 1:
        raise ValueError("autoregressive windows need horizon >= 1, or the label is a feature")
    predictors = predictors or DEFAULT_PREDICTORS
    cols = ([target] if autoregressive else []) + list(predictors)
    slot = F.floor(to_micros(F.col("ts")) / MICROS_PER_HOUR)
    w = (Window.partitionBy("station_id", "split").orderBy("_slot")
         .rangeBetween(-(horizon + length - 1), -horizon))
    out = (df.withColumn("_slot", slot)
           .withColumn("_win", F.collect_list(F.struct(F.col("_slot").alias("s"),
                                                       _step(cols).alias("x"))).over(w))
           .where(F.size("_win") == length))
    return out.select(
        "station_id", "split", F.col("ts").alias("label_ts"),
        F.timestamp_add("HOUR", F.lit(-horizon), F.col("ts")).alias("window_end"),
        F.transform(F.array_sort("_win"), lambda e: e["x"]).alias("features"),
        F.col(target).cast("double").alias("label"))
