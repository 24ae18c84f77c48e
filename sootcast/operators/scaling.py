"""Scaling on training statistics, its inverse, feature masking and assembly.

Scaler state is ``offset`` and ``scale`` per station and channel, fitted on
train rows only with nulls skipped: the mean and population deviation
(standard) or the minimum and range (min-max); a zero scale counts as 1 so a
constant train column maps to 0. Values are never clipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sootcast.channels import DEFAULT_PREDICTORS, DEFAULT_TARGET


def _offset_scale(c: str, scaler: str, over=None) -> tuple[Column, Column]:
    x = F.col(c)
    if scaler == "standard":
        off, sc = F.avg(x), F.stddev_pop(x)
    elif scaler == "minmax":
        off, sc = F.min(x), F.max(x) - F.min(x)
    else:
        raise ValueError(f"unknown scaler {scaler!r}; use 'standard' or 'minmax'")
    if over is not None:
        off, sc = off.over(over), sc.over(over)
    return off, F.when(sc == 0, F.lit(1.0)).otherwise(sc)


def fit_scaler(labelled: DataFrame, channels: list[str], scaler: str = "standard") -> DataFrame:
    """Scaler table ``(station_id, channel, offset, scale)`` from train rows."""
    train = labelled.where(F.col("split") == "train")
    aggs = []
    for c in channels:
        off, sc = _offset_scale(c, scaler)
        aggs += [off.alias(f"{c}__offset"), sc.alias(f"{c}__scale")]
    wide = train.groupBy("station_id").agg(*aggs)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(f"{c}__offset").cast("double").alias("offset"),
                 F.col(f"{c}__scale").cast("double").alias("scale")) for c in channels]))
    return wide.select("station_id", pairs.alias("p")).select("station_id", "p.*")


def scale_splits(labelled: DataFrame, channels: list[str], scaler: str = "standard",
                 splits: tuple[str, ...] = ("train", "val", "test")) -> DataFrame:
    """Scale every channel of the split rows by its station's train statistics.

    Statistics are window aggregates over the station partition restricted to
    train rows, so no scaler table is joined back and no extra shuffle is added
    when the rows are already grouped by station (as after ``calendar_split``).
    """
    w = Window.partitionBy("station_id")
    cols = []
    for c in channels:
        train_c = F.when(F.col("split") == "train", F.col(c))
        if scaler == "standard":
            off, sc = F.avg(train_c).over(w), F.stddev_pop(train_c).over(w)
        elif scaler == "minmax":
            off = F.min(train_c).over(w)
            sc = F.max(train_c).over(w) - off
        else:
            raise ValueError(f"unknown scaler {scaler!r}; use 'standard' or 'minmax'")
        sc = F.when(sc == 0, F.lit(1.0)).otherwise(sc)
        cols.append(((F.col(c) - off) / sc).alias(c))
    others = [c for c in labelled.columns if c not in channels]
    out = labelled.select(*others, *cols)
    return out.where(F.col("split").isin(*splits)).select(*labelled.columns)


def apply_scaler(labelled: DataFrame, scaler_table: DataFrame, channels: list[str]) -> DataFrame:
    """Scale rows with a stored scaler table (one row per station and channel)."""
    wide = scaler_table.groupBy("station_id").agg(*[
        F.first(F.when(F.col("channel") == c, F.struct("offset", "scale")), ignorenulls=True).alias(f"_{c}")
        for c in channels])
    out = labelled.join(wide, "station_id")
    return out.select(*[((F.col(c) - F.col(f"_{c}.offset")) / F.col(f"_{c}.scale")).alias(c)
                        if c in channels else F.col(c) for c in labelled.columns])


def inverse(scaled: Column, offset: Column, scale: Column) -> Column:
    """Physical value of a scaled one: ``scaled * scale + offset`` (both scalers)."""
    return scaled * scale + offset


def cell_uniform(seed: int, *parts) -> Column:
    """A uniform number in [0, 1) that depends only on the seed and the given values."""
    h = F.xxhash64(F.lit(int(seed)), *parts)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def mask_features(df: DataFrame, predictors: list[str] | None = None, p: float = 0.1,
                  seed: int = 92, keys: tuple[str, ...] = ("station_id", "ts")) -> DataFrame:
    """Zero each predictor cell with probability ``p``; reproducible from the seed.

    Whether a cell is zeroed depends only on the seed, the row keys and the
    channel name, never on partitioning or row order. The rest is not rescaled.
    """
    predictors = predictors or DEFAULT_PREDICTORS
    cols = [F.when(cell_uniform(seed, *[F.col(k) for k in keys], F.lit(c)) < p, F.lit(0.0))
            .otherwise(F.col(c)).alias(c) if c in predictors else F.col(c) for c in df.columns]
    return df.select(*cols)


def assemble_features(df: DataFrame, target: str = DEFAULT_TARGET,
                      predictors: list[str] | None = None,
                      keys: tuple[str, ...] = ("station_id", "ts", "split")) -> DataFrame:
    """Tabular model rows: ``label`` is the target (found by name), ``features`` the predictors in order."""
    predictors = predictors or DEFAULT_PREDICTORS
    return df.select(*keys, F.col(target).alias("label"),
                     F.array(*[F.col(c).cast("double") for c in predictors]).alias("features"))
