"""Projection, completeness and calendar splits of the hourly station table.

Split boundaries depend on each station's own first hour, so they are
computed with window aggregates partitioned by station: one exchange on
``station_id`` brings a station's hours together (at most one row per hour of
its span) and every later per-station statistic reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sootcast.channels import DEFAULT_CHANNELS, check_channels
from sootcast.functions.timeexpr import MICROS_PER_HOUR, add_months, day_start, month_start, ntz

SPLITS = ["train", "val", "test"]
BOUND_COLUMNS = ["t0", "train_end", "val_start", "val_end", "test_start", "last_ts"]


def select_channels(df: DataFrame, channels: list[str] | None = None,
                    keys: tuple[str, ...] = ("station_id", "ts")) -> DataFrame:
    """Keep the keys and the named channels, in the given order (names match exactly)."""
    channels = check_channels(channels or DEFAULT_CHANNELS)
    return df.select(*keys, *channels)


def drop_incomplete(df: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """Keep rows where every named channel has a value."""
    channels = channels or DEFAULT_CHANNELS
    return df.dropna(how="any", subset=channels)


def on_grid(ts, start, step_micros: int = MICROS_PER_HOUR) -> Column:
    """True when ``ts`` lies a whole number of steps after ``start``."""
    return F.pmod(F.timestamp_diff("MICROSECOND", start, ts), F.lit(step_micros)) == 0


def filter_time_grid(df: DataFrame, start: str, end: str, step_hours: int = 3,
                     closed: bool = False, ts: str = "ts") -> DataFrame:
    """Rows with ``start <= ts < end`` (or ``<= end`` when closed) on a grid anchored at start.

    The grid test counts whole minutes from ``start``; the range test is a
    literal comparison that the scan can push down.
    """
    lo, hi = ntz(start), ntz(end)
    upper = F.col(ts) <= hi if closed else F.col(ts) < hi
    minutes = F.timestamp_diff("MINUTE", lo, F.col(ts))
    return df.where((F.col(ts) >= lo) & upper & (F.pmod(minutes, F.lit(step_hours * 60)) == 0))


def _months(count: int | Column) -> Column:
    if isinstance(count, Column):
        return count
    if int(count) != count:
        raise ValueError("month counts must be whole numbers")
    return F.lit(int(count))


def with_split_bounds(df: DataFrame, train_months: int | Column = 12, val_months: int | Column = 6,
                      key: str | list[str] = "station_id", eligible: Column | None = None) -> DataFrame:
    """Add each station's calendar boundaries to its rows.

    ``t0`` first hour; train is ``[t0, t0 + train_months)``; with ``a`` the last
    train hour, validation starts at the first instant of the month after ``a``
    and lasts ``val_months``; with ``b`` its last hour, test starts at midnight
    of the day after ``b`` and runs through the station's last hour. Bounds with
    no defining row are null. Only ``eligible`` rows (all rows by default)
    define the bounds, but every row receives them. Month counts may be columns that
    are constant within a ``key``.
    """
    train_months, val_months = _months(train_months), _months(val_months)
    w = Window.partitionBy(key)
    ok = F.lit(True) if eligible is None else eligible
    ts = F.when(ok, F.col("ts"))
    out = (df.withColumn("t0", F.min(ts).over(w))
           .withColumn("last_ts", F.max(ts).over(w))
           .withColumn("train_end", add_months(F.col("t0"), train_months))
           .withColumn("_a", F.max(F.when(ts < F.col("train_end"), ts)).over(w))
           .withColumn("val_start", add_months(month_start(F.col("_a")), F.lit(1)))
           .withColumn("val_end", add_months(F.col("val_start"), val_months))
           .withColumn("_b", F.max(F.when((ts >= F.col("val_start")) & (ts < F.col("val_end")), ts))
                       .over(w))
           .withColumn("test_start", F.timestamp_add("DAY", F.lit(1), day_start(F.col("_b")))))
    return out.drop("_a", "_b")


def split_label(ts: Column | None = None) -> Column:
    """train / val / test / unassigned from the bound columns (hourly grid per range)."""
    ts = F.col("ts") if ts is None else ts
    t0, te = F.col("t0"), F.col("train_end")
    vs, ve = F.col("val_start"), F.col("val_end")
    xs, last = F.col("test_start"), F.col("last_ts")
    return (F.when((ts >= t0) & (ts < te) & on_grid(ts, t0), F.lit("train"))
            .when((ts >= vs) & (ts < ve) & on_grid(ts, vs), F.lit("val"))
            .when((ts >= xs) & (ts <= last) & on_grid(ts, xs), F.lit("test"))
            .otherwise(F.lit("unassigned")))


def calendar_split(df: DataFrame, train_months: int = 12, val_months: int = 6,
                   keep_bounds: bool = False) -> DataFrame:
    """Label every row train, val, test or unassigned by calendar months from its station's start."""
    out = with_split_bounds(df, train_months, val_months).withColumn("split", split_label())
    return out if keep_bounds else out.drop(*BOUND_COLUMNS)


def calendar_bounds(df: DataFrame, train_months: int = 12, val_months: int = 6) -> DataFrame:
    """One row per station with its split boundaries (reuses the station partitioning)."""
    b = with_split_bounds(df, train_months, val_months)
    return b.groupBy("station_id").agg(*[F.first(c).alias(c) for c in BOUND_COLUMNS]).select(
        "station_id", "t0", "train_end", "val_start", "val_end", "test_start", "last_ts")


def label_complete_bounds(df: DataFrame, channels: list[str], train_months: int = 12,
                          val_months: int = 6) -> DataFrame:
    """Label every row by the boundaries its station's complete rows define."""
    complete = F.lit(True)
    for c in channels:
        complete = complete & F.col(c).isNotNull()
    out = with_split_bounds(df, train_months, val_months, eligible=complete)
    return out.withColumn("split", split_label()).drop(*BOUND_COLUMNS)


def missing_report(labelled: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """Missing and valid counts per station, split (and 'all') and channel.

    One rollup over the wide rows gives both the per-split and the all-rows
    counts in a single pass; the per-channel unpivot then runs on one row per
    station and split instead of on every hour.
    """
    channels = channels or DEFAULT_CHANNELS
    counts = (labelled.rollup("station_id", "split")
              .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("_n"),
                   *[F.count(c).alias(c) for c in channels])
              .where(F.col("_g") < 3)
              .withColumn("split", F.when(F.col("_g") == 0, F.col("split")).otherwise(F.lit("all"))))
    long = counts.unpivot(["station_id", "split", "_n"], channels, "channel", "n_valid")
    return long.select("station_id", "split", "channel",
                       (F.col("_n") - F.col("n_valid")).alias("n_missing"),
                       F.col("n_valid").cast("long").alias("n_valid"))


def split_summary(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("station_id", "split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
