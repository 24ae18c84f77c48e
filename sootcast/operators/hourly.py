"""Hourly means, empty-hour filling and the wide station table.

Hours are fixed one-hour buckets, so a mean is one partial-then-final hash
aggregation keyed by station and hour: the hot station's rows spread over
thousands of hour keys and never pile into one task. Filling empty hours
orders each station's hours (at most one row per hour of its span, however
many raw readings it has) and emits the missing ones after each present hour.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sootcast.channels import STATION_CHANNELS
from sootcast.functions.timeexpr import MICROS_PER_MINUTE, floor_to
from sootcast.operators.lookup import lookup_side


def hourly_means(clean: DataFrame) -> DataFrame:
    """Mean, count of values and count of rows per station, channel and hour."""
    return (clean.groupBy("station_id", "channel", F.col("hour").alias("ts"))
            .agg(F.avg("value_clean").alias("value_mean"),
                 F.count("value_clean").alias("n_values"),
                 F.count(F.lit(1)).alias("n_rows")))


def densify(df: DataFrame, keys: list[str], ts: str = "ts",
            present_flag: str | None = None, step_minutes: Column | None = None) -> DataFrame:
    """Add an all-null row for every missing hour between a group's first and last.

    ``step_minutes`` gives another step than an hour; it may differ between groups.

    One pass: ordered by time within its group, every row emits itself plus the
    empty hours up to the next present one (``lead``). No grid is joined back,
    so the input plan runs once. ``present_flag`` names an optional boolean
    column that is true for input rows and false for added ones.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    minutes = F.lit(60) if step_minutes is None else step_minutes
    step = F.make_dt_interval(mins=minutes)
    nxt = F.lead(ts).over(w)
    first_gap = F.timestamp_add("MINUTE", minutes, F.col(ts))
    last_gap = F.timestamp_add("MINUTE", -minutes, F.col("_next"))
    gaps = F.when(F.col("_next") > first_gap, F.sequence(first_gap, last_gap, step))
    gaps = F.coalesce(gaps, F.array().cast(f"array<{df.schema[ts].dataType.simpleString()}>"))
    hours = F.concat(F.array(F.struct(F.col(ts).alias("h"), F.lit(True).alias("p"))),
                     F.transform(gaps, lambda h: F.struct(h.alias("h"), F.lit(False).alias("p"))))
    values = [c for c in df.columns if c not in keys and c != ts]
    out = (df.withColumn("_next", nxt)
           .select(*keys, *values, F.explode(hours).alias("_e")))
    cols = [*[F.col(k) for k in keys], F.col("_e.h").alias(ts),
            *[F.when(F.col("_e.p"), F.col(c)).alias(c) for c in values]]
    if present_flag:
        cols.append(F.col("_e.p").alias(present_flag))
    return out.select(*cols)


def wide_hourly(clean: DataFrame, keys: list[str] | None = None,
                apply_factor: bool = False) -> DataFrame:
    """One row per station and hour with a mean column per channel.

    A single aggregation over the long rows replaces a chain of outer joins
    between per-channel tables; a channel with nothing in that hour is null.
    """
    keys = keys or ["station_id"]
    v = F.col("value_clean") * F.col("unit_factor") if apply_factor else F.col("value_clean")
    aggs = [F.avg(F.when(F.col("channel") == c, v)).alias(c) for c in STATION_CHANNELS]
    return clean.groupBy(*keys, F.col("hour").alias("ts")).agg(*aggs)


def station_hourly(clean: DataFrame) -> DataFrame:
    """The hourly station table: unit-converted means on a gap-free hour grid per station."""
    wide = wide_hourly(clean, apply_factor=True)
    return densify(wide, ["station_id"]).select("station_id", "ts", *STATION_CHANNELS)


def station_periods(clean: DataFrame, periods: list[int]) -> DataFrame:
    """The station table for buckets of several lengths at once, in minutes that divide a day.

    Every value enters one bucket, the longest that all periods are made of, counted from
    midnight. The periods add up the buckets' sums and counts, so a day's mean is that of its
    single values, and tasks hold no value's bucket more than once.
    """
    if not periods or any(p < 1 or 1440 % p for p in periods):
        raise ValueError("periods are whole minutes that divide a day")
    start = lambda ts, minutes: floor_to(ts, minutes.cast("long") * MICROS_PER_MINUTE)
    value = {c: F.when(F.col("channel") == c, F.col("value_clean") * F.col("unit_factor")) for c in STATION_CHANNELS}
    buckets = (clean.groupBy("station_id", start("ts_snapped", F.lit(gcd(*periods))).alias("bucket"))
               .agg(*[F.sum(v).alias(c) for c, v in value.items()], *[F.count(v).alias(f"n_{c}") for c, v in value.items()]))
    keys = ["period_minutes", "station_id"]
    means = (buckets.withColumn("period_minutes", F.explode(F.array(*[F.lit(int(p)) for p in sorted(set(periods))])))
             .groupBy(*keys, start("bucket", F.col("period_minutes")).alias("ts"))
             .agg(*[F.try_divide(F.sum(c), F.sum(f"n_{c}")).alias(c) for c in STATION_CHANNELS]))
    return densify(means, keys, step_minutes=F.col("period_minutes")).select(*keys, "ts", *STATION_CHANNELS)


def convert_units(means: DataFrame, rules: DataFrame) -> DataFrame:
    """Hourly means times the unit factor of the rule valid at the hour start."""
    r = lookup_side(rules.select(F.col("channel").alias("_c"), F.col("valid_from").alias("_f"),
                                 F.col("valid_to").alias("_t"), "unit_factor"), bounded_by=rules)
    cond = ((F.col("channel") == F.col("_c")) & (F.col("_f") <= F.col("ts"))
            & (F.col("_t").isNull() | (F.col("ts") < F.col("_t"))))
    return (means.join(r, cond, "left")
            .select("station_id", "channel", "ts",
                    (F.col("value_mean") * F.col("unit_factor")).alias("value")))
