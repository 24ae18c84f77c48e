"""Zone-free time arithmetic on ``timestamp_ntz`` columns.

Everything is computed as whole microseconds from a zone-free epoch, so no
session time zone ever shifts a value (``date_trunc`` would go through the
session zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz(text: str) -> Column:
    """A zone-free timestamp literal, e.g. ``ntz('2019-07-01 00:00:00')``."""
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def to_micros(ts) -> Column:
    return F.timestamp_diff("MICROSECOND", epoch(), ts)


def from_micros(us) -> Column:
    return F.timestamp_add("MICROSECOND", us, epoch())


def floor_to(ts, step_micros: int | Column) -> Column:
    """Start of the bucket holding ``ts``, for buckets of a length that divides a day.

    ``ts`` enters once: filters on the result are pushed down and repeat its expression.
    """
    step = step_micros if isinstance(step_micros, Column) else F.lit(step_micros)
    first = ntz("0001-01-01 00:00:00")  # nothing lies before it, so rounding towards it is rounding down
    us = F.timestamp_diff("MICROSECOND", first, ts)
    return F.timestamp_add("MICROSECOND", F.call_function("div", us, step) * step, first)


def hour_start(ts) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def day_start(ts) -> Column:
    return (F.col(ts) if isinstance(ts, str) else ts).cast("date").cast("timestamp_ntz")


def month_start(ts) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    z = F.lit(0)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), z, z, z)


def add_months(ts, months) -> Column:
    """Same day and time ``months`` later (day clamped to the month's end)."""
    return F.timestamp_add("MONTH", months, ts)


def snap(ts, minutes) -> Column:
    """Nearest multiple of ``minutes`` since midnight; exact halves go to the even multiple.

    ``minutes`` of 0 leaves the timestamp as it is.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    minutes = F.col(minutes) if isinstance(minutes, str) else minutes
    day = day_start(ts)
    step = F.greatest(minutes.cast("long"), F.lit(1)) * MICROS_PER_MINUTE
    # a day has few enough microseconds for the quotient to tell exact halves
    k = F.rint(F.timestamp_diff("MICROSECOND", day, ts) / step).cast("long")
    return F.when(minutes > 0, F.timestamp_add("MICROSECOND", k * step, day)).otherwise(ts)


_ISO = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
_DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"


def parse_sheet_date(text) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or day-first ``dd/MM/yyyy HH:mm`` text.

    Surrounding white space is ignored; any other text, or an impossible date,
    gives null. No time zone is applied.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)

    def part(pattern, i):
        return F.regexp_extract(t, pattern, i).cast("int")

    iso = F.try_make_timestamp_ntz(part(_ISO, 1), part(_ISO, 2), part(_ISO, 3),
                                   part(_ISO, 4), part(_ISO, 5), part(_ISO, 6))
    day_first = F.try_make_timestamp_ntz(part(_DAY_FIRST, 3), part(_DAY_FIRST, 2),
                                         part(_DAY_FIRST, 1), part(_DAY_FIRST, 4),
                                         part(_DAY_FIRST, 5), F.lit(0))
    return (F.when(t.rlike(_ISO), iso)
            .when(t.rlike(_DAY_FIRST), day_first)
            .otherwise(F.lit(None).cast("timestamp_ntz")))
