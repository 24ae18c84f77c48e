"""Joins against small lookup tables, broadcast only after their size is checked.

Rule and name tables are a handful of rows per channel and validity period, so
they normally ride along to every task and the big side never shuffles. That is
only safe while they stay small: ``lookup_side`` counts at most
``max_rows + 1`` rows of the lookup (one cheap job over a config table) and
marks it for broadcast only within the bound. Beyond it the join is left to the
planner as a shuffle join on its equality keys, where adaptive execution splits
hot keys (one channel may carry a third of all readings).

Lookups derived from one table (a projection, a dedup, merged periods) have
no more rows than it, so callers name that table as ``bounded_by``: it is
counted once per DataFrame object, and every lookup derived from it reuses
the answer.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# rows a lookup table may have and still be copied to every task
LOOKUP_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads no more than ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


_checked: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def lookup_side(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS,
                bounded_by: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcast when it fits the bound, else unchanged for a shuffle join.

    ``bounded_by`` is a table with at least as many rows as ``df``; when given,
    it is the one counted (once per object).
    """
    source = df if bounded_by is None else bounded_by
    answers = _checked.setdefault(source, {})
    if max_rows not in answers:
        answers[max_rows] = fits_broadcast(source, max_rows)
    return F.broadcast(df) if answers[max_rows] else df
