"""Value and name cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def missing_as_null(value) -> Column:
    """NaN becomes null; everything else is kept."""
    v = _c(value)
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def clean_value(value, negatives: str = "absolute") -> Column:
    """The value with NaN as missing and negative values treated as ``negatives`` says.

    ``absolute`` (sub-zero readings are taken as sensor noise) drops the sign, ``zero``
    gives 0, ``missing`` null, and ``keep`` leaves them, as for temperatures in frost.
    """
    v = missing_as_null(value)
    if negatives == "absolute":
        return F.abs(v)
    if negatives == "zero":
        return F.when(v < 0, 0.0).otherwise(v)
    if negatives == "missing":
        return F.when(v >= 0, v)
    if negatives == "keep":
        return v
    raise ValueError(f"unknown treatment of negative values {negatives!r}; use absolute, zero, missing or keep")


def clean_channel_value(channel, value, negatives: dict[str, str]) -> Column:
    """``clean_value`` with a treatment per channel; channels not named get ``absolute``."""
    out = clean_value(value)
    for name, treatment in negatives.items():
        out = F.when(_c(channel) == name, clean_value(value, treatment)).otherwise(out)
    return out


def channel_key(text) -> Column:
    """Match key of a logged channel name: trimmed, upper-cased, '.' removed."""
    return F.upper(F.regexp_replace(F.trim(_c(text)), r"\.", ""))
