"""Row-for-row comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, duck_con, sql: str, key: list[str], rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the SQL give the same rows; returns the row count."""
    got = spark_df.toPandas()
    want = duck_con.execute(sql).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    want = want[cols]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got_rows = sorted(((tuple(_norm(r[k]) for k in key), [r[c] for c in cols])
                       for _, r in got.iterrows()), key=lambda x: repr(x[0]))
    want_rows = sorted(((tuple(_norm(r[k]) for k in key), [r[c] for c in cols])
                        for _, r in want.iterrows()), key=lambda x: repr(x[0]))
    for (gk, g), (wk, w) in zip(got_rows, want_rows):
        assert gk == wk, f"key {gk} vs {wk}"
        for c, x, y in zip(cols, g, w):
            assert _close(x, y, rel), f"{c} at {gk}: {x!r} vs {y!r}"
    return len(got)
