"""Reference SQL (DuckDB dialect) for the model-input jobs.

Boundaries are computed with grouped self-joins, windows with range joins,
so the statements share no formulation with the window-function jobs.
"""

from sootcast.plans.ingest_sql import _ALL_SOURCES, _wide

_MODEL = ["BC", "NO2", "O3", "N", "PM25", "T", "RH"]
_PRED = ["NO2", "O3", "N", "PM25", "T", "RH"]
_NOT_NULL = " AND ".join(f'"{c}" IS NOT NULL' for c in _MODEL)
_COLS = ", ".join(f'"{c}"' for c in _MODEL)

_BOUNDS = _ALL_SOURCES + f""",
wide AS (SELECT station_id, hour AS ts, {_wide('v * unit_factor')} FROM all_hourly
         GROUP BY station_id, hour),
complete AS (SELECT station_id, ts, {_COLS} FROM wide WHERE {_NOT_NULL}),
b1 AS (SELECT station_id, min(ts) AS t0, max(ts) AS last_ts,
              min(ts) + INTERVAL 12 MONTH AS train_end FROM complete GROUP BY station_id),
a AS (SELECT c.station_id, max(c.ts) AS a FROM complete c JOIN b1 USING (station_id)
      WHERE c.ts < b1.train_end GROUP BY c.station_id),
b2 AS (SELECT b1.*, CAST(date_trunc('month', a.a) AS TIMESTAMP) + INTERVAL 1 MONTH AS val_start
       FROM b1 LEFT JOIN a USING (station_id)),
b3 AS (SELECT *, val_start + INTERVAL 6 MONTH AS val_end FROM b2),
bb AS (SELECT c.station_id, max(c.ts) AS b FROM complete c JOIN b3 USING (station_id)
       WHERE c.ts >= b3.val_start AND c.ts < b3.val_end GROUP BY c.station_id),
bounds AS (SELECT b3.*, CAST(date_trunc('day', bb.b) AS TIMESTAMP) + INTERVAL 1 DAY AS test_start
           FROM b3 LEFT JOIN bb USING (station_id)),
labelled AS (
    SELECT c.*, CASE
        WHEN c.ts >= t0 AND c.ts < train_end AND (epoch_us(c.ts) - epoch_us(t0)) % 3600000000 = 0 THEN 'train'
        WHEN c.ts >= val_start AND c.ts < val_end AND (epoch_us(c.ts) - epoch_us(val_start)) % 3600000000 = 0 THEN 'val'
        WHEN c.ts >= test_start AND c.ts <= last_ts AND (epoch_us(c.ts) - epoch_us(test_start)) % 3600000000 = 0 THEN 'test'
        ELSE 'unassigned' END AS split
    FROM complete c JOIN bounds USING (station_id)
)"""

CALENDAR_SPLIT_SQL = _BOUNDS + f"\nSELECT station_id, ts, split, {_COLS} FROM labelled"

CALENDAR_BOUNDS_SQL = _BOUNDS + """
SELECT station_id, t0, train_end, val_start, val_end, test_start, last_ts FROM bounds"""

SPLIT_SUMMARY_SQL = _BOUNDS + """
SELECT station_id, split, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM labelled GROUP BY station_id, split"""

_TRAIN_LONG = " UNION ALL ".join(
    f"SELECT station_id, '{c}' AS channel, \"{c}\" AS x FROM labelled WHERE split = 'train'" for c in _MODEL)

FIT_SCALER_SQL = _BOUNDS + f""",
train_long AS ({_TRAIN_LONG})
SELECT station_id, channel, avg(x) AS "offset",
       CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM train_long GROUP BY station_id, channel"""


def _scaled(kind: str) -> str:
    if kind == "standard":
        stats = ", ".join(f'avg("{c}") AS "o_{c}", stddev_pop("{c}") AS "s_{c}"' for c in _MODEL)
    else:
        stats = ", ".join(f'min("{c}") AS "o_{c}", max("{c}") - min("{c}") AS "s_{c}"' for c in _MODEL)
    cols = ", ".join(
        f'("{c}" - "o_{c}") / (CASE WHEN "s_{c}" = 0 THEN 1.0 ELSE "s_{c}" END) AS "{c}"' for c in _MODEL)
    return _BOUNDS + f""",
stats AS (SELECT station_id, {stats} FROM labelled WHERE split = 'train' GROUP BY station_id),
scaled AS (SELECT l.station_id, l.ts, l.split, {cols}
           FROM labelled l JOIN stats USING (station_id) WHERE l.split IN ('train', 'val', 'test'))"""


STANDARD_SCALE_SQL = _scaled("standard") + "\nSELECT * FROM scaled"
MINMAX_SCALE_SQL = _scaled("minmax") + "\nSELECT * FROM scaled"

_FEATS = "[" + ", ".join(f'r."{c}"' for c in _PRED) + "]"

TIME_WINDOWS_SQL = _scaled("standard") + f"""
SELECT t.station_id, t.split, t.ts AS label_ts, t.ts AS window_end,
       list({_FEATS} ORDER BY r.ts) AS features, t."BC" AS label
FROM scaled t JOIN scaled r
  ON r.station_id = t.station_id AND r.split = t.split
 AND r.ts > t.ts - INTERVAL 6 HOUR AND r.ts <= t.ts
GROUP BY t.station_id, t.split, t.ts, t."BC"
HAVING count(*) = 6"""

ROW_WINDOWS_SQL = _scaled("standard") + f""",
numbered AS (SELECT *, row_number() OVER (PARTITION BY station_id, split ORDER BY ts) AS rn,
                    count(*) OVER (PARTITION BY station_id, split) AS n_in_split FROM scaled)
SELECT s.station_id, s.split, nx.ts AS label_ts, e.ts AS window_end,
       [[{", ".join(f's."{c}"' for c in _PRED)}], [{", ".join(f'e."{c}"' for c in _PRED)}]] AS features,
       nx."BC" AS label
FROM numbered s
JOIN numbered e ON e.station_id = s.station_id AND e.split = s.split AND e.rn = s.rn + 1
JOIN numbered nx ON nx.station_id = s.station_id AND nx.split = s.split AND nx.rn = s.rn + 2
WHERE s.rn <= s.n_in_split - 2"""

_MISSING_LONG = " UNION ALL ".join(
    f"SELECT station_id, split, '{c}' AS channel, \"{c}\" IS NULL AS miss FROM dense_labelled"
    for c in _MODEL)

MISSING_REPORT_SQL = _BOUNDS + f""",
grid AS (SELECT station_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
         FROM wide GROUP BY station_id),
dense AS (SELECT g.station_id, g.ts, {", ".join(f'w."{c}"' for c in _MODEL)}
          FROM grid g LEFT JOIN wide w USING (station_id, ts)),
dense_labelled AS (
    SELECT d.*, CASE
        WHEN d.ts >= t0 AND d.ts < train_end AND (epoch_us(d.ts) - epoch_us(t0)) % 3600000000 = 0 THEN 'train'
        WHEN d.ts >= val_start AND d.ts < val_end AND (epoch_us(d.ts) - epoch_us(val_start)) % 3600000000 = 0 THEN 'val'
        WHEN d.ts >= test_start AND d.ts <= last_ts AND (epoch_us(d.ts) - epoch_us(test_start)) % 3600000000 = 0 THEN 'test'
        ELSE 'unassigned' END AS split
    FROM dense d LEFT JOIN bounds USING (station_id)
),
cells AS ({_MISSING_LONG})
SELECT station_id, split, channel, count(*) FILTER (WHERE miss) AS n_missing,
       count(*) FILTER (WHERE NOT miss) AS n_valid FROM cells GROUP BY ALL
UNION ALL
SELECT station_id, 'all', channel, count(*) FILTER (WHERE miss), count(*) FILTER (WHERE NOT miss)
FROM cells GROUP BY station_id, channel"""

STATION_COVERAGE_SQL = _ALL_SOURCES + f""",
wide AS (SELECT station_id, hour AS ts, {_wide('v * unit_factor')} FROM all_hourly
         GROUP BY station_id, hour),
grid AS (SELECT station_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
         FROM wide GROUP BY station_id),
dense AS (SELECT g.station_id, g.ts, {", ".join(f'w."{c}"' for c in _MODEL)}
          FROM grid g LEFT JOIN wide w USING (station_id, ts))
SELECT d.station_id, CAST(date_trunc('month', d.ts) AS TIMESTAMP) AS month, s.station_kind, s.city,
       count(*) AS n_hours, count(*) FILTER (WHERE {_NOT_NULL}) AS n_complete,
       count(d."BC") AS n_bc
FROM dense d LEFT JOIN stations s USING (station_id)
GROUP BY d.station_id, month, s.station_kind, s.city"""

SERIES_BY_SPLIT_SQL = _BOUNDS + """
SELECT station_id, split, CAST(date_trunc('day', ts) AS TIMESTAMP) AS day, avg("BC") AS mean_value,
       min("BC") AS min_value, max("BC") AS max_value, count(*) AS n_rows
FROM labelled GROUP BY ALL"""

SELECTED_CHANNELS_SQL = _ALL_SOURCES + f""",
wide AS (SELECT station_id, hour AS ts, {_wide('v * unit_factor')} FROM all_hourly
         GROUP BY station_id, hour),
grid AS (SELECT station_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
         FROM wide GROUP BY station_id)
SELECT g.station_id, g.ts, {", ".join(f'w."{c}"' for c in _MODEL)}
FROM grid g LEFT JOIN wide w USING (station_id, ts)"""

COMPLETE_ROWS_SQL = _BOUNDS + "\nSELECT * FROM complete"

TIME_GRID_ROWS_SQL = _BOUNDS + """
SELECT * FROM complete
WHERE ts >= TIMESTAMP '2018-03-01 00:00:00' AND ts < TIMESTAMP '2018-09-01 00:00:00'
  AND date_diff('minute', TIMESTAMP '2018-03-01 00:00:00', ts) % 180 = 0"""

FEATURE_ROWS_SQL = _scaled("standard") + f"""
SELECT station_id, ts, split, "BC" AS label, [{", ".join(f'"{c}"' for c in _PRED)}] AS features
FROM scaled"""

_AR_FEATS = "[" + ", ".join(f'r."{c}"' for c in _MODEL) + "]"

AUTOREGRESSIVE_WINDOWS_SQL = _scaled("standard") + f"""
SELECT t.station_id, t.split, t.ts AS label_ts, t.ts - INTERVAL 1 HOUR AS window_end,
       list({_AR_FEATS} ORDER BY r.ts) AS features, t."BC" AS label
FROM scaled t JOIN scaled r
  ON r.station_id = t.station_id AND r.split = t.split
 AND r.ts > t.ts - INTERVAL 7 HOUR AND r.ts <= t.ts - INTERVAL 1 HOUR
GROUP BY t.station_id, t.split, t.ts, t."BC"
HAVING count(*) = 6"""

_WINDOWS = TIME_WINDOWS_SQL.replace("SELECT t.station_id, t.split, t.ts AS label_ts",
                                    ", windows AS (SELECT t.station_id, t.split, t.ts AS label_ts", 1)
# close the windows CTE: the grouped window statement becomes a named step
_WINDOWS = _WINDOWS.rstrip() + ")"
_STEP_SUMS = "list_transform(features, lambda f: list_sum(list_transform(f, lambda v: coalesce(v, 0.0))))"

FIXED_RNN_SQL = _WINDOWS + f"""
SELECT station_id, split, label_ts, label,
       2 * list_reduce(list_prepend(0.0, list_transform({_STEP_SUMS}, lambda s: 0.1 * s)),
                       lambda h, x: greatest(0.0, x + 0.5 * h)) + 1 AS prediction
FROM windows"""

FIXED_RNN_STEPS_SQL = _WINDOWS + f""",
steps AS (SELECT *, list_transform({_STEP_SUMS}, lambda s: 0.1 * s) AS xs FROM windows)
SELECT station_id, split, label_ts, CAST(k - 1 AS INT) AS step,
       2 * list_reduce(list_prepend(0.0, xs[1:k]), lambda h, x: greatest(0.0, x + 0.5 * h)) + 1 AS output
FROM steps, range(1, 7) r(k)"""

FIXED_TDNN_SQL = _WINDOWS + f""",
sums AS (SELECT *, {_STEP_SUMS} AS s FROM windows)
SELECT station_id, split, label_ts, label,
       list_sum(list_transform(range(1, 6), lambda j: greatest(0.0, s[j + 1] - s[j] - 1.5))) + 1 AS prediction
FROM sums"""

EXPERIMENT_COUNTS_SQL = _scaled("standard") + f""",
wins AS (
    SELECT t.station_id, t.split, t.ts
    FROM scaled t JOIN scaled r
      ON r.station_id = t.station_id AND r.split = t.split
     AND r.ts > t.ts - INTERVAL 6 HOUR AND r.ts <= t.ts
    GROUP BY t.station_id, t.split, t.ts HAVING count(*) = 6
),
nr AS (SELECT station_id, split, count(*) AS n_rows FROM scaled GROUP BY ALL),
nw AS (SELECT station_id, split, count(*) AS n_windows FROM wins GROUP BY ALL),
ns AS (SELECT DISTINCT station_id, 7 AS n_scaler_rows FROM labelled WHERE split = 'train')
SELECT nr.station_id, nr.split, nr.n_rows, coalesce(nw.n_windows, 0) AS n_windows,
       coalesce(ns.n_scaler_rows, 0) AS n_scaler_rows
FROM nr LEFT JOIN nw USING (station_id, split) LEFT JOIN ns USING (station_id)"""
