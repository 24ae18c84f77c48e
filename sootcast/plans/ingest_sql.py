"""Reference SQL (DuckDB dialect) for the ingest jobs, used as independent checks.

Each constant states what one job returns over the raw tables registered as
views under their own names. They are written row-by-row and with window
ranking where the jobs use aggregations, so a shared mistake is unlikely.
"""

# Readings that survive ingest: known channel, latest version per sensor and
# timestamp, the rule valid at the raw timestamp, snapped and made absolute.
_CLEAN_READINGS = """
kept_readings AS (
    SELECT * FROM (
        SELECT DISTINCT r.*, k.channel AS canon
        FROM readings r
        JOIN (SELECT DISTINCT channel FROM channel_rules) k
          ON upper(k.channel) = upper(replace(trim(r.channel), '.', ''))
    ) QUALIFY row_number() OVER (PARTITION BY sensor_id, ts
                                 ORDER BY ingested_at DESC, reading_id DESC) = 1
),
ruled_readings AS (
    SELECT k.station_id, k.canon AS channel, k.ts, k.value, c.snap_minutes, c.unit_factor
    FROM kept_readings k JOIN channel_rules c
      ON c.channel = k.canon AND c.valid_from <= k.ts AND (c.valid_to IS NULL OR k.ts < c.valid_to)
)"""

_CLEAN_SHEETS = """
gas_once AS (SELECT DISTINCT * FROM gas_sheets),
gas_parsed AS (
    SELECT *, CASE
        WHEN regexp_full_match(trim(date), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
            THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(trim(date), '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}')
            THEN try_strptime(trim(date), '%d/%m/%Y %H:%M') END AS pts
    FROM gas_once
),
meteo_once AS (SELECT DISTINCT * FROM meteo_sheets),
sheet_cells AS (
    SELECT station_id, pts AS ts, 'SO2' AS src, SO2 AS value FROM gas_parsed WHERE pts IS NOT NULL
    UNION ALL SELECT station_id, pts, 'NO', NO FROM gas_parsed WHERE pts IS NOT NULL
    UNION ALL SELECT station_id, pts, 'NO2', NO2 FROM gas_parsed WHERE pts IS NOT NULL
    UNION ALL SELECT station_id, pts, 'O3', O3 FROM gas_parsed WHERE pts IS NOT NULL
    UNION ALL SELECT station_id, pts, 'CO', CO FROM gas_parsed WHERE pts IS NOT NULL
    UNION ALL SELECT station_id, pts, 'NOx', NOx FROM gas_parsed WHERE pts IS NOT NULL
    UNION ALL SELECT station_id, date, 'TEMP', TEMP FROM meteo_once
    UNION ALL SELECT station_id, date, 'HUM', HUM FROM meteo_once
    UNION ALL SELECT station_id, date, 'PRES', PRES FROM meteo_once
    UNION ALL SELECT station_id, date, 'Vmax', Vmax FROM meteo_once
),
ruled_sheets AS (
    SELECT s.station_id, c.channel, s.ts, s.value, c.snap_minutes, c.unit_factor
    FROM sheet_cells s JOIN channel_rules c
      ON c.source_name = s.src AND c.valid_from <= s.ts AND (c.valid_to IS NULL OR s.ts < c.valid_to)
)"""

_SNAP = """
snapped_{name} AS (
    SELECT *, CASE WHEN isnan(value) THEN NULL ELSE abs(value) END AS v,
           CASE WHEN snap_minutes > 0 THEN make_timestamp(CAST(
                epoch_us(date_trunc('day', ts))
                + round_even((epoch_us(ts) - epoch_us(date_trunc('day', ts)))
                             / (snap_minutes * 60000000.0), 0) * snap_minutes * 60000000 AS BIGINT))
                ELSE ts END AS ts_snapped
    FROM ruled_{name}
),
hourly_{name} AS (SELECT *, date_trunc('hour', ts_snapped) AS hour FROM snapped_{name})"""

_CHANNELS = ["BC", "N", "PM1", "PM25", "PM10", "SO2", "NO", "NO2", "O3", "CO", "NOx",
             "T", "RH", "P", "Vmax"]


def _wide(expr: str) -> str:
    return ", ".join(f"avg({expr}) FILTER (WHERE channel = '{c}') AS \"{c}\"" for c in _CHANNELS)


_ALL_SOURCES = ("WITH " + _CLEAN_READINGS + "," + _CLEAN_SHEETS + ","
                + _SNAP.format(name="readings") + "," + _SNAP.format(name="sheets") + """,
all_hourly AS (
    SELECT station_id, channel, ts, v, unit_factor, hour FROM hourly_readings
    UNION ALL SELECT station_id, channel, ts, v, unit_factor, hour FROM hourly_sheets
)""")

RESAMPLE_MEAN_SQL = ("WITH " + _CLEAN_READINGS + "," + _SNAP.format(name="readings") + """
SELECT station_id, channel, hour AS ts, avg(v) AS value_mean, count(v) AS n_values,
       count(*) AS n_rows
FROM hourly_readings GROUP BY ALL""")

ALIGNED_HOURS_SQL = _ALL_SOURCES + f"""
SELECT station_id, hour AS ts, {_wide('v')} FROM all_hourly GROUP BY station_id, hour"""

STATION_HOURLY_SQL = _ALL_SOURCES + f""",
wide AS (SELECT station_id, hour AS ts, {_wide('v * unit_factor')} FROM all_hourly
         GROUP BY station_id, hour),
grid AS (SELECT station_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
         FROM wide GROUP BY station_id)
SELECT g.station_id, g.ts, {", ".join(f'w."{c}"' for c in _CHANNELS)}
FROM grid g LEFT JOIN wide w USING (station_id, ts)"""

# Half-hours, hours and days; temperatures keep their sign.
STATION_PERIODS_SQL = ("WITH " + _CLEAN_READINGS + "," + _CLEAN_SHEETS + ","
                       + _SNAP.format(name="readings") + "," + _SNAP.format(name="sheets") + f""",
single AS (
    SELECT station_id, channel, ts_snapped, value, v, unit_factor FROM snapped_readings
    UNION ALL SELECT station_id, channel, ts_snapped, value, v, unit_factor FROM snapped_sheets
),
signed AS (SELECT * REPLACE (CASE WHEN channel <> 'T' THEN v WHEN NOT isnan(value) THEN value END AS v) FROM single),
bucketed AS (
    SELECT period_minutes, s.*, make_timestamp(CAST(
           epoch_us(ts_snapped) // (period_minutes * 60000000) * (period_minutes * 60000000) AS BIGINT)) AS ts
    FROM signed s, (SELECT unnest([30, 60, 1440])::BIGINT AS period_minutes)
),
wide AS (SELECT period_minutes, station_id, ts, {_wide('v * unit_factor')} FROM bucketed GROUP BY ALL),
grid AS (SELECT period_minutes, station_id, unnest(generate_series(min(ts), max(ts), to_minutes(period_minutes))) AS ts
         FROM wide GROUP BY period_minutes, station_id)
SELECT CAST(g.period_minutes AS INT) AS period_minutes, g.station_id, g.ts, {", ".join(f'w."{c}"' for c in _CHANNELS)}
FROM grid g LEFT JOIN wide w USING (period_minutes, station_id, ts)""")

PARSED_GAS_DATES_SQL = "WITH " + _CLEAN_SHEETS.split("meteo_once")[0].rstrip().rstrip(",") + """
SELECT row_id, date AS date_text, pts AS ts FROM gas_parsed"""

LATEST_READINGS_SQL = """
WITH once AS (SELECT DISTINCT * FROM readings)
SELECT reading_id, sensor_id, station_id, channel, ts, value, unit, ingested_at,
       count(*) OVER (PARTITION BY sensor_id, ts) AS n_versions
FROM once
QUALIFY row_number() OVER (PARTITION BY sensor_id, ts
                           ORDER BY ingested_at DESC, reading_id DESC) = 1"""

CLEAN_VALUES_SQL = """
SELECT DISTINCT reading_id, value, CASE WHEN isnan(value) THEN NULL ELSE abs(value) END AS value_clean
FROM readings"""

SNAPPED_TIMES_SQL = """
WITH once AS (
    SELECT DISTINCT r.reading_id, k.channel, r.ts
    FROM readings r JOIN (SELECT DISTINCT channel FROM channel_rules) k
      ON upper(k.channel) = upper(replace(trim(r.channel), '.', ''))
)
SELECT o.reading_id, o.channel, o.ts,
       CASE WHEN c.snap_minutes > 0 THEN make_timestamp(CAST(
            epoch_us(date_trunc('day', o.ts))
            + round_even((epoch_us(o.ts) - epoch_us(date_trunc('day', o.ts)))
                         / (c.snap_minutes * 60000000.0), 0) * c.snap_minutes * 60000000 AS BIGINT))
            WHEN c.snap_minutes = 0 THEN o.ts END AS ts_snapped
FROM once o LEFT JOIN channel_rules c
  ON c.channel = o.channel AND c.valid_from <= o.ts AND (c.valid_to IS NULL OR o.ts < c.valid_to)"""

YEARLY_ALIGNED_HOURS_SQL = _ALL_SOURCES.replace(
    "SELECT station_id, channel, ts, v, unit_factor, hour FROM hourly_readings",
    "SELECT station_id, channel, ts, v, unit_factor, hour FROM hourly_readings").replace(
    "UNION ALL SELECT station_id, channel, ts, v, unit_factor, hour FROM hourly_sheets",
    "UNION ALL SELECT station_id, channel, ts, v, unit_factor, hour FROM hourly_sheets") + f"""
SELECT CAST(year(ts) AS INT) AS year, station_id, hour AS ts, {_wide('v')}
FROM all_hourly GROUP BY year(ts), station_id, hour"""

FILLED_HOURS_SQL = RESAMPLE_MEAN_SQL.replace("""
SELECT station_id, channel, hour AS ts, avg(v) AS value_mean, count(v) AS n_values,
       count(*) AS n_rows
FROM hourly_readings GROUP BY ALL""", """,
means AS (SELECT station_id, channel, hour AS ts, avg(v) AS value_mean FROM hourly_readings GROUP BY ALL),
grid AS (SELECT station_id, channel, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
         FROM means GROUP BY station_id, channel)
SELECT g.station_id, g.channel, g.ts, m.value_mean, m.ts IS NOT NULL AS filled
FROM grid g LEFT JOIN means m USING (station_id, channel, ts)""")

CONVERTED_MEANS_SQL = RESAMPLE_MEAN_SQL.replace("""
SELECT station_id, channel, hour AS ts, avg(v) AS value_mean, count(v) AS n_values,
       count(*) AS n_rows
FROM hourly_readings GROUP BY ALL""", """,
means AS (SELECT station_id, channel, hour AS ts, avg(v) AS value_mean FROM hourly_readings GROUP BY ALL)
SELECT m.station_id, m.channel, m.ts, m.value_mean * c.unit_factor AS value
FROM means m LEFT JOIN channel_rules c
  ON c.channel = m.channel AND c.valid_from <= m.ts AND (c.valid_to IS NULL OR m.ts < c.valid_to)""")

RAW_NAMES_SQL = """
WITH k AS (SELECT channel, min(position) AS position FROM channel_rules GROUP BY channel),
r AS (SELECT channel AS raw_name, count(DISTINCT reading_id) AS n_rows FROM readings GROUP BY channel),
rn AS (SELECT r.raw_name, k.channel AS canonical, k.position, r.n_rows
       FROM r LEFT JOIN k ON upper(k.channel) = upper(replace(trim(r.raw_name), '.', ''))),
g AS (SELECT count(DISTINCT row_id) AS n FROM gas_sheets),
m AS (SELECT count(DISTINCT row_id) AS n FROM meteo_sheets),
names AS (
    SELECT unnest(['SO2', 'NO', 'NO2', 'O3', 'CO', 'NOx']) AS raw_name, (SELECT n FROM g) AS n_rows
    UNION ALL
    SELECT unnest(['TEMP', 'HUM', 'PRES', 'Vmax', 'Vdir', 'RAIN']), (SELECT n FROM m)
),
sn AS (SELECT n.raw_name, s.channel AS canonical, s.position, n.n_rows
       FROM names n LEFT JOIN (SELECT DISTINCT source_name, channel, position FROM channel_rules) s
         ON s.source_name = n.raw_name),
both_ AS (SELECT * FROM rn UNION ALL SELECT * FROM sn)
SELECT raw_name, any_value(canonical) AS canonical, any_value(position) AS position, sum(n_rows) AS n_rows
FROM both_ GROUP BY raw_name"""

SHEET_CELLS_SQL = "WITH " + _CLEAN_SHEETS.split(",\nruled_sheets AS")[0].replace(
    "SELECT station_id, pts AS ts, 'SO2' AS src, SO2 AS value",
    "SELECT 'gas' AS sheet, row_id, station_id, pts AS ts, 'SO2' AS src, SO2 AS value").replace(
    "UNION ALL SELECT station_id, pts,", "UNION ALL SELECT 'gas', row_id, station_id, pts,").replace(
    "UNION ALL SELECT station_id, date,", "UNION ALL SELECT 'meteo', row_id, station_id, date,") + """
SELECT s.sheet, s.row_id, s.station_id, s.ts, c.channel,
       CASE WHEN isnan(s.value) THEN NULL ELSE s.value END AS value
FROM sheet_cells s JOIN (SELECT DISTINCT source_name, channel FROM channel_rules) c ON c.source_name = s.src"""

QUARANTINE_SQL = """
WITH k AS (SELECT DISTINCT channel AS known FROM channel_rules),
r AS (SELECT DISTINCT readings.*, k.known
      FROM readings LEFT JOIN k ON upper(k.known) = upper(replace(trim(readings.channel), '.', ''))),
flags AS (
    SELECT r.reading_id, r.station_id, r.known IS NULL AS unknown_channel,
           NOT EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = r.sensor_id) AS unknown_sensor,
           (r.value IS NULL OR isnan(r.value)) AS no_value,
           NOT EXISTS (SELECT 1 FROM channel_rules c WHERE c.valid_from <= r.ts
                       AND c.channel = coalesce(r.known, c.channel)
                       AND (c.valid_to IS NULL OR r.ts < c.valid_to)) AS no_rule,
           row_number() OVER (PARTITION BY r.sensor_id, r.ts ORDER BY r.ingested_at DESC, r.reading_id DESC) > 1
               AS superseded
    FROM r
),
reasons AS (
    SELECT 'readings' AS source, reading_id AS row_id, station_id, 'unknown_channel' AS reason FROM flags WHERE unknown_channel
    UNION ALL SELECT 'readings', reading_id, station_id, 'unknown_sensor' FROM flags WHERE unknown_sensor
    UNION ALL SELECT 'readings', reading_id, station_id, 'no_value' FROM flags WHERE no_value
    UNION ALL SELECT 'readings', reading_id, station_id, 'no_rule' FROM flags WHERE no_rule
    UNION ALL SELECT 'readings', reading_id, station_id, 'superseded' FROM flags WHERE superseded
    UNION ALL SELECT 'gas', row_id, station_id, 'bad_date' FROM (SELECT DISTINCT * FROM gas_sheets)
      WHERE NOT (regexp_full_match(trim(date), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                 AND try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
        AND NOT (regexp_full_match(trim(date), '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}')
                 AND try_strptime(trim(date), '%d/%m/%Y %H:%M') IS NOT NULL)
)
SELECT * FROM reasons"""

BACKFILLED_STATION_SQL = "SELECT * FROM (" + STATION_HOURLY_SQL + ") WHERE station_id = 100001"
