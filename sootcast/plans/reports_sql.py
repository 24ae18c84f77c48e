"""Reference SQL (DuckDB dialect) for the run-report jobs."""

_TABLE = """
WITH pt AS (
    SELECT p.pred_id, p.run_id, p.station_id, p.ts, p.split, p.actual_scaled,
           p.actual_scaled * r.target_scale + r.target_offset AS actual, p.predicted_scaled,
           p.predicted_scaled * r.target_scale + r.target_offset AS predicted
    FROM (SELECT DISTINCT * FROM run_predictions) p JOIN runs r USING (run_id)
),
ok AS (SELECT * FROM pt WHERE actual IS NOT NULL AND predicted IS NOT NULL)"""

PREDICTION_TABLE_SQL = _TABLE + "\nSELECT * FROM pt"

INVERSE_SCALE_SQL = _TABLE + "\nSELECT pred_id, run_id, actual, predicted FROM pt"

TRAIN_TEST_TABLE_SQL = _TABLE + """
SELECT pred_id, run_id, ts,
       CASE WHEN split = 'train' THEN predicted END AS train_pred,
       CASE WHEN split = 'train' THEN actual END AS train_true,
       CASE WHEN split = 'test' THEN predicted END AS test_pred,
       CASE WHEN split = 'test' THEN actual END AS test_true
FROM pt WHERE split IN ('train', 'test')"""

SCORE_RMSE_SQL = _TABLE + """
SELECT run_id, split, count(*) AS n_rows,
       sqrt(avg((actual_scaled - predicted_scaled) ^ 2)) AS rmse_scaled,
       sqrt(avg((actual - predicted) ^ 2)) AS rmse
FROM ok GROUP BY run_id, split"""

SCORE_R2_SQL = _TABLE + """,
m AS (SELECT run_id, split, avg(actual_scaled) AS mu FROM ok GROUP BY run_id, split),
s AS (SELECT o.run_id, o.split, count(*) AS n, sum((o.actual_scaled - o.predicted_scaled) ^ 2) AS sse,
             sum((o.actual_scaled - m.mu) ^ 2) AS sst
      FROM ok o JOIN m USING (run_id, split) GROUP BY o.run_id, o.split),
r AS (SELECT s.*, len(runs.predictors) AS k,
             CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END)
                  ELSE 1 - sse / sst END AS r2
      FROM s JOIN runs USING (run_id))
SELECT run_id, split, n AS n_rows, r2,
       CASE WHEN n - k - 1 > 0 AND r2 IS NOT NULL THEN 1 - (1 - r2) * (n - 1) / (n - k - 1) END AS adj_r2
FROM r"""

_LOSSES = """
WITH kept AS (
    SELECT * FROM (SELECT DISTINCT * FROM epoch_log)
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch, split, shard
                               ORDER BY logged_at DESC, log_id DESC) = 1
),
per AS (
    SELECT run_id, epoch, split,
           CASE WHEN bool_or(isnan(sse)) THEN NULL ELSE sum(sse) / sum(n_rows) END AS loss
    FROM kept GROUP BY run_id, epoch, split
),
losses AS (
    SELECT run_id, epoch, max(loss) FILTER (WHERE split = 'train') AS train_loss,
           max(loss) FILTER (WHERE split = 'val') AS val_loss
    FROM per GROUP BY run_id, epoch
)"""

EPOCH_LOSS_SQL = _LOSSES + "\nSELECT * FROM losses"

_STOPS = _LOSSES + """,
marks AS (
    SELECT l.*, val_loss IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM losses e WHERE e.run_id = l.run_id AND e.epoch < l.epoch
          AND e.val_loss IS NOT NULL AND e.val_loss <= l.val_loss) AS improves
    FROM losses l
),
lasts AS (
    SELECT m.run_id, m.epoch,
           (SELECT max(i.epoch) FROM marks i WHERE i.run_id = m.run_id AND i.epoch <= m.epoch
              AND i.improves) AS last_imp
    FROM marks m
),
stops AS (
    SELECT run_id, min(epoch) FILTER (WHERE epoch - last_imp >= 10) AS stop_epoch,
           max(epoch) AS last_epoch
    FROM lasts GROUP BY run_id
)"""

EARLY_STOP_SQL = _STOPS + """
SELECT run_id, stop_epoch, last_epoch, stop_epoch IS NOT NULL AS stopped FROM stops"""

BEST_EPOCH_SQL = _STOPS + """,
cand AS (
    SELECT l.* FROM losses l JOIN stops s USING (run_id)
    WHERE l.val_loss IS NOT NULL AND (s.stop_epoch IS NULL OR l.epoch <= s.stop_epoch)
),
best AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_loss, epoch) = 1)
SELECT s.run_id, b.epoch AS best_epoch, b.val_loss, b.train_loss
FROM stops s LEFT JOIN best b USING (run_id)"""

_VAL = _TABLE + """,
sc AS (SELECT run_id, split, sqrt(avg((actual - predicted) ^ 2)) AS rmse FROM ok GROUP BY run_id, split)"""

RANK_TRIALS_SQL = _VAL + """
SELECT r.station_id, sc.run_id, r.family, sc.rmse AS rmse_val,
       row_number() OVER (PARTITION BY r.station_id ORDER BY sc.rmse, sc.run_id) AS rank
FROM sc JOIN runs r USING (run_id) WHERE sc.split = 'val'"""

PREVIEW_PREDICTIONS_SQL = _TABLE + """
SELECT run_id, rn, pred_id, ts, actual, predicted FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ts, pred_id) AS rn FROM pt)
WHERE rn <= 5"""

ACTUAL_VS_PREDICTED_SQL = _TABLE + """
SELECT run_id, split, CAST(date_trunc('day', ts) AS TIMESTAMP) AS day, avg(actual) AS mean_actual,
       avg(predicted) AS mean_predicted, greatest(max(actual), max(predicted)) AS max_value,
       count(*) AS n_rows
FROM pt GROUP BY ALL"""

PREDICTION_SCATTER_SQL = _TABLE + """,
t AS (SELECT * FROM ok WHERE split = 'test'),
rg AS (SELECT run_id, least(min(actual), min(predicted)) AS lo,
              greatest(max(actual), max(predicted)) AS hi FROM t GROUP BY run_id)
SELECT run_id,
       CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((actual - lo) / (hi - lo) * 20), 19) END AS INT) AS actual_bin,
       CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((predicted - lo) / (hi - lo) * 20), 19) END AS INT) AS predicted_bin,
       count(*) AS n_rows
FROM t JOIN rg USING (run_id) GROUP BY ALL"""

ADABOOST_ROUND_SQL = """
WITH rows AS (
    SELECT DISTINCT pred_id, run_id, abs(actual_scaled - predicted_scaled) AS err
    FROM run_predictions
    WHERE split = 'train' AND actual_scaled IS NOT NULL AND predicted_scaled IS NOT NULL
),
mx AS (SELECT run_id, max(err) AS m, count(*) AS n FROM rows GROUP BY run_id),
l AS (SELECT r.*, mx.n, CASE WHEN mx.m > 0 THEN (r.err / mx.m) ^ 2 ELSE 0 END AS loss
      FROM rows r JOIN mx USING (run_id)),
e AS (SELECT run_id, sum(loss / n) AS avg_loss FROM l GROUP BY run_id),
u AS (SELECT l.*, e.avg_loss,
             CASE WHEN e.avg_loss > 0 AND e.avg_loss < 0.5
                  THEN power(e.avg_loss / (1 - e.avg_loss), 1 - l.loss) / l.n ELSE 1.0 / l.n END AS u
      FROM l JOIN e USING (run_id))
SELECT pred_id, run_id, loss, avg_loss,
       CASE WHEN avg_loss > 0 AND avg_loss < 0.5 THEN ln((1 - avg_loss) / avg_loss) END AS vote,
       u / sum(u) OVER (PARTITION BY run_id) AS weight
FROM u"""

LATE_ARRIVAL_SQL = """
WITH r AS (SELECT DISTINCT reading_id, station_id, ts, ingested_at FROM readings),
d AS (SELECT *, epoch_us(ingested_at) - epoch_us(ts) AS delay FROM r)
SELECT station_id, CAST(date_trunc('day', ts) AS TIMESTAMP) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE delay > 3600000000) AS n_late_1h,
       count(*) FILTER (WHERE delay > 48 * 3600000000) AS n_late_48h,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_s
FROM d GROUP BY ALL"""

FAMILY_LEADERBOARD_SQL = _TABLE + """,
sc AS (
    SELECT o.run_id, o.split, sqrt(avg((actual - predicted) ^ 2)) AS rmse, count(*) AS n,
           sum((actual_scaled - predicted_scaled) ^ 2) AS sse,
           sum((actual_scaled - mu) ^ 2) AS sst
    FROM ok o JOIN (SELECT run_id, split, avg(actual_scaled) AS mu FROM ok GROUP BY ALL) m USING (run_id, split)
    GROUP BY o.run_id, o.split
),
s2 AS (SELECT *, CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END)
                      ELSE 1 - sse / sst END AS r2 FROM sc),
v AS (SELECT s2.run_id, r.family, s2.rmse AS rmse_val FROM s2 JOIN runs r USING (run_id) WHERE split = 'val'),
best AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY family ORDER BY rmse_val, run_id) = 1),
agg AS (SELECT family, count(*) AS n_runs, avg(rmse_val) AS mean_rmse_val FROM v GROUP BY family)
SELECT a.family, a.n_runs, a.mean_rmse_val, b.run_id AS best_run_id, b.rmse_val AS best_rmse_val,
       t.rmse AS best_rmse_test, t.r2 AS best_r2_test
FROM agg a JOIN best b USING (family) LEFT JOIN s2 t ON t.run_id = b.run_id AND t.split = 'test'"""

SKILL_VS_PERSISTENCE_SQL = _TABLE + """,
prev AS (SELECT run_id, station_id, ts + INTERVAL 3 HOUR AS ts, avg(actual) AS prev FROM pt
         WHERE actual IS NOT NULL GROUP BY ALL),
q AS (SELECT o.*, p.prev FROM ok o JOIN prev p USING (run_id, station_id, ts)),
s AS (SELECT run_id, split, count(*) AS n_rows, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
             sqrt(avg((actual - prev) ^ 2)) AS rmse_persistence FROM q GROUP BY ALL)
SELECT *, CASE WHEN rmse_persistence <> 0 THEN 1 - rmse / rmse_persistence END AS skill FROM s"""

SENSOR_UPTIME_SQL = """
WITH kept AS (
    SELECT * FROM (
        SELECT DISTINCT r.*, k.channel AS canon
        FROM readings r JOIN (SELECT DISTINCT channel FROM channel_rules) k
          ON upper(k.channel) = upper(replace(trim(r.channel), '.', ''))
    ) QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY ingested_at DESC, reading_id DESC) = 1
),
ruled AS (
    SELECT k.sensor_id, k.ts, c.snap_minutes FROM kept k JOIN channel_rules c
      ON c.channel = k.canon AND c.valid_from <= k.ts AND (c.valid_to IS NULL OR k.ts < c.valid_to)
),
snapped AS (
    SELECT sensor_id, date_trunc('hour', CASE WHEN snap_minutes > 0 THEN make_timestamp(CAST(
               epoch_us(date_trunc('day', ts))
               + round_even((epoch_us(ts) - epoch_us(date_trunc('day', ts))) / (snap_minutes * 60000000.0), 0)
                 * snap_minutes * 60000000 AS BIGINT)) ELSE ts END) AS hour
    FROM ruled
),
per AS (SELECT sensor_id, hour, count(*) AS n FROM snapped GROUP BY ALL),
s AS (
    SELECT sensor_id, station_id, greatest(installed_at, TIMESTAMP '2018-01-01 00:00:00') AS lo,
           least(coalesce(removed_at, TIMESTAMP '2020-01-01 00:00:00'), TIMESTAMP '2020-01-01 00:00:00') AS hi
    FROM sensors
),
first_hour AS (
    SELECT *, CASE WHEN date_trunc('hour', lo) < lo THEN date_trunc('hour', lo) + INTERVAL 1 HOUR
                   ELSE date_trunc('hour', lo) END AS f FROM s
),
hours AS (
    SELECT sensor_id, unnest(generate_series(f, hi - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour
    FROM first_hour WHERE hi > f
),
expected AS (SELECT sensor_id, count(*) AS e FROM hours GROUP BY sensor_id),
seen AS (SELECT p.sensor_id, count(*) AS n_seen FROM per p JOIN hours h USING (sensor_id, hour) GROUP BY p.sensor_id),
outside AS (SELECT p.sensor_id, sum(p.n) AS n_out FROM per p ANTI JOIN hours h USING (sensor_id, hour)
            GROUP BY p.sensor_id)
SELECT s.sensor_id, s.station_id, coalesce(e.e, 0) AS n_hours_expected, coalesce(n_seen, 0) AS n_hours_seen,
       CASE WHEN coalesce(e.e, 0) > 0 THEN coalesce(n_seen, 0) / e.e END AS uptime,
       coalesce(n_out, 0) AS n_outside
FROM s LEFT JOIN expected e USING (sensor_id) LEFT JOIN seen USING (sensor_id) LEFT JOIN outside USING (sensor_id)"""

RUN_REPORT_SQL = _TABLE + """,
m AS (SELECT run_id, split, avg(actual_scaled) AS mu FROM ok GROUP BY ALL),
s AS (
    SELECT o.run_id, o.split, count(*) AS n, sqrt(avg((o.actual - o.predicted) ^ 2)) AS rmse,
           sum((o.actual_scaled - o.predicted_scaled) ^ 2) AS sse, sum((o.actual_scaled - m.mu) ^ 2) AS sst
    FROM ok o JOIN m USING (run_id, split) GROUP BY o.run_id, o.split
),
s2 AS (SELECT *, CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END)
                      ELSE 1 - sse / sst END AS r2 FROM s)
SELECT r.run_id, any_value(r.family) AS family, any_value(r.station_id) AS station_id,
       any_value(r.scaler) AS scaler, any_value(r.lookback) AS lookback, any_value(r.horizon) AS horizon,
       any_value(array_to_string(r.predictors, ',')) AS predictors,
       max(rmse) FILTER (WHERE split = 'train') AS rmse_train, max(r2) FILTER (WHERE split = 'train') AS r2_train,
       max(rmse) FILTER (WHERE split = 'val') AS rmse_val, max(r2) FILTER (WHERE split = 'val') AS r2_val,
       max(rmse) FILTER (WHERE split = 'test') AS rmse_test, max(r2) FILTER (WHERE split = 'test') AS r2_test
FROM runs r LEFT JOIN s2 USING (run_id) GROUP BY r.run_id"""

STATION_HEALTH_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings),
k AS (SELECT DISTINCT channel FROM channel_rules),
named AS (SELECT r.*, k.channel AS canonical FROM r LEFT JOIN k
            ON upper(k.channel) = upper(replace(trim(r.channel), '.', '')))
SELECT station_id, CAST(date_trunc('day', ts) AS TIMESTAMP) AS day, count(*) AS n_readings,
       count(DISTINCT canonical) AS n_channels,
       avg(CASE WHEN value IS NOT NULL AND NOT isnan(value) AND value < 0 THEN 1.0 ELSE 0.0 END) AS share_negative,
       avg(CASE WHEN value IS NULL OR isnan(value) THEN 1.0 ELSE 0.0 END) AS share_missing,
       count(*) - count(DISTINCT (sensor_id, ts)) AS n_corrections,
       count(*) FILTER (WHERE canonical IS NULL) AS n_unknown_channel
FROM named GROUP BY ALL"""
