"""Model-input and report jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import duck
from sootcast.plans import ingest, ingest_sql, prepare, prepare_sql, reports, reports_sql, scoring, sinks

CASES = [
    (prepare.calendar_split, prepare_sql.CALENDAR_SPLIT_SQL, ["station_id", "ts"]),
    (prepare.calendar_bounds, prepare_sql.CALENDAR_BOUNDS_SQL, ["station_id"]),
    (prepare.split_summary, prepare_sql.SPLIT_SUMMARY_SQL, ["station_id", "split"]),
    (prepare.fit_scaler, prepare_sql.FIT_SCALER_SQL, ["station_id", "channel"]),
    (prepare.standard_scale, prepare_sql.STANDARD_SCALE_SQL, ["station_id", "ts"]),
    (prepare.minmax_scale, prepare_sql.MINMAX_SCALE_SQL, ["station_id", "ts"]),
    (prepare.time_sequences, prepare_sql.TIME_WINDOWS_SQL, ["station_id", "split", "label_ts"]),
    (prepare.row_sequences, prepare_sql.ROW_WINDOWS_SQL, ["station_id", "split", "window_end"]),
    (prepare.missing_report, prepare_sql.MISSING_REPORT_SQL, ["station_id", "split", "channel"]),
    (prepare.inverse_scale, reports_sql.INVERSE_SCALE_SQL, ["pred_id"]),
    (reports.prediction_table, reports_sql.PREDICTION_TABLE_SQL, ["pred_id"]),
    (reports.train_test_table, reports_sql.TRAIN_TEST_TABLE_SQL, ["pred_id"]),
    (reports.score_rmse, reports_sql.SCORE_RMSE_SQL, ["run_id", "split"]),
    (reports.score_r2, reports_sql.SCORE_R2_SQL, ["run_id", "split"]),
    (reports.epoch_loss, reports_sql.EPOCH_LOSS_SQL, ["run_id", "epoch"]),
    (reports.early_stop, reports_sql.EARLY_STOP_SQL, ["run_id"]),
    (reports.best_epoch, reports_sql.BEST_EPOCH_SQL, ["run_id"]),
    (reports.rank_trials, reports_sql.RANK_TRIALS_SQL, ["run_id"]),
    (reports.preview_predictions, reports_sql.PREVIEW_PREDICTIONS_SQL, ["run_id", "rn"]),
    (reports.actual_vs_predicted, reports_sql.ACTUAL_VS_PREDICTED_SQL, ["run_id", "split", "day"]),
    (reports.prediction_scatter, reports_sql.PREDICTION_SCATTER_SQL, ["run_id", "actual_bin", "predicted_bin"]),
    (reports.adaboost_round, reports_sql.ADABOOST_ROUND_SQL, ["pred_id"]),
    (reports.late_arrival_report, reports_sql.LATE_ARRIVAL_SQL, ["station_id", "day"]),
    (reports.station_coverage, prepare_sql.STATION_COVERAGE_SQL, ["station_id", "month"]),
    (reports.series_by_split, prepare_sql.SERIES_BY_SPLIT_SQL, ["station_id", "split", "day"]),
    (prepare.select_channels, prepare_sql.SELECTED_CHANNELS_SQL, ["station_id", "ts"]),
    (prepare.drop_incomplete, prepare_sql.COMPLETE_ROWS_SQL, ["station_id", "ts"]),
    (prepare.filter_time_grid, prepare_sql.TIME_GRID_ROWS_SQL, ["station_id", "ts"]),
    (prepare.assemble_features, prepare_sql.FEATURE_ROWS_SQL, ["station_id", "ts"]),
    (prepare.autoregressive_sequences, prepare_sql.AUTOREGRESSIVE_WINDOWS_SQL, ["station_id", "split", "label_ts"]),
    (scoring.predict_fixed_rnn, prepare_sql.FIXED_RNN_SQL, ["station_id", "split", "label_ts"]),
    (scoring.rnn_per_step, prepare_sql.FIXED_RNN_STEPS_SQL, ["station_id", "split", "label_ts", "step"]),
    (scoring.predict_fixed_tdnn, prepare_sql.FIXED_TDNN_SQL, ["station_id", "split", "label_ts"]),
    (reports.sensor_uptime, reports_sql.SENSOR_UPTIME_SQL, ["sensor_id"]),
    (ingest.read_prepared, ingest_sql.STATION_HOURLY_SQL, ["station_id", "ts"]),
    (ingest.prepare_periods, ingest_sql.STATION_PERIODS_SQL, ["period_minutes", "station_id", "ts"]),
    (ingest.backfill_station, ingest_sql.BACKFILLED_STATION_SQL, ["station_id", "ts"]),
    (sinks.write_experiment, prepare_sql.EXPERIMENT_COUNTS_SQL, ["station_id", "split"]),
    (sinks.write_predictions, reports_sql.PREDICTION_TABLE_SQL, ["pred_id"]),
    (sinks.append_metrics, reports_sql.RUN_REPORT_SQL, ["run_id"]),
    (reports.station_health, reports_sql.STATION_HEALTH_SQL, ["station_id", "day"]),
    (reports.family_leaderboard, reports_sql.FAMILY_LEADERBOARD_SQL, ["family"]),
    (reports.skill_vs_persistence, reports_sql.SKILL_VS_PERSISTENCE_SQL, ["run_id", "split"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    n = assert_same_rows(job(spark, data_dir), duck(data_dir), sql, key, rel=1e-7)
    assert n >= 0
