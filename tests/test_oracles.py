"""Every query with a SQL statement of what it returns, checked against DuckDB."""

from __future__ import annotations

import os

import pytest

from aquifer.plans import census, hourly, messages, predictions, raw
from aquifer.streaming import jobs as streaming
from tests.compare import assert_same_rows, duck, rows_of
from tests.conftest import data_root

CASES = [
    ("training_table_ingest", hourly.training_table_ingest, hourly.TRAINING_TABLE_SQL),
    ("drop_incomplete", hourly.drop_incomplete, hourly.COMPLETE_ROWS_SQL),
    ("sort_by_id", hourly.sort_by_id, hourly.ROWS_BY_ID_SQL),
    ("first_rows_by_id", hourly.first_rows_by_id, hourly.FIRST_THOUSAND_BY_ID_SQL),
    ("ordered_split", hourly.ordered_split_sides, hourly.ORDERED_SPLIT_SQL),
    ("feature_vectors", hourly.feature_vectors, hourly.FEATURE_LISTS_SQL),
    ("attach_predictions", hourly.attach_predictions, hourly.ATTACHED_PREDICTIONS_SQL),
    ("current_predictions", predictions.current_predictions, predictions.CURRENT_ROWS_SQL),
    ("daily_peak", predictions.daily_peak_heldout, predictions.HELDOUT_DAILY_PEAK_SQL),
    ("daily_peak_stream", predictions.daily_peak_stream, predictions.LIVE_DAILY_PEAK_SQL),
    ("live_peak_stream", streaming.live_peak_stream, predictions.LIVE_DAILY_PEAK_SQL),
    ("holdout_rmse", predictions.holdout_rmse, predictions.HOLDOUT_RMSE_SQL),
    ("daily_rmse", predictions.daily_rmse, predictions.DAILY_RMSE_SQL),
    ("rmse_history", predictions.rmse_history, predictions.LATEST_RMSE_PER_MINUTE_SQL),
    ("peak_report", predictions.peak_report, predictions.PEAK_SERIES_SQL),
    ("raw_readings_ingest", raw.raw_readings_ingest, raw.TYPED_RAW_LINES_SQL),
    ("parse_day_codes", raw.parse_day_codes, raw.DAY_CODES_SQL),
    ("number_complete_readings", raw.number_complete_readings, raw.COMPLETE_LINE_NUMBERS_SQL),
    ("temperature_stats", raw.temperature_stats, raw.COMPLETE_TEMPERATURE_STATS_SQL),
    ("temperature_zscore", raw.temperature_zscore, raw.COMPLETE_TEMPERATURE_ZSCORE_SQL),
    ("synthetic_demand_label", raw.synthetic_demand_label, raw.SYNTHETIC_LABEL_SQL),
    ("prepare_observations", raw.prepare_observations, raw.PREPARED_OBSERVATIONS_SQL),
    ("append_readings", raw.append_readings, raw.APPENDED_READINGS_SQL),
    ("census_clean", census.census_clean, census.TRIMMED_CENSUS_SQL),
    ("table_profile", census.table_profile, census.CENSUS_PROFILE_SQL),
    ("income_label_index", census.income_label_index, census.INCOME_LABELS_SQL),
    ("category_index", census.category_index, census.CATEGORY_VOCABULARY_SQL),
    ("census_split", census.census_split, census.HASHED_CENSUS_SIDES_SQL),
    ("category_one_hot", census.category_one_hot, census.ONE_HOT_CATEGORIES_SQL),
    ("census_feature_vectors", census.census_feature_vectors, census.TYPED_FEATURE_VECTORS_SQL),
    ("feature_auc", census.feature_auc, census.NUMERIC_FEATURE_AREAS_SQL),
    ("message_log", messages.message_log, messages.TOPIC_AUDIT_SQL),
    ("decode_messages", messages.decode_messages, messages.DECODE_RESULT_SQL),
    ("stream_decode", streaming.stream_decode, messages.DECODE_RESULT_SQL),
    ("message_rejects", messages.message_rejects, messages.REJECTED_MESSAGES_SQL),
    ("stream_latest_readings", streaming.stream_latest_readings, messages.LATEST_VALID_READINGS_SQL),
    ("stream_tap", streaming.stream_tap, messages.RAW_TEXT_SQL),
    ("publish_messages", messages.publish_messages, messages.PUBLISHED_MESSAGES_SQL),
    ("message_roundtrip", messages.message_roundtrip, messages.SENT_READINGS_SQL),
    ("station_daily_demand", hourly.station_daily_demand, hourly.STATION_DAILY_DEMAND_SQL),
    ("message_quality", messages.message_quality, messages.MESSAGE_QUALITY_SQL),
    ("rmse_drift", predictions.rmse_drift, predictions.RMSE_CHANGES_SQL),
    ("live_accuracy", predictions.live_accuracy, predictions.LIVE_ERROR_BY_DAY_SQL),
    ("late_readings", hourly.late_readings, hourly.LATE_ROWS_SQL),
    ("stream_rejects_summary", streaming.stream_rejects_summary, messages.REJECTS_BY_INTERVAL_SQL),
    ("yearly_baseline", lambda *at: hourly.yearly_backtest(*at).drop("rmse"), hourly.BACKTEST_BASELINE_SQL),
    ("missing_hours", hourly.missing_hours, hourly.MISSING_HOURS_SQL),
    ("filled_readings", lambda *at: hourly.train_and_fill_gaps(*at).drop("prediction"), hourly.FILLED_READINGS_SQL),
    ("previous_use", lambda *at: hourly.demand_history_forecast(*at).drop("prediction"), hourly.PREVIOUS_USE_SQL),
    ("station_sizes", lambda *at: hourly.station_models(*at).drop("own_rmse", "shared_rmse"), hourly.STATION_SIZES_SQL),
    ("feature_profile", hourly.feature_profile, hourly.FEATURE_PROFILE_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, folder, name, job, sql):
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    actual = rows_of(job(spark, base))
    expected = duck(sql, base)
    assert_same_rows(actual, expected)
