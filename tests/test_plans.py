"""Physical plans: no Python evaluation, pruned scans, bounded single-partition steps."""

from __future__ import annotations

import os

import pytest

from aquifer.operators.numbering import collapse_copies, number_distinct
from aquifer.plans import census, hourly, messages, predictions, raw
from aquifer.sources.tables import read_table
from tests.conftest import data_root

JOBS = [
    hourly.drop_incomplete, hourly.sort_by_id, hourly.feature_vectors, hourly.attach_predictions,
    hourly.station_daily_demand, predictions.daily_peak_heldout, predictions.daily_rmse, predictions.rmse_history,
    raw.parse_day_codes, raw.temperature_stats, raw.synthetic_demand_label, messages.decode_messages,
    messages.message_rejects, census.census_clean, census.category_index, census.census_split,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_daily_peak_scan_reads_only_needed_columns(spark):
    df = predictions.daily_peak_heldout(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scans and all("written_at" not in line for line in scans)
    assert any("PushedFilters: [IsNotNull(target), EqualTo(target,testpredictions)]" in line for line in scans)


def test_numbering_window_is_partitioned_by_key_range(spark):
    df = hourly.complete_training_rows(read_table(spark, os.path.join(data_root(), "sf0.001"), "water_hours"))
    plan = _plan(number_distinct(collapse_copies(df), ["ID"], ranges=4, sample=df))
    # The only single-partition exchange feeds the window over per-range totals,
    # which has at most one row per key range.
    assert plan.count("SinglePartition") <= 1
    assert "hashpartitioning(knownfloatingpointnormalized(normalizenanandzero(_range" in plan


def test_gaps_are_filled_from_readings_stored_once(spark):
    """Copies are dropped once, not again for each use of the readings."""
    plan = _plan(hourly.train_and_fill_gaps(spark, os.path.join(data_root(), "sf0.001")))
    assert "hashpartitioning(ID" not in plan


def test_previous_use_joins_readings_stored_once(spark, monkeypatch):
    given = []
    joined = hourly.with_previous_use
    monkeypatch.setattr(hourly, "with_previous_use", lambda readings: given.append(readings) or joined(readings))
    hourly.demand_history_forecast(spark, os.path.join(data_root(), "sf0.001"))
    assert "Aggregate" not in _plan(given[0])
