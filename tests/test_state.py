"""Saved state belongs to the input it was made from, and results outlive later runs."""

from __future__ import annotations

import datetime as dt
import os
import threading

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquifer.functions.formatting import number_text
from aquifer.functions.messages import decode_readings
from aquifer.models.tree import LatestModel, ModelMissingError, fit_tree, load_model, save_model
from aquifer.operators.keyed import current_rows
from aquifer.plans import hourly, messages, predictions, raw
from aquifer.schemas import MESSAGE_FIELDS, RAW_CELLS
from aquifer.sources import keyed
from aquifer.sources.keyed import KeyedTable
from aquifer.streaming import jobs
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_root

SOURCE = "sf0.001"


def _copy(folder: str, *tables: str, rows: int | None = None) -> str:
    """A folder with copies of some tables, cut to their last ``rows`` rows."""
    os.makedirs(folder, exist_ok=True)
    for table in tables:
        content = pq.read_table(os.path.join(data_root(), SOURCE, f"{table}.parquet"))
        pq.write_table(content.slice(content.num_rows - rows) if rows else content, os.path.join(folder, f"{table}.parquet"))
    return folder


def test_a_model_of_replaced_rows_is_not_used(spark, scratch_dir):
    tables = _copy(os.path.join(scratch_dir, "t"), "water_hours", "weather_messages")
    for job in (hourly.tree_score, jobs.stream_score, jobs.stream_forecast):
        with pytest.raises(ModelMissingError):
            job(spark, tables)
    hourly.tree_fit(spark, tables)
    before = hourly.tree_score(spark, tables).count()
    _copy(tables, "water_hours", rows=2000)
    with pytest.raises(ModelMissingError):
        hourly.tree_score(spark, tables)
    assert 0 < hourly.train_and_score(spark, tables).count() < before


def test_replaced_writes_leave_no_rows_behind(spark, scratch_dir):
    tables = _copy(os.path.join(scratch_dir, "t"), "forecast_writes")
    first = predictions.current_predictions(spark, tables)
    again = predictions.current_predictions(spark, tables)
    assert_same_rows(rows_of(first), rows_of(again))
    _copy(tables, "forecast_writes", rows=50)
    writes = spark.read.parquet(os.path.join(tables, "forecast_writes.parquet"))
    assert predictions.current_predictions(spark, tables).count() == writes.select("target", "yyyymmdd", "id").distinct().count()


def test_a_partly_applied_write_log_is_completed(spark, scratch_dir):
    tables = _copy(os.path.join(scratch_dir, "t"), "forecast_writes")
    writes = spark.read.parquet(os.path.join(tables, "forecast_writes.parquet"))
    predictions.replay_table(spark, tables, predictions.HOLDOUT).upsert(writes.where("target = 'testpredictions'").limit(5))
    assert predictions.current_predictions(spark, tables).count() == writes.select("target", "yyyymmdd", "id").distinct().count()


def test_results_outlive_the_next_run(spark):
    base = os.path.join(data_root(), SOURCE)
    for job in (hourly.ordered_split_sides, hourly.batch_forecast, raw.prepare_observations, raw.prepare_and_forecast,
                messages.publish_messages, hourly.training_table_ingest):
        first = job(spark, base)
        second = job(spark, base)
        assert first.count() == second.count() > 0


def test_live_peaks_follow_corrections_over_several_batches(spark, scratch_dir):
    """Predictions made up for the test: a lowered peak, a late write and a restart."""
    folder = os.path.join(scratch_dir, "t", "forecast_writes.parquet")
    os.makedirs(folder)
    day, later = dt.datetime(2020, 1, 1), dt.datetime(2020, 3, 5)
    batches = [
        [(1, day, 1, 900.0), (2, day, 2, 500.0), (3, later, 9, 100.0)],
        [(4, day, 1, 300.0)],
        [(5, later, 8, 700.0), (6, day, 3, 450.0)],
    ]
    schema = pq.read_schema(os.path.join(data_root(), SOURCE, "forecast_writes.parquet"))
    for k, batch in enumerate(batches):
        rows = [{"write_id": w, "target": "streaming", "written_at": day, "id": i, "yyyymmdd": d, "hh": 1, "temperature": 5.0,
                 "gallons": None, "prediction": p} for w, d, i, p in batch]
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"part-{k}.parquet"))
        report = jobs.live_peak_stream(spark, os.path.dirname(folder))
        found = {r.yyyymmdd: (r.id, r.prediction) for r in report.collect()}
        writes = spark.read.parquet(folder)
        wanted = predictions.daily_peak(current_rows(writes, "streaming", ["id", "yyyymmdd", "hh", "temperature", "prediction"]), ["hh"])
        assert found == {r.yyyymmdd: (r.id, r.prediction) for r in wanted.collect()}


def _stored_rows(spark, path: str) -> int:
    return spark.read.parquet(path).count()


def _made_up_table(spark, path: str, **options) -> KeyedTable:
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.TimestampType()), T.StructField("v", T.FloatType())])
    return KeyedTable(spark, path, schema, ["day", "id"], [T.StructField("seq", T.LongType())], "day", **options).create_if_absent()


def _batch(spark, seq: int, ids: range, day: dt.datetime | None):
    return spark.createDataFrame([(i, day, float(seq), seq) for i in ids], "id long, day timestamp, v float, seq long")


def test_a_named_batch_is_applied_once(spark, scratch_dir):
    table = _made_up_table(spark, f"{scratch_dir}/t")
    batch = _batch(spark, 1, range(10), dt.datetime(2020, 1, 1))
    for _ in range(3):
        table.upsert(batch, "first")
    assert _stored_rows(spark, f"{scratch_dir}/t/rows") == table.read().count() == 10


def test_a_batch_that_stopped_halfway_is_invisible_and_done_again(spark, scratch_dir, monkeypatch):
    table = _made_up_table(spark, f"{scratch_dir}/t")
    batch = _batch(spark, 1, range(10), dt.datetime(2020, 1, 1))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(keyed, "publish", stop)
        table.upsert(batch, "first")
    assert table.read().isEmpty()
    table.upsert(batch, "first")
    assert table.read().count() == 10


def test_compaction_leaves_a_row_a_key_and_the_same_content(spark, scratch_dir):
    table = _made_up_table(spark, f"{scratch_dir}/t", compact_after=1000)
    days = [dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 31), dt.datetime(2020, 2, 1), None]
    table.upsert(_batch(spark, 0, range(5), dt.datetime(2019, 7, 7)))
    for k in range(20):
        table.upsert(_batch(spark, k + 1, range(k, k + 10), days[k % 4]), f"batch {k}")
    before = rows_of(table.read())
    table.compact()
    assert_same_rows(rows_of(table.read()), before)
    assert table._stored(table._committed()[2]).count() == len(before)
    january = spark.createDataFrame([(days[1],), (None,)], "day timestamp")
    assert {r.day for r in table.read_days(january).collect()} == {days[1]}
    table.upsert(_batch(spark, 3, range(10), days[0]), "batch 2")  # applied before the compaction
    table.upsert(_batch(spark, 99, range(1), days[2]))
    table.compact()
    after = {(r.day, r.id): r.v for r in table.read().collect()}
    assert after == {(day, i): v for i, day, v in before} | {(days[2], 0): 99.0}


def test_tables_compact_themselves(spark, scratch_dir):
    table = _made_up_table(spark, f"{scratch_dir}/t", compact_after=3)
    for k in range(7):
        table.upsert(_batch(spark, k, range(4), dt.datetime(2020, 1, 1)))
    assert len(table._committed()[2]) == 2 and {r.v for r in table.read().collect()} == {6.0}


def test_one_old_day_is_read_alone(spark, scratch_dir):
    """Rows of other days are skipped by the scan, not read and then dropped."""
    table = _made_up_table(spark, f"{scratch_dir}/t")
    for k in range(1, 29):
        table.upsert(_batch(spark, k, range(50), dt.datetime(2020, 1, k)))
    day = spark.createDataFrame([(dt.datetime(2020, 1, 5),)], "day timestamp")
    plan = table.read_days(day)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "EqualTo(day,2020-01-05" in plan.replace("In(day, [", "EqualTo(day,")


def test_a_model_can_be_scored_while_another_is_saved(spark, scratch_dir):
    tables = _copy(os.path.join(scratch_dir, "t"), "water_hours")
    hourly.tree_fit(spark, tables)
    path = hourly.model_path(spark, tables)
    model, stop, failed = hourly.saved_model(spark, tables), threading.Event(), []

    def keep_loading():
        while not stop.is_set():
            try:
                load_model(spark, path)
            except Exception as error:
                failed.append(error)

    reader = threading.Thread(target=keep_loading)
    reader.start()
    versions = [save_model(model, path) for _ in range(3)]
    stop.set()
    reader.join()
    assert versions == [2, 3, 4] and not failed
    assert load_model(spark, path, 1).stages[-1].numNodes == model.stages[-1].numNodes


def test_streams_take_up_a_new_model(spark, scratch_dir):
    tables = _copy(os.path.join(scratch_dir, "t"), "water_hours")
    hourly.tree_fit(spark, tables)
    path = hourly.model_path(spark, tables)
    latest = LatestModel(spark, path)
    first = latest.load()
    assert latest.load() is first
    save_model(fit_tree(hourly.drop_incomplete(spark, tables), max_depth=1), path)
    assert latest.load().stages[-1].depth == 1


def _reason(spark, text: str) -> str | None:
    return decode_readings(spark.createDataFrame([(text,)], "value string")).first()["reason"]


def test_messages_hold_one_object_of_plain_numbers(spark):
    fields = dict.fromkeys(MESSAGE_FIELDS, "3") | {"YYYYMMDD": "2020-01-05"}
    good = "{" + ", ".join(f'"{k}": "{v}"' for k, v in fields.items()) + "}"
    assert _reason(spark, good) is None and _reason(spark, f"  {good}\n") is None
    for text in (good + " x", good + good, good + ", " + good, good.replace('"', "'"), "[" + good + "]", "", "3"):
        assert _reason(spark, text) == "malformed", text
    assert _reason(spark, good.replace('"HH": "3"', '"HH": "3\\n"')) == "bad value"


def test_numbers_travel_without_exponents(spark):
    values = [0.0005, 12345678.25, -0.00012, 3.0, 1e9, 0.1]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(number_text(F.col("x"))).collect()]
    assert texts == ["0.0005", "12345678.25", "-0.00012", "3", "1000000000", "0.1"]


def test_raw_cells_must_fit_and_end_with_their_digits(spark):
    good = {c: "    5" for c in RAW_CELLS} | {"YYYYMMDD": "20200105"}
    lines = [good, good | {"T": "5\n"}, good | {"T": "99999999999"}, good | {"YYYYMMDD": "20200105\n"}]
    df = spark.createDataFrame([(k, *[line[c] for c in RAW_CELLS]) for k, line in enumerate(lines)],
                               "line_no long, " + ", ".join(f"`{c}` string" for c in RAW_CELLS))
    assert [r.line_no for r in raw.complete_lines(df).collect()] == [0]
