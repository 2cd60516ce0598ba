"""Streams: results equal the batch decoders, across a stop and restart."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from aquifer.plans import messages, predictions
from aquifer.plans.hourly import after_training, saved_model
from aquifer.streaming import jobs
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_root


def _split_topic(folder: str, parts: int) -> list[str]:
    """Write the message table as ``parts`` files ordered by offset; return their paths."""
    table = pq.read_table(os.path.join(data_root(), "sf0.001", "weather_messages.parquet"))
    table = table.sort_by([("partition", "ascending"), ("offset", "ascending")])
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def test_stream_decode_survives_restart(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    topic = os.path.join(tables, "weather_messages.parquet")
    staging = os.path.join(scratch_dir, "staging")
    os.makedirs(topic)
    os.makedirs(staging)
    pieces = _split_topic(staging, 3)
    for p in pieces[:2]:
        shutil.copy(p, topic)
    first = jobs.stream_decode(spark, tables).count()
    shutil.copy(pieces[2], topic)
    streamed = rows_of(jobs.stream_decode(spark, tables))
    expected = rows_of(messages.decode_messages(spark, os.path.join(data_root(), "sf0.001")))
    assert first < len(expected)
    assert_same_rows(streamed, expected)


def test_latest_readings_survive_restart(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    topic = os.path.join(tables, "weather_messages.parquet")
    staging = os.path.join(scratch_dir, "staging")
    os.makedirs(topic)
    os.makedirs(staging)
    pieces = _split_topic(staging, 2)
    shutil.copy(pieces[0], topic)
    jobs.stream_latest_readings(spark, tables)
    shutil.copy(pieces[1], topic)
    streamed = rows_of(jobs.stream_latest_readings(spark, tables))
    once = rows_of(jobs.stream_latest_readings(spark, os.path.join(data_root(), "sf0.001")))
    assert_same_rows(streamed, once)


def test_live_peaks_equal_batch_peaks(spark):
    sf = os.path.join(data_root(), "sf0.001")
    assert_same_rows(rows_of(jobs.live_peak_stream(spark, sf)), rows_of(predictions.daily_peak_stream(spark, sf)))


def test_stream_score_equals_batch_scoring(spark):
    sf = os.path.join(data_root(), "sf0.001")
    streamed = {(r.partition, r.offset): r.prediction for r in jobs.train_and_stream_score(spark, sf).collect()}
    from aquifer.models.tree import score

    decoded = messages.decoded(spark.read.parquet(os.path.join(sf, "weather_messages.parquet"))).filter("valid")
    batch = {(r.partition, r.offset): r.prediction for r in score(after_training(saved_model, spark, sf), decoded).collect()}
    assert streamed == batch
    forecast = {(r.yyyymmdd, r.id) for r in jobs.stream_forecast(spark, sf).collect()}
    keys = {(r.YYYYMMDD, r.ID) for r in decoded.collect()}
    assert forecast == keys


def test_stream_forecast_survives_restart(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    topic = os.path.join(tables, "weather_messages.parquet")
    staging = os.path.join(scratch_dir, "staging")
    os.makedirs(topic)
    os.makedirs(staging)
    shutil.copy(os.path.join(data_root(), "sf0.001", "water_hours.parquet"), tables)
    pieces = _split_topic(staging, 3)
    shutil.copy(pieces[0], topic)
    after_training(jobs.stream_forecast, spark, tables)
    for p in pieces[1:]:
        shutil.copy(p, topic)
        jobs.stream_forecast(spark, tables)
    resumed = rows_of(jobs.stream_forecast(spark, tables))
    once = rows_of(jobs.train_and_stream_forecast(spark, os.path.join(data_root(), "sf0.001")))
    assert_same_rows(resumed, once)


def test_stream_decode_from_given_source(spark, scratch_dir):
    from aquifer import schemas
    from aquifer.streaming.sources import file_stream

    sf = os.path.join(data_root(), "sf0.001")
    source = file_stream(spark, os.path.join(sf, "weather_messages.parquet"), schemas.MESSAGE_SCHEMA)
    streamed = rows_of(jobs.stream_decode(spark, scratch_dir, source=source))
    assert_same_rows(streamed, rows_of(messages.decode_messages(spark, sf)))


def test_published_readings_are_forecast_as_in_batch(spark):
    from aquifer.models.tree import score
    from aquifer.operators.keyed import daily_peak
    from aquifer.plans.raw import numbered_readings
    from aquifer.sources.tables import read_table

    sf = os.path.join(data_root(), "sf0.001")
    live = jobs.train_publish_and_forecast(spark, sf).collect()
    scored = score(saved_model(spark, sf), numbered_readings(read_table(spark, sf, "hourly_raw")))
    batch = daily_peak(scored, ["HH", "T"], day="YYYYMMDD", first_by="ID").collect()
    assert [row.id for row in live] == sorted(row.id for row in live)
    assert {(r.id, r.Time, r.year, r.temperature) for r in live} == {
        (r.ID, r.HH, r.YYYYMMDD.strftime("%m/%d/%Y"), r["T"]) for r in batch
    }
    expected = {r.ID: r.prediction for r in batch}
    assert all(abs(r.predicted_gallons - expected[r.id]) < 1e-3 for r in live)
    assert jobs.publish_and_forecast(spark, sf).collect() == live


def test_continuous_stream_stops_and_resumes(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    topic = os.path.join(tables, "weather_messages.parquet")
    staging = os.path.join(scratch_dir, "staging")
    os.makedirs(topic)
    os.makedirs(staging)
    pieces = _split_topic(staging, 2)
    for piece in pieces:
        shutil.copy(piece, topic)
        jobs.stream_rejects_summary(spark, tables, trigger={"processingTime": "1 second"})
        running = next(query for query in spark.streams.active if query.name == "rejects_summary")
        running.processAllAvailable()
        running.stop()
    resumed = rows_of(jobs.stream_rejects_summary(spark, tables))
    assert_same_rows(resumed, rows_of(jobs.stream_rejects_summary(spark, os.path.join(data_root(), "sf0.001"))))


def _in_files(scratch_dir: str, parts: int) -> str:
    """A folder of tables whose messages and prediction writes come in several files."""
    tables = os.path.join(scratch_dir, "tables")
    os.makedirs(topic := os.path.join(tables, "weather_messages.parquet"))
    _split_topic(topic, parts)
    os.makedirs(log := os.path.join(tables, "forecast_writes.parquet"))
    writes = pq.read_table(os.path.join(data_root(), "sf0.001", "forecast_writes.parquet"))
    for k in range(parts):
        pq.write_table(writes.take(list(range(k, writes.num_rows, parts))), os.path.join(log, f"part-{k}.parquet"))
    shutil.copy(os.path.join(data_root(), "sf0.001", "water_hours.parquet"), tables)
    return tables


def test_every_stream_gives_the_same_with_one_file_a_batch(spark, scratch_dir):
    tables, whole = _in_files(scratch_dir, 3), os.path.join(data_root(), "sf0.001")
    after_training(saved_model, spark, tables)
    after_training(saved_model, spark, whole)
    for job in (jobs.stream_tap, jobs.stream_decode, jobs.stream_latest_readings, jobs.stream_rejects_summary, jobs.stream_score,
                jobs.stream_forecast, jobs.live_peak_stream, jobs.model_handover):
        assert_same_rows(rows_of(job(spark, tables, files_per_batch=1)), rows_of(job(spark, whole)))


def test_model_handover_follows_the_send_time(spark, scratch_dir):
    """The stream stops before the handover, and late messages from before it come after it."""
    tables = os.path.join(scratch_dir, "tables")
    os.makedirs(topic := os.path.join(tables, "weather_messages.parquet"))
    shutil.copy(os.path.join(data_root(), "sf0.001", "water_hours.parquet"), tables)
    messages_table = pq.read_table(os.path.join(data_root(), "sf0.001", "weather_messages.parquet")).sort_by("timestamp")
    n = messages_table.num_rows
    early = list(range(0, n // 4))
    late = [k for k in range(n // 4, n) if k % 5] + [k for k in range(n // 4, n) if not k % 5]
    pq.write_table(messages_table.take(early), os.path.join(topic, "part-0.parquet"))
    first = after_training(jobs.model_handover, spark, tables).collect()
    assert {r.model for r in first} == {1}
    for k in range(2):
        half = late[k * len(late) // 2 : (k + 1) * len(late) // 2]
        pq.write_table(messages_table.take(half), os.path.join(topic, f"part-{k + 1}.parquet"))
        found = jobs.model_handover(spark, tables).collect()
    assert set(first) <= set(found)
    valid = messages.decoded(spark.read.parquet(topic)).where("valid").select("partition", "offset", "timestamp").collect()
    cut = jobs.HANDOVER.replace(tzinfo=None)
    assert {(r.partition, r.offset): r.model for r in found} == {(r.partition, r.offset): 1 + (r.timestamp >= cut) for r in valid}
    assert len(found) == len(valid) and all(len({r.prediction for r in found if r.model == m}) <= 32 for m in (1, 2))


def test_kafka_source_is_asked_for_bounded_batches():
    """Without a broker, only the options are checked."""
    from types import SimpleNamespace

    from aquifer.streaming.sources import kafka_stream

    options = {}
    reader = SimpleNamespace(load=lambda: options)
    reader.option = lambda key, value: options.update({key: value}) or reader
    spark = SimpleNamespace(readStream=SimpleNamespace(format=lambda name: options.update(format=name) or reader))
    assert kafka_stream(spark, "host:9092", "readings", messages_per_batch=10) == {
        "format": "kafka", "kafka.bootstrap.servers": "host:9092", "subscribe": "readings", "startingOffsets": "earliest", "maxOffsetsPerTrigger": 10,
    }
