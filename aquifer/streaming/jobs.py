"""Streaming jobs over the reading topic and the log of prediction writes.

Each job runs its query with ``trigger(availableNow=True)`` by default, which
processes everything available and stops; pass another trigger (for example
``{"processingTime": "2 seconds"}``) to keep it running. The returned frame is
the sink's content after the run. A query that keeps running is found in
``spark.streams.active`` under the last part of its checkpoint's path, to wait for it or stop it.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquifer import schemas
from aquifer.models.tree import LatestModel, fit_tree, latest_version, load_model, save_model, score
from aquifer.operators.keyed import daily_peak
from aquifer.plans.hourly import TREE_SEED, after_training, complete_training_rows, model_path, saved_model
from aquifer.plans.messages import DECODED_COLUMNS, TOPIC, decoded, publish, write_topic
from aquifer.plans.predictions import peak_series
from aquifer.plans.raw import numbered_readings
from aquifer.session import path_exists, stage, state_path, table_path
from aquifer.sources.external import Mirror
from aquifer.sources.keyed import KeyedTable, prediction_table
from aquifer.sources.tables import read_table
from aquifer.streaming.sources import FILES_PER_BATCH, file_stream

AVAILABLE_NOW = {"availableNow": True}
SCORING_INTERVAL = "2 seconds"
#: Send time from which the retrained model scores.
HANDOVER = datetime(2026, 3, 17, tzinfo=timezone.utc)
MESSAGE_SEQUENCE = [
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
]


def _messages(spark: SparkSession, sf_dir: str, source: DataFrame | None, files_per_batch: int) -> DataFrame:
    """The reading topic: ``source`` when given (for example ``kafka_stream``),
    else the message files in ``sf_dir``."""
    if source is not None:
        return source
    return file_stream(spark, table_path(sf_dir, "weather_messages"), schemas.MESSAGE_SCHEMA, files_per_batch=files_per_batch)


def _state(spark: SparkSession, sf_dir: str, table: str, *parts: str) -> str:
    """Path of a stream's sink or checkpoint; a replaced table starts a new one, an added file doesn't."""
    return state_path(spark, sf_dir, table, *parts, growing=True)


def _run(writer, checkpoint: str, trigger: dict | None) -> None:
    named = writer.queryName(posixpath.basename(checkpoint)).option("checkpointLocation", checkpoint)
    query = named.trigger(**(trigger or AVAILABLE_NOW)).start()
    if (trigger or AVAILABLE_NOW) == AVAILABLE_NOW:
        query.awaitTermination()


def _to_files(df: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> None:
    _run(df.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint, trigger)


def _each_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None) -> None:
    _run(df.writeStream.foreachBatch(fn), checkpoint, trigger)


def _batch_name(batch: DataFrame, batch_id: int) -> str:
    """Name of a stream's batch, the same when it is replayed after a stop; a new checkpoint starts new names."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def _quarantine(rejects: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch's invalid messages under its batch number; a replayed
    batch overwrites its own folder instead of adding copies."""
    rejects.select(
        "partition", "offset", "message_number", F.col("value").cast("string").alias("raw"), "reason"
    ).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def latest_readings_table(spark: SparkSession, sf_dir: str) -> KeyedTable:
    schema = T.StructType(
        [
            T.StructField("yyyymmdd", T.TimestampType()),
            T.StructField("id", T.LongType()),
            T.StructField("hh", T.IntegerType()),
            *[T.StructField(c, T.FloatType()) for c in schemas.FEATURES],
            T.StructField("message_number", T.LongType()),
        ]
    )
    return prediction_table(spark, _state(spark, sf_dir, "weather_messages", "tables", "latest_readings"), schema, MESSAGE_SEQUENCE)


def live_prediction_table(spark: SparkSession, sf_dir: str) -> KeyedTable:
    return prediction_table(
        spark, _state(spark, sf_dir, "weather_messages", "tables", "streaming"), schemas.STREAM_PREDICTION_SCHEMA, MESSAGE_SEQUENCE
    )


# ---------------------------------------------------------------- jobs


def stream_tap(spark: SparkSession, sf_dir: str, trigger: dict | None = None, console: bool = False,
               source: DataFrame | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw text of every message as the topic is read, for watching the feed.

    The text is kept in a file sink; with ``console`` every batch is also
    printed as it arrives.
    """
    tap = _messages(spark, sf_dir, source, files_per_batch).select("partition", "offset", F.col("value").cast("string").alias("text"))
    out = _state(spark, sf_dir, "weather_messages", "streams", "tap")
    if console:
        _run(tap.writeStream.format("console").option("truncate", False),
             _state(spark, sf_dir, "weather_messages", "checkpoints", "tap_console"), trigger)
    _to_files(tap, out, _state(spark, sf_dir, "weather_messages", "checkpoints", "tap"), trigger)
    return spark.read.schema("partition int, offset bigint, text string").parquet(out)


def stream_decode(spark: SparkSession, sf_dir: str, trigger: dict | None = None,
                  source: DataFrame | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Decode the topic continuously into typed rows, as the batch decoder does."""
    rows = decoded(_messages(spark, sf_dir, source, files_per_batch)).select(*DECODED_COLUMNS)
    out = _state(spark, sf_dir, "weather_messages", "streams", "decoded")
    _to_files(rows, out, _state(spark, sf_dir, "weather_messages", "checkpoints", "decoded"), trigger)
    return spark.read.parquet(out).select(*DECODED_COLUMNS)


def stream_latest_readings(spark: SparkSession, sf_dir: str, trigger: dict | None = None,
                           source: DataFrame | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep a keyed table of the latest valid reading per (day, ID).

    The latest is by (timestamp, partition, offset): redeliveries change
    nothing and a corrected reading sent later replaces the earlier one.
    Invalid messages are quarantined per batch.
    """
    table = latest_readings_table(spark, sf_dir).create_if_absent()
    rejects = _state(spark, sf_dir, "weather_messages", "rejects", "latest_readings")

    def apply(decoded_batch: DataFrame, batch_id: int) -> None:
        batch = stage(decoded_batch, "batch")
        rows = batch.filter(F.col("valid")).select(
            F.col("YYYYMMDD").alias("yyyymmdd"), F.col("ID").alias("id"), F.col("HH").alias("hh"),
            *schemas.FEATURES, "message_number", "timestamp", "partition", "offset",
        )
        table.upsert(rows, _batch_name(decoded_batch, batch_id))
        _quarantine(batch.filter(~F.col("valid")), rejects, batch_id)

    _each_batch(decoded(_messages(spark, sf_dir, source, files_per_batch)), apply,
                _state(spark, sf_dir, "weather_messages", "checkpoints", "latest_readings"), trigger)
    return table.read()


def stream_rejects_summary(spark: SparkSession, sf_dir: str, trigger: dict | None = None,
                           source: DataFrame | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Count the messages that can't be scored, per two seconds of send time and reason.

    Each stream batch stores its own counts under its number, which a replayed
    batch repeats unchanged; a late message adds to the interval it was sent in.
    """
    schema = T.StructType([
        T.StructField("batch_start", T.TimestampType()), T.StructField("reason", T.StringType()), T.StructField("messages", T.LongType()),
    ])
    counts = KeyedTable(
        spark, _state(spark, sf_dir, "weather_messages", "tables", "rejects_summary"), schema,
        ["batch_start", "reason", "batch"], [T.StructField("batch", T.LongType())],
    ).create_if_absent()

    def apply(rejects: DataFrame, batch_id: int) -> None:
        interval = F.window("timestamp", SCORING_INTERVAL)["start"].alias("batch_start")
        found = rejects.select(interval, "reason").groupBy("batch_start", "reason").agg(F.count(F.lit(1)).alias("messages"))
        counts.upsert(found.withColumn("batch", F.lit(batch_id)), _batch_name(rejects, batch_id))

    _each_batch(decoded(_messages(spark, sf_dir, source, files_per_batch)).where(~F.col("valid")), apply,
                _state(spark, sf_dir, "weather_messages", "checkpoints", "rejects_summary"), trigger)
    return counts.read().groupBy("batch_start", "reason").agg(F.sum("messages").alias("messages"))


def stream_score(spark: SparkSession, sf_dir: str, trigger: dict | None = None,
                 source: DataFrame | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Score every valid reading message with the saved tree as it arrives."""
    model = saved_model(spark, sf_dir)
    valid = decoded(_messages(spark, sf_dir, source, files_per_batch)).filter(F.col("valid"))
    scored = score(model, valid).select(
        "partition", "offset", F.col("ID").alias("id"), F.col("YYYYMMDD").alias("yyyymmdd"),
        F.col("HH").alias("hh"), F.col("T").alias("temperature"), "prediction",
    )
    out = _state(spark, sf_dir, "weather_messages", "streams", "scored")
    _to_files(scored, out, _state(spark, sf_dir, "weather_messages", "checkpoints", "scored"), trigger)
    return spark.read.parquet(out)


def stream_forecast(spark: SparkSession, sf_dir: str, trigger: dict | None = None, source: DataFrame | None = None,
                    files_per_batch: int = FILES_PER_BATCH, mirror: Mirror | None = None) -> DataFrame:
    """Score reading messages with the saved tree and keep the latest prediction
    per (day, ID) in the keyed ``streaming`` table; quarantine invalid messages.

    ``mirror`` gets the current prediction of every key that a batch holds, under the same table name.
    """
    table = live_prediction_table(spark, sf_dir).create_if_absent()
    _keep_forecasts(LatestModel(spark, model_path(spark, sf_dir)), _messages(spark, sf_dir, source, files_per_batch), table,
                    _state(spark, sf_dir, "weather_messages", "rejects", "stream_forecast"),
                    _state(spark, sf_dir, "weather_messages", "checkpoints", "stream_forecast"), trigger, mirror)
    return table.read()


def _keep_forecasts(model: LatestModel, messages: DataFrame, table: KeyedTable, rejects: str, checkpoint: str,
                    trigger: dict | None, mirror: Mirror | None = None) -> None:
    """Upsert the prediction of every valid message into ``table`` and quarantine the others.

    Each batch is scored by the latest version of the model.
    """

    def apply(decoded_batch: DataFrame, batch_id: int) -> None:
        batch = stage(decoded_batch, "batch")
        valid = batch.filter(F.col("valid"))
        rows = score(model.load(), valid).select(
            F.col("ID").alias("id"), F.col("YYYYMMDD").alias("yyyymmdd"), F.col("HH").alias("hh"),
            F.col("T").alias("temperature"), "prediction", "timestamp", "partition", "offset",
        )
        table.upsert(rows, _batch_name(decoded_batch, batch_id))
        if mirror:
            mirror("streaming", table.read_keys(valid.select(F.col("YYYYMMDD").alias("yyyymmdd"), F.col("ID").alias("id"))))
        _quarantine(batch.filter(~F.col("valid")), rejects, batch_id)

    _each_batch(decoded(messages), apply, checkpoint, trigger)


def publish_and_forecast(spark: SparkSession, sf_dir: str, trigger: dict | None = None,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The whole live flow: publish raw readings as messages, score them as a stream, report each day's peak.

    The complete raw lines are published once to a topic folder. The stream scores
    them with the saved tree and goes on from its checkpoint after a stop.
    """
    model = LatestModel(spark, model_path(spark, sf_dir))
    topic = state_path(spark, sf_dir, "hourly_raw", TOPIC)
    if not path_exists(spark, f"{topic}/_SUCCESS"):
        write_topic(publish(numbered_readings(read_table(spark, sf_dir, "hourly_raw")), unique=True), topic)
    # Other rows to train on give another model, and with it other forecasts.
    state = state_path(spark, sf_dir, "water_hours", posixpath.basename(posixpath.dirname(topic)))
    table = prediction_table(spark, f"{state}/forecasts", schemas.STREAM_PREDICTION_SCHEMA, MESSAGE_SEQUENCE).create_if_absent()
    _keep_forecasts(model, file_stream(spark, topic, schemas.MESSAGE_SCHEMA, files_per_batch=files_per_batch), table, f"{state}/rejects",
                    f"{state}/publish_and_forecast", trigger)
    report = peak_series(table.read(), "live", False)
    return report.select("id", "Time", "year", "predicted_gallons", "temperature").orderBy("id")


def model_handover(spark: SparkSession, sf_dir: str, handover: datetime = HANDOVER, trigger: dict | None = None,
                   source: DataFrame | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Replace the model of the scoring stream by a retrained one while the stream runs.

    Messages sent before ``handover`` are scored by version 1, the tree saved by training; later ones by version 2,
    fitted on all complete hourly rows. The stream saves version 2 when it first meets such a message. Which
    version scores a message depends on its send time alone, not on when it is read, and a
    batch is committed as a whole, so a stop leaves no message unscored and scores none twice.
    """
    first = saved_model(spark, sf_dir)
    models = state_path(spark, sf_dir, "water_hours", "handover_tree")
    if not latest_version(spark, models):
        save_model(first, models)
    schema = T.StructType([
        T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
        T.StructField("model", T.IntegerType()), T.StructField("prediction", T.DoubleType()),
    ])
    # Retrained models and another handover give other scores.
    state = f"{posixpath.basename(posixpath.dirname(models))}-{int(handover.timestamp())}"
    scored = KeyedTable(
        spark, _state(spark, sf_dir, "weather_messages", "tables", f"handover-{state}"), schema, ["partition", "offset"],
        [T.StructField("timestamp", T.TimestampType())],
    ).create_if_absent()

    def apply(valid: DataFrame, batch_id: int) -> None:
        batch = stage(valid, "batch")
        before = F.col("timestamp") < F.lit(handover)
        if latest_version(spark, models) < 2 and not batch.where(~before).isEmpty():
            save_model(fit_tree(complete_training_rows(read_table(spark, sf_dir, "water_hours")), seed=TREE_SEED), models)
        parts = [score(load_model(spark, models, 1), batch.where(before)).withColumn("model", F.lit(1))]
        if latest_version(spark, models) > 1:
            parts.append(score(load_model(spark, models, 2), batch.where(~before)).withColumn("model", F.lit(2)))
        scored.upsert(reduce(DataFrame.unionByName, parts), _batch_name(valid, batch_id))

    _each_batch(decoded(_messages(spark, sf_dir, source, files_per_batch)).where("valid"), apply,
                _state(spark, sf_dir, "weather_messages", "checkpoints", f"handover-{state}"), trigger)
    return scored.read()


def live_peak_stream(spark: SparkSession, sf_dir: str, trigger: dict | None = None,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the live daily peak report current while prediction writes stream in.

    Each batch upserts its writes into the current ``streaming`` table (later
    write_id wins), then recomputes the peak of every day it touched from that
    table, so a replacement can lower a peak and a late write for an old day
    updates that day.
    """
    current = prediction_table(
        spark, _state(spark, sf_dir, "forecast_writes", "tables", "live_current"), schemas.STREAM_PREDICTION_SCHEMA,
        [T.StructField("write_id", T.LongType())],
    ).create_if_absent()
    report_schema = T.StructType(
        [
            T.StructField("yyyymmdd", T.TimestampType()),
            T.StructField("id", T.LongType()),
            T.StructField("hh", T.LongType()),
            T.StructField("temperature", T.FloatType()),
            T.StructField("prediction", T.FloatType()),
        ]
    )
    report = KeyedTable(
        spark, _state(spark, sf_dir, "forecast_writes", "tables", "live_peaks"), report_schema, ["yyyymmdd"],
        [T.StructField("batch", T.LongType())], "yyyymmdd",
    ).create_if_absent()

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = _batch_name(batch, batch_id)
        current.upsert(batch, name)
        touched = batch.select("yyyymmdd").distinct()
        peaks = daily_peak(current.read_days(touched), ["hh", "temperature"])
        report.upsert(peaks.withColumn("batch", F.lit(batch_id)), name)

    writes = file_stream(spark, table_path(sf_dir, "forecast_writes"), schemas.WRITE_LOG_SCHEMA, files_per_batch=files_per_batch)
    live = writes.filter(F.col("target") == "streaming")
    _each_batch(live, apply, _state(spark, sf_dir, "forecast_writes", "checkpoints", "live_peaks"), trigger)
    return report.read()


def train_and_stream_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the tree if none is saved for these tables, then run :func:`stream_score`."""
    return after_training(stream_score, spark, sf_dir)


def train_and_stream_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the tree if none is saved for these tables, then run :func:`stream_forecast`."""
    return after_training(stream_forecast, spark, sf_dir)


def train_publish_and_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the tree if none is saved for these tables, then run :func:`publish_and_forecast`."""
    return after_training(publish_and_forecast, spark, sf_dir)


def train_and_hand_over(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the tree if none is saved for these tables, then run :func:`model_handover`."""
    return after_training(model_handover, spark, sf_dir)
