"""Jobs over the topic of reading messages: audit, decode, quarantine, publish.

A topic is any frame with the columns of Spark's Kafka source (key, value,
topic, partition, offset, timestamp); here it is read from files, and the same
functions apply to ``spark.read.format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer import schemas
from aquifer.functions.messages import decode_readings, encode_reading, message_number, number_key
from aquifer.operators.numbering import number_rows
from aquifer.session import run_path
from aquifer.sources.tables import read_table

TOPIC = "hourly-readings"
DECODED_COLUMNS = [
    "partition", "offset", "message_number", *schemas.MESSAGE_FIELDS, "valid", "reason",
]


def decoded(messages: DataFrame) -> DataFrame:
    """Every message with its number, typed fields, ``valid`` and ``reason``."""
    base = messages.select("partition", "offset", "timestamp", message_number(F.col("key")).alias("message_number"),
                           "value")
    return decode_readings(base, "value")


def publish(hourly: DataFrame, unique: bool = False) -> DataFrame:
    """One message per hourly row, numbered 1, 2, ... in ascending ID order.

    With ``unique`` the caller promises that no ID repeats.
    """
    numbered = number_rows(hourly.select(*schemas.MESSAGE_FIELDS), ["ID"], id_col="message_number", start=1, unique=unique)
    return numbered.select(
        "message_number",
        number_key(F.col("message_number")).alias("key"),
        encode_reading(numbered).alias("value"),
    )


def write_topic(published: DataFrame, path: str) -> None:
    """Write published messages to a topic folder with the columns of Spark's Kafka source."""
    published.select(
        "key", F.col("value").cast("binary").alias("value"), F.lit(TOPIC).alias("topic"),
        F.lit(0).alias("partition"), (F.col("message_number") - 1).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    ).write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------- jobs


def message_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The topic as message number, text and position, redeliveries included."""
    msgs = read_table(spark, sf_dir, "weather_messages")
    return msgs.select(
        "partition", "offset", message_number(F.col("key")).alias("message_number"),
        F.col("value").cast("string").alias("text"), "timestamp",
    )


def decode_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every message decoded into typed fields, with validity and the reason."""
    return decoded(read_table(spark, sf_dir, "weather_messages")).select(*DECODED_COLUMNS)


def message_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages that cannot be scored, with their raw text and the reason."""
    msgs = read_table(spark, sf_dir, "weather_messages")
    return decoded(msgs).filter(~F.col("valid")).select(
        "partition", "offset", "message_number", F.col("value").cast("string").alias("raw"), "reason"
    )


def publish_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the hourly table as numbered JSON messages to a topic folder
    (key and value columns), each row exactly once; return the messages."""
    path = run_path(spark, sf_dir, TOPIC)
    write_topic(publish(read_table(spark, sf_dir, "water_hours")), path)
    topic = spark.read.parquet(path)
    return topic.select(
        message_number(F.col("key")).alias("message_number"), "key", F.col("value").cast("string").alias("value")
    )


def message_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every hourly row as a message and decode it back; the result
    equals the input's ten sent columns (features as float)."""
    sent = publish_messages(spark, sf_dir)
    back = decode_readings(sent.select("value"), "value", lenient_blank_nan=True)
    return back.select(*schemas.MESSAGE_FIELDS)


def message_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed health per topic partition and status (valid, malformed, missing,
    bad value): messages, distinct message numbers and the offset span."""
    rows = decoded(read_table(spark, sf_dir, "weather_messages"))
    status = F.coalesce(F.col("reason"), F.lit("valid")).alias("status")
    return rows.groupBy("partition", status).agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("message_number").alias("distinct_numbers"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

_NUMBER_SQL = "CAST(CAST('0x' || hex(key) AS UBIGINT) AS BIGINT)"


def _field_sql(f: str) -> str:
    return f"trim(json_extract_string(body, '$.{f}'), ' ')"


def _convert_sql(f: str) -> str:
    t = _field_sql(f)
    if f == "ID":
        body = f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"
    elif f == "HH":
        body = f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"
    elif f == "YYYYMMDD":
        body = (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN CAST(CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC' END")
    else:
        body = (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
                f"THEN TRY_CAST({t} AS FLOAT) END")
    return f"CASE WHEN NOT malformed THEN {body} END AS {f}"


_FIELDS = schemas.MESSAGE_FIELDS
_ANY_MISSING = " OR ".join(f"coalesce({_field_sql(f)}, '') = ''" for f in _FIELDS)
_ANY_NULL = " OR ".join(f"{f} IS NULL" for f in _FIELDS)

DECODED_MESSAGES_SQL = f"""
WITH bodies AS (
  SELECT partition, "offset", timestamp, value, {_NUMBER_SQL} AS message_number, decode(value) AS txt,
         NOT CASE WHEN coalesce(json_valid(decode(value)), false)
                  THEN json_type(decode(value)) = 'OBJECT' ELSE false END AS malformed
  FROM weather_messages
),
objects AS (
  SELECT *, CASE WHEN NOT malformed THEN txt END AS body FROM bodies
),
typed AS (
  SELECT partition, "offset", timestamp, value, message_number,
         {", ".join(_convert_sql(f) for f in _FIELDS)},
         CASE WHEN malformed THEN 'malformed'
              WHEN {_ANY_MISSING} THEN 'missing' END AS early_reason
  FROM objects
)
SELECT partition, "offset", timestamp, value, message_number, {", ".join(_FIELDS)},
       coalesce(early_reason, CASE WHEN {_ANY_NULL} THEN 'bad value' END) IS NULL AS valid,
       coalesce(early_reason, CASE WHEN {_ANY_NULL} THEN 'bad value' END) AS reason
FROM typed
"""

DECODE_RESULT_SQL = f"""
SELECT partition, "offset", message_number, {", ".join(_FIELDS)}, valid, reason
FROM ({DECODED_MESSAGES_SQL})
"""

REJECTED_MESSAGES_SQL = f"""
SELECT partition, "offset", message_number, decode(value) AS raw, reason
FROM ({DECODED_MESSAGES_SQL}) WHERE NOT valid
"""

LATEST_VALID_READINGS_SQL = f"""
SELECT YYYYMMDD AS yyyymmdd, ID AS id, HH AS hh, DD, FH, T, SQ, P, VV, U, message_number FROM (
  SELECT *, row_number() OVER (PARTITION BY YYYYMMDD, ID ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS k
  FROM ({DECODED_MESSAGES_SQL}) WHERE valid
) WHERE k = 1
"""

TOPIC_AUDIT_SQL = f"""
SELECT partition, "offset", {_NUMBER_SQL} AS message_number, decode(value) AS text, timestamp
FROM weather_messages
"""

RAW_TEXT_SQL = 'SELECT partition, "offset", decode(value) AS text FROM weather_messages'


def _number_text_sql(c: str) -> str:
    # NaN is recognised by its text: DuckDB may fold a NaN test away using parquet statistics.
    return (f"coalesce(CASE WHEN lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan') THEN 'NaN' "
            f"WHEN {c} = floor({c}) AND abs({c}) < 1e15 "
            f"THEN CAST(TRY_CAST({c} AS BIGINT) AS VARCHAR) ELSE CAST({c} AS VARCHAR) END, '')")


PUBLISHED_MESSAGES_SQL = f"""
SELECT message_number, unhex(lpad(hex(message_number), 8, '0')) AS key,
       CAST(json_object('ID', coalesce(CAST(ID AS VARCHAR), ''),
                   'YYYYMMDD', coalesce(strftime(YYYYMMDD AT TIME ZONE 'UTC', '%Y-%m-%d'), ''),
                   'HH', coalesce(CAST(HH AS VARCHAR), ''),
                   {", ".join(f"'{c}', {_number_text_sql(c)}" for c in schemas.FEATURES)}) AS VARCHAR) AS value
FROM (SELECT *, row_number() OVER (ORDER BY ID) AS message_number FROM water_hours)
"""

SENT_READINGS_SQL = f"""
SELECT ID, YYYYMMDD, HH, {", ".join(f"CAST({c} AS FLOAT) AS {c}" for c in schemas.FEATURES)}
FROM water_hours
"""

MESSAGE_QUALITY_SQL = f"""
SELECT partition, coalesce(reason, 'valid') AS status, count(*) AS messages,
       count(DISTINCT message_number) AS distinct_numbers, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM ({DECODED_MESSAGES_SQL}) GROUP BY partition, coalesce(reason, 'valid')
"""

REJECTS_BY_INTERVAL_SQL = f"""
SELECT to_timestamp(floor(epoch_us(timestamp) / 2000000.0) * 2) AS batch_start, reason, count(*) AS messages
FROM ({DECODED_MESSAGES_SQL}) WHERE NOT valid GROUP BY ALL
"""
