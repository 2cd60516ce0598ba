"""Encoding hourly rows as JSON reading messages and decoding them back.

Every field travels as a string. Decoding parses the body with a declared
all-string schema (``from_json`` keeps rows in the JVM), trims ASCII spaces and
converts each field strictly, so that a bad field becomes null and is reported
rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquifer.functions.formatting import iso_day, number_text
from aquifer.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN, ISO_DAY_PATTERN, sql_text
from aquifer.schemas import FEATURES, MESSAGE_FIELDS

_CORRUPT = "_corrupt_record"
BODY_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in MESSAGE_FIELDS] + [T.StructField(_CORRUPT, T.StringType())]
)

REASON_MALFORMED = "malformed"
REASON_MISSING = "missing"
REASON_BAD_VALUE = "bad value"


def message_number(key: Column) -> Column:
    """Message key read as a big-endian unsigned integer (4 bytes 00 00 01 02 give 258)."""
    return F.conv(F.hex(key), 16, 10).cast("bigint")


def number_key(n: Column) -> Column:
    """Message number as 4 bytes, big-endian."""
    return F.unhex(F.substring(F.lpad(F.hex(n.cast("bigint")), 16, "0"), 9, 8))


def encode_reading(df: DataFrame) -> Column:
    """JSON body of ten string fields for rows of the hourly table.

    ID and HH as integers, YYYYMMDD as yyyy-MM-dd (UTC), the features as numbers
    (whole numbers without a decimal point), NaN as NaN and null as empty text.
    """
    fields = [
        F.coalesce(F.col("ID").cast("string"), F.lit("")).alias("ID"),
        F.coalesce(iso_day(F.col("YYYYMMDD")), F.lit("")).alias("YYYYMMDD"),
        F.coalesce(F.col("HH").cast("string"), F.lit("")).alias("HH"),
    ] + [F.coalesce(number_text(F.col(c)), F.lit("")).alias(c) for c in FEATURES]
    return F.to_json(F.struct(*fields))


_BODY_DDL = ", ".join(f"`{f.name}` STRING" for f in BODY_SCHEMA.fields)
_INTEGER = sql_text(INTEGER_PATTERN)
_DECIMAL = sql_text(DECIMAL_PATTERN)
_ISO_DAY = sql_text(ISO_DAY_PATTERN)
_OBJECT_START = sql_text(r"^\s*\{")


def _field_value_sql(f: str, lenient_blank_nan: bool) -> str:
    raw = f"`_raw_{f}`"
    if f == "ID":
        value = f"CASE WHEN {raw} RLIKE {_INTEGER} THEN try_cast({raw} AS BIGINT) END"
    elif f == "HH":
        value = f"CASE WHEN {raw} RLIKE {_INTEGER} THEN try_cast({raw} AS INT) END"
    elif f == "YYYYMMDD":
        day = f"try_to_date({raw}, 'yyyy-MM-dd')"
        value = f"CASE WHEN {raw} RLIKE {_ISO_DAY} THEN timestamp_seconds(CAST(unix_date({day}) AS BIGINT) * 86400) END"
    else:
        nan = f"WHEN {raw} = 'NaN' THEN CAST('NaN' AS FLOAT) " if lenient_blank_nan else ""
        value = f"CASE {nan}WHEN {raw} RLIKE {_DECIMAL} THEN try_cast({raw} AS FLOAT) END"
    return f"CASE WHEN NOT _malformed AND {raw} IS NOT NULL AND {raw} != '' THEN {value} END AS `{f}`"


def decode_readings(df: DataFrame, value_col: str = "value", lenient_blank_nan: bool = False) -> DataFrame:
    """Add typed reading fields, ``valid`` and ``reason`` to a frame of message bodies.

    ``value_col`` holds UTF-8 JSON (binary or string). A body that is not a JSON
    object makes every field null with reason ``malformed``. A field that is
    absent or blank after trimming is ``missing``; one present but not
    convertible is a ``bad value``. With ``lenient_blank_nan`` blank text
    decodes to null and the text NaN to NaN without making the message invalid,
    which is how a published table with nulls and NaNs reads back.

    The expressions are written as SQL text, so the whole decoder is handed to
    Spark in a few calls rather than one JVM round trip per function.
    """
    text = f"CAST(`{value_col}` AS STRING)"
    options = f"map('mode', 'PERMISSIVE', 'allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', '{_CORRUPT}')"
    # The parser stops after the first value; as an array, the text must hold just one.
    single = f"json_array_length(concat('[', {text}, ']')) = 1"
    parsed = df.selectExpr("*", f"from_json({text}, {sql_text(_BODY_DDL)}, {options}) AS _body",
                           f"coalesce({text} RLIKE {_OBJECT_START} AND {single}, false) AS _object")
    malformed = f"(_body IS NULL OR _body.`{_CORRUPT}` IS NOT NULL OR NOT _object)"
    fields = parsed.selectExpr(
        "*", f"{malformed} AS _malformed", *[f"btrim(_body.`{f}`, ' ') AS `_raw_{f}`" for f in MESSAGE_FIELDS]
    )
    typed = fields.selectExpr("*", *[_field_value_sql(f, lenient_blank_nan) for f in MESSAGE_FIELDS])
    if lenient_blank_nan:
        # Only an absent field counts as missing; blank text stands for null.
        absent = [f"_body.`{f}` IS NULL" for f in MESSAGE_FIELDS]
    else:
        absent = [f"(`_raw_{f}` IS NULL OR `_raw_{f}` = '')" for f in MESSAGE_FIELDS]
    bad = [f"(`_raw_{f}` IS NOT NULL AND `_raw_{f}` != '' AND `{f}` IS NULL)" for f in MESSAGE_FIELDS]
    reason = (
        f"CASE WHEN _malformed THEN '{REASON_MALFORMED}' "
        f"WHEN {' OR '.join(absent)} THEN '{REASON_MISSING}' "
        f"WHEN {' OR '.join(bad)} THEN '{REASON_BAD_VALUE}' END"
    )
    helpers = ["_body", "_object", "_malformed", *[f"_raw_{f}" for f in MESSAGE_FIELDS]]
    return typed.selectExpr("*", f"{reason} AS reason").selectExpr("*", "reason IS NULL AS valid").drop(*helpers)
