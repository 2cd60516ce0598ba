"""Column expressions on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from aquifer.functions.formatting import day_label, number_text, run_stamp
from aquifer.functions.messages import decode_readings, encode_reading, message_number, number_key
from aquifer.functions.parsing import parse_day_code, parse_decimal, parse_integer, trim_spaces
from aquifer.functions.randomness import synthetic_gallons
from aquifer.operators.stats import zscore
from aquifer.schemas import FEATURES


def test_strict_number_parsing(spark):
    df = spark.createDataFrame([("  12",), ("12.7",), ("     ",), ("+7",), ("n/a",)], "s string")
    out = df.select(
        parse_integer(trim_spaces(F.col("s")), "int").alias("i"),
        parse_decimal(trim_spaces(F.col("s")), "float").alias("f"),
    ).collect()
    assert [r.i for r in out] == [12, None, None, 7, None]
    assert [r.f for r in out] == [12.0, 12.699999809265137, None, 7.0, None]


def test_day_codes(spark):
    df = spark.createDataFrame([("20160618",), ("20190230",), ("2019021",), ("20200229",)], "s string")
    days = [r.d for r in df.select(parse_day_code(F.col("s")).alias("d")).collect()]
    assert days == [dt.date(2016, 6, 18), None, None, dt.date(2020, 2, 29)]


def test_day_label_and_run_stamp(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 2, 17),)], "ts timestamp")
    assert df.select(day_label(F.col("ts"))).first()[0] == "02/17/2019"
    assert run_stamp(dt.datetime(2019, 3, 7, 14, 5, 9)) == "19/03/07/14/05"


def test_message_key_round_trip(spark):
    df = spark.createDataFrame([(258,)], "n bigint")
    row = df.select(number_key(F.col("n")).alias("k")).select("k", message_number(F.col("k")).alias("n")).first()
    assert bytes(row.k) == b"\x00\x00\x01\x02"
    assert row.n == 258


def test_decode_reasons(spark):
    # Readings made up for the test, with deliberately broken variants.
    good = '{"ID":"7","YYYYMMDD":"2019-02-17","HH":"8","DD":"180","FH":"30","T":"54","SQ":"2","P":"10215","VV":"60","U":"81"}'
    bad_hour = good.replace('"HH":"8"', '"HH":"12.7"')
    blank = good.replace('"T":"54"', '"T":"   "')
    rows = [(1, "{}"), (2, "{x"), (3, good), (4, bad_hour), (5, blank), (6, "[1, 2]")]
    df = spark.createDataFrame(rows, "n int, value string")
    out = {r.n: r for r in decode_readings(df, "value").collect()}
    assert out[1].reason == "missing" and out[1].ID is None
    assert out[2].reason == "malformed"
    assert out[3].valid and out[3].ID == 7 and out[3].YYYYMMDD == dt.datetime(2019, 2, 17)
    assert out[4].reason == "bad value" and out[4].HH is None
    assert out[5].reason == "missing"
    assert out[6].reason == "malformed"


def test_synthetic_label_is_partition_independent(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "line_no")
    one = df.coalesce(1).select("line_no", synthetic_gallons(42, F.col("line_no")).alias("g"))
    many = df.repartition(7).select("line_no", synthetic_gallons(42, F.col("line_no")).alias("g"))
    a = {r.line_no: r.g for r in one.collect()}
    b = {r.line_no: r.g for r in many.collect()}
    assert a == b
    values = list(a.values())
    assert min(values) >= 0
    assert all(abs(v * 100 - round(v * 100)) < 1e-6 for v in values)
    mean = sum(values) / len(values)
    assert abs(mean - 797.9) / 797.9 < 0.05


def test_zscore(spark):
    df = spark.createDataFrame([(10,), (20,), (30,)], "T int")
    assert sorted(r.z for r in zscore(df, "T").collect()) == [-1.0, 0.0, 1.0]
    const = spark.createDataFrame([(5,), (5,)], "T int")
    assert all(r.z is None for r in zscore(const, "T").collect())


def test_strict_day_code_fails_on_impossible_day(spark):
    ok = spark.createDataFrame([(20160618,)], "d bigint")
    from aquifer.functions.parsing import day_code_strict

    assert ok.select(day_code_strict(F.col("d"))).first()[0] == dt.date(2016, 6, 18)
    bad = spark.createDataFrame([(20190230,)], "d bigint")
    import pytest

    with pytest.raises(Exception):
        bad.select(day_code_strict(F.col("d"))).collect()


def test_numbers_as_message_text(spark):
    values = [5.0, -3.0, -0.0, 0.1, 1e-5, -2.5e-7, 1e-20, 12345678.5, 1e15, 1.5e17, 1e20, float("nan"), float("inf"), float("-inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double").select(number_text(F.col("x")).alias("text"))
    assert [r.text for r in df.collect()] == [
        "5", "-3", "0", "0.1", "0.00001", "-0.00000025", "0.", "12345678.5", "1000000000000000.", "150000000000000000.", "1.0E20",
        "NaN", "Infinity", "-Infinity", None,
    ]


def test_encoding_a_message_is_compiled(spark):
    """The JVM interprets methods of more than 8,000 bytes of bytecode, which is several times slower."""
    hours = spark.range(10).selectExpr("id AS ID", "timestamp_seconds(id) AS YYYYMMDD", "1 AS HH", *[f"id / 3 AS {c}" for c in FEATURES])
    code = hours.select(encode_reading(hours))._jdf.queryExecution().debug().codegenToSeq().toString()
    sizes = [int(size) for size in re.findall(r"ByteCodeStats\((\d+),", code)]
    assert sizes and max(sizes) < 8000
