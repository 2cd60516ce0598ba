"""Strict text-to-value conversions built from Spark column expressions.

All of them return null instead of failing, so they are safe with ANSI mode on,
and all of them stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_text(value: str) -> str:
    """A Spark SQL string literal holding ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# An optionally signed run of ASCII digits. The patterns end in \z, since $ also matches before a line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Eight digits, yyyyMMdd.
DAY_CODE_PATTERN = r"^[0-9]{8}\z"
# ISO day, yyyy-MM-dd.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def trim_spaces(c: Column) -> Column:
    """Remove ASCII spaces (and only those) from both ends."""
    return F.btrim(c, F.lit(" "))


def parse_integer(c: Column, dtype: str = "int") -> Column:
    """Plain integer text (already trimmed) to ``dtype``; anything else, or overflow, gives null."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(dtype))


def parse_decimal(c: Column, dtype: str = "double") -> Column:
    """Plain decimal text (already trimmed) to ``dtype``; anything else gives null."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(dtype))


def parse_day_code(c: Column) -> Column:
    """Eight-digit yyyyMMdd text naming a real calendar day to a date, else null."""
    return F.when(c.rlike(DAY_CODE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def day_code_strict(code: Column) -> Column:
    """An integer day code such as 20160618 to a date; an impossible day fails the job.

    With ANSI mode on, ``make_date`` raises on 20190230 instead of returning null.
    """
    n = code.cast("bigint")
    return F.make_date(
        (n / 10000).cast("int"), ((n / 100) % 100).cast("int"), (n % 100).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Midnight UTC of a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86400))


def utc_day(ts: Column) -> Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
