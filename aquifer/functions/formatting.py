"""Text renderings of days, run times and numbers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquifer.functions.parsing import utc_day


def day_label(ts: Column) -> Column:
    """UTC day of a timestamp as MM/dd/yyyy, the label the daily charts use."""
    return F.date_format(utc_day(ts), "MM/dd/yyyy")


def iso_day(ts: Column) -> Column:
    """UTC day of a timestamp as yyyy-MM-dd."""
    return F.date_format(utc_day(ts), "yyyy-MM-dd")


def run_stamp(when: _dt.datetime | None = None) -> str:
    """Run minute as yy/MM/dd/HH/mm (UTC), the key of the metric table."""
    when = when or _dt.datetime.now(_dt.timezone.utc)
    if when.tzinfo is not None:
        when = when.astimezone(_dt.timezone.utc)
    return when.strftime("%y/%m/%d/%H/%M")


def number_text(x: Column) -> Column:
    """A double as message text: whole numbers without a decimal point, NaN as NaN, never an exponent.

    A message holds several of these in one generated method, which the JVM only compiles up to 8,000 bytes
    of bytecode, so the expression is kept short.
    """
    text = x.cast("string")
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    return (
        F.when(whole, x.cast("bigint").cast("string"))
        .when(F.contains(text, F.lit("E")) & (F.abs(x) < F.lit(1e18)), F.rtrim(x.cast("decimal(38,18)").cast("string"), F.lit("0")))
        .otherwise(text)
    )
