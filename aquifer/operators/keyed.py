"""Latest row per key and per-day peaks over keyed prediction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row that is greatest in ``order``.

    Values come whole from that row, nulls included. ``max_by`` aggregates
    partially before the shuffle, so a key written millions of times sends one
    row per task across the network.
    """
    values = [c for c in df.columns if c not in key]
    winner = F.max_by(F.struct(*values), F.struct(*order)).alias("_latest")
    return df.groupBy(*key).agg(winner).select(*key, *[F.col(f"_latest.{c}").alias(c) for c in values])


def current_rows(writes: DataFrame, target: str, columns: list[str]) -> DataFrame:
    """Current content of keyed table ``target`` from its log of writes.

    The key is (yyyymmdd, id) and a write with a higher ``write_id`` replaces
    an earlier one.
    """
    log = writes.filter(F.col("target") == target).select("yyyymmdd", "id", "write_id", *[
        c for c in columns if c not in ("yyyymmdd", "id")
    ])
    return latest_by_key(log, ["yyyymmdd", "id"], ["write_id"]).select(*columns)


def daily_peak(current: DataFrame, first_columns: list[str], day: str = "yyyymmdd", peak: str = "prediction",
               first_by: str = "id") -> DataFrame:
    """Per day, the largest ``peak`` beside the values of the day's first row.

    The first row is the one with the lowest ``first_by``; its columns are
    taken as they are (nulls included) and need not come from the peak row.
    """
    first = F.min_by(F.struct(F.col(first_by), *[F.col(c) for c in first_columns]), F.col(first_by))
    agg = current.groupBy(day).agg(F.max(peak).alias(peak), first.alias("_first"))
    return agg.select(
        day,
        F.col(f"_first.{first_by}").alias(first_by),
        *[F.col(f"_first.{c}").alias(c) for c in first_columns],
        peak,
    )
