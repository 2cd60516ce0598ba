"""Column statistics and standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mean_stddev(df: DataFrame, col: str) -> DataFrame:
    """One row: count, mean and sample standard deviation (divisor n - 1)."""
    return df.agg(
        F.count(col).alias("rows"),
        F.avg(F.col(col).cast("double")).alias("mean"),
        F.stddev_samp(F.col(col).cast("double")).alias("stddev"),
    )


def zscore(df: DataFrame, col: str, out: str = "z") -> DataFrame:
    """Add ``(col - mean) / stddev`` with statistics over the whole frame.

    The two statistics are one small aggregate; the standardisation is then a
    plain projection. A zero or undefined deviation gives null.
    """
    stats = mean_stddev(df, col).first()
    mean, std = stats["mean"], stats["stddev"]
    if mean is None or std is None or std == 0:
        return df.withColumn(out, F.lit(None).cast("double"))
    return df.withColumn(out, (F.col(col).cast("double") - F.lit(mean)) / F.lit(std))


def profile(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, name, type and the table's row count."""
    entries = [
        F.struct(
            F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(F.inline(F.array(*entries)), "rows")
