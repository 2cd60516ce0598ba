"""Typed readers for the input tables and columnar dataset writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aquifer import schemas
from aquifer.session import table_path

_DECLARED = {
    "water_hours": schemas.HOURLY_SCHEMA,
    "hourly_raw": schemas.RAW_SCHEMA,
    "weather_messages": schemas.MESSAGE_SCHEMA,
    "forecast_writes": schemas.WRITE_LOG_SCHEMA,
    "rmse_log": schemas.RUN_LOG_SCHEMA,
    "census_adults": schemas.CENSUS_SCHEMA,
}


def declared_schema(name: str) -> T.StructType:
    """Schema a job declares for table ``name`` instead of inferring it."""
    return _DECLARED[name]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of parquet tables with its declared schema."""
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(base, name))


def write_columnar(df: DataFrame, path: str, fmt: str = "orc") -> None:
    """Write ``df`` as a columnar dataset at ``path``, replacing any earlier one."""
    df.write.mode("overwrite").format(fmt).save(path)


def read_columnar(spark: SparkSession, path: str, schema: T.StructType | None = None,
                  fmt: str = "orc") -> DataFrame:
    """Read a columnar dataset written by :func:`write_columnar`."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated text with a header, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             trim: bool = True) -> DataFrame:
    """Read comma-separated text with a header.

    With ``schema`` the types are declared; without it they are inferred, which
    costs an extra pass. ``trim`` strips spaces around every value, so padded
    numeric cells parse and cells of spaces become empty.
    """
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", trim)
        .option("ignoreTrailingWhiteSpace", trim)
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_csv_text(spark: SparkSession, path: str, null_text: str = "") -> DataFrame:
    """Read comma-separated text with a header, every value as trimmed text; ``null_text`` stands for null."""
    reader = spark.read.option("header", True).option("nullValue", null_text)
    return reader.option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True).csv(path)


def read_csv_lines(spark: SparkSession, path: str, columns: list[str], line: str = "line") -> DataFrame:
    """Read comma-separated text with a header, every value as it stands there, without losing damaged lines.

    A line with too few or too many values keeps the values that fit and has its whole text in the
    column ``line``, which is null for all others.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, line]])
    # Without all columns the parser would not notice a line of another length.
    reader = spark.read.schema(schema).option("header", True).option("columnNameOfCorruptRecord", line).option("columnPruning", False)
    return reader.option("mode", "PERMISSIVE").csv(path)


class ColumnNameCollisionError(ValueError):
    """Two columns would get the same name after normalisation."""


def normalize_headers(df: DataFrame, renames: dict[int, str] | None = None) -> DataFrame:
    """Strip spaces around column names and turn ``-`` into ``_``.

    ``renames`` maps a column position to a new name (for example an unnamed
    first column). Names that would collide are rejected rather than silently
    shadowed.
    """
    names = [c.strip().replace("-", "_") for c in df.columns]
    for pos, name in (renames or {}).items():
        names[pos] = name
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ColumnNameCollisionError(f"column names collide after normalising: {dupes}")
    return df.toDF(*names)
