"""Jobs over raw station text: typed ingest, validation, numbering and the
synthetic demand label that turns raw lines into a training table.

Every cell arrives as right-aligned text. A line is *complete* when all 25
cells, trimmed of spaces, are optionally signed ASCII integers of 32 bits and the day
code names a real calendar day.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquifer import schemas
from aquifer.functions.formatting import run_stamp
from aquifer.functions.parsing import (
    DAY_CODE_PATTERN,
    INTEGER_PATTERN,
    parse_day_code,
    parse_integer,
    sql_text,
    trim_spaces,
    utc_midnight,
)
from aquifer.functions.randomness import synthetic_gallons
from aquifer.models.tree import fit_tree, save_model, score
from aquifer.operators.metrics import rmse
from aquifer.operators.numbering import number_rows
from aquifer.operators.split import EmptySplitError, ordered_split
from aquifer.operators.stats import mean_stddev, zscore
from aquifer.plans.hourly import HOLDOUT_FRACTION_TRAIN, TREE_SEED, narrow_predictions
from aquifer.session import run_path, stage, work_path
from aquifer.sources.keyed import metric_table
from aquifer.sources.tables import read_csv, read_csv_lines, read_table, write_columnar, write_csv

log = logging.getLogger(__name__)

LABEL_SEED = 42
INT_CELLS = [c for c in schemas.RAW_CELLS if c != "YYYYMMDD"]

# Layout of the prepared table as written to text.
PREPARED_SCHEMA = T.StructType(
    [T.StructField("ID", T.LongType())]
    + [
        T.StructField(c, T.DateType() if c == "YYYYMMDD" else T.IntegerType())
        for c in schemas.RAW_CELLS
    ]
    + [T.StructField("Gallons", T.DoubleType())]
)


class NoCompleteLinesError(ValueError):
    """Raw input without a single complete line."""


# A line has 25 cells, so its checks and conversions are written as SQL text
# and handed to Spark in one call each; building them from column objects
# would cost a JVM round trip per function call.


def _integer_sql(c: str) -> str:
    return f"coalesce(`{c}` RLIKE {sql_text(INTEGER_PATTERN)} AND try_cast(`{c}` AS INT) IS NOT NULL, false)"


def _cell_value_sql(c: str) -> str:
    """A trimmed cell converted: the day code to a date, any other cell to int."""
    if c == "YYYYMMDD":
        return f"CASE WHEN `{c}` RLIKE {sql_text(DAY_CODE_PATTERN)} THEN try_to_date(`{c}`, 'yyyyMMdd') END"
    return f"CASE WHEN `{c}` RLIKE {sql_text(INTEGER_PATTERN)} THEN try_cast(`{c}` AS INT) END"


def trimmed(raw: DataFrame) -> DataFrame:
    """Every cell trimmed of spaces; line_no kept."""
    return raw.selectExpr("line_no", *[f"btrim(`{c}`, ' ') AS `{c}`" for c in schemas.RAW_CELLS])


def complete_condition() -> Column:
    """True for a trimmed line whose cells are all integers and whose day is real."""
    checks = [_integer_sql(c) for c in schemas.RAW_CELLS]
    checks.append(f"({_cell_value_sql('YYYYMMDD')}) IS NOT NULL")
    return F.expr(" AND ".join(checks))


def complete_lines(raw: DataFrame) -> DataFrame:
    """Trimmed complete lines, repeated lines included."""
    return trimmed(raw).filter(complete_condition())


def typed_cells() -> list[str]:
    """All 25 trimmed cells converted, under their own names, as SQL expressions."""
    return [f"{_cell_value_sql(c)} AS `{c}`" for c in schemas.RAW_CELLS]


def numbered_complete(raw: DataFrame) -> DataFrame:
    """Complete lines with ``ID`` 0, 1, ... in line_no order (line_no is unique)."""
    return number_rows(complete_lines(raw), ["line_no"], id_col="ID", unique=True)


def numbered_readings(raw: DataFrame) -> DataFrame:
    """Numbered complete lines with the key and feature columns and types of the hourly table."""
    typed = numbered_complete(raw).selectExpr("ID", *typed_cells())
    return typed.select(
        "ID", utc_midnight(F.col("YYYYMMDD")).alias("YYYYMMDD"), "HH", *[F.col(c).cast("double").alias(c) for c in schemas.FEATURES]
    )


def prepared_table(raw: DataFrame, seed: int = LABEL_SEED) -> DataFrame:
    """Numbered, dated, typed complete lines with the synthetic ``Gallons`` label."""
    numbered = numbered_complete(raw)
    typed = numbered.selectExpr("ID", "line_no", *typed_cells())
    return typed.select("ID", *schemas.RAW_CELLS, synthetic_gallons(seed, F.col("line_no")).alias("Gallons"))


def _require_lines(df: DataFrame) -> None:
    if df.isEmpty():
        raise NoCompleteLinesError("no raw line is complete; nothing to prepare")


# ---------------------------------------------------------------- jobs


def raw_readings_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type every raw line with a declared schema: blanks become null, the day
    code a date, other cells int. Cells that are not blank but do not parse
    are quarantined as (line_no, column, raw text); the typed table is stored
    as a columnar dataset."""
    raw = read_table(spark, sf_dir, "hourly_raw")
    cells = trimmed(raw)
    typed = cells.selectExpr("line_no", *typed_cells())
    write_columnar(typed, work_path(spark, sf_dir, "datasets", "hourly_typed"))

    both = raw.selectExpr(
        "line_no",
        *[f"`{c}` AS `_raw_{c}`" for c in schemas.RAW_CELLS],
        *[f"btrim(`{c}`, ' ') AS `{c}`" for c in schemas.RAW_CELLS],
    )
    bad = "array(" + ", ".join(
        f"CASE WHEN `{c}` != '' AND ({_cell_value_sql(c)}) IS NULL "
        f"THEN named_struct('column', '{c}', 'raw_text', `_raw_{c}`) END"
        for c in schemas.RAW_CELLS
    ) + ")"
    quarantine = both.selectExpr("line_no", f"explode(filter({bad}, x -> x IS NOT NULL)) AS _bad").select(
        "line_no", "_bad.column", "_bad.raw_text"
    )
    quarantine.write.mode("overwrite").parquet(work_path(spark, sf_dir, "rejects", "hourly_cells"))
    return typed


def load_station_file(spark: SparkSession, path: str, rejects_path: str) -> DataFrame:
    """Load a delivered station file (a line number and the cells of each line), damaged lines included.

    A line is ``short`` or ``long`` if it has fewer or more cells than the header, and has a ``bad value`` if
    a cell that isn't blank doesn't parse. Such lines have a ``reason`` and no values but their number; their
    text is stored with the reason at ``rejects_path``. All others are typed, blank cells as null.
    """
    columns = ["line_no", *schemas.RAW_CELLS]
    lines = read_csv_lines(spark, path, columns)
    text = F.coalesce("line", F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in columns])).alias("text")
    number = parse_integer(trim_spaces(F.col("line_no")), "bigint").alias("line_no")
    cells = lines.select(number, text, F.size(F.split("line", ",")).alias("cells"), *schemas.RAW_CELLS).selectExpr(
        "line_no", "text", "cells", *[f"btrim(`{c}`) AS `{c}`" for c in schemas.RAW_CELLS]
    )
    # The check and the result share these columns; as fields of a struct, cells would be converted for each of them.
    typed = cells.selectExpr("*", *[f"{_cell_value_sql(c)} AS `{c}_value`" for c in schemas.RAW_CELLS])
    bad = F.expr("line_no IS NULL OR " + " OR ".join(f"(`{c}_value` IS NULL AND `{c}` != '')" for c in schemas.RAW_CELLS))
    reason = F.when(F.col("cells") < len(columns), "short").when(F.col("cells") > len(columns), "long").when(bad, "bad value")
    sound = F.col("reason").isNull()
    # Rejects and result are both read from the judged lines, so the file is parsed once.
    judged = stage(typed.withColumn("reason", reason).select(
        "line_no", "reason", F.when(~sound, F.col("text")).alias("text"),
        *[F.when(sound, F.col(f"{c}_value")).alias(c) for c in schemas.RAW_CELLS],
    ), "judged")
    judged.where("reason is not null").select("line_no", "reason", "text").write.parquet(rejects_path)
    return judged.drop("text")


def parse_day_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each line's day code, trimmed, with its date when it names a real day."""
    raw = read_table(spark, sf_dir, "hourly_raw")
    code = trim_spaces(F.col("YYYYMMDD"))
    day = parse_day_code(code)
    return raw.select("line_no", code.alias("day_code"), day.alias("day"), day.isNotNull().alias("valid"))


def number_complete_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete raw lines numbered 0..m-1 without gaps in line_no order."""
    return numbered_complete(read_table(spark, sf_dir, "hourly_raw")).select("line_no", "ID")


def temperature_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean and sample standard deviation of T over complete lines."""
    lines = complete_lines(read_table(spark, sf_dir, "hourly_raw"))
    return mean_stddev(lines.select(F.col("T").cast("int").alias("T")), "T")


def temperature_zscore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each complete line's T standardised by the overall mean and sample deviation."""
    lines = complete_lines(read_table(spark, sf_dir, "hourly_raw")).select(
        "line_no", F.col("T").cast("int").alias("T")
    )
    return zscore(lines, "T", "z")


def synthetic_demand_label(spark: SparkSession, sf_dir: str, seed: int = LABEL_SEED) -> DataFrame:
    """Seeded stand-in water use for every complete line: 1000 x |N(0,1)|."""
    lines = complete_lines(read_table(spark, sf_dir, "hourly_raw"))
    return lines.select("line_no", synthetic_gallons(seed, F.col("line_no")).alias("Gallons"))


def prepare_observations(spark: SparkSession, sf_dir: str, seed: int = LABEL_SEED) -> DataFrame:
    """Turn raw lines into the numbered, dated, typed, labelled training table
    and write it as comma-separated text with a header, ID first."""
    raw = read_table(spark, sf_dir, "hourly_raw")
    _require_lines(complete_lines(raw))
    path = run_path(spark, sf_dir, "prepared_observations")
    write_csv(prepared_table(raw, seed), path)
    return read_csv(spark, path, PREPARED_SCHEMA)


def append_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training readings followed by newly prepared raw readings, renumbered
    0, 1, ... without gaps (training rows by ID, then raw lines by line_no)."""
    hours = read_table(spark, sf_dir, "water_hours")
    first = number_rows(hours, ["ID"], id_col="new_id")
    first_count = hours.count()
    raw = numbered_complete(read_table(spark, sf_dir, "hourly_raw"))
    typed = raw.selectExpr("ID", "line_no", *typed_cells())
    second = typed.select(
        (F.col("ID") + F.lit(first_count)).alias("new_id"),
        F.lit("raw").alias("source"),
        F.col("line_no").alias("source_key"),
        "STN",
        utc_midnight(F.col("YYYYMMDD")).alias("YYYYMMDD"),
        "HH",
        *[F.col(c).cast("double").alias(c) for c in schemas.FEATURES],
        F.lit(None).cast("double").alias("Gallons"),
    )
    first = first.select(
        "new_id", F.lit("training").alias("source"), F.col("ID").alias("source_key"),
        "STN", "YYYYMMDD", "HH", *schemas.FEATURES, "Gallons",
    )
    return first.unionByName(second)


def prepare_and_forecast(spark: SparkSession, sf_dir: str, seed: int = LABEL_SEED,
                         fraction: float = HOLDOUT_FRACTION_TRAIN) -> DataFrame:
    """The whole batch flow from raw text: prepare and export the labelled
    table, read it back, split by ID, train and save the tree, score the
    held-out rows and record their RMSE under the run minute."""
    prepared = prepare_observations(spark, sf_dir, seed)
    hourly = prepared.select(
        "ID", utc_midnight(F.col("YYYYMMDD")).alias("YYYYMMDD"), "HH",
        *[F.col(c).cast("double").alias(c) for c in schemas.FEATURES], "Gallons",
    ).na.drop(how="any")
    train, test, _, _ = ordered_split(hourly, "ID", fraction)
    model = fit_tree(train, seed=TREE_SEED)
    save_model(model, work_path(spark, sf_dir, "models", "prepared_tree"))
    held = stage(score(model, test), "scored")
    err = rmse(held, "Gallons", "prediction")
    first = err.first()
    if first["rows"] == 0:
        raise EmptySplitError("held-out side is empty")
    metrics = metric_table(spark, work_path(spark, sf_dir, "tables", "prepared_rmse")).create_if_absent()
    metrics.upsert(err.select(F.lit(run_stamp()).alias("date"), "rmse",
                              F.lit(time.time_ns() // 1000).alias("run_id")))
    log.info("prepared flow: hold-out rows %d, RMSE %.4f", first["rows"], first["rmse"])
    return narrow_predictions(held)


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests


def _cell_sql(c: str) -> str:
    return f"trim({c}, ' ')"


def _int_sql(c: str) -> str:
    t = _cell_sql(c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _day_sql(c: str = "YYYYMMDD") -> str:
    t = _cell_sql(c)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END"


_COMPLETE_SQL_FILTER = " AND ".join(
    [f"({_int_sql(c)}) IS NOT NULL" for c in schemas.RAW_CELLS]
    + [f"({_day_sql()}) IS NOT NULL"]
)
_TYPED_SQL = ", ".join(
    f"{_day_sql(c)} AS {c}" if c == "YYYYMMDD" else f"{_int_sql(c)} AS {c}" for c in schemas.RAW_CELLS
)


def _gallons_sql(seed: int, key: str) -> str:
    u1 = f"((('0x' || substr(md5('{seed}a:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT + 0.5) / 4294967296.0)"
    u2 = f"((('0x' || substr(md5('{seed}b:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT + 0.5) / 4294967296.0)"
    z = f"(sqrt(-2.0 * ln({u1})) * cos(2.0 * pi() * {u2}))"
    return f"round(round(abs({z}), 5) * 1000.0, 2)"


TYPED_RAW_LINES_SQL = f"SELECT line_no, {_TYPED_SQL} FROM hourly_raw"

DAY_CODES_SQL = f"""
SELECT line_no, {_cell_sql('YYYYMMDD')} AS day_code, {_day_sql()} AS day, ({_day_sql()}) IS NOT NULL AS valid
FROM hourly_raw
"""

COMPLETE_LINE_NUMBERS_SQL = f"""
SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS ID
FROM hourly_raw WHERE {_COMPLETE_SQL_FILTER}
"""

COMPLETE_TEMPERATURE_STATS_SQL = f"""
SELECT count(T) AS rows, avg(T) AS mean, stddev_samp(T) AS stddev
FROM (SELECT CAST({_int_sql('T')} AS DOUBLE) AS T FROM hourly_raw WHERE {_COMPLETE_SQL_FILTER})
"""

COMPLETE_TEMPERATURE_ZSCORE_SQL = f"""
SELECT line_no, T, (T - avg(T) OVER ()) / NULLIF(stddev_samp(T) OVER (), 0) AS z
FROM (SELECT line_no, {_int_sql('T')} AS T FROM hourly_raw WHERE {_COMPLETE_SQL_FILTER})
"""

SYNTHETIC_LABEL_SQL = f"""
SELECT line_no, {_gallons_sql(LABEL_SEED, 'line_no')} AS Gallons
FROM hourly_raw WHERE {_COMPLETE_SQL_FILTER}
"""

PREPARED_OBSERVATIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY line_no) - 1 AS ID, {_TYPED_SQL},
       {_gallons_sql(LABEL_SEED, 'line_no')} AS Gallons
FROM hourly_raw WHERE {_COMPLETE_SQL_FILTER}
"""

APPENDED_READINGS_SQL = f"""
WITH first_part AS (
  SELECT row_number() OVER (ORDER BY ID) - 1 AS new_id, 'training' AS source, ID AS source_key,
         STN, YYYYMMDD, HH, DD, FH, T, SQ, P, VV, U, Gallons
  FROM water_hours
),
second_part AS (
  SELECT (SELECT count(*) FROM water_hours) + row_number() OVER (ORDER BY line_no) - 1 AS new_id,
         'raw' AS source, line_no AS source_key,
         {_int_sql('STN')} AS STN,
         CAST({_day_sql()} AS TIMESTAMP) AT TIME ZONE 'UTC' AS YYYYMMDD,
         {_int_sql('HH')} AS HH,
         {", ".join(f"CAST({_int_sql(c)} AS DOUBLE) AS {c}" for c in schemas.FEATURES)},
         CAST(NULL AS DOUBLE) AS Gallons
  FROM hourly_raw WHERE {_COMPLETE_SQL_FILTER}
)
SELECT * FROM first_part UNION ALL SELECT * FROM second_part
"""
