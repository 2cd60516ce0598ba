"""Jobs over the keyed prediction tables and the metric table.

The tables are given as logs of writes. Replaying a log into a keyed table
(later write wins per key) yields the table's current rows; the reports read
only those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquifer import schemas
from aquifer.functions.formatting import day_label
from aquifer.operators.keyed import current_rows, daily_peak, latest_by_key
from aquifer.operators.metrics import rmse
from aquifer.session import state_path
from aquifer.sources.keyed import KeyedTable, prediction_table
from aquifer.sources.tables import read_table

HOLDOUT = "testpredictions"
LIVE = "streaming"
WRITE_SEQUENCE = [T.StructField("write_id", T.LongType())]

_TARGET_SCHEMAS = {HOLDOUT: schemas.PREDICTION_SCHEMA, LIVE: schemas.STREAM_PREDICTION_SCHEMA}


def replay_table(spark: SparkSession, sf_dir: str, target: str) -> KeyedTable:
    """Keyed table that the write log of ``target`` is replayed into."""
    path = state_path(spark, sf_dir, "forecast_writes", target)
    return prediction_table(spark, path, _TARGET_SCHEMAS[target], WRITE_SEQUENCE).create_if_absent()


def apply_write_log(spark: SparkSession, sf_dir: str, writes: DataFrame, target: str) -> KeyedTable:
    """Upsert the writes of ``target`` into its keyed table, once for every content of the log.

    The table belongs to exactly this log. A run that stopped before its batch was committed left no rows, and the next one applies the log.
    """
    table = replay_table(spark, sf_dir, target)
    table.upsert(writes.filter(F.col("target") == target), "write-log")
    return table


def holdout_current(writes: DataFrame) -> DataFrame:
    return current_rows(writes, HOLDOUT, schemas.PREDICTION_COLUMNS)


def live_current(writes: DataFrame) -> DataFrame:
    return current_rows(writes, LIVE, schemas.STREAM_PREDICTION_COLUMNS)


def _error_by_day(current: DataFrame) -> DataFrame:
    pairs = current.filter(F.col("gallons").isNotNull() & F.col("prediction").isNotNull())
    err = F.col("gallons").cast("double") - F.col("prediction").cast("double")
    return pairs.groupBy("yyyymmdd").agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


# ---------------------------------------------------------------- jobs


def current_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the write log into both keyed tables and read their current rows.

    Tables are created if absent and keep their rows; measures are stored as
    32-bit floats; a replayed write changes nothing.
    """
    writes = read_table(spark, sf_dir, "forecast_writes")
    held = apply_write_log(spark, sf_dir, writes, HOLDOUT).read()
    live = apply_write_log(spark, sf_dir, writes, LIVE).read()
    cols = ["yyyymmdd", "id", "hh", "temperature", "gallons", "prediction"]
    return held.select(F.lit(HOLDOUT).alias("target"), *cols).unionByName(
        live.select(F.lit(LIVE).alias("target"), "yyyymmdd", "id", "hh", "temperature",
                    F.lit(None).cast("float").alias("gallons"), "prediction")
    )


def daily_peak_heldout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day of the current hold-out predictions: the largest prediction with
    id, hour, temperature and actual use of the day's lowest-id row."""
    current = holdout_current(read_table(spark, sf_dir, "forecast_writes"))
    return daily_peak(current, ["hh", "temperature", "gallons"])


def daily_peak_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day of the current streamed predictions: the largest prediction with
    id, hour and temperature of the day's lowest-id row."""
    current = live_current(read_table(spark, sf_dir, "forecast_writes"))
    return daily_peak(current, ["hh", "temperature"])


def holdout_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """RMSE of the current hold-out predictions against actual use; fails when
    no row has both values."""
    current = holdout_current(read_table(spark, sf_dir, "forecast_writes"))
    err = rmse(current, "gallons", "prediction")
    checked = F.when(F.col("rows") > 0, F.col("rmse")).otherwise(
        F.raise_error(F.lit("no hold-out row has both actual use and a prediction"))
    )
    return err.select("rows", checked.cast("double").alias("rmse"))


def daily_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day, the RMSE of the current hold-out predictions."""
    return _error_by_day(holdout_current(read_table(spark, sf_dir, "forecast_writes")))


def rmse_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current metric table: per run minute, the error of the latest run."""
    runs = read_table(spark, sf_dir, "rmse_log")
    return latest_by_key(runs.select("date", "run_id", "rmse"), ["date"], ["run_id"]).select("date", "rmse")


def rmse_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run minute, the hold-out error and its change against the run before, to flag a model that gets worse.

    Runs are compared within their month; the first run of a month is compared
    with the last one of the latest month before it, so no task orders the whole history.
    """
    runs = rmse_history(spark, sf_dir).withColumn("month", F.substring("date", 1, 5))
    months = runs.groupBy("month").agg(F.max_by("rmse", "date").alias("last_rmse"))
    months = months.select("month", F.lag("last_rmse").over(Window.orderBy("month")).alias("month_before"))
    in_month = Window.partitionBy("month").orderBy("date")
    compared = runs.withColumns({"before": F.lag("rmse").over(in_month), "place": F.row_number().over(in_month)}).join(months, "month")
    previous = F.when(F.col("place") == 1, F.col("month_before")).otherwise(F.col("before"))
    return compared.select(
        "date", "rmse", previous.alias("previous_rmse"), (F.col("rmse").cast("double") - previous.cast("double")).alias("change")
    )


def live_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day, the error of the streamed predictions once the actual use of their readings is known.

    Every current live prediction counts; those whose reading has no use yet are not matched.
    """
    current = live_current(read_table(spark, sf_dir, "forecast_writes")).select("yyyymmdd", "id", "prediction")
    hourly = read_table(spark, sf_dir, "water_hours").where(F.col("Gallons").isNotNull() & ~F.isnan("Gallons"))
    # Rows with equal ID are copies.
    actual = hourly.select(F.col("YYYYMMDD").alias("yyyymmdd"), F.col("ID").alias("id"), "Gallons").distinct()
    error = F.col("Gallons") - F.col("prediction").cast("double")
    return current.join(actual, ["yyyymmdd", "id"], "left").groupBy("yyyymmdd").agg(
        F.count(F.lit(1)).alias("predictions"), F.count("Gallons").alias("matched"), F.sqrt(F.avg(error * error)).alias("rmse")
    )


def peak_series(current: DataFrame, series: str, with_gallons: bool) -> DataFrame:
    """Chart series of one keyed table: per day, peak prediction beside the
    day's first reading, labelled MM/dd/yyyy."""
    first = ["hh", "temperature"] + (["gallons"] if with_gallons else [])
    peaks = daily_peak(current, first)
    gallons = F.col("gallons") if with_gallons else F.lit(None).cast("float")
    return peaks.select(
        F.lit(series).alias("series"),
        "id",
        F.col("hh").alias("Time"),
        day_label(F.col("yyyymmdd")).alias("year"),
        F.col("prediction").alias("predicted_gallons"),
        "temperature",
        gallons.alias("gallons"),
    )


def peak_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out and live daily series for charting, each ordered by id.

    The write log is applied to the keyed tables first; the series read only
    the current row of every key.
    """
    writes = read_table(spark, sf_dir, "forecast_writes")
    held = apply_write_log(spark, sf_dir, writes, HOLDOUT).read()
    live = apply_write_log(spark, sf_dir, writes, LIVE).read()
    both = peak_series(held, "heldout", True).unionByName(peak_series(live, "live", False))
    return both.orderBy("series", "id")


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests


def _current_sql(target: str) -> str:
    return f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY yyyymmdd, id ORDER BY write_id DESC) AS k
  FROM forecast_writes WHERE target = '{target}'
) WHERE k = 1"""


CURRENT_ROWS_SQL = f"""
SELECT 'testpredictions' AS target, yyyymmdd, id, hh, temperature, gallons, prediction
FROM ({_current_sql(HOLDOUT)})
UNION ALL
SELECT 'streaming' AS target, yyyymmdd, id, hh, temperature, CAST(NULL AS FLOAT) AS gallons, prediction
FROM ({_current_sql(LIVE)})
"""

HELDOUT_DAILY_PEAK_SQL = f"""
SELECT yyyymmdd, min(id) AS id, first(hh ORDER BY id) AS hh, first(temperature ORDER BY id) AS temperature,
       first(gallons ORDER BY id) AS gallons, max(prediction) AS prediction
FROM ({_current_sql(HOLDOUT)}) GROUP BY yyyymmdd
"""

LIVE_DAILY_PEAK_SQL = f"""
SELECT yyyymmdd, min(id) AS id, first(hh ORDER BY id) AS hh, first(temperature ORDER BY id) AS temperature,
       max(prediction) AS prediction
FROM ({_current_sql(LIVE)}) GROUP BY yyyymmdd
"""

HOLDOUT_RMSE_SQL = f"""
SELECT count(*) AS rows,
       sqrt(avg(power(CAST(gallons AS DOUBLE) - CAST(prediction AS DOUBLE), 2))) AS rmse
FROM ({_current_sql(HOLDOUT)}) WHERE gallons IS NOT NULL AND prediction IS NOT NULL
"""

DAILY_RMSE_SQL = f"""
SELECT yyyymmdd, count(*) AS rows,
       sqrt(avg(power(CAST(gallons AS DOUBLE) - CAST(prediction AS DOUBLE), 2))) AS rmse
FROM ({_current_sql(HOLDOUT)}) WHERE gallons IS NOT NULL AND prediction IS NOT NULL
GROUP BY yyyymmdd
"""

LATEST_RMSE_PER_MINUTE_SQL = "SELECT date, arg_max(rmse, run_id) AS rmse FROM rmse_log GROUP BY date"

PEAK_SERIES_SQL = f"""
SELECT * FROM (
  SELECT 'heldout' AS series, min(id) AS id, first(hh ORDER BY id) AS Time,
         strftime(yyyymmdd AT TIME ZONE 'UTC', '%m/%d/%Y') AS year,
         max(prediction) AS predicted_gallons, first(temperature ORDER BY id) AS temperature,
         first(gallons ORDER BY id) AS gallons
  FROM ({_current_sql(HOLDOUT)}) GROUP BY yyyymmdd
  UNION ALL
  SELECT 'live' AS series, min(id) AS id, first(hh ORDER BY id) AS Time,
         strftime(yyyymmdd AT TIME ZONE 'UTC', '%m/%d/%Y') AS year,
         max(prediction) AS predicted_gallons, first(temperature ORDER BY id) AS temperature,
         CAST(NULL AS FLOAT) AS gallons
  FROM ({_current_sql(LIVE)}) GROUP BY yyyymmdd
) ORDER BY series, id
"""

RMSE_CHANGES_SQL = f"""
SELECT date, rmse, lag(rmse) OVER (ORDER BY date) AS previous_rmse,
       CAST(rmse AS DOUBLE) - CAST(lag(rmse) OVER (ORDER BY date) AS DOUBLE) AS change
FROM ({LATEST_RMSE_PER_MINUTE_SQL})
"""

LIVE_ERROR_BY_DAY_SQL = f"""
WITH actual AS (
  SELECT DISTINCT ON (ID) ID, YYYYMMDD AS day,
         CASE WHEN lower(CAST(Gallons AS VARCHAR)) NOT IN ('nan', '-nan') THEN Gallons END AS used
  FROM water_hours
)
SELECT c.yyyymmdd, count(*) AS predictions, count(used) AS matched,
       sqrt(avg(power(used - CAST(c.prediction AS DOUBLE), 2))) AS rmse
FROM ({_current_sql(LIVE)}) c LEFT JOIN actual a ON a.ID = c.id AND a.day = c.yyyymmdd
GROUP BY c.yyyymmdd
"""
