"""Jobs over the labelled hourly table: ingest, clean, split, train, score, report.

Data flow of the batch forecast::

    water_hours -> columnar copy -> complete rows -> first 90% by ID -> tree -> saved model
                                                  -> distinct rest  -> score -> keyed table, metric table
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquifer import schemas
from aquifer.functions.formatting import run_stamp
from aquifer.functions.parsing import utc_day
from aquifer.models.group_trees import fit_group_trees
from aquifer.models.tree import fit_tree, latest_version, load_model, save_model, score, tree_nodes
from aquifer.operators.keyed import current_rows, daily_peak
from aquifer.operators.metrics import rmse
from aquifer.operators.numbering import collapse_copies, last_of_share, number_file_rows, replicate_copies
from aquifer.operators.split import EmptySplitError, first_rows, ordered_split, sort_rows
from aquifer.session import run_path, stage, state_path, work_path
from aquifer.sources.external import Mirror
from aquifer.sources.keyed import metric_table, prediction_table
from aquifer.sources.tables import normalize_headers, read_columnar, read_csv_text, read_table, write_columnar

log = logging.getLogger(__name__)

HOLDOUT_FRACTION_TRAIN = 0.9
TREE_SEED = 42
RUN_SEQUENCE = [T.StructField("run_seq", T.LongType())]


def complete_training_rows(hourly: DataFrame) -> DataFrame:
    """Key, time, features and label, for rows where all are present and not NaN."""
    return hourly.select(*schemas.TRAINING_COLUMNS).na.drop(how="any", subset=schemas.TRAINING_COLUMNS)


def narrow_predictions(scored: DataFrame) -> DataFrame:
    """Scored hourly rows in the stored prediction layout and types."""
    return scored.select(
        F.col("ID").cast("bigint").alias("id"),
        F.col("YYYYMMDD").alias("yyyymmdd"),
        F.col("HH").cast("bigint").alias("hh"),
        F.col("T").cast("float").alias("temperature"),
        F.col("Gallons").cast("float").alias("gallons"),
        F.col("prediction").cast("float").alias("prediction"),
    )


def model_path(spark: SparkSession, sf_dir: str) -> str:
    """Where the tree of exactly these hourly rows is saved."""
    return state_path(spark, sf_dir, "water_hours", "water_tree")


def forecast_tables(spark: SparkSession, sf_dir: str):
    """The live pipeline's keyed tables: hold-out predictions and metrics."""
    preds = prediction_table(
        spark, work_path(spark, sf_dir, "tables", "testpredictions"), schemas.PREDICTION_SCHEMA, RUN_SEQUENCE
    )
    metrics = metric_table(spark, work_path(spark, sf_dir, "tables", "rmse"))
    return preds.create_if_absent(), metrics.create_if_absent()


def train_heldout(complete: DataFrame, fraction: float = HOLDOUT_FRACTION_TRAIN,
                  seed: int = TREE_SEED) -> tuple[PipelineModel, DataFrame]:
    """Fit the tree on the first ``fraction`` of complete rows by ID; return it
    with the held-out rows (distinct, equal to no training row)."""
    train, test, n, cut = ordered_split(complete, "ID", fraction)
    log.info("complete rows %d, training rows %d", n, cut)
    return fit_tree(train, seed=seed), test


# ---------------------------------------------------------------- jobs


def training_table_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the labelled hourly file with its declared schema and store it as
    the columnar dataset that training reads; return the stored rows."""
    path = run_path(spark, sf_dir, "water_hours")
    write_columnar(read_table(spark, sf_dir, "water_hours"), path)
    return read_columnar(spark, path, schemas.HOURLY_SCHEMA)


def drop_incomplete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly rows with key, time, features and label all present and not NaN."""
    return complete_training_rows(read_table(spark, sf_dir, "water_hours"))


def sort_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole hourly table in ascending ID order."""
    return sort_rows(read_table(spark, sf_dir, "water_hours"), "ID")


def first_rows_by_id(spark: SparkSession, sf_dir: str, k: int = 1000) -> DataFrame:
    """The k hourly rows with the smallest IDs, in ID order."""
    return first_rows(read_table(spark, sf_dir, "water_hours"), "ID", k)


def ordered_split_sides(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete hourly rows labelled ``train`` (first 90% by ID, repeats kept)
    or ``test`` (distinct rest, minus rows equal to a training row)."""
    complete = complete_training_rows(read_table(spark, sf_dir, "water_hours"))
    train, test, _, _ = ordered_split(complete, "ID", HOLDOUT_FRACTION_TRAIN)
    cols = schemas.TRAINING_COLUMNS
    return train.select(F.lit("train").alias("side"), *cols).unionByName(
        test.select(F.lit("test").alias("side"), *cols)
    )


def feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each hourly row's seven features as one ordered list; rows with a null
    feature go to a reject folder with their ID."""
    hourly = read_table(spark, sf_dir, "water_hours")
    has_all = F.greatest(*[F.col(c).isNull().cast("int") for c in schemas.FEATURES]) == 0
    rejects = hourly.filter(~has_all).select("ID", *schemas.FEATURES)
    rejects.write.mode("overwrite").parquet(work_path(spark, sf_dir, "rejects", "feature_vectors"))
    return hourly.filter(has_all).select(
        "ID", F.array(*[F.col(c).cast("double") for c in schemas.FEATURES]).alias("features"), "Gallons"
    )


def tree_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the depth-5 tree on the training side and save it with its feature
    assembly; return one row per feature with its importance and the tree's
    size."""
    complete = complete_training_rows(read_table(spark, sf_dir, "water_hours"))
    model, _ = train_heldout(complete)
    save_model(model, model_path(spark, sf_dir))
    tree = model.stages[-1]
    importances = tree.featureImportances.toArray().tolist()
    rows = [(i + 1, c, float(importances[i])) for i, c in enumerate(schemas.FEATURES)]
    summary = spark.createDataFrame(rows, "position int, feature string, importance double")
    return summary.select(
        "position", "feature", "importance",
        F.lit(tree.depth).alias("depth"), F.lit(tree.numNodes).alias("nodes"),
    )


def tree_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per node of the saved water-use tree, to audit how it does on the hourly rows.

    Gives position, depth, split feature and threshold (left when value <=
    threshold), the node's mean prediction and training rows, and for leaves the
    complete rows that reach them with their mean use and prediction error.
    """
    model = saved_model(spark, sf_dir)
    nodes = tree_nodes(model)
    table = spark.createDataFrame(
        nodes, "node bigint, depth int, feature string, threshold double, prediction double, rows bigint, "
               "leaf boolean",
    )
    # Leaves are numbered from left to right, as are their node numbers read as binary fractions.
    leaves = sorted((node[0] / 2 ** node[1], node[0]) for node in nodes if node[6])
    numbers = spark.createDataFrame([(float(k), node) for k, (_, node) in enumerate(leaves)], "_leaf double, node bigint")
    tree = model.stages[-1].copy().setLeafCol("_leaf")
    reached = tree.transform(model.stages[0].transform(complete_training_rows(read_table(spark, sf_dir, "water_hours"))))
    error = F.col("Gallons") - F.col("prediction")
    observed = reached.groupBy("_leaf").agg(
        F.count(F.lit(1)).alias("observed_rows"), F.avg("Gallons").alias("observed_mean"), F.sqrt(F.avg(error * error)).alias("rmse")
    )
    return table.join(numbers.join(observed, "_leaf").drop("_leaf"), "node", "left")


def saved_model(spark: SparkSession, sf_dir: str) -> PipelineModel:
    """The tree saved for these hourly rows; ``ModelMissingError`` if there is none."""
    return load_model(spark, model_path(spark, sf_dir))


def after_training(job: Callable[[SparkSession, str], DataFrame], spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a job that needs the saved tree, after ``tree_fit`` if these rows have none yet."""
    if not latest_version(spark, model_path(spark, sf_dir)):
        tree_fit(spark, sf_dir)
    return job(spark, sf_dir)


def train_and_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the tree if none is saved for these rows, then score them with the saved tree."""
    return after_training(tree_score, spark, sf_dir)


def train_and_explain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the tree if none is saved for these rows, then audit the saved tree."""
    return after_training(tree_rules, spark, sf_dir)


def batch_forecast(spark: SparkSession, sf_dir: str, fraction: float = HOLDOUT_FRACTION_TRAIN,
                   seed: int = TREE_SEED, mirror: Mirror | None = None) -> DataFrame:
    """Ingest, split, train, save, score the held-out rows and store the results.

    Steps: the input is written as a columnar dataset and read back; the model
    (assembly and tree) is saved as a new version; predictions are upserted
    into ``testpredictions`` by (yyyymmdd, id) and the hold-out RMSE, before
    narrowing to floats, into the metric table under the run minute. ``mirror`` gets
    the rows of both under the table names ``testpredictions`` and ``rmse``.
    """
    ingest = run_path(spark, sf_dir, "water_hours")
    write_columnar(read_table(spark, sf_dir, "water_hours"), ingest)
    complete = complete_training_rows(read_columnar(spark, ingest, schemas.HOURLY_SCHEMA))
    model, test = train_heldout(complete, fraction, seed)
    save_model(model, model_path(spark, sf_dir))

    held = stage(score(model, test), "scored")
    err = rmse(held, "Gallons", "prediction").first()
    if err["rows"] == 0:
        raise EmptySplitError("held-out side is empty: every complete row went to training")

    run_seq = time.time_ns() // 1000
    preds, metrics = forecast_tables(spark, sf_dir)
    forecasts = narrow_predictions(held)
    preds.upsert(forecasts.withColumn("run_seq", F.lit(run_seq)))
    stamp = run_stamp()
    metrics.upsert(
        rmse(held, "Gallons", "prediction").select(
            F.lit(stamp).alias("date"), F.col("rmse"), F.lit(run_seq).alias("run_id")
        )
    )
    if mirror:
        mirror("testpredictions", preds.read_keys(forecasts))
        mirror("rmse", metrics.read_keys(spark.createDataFrame([(stamp,)], "date string")))
    log.info("hold-out rows %d, RMSE %.6f, run %s", err["rows"], err["rmse"], stamp)
    return forecasts


def heldout_daily_peak(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per held-out day: the largest prediction beside the day's first reading
    (lowest ID), straight from the hourly table."""
    complete = complete_training_rows(read_table(spark, sf_dir, "water_hours"))
    train, test, _, _ = ordered_split(complete, "ID", HOLDOUT_FRACTION_TRAIN)
    held = narrow_predictions(score(fit_tree(train, seed=TREE_SEED), test))
    return daily_peak(held, ["hh", "temperature", "gallons"])


def model_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the trained tree, reload it and count complete rows whose two
    predictions differ."""
    complete = complete_training_rows(read_table(spark, sf_dir, "water_hours"))
    model, _ = train_heldout(complete)
    path = model_path(spark, sf_dir)
    save_model(model, path)
    reloaded = load_model(spark, path)
    fitted = score(model, complete).withColumnRenamed("prediction", "_fitted")
    both = score(reloaded, fitted)
    same = F.col("_fitted").eqNullSafe(F.col("prediction"))
    return both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(same, 0).otherwise(1)).cast("bigint").alias("mismatches"),
    ).select("rows", F.coalesce("mismatches", F.lit(0).cast("bigint")).alias("mismatches"))


def tree_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every complete hourly row with the saved tree, without retraining.

    The tree is the one that training saved for the same rows; without one the job fails.
    """
    model = saved_model(spark, sf_dir)
    complete = complete_training_rows(read_table(spark, sf_dir, "water_hours"))
    return narrow_predictions(score(model, complete))


def attach_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join of hourly rows to the current stored hold-out predictions by reading ID."""
    hourly = read_table(spark, sf_dir, "water_hours").select("ID", "YYYYMMDD", "HH", "T", "Gallons")
    current = current_rows(read_table(spark, sf_dir, "forecast_writes"), "testpredictions",
                           ["yyyymmdd", "id", "prediction"])
    # Rows with equal ID are copies: join one row per ID with its copy count,
    # then expand, so an ID repeated by millions of rows never lands in one
    # join task; an ID matching j stored predictions still gives k x j rows.
    matched = collapse_copies(hourly).join(current.select(F.col("id").alias("ID"), "prediction"), "ID", "inner")
    return replicate_copies(matched).select("ID", "YYYYMMDD", "HH", "T", "Gallons", "prediction")


def station_daily_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per station and day: readings, total and peak actual water use.

    Copies of a re-ingested reading count once (rows with equal ID are
    copies); readings without a label are counted but add no use. The
    aggregation is partial before the shuffle, so a station holding a large
    share of the rows is reduced on every task first.
    """
    hourly = read_table(spark, sf_dir, "water_hours").select("ID", "STN", "YYYYMMDD", "Gallons")
    readings = hourly.dropDuplicates(["ID"])
    use = F.when(~F.isnan("Gallons"), F.col("Gallons"))
    return readings.groupBy("STN", "YYYYMMDD").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(use).alias("labelled"),
        F.sum(use).alias("total_gallons"),
        F.max(use).alias("peak_gallons"),
    )


def feature_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per weather feature and the label: rows, nulls, NaNs, and the minimum,
    maximum, mean and sample standard deviation of the remaining values, as a
    check of the training file before a fit."""
    hourly = read_table(spark, sf_dir, "water_hours")
    columns = [*schemas.FEATURES, schemas.LABEL]
    stats = []
    for c in columns:
        x = F.col(c)
        value = F.when(~F.isnan(x), x)
        stats += [
            F.count(F.lit(1)).alias(f"{c}__rows"),
            F.sum(x.isNull().cast("int")).cast("bigint").alias(f"{c}__nulls"),
            F.sum(F.isnan(x).cast("int")).cast("bigint").alias(f"{c}__nans"),
            F.min(value).alias(f"{c}__min"),
            F.max(value).alias(f"{c}__max"),
            F.avg(value).alias(f"{c}__mean"),
            F.stddev_samp(value).alias(f"{c}__stddev"),
        ]
    one_row = hourly.agg(*stats)
    fields = ["rows", "nulls", "nans", "min", "max", "mean", "stddev"]
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 *[F.col(f"{c}__{f}").alias(f) for f in fields])
        for i, c in enumerate(columns)
    ]
    return one_row.select(F.inline(F.array(*entries)))


def merge_use_file(spark: SparkSession, weather_path: str, use_path: str, null_text: str = "null") -> DataFrame:
    """Put a weather file and a separately delivered water-use file side by side by row position.

    Headers may be padded or hyphenated. A missing value is written as ``null_text``,
    since a line without any text would not count as a row.
    """
    types = {f.name: f.dataType for f in schemas.HOURLY_SCHEMA.fields}

    def numbered(path: str) -> DataFrame:
        lines = normalize_headers(read_csv_text(spark, path, null_text))
        return number_file_rows(lines.select(*[F.col(c).cast(types[c]).alias(c) for c in lines.columns if c in types]))

    return numbered(weather_path).join(numbered(use_path), "position", "full").select("position", *types)


def late_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Readings that entered the file behind later hours of their own station, with how far behind.

    A reading is compared with the later ones of its month and with the lowest ID
    of all later months, so a station that holds much of the file is spread over tasks.
    """
    readings = read_table(spark, sf_dir, "water_hours").select("ID", "STN", "YYYYMMDD", "HH").distinct()
    readings = readings.withColumn("month", F.date_trunc("month", "YYYYMMDD"))
    later_hours = (
        Window.partitionBy("STN", "month").orderBy(-(F.unix_seconds("YYYYMMDD") * 100 + F.col("HH")))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    later_months = Window.partitionBy("STN").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    months = readings.groupBy("STN", "month").agg(F.min("ID").alias("lowest"))
    months = months.select("STN", "month", F.min("lowest").over(later_months).alias("in_later_months"))
    compared = readings.withColumn("in_month", F.min("ID").over(later_hours)).join(months, ["STN", "month"])
    behind = F.col("ID") - F.least("in_month", "in_later_months")
    return compared.select("ID", "STN", "YYYYMMDD", "HH", behind.alias("behind")).where("behind > 0")


def missing_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gaps in each station's hourly record: the last hour before, the first one after and the hours missing between.

    An hour is compared with the one before it in a span of 60 days, the first of a span with the last of the
    spans before, so a station that holds much of the file is spread over tasks.
    """
    hour = F.floor(F.unix_seconds("YYYYMMDD") / 3600) + F.col("HH")
    hours = read_table(spark, sf_dir, "water_hours").select("STN", hour.alias("hour")).distinct()
    hours = hours.withColumn("span", F.floor(F.col("hour") / (60 * 24)))
    spans = hours.groupBy("STN", "span").agg(F.max("hour").alias("last"))
    spans = spans.select("STN", "span", F.lag("last").over(Window.partitionBy("STN").orderBy("span")).alias("before_span"))
    before = F.coalesce(F.lag("hour").over(Window.partitionBy("STN", "span").orderBy("hour")), "before_span")
    compared = hours.join(spans, ["STN", "span"]).select("STN", "hour", before.alias("before")).where("hour - before > 1")
    return compared.select(
        "STN", F.timestamp_seconds(F.col("before") * 3600).alias("last_before"), F.timestamp_seconds(F.col("hour") * 3600).alias("first_after"),
        (F.col("hour") - F.col("before") - 1).alias("hours"),
    )


def fill_from_earlier(readings: DataFrame) -> DataFrame:
    """Fill missing measurements (null or NaN) with the station's latest earlier ones and count them in ``filled``.

    Each measurement is filled on its own; one without any earlier value becomes null. Readings of a
    station are ordered by day, hour and ID. The latest values of a month are carried on to the
    months after it, so a station that holds much of the table is spread over tasks.
    """
    measures = schemas.FEATURES
    at = F.struct("YYYYMMDD", "HH", "ID")
    known = {c: F.when(F.col(c).isNotNull() & ~F.isnan(c), F.col(c)) for c in measures}
    rows = readings.withColumn("month", F.date_trunc("month", "YYYYMMDD"))
    before_month = Window.partitionBy("STN").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy("STN", "month").agg(*[F.max_by(known[c], F.when(known[c].isNotNull(), at)).alias(c) for c in measures])
    months = months.select("STN", "month", *[F.last(c, ignorenulls=True).over(before_month).alias(f"{c}_carried") for c in measures])
    so_far = Window.partitionBy("STN", "month").orderBy("YYYYMMDD", "HH", "ID").rowsBetween(Window.unboundedPreceding, 0)
    in_month = rows.withColumns({f"{c}_filled": F.last(known[c], ignorenulls=True).over(so_far) for c in measures})
    filled = in_month.join(months, ["STN", "month"]).withColumns({f"{c}_filled": F.coalesce(f"{c}_filled", f"{c}_carried") for c in measures})
    changed = [(known[c].isNull() & F.col(f"{c}_filled").isNotNull()).cast("int") for c in measures]
    others = [c for c in readings.columns if c not in measures]
    return filled.select(*others, *[F.col(f"{c}_filled").alias(c) for c in measures], reduce(Column.__add__, changed).alias("filled"))


def gap_free_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast every reading with the saved tree, missing measurements filled from the station's earlier readings.

    A reading that still lacks a measurement has no prediction.
    """
    model = saved_model(spark, sf_dir)
    # Filling reads the rows twice: for what months carry on and for the readings themselves.
    readings = stage(read_table(spark, sf_dir, "water_hours").drop("Gallons").dropDuplicates(["ID"]), "readings")
    filled = fill_from_earlier(readings)
    measures = schemas.FEATURES
    # The tree takes no nulls: they are scored as 0, and the result is dropped.
    scored = score(model, filled.withColumn("kept", F.struct(*measures)).na.fill(0.0, measures))
    whole = reduce(Column.__and__, [F.col(f"kept.{c}").isNotNull() for c in measures])
    return scored.select(
        F.col("ID").alias("id"), F.col("YYYYMMDD").alias("yyyymmdd"), F.col("HH").alias("hh"), "kept.*", "filled",
        F.when(whole, F.col("prediction")).alias("prediction"),
    )


def with_previous_use(readings: DataFrame) -> DataFrame:
    """Readings whose station has a known water use at the same hour of the day before, as ``previous_use``.

    Of several readings of that hour the one with the highest ID counts.
    """
    next_day = F.timestamp_seconds(F.unix_seconds("YYYYMMDD") + 86400).alias("YYYYMMDD")
    known = readings.where(F.col("Gallons").isNotNull() & ~F.isnan("Gallons"))
    earlier = known.groupBy("STN", "HH", next_day).agg(F.max_by("Gallons", "ID").alias("previous_use"))
    return readings.join(earlier, ["STN", "HH", "YYYYMMDD"])


def demand_history_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast water use from the weather and the use at the same hour of the day before.

    The tree is fitted on the first 90% of complete readings by ID, saved beside the
    weather-only tree, and scores the rest.
    """
    # Both sides of the join with the day before read these rows.
    readings = stage(read_table(spark, sf_dir, "water_hours").dropDuplicates(["ID"]), "readings")
    complete = with_previous_use(readings).select(*schemas.TRAINING_COLUMNS, "previous_use").na.drop()
    train, test, _, _ = ordered_split(complete, "ID", HOLDOUT_FRACTION_TRAIN)
    model = fit_tree(train, features=[*schemas.FEATURES, "previous_use"], seed=TREE_SEED)
    save_model(model, state_path(spark, sf_dir, "water_hours", "demand_history_tree"))
    return score(model, test).select(
        F.col("ID").alias("id"), F.col("YYYYMMDD").alias("yyyymmdd"), F.col("HH").alias("hh"), F.col("Gallons").alias("gallons"),
        "previous_use", "prediction",
    )


def station_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare a tree for each station with one shared tree, on the last tenth of the station's readings by ID.

    The errors stand beside that of a constant forecast, the station's mean use in training. The trees
    of all stations are fitted together.
    """
    columns = ["STN", *schemas.TRAINING_COLUMNS]
    complete = stage(read_table(spark, sf_dir, "water_hours").select(*columns).dropDuplicates(["ID"]).na.drop(), "complete")
    ends = stage(last_of_share(complete, "STN", "ID", round(HOLDOUT_FRACTION_TRAIN * 10), "rows", "last"), "ends")
    # One row per station.
    sided = complete.join(F.broadcast(ends.drop("rows")), "STN")
    training, held = sided.where("ID <= last"), sided.where("ID > last")
    shared = score(fit_tree(training, seed=TREE_SEED), held).withColumnRenamed("prediction", "shared")
    tested = fit_group_trees(training, "STN", schemas.FEATURES, schemas.LABEL).score(shared)

    def error(of: str) -> Column:
        off = F.col("Gallons") - F.col(of)
        return F.sqrt(F.avg(off * off))

    return tested.groupBy("STN").agg(
        F.first("train_rows").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"), error("prediction").alias("own_rmse"),
        error("shared").alias("shared_rmse"), error("train_mean").alias("baseline_rmse"),
    )


def train_and_fill_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the tree if none is saved for these rows, then run :func:`gap_free_forecast`."""
    return after_training(gap_free_forecast, spark, sf_dir)


def yearly_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test the forecast year by year: a tree fitted on all earlier years against that year's distinct rows.

    Each year's error stands beside that of a constant forecast, the mean use of
    the training rows. The first year has nothing to learn from and is left out.
    """
    complete = complete_training_rows(read_table(spark, sf_dir, "water_hours"))
    complete = stage(complete.withColumn("year", F.year(utc_day(F.col("YYYYMMDD")))), "complete")
    years = sorted(row["year"] for row in complete.select("year").distinct().collect())
    results = []
    for year in years[1:]:
        train = complete.where(F.col("year") < year)
        known = train.agg(F.count(F.lit(1)).alias("rows"), F.avg("Gallons").alias("mean")).first()
        held = score(fit_tree(train, seed=TREE_SEED), complete.where(F.col("year") == year).distinct())
        tree_error, constant_error = F.col("Gallons") - F.col("prediction"), F.col("Gallons") - known["mean"]
        tested = held.agg(
            F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(tree_error * tree_error)).alias("rmse"),
            F.sqrt(F.avg(constant_error * constant_error)).alias("baseline_rmse"),
        ).first()
        results.append((year, known["rows"], *tested))
    return spark.createDataFrame(results, "year int, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double")


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

_COMPLETE_FILTER = " AND ".join(
    [f"{c} IS NOT NULL" for c in schemas.TRAINING_COLUMNS]
    # NaN tested through its text: a NaN test in DuckDB's WHERE can be pruned by parquet statistics.
    + [f"lower(CAST({c} AS VARCHAR)) NOT IN ('nan', '-nan')" for c in schemas.TRAINING_COLUMNS
       if c not in ("ID", "YYYYMMDD", "HH")]
)
_TRAINING_LIST = ", ".join(schemas.TRAINING_COLUMNS)

TRAINING_TABLE_SQL = "SELECT ID, STN, YYYYMMDD, HH, DD, FH, T, SQ, P, VV, U, Gallons FROM water_hours"

COMPLETE_ROWS_SQL = f"SELECT {_TRAINING_LIST} FROM water_hours WHERE {_COMPLETE_FILTER}"

ROWS_BY_ID_SQL = "SELECT * FROM water_hours ORDER BY ID"

FIRST_THOUSAND_BY_ID_SQL = "SELECT * FROM water_hours ORDER BY ID LIMIT 1000"

ORDERED_SPLIT_SQL = f"""
WITH complete AS ({COMPLETE_ROWS_SQL}),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY ID) - 1 AS rn, count(*) OVER () AS n FROM complete
),
train AS (SELECT {_TRAINING_LIST} FROM numbered WHERE rn < floor(0.9 * n)),
test AS (
  SELECT {_TRAINING_LIST} FROM numbered WHERE rn >= floor(0.9 * n)
  EXCEPT
  SELECT {_TRAINING_LIST} FROM train
)
SELECT 'train' AS side, * FROM train
UNION ALL
SELECT 'test' AS side, * FROM test
"""

FEATURE_LISTS_SQL = """
SELECT ID, list_value(DD, FH, T, SQ, P, VV, U) AS features, Gallons
FROM water_hours
WHERE DD IS NOT NULL AND FH IS NOT NULL AND T IS NOT NULL AND SQ IS NOT NULL
  AND P IS NOT NULL AND VV IS NOT NULL AND U IS NOT NULL
"""

ATTACHED_PREDICTIONS_SQL = """
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY yyyymmdd, id ORDER BY write_id DESC) AS k
    FROM forecast_writes WHERE target = 'testpredictions'
  ) WHERE k = 1
)
SELECT w.ID, w.YYYYMMDD, w.HH, w.T, w.Gallons, c.prediction
FROM water_hours w JOIN current c ON w.ID = c.id
"""


STATION_DAILY_DEMAND_SQL = """
SELECT STN, YYYYMMDD, count(*) AS readings, count(g) AS labelled, sum(g) AS total_gallons, max(g) AS peak_gallons
FROM (
  SELECT DISTINCT ON (ID) ID, STN, YYYYMMDD,
         CASE WHEN lower(CAST(Gallons AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Gallons END AS g
  FROM water_hours
) GROUP BY STN, YYYYMMDD
"""

FEATURE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT {i} AS position, '{c}' AS column_name, count(*) AS rows,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan')) AS BIGINT) AS nans,
       min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_samp(v) AS stddev
FROM (SELECT {c}, CASE WHEN lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {c} END AS v
      FROM water_hours)"""
    for i, c in enumerate([*schemas.FEATURES, schemas.LABEL], start=1)
)

LATE_ROWS_SQL = """
WITH readings AS (SELECT DISTINCT ID, STN, YYYYMMDD, HH FROM water_hours),
compared AS (
  SELECT *, min(ID) OVER (
    PARTITION BY STN ORDER BY epoch(YYYYMMDD) * 100 + HH RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
  ) AS lowest FROM readings
)
SELECT ID, STN, YYYYMMDD, HH, ID - lowest AS behind FROM compared WHERE ID > lowest
"""

MISSING_HOURS_SQL = """
WITH hours AS (SELECT DISTINCT STN, YYYYMMDD + to_hours(HH) AS first_after FROM water_hours),
compared AS (SELECT *, lag(first_after) OVER (PARTITION BY STN ORDER BY first_after) AS last_before FROM hours)
SELECT STN, last_before, first_after, CAST((epoch(first_after) - epoch(last_before)) / 3600 AS BIGINT) - 1 AS hours
FROM compared WHERE epoch(first_after) - epoch(last_before) > 3600
"""

# Filled measurements and previous use only: the trees have no SQL.
_known = {c: f"CASE WHEN lower(CAST({c} AS VARCHAR)) NOT IN ('nan', '-nan') THEN {c} END" for c in [*schemas.FEATURES, schemas.LABEL]}
FILLED_READINGS_SQL = f"""
WITH known AS (
  SELECT DISTINCT ON (ID) ID, STN, YYYYMMDD, HH, {", ".join(f"{_known[c]} AS {c}" for c in schemas.FEATURES)} FROM water_hours
),
filled AS (
  SELECT ID, YYYYMMDD, HH, {", ".join(f"{c} AS own_{c}, last_value({c} IGNORE NULLS) OVER so_far AS {c}" for c in schemas.FEATURES)}
  FROM known WINDOW so_far AS (PARTITION BY STN ORDER BY YYYYMMDD, HH, ID ROWS UNBOUNDED PRECEDING)
)
SELECT ID AS id, YYYYMMDD AS yyyymmdd, HH AS hh, {", ".join(schemas.FEATURES)},
       {" + ".join(f"CAST(own_{c} IS NULL AND {c} IS NOT NULL AS INTEGER)" for c in schemas.FEATURES)} AS filled
FROM filled
"""

PREVIOUS_USE_SQL = f"""
WITH readings AS (SELECT DISTINCT ON (ID) * FROM water_hours),
earlier AS (
  SELECT STN, HH, YYYYMMDD + INTERVAL 24 HOURS AS YYYYMMDD, arg_max(g, ID) AS previous_use
  FROM (SELECT *, {_known["Gallons"]} AS g FROM readings) WHERE g IS NOT NULL GROUP BY ALL
),
complete AS (
  SELECT r.*, previous_use, row_number() OVER (ORDER BY ID) AS k, count(*) OVER () AS n
  FROM readings r JOIN earlier USING (STN, HH, YYYYMMDD) WHERE {_COMPLETE_FILTER}
)
SELECT ID AS id, YYYYMMDD AS yyyymmdd, HH AS hh, Gallons AS gallons, previous_use FROM complete WHERE k > floor(0.9 * n)
"""

STATION_SIZES_SQL = f"""
WITH complete AS (SELECT * FROM (SELECT DISTINCT ON (ID) * FROM water_hours) WHERE {_COMPLETE_FILTER}),
sided AS (
  SELECT STN, Gallons, row_number() OVER (PARTITION BY STN ORDER BY ID) > floor(0.9 * count(*) OVER (PARTITION BY STN)) AS held FROM complete
),
known AS (SELECT STN, count(*) AS train_rows, avg(Gallons) AS mean FROM sided WHERE NOT held GROUP BY STN)
SELECT s.STN, any_value(train_rows) AS train_rows, count(*) AS test_rows, sqrt(avg(power(Gallons - mean, 2))) AS baseline_rmse
FROM sided s JOIN known k ON s.STN = k.STN WHERE held GROUP BY s.STN
"""

BACKTEST_BASELINE_SQL = f"""
WITH complete AS (SELECT *, CAST(year(YYYYMMDD AT TIME ZONE 'UTC') AS INTEGER) AS y FROM ({COMPLETE_ROWS_SQL})),
held AS (SELECT DISTINCT * FROM complete),
known AS (
  SELECT years.y, count(*) AS train_rows, avg(c.Gallons) AS mean
  FROM (SELECT DISTINCT y FROM complete) years JOIN complete c ON c.y < years.y GROUP BY years.y
)
SELECT h.y AS year, any_value(k.train_rows) AS train_rows, count(*) AS test_rows,
       sqrt(avg(power(h.Gallons - k.mean, 2))) AS baseline_rmse
FROM held h JOIN known k ON h.y = k.y GROUP BY h.y
"""
