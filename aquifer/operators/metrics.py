"""Evaluation metrics: squared error and areas under ROC and PR curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquifer.operators.numbering import value_ranges


def rmse(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``rows`` used and root mean squared error, skipping null pairs."""
    pairs = df.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return pairs.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def curve_areas(df: DataFrame, scores: list[str], label: str) -> DataFrame:
    """Areas under the ROC and precision-recall curves of each column of ``scores`` for a 0/1 ``label``.

    Unbinned: every distinct score is one point and both areas are trapezoids;
    the PR curve starts at recall 0 with the first point's precision. Scores are cut
    into ranges, so that no task holds all points of a column: sums run
    inside each range and start from the totals of the ranges above it. Returns a row for each of ``scores`` with
    ``column_name``, ``rows``, ``positives``, ``area_under_roc`` and ``area_under_pr``
    (null when either class is absent). Rows without a score don't count; NaN is the highest score.
    """
    spark = df.sparkSession
    values = df.select(F.col(label).cast("bigint").alias("label"), *[F.col(c).cast("double").alias(f"s{k}") for k, c in enumerate(scores)])
    ranged = value_ranges(values, [f"s{k}" for k in range(len(scores))])
    pairs = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"s{k}").alias("score"), F.col(f"s{k}_range").alias("range")) for k, c in enumerate(scores)
    ]))
    points = (
        ranged.select("label", pairs).where("score is not null and label is not null")
        .groupBy("column_name", "range", "score").agg(F.sum("label").alias("p"), F.count("*").alias("n"))
    )
    above = Window.partitionBy("column_name").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    totals = points.groupBy("column_name", "range").agg(F.sum("p").alias("range_p"), F.sum("n").alias("range_n")).select(
        "column_name", "range", F.coalesce(F.sum("range_p").over(above), F.lit(0)).alias("p_above"),
        F.coalesce(F.sum("range_n").over(above), F.lit(0)).alias("n_above"),
    )
    so_far = Window.partitionBy("column_name", "range").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    sums = points.withColumns({"p_here": F.sum("p").over(so_far), "n_here": F.sum("n").over(so_far)}).join(totals, ["column_name", "range"])
    tp, all_rows = F.col("p_above") + F.col("p_here"), F.col("n_above") + F.col("n_here")
    precision = tp / all_rows
    before = (tp - F.col("p")) / F.nullif(all_rows - F.col("n"), F.lit(0))
    areas = sums.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum("p").alias("positives"),
        F.sum((F.col("n") - F.col("p")) * (tp - F.col("p") / 2)).alias("under_roc"),
        F.sum(F.col("p") * (precision + F.coalesce(before, precision)) / 2).alias("under_pr"),
    )
    negatives = F.col("rows") - F.col("positives")
    both = (F.col("positives") > 0) & (negatives > 0)
    return spark.createDataFrame([(c,) for c in scores], "column_name string").join(areas, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("rows", "positives")],
        F.when(both, F.col("under_roc") / (F.col("positives") * negatives)).alias("area_under_roc"),
        F.when(both, F.col("under_pr") / F.col("positives")).alias("area_under_pr"),
    )
