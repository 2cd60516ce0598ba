"""Numbering, splits, keyed tables and daily peaks on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from aquifer.operators.keyed import daily_peak, latest_by_key
from aquifer.operators.metrics import curve_areas, rmse
from aquifer.operators.numbering import collapse_copies, expand_copies, number_distinct, number_rows
from aquifer.sources.keyed import prediction_table
from pyspark.sql import types as T


def _hot_key_rows(spark):
    # Key 5 is repeated 300 times (a hot key); the others appear once or twice.
    rows = [(k, f"v{k}") for k in range(40)] + [(5, "v5")] * 299 + [(17, "v17")]
    return spark.createDataFrame(rows, "k bigint, v string")


def test_number_rows_is_gap_free_with_hot_key(spark):
    df = _hot_key_rows(spark)
    numbered = number_distinct(collapse_copies(df), ["k"], ranges=4)
    out = expand_copies(numbered, "row_id", start=0, chunk=16).collect()
    ids = sorted(r.row_id for r in out)
    assert ids == list(range(df.count()))
    by_id = sorted(out, key=lambda r: r.row_id)
    keys = [r.k for r in by_id]
    assert keys == sorted(keys)


def test_number_rows_unique_and_start(spark):
    df = spark.createDataFrame([(i * 3,) for i in range(100)], "k bigint").repartition(5)
    out = number_rows(df, ["k"], id_col="n", start=1, unique=True, ranges=3).collect()
    assert sorted((r.n, r.k) for r in out) == [(i + 1, i * 3) for i in range(100)]


def test_latest_by_key_keeps_nulls_of_latest_write(spark):
    df = spark.createDataFrame([(1, 1, 5.0), (1, 2, None), (2, 1, 3.0)], "k int, seq int, v double")
    out = {r.k: r.v for r in latest_by_key(df, ["k"], ["seq"]).collect()}
    assert out == {1: None, 2: 3.0}


def test_daily_peak_takes_first_row_values(spark):
    day = dt.datetime(2020, 1, 1)
    rows = [(day, 1, 1, 50.0, 100.0, 110.0), (day, 2, 2, 60.0, 200.0, 900.0), (day, 3, 3, 70.0, 300.0, 310.0),
            (day + dt.timedelta(days=1), 4, 1, None, 400.0, 420.0),
            (day + dt.timedelta(days=1), 5, 2, 90.0, 500.0, 410.0)]
    df = spark.createDataFrame(rows, "yyyymmdd timestamp, id long, hh long, temperature double, gallons double, "
                                     "prediction double")
    out = sorted(tuple(r) for r in daily_peak(df, ["hh", "temperature", "gallons"]).collect())
    assert out == [(day, 1, 1, 50.0, 100.0, 900.0), (day + dt.timedelta(days=1), 4, 1, None, 400.0, 420.0)]


def test_keyed_upsert_is_idempotent(spark, scratch_dir):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("yyyymmdd", T.TimestampType()),
                           T.StructField("v", T.FloatType())])
    table = prediction_table(spark, os.path.join(scratch_dir, "t"), schema, [T.StructField("seq", T.LongType())])
    d1, d2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    cols = "id long, yyyymmdd timestamp, v double, seq long"
    table.upsert(spark.createDataFrame([(1, d1, 1.0, 1), (2, d1, 2.0, 1), (3, d2, 3.0, 1)], cols))
    update = spark.createDataFrame([(2, d1, 9.0, 2)], cols)
    table.upsert(update)
    table.upsert(update)
    table.upsert(spark.createDataFrame([(2, d1, 5.0, 1)], cols))  # an older write replayed late
    assert sorted((r.id, r.v) for r in table.read().collect()) == [(1, 1.0), (2, 9.0), (3, 3.0)]


def test_rmse_and_curve_areas(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 5.0)], "label double, prediction double")
    assert rmse(df, "label", "prediction").first()["rmse"] == pytest.approx(1.581139, abs=1e-6)
    scores = spark.createDataFrame([(0.9, 1), (0.9, 0), (0.7, 1), (0.4, 0), (0.3, 1), (0.1, 0)],
                                   "score double, label int")
    _, _, _, roc, pr = curve_areas(scores, ["score"], "label").first()
    assert roc == pytest.approx(0.611111, abs=1e-6)
    assert pr == pytest.approx(0.544444, abs=1e-6)
    single = spark.createDataFrame([(0.5, 1)], "score double, label int")
    assert curve_areas(single, ["score"], "label").first()[3:] == (None, None)


def _areas(points: list[tuple[float, int]]) -> tuple[float, float]:
    """Both curve areas, one distinct score after the other."""
    positives = sum(label for _, label in points)
    negatives = len(points) - positives
    curve = [(0, 0)]
    for score in sorted({score for score, _ in points}, reverse=True):
        above = [label for value, label in points if value >= score]
        curve.append((sum(above), len(above) - sum(above)))
    roc = sum((b[1] - a[1]) * (a[0] + b[0]) / 2 for a, b in zip(curve, curve[1:])) / positives / negatives
    precision = [tp / (tp + fp) for tp, fp in curve[1:]]
    precision = [precision[0], *precision]
    pr = sum((b[0] - a[0]) * (precision[k] + precision[k + 1]) / 2 for k, (a, b) in enumerate(zip(curve, curve[1:]))) / positives
    return roc, pr


def test_curve_areas_over_many_ranges_and_empty_columns(spark):
    draw = random.Random(3)
    rows = [(draw.choice([draw.random(), 0.5, None]), None, float(draw.randint(0, 2)), draw.randint(0, 1)) for _ in range(600)]
    df = spark.createDataFrame(rows, "a double, nothing double, c double, label int")
    found = {r.column_name: r for r in curve_areas(df, ["a", "nothing", "c"], "label").collect()}
    for column, k in (("a", 0), ("c", 2)):
        points = [(row[k], row[3]) for row in rows if row[k] is not None]
        assert tuple(found[column][3:]) == pytest.approx(_areas(points)) and found[column].rows == len(points)
    assert tuple(found["nothing"]) == ("nothing", 0, 0, None, None)


def test_normalize_headers(spark):
    from aquifer.sources.tables import ColumnNameCollisionError, normalize_headers

    df = spark.createDataFrame([(1, 2, 3)], "` education-num ` int, `hours-per-week` int, `_c0` int")
    assert normalize_headers(df, {2: "ID"}).columns == ["education_num", "hours_per_week", "ID"]
    clash = spark.createDataFrame([(1, 2)], "`a-b` int, a_b int")
    with pytest.raises(ColumnNameCollisionError):
        normalize_headers(clash)


def test_zip_by_position(spark):
    from aquifer.operators.numbering import zip_by_position

    left = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, x string")
    right = spark.createDataFrame([(10, 1.0), (20, 2.0)], "j int, y double")
    out = sorted(tuple(r) for r in zip_by_position(left, ["k"], right, ["j"]).collect())
    assert out == [(0, 1, "a", 10, 1.0), (1, 2, "b", 20, 2.0), (2, 3, "c", None, None)]


def test_number_rows_by_timestamp_and_rejects_text(spark):
    rows = [(dt.datetime(2020, 1, d % 28 + 1, d % 24), d) for d in range(60)]
    df = spark.createDataFrame(rows, "ts timestamp, v int")
    out = sorted((r.n, r.ts) for r in number_rows(df, ["ts"], id_col="n", ranges=3).collect())
    assert [n for n, _ in out] == list(range(60))
    assert [ts for _, ts in out] == sorted(ts for ts, _ in rows)
    text = spark.createDataFrame([("a",), ("b",)], "s string")
    with pytest.raises(TypeError):
        number_rows(text, ["s"], ranges=2)


def test_replicate_copies_splits_large_groups(spark):
    from aquifer.operators.numbering import replicate_copies

    df = spark.createDataFrame([("a", 40), ("b", 3)], "k string, _copies bigint")
    out = replicate_copies(df, chunk=16).groupBy("k").count().collect()
    assert sorted(tuple(r) for r in out) == [("a", 40), ("b", 3)]


def test_csv_trimming_and_round_trip(spark, scratch_dir):
    from aquifer.sources.tables import read_csv, write_csv

    path = os.path.join(scratch_dir, "cells.csv")
    with open(path, "w") as f:
        f.write("VV\n     \n   60\n")
    untrimmed = read_csv(spark, path, schema=T.StructType([T.StructField("VV", T.StringType())]), trim=False)
    trimmed = read_csv(spark, path, trim=True)
    assert "   60" in [r.VV for r in untrimmed.collect()]
    assert dict(trimmed.dtypes)["VV"] == "int"
    assert sorted(r.VV for r in trimmed.collect() if r.VV is not None) == [60]

    out = os.path.join(scratch_dir, "round_trip")
    df = spark.createDataFrame([(0, 1.5, "a"), (1, None, "b")], "ID bigint, x double, s string")
    write_csv(df, out)
    back = read_csv(spark, out, schema=df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_category_encoding_vocabulary(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array

    from aquifer.models.classification import category_encoders

    fit_rows = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "x string")
    model = Pipeline(stages=category_encoders(["x"])).fit(fit_rows)
    probe = spark.createDataFrame([("a",), ("b",), ("c",), ("z",), (None,)], "x string")
    out = {r.x: list(r.v) for r in model.transform(probe).select("x", vector_to_array("x_vec").alias("v")).collect()}
    assert out == {"c": [1.0, 0.0], "a": [0.0, 1.0], "b": [0.0, 0.0]}


def test_copy_join_gives_k_times_j_rows(spark):
    from aquifer.operators.numbering import replicate_copies

    left = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "ID bigint, v string")
    right = spark.createDataFrame([(1, 10.0), (1, 11.0)], "ID bigint, p double")
    out = replicate_copies(collapse_copies(left).join(right, "ID")).collect()
    assert sorted((r.ID, r.p) for r in out) == [(1, 10.0), (1, 10.0), (1, 11.0), (1, 11.0)]


def test_backtest_beats_a_constant_forecast(spark):
    import os

    from aquifer.plans.hourly import yearly_backtest
    from tests.conftest import data_root

    years = yearly_backtest(spark, os.path.join(data_root(), "sf0.01")).collect()
    assert years and [row.year for row in years] == sorted(row.year for row in years)
    for row in years:
        if row.train_rows >= 5000 and row.test_rows >= 2000:
            assert row.rmse <= 0.85 * row.baseline_rmse


def test_drift_compares_with_the_run_before_even_without_an_error(spark, scratch_dir):
    from aquifer.plans.predictions import rmse_drift

    runs = [(1, "26/01/31/10/00", 5.0), (2, "26/02/01/10/00", None), (3, "26/02/01/11/00", 7.0), (4, "26/03/01/09/00", 8.0)]
    spark.createDataFrame(runs, "run_id long, date string, rmse float").write.parquet(f"{scratch_dir}/rmse_log.parquet")
    found = {r.date: (r.previous_rmse, r.change) for r in rmse_drift(spark, scratch_dir).collect()}
    assert found == {runs[0][1]: (None, None), runs[1][1]: (5.0, None), runs[2][1]: (None, None), runs[3][1]: (7.0, 1.0)}


def test_number_rows_sorts_once(spark):
    """Copies keep numbers of their own, and the numbered rows come from one stored sort."""
    df = _hot_key_rows(spark)
    numbered = number_rows(df, ["k"], id_col="n", ranges=4)
    out = sorted((r.n, r.k) for r in numbered.collect())
    assert [n for n, _ in out] == list(range(df.count())) and [k for _, k in out] == sorted(k for _, k in out)
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_first" not in plan and "hashpartitioning(k" not in plan


def test_file_rows_are_numbered_without_a_sort(spark, scratch_dir):
    from aquifer.operators.numbering import number_file_rows

    spark.range(0, 1000, 1, 4).selectExpr("id as `an id`").write.option("header", True).csv(f"{scratch_dir}/lines")
    numbered = number_file_rows(spark.read.option("header", True).csv(f"{scratch_dir}/lines"))
    assert sorted((r.position, int(r["an id"])) for r in numbered.collect()) == [(i, i) for i in range(1000)]
    assert "row_number" not in numbered._jdf.queryExecution().toString()
