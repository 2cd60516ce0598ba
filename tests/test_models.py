"""Model jobs: exact tree cases, laws of the batch forecast, logistic optimum."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquifer.models.tree import fit_tree, score
from aquifer.plans import census, hourly
from aquifer.schemas import FEATURES
from tests.conftest import data_root


def _sf(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def test_tree_splits_on_temperature(spark):
    rows = [(10.0, 100.0), (20.0, 100.0), (30.0, 500.0), (40.0, 500.0)]
    df = spark.createDataFrame(rows, "T double, Gallons double")
    for c in FEATURES:
        if c != "T":
            df = df.withColumn(c, F.lit(1.0))
    model = fit_tree(df)
    probe = spark.createDataFrame([(15.0,), (25.0,), (26.0,)], "T double")
    for c in FEATURES:
        if c != "T":
            probe = probe.withColumn(c, F.lit(1.0))
    assert [r.prediction for r in score(model, probe).orderBy("T").collect()] == [100.0, 100.0, 500.0]


def test_batch_forecast_laws(spark):
    sf = _sf()
    held = hourly.batch_forecast(spark, sf)
    rows = held.collect()
    assert len({r.prediction for r in rows}) <= 32
    assert len({r.id for r in rows}) == len(rows)
    err = np.sqrt(np.mean([(r.gallons - r.prediction) ** 2 for r in rows]))
    complete = hourly.drop_incomplete(spark, sf)
    split = hourly.ordered_split_sides(spark, sf)
    mean = split.filter("side = 'train'").agg(F.avg("Gallons")).first()[0]
    base = np.sqrt(np.mean([(r.gallons - mean) ** 2 for r in rows]))
    assert err < base
    # The saved model scores every complete row; held-out ids get the same prediction.
    scored = {r.id: r.prediction for r in hourly.train_and_score(spark, sf).collect()}
    assert hourly.train_and_score(spark, sf).count() == complete.count()
    assert all(scored[r.id] == r.prediction for r in rows)
    # The held-out peak report agrees with the stored predictions.
    peaks = {r.yyyymmdd: r.prediction for r in hourly.heldout_daily_peak(spark, sf).collect()}
    by_day: dict = {}
    for r in rows:
        by_day[r.yyyymmdd] = max(by_day.get(r.yyyymmdd, float("-inf")), r.prediction)
    assert peaks == by_day


def test_model_roundtrip_has_no_mismatch(spark):
    out = hourly.model_roundtrip(spark, _sf("sf0.001")).first()
    assert out.rows > 0 and out.mismatches == 0


def _numpy_logistic(x: np.ndarray, y: np.ndarray, reg: float = 0.1) -> np.ndarray:
    """Newton's method on the mean log-loss with the standardised L2 penalty."""
    s = x.std(axis=0, ddof=1)
    design = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(3)
    penalty = np.array([reg * s[0] ** 2, reg * s[1] ** 2, 0.0])
    for _ in range(100):
        m = design @ w
        p = 1 / (1 + np.exp(-m))
        grad = design.T @ (p - y) / len(y) + penalty * w
        hess = (design.T * (p * (1 - p))) @ design / len(y) + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_fit_matches_independent_solution(spark):
    sf = _sf()
    got = {r.term: r.coefficient for r in census.logistic_fit(spark, sf).collect()}
    rows = census.census_clean(spark, sf).filter("age IS NOT NULL AND hours_per_week IS NOT NULL").select(
        "age", "hours_per_week", "income").collect()
    x = np.array([[r.age, r.hours_per_week] for r in rows], dtype=float)
    y = np.array([1.0 if r.income == ">50K" else 0.0 for r in rows])
    w = _numpy_logistic(x, y)
    assert got["age"] == pytest.approx(w[0], rel=1e-4, abs=1e-6)
    assert got["hours_per_week"] == pytest.approx(w[1], rel=1e-4, abs=1e-6)
    assert got["intercept"] == pytest.approx(w[2], rel=1e-4, abs=1e-6)
    scored = census.logistic_score(spark, sf).collect()
    assert all((r.prediction == 1.0) == (r.margin > 0) for r in scored)


def test_income_classifier_laws(spark):
    out = census.income_classifier(spark, _sf()).first()
    assert out.columns == 15
    kept = census.census_clean(spark, _sf()).na.drop(subset=["age", "hours_per_week", "income"]).count()
    assert out.train_rows + out.test_rows == kept
    assert out.area_under_roc > 0.5


def test_tree_rules_reproduce_predictions(spark):
    sf = _sf("sf0.001")
    rules = {r.node: r for r in hourly.train_and_explain(spark, sf).collect()}
    assert rules[1].depth == 0 and max(r.depth for r in rules.values()) <= 5
    scored = hourly.train_and_score(spark, sf).limit(200).collect()
    hours = {r.ID: r for r in hourly.drop_incomplete(spark, sf).collect()}
    for row in scored:
        features = hours[row.id]
        node = 1
        while not rules[node].leaf:
            rule = rules[node]
            node = 2 * node if getattr(features, rule.feature) <= rule.threshold else 2 * node + 1
        assert rules[node].prediction == pytest.approx(row.prediction, rel=1e-6)
    leaves = [r for r in rules.values() if r.leaf]
    assert sum(r.rows for r in leaves) == rules[1].rows


def test_own_and_shared_trees_beat_a_constant(spark):
    found = hourly.station_models(spark, _sf()).collect()
    largest = max(found, key=lambda r: r.test_rows)
    assert largest.own_rmse < 0.9 * largest.baseline_rmse and largest.shared_rmse < largest.baseline_rmse


def test_history_helps_the_forecast(spark):
    rows = hourly.demand_history_forecast(spark, _sf()).collect()
    gallons = np.array([r.gallons for r in rows])
    error = np.sqrt(np.mean((gallons - [r.prediction for r in rows]) ** 2))
    assert len({r.prediction for r in rows}) <= 32 and error <= 0.6 * gallons.std()


def test_filled_readings_are_scored_by_the_saved_tree(spark):
    sf = _sf("sf0.001")
    found = {r.id: r for r in hourly.train_and_fill_gaps(spark, sf).collect()}
    scored = {r.id: r.prediction for r in hourly.tree_score(spark, sf).collect()}
    assert all(found[i].prediction == pytest.approx(p) and found[i].filled == 0 for i, p in scored.items())
    assert all((r.prediction is None) == any(r[c] is None for c in FEATURES) for r in found.values())


def test_prepared_rows_are_forecast_within_the_spread_of_their_label(spark):
    """The label is random: a tree can't beat its mean, 1000 times that of |N(0, 1)|, nor be far off it."""
    from aquifer.plans import raw

    rows = raw.prepare_and_forecast(spark, _sf()).collect()
    gallons, prediction = (np.array([r[c] for r in rows], float) for c in ("gallons", "prediction"))
    assert gallons.mean() == pytest.approx(1000 * np.sqrt(2 / np.pi), abs=4 * gallons.std() / np.sqrt(len(rows)))
    assert np.sqrt(np.mean((gallons - prediction) ** 2)) / gallons.std() == pytest.approx(1, abs=0.2)


def test_group_trees_equal_separate_trees(spark):
    """Fitted together, each group gets the tree that it gets alone."""
    from aquifer.models.group_trees import fit_group_trees
    from aquifer.schemas import FEATURES

    rows = spark.range(900).selectExpr(
        "id", "cast(id % 3 as int) as STN", *[f"rand({k}) * 100 as {c}" for k, c in enumerate(FEATURES)]
    ).withColumn("Gallons", F.expr("T * (STN + 1) + if(U > 50, P, VV)"))
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    together = {r.id: r for r in fit_group_trees(rows, "STN", FEATURES, "Gallons").score(rows).collect()}
    assert len(together) == 900 and {r.train_rows for r in together.values()} == {300}
    for station in range(3):
        own = rows.where(F.col("STN") == station)
        for r in score(fit_tree(own), own).collect():
            assert together[r.id].prediction == pytest.approx(r.prediction)


def test_fit_reads_rows_in_small_parts(spark):
    """A fit keeps its rows in memory, so no task may hold millions of them."""
    from aquifer.session import stage

    staged = stage(spark.range(2_500_000).coalesce(1), "rows", small_parts=True)
    sizes = staged.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 2_500_000 and len(sizes) > 1
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") != staged.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
