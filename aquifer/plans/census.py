"""Jobs over the census extract: cleaning, profiling, category encodings,
per-feature curve areas and the logistic income classifier."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquifer import schemas
from aquifer.functions.parsing import trim_spaces
from aquifer.models.classification import (
    auto_feature_stages,
    category_encoders,
    fit_logistic,
    label_indexer,
    logistic,
)
from aquifer.operators.metrics import curve_areas
from aquifer.operators.split import hash_split_side
from aquifer.operators.stats import profile
from aquifer.session import work_path
from aquifer.sources.tables import read_table, write_columnar

log = logging.getLogger(__name__)

SPLIT_SEED = 123
TRAIN_FRACTION = 0.75
HIGH_INCOME = ">50K"
LOGISTIC_FEATURES = ["age", "hours_per_week"]


def clean(census: DataFrame) -> DataFrame:
    """Every string value trimmed of ASCII spaces; names, order and types unchanged."""
    return census.select(*[
        trim_spaces(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in census.schema.fields
    ])


def _clean_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean(read_table(spark, sf_dir, "census_adults"))


def frequency_rank(counts: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """Rank values by falling count from 0.0, ties by ascending code points."""
    w = Window.partitionBy(*group).orderBy(F.col("rows").desc(), F.col(value).asc()) if group else \
        Window.orderBy(F.col("rows").desc(), F.col(value).asc())
    return counts.withColumn(out, (F.row_number().over(w) - 1).cast("double"))


def high_income(income: str = "income"):
    return F.when(F.col(income) == HIGH_INCOME, 1.0).otherwise(0.0)


def _logistic_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    cleaned = _clean_census(spark, sf_dir)
    return cleaned.filter(F.col("age").isNotNull() & F.col("hours_per_week").isNotNull()).withColumn(
        "y", high_income()
    )


# ---------------------------------------------------------------- jobs


def census_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The census extract with string values trimmed of surrounding spaces."""
    return _clean_census(spark, sf_dir)


def table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count and each column's position, name and type of the cleaned census."""
    return profile(_clean_census(spark, sf_dir))


def income_label_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Income classes numbered by falling frequency: the rarer class is 1."""
    counts = _clean_census(spark, sf_dir).filter(F.col("income").isNotNull()).groupBy("income").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return frequency_rank(counts, [], "income", "label").select("income", "rows", "label")


def category_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fitted vocabulary of each census text column: values by falling count."""
    cleaned = _clean_census(spark, sf_dir)
    pairs = cleaned.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in schemas.CENSUS_TEXT_COLUMNS
    ])))
    counts = pairs.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return frequency_rank(counts, ["column_name"], "value", "index").select("column_name", "value", "rows", "index")


def category_one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each census text column one-hot encoded into k - 1 slots; records with
    a null value in any of them are dropped."""
    cleaned = _clean_census(spark, sf_dir)
    model = Pipeline(stages=category_encoders(schemas.CENSUS_TEXT_COLUMNS)).fit(cleaned)
    encoded = model.transform(cleaned)
    return encoded.select(
        "record_id", *[vector_to_array(F.col(f"{c}_vec")).alias(f"{c}_vec") for c in schemas.CENSUS_TEXT_COLUMNS]
    )


def census_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label and feature vector per record, built from column types: numbers
    as they are, text one-hot encoded; records with a null number are left out."""
    cleaned = _clean_census(spark, sf_dir)
    stages = [label_indexer()] + auto_feature_stages(cleaned.schema, ["record_id", "income"])
    model = Pipeline(stages=stages).fit(cleaned)
    return model.transform(cleaned).select("record_id", "label", vector_to_array("features").alias("features"))


def census_split(spark: SparkSession, sf_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded 75/25 split of the cleaned census by a hash of record_id; both
    sides are stored as columnar datasets and their sizes reported."""
    cleaned = _clean_census(spark, sf_dir).select("record_id", "age", "hours_per_week", "income")
    sided = cleaned.withColumn("side", hash_split_side(seed, F.col("record_id"), TRAIN_FRACTION))
    for side in ("train", "test"):
        path = work_path(spark, sf_dir, "datasets", f"census_{side}")
        write_columnar(sided.filter(F.col("side") == side).drop("side"), path)
    sizes = {r["side"]: r["rows"] for r in sided.groupBy("side").agg(F.count(F.lit(1)).alias("rows")).collect()}
    log.info("census split: train %d rows, test %d rows", sizes.get("train", 0), sizes.get("test", 0))
    return sided.select("record_id", "side")


def feature_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each numeric census column ranked as a predictor of high income by its
    unbinned areas under the ROC and precision-recall curves."""
    cleaned = _clean_census(spark, sf_dir).withColumn("_positive", high_income().cast("int"))
    return curve_areas(cleaned, list(schemas.CENSUS_NUMERIC_COLUMNS), "_positive")


def _fit_income_model(spark: SparkSession, sf_dir: str) -> PipelineModel:
    return fit_logistic(_logistic_rows(spark, sf_dir), LOGISTIC_FEATURES, label="y")


def logistic_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coefficients of the L2-regularised (0.1) logistic regression of high
    income on age and weekly hours, with standardised features."""
    lr = _fit_income_model(spark, sf_dir).stages[-1]
    w = lr.coefficients.toArray().tolist()
    terms = [("age", float(w[0])), ("hours_per_week", float(w[1])), ("intercept", float(lr.intercept))]
    return spark.createDataFrame(terms, "term string, coefficient double")


def logistic_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Margin, probability of high income and predicted class per record."""
    model = _fit_income_model(spark, sf_dir)
    scored = model.transform(_logistic_rows(spark, sf_dir))
    return scored.select(
        "record_id",
        vector_to_array("rawPrediction")[1].alias("margin"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction"),
    )


def income_classifier(spark: SparkSession, sf_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Train, evaluate, save and reload the income classifier.

    Counts the input, keeps age, weekly hours and income without nulls, splits
    75/25 by a seeded hash, stores both sides, fits label indexing, assembly
    and logistic regression on the training side, saves and reloads the
    pipeline (checking it scores the test side identically) and reports the
    test side's areas under the ROC and PR curves.
    """
    raw = read_table(spark, sf_dir, "census_adults")
    columns = len(raw.columns)
    cleaned = clean(raw)
    kept = cleaned.select("record_id", "age", "hours_per_week", "income").na.drop(
        how="any", subset=["age", "hours_per_week", "income"]
    )
    sided = kept.withColumn("_side", hash_split_side(seed, F.col("record_id"), TRAIN_FRACTION))
    train_path = work_path(spark, sf_dir, "datasets", "income_train")
    test_path = work_path(spark, sf_dir, "datasets", "income_test")
    write_columnar(sided.filter(F.col("_side") == "train").drop("_side"), train_path)
    write_columnar(sided.filter(F.col("_side") == "test").drop("_side"), test_path)
    train = spark.read.orc(train_path)
    test = spark.read.orc(test_path)

    pipeline = Pipeline(stages=[
        label_indexer(),
        VectorAssembler(inputCols=LOGISTIC_FEATURES, outputCol="features", handleInvalid="error"),
        logistic(tol=1e-6, max_iter=100),
    ])
    model = pipeline.fit(train)
    path = work_path(spark, sf_dir, "models", "income_classifier")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)

    fitted = model.transform(test).select("*", F.col("probability").alias("_fitted")).drop(
        "label", "features", "rawPrediction", "probability", "prediction"
    )
    scored = reloaded.transform(fitted)
    if not scored.filter(~F.col("probability").cast("string").eqNullSafe(F.col("_fitted").cast("string"))).isEmpty():
        raise RuntimeError("reloaded income model scores the test side differently")
    areas = curve_areas(scored.withColumn("_score", vector_to_array("probability")[1]), ["_score"], "label").first()
    roc, pr = (areas["area_under_roc"], areas["area_under_pr"]) if areas else (None, None)
    counts = raw.agg(F.count(F.lit(1)).alias("rows")).first()["rows"]
    sizes = {r["_side"]: r["n"] for r in sided.groupBy("_side").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("income classifier: %d rows, ROC %.4f, PR %.4f", counts, roc or float("nan"), pr or float("nan"))
    return spark.createDataFrame(
        [(counts, columns, sizes.get("train", 0), sizes.get("test", 0), roc, pr)],
        "rows bigint, columns int, train_rows bigint, test_rows bigint, area_under_roc double, area_under_pr double",
    )


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

_CENSUS_CLEAN_COLUMNS = ", ".join(
    f"trim({f.name}, ' ') AS {f.name}" if f.dataType.simpleString() == "string" else f.name
    for f in schemas.CENSUS_SCHEMA.fields
)

TRIMMED_CENSUS_SQL = f"SELECT {_CENSUS_CLEAN_COLUMNS} FROM census_adults"

CENSUS_PROFILE_SQL = "SELECT v.position, v.column_name, v.data_type, c.rows FROM (VALUES " + ", ".join(
    f"({i}, '{f.name}', '{f.dataType.simpleString()}')" for i, f in enumerate(schemas.CENSUS_SCHEMA.fields, 1)
) + ") v(position, column_name, data_type), (SELECT count(*) AS rows FROM census_adults) c"

INCOME_LABELS_SQL = """
SELECT income, rows, CAST(row_number() OVER (ORDER BY rows DESC, income) - 1 AS DOUBLE) AS label
FROM (SELECT trim(income, ' ') AS income, count(*) AS rows FROM census_adults
      WHERE income IS NOT NULL GROUP BY 1)
"""

CATEGORY_VOCABULARY_SQL = """
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS DOUBLE) AS index
FROM (
  SELECT column_name, value, count(*) AS rows FROM (
""" + "\n    UNION ALL\n".join(
    f"    SELECT '{c}' AS column_name, trim({c}, ' ') AS value FROM census_adults" for c in schemas.CENSUS_TEXT_COLUMNS
) + """
  ) WHERE value IS NOT NULL GROUP BY column_name, value
)
"""

HASHED_CENSUS_SIDES_SQL = f"""
SELECT record_id,
       CASE WHEN ((('0x' || substr(md5('{SPLIT_SEED}:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT + 0.5)
                  / 4294967296.0) < {TRAIN_FRACTION} THEN 'train' ELSE 'test' END AS side
FROM census_adults
"""

NUMERIC_FEATURE_AREAS_SQL = """
WITH base AS (
  SELECT CASE WHEN trim(income, ' ') = '>50K' THEN 1 ELSE 0 END AS pos, *
  FROM census_adults
),
long AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v, pos FROM base WHERE {c} IS NOT NULL"
    for c in schemas.CENSUS_NUMERIC_COLUMNS
) + """
),
totals AS (
  SELECT column_name, count(*) AS rows, CAST(sum(pos) AS BIGINT) AS p, CAST(count(*) - sum(pos) AS BIGINT) AS n
  FROM long GROUP BY column_name
),
points AS (
  SELECT column_name, v, sum(pos) AS tp_step, count(*) - sum(pos) AS fp_step FROM long GROUP BY column_name, v
),
cumulative AS (
  SELECT column_name, v,
         sum(tp_step) OVER w AS tp, sum(fp_step) OVER w AS fp
  FROM points
  WINDOW w AS (PARTITION BY column_name ORDER BY v DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
curve AS (
  SELECT c.column_name, c.v, t.p, t.n,
         CAST(c.tp AS DOUBLE) / t.p AS tpr, CAST(c.fp AS DOUBLE) / t.n AS fpr,
         CAST(c.tp AS DOUBLE) / (c.tp + c.fp) AS prec
  FROM cumulative c JOIN totals t USING (column_name)
  WHERE t.p > 0 AND t.n > 0
),
segments AS (
  SELECT column_name, tpr, fpr, prec,
         lag(tpr, 1, 0.0) OVER w AS prev_tpr,
         lag(fpr, 1, 0.0) OVER w AS prev_fpr,
         coalesce(lag(prec) OVER w, prec) AS prev_prec
  FROM curve
  WINDOW w AS (PARTITION BY column_name ORDER BY v DESC)
),
areas AS (
  SELECT column_name,
         sum((fpr - prev_fpr) * (tpr + prev_tpr) / 2) AS area_under_roc,
         sum((tpr - prev_tpr) * (prec + prev_prec) / 2) AS area_under_pr
  FROM segments GROUP BY column_name
)
SELECT t.column_name, t.rows, t.p AS positives, a.area_under_roc, a.area_under_pr
FROM totals t LEFT JOIN areas a USING (column_name)
"""


def _one_hot_sql(c: str) -> str:
    return (f"list_transform(range(0, (SELECT k FROM sizes WHERE column_name = '{c}') - 1), "
            f"lambda i: CASE WHEN i = {c}_index THEN 1.0 ELSE 0.0 END)")


_VOCABULARY_CTE = f"""
vocabulary AS ({CATEGORY_VOCABULARY_SQL}),
sizes AS (SELECT column_name, CAST(count(*) AS BIGINT) AS k FROM vocabulary GROUP BY column_name),
cleaned AS ({TRIMMED_CENSUS_SQL}),
indexed AS (
  SELECT c.*, {", ".join(f"v_{c}.index AS {c}_index" for c in schemas.CENSUS_TEXT_COLUMNS)}
  FROM cleaned c
  {" ".join(f"JOIN vocabulary v_{c} ON v_{c}.column_name = '{c}' AND v_{c}.value = c.{c}"
            for c in schemas.CENSUS_TEXT_COLUMNS)}
)"""

ONE_HOT_CATEGORIES_SQL = f"""
WITH {_VOCABULARY_CTE}
SELECT record_id, {", ".join(f"{_one_hot_sql(c)} AS {c}_vec" for c in schemas.CENSUS_TEXT_COLUMNS)}
FROM indexed
"""


def _feature_part_sql(f) -> str:
    if f.dataType.simpleString() == "string":
        return _one_hot_sql(f.name)
    return f"[CAST({f.name} AS DOUBLE)]"


TYPED_FEATURE_VECTORS_SQL = f"""
WITH {_VOCABULARY_CTE},
labels AS ({INCOME_LABELS_SQL})
SELECT i.record_id, l.label,
       list_concat({", ".join(_feature_part_sql(f) for f in schemas.CENSUS_SCHEMA.fields
                              if f.name not in ("record_id", "income"))}) AS features
FROM indexed i JOIN labels l ON l.income = i.income
WHERE {" AND ".join(f"{f.name} IS NOT NULL" for f in schemas.CENSUS_SCHEMA.fields
                     if f.dataType.simpleString() != "string" and f.name != "record_id")}
"""
