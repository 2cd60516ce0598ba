"""Income classification: feature encoding from column types and logistic regression."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Fitting tolerance: tight, so coefficients sit at the optimum of the objective.
FIT_TOLERANCE = 1e-9
FIT_MAX_ITER = 1000


def label_indexer(column: str = "income", output: str = "label") -> StringIndexer:
    """Classes numbered by falling frequency (ties alphabetical): the rarer class is 1."""
    return StringIndexer(inputCol=column, outputCol=output, stringOrderType="frequencyDesc")


def category_encoders(columns: list[str]) -> list:
    """Index each text column by falling frequency, dropping rows with an unseen
    or null value, then one-hot encode it into k - 1 slots (last category all zeros)."""
    indexed = [f"{c}_index" for c in columns]
    indexer = StringIndexer(
        inputCols=columns, outputCols=indexed, handleInvalid="skip", stringOrderType="frequencyDesc"
    )
    encoder = OneHotEncoder(inputCols=indexed, outputCols=[f"{c}_vec" for c in columns], dropLast=True)
    return [indexer, encoder]


def auto_feature_stages(schema: T.StructType, skip: list[str]) -> list:
    """Stages that build ``features`` from column types, walking columns in order:
    numbers pass as they are, text is one-hot encoded. Rows with a null number
    are skipped."""
    text = [f.name for f in schema.fields if f.name not in skip and isinstance(f.dataType, T.StringType)]
    inputs = []
    for f in schema.fields:
        if f.name in skip:
            continue
        inputs.append(f"{f.name}_vec" if isinstance(f.dataType, T.StringType) else f.name)
    stages = category_encoders(text) if text else []
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="skip"))
    return stages


def logistic(reg_param: float = 0.1, tol: float = FIT_TOLERANCE, max_iter: int = FIT_MAX_ITER) -> LogisticRegression:
    """L2-regularised logistic regression with intercept on standardised features.

    The default tolerance puts coefficients at the optimum to many digits; a
    classifier that is only evaluated can use Spark's looser 1e-6 and fewer
    iterations.
    """
    return LogisticRegression(
        featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0,
        standardization=True, fitIntercept=True, tol=tol, maxIter=max_iter,
    )


def fit_logistic(df: DataFrame, features: list[str], label: str = "label", reg_param: float = 0.1) -> PipelineModel:
    """Fit assembly of numeric ``features`` plus logistic regression on a 0/1 ``label``."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    lr = logistic(reg_param).setLabelCol(label)
    return Pipeline(stages=[assembler, lr]).fit(df)
