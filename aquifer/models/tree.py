"""Regression tree of hourly water use on the seven weather features."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.schemas import FEATURES, LABEL
from aquifer.session import path_exists, publish, published, read_text, stage


class ModelMissingError(FileNotFoundError):
    """No saved model at the expected location."""


def tree_pipeline(max_depth: int = 5, max_bins: int = 32, seed: int = 42, features: list[str] = FEATURES) -> Pipeline:
    """Feature assembly and a variance regression tree, as one pipeline.

    Saving both stages together lets the scorer load one model and start
    without retraining.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    tree = DecisionTreeRegressor(
        featuresCol="features", labelCol=LABEL, predictionCol="prediction",
        maxDepth=max_depth, maxBins=max_bins, impurity="variance", seed=seed,
    )
    return Pipeline(stages=[assembler, tree])


def fit_tree(training: DataFrame, features: list[str] = FEATURES, **params) -> PipelineModel:
    """Fit the pipeline on rows with all features and the label present.

    The fit reads the rows several times and keeps them in memory, where they take many times the
    space of the files. They are therefore computed once and dealt out in small parts.
    """
    cols = [F.col(c).cast("double").alias(c) for c in [*features, LABEL]]
    return tree_pipeline(features=features, **params).fit(stage(training.select(*cols), "training", small_parts=True))


def save_model(model: PipelineModel, path: str) -> int:
    """Save a fitted pipeline as the next version of the model at ``path`` and return its number.

    The version is written to a folder of its own and exists for readers once a small
    file names that folder, so others can load the model meanwhile.
    """
    spark = SparkSession.getActiveSession()
    folder = f"{path}/saved/{uuid.uuid4().hex}"
    model.write().save(folder)
    version = latest_version(spark, path) + 1
    while not publish(spark, _version_file(path, version), folder):  # taken by another save just now
        version += 1
    return version


def latest_version(spark: SparkSession, path: str) -> int:
    """Number of the latest saved version of a model, 0 if there is none."""
    return int((published(spark, f"{path}/versions") or ["0"])[-1])


def load_model(spark: SparkSession, path: str, version: int | None = None) -> PipelineModel:
    """Load a version of a saved pipeline, the latest by default; fail clearly when it is absent."""
    version = version or latest_version(spark, path)
    if not path_exists(spark, _version_file(path, version)):
        raise ModelMissingError(f"no saved model {version or ''} at {path}; run the batch training first")
    return PipelineModel.load(read_text(spark, _version_file(path, version)))


def _version_file(path: str, version: int) -> str:
    return f"{path}/versions/{version:08d}"


class LatestModel:
    """The latest version of a saved model, for streams: ``load`` reads it again once a newer one exists."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path, self._version = spark, path, 0
        self.load()

    def load(self) -> PipelineModel:
        latest = latest_version(self._spark, self._path)
        if latest != self._version or not latest:
            self._model = load_model(self._spark, self._path, latest)
            self._version = latest
        return self._model


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` (double) for every row of ``df``.

    ``df`` needs the seven feature columns; float or double both work, since
    the assembler reads them as doubles.
    """
    return model.transform(df).drop("features")


def tree_nodes(model: PipelineModel) -> list[tuple]:
    """Nodes of the fitted tree, numbered 1 (root), 2k and 2k+1 (children of k).

    Each entry is (node, depth, feature, threshold, prediction, rows, leaf).
    Rows with feature value <= threshold go to the left child. A tree of depth
    d has at most 2^(d+1) - 1 nodes, so the list is small.
    """
    java_tree = model.stages[-1]._java_obj
    out = []
    stack = [(java_tree.rootNode(), 1, 0)]
    while stack:
        node, number, depth = stack.pop()
        rows = int(node.impurityStats().count())
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            feature = FEATURES[split.featureIndex()]
            out.append((number, depth, feature, float(split.threshold()), float(node.prediction()), rows, False))
            stack.append((node.leftChild(), 2 * number, depth + 1))
            stack.append((node.rightChild(), 2 * number + 1, depth + 1))
        else:
            out.append((number, depth, None, None, float(node.prediction()), rows, True))
    return sorted(out)
