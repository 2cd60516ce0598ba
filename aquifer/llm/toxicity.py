"""Toxicity scores from a linear model of character n-grams.

A text is the set of its character n-grams. Each n-gram counts by its naive Bayes
log-count ratio, the logarithm of how much more often toxic texts hold it than
clean ones, and a logistic regression learns how far to trust each. N-grams find
inflected and compounded words that a word list misses.

The model is fitted on a bounded sample of labelled texts. Scoring reads every
text in full and runs wherever Spark puts the rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.llm.texts import map_slices
from aquifer.session import table_path

#: Most texts of each class that the model is fitted on, and the longest text among them.
SAMPLE_ROWS = 3000
SAMPLE_CHARS = 50_000

SIZES = range(3, 7)
_BITS = 21
#: An n-gram is used if this many sampled texts hold it and its ratio is this far from even.
_LEAST_TEXTS = 3
_LEAST_RATIO = np.log(3)


class ToxicityModel(NamedTuple):
    """Weight of each n-gram slot (0: unused) and the score of a text without any."""

    weights: np.ndarray
    bias: float


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on labelled documents outside the held-out fifth.

    At most SAMPLE_ROWS texts of each class, chosen by a hash of their id, reach the
    driver; longer texts than SAMPLE_CHARS are passed over. Rows without an id, a
    label or a text teach nothing. Without texts of both classes the model knows no
    n-gram and calls nothing toxic.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int")).where("doc_id is not null and toxic in (0, 1)")
    known = known.where(~held_out(F.col("doc_id"))).distinct()
    order = F.xxhash64(F.col("doc_id"), F.lit(5))
    chosen = [known.where(F.col("toxic") == toxic).orderBy(order).limit(SAMPLE_ROWS) for toxic in (0, 1)]
    texts = documents.select("doc_id", F.col("text").cast("string")).where(F.length("text").between(1, SAMPLE_CHARS))
    # At most 2 * SAMPLE_ROWS ids.
    sample = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("toxic", "text").toArrow()
    toxic = sample.column("toxic").to_numpy().astype(bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(1 << _BITS, np.float32), -20.0)
    return fit(sample.column("text").combine_chunks(), toxic)


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Fit a model on texts and their classes; both classes weigh the same, whatever their sizes."""
    texts_with = np.zeros((2, 1 << _BITS), np.int32)
    for at in range(0, len(texts), 100):
        row, gram = _distinct(texts.slice(at, 100), None)
        for side in (0, 1):
            texts_with[side] += np.bincount(gram[toxic[at + row] == side], minlength=1 << _BITS).astype(np.int32)
    clean, bad = texts_with + 1.0
    ratio = np.log(bad / toxic.sum()) - np.log(clean / (~toxic).sum())
    used = (texts_with.sum(0) >= _LEAST_TEXTS) & (np.abs(ratio) >= _LEAST_RATIO)
    rows, grams = [], []
    for at in range(0, len(texts), 100):
        row, gram = _distinct(texts.slice(at, 100), used)
        rows.append(at + row)
        grams.append(gram)
    row, gram = np.concatenate(rows), np.concatenate(grams)
    weight = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    slots, feature = np.unique(gram, return_inverse=True)
    trust, bias = _regress(row, feature, ratio[slots], toxic, weight)
    weights = np.zeros(1 << _BITS, np.float32)
    weights[slots] = trust * ratio[slots]
    return ToxicityModel(weights, bias)


def _regress(
    row: np.ndarray, feature: np.ndarray, ratio: np.ndarray, toxic: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, float]:
    """Logistic regression on ratio-scaled n-grams by accelerated gradient descent, with an L2 penalty."""
    count, features = len(toxic), len(ratio)
    value = ratio[feature]
    norms = np.bincount(row, value**2, count) + 1
    step = 4 / (weight * norms).mean()
    penalty = 1e-3
    now = ahead = np.zeros(features + 1)
    for k in range(300):
        margin = np.bincount(row, value * ahead[feature], count) + ahead[-1]
        error = weight * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) / count
        slope = np.append(np.bincount(feature, value * error[row], features) + penalty * ahead[:-1], error.sum())
        after = ahead - step * slope
        ahead = after + k / (k + 3) * (after - now)
        now = after
    return now[:-1], float(now[-1])


def _distinct(texts: pa.Array, used: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and slot of each distinct n-gram of each text, of the ``used`` slots only."""
    lowered = [f" {text} " for text in pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    bounds = np.cumsum([0, *map(len, lowered)])
    rolling = codes * np.uint32(0x9E3779B1)
    found = []
    for size in range(2, SIZES.stop):
        rolling = rolling[:-1] * np.uint32(0x85EBCA6B) + codes[size - 1 :]
        if size not in SIZES:
            continue
        slots = ((rolling ^ (rolling >> np.uint32(15))) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - _BITS)
        at = np.arange(len(slots)) if used is None else np.flatnonzero(used[slots])
        row = np.searchsorted(bounds, at, side="right") - 1
        whole = at + size <= bounds[row + 1]
        found.append(row[whole] << _BITS | slots[at[whole]].astype(np.int64))
    both = np.unique(np.concatenate(found))
    return both >> _BITS, both & ((1 << _BITS) - 1)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Columns ``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every whole text.

    A null or empty text gets the score of a text without any telling n-gram.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_slices(rows, lambda part: _score(part, shared), "doc_id long, score double")


def _score(part: pa.RecordBatch, shared: Broadcast) -> pa.RecordBatch:
    model = shared.value
    row, gram = _distinct(part.column("text"), model.weights != 0)
    margin = np.bincount(row, model.weights[gram], part.num_rows) + model.bias
    return pa.record_batch([part.column("doc_id"), 1 / (1 + np.exp(-np.clip(margin, -500, 500)))], names=["doc_id", "score"])


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows and columns of ``documents`` whose text scores below 0.5."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.withColumn("text", F.col("text").cast("string"))
    return map_slices(rows, lambda part: part.filter(pc.less(_score(part, shared).column("score"), 0.5)), rows.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the table ``documents`` with a model of the table ``labels``.

    Returns ``doc_id``, ``held_out`` (its label taught the model nothing), ``score`` and ``predicted``.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    model = train(documents, spark.read.parquet(table_path(tables_dir, "labels")))
    return score(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
