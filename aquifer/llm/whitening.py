"""Whiten embeddings: uncorrelated components of equal variance, from exact cross-products.

Summed in floating point, the covariance of many vectors depends on the order of the
sum and loses digits where means are large. Here every entry becomes an integer.
Each task shifts a dimension's integers above zero, cuts them into bit planes and
packs a plane's bits of 64 rows into one word. The words of two planes, ANDed and
counted, say how often both bits are set; weighted by the bits' values, these counts
add up to exact cross-products. They are centred as integers too, before a single
eigendecomposition on the driver, whose input has one number per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.llm.texts import make_room
from aquifer.session import stage, table_path

#: Steps per unit to which entries are rounded down.
SCALE = 64
COMPONENTS = 32
#: Largest entry, in steps. Vectors with larger ones are left out.
_LARGEST = 1 << 40
#: Entries worked on at once.
_BLOCK = 1 << 20
#: Share of the largest variance below which a direction counts as flat.
_FLAT = 1e-12


class Whitening(NamedTuple):
    """What the fitted vectors say: their number, sums and axes (one column per component)."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(vectors: DataFrame, scale: int = SCALE, components: int = COMPONENTS) -> Whitening:
    """Fit on all vectors of the column ``embedding`` that have only finite entries.

    Vectors of another length than most are left out (of equally frequent lengths the greatest
    counts). Directions without variance have no component.
    """
    entries = vectors.select(F.col("embedding").cast("array<double>").alias("embedding"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room(__name__)
        products: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, steps in _blocks(batch.column(0), scale):
                size = steps.shape[1]
                products[size] = products.get(size, 0) + cross_products(steps)
        for size, total in products.items():
            row, column = np.triu_indices(size + 1)
            text = pa.array([str(value) for value in total[row, column]])
            yield pa.record_batch(
                [pa.array(np.full(len(row), size)), pa.array(row), pa.array(column), text], names=["size", "row", "column", "total"]
            )

    partial = entries.mapInArrow(count, "size long, row long, column long, total string")
    totals = stage(partial.groupBy("size", "row", "column").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")), "products")
    rows = totals.where(F.col("row") == 0).where(F.col("column") == 0).select("size", "total").collect()
    if not rows:
        return Whitening(0, [], np.empty((0, 0)), np.empty(0), 0.0)
    size = max(rows, key=lambda r: (r["total"], r["size"]))["size"]
    product = np.zeros((size + 1, size + 1), object)
    for r in totals.where(F.col("size") == size).collect():
        product[r["row"], r["column"]] = product[r["column"], r["row"]] = int(r["total"])
    return _axes(product, components)


def cross_products(steps: np.ndarray) -> np.ndarray:
    """Exact sums over all rows of the products of any two columns, as Python integers.

    A column of ones stands before those of ``steps``, so the first row holds the number of rows and each column's sum.
    """
    rows = len(steps)
    lowest = np.concatenate([[0], steps.min(0)])
    shifted = np.column_stack([np.ones(rows, np.int64), steps - steps.min(0)])
    bits = max(int(shifted.max()).bit_length(), 1)
    packed = np.zeros((bits, shifted.shape[1], -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        plane = np.packbits((shifted >> bit & 1).astype(bool), axis=0)
        packed[bit, :, : len(plane)] = plane.T
    words = packed.view(np.uint64)
    # Sums beyond 63 bits are left to Python's integers.
    kind = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    product = np.zeros((shifted.shape[1],) * 2, kind)
    for low in range(bits):
        for high in range(low, bits):
            both = np.stack([np.bitwise_count(column & words[high]).sum(1, dtype=np.int64) for column in words[low]]).astype(kind)
            product += (both if low == high else both + both.T) * (1 << low + high)
    product, lowest = product.astype(object), lowest.astype(object)
    ones = product[0]
    return product + np.outer(lowest, ones) + np.outer(ones, lowest) + rows * np.outer(lowest, lowest)


def _blocks(vectors: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and integer entries of the usable vectors, a block of equally long ones at a time."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == size)
        step = max(_BLOCK // int(size), 1)
        for start in range(0, len(places), step):
            block = places[start : start + step]
            entries = vectors.take(pa.array(block)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            scaled = np.floor(entries * scale)
            usable = (np.abs(scaled) <= _LARGEST).all(1)  # false for NaN, which also stands for null
            if usable.any():
                yield block[usable], scaled[usable].astype(np.int64)


def _axes(product: np.ndarray, components: int) -> Whitening:
    n, sums = product[0, 0], product[0, 1:]
    centred = n * product[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / n**2).astype(float)
    variances, directions = np.linalg.eigh(covariance)
    used = np.argsort(-variances, kind="stable")[:components]
    used = used[variances[used] > _FLAT * max(variances.max(), 0)]
    axes = directions[:, used] / np.sqrt(variances[used])
    error = np.abs(axes.T @ covariance @ axes - np.eye(len(used))).max(initial=0)
    return Whitening(n, list(sums), axes, variances[used] / np.trace(covariance) if len(used) else np.empty(0), float(error))


def transform(vectors: DataFrame, fitted: Whitening, scale: int = SCALE) -> DataFrame:
    """One row for each usable vector of ``vectors`` and each component.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (fitted vectors), ``deviation`` (squared
    distance from the mean in steps, times n squared, exact), ``whitened``, ``explained`` (the component's share
    of all variance) and ``identity_error`` (largest difference between the whitened covariance and the identity). Null vectors, vectors
    with null, infinite or NaN entries and vectors of another length than the fitted ones
    have no rows. Rows that repeat a ``vec_id`` are each returned.
    """
    n, sums, axes, explained, error = fitted
    count = axes.shape[1]
    mean = np.array([total / n for total in sums])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room(__name__)
        for batch in batches:
            for places, steps in _blocks(batch.column(1), scale):
                if count and steps.shape[1] == len(sums):
                    whitened = (steps - mean) @ axes
                    rows = len(places)
                    yield pa.record_batch([
                        batch.column(0).take(pa.array(np.repeat(places, count))), np.tile(np.arange(1, count + 1, dtype=np.int32), rows),
                        np.full(rows * count, n), _deviations(steps, n, sums).take(pa.array(np.repeat(np.arange(rows), count))),
                        whitened.ravel(), np.tile(explained, rows), np.full(rows * count, error),
                    ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(project, schema)


def _deviations(steps: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Sum of (n * x - S)^2 of each row, exact; null where it has more than 38 digits."""
    largest = n * int(np.abs(steps).max()) + max(map(abs, sums))
    kind = np.int64 if largest**2 * len(sums) < 1 << 63 else object
    total = ((steps.astype(kind) * n - np.array(sums, kind)) ** 2).sum(1)
    if kind is object:
        total = pa.array([str(value) if value < 10**38 else None for value in total])
    return pa.array(total).cast(pa.decimal128(38, 0))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten the table ``embeddings``, fitted on all its vectors."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return transform(vectors, fit(vectors)).withColumn("deviation", F.col("deviation").try_cast("long"))
