"""Near-duplicate documents by min-max hashing.

A document is the set of its word runs (shingles). Each hash function gives two
signature values, the smallest and the largest hash of the set, so a signature
needs half the hash evaluations of plain MinHash. Bands of values bring similar
documents into common buckets; the links are then confirmed on the full sets.

Exact copies collapse into one representative before any comparison. Buckets
only decide which documents can be related at all: their members join a cluster
through the bucket's smallest document, never pair by pair. A cluster is compared
in blocks of bounded size, each beside the cluster's smallest document, which
connects the copies of one text in linear time. Only buckets that still hold
unconnected documents are compared across blocks, so that no link is lost to skew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.llm.components import components
from aquifer.llm.texts import SLICE_BYTES, hash_words, map_slices, mix, shingles, utf8
from aquifer.session import stage, table_path

#: A pair of similarity 0.8 shares no bucket once in a million.
BANDS = 36
BAND_VALUES = 5
#: Shingles of one block of a cluster or bucket; a task compares at most two blocks.
BLOCK_SHINGLES = 400_000
#: Sets times distinct shingles up to which a tile is compared as one matrix; most tiles hold two or three documents.
DENSE_CELLS = 100_000

_FACTORS = np.random.default_rng(11).integers(1 << 31, 1 << 32, BANDS * BAND_VALUES // 2, dtype=np.uint64)
_SKETCH = "doc_id long, n_shingles long, content binary, bands array<long>"


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Give every document the smallest id among the documents it is linked with.

    Two documents are linked when their shingle sets have a Jaccard similarity of
    at least ``percent`` %. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (true for that smallest document). A document with
    fewer words than a shingle counts as one shingle; one without words, or with
    a null text, has none, is linked with nothing and is kept. Rows without an id are
    never linked and have a null component. Rows that repeat an id are each returned.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stage(map_slices(texts, lambda part: _sketch(part, shingle_words), _SKETCH), "sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    # Equal sets have equal bands. As a part of the key they need no sorting, unlike an array that is aggregated.
    classes = stage(filled.groupBy("content", "n_shingles", "bands").agg(F.min("doc_id").alias("doc_id")), "classes")
    clusters = components(_bucket_links(classes), "doc_id", "bucket_id")
    members = stage(_in_blocks(clusters, classes), "members")
    # Block tiles grow with the corpus, so they are never broadcast. Open tiles are mostly few: once they
    # are written, Spark knows their size and need not shuffle all texts for them.
    within = _links_within(texts, _block_tiles(members).hint("shuffle_hash"), shingle_words, percent)
    families = components(within, "doc_id", "other_id")
    across = _links_within(texts, stage(_open_tiles(members, families, classes), "tiles"), shingle_words, percent)
    known = families.select(F.col("node").alias("doc_id"), F.col("component").alias("other_id"))
    linked = components(known.unionByName(across), "doc_id", "other_id")
    resolved = classes.select("content", F.col("doc_id").alias("node")).join(linked, "node", "left")
    resolved = resolved.select("content", F.coalesce("component", "node").alias("component_id"))
    alone = sketches.where("n_shingles = 0 or doc_id is null").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return (
        filled.join(resolved, "content").select(columns).unionByName(alone.select(columns))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _sketch(part: pa.RecordBatch, size: int) -> pa.RecordBatch:
    values, counts = _shingle_sets(part.column("text"), size)
    edges = np.concatenate([[0], np.cumsum(counts)])
    raw = memoryview(values.tobytes())
    cuts = (edges * values.itemsize).tolist()
    content = [hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(cuts, cuts[1:])]
    full = np.flatnonzero(counts)
    bands = np.zeros((len(counts), BANDS), np.int64)
    if len(full):
        bands[full] = _bands(values, edges[full])
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
    return pa.record_batch([part.column("doc_id"), counts, pa.array(content, pa.binary()), lists],
                           names=["doc_id", "n_shingles", "content", "bands"])


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, one text after the other, and their number in each."""
    hashes, bounds = shingles(hash_words(*utf8(texts)), size)
    cuts = bounds.tolist()
    for a, b in zip(cuts, cuts[1:]):
        hashes[a:b].sort()
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    first[bounds[bounds < len(hashes)]] = True
    return hashes[first], np.diff(np.concatenate([[0], np.cumsum(first)])[bounds])


def _bands(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Band keys of the sets that begin at ``starts``; half the bands use minima, half maxima."""
    values = (values >> np.uint64(32)).astype(np.uint32)
    ends = np.empty((2, len(_FACTORS), len(starts)), np.uint64)
    hashed = np.empty_like(values)
    for k, factor in enumerate(_FACTORS.astype(np.uint32) | np.uint32(1)):
        np.multiply(values, factor, out=hashed)
        ends[0, k] = np.minimum.reduceat(hashed, starts)
        ends[1, k] = np.maximum.reduceat(hashed, starts)
    rows = ends.reshape(BANDS, BAND_VALUES, len(starts))
    keys = np.arange(BANDS, dtype=np.uint64)[:, None] * np.ones(len(starts), np.uint64)
    for k in range(BAND_VALUES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys.T.view(np.int64)


def _bucket_links(classes: DataFrame) -> DataFrame:
    """Link each document to the smallest document of each of its buckets."""
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("bucket_id"), F.count("*").alias("members"))
    # Few bands are shared, so their table is small beside the bands, which need no sorting then.
    return banded.join(shared.where("members > 1").hint("shuffle_hash"), "band").select("doc_id", "bucket_id").distinct()


def _in_blocks(clusters: DataFrame, classes: DataFrame) -> DataFrame:
    """Columns ``node``, ``component``, ``n_shingles`` and ``blocks``, the number of blocks of the node's cluster."""
    members = clusters.join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    return members.join(blocks, "component")


def _numbers(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def _own(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count))


def _block_tiles(members: DataFrame) -> DataFrame:
    """Each block of each cluster as a tile, with the cluster's smallest document in all of them."""
    first = members.where("node = component").select("node", "component", _numbers("blocks").alias("a"))
    others = members.where("node != component").select("node", "component", _own("blocks").alias("a"))
    return first.unionByName(others).select(F.col("node").alias("doc_id"), F.col("component").alias("shared"), "a", F.lit(0).alias("b"))


def _open_tiles(members: DataFrame, families: DataFrame, classes: DataFrame) -> DataFrame:
    """Tiles that bring together the documents of a bucket that no link connects yet.

    Two unconnected documents are never both in the largest family of their
    bucket, so the documents outside it are set against the whole bucket.
    """
    family = families.select("node", F.col("component").alias("family"))
    placed = members.where("blocks > 1").join(family, "node", "left").withColumn("family", F.coalesce("family", "node"))
    parted = placed.groupBy("component").agg(F.min("family").alias("least"), F.max("family").alias("most")).where("least < most")
    bands = classes.select(F.col("doc_id").alias("node"), "bands")
    banded = stage(
        placed.join(parted, "component", "left_semi").join(bands, "node")
        .select("node", "family", "n_shingles", F.explode("bands").alias("shared")),
        "unconnected",
    )
    sides = banded.groupBy("shared", "family").agg(
        F.sum("n_shingles").alias("size"), F.bit_xor(F.xxhash64("node")).alias("nodes")
    )
    buckets = sides.groupBy("shared").agg(
        F.max_by("family", F.struct("size", "family")).alias("largest"), F.bit_xor("nodes").alias("nodes"), F.sum("size").alias("size"),
        F.ceil((F.sum("size") - F.max("size")) / BLOCK_SHINGLES).alias("outside"), F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"),
    ).where("outside > 0")
    # Buckets of the same documents are compared once.
    once = buckets.groupBy("nodes", "size").agg(F.min_by(F.struct("shared", "largest", "outside", "blocks"), "shared").alias("bucket"))
    held = banded.join(once.select("bucket.*"), "shared")
    outside = held.where("family != largest").select("node", "shared", _own("outside").alias("a"), _numbers("blocks").alias("b"))
    whole = held.select("node", "shared", _numbers("outside").alias("a"), _own("blocks").alias("b"))
    return outside.unionByName(whole).distinct().withColumnRenamed("node", "doc_id")


def _links_within(texts: DataFrame, tiles: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs that connect all documents of a tile whose full sets are similar enough."""
    tile = ["shared", "a", "b"]
    placed = texts.join(tiles, "doc_id").select(*tile, "doc_id", "text")
    return placed.repartition(*tile).sortWithinPartitions(*tile, "doc_id").mapInArrow(
        lambda batches: (_link(*part, size, percent) for part in _whole_tiles(batches)), "doc_id long, other_id long"
    )


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut rows sorted by tile into tables of whole tiles, with the row at which each tile starts.

    Most tiles are small, so their texts are hashed together, up to a few megabytes at a time.
    """
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([column.to_numpy() for column in batch.columns[:3]], 1)
        starts = np.flatnonzero(np.append(last is None or (keys[0] != last).any(), (keys[1:] != keys[:-1]).any(1)))
        last = keys[-1]
        if len(starts):
            held.append(batch.slice(0, starts[0]))
            if sum(part.num_rows for part in held):
                yield pa.Table.from_batches(held), np.array([0])
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            group = sizes[starts] // SLICE_BYTES
            group[-1] = group[-1] + 1  # the last tile may go on in the next batch
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist()]
            for a, b in zip(cuts, cuts[1:]):
                yield pa.Table.from_batches([batch.slice(starts[a], starts[b] - starts[a])]), starts[a:b] - starts[a]
            held = [batch.slice(starts[-1])]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held), np.array([0])


def _link(table: pa.Table, starts: np.ndarray, size: int, percent: int) -> pa.RecordBatch:
    """Compare all documents of each tile; link each to the smallest one it is connected with."""
    ids = table.column("doc_id").to_numpy()
    values, counts = _shingle_sets(table.column("text").combine_chunks(), size)
    edges = np.concatenate([[0], np.cumsum(counts)])
    root = np.arange(len(ids))
    for a, b in zip(starts, np.append(starts[1:], len(ids))):
        own, sizes = root[a:b], counts[a:b]
        for k, common in enumerate(_common_shingles(values[edges[a] : edges[b]], sizes)):
            near = 100 * common >= percent * (sizes + sizes[k] - common)
            if np.count_nonzero(near) > 1:
                groups = np.unique(own[near])
                own[np.isin(own, groups)] = groups[0]
    moved = ids[root] != ids
    return pa.record_batch([ids[moved], ids[root][moved]], names=["doc_id", "other_id"])


def _common_shingles(values: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """For each set in turn, the number of shingles that it has in common with every set."""
    distinct, token = np.unique(values, return_inverse=True)
    owner = np.repeat(np.arange(len(counts)), counts)
    if len(counts) * len(distinct) <= DENSE_CELLS:
        held = np.zeros((len(counts), len(distinct)), np.float32)
        held[owner, token] = 1
        yield from (held @ held.T).astype(np.int64)
        return
    holders = owner[np.argsort(token, kind="stable")]
    ends = np.cumsum(np.bincount(token))
    starts = np.concatenate([[0], ends[:-1]])
    edge = np.cumsum(counts)
    for k in range(len(counts)):
        own = token[edge[k] - counts[k] : edge[k]]
        lengths = ends[own] - starts[own]
        at = np.repeat(starts[own] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        yield np.bincount(holders[at], minlength=len(counts))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents`` on runs of four words."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), shingle_words=4)
