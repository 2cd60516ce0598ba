"""Benchmark items inside documents, found by SimHash over item-sized windows.

Words are compared without case and punctuation. For every item length, windows
of that many words slide over a text. A window's SimHash is looked up among the
fingerprints of the items of its length: fingerprints are cut into blocks, and
two that differ in at most RADIUS bits agree in one block up to a few bits, so
the block index returns every item within the radius. Each candidate is then
confirmed by the weighted Jaccard similarity of its word runs, which counts a
run as often as it occurs. A text shorter than an item is compared as a whole.

A window can only reach the similarity if most of its runs occur in some item.
Windows that don't are passed over before any fingerprint is made.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.llm.texts import PUNCTUATION, hash_words, map_slices, shingles, utf8
from aquifer.session import table_path

RUN_WORDS = 5
SIMILARITY = 0.8
#: Runs of similarity 0.8 differ in about 10 of 64 bits; more than 20 differ in one pair of a thousand.
RADIUS = 20
#: Bits of each block; RADIUS // len(_BLOCKS) bits may differ within one.
_BLOCKS = (10, 9, 9, 9, 9, 9, 9)
#: Items compared in one pass over the documents; this bounds what executors hold.
ITEMS_AT_ONCE = 20_000

#: Word runs of a text whose bits are held at once (256 bytes each).
_RUNS_AT_ONCE = 1 << 16

_MATCH = "doc_id long, item_id long, first_word long, n_words long, similarity double"


class Items(NamedTuple):
    """Benchmark items of one length in words: ids, word runs, fingerprints and their block index."""

    ids: list[int]
    runs: list[Counter]
    prints: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents hold, one row for each document and item.

    Returns ``doc_id``, ``item_id``, ``first_word`` and ``n_words`` of the most
    similar window, and its ``similarity`` (0.8 or more). Null and empty texts
    hold nothing and items without a word are ignored. An item of fewer than five
    words is found only as a whole text. Rows that repeat a ``doc_id`` are searched one by one.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = reduce(DataFrame.unionByName, [
        map_slices(texts, lambda rows, index=index: _search(rows, index), _MATCH) for index in _indexes(benchmark)
    ])
    best = F.max_by(F.struct("first_word", "n_words", "similarity"), F.struct("similarity", -F.col("first_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows and columns of ``documents`` whose text holds no benchmark item."""
    rows = documents.withColumn("text", F.col("text").cast("string"))
    for index in _indexes(benchmark):
        rows = map_slices(rows, lambda part, index=index: part.filter(_clean(part, index)), rows.schema)
    return rows


def _clean(part: pa.RecordBatch, index: Broadcast) -> pa.Array:
    """True for each text of a slice that holds no item."""
    numbered = pa.record_batch([pa.array(range(part.num_rows), pa.int64()), part.column("text")], names=["doc_id", "text"])
    found = _search(numbered, index).column("doc_id").to_numpy()
    return pa.array(~np.isin(np.arange(part.num_rows), found))


def _indexes(benchmark: DataFrame) -> list[Broadcast]:
    """The benchmark's items as search indexes of at most about ITEMS_AT_ONCE items."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    groups = max(-(-items.count() // ITEMS_AT_ONCE), 1)
    group = F.pmod(F.xxhash64("item_id", "text"), F.lit(groups))
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(_index(items.where(group == k).toArrow())) for k in range(groups)]


def _index(items: pa.Table) -> tuple[np.ndarray, dict[int, Items]]:
    """All runs of the items, sorted, and the items by their length."""
    ids = items.column("item_id").to_pylist()
    words = _words(items.column("text").combine_chunks())
    runs, bounds = shingles(words, RUN_WORDS)
    lengths = np.diff(words.bounds)
    index = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        own = np.flatnonzero(lengths == length)
        sets = [runs[bounds[k] : bounds[k + 1]] for k in own]
        prints = np.concatenate([_fingerprints(_votes(s), np.array([0]), np.array([len(s)])) for s in sets])
        index[length] = Items([ids[k] for k in own], [Counter(s.tolist()) for s in sets], prints, _block_index(prints))
    return np.unique(runs), index


def _words(texts: pa.Array):
    return hash_words(*utf8(pc.utf8_lower(pc.fill_null(texts, ""))), PUNCTUATION)


def _votes(runs: np.ndarray) -> np.ndarray:
    """Running totals of the runs' bits: how many of those before each place have each bit set."""
    bits = np.unpackbits(runs.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def _fingerprints(votes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of the runs between each start and end: the bits that most of them have."""
    most = 2 * (votes[ends] - votes[starts]) > (ends - starts)[:, None]
    return np.packbits(most, axis=1, bitorder="little").view("<u8").ravel()


def _block_keys(prints: np.ndarray) -> list[np.ndarray]:
    shifts = np.cumsum([0, *_BLOCKS[:-1]])
    return [prints >> np.uint64(s) & np.uint64((1 << b) - 1) for s, b in zip(shifts.tolist(), _BLOCKS)]


def _block_index(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each block: where each value's items begin, and the items whose block is near that value."""
    index = []
    for bits, keys in zip(_BLOCKS, _block_keys(prints)):
        values = np.arange(1 << bits, dtype=np.uint64)
        value, item = np.nonzero(np.bitwise_count(values[:, None] ^ keys) <= RADIUS // len(_BLOCKS))
        index.append((np.searchsorted(value, np.arange((1 << bits) + 1)), item))
    return index


def _candidates(items: Items, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a window and an item whose fingerprints differ in at most RADIUS bits."""
    pairs = []
    for keys, (starts, near) in zip(_block_keys(prints), items.blocks):
        first, sizes = starts[keys], starts[keys + np.uint64(1)] - starts[keys]
        window = np.repeat(np.arange(len(prints)), sizes)
        at = np.arange(len(window)) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
        pairs.append(window * len(items.ids) + near[at])
    window, item = np.divmod(np.unique(np.concatenate(pairs)), len(items.ids))
    close = np.bitwise_count(prints[window] ^ items.prints[item]) <= RADIUS
    return window[close], item[close]


def _search(part: pa.RecordBatch, index: Broadcast) -> pa.RecordBatch:
    known, by_length = index.value
    words = _words(part.column("text"))
    counts, ids = np.diff(words.bounds), part.column("doc_id").to_pylist()
    runs, bounds = shingles(words, RUN_WORDS)
    held = np.isin(runs, known)
    # A text needs as many known runs as the shortest item's least similar window.
    least = SIMILARITY * max(min(by_length, default=0) - RUN_WORDS + 1, 1)
    total = np.concatenate([[0], np.cumsum(held)])[bounds]
    rows: list[tuple] = []
    for row in np.flatnonzero(np.diff(total) >= least):
        own = slice(bounds[row], bounds[row + 1])
        rows += [(ids[row], *match) for match in _matches(runs[own], held[own], int(counts[row]), by_length)]
    columns = list(zip(*rows)) or [()] * 5
    types = [pa.int64()] * 4 + [pa.float64()]
    return pa.record_batch(
        [pa.array(column, kind) for column, kind in zip(columns, types)],
        names=["doc_id", "item_id", "first_word", "n_words", "similarity"],
    )


def _matches(runs: np.ndarray, held: np.ndarray, n_words: int, by_length: dict[int, Items]) -> list[tuple]:
    """Item, first word, words and similarity of the best window for each item that a text holds."""
    total = np.concatenate([[0], np.cumsum(held)])
    windows = []
    for length, items in by_length.items():
        size = max(length - RUN_WORDS + 1, 1)
        width = min(size, len(runs))
        if width >= SIMILARITY * size and (length >= RUN_WORDS or length == n_words):
            starts = np.flatnonzero(total[width:] - total[:-width] >= SIMILARITY * size)
            if len(starts):
                windows.append((min(length, n_words), width, starts, items))
    widest = max((width for _, width, _, _ in windows), default=0)
    best: dict[int, tuple] = {}
    for low in range(0, len(runs), _RUNS_AT_ONCE):
        votes = None
        for length, width, starts, items in windows:
            own = starts[slice(*np.searchsorted(starts, (low, low + _RUNS_AT_ONCE)))]
            if not len(own):
                continue
            votes = _votes(runs[low : low + _RUNS_AT_ONCE + widest]) if votes is None else votes
            for window, item in zip(*_candidates(items, _fingerprints(votes, own - low, own - low + width))):
                first = int(own[window])
                similarity = _similarity(Counter(runs[first : first + width].tolist()), items.runs[item])
                if similarity >= SIMILARITY and similarity > best.get(items.ids[item], (0, 0, 0))[2]:
                    best[items.ids[item]] = (first, length, similarity)
    return [(item, *where) for item, where in best.items()]


def _similarity(left: Counter, right: Counter) -> float:
    """Weighted Jaccard similarity: common runs over all runs, each as often as it occurs."""
    return (left & right).total() / (left | right).total()


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the table ``benchmark`` found in the table ``documents``."""
    return contaminated_documents(
        spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "benchmark"))
    )
