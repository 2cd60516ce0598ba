"""Recurring lines found with a log-template tree.

Boilerplate repeats with small changes: a page number, a date, a name. As in log
parsing, a tree of fixed depth sorts lines by their number of words and their
leading words; a word with a digit counts as a variable field. Lines of one leaf
that agree in most places share a template, whose other places become variable.

A template is dropped where it recurs across different texts. Near-duplicate
documents share their lines too, but those are one text found several times, so a
group of them counts as one holder. The first text that holds a template keeps it,
in all its copies: they stay alike, and the search for near-duplicates leaves one.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquifer.llm.near_duplicates import near_duplicates
from aquifer.llm.texts import hash_runs, hash_words, map_slices, mix, slices, unused_name, utf8
from aquifer.llm.units import ranges
from aquifer.session import stage, table_path

#: Leading words that pick a leaf.
LEADING_WORDS = 3
#: Share of all places in which a line must equal a template's fixed words to belong to it.
AGREEMENT = 0.8
#: Documents that hold a template, times its words, from which it counts as recurring.
LEAST_REPEATED_WORDS = 50

_LINES = "doc_id long, leaf long, line long, n_words int, shape binary"


def drop_recurring_lines(documents: DataFrame) -> DataFrame:
    """Remove from every ``text`` the lines whose template recurs across documents.

    Returns the rows and columns of ``documents``; all other lines stay as they are
    and in order. A text that loses every line becomes empty; null and empty texts
    stay. Rows that repeat a ``doc_id`` lose the same lines, rows without one none.
    """
    dropped = recurring_lines(documents).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    key, lines = unused_name(documents, "dropped_id"), unused_name(documents, "dropped_lines")
    # The lists are small beside the texts, which need no sorting then.
    joined = documents.join(dropped.toDF(key, lines).hint("shuffle_hash"), F.col("doc_id") == F.col(key), "left").drop(key)
    kept = joined.withColumn("text", F.col("text").cast("string"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _without(part, lines)

    schema = T.StructType([field for field in kept.schema if field.name != lines])
    return kept.mapInArrow(rebuild, schema)


def recurring_lines(documents: DataFrame) -> DataFrame:
    """Columns ``doc_id`` and ``line`` (hash) of every line to drop."""
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    lines = _repeated(stage(map_slices(texts, _lines, _LINES), "lines"))
    copies = near_duplicates(documents).groupBy("doc_id").agg(F.min("component_id").alias("text_id"))
    held = stage(lines.select("doc_id", "line", "n_words").join(_templates(lines), "line").join(copies, "doc_id"), "held-lines")
    once = held.groupBy("template", "doc_id", "text_id").agg(F.max("n_words").alias("n_words"))
    # Of near-duplicates the smallest document stays in the end, so a text whose smallest one holds the template comes first.
    first = F.min(F.struct(F.col("doc_id") != F.col("text_id"), "doc_id", "text_id"))["text_id"]
    recurring = (
        once.groupBy("template").agg(
            F.count("*").alias("documents"), F.max("n_words").alias("n_words"), first.alias("first_text"),
            F.min("text_id").alias("least"), F.max("text_id").alias("most"),
        )
        .where((F.col("least") < F.col("most")) & (F.col("documents") * F.col("n_words") >= LEAST_REPEATED_WORDS))
        .select("template", "first_text")
    )
    return held.join(recurring, "template").where("text_id != first_text").select("doc_id", "line")


def _repeated(lines: DataFrame) -> DataFrame:
    """The lines whose leaf holds enough words to matter. Most leaves hold a single line."""
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("total"), F.max("n_words").alias("n_words")).where(
        (F.col("total") > 1) & (F.col("total") * F.col("n_words") >= LEAST_REPEATED_WORDS)
    )
    return stage(lines.join(leaves.select("leaf").hint("shuffle_hash"), "leaf", "left_semi"), "repeated-lines")


def _templates(lines: DataFrame) -> DataFrame:
    """Columns ``line`` and ``template`` of all distinct lines."""
    distinct = lines.select("leaf", "line", "shape").distinct()
    return distinct.repartition("leaf").sortWithinPartitions("leaf", "line").mapInArrow(
        _match_templates, "line long, template long"
    )


def _match_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each line the template of its leaf that it agrees with most, or a new one.

    Lines come sorted by leaf, so only one leaf's templates are held at a time. They
    are set up at a leaf's second line, as many leaves have only one.
    """
    leaf = first = templates = None
    for batch in batches:
        found = []
        for now, line, shape in zip(*(column.to_pylist() for column in batch.columns)):
            if now != leaf:
                leaf, first, templates = now, (line, shape), None
                found.append(line)
                continue
            if templates is None:
                templates = _Leaf(len(shape))
                templates.match(*first)
            found.append(templates.match(line, shape))
        yield pa.record_batch([batch.column("line"), pa.array(found, pa.int64())], names=["line", "template"])


class _Leaf:
    """Templates of the lines with one number of words and the same leading words.

    A line may differ from its template in a few places. Cut into one part more than that, it has
    at least one part in common with the line that began the template, so only templates found by a part are compared.
    """

    def __init__(self, words: int) -> None:
        differing = words - math.ceil(AGREEMENT * words - 1e-9)
        led = min(LEADING_WORDS, words)
        edges = [led + (words - led) * k // (differing + 1) for k in range(differing + 2)]
        self._parts = list(enumerate(zip(edges, edges[1:])))
        self._least = words - differing
        self._by_part: dict[tuple[int, bytes], list[int]] = defaultdict(list)
        self._names: list[int] = []
        self._shapes = np.empty((8, words), np.uint8)
        self._fixed = np.ones((8, words), bool)

    def match(self, line: int, shape: bytes) -> int:
        """Name of the line's template. Places in which the line differs become variable."""
        keys = [(k, shape[a:b]) for k, (a, b) in self._parts]
        near = {template for key in keys for template in self._by_part.get(key, ())}
        places = np.frombuffer(shape, np.uint8)
        if near:
            candidates = np.array(sorted(near))
            equal = (self._shapes[candidates] == places) & self._fixed[candidates]
            counts = equal.sum(1)
            best = int(counts.argmax())
            if counts[best] >= self._least:
                self._fixed[candidates[best]] = equal[best]
                return self._names[candidates[best]]
        if len(self._names) == len(self._shapes):
            self._shapes = np.concatenate([self._shapes, np.empty_like(self._shapes)])
            self._fixed = np.concatenate([self._fixed, np.ones_like(self._fixed)])
        self._shapes[len(self._names)] = places
        for key in keys:
            self._by_part[key].append(len(self._names))
        self._names.append(line)
        return line


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words (variable ones: alike), each line's range of words, and its text and first byte."""
    data, bounds = utf8(texts)
    words = hash_words(data, bounds)
    hashes = words.hashes
    hashes[np.searchsorted(words.starts, np.flatnonzero((data >= 48) & (data <= 57)), side="right") - 1] = 1
    filled = bounds[:-1][bounds[:-1] < bounds[1:]]
    heads = np.union1d(filled, np.flatnonzero(data == 10) + 1)
    heads = heads[heads < len(data)]
    edges = np.searchsorted(words.starts, np.append(heads, len(data)))
    return hashes, edges, np.searchsorted(bounds, heads, side="right") - 1, heads, data


def _lines(part: pa.RecordBatch) -> pa.RecordBatch:
    hashes, edges, owner, _, _ = _split(part.column("text"))
    counts = np.diff(edges)
    names = hash_runs(hashes, edges[:-1], edges[1:])
    _, once = np.unique(mix(names + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    once = np.sort(once[counts[once] > 0])
    first, count, name, owner = edges[once], counts[once], names[once], owner[once]
    leaf = count.astype(np.uint64)
    for k in range(LEADING_WORDS):
        leaf = mix(leaf * np.uint64(31) + np.where(k < count, hashes[np.minimum(first + k, len(hashes) - 1)], 0))
    shapes = (hashes >> np.uint64(40)).astype(np.uint8)[ranges(first, count)]
    offsets = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
    binary = pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(shapes.tobytes())])
    return pa.record_batch([
        part.column("doc_id").take(pa.array(owner)), leaf.view(np.int64), name.view(np.int64), count.astype(np.int32), binary,
    ], names=["doc_id", "leaf", "line", "n_words", "shape"])


def _without(part: pa.RecordBatch, dropped: str) -> pa.RecordBatch:
    """Rebuild the texts of a slice without the lines whose hash is in the column ``dropped``."""
    lists, texts = part.column(dropped), part.column("text")
    others = part.drop_columns([dropped])
    changed = pc.and_(lists.is_valid(), texts.is_valid())
    if not pc.any(changed).as_py():
        return others
    rebuilt = _rebuilt(texts.filter(changed), lists.filter(changed)).cast(texts.type)
    at = others.schema.get_field_index("text")
    return others.set_column(at, others.schema.field(at), pc.replace_with_mask(texts, changed, rebuilt))


def _rebuilt(texts: pa.Array, lists: pa.Array) -> pa.Array:
    """The texts without the lines whose hash is in their list."""
    hashes, edges, owner, heads, data = _split(texts)
    names = hash_runs(hashes, edges[:-1], edges[1:])
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    wanted = lists.flatten().to_numpy().view(np.uint64)
    salt = np.uint64(0x9E3779B97F4A7C15)
    unwanted = mix(wanted + np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64) * salt)
    gone = np.isin(mix(names + owner.astype(np.uint64) * salt), unwanted) & (np.diff(edges) > 0)
    left = np.repeat(~gone, np.diff(np.append(heads, len(data))))
    # A text that loses its last line ends without the line break before it.
    kept = np.flatnonzero(~gone)
    final = kept[np.append(owner[kept][1:] != owner[kept][:-1], True)[: len(kept)]]
    cut = final[(final + 1 < len(owner)) & (owner[np.minimum(final + 1, len(owner) - 1)] == owner[final])]
    left[heads[cut + 1] - 1] = False
    lengths = np.bincount(np.repeat(owner, np.diff(np.append(heads, len(data))))[left], minlength=len(texts))
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    content = data[left].tobytes()
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds.astype(np.int64).tobytes()), pa.py_buffer(content)])


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``documents`` without the lines that recur across documents."""
    return drop_recurring_lines(spark.read.parquet(table_path(tables_dir, "documents")))
