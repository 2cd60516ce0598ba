"""Token-id files: documents as packed ids, in ascending order of their id.

A token table is a folder of Parquet files, one folder per ``segment``. Segments
follow each other in ascending ``doc_id``, as do the rows within a file. A row is
one document: ``n_tokens``, its ``words`` (Simple-8b, little-endian 64-bit),
``escapes`` (ids beyond 60 bits), ``blocks`` (ids before every 64th word, to
start decoding inside a long document) and ``checksum`` (crc32 of the ids as
little-endian unsigned 32-bit integers).
"""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquifer.llm.simple8b import COUNTS, pack, unpack
from aquifer.llm.texts import kept_in_worker, map_slices, slices, utf8
from aquifer.llm.units import PartEncoder
from aquifer.session import table_path, work_path

END_ID = 1
BLOCK_WORDS = 64
_ROW = "doc_id long, n_tokens long, words binary, escapes array<long>, blocks array<int>, checksum long"

# Kinds of bytes: white space, letters, digits, punctuation, apostrophe, parts of other characters.
_KIND = np.full(256, 5)
_KIND[:128] = [1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(128)]
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[ord("'")] = 4
# Borders that no token crosses, whatever stands around them. An apostrophe may
# belong to the letters after it ('s, 'll), and other characters may be of any kind.
_BORDER = np.zeros((6, 6), bool)
_BORDER[0, 1:] = True
for _left, _right in ((1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (2, 3), (2, 4), (3, 1), (3, 2), (4, 2)):
    _BORDER[_left, _right] = True


def write_token_files(documents: DataFrame, tokenizer_json: str, path: str) -> None:
    """Encode whole texts and write them as a token table at ``path``.

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose tokens never
    span white space, nor letters and digits or punctuation. Every document ends
    with END_ID, so a null or empty text has one id. Rows that repeat a ``doc_id``
    are all written, ordered by length and checksum; rows without an id come first.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(tokenizer_json)
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    segments = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("doc_id", [k / segments for k in range(1, segments)], 0.1 / segments)
    edges = F.array(*[F.lit(int(c)) for c in sorted(set(cuts))]) if cuts else F.array().cast("array<bigint>")
    segment = F.coalesce(F.size(F.filter(edges, lambda edge: edge < F.col("doc_id"))), F.lit(0))
    (
        map_slices(rows, lambda part: _encode(part, model), _ROW)
        .withColumn("segment", segment)
        .repartition(segments, "segment")
        .sortWithinPartitions("segment", "doc_id", "n_tokens", "checksum")
        .write.partitionBy("segment").option("compression", "none").parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token table: ``segment``, ``doc_id``, ``n_tokens`` and ``ids`` of every document."""
    table = spark.read.schema(f"{_ROW}, segment int").parquet(path)
    return table.mapInArrow(
        lambda batches: (_decode(part) for batch in batches for part in slices(batch, "words")), "segment int, doc_id long, n_tokens long, ids array<long>"
    )


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids begin in the whole sequence, and their crc32, read from the files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.
    """
    table = spark.read.schema(f"{_ROW}, segment int").parquet(path)
    decoded = table.mapInArrow(
        lambda batches: (_checksums(_decode(part)) for batch in batches for part in slices(batch, "words")),
        "segment int, doc_id long, n_tokens long, ids_crc32 long",
    )
    before = (Window.unboundedPreceding, -1)
    totals = table.groupBy("segment").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select(
        "segment", F.coalesce(F.sum("total").over(Window.orderBy("segment").rowsBetween(*before)), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("segment").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(*before)
    local = decoded.withColumn("local", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    # One row per segment, whose number is a setting.
    return local.join(F.broadcast(offsets), "segment").select(
        "doc_id", (F.col("offset") + F.col("local")).alias("start"), "n_tokens", "ids_crc32"
    )


@kept_in_worker
def _encoder(tokenizer_json: str) -> tuple[PartEncoder, list[str]]:
    """This worker's encoder, and the strings that stand for single tokens anywhere in a text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    batch = getattr(tokenizer, "encode_batch_fast", tokenizer.encode_batch)
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return PartEncoder(lambda parts: [e.ids for e in batch(parts, add_special_tokens=False)]), added


def _encode(part: pa.RecordBatch, model: Broadcast) -> pa.RecordBatch:
    encoder, added = _encoder(model.value)
    texts = pc.fill_null(part.column("text"), "")
    data, bounds = utf8(texts)
    kinds = _KIND[data]
    opens = _BORDER[np.concatenate([[0], kinds[:-1]]), kinds] if len(data) else np.empty(0, bool)
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    opens[heads] = kinds[heads] > 0
    whole = np.zeros(len(texts), bool)
    for token in added:
        whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(whole):
        opens[bounds[row] : bounds[row + 1]] = False
        opens[bounds[row]] = True
    starts = np.flatnonzero(opens)
    closes = np.flatnonzero((kinds == 0) & (np.concatenate([[0], kinds[:-1]]) > 0)) if len(data) else starts
    ends = _ends(starts, closes, bounds, whole)
    ids, sizes = encoder.ids(data, starts, ends)
    edges = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, bounds)]
    ids = np.insert(ids, edges[1:], END_ID)
    edges = edges + np.arange(len(edges))
    words, word_bounds, escapes = pack(ids, edges)
    before = np.concatenate([[0], np.cumsum(COUNTS[(words >> np.uint64(60)).astype(np.int64)])])
    escaped = np.searchsorted(np.flatnonzero(words >> np.uint64(60) == len(COUNTS) - 1), word_bounds)
    little = ids.astype("<u4")
    rows = list(zip(word_bounds.tolist(), word_bounds[1:].tolist()))
    return pa.record_batch({
        "doc_id": part.column("doc_id"),
        "n_tokens": np.diff(edges),
        "words": pa.array([words[a:b].astype("<u8").tobytes() for a, b in rows], pa.binary()),
        "escapes": pa.array([escapes[a:b].astype(np.int64) for a, b in zip(escaped, escaped[1:])], pa.list_(pa.int64())),
        "blocks": pa.array([before[a:b:BLOCK_WORDS] - before[a] for a, b in rows], pa.list_(pa.int32())),
        "checksum": np.array([zlib.crc32(little[a:b]) for a, b in zip(edges, edges[1:])], np.int64),
    })


def _ends(starts: np.ndarray, closes: np.ndarray, bounds: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """A part ends at the next part, white space or text; a text taken whole ends with the text."""
    following = np.append(starts[1:], bounds[-1])
    text_end = bounds[1:][np.searchsorted(bounds, starts, side="right") - 1]
    space = np.append(closes, bounds[-1])[np.searchsorted(closes, starts, side="right")]
    taken = whole[np.searchsorted(bounds, starts, side="right") - 1]
    return np.where(taken, text_end, np.minimum(np.minimum(following, text_end), space))


def _decode(batch: pa.RecordBatch) -> pa.RecordBatch:
    sizes = batch.column("n_tokens").to_numpy()
    packed = batch.column("words")
    data, offsets = utf8(packed)
    escapes = batch.column("escapes").flatten().to_numpy().view(np.uint64)
    ids = unpack(np.frombuffer(data.tobytes(), "<u8"), offsets // 8, sizes, escapes).view(np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(ids))
    return pa.record_batch(
        [batch.column("segment"), batch.column("doc_id"), batch.column("n_tokens"), lists],
        names=["segment", "doc_id", "n_tokens", "ids"],
    )


def _checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
    lists = batch.column("ids")
    ids, edges = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
    crc = np.array([zlib.crc32(ids[a:b]) for a, b in zip(edges, edges[1:])], np.int64)
    return pa.record_batch([*batch.columns[:3], pa.array(crc)], names=["segment", "doc_id", "n_tokens", "ids_crc32"])


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the table ``documents`` as token files and return each document's place in them.

    The folder of tokenizer files defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = work_path(spark, tables_dir, "tokens", uuid.uuid4().hex)
    write_token_files(spark.read.parquet(table_path(tables_dir, "documents")), tokenizer_json, path)
    return token_positions(spark, path)
