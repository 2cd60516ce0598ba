"""Hashes of words and word runs over whole batches of texts, computed on their UTF-8 bytes.

Texts arrive in Arrow batches. Each batch is cut into slices of a few megabytes,
so memory stays bounded whatever the length of a text, and a slice's words are
hashed together with a handful of numpy passes instead of a loop over words.
"""

from __future__ import annotations

import gc
import hashlib
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD = 0xD1342543DE82EF95
#: Bytes or words from which a sum of powers is no safe hash any more; the shortest known clash has 1,024.
_LONG = 256
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_ALNUM = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])

#: Separators between words: white space only, or all ASCII characters but letters and digits.
WHITE_SPACE = _WHITE
PUNCTUATION = ~_ALNUM
#: Values of bytes in a hash: each its own, or A-Z as a-z.
EXACT = np.arange(1, 257, dtype=np.uint64)
_FOLDED = np.array([(b + 32 if 65 <= b <= 90 else b) + 1 for b in range(256)], dtype=np.uint64)

#: What operators keep in this worker between tasks, by module.
_kept: dict[str, Callable] = {}


class Words(NamedTuple):
    """Words of a slice: hash, first byte and end of each, and each text's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def kept_in_worker(build: Callable) -> Callable:
    """Remember the last result of ``build`` until an operator of another module runs in this worker."""
    _kept[build.__module__] = remembered = lru_cache(maxsize=1)(build)
    return remembered


def make_room(module: str) -> None:
    """Give back the memory that operators of other modules keep.

    Spark hands a Python worker from job to job, so what a finished one
    remembers would take room from the next.
    """
    left = [kept for owner, kept in _kept.items() if owner != module and kept.cache_info().currsize]
    for kept in left:
        kept.cache_clear()
    if left:
        gc.collect()
        pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | object
) -> DataFrame:
    """Apply ``work`` to slices of ``df`` that hold a few megabytes of the column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room(work.__module__)
        for batch in batches:
            for part in slices(batch):
                yield work(part)

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch, cut where the column's content passes another SLICE_BYTES."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    part = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts (null: none), and where each text starts, with the end."""
    if not pa.types.is_binary(texts.type):
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0])
    content = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if size else np.empty(0, np.uint8)
    return content, bounds - bounds[0]


def hash_words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Hash every word of the texts laid end to end in ``data``; A-Z count as a-z."""
    inside = _look_up(~separators, data)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(hash_spans(data, starts, ends, _FOLDED), starts, ends, np.searchsorted(starts, bounds))


def _look_up(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The entry of each byte in a table of 256 one-byte entries."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = EXACT) -> np.ndarray:
    """Hash the bytes of each span; ``values`` gives each byte's value."""
    power, inverse = _powers(1 << max(int(len(data)).bit_length(), 20))
    total = np.zeros(len(data) + 1, np.uint64)
    # Values are 1 to 256, so one less fits into a byte.
    terms = np.multiply(_look_up((values - np.uint64(1)).astype(np.uint8), data), power[: len(data)], out=total[1:], dtype=np.uint64)
    terms += power[: len(data)]
    np.cumsum(terms, out=terms)
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    return _rehash_long(hashes, starts, ends, lambda a, b: values[data[a:b]].astype(np.uint8))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and each text's range of runs.

    A text with fewer words has one run, all its words; a text without words has none.
    """
    hashes, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    firsts = np.arange(out_bounds[-1]) - np.repeat(out_bounds[:-1] - bounds[:-1], runs)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        total *= np.uint64(_WORD)
        total += padded[k : k + len(hashes)]
    total = total[firsts]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first, last = bounds[short], bounds[short + 1]
        filled = np.zeros(len(short), np.uint64)
        for k in range(size):
            filled = filled * np.uint64(_WORD) + np.where(first + k < last, padded[first + k], np.uint64(k + 1))
        total[out_bounds[short]] = filled
    return mix(total), out_bounds


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each run of consecutive word hashes, in their order."""
    power, inverse = _powers(1 << max(int(len(hashes)).bit_length(), 20))
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[: len(hashes)], out=total[1:])
    runs = mix((total[ends] - total[starts]) * inverse[np.minimum(starts, len(inverse) - 1)] + (ends - starts).astype(np.uint64))
    return _rehash_long(runs, starts, ends, lambda a, b: hashes[a:b])


def _rehash_long(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, content: Callable[[int, int], np.ndarray]) -> np.ndarray:
    """Hash long spans by their content instead: sums of powers modulo 2^64 are equal for some of them."""
    for k in np.flatnonzero(ends - starts > _LONG):
        hashes[k] = int.from_bytes(hashlib.blake2b(content(starts[k], ends[k]).tobytes(), digest_size=8).digest(), "little")
    return hashes


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base modulo 2^64, and of its inverse."""
    inverse = pow(_BASE, -1, 1 << 64)

    def series(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    return series(_BASE), series(inverse)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
