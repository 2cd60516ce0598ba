"""Token ids of many texts through the ids of their distinct parts.

A tokenizer that never joins characters across certain borders gives a text the
ids of its parts, one after the other. Parts repeat, so each distinct part is
encoded once per worker and its ids are copied to every place it stands in.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from aquifer.llm.texts import hash_spans

#: Distinct parts that a worker remembers; beyond that it starts afresh.
MOST_PARTS = 700_000


class PartEncoder:
    """Encodes parts of texts and remembers the ids of each distinct part."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]) -> None:
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._first = np.empty(0, np.int64)
        self._size = np.empty(0, np.int64)
        self._pool, self._used = np.empty(1 << 16, np.int32), 0

    def ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in order, and the number of ids of each part."""
        if not len(starts):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        keys, example, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._keys) + len(keys) > MOST_PARTS:
            self._forget()
        known = self._find(keys)
        new = np.flatnonzero(known < 0)
        if len(new):
            content = data.tobytes()
            spans = zip(starts[example[new]].tolist(), ends[example[new]].tolist())
            self._add(keys[new], [content[a:b].decode("utf-8", "replace") for a, b in spans])
            known = self._find(keys)
        at = known[which]
        first, size = self._first[at], self._size[at]
        return self._pool[ranges(first, size)], size

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or -1."""
        if not len(self._keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, at, -1)

    def _add(self, keys: np.ndarray, parts: list[str]) -> None:
        encoded = self._encode(parts)
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter((i for part in encoded for i in part), np.int32, int(size.sum()))
        first = self._used + np.cumsum(size) - size
        self._used += len(ids)
        if self._used > len(self._pool):
            self._pool = np.concatenate([self._pool, np.empty(max(len(self._pool), len(ids)), np.int32)])
        self._pool[self._used - len(ids) : self._used] = ids
        order = np.argsort(both := np.concatenate([self._keys, keys]), kind="stable")
        self._keys = both[order]
        self._first = np.concatenate([self._first, first])[order]
        self._size = np.concatenate([self._size, size])[order]


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each range, one range after the other."""
    return np.repeat(first - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))
