"""Simple-8b coding of non-negative integers: varying counts of values in 64-bit words.

The top four bits of a word select how many values share its other 60 bits. A
value beyond 60 bits is an escape: its word is empty and the value stands in a side
list, in order. All words of a batch are decoded together, one selector at a time.
"""

from __future__ import annotations

import numpy as np

#: Values in a word, by selector; each takes 60 // count bits. The last selector is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1], np.int64)
ESCAPE = len(COUNTS) - 1
_SHIFT = np.uint64(60)


def pack(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack the values of each list between ``bounds``; no word is shared by two lists.

    Returns the words, each list's range of words, and the escaped values.
    """
    values = values.astype(np.uint64)
    total = len(values)
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(total)
    left = np.minimum(room, 255).astype(np.uint8)
    bits = np.maximum(np.frexp(values.astype(np.float64))[1], 1).astype(np.uint8)
    selector = np.where(bits > 60, ESCAPE, ESCAPE - 1).astype(np.uint8)
    widest, count = bits.copy(), 1
    for option in range(ESCAPE - 2, -1, -1):
        while count < COUNTS[option]:
            near = widest[: max(total - count, 0)]
            np.maximum(near, bits[count:] * (left[: len(near)] > count), out=near)
            count += 1
        fits = (widest <= 60 // count) & (left > count // 2)
        if not fits.any():
            break
        selector[fits] = option
    follow = (np.arange(total) + np.minimum(COUNTS[selector], room)).tolist()
    heads, at = [], 0
    while at < total:
        heads.append(at)
        at = follow[at]
    heads = np.array(heads, np.int64)
    chosen = selector[heads]
    words = chosen.astype(np.uint64) << _SHIFT
    for option in np.unique(chosen):
        mine = np.flatnonzero(chosen == option)
        if option == ESCAPE:
            continue
        for k in range(COUNTS[option]):
            there = mine[room[heads[mine]] > k]
            words[there] |= values[heads[there] + k] << np.uint64(k * (60 // COUNTS[option]))
    return words, np.searchsorted(heads, bounds), values[heads[chosen == ESCAPE]]


def unpack(words: np.ndarray, word_bounds: np.ndarray, sizes: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Values of the lists whose words lie between ``word_bounds`` and that hold ``sizes`` values."""
    selector = (words >> _SHIFT).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(COUNTS[selector])])
    offset = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), np.diff(word_bounds))
    first = before[:-1] - before[word_bounds[owner]] + offset[owner]
    last = (offset + sizes)[owner]
    values = np.zeros(int(sizes.sum()), np.uint64)
    for option in np.unique(selector):
        mine = np.flatnonzero(selector == option)
        if option == ESCAPE:
            values[first[mine]] = escapes
            continue
        bits = 60 // COUNTS[option]
        for k in range(COUNTS[option]):
            there = mine[first[mine] + k < last[mine]]
            values[first[there] + k] = words[there] >> np.uint64(k * bits) & np.uint64((1 << int(bits)) - 1)
    return values
