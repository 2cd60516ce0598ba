"""Seeded randomness derived from key hashes.

``rand`` and ``randn`` depend on how rows fall into partitions. Drawing from a
hash of (seed, key) instead gives every row the same value on any cluster
layout, on a rerun and after a lost executor is recomputed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int | str, key: Column, stream: str = "") -> Column:
    """Uniform draw in (0, 1) from the first 32 bits of md5('seed[stream]:key')."""
    tag = f"{seed}{stream}:"
    digest = F.md5(F.concat(F.lit(tag), key.cast("string")))
    bits = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(2**32))


def standard_normal(seed: int | str, key: Column) -> Column:
    """Standard normal draw per key by the Box-Muller transform of two uniforms."""
    u1 = uniform(seed, key, "a")
    u2 = uniform(seed, key, "b")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def synthetic_gallons(seed: int | str, key: Column) -> Column:
    """Stand-in water use: 1000 x |N(0, 1)| rounded to 5 places before scaling.

    The result is a non-negative multiple of 0.01 with mean 1000*sqrt(2/pi)
    (about 797.9) and deviation 1000*sqrt(1 - 2/pi) (about 602.8).
    """
    return F.round(F.round(F.abs(standard_normal(seed, key)), 5) * F.lit(1000.0), 2)
