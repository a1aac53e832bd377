"""Seeded, repeatable pseudo-random draws from row content.

A draw is a 64-bit hash of the seed and the row's columns, so it does not
depend on partitioning, task order or retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols: Column) -> Column:
    """A repeatable 64-bit hash of the seed and the columns."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def seeded_index(seed: int, n: Column, *cols: Column) -> Column:
    """A repeatable draw in [0, n) (n > 0)."""
    return F.pmod(seeded_hash(seed, *cols), n)
