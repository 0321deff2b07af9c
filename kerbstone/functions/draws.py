"""Deterministic random values derived from a seed and row keys, independent of partitioning and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def draw(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Hash the key columns to a uniform 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)


def seeded_uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Hash the key columns to a uniform double in [0, 1)."""
    return F.shiftrightunsigned(draw(seed, salt, *key_cols), 11) / float(1 << 53)
