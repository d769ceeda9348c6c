"""Seeded randomness that does not depend on partitioning.

``rand()`` draws depend on how rows are split into tasks, so a retried or repartitioned job
would change its samples.  Here a draw is a pure function of ``(seed, purpose, key)``: the
first 13 hex digits of ``md5('<seed>:<purpose>:<key>')`` read as a 52-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(1 << 52)


def hash52(seed: Column | int, purpose: str, *keys: Column | str) -> Column:
    """A 52-bit non-negative integer from the seed, a purpose label and key columns."""
    parts = [F.lit(seed).cast("string") if isinstance(seed, int) else seed.cast("string"), F.lit(purpose)]
    parts += [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")


def uniform(seed: Column | int, purpose: str, *keys: Column | str) -> Column:
    """A draw strictly inside (0, 1)."""
    return (hash52(seed, purpose, *keys).cast("double") + 0.5) / F.lit(_SCALE)


def uniform_between(low: float, high: float, seed: Column | int, purpose: str, *keys: Column | str) -> Column:
    """A draw strictly inside (low, high)."""
    return F.lit(low) + (F.lit(high) - F.lit(low)) * uniform(seed, purpose, *keys)
