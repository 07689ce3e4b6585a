"""Seeded, partition-independent randomness.

A row's random number is derived from its key and a seed, never from task order,
so samples, folds and synthetic rows are the same on every run and however the
data is split. The first 15 hex digits of an md5 digest give a 60-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_SPAN = float(1 << HASH_BITS)


def seeded_hash(seed: int | str, *cols: Column | str) -> Column:
    """A 60-bit non-negative integer from ``seed`` and the values of ``cols``."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                                             F.lit("\u0000")) for c in cols]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def seeded_uniform(seed: int | str, *cols: Column | str) -> Column:
    """A number in [0, 1) from ``seed`` and the values of ``cols``."""
    return seeded_hash(seed, *cols).cast("double") / F.lit(HASH_SPAN)
