"""Portable hashes: MD5 based, so other engines can reproduce them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed: int | str, col: Column | str) -> Column:
    """Lower-case hex MD5 of ``seed:value``; a seeded, uniform sort key."""
    c = F.col(col) if isinstance(col, str) else col
    return F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))


def md5_u32(col: Column | str) -> Column:
    """First 8 hex digits of the MD5 of the text, as an unsigned number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.substring(F.md5(c.cast("string")), 1, 8), 16, 10).cast("long")


def hash_bucket(col: Column | str, n_buckets: int | Column) -> Column:
    """Spread rows over ``n_buckets`` blocks by a 64-bit hash of the key."""
    c = F.col(col) if isinstance(col, str) else col
    n = n_buckets if isinstance(n_buckets, Column) else F.lit(int(n_buckets))
    return F.pmod(F.xxhash64(c), n).cast("int")
