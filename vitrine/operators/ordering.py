"""Order-dependent steps: gapless row indexes and per-group top-k ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on order buckets; the bucket-size table is broadcast, so it stays small.
MAX_BUCKETS = 65536


def hex_prefix_bucket(col: Column | str, n_chars: int = 3) -> Column:
    """Order-preserving bucket of a lower-case hex key: its first hex digits."""
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.substring(c, 1, n_chars), 16, 10).cast("long")


def numeric_bucket(df: DataFrame, col: str, n_buckets: int) -> Column:
    """Order-preserving bucket of a numeric key: equal-width ranges.

    Runs one small aggregate to find the key's range.
    """
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo = int(row["lo"] or 0)
    hi = int(row["hi"] or 0)
    width = max(1, -(-(hi - lo + 1) // max(1, min(n_buckets, MAX_BUCKETS))))
    return F.floor((F.col(col).cast("long") - F.lit(lo)) / F.lit(width)).cast("long")


def assign_row_index(df: DataFrame, order: Sequence[Column | str], bucket: Column,
                     index_col: str = "row_index") -> DataFrame:
    """Gapless 0-based index of every row in ``order``.

    ``order`` must be a total order (end it with a unique key) and ``bucket``
    must not decrease along it. Rows are numbered within their bucket by a
    window partitioned on the bucket, and each bucket is offset by the sizes
    of the buckets before it. This avoids the single-task window that a
    global ``row_number()`` needs, and is deterministic under task retries.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols)) - 1
    return (b.withColumn("_local", local)
            .join(F.broadcast(offsets), "_bucket")
            .withColumn(index_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def rank_hits(scored: DataFrame, by: Sequence[str], k: int | None,
              order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Best ``k`` rows per group in ``order`` with a 1-based ``rank``.

    ``row_number`` with a ``<= k`` filter lets Spark cut each group to k
    rows before the final sort (window group limit).
    """
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = scored.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col(rank_col) <= k)
    return ranked
