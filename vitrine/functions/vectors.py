"""Dense vector expressions over ``array<float|double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Norms at or below this are treated as zero: the vector is left as it is.
ZERO_NORM = 1e-9


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def l2_norm(col: Column | str) -> Column:
    """Euclidean length, accumulated in double."""
    return F.sqrt(F.aggregate(_c(col), F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def to_double(col: Column | str) -> Column:
    return F.transform(_c(col), lambda x: x.cast("double"))


def unit(col: Column | str, norm: Column | None = None) -> Column:
    """Divide by the L2 norm when it exceeds ``ZERO_NORM``; else keep (zero) as is."""
    v = _c(col)
    n = l2_norm(v) if norm is None else norm
    return F.when(n > ZERO_NORM, F.transform(v, lambda x: x.cast("double") / n)) \
        .otherwise(to_double(v))
