"""Stored product vectors: deduplication, normalization, taste vectors."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.vectors import l2_norm, unit


def one_vector_per_product(vectors: DataFrame) -> DataFrame:
    """Keep, per ``product_id``, the stored row with the lowest ``product_idx``.

    A grouped ``min_by`` aggregates partially before the shuffle.
    """
    rest = [c for c in vectors.columns if c != "product_id"]
    return (vectors.groupBy("product_id")
            .agg(F.min_by(F.struct(*rest), F.col("product_idx")).alias("_r"))
            .select("product_id", "_r.*").select(*vectors.columns))


def normalize_vectors(vectors: DataFrame, col: str = "vector", norm_col: str | None = "norm") -> DataFrame:
    """Scale ``col`` to unit length in double; zero vectors stay zero.

    The norm is computed once as its own column and reused by the division.
    """
    with_norm = vectors.withColumn("_norm", l2_norm(col))
    out = with_norm.withColumn(col, unit(col, F.col("_norm")))
    if norm_col:
        return out.withColumnRenamed("_norm", norm_col)
    return out.drop("_norm")


def attach_vectors(counts: DataFrame, vectors: DataFrame) -> DataFrame:
    """Inner-join window counts to the stored vector of each product.

    Products without a vector drop out; per product the lowest
    ``product_idx`` row is used. Vectors are returned unchanged.
    """
    vec = one_vector_per_product(vectors.select("product_id", "product_idx", "vector"))
    return counts.join(vec.select("product_id", "vector"), "product_id", "inner")


def unit_vectors_per_product(vectors: DataFrame) -> DataFrame:
    """Every stored product once (lowest ``product_idx``) with its unit vector."""
    items = one_vector_per_product(vectors.select("product_idx", "product_id", "vector"))
    return normalize_vectors(items, "vector", None).select("product_id", "vector")


def taste_vectors(attached: DataFrame, keys: tuple[str, ...] = ("user_id", "window_start", "window_end"),
                  weight: str = "view_count", normalized: bool = False, parts: int | None = None) -> DataFrame:
    """Count-weighted mean of the normalized vectors per key, then unit length.

    MLlib's ``Summarizer`` computes the weighted mean as one JVM aggregate, so
    no per-dimension explode is needed. Rows are dealt out by key first: most
    keys have few rows, and a partial sum is several times as large as a
    vector. Pass ``normalized=True`` when the attached vectors are unit vectors
    already; stored vectors are half as large to move. The result keeps the
    ``parts`` partitions that the rows are dealt to, if given.
    """
    dealt = attached.select(*keys, weight, "vector").repartition(*([parts] if parts else []), *keys)
    normed = dealt if normalized else normalize_vectors(dealt, "vector", None)
    summary = Summarizer.metrics("mean").summary(
        array_to_vector("vector"), F.col(weight).cast("double"))
    agg = (normed.groupBy(*keys)
           .agg(summary.alias("_s"), F.sum(weight).cast("long").alias("n_weighted"),
                F.count(F.lit(1)).alias("n_products")))
    mean = agg.withColumn("taste", vector_to_array("_s.mean", "float64")).drop("_s")
    return normalize_vectors(mean, "taste", None)
