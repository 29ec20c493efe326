"""A vector index of product texts that follows the catalog.

The index is a table in parts, one per cell. A cell's part holds its products
and its centre, a row without ``product_id``, so both change together. The
encoder is saved beside it: what was embedded before stays comparable.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.index import DEFAULT_NLIST, assign_cells, fit_centroids
from vitrine.operators.word_vectors import encode_texts, fit_word_vectors, load_word_vectors, save_word_vectors
from vitrine.session import staged
from vitrine.sources.versions import read_parts, replace_parts

SCHEMA = "product_id string, digest string, vector array<float>, cell_id int"
MAX_CELL_ROWS = 16_384  # larger cells are split in two


def _centres(spark: SparkSession, centroids: np.ndarray, cells: list[int]) -> DataFrame:
    return spark.createDataFrame([(None, None, c.tolist(), i) for i, c in zip(cells, centroids, strict=True)], SCHEMA)


def _embed(texts: DataFrame, path: str) -> DataFrame:
    """``product_id``, ``digest`` of the text, and ``vector``."""
    return encode_texts(texts, load_word_vectors(texts.sparkSession, f"{path}/encoder")).select("product_id", "digest", "vector")


def _digest(texts: DataFrame) -> DataFrame:
    return texts.select("product_id", "text_content", F.sha2("text_content", 256).alias("digest"))


def build_index(texts: DataFrame, path: str, nlist: int = DEFAULT_NLIST) -> None:
    """Learn an encoder and cells from ``texts`` (``product_id``, ``text_content``) and save the index of them at ``path``."""
    spark = texts.sparkSession
    save_word_vectors(spark, fit_word_vectors(texts), f"{path}/encoder")
    items = staged(_embed(_digest(texts), path), "index-items")
    centroids = fit_centroids(spark, items, nlist).astype(np.float32)
    cells = assign_cells(spark, items, centroids).union(_centres(spark, centroids, list(range(len(centroids)))))
    replace_parts(cells, f"{path}/cells", "cell_id")


def load_index(spark: SparkSession, path: str) -> tuple[DataFrame, np.ndarray]:
    """Products with vector and cell, and the centres by cell, of the newest version; fails if there is none."""
    rows = read_parts(spark, f"{path}/cells", SCHEMA)
    centres = rows.filter("product_id is null").orderBy("cell_id").select("vector").collect()
    return rows.filter("product_id is not null"), np.array([c["vector"] for c in centres], np.float32)


def _split_large(cells: DataFrame, n_cells: int, max_rows: int) -> DataFrame:
    """Split cells until none has more than ``max_rows`` products, but for products of one direction."""
    spark, whole = cells.sparkSession, set()
    while True:
        sizes = cells.filter("product_id is not null").groupBy("cell_id").count().filter(F.col("count") > max_rows)
        large = sorted(r["cell_id"] for r in sizes.collect() if r["cell_id"] not in whole)
        if not large:
            return cells
        for cell in large:
            items = cells.filter((F.col("cell_id") == cell) & F.col("product_id").isNotNull())
            halves = fit_centroids(spark, items, 2).astype(np.float32)
            placed = staged(assign_cells(spark, items, halves), "index-halves")
            if placed.select("cell_id").distinct().count() < 2:
                whole.add(cell)
                continue
            new = F.when(F.col("cell_id") == 1, n_cells).otherwise(cell).cast("int")
            cells = staged(cells.filter(F.col("cell_id") != cell).union(placed.withColumn("cell_id", new)).union(
                _centres(spark, halves, [cell, n_cells])), "index-cells")
            n_cells += 1


def update_index(texts: DataFrame, path: str, max_cell_rows: int = MAX_CELL_ROWS) -> DataFrame:
    """Bring the index at ``path`` up to date with ``texts``, the catalog as it is now.

    Only products that are new or whose text differs are embedded, and only
    cells that gain or lose a product are written. Returns ``product_id``,
    ``action`` (add, replace or keep), ``vector`` and ``cell_id`` of every
    product. Running it again changes nothing.
    """
    spark = texts.sparkSession
    items, centres = load_index(spark, path)
    saved = items.select("product_id", F.col("digest").alias("_before"), F.col("cell_id").alias("_cell"))
    action = (F.when(F.col("digest").isNull(), "delete").when(F.col("_before").isNull(), "add")
              .when(F.col("digest") != F.col("_before"), "replace").otherwise("keep"))
    actions = staged(_digest(texts).join(saved, "product_id", "full").withColumn("action", action), "index-actions")
    changed = actions.filter("action <> 'keep'")
    fresh = staged(assign_cells(spark, _embed(changed.filter("action <> 'delete'"), path), centres), "index-fresh")
    touched = {str(r[0]) for r in changed.select("_cell").union(fresh.select("cell_id")).distinct().collect() if r[0] is not None}
    if touched:
        kept = read_parts(spark, f"{path}/cells", SCHEMA, touched).join(changed.select("product_id"), "product_id", "left_anti")
        cells = _split_large(staged(kept.unionByName(fresh), "index-cells"), len(centres), max_cell_rows)
        replace_parts(cells, f"{path}/cells", "cell_id", touched)
    return load_index(spark, path)[0].join(actions.select("product_id", "action"), "product_id").select(
        "product_id", "action", "vector", "cell_id")
