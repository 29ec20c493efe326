"""Offline retrieval jobs over stored product vectors (``product_vectors``)."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import is_blank
from vitrine.operators import evaluation as V
from vitrine.operators.catalog import drop_empty_text, product_text
from vitrine.operators.search import exact_top_k
from vitrine.operators.vectors import normalize_vectors as normalize
from vitrine.plans.catalog import serving_catalog
from vitrine.plans.sql_fragments import ITEMS_CTE, split_cte
from vitrine.sources.tables import read_table
from vitrine.sources.versions import current_version, publish


def vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_vectors")


def items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.evaluation_items(vectors(spark, tables_dir))


def normalize_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize(vectors(spark, tables_dir).select("product_idx", "product_id", "vector")) \
        .select("product_idx", "product_id", "norm", "vector")


def split(spark: SparkSession, tables_dir: str, test_size: float = 0.2,
          n_queries: int | None = 1000, seed: int = 42) -> DataFrame:
    return V.split_train_test(items(spark, tables_dir), test_size, n_queries, seed)


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split(spark, tables_dir).select("product_idx", "product_id", "split", "idx")


def exact_neighbours(spark: SparkSession, tables_dir: str, k: int = V.GROUND_TRUTH_DEPTH) -> DataFrame:
    queries, train = V.split_sides(split(spark, tables_dir))
    return V.exact_neighbours(queries, train, k)


def ground_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.ground_truth(exact_neighbours(spark, tables_dir, V.GROUND_TRUTH_DEPTH))


def ground_truth_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.ground_truth_stats(exact_neighbours(spark, tables_dir, V.GROUND_TRUTH_DEPTH))


def build_eval_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write products, train and query sets, vectors, ground truth and the manifest.

    Later stages read these artifacts with ``load_eval_dataset``.
    """
    from vitrine.session import new_run_dir
    out = out_dir or new_run_dir(spark, "eval-dataset")
    sp = split(spark, tables_dir)
    sp.write.mode("overwrite").parquet(f"{out}/products")
    sp = spark.read.parquet(f"{out}/products")
    queries, train = V.split_sides(sp)
    train.select("train_index", "product_idx", "product_id", "brand").write.mode("overwrite") \
        .parquet(f"{out}/train_products")
    queries.select("query_index", "product_idx", "product_id", "brand").write.mode("overwrite") \
        .parquet(f"{out}/query_products")
    sp.select("product_idx", "product_id", "split", "idx", "vector").write.mode("overwrite") \
        .parquet(f"{out}/vectors")
    hits = V.exact_neighbours(queries, train, V.GROUND_TRUTH_DEPTH)
    V.ground_truth(hits).write.mode("overwrite").parquet(f"{out}/ground_truth")
    V.dataset_manifest(sp).write.mode("overwrite").parquet(f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest")


def load_eval_dataset(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The artifacts written by ``build_eval_dataset``."""
    names = ("products", "train_products", "query_products", "vectors", "ground_truth", "manifest")
    return {n: spark.read.parquet(f"{path}/{n}") for n in names}


def similar_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per product, its ``k`` best products by inner product (itself included)."""
    it = items(spark, tables_dir).select("product_id", "vector")
    hits = exact_top_k(it, it.select(F.col("product_id").alias("neighbour_id"), "vector"), k,
                       q_id="product_id", i_id="neighbour_id", q_cols=["product_id"],
                       i_cols=["neighbour_id"], tie=[F.col("neighbour_id")])
    return hits.select("product_id", F.col("rank").cast("int"), "neighbour_id", "score")


def _train_index(spark: SparkSession, tables_dir: str, nlist: int):
    from vitrine.operators import index as X
    queries, train = V.split_sides(split(spark, tables_dir))
    train = train.checkpoint(eager=True)
    centroids = X.fit_centroids(spark, train, nlist)
    indexed = X.assign_cells(spark, train, centroids).checkpoint(eager=True)
    return queries, indexed, centroids


def cluster_vectors(spark: SparkSession, tables_dir: str, nlist: int = 128) -> DataFrame:
    """Index cells over all products: cell_id, unit centroid, items per cell."""
    from vitrine.operators import index as X
    it = items(spark, tables_dir).checkpoint(eager=True)
    centroids = X.fit_centroids(spark, it, nlist)
    sizes = X.cell_sizes(X.assign_cells(spark, it, centroids), centroids.shape[0])
    return X.centroid_table(spark, centroids).join(sizes, "cell_id").select("cell_id", "centroid", "n_items")


def build_vector_index(spark: SparkSession, tables_dir: str, nlist: int = 128,
                       out_dir: str | None = None) -> DataFrame:
    """Every product with its unit vector and cell, written as the index.

    The vectors (partitioned by cell) and the centroids go to a new folder
    below ``out_dir`` and replace the previous index in one step. The files
    keep vectors in double precision for ``load_vector_index``.
    """
    from vitrine.operators import index as X
    from vitrine.plans.catalog import output_dir
    out = output_dir(spark, out_dir, "vector-index")
    number, _ = current_version(spark, out)
    folders = {name: f"{out}/{name}-{uuid.uuid4().hex}" for name in ("vectors", "centroids")}
    it = items(spark, tables_dir).checkpoint(eager=True)
    centroids = X.fit_centroids(spark, it, nlist)
    indexed = X.assign_cells(spark, it, centroids).select(
        "product_idx", "product_id", "brand", "vector", F.col("cell_id").cast("int"))
    indexed.write.partitionBy("cell_id").parquet(folders["vectors"])
    X.centroid_table(spark, centroids).write.parquet(folders["centroids"])
    publish(spark, out, number + 1, folders)
    return spark.read.parquet(folders["vectors"]).select(*indexed.columns).withColumn(
        "vector", F.col("vector").cast("array<float>"))


def load_vector_index(spark: SparkSession, path: str) -> tuple[DataFrame, np.ndarray]:
    """Items with their cells, and the centroid matrix (one row per cell), as ``build_vector_index`` wrote them.

    Fails if there is no index at ``path``.
    """
    number, folders = current_version(spark, path)
    if not number:
        raise FileNotFoundError(f"no index at {path}")
    cells = spark.read.parquet(folders["centroids"]).orderBy("cell_id").collect()
    return spark.read.parquet(folders["vectors"]), np.array([c["centroid"] for c in cells], dtype=np.float64)


def approx_neighbours(spark: SparkSession, tables_dir: str, k: int = 50, nprobe: int = 16,
                      nlist: int = 128) -> DataFrame:
    """Top ``k`` train items per query from its ``nprobe`` closest cells."""
    from vitrine.operators import index as X
    queries, indexed, centroids = _train_index(spark, tables_dir, nlist)
    hits = X.approx_neighbours(spark, queries, indexed, centroids, k, nprobe)
    return hits.select("query_index", F.col("rank").cast("int"), "train_index", "product_id",
                       "brand", "score")


def index_recall(spark: SparkSession, tables_dir: str, k: int = 50, nlist: int = 128) -> DataFrame:
    """Share of the exact top ``k`` the index finds, per nprobe."""
    from vitrine.operators import index as X
    queries, indexed, centroids = _train_index(spark, tables_dir, nlist)
    exact = V.exact_neighbours(queries, indexed, k)
    return X.index_recall(spark, queries, indexed, centroids, exact, k)


def catalog_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog products with non-empty descriptive text."""
    return drop_empty_text(product_text(serving_catalog(spark, tables_dir)))


def embed_text(spark: SparkSession, tables_dir: str, encoder_factory=None) -> DataFrame:
    """Product text embedded into 384-dimension unit vectors."""
    from vitrine.operators.embedding import embed_text as embed
    texts = catalog_texts(spark, tables_dir).select("train_id", "asin", "text_content")
    return embed(texts, "text_content", "vector", encoder_factory).select(
        "train_id", "asin", "text_content", "vector")


def search_by_text(spark: SparkSession, tables_dir: str, k: int = 10, nprobe: int = 16,
                   nlist: int = 128) -> DataFrame:
    """Free-text search: the ``k`` products nearest each text that was searched for or is a title."""
    from vitrine.operators import index as X
    from vitrine.operators.word_vectors import encode_texts, fit_word_vectors
    catalog = serving_catalog(spark, tables_dir, True)
    texts = drop_empty_text(product_text(catalog)).select("train_id", "asin", "text_content")
    model = fit_word_vectors(texts)
    items = encode_texts(texts, model).drop("text_content").checkpoint(eager=True)
    searched = read_table(spark, tables_dir, "api_requests").filter("endpoint = 'search'").select("arg")
    queries = catalog.select(F.col("title").alias("query_text")).union(searched).filter(~is_blank("query_text")).distinct()
    centroids = X.fit_centroids(spark, items, nlist)
    hits = X.approx_neighbours(spark, encode_texts(queries, model, "query_text"), X.assign_cells(spark, items, centroids),
                               centroids, k, nprobe, q_id="query_text", i_id="train_id", i_cols=("train_id", "asin"))
    return hits.select("query_text", F.col("rank").cast("int"), "train_id", "asin", "score")


def evaluate_retrieval(spark: SparkSession, tables_dir: str, nlist: int = 128, nprobe: int = 16,
                       encoder_factory=None, out_path: str | None = None) -> DataFrame:
    """Offline run: embed product text, split, exact truth, IVF index, search, metrics."""
    from vitrine.operators.embedding import embed_text as embed
    texts = catalog_texts(spark, tables_dir).select(
        F.col("train_id").alias("product_idx"), F.col("asin").alias("product_id"),
        F.lit("").alias("brand"), "text_content")
    emb = embed(texts, "text_content", "vector", encoder_factory).drop("text_content") \
        .checkpoint(eager=True)
    queries, train = V.split_sides(V.split_train_test(emb).checkpoint(eager=True))
    truth = V.ground_truth(V.exact_neighbours(queries, train, V.GROUND_TRUTH_DEPTH)).checkpoint(eager=True)
    return _score_index(spark, queries, train, truth, nlist, nprobe, out_path)


def evaluate_saved_dataset(spark: SparkSession, tables_dir: str, dataset_dir: str | None = None, nlist: int = 128,
                           nprobe: int = 16, out_path: str | None = None) -> DataFrame:
    """Score the index on the evaluation data that ``build_eval_dataset`` saved at ``dataset_dir``.

    Nothing is split or searched exactly again, so indexes can be compared on
    the same data. A missing part of it is an error. Without ``dataset_dir``
    the data is built first.
    """
    if dataset_dir is None:
        from vitrine.session import new_run_dir
        dataset_dir = new_run_dir(spark, "eval-dataset")
        build_eval_dataset(spark, tables_dir, dataset_dir)
    data = load_eval_dataset(spark, dataset_dir)
    queries, train = V.split_sides(data["vectors"])
    return _score_index(spark, queries, train, data["ground_truth"], nlist, nprobe, out_path)


def _score_index(spark: SparkSession, queries: DataFrame, train: DataFrame, truth: DataFrame, nlist: int, nprobe: int,
                 out_path: str | None) -> DataFrame:
    """Index ``train``, search it for ``queries`` and score the hits against ``truth``; optionally save the report."""
    from vitrine.operators import index as X
    centroids = X.fit_centroids(spark, train, nlist)
    indexed = X.assign_cells(spark, train, centroids).checkpoint(eager=True)
    hits = X.approx_neighbours(spark, queries, indexed, centroids, V.GROUND_TRUTH_DEPTH, nprobe,
                               i_cols=("train_index",)) \
        .select("query_index", F.col("rank").cast("int"), "train_index", "score").checkpoint(eager=True)
    report = V.evaluation_report(queries.select("query_index"), hits, truth, train.count())
    if out_path:
        report.write.mode("overwrite").parquet(out_path)
    return report


# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
_EXACT_CTE = f"""
{ITEMS_CTE}, {split_cte()},
exact AS (
  SELECT * FROM (
    SELECT q.query_index, tr.train_index, tr.product_id,
           round(list_inner_product(q.vector, tr.vector), 6) AS score,
           row_number() OVER (PARTITION BY q.query_index
                              ORDER BY round(list_inner_product(q.vector, tr.vector), 6) DESC,
                                       tr.train_index) AS rank
    FROM q, tr)
  WHERE rank <= 50
)"""

NORMALIZE_VECTORS_SQL = """
SELECT product_idx, product_id, nrm AS norm,
       CASE WHEN nrm > 1e-9 THEN list_transform(v, lambda x: x / nrm) ELSE v END AS vector
FROM (SELECT *, vector::DOUBLE[] AS v, sqrt(list_sum(list_transform(vector::DOUBLE[], lambda x: x * x))) AS nrm
      FROM product_vectors)"""

SPLIT_TRAIN_TEST_SQL = f"WITH {ITEMS_CTE}, {split_cte()} SELECT product_idx, product_id, split, idx FROM split"

EXACT_NEIGHBOURS_SQL = f"""
WITH {_EXACT_CTE}
SELECT query_index, rank::INTEGER AS rank, train_index, product_id, score FROM exact"""

GROUND_TRUTH_SQL = f"""
WITH {_EXACT_CTE}
SELECT query_index, list(train_index ORDER BY rank) AS ground_truth_ids, count(*)::INTEGER AS n_gt_items
FROM exact GROUP BY query_index HAVING count(*) >= 2"""

GROUND_TRUTH_STATS_SQL = f"""
WITH {_EXACT_CTE},
per_q AS (SELECT query_index, count(*) AS n, avg(score) AS m FROM exact GROUP BY query_index)
SELECT count(*) FILTER (WHERE n >= 2) AS n_valid_queries,
       coalesce(avg(n) FILTER (WHERE n >= 2), 0.0)::DOUBLE AS mean_gt_items,
       coalesce(avg(m), 0.0)::DOUBLE AS mean_similarity
FROM per_q"""

BUILD_EVAL_DATASET_SQL = f"""
WITH {ITEMS_CTE}, {split_cte()}
SELECT count(*) AS n_products, count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'query') AS n_queries, max(len(vector))::INTEGER AS dim,
       '{V.MODEL_NAME}' AS model
FROM split"""

SIMILAR_PRODUCTS_SQL = f"""
WITH {ITEMS_CTE}
SELECT product_id, rank::INTEGER AS rank, neighbour_id, score FROM (
  SELECT a.product_id, b.product_id AS neighbour_id, round(list_inner_product(a.vector, b.vector), 6) AS score,
         row_number() OVER (PARTITION BY a.product_id
                            ORDER BY round(list_inner_product(a.vector, b.vector), 6) DESC, b.product_id) AS rank
  FROM items a, items b)
WHERE rank <= 10"""
