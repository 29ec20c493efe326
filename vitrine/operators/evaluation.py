"""Offline retrieval evaluation: split, exact ground truth, ranking metrics.

Items are stored vectors, one per product. A seeded MD5 order splits them
into train items, query items and unused items. Exact search of queries
over train items gives the ground truth; any search result (hits) is then
scored against it with precision, recall, NDCG, hit rate, MRR, coverage
and mean similarity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.hashing import seeded_md5
from vitrine.operators.ordering import assign_row_index, hex_prefix_bucket
from vitrine.operators.search import exact_top_k
from vitrine.operators.vectors import normalize_vectors, one_vector_per_product

DEFAULT_KS = (5, 10, 20, 50)
GROUND_TRUTH_DEPTH = 50
MODEL_NAME = "all-MiniLM-L6-v2"


def evaluation_items(vectors: DataFrame) -> DataFrame:
    """One normalized vector per product (lowest ``product_idx``)."""
    items = one_vector_per_product(vectors.select("product_idx", "product_id", "brand", "vector"))
    return normalize_vectors(items, "vector", None)


def split_train_test(items: DataFrame, test_size: float = 0.2, n_queries: int | None = 1000,
                     seed: int = 42, id_col: str = "product_id", tie_col: str = "product_idx") -> DataFrame:
    """Add ``split`` (train, query, unused) and ``idx`` (train or query index).

    Items are ordered by MD5 of ``seed:id``; the first ceil(n * test_size)
    are test rows, of which the first ``n_queries`` are queries (0 or None:
    all). Sizes are exact, unlike ``randomSplit``.
    """
    key = seeded_md5(seed, id_col)
    keyed = items.withColumn("_key", key)
    pos = assign_row_index(keyed, ["_key", tie_col], hex_prefix_bucket("_key", 3), "_pos")
    n = items.count()
    frac = Fraction(str(test_size))
    n_test = math.ceil(n * frac)
    n_query = n_test if not n_queries else min(n_test, int(n_queries))
    p = F.col("_pos")
    return (pos.withColumn("split", F.when(p < n_query, "query").when(p < n_test, "unused")
                           .otherwise("train"))
            .withColumn("idx", F.when(p < n_query, p).when(p >= n_test, p - F.lit(n_test))
                        .cast("long"))
            .drop("_key", "_pos"))


def split_sides(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(queries with ``query_index``, train items with ``train_index``)."""
    queries = split.filter(F.col("split") == "query").withColumnRenamed("idx", "query_index")
    train = split.filter(F.col("split") == "train").withColumnRenamed("idx", "train_index")
    return queries.drop("split"), train.drop("split")


def exact_neighbours(queries: DataFrame, train: DataFrame, k: int = GROUND_TRUTH_DEPTH,
                     n_queries: int | None = None,
                     item_cols: Sequence[str] = ("train_index", "product_id")) -> DataFrame:
    """Best ``k`` train items per query by inner product, ties by ``train_index``."""
    hits = exact_top_k(queries, train, k, q_id="query_index", i_id="train_index",
                       q_cols=["query_index"], i_cols=list(item_cols),
                       tie=[F.col("train_index")], n_queries=n_queries)
    return hits.select("query_index", F.col("rank").cast("int"), *item_cols, "score")


def ground_truth(hits: DataFrame, min_items: int = 2) -> DataFrame:
    """Ordered id list per query; lists shorter than ``min_items`` are dropped."""
    per_q = hits.groupBy("query_index").agg(
        F.array_sort(F.collect_list(F.struct("rank", "train_index"))).alias("_l"))
    return (per_q.select("query_index",
                         F.transform("_l", lambda x: x["train_index"]).alias("ground_truth_ids"))
            .withColumn("n_gt_items", F.size("ground_truth_ids"))
            .filter(F.col("n_gt_items") >= min_items))


def ground_truth_stats(hits: DataFrame, min_items: int = 2) -> DataFrame:
    """Valid queries, mean list size over them, mean of per-query mean score."""
    per_q = hits.groupBy("query_index").agg(F.count(F.lit(1)).alias("n"),
                                            F.avg("score").alias("m"))
    return per_q.agg(
        F.count_if(F.col("n") >= min_items).cast("long").alias("n_valid_queries"),
        F.coalesce(F.avg(F.when(F.col("n") >= min_items, F.col("n"))), F.lit(0.0))
        .cast("double").alias("mean_gt_items"),
        F.coalesce(F.avg("m"), F.lit(0.0)).cast("double").alias("mean_similarity"))


def dataset_manifest(split: DataFrame, model: str = MODEL_NAME, vec_col: str = "vector") -> DataFrame:
    """One row: products, train rows, query rows, vector dimension, model name."""
    return split.agg(
        F.count(F.lit(1)).cast("long").alias("n_products"),
        F.count_if(F.col("split") == "train").cast("long").alias("n_train"),
        F.count_if(F.col("split") == "query").cast("long").alias("n_queries"),
        F.coalesce(F.max(F.size(vec_col)), F.lit(0)).cast("int").alias("dim"),
        F.lit(model).alias("model"))


def per_query_frame(queries: DataFrame, hits: DataFrame, truth: DataFrame,
                    ks: Sequence[int]) -> DataFrame:
    """Per query: relevant counts and DCG at each k, first relevant rank, truth size.

    Starts from the query table, so a query without hits or truth still
    counts (and scores 0).
    """
    rel = truth.select("query_index", F.explode("ground_truth_ids").alias("train_index")) \
        .distinct().withColumn("_rel", F.lit(True))
    flagged = (hits.select("query_index", "rank", "train_index")
               .join(rel, ["query_index", "train_index"], "left")
               .withColumn("_rel", F.coalesce("_rel", F.lit(False))))
    aggs = [F.min(F.when(F.col("_rel"), F.col("rank"))).alias("first_rel")]
    for k in ks:
        hit = F.col("_rel") & (F.col("rank") <= k)
        aggs.append(F.count_if(hit).alias(f"n_rel_{k}"))
        aggs.append(F.sum(F.when(hit, 1.0 / F.log2(F.col("rank") + 1)).otherwise(0.0))
                    .alias(f"dcg_{k}"))
    per_hit = flagged.groupBy("query_index").agg(*aggs)
    sizes = truth.select("query_index", F.col("n_gt_items").alias("n_gt"))
    return (queries.select("query_index").distinct()
            .join(per_hit, "query_index", "left")
            .join(sizes, "query_index", "left")
            .fillna(0, subset=["n_gt", *[f"n_rel_{k}" for k in ks]])
            .fillna(0.0, subset=[f"dcg_{k}" for k in ks]))


def _ideal_dcg(n: F.Column) -> F.Column:
    return F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), F.lit(0.0),
                       lambda acc, i: acc + 1.0 / F.log2(i + 1))


def metric_columns(frame: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Per-query precision, recall, NDCG and hit at each k, and reciprocal rank."""
    cols = [F.col("query_index"),
            F.coalesce(1.0 / F.col("first_rel"), F.lit(0.0)).alias("rr")]
    for k in ks:
        n_rel = F.col(f"n_rel_{k}")
        ideal_n = F.least(F.lit(k), F.col("n_gt"))
        cols += [
            (n_rel / F.lit(float(k))).alias(f"precision_{k}"),
            F.when(F.col("n_gt") > 0, n_rel / F.col("n_gt")).otherwise(0.0).alias(f"recall_{k}"),
            F.when(ideal_n > 0, F.col(f"dcg_{k}") / _ideal_dcg(ideal_n)).otherwise(0.0)
            .alias(f"ndcg_{k}"),
            (n_rel > 0).cast("double").alias(f"hit_{k}"),
        ]
    return frame.select(*cols)


def _mean_by_k(queries: DataFrame, hits: DataFrame, truth: DataFrame, k: int, name: str) -> DataFrame:
    m = metric_columns(per_query_frame(queries, hits, truth, [k]), [k])
    return m.agg(F.coalesce(F.avg(f"{name}_{k}"), F.lit(0.0)).alias("value")) \
        .select(F.lit(k).cast("int").alias("k"), "value")


def precision_at_k(queries: DataFrame, hits: DataFrame, truth: DataFrame, k: int = 10) -> DataFrame:
    """Mean of relevant-in-top-k / k over all queries."""
    return _mean_by_k(queries, hits, truth, k, "precision")


def recall_at_k(queries: DataFrame, hits: DataFrame, truth: DataFrame, k: int = 10) -> DataFrame:
    """Mean of relevant-in-top-k / full truth size over all queries."""
    return _mean_by_k(queries, hits, truth, k, "recall")


def ndcg_at_k(queries: DataFrame, hits: DataFrame, truth: DataFrame, k: int = 10) -> DataFrame:
    """Mean NDCG at k with binary gains."""
    return _mean_by_k(queries, hits, truth, k, "ndcg")


def hit_rate_at_k(queries: DataFrame, hits: DataFrame, truth: DataFrame, k: int = 10) -> DataFrame:
    """Share of queries with a relevant item in the top k."""
    return _mean_by_k(queries, hits, truth, k, "hit")


def mean_reciprocal_rank(queries: DataFrame, hits: DataFrame, truth: DataFrame,
                         k: int | None = None) -> DataFrame:
    """Mean of 1 / first relevant rank over the whole list (or the top ``k``)."""
    h = hits if k is None else hits.filter(F.col("rank") <= k)
    m = metric_columns(per_query_frame(queries, h, truth, []), [])
    return m.agg(F.coalesce(F.avg("rr"), F.lit(0.0)).alias("value")) \
        .select((F.lit(k) if k is not None else F.lit(None)).cast("int").alias("k"), "value")


def catalog_coverage(hits: DataFrame, n_train: int | DataFrame, k: int = 50) -> DataFrame:
    """Distinct items in any top k over (largest index of any hit + 1) and over
    the train catalog, given as its size or its rows; both 0 without hits."""
    agg = hits.agg(F.count_distinct(F.when(F.col("rank") <= k, F.col("train_index"))).alias("d"),
                   F.max("train_index").alias("mx"))
    n = F.lit(n_train if isinstance(n_train, int) else n_train.count())
    return agg.select(
        F.lit(k).cast("int").alias("k"),
        F.coalesce(F.try_divide(F.col("d"), F.col("mx") + 1), F.lit(0.0)).cast("double").alias("coverage"),
        F.coalesce(F.try_divide(F.col("d"), n), F.lit(0.0)).cast("double").alias("coverage_catalog"))


def avg_similarity(hits: DataFrame, k: int = 10) -> DataFrame:
    """Mean score pooled over all hits with rank <= k; a null score counts 0."""
    return (hits.filter(F.col("rank") <= k)
            .agg(F.coalesce(F.avg(F.coalesce("score", F.lit(0.0))), F.lit(0.0)).alias("value"))
            .select(F.lit(k).cast("int").alias("k"), F.col("value").cast("double")))


def evaluation_report(queries: DataFrame, hits: DataFrame, truth: DataFrame, n_train: int,
                      ks: Sequence[int] = DEFAULT_KS) -> DataFrame:
    """All metrics from one search of depth max(ks), as (metric, k, value) rows.

    The per-query frame is built once; every k is a column of one global
    aggregate, unpivoted into rows.
    """
    frame = metric_columns(per_query_frame(queries, hits, truth, ks), ks)
    aggs = [F.coalesce(F.avg("rr"), F.lit(0.0)).alias("mrr__")]
    for k in ks:
        for name in ("precision", "recall", "ndcg"):
            aggs.append(F.coalesce(F.avg(f"{name}_{k}"), F.lit(0.0)).alias(f"{name}__{k}"))
    wide = frame.agg(*aggs)
    long = wide.unpivot([], [c for c in wide.columns], "name", "value")
    parts = F.split("name", "__")
    ranked = long.select(parts.getItem(0).alias("metric"),
                         F.when(parts.getItem(1) != "", parts.getItem(1).cast("int")).alias("k"),
                         F.col("value").cast("double"))
    depth = max(ks)
    cov = catalog_coverage(hits, n_train, depth)
    cov_rows = cov.select(F.lit("coverage").alias("metric"), "k", F.col("coverage").alias("value")) \
        .unionByName(cov.select(F.lit("coverage_catalog").alias("metric"), "k",
                                F.col("coverage_catalog").alias("value")))
    sim = avg_similarity(hits, 10).select(F.lit("avg_similarity").alias("metric"), "k", "value")
    return ranked.unionByName(cov_rows).unionByName(sim)
