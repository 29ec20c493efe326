"""Vector search, the inverted-file index and keyword search: laws and brute force."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from vitrine.operators import evaluation as V
from vitrine.operators.search import exact_top_k
from vitrine.plans import retrieval, views


def _random_items(spark, n: int, dim: int, seed: int):
    rng = np.random.default_rng(seed)
    mat = rng.normal(size=(n, dim))
    mat[3] = 0.0  # one zero vector
    rows = [(i, f"P{i:04d}", "", [float(x) for x in mat[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "product_idx long, product_id string, brand string, vector array<float>")


def test_exact_neighbours_equal_brute_force(spark):
    items = V.evaluation_items(_random_items(spark, 120, 8, 1))
    queries, train = V.split_sides(V.split_train_test(items, 0.25, None, 7))
    hits = V.exact_neighbours(queries, train, 5).toPandas()
    q = queries.toPandas()
    t = train.toPandas().sort_values("train_index")
    tm = np.vstack(t["vector"].to_numpy())
    for _, row in q.iterrows():
        scores = np.round(tm @ np.asarray(row["vector"]), 6)
        order = sorted(range(len(t)), key=lambda j: (-scores[j], t["train_index"].iloc[j]))[:5]
        want = [int(t["train_index"].iloc[j]) for j in order]
        got = hits[hits.query_index == row["query_index"]].sort_values("rank")["train_index"].tolist()
        assert got == want


def test_normalize_is_idempotent(spark, sf001):
    once = retrieval.normalize_vectors(spark, sf001)
    norms = once.select(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("n")).toPandas()
    assert ((abs(norms["n"] - 1) < 1e-6) | (norms["n"] == 0)).all()


def test_ties_leave_k_items_per_block(spark):
    items = spark.createDataFrame([(f"P{i:03d}", [1.0, 0.0]) for i in range(300)], "product_id string, vector array<double>")
    queries = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0])], "query_id int, vector array<double>")
    hits = exact_top_k(queries, items, 5, q_id="query_id", i_id="product_id", q_cols=["query_id"],
                       i_cols=["product_id"], tie=[F.col("product_id")], rank=False)
    assert sorted((r.query_id, r.product_id) for r in hits.collect()) == [
        (q, f"P{i:03d}") for q in (1, 2) for i in range(5)]


def test_exact_search_copies_no_vectors_and_finds_the_best(spark):
    rng = np.random.default_rng(4)
    found = rng.normal(size=(9000, 3))
    found[5000:5100] = found[7]
    items = spark.createDataFrame([(f"P{i:05d}", v.tolist()) for i, v in enumerate(found)], "product_id string, vector array<double>")
    queries = items.filter("product_id < 'P00050'").withColumnRenamed("product_id", "query_id")
    hits = exact_top_k(queries, items, 5, q_id="query_id", i_id="product_id", q_cols=["query_id"],
                       i_cols=["product_id"], tie=[F.col("product_id")])
    scores = np.round(found[:50] @ found.T, 6)
    best = {(f"P{q:05d}", r + 1, f"P{i:05d}", s[i]) for q, s in enumerate(scores)
            for r, i in enumerate(np.lexsort((np.arange(9000), -s))[:5])}
    assert {(r.query_id, r["rank"], r.product_id, r.score) for r in hits.collect()} == best
    assert "explode" not in hits._jdf.queryExecution().toString()


def test_saved_index_gives_exact_recommendations_when_all_cells_are_searched(spark, sf0001, tmp_path):
    retrieval.build_vector_index(spark, sf0001, nlist=8, out_dir=str(tmp_path))
    saved = views.recommend_from_saved_index(spark, sf0001, str(tmp_path), nprobe=8)
    exact = views.recommend_for_profiles(spark, sf0001).select(*saved.columns)
    assert sorted(map(str, saved.collect())) == sorted(map(str, exact.collect()))
    with pytest.raises(FileNotFoundError):
        views.recommend_from_saved_index(spark, sf0001, str(tmp_path / "none"))


def test_taste_vectors_are_searched_where_they_were_summed(spark):
    from vitrine.operators.search import n_query_blocks
    from vitrine.operators.vectors import taste_vectors
    attached = spark.createDataFrame([("U1", 0, 1, 2, [1.0, 0.0]), ("U2", 0, 1, 1, [0.0, 1.0])],
                                     "user_id string, window_start long, window_end long, view_count long, vector array<float>")
    items = spark.createDataFrame([("P1", [1.0, 0.0]), ("P2", [0.6, 0.8])], "product_id string, vector array<double>")
    keys, many = ["user_id", "window_start", "window_end"], 1_000_000
    hits = exact_top_k(taste_vectors(attached, parts=n_query_blocks(spark, many)), items, 1, q_id=keys, i_id="product_id", q_cols=keys,
                       i_cols=["product_id"], tie=[F.col("product_id")], q_vec="taste", n_queries=many, rank=False)
    assert hits._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_hits_of_a_query_can_stay_in_one_row(spark):
    rows = [(i, f"p{i}", [float(i % 7), float(i % 3)]) for i in range(40)]
    table = spark.createDataFrame(rows, "query_id long, product_id string, vector array<double>")
    search = lambda **how: exact_top_k(table.drop("product_id"), table.drop("query_id"), 5, q_id="query_id", i_id="product_id", q_cols=["query_id"],
                                       i_cols=["product_id"], tie=[F.col("product_id")], rank=False, **how).collect()
    single, lists = search(), search(lists=True)
    assert len(lists) == len({r.query_id for r in lists}) == 40
    assert sorted((r.query_id, p, s) for r in lists for p, s in zip(r.product_id, r.score, strict=True)) == sorted(map(tuple, single))
