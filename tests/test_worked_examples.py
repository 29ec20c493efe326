"""Small hand-worked examples for the event, recommendation, store and metric operators."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import sqrt

import pytest
from pyspark.sql import functions as F

from vitrine.operators import evaluation as V
from vitrine.operators import events as E
from vitrine.operators.ordering import assign_row_index, numeric_bucket

VECTORS = [(1, "p1", [1.0, 0.0]), (2, "p2", [0.0, 1.0]), (3, "p3", [0.6, 0.8]),
           (4, "p4", [0.8, 0.6]), (5, "p5", [-1.0, 0.0])]
# Views as (user, product, ms); user None is an anonymous view.
VIEWS = [("a", "p1", 10_000), ("a", "p1", 20_000), ("a", "p2", 69_999), ("a", "p3", 70_000),
         ("a", "p1", 200_000), ("a", "p9", 260_000), ("b", "p9", 45_000), ("c", "p1", 5_000),
         ("c", "p5", 6_000), (None, "p1", 50_000)]


@pytest.fixture()
def views(spark):
    rows = [(i, u, p, t) for i, (u, p, t) in enumerate(VIEWS)]
    return spark.createDataFrame(rows, "msg_offset long, user_id string, product_id string, t long")


@pytest.fixture()
def vectors(spark):
    return spark.createDataFrame(VECTORS, "product_idx long, product_id string, vector array<float>")


def test_anchored_windows_and_profiles(views):
    counts = E.window_counts(E.anchored_windows(views.filter("user_id is not null"), 60_000))
    profiles = {(r.user_id, r.window_start): (r.window_end, dict(r.viewed_products), r.n_views)
                for r in E.view_profiles(counts).collect()}
    assert profiles == {
        ("a", 10_000): (70_000, {"p1": 2, "p2": 1}, 3),
        ("a", 70_000): (130_000, {"p3": 1}, 1),
        ("a", 190_000): (250_000, {"p1": 1}, 1),
        ("a", 250_000): (310_000, {"p9": 1}, 1),
        ("b", 45_000): (105_000, {"p9": 1}, 1),
        ("c", 5_000): (65_000, {"p1": 1, "p5": 1}, 2),
    }


def test_taste_vector_weighting(spark):
    attached = spark.createDataFrame([("u", 0, 60, "p1", 2, [1.0, 0.0]), ("u", 0, 60, "p2", 1, [0.0, 1.0])],
                                     "user_id string, window_start long, window_end long, product_id string, "
                                     "view_count long, vector array<double>")
    from vitrine.operators.vectors import taste_vectors
    row = taste_vectors(attached).first()
    assert [round(x, 6) for x in row.taste] == [0.894427, 0.447214] and row.n_weighted == 3
    # Vectors are dealt out before they are summed, not as partial sums.
    steps = [line for line in taste_vectors(attached)._jdf.queryExecution().executedPlan().toString().splitlines()
             if "Aggregate" in line or "Exchange" in line]
    assert len(steps) == 3 and "Exchange" in steps[2]


def test_trending_counts(views):
    rows = E.trending_products(views, 10).collect()
    assert [(r.product_id, r.view_count, r.unique_users) for r in rows] == [
        ("p1", 5, 2), ("p9", 2, 2), ("p2", 1, 1), ("p3", 1, 1), ("p5", 1, 1)]
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]


def test_decode_examples(spark):
    # Made-up view messages, including malformed ones.
    msgs = ['{"userId":"7","productId":"0000000042","timestamp":1000}',
            '{"userId":null,"productId":"p1","timestamp":1000}',
            '{"userId":"7","productId":"p1"}',
            '{"userId":"7","productId":"p1","timestamp":1000,"x":1}',
            '{bad', '', None, '{"userId":7,"productId":"p1","timestamp":1000}',
            '{"userId":"7","productId":"p1","timestamp":1.5}', '{"userId":"7","productId":null,"timestamp":5}']
    df = spark.createDataFrame(list(enumerate(msgs)), "msg_offset long, msg_value string")
    out = {r.msg_offset: r for r in E.decode_view_events(df).collect()}
    assert out[0].accepted and out[0].user_id == "7" and out[0].product_id == "0000000042" and out[0].t == 1000
    assert out[1].accepted and out[1].user_id is None
    assert [out[i].reason for i in range(2, 10)] == [
        "missing_field", "unknown_field", "malformed", "malformed", "malformed", "malformed",
        "malformed", "missing_field"]
    assert all(out[i].user_id is None and out[i].ts is None for i in range(2, 10))


def test_split_sizes(spark):
    items = spark.createDataFrame([(i, f"P{i}") for i in range(11)], "product_idx long, product_id string")
    split = V.split_train_test(items, 0.2, 2, 42).collect()
    counts = {s: sum(1 for r in split if r.split == s) for s in ("train", "query", "unused")}
    assert counts == {"train": 8, "query": 2, "unused": 1}
    assert sorted(r.idx for r in split if r.split == "train") == list(range(8))
    assert sorted(r.idx for r in split if r.split == "query") == [0, 1]


def test_ranking_metrics(spark):
    queries = spark.createDataFrame([(0,), (1,), (2,)], "query_index long")
    hits = spark.createDataFrame(
        [(0, 1, 1, 0.9), (0, 2, 2, 0.8), (0, 3, 3, 0.7), (1, 1, 4, 0.9), (1, 2, 5, 0.8), (1, 3, 6, 0.7),
         (2, 1, 2, 0.5)], "query_index long, rank int, train_index long, score double")
    truth = spark.createDataFrame([(0, [1, 3], 2), (1, [5, 7, 8, 9], 4)],
                                  "query_index long, ground_truth_ids array<long>, n_gt_items int")
    assert round(V.precision_at_k(queries, hits, truth, 3).first().value, 6) == 0.333333
    assert round(V.recall_at_k(queries, hits, truth, 3).first().value, 6) == 0.416667
    assert round(V.ndcg_at_k(queries, hits, truth, 3).first().value, 6) == 0.405268
    assert round(V.hit_rate_at_k(queries, hits, truth, 3).first().value, 6) == 0.666667
    assert round(V.mean_reciprocal_rank(queries, hits, truth).first().value, 6) == 0.5
    cov = V.catalog_coverage(hits, 10, 50).first()
    assert (round(cov.coverage, 6), round(cov.coverage_catalog, 6)) == (0.857143, 0.6)
    report = {(r.metric, r.k): r.value for r in V.evaluation_report(queries, hits, truth, 10, (3,)).collect()}
    assert round(report[("precision", 3)], 6) == 0.333333 and round(report[("mrr", None)], 6) == 0.5
    empty = queries.limit(0)
    assert V.precision_at_k(empty, hits.limit(0), truth.limit(0)).first().value == 0.0


def test_ranking_metrics_agree_with_mllib(spark):
    from pyspark.ml.evaluation import RankingEvaluator
    pairs = spark.createDataFrame([([1.0, 2.0, 3.0], [1.0, 3.0]), ([4.0, 5.0, 6.0], [5.0, 7.0, 8.0, 9.0])],
                                  "prediction array<double>, label array<double>")
    ours_q = spark.createDataFrame([(0,), (1,)], "query_index long")
    hits = spark.createDataFrame([(0, 1, 1), (0, 2, 2), (0, 3, 3), (1, 1, 4), (1, 2, 5), (1, 3, 6)],
                                 "query_index long, rank int, train_index long")
    truth = spark.createDataFrame([(0, [1, 3], 2), (1, [5, 7, 8, 9], 4)],
                                  "query_index long, ground_truth_ids array<long>, n_gt_items int")
    for name, ours in (("precisionAtK", V.precision_at_k), ("ndcgAtK", V.ndcg_at_k), ("recallAtK", V.recall_at_k)):
        mllib = RankingEvaluator(metricName=name, k=3).evaluate(pairs)
        assert abs(ours(ours_q, hits, truth, 3).first().value - mllib) < 1e-9, name


def test_gapless_index_over_buckets(spark):
    df = spark.range(0, 5000, 3).withColumn("k", (F.col("id") * 7919) % 10007)
    idx = assign_row_index(df, ["k", "id"], numeric_bucket(df, "k", 64), "i").orderBy("k", "id").collect()
    assert [r.i for r in idx] == list(range(len(idx)))


def test_register_users_double_submits(spark):
    from vitrine.operators.accounts import register_users
    users = spark.createDataFrame([(10, "taken@x.io")], "id long, email string")
    # Made-up sign-up requests: a double submit, a taken email in another case, invalid fields.
    signups = spark.createDataFrame([
        (1, "2024-03-01 10:00:00", "new@x.io", "Ann", "Lee", None),
        (2, "2024-03-01 10:00:01", "new@x.io", "Ann", "Lee", None),
        (3, "2024-03-01 09:00:00", "TAKEN@x.io", "Bo", "Ek", None),
        (4, "2024-03-01 09:30:00", "taken@x.io", "Bo", "Ek", None),
        (5, "2024-03-01 08:00:00", "bad email@x.io", "Cy", "Do", None),
        (6, "2024-03-01 08:30:00", "cy@x.io", "C", "Do", None),
        (7, "2024-03-01 11:00:00", None, "Di", "Em", None),
        (8, "2024-03-01 12:00:00", "long@x.io", "Ed", "Fa", "a" * 201),
    ], "request_id long, submitted_at string, email string, first_name string, last_name string, address string") \
        .withColumn("submitted_at", F.to_timestamp("submitted_at"))
    out = {r.request_id: (r.status, r.reason, r.user_id) for r in register_users(signups, users).collect()}
    assert out == {1: ("accepted", None, 12), 2: ("rejected", "email_taken", None),
                   3: ("accepted", None, 11), 4: ("rejected", "email_taken", None),
                   5: ("rejected", "invalid", None), 6: ("rejected", "invalid", None),
                   7: ("rejected", "invalid", None), 8: ("rejected", "invalid", None)}


def _collaborative_lists(rows, k):
    """Each user's list over all pairs of products viewed together."""
    windows, sizes, seen = defaultdict(set), Counter(), defaultdict(Counter)
    for user, start, product, n in rows:
        windows[user, start].add(product)
        sizes[product] += 1
        seen[user][product] += n
    together = defaultdict(Counter)
    for products in windows.values():
        for p in products:
            together[p].update(products - {p})
    lists = {}
    for user, viewed in seen.items():
        points = Counter()
        for p, n in viewed.items():
            for other, both in together[p].items():
                points[other] += n * round(1e6 * both / sqrt(sizes[p] * sizes[other]))
        found = sorted((-x, p) for p, x in points.items() if p not in viewed)[:k]
        lists |= {(user, i): (p, -x / 1e6) for i, (x, p) in enumerate(found, 1)}
    return lists
