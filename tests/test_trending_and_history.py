"""Boards for any period, the catalog at any moment, and scores on saved evaluation data."""

from __future__ import annotations

import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck, rows_of_spark
from vitrine.operators import history, trending
from vitrine.operators.catalog import apply_catalog_changes
from vitrine.plans import catalog, retrieval, serving, views


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_boards_match_counts_over_the_log(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(serving.serve_trending(spark, tables), duck(tables), serving.SERVE_TRENDING_SQL)


def test_a_period_of_all_views_gives_the_board_of_the_log(spark, sf001):
    found = serving.serve_trending(spark, sf001, hours=24 * 366 * 60)
    last = found.join(serving.requests(spark, sf001).orderBy(F.desc("requested_at")).filter(
        "endpoint = 'trending' and user_id is not null").limit(1), "request_id")
    whole = {r.product_id for r in views.trending_products(spark, sf001).collect()}
    assert len(whole & {r.product_id for r in last.collect()}) >= 8  # views after the last request are not on its board


@pytest.mark.parametrize("hours", [1, 2, 5, 7, 24, 168])
def test_blocks_cover_each_hour_of_a_period_once(spark, hours):
    ends = spark.createDataFrame([(h,) for h in [*range(-20, 20), 474_747]], "hour long")
    for row in ends.select("hour", trending._blocks(hours).alias("blocks")).collect():
        covered = sorted(h for b in row.blocks for h in range(b.block << b.level, (b.block + 1) << b.level))
        assert covered == list(range(row.hour - hours, row.hour)) and len(row.blocks) <= 2 * hours.bit_length()


@pytest.mark.parametrize("hours", [2, 24, 168])
def test_only_products_that_can_be_on_a_board_are_counted_for_it(spark, hours):
    rng = random.Random(hours)
    views = [(rng.randrange(400), f"often{i}") for i in range(15) for _ in range(4000)] + [
        (rng.randrange(400), f"rarely{i}") for i in range(300) for _ in range(3)]
    totals = trending.hourly_totals(spark.createDataFrame([(h * trending.HOUR_MS, p, "u") for h, p in views], "t long, product_id string, user_id string"))
    ends = spark.createDataFrame([(h,) for h in range(200, 260, 7)], "hour long")
    assert {r.product_id[:5] for r in trending._contenders(totals, ends, hours, 10).collect()} == {"often"}
    found = {(r.hour, r["rank"]): (-r.view_count, r.product_id) for r in trending.trending_boards(totals, ends, hours).collect()}
    for end in range(200, 260, 7):
        counts = Counter(p for h, p in views if end - hours <= h < end)
        assert [found[end, i + 1] for i in range(10)] == sorted((-n, p) for p, n in counts.items())[:10]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_history_matches_reference_sql_and_the_current_catalog(spark, request, folder):
    tables = request.getfixturevalue(folder)
    found = catalog.catalog_history(spark, tables).cache()
    assert_same_rows(found, duck(tables), catalog.CATALOG_HISTORY_SQL)
    now, _ = apply_catalog_changes(catalog.serving_catalog(spark, tables), catalog.read_table(spark, tables, "catalog_changes"))
    columns = ["asin", *history.LISTING]
    assert sorted(rows_of_spark(found.filter("valid_to is null").select(*columns)), key=repr) == sorted(
        rows_of_spark(now.select(*columns)), key=repr)


def test_history_grows_by_later_changes(spark, tmp_path):
    listing, change = "title string, description string, brand string, image_url array<string>", "change_id long, changed_at timestamp, asin string, op string"
    at = lambda hour: datetime(2024, 3, 1, hour, tzinfo=UTC)
    history.start_history(spark.createDataFrame([("a", "A", None, None, []), ("b", "B", None, None, [])], f"asin string, {listing}"), str(tmp_path))
    changes = [(1, at(1), "a", "upsert", "A1", None, None, None), (2, at(3), "a", "delete", None, None, None, None),
               (3, at(3), "a", "upsert", " ", None, None, None), (2, at(3), "a", "delete", None, None, None, None),
               (4, at(5), "a", "upsert", "A2", None, None, ["x"])]
    for part in (changes[:2], changes[2:]):
        history.add_changes(spark.createDataFrame(part, f"{change}, {listing}"), str(tmp_path))
    titles = lambda hour: sorted(r.title for r in history.read_history(spark, str(tmp_path), at(hour)).collect())
    assert [titles(h) for h in (0, 1, 2, 3, 4, 5)] == [["A", "B"], ["A1", "B"], ["A1", "B"], ["B"], ["B"], ["A2", "B"]]


def test_scores_on_saved_data(spark, sf001, tmp_path):
    data, report = str(tmp_path / "data"), str(tmp_path / "report")
    retrieval.build_eval_dataset(spark, sf001, data)
    found = retrieval.evaluate_saved_dataset(spark, "nowhere", data, nprobe=128, out_path=report)
    scores = {(r.metric, r.k): r.value for r in found.collect()}
    assert {(r.metric, r.k): r.value for r in spark.read.parquet(report).collect()} == scores and len(scores) == 16
    for k in (5, 10, 20, 50):  # all cells are searched, so the truth is found
        assert scores["precision", k] == pytest.approx(1) and scores["ndcg", k] == pytest.approx(1)
        assert scores["recall", k] == pytest.approx(k / 50)
    assert scores["mrr", None] == 1 and 0 < scores["coverage", 50] <= 1 and -1 <= scores["avg_similarity", 10] <= 1
    with pytest.raises(AnalysisException):
        retrieval.evaluate_saved_dataset(spark, sf001, str(tmp_path / "none"))
