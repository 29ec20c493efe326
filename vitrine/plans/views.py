"""Batch jobs over the view topic (``view_messages``) and stored vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import events as E
from vitrine.operators import comparison, insights
from vitrine.operators import recommend as R
from vitrine.operators.store import TTL_MS
from vitrine.operators.vectors import attach_vectors as attach, taste_vectors as taste
from vitrine.plans import retrieval
from vitrine.plans.sql_fragments import CATALOG_CTE, DECODE_CTE, ITEMS_CTE, windows_cte
from vitrine.session import new_run_dir, staged
from vitrine.sources.tables import read_table

BACKFILL_WINDOW_MS = 7 * 24 * 3600 * 1000
COMPARE_FROM_MS = 1_711_065_600_000  # 2024-03-22 00:00 UTC


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "view_messages")


def vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_vectors")


def signed_in_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of signed-in users, written once, as windows read them twice and decoding costs more than reading."""
    return staged(E.signed_in_views(messages(spark, tables_dir).select("msg_offset", "msg_value")), "views")


def window_counts(spark: SparkSession, tables_dir: str, size_ms: int = E.DEFAULT_WINDOW_MS) -> DataFrame:
    return E.window_counts(E.anchored_windows(signed_in_views(spark, tables_dir), size_ms))


def decode_view_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.decode_view_events(messages(spark, tables_dir).select("msg_offset", "msg_value")) \
        .select("msg_offset", "accepted", "user_id", "product_id", "ts", "reason")


def anchored_windows(spark: SparkSession, tables_dir: str, size_ms: int = E.DEFAULT_WINDOW_MS) -> DataFrame:
    return E.anchored_windows(signed_in_views(spark, tables_dir), size_ms).select(
        "msg_offset", "user_id", "product_id", "t", "window_start", "window_end")


def view_profiles(spark: SparkSession, tables_dir: str, size_ms: int = E.DEFAULT_WINDOW_MS) -> DataFrame:
    return E.view_profiles(window_counts(spark, tables_dir, size_ms))


def attach_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attach(window_counts(spark, tables_dir), vectors(spark, tables_dir)) \
        .select("user_id", "window_start", "product_id", "view_count", "vector")


def taste_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = taste(attach(window_counts(spark, tables_dir), vectors(spark, tables_dir)))
    return t.select("user_id", "window_start", "window_end", "taste", "n_weighted")


def recommend_for_profiles(spark: SparkSession, tables_dir: str, k: int = R.DEFAULT_K) -> DataFrame:
    return R.recommend_for_profiles(window_counts(spark, tables_dir), vectors(spark, tables_dir), k)


def recommendation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many products each user window is recommended."""
    return R.expected_list_sizes(window_counts(spark, tables_dir), vectors(spark, tables_dir))


def recommend_from_saved_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None,
                               k: int = R.DEFAULT_K, nprobe: int = 16) -> DataFrame:
    """Recommendations from the ``nprobe`` closest cells of the index saved at ``index_dir``.

    Nothing is learned again, and a folder without an index is an error.
    Without ``index_dir`` an index of the stored vectors is built first.
    """
    if index_dir is None:
        index_dir = new_run_dir(spark, "vector-index")
        retrieval.build_vector_index(spark, tables_dir, out_dir=index_dir)
    items, centroids = retrieval.load_vector_index(spark, index_dir)
    recs = R.recommend_for_profiles(window_counts(spark, tables_dir), vectors(spark, tables_dir), k, (items, centroids), nprobe)
    return recs.select("user_id", "window_start", "recommendations")


def backtest_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often products recommended after a window are viewed while the list lives."""
    views = signed_in_views(spark, tables_dir)
    counts = E.window_counts(E.anchored_windows(views)).checkpoint()
    recs = R.recommend_for_profiles(counts, vectors(spark, tables_dir)).checkpoint()
    return R.backtest_recommendations(recs, counts, views, TTL_MS)


def compare_recommenders(spark: SparkSession, tables_dir: str, cut_ms: int = COMPARE_FROM_MS) -> DataFrame:
    """Scores of content-based, viewed-together and most-viewed lists, by what users view after ``cut_ms``."""
    return comparison.compare_recommenders(signed_in_views(spark, tables_dir), vectors(spark, tables_dir), cut_ms)


def also_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the ten products most often viewed in the same user window."""
    return insights.also_viewed_products(window_counts(spark, tables_dir))


def collaborative_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the twenty unseen products that others view together with what the user viewed."""
    return insights.collaborative_recommendations(window_counts(spark, tables_dir).checkpoint())


def backfill_recommendations(spark: SparkSession, tables_dir: str, size_ms: int = BACKFILL_WINDOW_MS,
                             k: int = R.DEFAULT_K) -> DataFrame:
    """Long form: per user window of ``size_ms``, the best ``k`` unseen products."""
    counts = window_counts(spark, tables_dir, size_ms).checkpoint(eager=True)
    ranked = R.ranked_window_recommendations(counts, vectors(spark, tables_dir), k)
    return ranked.select("user_id", "window_start", "rank", "product_id", "score")


def trending_products(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    views = E.valid_views(messages(spark, tables_dir).select("msg_offset", "msg_value"))
    return E.trending_products(views, n)


def approx_unique_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    views = E.valid_views(messages(spark, tables_dir).select("msg_offset", "msg_value"))
    return E.approx_unique_viewers(views)


def publish_view_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product-detail requests as view messages keyed by product id, appended
    to a folder sink (``out_dir`` or a fresh folder)."""
    from vitrine.operators.messages import view_messages_from_requests
    from vitrine.plans.catalog import output_dir
    out = output_dir(spark, out_dir, "view-topic")
    msgs = view_messages_from_requests(read_table(spark, tables_dir, "api_requests"))
    msgs.write.mode("append").parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
ARCHIVE_VIEWS_SQL = f"""
WITH {DECODE_CTE}
SELECT make_timestamp(t * 1000)::DATE AS day, user_id, product_id, make_timestamp(t * 1000) AS ts, count(*) AS n_deliveries
FROM views GROUP BY ALL"""


def _recs_sql(size_ms: int, k: int = R.DEFAULT_K) -> str:
    """Windows, taste vectors and the k best unseen products, long form."""
    return f"""
{DECODE_CTE}, {windows_cte(size_ms)}, {ITEMS_CTE},
attached AS (
  SELECT w.*, i.vector AS v FROM wcounts w JOIN items i USING (product_id)
),
dims AS (
  SELECT user_id, window_start, window_end, i, sum(view_count * v[i]) / sum(view_count) AS x
  FROM (SELECT *, generate_subscripts(v, 1) AS i FROM attached) GROUP BY ALL
),
taste_raw AS (
  SELECT user_id, window_start, window_end, list(x ORDER BY i) AS tv FROM dims GROUP BY ALL
),
taste AS (
  SELECT user_id, window_start, window_end,
         CASE WHEN nrm > 1e-9 THEN list_transform(tv, lambda x: x / nrm) ELSE tv END AS taste
  FROM (SELECT *, sqrt(list_sum(list_transform(tv, lambda x: x * x))) AS nrm FROM taste_raw)
),
scored AS (
  SELECT t.user_id, t.window_start, t.window_end, i.product_id,
         round(list_inner_product(t.taste, i.vector), 6) AS score
  FROM taste t, items i
  WHERE NOT EXISTS (SELECT 1 FROM wcounts w WHERE w.user_id = t.user_id
                    AND w.window_start = t.window_start AND w.product_id = i.product_id)
),
recs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, window_start
                                              ORDER BY score DESC, product_id) AS rank FROM scored)
  WHERE rank <= {k}
)"""


DECODE_VIEW_EVENTS_SQL = f"""
WITH {DECODE_CTE}
SELECT d.msg_offset, d.reason IS NULL AS accepted, v.user_id, v.product_id,
       make_timestamp(v.t * 1000) AS ts, d.reason
FROM decoded d LEFT JOIN views v USING (msg_offset)"""

ANCHORED_WINDOWS_SQL = f"""
WITH {DECODE_CTE}, {windows_cte(E.DEFAULT_WINDOW_MS)}
SELECT msg_offset, user_id, product_id, t, window_start, window_start + {E.DEFAULT_WINDOW_MS} AS window_end
FROM anchored"""


def _profiles_sql(clock: str) -> str:
    return f"""
WITH {DECODE_CTE}, {windows_cte(E.DEFAULT_WINDOW_MS, clock)}
SELECT user_id, window_start, window_end,
       map_from_entries(list({{'k': product_id, 'v': view_count}})) AS viewed_products,
       sum(view_count)::BIGINT AS n_views
FROM wcounts GROUP BY ALL"""


VIEW_PROFILES_SQL = _profiles_sql("t")

ATTACH_VECTORS_SQL = f"""
WITH {DECODE_CTE}, {windows_cte(E.DEFAULT_WINDOW_MS)},
first_vec AS (
  SELECT * FROM product_vectors
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_idx) = 1
)
SELECT w.user_id, w.window_start, w.product_id, w.view_count, f.vector
FROM wcounts w JOIN first_vec f USING (product_id)"""

TASTE_VECTORS_SQL = f"""
WITH {_recs_sql(E.DEFAULT_WINDOW_MS)},
weights AS (SELECT user_id, window_start, sum(view_count)::BIGINT AS n_weighted FROM attached GROUP BY ALL)
SELECT t.user_id, t.window_start, t.window_end, t.taste, w.n_weighted
FROM taste t JOIN weights w USING (user_id, window_start)"""

RECOMMEND_FOR_PROFILES_SQL = f"""
WITH {_recs_sql(E.DEFAULT_WINDOW_MS)},
lists AS (
  SELECT user_id, window_start,
         list({{'product_id': product_id, 'score': score}} ORDER BY rank) AS recommendations
  FROM recs GROUP BY ALL
)
SELECT w.user_id, w.window_start, w.window_end,
       coalesce(l.recommendations, []::STRUCT(product_id VARCHAR, score DOUBLE)[]) AS recommendations
FROM (SELECT DISTINCT user_id, window_start, window_end FROM wcounts) w
LEFT JOIN lists l USING (user_id, window_start)"""

RECOMMENDATION_COUNTS_SQL = f"""
SELECT user_id, window_start, window_end, len(recommendations)::INTEGER AS n_recs
FROM ({RECOMMEND_FOR_PROFILES_SQL})"""

ALSO_VIEWED_PRODUCTS_SQL = f"""
WITH {DECODE_CTE}, {windows_cte(E.DEFAULT_WINDOW_MS)},
pairs AS (
  SELECT a.product_id, b.product_id AS other_id, count(*) AS n_together
  FROM wcounts a JOIN wcounts b USING (user_id, window_start) WHERE a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY n_together DESC, other_id)::INTEGER AS rank,
       other_id, n_together
FROM pairs QUALIFY rank <= 10"""

COLLABORATIVE_RECOMMENDATIONS_SQL = f"""
WITH {DECODE_CTE}, {windows_cte(E.DEFAULT_WINDOW_MS)},
sizes AS (SELECT product_id, count(*) AS n FROM wcounts GROUP BY ALL),
pairs AS (
  SELECT a.product_id, b.product_id AS other_id, count(*) AS n_together
  FROM wcounts a JOIN wcounts b USING (user_id, window_start) WHERE a.product_id <> b.product_id GROUP BY ALL
),
alike AS (
  SELECT p.product_id, other_id, round(1e6 * n_together / sqrt(s.n * o.n))::BIGINT AS likeness
  FROM pairs p JOIN sizes s ON s.product_id = p.product_id JOIN sizes o ON o.product_id = p.other_id
),
seen AS (SELECT user_id, product_id, sum(view_count)::BIGINT AS n FROM wcounts GROUP BY ALL),
scored AS (
  SELECT user_id, other_id AS product_id, sum(n * likeness)::BIGINT / 1e6 AS score
  FROM seen JOIN alike USING (product_id) GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id)::INTEGER AS rank,
       product_id, score
FROM scored ANTI JOIN seen USING (user_id, product_id) WHERE score > 0 QUALIFY rank <= {R.DEFAULT_K}"""

BACKTEST_RECOMMENDATIONS_SQL = f"""
WITH {_recs_sql(E.DEFAULT_WINDOW_MS)},
relevant AS (
  SELECT DISTINCT w.user_id, w.window_start, s.product_id
  FROM (SELECT DISTINCT user_id, window_start, window_end FROM wcounts) w
  JOIN signed s ON s.user_id = w.user_id AND s.t >= w.window_end AND s.t < w.window_end + {TTL_MS}
  ANTI JOIN wcounts c ON c.user_id = w.user_id AND c.window_start = w.window_start AND c.product_id = s.product_id
),
judged AS (
  SELECT k, user_id, window_start, count(*) AS n, count(*) FILTER (WHERE r.rank <= k) AS hits
  FROM relevant LEFT JOIN recs r USING (user_id, window_start, product_id), (SELECT unnest([5, 10, 20]) AS k)
  GROUP BY ALL
)
SELECT k, count(n) AS n_lists, coalesce(avg((hits > 0)::INTEGER), 0) AS hit_rate,
       coalesce(avg(hits / k), 0) AS precision, coalesce(avg(hits / n), 0) AS recall
FROM (SELECT unnest([5, 10, 20]) AS k) LEFT JOIN judged USING (k) GROUP BY k"""

BACKFILL_RECOMMENDATIONS_SQL = f"""
WITH {_recs_sql(BACKFILL_WINDOW_MS)}
SELECT user_id, window_start, rank::INTEGER AS rank, product_id, score FROM recs"""

TRENDING_PRODUCTS_SQL = f"""
WITH {DECODE_CTE}
SELECT row_number() OVER (ORDER BY view_count DESC, product_id)::INTEGER AS rank, *
FROM (SELECT product_id, count(*) AS view_count, count(DISTINCT user_id) AS unique_users
      FROM views GROUP BY product_id)
ORDER BY view_count DESC, product_id LIMIT 10"""

PUBLISH_VIEW_EVENTS_SQL = """
SELECT request_id, arg AS msg_key,
       '{"userId":' || CASE WHEN user_id IS NULL THEN 'null' ELSE to_json(user_id::VARCHAR)::VARCHAR END
       || ',"productId":' || coalesce(to_json(arg)::VARCHAR, 'null')
       || ',"timestamp":' || epoch_ms(requested_at)::VARCHAR || '}' AS msg_value
FROM api_requests WHERE endpoint = 'product'"""

INGEST_VIEW_STREAM_SQL = f"""
WITH {DECODE_CTE}
SELECT msg_offset, user_id, product_id, make_timestamp(t * 1000) AS ts FROM views"""

STREAM_VIEW_PROFILES_SQL = VIEW_PROFILES_SQL
STREAM_PROFILES_BY_ARRIVAL_SQL = _profiles_sql("arrived")


def brand_view_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and brand, valid views of catalog products and their daily share."""
    from vitrine.operators.insights import brand_view_share_daily as share
    from vitrine.plans.catalog import serving_catalog
    views = E.valid_views(messages(spark, tables_dir).select("msg_offset", "msg_value"))
    return share(views, serving_catalog(spark, tables_dir))


def recommendation_uptake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of writing, stored lists and the share taken up by a later view."""
    from vitrine.operators.insights import recommendation_uptake as uptake
    views = E.signed_in_views(messages(spark, tables_dir).select("msg_offset", "msg_value"))
    return uptake(read_table(spark, tables_dir, "rec_writes"), views)


BRAND_VIEW_SHARE_DAILY_SQL = f"""
WITH {DECODE_CTE}, {CATALOG_CTE},
per_brand AS (
  SELECT CAST(make_timestamp(v.t * 1000) AS DATE) AS day, nullif(c.brand, '') AS brand, count(*) AS views
  FROM views v JOIN catalog_asin c ON c.asin = v.product_id GROUP BY ALL
)
SELECT day, brand, views, views / sum(views) OVER (PARTITION BY day) AS share FROM per_brand"""

RECOMMENDATION_UPTAKE_SQL = f"""
WITH {DECODE_CTE},
lists AS (SELECT DISTINCT user_id, window_start, window_end, recommendations FROM rec_writes
          WHERE len(recommendations) > 0),
entries AS (SELECT DISTINCT user_id, window_start, window_end, unnest(recommendations).product_id AS product_id
            FROM lists),
taken AS (
  SELECT DISTINCT e.user_id, e.window_start, e.window_end FROM entries e
  JOIN views v ON v.user_id = e.user_id AND v.product_id = e.product_id
  WHERE v.t >= e.window_end AND v.t < e.window_end + 7200000
),
keys AS (SELECT DISTINCT user_id, window_start, window_end FROM lists)
SELECT CAST(make_timestamp(k.window_end * 1000) AS DATE) AS day, count(*) AS lists,
       count(t.user_id) AS taken_up, count(t.user_id) / count(*) AS uptake
FROM keys k LEFT JOIN taken t USING (user_id, window_start, window_end) GROUP BY 1"""

RUN_RECOMMENDER_SQL = f"""
WITH {_recs_sql(E.DEFAULT_WINDOW_MS)},
lists AS (
  SELECT user_id, window_end, list({{'product_id': product_id, 'score': score}} ORDER BY rank) AS recommendations
  FROM recs GROUP BY ALL
),
latest AS (
  SELECT * FROM lists QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY window_end DESC) = 1
)
SELECT user_id, make_timestamp(window_end * 1000) AS written_at,
       make_timestamp((window_end + 7200000) * 1000) AS expires_at, recommendations
FROM latest"""
