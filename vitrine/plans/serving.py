"""Serving jobs: request logs answered against the catalog and the store."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import browse as B
from vitrine.operators import insights
from vitrine.operators import store as S
from vitrine.operators import trending
from vitrine.operators.events import valid_views
from vitrine.operators.reranking import learn_openings, rerank_lists
from vitrine.plans.catalog import output_dir, serving_catalog
from vitrine.plans.sql_fragments import CATALOG_CTE, DECODE_CTE
from vitrine.sources.tables import read_table

PAST_UNTIL = datetime(2024, 3, 22, tzinfo=UTC)  # what came before is learnt from


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_requests")


def writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rec_writes")


def products_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.products_by_brand(requests(spark, tables_dir), serving_catalog(spark, tables_dir))


def search_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.search_products(requests(spark, tables_dir), serving_catalog(spark, tables_dir, True))


def page_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.page_products(requests(spark, tables_dir), serving_catalog(spark, tables_dir, True))


def lookup_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.lookup_products(requests(spark, tables_dir), serving_catalog(spark, tables_dir))


def sample_products(spark: SparkSession, tables_dir: str, n: int = B.SAMPLE_SIZE, seed: int = 42) -> DataFrame:
    return B.sample_products(serving_catalog(spark, tables_dir), n, seed)


def store_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          export_dir: str | None = None) -> DataFrame:
    """Current list per user, written as a new store version (one row per user
    holds the whole list). With ``export_dir`` one key-value record per user
    is exported with its expiry."""
    from vitrine.plans.catalog import output_dir
    out = output_dir(spark, out_dir, "store")
    S.store_recommendations(writes(spark, tables_dir)).write.mode("overwrite").parquet(out)
    store = spark.read.parquet(out)
    if export_dir:
        from vitrine.sources.keyvalue import export_store
        export_store(store, export_dir)
    return store


def live_recommendations(spark: SparkSession, tables_dir: str,
                         as_of: datetime | int = S.DEFAULT_AS_OF) -> DataFrame:
    return S.live_recommendations(writes(spark, tables_dir), as_of)


def ranked_recommendations(spark: SparkSession, tables_dir: str,
                           as_of: datetime | int = S.DEFAULT_AS_OF) -> DataFrame:
    return S.ranked_recommendations(writes(spark, tables_dir), as_of)


def hydrate_recommendations(spark: SparkSession, tables_dir: str,
                            as_of: datetime | int = S.DEFAULT_AS_OF) -> DataFrame:
    return S.hydrate_recommendations(S.ranked_recommendations(writes(spark, tables_dir), as_of),
                                     serving_catalog(spark, tables_dir))


def with_cold_start(spark: SparkSession, tables_dir: str,
                    as_of: datetime | int = S.DEFAULT_AS_OF) -> DataFrame:
    users = read_table(spark, tables_dir, "app_users").select(F.col("id").cast("string").alias("user_id"))
    return S.with_cold_start(users, writes(spark, tables_dir), serving_catalog(spark, tables_dir, True), as_of)


def fallback_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.fallback_rate_daily(requests(spark, tables_dir), writes(spark, tables_dir))


def recommendation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.recommendation_coverage(writes(spark, tables_dir), serving_catalog(spark, tables_dir))


def serve_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.serve_recommendations(requests(spark, tables_dir), writes(spark, tables_dir),
                                   serving_catalog(spark, tables_dir, True))


def rerank_served_lists(spark: SparkSession, tables_dir: str, cut: datetime = PAST_UNTIL, model_dir: str | None = None) -> DataFrame:
    """Lists served from ``cut`` on, ordered by the chance that a product gets opened, as learnt from the time before."""
    path = output_dir(spark, model_dir, "openings")
    lists, opens = (read_table(spark, tables_dir, name) for name in ("served_lists", "product_opens"))
    learn_openings(lists.filter(F.col("served_at") < F.lit(cut)), opens.filter(F.col("opened_at") < F.lit(cut)), path)
    return rerank_lists(lists.filter(F.col("served_at") >= F.lit(cut)), opens, path)


def serve_trending(spark: SparkSession, tables_dir: str, hours: int = 168, out_dir: str | None = None) -> DataFrame:
    """Per signed-in trending request, the ten products most viewed in the ``hours`` before its hour.

    Writes hourly totals per product, from which the board of any period follows.
    """
    out = output_dir(spark, out_dir, "hourly-totals")
    views = valid_views(read_table(spark, tables_dir, "view_messages").select("msg_offset", "msg_value"))
    trending.hourly_totals(views).write.mode("overwrite").parquet(out)
    asked = requests(spark, tables_dir).filter("endpoint = 'trending' and user_id is not null").select(
        "request_id", F.floor(F.unix_millis("requested_at") / trending.HOUR_MS).alias("hour"))
    return trending.trending_boards(spark.read.parquet(out), asked, hours).join(asked, "hour").select(
        "request_id", "rank", "product_id", "view_count", "unique_users")


# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
SERVE_TRENDING_SQL = f"""
WITH {DECODE_CTE},
asked AS (SELECT request_id, epoch_ms(requested_at) // 3600000 * 3600000 AS h FROM api_requests
          WHERE endpoint = 'trending' AND user_id IS NOT NULL),
board AS (
  SELECT h, product_id, count(*) AS view_count, count(DISTINCT user_id) AS unique_users
  FROM (SELECT DISTINCT h FROM asked) JOIN views ON t >= h - 168 * 3600000 AND t < h GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY view_count DESC, product_id)::INTEGER AS rank FROM board)
SELECT request_id, rank, product_id, view_count, unique_users FROM asked JOIN ranked USING (h) WHERE rank <= 10"""

_TTL = S.TTL_MS
_AS_OF_MS = S.epoch_ms(S.DEFAULT_AS_OF)

PRODUCTS_BY_BRAND_SQL = f"""
WITH {CATALOG_CTE}
SELECT r.request_id, c.train_id, c.asin FROM api_requests r JOIN catalog c ON c.brand = r.arg
WHERE r.endpoint = 'brand' AND r.arg IS NOT NULL"""

SEARCH_PRODUCTS_SQL = f"""
WITH {CATALOG_CTE}
SELECT r.request_id, c.train_id, c.asin FROM api_requests r JOIN catalog c
  ON coalesce(c.title LIKE '%' || r.arg || '%', false)
  OR coalesce(c.description LIKE '%' || r.arg || '%', false)
WHERE r.endpoint = 'search' AND r.arg IS NOT NULL"""

PAGE_PRODUCTS_SQL = f"""
WITH {CATALOG_CTE},
totals AS (SELECT count(*) AS n, ((count(*) + 9) // 10)::INTEGER AS pages FROM catalog),
req AS (
  SELECT request_id, TRY_CAST(arg AS BIGINT) AS p FROM api_requests
  WHERE endpoint = 'page' AND regexp_full_match(arg, '-?[0-9]+')
)
SELECT r.request_id, (c.train_id - r.p * 10)::INTEGER AS position, c.train_id, c.asin,
       t.n AS total_elements, t.pages AS total_pages
FROM req r, totals t JOIN catalog c ON TRUE
WHERE r.p >= 0 AND r.p < t.pages AND c.train_id >= r.p * 10 AND c.train_id < r.p * 10 + 10"""

LOOKUP_PRODUCTS_SQL = f"""
WITH {CATALOG_CTE}
SELECT r.request_id, r.arg AS asin, c.asin IS NOT NULL AS found, c.title, c.description, c.brand, c.image_url
FROM api_requests r LEFT JOIN catalog_asin c ON c.asin = r.arg
WHERE r.endpoint = 'product'"""

SAMPLE_PRODUCTS_SQL = f"""
WITH {CATALOG_CTE}
SELECT (row_number() OVER (ORDER BY md5('42:' || asin), train_id) - 1)::INTEGER AS position, train_id, asin
FROM catalog ORDER BY md5('42:' || asin), train_id LIMIT 10"""

_RECS_CTE = """
writes_ne AS (SELECT DISTINCT * FROM rec_writes WHERE len(recommendations) > 0),
entries AS (
  SELECT user_id, window_start, window_end, e.product_id AS product_id, max(e.score::DOUBLE) AS score
  FROM (SELECT user_id, window_start, window_end, unnest(recommendations) AS e FROM writes_ne)
  GROUP BY ALL
),
ranked_all AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, window_start, window_end
                               ORDER BY score DESC, product_id) AS rank
  FROM entries
)"""


def _live_cte(as_of_ms: int) -> str:
    return f"""
live AS (
  SELECT user_id, window_end FROM (
    SELECT user_id, max(window_end) AS window_end FROM writes_ne
    WHERE window_end <= {as_of_ms} GROUP BY user_id)
  WHERE {as_of_ms} < window_end + {_TTL}
)"""


STORE_RECOMMENDATIONS_SQL = f"""
WITH {_RECS_CTE},
latest AS (SELECT user_id, max(window_end) AS window_end FROM writes_ne GROUP BY user_id)
SELECT l.user_id, make_timestamp(l.window_end * 1000) AS written_at,
       make_timestamp((l.window_end + {_TTL}) * 1000) AS expires_at,
       list({{'product_id': r.product_id, 'score': r.score}} ORDER BY r.rank) AS recommendations
FROM latest l JOIN ranked_all r ON r.user_id = l.user_id AND r.window_end = l.window_end
GROUP BY l.user_id, l.window_end"""

MAINTAIN_RECOMMENDATION_STORE_SQL = f"""
SELECT * FROM ({STORE_RECOMMENDATIONS_SQL})
WHERE expires_at > (SELECT make_timestamp(max(window_end) * 1000) FROM rec_writes)"""

LIVE_RECOMMENDATIONS_SQL = f"""
WITH {_RECS_CTE}, {_live_cte(_AS_OF_MS)}
SELECT l.user_id, make_timestamp(l.window_end * 1000) AS written_at,
       make_timestamp((l.window_end + {_TTL}) * 1000) AS expires_at,
       count(DISTINCT r.product_id)::INTEGER AS n_recs
FROM live l JOIN ranked_all r ON r.user_id = l.user_id AND r.window_end = l.window_end
GROUP BY l.user_id, l.window_end"""

RANKED_RECOMMENDATIONS_SQL = f"""
WITH {_RECS_CTE}, {_live_cte(_AS_OF_MS)}
SELECT r.user_id, r.rank::INTEGER AS rank, r.product_id, r.score
FROM live l JOIN ranked_all r ON r.user_id = l.user_id AND r.window_end = l.window_end"""

HYDRATE_RECOMMENDATIONS_SQL = f"""
WITH {CATALOG_CTE}, {_RECS_CTE}, {_live_cte(_AS_OF_MS)}
SELECT r.user_id, r.rank::INTEGER AS rank, c.asin, r.score, c.title, c.description, c.brand, c.image_url
FROM live l JOIN ranked_all r ON r.user_id = l.user_id AND r.window_end = l.window_end
JOIN catalog_asin c ON c.asin = r.product_id"""

_FALLBACK_CTE = """
shuffled AS (
  SELECT row_number() OVER (ORDER BY md5('42:' || asin), train_id) - 1 AS position, asin FROM catalog
),
n_cat AS (SELECT count(*) AS n FROM catalog)"""


def _fallback_for(users: str) -> str:
    """Ten consecutive shuffled slots from an MD5 offset, for each user in ``users``."""
    return f"""
SELECT u.user_id, (j + 1)::INTEGER AS rank, s.asin AS product_id
FROM {users} u, n_cat, range(0, 10) AS g(j)
JOIN shuffled s ON s.position = ((('0x' || substr(md5(u.user_id), 1, 8))::UBIGINT % n_cat.n) + j) % n_cat.n
WHERE j < least(10, n_cat.n)"""


WITH_COLD_START_SQL = f"""
WITH {CATALOG_CTE}, {_RECS_CTE}, {_live_cte(_AS_OF_MS)}, {_FALLBACK_CTE},
users AS (SELECT DISTINCT id::VARCHAR AS user_id FROM app_users),
cold AS (SELECT user_id FROM users WHERE user_id NOT IN (SELECT user_id FROM live))
SELECT r.user_id, r.rank::INTEGER AS rank, r.product_id, r.score, 'stored' AS origin
FROM live l JOIN ranked_all r ON r.user_id = l.user_id AND r.window_end = l.window_end
WHERE l.user_id IN (SELECT user_id FROM users)
UNION ALL
SELECT user_id, rank, product_id, NULL::DOUBLE AS score, 'fallback' AS origin
FROM ({_fallback_for('cold')})"""

_REQUEST_LIVE_CTE = f"""
req AS (
  SELECT request_id, user_id AS account_id, user_id::VARCHAR AS user_id, requested_at,
         epoch_ms(requested_at) AS t
  FROM api_requests WHERE endpoint = 'recommendations' AND user_id IS NOT NULL
),
req_live AS (
  SELECT r.*, (SELECT max(w.window_end) FROM writes_ne w
               WHERE w.user_id = r.user_id AND w.window_end <= r.t AND w.window_end > r.t - {_TTL})
         AS live_end
  FROM req r
)"""

FALLBACK_RATE_DAILY_SQL = f"""
WITH {_RECS_CTE}, {_REQUEST_LIVE_CTE}
SELECT CAST(requested_at AS DATE) AS day, count(*) AS requests,
       count(live_end) AS stored, count(*) - count(live_end) AS fallback,
       (count(*) - count(live_end)) / count(*) AS fallback_share
FROM req_live GROUP BY 1"""

RECOMMENDATION_COVERAGE_SQL = f"""
WITH {CATALOG_CTE}, {_RECS_CTE},
per_product AS (SELECT product_id, count(*) AS n, min(rank) AS best FROM ranked_all GROUP BY product_id)
SELECT a.asin, coalesce(p.n, 0) AS times_recommended, p.best::INTEGER AS best_rank
FROM (SELECT DISTINCT asin FROM catalog) a LEFT JOIN per_product p ON p.product_id = a.asin"""

SERVE_RECOMMENDATIONS_SQL = f"""
WITH {CATALOG_CTE}, {_RECS_CTE}, {_REQUEST_LIVE_CTE}, {_FALLBACK_CTE},
lists AS (
  SELECT * FROM ranked_all
  QUALIFY dense_rank() OVER (PARTITION BY user_id, window_end ORDER BY window_start) = 1
),
stored AS (
  SELECT q.request_id, q.account_id, l.rank, 'stored' AS origin, l.product_id
  FROM req_live q JOIN lists l ON l.user_id = q.user_id AND l.window_end = q.live_end
),
cold_users AS (SELECT DISTINCT user_id FROM req_live WHERE live_end IS NULL),
fb AS ({_fallback_for('cold_users')}),
fallback AS (
  SELECT q.request_id, q.account_id, f.rank, 'fallback' AS origin, f.product_id
  FROM req_live q JOIN fb f ON f.user_id = q.user_id WHERE q.live_end IS NULL
)
SELECT s.request_id, s.account_id AS user_id, s.rank::INTEGER AS rank, s.origin, c.asin, c.title,
       c.description, c.brand, c.image_url
FROM (SELECT * FROM stored UNION ALL SELECT * FROM fallback) s
JOIN catalog_asin c ON c.asin = s.product_id"""


def served_list_clicks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per served list, whether its session went on to open one of the products.

    Also writes the share of clicked lists per origin, to compare stored lists
    with the random fallback.
    """
    out = output_dir(spark, out_dir, "list-clicks")
    insights.served_list_clicks(read_table(spark, tables_dir, "served_lists"),
                                read_table(spark, tables_dir, "product_opens")) \
        .write.mode("overwrite").parquet(f"{out}/clicks")
    clicks = spark.read.parquet(f"{out}/clicks")
    insights.click_summary(clicks).write.mode("overwrite").parquet(f"{out}/summary")
    return clicks


SERVED_LIST_CLICKS_SQL = """
SELECT serve_id, any_value(l.origin) AS origin, count(DISTINCT o.product_id) AS n_opened,
       count(DISTINCT o.product_id) > 0 AS clicked
FROM served_lists l LEFT JOIN product_opens o
  ON o.session_id = l.session_id AND o.opened_at > l.served_at AND list_contains(l.product_ids, o.product_id)
GROUP BY serve_id"""
