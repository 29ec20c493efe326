"""Shared pieces of the DuckDB reference SQL that states what the jobs return.

Each job module defines ``<QUERY>_SQL`` constants over views named like
the raw tables; tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from vitrine.operators.catalog import JUNK_MARKER


def sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


# Unicode white space, anywhere and leading or trailing, in RE2 syntax.
SPACE_RE = r"[\s\pZ\x{85}]+"
STRIP_RE = rf"^{SPACE_RE}|{SPACE_RE}$"
QUOTED_RE = "'[^']*'|\"[^\"]*\""
LIST_RE = r"""^\[\s*(?:(?:'[^']*'|"[^"]*")\s*(?:,\s*(?:'[^']*'|"[^"]*")\s*)*)?\]$"""


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, {sql_text(STRIP_RE)}, '', 'g')"


def image_list_sql(expr: str) -> str:
    return (f"CASE WHEN coalesce(regexp_full_match({expr}, {sql_text(LIST_RE)}), false) "
            f"THEN list_transform(regexp_extract_all({expr}, {sql_text(QUOTED_RE)}), "
            f"lambda x: substring(x, 2, length(x) - 2)) ELSE []::VARCHAR[] END")


# The serving catalog: junk dropped, first row per title, images parsed, numbered.
CATALOG_CTE = f"""
catalog_clean AS (
  SELECT * FROM product_meta
  WHERE title IS NULL OR NOT contains(title, {sql_text(JUNK_MARKER)})
),
catalog_kept AS (
  SELECT * FROM catalog_clean
  QUALIFY row_number() OVER (PARTITION BY title ORDER BY line_no) = 1
),
catalog AS (
  SELECT (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS train_id, asin, title,
         description, brand, {image_list_sql('image_url_high_res')} AS image_url
  FROM catalog_kept
),
catalog_asin AS (
  SELECT * FROM catalog QUALIFY row_number() OVER (PARTITION BY asin ORDER BY train_id) = 1
)"""

# Valid views decoded from the topic, with the reason for every rejected message.
DECODE_CTE = """
msg_types AS (
  SELECT msg_offset, msg_ts, msg_value AS v,
         CASE WHEN coalesce(json_valid(msg_value), false) THEN json_type(msg_value) = 'OBJECT'
              ELSE false END AS is_obj
  FROM view_messages
),
msg_fields AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(v, '$.userId') END AS u_t,
    CASE WHEN is_obj THEN json_type(v, '$.productId') END AS p_t,
    CASE WHEN is_obj THEN json_type(v, '$.timestamp') END AS t_t,
    CASE WHEN is_obj THEN len(json_keys(v)) END AS n_keys
  FROM msg_types
),
decoded AS (
  SELECT msg_offset, msg_ts,
    CASE
      WHEN NOT is_obj
        OR (u_t IS NOT NULL AND u_t NOT IN ('VARCHAR', 'NULL'))
        OR (p_t IS NOT NULL AND p_t NOT IN ('VARCHAR', 'NULL'))
        OR (t_t IS NOT NULL AND t_t NOT IN ('BIGINT', 'UBIGINT', 'NULL'))
        OR (CASE WHEN t_t = 'UBIGINT'
                 THEN json_extract_string(v, '$.timestamp')::HUGEINT > 9223372036854775807 END)
        THEN 'malformed'
      WHEN u_t IS NULL OR p_t IS NULL OR t_t IS NULL OR p_t = 'NULL' OR t_t = 'NULL'
        THEN 'missing_field'
      WHEN n_keys <> 3 THEN 'unknown_field'
    END AS reason,
    v
  FROM msg_fields
),
views AS (
  SELECT msg_offset, json_extract_string(v, '$.userId') AS user_id,
         json_extract_string(v, '$.productId') AS product_id,
         json_extract_string(v, '$.timestamp')::BIGINT AS t, epoch_ms(msg_ts) AS arrived
  FROM decoded WHERE reason IS NULL
)"""


def windows_cte(size_ms: int, clock: str = "t") -> str:
    """Anchored windows of signed-in views, by ``clock``, and their per-product counts."""
    return f"""
signed AS (SELECT * REPLACE ({clock} AS t) FROM views WHERE user_id IS NOT NULL),
anchored AS (
  SELECT s.*, a.t0 + ((s.t - a.t0) // {size_ms}) * {size_ms} AS window_start
  FROM signed s JOIN (SELECT user_id, min(t) AS t0 FROM signed GROUP BY user_id) a USING (user_id)
),
wcounts AS (
  SELECT user_id, window_start, window_start + {size_ms} AS window_end, product_id,
         count(*) AS view_count
  FROM anchored GROUP BY ALL
)"""


# One stored vector per product, normalized in double.
ITEMS_CTE = """
items_raw AS (
  SELECT * FROM product_vectors
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_idx) = 1
),
items AS (
  SELECT product_idx, product_id, brand,
         CASE WHEN nrm > 1e-9 THEN list_transform(v, lambda x: x / nrm) ELSE v END AS vector
  FROM (SELECT *, vector::DOUBLE[] AS v,
               sqrt(list_sum(list_transform(vector::DOUBLE[], lambda x: x * x))) AS nrm
        FROM items_raw)
)"""


def split_cte(test_size_num: int = 1, test_size_den: int = 5, n_queries: int = 1000, seed: int = 42) -> str:
    """Seeded MD5 split of the items into query, unused and train rows."""
    return f"""
ordered AS (
  SELECT *, row_number() OVER (ORDER BY md5('{seed}:' || product_id), product_idx) - 1 AS pos
  FROM items
),
sizes AS (
  SELECT n, (n * {test_size_num} + {test_size_den} - 1) // {test_size_den} AS n_test,
         least((n * {test_size_num} + {test_size_den} - 1) // {test_size_den}, {n_queries}) AS n_query
  FROM (SELECT count(*) AS n FROM items)
),
split AS (
  SELECT o.*, CASE WHEN pos < n_query THEN 'query' WHEN pos < n_test THEN 'unused' ELSE 'train' END AS split,
         CASE WHEN pos < n_query THEN pos WHEN pos >= n_test THEN pos - n_test END AS idx
  FROM ordered o, sizes
),
q AS (SELECT idx AS query_index, product_id, vector FROM split WHERE split = 'query'),
tr AS (SELECT idx AS train_index, product_id, brand, vector FROM split WHERE split = 'train')"""
