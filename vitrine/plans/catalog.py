"""Catalog jobs over the scraped feed (``product_meta``) and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import catalog as C
from vitrine.operators import history, listings, saved_catalog
from vitrine.plans.sql_fragments import CATALOG_CTE, SPACE_RE, image_list_sql, sql_text, strip_sql
from vitrine.sources.tables import read_table


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_meta")


def serving_catalog(spark: SparkSession, tables_dir: str, materialize: bool = False) -> DataFrame:
    """The prepared serving catalog (see ``prepare_catalog``).

    ``materialize`` checkpoints it once for plans that read it several times.
    """
    catalog = C.prepare_catalog(feed(spark, tables_dir))
    return catalog.checkpoint(eager=True) if materialize else catalog


def output_dir(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    """``out_dir``, or a fresh folder below ``spark.checkpoint.dir``."""
    from vitrine.session import new_run_dir
    return out_dir or new_run_dir(spark, purpose)


def split_scrape_junk(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per feed row: is the title scraper junk?

    Writes the clean and the junk rows as two outputs in one pass
    (``rows/is_junk=false`` and ``rows/is_junk=true``) and returns the flags.
    """
    out = output_dir(spark, out_dir, "scrape-junk")
    C.flag_scrape_junk(feed(spark, tables_dir)).write.mode("overwrite") \
        .partitionBy("is_junk").parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows").select(
        "line_no", "asin", F.col("is_junk").cast("boolean").alias("is_junk"))


def dedup_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, _ = C.split_scrape_junk(feed(spark, tables_dir))
    return C.dedup_titles(clean.select("line_no", "asin", "title"))


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.duplicate_titles(feed(spark, tables_dir).select("title"))


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cleaning_report(feed(spark, tables_dir).select("title"))


def normalize_image_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.normalize_image_urls(feed(spark, tables_dir)).select("line_no", "image_url")


def product_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.product_text(serving_catalog(spark, tables_dir)).select("train_id", "asin", "text_content")


def drop_empty_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_empty_text(product_text(spark, tables_dir))


def title_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    upserts = (read_table(spark, tables_dir, "catalog_changes")
               .filter(F.col("op") == "upsert").select("change_id", "title")
               .dropDuplicates(["change_id"]))
    return C.title_exists(upserts, serving_catalog(spark, tables_dir)).select("change_id", "title", "exists")


def product_cards(spark: SparkSession, tables_dir: str,
                  placeholder_image: str = C.DEFAULT_PLACEHOLDER_IMAGE) -> DataFrame:
    return C.product_cards(serving_catalog(spark, tables_dir), placeholder_image)


def prepare_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    jdbc_url: str | None = None, jdbc_table: str = "products") -> DataFrame:
    """The serving catalog, written as a Parquet table and as CSV with a header.

    With ``jdbc_url`` the relational serving table is replaced as well. The
    cleaning counts are printed. Returns the written catalog.
    """
    from vitrine.sources.files import write_catalog_csv
    out = output_dir(spark, out_dir, "catalog")
    raw = feed(spark, tables_dir)
    C.prepare_catalog(raw).write.mode("overwrite").parquet(f"{out}/catalog")
    catalog = spark.read.parquet(f"{out}/catalog")
    write_catalog_csv(catalog, f"{out}/catalog_csv")
    if jdbc_url:
        from vitrine.sources.jdbc import publish_catalog
        publish_catalog(catalog, jdbc_url, jdbc_table)
    print({"cleaning_report": C.cleaning_report(raw.select("title")).first().asDict()})
    return catalog


def catalog_csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalog as one CSV data set with a header and read it back typed."""
    from vitrine.session import new_run_dir
    from vitrine.sources.files import read_catalog_csv, write_catalog_csv
    target = f"{out_dir or new_run_dir(spark, 'catalog-csv')}/catalog_csv"
    write_catalog_csv(serving_catalog(spark, tables_dir), target)
    return read_catalog_csv(spark, target)


def apply_catalog_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalog after the change feed; rejected upserts are quarantined.

    The catalog is saved in parts, and the changes become its next version by
    writing the parts of changed products.
    """
    out = output_dir(spark, out_dir, "catalog-changes")
    saved_catalog.save_catalog(serving_catalog(spark, tables_dir), f"{out}/catalog")
    rejected = saved_catalog.update_catalog(read_table(spark, tables_dir, "catalog_changes"), f"{out}/catalog")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_changes")
    return saved_catalog.read_catalog(spark, f"{out}/catalog")


def catalog_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each listing with the time it was valid, kept as a table that later changes are added to."""
    out = output_dir(spark, out_dir, "catalog-history")
    history.start_history(serving_catalog(spark, tables_dir), out)
    history.add_changes(read_table(spark, tables_dir, "catalog_changes"), out)
    return history.read_history(spark, out)


def refresh_product_vectors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per product, what the catalog changes mean for its stored vector.

    Writes ``texts_to_embed`` and ``vectors_to_delete`` for the jobs that
    carry it out; a replaced vector is in both.
    """
    out = output_dir(spark, out_dir, "vector-refresh")
    before = serving_catalog(spark, tables_dir, True)
    after, _ = C.apply_catalog_changes(before, read_table(spark, tables_dir, "catalog_changes"))
    C.vectors_to_refresh(before, after, read_table(spark, tables_dir, "product_vectors")) \
        .write.mode("overwrite").parquet(f"{out}/actions")
    actions = spark.read.parquet(f"{out}/actions")
    actions.filter(F.col("action").isin("add", "replace")).select("product_id", "text_content") \
        .write.mode("overwrite").parquet(f"{out}/texts_to_embed")
    actions.filter(F.col("action").isin("delete", "replace")).select("product_id") \
        .write.mode("overwrite").parquet(f"{out}/vectors_to_delete")
    return actions


def maintain_vector_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None, nlist: int = 128) -> DataFrame:
    """Bring the saved index of product texts up to date with the catalog changes.

    Per product of the changed catalog, what was done, its vector and its cell.
    An ``index_dir`` without an index is an error; without ``index_dir`` the
    index of the catalog before the changes is built first.
    """
    from vitrine.operators import saved_index
    before = serving_catalog(spark, tables_dir, True)
    if index_dir is None:
        index_dir = output_dir(spark, None, "text-index")
        saved_index.build_index(C.texts_by_product(before), index_dir, nlist)
    after, _ = C.apply_catalog_changes(before, read_table(spark, tables_dir, "catalog_changes"))
    return saved_index.update_index(C.texts_by_product(after), index_dir)


def near_duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog listings in groups of nearly the same title, such as one item in several sizes."""
    return listings.near_duplicate_listings(serving_catalog(spark, tables_dir))


def products_without_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    vec = read_table(spark, tables_dir, "product_vectors").select(F.col("product_id").alias("asin"))
    return serving_catalog(spark, tables_dir).join(vec, "asin", "left_anti").select("train_id", "asin", "title")


def orphan_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    asins = serving_catalog(spark, tables_dir).select(F.col("asin").alias("product_id"))
    return read_table(spark, tables_dir, "product_vectors").select("product_idx", "product_id") \
        .join(asins, "product_id", "left_anti").select("product_idx", "product_id")


# Reference SQL (DuckDB) for the jobs above, over views named like the tables.

CATALOG_HISTORY_SQL = f"""
WITH {CATALOG_CTE},
valid AS (
  SELECT DISTINCT ON (change_id) * FROM catalog_changes
  WHERE op = 'delete' OR length({strip_sql('title')}) > 0
),
later AS (SELECT *, lead(changed_at) OVER (PARTITION BY asin ORDER BY changed_at, change_id) AS valid_to FROM valid),
versions AS (
  SELECT c.asin, NULL::TIMESTAMPTZ AS valid_from, f.valid_to, title, description, brand, image_url
  FROM catalog c LEFT JOIN (SELECT asin, min(changed_at) AS valid_to FROM valid GROUP BY asin) f USING (asin)
  UNION ALL
  SELECT asin, changed_at, valid_to, title, description, brand, coalesce(image_url, []) FROM later WHERE op = 'upsert'
)
SELECT * FROM versions WHERE valid_from IS NULL OR valid_to IS NULL OR valid_from < valid_to"""

SPLIT_SCRAPE_JUNK_SQL = f"""
SELECT line_no, asin, coalesce(contains(title, {sql_text(C.JUNK_MARKER)}), false) AS is_junk
FROM product_meta"""

DEDUP_TITLES_SQL = f"WITH {CATALOG_CTE} SELECT line_no, asin, title FROM catalog_kept"

DUPLICATE_TITLES_SQL = """
SELECT title, count(*) AS n_rows FROM product_meta WHERE title IS NOT NULL
GROUP BY title HAVING count(*) > 1 ORDER BY n_rows DESC, title"""

CLEANING_REPORT_SQL = f"""
WITH {CATALOG_CTE}
SELECT (SELECT count(*) FROM product_meta) AS raw_rows,
       (SELECT count(*) FROM product_meta WHERE contains(title, {sql_text(C.JUNK_MARKER)})) AS junk_rows,
       (SELECT count(*) FROM catalog_clean) AS after_filter_rows,
       (SELECT count(*) FROM catalog_kept) AS final_rows,
       (SELECT count(*) FROM (SELECT title FROM product_meta WHERE title IS NOT NULL
                              GROUP BY title HAVING count(*) > 1)) AS duplicated_titles"""

NORMALIZE_IMAGE_URLS_SQL = f"""
SELECT line_no, {image_list_sql('image_url_high_res')} AS image_url FROM product_meta"""


def _part(c: str) -> str:
    s = strip_sql(c)
    return f"CASE WHEN {s} = '' OR {s} = 'nan' THEN NULL ELSE {s} END"


PRODUCT_TEXT_SQL = f"""
WITH {CATALOG_CTE}
SELECT train_id, asin, concat_ws(' ', {_part('title')}, {_part('description')}, {_part('brand')}) AS text_content
FROM catalog"""

DROP_EMPTY_TEXT_SQL = f"SELECT * FROM ({PRODUCT_TEXT_SQL}) WHERE length(text_content) > 0"

TITLE_EXISTS_SQL = f"""
WITH {CATALOG_CTE}
SELECT change_id, title,
       coalesce(title IN (SELECT title FROM catalog WHERE title IS NOT NULL), false) AS "exists"
FROM (SELECT DISTINCT change_id, title FROM catalog_changes WHERE op = 'upsert')"""

PRODUCT_CARDS_SQL = f"""
WITH {CATALOG_CTE}
SELECT train_id, asin, title,
       coalesce(image_url[1], {sql_text(C.DEFAULT_PLACEHOLDER_IMAGE)}) AS image,
       coalesce(nullif(brand, ''), {sql_text(C.DEFAULT_BRAND_LABEL)}) AS brand_label,
       coalesce(nullif(description, ''), {sql_text(C.DEFAULT_DESCRIPTION_LABEL)}) AS description_label
FROM catalog"""

PREPARE_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"


def _null_token(c: str) -> str:
    from vitrine.sources.files import NULL_TOKENS
    tokens = ", ".join(sql_text(t) for t in NULL_TOKENS)
    return f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"


CATALOG_CSV_ROUND_TRIP_SQL = f"""
WITH {CATALOG_CTE}
SELECT train_id, {_null_token('asin')} AS asin, {_null_token('title')} AS title,
       {_null_token('description')} AS description, {_null_token('brand')} AS brand,
       to_json(image_url)::VARCHAR AS image_url
FROM catalog"""

APPLY_CATALOG_CHANGES_SQL = f"""
WITH {CATALOG_CTE},
changes AS (SELECT DISTINCT * FROM catalog_changes),
valid AS (
  SELECT * FROM changes
  WHERE NOT (op = 'upsert' AND (title IS NULL OR {strip_sql('title')} = ''))
),
win AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT train_id, asin, title, description, brand, image_url FROM catalog
WHERE asin NOT IN (SELECT asin FROM win)
UNION ALL
SELECT (SELECT min(c.train_id) FROM catalog c WHERE c.asin = w.asin) AS train_id, asin, title,
       description, brand, coalesce(image_url, []::VARCHAR[]) AS image_url
FROM win w WHERE op = 'upsert'"""

PRODUCTS_WITHOUT_VECTORS_SQL = f"""
WITH {CATALOG_CTE}
SELECT train_id, asin, title FROM catalog
WHERE asin NOT IN (SELECT product_id FROM product_vectors)"""

ORPHAN_VECTORS_SQL = f"""
WITH {CATALOG_CTE}
SELECT product_idx, product_id FROM product_vectors
WHERE product_id NOT IN (SELECT asin FROM catalog)"""

NEAR_DUPLICATE_LISTINGS_SQL = f"""
WITH RECURSIVE {CATALOG_CTE},
worded AS (
  SELECT train_id, asin, list_distinct(list_filter(
           string_split_regex(lower(title), {sql_text(SPACE_RE)}), lambda w: w <> '')) AS words
  FROM catalog WHERE title IS NOT NULL
),
alike AS (
  SELECT a.train_id AS a, b.train_id AS b FROM worded a JOIN worded b ON a.train_id <> b.train_id
  WHERE len(a.words) > 0 AND 9 * len(list_intersect(a.words, b.words)) >= 4 * (len(a.words) + len(b.words))
),
reached AS (SELECT a, b FROM alike UNION SELECT r.a, l.b FROM reached r JOIN alike l ON l.a = r.b),
grouped AS (SELECT a AS train_id, least(a, min(b)) AS group_id FROM reached GROUP BY a)
SELECT train_id, asin, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM grouped JOIN worded USING (train_id)"""

_TEXT_SQL = f"concat_ws(' ', {_part('title')}, {_part('description')}, {_part('brand')})"

REFRESH_PRODUCT_VECTORS_SQL = f"""
WITH old AS (SELECT asin, arg_min({_TEXT_SQL}, train_id) AS txt FROM ({PREPARE_CATALOG_SQL}) GROUP BY asin),
new AS (SELECT asin, arg_min({_TEXT_SQL}, coalesce(train_id, 0)) AS txt FROM ({APPLY_CATALOG_CHANGES_SQL}) GROUP BY asin),
present AS (SELECT * FROM new WHERE txt <> ''),
stored AS (SELECT DISTINCT product_id FROM product_vectors),
acted AS (
  SELECT coalesce(p.asin, s.product_id) AS product_id, p.txt,
         CASE WHEN s.product_id IS NULL THEN 'add' WHEN p.asin IS NULL THEN 'delete'
              WHEN p.txt = o.txt THEN 'keep' ELSE 'replace' END AS action
  FROM present p FULL JOIN stored s ON p.asin = s.product_id LEFT JOIN old o ON o.asin = p.asin
)
SELECT product_id, action, CASE WHEN action IN ('add', 'replace') THEN txt END AS text_content FROM acted"""
