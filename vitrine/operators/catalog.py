"""Catalog preparation: from the scraped feed to the serving catalog.

The feed has one row per scraped JSON line with ``line_no`` giving file
order. Preparation drops rows carrying the scraper's script fragment, keeps
the first row per exact title, parses the image-list text and numbers the
kept rows with a gapless ``train_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.lists import parse_quoted_list
from vitrine.functions.text import is_blank, text_part
from vitrine.operators.ordering import assign_row_index, numeric_bucket

# Script fragment that the scraper leaked into some titles.
JUNK_MARKER = "var aPageStart = (new Date()).getTime();"

# Columns of the serving catalog, in order.
CATALOG_COLUMNS = ("train_id", "asin", "title", "description", "brand", "image_url")

# Placeholders of the product card display feed: brand label, description
# label and the image shown when a product has none.
DEFAULT_BRAND_LABEL = "Brand"
DEFAULT_DESCRIPTION_LABEL = "No description available."
DEFAULT_PLACEHOLDER_IMAGE = "https://example.com/images/no-image.jpg"

WANTED_FEED_COLUMNS = ("asin", "title", "description", "brand", "image_url_high_res")

# Buckets used to number catalog rows without a single-task window.
ORDER_BUCKETS = 4096


def flag_scrape_junk(feed: DataFrame, marker: str = JUNK_MARKER) -> DataFrame:
    """Add ``is_junk``: the title contains ``marker`` literally; null titles are clean."""
    return feed.withColumn("is_junk", F.coalesce(F.col("title").contains(marker), F.lit(False)))


def split_scrape_junk(feed: DataFrame, marker: str = JUNK_MARKER) -> tuple[DataFrame, DataFrame]:
    """Split the feed into (clean, junk) rows."""
    flagged = flag_scrape_junk(feed, marker)
    return (flagged.filter(~F.col("is_junk")).drop("is_junk"),
            flagged.filter(F.col("is_junk")).drop("is_junk"))


def select_catalog_columns(feed: DataFrame, extra: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Keep whichever of the wanted feed columns exist, plus ``extra``."""
    keep = [c for c in (*WANTED_FEED_COLUMNS, *extra) if c in feed.columns]
    return feed.select(*keep)


def dedup_titles(feed: DataFrame, order: str = "line_no") -> DataFrame:
    """Keep the first row per exact title; all null titles form one group.

    A grouped ``min_by`` keeps the aggregation partial on the map side, so a
    title shared by a large share of the rows does not land in one task.
    """
    cols = [c for c in feed.columns if c != "title"]
    first = feed.groupBy("title").agg(F.min_by(F.struct(*cols), F.col(order)).alias("_r"))
    return first.select("title", "_r.*").select(*feed.columns)


def duplicate_titles(feed: DataFrame) -> DataFrame:
    """Non-null titles occurring more than once, with counts, most frequent first."""
    return (feed.filter(F.col("title").isNotNull())
            .groupBy("title").agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1)
            .orderBy(F.desc("n_rows"), "title"))


def cleaning_report(feed: DataFrame, marker: str = JUNK_MARKER) -> DataFrame:
    """One row: raw, junk, after-filter and final row counts, duplicated titles.

    One grouped pass per title, then a global aggregate of the per-title counts.
    """
    per_title = (flag_scrape_junk(feed, marker)
                 .groupBy("title")
                 .agg(F.count(F.lit(1)).alias("n_raw"),
                      F.count_if(~F.col("is_junk")).alias("n_clean")))
    return per_title.agg(
        F.coalesce(F.sum("n_raw"), F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce(F.sum(F.col("n_raw") - F.col("n_clean")), F.lit(0)).cast("long").alias("junk_rows"),
        F.coalesce(F.sum("n_clean"), F.lit(0)).cast("long").alias("after_filter_rows"),
        F.count_if(F.col("n_clean") > 0).cast("long").alias("final_rows"),
        F.count_if(F.col("title").isNotNull() & (F.col("n_raw") > 1)).cast("long")
        .alias("duplicated_titles"))


def normalize_image_urls(feed: DataFrame, source: str = "image_url_high_res",
                         target: str = "image_url") -> DataFrame:
    """Parse the image-list text into ``array<string>``; anything else gives []."""
    if source not in feed.columns:
        return feed.withColumn(target, F.array().cast("array<string>"))
    return feed.withColumn(target, parse_quoted_list(source))


def number_catalog(rows: DataFrame, order: str = "line_no", range_source: DataFrame | None = None) -> DataFrame:
    """Assign ``train_id``: the gapless 0-based rank of ``order``.

    Buckets follow the value range of ``order`` in ``range_source`` (default
    ``rows``); a superset such as the raw feed gives the same order and lets
    the range come from a one-column scan instead of the kept rows' plan.
    """
    bucket = numeric_bucket(range_source if range_source is not None else rows, order, ORDER_BUCKETS)
    return assign_row_index(rows, [order], bucket, "train_id")


def prepare_catalog(feed: DataFrame, marker: str = JUNK_MARKER) -> DataFrame:
    """Serving catalog: drop junk, first row per title, parse images, number rows."""
    clean, _ = split_scrape_junk(feed, marker)
    kept = dedup_titles(select_catalog_columns(clean))
    parsed = normalize_image_urls(kept)
    numbered = number_catalog(parsed, "line_no", feed.select("line_no"))
    for c in ("title", "description", "brand"):
        if c not in numbered.columns:
            numbered = numbered.withColumn(c, F.lit(None).cast("string"))
    return numbered.select(*CATALOG_COLUMNS)


def catalog_by_asin(catalog: DataFrame, cols: tuple[str, ...] = CATALOG_COLUMNS) -> DataFrame:
    """One catalog row per asin: the one with the lowest ``train_id``."""
    rest = [c for c in cols if c != "asin"]
    return (catalog.groupBy("asin")
            .agg(F.min_by(F.struct(*rest), F.col("train_id")).alias("_r"))
            .select("asin", "_r.*"))


def product_text(catalog: DataFrame, out: str = "text_content") -> DataFrame:
    """Title, description and brand, each stripped, skipping null, empty and
    ``nan`` parts, joined by one space."""
    parts = [text_part(c) if c in catalog.columns else F.lit(None).cast("string")
             for c in ("title", "description", "brand")]
    return catalog.withColumn(out, F.concat_ws(" ", *parts))


def drop_empty_text(df: DataFrame, col: str = "text_content") -> DataFrame:
    """Keep rows whose text is non-empty, as the embedding stage requires."""
    return df.filter(F.length(col) > 0)


def product_view(catalog: DataFrame) -> DataFrame:
    """Public projection of a catalog row."""
    return catalog.select("asin", "title", "description", "brand", "image_url")


def product_cards(catalog: DataFrame, placeholder_image: str = DEFAULT_PLACEHOLDER_IMAGE) -> DataFrame:
    """Display feed: first image or a placeholder, and labels for a missing
    brand or description (null or empty; blank text is kept)."""
    return catalog.select(
        "train_id", "asin", "title",
        F.coalesce(F.get("image_url", 0), F.lit(placeholder_image)).alias("image"),
        F.coalesce(F.nullif("brand", F.lit("")), F.lit(DEFAULT_BRAND_LABEL)).alias("brand_label"),
        F.coalesce(F.nullif("description", F.lit("")), F.lit(DEFAULT_DESCRIPTION_LABEL))
        .alias("description_label"))


def title_exists(candidates: DataFrame, catalog: DataFrame, title_col: str = "title") -> DataFrame:
    """Add ``exists``: some catalog row has exactly this title (null -> false)."""
    titles = catalog.select(F.col("title").alias("_t")).filter(F.col("_t").isNotNull()).distinct()
    return (candidates.join(titles.withColumn("_hit", F.lit(True)),
                            candidates[title_col] == F.col("_t"), "left")
            .withColumn("exists", F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_t", "_hit"))


def texts_by_product(catalog: DataFrame) -> DataFrame:
    """``product_id`` and non-empty ``text_content`` of each product's first row."""
    placed = catalog.fillna({"train_id": 0})  # a product new to the catalog has one row, without a number
    return drop_empty_text(product_text(catalog_by_asin(placed))).select(F.col("asin").alias("product_id"), "text_content")


def vectors_to_refresh(before: DataFrame, after: DataFrame, vectors: DataFrame) -> DataFrame:
    """What to do with each product's stored vector once the catalog has changed.

    ``add`` a product without a vector, ``replace`` one whose text differs or
    was not in the catalog, ``delete`` a vector whose product is gone, ``keep``
    the rest. Products with empty text count as absent. ``text_content`` holds
    the text to embed, else null.
    """
    stored = vectors.select("product_id").distinct().withColumn("_stored", F.lit(True))
    text = F.col("text_content")
    action = (F.when(F.col("_stored").isNull(), "add").when(text.isNull(), "delete")
              .when(text.eqNullSafe(F.col("_before")), "keep").otherwise("replace"))
    return (texts_by_product(after).join(stored, "product_id", "full")
            .join(texts_by_product(before).withColumnRenamed("text_content", "_before"), "product_id", "left")
            .select("product_id", action.alias("action"), text)
            .withColumn("text_content", F.when(F.col("action").isin("add", "replace"), text)))


def apply_catalog_changes(catalog: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a change feed into the catalog; returns (merged, rejected upserts).

    Replayed lines (same ``change_id``) count once. Upserts with a null or
    blank title are rejected. Per asin the change with the greatest
    (changed_at, change_id) wins: a delete removes every row of the asin, an
    upsert replaces them with one row keeping the smallest ``train_id``.
    """
    distinct = changes.dropDuplicates(["change_id"])
    bad = (F.col("op") == "upsert") & is_blank("title")
    rejected = distinct.filter(bad)
    valid = distinct.filter(~bad)
    winners = (valid.groupBy("asin")
               .agg(F.max_by(F.struct("op", "title", "description", "brand", "image_url"),
                             F.struct("changed_at", "change_id")).alias("_w"))
               .select("asin", "_w.*"))
    base_ids = catalog.groupBy("asin").agg(F.min("train_id").alias("train_id"))
    upserts = (winners.filter(F.col("op") == "upsert")
               .join(base_ids, "asin", "left")
               .select("train_id", "asin", "title", "description", "brand",
                       F.coalesce("image_url", F.array().cast("array<string>")).alias("image_url")))
    unchanged = catalog.join(winners.select("asin"), "asin", "left_anti").select(*CATALOG_COLUMNS)
    return unchanged.unionByName(upserts), rejected
