"""The serving catalog as a saved table, of which a change rewrites only a part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.hashing import hash_bucket
from vitrine.operators.catalog import CATALOG_COLUMNS, apply_catalog_changes
from vitrine.sources.versions import read_parts, replace_parts

PARTS = 64
SCHEMA = "train_id long, asin string, title string, description string, brand string, image_url array<string>, part int"


def save_catalog(catalog: DataFrame, table: str, parts: int = PARTS) -> None:
    """Save ``catalog`` as a table in parts, dealt by product, that ``update_catalog`` keeps current."""
    replace_parts(catalog.withColumn("part", hash_bucket("asin", parts)), table, "part")


def read_catalog(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a saved catalog."""
    return read_parts(spark, table, SCHEMA).select(*CATALOG_COLUMNS)


def update_catalog(changes: DataFrame, table: str, parts: int = PARTS) -> DataFrame:
    """Apply ``changes`` to a saved catalog, writing only the parts of products that change; returns rejected upserts.

    ``parts`` must be what the catalog was saved with.
    """
    spark = changes.sparkSession
    part = hash_bucket("asin", parts)
    touched = [str(r["part"]) for r in changes.select(part.alias("part")).distinct().collect()]
    merged, rejected = apply_catalog_changes(read_parts(spark, table, SCHEMA, touched).drop("part"), changes)
    if touched:
        replace_parts(merged.withColumn("part", part), table, "part", touched)
    return rejected
