"""The catalog as it stood at any moment.

The history is two tables that only grow: the listings it started from, and
the changes since. When a version ended follows from the product's next
change, so adding changes rewrites nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.text import is_blank

LISTING = ["title", "description", "brand", "image_url"]


def start_history(catalog: DataFrame, path: str) -> None:
    """Begin a history at ``path`` with the listings of ``catalog``; fails if there is one."""
    catalog.select("asin", *LISTING).write.parquet(f"{path}/start")


def add_changes(changes: DataFrame, path: str) -> None:
    """Append catalog changes; those whose title is blank are rejected, as in the catalog itself."""
    changes.filter((F.col("op") == "delete") | ~is_blank("title")).select(
        "change_id", "changed_at", "asin", "op", *LISTING).write.mode("append").parquet(f"{path}/changes")


def read_history(spark: SparkSession, path: str, as_of: datetime | None = None) -> DataFrame:
    """Every version of every listing: ``asin``, ``valid_from``, ``valid_to`` and its content.

    ``valid_from`` is null for what the history started with and ``valid_to`` for
    what is still valid; a version is valid up to but not at ``valid_to``. With
    ``as_of`` only the versions of that moment. Replayed changes count once.
    """
    changes = spark.read.parquet(f"{path}/changes").dropDuplicates(["change_id"])
    after = F.lead("changed_at").over(Window.partitionBy("asin").orderBy("changed_at", "change_id"))
    started = changes.withColumn("valid_to", after).filter("op = 'upsert'").withColumn(
        "image_url", F.coalesce("image_url", F.array().cast("array<string>"))).withColumnRenamed("changed_at", "valid_from")
    first = changes.groupBy("asin").agg(F.min("changed_at").alias("valid_to"))
    columns = ["asin", "valid_from", "valid_to", *LISTING]
    initial = spark.read.parquet(f"{path}/start").join(first, "asin", "left").withColumn("valid_from", F.lit(None).cast("timestamp"))
    versions = initial.select(*columns).union(started.select(*columns)).filter(
        "valid_from is null or valid_to is null or valid_from < valid_to")
    if as_of is None:
        return versions
    return versions.filter((F.coalesce(F.col("valid_from") <= F.lit(as_of), F.lit(True)))
                           & F.coalesce(F.col("valid_to") > F.lit(as_of), F.lit(True)))
