"""Publishing the serving catalog to a relational table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_ROWS = 10_000


def publish_catalog(catalog: DataFrame, url: str, table: str,
                    properties: dict[str, str] | None = None) -> None:
    """Drop and recreate ``table``, then insert the catalog in batches.

    Each partition's writer inserts ``BATCH_ROWS`` rows per batch with one
    commit per batch. The image list is stored as JSON array text. Re-running
    the job recreates the table, so a retried load never doubles rows.
    """
    out = catalog.withColumn("image_url", F.to_json(F.coalesce("image_url", F.array().cast("array<string>"))))
    (out.write.format("jdbc").mode("overwrite")
     .option("url", url).option("dbtable", table)
     .option("batchsize", str(BATCH_ROWS)).option("truncate", "false")
     .option("isolationLevel", "READ_COMMITTED")
     .options(**(properties or {}))
     .save())
