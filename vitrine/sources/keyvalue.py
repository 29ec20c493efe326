"""Export of the recommendation store as one key-value record per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_store(store: DataFrame, path: str, prefix: str = "recommendations:") -> None:
    """Write ``key``, product -> score text map, and expiry in epoch seconds.

    Each record replaces the user's whole hash in a key-value store; a
    loader sets the expiry with the value, so a list and its TTL stay together.
    """
    fields = F.map_from_entries(F.transform("recommendations", lambda r: F.struct(
        r["product_id"], r["score"].cast("string"))))
    (store.select(F.concat(F.lit(prefix), "user_id").alias("key"), fields.alias("fields"),
                  F.unix_seconds("expires_at").alias("expire_at"))
     .write.mode("overwrite").json(path))
