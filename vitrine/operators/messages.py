"""Producing view messages as the API publishes them to the view topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def view_messages_from_requests(requests: DataFrame) -> DataFrame:
    """One message per product-detail request, keyed by the product id.

    The value is compact JSON ``{"userId":U,"productId":P,"timestamp":T}``
    with the user id as text, or JSON null for anonymous views.
    """
    req = requests.filter(F.col("endpoint") == "product")
    body = F.struct(F.col("user_id").cast("string").alias("userId"),
                    F.col("arg").alias("productId"),
                    F.unix_millis("requested_at").alias("timestamp"))
    return req.select("request_id", F.col("arg").alias("msg_key"),
                      F.to_json(body, {"ignoreNullFields": "false"}).alias("msg_value"))
