"""The raw tables of the recommender, read from a folder of Parquet files.

Each table lives at ``<tables_dir>/<name>.parquet``. Reading goes through
``spark.read.parquet`` so that filters and column selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Schemas of the raw inputs; stream readers need them up front.
VIEW_MESSAGES_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
])

PRODUCT_META_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("image_url_high_res", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

REC_WRITES_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("recommendations", T.ArrayType(T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("score", T.FloatType()),
    ]))),
])

TABLES = ("product_meta", "product_vectors", "view_messages", "app_users",
          "signups", "rec_writes", "api_requests", "catalog_changes", "served_lists", "product_opens")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
