"""File exports and imports: catalog CSV, Parquet artifacts, metric reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field values read back as missing from a catalog CSV.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>")

CATALOG_CSV_SCHEMA = T.StructType([
    T.StructField("train_id", T.LongType()),
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("image_url", T.StringType()),
])

_CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_catalog_csv(catalog: DataFrame, path: str) -> None:
    """One CSV data set with a header; arrays as JSON text; every value quoted.

    Quoting every value keeps an empty string distinct from a missing one.
    """
    out = catalog
    for f in catalog.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            out = out.withColumn(f.name, F.to_json(f.name))
    (out.write.mode("overwrite").options(**_CSV_OPTIONS)
     .option("quoteAll", "true").option("emptyValue", '""').csv(path))


def read_catalog_csv(spark: SparkSession, path: str,
                     schema: T.StructType = CATALOG_CSV_SCHEMA,
                     null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Read a catalog CSV with an explicit schema; null tokens become null.

    A missing path raises, as Spark's file scan does.
    """
    df = (spark.read.options(**_CSV_OPTIONS).option("mode", "FAILFAST")
          .schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
          .csv(path))
    cols = []
    for f in schema.fields:
        c = F.when(~F.coalesce(F.col(f.name).isin(*null_tokens), F.lit(False)), F.col(f.name))
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def save_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


# Fields of a scraped catalog line that the catalog uses; others are ignored.
CATALOG_JSON_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("imageURLHighRes", T.StringType()),
])


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Read scraped catalog JSON lines (gzip or plain) in feed shape, with ``line_no``.

    List-valued fields are kept as their JSON text (``image_url_high_res`` is
    parsed later). File order matters to title deduplication, so every row's
    file, split start and position within its task are captured at the scan,
    before any shuffle; ``line_no`` is then the gapless rank of that order,
    numbered per input split (one bucket per split, so no single-task window).
    """
    from vitrine.operators.ordering import assign_row_index

    raw = spark.read.schema(CATALOG_JSON_SCHEMA).json(path)
    pos = F.monotonically_increasing_id()
    scanned = raw.select(
        "*", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        (pos - F.shiftleft(F.shiftright(pos, 33), 33)).alias("_row"))
    scanned = scanned.checkpoint(eager=True)
    splits = scanned.select("_file", "_block").distinct()
    # One row per input split: bounded by the number of scan tasks.
    split_rank = splits.select("_file", "_block",
                               F.row_number().over(Window.orderBy("_file", "_block")).alias("_split"))
    ranked = scanned.join(F.broadcast(split_rank), ["_file", "_block"])
    numbered = assign_row_index(ranked, ["_split", "_row"], F.col("_split").cast("long"), "line_no")
    return numbered.select("asin", "title", "description", "brand",
                           F.col("imageURLHighRes").alias("image_url_high_res"), "line_no")
