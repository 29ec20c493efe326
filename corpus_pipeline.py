"""The corpus pipeline: from raw documents to encoded training text, in five stages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import byte_bpe, exact_dedup, mixing, queries, simhash, toxicity
from vitrine.session import staged
from vitrine.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model calls clean."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).filter(F.col("toxicity") < queries.TOXIC_FROM).drop("toxicity")


def _one_per_group(docs: DataFrame, find_groups: Callable[[DataFrame], DataFrame], group: str,
                   first: Column) -> DataFrame:
    """One row of each group that ``find_groups`` names in its column ``group``: the one with the smallest ``first``.

    Ids may be null or repeated, so groups are found and rows chosen by row
    numbers. These are written with the rows, since a second reading could
    number them otherwise.
    """
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = find_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), F.col(group).alias("_group"))
    chosen = rows.select("_row", "doc_id").join(groups, "_row").groupBy("_group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), first, "_row")).getField("_row").alias("_row"))
    return rows.join(chosen, "_row", "left_semi").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    return _one_per_group(docs, exact_dedup.exact_duplicates, "keep_id", F.bitwise_not("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return _one_per_group(docs, lambda rows: simhash.near_duplicates(rows, shingle_words=3, radius=2),
                          "component_id", F.col("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of a mix of all sources by weight; some are taken twice."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id`` and packed ``ids``."""
    return byte_bpe.encode_documents(docs, queries.ranks_path())


STAGES = [("drop toxic documents", drop_toxic), ("drop exact copies", drop_exact_copies),
          ("drop near duplicates", drop_near_duplicates), ("mix sources", mix_sources), ("encode", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on what the one before has written."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), "pipeline")
    return docs
