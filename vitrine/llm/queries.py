"""Jobs of (spark, tables_dir) that apply the training-data operators to whole tables."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    byte_bpe,
    collocations,
    exact_dedup,
    languages,
    manifest,
    mixing,
    quality,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
    url_rules,
    vector_dedup,
)
from vitrine.sources.tables import read_table

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}
TOXIC_FROM = 0.7  # score at which a document counts as toxic
SHARDS = 24
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def ranks_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _fold(folds: int):
    """Part of the documents that a row belongs to, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document keeps once passages of 50 words known from smaller ids are gone."""
    kept = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by listed rules or else by mined ones."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts: the one with the largest id."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(_fold(3) != 1)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def find_near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.95)


def encode_and_decode(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    path = ranks_path(tokenizer_dir)
    encoded = byte_bpe.encode_documents(read_table(spark, tables_dir, "documents"), path)
    return byte_bpe.decode_documents(encoded, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by two bits or less."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, radius=2)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to shards in random order; returns where each one lies."""
    written = sharding.write_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        sharding.key_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    found = languages.identify_languages(docs, languages.fit_languages(docs.filter(_fold(5) != 0)))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that a mix of all sources by weight takes, and the shards that its copies go to."""
    plan = mixing.plan_mixture(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def verify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proof of every document, and whether it still leads to the root after a fifth of them lost their capitals."""
    docs = read_table(spark, tables_dir, "documents")
    digest = lambda text: manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"),
                         F.when(_fold(5) == 0, digest(lowered)).alias("changed"))
    proofs = manifest.prove_leaves(manifest.build_manifest(leaves.withColumn("claimed", F.coalesce("changed", "leaf"))))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations.mine_collocations(read_table(spark, tables_dir, "documents"), min_count=100, max_words=5, top=2000)


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures of every document, and whether it is good enough by fixed limits and by likeness to good ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels").filter("quality = 1"))
    return quality.judge_quality(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
