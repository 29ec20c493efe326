"""Quality rules for texts: figures with fixed limits, and likeness to trusted texts, in DataFrame functions only."""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import staged

BUCKETS = 10_000  # of hashed single words and pairs
GRID = 10_000  # scores are compared in steps of one part in so many
MARKS = 1 << 25  # bits that mark trusted documents, 4 MB in all
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


class QualityModel(NamedTuple):
    """``weights`` of the buckets, and the score that a text must reach; no weights accept every text."""

    weights: list[float]
    least: float


def _hashes(docs: DataFrame, *others: str) -> DataFrame:
    """``words`` of every text and their hashes, ``codes``; a null text has none."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE), "")
    return docs.select(*others, "text", words.alias("words")).withColumn("codes", F.transform("words", lambda w: F.xxhash64(w)))


def _buckets() -> Column:
    """A bucket for every word, and for every word with the one after it."""
    pairs = F.zip_with("codes", F.slice("codes", F.lit(2), F.size("codes")), lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(BUCKETS)))
    return F.concat(F.transform("codes", lambda a: F.pmod(a, F.lit(BUCKETS))), pairs)


def _score(weights: list[float]) -> Column:
    """Mean weight of the text's buckets, on the grid; null without words."""
    table = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    total = F.aggregate("buckets", F.lit(0.0), lambda sum_, b: sum_ + F.get(table, b))
    return F.when(F.size("buckets") > 0, F.floor(total / F.size("buckets") * GRID) / GRID)


def _weights(good: list[int], all_: list[int]) -> list[float]:
    """Logarithm of how much likelier each bucket is among good texts than among all; 0 for buckets that never occur."""
    used = sum(n > 0 for n in all_)
    shift = math.log((sum(all_) + used) / (sum(good) + used))
    return [math.log((g + 1) / (n + 1)) + shift if n else 0.0 for g, n in zip(good, all_, strict=True)]


def _marked(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents in ``trusted``, and the few others that share a bit with one of them."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    marks = trusted.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("part")).filter(
        F.getbit(byte, (bit % 8).cast("int")) == 1).select("doc_id", "text")


def _trusted_buckets(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id`` and buckets of the documents in ``trusted``, distinct ids.

    Other documents are left out before the join, and buckets are smaller to move than texts.
    """
    rows = _hashes(_marked(docs, trusted), "doc_id").select("doc_id", _buckets().cast("array<short>").alias("buckets"))
    return rows.join(trusted, "doc_id")  # a semi join would be done before the texts are hashed


def fit_quality(docs: DataFrame, trusted: DataFrame, lost: float = 0.01) -> QualityModel:
    """Learn how words of trusted documents differ from those of all documents.

    ``trusted`` lists the ``doc_id`` of good documents. Words and pairs are
    counted in hashed buckets over all of these and over all ``docs``; a bucket
    weighs the logarithm of how much likelier it is among trusted ones. The
    limit is the score that all but a share ``lost`` of the trusted documents
    reach. For that, each half of them is scored by what the other half teaches,
    as documents score higher where their own words were counted.
    """
    # Stored, as Spark then knows how few they are and leaves the documents where they lie.
    trusted = staged(trusted.filter("doc_id is not null").select("doc_id").distinct(), "trusted-ids")
    half = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(2)).cast("int")
    known = staged(_trusted_buckets(docs, trusted).select(half.alias("half"), "buckets"), "trusted-texts")
    all_, good = [0] * BUCKETS, ([0] * BUCKETS, [0] * BUCKETS)
    for r in _hashes(docs).select(F.explode(_buckets()).alias("bucket")).groupBy("bucket").count().collect():
        all_[r["bucket"]] = r["count"]
    for r in known.select("half", F.explode("buckets").alias("bucket")).groupBy("half", "bucket").count().collect():
        good[r["half"]][r["bucket"]] = r["count"]
    both = [a + b for a, b in zip(*good, strict=True)]
    if not any(both):
        return QualityModel([], 0.0)
    least = None
    if any(good[0]) and any(good[1]):
        by_other = F.when(F.col("half") == 0, _score(_weights(good[1], all_))).otherwise(_score(_weights(good[0], all_)))
        scores = known.select(by_other.alias("score")).groupBy("score").count()  # scores lie on a grid, so this stays small
        least = scores.agg(F.percentile("score", F.lit(lost), F.col("count"))).first()[0]
    return QualityModel(_weights(both, all_), -math.inf if least is None else least)


def _repeated_places() -> Column:
    """Where runs of three words start that occur twice or more, from the sorted ``runs`` (hash, place)."""
    same = lambda i, step: F.get("runs", i + step)["h"] == F.get("runs", i)["h"]
    return F.array_sort(F.transform(F.filter(F.sequence(F.lit(0), F.size("runs") - 1), lambda i: F.coalesce(
        same(i, 1), F.lit(False)) | F.coalesce(same(i, -1), F.lit(False))), lambda i: F.get("runs", i)["at"]))


def judge_quality(docs: DataFrame, model: QualityModel, min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """Figures and verdict for every whole text.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (marks such as # or |), ``n_dup_lines`` (lines with a word that
    equal an earlier one), ``n_repeat_words`` (words in runs of three that the
    text repeats), ``base_failed`` (too short, or too much repeated),
    ``quality`` (the model's score, null without words) and ``kept``: neither
    failed nor below the model's limit.

    Null and empty texts have no words, so they fail. Every row gets a row,
    repeated ones and those without ``doc_id`` too; other columns are not read.
    """
    run = lambda i: F.struct(F.xxhash64(F.get("codes", i), F.get("codes", i + 1), F.get("codes", i + 2)).alias("h"), i.alias("at"))
    runs = F.when(F.size("codes") > 3, F.transform(F.sequence(F.lit(0), F.size("codes") - 3), run))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = _hashes(docs, "doc_id").select("*", runs.alias("runs"), lines.alias("lines"), _buckets().alias("buckets"))
    repeats = F.size(F.array_distinct("runs.h")) < F.size("runs")
    rows = rows.withColumn("runs", F.when(repeats, F.array_sort("runs"))).withColumn("places", F.when(
        F.col("runs").isNotNull(), _repeated_places()))
    # A run covers three words, or fewer if the next one starts sooner.
    steps = F.zip_with("places", F.slice("places", F.lit(2), F.size("places")), lambda a, b: F.least(F.lit(3), b - a))
    symbols = F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", ""))
    figures = rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(symbols, F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(steps, F.lit(0), lambda n, x: n + x), F.lit(0)).cast("long").alias("n_repeat_words"),
        (_score(model.weights) if model.weights else F.lit(None).cast("double")).alias("quality"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return figures.select("*", failed.alias("base_failed")).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("quality", F.lit(model.least)) >= model.least))
