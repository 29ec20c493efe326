"""Word vectors learnt from the texts themselves, and text vectors made of them.

Words that stand near the same other words get similar vectors, so "trainer"
comes near "sneaker" although no text holds both. They come from a truncated
singular value decomposition of how much oftener than by chance words meet.
A third of every vector's dimensions depends on the word alone and keeps exact
matches ahead of related ones; a word never seen before has only that part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import ship_package, staged

MEANING, SPELLING = 256, 128  # dimensions that words share by meaning, and those of the word alone
MAX_WORDS = 10_000  # most frequent words that get a vector
MAX_CONTEXTS = 1_000  # most frequent words whose company describes the others
REACH = 5  # words apart that still count as near


class WordVectors(NamedTuple):
    """The known ``words``, a row of ``meaning`` and a ``weight`` for each; ``rare`` weighs unknown words."""

    words: list[str]
    meaning: np.ndarray
    weight: np.ndarray
    rare: float


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def count_company(texts: DataFrame, reach: int = REACH) -> DataFrame:
    """How often two words stand at most ``reach`` apart: ``a``, ``b``, ``n``, in both directions."""
    near = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(reach)), lambda step: F.zip_with(
        "words", F.slice("words", step + 1, F.size("words")), lambda a, b: F.struct(a.alias("a"), b.alias("b")))))
    pairs = texts.select(F.explode(near).alias("p")).select("p.*").filter("b is not null").groupBy("a", "b").count()
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return pairs.select(both.alias("p"), "count").groupBy("p.a", "p.b").agg(F.sum("count").alias("n"))


def _decompose(excess: np.ndarray) -> np.ndarray:
    """Unit rows of the truncated singular value decomposition, ``MEANING`` wide; rows without company are zero."""
    values, directions = np.linalg.eigh(excess.T @ excess)  # the squared singular values, ascending
    top = np.argsort(-values)[:MEANING]
    top = top[values[top] > 1e-6 * values.max(initial=0)]
    rows = excess @ directions[:, top] / values[top] ** 0.25
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.pad(rows / np.where(length > 0, length, 1), ((0, 0), (0, MEANING - len(top)))).astype(np.float32)


def fit_word_vectors(texts: DataFrame, text_col: str = "text_content", max_words: int = MAX_WORDS,
                     max_contexts: int = MAX_CONTEXTS) -> WordVectors:
    """Learn from all ``texts``.

    Words and pairs are counted by Spark. What comes to the driver is one number
    per pair of a known word and a context, so ``max_words`` and
    ``max_contexts`` bound it however many texts there are.
    """
    spark = texts.sparkSession
    texts = staged(texts.select(words_of(F.col(text_col)).alias("words")), "words")
    n_texts = texts.count()
    known = texts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count() \
        .orderBy(F.desc("count"), "word").limit(max_words).collect()
    words = [r["word"] for r in known]
    weight = np.log((n_texts + 1) / (np.array([r["count"] for r in known], dtype=float) + 1)) + 1
    met = np.zeros((len(words), min(len(words), max_contexts)), np.float32)
    if words:
        numbers = F.broadcast(spark.createDataFrame(list(enumerate(words)), "number int, word string"))
        company = count_company(texts).join(numbers.toDF("row", "a"), "a").join(
            numbers.filter(F.col("number") < max_contexts).toDF("context", "b"), "b").select("row", "context", "n").toArrow()
        met[company["row"].to_numpy(), company["context"].to_numpy()] = company["n"].to_numpy()
    by_chance = met.sum(1, keepdims=True) * met.sum(0) / max(met.sum(), 1)
    excess = np.log(np.maximum(met, 1e-9) / np.maximum(by_chance, 1e-9)).clip(0) * (met > 0)
    return WordVectors(words, _decompose(excess.astype(np.float32)), weight, float(np.log(n_texts + 1) + 1))


def save_word_vectors(spark: SparkSession, model: WordVectors, path: str) -> None:
    """Write the model as a table of words; the row without a word holds the weight of unknown ones."""
    rows = [(w, float(n), m.tolist()) for w, n, m in zip(model.words, model.weight, model.meaning, strict=True)]
    spark.createDataFrame([*rows, (None, model.rare, None)], "word string, weight double, meaning array<float>").write.parquet(path)


def load_word_vectors(spark: SparkSession, path: str) -> WordVectors:
    rows = spark.read.parquet(path).collect()
    known = [r for r in rows if r["word"] is not None]
    return WordVectors([r["word"] for r in known], np.array([r["meaning"] for r in known], np.float32).reshape(-1, MEANING),
                       np.array([r["weight"] for r in known]), next(r["weight"] for r in rows if r["word"] is None))


def _spelling(word: str) -> np.ndarray:
    """A direction for a word, from the bits of its hash: nearly at right angles to that of any other."""
    bits = np.unpackbits(np.frombuffer(hashlib.blake2b(word.encode(), digest_size=SPELLING // 8).digest(), np.uint8))
    return (bits * 2.0 - 1) / np.sqrt(SPELLING)


def encode_texts(df: DataFrame, model: WordVectors, text_col: str = "text_content", out: str = "vector",
                 meaning_share: float = 0.5) -> DataFrame:
    """Add ``out``: the weighted sum of the vectors of all words, at length 1.

    ``meaning_share`` of a word's vector is its meaning, the rest its spelling.
    A text without letters and digits has the zero vector.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<float>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, shares = shared.value, np.sqrt([meaning_share, 1 - meaning_share])
        rows = {w: i for i, w in enumerate(model.words)}
        spelling = np.array([_spelling(w) for w in model.words]).reshape(-1, SPELLING)
        table = np.hstack([shares[0] * model.meaning, shares[1] * spelling]) * model.weight[:, None]

        def vector(words: np.ndarray) -> np.ndarray:
            found = [rows.get(w, -1) for w in words]
            total = table[[i for i in found if i >= 0]].sum(0)
            for word in (w for w, i in zip(words, found, strict=True) if i < 0):
                total[MEANING:] += model.rare * shares[1] * _spelling(word)
            return (total / (np.linalg.norm(total) or 1)).astype(np.float32)

        for texts in batches:
            yield pd.Series([vector(words) for words in texts], dtype=object)

    return df.withColumn(out, encode(words_of(F.col(text_col))))
