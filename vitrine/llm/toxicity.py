"""Toxicity of documents, learnt from labels by subword embeddings under a linear softmax."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.staging import map_batches, record_batch

SAMPLE_ROWS = 4500  # labelled documents per fit, a third of them toxic where there are enough
STRETCH = 8  # words whose vectors are averaged together
BUCKETS = 1 << 18  # of character runs, by hash
RARE = 20  # uses that a subword needs in the sample to count
DIMENSIONS = 4
MEMO_WORDS = 500_000  # words whose values a task remembers before it starts afresh


def subwords(word: str) -> list[int]:
    """Buckets of a word and of its runs of four to six bytes, its ends marked; one more for words without letters."""
    w = "".join(c for c in word.lower() if c.isalnum())
    if not w:
        return [BUCKETS]
    w = f"<{w}>".encode()
    return [crc32(w) % BUCKETS] + [crc32(w[i:i + n]) % BUCKETS for n in (4, 5, 6) for i in range(len(w) - n + 1)]


class Bags:
    """Distinct words as bags of subwords."""

    def __init__(self, words: list[str]):
        grams, sizes = array("i"), array("i")
        for word in words:
            bag = subwords(word)
            grams.extend(bag)
            sizes.append(len(bag))
        self.grams, self.sizes = np.array(grams, np.int32), np.array(sizes, np.int32)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def means(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[self.grams], self.starts) / self.sizes if len(self.sizes) else np.empty(0)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _stretches(n_words: int) -> np.ndarray:
    return np.arange(0, n_words, STRETCH)


class ToxicityModel:
    """Vectors of subwords and the two-class softmax over their averages.

    A word is the mean of its subwords, and a stretch of ``STRETCH`` words the
    mean of its words. Vectors and softmax are trained together on the
    stretches of labelled documents. A document is judged by its worst stretch,
    so that a long text does not dilute a few insults; a logistic curve turns
    that into the chance of a toxic label.
    """

    def __init__(self, texts: list[str], toxic: list[int], steps: int = 40):
        self.lean = np.zeros(BUCKETS + 1, np.float32)  # softmax of two classes: one number per subword is all it needs
        self.slope, self.offset = 1.0, -30.0
        if len({bool(t) for t, text in zip(toxic, texts, strict=True) if text.split()}) == 2:
            self._train(texts, np.array(toxic, bool), steps)

    def _train(self, texts: list[str], toxic: np.ndarray, steps: int) -> None:
        place: dict[str, int] = {}
        words = array("i")
        ends = []
        for text in texts:
            words.extend(place.setdefault(w, len(place)) for w in text.split())
            ends.append(len(words))
        tokens, begins = np.array(words, np.int32), [0, *ends[:-1]]
        bags = Bags(list(place))
        n_words = len(place)
        del place, words
        starts = np.concatenate([_stretches(e - b) + b for b, e in zip(begins, ends, strict=True)])
        lengths = np.diff(np.r_[starts, len(tokens)])
        label = np.repeat(toxic, [len(_stretches(e - b)) for b, e in zip(begins, ends, strict=True)])
        weight = np.where(label, 0.5 / label.sum(), 0.5 / (~label).sum())  # both classes weigh the same
        uses = np.bincount(bags.grams, np.repeat(np.bincount(tokens, minlength=n_words), bags.sizes), BUCKETS + 1)
        known = uses >= RARE
        known[BUCKETS] = False
        steady = known / np.sqrt(np.maximum(uses, 1))  # common subwords differ by chance: weigh slopes like z-scores
        vectors = np.random.default_rng(3).normal(0, 0.01, (BUCKETS + 1, DIMENSIONS)) * known[:, None]
        softmax = np.outer([-0.5, 0.5], np.ones(DIMENSIONS))
        pace, steepest = np.zeros_like(vectors), 0.0
        for _ in range(steps):
            apart = softmax[1] - softmax[0]
            chance = _logistic(np.add.reduceat(bags.means(vectors @ apart)[tokens], starts) / lengths)
            error = weight * (chance - label)
            by_word = np.bincount(tokens, np.repeat(error / lengths, lengths), n_words) / bags.sizes
            by_gram = np.bincount(bags.grams, np.repeat(by_word, bags.sizes), BUCKETS + 1)
            softmax -= np.outer([-0.5, 0.5], by_gram @ vectors)
            slope = np.outer(by_gram * steady, apart)
            steepest = max(steepest, np.abs(slope).max(), 1e-12)
            pace = 0.8 * pace + 0.2 * slope / steepest
            vectors -= 4.0 * pace
        self.lean = (vectors @ (softmax[1] - softmax[0])).astype(np.float32)
        values = bags.means(self.lean)[tokens]
        self._calibrate(np.array([self.worst(values[b:e]) for b, e in zip(begins, ends, strict=True)]), toxic)

    def _calibrate(self, worst: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logistic curve from worst stretches to labels by Newton's method."""
        middle, spread = worst.mean(), worst.std() + 1e-9
        x = np.column_stack([(worst - middle) / spread, np.ones(len(worst))])
        curve = np.array([1.0, -2.0])
        for _ in range(30):
            p = _logistic(x @ curve)
            curve -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(2), x.T @ (p - toxic))
        self.slope, self.offset = curve[0] / spread, curve[1] - curve[0] * middle / spread

    def worst(self, values: np.ndarray) -> float:
        """The highest mean over the stretches of a text, from the values of its words."""
        starts = _stretches(len(values))
        return float((np.add.reduceat(values, starts) / np.diff(np.r_[starts, len(values)])).max()) if len(values) else 0.0


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the whole texts of documents labelled in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    About ``sample_rows`` labels are drawn by a hash of ``doc_id``, never more
    than twice as many. Rows with a null label or text teach nothing; if only
    one class is left, the model calls every text clean.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, sample_rows / 3 / sizes.get(1, 1)).otherwise(sample_rows * 2 / 3 / sizes.get(0, 1))
    drawn = known.filter(F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * sample_rows)
    rows = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id").limit(
        2 * sample_rows).select("doc_id", "text", "toxic").toPandas().sort_values("doc_id")
    return ToxicityModel(rows["text"].tolist(), rows["toxic"].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every document, judged by its whole text.

    A null text counts as empty. All columns and rows of ``docs`` stay; one
    named ``toxicity`` is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[str, float] = {}
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                texts = [(t or "").split() for t in part.column("text").to_pylist()]
                if len(memo) > MEMO_WORDS:
                    memo.clear()
                new = list({w for t in texts for w in t if w not in memo})
                memo.update(zip(new, Bags(new).means(model.lean).tolist(), strict=True))
                worst = np.array([model.worst(np.fromiter(map(memo.__getitem__, t), float, len(t))) for t in texts])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(_logistic(worst * model.slope + model.offset), pa.float64())],
                    [*part.schema.names, "toxicity"])

    kept = docs.drop("toxicity")
    schema = kept.withColumn("toxicity", F.lit(0.0)).schema
    return map_batches(kept, run, schema)
