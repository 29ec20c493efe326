"""Language identification by word, with spans of mixed-language texts."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.staging import map_batches, record_batch

# Code points at which a script's letters begin, up to the next entry.
SCRIPTS = [
    (0x41, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"), (0x600, "arabic"),
    (0x700, "other"), (0x750, "arabic"), (0x780, "other"), (0x8A0, "arabic"), (0x900, "indic"), (0xE00, "thai"), (0xE80, "lao"),
    (0xF00, "tibetan"), (0x1000, "burmese"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"),
    (0x1780, "khmer"), (0x1800, "other"), (0x1C80, "cyrillic"), (0x1C90, "georgian"), (0x1CC0, "other"), (0x1D00, "latin"),
    (0x1F00, "greek"), (0x2000, "latin"), (0x2C00, "other"), (0x2E80, "han"), (0x3040, "kana"), (0x3100, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD800, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB13, "armenian"), (0xFB1D, "hebrew"),
    (0xFB50, "arabic"), (0xFE00, "other"), (0xFE70, "arabic"), (0xFF00, "latin"), (0xFF65, "kana"), (0xFFA0, "hangul"),
    (0x10000, "other"), (0x20000, "han")]
UNKNOWN = "und"
SWITCH_PENALTY = 12.0  # in nats; what a change of language must gain in word scores
SAMPLE_ROWS = 2000  # documents per fit, about equally many of each language
MEMO_WORDS = 400_000  # words whose scores a task remembers before it starts afresh


def script_of(letter: str) -> str:
    code = ord(letter)
    return next((name for start, name in reversed(SCRIPTS) if code >= start), "latin")


def _letters(word: str) -> str:
    return word.lower() if word.isalpha() else "".join(c for c in word.lower() if c.isalpha())


def _grams(word: str) -> list[str]:
    """The runs of three characters in a word, its ends marked."""
    w = f"<{word}>"
    return [w[i:i + 3] for i in range(len(w) - 2)]


class LanguageModel:
    """Chances of character runs, and of scripts, for each language."""

    def __init__(self, texts: list[str], langs: list[str]):
        self.langs = sorted(set(langs))
        place = {lang: i for i, lang in enumerate(self.langs)}
        words: list[Counter] = [Counter() for _ in self.langs]
        for text, lang in zip(texts, langs, strict=True):
            words[place[lang]].update(text.split())
        counts: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(self.langs))
        scripts: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(self.langs))
        for i, counter in enumerate(words):
            for word, n in counter.items():
                if word := _letters(word):
                    scripts[script_of(word[0])][i] += n
                    for gram in _grams(word):
                        counts[gram][i] += n
        kept = {g: c for g, c in counts.items() if sum(c) >= 5}
        totals = np.maximum(1, np.sum(list(kept.values()) or [[0.0] * len(self.langs)], axis=0))
        self.rows = {g: i for i, g in enumerate(kept, 1)}  # row 0: unknown, no preference
        chance = np.log(np.array([[0.0] * len(self.langs), *kept.values()]) / totals + 1e-7)
        self.chance = chance - chance.max(1, keepdims=True) if self.langs else chance
        share = np.maximum(1, np.sum(list(scripts.values()) or [[0.0] * len(self.langs)], axis=0))
        self.fits = {s: np.array(c) / share >= 0.01 for s, c in scripts.items()}

    def score(self, words: list[str]) -> np.ndarray:
        """Per word, the log-chance of each language, the best at 0, and the number of letters.

        Only languages written in the word's script compete; if there is none,
        all do. A word without letters prefers none.
        """
        letters = [_letters(w) for w in words]
        grams = [[self.rows.get(g, 0) for g in _grams(w)] if w else [0] for w in letters]
        sizes = np.array([len(g) for g in grams])
        flat = np.fromiter((g for gs in grams for g in gs), np.int64, sizes.sum())
        out = np.add.reduceat(self.chance[flat], np.cumsum(sizes) - sizes, axis=0)
        every = np.ones(len(self.langs), bool)
        scripts = [self.fits.get(script_of(w[0]), every) if w else every for w in letters]
        out = np.where(np.array(scripts), out, out.min(1, keepdims=True) - 20.0)
        return np.column_stack([out - out.max(1, keepdims=True), [len(w) for w in letters]])


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi: the language of each word that maximises the scores less ``penalty`` per switch."""
    if len(scores) and scores.shape[1] > 1:
        top = int(scores.sum(0).argmax())
        gain = np.cumsum(np.delete(scores, top, axis=1).max(1) - scores[:, top])
        if (gain - np.minimum.accumulate(np.r_[0.0, gain])[:-1]).max() <= penalty:
            return np.full(len(scores), top)  # no run of words gains enough elsewhere to pay for a switch
    back = np.zeros(scores.shape, np.int64)
    own, now = list(range(scores.shape[1])), [0.0] * scores.shape[1]
    for t, row in enumerate(scores.tolist()):
        lead = max(own, key=now.__getitem__)
        other = now[lead] - penalty
        back[t] = [i if now[i] >= other else lead for i in own]
        now = [(now[i] if now[i] >= other else other) + row[i] for i in own]
    path = np.empty(len(scores), np.int64)
    state = max(own, key=now.__getitem__)
    for t in range(len(scores) - 1, -1, -1):
        path[t] = state
        state = back[t, state]
    return path


def fit_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from whole texts with a non-null ``lang``.

    Takes about ``sample_rows`` documents, the same share per language where
    there are enough, chosen by a hash of ``doc_id``; never more than twice as many.
    """
    known = docs.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [])
    share = sample_rows / len(sizes)
    wanted = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, share / n))])
    rows = known.filter(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000)) < wanted[F.col("lang")] * 1_000_000)
    sample = rows.select("text", "lang").limit(2 * sample_rows).toPandas()
    return LanguageModel(sample["text"].tolist(), sample["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred``, ``score``, ``spans``.

    ``spans`` lists the runs of words of one language: ``lang``, ``start`` and
    ``end`` as word numbers. ``lang_pred`` is the language with most letters
    and ``score`` its share of the letters. Texts that are null or have no
    letter get ``und``, score 0 and no spans; so does every text if the model
    knows no language. Only ``doc_id`` and ``text`` are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[str, int] = {}
        table = np.empty((0, len(model.langs) + 1))

        def learn(texts: list[list[str]]) -> None:
            nonlocal table
            if len(memo) > MEMO_WORDS:
                memo.clear()
            new = list({w for t in texts for w in t if w not in memo})
            if new:
                table = np.concatenate([table[:len(memo)], model.score(new)])
                memo.update(zip(new, range(len(memo), len(memo) + len(new)), strict=True))

        def identify(words: list[str]) -> tuple[str, float, list[dict]]:
            scores = table[np.fromiter(map(memo.__getitem__, words), np.int64, len(words))]
            if not scores[:, -1].sum():
                return UNKNOWN, 0.0, []
            path = best_path(scores[:, :-1], penalty)
            letters = np.bincount(path, scores[:, -1], len(model.langs))
            edges = np.r_[0, np.flatnonzero(path[1:] != path[:-1]) + 1, len(path)].tolist()
            return model.langs[letters.argmax()], float(letters.max() / letters.sum()), [
                {"lang": model.langs[path[s]], "start": s, "end": e} for s, e in zip(edges, edges[1:], strict=False)]

        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                texts = [(t or "").split() if model.langs else [] for t in part.column("text").to_pylist()]
                learn(texts)
                found = [identify(t) for t in texts]
                yield record_batch(
                    doc_id=part.column("doc_id"), lang_pred=pa.array([f[0] for f in found], pa.string()),
                    score=pa.array([f[1] for f in found], pa.float64()), spans=pa.array([f[2] for f in found], pa.list_(
                        pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))))

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id long, lang_pred string, score double,"
                       " spans array<struct<lang: string, start: long, end: long>>")
