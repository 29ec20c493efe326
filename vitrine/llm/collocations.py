"""Phrases whose words stand together more often than chance, mined from whole texts by language.

Phrases are counted length by length. Only those whose shorter parts are
frequent enough can be so themselves; these candidates go into tries that
every task reads, in which the states of all text positions advance together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.staging import map_batches, record_batch
from vitrine.session import staged

# Phrases in one trie, and words in one list of known words; with more, texts are read once for each part.
PART_ROWS = 500_000
DOCS_AT_ONCE = 500
CODES_AT_ONCE = 4_000_000

WORD, SPACE, BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = SPACE
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of ``texts``, A-Z lower-cased, with the number of each one's text and piece.

    Pieces end at punctuation, line breaks and the text's end.
    """
    texts = pa.concat_arrays([texts.cast(pa.binary()).fill_null(b"")])
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    kind = _KIND[data]
    inside, first = kind == WORD, np.zeros(len(data), bool)
    first[ends[:-1][np.diff(ends) > 0]] = True
    starts = np.flatnonzero(inside & (first | ~np.r_[False, inside[:-1]]))
    pieces = np.cumsum((kind == BREAK) | first)[starts]
    offsets = np.r_[np.cumsum(inside)[starts] - 1, inside.sum()].astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]].tobytes())])
    return words, np.searchsorted(ends, starts, side="right") - 1, pieces


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(i, DOCS_AT_ONCE) for b in batches for i in range(0, len(b), DOCS_AT_ONCE))


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every word: ``lang``, ``word``, ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            words, texts, _ = split_words(part.column("text"))
            counts = pa.table({"lang": part.column("lang").take(pa.array(texts)), "word": words.cast(pa.string())}).group_by(
                ["lang", "word"]).aggregate([([], "count_all")]).select(["lang", "word", "count_all"])
            yield from counts.rename_columns(["lang", "word", "n"]).to_batches()

    return map_batches(docs, run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _encode(docs: DataFrame, known: pa.Array, first: int) -> DataFrame:
    """Put the numbers of ``known`` words, from ``first``, into ``ids``: 32-bit integers, -1 for others and after each piece."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            words, texts, pieces = split_words(part.column("text"))
            ends = np.r_[pieces[1:] != pieces[:-1], True][:len(pieces)]
            place = np.arange(len(pieces)) + np.cumsum(ends) - ends
            before = b"".join(x.as_py() or b"" for x in part.column("ids"))
            ids = np.frombuffer(before, np.int32).copy() if before else np.full(len(pieces) + ends.sum(), -1, np.int32)
            found = pc.index_in(words, value_set=shared.value).fill_null(-1).to_numpy(zero_copy_only=False)
            ids[place[found >= 0]] = found[found >= 0] + first
            sizes = np.bincount(texts, minlength=len(part)) + np.bincount(texts[ends], minlength=len(part))
            offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32) * 4
            yield record_batch(lang=part.column("lang"), text=part.column("text"), ids=pa.Array.from_buffers(
                pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(ids.tobytes())]))

    return map_batches(docs, run, "lang string, text string, ids binary")


class PhraseTrie:
    """A double-array trie of phrases of ``n`` words, with one root per language.

    A word's number is read as digits below ``DIGIT``, which keeps the arrays
    dense. The state that follows ``s`` on digit ``d`` is ``t = base[s] + d``, if
    ``owner[t]`` is ``s``. ``phrase[t]`` is the number of the phrase ending there.
    """

    DIGIT = 1024

    def __init__(self, langs: list[str], paths: np.ndarray):
        names, roots = np.unique(np.array(langs, dtype=object).astype(str), return_inverse=True)
        self.roots, self.n = {str(x): i for i, x in enumerate(names)}, paths.shape[1]
        self.places = [1]
        while self.places[0] * self.DIGIT <= paths.max(initial=0):
            self.places.insert(0, self.places[0] * self.DIGIT)
        # The first slots hold the roots or nothing, so no base is negative.
        self.free = self.end = max(self.DIGIT, len(names))
        self.base, self.owner = np.zeros(2 * self.end, np.int32), np.full(2 * self.end, -1, np.int32)
        at = roots.astype(np.int64)
        for digits in ((words // place) % self.DIGIT for words in paths.T for place in self.places):
            edges, edge = np.unique(at * self.DIGIT + digits, return_inverse=True)
            parents, starts, counts = np.unique(edges // self.DIGIT, return_index=True, return_counts=True)
            slots = np.empty(len(edges), np.int64)
            for i in np.argsort(-counts, kind="stable").tolist():
                own = slice(starts[i], starts[i] + counts[i])
                slots[own] = self._place(int(parents[i]), edges[own] % self.DIGIT)
            at = slots[edge]
        self.phrase = np.full(len(self.owner), -1, np.int32)
        self.phrase[at] = np.arange(len(paths))

    def _place(self, parent: int, digits: np.ndarray) -> np.ndarray:
        """Find free slots for the digits that follow ``parent``: the first that fit, else new ones at the end."""
        if self.end + 2 * self.DIGIT > len(self.owner):
            self.base = np.r_[self.base, np.zeros(len(self.base), np.int32)]
            self.owner = np.r_[self.owner, np.full(len(self.owner), -1, np.int32)]
        while self.owner[self.free] >= 0:
            self.free += 1
        slots, tries = digits - digits[0] + self.free, 1
        while (self.owner[slots] >= 0).any():
            slots = slots + 1 if tries < 100 else digits - digits[0] + self.end
            tries += 1
        self.owner[slots], self.base[parent] = parent, slots[0] - digits[0]
        self.end = max(self.end, int(slots[-1]) + 1)
        return slots

    def find(self, langs: list[str], ids: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word numbers of all texts in a row, and where in it phrases start, with their numbers."""
        words = np.frombuffer(b"".join(x.as_py() for x in ids), np.int32)
        sizes = pc.binary_length(ids).to_numpy(zero_copy_only=False) // 4
        states = np.repeat(np.array([self.roots.get(x, -1) for x in langs], np.int32), sizes)
        starts = np.flatnonzero(states >= 0)
        states = states[starts]
        for level in range(self.n):  # a text ends with -1, so the place after a word exists
            word = words[starts + level]
            alive = (word >= 0) & (word < self.places[0] * self.DIGIT)
            for place in self.places:
                starts, states, word = starts[alive], states[alive], word[alive]
                after = self.base[states] + word // place % self.DIGIT
                alive, states = self.owner[after] == states, after
            starts, states = starts[alive], states[alive]
        return words, starts, self.phrase[states]


def _numbered(phrases: DataFrame) -> tuple[DataFrame, int]:
    """Deal phrases to ``part``s of at most about ``PART_ROWS`` and number them there by ``id``."""
    phrases = staged(phrases, "phrases")
    parts = -(-phrases.count() // PART_ROWS)
    part = F.pmod(F.xxhash64("lang", "phrase"), F.lit(max(parts, 1))).cast("int")
    order = Window.partitionBy("part").orderBy("lang", "phrase")
    return staged(phrases.withColumn("part", part).withColumn("id", F.row_number().over(order) - 1), "phrases"), parts


def _trie(phrases: DataFrame, part: int):
    """Broadcast the trie of one part of numbered phrases."""
    rows = phrases.filter(F.col("part") == part).select("id", "lang", "path").toArrow().combine_chunks().sort_by("id")
    paths = rows["path"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    return phrases.sparkSession.sparkContext.broadcast(PhraseTrie(rows["lang"].to_pylist(), paths))


def _count(coded: DataFrame, phrases: DataFrame, parts: int, extend: bool) -> DataFrame:
    """Occurrences of every phrase in all texts: ``part``, ``id``, ``word``, ``n``.

    ``word`` is -1 for the phrase itself. With ``extend`` it is also counted with
    each known word after it, which tells the candidates that are one word longer.
    """
    def counter(part: int):
        trie = _trie(phrases, part)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(int(trie.value.phrase.max()) + 1, np.int64)
            codes, counts, new = np.empty(0, np.int64), np.empty(0, np.int64), []

            def merge() -> None:
                nonlocal codes, counts
                more, n = np.unique(np.concatenate([codes[:0], *new]), return_counts=True)
                both, place = np.unique(np.r_[codes, more], return_inverse=True)
                codes, counts = both, np.bincount(place, np.r_[counts, n], len(both)).astype(np.int64)
                new.clear()

            for batch in _slices(batches):
                words, starts, found = trie.value.find(batch.column("lang").to_pylist(), batch.column("ids"))
                total += np.bincount(found, minlength=len(total))
                if extend:
                    after = words[starts + trie.value.n]
                    new.append((found[after >= 0].astype(np.int64) << 32) | after[after >= 0])
                    if sum(map(len, new)) > CODES_AT_ONCE:
                        merge()
            merge()
            seen = np.flatnonzero(total)
            ids, n = np.r_[seen, codes >> 32], np.r_[total[seen], counts]
            words = np.r_[np.full(len(seen), -1), codes & 0xFFFFFFFF]
            yield record_batch(part=np.full(len(ids), part, np.int32), id=ids.astype(np.int32), word=words.astype(np.int32), n=n)

        return map_batches(coded, run, "part int, id int, word int, n long")

    return reduce(DataFrame.union, map(counter, range(parts))).groupBy("part", "id", "word").agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, min_count: int, max_words: int) -> tuple[DataFrame, DataFrame]:
    """Count all phrases of up to ``max_words`` words that occur ``min_count`` times in a language.

    Returns ``lang``, ``phrase``, ``words`` and ``f``, and the number of all
    words per language, ``lang`` and ``n``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = staged(count_words(docs), "word-counts")
    common = counts.filter(F.col("n") >= min_count)
    words, parts = _numbered(common.groupBy(F.col("word").alias("phrase")).agg(F.sum("n").alias("n")).withColumn("lang", F.lit("")))
    coded, first, numbers = docs.withColumn("ids", F.lit(None).cast("binary")), 0, []
    for part in range(parts):
        known = words.filter(F.col("part") == part).select("id", "phrase").toArrow().combine_chunks().sort_by("id")
        coded = _encode(coded, known["phrase"].combine_chunks().cast(pa.binary()), first)
        numbers.append(words.filter(F.col("part") == part).select(F.col("phrase").alias("word"), (F.col("id") + first).alias("number")))
        first += len(known)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    if not parts:
        return common.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), F.col("n").alias("f")), totals
    coded, numbers = staged(coded.select("lang", "ids"), "coded-texts"), reduce(DataFrame.union, numbers)
    candidates, parts = _numbered(common.join(numbers, "word").select(
        "lang", F.col("word").alias("phrase"), F.array("number").alias("path")))
    last, levels = numbers.withColumnRenamed("word", "last").withColumnRenamed("number", "word"), []
    for n in range(1, max_words + 1):
        if not parts:
            break
        counts = staged(_count(coded, candidates, parts, n < max_words).filter(F.col("n") >= min_count), "phrase-counts")
        found = candidates.join(counts.filter("word < 0").select("part", "id", F.col("n").alias("f")), ["part", "id"])
        levels.append(found.select("lang", "phrase", F.lit(n).alias("words"), "f"))
        if n == max_words:
            break
        longer = counts.filter("word >= 0").join(candidates, ["part", "id"]).join(last, "word").select(
            "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), F.concat("path", F.array("word")).alias("path"))
        ends = found.select("lang", F.col("phrase").alias("end"))  # the words after the first must be frequent together too
        candidates, parts = _numbered(longer.withColumn("end", F.substring_index("phrase", " ", -n)).join(
            ends, ["lang", "end"], "left_semi").drop("end"))
    return reduce(DataFrame.union, levels), totals


def mine_collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000,
                      absorbed_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase that occurs ``a`` times is cut in two parts where it holds
    together least; they occur ``l`` and ``r`` times among ``n`` words. The score is
    1000 times how much oftener than by chance they meet. Phrases that mostly
    occur inside a longer one (``absorbed_percent`` of the time) are left out.

    A null ``lang`` counts as ``und``, null and empty texts have no words,
    repeated rows count each time, and only ``lang`` and ``text`` are read.
    """
    phrases, totals = count_phrases(docs, min_count, max_words)
    phrases = staged(phrases, "phrase-counts")
    longer = phrases.filter("words > 2").select("lang", F.col("f").alias("_f"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
    inside = longer.groupBy("lang", "phrase").agg(F.max("_f").alias("_f"))
    cuts = phrases.filter("words > 1").join(inside, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("_f") < absorbed_percent * F.col("f"), F.lit(True))).select(
        "lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - words)").alias("right"))
    part = lambda side, f: phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(f))
    # Products may pass 64 bits, so they are taken as decimals.
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang").withColumn(
        "score", F.expr("cast(1000 * a as decimal(19)) * cast(n as decimal(18)) div (cast(l as decimal(19)) * cast(r as decimal(18)))"))
    weakest = scored.groupBy("lang", "phrase").agg(F.min_by(F.struct("a", "l", "r", "n", "score"), F.struct("score", "k")).alias("s"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return weakest.select("lang", "phrase", "s.*").withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
