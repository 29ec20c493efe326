"""Collocations against a version in plain Python, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from vitrine.llm import collocations, queries

SCHEMA = "doc_id long, text string, lang string, word string, ids int, n long"


def expected(rows, min_count, top, absorbed):
    counts, totals = {}, Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own = counts.setdefault(lang or "und", Counter())
            own.update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if a >= min_count}
        longest = Counter()
        for p, a in common.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 1, len(p) + 1)} - {p}:
                longest[part] = max(longest[part], a)
        scored = []
        for p, a in common.items():
            if len(p) > 1 and 100 * longest[p] < absorbed * a:
                score, _, left, right = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["the", "The", "of", "new", "york", "é", "c#", "|", "a b", "x", "y", "z"]
    phrases = ["New York stock exchange rate", "of the", "x x x x x x", "y, y", "one two three"]
    make = lambda: " ".join(rng.choice(phrases if rng.random() < 0.4 else words) + rng.choice(["", "", "", ".", "\n", "\t", " ,"])
                            for _ in range(rng.choice([1, 5, 40])))
    rows = [(make(), rng.choice(["en", "en", "en", "de", None, "und"])) for _ in range(400)]
    return [*rows, (None, "en"), ("", None), (" \t.", "fr"), ("rare words only", "fr"), *rows[:20], ("x y " * 3000, "de")]


@pytest.mark.parametrize(("part_rows", "absorbed"), [(500_000, 100), (7, 60)])
def test_phrases_match_plain_python(spark, texts, monkeypatch, part_rows, absorbed):
    monkeypatch.setattr(collocations, "PART_ROWS", part_rows)
    docs = spark.createDataFrame([(i, *r, "w", 1, 2) for i, r in enumerate(texts)], SCHEMA).repartition(3)
    found = collocations.mine_collocations(docs, min_count=12, top=25, absorbed_percent=absorbed)
    assert sorted(map(tuple, found.collect())) == expected(texts, 12, 25, absorbed)


def test_trie_finds_its_phrases_only():
    rng = np.random.default_rng(1)
    paths = np.unique(rng.integers(0, 60, (4000, 3)) ** 2 // 60, axis=0)
    trie = collocations.PhraseTrie(["a"] * len(paths), paths)
    words = rng.integers(-1, 60, 50_000).astype(np.int32)
    words[-1] = -1
    import pyarrow as pa
    _, places, found = trie.find(["a", "b"], pa.array([words.tobytes()] * 2, pa.binary()))
    number = {tuple(p): i for i, p in enumerate(paths.tolist())}
    listed = words.tolist()
    assert dict(zip(places.tolist(), found.tolist(), strict=True)) == {
        i: number[t] for i in range(len(listed) - 2) if (t := tuple(listed[i:i + 3])) in number}


def test_no_documents_give_no_phrases(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.find_collocations(spark, str(tmp_path)).count() == 0
