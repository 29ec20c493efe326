"""Text vectors that know related words, and the search that uses them."""

from __future__ import annotations

import random
import re

import numpy as np

from vitrine.operators.word_vectors import encode_texts, fit_word_vectors
from vitrine.plans import retrieval
from vitrine.sources.tables import read_table


def test_related_words_score_above_unrelated_ones(spark):
    # A made-up catalog: each kind of product has two names that no text holds together.
    rng = random.Random(3)
    kinds = [(("sneaker", "trainer"), "run sole lace sport grip".split()), (("jumper", "sweater"), "wool knit warm cosy sleeve".split()),
             (("purse", "handbag"), "strap zip leather pocket clasp".split())]
    texts = []
    for _ in range(900):
        names, company = rng.choice(kinds)
        texts.append(" ".join([rng.choice(company), rng.choice(names), *rng.sample(company, 3), rng.choice("abcdefgh") * 3]))
    model = fit_word_vectors(spark.createDataFrame([(t,) for t in texts], "text_content string"))
    asked = ["Sneaker", "trainer!", "jumper", "sweater", "purse", "handbag", "unheard-of", "", None, "?!"]
    rows = encode_texts(spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "i int, text_content string"), model).collect()
    vectors = np.array([r.vector for r in sorted(rows)])
    score = vectors @ vectors.T
    for i in range(6):
        others = [j for j in range(7) if j not in (i, i ^ 1)]
        assert score[i, i ^ 1] > max(score[i, j] for j in others) + 0.2
    assert np.allclose(np.diag(score), [1] * 7 + [0] * 3, atol=1e-6)


def test_search_answers_titles_and_logged_searches(spark, sf0001):
    hits = retrieval.search_by_text(spark, sf0001).toPandas()
    texts = {r.train_id: r.text_content for r in retrieval.catalog_texts(spark, sf0001).collect()}
    titles = {r.title for r in retrieval.serving_catalog(spark, sf0001).collect() if (r.title or "").strip()}
    searched = {r.arg for r in read_table(spark, sf0001, "api_requests").filter("endpoint = 'search'").collect() if (r.arg or "").strip()}
    assert set(hits["query_text"]) == titles | searched
    assert hits["score"].between(-1, 1).all() and not hits.duplicated(["query_text", "train_id"]).any()
    hits = hits.sort_values(["query_text", "rank"])
    for _, own in hits.groupby("query_text"):
        assert own["rank"].tolist() == list(range(1, len(own) + 1)) and len(own) <= 10
        assert list(zip(-own["score"], own["train_id"])) == sorted(zip(-own["score"], own["train_id"]))
    first = hits[hits["rank"] == 1].set_index("query_text")
    whole = [t for t in set(texts.values()) if t in first.index]
    assert whole and all(first.loc[t, "score"] == 1 for t in whole)
    words = lambda t: set(re.findall(r"\w+", t.lower()))
    assert np.mean([len(words(t) & words(texts[first.loc[t, "train_id"]])) / len(words(t)) for t in titles]) > 0.8
