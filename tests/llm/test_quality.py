"""Quality figures and verdicts against plain Python, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from vitrine.llm import quality, queries

SCHEMA = "doc_id long, text string, words int, runs string, trusted int, quality int"


def figures(text):
    split = re.compile("[^\x20\x09-\x0D]+").findall
    words = split(text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if split(x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    good, junk = [f"good{i}" for i in range(300)], [f"ju|nk{i}" for i in range(300)]
    make = lambda words, n: "".join(rng.choice(words) + rng.choice(" \n\t ") for _ in range(n))
    odd = [None, "", " \n\t\n", "a b", "a b c", "a b c a b c", "x " * 49, "x " * 60, "é é 日本 # " * 30, "a\n\na\r\na\n" * 20,
           "w " * 30_000, make(good[:6], 200)]
    return [make(good, 120) for _ in range(150)] + [make(junk, 120) for _ in range(60)] + odd


def test_figures_and_verdicts(spark, tmp_path, texts):
    rows = [(i, t, 1, "r", 1, 0) for i, t in enumerate(texts)] + [(None, texts[0], 1, "r", 1, 0), (0, texts[0], 1, "r", 1, 0)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 150), 0) for i in range(0, 210, 2)] + [(None, 1, 0), (0, 1, 0)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.judge_document_quality(spark, str(tmp_path)).collect()
    assert sorted((tuple(r)[:7] for r in found), key=repr) == sorted(((r[0], *figures(r[1])) for r in rows), key=repr)
    kept = {r.doc_id: r.kept for r in found}
    assert sum(kept[i] for i in range(150)) >= 145 and not any(kept[i] for i in range(150, 210))
    assert not any(r.kept and r.base_failed for r in found)


def test_without_trusted_documents_only_the_fixed_limits_count(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "r", 1, 0) for i, t in enumerate(texts)], SCHEMA)
    model = quality.fit_quality(docs, docs.filter("false"))
    assert all(r.kept != r.base_failed for r in quality.judge_quality(docs, model).collect())
    assert quality.judge_quality(docs.filter("false"), model).count() == 0
    assert quality.fit_quality(docs.filter("false"), docs) == model


def test_every_trusted_document_is_learned_from(spark):
    docs = spark.createDataFrame([(i, f"{'good' if i < 20 else 'other'}{i}", 1, "r", 1, 0) for i in range(40)], SCHEMA)
    model = quality.fit_quality(docs, docs.filter("doc_id < 20"))
    found = {r.doc_id: r.quality for r in quality.judge_quality(docs, model).collect()}
    assert min(found[i] for i in range(20)) > max(found[i] for i in range(20, 40))


def test_texts_stay_where_they_are_when_trusted_documents_are_picked(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four five")], "doc_id long, text string")
    picked = quality._trusted_buckets(docs, spark.createDataFrame([(2,)], "doc_id long"))
    assert [(r.doc_id, len(r.buckets)) for r in picked.collect()] == [(2, 4)]  # two words, each alone and with what follows
    plan = picked._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    assert "text" not in plan.left().output().mkString(" ")


def test_other_documents_are_left_out_before_the_join(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "'a b' as text").union(spark.createDataFrame([(None, "a")], "doc_id long, text string"))
    trusted = spark.range(0, 6000, 50).selectExpr("id as doc_id")
    found = {r.doc_id for r in quality._marked(docs, trusted).collect()}
    assert set(range(0, 5000, 50)) <= found and len(found) < 110
