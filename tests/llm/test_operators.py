"""The training-data operators against brute force, round trips and odd rows, on small rows made up here."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash

import corpus_pipeline
from vitrine.llm import (
    byte_bpe,
    exact_dedup,
    languages,
    mixing,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
    url_rules,
    vector_dedup,
)
from vitrine.operators.components import connected_components

SCHEMA = "doc_id long, text string, source string, lang string, shard string, spans int, kept boolean, words int"


def frame(spark, texts):
    """Documents numbered from 0, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, None, "x", 1, None, 2) for i, t in enumerate(texts)],
                                 SCHEMA).repartition(3)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    passage, out = some(30), []
    for i in range(60):
        own = some(rng.choice([3, 15, 60]))
        cut = rng.randrange(len(own))
        out.append(" ".join(own[:cut] + passage[rng.randrange(8):] + own[cut:] if i % 3 else own))
    return [*out, out[4], out[4].upper(), None, "", " \t\n", "a " * 300, "a b " * 200, "É é\u00a0É x", "x" * 100_000]


def brute_repeats(texts, window):
    split = [(t or "").encode().split() for t in texts]
    first: dict = {}
    for d, w in enumerate(split):
        for p in range(len(w) - window + 1):
            first.setdefault(tuple(w[p:p + window]), d)
    for d, w in enumerate(split):
        gone = {q for p in range(len(w) - window + 1) if first[tuple(w[p:p + window])] < d for q in range(p, p + window)}
        yield d, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()


@pytest.mark.parametrize("group_rows", [1, 5, 4000])
def test_repeated_passages_match_brute_force(spark, texts, group_rows):
    found = substring_dedup.remove_repeats(frame(spark, texts), window=24, group_rows=group_rows)
    assert rows(found, "doc_id", "n_words", "n_removed", "kept") == sorted(brute_repeats(texts, 24), key=repr)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies_match_brute_force(spark, texts, keep):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[(t or "").encode().lower()].append(i)
    pick = {"smallest": min, "largest": max}[keep]
    expected = [(i, pick(ids), len(ids), i == pick(ids), hashlib.sha256(t).hexdigest()) for t, ids in groups.items() for i in ids]
    found = exact_dedup.exact_duplicates(frame(spark, texts), keep)
    assert rows(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(expected, key=repr)


def test_trie_keeps_prefixes_apart():
    trie = exact_dedup.TextTrie(min)
    added = [b"abc", b"ab", b"", b"abd", b"abc", b"b", b"abcde"]
    for i, text in enumerate(added):
        trie.add(text, 10 - i)
    assert sorted(trie.texts()) == sorted((t, min(10 - i for i, x in enumerate(added) if x == t), n)
                                          for t, n in Counter(added).items())


def components(n, links):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_fingerprints_and_groups_match_brute_force(spark, texts):
    def bits(text):
        w = (text or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    prints = [bits(t) for t in texts]
    label = components(len(texts), [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2])
    found = simhash.near_duplicates(frame(spark, texts))
    assert rows(found, "doc_id", "fingerprint", "component_id") == sorted(
        ((i, f"{p:016x}", label[i]) for i, p in enumerate(prints)), key=repr)


def test_pipeline_keeps_one_copy_also_with_null_and_repeated_ids(spark):
    long = " ".join(f"w{i}" for i in range(300))
    docs = [(None, "only without id"), (None, "only without id"), (None, "a text"), (3, "a text"), (7, "a text"),
            (7, "a text"), (7, "another text of the same id"), (None, long), (5, long), (5, long), (9, "x y z")]
    df = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(docs)], "doc_id long, text string, n long").repartition(3)
    for stage, stays in ((corpus_pipeline.drop_exact_copies, 7), (corpus_pipeline.drop_near_duplicates, 3)):
        found = stage(spark, df, "")
        assert found.columns == df.columns
        assert rows(found, "doc_id", "text") == sorted(
            [(None, "only without id"), (stays, "a text"), (7, "another text of the same id"), (5, long), (9, "x y z")], key=repr)


@pytest.mark.parametrize("limit", [2, 4096])
def test_masks_lose_no_link(spark, limit):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(4)]
    values = sorted({b ^ sum(1 << i for i in rng.sample(range(64), rng.randrange(5))) for b in base for _ in range(30)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2, limit)
    near = {(a, b) for a in range(len(values)) for b in range(len(values)) if (values[a] ^ values[b]).bit_count() <= 2}
    found = [(signed.index(r.a), signed.index(r.b)) for r in links.collect()]
    assert set(found) <= near
    assert components(len(values), found) == components(len(values), near)


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 200 + i) for i in range(50)] + [(7, 7), (500, 501), (501, 500)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys([100, *range(200, 250)], 100), 500: 500, 501: 500}


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 8))
    vectors = [(c + rng.normal(size=8) * s).tolist() for c in centres for s in (0, 0.05, 0.2, 0.4) for _ in range(5)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None, 1.0], [float("inf"), 1.0]]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    label = components(len(vectors), np.argwhere(near).tolist())
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    expected = [(i, int(near[i].sum()), label[i]) for i in range(len(vectors))] + [
        (len(vectors) + i, 0, len(vectors) + i) for i in range(len(odd))]
    for block_rows in (16, 4096):
        found = vector_dedup.near_duplicate_vectors(df, 0.95, block_rows)
        assert rows(found, "vec_id", "n_links", "component_id") == sorted(expected, key=repr)


def test_tokens_match_the_reference_tokenizer_and_decode(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [*texts, "Don't\u3000 stop… 日本語 ١٢٣ 🙂🙂", "  \n\n  a", "\x1c\x85\u200b"]
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(frame(spark, texts), path), path).collect()
    assert {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in found} == {
        i: (encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}


def test_shards_hold_every_row_once_and_grow_by_moving_rows_to_the_new_one(spark, texts):
    from pyspark.sql import functions as F
    docs = frame(spark, texts)
    first, second = (sharding.write_shards(docs, 4, bucket_bytes=20_000).withColumn(
        "more", sharding.key_shard(F.col("doc_id"), 5)).collect() for _ in range(2))
    key = lambda r: (r.shard, r.slot)
    assert sorted(first, key=key) == sorted(second, key=key)
    assert {r.doc_id: r.text for r in first} == dict(enumerate(texts)) and len(first) == len(texts)
    assert all(r.more in (r.shard, 4) for r in first)
    for shard in range(4):
        own = [r.slot for r in first if r.shard == shard]
        assert sorted(own) == list(range(len(own)))


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    texts = [" ".join("w" * rng.randrange(1, 4) for _ in range(rng.randrange(1, 60))) for _ in range(900)] + [None, ""]
    docs = frame(spark, texts)
    plan = mixing.plan_mixture(docs, docs_per_block=16).collect()
    assert len(plan) == len(texts) and sorted(plan) == sorted(mixing.plan_mixture(docs, docs_per_block=16).collect())
    taken, target = Counter(), {}
    for r in plan:
        assert r.size == len((texts[r.doc_id] or "").split()) and len(r.shards) <= 2
        taken[r.source] += r.size * len(r.shards)
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in plan)) < 1e-6 * sum(target.values())
    mixed = mixing.mix_documents(docs, docs_per_block=16)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: len(r.shards) for r in plan if r.shards})


def test_shard_quotas_follow_the_hypergeometric_law(spark):
    quotas = {0: 400, 1: 40, 2: 0, 3: 1}
    table = spark.createDataFrame(list(quotas.items()), "_place int, quota long")
    first = []
    for seed in range(12):
        ends = {r["_place"]: r["ends"] for r in mixing.shard_quotas(table, 1, seed).collect()}
        assert all(e[-1] == quotas[p] and 0 <= e[0] <= quotas[p] for p, e in ends.items())
        assert sum(e[0] for e in ends.values()) == sum(quotas.values()) // 2
        first.append(ends[1][0])
    assert 17 <= np.mean(first) <= 23 and len(set(first)) > 3


def test_urls_follow_listed_rules_and_then_mined_ones(spark):
    urls = [f"http://bad{i % 3}.example.net/x/{i}" for i in range(60)] + [f"http://good.example.net/y/{i}?http://a" for i in range(60)]
    odd = [None, "", "no scheme", "HTTP://WWW.Example.COM", "http://example.com/en/?q#f", "http://notexample.com/en/", "x://É.com/EN/"]
    rules = {"example.com/en/": "block", "com/": "allow", "example.net/x/": "block"}
    df = spark.createDataFrame([(i, u, "t") for i, u in enumerate(urls + odd)], "page_id long, url string, tokens string")
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(df, rules, min_support=0.05).collect()}
    assert len(found) == len(urls + odd) and found[0] == ("bad0.example.net", "/x/0", "example.net/x/", "block")
    assert [found[i] for i in range(120, 127)] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("www.example.com", "", None, "allow"),
        ("example.com", "/en/", "example.com/en/", "block"), ("notexample.com", "/en/", "com/", "allow"),
        ("É.com", "/EN/", "com/", "allow")]
    # A sister site with the same tokens as the blocked ones is judged by a mined rule.
    more = df.union(spark.createDataFrame([(999, "http://x.bad1.example.org/x/5", "t")], df.schema))
    mined = url_rules.judge_urls(more, rules, min_support=0.05).filter("page_id = 999").first()
    assert (mined.rule, mined.verdict) == (None, "block")


def test_languages_and_their_spans(spark):
    # Sentences made up for the test.
    english = "the quick brown fox jumps over the lazy dog while the children watch from their window".split()
    german = "der schnelle braune fuchs springt über den faulen hund während die kinder zuschauen".split()
    rng = random.Random(5)
    make = lambda words, n: " ".join(rng.choice(words) for _ in range(n))
    learn = [(make(english, 50), "en") for _ in range(30)] + [(make(german, 50), "de") for _ in range(30)]
    model = languages.LanguageModel(*zip(*learn, strict=True))
    texts = [make(english, 20), make(german, 20), make(english, 30) + " " + make(german, 20), None, "", "12 !?", "Привет"]
    found = sorted(languages.identify_languages(frame(spark, texts), model).collect())
    assert [r.lang_pred for r in found[:6]] == ["en", "de", "en", "und", "und", "und"]
    assert [(s.lang, s.start, s.end) for s in found[2].spans] == [("en", 0, 30), ("de", 30, 50)]
    empty = languages.LanguageModel([], [])
    assert {r.lang_pred for r in languages.identify_languages(frame(spark, texts), empty).collect()} == {"und"}


def test_scripts_of_letters():
    letters = {"a": "latin", "é": "latin", "Ａ": "latin", "ქ": "georgian", "ລ": "lao", "አ": "ethiopic", "ខ": "khmer", "ﻡ": "arabic",
               "م": "arabic", "ไ": "thai", "한": "hangul", "漢": "han", "か": "kana", "ｶ": "kana", "Ж": "cyrillic", "Ω": "greek"}
    assert {x: languages.script_of(x) for x in letters} == letters


def test_tries_count_their_nodes():
    trie = exact_dedup.TextTrie(min)
    for i in range(5000):
        trie.add(b"%05d" % i, i)
    assert trie.held > 5000 * exact_dedup.NODE_BYTES


def test_best_path_is_optimal():
    from itertools import product
    rng = np.random.default_rng(6)
    for _ in range(40):
        scores = rng.normal(size=(6, 3)) * 3
        value = lambda p, s=scores: sum(s[i, x] for i, x in enumerate(p)) - 2.5 * sum(a != b for a, b in zip(p, p[1:], strict=False))
        assert value(languages.best_path(scores, 2.5)) == pytest.approx(max(map(value, product(range(3), repeat=6))))


def test_toxicity_on_held_out_and_misspelt_words(spark):
    # Mild insults in random text, made up for the test.
    rng = random.Random(7)
    syllables = ["ra", "to", "mi", "ne", "lu", "so", "ke", "da"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(3))
    text = lambda bad, n=80: " ".join(bad if bad and i % 20 == 7 else word() for i in range(n))
    toxic = [i % 3 == 0 for i in range(600)]
    model = toxicity.ToxicityModel([text(rng.choice(["blockhead", "numbskull"]) if t else "") for t in toxic], toxic)
    found = sorted(toxicity.score_toxicity(frame(spark, [text(""), text("blockhead"), text("blockheadd", 2000), None, ""]),
                                           model).collect())
    assert [r.toxicity >= 0.7 for r in found] == [False, True, True, False, False]


def test_empty_tables_give_no_rows(spark, tmp_path):
    docs = frame(spark, ["x"]).filter("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (
            substring_dedup.remove_repeats(docs), exact_dedup.exact_duplicates(docs), simhash.near_duplicates(docs),
            byte_bpe.encode_documents(docs, path), mixing.plan_mixture(docs), mixing.mix_documents(docs),
            sharding.write_shards(docs, 3), languages.identify_languages(docs, languages.fit_languages(docs)),
            toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
            vector_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
            url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), {"com/": "allow"})):
        assert found.count() == 0
