"""Ways to recommend compared by later views, and lists ordered by the chance of an opening."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest
from vitrine.operators import events as E
from vitrine.plans import serving, views
from vitrine.sources.tables import read_table


def test_scores_match_plain_python(spark, sf0001):
    cut = views.COMPARE_FROM_MS
    log = [(r.user_id, r.product_id, r.t) for r in E.signed_in_views(read_table(spark, sf0001, "view_messages")).collect()]
    history, relevant, anchor = defaultdict(Counter), defaultdict(set), {}
    for user, product, t in log:
        if t < cut:
            history[user][product] += 1
            anchor[user] = min(t, anchor.get(user, t))
    for user, product, t in log:
        if t >= cut and user in history and product not in history[user]:
            relevant[user].add(product)
    windows = defaultdict(set)
    for user, product, t in log:
        if t < cut:
            windows[user, (t - anchor[user]) // 60_000].add(product)
    together, viewers = defaultdict(Counter), Counter(p for seen in history.values() for p in seen)
    for own in windows.values():
        for a in own:
            together[a].update(own - {a})
    rows = read_table(spark, sf0001, "product_vectors").orderBy("product_idx").collect()
    vectors = {r.product_id: np.array(r.vector, float) for r in reversed(rows)}
    vectors = {p: v / (np.linalg.norm(v) or 1) for p, v in vectors.items()}

    def ranked(method, user):
        seen = history[user]
        if method == "popular":
            scores = viewers
        elif method == "together":
            scores = Counter()
            for p in seen:
                scores.update(together[p])
        else:
            mean = sum((n * vectors[p] for p, n in seen.items() if p in vectors), np.zeros(384))
            known = any(p in vectors for p in seen)
            scores = {p: round(float(v @ mean) / (np.linalg.norm(mean) or 1), 6) for p, v in vectors.items()} if known else {}
        return sorted(scores.keys() - seen.keys(), key=lambda p: (-scores[p], p))

    found = {(r.method, r.k): r for r in views.compare_recommenders(spark, sf0001).collect()}
    assert len(found) == 12 and relevant
    for (method, k), r in found.items():
        recall = ndcg = hit = mrr = 0.0
        products = set()
        for user, wanted in relevant.items():
            top = ranked(method, user)[:k]
            ranks = [i for i, p in enumerate(top, 1) if p in wanted]
            products |= set(top)
            recall += len(ranks) / len(wanted)
            hit += bool(ranks)
            mrr += 1 / ranks[0] if ranks else 0
            ndcg += sum(1 / math.log2(i + 1) for i in ranks) / sum(1 / math.log2(i + 1) for i in range(1, min(k, len(wanted)) + 1))
        want = [x / len(relevant) for x in (recall, ndcg, hit, mrr)]
        assert r.n_users == len(relevant) and r.n_products == len(products), (method, k)
        assert [r.recall, r.ndcg, r.hit_rate, r.mrr] == pytest.approx(want), (method, k)
    later = views.compare_recommenders(spark, sf0001, 4_000_000_000_000).collect()
    assert len(later) == 12 and not any(r.n_users or r.recall or r.n_products for r in later)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_chances_are_calibrated_and_tell_more_than_the_average(spark, request, folder):
    tables = request.getfixturevalue(folder)
    found = serving.rerank_served_lists(spark, tables).toPandas()
    cut = datetime(2024, 3, 22, tzinfo=UTC)
    last, shown, past = {}, {}, []
    for r in read_table(spark, tables, "product_opens").collect():
        if r.session_id is not None and r.product_id is not None:
            key = (r.session_id, r.product_id)
            last[key] = max(r.opened_at, last.get(key, r.opened_at))
    limit = cut.replace(tzinfo=None)
    for r in read_table(spark, tables, "served_lists").collect():
        for p in {p for p in r.product_ids if p is not None}:
            opened = last.get((r.session_id, p), r.served_at) > r.served_at
            if r.served_at >= limit:
                shown[r.serve_id, p] = opened
            else:
                past.append(opened)
    assert shown.keys() == set(zip(found["serve_id"], found["product_id"], strict=True)) and found["p_open"].between(0, 1).all()
    for _, own in found.sort_values("rank").groupby("serve_id"):
        assert own["rank"].tolist() == list(range(1, len(own) + 1)) and own["p_open"].is_monotonic_decreasing
    opened = np.array([shown[k] for k in zip(found["serve_id"], found["product_id"], strict=True)])
    if opened.sum() >= 200:
        loss = lambda p: -np.mean(np.where(opened, np.log(p), np.log(1 - p)))
        assert abs(found["p_open"].sum() / opened.sum() - 1) < 0.25
        assert loss(found["p_open"].to_numpy()) < loss(np.mean(past))
