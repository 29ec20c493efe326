"""Laws of queries whose exact output is not fixed: sketches, cells, embeddings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from vitrine.operators import events as E
from vitrine.plans import retrieval, views
from vitrine.sources.tables import read_table


def test_approx_unique_viewers_within_five_percent(spark, sf001):
    approx = {r.product_id: (r.unique_users, r.views) for r in views.approx_unique_viewers(spark, sf001).collect()}
    signed = E.signed_in_views(read_table(spark, sf001, "view_messages"))
    exact = signed.groupBy("product_id").agg(F.count_distinct("user_id").alias("u"), F.count(F.lit(1)).alias("n"))
    rows = exact.collect()
    assert set(approx) == {r.product_id for r in rows}
    close = sum(1 for r in rows if abs(approx[r.product_id][0] - r.u) <= 0.05 * r.u)
    assert close >= 0.95 * len(rows)
    assert all(approx[r.product_id][1] == r.n for r in rows)


def test_cluster_cells_cover_all_items(spark, sf001):
    cells = retrieval.cluster_vectors(spark, sf001).collect()
    n_items = retrieval.items(spark, sf001).count()
    assert [c.cell_id for c in sorted(cells, key=lambda c: c.cell_id)] == list(range(min(128, n_items)))
    assert sum(c.n_items for c in cells) == n_items
    for c in cells:
        norm = float(np.linalg.norm(c.centroid))
        assert abs(norm - 1.0) < 1e-6 or norm == 0.0


def test_vector_index_keeps_every_item_once(spark, sf001, tmp_path):
    out = str(tmp_path / "index")
    index = retrieval.build_vector_index(spark, sf001, out_dir=out)
    stored = retrieval.items(spark, sf001)
    assert index.count() == stored.count() == index.select("product_idx").distinct().count()
    saved, centroids = retrieval.load_vector_index(spark, out)
    rows = saved.collect()
    scores = np.vstack([r.vector for r in rows]) @ centroids.T
    own = scores[np.arange(len(rows)), [r.cell_id for r in rows]]
    assert np.allclose(own, scores.max(axis=1), rtol=0, atol=1e-12)


def test_embeddings_are_unit_length(spark, sf0001):
    emb = retrieval.embed_text(spark, sf0001).collect()
    assert emb and all(len(r.vector) == 384 for r in emb)
    norms = [float(np.linalg.norm(r.vector)) for r in emb]
    assert all(abs(n - 1.0) < 1e-5 or n == 0.0 for n in norms)
