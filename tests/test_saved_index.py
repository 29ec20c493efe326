"""The saved index of product texts stays right, and mostly untouched, as the catalog changes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vitrine.operators import saved_index
from vitrine.operators.catalog import texts_by_product
from vitrine.plans import catalog


def rows(df):
    return sorted((r.product_id, r.digest, tuple(r.vector), r.cell_id) for r in df.collect())


def test_cells_that_grow_are_split(spark, tmp_path):
    path, schema = str(tmp_path), "product_id string, text_content string"
    texts = [(f"P{i:03d}", f"kind{i % 4} thing{i % 40}") for i in range(200)]
    saved_index.build_index(spark.createDataFrame(texts[:20], schema), path, nlist=2)
    grown = saved_index.update_index(spark.createDataFrame([*texts, *((f"Q{i}", "same") for i in range(45))], schema), path, max_cell_rows=40)
    sizes = {r.cell_id: r["count"] for r in grown.groupBy("cell_id").count().collect()}
    items, centres = saved_index.load_index(spark, path)
    assert items.count() == 245 and len(centres) == len(sizes) > 4
    assert sorted(sizes.values())[-2] <= 40  # only the cell of equal texts stays larger
    assert np.allclose(np.linalg.norm(centres, axis=1), 1, atol=1e-5)


def test_recall_is_close_to_a_new_index(spark, sf01, tmp_path):
    found = catalog.maintain_vector_index(spark, sf01).toPandas()
    changed = catalog.C.apply_catalog_changes(catalog.serving_catalog(spark, sf01), catalog.read_table(spark, sf01, "catalog_changes"))[0]
    texts = texts_by_product(changed)
    assert sorted(found["product_id"]) == sorted(r.product_id for r in texts.collect())
    saved_index.build_index(texts, str(tmp_path))
    new, centres = saved_index.load_index(spark, str(tmp_path))
    new = new.toPandas()

    def recall(vectors, cells, centres):
        vectors = np.vstack(vectors).astype(float)
        probed = np.argsort(-(vectors @ centres.T), axis=1, kind="stable")[:, :16]
        best = np.argsort(-(vectors @ vectors.T), axis=1, kind="stable")[:, :50]
        return np.mean([np.isin(cells[b], p).mean() for b, p in zip(best, probed, strict=True)])

    groups = found.groupby("cell_id")["vector"].apply(lambda v: np.vstack(v).mean(0))
    own = np.zeros((int(found["cell_id"].max()) + 1, len(centres[0])))
    own[groups.index] = np.vstack(groups)
    assert recall(found["vector"], found["cell_id"].to_numpy(), own) > recall(new["vector"], new["cell_id"].to_numpy(), centres) - 0.02
