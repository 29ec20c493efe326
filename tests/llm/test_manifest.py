"""The Merkle manifest against a version in plain Python, on small documents made up here."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from vitrine.llm import queries

SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, at long, size string, leaf string, run long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], *row[2:5], text)))


def grow(nodes):
    """Root of a list of digests, and for each of them the digests to its left and right, level by level."""
    paths, level = [[] for _ in nodes], [(d, [i]) for i, d in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 16):
            run = level[start:start + 16]
            digests = [d for d, _ in run]
            for j, (_, ids) in enumerate(run):
                for i in ids:
                    paths[i].append(("".join(digests[:j]), "".join(digests[j + 1:])))
            above.append((digest(*digests), [i for _, ids in run for i in ids]))
        level = above
    return level[0][0], paths


def expected(rows):
    by_source, found = {}, []
    for row in rows:
        by_source.setdefault(row[2], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        own = sorted(by_source[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1])))
        trees.append((own, *grow([leaf(r, r[1]) for r in own])))
    root, paths = grow([subroot for _, subroot, _ in trees])
    for (own, subroot, below), above in zip(trees, paths, strict=True):
        for row, path in zip(own, below, strict=True):
            path, text = path + above, row[1]
            if text and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = text.encode().lower().decode()
            folded = leaf(row, text)
            for left, right in path:
                folded = digest(left, folded, right)
            found.append((row[0], leaf(row, row[1]), subroot, root, digest(*[a + b for a, b in path]), folded, folded == root))
    return found


@pytest.mark.parametrize("sources", [1, 19])
def test_proofs_match_plain_python(spark, tmp_path, sources):
    texts = ["Some Text", None, "", "no capitals", "É and É", "Long " * 20_000]
    rows = [(i, texts[i % 6], f"s{i % 3 * (i % sources)}", "en" if i % 4 else None, i if i % 5 else None) for i in range(700)]
    if sources > 1:  # sources of their own: null, empty, one leaf, 16 leaves and 17; null and repeated ids; a repeated row
        rows += [(None, "X", None, None, None), (None, "Y", None, None, None), (3, "X", None, None, None), (1, "A", "", "x", 1)]
        rows += [(5, "A", "one", None, 0)] + [(i, "B", "sixteen", "x", 2) for i in range(16)]
        rows += [(i, "C", "é", "x", 2) for i in range(16)] + [(15, "C", "é", "x", 2)]
    spark.createDataFrame([(*r, 1, "x", "y", 2) for r in rows], SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in queries.verify_documents(spark, str(tmp_path)).collect()]
    assert sorted(found, key=repr) == sorted(expected(rows), key=repr)
    assert {r[-1] for r in found} == {True, False}


def test_no_documents_give_no_proofs(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.verify_documents(spark, str(tmp_path)).count() == 0
