"""Exact duplicates of whole texts, owned by the end nodes of radix tries."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.staging import map_batches, record_batch, utf8

# Bytes a trie takes, about, before it is passed on and begun anew; a node takes this many beside its label.
TRIE_BYTES = 64 << 20
NODE_BYTES = 360
# Texts of one length are spread over this many partitions-to-be by their hash.
HASH_PARTS = 1 << 16


class TextTrie:
    """A compressed radix trie from byte strings to (owner, count).

    A node is ``[label, children by first byte, owner, count]``. Only a node
    where a text ends has a count above zero. ``best`` picks the owner.
    """

    def __init__(self, best):
        self.best, self.root, self.held = best, [b"", {}, None, 0], 0

    def add(self, text: bytes, owner: int | None, count: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None, 0]
                self.held += len(text) - at + NODE_BYTES
                node = child
                break
            label = child[0]
            if not text.startswith(label, at):
                child = self._split(node, child, text, at)
                label = child[0]
            node, at = child, at + len(label)
        node[2] = owner if node[2] is None else node[2] if owner is None else self.best(node[2], owner)
        node[3] += count

    def _split(self, parent: list, child: list, text: bytes, at: int) -> list:
        """Cut ``child`` where ``text`` leaves its label; returns the upper part."""
        label, low, high = child[0], 1, min(len(child[0]), len(text) - at)
        while low < high:  # longest common start, between 1 and high
            mid = (low + high + 1) // 2
            low, high = (mid, high) if text.startswith(label[:mid], at) else (low, mid - 1)
        upper = [label[:low], {label[low]: child}, None, 0]
        self.held += NODE_BYTES
        child[0] = label[low:]
        parent[1][text[at]] = upper
        return upper

    def texts(self) -> Iterator[tuple[bytes, int | None, int]]:
        stack = [(b"", self.root)]
        while stack:
            before, node = stack.pop()
            text = before + node[0]
            if node[3]:
                yield text, node[2], node[3]
            stack += [(text, child) for child in node[1].values()]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield record_batch(doc_id=batch.column("doc_id"),
                           text_sha=[hashlib.sha256(t.lower()).digest() for t in utf8(batch)])


def _combine(best):
    """Texts of one input partition, each once with its owner so far."""
    def flush(trie: TextTrie) -> Iterator[pa.RecordBatch]:
        rows = list(trie.texts())
        for i in range(0, len(rows), 2000):
            part = rows[i:i + 2000]
            yield record_batch(
                n_bytes=pa.array([len(t) for t, _, _ in part], pa.int64()),
                part=pa.array([xxhash.xxh64_intdigest(t) % HASH_PARTS for t, _, _ in part], pa.int32()),
                body=pa.array([t for t, _, _ in part], pa.binary()),
                owner=pa.array([o for _, o, _ in part], pa.int64()), n=pa.array([n for _, _, n in part], pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TextTrie(best)
        for batch in batches:
            for text, doc_id in zip(utf8(batch), batch.column("doc_id").to_pylist(), strict=True):
                trie.add(text.lower(), doc_id)
                if trie.held > TRIE_BYTES:
                    yield from flush(trie)
                    trie = TextTrie(best)
        yield from flush(trie)

    return run


def _own(best):
    """For partitions sorted by (length, hash part): the owner of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, trie, done = None, TextTrie(best), []

        def close() -> None:
            done.extend((hashlib.sha256(t).digest(), owner, n) for t, owner, n in trie.texts())

        def out() -> pa.RecordBatch:
            sha, owner, n = zip(*done, strict=True)
            return record_batch(text_sha=pa.array(sha, pa.binary()), keep_id=pa.array(owner, pa.int64()),
                                group_size=pa.array(n, pa.int64()))

        for batch in batches:
            for *k, body, owner, n in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                if k != key:
                    close()
                    key, trie = k, TextTrie(best)
                trie.add(body, owner, n)
            if done:
                yield out()
                done.clear()
        close()
        if done:
            yield out()

    return run


def text_owners(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per distinct text: ``text_sha``, ``keep_id`` and ``group_size``.

    Every input partition first merges its own copies in a trie, so a text
    that fills a third of the table is shuffled once per partition. Distinct
    texts then meet by length and part of their hash; Spark's sort brings one
    such subtree after another and spills those that wait.
    """
    best = {"smallest": min, "largest": max}[keep]
    merged = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), _combine(best),
                         "n_bytes long, part int, body binary, owner long, n long")
    return map_batches(merged.repartition("n_bytes", "part").sortWithinPartitions("n_bytes", "part"), _own(best),
                       "text_sha binary, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Which document of each group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z only; null counts as
    empty. Returns one row per document: ``doc_id``, ``keep_id`` (the smallest
    or largest ``doc_id`` of its group), ``group_size``, ``kept`` and
    ``text_sha256`` (hex, of the normalised text). Documents without a
    ``doc_id`` count in their group but stay only if no other copy has one; a
    repeated ``doc_id`` is judged row by row. Other columns are not read.
    """
    own = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), _digests, "doc_id long, text_sha binary")
    return own.join(text_owners(docs, keep), "text_sha").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_sha")).alias("text_sha256"))
