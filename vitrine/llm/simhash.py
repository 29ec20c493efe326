"""Near-duplicate documents by SimHash fingerprints and covering masks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.staging import map_batches, record_batch, utf8
from vitrine.operators.components import connected_components
from vitrine.session import staged

SEED = 42
# Buckets with more distinct fingerprints than this are matched by a shuffle
# on fingerprints with bits left out, instead of by comparison in one task.
BUCKET_LIMIT = 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 bits, each set when over half of the shingles' hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(run), SEED) for run in runs), "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every whole text.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A shorter text is one shingle; a text without words, or a null
    text, has fingerprint zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record_batch(doc_id=batch.column("doc_id"), fingerprint=pa.array(
                [fingerprint(t, shingle_words) for t in utf8(batch)], pa.int64()))

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` bits are all left out by one of them.

    Bit ``i`` gets a non-zero vector of ``radius + 1`` bits, and each non-zero
    vector ``v`` gives the mask of the bits whose vector has an odd product
    with ``v``. Some ``v`` is orthogonal to any ``radius`` vectors, so two
    fingerprints that differ in these bits agree under its mask.
    """
    top = 2 ** (radius + 1)
    return [sum(1 << i for i in range(64) if ((i % (top - 1) + 1) & v).bit_count() % 2) for v in range(1, top)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _spanning_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``radius`` bits that connect what the full set connects."""
    label, bits = np.arange(len(values)), values.view(np.uint64)
    a, b = [], []
    for i in range(len(values) - 1):
        near = np.flatnonzero(np.bitwise_count(bits[i + 1:] ^ bits[i]) <= radius) + i + 1
        other = near[label[near] != label[i]]
        if len(other):
            _, first = np.unique(label[other], return_index=True)
            a += [values[i]] * len(first)
            b += values[other[first]].tolist()
            label[np.isin(label, label[other])] = label[i]
    return np.array(a, np.int64), np.array(b, np.int64)


def _match_buckets(radius: int, limit: int):
    """For partitions sorted by (mask, masked): links of each small bucket, rows of the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            edge = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(1)) + 1
            starts, ends = np.r_[0, edge], np.r_[edge, len(rows)]
            for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
                if e - s > limit:
                    yield record_batch(mask=rows[s:e, 0], a=rows[s:e, 2], b=pa.nulls(e - s, pa.int64()))
                else:
                    a, b = _spanning_links(rows[s:e, 2].copy(), radius)
                    yield record_batch(mask=np.full(len(a), rows[s, 0]), a=a, b=b)

        rest = np.empty((0, 3), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.column_stack([batch.column(i).to_numpy() for i in range(3)])])
            if len(rows):
                last = (rows[:, :2] != rows[-1, :2]).any(1).nonzero()[0]
                cut = last[-1] + 1 if len(last) else 0
                if cut:
                    yield from links(rows[:cut])
                rest = rows[cut:]
        if len(rest):
            yield from links(rest)

    return run


def fingerprint_links(prints: DataFrame, radius: int = 2, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints ``radius`` bits apart or less.

    ``prints`` has distinct values in ``fingerprint``. Each value goes to one
    bucket per covering mask. Small buckets are compared in place. In a larger
    one, values link when they agree after leaving out ``radius`` of the bits
    the mask leaves free: each such group links to its smallest value.
    """
    masks = [_signed(m) for m in covering_masks(radius)]
    buckets = prints.select(
        F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("mask", "bits"), "fingerprint").select(
        F.col("mask").cast("long"), F.col("fingerprint").bitwiseAND(F.col("bits")).alias("masked"), "fingerprint")
    sorted_buckets = buckets.repartition("mask", "masked").sortWithinPartitions("mask", "masked", "fingerprint")
    found = staged(map_batches(sorted_buckets, _match_buckets(radius, bucket_limit), "mask long, a long, b long"),
                   "fingerprint-links")
    drops = []
    for m in covering_masks(radius):
        free = [i for i in range(64) if not m >> i & 1]
        drops.append(F.array(*[F.lit(_signed(~sum(1 << i for i in c) & (1 << 64) - 1))
                               for c in combinations(free, min(radius, len(free)))]))
    large = found.filter("b is null").select(F.col("a"), F.explode(
        F.element_at(F.array(*drops), (F.col("mask") + 1).cast("int"))).alias("keep")).withColumn(
        "masked", F.col("a").bitwiseAND(F.col("keep")))
    nearest = large.groupBy("keep", "masked").agg(F.min("a").alias("b"))
    return found.filter("b is not null").select("a", "b").union(
        large.join(nearest, ["keep", "masked"]).filter("a <> b").select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2,
                    bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Group documents whose fingerprints are linked by ``radius`` bits or less.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the
    smallest ``doc_id`` of the group) and ``kept`` (the document that stays).
    Documents without a ``doc_id`` take part but never name a group; a group of
    such documents only has a null ``component_id``. No rows give no rows.
    Other columns of ``docs`` are not read.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    links = fingerprint_links(prints.select("fingerprint").distinct(), radius, bucket_limit)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    named = firsts.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
