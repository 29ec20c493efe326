"""Passages that repeat between documents, by suffix trees over prefix groups."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.staging import map_batches, record_batch, utf8
from vitrine.session import staged

# Prefixes of this many words put a suffix in its group.
PREFIX = 20
# Suffixes with one prefix beyond which prefixes are lengthened to whole windows.
GROUP_ROWS = 4_000
# Suffixes that a task gathers, in whole groups, before it builds their subtrees.
SUBTREE_ROWS = 3_000
CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_WORD = 1 << 64


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts``, and the number of words up to each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.r_[True, blank]))
    starts, ends = edges[::2], edges[1::2]
    sums = np.r_[np.uint64(0), np.cumsum(data * _powers(_BASE, len(data)), dtype=np.uint64)]
    # A word's part of the sum, moved back to the first power by the inverse of the base.
    hashes = (sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, _WORD), len(data))[starts]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    bounds = np.cumsum([len(t) + 1 for t in texts])
    return hashes ^ (hashes >> np.uint64(29)), np.searchsorted(starts, bounds)


def _run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words that start at each word; meaningless for the last ones."""
    out = np.zeros(len(hashes), np.uint64)
    for i in range(n):
        out[:len(hashes) - i] += hashes[i:] * np.uint64(pow(_BASE, i, _WORD))
    return out


def sampled_suffixes(texts: list[bytes], window: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text, the word numbers of the suffixes to look at and the hashes of their prefixes.

    Every ``window`` words hold such a start among their first
    ``window - PREFIX + 1``, and equal windows hold it at the same place: it is
    where the prefix with the smallest hash begins.
    """
    hashes, upto = word_hashes(texts)
    prefixes = _run_hashes(hashes, PREFIX)
    span, out, begin = window - PREFIX + 1, [], 0
    for end in upto.tolist():
        own = prefixes[begin:end - PREFIX + 1]
        if end - begin < window:
            out.append((np.empty(0, np.int64), np.empty(0, np.uint64)))
        else:
            first = np.lib.stride_tricks.sliding_window_view(own, span).argmin(1)
            at = np.unique(first + np.arange(len(first)))
            out.append((at, own[at]))
        begin = end
    return out


def _in_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, about ``CHUNK_BYTES`` of text at a time."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    parts = np.cumsum(sizes) // CHUNK_BYTES
    edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(batch)]
    for s, e in zip(edges, edges[1:], strict=False):
        if e > s:
            yield batch.slice(s, e - s)


def _sketches(window: int):
    """Per document: digest of its words, their number, and the prefixes of its sampled suffixes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in _in_chunks(batch)):
            texts = utf8(part)
            words = [t.split() for t in texts]
            yield record_batch(
                doc_id=part.column("doc_id"),
                digest=pa.array([_digest(w) for w in words], pa.binary()),
                n_words=pa.array([len(w) for w in words], pa.int64()),
                prefixes=_counted([p.view(np.int64) for _, p in sampled_suffixes(texts, window)]))

    return run


def _counted(rows: list[np.ndarray]) -> pa.Array:
    """Each row's distinct values with their counts."""
    found = [np.unique(row, return_counts=True) for row in rows]
    offsets = np.cumsum([0, *(len(values) for values, _ in found)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
        [np.concatenate([values for values, _ in found]), np.concatenate([n for _, n in found])], ["prefix", "n"]))


def _digest(words: list[bytes]) -> bytes:
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest()


def _suffixes(window: int):
    """Suffixes of each document whose prefixes occur elsewhere, with the words before them.

    Of a prefix that starts too many suffixes for one subtree, the whole
    windows are digested instead: prefixes of full length.
    """
    span = window - PREFIX

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in _in_chunks(batch)):
            texts, rows = utf8(part), []
            for text, doc_id, shared, common, (at, prefix) in zip(
                    texts, *(part.column(c).to_pylist() for c in ("doc_id", "shared", "common")),
                    sampled_suffixes(texts, window), strict=True):
                words, prefix = text.split(), prefix.view(np.int64)
                some = np.isin(prefix, shared)
                for a, p in zip(at[some].tolist(), prefix[some].tolist(), strict=True):
                    rows.append((p, b" ".join(words[max(0, a - span):a]), b" ".join(words[a:a + window]), doc_id, [a]))
                starts = {w for a in at[np.isin(prefix, common)].tolist()
                          for w in range(max(0, a - span), min(a, len(words) - window) + 1)}
                whole = defaultdict(list)  # a line repeated over and over has few different windows
                for w in sorted(starts):
                    whole[_digest(words[w:w + window])].append(w)
                rows += [(None, None, digest, doc_id, at) for digest, at in whole.items()]
            if rows:
                prefix, before, suffix, doc, at = zip(*rows, strict=True)
                yield record_batch(prefix=pa.array(prefix, pa.int64()), before=pa.array(before, pa.binary()),
                                   suffix=pa.array(suffix, pa.binary()), doc_id=pa.array(doc, pa.int64()),
                                   at=pa.array(at, pa.list_(pa.int64())))

    return run


class SuffixTree:
    """A tree over word sequences as a sorted array: node ``d`` of a row is its run of rows equal for ``d`` words."""

    def __init__(self, rows: list[list[bytes]], depth: int, numbers: dict[bytes, int]):
        table = np.repeat(-1 - np.arange(len(rows))[:, None], depth, 1)  # what is missing equals nothing
        for i, row in enumerate(rows):
            table[i, :len(row)] = [numbers[w] for w in row]
        self.order = np.lexsort(table.T[::-1])
        ranked = table[self.order]
        differs = ranked[1:] != ranked[:-1]
        self.common = np.where(differs.any(1), differs.argmax(1), depth)  # words shared with the row before

    def nodes(self, depth: int) -> np.ndarray:
        out = np.zeros(len(self.order), np.int64)
        out[self.order[1:]] = np.cumsum(self.common < depth)
        return out


def repeats(before: list[bytes], suffixes: list[bytes], docs: np.ndarray, at: np.ndarray, window: int
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans (document, first word, end) that windows of a smaller document cover.

    A window that begins ``b`` words before a suffix is a node at depth
    ``window - b`` of the suffix tree, and at depth ``b`` of the tree of what
    stands before, read backwards. Its smallest document owns it.
    """
    numbers: dict[bytes, int] = defaultdict(lambda: len(numbers))
    forward = SuffixTree([s.split() for s in suffixes], window, numbers)
    backward = SuffixTree([b.split()[::-1] for b in before], window - PREFIX, numbers)
    first, last = np.full(len(docs), -1), np.full(len(docs), -1)
    for b in range(window - PREFIX + 1):
        left = backward.nodes(b) if b else np.zeros(len(docs), np.int64)
        node = forward.nodes(window - b) * len(docs) + left
        order = np.lexsort((docs, node))
        begins = np.r_[True, np.diff(node[order]) != 0]
        owner = docs[order][np.flatnonzero(begins)[np.cumsum(begins) - 1]]
        found = order[docs[order] > owner]
        last[found[last[found] < 0]] = b
        first[found] = b
    some = first >= 0
    return docs[some], at[some] - first[some], at[some] - last[some] + window


def _subtrees(window: int):
    """For partitions sorted by prefix: the repeats of one set of whole groups after another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(rows: pa.Table) -> pa.RecordBatch:
            doc, start, end = repeats(rows["before"].to_pylist(), rows["suffix"].to_pylist(), rows["doc_id"].to_numpy(),
                                      rows["at"].combine_chunks().flatten().to_numpy(), window)
            return record_batch(doc_id=doc, starts=pa.array(start[:, None].tolist(), pa.list_(pa.int64())), length=end - start)

        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held else rows
            if len(held) >= SUBTREE_ROWS:
                prefix = held["prefix"].to_numpy()
                cut = int(np.searchsorted(prefix, prefix[-1]))
                if cut:
                    yield spans(held.slice(0, cut))
                    held = held.slice(cut)
        if held:
            yield spans(held)

    return run


def repeated_spans(docs: DataFrame, window: int = 50, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Spans of words in windows that also start in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``starts`` and ``length``: each span begins at one of the
    starts and has ``length`` words. Spans may overlap. Of
    documents with the same words only the first is searched; the others
    repeat it whole.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    sketches = staged(map_batches(texts, _sketches(window), "doc_id long, digest binary, n_words long, prefixes array<struct<prefix: long, n: long>>"),
                      "sketches").filter(F.col("n_words") >= window)
    firsts = sketches.groupBy("digest").agg(F.min("doc_id").alias("first"))
    owned = sketches.select("doc_id", "digest", "n_words").join(firsts, "digest")
    copies = owned.filter("doc_id > first").select(
        "doc_id", F.array(F.lit(0).cast("long")).alias("starts"), F.col("n_words").alias("length"))
    searched = sketches.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", F.inline("prefixes"))
    shared = searched.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                            F.sum("n").alias("n")).filter("low < high").select("prefix", "n")
    wanted = searched.drop("n").join(shared, "prefix").groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("n") <= group_rows, F.col("prefix"))).alias("shared"),
        F.collect_set(F.when(F.col("n") > group_rows, F.col("prefix"))).alias("common"))
    suffixes = staged(map_batches(texts.join(wanted, "doc_id"), _suffixes(window),
                                  "prefix long, before binary, suffix binary, doc_id long, at array<long>"), "suffixes")
    grouped = suffixes.filter("prefix is not null").repartition("prefix").sortWithinPartitions("prefix")
    spans = map_batches(grouped, _subtrees(window), "doc_id long, starts array<long>, length long")
    full = suffixes.filter("prefix is null").select("suffix", "doc_id", "at")
    owners = full.groupBy("suffix").agg(F.min("doc_id").alias("owner"))
    whole = full.join(owners, "suffix").filter("doc_id > owner").select(
        "doc_id", F.col("at").alias("starts"), F.lit(window).cast("long").alias("length"))
    return spans.union(whole).union(copies)


def _without(words: list[bytes], spans: list[dict]) -> list[bytes]:
    kept, end = [], 0
    for start, length in sorted((start, span["length"]) for span in spans for start in span["starts"]):
        kept += words[end:max(end, start)]
        end = max(end, start + length)
    return kept + words[end:]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in _in_chunks(batch)):
        words = [t.split() for t in utf8(part)]
        kept = [_without(w, s or []) for w, s in zip(words, part.column("spans").to_pylist(), strict=True)]
        yield record_batch(doc_id=part.column("doc_id"), n_words=pa.array([len(w) for w in words], pa.int64()),
                           n_removed=pa.array([len(w) - len(k) for w, k in zip(words, kept, strict=True)], pa.int64()),
                           kept=pa.array([b" ".join(k).decode() for k in kept], pa.string()))


def remove_repeats(docs: DataFrame, window: int = 50, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Remove passages of ``window`` words or more that a smaller ``doc_id`` has too.

    Words are runs of characters other than ASCII white space. A word goes if
    any window over it also starts in a document with a smaller ``doc_id``;
    windows are judged on the input, not on what is left. Returns, per row,
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by single spaces.

    Null and short texts lose nothing. Rows without a ``doc_id`` neither lose
    words nor cost others theirs. Rows that repeat a ``doc_id`` are one
    document and must hold one text. Other columns are not read.
    """
    spans = repeated_spans(docs, window, group_rows).groupBy("doc_id").agg(
        F.collect_set(F.struct("starts", "length")).alias("spans"))
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left")
    return map_batches(rows, _cut, "doc_id long, n_words long, n_removed long, kept string")
