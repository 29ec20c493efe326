"""Byte-level BPE encoding and decoding of whole texts by a table of ranks."""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

from vitrine.llm.staging import map_batches, record_batch, utf8

# How texts are split before merging; each match is encoded on its own.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Encoded matches that a worker remembers before it starts afresh.
MEMO_ENTRIES = 400_000


class PerfectHash:
    """A minimal perfect hash over byte strings: ``n`` keys take slots 0 to n - 1.

    Keys fall into buckets by one hash. Each bucket, largest first, gets the
    first seed under which all its keys hash to free slots; a bucket of one key
    stores its slot itself, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        digest, n = xxhash.xxh64_intdigest, len(keys)
        buckets: list[list[int]] = [[] for _ in range(n)]
        for i, key in enumerate(keys):
            buckets[digest(key) % n].append(i)
        self.seeds, self.order = [0] * n, [-1] * n
        for b in sorted(range(n), key=lambda b: -len(buckets[b])):
            members = buckets[b]
            if len(members) < 2:
                break
            seed, slots = 0, []
            while len(set(slots)) < len(members) or any(self.order[s] >= 0 for s in slots):
                seed += 1
                slots = [digest(keys[i], seed) % n for i in members]
            self.seeds[b] = seed
            for slot, i in zip(slots, members, strict=True):
                self.order[slot] = i
        free = (s for s, i in enumerate(self.order) if i < 0)
        for b, members in enumerate(buckets):
            if len(members) == 1:
                slot = next(free)
                self.seeds[b], self.order[slot] = -slot - 1, members[0]

    def slot(self, key: bytes) -> int:
        seed = self.seeds[xxhash.xxh64_intdigest(key) % len(self.seeds)]
        return -seed - 1 if seed < 0 else xxhash.xxh64_intdigest(key, seed) % len(self.seeds)


class ByteBPE(dict):
    """Encodes matches of the split pattern; remembers them as packed ids."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.whole = PerfectHash(list(ranks))
        tokens = list(ranks)
        self.slots = [tokens[i] for i in self.whole.order]
        self.bytes = {i: token for token, i in ranks.items()}
        self.find = regex.compile(SPLIT).findall

    def __missing__(self, piece: str) -> bytes:
        key = piece.encode()
        known = self.slots[self.whole.slot(key)] == key
        ids = self[piece] = array("I", [self.ranks[key]] if known else self.merge(key)).tobytes()
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbours, lowest rank and then leftmost first, over a linked list of parts."""
        n, rank = len(piece), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = after[i]
            if middle < 0 or middle == n or after[middle] != end:
                continue  # one of the two has been merged meanwhile
            after[i], after[middle], before[end] = end, -1, i
            if end < n and (r := rank(piece[i:after[end]])) is not None:
                heappush(heap, (r, i, after[end]))
            if i and (r := rank(piece[before[i]:end])) is not None:
                heappush(heap, (r, before[i], end))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i:after[i]]])
            i = after[i]
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > MEMO_ENTRIES:
            self.clear()
        return b"".join(map(self.__getitem__, self.find(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_CODECS: dict[bytes, ByteBPE] = {}  # of this process, by the digest of their ranks file


def _codec(ranks_file: bytes) -> ByteBPE:
    key = hashlib.sha256(ranks_file).digest()
    if key not in _CODECS:
        rows = (line.split() for line in ranks_file.splitlines() if line)
        _CODECS[key] = ByteBPE({base64.b64decode(token): int(rank) for token, rank in rows})
    return _CODECS[key]


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text: ``doc_id`` and ``ids``.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers, the
    form in which training loaders map them into memory. ``ranks_path`` names a
    file of base64 tokens and ranks, read where this is called. A match that is
    a token itself is found by a minimal perfect hash; others are merged from
    their bytes. Null and empty texts have no ids; every row gets a row, and
    other columns are not read.
    """
    with open(ranks_path, "rb") as file:
        ranks_file = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_file)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                yield record_batch(doc_id=part.column("doc_id"), ids=pa.array(
                    [codec.encode(t or "") for t in part.column("text").to_pylist()], pa.binary()))

    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Turn packed ``ids`` back into bytes: ``doc_id``, ``ids`` and ``decoded``; null ids give no bytes."""
    with open(ranks_path, "rb") as file:
        ranks_file = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_file)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                yield record_batch(doc_id=part.column("doc_id"), ids=part.column("ids"), decoded=pa.array(
                    [codec.decode(x) for x in utf8(part, "ids")], pa.binary()))

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, ids binary, decoded binary")
