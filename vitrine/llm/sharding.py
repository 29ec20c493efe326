"""Training shards in random order, by an external shuffle in two passes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.staging import map_batches
from vitrine.session import new_run_dir

SEED = 17
# Text bytes that one bucket holds on average; each task shuffles one.
BUCKET_BYTES = 64 << 20


def key_shard(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard whose seeded hash with ``key`` is greatest.

    Only the key and the number of shards decide. With one shard more, a row
    either stays or moves to the new shard.
    """
    return F.array_max(F.array(*[F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("h"), F.lit(s).alias("s"))
                                 for s in range(shards)]))["s"]


def _shuffle_buckets(seed: int):
    """For partitions sorted by (shard, bucket): each bucket in random order."""
    def shuffled(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        shard, bucket, start = (rows.column(c)[0].as_py() for c in ("shard", "_bucket", "slot"))
        # Generator.permutation is a Fisher-Yates shuffle.
        order = np.random.default_rng([seed, shard, bucket]).permutation(len(rows))
        slots = pa.array(start + np.arange(len(rows)), pa.int64())
        for i in range(0, len(rows), 2000):
            part = rows.take(order[i:i + 2000]).combine_chunks()
            part = part.set_column(part.schema.get_field_index("slot"), "slot", slots[i:i + 2000])
            yield from part.drop_columns("_bucket").to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key = [], None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.column_stack([batch.column(c).to_numpy() for c in ("shard", "_bucket")])
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
            for s, e in zip(edges, edges[1:], strict=False):
                if held and tuple(keys[s]) != key:
                    yield from shuffled(pa.Table.from_batches(held))
                    held = []
                key = tuple(keys[s])
                held.append(batch.slice(s, e - s))
        if held:
            yield from shuffled(pa.Table.from_batches(held))

    return run


def write_shards(docs: DataFrame, shards: int, path: str | None = None, seed: int = SEED,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` as ``shards`` folders of randomly ordered rows; returns them as read back.

    The first pass scatters rows by seeded hashes of ``doc_id`` over shards and
    over enough buckets that each fits in memory; the second shuffles each
    bucket and writes it. Adds ``shard`` and ``slot``, the row's place in its
    shard, gapless from 0; columns of these names are replaced. The same rows
    give the same files. Null texts weigh nothing, rows without a ``doc_id``
    share one bucket, repeated rows each get a slot, and no rows give no files.
    """
    path = path or new_run_dir(docs.sparkSession, "shards")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = n_bytes // (shards * bucket_bytes) + 1
    key = F.col("doc_id")
    place = {"shard": key_shard(key, shards, seed), "_bucket": F.pmod(F.xxhash64(F.lit(-seed), key), F.lit(buckets))}
    sizes = docs.select("doc_id").withColumns(place).groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.selectExpr(
        "shard", "_bucket", "sum(n) over (partition by shard order by _bucket rows unbounded preceding) - n as slot")
    # One row for every ``bucket_bytes`` of text, so the sizes stay small beside the texts.
    rows = docs.drop("slot").withColumns(place).join(F.broadcast(starts), ["shard", "_bucket"]).repartitionById(
        shards * buckets, (F.col("shard") * buckets + F.col("_bucket")).cast("int"))
    ordered = rows.sortWithinPartitions("shard", "_bucket", "doc_id", F.xxhash64("text"))
    schema = T.StructType([f for f in ordered.schema if f.name != "_bucket"])
    map_batches(ordered, _shuffle_buckets(seed), schema).write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)
