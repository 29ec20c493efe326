"""Near-duplicate embeddings by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.staging import map_batches, record_batch
from vitrine.operators.components import connected_components
from vitrine.session import staged

GRID_DIMENSIONS = 4  # leading principal dimensions that order the vectors
BOX_DIMENSIONS = 12  # leading principal dimensions by which intervals are told apart
BLOCK_ROWS = 4096
LEAF_ROWS = 256


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    values = batch.column(name)
    flat = values.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(values), -1) if len(values) else np.empty((0, 0))


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Orthonormal axes of the unit vectors, those of greatest spread first, as rows."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            if len(batch):
                units = np.column_stack([_units(_matrix(batch, "embedding")), np.ones(len(batch))])
                total += units.T @ units
        yield record_batch(cell=np.arange(total.size), value=total.ravel())

    sums = map_batches(vectors.select("embedding"), moments, "cell long, value double").groupBy("cell").agg(
        F.sum("value").alias("value")).collect()  # (dim + 1) squared numbers
    total = np.zeros((dim + 1) ** 2)
    for row in sums:
        total[row["cell"]] = row["value"]
    total = total.reshape(dim + 1, dim + 1)
    mean = total[-1, :-1] / max(1.0, total[-1, -1])
    return np.linalg.eigh(total[:-1, :-1] / max(1.0, total[-1, -1]) - np.outer(mean, mean))[1].T[::-1]


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Squared distance between the bounding boxes of two sets of points."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(gap @ gap)


class IntervalJoin:
    """Joins two intervals of the grid order by halving them until they are small or provably distant."""

    def __init__(self, units: np.ndarray, places: np.ndarray, cosine: float):
        self.units, self.places, self.cosine = units, places, cosine
        self.reach = 2 - 2 * cosine + 1e-9  # squared distance of unit vectors at that cosine
        self.links = np.zeros(len(units), np.int64)
        self.label = np.arange(len(units))
        self.a: list[int] = []
        self.b: list[int] = []

    def join(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        if a[0] == a[1] or b[0] == b[1] or _apart(self.places[slice(*a)], self.places[slice(*b)]) > self.reach:
            return
        halves = lambda x: [x] if x[1] - x[0] <= LEAF_ROWS else [(x[0], sum(x) // 2), (sum(x) // 2, x[1])]
        parts = [(x, y) for x in halves(a) for y in halves(b)]
        if len(parts) == 1:
            self.compare(a, b)
            return
        for x, y in parts:
            if a != b or x <= y:
                self.join(x, y)

    def compare(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        near = self.units[slice(*a)] @ self.units[slice(*b)].T >= self.cosine
        if a == b:
            np.fill_diagonal(near, False)
            self.links[slice(*a)] += near.sum(1)
        else:
            self.links[slice(*a)] += near.sum(1)
            self.links[slice(*b)] += near.sum(0)
        for i in np.flatnonzero(near.any(1)):  # keep only links that connect what was apart
            others = np.flatnonzero(near[i]) + b[0]
            i += a[0]
            others = others[self.label[others] != self.label[i]]
            if len(others):
                _, first = np.unique(self.label[others], return_index=True)
                self.a += [i] * len(first)
                self.b += others[first].tolist()
                self.label[np.isin(self.label, self.label[others])] = self.label[i]


def vector_links(vectors: DataFrame, cosine: float, dim: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link counts and spanning links of all pairs at ``cosine`` or more.

    ``vectors`` has ``vec_id`` and ``embedding`` of ``dim`` finite numbers, not
    all zero. Returns ``a``, ``b`` and ``n``: either a vector and a part of its
    number of links (``b`` null), or one of the links that connect all that
    the full set of links connects (``n`` null).
    """
    axes = principal_axes(vectors, dim)[:BOX_DIMENSIONS]
    width = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    kind = vectors.schema["embedding"].dataType.elementType
    dtype = np.float32 if isinstance(kind, T.FloatType) else np.float64

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                grid = np.floor(_units(_matrix(batch, "embedding")) @ axes[:GRID_DIMENSIONS].T / width).astype(np.int64)
                order = np.zeros(len(grid), np.int64)  # the cells, as digits of one number
                for column in grid.T + (1 << 14):
                    order = order * (1 << 15) + column
                yield record_batch(vec_id=batch.column("vec_id"), embedding=batch.column("embedding"), cell=order)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(number: int, rows: pa.Table) -> pa.RecordBatch:
            data = _matrix(rows.combine_chunks().to_batches()[0], "embedding").astype(dtype)
            places = _units(data) @ axes.T
            return record_batch(block=[number], ids=[rows["vec_id"].to_numpy().tobytes()], data=[data.tobytes()],
                                low=[places.min(0).tolist()], high=[places.max(0).tolist()])

        held = pa.table({"block": pa.array([], pa.int64())})
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if len(held) else rows
            numbers = held["block"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1)] if len(held) else [0]
            for s, e in zip(edges, edges[1:], strict=False):
                yield block(int(numbers[s]), held.slice(s, e - s))
            held = held.slice(edges[-1])
        if len(held):
            yield block(held["block"][0].as_py(), held)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                same = row["block"] == row["other"]
                names = ("",) if same else ("", "other_")
                ids = np.concatenate([np.frombuffer(row[n + "ids"], np.int64) for n in names])
                units = _units(np.concatenate([np.frombuffer(row[n + "data"], dtype).reshape(-1, dim) for n in names]))
                first = (0, len(row["ids"]) // 8)
                work = IntervalJoin(units, units @ axes.T, cosine)
                work.join(first, first if same else (first[1], len(ids)))
                some = np.flatnonzero(work.links)
                yield record_batch(a=ids[some], b=pa.nulls(len(some), pa.int64()), n=work.links[some])
                yield record_batch(a=ids[work.a] if work.a else pa.array([], pa.int64()),
                                   b=ids[work.b] if work.b else pa.array([], pa.int64()),
                                   n=pa.nulls(len(work.a), pa.int64()))

    placed = map_batches(vectors.select("vec_id", "embedding"), cells,
                         T.StructType([*vectors.select("vec_id", "embedding").schema, T.StructField("cell", T.LongType())]))
    placed = staged(placed, "grid-cells")
    # Unit vectors reach a few thousand cells at most, so their sizes are a small table.
    sizes = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).selectExpr(
        "cell", "n", "sum(n) over (order by cell) - n as before")
    sequence = placed.join(F.broadcast(sizes), "cell").select(
        ((F.col("before") + F.pmod(F.xxhash64("vec_id"), F.col("n"))) / block_rows).cast("long").alias("block"),
        "cell", "vec_id", "embedding")
    blocks = staged(map_batches(sequence.repartition("block").sortWithinPartitions("block", "cell", "vec_id"), pack,
                                "block long, ids binary, data binary, low array<double>, high array<double>"), "blocks")
    # Blocks can only link if they come within one cell of each other on the first dimension.
    reach = lambda more: F.explode(F.sequence((F.floor(F.col("low")[0] / width) - more), F.floor(F.col("high")[0] / width) + more))
    left = blocks.select("block", "low", "high", reach(0).alias("first"))
    right = blocks.select(F.col("block").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"),
                          reach(1).alias("first"))
    gaps = F.zip_with(F.zip_with("low", "other_high", lambda x, y: x - y), F.zip_with("other_low", "high", lambda x, y: x - y),
                      lambda x, y: F.pow(F.greatest(x, y, F.lit(0.0)), 2))
    pairs = left.join(right, "first").filter("block <= other").filter(
        F.aggregate(gaps, F.lit(0.0), lambda s, x: s + x) <= 2 - 2 * cosine + 1e-9).select("block", "other").distinct()
    packed = blocks.select("block", "ids", "data")
    return map_batches(pairs.join(packed, "block").join(packed.toDF("other", "other_ids", "other_data"), "other"), compare,
                       "a long, b long, n long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Group vectors linked by a cosine of at least ``cosine``, in double precision.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest ``vec_id`` reachable by links) and
    ``kept``. Vectors that are null, empty, all zero, or hold a null or
    non-finite number link with nothing, nor do rows without a ``vec_id``.
    Shorter vectors count as filled up with zeros. Rows that repeat a ``vec_id``
    share their links. No rows give no rows; other columns are not read.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    usable = rows.filter("vec_id is not null and size(embedding) > 0").filter(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) &
        F.exists("embedding", lambda x: x != 0))
    dim = usable.agg(F.max(F.size("embedding"))).first()[0]
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                        F.lit(True).alias("kept"))
    if not dim:
        return alone
    kind = usable.schema["embedding"].dataType
    zeros = F.array_repeat(F.lit(0).cast(kind.elementType), F.lit(dim) - F.size("embedding"))
    found = staged(vector_links(usable.withColumn("embedding", F.concat("embedding", zeros)), cosine, dim, block_rows), "links")
    counts = found.filter("n is not null").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.filter("b is not null").select("a", "b")).withColumnRenamed("node", "vec_id")
    return rows.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce("component", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"))
