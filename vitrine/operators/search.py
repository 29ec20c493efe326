"""Inner-product search over all items, or over those of chosen cells.

Scoring every (query, item) pair is a dense matrix product, done with NumPy
inside tasks. Nothing passes through the Spark driver.

Exact search packs queries and items into blocks of bounded size. A task
holds a block of queries and the best items found so far, while the blocks
of items stream past it. No vector is copied for each block it meets, so the
disk needed grows with the rows, not with the pairs.

Search by cell works the same way, but a query is scored only against the
items of its cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.ordering import rank_hits
from vitrine.session import ship_package

# Rows of a packed block.
PACKED_ROWS = 4096
# Queries scored at once inside a block, to bound the score matrix in memory.
CHUNK_ROWS = 512
# Scores are ranked after rounding to 6 decimals; candidates this close to the
# k-th best raw score may tie with it after rounding and compete by their id.
ROUND_DECIMALS = 6
TIE_MARGIN = 2e-6
Cells = tuple[Callable[[np.ndarray], np.ndarray], str]


def _fields(df: DataFrame, cols: Sequence[str]) -> list[T.StructField]:
    by_name = {f.name: f for f in df.schema.fields}
    return [T.StructField(c, by_name[c].dataType, True) for c in cols]


def n_blocks(n_rows: int, block_rows: int) -> int:
    return max(1, math.ceil(n_rows / block_rows))


def n_query_blocks(spark: SparkSession, n_queries: int) -> int:
    """Blocks to search ``n_queries`` in: large ones, but enough for every core to get one."""
    return max(n_blocks(n_queries, PACKED_ROWS), min(spark.sparkContext.defaultParallelism, n_blocks(n_queries, CHUNK_ROWS)))


def _pack(rows: DataFrame, cols: Sequence[str], vec: str, side: str, most: int = PACKED_ROWS) -> DataFrame:
    """Blocks of at most ``most`` rows: ``cols`` as arrays and ``vec`` as the bytes of a matrix, named by ``side``."""
    schema = T.StructType([*[T.StructField(side + f.name, T.ArrayType(f.dataType)) for f in _fields(rows, cols)],
                           T.StructField(f"{side}matrix", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                *kept, vectors = part.columns
                dims = set(vectors.value_lengths().to_pylist())
                if len(dims) != 1:
                    raise ValueError(f"vectors of different lengths in one block: {sorted(dims, key=str)}")
                ends = pa.array([0, part.num_rows], pa.int32())
                matrix = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                yield pa.RecordBatch.from_arrays([*[pa.ListArray.from_arrays(ends, c) for c in kept],
                                                  pa.array([matrix.tobytes()], pa.binary())], schema.names)

    return rows.select(*cols, F.col(vec).alias("_vector")).mapInArrow(pack, schema)


def _matrix(packed: pa.Scalar, n_rows: int) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.float64).reshape(n_rows, -1)


def _best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, want: np.ndarray) -> np.ndarray:
    """Places of the ``want`` best hits of every query row, by row and then best first; ties go to the smaller id."""
    order = np.lexsort((-scores, rows))
    equal = (np.diff(rows[order]) == 0) & (np.diff(scores[order]) == 0)
    tied = np.append(equal, False) | np.append(False, equal)
    if tied.any():  # ids are slow to sort, so only those of ties are
        at = order[tied]
        place = np.empty(len(at), np.int64)
        place[np.argsort(ids[at], kind="stable")] = np.arange(len(at))
        order[tied] = at[np.lexsort((place, -scores[at], rows[at]))]
    rows = rows[order]
    first = np.searchsorted(rows, np.arange(len(want)))
    return order[np.arange(len(rows)) - first[rows] < want[rows]]


class QueryBlock:
    """Queries and their best hits among the items seen so far."""

    def __init__(self, queries: np.ndarray, want: np.ndarray, cols: list[pa.Array], cells: np.ndarray | None):
        self.queries, self.want, self.cols, self.cells = queries, want, cols, cells
        self.floor = np.full(len(want), -np.inf)  # an item that scores less is none of the best
        self.hits: list[tuple] = []  # of (query rows, scores, item columns)
        self.n_best = self.n_new = 0

    def meet(self, items: np.ndarray, cols: list[np.ndarray], cells: np.ndarray | None) -> None:
        """Score all ``items``, or those of each query's cells."""
        if self.cells is None:
            self._meet(np.arange(len(self.queries)), items, cols)
            return
        order = np.argsort(cells, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
            self._meet(np.flatnonzero((self.cells == cells[at[0]]).any(axis=1)), items[at], [c[at] for c in cols])

    def _meet(self, queries: np.ndarray, items: np.ndarray, cols: list[np.ndarray]) -> None:
        for start in range(0, len(queries), CHUNK_ROWS):
            part = queries[start:start + CHUNK_ROWS]
            scores, floor, want = self.queries[part] @ items.T, self.floor[part], self.want[part]
            top = int(want.max())
            if top < len(items) and np.isneginf(floor).any():
                best = -np.partition(-scores, top - 1, axis=1)[:, :top]
                best.sort(axis=1)
                floor = np.maximum(floor, best[np.arange(len(want)), top - want])
            rows, at = np.nonzero(scores >= (floor - TIE_MARGIN)[:, None])
            found = np.round(scores[rows, at], ROUND_DECIMALS)
            if len(rows) > 2 * want.sum():  # many ties
                kept = _best(rows, found, cols[0][at], want)
                rows, at, found = rows[kept], at[kept], found[kept]
            self.hits.append((part[rows], found, [c[at] for c in cols]))
            self.n_new += len(rows)
        if self.n_new > max(self.n_best // 2, len(self.want)):
            self.merge()

    def merge(self) -> None:
        rows, scores, cols = zip(*self.hits, strict=True)
        rows, scores, cols = np.concatenate(rows), np.concatenate(scores), [np.concatenate(c) for c in zip(*cols, strict=True)]
        kept = _best(rows, scores, cols[0], self.want)
        rows, scores = rows[kept], scores[kept]
        self.hits, self.n_best, self.n_new = [(rows, scores, [c[kept] for c in cols])], len(rows), 0
        last = np.searchsorted(rows, np.arange(len(self.want)), side="right") - 1
        full = np.bincount(rows, minlength=len(self.want)) >= np.maximum(self.want, 1)
        self.floor[full] = scores[last[full]]


def _searcher(k: int, q_cols: Sequence[str], i_cols: Sequence[str], extra_col: str | None, cells: Cells | None,
              names: list[str], lists: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, QueryBlock] = {}
        types: list[pa.DataType] = []
        for batch in batches:
            for row in range(batch.num_rows):
                cell = lambda name: batch.column(name)[row]
                block = blocks.get(key := cell("_block").as_py())
                if block is None:
                    cols = [cell(f"q_{c}").values for c in q_cols]
                    want = np.full(len(cols[0]), k, np.int64)
                    if extra_col:
                        want += cell(f"q_{extra_col}").values.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                    # Copies, as the batch holds items too and is not to be kept.
                    queries = _matrix(cell("q_matrix"), len(want)).copy()
                    block = blocks[key] = QueryBlock(queries, want, [pa.concat_arrays([c, c[:0]]) for c in cols],
                                                      cells and cells[0](queries))
                cols = [cell(f"i_{c}").values for c in i_cols]
                types = [c.type for c in cols]
                block.meet(_matrix(cell("i_matrix"), len(cols[0])), [c.to_numpy(zero_copy_only=False) for c in cols],
                           cells and cell(f"i_{cells[1]}").values.to_numpy())
        for block in blocks.values():
            if not block.hits:
                continue
            block.merge()
            (rows, scores, cols), = block.hits
            kept, hits = block.cols, [*[pa.array(c, t, from_pandas=True) for c, t in zip(cols, types, strict=True)], pa.array(scores)]
            if lists:
                ends = pa.array(np.searchsorted(rows, np.arange(len(block.want) + 1)), pa.int32())
                hits = [pa.ListArray.from_arrays(ends, c) for c in hits]
            else:
                kept = [c.take(pa.array(rows)) for c in kept]
            yield pa.RecordBatch.from_arrays([*kept, *hits], names)

    return search


def exact_top_k(queries: DataFrame, items: DataFrame, k: int, *, q_id: str | Sequence[str], i_id: str,
                q_cols: Sequence[str], i_cols: Sequence[str], tie: Sequence[Column],
                q_vec: str = "vector", i_vec: str = "vector", extra_col: str | None = None,
                n_queries: int | None = None, rank: bool = True, cells: Cells | None = None,
                lists: bool = False) -> DataFrame:
    """Exact top-k inner-product search of every query over every item.

    A task meets one block of queries with all items, or with a group of them
    where there are fewer query blocks than the cluster can work on at once.
    Scores are rounded, and ties go to the smaller ``i_id``. Without ``rank``
    every group's best ``k`` (plus ``extra_col``) items are returned; with ``lists``
    these are one row per group and query, with an array for each item column and ``score``.

    ``cells`` is a function that finds the cells of each row of a matrix of
    queries, and the column of ``items`` with the cell of each; a query then
    meets only the items of its cells. ``n_queries``, if known, spares a count; queries
    that are already in ``n_query_blocks`` partitions by ``q_id`` stay there.
    """
    q_keys = [q_id] if isinstance(q_id, str) else list(q_id)
    i_cols = [i_id, *[c for c in i_cols if c != i_id]]
    spark = queries.sparkSession
    ship_package(spark)
    n_q = n_query_blocks(spark, queries.count() if n_queries is None else n_queries)
    if cells:  # items of one cell are scored together
        items = items.repartition(cells[1]).sortWithinPartitions(cells[1])
    packed = _pack(items, [*i_cols, *([cells[1]] if cells else [])], i_vec, "i_").checkpoint(eager=True)
    n_items = packed.agg(F.sum(F.size(f"i_{i_id}"))).first()[0] or 0
    groups = min(n_blocks(n_items, PACKED_ROWS), math.ceil(2 * spark.sparkContext.defaultParallelism / n_q))
    if n_q >= spark.sparkContext.defaultParallelism:
        groups = 1
    grouped = packed.coalesce(groups) if groups <= packed.rdd.getNumPartitions() else packed.repartition(groups)
    extra = [extra_col] if extra_col and extra_col not in q_cols else []
    # Partitions differ in size; a second block would take all items once more.
    blocks = _pack(queries.repartition(n_q, *q_keys), [*q_cols, *extra], q_vec, "q_", 2 * PACKED_ROWS) \
        .withColumn("_block", F.monotonically_increasing_id())
    if groups > 1:  # every group reads these few blocks
        blocks = blocks.checkpoint(eager=True)
    hits = [*_fields(items, i_cols), T.StructField("score", T.DoubleType(), True)]
    schema = T.StructType([*_fields(queries, q_cols), *([T.StructField(f.name, T.ArrayType(f.dataType)) for f in hits] if lists else hits)])
    # This join streams its left side past each partition of the right one, without a shuffle.
    found = grouped.hint("shuffle_replicate_nl").crossJoin(blocks).mapInArrow(
        _searcher(k, q_cols, i_cols, extra_col, cells, schema.names, lists), schema)
    return rank_hits(found, q_keys, k, [F.desc("score"), *tie]) if rank and not lists else found
