"""A Merkle manifest of a dataset: one root digest, and for every row a proof that leads to it.

Rows become leaves of trees: one tree per source, and one over their roots.
Every ``FAN_OUT`` consecutive nodes form a run, whose digests together give
the digest of the node above. The manifest holds each run as a row that names
the run above it, so that a recursive query can climb from any leaf to the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import staged

FAN_OUT = 16
HEX = 64  # characters of a digest
# Paths that meet one copy of a node. The root lies on every path, so it is stored in many copies.
PATHS_PER_COPY = 256
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"  # Spark stops recursive queries of more rows than this

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT run, digests, '' AS proof, subroot, above, place, copies FROM {runs}
  UNION ALL
  SELECT c.run, transform(c.digests, d -> sha2(concat(left(n.members, {hex} * c.place), d,
                                                      substring(n.members, {hex} * (c.place + 1) + 1)), 256)),
         concat(c.proof, left(n.members, {hex} * c.place), substring(n.members, {hex} * (c.place + 1) + 1)),
         coalesce(c.subroot, n.subroot), n.above, n.place, n.copies
  FROM climb c JOIN {nodes} n ON n.node = c.above AND n.copy = pmod(xxhash64(c.run), c.copies)
)
SELECT run, digests, proof, subroot FROM climb WHERE above IS NULL"""


class Manifest(NamedTuple):
    """``runs`` has the leaves in runs, ``nodes`` the runs above them, ``root`` the digest of everything."""

    runs: DataFrame
    nodes: DataFrame
    root: str | None


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: per value its length in UTF-8 bytes, ``:`` and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _number(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Number the rows of each ``tree`` in ``order``, nulls first: ``at`` from 0, with ``first`` and ``size``.

    ``first`` is the place of the tree's first row among all rows. Sorted
    partitions number their rows on their own, so a tree may have any size.
    """
    keys = [F.col(c).asc_nulls_first() for c in (tree, *order)]
    rows = staged(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.monotonically_increasing_id().alias("_id")), "manifest-sorted").select(
        "*", F.shiftright("_id", 33).alias("_part"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_row"))
    before = rows.groupBy("_part").count().select(  # one row per partition
        "_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    rows = rows.join(F.broadcast(before), "_part").withColumn("_row", F.col("_row") + F.col("_before"))
    trees = rows.groupBy(F.col(tree).alias("_tree")).agg(F.min("_row").alias("first"), F.count("*").alias("size"))
    return rows.join(trees, F.col(tree).eqNullSafe(F.col("_tree"))).withColumn(
        "at", F.col("_row") - F.col("first")).drop("_id", "_part", "_row", "_before", "_tree")


def _copies(paths: Column) -> Column:
    return F.ceil(paths / PATHS_PER_COPY)


def _grow(rows: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Build trees upwards and return their top nodes; the others go to ``levels``, each linked to the run above."""
    tops, largest = [], rows.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        tops.append(rows.filter("size = 1"))
        above = F.struct("tree", (F.col("level") + 1).alias("level"), F.floor(F.col("at") / FAN_OUT).alias("at"))
        linked = staged(rows.filter("size > 1").withColumn("above", above).withColumn(
            "place", F.col("at") % FAN_OUT).withColumn(
            "copies", _copies(F.sum("paths").over(Window.partitionBy("above")))), "manifest-level")
        levels.append(linked)
        rows = linked.groupBy("above").agg(
            F.array_join(F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"], "").alias("members"),
            F.sum("paths").alias("paths"), F.ceil(F.any_value("size") / FAN_OUT).alias("size")).select(
            F.col("above").alias("node"), F.lit(None).cast("long").alias("run"),
            F.lit(None).cast("array<string>").alias("digests"), "members", F.sha2("members", 256).alias("digest"),
            "paths", "above.tree", "above.level", "above.at", "size", F.lit(None).cast("string").alias("subroot"))
        largest = -(-largest // FAN_OUT)
    return reduce(DataFrame.unionByName, [*tops, rows])


def build_manifest(leaves: DataFrame) -> Manifest:
    """Build the trees over ``leaves``: ``doc_id``, ``source``, ``leaf`` and ``claimed``.

    ``leaf`` is the digest of a row as recorded and ``claimed`` that of the row
    as found. A source's leaves ascend by ``doc_id``, null first, then by digest,
    so repeated rows have a place each. A null source is a source of its own
    and comes first. A node that is alone in its tree is the top as it is.
    """
    numbered = _number(leaves.select("doc_id", "source", "leaf", "claimed"), "source", ["doc_id", "leaf", "claimed"])
    rows = numbered.groupBy(F.col("first").alias("tree"), F.floor(F.col("at") / FAN_OUT).alias("at"), "size").agg(
        F.array_sort(F.collect_list(F.struct(F.col("at").alias("place"), "doc_id", "leaf", "claimed"))).alias("leaves"))
    members, lone = F.array_join("leaves.leaf", ""), F.col("size") == 1
    fold = lambda x, i: F.sha2(F.concat(F.substring("members", F.lit(1), i * HEX), x["claimed"],
                                        F.substring("members", (i + 1) * HEX + 1, F.lit(HEX * FAN_OUT))), 256)
    runs = staged(rows.withColumn("members", members).select(
        F.struct("tree", F.lit(0).alias("level"), "at").alias("node"), (F.col("tree") + F.col("at") * FAN_OUT).alias("run"),
        F.when(lone, F.col("leaves.claimed")).otherwise(F.transform("leaves", fold)).alias("digests"), "members",
        F.when(lone, F.col("members")).otherwise(F.sha2("members", 256)).alias("digest"), F.lit(1).cast("long").alias("paths"),
        "tree", F.lit(0).alias("level"), "at", F.ceil(F.col("size") / FAN_OUT).alias("size"), "leaves",
        F.lit(None).cast("string").alias("subroot")), "manifest-runs")
    levels: list[DataFrame] = []
    subroots = _grow(runs.drop("leaves"), levels).withColumn("subroot", F.col("digest")).drop("at", "size", "level")
    whole = _number(subroots.withColumn("_all", F.lit(-1).cast("long")), "_all", ["tree"]).drop("tree", "first")
    top = staged(_grow(whole.withColumnRenamed("_all", "tree").withColumn("level", F.lit(0)), levels), "manifest-root")
    root, nothing = top.first(), F.lit(None).cast("long")
    nodes = reduce(DataFrame.unionByName, [*levels, top.select(
        "*", F.when(F.lit(False), F.col("node")).alias("above"), nothing.alias("place"), nothing.alias("copies"))])
    return Manifest(runs.select("run", "leaves", "members"), nodes, root and root["digest"])


def prove_leaves(manifest: Manifest) -> DataFrame:
    """Climb from every leaf to the root: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root``.

    ``proof`` joins the digests beside the path, from the leaf's run upwards.
    ``folded_root`` is the root that the claimed digest leads to with them; it
    differs from ``root`` if the row was changed. Leaves of one run share the
    path above it and climb in one row.
    """
    spark = manifest.runs.sparkSession
    starts = manifest.nodes.filter("run is not null")
    nodes = manifest.nodes.filter("run is null").withColumn(
        "copy", F.explode(F.sequence(F.lit(0).cast("long"), _copies(F.col("paths")) - 1)))
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        paths = staged(spark.sql(CLIMB, runs=starts, nodes=nodes, hex=HEX), "manifest-paths")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    leaves = paths.join(manifest.runs, "run").select("*", F.posexplode("leaves").alias("_i", "_leaf"))
    beside = [F.substring("members", F.lit(1), F.col("_i") * HEX),
              F.substring("members", (F.col("_i") + 1) * HEX + 1, F.lit(HEX * FAN_OUT))]
    return leaves.select("_leaf.doc_id", "_leaf.leaf", "subroot", F.lit(manifest.root).alias("root"),
                         F.concat(*beside, "proof").alias("proof"), F.get("digests", F.col("_i")).alias("folded_root"))
