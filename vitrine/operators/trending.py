"""Trending boards for any period, from hourly totals instead of the view log.

A total holds a product's views in one hour and a sketch of its viewers.
Totals of neighbouring hours add up to blocks of 2, 4, 8, ... hours, so even a long
period is put together from a few blocks per product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ordering import rank_hits
from vitrine.session import staged

HOUR_MS = 3_600_000
SKETCH_LOG_SIZE = 12  # viewers are estimated within 2 %, and exactly while there are few


def hourly_totals(views: DataFrame) -> DataFrame:
    """``hour`` (since 1970), ``product_id``, ``view_count`` and ``viewers``, a sketch that skips anonymous views.

    Partial counts and sketches are merged before the shuffle, so a product with
    very many views costs no more than any other.
    """
    return views.groupBy(F.floor(F.col("t") / HOUR_MS).alias("hour"), "product_id").agg(
        F.count("*").alias("view_count"), F.hll_sketch_agg("user_id", SKETCH_LOG_SIZE).alias("viewers"))


def _blocks(hours: int) -> F.Column:
    """The fewest blocks that make up the ``hours`` before ``hour``: structs of ``level`` and ``block``."""
    start, end = F.col("hour") - hours, F.col("hour")

    def of_level(level: int) -> F.Column:
        size = 1 << level
        first, last, twice = F.ceil(start / size), F.floor(end / size) - 1, lambda b: F.floor(b / 2) * 2 * size
        # Only the outermost blocks can do without the block of twice their size.
        alone = F.filter(F.array_distinct(F.array(first, last)), lambda b: (first <= last) & (
            (twice(b) < start) | (twice(b) + 2 * size > end)))
        return F.transform(alone, lambda b: F.struct(F.lit(level).alias("level"), b.alias("block")))

    return F.concat(*map(of_level, range(hours.bit_length())))


def _contenders(totals: DataFrame, ends: DataFrame, hours: int, n: int) -> DataFrame:
    """``hour`` and ``product_id`` for every product that can be on the board, most others left out.

    Boards that end within the same few hours are looked at together. What all of
    their periods share gives a number of views that ``n`` products reach on each
    of these boards; a product with fewer in all their periods together is on none.
    """
    step = max(1, hours // 8)
    boards = ends.select("hour", F.floor(F.col("hour") / step).alias("span")).distinct()
    around = F.sequence(F.ceil((F.col("hour") - step + 2) / step), F.floor((F.col("hour") + hours) / step))
    start = F.col("span") * step
    shared = (F.col("hour") >= start + step - 1 - hours) & (F.col("hour") < start)
    sums = staged(totals.select("hour", "product_id", "view_count", F.explode(around).alias("span"))
                  .join(F.broadcast(boards.select("span").distinct()), "span").groupBy("span", "product_id").agg(
                      F.sum("view_count").alias("most"), F.sum(F.when(shared, F.col("view_count")).otherwise(0)).alias("least")),
                  "views-by-span")
    reached = sums.groupBy("span", "least").agg(F.count("*").alias("products")).withColumn(
        "products", F.sum("products").over(Window.partitionBy("span").orderBy(F.desc("least"))))
    bounds = reached.filter(F.col("products") >= n).groupBy("span").agg(F.max("least").alias("bound"))
    able = sums.join(F.broadcast(bounds), "span", "left").filter("bound is null or most >= bound")
    return able.join(boards, "span").select("hour", "product_id")


def trending_boards(totals: DataFrame, ends: DataFrame, hours: int, n: int = 10) -> DataFrame:
    """The ``n`` most viewed products of the ``hours`` before each ``hour`` in ``ends``.

    Returns ``hour``, ``rank``, ``product_id``, ``view_count`` and ``unique_users``.
    Ties go by product id. Viewers are only estimated for products on a board.
    ``totals`` is read several times; pass a stored table.
    """
    able = staged(_contenders(totals, ends, hours, n), "contenders")
    totals = staged(totals.join(able.select("product_id").distinct(), "product_id"), "their-totals")
    parts = ends.select("hour").distinct().select("hour", F.explode(_blocks(hours)).alias("b")).select("hour", "b.*")
    levels = [totals.withColumn("block", F.floor(F.col("hour") / (1 << level))).groupBy("block", "product_id").agg(
        F.sum("view_count").alias("view_count"), F.hll_union_agg("viewers").alias("viewers")).withColumn("level", F.lit(level))
        for level in range(hours.bit_length())]
    blocks = reduce(DataFrame.unionByName, levels)
    counts = parts.join(able, "hour").join(blocks.drop("viewers"), ["level", "block", "product_id"]).groupBy("hour", "product_id").agg(
        F.sum("view_count").alias("view_count"))
    top = rank_hits(counts, ["hour"], n, [F.desc("view_count"), F.col("product_id")])
    viewers = top.join(parts, "hour").join(blocks.drop("view_count"), ["level", "block", "product_id"]).groupBy(
        "hour", "product_id").agg(F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("unique_users"))
    return top.join(viewers, ["hour", "product_id"]).select(
        "hour", F.col("rank").cast("int"), "product_id", "view_count", F.coalesce("unique_users", F.lit(0)).alias("unique_users"))
