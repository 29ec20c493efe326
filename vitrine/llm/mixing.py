"""Mix documents of several sources to target weights, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import staged

SEED = 29
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Words each source is to give: ``source``, ``source_size``, ``target``, ``_place``, ``_docs``.

    Sources in code point order, null last, take the weights in turn. They
    split ``share`` times all words by weight, but none gives more than ``cap``
    times its own; the rest is split again among the others. That ends at one
    level of words per weight, found by ranking the sources by the level at
    which each reaches its cap.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    weighted = totals.selectExpr(
        "*", "row_number() over (order by source nulls last) - 1 as _place",
        f"{float(share)} * sum(source_size) over () as total", f"{float(cap)} * source_size as most").withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                               (F.col("_place") % len(weights) + 1).cast("int")))
    levels = weighted.selectExpr(
        "*", """(total - coalesce(sum(most) over (order by most / weight, _place
                                                  rows between unbounded preceding and 1 preceding), 0))
                / sum(weight) over (order by most / weight, _place
                                    rows between current row and unbounded following) as level""")
    return levels.selectExpr(
        "source", "_place", "source_size", "_docs",
        "least(most, weight * coalesce(max(case when level <= most / weight then level end) over (), most / weight))"
        " as target")


def _bind(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def hypergeometric(marked: Column, total: Column, drawn: Column, u: Column) -> Column:
    """How many marked items are among ``drawn`` of ``total``, for a uniform ``u``.

    Inverts the distribution over the counts within ten standard deviations;
    what lies beyond has a chance below 1e-20.
    """
    one = F.lit(1.0)
    mean = drawn * marked / total
    spread = 10 * F.sqrt(mean * (total - marked) / total * (total - drawn) / F.greatest(total - 1, one)) + 10
    low = F.greatest(F.lit(0.0), drawn - total + marked, F.floor(mean - spread).cast("double"))
    high = F.least(marked, drawn, F.ceil(mean + spread).cast("double"))

    def grow(state: Column, k: Column) -> Column:  # from the chance of k to that of k + 1, up to a factor
        return state["w"] * (marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1))

    def pick(bounds: Column) -> Column:
        steps = F.when(bounds["high"] > bounds["low"],
                       F.sequence(bounds["low"].cast("long"), bounds["high"].cast("long") - 1)).otherwise(
            F.array().cast("array<long>"))
        whole = F.aggregate(steps, F.struct(one.alias("w"), one.alias("sum")), lambda s, k: _bind(
            grow(s, k), lambda w: F.struct(w.alias("w"), (s["sum"] + w).alias("sum"))), lambda s: s["sum"])
        return F.aggregate(
            steps, F.struct(one.alias("w"), one.alias("sum"), bounds["low"].alias("k"), (u * whole).alias("goal")),
            lambda s, k: _bind(grow(s, k), lambda w: F.struct(
                w.alias("w"), (s["sum"] + w).alias("sum"),
                F.when(s["sum"] < s["goal"], k + one).otherwise(s["k"]).alias("k"), s["goal"].alias("goal"))),
            lambda s: s["k"])

    return F.when((total <= 0) | (drawn <= 0) | (marked <= 0), F.lit(0.0)).otherwise(
        _bind(F.struct(low.alias("low"), high.alias("high")), pick))


def shard_quotas(blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split each source's drawn blocks among ``2 ** levels`` shards of equal block counts.

    ``blocks`` has ``_place`` (of the source) and ``quota``. Each node of a
    binary tree passes half its blocks to its left child; how many come from
    each source is a multivariate hypergeometric draw. Returns, per source,
    ``ends``: the number of its blocks in shards 0 to i.
    """
    uniform = lambda *c: (F.pmod(F.xxhash64(F.lit(seed), *c), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    nodes = blocks.agg(F.array_sort(F.collect_list(F.struct(F.col("_place").alias("place"), F.col("quota").cast("double").alias("q")))).alias(
        "quotas")).withColumn("node", F.lit(1).cast("long"))
    for _ in range(levels):
        all_blocks = F.aggregate("quotas", F.lit(0.0), lambda s, x: s + x["q"])
        start = F.struct(all_blocks.alias("total"), F.floor(all_blocks / 2).cast("double").alias("drawn"),
                         F.array().cast("array<double>").alias("taken"))
        left = F.aggregate("quotas", start, lambda s, x: _bind(
            hypergeometric(x["q"], s["total"], s["drawn"], uniform(F.col("node"), x["place"])), lambda k: F.struct(
                (s["total"] - x["q"]).alias("total"), (s["drawn"] - k).alias("drawn"),
                F.concat(s["taken"], F.array(k)).alias("taken"))), lambda s: s["taken"])
        pairs = nodes.withColumn("left", left)
        side = lambda q: F.zip_with("quotas", "left", lambda x, k: F.struct(x["place"].alias("place"), q(x, k).alias("q")))
        nodes = pairs.select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), side(lambda x, k: k).alias("quotas")),
            F.struct((F.col("node") * 2 + 1).alias("node"), side(lambda x, k: x["q"] - k).alias("quotas")))).alias(
            "child")).select("child.*")
    leaves = nodes.select("node", F.explode("quotas").alias("x")).selectExpr(
        "node", "x.place", "sum(x.q) over (partition by x.place order by node rows unbounded preceding) as upto")
    return leaves.groupBy(F.col("place").alias("_place")).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("node", "upto"))), lambda x: x["upto"]).alias("ends"))


def _in_blocks(docs: DataFrame, sources: DataFrame, docs_per_block: int, seed: int) -> DataFrame:
    """Add each row's source figures, its block and its turn in the block's random order."""
    figures = sources.withColumnRenamed("source", "_source")
    return docs.join(figures, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumns({
        "_block": F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("_docs") / docs_per_block)),
        "_turn": F.xxhash64(F.lit(seed + 1), "doc_id")})


def _draw_blocks(rows: DataFrame, levels: int, seed: int) -> DataFrame:
    """Which blocks each source gives: passes over all, one more time or up to a cut, and the shard of each draw."""
    blocks = rows.groupBy("_place", "_block").agg(
        F.sum("size").alias("words"), F.first("target").alias("target"), F.first("source_size").alias("whole"))
    by_chance = f"partition by _place order by xxhash64({seed}, _place, _block), _block"
    drawn = staged(blocks.selectExpr(
        "_place", "_block", "words",
        "case when whole > 0 then floor(target / whole) else 0 end as passes",
        "case when whole > 0 then target - floor(target / whole) * whole else 0 end as rest",
        f"row_number() over ({by_chance}) - 1 as nth", "count(*) over (partition by _place) as n_blocks",
        f"sum(words) over ({by_chance} rows unbounded preceding) - words as before").selectExpr(
        "*", "case when before >= rest then 0 when before + words <= rest then 1 end as again",
        "rest - before as left"), "blocks")
    # In the block that meets the target, take documents while at least half of each fits.
    cuts = rows.join(drawn.filter("again is null").select("_place", "_block", "left"), ["_place", "_block"]).selectExpr(
        "_place", "_block", "_turn", "size", "left",
        "sum(size) over (partition by _place, _block order by _turn, size rows unbounded preceding) as upto").filter(
        "upto - size / 2 <= left").groupBy("_place", "_block").agg(F.max("_turn").alias("cut"))
    ends = shard_quotas(drawn.groupBy("_place").agg(
        F.sum(F.col("passes") + F.coalesce("again", F.lit(1))).alias("quota")), levels, seed)
    nth_draws = F.transform(F.sequence(F.lit(0).cast("long"), F.col("passes")), lambda c: c * F.col("n_blocks") + F.col("nth"))
    return staged(drawn.join(cuts, ["_place", "_block"], "left").join(ends, "_place").select(
        "_place", "_block", F.col("passes").alias("_passes"), F.col("again").alias("_again"), F.col("cut").alias("_cut"),
        F.transform(nth_draws, lambda d: F.size(F.filter("ends", lambda e: e <= d)).cast("int")).alias("_draws")), "draws")


def _take(rows: DataFrame, draws: DataFrame) -> DataFrame:
    """Add ``_shards``: the shard of each copy taken of a row."""
    more = F.coalesce("_again", (F.col("_turn") <= F.col("_cut")).cast("int"), F.lit(0))
    return rows.join(draws, ["_place", "_block"]).withColumn(
        "_shards", F.slice("_draws", F.lit(1), (F.col("_passes") + more).cast("int")))


def _plan(docs: DataFrame, weights: tuple[float, ...], share: float, cap: float, levels: int, docs_per_block: int,
          seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    sized = staged(docs.select("doc_id", "source", n_words().alias("size")), "sizes")
    sources = staged(source_targets(sized, weights, share, cap), "sources")
    rows = _in_blocks(sized, sources, docs_per_block, seed)
    return rows, sources, _draw_blocks(rows, levels, seed)


def plan_mixture(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, cap: float = 2.0,
                 levels: int = 4, docs_per_block: int = 256, seed: int = SEED) -> DataFrame:
    """Decide which documents a mix takes, how often, and for which shard.

    Each source is cut into blocks of about ``docs_per_block`` documents by
    hash. Its blocks are drawn in a random order, again from the start when
    the target exceeds the source, until the target is met; of the last block
    only the documents up to a cut are taken. ``2 ** levels`` shards get
    disjoint runs of these draws (see ``shard_quotas``).

    Returns one row per document: ``doc_id``, ``source``, ``size`` (words; null
    text: 0), ``source_size``, ``target`` and ``shards``, the shard of each copy
    taken (empty: none). A null source is a source; sources without words
    give nothing; rows with one ``doc_id``, or with none, are taken alike
    within a source; no rows give no rows. Other columns are not read.
    """
    rows, _, draws = _plan(docs, weights, share, cap, levels, docs_per_block, seed)
    return _take(rows, draws).select("doc_id", "source", "size", "source_size", "target", F.col("_shards").alias("shards"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, cap: float = 2.0,
                  levels: int = 4, docs_per_block: int = 256, lanes: int = 8, seed: int = SEED) -> DataFrame:
    """The documents of the mix that ``plan_mixture`` describes, each copy a row.

    Returns the columns of ``docs``. The rows of a shard are dealt over
    ``lanes`` parts and stand there in random order.
    """
    _, sources, draws = _plan(docs, weights, share, cap, levels, docs_per_block, seed)
    figures = sources.select("source", "_place", "_docs")
    taken = _take(_in_blocks(docs, figures, docs_per_block, seed), draws)
    dealt = taken.select(*docs.columns, F.posexplode("_shards").alias("_copy", "_shard")).withColumn(
        "_turn", F.xxhash64(F.lit(seed + 2), "_copy", "doc_id"))
    return dealt.repartition("_shard", F.pmod("_turn", F.lit(lanes))).sortWithinPartitions("_shard", "_turn").select(
        *docs.columns)
