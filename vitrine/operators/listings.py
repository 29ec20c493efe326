"""Listings of the catalog whose titles are nearly the same."""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.components import connected_components
from vitrine.session import staged

MOST_CHOICES = 16  # of words by which a set is looked up, for each size of another set


def title_words(title: str = "title") -> Column:
    """Distinct words of a title in lower case, sorted; any Unicode white space parts them."""
    return F.array_sort(F.array_distinct(F.filter(F.split(F.lower(F.col(title)), r"(?U)\s+"), lambda w: w != "")))


def _choices(sizes: list[int], percent: int) -> list[tuple[int, int, int, list[list[int]]]]:
    """Which words of a set must be looked at together to find all sets alike.

    Two sets of ``small`` and ``large`` words are alike if they share ``least``
    words. Sorted in one order, they then have ``k`` words in common among the
    first of each, for any ``k`` up to ``least``. The largest ``k`` with at most
    ``MOST_CHOICES`` choices is taken, as few sets share many words.

    Returns (size of the set, ``small``, ``large``, places of the words of each choice).
    """
    found = []
    for small in sizes:
        for large in sizes:
            least = -(-percent * (small + large) // (100 + percent))
            if small <= large and least <= small:
                spare = large - least
                k = max(k for k in range(1, least + 1) if k == 1 or comb(spare + k, k) <= MOST_CHOICES)
                found += [(n, small, large, [list(c) for c in combinations(range(n - least + k), k)]) for n in {small, large}]
    return found


def alike_word_sets(sets: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs (``a``, ``b``) of word sets that share ``percent`` of all their words or more.

    ``sets`` has a unique ``set_id`` and distinct ``words``. Only sets that share
    several of their rarest words, as many as their sizes demand, are compared;
    a single word would bring together a fixed part of all sets.
    """
    words = sets.select("set_id", F.explode("words").alias("word"))
    uses = words.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    by_rarity = staged(words.join(uses, "word").groupBy("set_id").agg(
        F.array_sort(F.collect_list(F.struct("uses", "word")))["word"].alias("words")), "words-by-rarity")
    n = F.size("words")
    sizes = sorted(r[0] for r in by_rarity.select(n).distinct().collect())
    choices = sets.sparkSession.createDataFrame(_choices(sizes, percent), "n int, small int, large int, places array<array<int>>")
    keyed = by_rarity.join(F.broadcast(choices), n == F.col("n")).select(
        "set_id", "words", "small", "large", F.explode("places").alias("places")).select(
        "set_id", "words", F.xxhash64("small", "large", F.transform("places", lambda i: F.get("words", i))).alias("key"))
    pairs = keyed.toDF("a", "a_words", "key").join(keyed.toDF("b", "b_words", "key"), "key")
    shared = F.size(F.array_intersect("a_words", "b_words"))
    alike = shared * 100 >= (F.size("a_words") + F.size("b_words") - shared) * percent
    return pairs.filter(F.col("a") < F.col("b")).filter(alike).select("a", "b").distinct()


def near_duplicate_listings(catalog: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of two or more listings linked by titles that share ``percent`` of their words.

    Returns ``train_id``, ``asin``, ``group_id`` (the smallest ``train_id``) and
    ``group_size``. Titles with the same words are compared once. Listings with
    a null or blank title are in no group.
    """
    listings = staged(catalog.select("train_id", "asin", title_words().alias("words")).filter(F.size("words") > 0),
                      "listings")
    sets = listings.groupBy("words").agg(F.min("train_id").alias("set_id"), F.count(F.lit(1)).alias("n"))
    groups = connected_components(alike_word_sets(sets, percent)).toDF("set_id", "group_id")
    named = sets.join(groups, "set_id", "left").withColumn("group_id", F.coalesce("group_id", "set_id"))
    sizes = named.groupBy("group_id").agg(F.sum("n").alias("group_size")).filter("group_size > 1")
    return listings.join(named.select("words", "group_id").join(sizes, "group_id"), "words").select(
        "train_id", "asin", "group_id", "group_size")
