"""Judge URLs by listed rules and by association rules mined from them, in DataFrame functions only."""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import staged

# The host runs up to the first of / ? #, the path up to the first of ? #.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LABEL = "verdict="


def url_host(url: str = "url") -> Column:
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), URL_PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str = "url") -> Column:
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), URL_PARTS, 2)


def listed_rule(rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits ``host`` and ``path``, as struct (rule, verdict), or null.

    A rule fits its host and all subdomains, if the path starts with its own.
    """
    fits = []
    for rule, verdict in sorted(rules.items(), key=lambda r: (-len(r[0]), r[0])):
        host, slash, path = rule.partition("/")
        fit = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        fits.append(F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def url_tokens() -> Column:
    """Distinct tokens of ``host`` and ``path``, sorted: host labels and path parts, digits as ``0``."""
    words = lambda text, mark: F.transform(F.filter(F.split(F.regexp_replace(text, "[0-9]+", "0"), "[./]+"),
                                                    lambda w: w != ""), lambda w: F.concat(F.lit(mark), w))
    return F.array_sort(F.array_distinct(F.concat(words("host", "host:"), words("path", "path:"))))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations that foretell a verdict.

    ``labelled`` has ``tokens`` and ``verdict``; rows with a null verdict count
    against a combination. FP-growth finds the frequent sets. A rule is kept
    if it has ``min_support`` and ``min_confidence`` and no part of its
    tokens foretells as surely. Returns ``tokens``, ``verdict``, ``confidence``,
    ``support`` and ``key``, the token under which the rule is indexed: its rarest.
    """
    items = labelled.select(F.when(F.col("verdict").isNull(), F.col("tokens")).otherwise(
        F.concat("tokens", F.array(F.concat(F.lit(LABEL), "verdict")))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    found = staged(model.associationRules.filter(F.col("consequent")[0].startswith(LABEL)).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring(F.col("consequent")[0], len(LABEL) + 1, 1000).alias("verdict"), "confidence", "support"), "url-rules")
    parts = found.select("tokens", "verdict", "confidence", F.explode("tokens").alias("token"))
    shorter = parts.select(F.array_remove("tokens", F.col("token")).alias("less"), "tokens", "verdict", "confidence")
    needless = shorter.join(found.select(F.col("tokens").alias("less"), "verdict", F.col("confidence").alias("c")),
                            ["less", "verdict"]).filter("c >= confidence").select("tokens", "verdict").distinct()
    single = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = parts.join(single, "token").groupBy("tokens").agg(F.min_by("token", F.struct("freq", "token")).alias("key"))
    return found.join(needless, ["tokens", "verdict"], "left_anti").join(rarest, "tokens")


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest rule whose tokens all occur in each set, through the index by rarest token.

    ``token_sets`` has distinct ``tokens``. Returns ``tokens`` and ``mined`` for
    those that a rule fits.
    """
    index = rules.select(F.col("key").alias("token"), F.col("tokens").alias("needed"), "verdict", "confidence", "support")
    return token_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token").filter(
        F.size(F.array_except("needed", "tokens")) == 0).groupBy("tokens").agg(
        F.max_by("verdict", F.struct("confidence", "support", "verdict")).alias("mined"))


def judge_urls(pages: DataFrame, rules: dict[str, str], min_support: float = 0.002, min_confidence: float = 0.9,
               default: str = "allow") -> DataFrame:
    """Verdict on every page's URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` maps ``host/path`` to a verdict and decides where one fits. The
    URLs it decides are the labels from which token combinations are mined;
    these judge the other URLs, and ``default`` those that none fits. A null
    URL, or one without ``://``, has an empty host and path. Every row gets a
    row, repeated ones too; other columns are not read.
    """
    judged = pages.select("page_id", url_host().alias("host"), url_path().alias("path")).withColumn(
        "listed", listed_rule(rules)).select(
        "page_id", "host", "path", "listed.rule", "listed.verdict", url_tokens().alias("tokens"))
    judged = staged(judged, "urls")
    mined = mine_rules(judged, min_support, min_confidence)
    matches = match_rules(judged.filter("verdict is null").select("tokens").distinct(), mined)
    return judged.join(matches, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "mined", F.lit(default)).alias("verdict"))
