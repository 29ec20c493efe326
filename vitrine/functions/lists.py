"""Parsing list-valued text and ordering score lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bracketed, comma-separated list of single- or double-quoted strings.
# Possessive repeats never go back, so lists of any length match without deep recursion.
_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
_LIST_TEXT = rf"\A\[\s*+(?:{_QUOTED}\s*+(?:,\s*+{_QUOTED}\s*+)*+)?+\]\z"


def parse_quoted_list(col: Column | str) -> Column:
    """``['a', "b"]`` -> [a, b]; null, empty or any other text -> []."""
    c = F.col(col) if isinstance(col, str) else col
    items = F.regexp_extract_all(c, F.lit(f"({_QUOTED})"), 1)
    parsed = F.transform(items, lambda x: F.substring(x, 2, F.length(x) - 2))
    return F.when(c.rlike(_LIST_TEXT), parsed).otherwise(F.array().cast("array<string>"))


def best_first(recs: Column | str) -> Column:
    """Normalize a list of (product_id, score) records.

    A product repeated in the list keeps its highest score once; the result
    is sorted by score (widened to double) descending, then product_id.
    """
    c = F.col(recs) if isinstance(recs, str) else recs
    keyed = F.transform(c, lambda r: F.struct(
        r["product_id"].alias("product_id"), (-r["score"].cast("double")).alias("neg")))
    by_id = F.sort_array(keyed)  # product_id asc, best score first per product
    empty = F.array().cast("array<struct<product_id:string,neg:double>>")
    firsts = F.aggregate(by_id, empty, lambda acc, r: F.when(
        (F.size(acc) == 0) | (F.element_at(acc, -1)["product_id"] != r["product_id"]),
        F.concat(acc, F.array(r))).otherwise(acc))
    by_score = F.sort_array(F.transform(firsts, lambda r: F.struct(
        r["neg"].alias("neg"), r["product_id"].alias("product_id"))))
    return F.transform(by_score, lambda r: F.struct(
        r["product_id"].alias("product_id"), (-r["neg"]).alias("score")))
