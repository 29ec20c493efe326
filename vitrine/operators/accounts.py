"""Accounts: registration rules, email lookups and admitting new users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import is_blank
from vitrine.operators.ordering import assign_row_index, numeric_bucket

# One '@' with non-empty parts on both sides and no (Unicode) white space.
EMAIL_PATTERN = r"(?U)\A[^@\s]+@[^@\s]+\z"
NAME_MIN, NAME_MAX = 2, 50
ADDRESS_MAX = 200
RULES = ("email", "first_name", "last_name", "address")


def utc_local(ts: Column) -> Column:
    """An instant as its UTC local date-time, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def _name_ok(c: str) -> Column:
    return ~is_blank(c) & (F.length(c) >= NAME_MIN) & (F.length(c) <= NAME_MAX)


def rule_checks(df: DataFrame) -> dict[str, Column]:
    """Rule name -> column that is true when the row passes the rule."""
    return {
        "email": F.coalesce(F.col("email").rlike(EMAIL_PATTERN), F.lit(False)),
        "first_name": F.coalesce(_name_ok("first_name"), F.lit(False)),
        "last_name": F.coalesce(_name_ok("last_name"), F.lit(False)),
        "address": F.col("address").isNull() | (F.length("address") <= ADDRESS_MAX),
    }


def with_violations(df: DataFrame) -> DataFrame:
    """Add ``violations``: names of broken rules, in rule order."""
    checks = rule_checks(df)
    names = F.array_compact(F.array(*[F.when(~checks[r], F.lit(r)) for r in RULES]))
    return df.withColumn("violations", names)


def validate_records(df: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, violating); violating rows carry ``violations``."""
    flagged = with_violations(df)
    bad = F.size("violations") > 0
    return flagged.filter(~bad).drop("violations"), flagged.filter(bad).select(key, "violations")


def lookup_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Resolve each request's email (exact text) to an account id."""
    acc = users.select(F.col("email").alias("_e"), F.col("id").alias("user_id"))
    return (requests.join(acc, requests["email"] == acc["_e"], "left")
            .select("request_id", "email", F.col("user_id").isNotNull().alias("found"), "user_id"))


def register_users(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Admit valid sign-ups with a new email; reject the rest with a reason.

    Among valid requests for an email no account holds, the first in
    (submitted_at, request_id) order is accepted; new ids continue after
    the largest account id in acceptance order.
    """
    flagged = with_violations(signups).withColumn("_valid", F.size("violations") == 0)
    taken = users.select(F.col("email").alias("email")).distinct().withColumn("_taken", F.lit(True))
    flagged = flagged.join(taken, "email", "left").withColumn("_taken", F.coalesce("_taken", F.lit(False)))
    order = F.struct("submitted_at", "request_id")
    first = (flagged.filter(F.col("_valid") & ~F.col("_taken"))
             .groupBy("email").agg(F.min_by("request_id", order).alias("request_id"))
             .withColumn("_first", F.lit(True)))
    marked = flagged.join(first.select("request_id", "_first"), "request_id", "left")
    accepted = marked.filter(F.col("_first").isNotNull()) \
        .withColumn("_us", F.unix_micros("submitted_at"))
    max_id = users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    numbered = assign_row_index(accepted, ["_us", "request_id"],
                                numeric_bucket(accepted, "_us", 1024), "_n") \
        .select("request_id", (F.col("_n") + F.lit(int(max_id) + 1)).alias("user_id"),
                utc_local(F.col("submitted_at")).alias("created_at"))
    status = F.when(F.col("_first").isNotNull(), "accepted").otherwise("rejected")
    reason = F.when(~F.col("_valid"), "invalid").when(F.col("_first").isNull(), "email_taken")
    return (marked.select("request_id", status.alias("status"), reason.alias("reason"))
            .join(numbered, "request_id", "left")
            .select("request_id", "status", "reason", "user_id",
                    F.col("created_at").cast("timestamp_ntz")))
