"""Account jobs over stored accounts (``app_users``) and sign-up requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import accounts as A
from vitrine.sources.tables import read_table


def validate_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accounts breaking a registration rule, with the broken rules.

    Valid and violating accounts are written as separate outputs in one
    pass (``accounts/valid=true`` and ``accounts/valid=false``).
    """
    from pyspark.sql import functions as F
    from vitrine.plans.catalog import output_dir
    out = output_dir(spark, out_dir, "validate-users")
    flagged = A.with_violations(read_table(spark, tables_dir, "app_users")) \
        .withColumn("valid", F.size("violations") == 0)
    flagged.write.mode("overwrite").partitionBy("valid").parquet(f"{out}/accounts")
    written = spark.read.parquet(f"{out}/accounts")
    return written.filter(~F.col("valid").cast("boolean")).select("id", "violations")


def lookup_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.lookup_users(read_table(spark, tables_dir, "signups"),
                          read_table(spark, tables_dir, "app_users"))


def register_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decisions per sign-up; accepted accounts are appended to ``users/`` and
    rejected requests written with their reason to ``rejected/``."""
    from pyspark.sql import functions as F
    from vitrine.plans.catalog import output_dir
    out = output_dir(spark, out_dir, "register-users")
    signups = read_table(spark, tables_dir, "signups")
    A.register_users(signups, read_table(spark, tables_dir, "app_users")) \
        .write.mode("overwrite").parquet(f"{out}/decisions")
    decided = spark.read.parquet(f"{out}/decisions")
    accepted = (decided.filter(F.col("status") == "accepted").join(signups, "request_id")
                .select(F.col("user_id").alias("id"), "email", "first_name", "last_name",
                        "address", "created_at", F.col("created_at").alias("updated_at")))
    accepted.write.mode("append").parquet(f"{out}/users")
    decided.filter(F.col("status") == "rejected").join(signups, "request_id") \
        .write.mode("overwrite").parquet(f"{out}/rejected")
    return decided


# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
_EMAIL_OK = r"coalesce(regexp_full_match(email, '[^@\s\pZ\x{85}]+@[^@\s\pZ\x{85}]+'), false)"


def _name_ok(c: str) -> str:
    stripped = rf"regexp_replace({c}, '^[\s\pZ\x{{85}}]+|[\s\pZ\x{{85}}]+$', '', 'g')"
    return f"coalesce({stripped} <> '' AND length({c}) BETWEEN 2 AND 50, false)"


_ADDRESS_OK = "(address IS NULL OR length(address) <= 200)"
_VIOLATIONS = (f"list_filter([CASE WHEN NOT {_EMAIL_OK} THEN 'email' END, "
               f"CASE WHEN NOT {_name_ok('first_name')} THEN 'first_name' END, "
               f"CASE WHEN NOT {_name_ok('last_name')} THEN 'last_name' END, "
               f"CASE WHEN NOT {_ADDRESS_OK} THEN 'address' END], lambda x: x IS NOT NULL)")

VALIDATE_USERS_SQL = f"""
SELECT id, violations FROM (SELECT id, {_VIOLATIONS} AS violations FROM app_users)
WHERE len(violations) > 0"""

LOOKUP_USERS_SQL = """
SELECT s.request_id, s.email, u.id IS NOT NULL AS found, u.id AS user_id
FROM signups s LEFT JOIN app_users u ON s.email = u.email"""

REGISTER_USERS_SQL = f"""
WITH s AS (SELECT *, len({_VIOLATIONS}) = 0 AS valid FROM signups),
first_new AS (
  SELECT * FROM s WHERE valid AND email NOT IN (SELECT email FROM app_users)
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY submitted_at, request_id) = 1
),
numbered AS (
  SELECT request_id,
         (SELECT max(id) FROM app_users) + row_number() OVER (ORDER BY submitted_at, request_id) AS user_id,
         timezone('UTC', submitted_at) AS created_at
  FROM first_new
)
SELECT s.request_id,
       CASE WHEN n.request_id IS NOT NULL THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN NOT s.valid THEN 'invalid' WHEN n.request_id IS NULL THEN 'email_taken' END AS reason,
       n.user_id, n.created_at
FROM s LEFT JOIN numbered n USING (request_id)"""
