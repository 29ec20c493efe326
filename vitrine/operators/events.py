"""View events: decoding, per-user anchored windows, profiles and trending."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Keys a view message must carry, no more and no fewer.
EVENT_KEYS = ("userId", "productId", "timestamp")

DEFAULT_WINDOW_MS = 60_000


# Variant shapes of a valid view: exactly these keys, user as text or JSON null.
VALID_SHAPES = ("OBJECT<productId: STRING, timestamp: BIGINT, userId: STRING>",
                "OBJECT<productId: STRING, timestamp: BIGINT, userId: VOID>")
# One flat JSON object and nothing after it; parsers stop at its end and miss what follows.
ONE_OBJECT = r'(?s)\A\s*+\{(?:[^"{}\[\]]|"(?:[^"\\]|\\.)*+")*+\}\s*+\z'
# Years 1 to 9999 in epoch milliseconds, the range of timestamps.
MIN_MS, MAX_MS = -62_135_596_800_000, 253_402_300_799_999
EVENT_SCHEMA = "userId STRING, productId STRING, timestamp BIGINT"


def _type_of(var: F.Column, key: str) -> F.Column:
    """JSON type of one field: STRING, BIGINT, VOID (JSON null), ... or null if absent."""
    return F.schema_of_variant(F.try_variant_get(var, f"$.{key}", "variant"))


def _rejection_reason(value: F.Column) -> F.Column:
    """Why a message is not a valid view: malformed, missing_field or unknown_field."""
    var = F.try_parse_json(value)
    u_t, p_t, t_t = (_type_of(var, k) for k in EVENT_KEYS)
    schema = F.schema_of_variant(var)
    is_object = F.coalesce(schema.startswith("OBJECT<"), F.lit(False))
    bad_type = (~u_t.isin("STRING", "VOID") | ~p_t.isin("STRING", "VOID")
                | ~t_t.isin("BIGINT", "VOID"))
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))), F.lit(0)) == 1
    flawed = schema.isin(*VALID_SHAPES)  # right keys and types, yet rejected: text follows or the time is out of range
    malformed = ~is_object | ~alone | F.coalesce(bad_type | flawed, F.lit(False))
    missing = u_t.isNull() | p_t.isNull() | t_t.isNull() | (p_t == "VOID") | (t_t == "VOID")
    return F.when(malformed, "malformed").when(missing, "missing_field").otherwise("unknown_field")


def decode_view_events(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Decode JSON view messages; add accepted, user_id, product_id, t, ts, reason.

    A valid value is a JSON object with exactly ``userId`` (string or null),
    ``productId`` (string) and ``timestamp`` (integer epoch ms). Otherwise the
    reason is ``malformed`` (not one object and nothing else, a wrong type, or
    a time outside the years 1 to 9999), ``missing_field``
    (absent key, or null product or timestamp) or ``unknown_field`` (an extra
    key), the first that applies.

    The VARIANT type gives exact JSON types inside the JVM. One parse yields
    the message's shape, which alone decides acceptance; the per-field
    checks that name a reason run only for rejected messages, and one
    ``from_json`` extracts the values.
    """
    value = F.col(value_col)
    shaped = messages.withColumn("_shape", F.schema_of_variant(F.try_parse_json(value)))
    ok = (F.col("_shape").isin(*VALID_SHAPES) & value.rlike(ONE_OBJECT)
          & F.col("_v.timestamp").between(MIN_MS, MAX_MS))
    flagged = (shaped.withColumn("_v", F.from_json(value, EVENT_SCHEMA))
               .withColumn("accepted", F.coalesce(ok, F.lit(False)))
               .withColumn("reason", F.when(~F.col("accepted"), _rejection_reason(value))))
    acc = F.col("accepted")
    return (flagged
            .withColumn("user_id", F.when(acc, F.col("_v.userId")))
            .withColumn("product_id", F.when(acc, F.col("_v.productId")))
            .withColumn("t", F.when(acc, F.col("_v.timestamp")))
            .withColumn("ts", F.timestamp_millis("t"))
            .drop("_shape", "_v"))


def valid_views(messages: DataFrame) -> DataFrame:
    """Accepted views: msg_offset, user_id (nullable), product_id, t (ms), ts."""
    return (decode_view_events(messages).filter(F.col("accepted"))
            .select("msg_offset", "user_id", "product_id", "t", "ts"))


def signed_in_views(messages: DataFrame) -> DataFrame:
    """Accepted views of signed-in users."""
    return valid_views(messages).filter(F.col("user_id").isNotNull())


def anchored_windows(views: DataFrame, size_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Tumbling windows per user, anchored at the user's first view.

    window_start = t0 + floor((t - t0) / size) * size, half-open. The anchor
    is a grouped ``min`` joined back on ``user_id``; a very active user makes
    that join skewed, which AQE's skew-join handling splits.
    """
    anchors = views.groupBy("user_id").agg(F.min("t").alias("_t0"))
    size = F.lit(int(size_ms))
    start = F.col("_t0") + F.expr("(t - _t0) div {}".format(int(size_ms))) * size
    return (views.join(anchors, "user_id")
            .withColumn("window_start", start.cast("long"))
            .withColumn("window_end", (F.col("window_start") + size).cast("long"))
            .drop("_t0"))


def window_counts(windowed: DataFrame) -> DataFrame:
    """Views per (user_id, window, product_id); every view counts."""
    return (windowed.groupBy("user_id", "window_start", "window_end", "product_id")
            .agg(F.count(F.lit(1)).alias("view_count")))


def view_profiles(counts: DataFrame) -> DataFrame:
    """One row per non-empty window: product -> views map and total views."""
    return (counts.groupBy("user_id", "window_start", "window_end")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(
                F.struct("product_id", "view_count")))).alias("viewed_products"),
                 F.sum("view_count").cast("long").alias("n_views")))


def trending_products(views: DataFrame, n: int = 10) -> DataFrame:
    """Views and distinct signed-in viewers per product, top ``n`` by views.

    Anonymous views count as views. Ties go by product id.
    """
    per_product = views.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("view_count"),
        F.count_distinct("user_id").alias("unique_users"))
    top = per_product.orderBy(F.desc("view_count"), "product_id").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("view_count"), "product_id"))
    return top.select(rank.cast("int").alias("rank"), "product_id", "view_count", "unique_users")


def approx_unique_viewers(views: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per product: HyperLogLog++ estimate of distinct viewers, exact views.

    The sketch merges partially before the shuffle, so a product with a
    large share of views costs no more than any other.
    """
    signed = views.filter(F.col("user_id").isNotNull())
    return signed.groupBy("product_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("unique_users"),
        F.count(F.lit(1)).cast("long").alias("views"))
