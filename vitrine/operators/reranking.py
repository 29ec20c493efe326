"""Learn which shown products get opened, and order lists by that."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.ordering import rank_hits
from vitrine.session import staged

PRIOR = 50  # times that a product counts as shown, at the average chance, before its own record does
FEATURES = ["from_store", "seen_before", "place", "record"]


def shown_products(lists: DataFrame, opens: DataFrame) -> DataFrame:
    """One row per list and distinct product, with its first ``position`` and what the session did with it.

    ``seen_before`` says that its page was open when the list was served or
    earlier, ``opened`` that it was opened afterwards.
    """
    places = lists.select("serve_id", "session_id", "served_at", "origin", F.posexplode("product_ids").alias("position", "product_id"))
    shown = places.filter("product_id is not null").groupBy("serve_id", "session_id", "served_at", "origin", "product_id").agg(
        F.min("position").alias("position"))
    opened = opens.filter("session_id is not null and product_id is not null").groupBy("session_id", "product_id").agg(
        F.min("opened_at").alias("_first"), F.max("opened_at").alias("_last"))
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    return shown.join(opened, ["session_id", "product_id"], "left").select(
        "serve_id", "session_id", "product_id", "origin", "position", flag(F.col("_first") <= F.col("served_at")).alias("seen_before"),
        flag(F.col("_last") > F.col("served_at")).alias("opened"))


def _records(shown: DataFrame, average: float, *keys: str) -> DataFrame:
    """Each product's share of openings, drawn towards the average while it was shown rarely."""
    return shown.groupBy("product_id", *keys).agg(((F.sum("opened") + PRIOR * average) / (F.count("*") + PRIOR)).alias("rate"))


def _features(shown: DataFrame, average: float) -> DataFrame:
    rate = F.coalesce("rate", F.lit(average))
    rows = shown.select("*", (F.col("origin") == "stored").cast("double").alias("from_store"), F.log1p("position").alias("place"),
                        F.log(rate / (1 - rate)).alias("record"))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def learn_openings(lists: DataFrame, opens: DataFrame, path: str) -> None:
    """Learn from past ``lists`` and ``opens`` how likely a shown product is opened, and save it at ``path``.

    The model reads a product's record in the other half of the sessions, as an
    outcome must not foretell itself. What is saved are the records of all
    sessions, with the average in a row without a product, and the model.
    """
    spark = lists.sparkSession
    shown = staged(shown_products(lists, opens).withColumn("half", F.pmod(F.xxhash64("session_id"), F.lit(2))), "shown")
    average = shown.agg((F.sum("opened") + 1) / (F.count("*") + 2)).first()[0]
    if average is None:
        raise ValueError("no product was shown, so there is nothing to learn from")
    halves = _records(shown, average, "half").withColumn("half", 1 - F.col("half"))
    LogisticRegression(labelCol="opened").fit(_features(shown.join(halves, ["product_id", "half"], "left"), average)).save(f"{path}/model")
    _records(shown, average).union(spark.createDataFrame([(None, average)], "product_id string, rate double")).write.parquet(f"{path}/records")


def rerank_lists(lists: DataFrame, opens: DataFrame, path: str) -> DataFrame:
    """Order the products of each list by the chance that they get opened: ``serve_id``, ``product_id``, ``p_open``, ``rank``.

    Of ``opens`` only those up to the moment of serving matter. Ties keep the
    order in which products were shown.
    """
    records = lists.sparkSession.read.parquet(f"{path}/records")
    average = records.filter("product_id is null").first()["rate"]
    shown = shown_products(lists, opens).drop("opened").join(records.filter("product_id is not null"), "product_id", "left")
    scored = LogisticRegressionModel.load(f"{path}/model").transform(_features(shown, average)).withColumn(
        "p_open", F.get(vector_to_array("probability"), 1))
    return rank_hits(scored, ["serve_id"], None, [F.desc("p_open"), F.col("position")]).select(
        "serve_id", "product_id", "p_open", F.col("rank").cast("int"))
