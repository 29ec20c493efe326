"""The recommendation store, kept current by the stream of recommendation lists.

A version of the store is a folder of each user's current list. Every
micro-batch merges its records into the newest version and writes the next
one; a version counts once it is whole, so readers see a list either old or
new. Lists expire, which bounds a version by the users of the last two hours.
Merging takes the newest list per user, so a record may come again or late.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.store import TTL_MS, as_stored, latest_lists
from vitrine.sources.tables import REC_WRITES_SCHEMA
from vitrine.streaming.source import drain

LISTS_SCHEMA = "user_id string, window_end long, recommendations array<struct<product_id: string, score: float>>"
KEPT_VERSIONS = 2  # of those written by one run: the newest, and the one before for its readers


def _path(spark: SparkSession, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def newest_version(spark: SparkSession, store_dir: str) -> tuple[str | None, int, int]:
    """Folder of the newest whole version, its number, and the time (epoch ms) it was cleared for; (None, 0, 0) without one.

    These stand in a version's name, ``<number>-<time>-<unique part>``. Numbers
    go on from the newest version, whatever checkpoint a run starts from.
    """
    fs, root = _path(spark, store_dir)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    whole = [n for n in names if fs.exists(_path(spark, f"{store_dir}/{n}/_SUCCESS")[1])]
    if not whole:
        return None, 0, 0
    newest = max(whole)
    number, cleared, _ = newest.split("-")
    return f"{store_dir}/{newest}", int(number), int(cleared)


def maintain_store(spark: SparkSession, source: str, store_dir: str, checkpoint_dir: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None, bounded: bool = True):
    """Apply recommendation lists landing in ``source`` to the store at ``store_dir``.

    A non-empty list replaces the user's list unless that one has a greater
    ``window_end``. Lists older than two hours go, by the greatest
    ``window_end`` seen so far. ``bounded`` ends the run with the input.
    """
    made: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("window_end")).first()[0]
        if newest is None:
            return
        before, number, cleared = newest_version(spark, store_dir)
        now = max(newest, cleared)
        lists = batch.filter(F.size("recommendations") > 0).select("user_id", "window_end", "recommendations")
        if before:
            lists = lists.unionByName(spark.read.schema(LISTS_SCHEMA).parquet(before))
        version = f"{store_dir}/{number + 1:012d}-{now:015d}-{uuid.uuid4().hex[:8]}"
        latest_lists(lists.filter(F.col("window_end") + TTL_MS > now)).write.parquet(version)
        made.append(version)
        if len(made) > KEPT_VERSIONS:
            fs, old = _path(spark, made.pop(0))
            fs.delete(old, True)

    reader = spark.readStream.schema(REC_WRITES_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(source).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    if bounded:
        return drain(writer.trigger(availableNow=True).start)
    return writer.start()


def read_current_lists(spark: SparkSession, store_dir: str) -> DataFrame:
    """The store's newest whole version: one row per user with a list that has not expired."""
    newest, _, _ = newest_version(spark, store_dir)
    lists = spark.read.schema(LISTS_SCHEMA).parquet(newest) if newest else spark.createDataFrame([], LISTS_SCHEMA)
    return as_stored(lists)
