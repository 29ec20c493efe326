"""An archive of product views by day, kept by a stream, in which every view stands once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.events import valid_views
from vitrine.sources.versions import current_version, read_parts, replace_parts
from vitrine.streaming.source import drain, read_view_stream

SCHEMA = "day date, user_id string, product_id string, ts timestamp, offsets array<long>"


def archive_views(spark: SparkSession, source: str, archive: str, checkpoint_dir: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None, bounded: bool = True):
    """Add the valid views that land in ``source`` to the archive; ``bounded`` ends the run with the input.

    A view is the same user, product and time, however often it was delivered.
    The archive keeps the offsets of its messages, so messages that are read
    again, also from a new checkpoint, change nothing. A batch rewrites the
    days that it has views of and no others.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        views = valid_views(batch).select(F.to_date("ts").alias("day"), "user_id", "product_id", "ts",
                                          F.array("msg_offset").alias("offsets")).persist()
        days = [str(r["day"]) for r in views.select("day").distinct().collect()]
        if days:
            if current_version(spark, archive)[0]:
                views = views.union(read_parts(spark, archive, SCHEMA, days))
            replace_parts(views.groupBy("day", "user_id", "product_id", "ts").agg(
                F.array_distinct(F.flatten(F.collect_list("offsets"))).alias("offsets")), archive, "day", days)
        views.unpersist()

    writer = read_view_stream(spark, source, glob, max_files_per_trigger).writeStream.foreachBatch(merge) \
        .option("checkpointLocation", checkpoint_dir)
    if bounded:
        return drain(writer.trigger(availableNow=True).start)
    return writer.start()


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Every archived view with ``n_deliveries``, the number of its messages; none before the first view."""
    rows = read_parts(spark, archive, SCHEMA) if current_version(spark, archive)[0] else spark.createDataFrame([], SCHEMA)
    return rows.select("day", "user_id", "product_id", "ts", F.size("offsets").cast("long").alias("n_deliveries"))
