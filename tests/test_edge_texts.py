"""Text rules at their edges: trailing newlines, long lists, text after JSON, times out of range."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.functions.lists import parse_quoted_list
from vitrine.operators.evaluation import catalog_coverage
from vitrine.operators.events import decode_view_events


def test_lists_of_any_length_and_nothing_after_them(spark):
    long = "[" + ", ".join(f"'u{i}'" for i in range(10_000)) + "]"
    df = spark.createDataFrame([(long,), ("['a']\n",), ("""[ "b" , 'c' ]""",), ("[]",), ("['a',]",)], "x string")
    found = [r[0] for r in df.select(parse_quoted_list("x")).collect()]
    assert len(found[0]) == 10_000 and found[1:] == [[], ["b", "c"], [], []]


EVENT = '{"userId":"1","productId":"p{}\\"","timestamp":%d}'


@pytest.mark.parametrize("value, reason", [
    (EVENT % 5, None), (f" {EVENT % 5} \n", None), (EVENT % 5 + "xyz", "malformed"), (EVENT % 5 + EVENT % 5, "malformed"),
    (EVENT % (2**63 - 1), "malformed"), (EVENT % -(2**62), "malformed"), ('{"userId":"1"}x', "malformed"),
    ('{"userId":"1"}', "missing_field"), (EVENT[:-1] % 5 + ',"x":{"y":1}}', "unknown_field")])
def test_only_whole_events_in_range_are_accepted(spark, value, reason):
    row = decode_view_events(spark.createDataFrame([(value,)], "msg_value string")).first()
    assert (row.accepted, row.reason) == (reason is None, reason)


def test_coverage_counts_the_largest_index_of_all_hits(spark):
    hits = spark.createDataFrame([(0, 1, 4), (0, 2, 9)], "query_index int, rank int, train_index int")
    row = catalog_coverage(hits, spark.range(20), k=1).first()
    assert (row.coverage, row.coverage_catalog) == (0.1, 0.05)


def _messages(spark, path, times, first):
    rows = [(first + i, 0, "p", f'{{"userId":"7","productId":"p","timestamp":{t}}}') for i, t in enumerate(times)]
    spark.createDataFrame(rows, "msg_offset long, msg_partition int, msg_key string, msg_value string").withColumn(
        "msg_ts", F.timestamp_millis(F.lit(times[0]))).coalesce(1).write.mode("append").parquet(path)
