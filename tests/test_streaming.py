"""Streaming jobs: a stop and restart in the middle gives the batch answer."""

from __future__ import annotations

import json
import os
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from vitrine.operators import events as E
from vitrine.operators.events import MAX_MS
from vitrine.sources.tables import REC_WRITES_SCHEMA, VIEW_MESSAGES_SCHEMA, read_table
from vitrine.streaming.store import maintain_store, read_current_lists


def _split_topic(tables: str, parts: int) -> list:
    """The view topic in offset order, cut into ``parts`` slices."""
    table = pq.read_table(os.path.join(tables, "view_messages.parquet")).sort_by("msg_offset")
    step = -(-table.num_rows // parts)
    return [(i, table.slice(i * step, step)) for i in range(parts)]


def _land(slices: list, source: str) -> None:
    """Append slices to the topic folder as new files, as a broker sink would."""
    os.makedirs(source, exist_ok=True)
    for i, part in slices:
        pq.write_table(part, os.path.join(source, f"part-{i:03d}.parquet"))


def _batch_profiles(spark, tables):
    views = E.signed_in_views(read_table(spark, tables, "view_messages"))
    return E.view_profiles(E.window_counts(E.anchored_windows(views, 60_000)))


def _land_views(spark, source, views):
    """One file per view of (user, product, ms), all made up for the test and arriving in 2024, a second apart."""
    for i, (user, product, t) in enumerate(views):
        value = json.dumps({"userId": user, "productId": product, "timestamp": t})
        arrived = datetime.fromtimestamp(1_704_067_200 + i, UTC)
        spark.createDataFrame([(i, 0, product, value, arrived)], VIEW_MESSAGES_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(source)


DAY = 86_400_000
NOW = 1_704_067_200_000
# A view in the year 9999 comes first; the others are of the day, of 1970 and of 1938.
ODD_TIMES = [("a", "p", MAX_MS), ("a", "p", NOW), ("b", "q", NOW), ("a", "q", NOW + 1), ("b", "q", 5 * DAY),
             ("c", "q", -1_000_000_000_000), ("c", "p", -999_999_999_999)]


def _lists(spark, rows):
    return spark.createDataFrame([(u, end - 60_000, end, recs) for u, end, recs in rows], REC_WRITES_SCHEMA)


def test_store_ignores_order_replays_and_restarts(spark, tmp_path):
    hour = 3_600_000
    rows = [("a", 9 * hour, [("p", 0.5), ("q", 0.7), ("p", 0.9)]), ("a", 8 * hour, [("old", 1.0)]),
            ("a", 10 * hour, []), ("b", 8 * hour, [("gone", 1.0)]), ("c", 8 * hour + 1, [("y", 0.5), ("x", 0.5)])]
    for name, order in (("forward", rows), ("backward", rows[::-1] + rows[:2])):
        source, store = str(tmp_path / name / "lists"), f"file://{tmp_path}/{name}/store"
        run = dict(store_dir=store, checkpoint_dir=str(tmp_path / name / "checkpoint"), max_files_per_trigger=1)
        for half in (order[:3], order[3:]):
            for row in half:
                _lists(spark, [row]).coalesce(1).write.mode("append").parquet(source)
            maintain_store(spark, source, **run)
        kept = {r.user_id: [tuple(x) for x in r.recommendations] for r in read_current_lists(spark, store).collect()}
        assert {u: [p for p, _ in recs] for u, recs in kept.items()} == {"a": ["p", "q"], "c": ["x", "y"]}


def test_store_goes_on_from_a_new_checkpoint(spark, tmp_path):
    store, hour = f"file://{tmp_path}/store", 3_600_000
    for run, rows in enumerate(([("a", 8 * hour, [("old", 1.0)]), ("b", 8 * hour, [("kept", 1.0)]), ("a", 8 * hour + 1, [("newer", 1.0)])],
                                [("a", 9 * hour, [("newest", 1.0)])])):
        for row in rows:
            _lists(spark, [row]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/lists{run}")
        maintain_store(spark, f"{tmp_path}/lists{run}", store, f"{tmp_path}/checkpoint{run}", max_files_per_trigger=1)
    assert {r.user_id: r.recommendations[0].product_id for r in read_current_lists(spark, store).collect()} == {
        "a": "newest", "b": "kept"}


def test_store_without_lists_is_empty(spark, tmp_path):
    assert read_current_lists(spark, str(tmp_path / "none")).count() == 0


class _State:
    """The part of a group's state that the profile function uses."""

    def __init__(self):
        self.exists, self.get, self.watermark = False, None, 0

    def update(self, value):
        self.exists, self.get = True, value

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, ms):
        self.timeout = ms
