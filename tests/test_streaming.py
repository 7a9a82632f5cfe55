"""The event ingest stream: rejects, first copy wins, and no duplicates across restarts and replays."""

import datetime as dt
import os
import re
import tempfile

from martlake.operators import events
from martlake.sources.schemas import MESSAGE_SCHEMA
from martlake.streaming import monitors


def _stream(spark, folder):
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(folder)


def _write_batch(spark, folder, rows, name):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


EID = "0b8d2f0e-1a2b-4c3d-8e9f-a0b1c2d3e4f5"


def _value(event_id, total):
    return (f'{{"event_id": "{event_id}", "event_type": "order_placed", "order_id": "o1", "customer_id": "c1", '
            f'"total_value": {total}, "event_timestamp": "2018-07-01T10:00:00"}}')


def test_a_view_is_read_from_its_last_snapshot_and_later_changes(spark):
    run = tempfile.mkdtemp(prefix="view-")
    for i in range(5):  # made-up events: order a changes every time, order b only once
        rows = [(f"{i}", "a", "order_placed" if i < 4 else "order_shipped", dt.datetime(2018, 1, 1 + i))] + ([("x", "b", "order_placed", dt.datetime(2018, 1, 1))] if i == 1 else [])
        spark.createDataFrame(rows, "event_id string, order_id string, event_type string, event_timestamp timestamp_ntz").coalesce(1).write.mode("append").parquet(f"{run}/log")
        view = monitors.order_state_changes(monitors.stream_event_log(spark, f"{run}/log"))
        monitors.write_changes(view, f"{run}/out", f"{run}/cp", "update", keys=["order_id"], snapshot_every=2).awaitTermination()
    latest = monitors.read_latest(spark, f"{run}/out", ["order_id"])
    assert sorted((r.order_id, r.state, r.events_seen) for r in latest.collect()) == [("a", "order_shipped", 5), ("b", "order_placed", 1)]
    snapshots = monitors._snapshots(spark, f"{run}/out")
    assert snapshots.table("views", "latest").agg({monitors.BATCH_COL: "max"}).first()[0] == 3


def test_backlog_counts_orders_by_what_was_known_each_day(spark):
    rows = [  # made-up events: order a ships late, its placement is told after that; b has no type at first; one has no order
        ("1", "a", "order_shipped", dt.datetime(2018, 1, 3), dt.datetime(2018, 1, 3, 9)), ("2", "a", "order_placed", dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 4)),
        ("3", "b", None, dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 1)), ("4", "b", "order_placed", dt.datetime(2018, 1, 2), dt.datetime(2018, 1, 3)),
        ("5", None, "order_placed", dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 5))]
    log = spark.createDataFrame(rows, "event_id string, order_id string, event_type string, event_timestamp timestamp_ntz, msg_timestamp timestamp_ntz")
    backlog = monitors.order_backlog(monitors.order_states_by_arrival(log))
    assert {(r.day.day, r.state, r.orders) for r in backlog.collect()} == {
        (1, None, 1), (2, None, 1), *((d, s, 1) for d in (3, 4, 5) for s in ("order_shipped", "order_placed"))}
    assert monitors.order_backlog(monitors.order_states_by_arrival(log.limit(0))).count() == 0
