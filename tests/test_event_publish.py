"""Published lifecycle events read back unchanged through the ingest rules, with repeatable ids."""

import datetime as dt

from pyspark.sql import functions as F

from martlake import catalog
from martlake.operators import events
from martlake.plans.warehouse import Warehouse


def test_published_messages_round_trip(spark, small_dir):
    encoded = catalog.event_publish(spark, small_dir)
    orders = Warehouse.from_dir(spark, small_dir).fct_orders.select("order_id").distinct().count()
    assert encoded.count() == 3 * orders
    assert encoded.select("event_id").distinct().count() == 3 * orders
    messages = encoded.select(
        F.lit(0).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"),
        F.lit(dt.datetime(2019, 1, 1)).cast("timestamp_ntz").alias("msg_timestamp"), F.col("value").alias("msg_value"))
    assert events.event_rejects(messages).count() == 0
    decoded = events.event_log(messages).select(
        "event_id", "event_type", "order_id", "customer_id", "total_value", "event_timestamp")
    original = encoded.drop("value")
    assert decoded.exceptAll(original).count() == 0 and original.exceptAll(decoded).count() == 0


def test_republishing_gives_the_same_ids(spark, small_dir):
    a = catalog.event_publish(spark, small_dir).select("event_id", "value")
    b = catalog.event_publish(spark, small_dir).select("event_id", "value")
    assert a.exceptAll(b).count() == 0


def test_every_message_has_the_six_keys(spark, small_dir):
    encoded = catalog.event_publish(spark, small_dir)
    keys = encoded.select(F.json_object_keys("value").alias("k")).distinct().collect()
    assert [sorted(r.k) for r in keys] == [sorted(events.EVENT_KEYS)]
