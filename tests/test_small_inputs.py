"""Operators on a few rows whose results are written out. The rows are made up."""

import datetime
import json
import uuid

from pyspark.sql import functions as F

from martlake.operators import baskets, events, ranking
from martlake.streaming import monitors

MESSAGES = "msg_partition int, msg_offset long, msg_timestamp timestamp_ntz, msg_value string"
AT = datetime.datetime(2018, 7, 1, 12)


def message(offset: int, order: str | None, value: float, extra: str = "") -> tuple:
    body = {"event_id": str(uuid.UUID(int=offset)), "event_type": "order_placed", "order_id": order, "customer_id": "c",
            "total_value": value, "event_timestamp": "2018-07-01T12:00:00.000000"}
    return 0, offset, AT, json.dumps(body)[:-1] + extra + "}"


def test_rank_of_an_empty_table(spark):
    assert ranking.rank_desc(spark.createDataFrame([], "id int, v double"), "v").count() == 0


def test_large_baskets_are_counted_by_pairs(spark):
    products = spark.createDataFrame([(f"p{i}", f"c{i:02}") for i in range(40)], "product_id string, product_category_name string")
    items = spark.createDataFrame([(o, f"p{i}") for o in ("a", "b") for i in range(40)] + [("d", "p0")], "order_id string, product_id string")
    rules = baskets.category_pair_rules(items, products)
    assert rules.count() == 40 * 39 // 2
    row = rules.where("category_a = 'c00' and category_b = 'c01'").first()
    assert (row["orders_both"], round(row["support"], 6), round(row["confidence"], 6), round(row["lift"], 6)) == (2, 0.666667, 0.666667, 1.0)


def test_repeated_extra_keys_are_valid(spark):
    rows = spark.createDataFrame([message(1, "o", 5.0, ', "x": 1, "x": 2')], MESSAGES)
    assert events.event_rejects(rows).count() == 0 and events.valid_events(rows).count() == 1


def test_placed_value_counts_events_without_an_order(spark):
    log = events.event_log(spark.createDataFrame([message(1, "o", 5.0), message(2, None, 7.0)], MESSAGES))
    row = monitors.placed_value_daily(monitors.placed_value_by_order_day(log)).first()
    assert (row["orders"], float(row["placed_value"])) == (1, 12.0)


def test_a_snapshot_stored_twice_counts_once(spark, tmp_path):
    out = str(tmp_path / "out")
    for _ in range(2):
        spark.createDataFrame([("a", 3, 7)], f"k string, n int, {monitors.BATCH_COL} long").write.mode("append").parquet(out)
    assert [tuple(r) for r in monitors.read_latest(spark, out, ["k"], complete=True).collect()] == [("a", 3)]


def history(spark, weeks: int):
    """Category a sells ten items a week and one in the unfinished last week; b stopped long ago."""
    days = [AT + datetime.timedelta(weeks=w) for w in range(weeks)]
    sales = [(f"a{w}-{i}", "pa", day) for w, day in enumerate(days) for i in range(1 if w == weeks - 1 else 10)] + [("b", "pb", days[0])]
    orders = spark.createDataFrame([(o, "delivered", f"c{o}", d) for o, _, d in sales], "order_id string, order_status string, customer_id string, order_purchase_timestamp timestamp_ntz")
    for column in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"):
        orders = orders.withColumn(column, F.col("order_purchase_timestamp"))
    items = spark.createDataFrame([(o, p) for o, p, _ in sales], "order_id string, product_id string")
    return items, orders, spark.createDataFrame([("pa", "a"), ("pb", "b")], "product_id string, product_category_name string")
