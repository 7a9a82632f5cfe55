"""Hand-written edge cases with literal expected values."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from martlake.functions.keys import double_text, surrogate_key
from martlake.operators import dimensions, events, facts, intermediate, quality, reports, staging
from martlake.sources.schemas import MESSAGE_SCHEMA, raw_schema


def raw(spark, table, rows):
    return spark.createDataFrame(rows, raw_schema(table))


def test_surrogate_key_known_values(spark):
    df = spark.createDataFrame([("a",), (None,)], "x string")
    got = [r[0] for r in df.select(surrogate_key("x")).collect()]
    assert got == ["0cc175b9c0f1b6a831c399e269772661", "f14cc5cdce0420f4a5a6b6d9d7b85f39"]


def test_surrogate_key_of_two_parts_joins_with_dash(spark):
    df = spark.createDataFrame([("a", 1)], "x string, y int")
    want = spark.range(1).select(F.md5(F.lit("a-1"))).first()[0]
    assert df.select(surrogate_key("x", "y")).first()[0] == want


def test_double_text_is_plain_and_shortest(spark):
    df = spark.createDataFrame([(-23.0,), (-23.5,), (0.0001,), (1e-05,), (12345678.5,), (None,)], "x double")
    assert [r[0] for r in df.select(double_text("x")).collect()] == [
        "-23", "-23.5", "0.0001", "0.00001", "12345678.5", None]


def test_payment_values_round_half_up_and_overflow_fails(spark):
    rows = [("o1", "1", "voucher", "1", "12.345"), ("o2", "1", "voucher", "1", "0.00")]
    got = [r.payment_value for r in staging.stg_order_payments(raw(spark, "order_payments", rows)).collect()]
    assert got == [decimal.Decimal("12.35"), decimal.Decimal("0.00")]
    bad = raw(spark, "order_payments", [("o1", "1", "voucher", "1", "123456789.5")])
    with pytest.raises(Exception):
        staging.stg_order_payments(bad).collect()


def test_item_number_text_with_decimal_fails(spark):
    bad = raw(spark, "order_items", [("o1", "1.0", "p", "s", "2018-01-01 00:00:00", "1.00", "1.00")])
    with pytest.raises(Exception):
        staging.stg_order_items(bad).collect()


def test_sellers_truncate_zip_and_state(spark):
    out = staging.stg_sellers(raw(spark, "sellers", [("s1", "0123456", "city", "SPX")])).first()
    assert (out.seller_zip_code_prefix, out.seller_state) == ("01234", "SP")


def test_products_default_only_null_category(spark):
    rows = [("p1", None, *[None] * 7), ("p2", "", *[None] * 7)]
    got = [r.product_category_name for r in staging.stg_products(raw(spark, "products", rows)).collect()]
    assert got == ["produto_sem_nome", ""]


def test_delivery_days(spark):
    rows = [
        ("a", "c", "delivered", "2018-01-01 00:00:00", "2018-01-01 00:00:00", None, "2018-01-02 12:00:00", "2018-02-01 00:00:00"),
        ("b", "c", "delivered", "2018-01-01 00:00:00", "2018-01-02 00:00:00", None, "2018-01-02 00:00:00", "2018-02-01 00:00:00"),
        ("c", "c", "delivered", "2018-01-01 00:00:00", "2018-01-03 00:00:00", None, "2018-01-02 00:00:00", "2018-02-01 00:00:00"),
        ("d", "c", "shipped", "2018-01-01 00:00:00", "2018-01-03 00:00:00", None, None, "2018-02-01 00:00:00"),
    ]
    m = intermediate.int_orders_metrics(staging.stg_orders(raw(spark, "shop_orders", rows)))
    got = {r.order_id: r.delivery_days for r in m.collect()}
    assert got == {"a": 1.5, "b": 0.0, "c": None, "d": None}


def test_dim_customers_takes_smallest_id_as_text(spark):
    rows = [("c10", "p", "11111", "x", "AA"), ("c9", "p", "22222", "y", "BB")]
    out = dimensions.dim_customers(staging.stg_customers(raw(spark, "shop_customers", rows))).collect()
    assert len(out) == 1 and out[0].customer_zip_code_prefix == "11111"


def test_dim_date_defaults(spark):
    d = dimensions.dim_date(spark)
    assert d.count() == 1096
    first = {r.date_day: r for r in d.where(F.col("date_day") <= F.lit("2016-01-03").cast("date")).collect()}
    assert first[dt.date(2016, 1, 1)].day_of_week == "Friday   "
    assert first[dt.date(2016, 1, 3)].is_weekend and not first[dt.date(2016, 1, 1)].is_weekend


def test_fct_orders_sums_payments_and_leaves_unpaid_null(spark):
    orders = staging.stg_orders(raw(spark, "shop_orders", [
        ("o1", "c1", "delivered", "2018-01-01 00:00:00", None, None, None, "2018-02-01 00:00:00"),
        ("o2", "c1", "delivered", "2019-01-01 00:00:00", None, None, None, "2019-02-01 00:00:00"),
    ]))
    customers = staging.stg_customers(raw(spark, "shop_customers", [("c1", "p1", "11111", "x", "AA")]))
    payments = staging.stg_order_payments(raw(spark, "order_payments", [
        ("o1", "1", "voucher", "1", "10.00"), ("o1", "2", "voucher", "1", "5.50")]))
    io = intermediate.int_orders(orders, customers)
    f = {r.order_id: r for r in facts.fct_orders(io, intermediate.int_orders_metrics(orders), payments).collect()}
    assert f["o1"].payment_value == decimal.Decimal("15.50")
    assert f["o2"].payment_value is None
    assert f["o2"].date_sk is None  # purchased on the calendar's end date


def test_cancel_rate_rounds_half_up_and_drops_small_months(spark):
    rows = [("2018-01-15", "canceled" if i == 0 else "delivered") for i in range(800)]
    rows += [("2018-02-15", "delivered")] * 99 + [("2018-03-15", "delivered")] * 100
    mart = spark.createDataFrame(rows, "d string, order_status string").select(
        F.col("d").cast("date").alias("date_day"), "order_status")
    out = {r.month_date: r for r in reports.rpt_cancel_rate(mart).collect()}
    assert set(out) == {"2018-01", "2018-03"}
    assert out["2018-01"].cancel_rate_pct == decimal.Decimal("0.13")


def test_key_checks_treat_nulls_as_specified(spark):
    df = spark.createDataFrame([(None, 1), (None, 1)], "k string, n int")
    assert quality.check_unique(df, "k").count() == 0
    assert quality.check_unique_combination(df, ["k", "n"]).count() == 1
    assert quality.check_accepted_values(df, "k", ["x"]).count() == 0


def _messages(spark, values):
    ts = dt.datetime(2018, 7, 1)
    rows = [(0, i, ts + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


EID = "fd7ed74a-5665-db0c-e26d-0f243eda44b7"


def _event(event_id=EID, total="1.5", extra=""):
    return (f'{{"event_id": "{event_id}", "event_type": "order_placed", "order_id": "o1", "customer_id": "c1", '
            f'"total_value": {total}, "event_timestamp": "2018-07-01T10:00:00.123456Z"{extra}}}')


def test_event_validation_reasons(spark):
    values = [
        '{"event_id": "x"',  # made-up malformed message
        '{"event_id": "%s", "event_type": "order_placed"}' % EID,
        _event(event_id="not-a-uuid"),
        _event(total='"12"'),
        _event(total="null", extra=', "seller_id": "s"'),
    ]
    rejects = {r.msg_offset: r.reason for r in events.event_rejects(_messages(spark, values)).collect()}
    assert rejects == {0: "malformed_json", 1: "missing_key", 2: "bad_event_id", 3: "bad_value"}


def test_first_copy_wins_and_case_is_folded(spark):
    values = [_event(total="1.5"), _event(total="2.5"), _event(event_id=EID.upper(), total="3.5")]
    log = events.event_log(_messages(spark, values)).collect()
    assert len(log) == 1
    assert log[0].event_id == EID and log[0].total_value == decimal.Decimal("1.5000")
    assert log[0].event_timestamp == dt.datetime(2018, 7, 1, 10, 0, 0, 123456)
    assert (log[0].kafka_partition, log[0].kafka_offset) == (0, 0)


def test_merge_ignores_seen_ids_and_is_idempotent(spark):
    first = events.event_log(_messages(spark, [_event(total="1.5")]))
    again = events.merge_event_log(first, _messages(spark, [_event(total="9.5")]))
    assert again.count() == 1 and again.first().total_value == decimal.Decimal("1.5000")


def test_distributed_rank_matches_window_rank(spark):
    from pyspark.sql import Window

    from martlake.operators.ranking import rank_desc

    rows = [(i, float(v) if v is not None else None) for i, v in enumerate(
        [5, 3, 3, None, 9, 1, 3, None, 7, 7] + [2] * 50 + list(range(100, 400)))]
    df = spark.createDataFrame(rows, "id int, v double")
    want = {r.id: r.r for r in df.select("id", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("r"))
            .collect()}
    got = {r.id: r.r for r in rank_desc(df, "v", "r", buckets=16).select("id", "r").collect()}
    assert got == want
