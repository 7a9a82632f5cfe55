"""Sketch-based queries within their stated error bounds, against exact answers."""

import math

from pyspark.sql import functions as F

from martlake import catalog
from martlake.plans.warehouse import Warehouse


def _rank_ok(values, q, got):
    """The value is one of ``values`` and one of its ranks lies within 0.01*n (plus rounding) of q*n."""
    values = sorted(values)
    n = len(values)
    if got not in values:
        return False
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    slack = 0.01 * n + 1
    return lo <= q * n + slack and hi >= q * n - slack


def test_distinct_buyers_within_five_percent(spark, sf_dir):
    w = Warehouse.from_dir(spark, sf_dir)
    exact = {r.month: r.n for r in w.mart_orders.groupBy(F.date_format("date_day", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("customer_unique_id").alias("n")).collect()}
    got = {r.month: r.buyers_estimate for r in catalog.approx_distinct_buyers_by_month(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_daily_distinct_orders_stream_within_five_percent(spark, sf_dir):
    log = catalog._event_log(spark, sf_dir)
    exact = {r.d: r.n for r in log.where(F.col("event_timestamp").isNotNull()).groupBy(
        F.to_date("event_timestamp").alias("d")).agg(F.count_distinct("order_id").alias("n")).collect()}
    got = {r.event_date: r.orders_estimate for r in catalog.approx_daily_distinct_orders_stream(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_delivery_quantiles_have_valid_ranks(spark, sf_dir):
    w = Warehouse.from_dir(spark, sf_dir)
    rows = w.mart_orders.where(F.col("delivery_days").isNotNull()).select("customer_state", "delivery_days").collect()
    by_state = {}
    for r in rows:
        by_state.setdefault(r.customer_state, []).append(r.delivery_days)
    for r in catalog.approx_delivery_quantiles_by_state(spark, sf_dir).collect():
        values = by_state[r.customer_state]
        assert r.n == len(values)
        assert _rank_ok(values, 0.5, r.p50_days) and _rank_ok(values, 0.9, r.p90_days)


def test_price_quantiles_ordered_and_valid(spark, sf_dir):
    w = Warehouse.from_dir(spark, sf_dir)
    by_cat = {}
    for r in w.mart_sales_performance.select("product_category_name", "price").collect():
        by_cat.setdefault(r.product_category_name, []).append(r.price)
    for r in catalog.approx_price_quantiles_by_category(spark, sf_dir).collect():
        values = by_cat[r.product_category_name]
        assert r.n == len(values)
        assert r.p25 <= r.p50 <= r.p75 <= r.p99
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert _rank_ok(values, q, v)


def test_frequent_products_bounds(spark, sf_dir):
    items = Warehouse.from_dir(spark, sf_dir).stg_order_items
    n = items.count()
    exact = {r.product_id: r["count"] for r in items.where(F.col("product_id").isNotNull())
             .groupBy("product_id").count().collect()}
    got = {r.product_id: r.items_estimate for r in catalog.frequent_products(spark, sf_dir).collect()}
    for p, c in exact.items():
        if c >= 0.005 * n:
            assert p in got
        if c < 0.004 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n


def test_stratified_sample_sizes_and_repeatability(spark, sf_dir):
    w = Warehouse.from_dir(spark, sf_dir)
    sizes = {r.customer_state: r["count"] for r in w.mart_orders.groupBy("customer_state").count().collect()}
    sample = catalog.stratified_order_sample(spark, sf_dir)
    taken = {r.customer_state: r["count"] for r in sample.groupBy("customer_state").count().collect()}
    for s, n in sizes.items():
        assert abs(taken.get(s, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    again = catalog.stratified_order_sample(spark, sf_dir)
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0
    assert sample.exceptAll(w.mart_orders).count() == 0
