"""Plan shape: no all-pairs joins, no Python row functions, filters reach the scans."""

import pytest

from martlake import catalog

BATCH_QUERIES = [
    "fct_orders", "fct_order_items", "fct_order_payments", "mart_orders", "mart_sales_performance",
    "rpt_cancel_rate", "seller_performance", "order_items_enriched", "customer_rfm", "cohort_retention",
    "freight_by_distance", "state_flow_matrix", "order_value_reconciliation", "top_products_per_category",
    "event_order_reconciliation", "event_lateness", "unique_violations", "stratified_order_sample",
    "frequent_products", "monthly_gmv_by_category",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_cartesian_or_python_in_plan(spark, sf_dir, name):
    plan = _plan(getattr(catalog, name)(spark, sf_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_column_pruning_reaches_scan(spark, sf_dir):
    plan = _plan(catalog.rpt_delivery_by_state(spark, sf_dir))
    assert "order_delivered_carrier_date" not in plan
    assert "review_comment_message" not in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf_dir):
    df = catalog.top_products_per_category(spark, sf_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert plan.count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(catalog.top_products_per_category(spark, sf_dir))
    assert "shipping_limit_date" not in plan and "freight_value" not in plan
