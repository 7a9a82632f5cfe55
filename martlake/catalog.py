"""Runnable jobs: each takes a session and the folder of landed tables and returns a DataFrame.

The folder holds one Parquet file per raw table (``shop_orders.parquet``,
``order_items.parquet``, ...) and the exported order-event topic
(``order_event_messages.parquet``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import analytics, approximate, baskets, comments, events, learning, places, quality, reports
from martlake.plans import refresh
from martlake.plans.quality_suite import run_quality_suite
from martlake.plans.warehouse import STAGING_MODELS, Warehouse
from martlake.session import new_run_dir, shared_dir
from martlake.sources.landed import read_messages, read_raw_tables, stream_messages
from martlake.sources.schemas import RAW_TABLES
from martlake.sources.tables import TableStore
from martlake.streaming import monitors
from martlake.streaming.ingest import ingest_events, publish_events, read_event_log

# Event time stamped on published lifecycle events.
PUBLISH_AT = "2019-01-01 00:00:00"
# Share of reporting orders drawn per customer state, and the seed that fixes the draw.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.from_dir(spark, data_dir)


# Staging projections
def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stg_orders


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stg_customers


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stg_order_items


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stg_order_payments


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stg_products


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stg_reviews


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stg_sellers


def stg_geolocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stg_geolocations


def stg_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stg_product_category


# Intermediate models
def int_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).int_orders


def int_orders_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).int_orders_metrics


# Dimensions, facts and marts
def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_customers


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_date


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_products


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_sellers


def dim_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_reviews


def dim_geolocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_geolocations


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).fct_orders


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).fct_order_items


def fct_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).fct_order_payments


def mart_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).mart_orders


def mart_sales_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).mart_sales_performance


# Reports
def rpt_cancel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).rpt_cancel_rate


def rpt_delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).rpt_delivery_by_state


def rpt_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).rpt_order_status


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_kpis(_wh(spark, data_dir).mart_sales_performance)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_performance(_wh(spark, data_dir).mart_sales_performance)


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.seller_performance(w.fct_order_items, w.dim_sellers, w.dim_reviews)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_mix(_wh(spark, data_dir).fct_order_payments)


def order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.order_items_enriched(w.fct_order_items, w.int_orders, w.dim_reviews)


# Data quality
def _checked_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    w = _wh(spark, data_dir)
    models = {name: w.model(name) for name in STAGING_MODELS}
    models["stg_order_events"] = events.stg_order_events(_event_log(spark, data_dir))
    return models


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.not_null_violations(_checked_models(spark, data_dir))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unique_violations(_checked_models(spark, data_dir))


def unique_combination_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unique_combination_violations(_checked_models(spark, data_dir))


def accepted_values_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.accepted_values_violations(_checked_models(spark, data_dir))


def approved_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_delivery_after_approval(_wh(spark, data_dir).stg_orders)


def kpi_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.kpi_violations(sales_kpis(spark, data_dir))


def relationship_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return quality.relationship_violations(w.fct_order_items, w.dim_customers, w.dim_sellers)


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole suite, storing each check's failing rows under a fresh audit folder."""
    models = _checked_models(spark, data_dir)
    models["stg_order_events"] = events.stg_order_events(event_ingest(spark, data_dir))
    return run_quality_suite(spark, models, new_run_dir(spark, "audit"))


# Order events
def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, data_dir)


def _event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_log(_messages(spark, data_dir))


def stg_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.stg_order_events(_event_log(spark, data_dir))


def event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exported topic into a fresh event log and return the stored log."""
    run = new_run_dir(spark, "event-ingest")
    _ingest(spark, data_dir, run)
    return read_event_log(spark, f"{run}/log")


def _ingest(spark: SparkSession, data_dir: str, run: str) -> str:
    query = ingest_events(stream_messages(spark, data_dir), f"{run}/log", f"{run}/rejects", f"{run}/ingest-checkpoint")
    query.awaitTermination()
    return f"{run}/log"


def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_rejects(_messages(spark, data_dir))


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_count(_event_log(spark, data_dir))


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.events_by_type(_event_log(spark, data_dir))


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.latest_events(_event_log(spark, data_dir))


def event_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_order_funnel(_event_log(spark, data_dir))


def event_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_order_reconciliation(_event_log(spark, data_dir), _wh(spark, data_dir).fct_orders)


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_lateness(_messages(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.redelivery_report(_messages(spark, data_dir))


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three lifecycle events per warehouse order, encoded and published to a fresh folder sink."""
    encoded = events.encode_events(
        events.order_lifecycle_events(_wh(spark, data_dir).fct_orders, F.lit(PUBLISH_AT).cast("timestamp_ntz"))
    )
    folder = new_run_dir(spark, "event-publish")
    publish_events(encoded, folder=folder)
    return encoded


# Streaming views: ingest the topic, then run a stream over the stored log.
def _stream_view(spark: SparkSession, data_dir: str, name: str, build, mode: str, keys: list[str]) -> DataFrame:
    run = new_run_dir(spark, name)
    log_dir = _ingest(spark, data_dir, run)
    view = build(monitors.stream_event_log(spark, log_dir))
    monitors.write_changes(view, f"{run}/out", f"{run}/view-checkpoint", mode, keys=keys if mode == "update" else None).awaitTermination()
    return monitors.read_latest(spark, f"{run}/out", keys, complete=(mode == "complete"))


def event_counts_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_view(spark, data_dir, "hourly-counts", monitors.hourly_event_counts, "complete",
                        ["window_start", "event_type"])


def approx_daily_distinct_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_view(spark, data_dir, "daily-distinct-orders", monitors.daily_distinct_orders_sketch,
                        "complete", ["event_date"])


def placed_value_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    per_order = _stream_view(spark, data_dir, "placed-value", monitors.placed_value_by_order_day, "update",
                             ["event_date", "order_id"])
    return monitors.placed_value_daily(per_order)


def order_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_view(spark, data_dir, "order-state", monitors.order_state_changes, "update", ["order_id"])


def order_backlog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    states = _stream_view(spark, data_dir, "order-backlog", monitors.order_states_by_arrival, "update", ["order_id", "known_on"])
    return monitors.order_backlog(states)


def shipped_not_delivered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    state = _stream_view(spark, data_dir, "shipping-state", monitors.shipping_state, "update", ["order_id"])
    return monitors.shipped_not_delivered(state)


def event_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    shared_dir(spark)
    # The lookups are materialized once, so micro-batches join tables instead of recomputing the marts.
    status = w.fct_orders.groupBy("order_id").agg(F.min("order_status").alias("order_status")).checkpoint()
    people = w.dim_customers.select("customer_sk", "customer_state").checkpoint()

    def build(log: DataFrame) -> DataFrame:
        return monitors.enrich_events(log, status, people)

    return _stream_view(spark, data_dir, "event-enrichment", build, "append", ["event_id"])


# Customer, place, delivery and sales analyses
def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.customer_rfm(w.int_orders, w.stg_order_payments)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cohort_retention(_wh(spark, data_dir).int_orders)


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.repeat_purchase_rate(w.int_orders, w.dim_customers)


def customer_multi_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_multi_address(_wh(spark, data_dir).stg_customers)


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.zip_centroids(_wh(spark, data_dir).stg_geolocations)


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.freight_by_distance(w.stg_order_items, w.stg_orders, w.stg_customers, w.stg_sellers,
                                         analytics.zip_centroids(w.stg_geolocations))


def state_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.state_flow_matrix(w.stg_order_items, w.stg_orders, w.stg_customers, w.stg_sellers)


def review_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.review_response_time(_wh(spark, data_dir).stg_reviews)


def installment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.installment_profile(_wh(spark, data_dir).stg_order_payments)


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.untranslated_categories(w.dim_products, w.stg_order_items)


def delivery_sla_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.delivery_sla_by_state(w.stg_orders, w.stg_customers)


def seller_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.seller_late_rate(w.stg_order_items, w.stg_orders)


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.review_score_by_delay(w.stg_reviews, w.stg_orders)


def order_value_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.order_value_reconciliation(w.stg_order_items, w.stg_order_payments)


def freight_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.freight_share_by_category(_wh(spark, data_dir).mart_sales_performance)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.top_products_per_category(w.stg_order_items, w.stg_products)


def gmv_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.gmv_rollup(_wh(spark, data_dir).mart_orders)


def daily_orders_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_orders_moving_average(_wh(spark, data_dir).mart_orders)


def monthly_gmv_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.monthly_gmv_by_category(w.stg_order_items, w.stg_orders, w.stg_products)


def category_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return baskets.category_pair_rules(w.stg_order_items, w.stg_products)


def standard_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return places.standard_locations(w.stg_customers, w.stg_sellers, w.stg_geolocations)


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return places.customer_address_history(w.int_orders, w.stg_customers)


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return comments.complaint_words(w.stg_reviews, w.stg_order_items, w.stg_products)


# Sketches and sampling
def approx_distinct_buyers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_buyers_by_month(_wh(spark, data_dir).mart_orders)


def approx_delivery_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_delivery_quantiles_by_state(_wh(spark, data_dir).mart_orders)


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_price_quantiles_by_category(_wh(spark, data_dir).mart_sales_performance)


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.frequent_products(_wh(spark, data_dir).stg_order_items)


def stratified_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.stratified_sample(_wh(spark, data_dir).mart_orders, "customer_state", SAMPLE_FRACTION,
                                         SAMPLE_SEED)


# Learning jobs
def _purchase_facts(w: Warehouse) -> DataFrame:
    shared_dir(w.spark)
    return learning.purchase_facts(w.stg_orders, w.stg_customers, w.stg_order_items, w.stg_products, w.stg_sellers,
                                   analytics.zip_centroids(w.stg_geolocations))


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.late_delivery_model(_purchase_facts(_wh(spark, data_dir)))


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.delivery_time_model(_purchase_facts(_wh(spark, data_dir)))


def low_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    w = _wh(spark, data_dir)
    outcomes = learning.order_outcome_facts(w.stg_orders, w.stg_order_items, w.stg_order_payments)
    return learning.low_review_model(w.stg_reviews, outcomes)


def review_text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return learning.review_text_sentiment(_wh(spark, data_dir).stg_reviews)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return learning.customer_segments(customer_rfm(spark, data_dir))


def delivery_hub_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return learning.delivery_hub_clusters(w.stg_orders, w.stg_customers, analytics.zip_centroids(w.stg_geolocations))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    w = _wh(spark, data_dir)
    return learning.product_recommendations(w.stg_order_items, w.int_orders, w.stg_products)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    w = _wh(spark, data_dir)
    return learning.category_demand_forecast(w.stg_order_items, w.stg_orders, w.stg_products)


# Loads, builds and the daily refresh
def _landed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(f"{data_dir.rstrip('/')}/{t}.parquet") for t in RAW_TABLES}


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed tables into fresh raw tables under the shared folder; one log row per table."""
    store = TableStore(spark, new_run_dir(spark, "warehouse"))
    return refresh.load_raw_tables(store, _landed(spark, data_dir), dt.date.today())


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the 14 marts from the raw tables; one row count per mart."""
    store = TableStore(spark, new_run_dir(spark, "warehouse"))
    _, counts = refresh.build_models(store, read_raw_tables(spark, data_dir))
    return counts


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job over a fresh warehouse folder: published row counts of raw tables and marts.

    Failed checks are recorded in the run log rather than raised here; the
    command-line job raises them.
    """
    root = new_run_dir(spark, "warehouse")
    return refresh.refresh_warehouse(spark, _landed(spark, data_dir), root, event_log=event_ingest(spark, data_dir),
                                     fail_on_check_failure=False)
