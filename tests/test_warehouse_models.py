"""Each warehouse model and report against its DuckDB reference SQL."""

import pytest

from martlake import catalog
from martlake.operators import warehouse_sql as sql

from tests.compare import assert_same_rows, data_dir, duck_connection

CASES = {
    "stg_orders": sql.STG_ORDERS_SQL, "stg_customers": sql.STG_CUSTOMERS_SQL,
    "stg_order_items": sql.STG_ORDER_ITEMS_SQL, "stg_order_payments": sql.STG_ORDER_PAYMENTS_SQL,
    "stg_products": sql.STG_PRODUCTS_SQL, "stg_reviews": sql.STG_REVIEWS_SQL, "stg_sellers": sql.STG_SELLERS_SQL,
    "stg_geolocations": sql.STG_GEOLOCATIONS_SQL, "stg_product_category": sql.STG_PRODUCT_CATEGORY_SQL,
    "int_orders": sql.INT_ORDERS_SQL, "int_orders_metrics": sql.INT_ORDERS_METRICS_SQL,
    "dim_customers": sql.DIM_CUSTOMERS_SQL, "dim_date": sql.DIM_DATE_SQL, "dim_products": sql.DIM_PRODUCTS_SQL,
    "dim_sellers": sql.DIM_SELLERS_SQL, "dim_reviews": sql.DIM_REVIEWS_SQL,
    "dim_geolocations": sql.DIM_GEOLOCATIONS_SQL, "fct_orders": sql.FCT_ORDERS_SQL,
    "fct_order_items": sql.FCT_ORDER_ITEMS_SQL, "fct_order_payments": sql.FCT_ORDER_PAYMENTS_SQL,
    "mart_orders": sql.MART_ORDERS_SQL, "mart_sales_performance": sql.MART_SALES_PERFORMANCE_SQL,
    "rpt_cancel_rate": sql.RPT_CANCEL_RATE_SQL, "rpt_delivery_by_state": sql.RPT_DELIVERY_BY_STATE_SQL,
    "rpt_order_status": sql.RPT_ORDER_STATUS_SQL, "sales_kpis": sql.SALES_KPIS_SQL,
    "category_performance": sql.CATEGORY_PERFORMANCE_SQL, "seller_performance": sql.SELLER_PERFORMANCE_SQL,
    "payment_mix": sql.PAYMENT_MIX_SQL, "order_items_enriched": sql.ORDER_ITEMS_ENRICHED_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_model_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(catalog, name)(spark, path)
    assert_same_rows(df, duck_connection(path), CASES[name])
