"""Analytical queries against their DuckDB reference SQL."""

import pytest

from martlake import catalog
from martlake.operators import analytics_sql as sql

from tests.compare import assert_same_rows, data_dir, duck_connection

CASES = {
    "customer_rfm": sql.CUSTOMER_RFM_SQL, "cohort_retention": sql.COHORT_RETENTION_SQL,
    "repeat_purchase_rate": sql.REPEAT_PURCHASE_RATE_SQL, "customer_multi_address": sql.CUSTOMER_MULTI_ADDRESS_SQL,
    "zip_centroids": sql.ZIP_CENTROIDS_SQL, "freight_by_distance": sql.FREIGHT_BY_DISTANCE_SQL,
    "state_flow_matrix": sql.STATE_FLOW_MATRIX_SQL, "review_response_time": sql.REVIEW_RESPONSE_TIME_SQL,
    "installment_profile": sql.INSTALLMENT_PROFILE_SQL, "untranslated_categories": sql.UNTRANSLATED_CATEGORIES_SQL,
    "delivery_sla_by_state": sql.DELIVERY_SLA_BY_STATE_SQL, "seller_late_rate": sql.SELLER_LATE_RATE_SQL,
    "review_score_by_delay": sql.REVIEW_SCORE_BY_DELAY_SQL,
    "order_value_reconciliation": sql.ORDER_VALUE_RECONCILIATION_SQL,
    "freight_share_by_category": sql.FREIGHT_SHARE_BY_CATEGORY_SQL,
    "top_products_per_category": sql.TOP_PRODUCTS_PER_CATEGORY_SQL, "gmv_rollup": sql.GMV_ROLLUP_SQL,
    "daily_orders_moving_average": sql.DAILY_ORDERS_MOVING_AVERAGE_SQL,
    "monthly_gmv_by_category": sql.MONTHLY_GMV_BY_CATEGORY_SQL, "category_pair_rules": sql.CATEGORY_PAIR_RULES_SQL,
    "frequent_products": sql.FREQUENT_PRODUCTS_SQL, "standard_locations": sql.STANDARD_LOCATIONS_SQL,
    "customer_address_history": sql.CUSTOMER_ADDRESS_HISTORY_SQL, "complaint_words": sql.COMPLAINT_WORDS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(catalog, name)(spark, path)
    assert_same_rows(df, duck_connection(path), CASES[name])
