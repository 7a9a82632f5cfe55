"""Event and data-quality queries against their DuckDB reference SQL."""

import pytest

from martlake import catalog
from martlake.operators import events_sql, quality_sql

from tests.compare import assert_same_rows, data_dir, duck_connection

CASES = {
    "event_rejects": events_sql.EVENT_REJECTS_SQL,
    "event_count": events_sql.EVENT_COUNT_SQL,
    "events_by_type": events_sql.EVENTS_BY_TYPE_SQL,
    "event_order_funnel": events_sql.EVENT_ORDER_FUNNEL_SQL,
    "event_order_reconciliation": events_sql.EVENT_ORDER_RECONCILIATION_SQL,
    "event_lateness": events_sql.EVENT_LATENESS_SQL,
    "redelivery_report": events_sql.REDELIVERY_REPORT_SQL,
    "event_counts_hourly_stream": events_sql.EVENT_COUNTS_HOURLY_STREAM_SQL,
    "placed_value_daily_stream": events_sql.PLACED_VALUE_DAILY_STREAM_SQL,
    "order_state_stream": events_sql.ORDER_STATE_STREAM_SQL,
    "order_backlog_stream": events_sql.ORDER_BACKLOG_STREAM_SQL,
    "shipped_not_delivered_alerts": events_sql.SHIPPED_NOT_DELIVERED_ALERTS_SQL,
    "event_enrichment_stream": events_sql.EVENT_ENRICHMENT_STREAM_SQL,
    "not_null_violations": quality_sql.NOT_NULL_VIOLATIONS_SQL,
    "unique_violations": quality_sql.UNIQUE_VIOLATIONS_SQL,
    "unique_combination_violations": quality_sql.UNIQUE_COMBINATION_VIOLATIONS_SQL,
    "accepted_values_violations": quality_sql.ACCEPTED_VALUES_VIOLATIONS_SQL,
    "approved_after_delivery": quality_sql.APPROVED_AFTER_DELIVERY_SQL,
    "kpi_violations": quality_sql.KPI_VIOLATIONS_SQL,
    "relationship_violations": quality_sql.RELATIONSHIP_VIOLATIONS_SQL,
    "quality_suite": quality_sql.QUALITY_SUITE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(catalog, name)(spark, path)
    assert_same_rows(df, duck_connection(path), CASES[name])
