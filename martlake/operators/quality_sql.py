"""Reference SQL for the data-quality queries, for checking the DataFrame code with DuckDB."""

from __future__ import annotations

from martlake.operators.events_sql import EVENT_CTES
from martlake.operators.quality import (
    ACCEPTED_VALUES, KPI_TESTS, NOT_NULL_COLUMNS, UNIQUE_COLUMNS, UNIQUE_COMBINATIONS,
)
from martlake.operators.warehouse_sql import SALES_KPIS_SQL, WAREHOUSE_CTES

CHECKED_CTES = WAREHOUSE_CTES + "," + EVENT_CTES + """,
stg_order_events AS (SELECT event_id FROM event_log)
"""


def _checked(body: str) -> str:
    return CHECKED_CTES + body


def _not_null_parts() -> list[str]:
    return [
        f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {m}"
        for m, cols in NOT_NULL_COLUMNS.items() for c in cols
    ]


def _unique_parts() -> list[str]:
    return [
        f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS unique_field, count(*) AS n_records "
        f"FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
        for m, c in UNIQUE_COLUMNS
    ]


def _combination_parts() -> list[str]:
    return [
        f"SELECT '{m}' AS model, CAST({a} AS VARCHAR) AS key_1, CAST({b} AS INTEGER) AS key_2, count(*) AS n_records "
        f"FROM {m} GROUP BY {a}, {b} HAVING count(*) > 1"
        for m, (a, b) in UNIQUE_COMBINATIONS
    ]


def _accepted_parts() -> list[str]:
    out = []
    for m, c, values in ACCEPTED_VALUES:
        listed = ", ".join(f"'{v}'" for v in values)
        out.append(
            f"SELECT '{m}' AS model, '{c}' AS column_name, {c} AS value_field, count(*) AS n_records "
            f"FROM {m} WHERE {c} IS NOT NULL AND {c} NOT IN ({listed}) GROUP BY {c}"
        )
    return out


APPROVED_AFTER_DELIVERY_BODY = """
SELECT order_id, order_approved_at, order_delivered_customer_date FROM stg_orders
WHERE order_approved_at > order_delivered_customer_date"""

NOT_NULL_VIOLATIONS_SQL = _checked("\n UNION ALL ".join(_not_null_parts()))
UNIQUE_VIOLATIONS_SQL = _checked("\n UNION ALL ".join(_unique_parts()))
UNIQUE_COMBINATION_VIOLATIONS_SQL = _checked("\n UNION ALL ".join(_combination_parts()))
ACCEPTED_VALUES_VIOLATIONS_SQL = _checked("\n UNION ALL ".join(_accepted_parts()))
APPROVED_AFTER_DELIVERY_SQL = WAREHOUSE_CTES + APPROVED_AFTER_DELIVERY_BODY


def _kpi_sql() -> str:
    tests = " UNION ALL ".join(
        f"SELECT '{k}' AS kpi, '{t}' AS test, "
        + (f"CASE WHEN {k} IS NULL THEN 1 ELSE 0 END" if t == "not_null" else f"CASE WHEN {k} < 0 THEN 1 ELSE 0 END")
        + " AS failures FROM kpis"
        for k, t in KPI_TESTS
    )
    return f"WITH kpis AS ({SALES_KPIS_SQL}) SELECT kpi, test, CAST(failures AS BIGINT) AS failures FROM ({tests})"


KPI_VIOLATIONS_SQL = _kpi_sql()

RELATIONSHIP_VIOLATIONS_SQL = WAREHOUSE_CTES + """
SELECT 'customer_sk' AS child_column, 'dim_customers' AS parent_model, count(*) AS failures
FROM fct_order_items f WHERE f.customer_sk IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_sk = f.customer_sk)
UNION ALL
SELECT 'seller_sk', 'dim_sellers', count(*)
FROM fct_order_items f WHERE f.seller_sk IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_sellers d WHERE d.seller_sk = f.seller_sk)"""


def _suite_sql() -> str:
    parts = [
        f"SELECT '{m}' AS model, 'not_null' AS check_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {m}"
        for m, cols in NOT_NULL_COLUMNS.items() for c in cols
    ]
    parts += [
        f"SELECT '{m}', 'unique', '{c}', (SELECT count(*) FROM (SELECT {c} FROM {m} WHERE {c} IS NOT NULL "
        f"GROUP BY {c} HAVING count(*) > 1))"
        for m, c in UNIQUE_COLUMNS
    ]
    parts += [
        f"SELECT '{m}', 'unique_combination', '{a},{b}', (SELECT count(*) FROM (SELECT 1 FROM {m} GROUP BY {a}, {b} "
        f"HAVING count(*) > 1))"
        for m, (a, b) in UNIQUE_COMBINATIONS
    ]
    for m, c, values in ACCEPTED_VALUES:
        listed = ", ".join(f"'{v}'" for v in values)
        parts.append(
            f"SELECT '{m}', 'accepted_values', '{c}', (SELECT count(DISTINCT {c}) FROM {m} "
            f"WHERE {c} IS NOT NULL AND {c} NOT IN ({listed}))"
        )
    parts.append(f"SELECT 'stg_orders', 'approved_after_delivery', '', (SELECT count(*) FROM ({APPROVED_AFTER_DELIVERY_BODY}))")
    body = "\n UNION ALL ".join(parts)
    return _checked(f"""
SELECT model, check_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN check_name = 'approved_after_delivery' THEN 'warn' ELSE 'fail' END AS status
FROM ({body})""")


QUALITY_SUITE_SQL = _suite_sql()
