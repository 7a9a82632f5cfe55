"""Reference SQL for the load and build jobs' row counts, for checking them with DuckDB."""

from __future__ import annotations

from martlake.plans.warehouse import MART_MODELS
from martlake.sources.schemas import RAW_TABLES
from martlake.operators.warehouse_sql import WAREHOUSE_CTES

_RPT = {
    "rpt_cancel_rate": """(SELECT strftime(date_day, '%Y-%m') FROM mart_orders GROUP BY 1 HAVING count(*) >= 100)""",
    "rpt_delivery_by_state": "(SELECT DISTINCT customer_state FROM mart_orders)",
    "rpt_order_status": "(SELECT DISTINCT order_status FROM mart_orders)",
}


def _mart_count(name: str) -> str:
    source = _RPT.get(name, name)
    return f"SELECT '{name}' AS model, count(*) AS row_count FROM {source}"


RAW_LOAD_SQL = " UNION ALL ".join(
    f"SELECT current_date AS run_date, '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES
)

MODEL_BUILD_SQL = WAREHOUSE_CTES + " UNION ALL ".join(_mart_count(m) for m in MART_MODELS)

WAREHOUSE_REFRESH_SQL = WAREHOUSE_CTES + " UNION ALL ".join(
    [f"SELECT 'raw' AS layer, '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES]
    + [f"SELECT 'marts', model, row_count FROM ({_mart_count(m)})" for m in MART_MODELS]
)
