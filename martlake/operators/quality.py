"""Data-quality checks.

A check returns its violations and passes when there are none; it never
changes the data. Row-level not-null checks of one model share a single scan
and aggregate; key checks are grouped counts with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_STATUSES = ("processing", "approved", "created", "delivered", "shipped", "canceled", "invoiced", "unavailable")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# Required columns per staged model.
NOT_NULL_COLUMNS: dict[str, tuple[str, ...]] = {
    "stg_orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    "stg_order_items": ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
    "stg_order_payments": ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
    "stg_products": ("product_id",),
    "stg_customers": ("customer_id", "customer_unique_id"),
    "stg_sellers": ("seller_id",),
    "stg_product_category": ("product_category_name",),
    "stg_order_events": ("event_id",),
}
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("stg_orders", "order_id"), ("stg_products", "product_id"), ("stg_customers", "customer_id"),
    ("stg_sellers", "seller_id"), ("stg_product_category", "product_category_name"), ("stg_order_events", "event_id"),
)
UNIQUE_COMBINATIONS: tuple[tuple[str, tuple[str, str]], ...] = (
    ("stg_order_items", ("order_id", "order_item_id")),
    ("stg_order_payments", ("order_id", "payment_sequential")),
)
ACCEPTED_VALUES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("stg_orders", "order_status", ORDER_STATUSES),
    ("stg_order_payments", "payment_type", PAYMENT_TYPES),
)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def not_null_counts(model: str, df: DataFrame, cols) -> DataFrame:
    """(model, column_name, failures) for several columns of one model in a single aggregate."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, failures)").select(
        F.lit(model).alias("model"), "column_name", "failures"
    )


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values seen more than once: (unique_field, n_records)."""
    return (
        df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)
    )


def check_unique_combination(df: DataFrame, cols) -> DataFrame:
    """Column tuples seen more than once; NULLs group together."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """Distinct non-NULL values outside the list: (value_field, n_records)."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(F.col(col).alias("value_field")).agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_delivery_after_approval(orders: DataFrame) -> DataFrame:
    """Orders approved strictly after they were delivered to the customer."""
    return orders.where(F.col("order_approved_at") > F.col("order_delivered_customer_date")).select(
        "order_id", "order_approved_at", "order_delivered_customer_date"
    )


def check_expression(df: DataFrame, predicate) -> DataFrame:
    """Rows where the predicate is false; NULL passes."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    parents = parent.select(F.col(key).alias(col)).distinct()
    return child.where(F.col(col).isNotNull()).join(parents, col, "left_anti")


def not_null_violations(models: dict[str, DataFrame]) -> DataFrame:
    out = None
    for model, cols in NOT_NULL_COLUMNS.items():
        part = not_null_counts(model, models[model], cols)
        out = part if out is None else out.unionByName(part)
    return out


def unique_violations(models: dict[str, DataFrame]) -> DataFrame:
    out = None
    for model, col in UNIQUE_COLUMNS:
        part = check_unique(models[model], col).select(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"), "unique_field", "n_records"
        )
        out = part if out is None else out.unionByName(part)
    return out


def unique_combination_violations(models: dict[str, DataFrame]) -> DataFrame:
    out = None
    for model, (a, b) in UNIQUE_COMBINATIONS:
        part = check_unique_combination(models[model], [a, b]).select(
            F.lit(model).alias("model"), F.col(a).cast("string").alias("key_1"), F.col(b).cast("int").alias("key_2"),
            "n_records",
        )
        out = part if out is None else out.unionByName(part)
    return out


def accepted_values_violations(models: dict[str, DataFrame]) -> DataFrame:
    out = None
    for model, col, values in ACCEPTED_VALUES:
        part = check_accepted_values(models[model], col, values).select(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"), "value_field", "n_records"
        )
        out = part if out is None else out.unionByName(part)
    return out


# Declared tests on the sales KPIs: (kpi, test).
KPI_TESTS = (
    ("total_orders", "not_null"), ("gmv", "not_null"), ("gmv", "non_negative"),
    ("total_freight_revenue", "not_null"), ("total_freight_revenue", "non_negative"),
    ("avg_ticket", "not_null"), ("avg_ticket", "non_negative"),
)


def kpi_violations(kpis: DataFrame) -> DataFrame:
    """One row per declared KPI test with failures 1 or 0."""
    exprs = []
    for i, (kpi, test) in enumerate(KPI_TESTS):
        c = F.col(kpi)
        failed = c.isNull() if test == "not_null" else F.coalesce(c < 0, F.lit(False))
        exprs.append(F.when(failed, 1).otherwise(0).cast("bigint").alias(f"f{i}"))
    pairs = ", ".join(f"'{k}', '{t}', f{i}" for i, (k, t) in enumerate(KPI_TESTS))
    return kpis.select(*exprs).selectExpr(f"stack({len(KPI_TESTS)}, {pairs}) AS (kpi, test, failures)")


def relationship_violations(fct_order_items: DataFrame, dim_customers: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Item-fact person and seller keys with no dimension row, counted per check."""
    checks = [("customer_sk", "dim_customers", dim_customers), ("seller_sk", "dim_sellers", dim_sellers)]
    out = None
    for col, parent_name, parent in checks:
        bad = check_relationships(fct_order_items.select(col), col, parent, col)
        part = bad.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(col).alias("child_column"), F.lit(parent_name).alias("parent_model"), "failures"
        )
        out = part if out is None else out.unionByName(part)
    return out
