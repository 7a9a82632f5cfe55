"""Wide reporting marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mart_orders(fct_orders: DataFrame, dim_customers: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders inside the calendar with a known person, carrying the person's dimension state.

    The calendar is bounded by its parameters, so it is broadcast.
    """
    people = dim_customers.select("customer_sk", "customer_unique_id", "customer_state")
    days = F.broadcast(dim_date.select("date_sk", "date_day"))
    return (
        fct_orders.where(F.col("customer_sk").isNotNull() & F.col("date_sk").isNotNull())
        .join(people, "customer_sk", "inner").join(days, "date_sk", "inner")
        .select("order_sk", "customer_unique_id", "date_day", "customer_state", "order_status",
                "payment_value", "delivery_days")
    )


def mart_sales_performance(fct_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Item-grain sales with the product's Portuguese category; unknown products dropped."""
    cats = dim_products.select("product_sk", "product_category_name")
    return fct_order_items.where(F.col("product_sk").isNotNull()).join(cats, "product_sk", "inner").select(
        "order_sk", "product_category_name", "price", "freight_value", "delivery_days"
    )
