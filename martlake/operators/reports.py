"""Reports over the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.calendar import month_text
from martlake.operators.ranking import rank_desc
from martlake.session import shared_dir

DEFAULT_MIN_MONTH_ORDERS = 100


def rpt_cancel_rate(mart_orders: DataFrame, min_orders: int = DEFAULT_MIN_MONTH_ORDERS) -> DataFrame:
    """Orders, cancellations and cancel rate per purchase month with at least ``min_orders`` rows.

    The rate is computed in exact decimal arithmetic and rounded half up.
    """
    monthly = mart_orders.groupBy(month_text(F.col("date_day")).alias("month_date")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled_orders"),
    )
    rate = F.round(F.col("canceled_orders").cast("decimal(20,0)") * 100 / F.col("total_orders").cast("decimal(20,0)"), 2)
    return (
        monthly.where(F.col("total_orders") >= min_orders)
        .select("month_date", "total_orders", "canceled_orders", rate.cast("decimal(10,2)").alias("cancel_rate_pct"))
        .orderBy("month_date")
    )


def rpt_delivery_by_state(mart_orders: DataFrame) -> DataFrame:
    return mart_orders.groupBy("customer_state").agg(F.avg("delivery_days").alias("avg_delivery_days"))


def rpt_order_status(mart_orders: DataFrame) -> DataFrame:
    return mart_orders.groupBy("order_status").agg(F.count_distinct("order_sk").alias("count"))


def sales_kpis(mart_sales_performance: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct orders, merchandise value, freight revenue and average ticket."""
    agg = mart_sales_performance.groupBy(*by).agg(
        F.count_distinct("order_sk").alias("total_orders"),
        F.sum("price").cast("decimal(28,4)").alias("gmv"),
        F.sum("freight_value").cast("decimal(28,4)").alias("total_freight_revenue"),
    )
    ticket = F.when(F.col("total_orders") > 0, F.col("gmv").cast("double") / F.col("total_orders"))
    return agg.select(*by, "total_orders", "gmv", "total_freight_revenue", ticket.alias("avg_ticket"))


def _rank_desc(col: str, partition: list[str] | None = None):
    """1 plus the number of rows with a larger value; ties share."""
    w = Window.orderBy(F.col(col).desc_nulls_last())
    if partition:
        w = Window.partitionBy(*partition).orderBy(F.col(col).desc_nulls_last())
    return F.rank().over(w)


def category_performance(mart_sales_performance: DataFrame) -> DataFrame:
    """Categories ranked by revenue.

    The rank window runs over the aggregated categories, one row each, so its
    single partition holds as many rows as there are categories.
    """
    agg = mart_sales_performance.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("items_sold"), F.sum("price").cast("decimal(28,4)").alias("revenue")
    )
    return agg.withColumn("revenue_rank", _rank_desc("revenue"))


def review_score_per_order(dim_reviews: DataFrame) -> DataFrame:
    """Mean review score per order, each distinct (review_id, order_id) pair counted once."""
    pairs = dim_reviews.groupBy("review_id", "order_id").agg(F.min("review_score").alias("review_score"))
    return pairs.groupBy("order_id").agg(F.avg("review_score").alias("review_score"))


def seller_performance(fct_order_items: DataFrame, dim_sellers: DataFrame, dim_reviews: DataFrame) -> DataFrame:
    """Sellers ranked by merchandise value with order count and mean order review score.

    Items are first reduced to (seller, order) pairs, so reviews join at order
    grain and never inflate the merchandise value.
    """
    items = fct_order_items.where(F.col("seller_sk").isNotNull())
    per_order = items.groupBy("seller_sk", "order_sk", "order_id").agg(F.sum("price").alias("gmv"))
    scores = review_score_per_order(dim_reviews)
    with_scores = per_order.join(scores, "order_id", "left")
    per_seller = with_scores.groupBy("seller_sk").agg(
        F.sum("gmv").cast("decimal(28,4)").alias("gmv"), F.count_distinct("order_sk").alias("orders"),
        F.avg("review_score").alias("avg_review_score"),
    )
    sellers = dim_sellers.groupBy("seller_sk").agg(F.min("seller_id").alias("seller_id"))
    # The number of sellers grows with the data, so the rank is computed range by range; the
    # per-seller table (one row per seller) is checkpointed once for the cut points and the ranks.
    shared_dir(fct_order_items.sparkSession)
    per_seller = per_seller.join(sellers, "seller_sk", "left").checkpoint()
    ranked = rank_desc(per_seller, "gmv", "gmv_rank")
    return ranked.select("seller_id", "gmv", "orders", "avg_review_score", "gmv_rank")


def payment_mix(fct_order_payments: DataFrame) -> DataFrame:
    """Per payment type: count, value, share of all payments, share in several installments.

    The overall count comes from a window over the already-aggregated types.
    """
    agg = fct_order_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast("decimal(20,2)").alias("total_value"),
        F.count_if(F.col("payment_installments") > 1).alias("_multi"),
    )
    total = F.sum("payments").over(Window.partitionBy(F.lit(1)))
    return agg.select(
        "payment_type", "payments", "total_value", (F.col("payments") / total).alias("payment_share"),
        (F.col("_multi") / F.col("payments")).alias("multi_installment_share"),
    )


def order_items_enriched(fct_order_items: DataFrame, int_orders: DataFrame, dim_reviews: DataFrame) -> DataFrame:
    """Item fact plus its order's status and mean review score, one row per item fact row."""
    status = int_orders.groupBy("order_id").agg(F.min("order_status").alias("order_status"))
    scores = review_score_per_order(dim_reviews)
    return fct_order_items.join(status, "order_id", "left").join(scores, "order_id", "left").select(
        *fct_order_items.columns, "order_status", "review_score"
    )
