"""Market-basket analysis of product categories bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_baskets(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order, the set of distinct categories of its items with a known product."""
    cats = products.select("product_id", "product_category_name")
    return items.join(cats, "product_id", "inner").where(F.col("product_category_name").isNotNull()).groupBy(
        "order_id"
    ).agg(F.array_sort(F.collect_set("product_category_name")).alias("items"))


def category_pair_rules(items: DataFrame, products: DataFrame, min_orders: int = 2) -> DataFrame:
    """Support, confidence and lift of every category pair found together in at least ``min_orders`` baskets.

    Each basket lists the pairs of its distinct categories, which are then
    counted with partial aggregation; the number of pairs of a basket is bounded
    by the catalogue of categories, not by the number of items.
    """
    baskets = category_baskets(items, products)
    n = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    singles = baskets.select(F.explode("items").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    first = baskets.select("items", F.posexplode("items").alias("place", "category_a"))
    pairs = first.select("category_a", F.explode(F.expr("slice(items, place + 2, size(items))")).alias("category_b"))
    pairs = pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("orders_both")).where(
        F.col("orders_both") >= min_orders)
    a = singles.select(F.col("category").alias("category_a"), F.col("n").alias("n_a"))
    b = singles.select(F.col("category").alias("category_b"), F.col("n").alias("n_b"))
    support = F.col("orders_both") / n
    return pairs.join(a, "category_a").join(b, "category_b").select(
        "category_a", "category_b", "orders_both", support.alias("support"),
        (F.col("orders_both") / F.col("n_a")).alias("confidence"),
        (support / ((F.col("n_a") / n) * (F.col("n_b") / n))).alias("lift"),
    )
