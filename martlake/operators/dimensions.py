"""Dimension tables of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.calendar import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, date_spine
from martlake.functions.keys import double_text, surrogate_key


def keep_first(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """The whole row with the smallest ``order_col`` per key (NULL keys form one group).

    Written as a grouped ``min`` over a struct led by the ordering column, so
    each task reduces its rows before the shuffle instead of sorting whole groups.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    best = F.min(F.struct(F.col(order_col).isNull().alias("_null_last"), order_col, *rest)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [order_col, *rest]])


def dim_customers(customers: DataFrame) -> DataFrame:
    """One row per person with the address of the person's smallest customer_id."""
    first = keep_first(customers, ["customer_unique_id"], "customer_id")
    return first.select(
        surrogate_key("customer_unique_id").alias("customer_sk"), "customer_unique_id",
        "customer_zip_code_prefix", "customer_city", "customer_state",
    )


def dim_date(spark: SparkSession, start: str = DEFAULT_CALENDAR_START, end: str = DEFAULT_CALENDAR_END) -> DataFrame:
    """Calendar dimension over ``[start, end)``; weekday names are padded to nine characters."""
    d = F.col("date_day")
    return date_spine(spark, start, end).select(
        surrogate_key(F.date_format(d, "yyyy-MM-dd")).alias("date_sk"), d,
        F.year(d).alias("year"), F.month(d).alias("month"), F.quarter(d).alias("quarter"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each product with its English category name when one exists."""
    english = categories.select("product_category_name", "product_category_name_english")
    return products.join(english, "product_category_name", "left").select(
        surrogate_key("product_id").alias("product_sk"), "product_id", "product_category_name",
        "product_category_name_english", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm",
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select(surrogate_key("seller_id").alias("seller_sk"), *sellers.columns)


def dim_reviews(reviews: DataFrame) -> DataFrame:
    """Every review row keyed by its review id; a shared review id repeats its key."""
    return reviews.select(surrogate_key("review_id").alias("review_sk"), *reviews.columns)


def dim_geolocations(geo: DataFrame) -> DataFrame:
    """Every point keyed by zip prefix and the plain text of its coordinates."""
    key = surrogate_key("geolocation_zip_code_prefix", double_text(F.col("geolocation_lat")),
                        double_text(F.col("geolocation_lng")))
    return geo.select(key.alias("geolocation_sk"), *geo.columns)
