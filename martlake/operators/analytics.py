"""Analyses of customers, places, deliveries and sales over the staged models.

Orders repeated in the export are first collapsed to one row per order, and
repeated item, payment and review rows are collapsed on their keys where an
analysis counts each once; every reduction is a grouped aggregate with
map-side partial aggregation, so a hot key (the large seller, a big state)
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.geo import haversine_km
from martlake.operators.staging import earliest_per_order


def person_orders(int_orders: DataFrame) -> DataFrame:
    """Distinct orders of ``int_orders``, each with its person and earliest purchase time."""
    return int_orders.groupBy("order_id").agg(
        F.min("customer_unique_id").alias("customer_unique_id"),
        F.min("order_purchase_timestamp").alias("purchased_at"),
    )


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per (order_id, payment_sequential); repeated rows are copies."""
    return payments.groupBy("order_id", "payment_sequential").agg(
        F.min("payment_type").alias("payment_type"), F.min("payment_installments").alias("payment_installments"),
        F.min("payment_value").alias("payment_value"),
    )


def distinct_review_pairs(reviews: DataFrame) -> DataFrame:
    """One row per (review_id, order_id); repeated rows are copies."""
    return reviews.groupBy("review_id", "order_id").agg(
        F.min("review_score").alias("review_score"), F.min("review_creation_date").alias("review_creation_date"),
        F.min("review_answer_timestamp").alias("review_answer_timestamp"),
        F.min("review_comment_message").alias("review_comment_message"),
    )


def customer_rfm(int_orders: DataFrame, payments: DataFrame, as_of: str = "2019-01-01") -> DataFrame:
    """Recency, frequency and monetary value per person."""
    orders = person_orders(int_orders)
    paid = distinct_payments(payments).groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    per_person = orders.join(paid, "order_id", "left").groupBy("customer_unique_id").agg(
        F.max("purchased_at").alias("last_purchase"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(20,2)").alias("monetary"),
    )
    recency = F.datediff(F.to_date(F.lit(as_of)), F.to_date("last_purchase"))
    return per_person.select("customer_unique_id", "last_purchase", recency.cast("int").alias("recency_days"),
                             "frequency", "monetary")


def _month_index(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def cohort_retention(int_orders: DataFrame) -> DataFrame:
    """Monthly first-purchase cohorts and how many of each buy in each later month."""
    orders = person_orders(int_orders).where(F.col("customer_unique_id").isNotNull())
    months = orders.select("customer_unique_id", _month_index(F.col("purchased_at")).alias("m")).distinct()
    first = months.groupBy("customer_unique_id").agg(F.min("m").alias("cohort_m"))
    sizes = first.groupBy("cohort_m").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = months.join(first, "customer_unique_id").groupBy(
        "cohort_m", (F.col("m") - F.col("cohort_m")).alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active"))
    cohort_text = F.format_string("%04d-%02d", F.floor((F.col("cohort_m") - 1) / 12).cast("int"),
                                  ((F.col("cohort_m") - 1) % 12 + 1).cast("int"))
    return active.join(sizes, "cohort_m").select(
        cohort_text.alias("cohort"), F.col("months_since").cast("int").alias("months_since"), "cohort_size", "active"
    )


def repeat_purchase_rate(int_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Share of people with at least two distinct orders, per state of their dimension row."""
    per_person = person_orders(int_orders).groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
    states = dim_customers.select("customer_unique_id", "customer_state")
    return per_person.join(states, "customer_unique_id").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("people"), F.count_if(F.col("n") >= 2).alias("repeat_people")
    ).withColumn("repeat_rate", F.col("repeat_people") / F.col("people"))


def customer_multi_address(customers: DataFrame) -> DataFrame:
    """People whose accounts carry more than one exact (zip, city, state) address."""
    address = F.struct("customer_zip_code_prefix", "customer_city", "customer_state")
    return customers.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("accounts"), F.count_distinct(address).alias("addresses"),
        F.count_distinct("customer_state").alias("states"),
    ).where(F.col("addresses") >= 2)


def zip_centroids(geo: DataFrame) -> DataFrame:
    """One point per zip prefix: the mean of its distinct coordinates, and its most frequent state."""
    points = geo.select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng").distinct()
    centre = points.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.count(F.lit(1)).alias("points"), F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")
    )
    state_counts = geo.groupBy("geolocation_zip_code_prefix", "geolocation_state").agg(F.count(F.lit(1)).alias("n"))
    top_state = state_counts.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("geolocation_state").alias("state"))).alias("_s")
    ).select("zip_code_prefix", F.col("_s.state").alias("state"))
    return centre.join(top_state, "zip_code_prefix", "left").select("zip_code_prefix", "points", "lat", "lng", "state")


def _items_with_places(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Item rows of known orders with the customer account and seller places (NULL when unknown)."""
    per_order = earliest_per_order(orders).select("order_id", "customer_id")
    cust = customers.groupBy("customer_id").agg(
        F.min("customer_zip_code_prefix").alias("customer_zip"), F.min("customer_state").alias("customer_state")
    )
    sell = sellers.groupBy("seller_id").agg(
        F.min("seller_zip_code_prefix").alias("seller_zip"), F.min("seller_state").alias("seller_state")
    )
    return items.join(per_order, "order_id", "inner").join(cust, "customer_id", "left").join(sell, "seller_id", "left")


def freight_by_distance(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                        centroids: DataFrame) -> DataFrame:
    """Mean freight by great-circle distance band between the customer's and seller's zip centroids."""
    placed = _items_with_places(items, orders, customers, sellers)
    c = centroids.select(F.col("zip_code_prefix").alias("customer_zip"), F.col("lat").alias("c_lat"),
                         F.col("lng").alias("c_lng"))
    s = centroids.select(F.col("zip_code_prefix").alias("seller_zip"), F.col("lat").alias("s_lat"),
                         F.col("lng").alias("s_lng"))
    located = placed.join(c, "customer_zip", "left").join(s, "seller_zip", "left")
    km = haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng"))
    band = (
        F.when(km.isNull(), "unknown").when(km < 100, "0-100").when(km < 500, "100-500")
        .when(km < 1000, "500-1000").otherwise("1000+")
    )
    return located.select(band.alias("band"), km.alias("km"), "freight_value").groupBy("band").agg(
        F.count(F.lit(1)).alias("items"), F.avg(F.col("freight_value").cast("double")).alias("avg_freight"),
        F.avg("km").alias("avg_km"),
    )


def state_flow_matrix(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Items and merchandise value from each seller state to each customer state."""
    per_order = earliest_per_order(orders).select("order_id", "customer_id")
    cust = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    sell = sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    flows = items.join(per_order, "order_id", "inner").join(cust, "customer_id", "inner").join(sell, "seller_id", "inner")
    return flows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(28,4)").alias("gmv")
    )


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Reviews and answer delay in hours per review score."""
    pairs = distinct_review_pairs(reviews)
    hours = F.timestamp_diff("MICROSECOND", F.col("review_creation_date"), F.col("review_answer_timestamp")) / F.lit(
        3_600_000_000.0)
    return pairs.withColumn("_h", hours).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("_h").alias("avg_response_hours"),
        F.max("_h").alias("max_response_hours"),
    )


def installment_profile(payments: DataFrame) -> DataFrame:
    """Credit-card payments by number of installments."""
    cards = distinct_payments(payments.where(F.col("payment_type") == "credit_card"))
    return cards.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast("decimal(20,2)").alias("total_value")
    ).withColumn("avg_value", F.col("total_value").cast("double") / F.col("payments"))


def untranslated_categories(dim_products: DataFrame, items: DataFrame) -> DataFrame:
    """Categories without an English name, with their products and item rows."""
    untranslated = dim_products.where(F.col("product_category_name_english").isNull()).select(
        "product_id", "product_category_name"
    )
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return untranslated.join(per_product, "product_id", "left").groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("products"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("items")
    )


def _late(orders: DataFrame) -> Column:
    return F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")


def delivery_sla_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """On-time delivery against the promised date per state of the order's own account."""
    delivered = earliest_per_order(orders).where(F.col("order_delivered_customer_date").isNotNull())
    cust = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    return delivered.join(cust, "customer_id", "inner").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(_late(delivered)).alias("late_orders")
    ).withColumn("late_rate", F.col("late_orders") / F.col("orders"))


def seller_late_rate(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered orders per seller and the share delivered after the promised date."""
    delivered = earliest_per_order(orders).where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", _late(orders).alias("late")
    )
    pairs = items.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct()
    return pairs.join(delivered, "order_id", "inner").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("late").alias("late_orders")
    ).withColumn("late_rate", F.col("late_orders") / F.col("orders"))


def review_score_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean review score by days of delivery delay against the promise."""
    per_order = earliest_per_order(orders).select(
        "order_id", F.datediff(F.to_date("order_delivered_customer_date"),
                               F.to_date("order_estimated_delivery_date")).alias("delay")
    )
    d = F.col("delay")
    bucket = (
        F.when(d.isNull(), "not_delivered").when(d < 0, "early").when(d == 0, "on_time")
        .when(d <= 3, "1-3").when(d <= 7, "4-7").otherwise("8+")
    )
    pairs = distinct_review_pairs(reviews).join(per_order, "order_id", "inner")
    return pairs.groupBy(bucket.alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score")
    )


def order_value_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: item cost against payments, with a match status."""
    item_rows = items.groupBy("order_id", "order_item_id").agg(
        F.min(F.col("price") + F.col("freight_value")).alias("cost")
    )
    item_totals = item_rows.groupBy("order_id").agg(F.sum("cost").cast("decimal(28,4)").alias("items_total"))
    paid = distinct_payments(payments).groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(20,2)").alias("paid_total")
    )
    both = item_totals.join(paid, "order_id", "full_outer")
    diff = (F.col("paid_total") - F.col("items_total")).cast("decimal(29,4)")
    status = (
        F.when(F.col("items_total").isNull(), "no_items").when(F.col("paid_total").isNull(), "no_payment")
        .when(F.abs(diff) <= F.lit(0.01), "match").otherwise("mismatch")
    )
    return both.select("order_id", "items_total", "paid_total", diff.alias("difference"), status.alias("status"))


def freight_share_by_category(mart_sales_performance: DataFrame) -> DataFrame:
    """Freight as a share of what buyers paid, per category."""
    agg = mart_sales_performance.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(28,4)").alias("price"),
        F.sum("freight_value").cast("decimal(28,4)").alias("freight"),
    )
    total = F.col("price").cast("double") + F.col("freight").cast("double")
    return agg.withColumn("freight_share", F.when(total != 0, F.col("freight").cast("double") / total))


def top_products_per_category(items: DataFrame, products: DataFrame, top_n: int = 3) -> DataFrame:
    """The best-selling products by revenue in each category.

    Items are reduced to one row per product first; the per-category window
    then ranks products, and Spark keeps only each task's top rows per
    category before the shuffle.
    """
    per_product = items.groupBy("product_id").agg(
        F.sum("price").cast("decimal(28,4)").alias("revenue"), F.count(F.lit(1)).alias("items")
    )
    catalogue = products.select("product_id", "product_category_name")
    ranked = per_product.join(catalogue, "product_id", "inner").withColumn(
        "rank", F.row_number().over(Window.partitionBy("product_category_name").orderBy(
            F.col("revenue").desc(), F.col("product_id")))
    )
    return ranked.where(F.col("rank") <= top_n).select(
        "product_category_name", F.col("rank").cast("int").alias("rank"), "product_id", "revenue", "items"
    )


def gmv_rollup(mart_orders: DataFrame) -> DataFrame:
    """Order count and paid value by year, quarter and month with subtotals and a grand total."""
    d = F.col("date_day")
    return mart_orders.rollup(
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("payment_value").cast("decimal(30,2)").alias("payment_total"))


def daily_orders_moving_average(mart_orders: DataFrame, days: int = 7) -> DataFrame:
    """Distinct orders per purchase day with a trailing average over ``days`` calendar days.

    The window runs over the per-day aggregate, one row per day, so it is
    bounded by the calendar rather than the data.
    """
    daily = mart_orders.groupBy("date_day").agg(F.count_distinct("order_sk").alias("orders"))
    day_no = F.datediff(F.col("date_day"), F.to_date(F.lit("1970-01-01")))
    w = Window.orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select("date_day", "orders", (F.sum("orders").over(w) / F.lit(float(days))).alias("orders_7d_avg"))


def monthly_gmv_by_category(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Merchandise value, freight and items per purchase month and category."""
    per_order = earliest_per_order(orders).select(
        "order_id", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month")
    )
    cats = products.select("product_id", "product_category_name")
    return items.join(per_order, "order_id", "inner").join(cats, "product_id", "left").groupBy(
        "month", "product_category_name"
    ).agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(28,4)").alias("gmv"),
        F.sum("freight_value").cast("decimal(28,4)").alias("freight"),
    )
