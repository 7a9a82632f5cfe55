"""Where customers and sellers are: one city spelling per zip prefix, and people's addresses over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.text import plain_places


def standard_locations(customers: DataFrame, sellers: DataFrame, geolocations: DataFrame) -> DataFrame:
    """Every customer account and seller with the usual city of its zip prefix.

    That is the prefix's most frequent plain form over all geolocation rows, the
    first in byte order among equally frequent ones. A prefix without any keeps
    the plain form of each row's own city.
    """
    entities = customers.select(
        F.lit("customer").alias("entity"), F.col("customer_id").alias("entity_id"), F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.col("customer_city").alias("own_city"), F.col("customer_state").alias("state"),
    ).union(sellers.select(F.lit("seller"), "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"))
    points = geolocations.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), F.col("geolocation_city").alias("own_city")).agg(F.count("*").alias("points"))
    spellings = plain_places(entities.select("own_city").union(points.select("own_city")), "own_city")
    named = points.join(spellings, "own_city").where(F.col("plain").isNotNull()).groupBy("zip_code_prefix", "plain").agg(F.sum("points").alias("points"))
    usual = named.groupBy("zip_code_prefix").agg(F.min(F.struct(-F.col("points"), "plain")).getField("plain").alias("usual"))
    return entities.join(usual, "zip_code_prefix", "left").join(spellings, "own_city", "left").select(
        "entity", "entity_id", "zip_code_prefix", F.coalesce("usual", "plain").alias("city"), "state")


def customer_address_history(int_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Periods in which each person lived at one zip prefix, from the accounts they ordered with.

    Orders are first reduced to changes of address within a month, so even a
    person with very many orders brings few rows to the task that numbers the periods.
    """
    address = ["customer_zip_code_prefix", "customer_city", "customer_state"]
    seen = int_orders.select("customer_unique_id", "customer_id", F.col("order_purchase_timestamp").alias("valid_from"))
    seen = seen.join(customers.select("customer_id", *address), "customer_id").distinct()

    def moves(rows: DataFrame, *within) -> DataFrame:
        order = Window.partitionBy("customer_unique_id", *within).orderBy("valid_from", "customer_id")
        first = F.row_number().over(order) == 1
        moved = ~F.col("customer_zip_code_prefix").eqNullSafe(F.lag("customer_zip_code_prefix").over(order))
        return rows.withColumn("moved", first | moved).where("moved").drop("moved")

    periods = moves(moves(seen, F.date_trunc("month", "valid_from")))
    order = Window.partitionBy("customer_unique_id").orderBy("valid_from", "customer_id")
    return periods.select("customer_unique_id", F.row_number().over(order).alias("period"), *address, "valid_from", F.lead("valid_from").over(order).alias("valid_to"))
