"""The warehouse's model graph, built lazily from the nine raw tables.

Each attribute is one model as a DataFrame; reading it composes the upstream
models into a single Catalyst plan, so filters and column pruning reach the
raw scans. Nothing is computed until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martlake.functions.calendar import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START
from martlake.operators import dimensions, facts, intermediate, marts, reports, staging
from martlake.sources.landed import read_raw_tables

STAGING_MODELS = (
    "stg_orders", "stg_customers", "stg_order_items", "stg_order_payments", "stg_products", "stg_reviews",
    "stg_sellers", "stg_geolocations", "stg_product_category",
)
INTERMEDIATE_MODELS = ("int_orders", "int_orders_metrics")
# The published marts, in dependency order.
MART_MODELS = (
    "dim_customers", "dim_date", "dim_products", "dim_sellers", "dim_reviews", "dim_geolocations",
    "fct_orders", "fct_order_items", "fct_order_payments", "mart_orders", "mart_sales_performance",
    "rpt_cancel_rate", "rpt_delivery_by_state", "rpt_order_status",
)


class Warehouse:
    """Lazy model graph over raw tables given as DataFrames keyed by raw table name."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], calendar_start: str = DEFAULT_CALENDAR_START,
                 calendar_end: str = DEFAULT_CALENDAR_END, min_month_orders: int = reports.DEFAULT_MIN_MONTH_ORDERS):
        self.spark = spark
        self.raw = raw
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.min_month_orders = min_month_orders
        self._overrides: dict[str, DataFrame] = {}

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, **kwargs) -> "Warehouse":
        """Warehouse over raw tables landed as ``<data_dir>/<table>.parquet``."""
        return cls(spark, read_raw_tables(spark, data_dir), **kwargs)

    def model(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return getattr(self, name)

    def use_published(self, name: str, df: DataFrame) -> None:
        """Read a model from its published table from now on, so downstream models do not recompute it."""
        self._overrides[name] = df

    # Staging
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw["shop_orders"])

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw["shop_customers"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw["order_items"])

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.raw["order_payments"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw["products"])

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw["order_reviews"])

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw["sellers"])

    @cached_property
    def stg_geolocations(self) -> DataFrame:
        return staging.stg_geolocations(self.raw["geolocation"])

    @cached_property
    def stg_product_category(self) -> DataFrame:
        return staging.stg_product_category(self.raw["category_translation"])

    # Intermediate
    @cached_property
    def int_orders(self) -> DataFrame:
        return intermediate.int_orders(self.model("stg_orders"), self.model("stg_customers"))

    @cached_property
    def int_orders_metrics(self) -> DataFrame:
        return intermediate.int_orders_metrics(self.model("stg_orders"))

    # Dimensions
    @cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.dim_customers(self.model("stg_customers"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(self.model("stg_products"), self.model("stg_product_category"))

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return dimensions.dim_sellers(self.model("stg_sellers"))

    @cached_property
    def dim_reviews(self) -> DataFrame:
        return dimensions.dim_reviews(self.model("stg_reviews"))

    @cached_property
    def dim_geolocations(self) -> DataFrame:
        return dimensions.dim_geolocations(self.model("stg_geolocations"))

    # Facts
    @cached_property
    def fct_orders(self) -> DataFrame:
        return facts.fct_orders(self.model("int_orders"), self.model("int_orders_metrics"),
                                self.model("stg_order_payments"), self.calendar_start, self.calendar_end)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return facts.fct_order_items(self.model("stg_order_items"), self.model("int_orders"),
                                     self.model("int_orders_metrics"), self.model("dim_products"),
                                     self.model("dim_sellers"), self.calendar_start, self.calendar_end)

    @cached_property
    def fct_order_payments(self) -> DataFrame:
        return facts.fct_order_payments(self.model("stg_order_payments"), self.model("int_orders"))

    # Marts
    @cached_property
    def mart_orders(self) -> DataFrame:
        return marts.mart_orders(self.model("fct_orders"), self.model("dim_customers"), self.model("dim_date"))

    @cached_property
    def mart_sales_performance(self) -> DataFrame:
        return marts.mart_sales_performance(self.model("fct_order_items"), self.model("dim_products"))

    # Reports
    @cached_property
    def rpt_cancel_rate(self) -> DataFrame:
        return reports.rpt_cancel_rate(self.model("mart_orders"), self.min_month_orders)

    @cached_property
    def rpt_delivery_by_state(self) -> DataFrame:
        return reports.rpt_delivery_by_state(self.model("mart_orders"))

    @cached_property
    def rpt_order_status(self) -> DataFrame:
        return reports.rpt_order_status(self.model("mart_orders"))
