"""The nine marketplace tables: fixed schemas and a lazy reader.

Each table is stored as ``<data_dir>/<name>.parquet``. Reading is lazy: a report that
touches three tables opens three scans, and Catalyst prunes their columns and pushes
their filters into the Parquet reader.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Column names and Spark SQL types of every table, in stored order.
TABLE_SCHEMAS: dict[str, str] = {
    "shop_orders": (
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp TIMESTAMP_NTZ, order_approved_at TIMESTAMP_NTZ, "
        "order_delivered_carrier_date TIMESTAMP_NTZ, order_delivered_customer_date TIMESTAMP_NTZ, "
        "order_estimated_delivery_date TIMESTAMP_NTZ"
    ),
    "order_lines": (
        "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, "
        "shipping_limit_date TIMESTAMP_NTZ, price DOUBLE, freight_value DOUBLE"
    ),
    "order_payments": (
        "order_id STRING, payment_sequential INT, payment_type STRING, "
        "payment_installments INT, payment_value DOUBLE"
    ),
    "order_reviews": (
        "review_id STRING, order_id STRING, review_score INT, review_comment_title STRING, "
        "review_comment_message STRING, review_creation_date TIMESTAMP_NTZ, "
        "review_answer_timestamp TIMESTAMP_NTZ"
    ),
    "products": (
        "product_id STRING, product_category_name STRING, product_name_length INT, "
        "product_description_length INT, product_photos_qty INT, product_weight_g DOUBLE, "
        "product_length_cm DOUBLE, product_height_cm DOUBLE, product_width_cm DOUBLE"
    ),
    "buyers": (
        "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix INT, "
        "customer_city STRING, customer_state STRING"
    ),
    "merchants": "seller_id STRING, seller_zip_code_prefix INT, seller_city STRING, seller_state STRING",
    "zip_points": (
        "geolocation_zip_code_prefix INT, geolocation_lat DOUBLE, geolocation_lng DOUBLE, "
        "geolocation_city STRING, geolocation_state STRING"
    ),
    "category_names": "product_category_name STRING, product_category_name_english STRING",
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class MarketTables:
    """Lazily opened marketplace tables of one folder.

    Attribute names follow the roles the tables play in the reports: ``orders``,
    ``lines``, ``payments``, ``reviews``, ``products``, ``buyers``, ``merchants``,
    ``zip_points`` and ``category_names``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Open one table with its fixed schema: columns are matched by name and no file
        footer has to be read to plan the query."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(self.data_dir, name))

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def buyers(self) -> DataFrame:
        return self.table("buyers")

    @cached_property
    def merchants(self) -> DataFrame:
        return self.table("merchants")

    @cached_property
    def zip_points(self) -> DataFrame:
        return self.table("zip_points")

    @cached_property
    def category_names(self) -> DataFrame:
        return self.table("category_names")

    def by_name(self, name: str) -> DataFrame:
        return {
            "shop_orders": lambda: self.orders,
            "order_lines": lambda: self.lines,
            "order_payments": lambda: self.payments,
            "order_reviews": lambda: self.reviews,
            "products": lambda: self.products,
            "buyers": lambda: self.buyers,
            "merchants": lambda: self.merchants,
            "zip_points": lambda: self.zip_points,
            "category_names": lambda: self.category_names,
        }[name]()


def read_tables(spark: SparkSession, data_dir: str) -> MarketTables:
    """Open the marketplace tables stored under ``data_dir``."""
    return MarketTables(spark, data_dir)
