"""Order-grain building blocks as reports, and the written order fact.

These expose the per-order picks and roll-ups the larger reports are built from, so each
can be checked and reused on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.operators import fact as fact_ops
from marketlens.operators import picks, rollups
from marketlens.session import new_output_dir
from marketlens.sources.tables import read_tables

# Spark SQL types of the order fact's columns, in output order.
FACT_SCHEMA = (
    "order_id STRING, customer_id STRING, order_status STRING, order_purchase_timestamp TIMESTAMP_NTZ, "
    "order_estimated_delivery_date TIMESTAMP_NTZ, order_delivered_customer_date TIMESTAMP_NTZ, "
    "product_id STRING, seller_id STRING, price DOUBLE, freight_value DOUBLE, category_en STRING, "
    "total_payment DOUBLE, n_payments BIGINT, pay_types STRING, customer_unique_id STRING, "
    "customer_city STRING, customer_state STRING, cust_lat DOUBLE, cust_lon DOUBLE, sell_lat DOUBLE, "
    "sell_lon DOUBLE, delivered_flag INT, late_flag INT, lateness_days DOUBLE, late_days_only DOUBLE, "
    "lead_time_days DOUBLE, purchase_month STRING, purchase_quarter STRING, distance_km DOUBLE"
)


def fact_struct() -> StructType:
    """The order fact's schema as a ``StructType``."""
    return StructType.fromDDL(FACT_SCHEMA)


def write_fact(fact: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write an order fact as Parquet partitioned by ``purchase_month``.

    Rows are gathered by month in one shuffle. Adaptive execution joins small months and splits busy
    ones, so there are few files per month and no month is left to one task.
    """
    fact.hint("rebalance", "purchase_month").write.mode(mode).partitionBy("purchase_month").parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a written order fact with its fixed schema (no partition type guessing).

    A month whose orders have all moved to other months holds one row without an id, which is left out.
    """
    schema = fact_struct()
    cols = [f.name for f in schema.fields]
    return spark.read.schema(schema).parquet(path).select(*cols).where("order_id IS NOT NULL")


def build_order_fact(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the order fact, write it partitioned by purchase month and return the written table."""
    path = out_path or new_output_dir(spark, "order_fact")
    write_fact(fact_ops.order_fact(read_tables(spark, data_dir)), path)
    return read_fact(spark, path)


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product with the English name of its category."""
    t = read_tables(spark, data_dir)
    return fact_ops.translate_categories(t.products.select("product_id", "product_category_name"),
                                         t.category_names).select("product_id", "product_category_name",
                                                                  "category_en")


def top_item_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's dearest line with its product's category, weight and dimensions."""
    t = read_tables(spark, data_dir)
    return fact_ops.top_item_with_product(t.lines, t.products, t.category_names)


def first_seller_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seller of each order's first line."""
    return picks.first_seller_per_order(read_tables(spark, data_dir).lines)


def first_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of each order's first payment."""
    return picks.first_payment_type(read_tables(spark, data_dir).payments)


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: total paid, payment rows, sorted distinct types and primary type."""
    return rollups.payment_rollup(read_tables(spark, data_dir).payments)


def item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: line count, total, mean and highest price, total freight."""
    return rollups.item_rollup(read_tables(spark, data_dir).lines)


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the sum of its payments (null when unpaid)."""
    t = read_tables(spark, data_dir)
    return rollups.order_revenue(t.orders, t.payments)


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean coordinates and point count per ZIP prefix."""
    return rollups.zip_centroids(read_tables(spark, data_dir).zip_points)


def order_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer-to-seller distance per order under the top-item and first-item seller."""
    t = read_tables(spark, data_dir)
    return fact_ops.order_distance(t.orders, t.lines, t.buyers, t.merchants, t.zip_points)


def latest_review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewed order's latest review and high-score label."""
    return picks.latest_review_labels(read_tables(spark, data_dir).reviews)


def order_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order once per review row (repeats kept), or once with a null score."""
    t = read_tables(spark, data_dir)
    return t.orders.select("order_id").join(t.reviews.select("order_id", "review_score"), "order_id", "left")


def review_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each review label among reviewed orders."""
    labels = picks.latest_review_labels(read_tables(spark, data_dir).reviews)
    counts = labels.groupBy("label_high").agg(F.count(F.lit(1)).alias("n"))
    # At most two label rows, so a whole-frame window over them is trivial.
    return counts.select("label_high", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


# The order-grain reports in plain SQL (DuckDB dialect) over the raw tables; tests
# compare the reports with these.
BUILD_ORDER_FACT_SQL = fact_ops.ORDER_FACT_SQL
TRANSLATE_CATEGORIES_SQL = (
    "SELECT p.product_id, p.product_category_name, c.product_category_name_english AS category_en "
    "FROM products p LEFT JOIN category_names c ON c.product_category_name = p.product_category_name")
TOP_ITEM_PER_ORDER_SQL = (
    "SELECT t.order_id, t.order_item_id, t.product_id, t.seller_id, t.price, t.freight_value, "
    "c.product_category_name_english AS category_en, p.product_weight_g, p.product_length_cm, p.product_height_cm, "
    "p.product_width_cm FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_id "
    "ORDER BY price DESC, order_item_id) = 1) t LEFT JOIN products p ON p.product_id = t.product_id "
    "LEFT JOIN category_names c ON c.product_category_name = p.product_category_name")
FIRST_SELLER_PER_ORDER_SQL = (
    "SELECT order_id, arg_min(seller_id, order_item_id) AS seller_id FROM order_lines GROUP BY 1")
FIRST_PAYMENT_TYPE_SQL = (
    "SELECT order_id, arg_min(payment_type, payment_sequential) AS payment_type FROM order_payments GROUP BY 1")
PAYMENT_ROLLUP_SQL = (
    "SELECT order_id, sum(payment_value) AS total_payment, count(*) AS n_payments, "
    "string_agg(DISTINCT coalesce(payment_type, 'nan'), ', ' ORDER BY coalesce(payment_type, 'nan')) AS pay_types, "
    "arg_min(payment_type, payment_sequential) AS primary_payment FROM order_payments GROUP BY 1")
ITEM_ROLLUP_SQL = (
    "SELECT order_id, count(*) AS n_items, sum(price) AS total_price, sum(freight_value) AS total_freight, "
    "avg(price) AS avg_item_price, max(price) AS max_item_price FROM order_lines GROUP BY 1")
ORDER_REVENUE_SQL = (
    "SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, p.order_revenue FROM shop_orders o LEFT JOIN "
    "(SELECT order_id, sum(payment_value) AS order_revenue FROM order_payments GROUP BY 1) p USING (order_id)")
ZIP_CENTROIDS_SQL = (
    "SELECT geolocation_zip_code_prefix AS zip_prefix, count(*) AS n_points, avg(geolocation_lat) AS lat, "
    "avg(geolocation_lng) AS lon FROM zip_points GROUP BY 1")
ORDER_DISTANCE_SQL = """
WITH cent AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lon
              FROM zip_points GROUP BY 1),
picks AS (
  SELECT order_id, 'top_item' AS policy, seller_id FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY price DESC, order_item_id) = 1
  UNION ALL
  SELECT order_id, 'first', arg_min(seller_id, order_item_id) FROM order_lines GROUP BY 1),
pts AS (
  SELECT k.order_id, k.policy, k.seller_id, bc.lat AS la1, bc.lon AS lo1, sc.lat AS la2, sc.lon AS lo2
  FROM picks k JOIN shop_orders o USING (order_id)
  LEFT JOIN buyers b ON b.customer_id = o.customer_id LEFT JOIN cent bc ON bc.zip = b.customer_zip_code_prefix
  LEFT JOIN merchants m ON m.seller_id = k.seller_id LEFT JOIN cent sc ON sc.zip = m.seller_zip_code_prefix)
SELECT order_id, policy, seller_id,
  2 * 6371.0 * asin(sqrt(pow(sin(radians(la1 - la2) / 2), 2)
    + cos(radians(la2)) * cos(radians(la1)) * pow(sin(radians(lo1 - lo2) / 2), 2))) AS distance_km
FROM pts
"""
LATEST_REVIEW_LABELS_SQL = (
    "SELECT order_id, review_id, review_score, CAST(review_score >= 4 AS INTEGER) AS label_high FROM ("
    "SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "
    "review_answer_timestamp DESC NULLS FIRST, review_id DESC) = 1) WHERE review_score BETWEEN 1 AND 5")
ORDER_REVIEW_ROWS_SQL = (
    "SELECT o.order_id, r.review_score FROM shop_orders o LEFT JOIN order_reviews r ON r.order_id = o.order_id")
REVIEW_CLASS_DISTRIBUTION_SQL = (
    "SELECT label_high, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM (" + LATEST_REVIEW_LABELS_SQL +
    ") GROUP BY 1")
