"""The order-level fact table and the dashboard's review-level rows.

The fact is one row per order. Child tables are first reduced to order grain (top item,
payment roll-up) so every join below is at most one-to-one per order, and the order
grain is fixed before any join happens. Dimension sides that are small at run time
(category names, ZIP centroids, merchants) are broadcast by adaptive execution after
their real size is measured; larger ones fall back to a sort-merge join whose skewed
partitions adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import (
    clip,
    days_between,
    delivered_flag,
    haversine_km,
    late_flag,
    month_label,
    quarter_label,
)
from marketlens.operators.picks import top_item_per_order
from marketlens.operators.rollups import line_summary, payment_rollup, zip_centroids
from marketlens.sources.tables import MarketTables

FACT_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date",
    "order_delivered_customer_date", "product_id", "seller_id", "price", "freight_value", "category_en",
    "total_payment", "n_payments", "pay_types", "customer_unique_id", "customer_city", "customer_state",
    "cust_lat", "cust_lon", "sell_lat", "sell_lon", "delivered_flag", "late_flag", "lateness_days",
    "late_days_only", "lead_time_days", "purchase_month", "purchase_quarter", "distance_km",
)


def translate_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products with ``category_en``: the English name of an exactly equal category name, else null."""
    names = category_names.select(
        "product_category_name", F.col("product_category_name_english").alias("category_en")
    )
    return products.join(names, "product_category_name", "left")


def top_item_with_product(lines: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Each order's dearest line with its product's English category, weight and dimensions."""
    prod = translate_categories(
        products.select("product_id", "product_category_name", "product_weight_g", "product_length_cm",
                        "product_height_cm", "product_width_cm"),
        category_names,
    ).drop("product_category_name")
    top = top_item_per_order(
        lines.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    )
    return top.join(prod, "product_id", "left").select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "category_en",
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    )


def buyer_points(buyers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Buyers with the centroid of their ZIP prefix as ``cust_lat`` / ``cust_lon``."""
    c = centroids.select(F.col("zip_prefix").alias("customer_zip_code_prefix"),
                         F.col("lat").alias("cust_lat"), F.col("lon").alias("cust_lon"))
    return buyers.select("customer_id", "customer_unique_id", "customer_city", "customer_state",
                         "customer_zip_code_prefix").join(c, "customer_zip_code_prefix", "left")


def seller_points(merchants: DataFrame, centroids: DataFrame) -> DataFrame:
    """Merchants with the centroid of their ZIP prefix as ``sell_lat`` / ``sell_lon``."""
    c = centroids.select(F.col("zip_prefix").alias("seller_zip_code_prefix"),
                         F.col("lat").alias("sell_lat"), F.col("lon").alias("sell_lon"))
    return merchants.select("seller_id", "seller_zip_code_prefix").join(c, "seller_zip_code_prefix", "left")


def with_delivery_measures(df: DataFrame) -> DataFrame:
    """Add delivery flags, signed durations in days, clipped lateness and period labels."""
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    purchase = F.col("order_purchase_timestamp")
    return df.withColumns({
        "delivered_flag": delivered_flag(delivered),
        "late_flag": late_flag(delivered, estimated),
        "lateness_days": days_between(estimated, delivered),
        "lead_time_days": days_between(purchase, delivered),
        "purchase_month": month_label(purchase),
        "purchase_quarter": quarter_label(purchase),
    }).withColumn("late_days_only", clip(F.col("lateness_days"), lower=0.0))


#: Which columns of the fact each join adds.
BUYER_COLUMNS = {"customer_unique_id", "customer_city", "customer_state"}
BUYER_POINT_COLUMNS = {"cust_lat", "cust_lon", "distance_km"}
SELLER_POINT_COLUMNS = {"sell_lat", "sell_lon", "distance_km"}
TOP_ITEM_COLUMNS = {"product_id", "seller_id", "price", "freight_value"}
PAYMENT_COLUMNS = {"total_payment", "n_payments", "pay_types"}


def order_fact_from(orders: DataFrame, lines: DataFrame, products: DataFrame, category_names: DataFrame,
                    payments: DataFrame, buyers: DataFrame, merchants: DataFrame, zip_points: DataFrame,
                    columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """One row per order with the named ``columns`` of the fact.

    Only the joins behind these columns are built. The optimizer cannot drop an unused
    join on its own, because it cannot know that the joined key is unique.
    """
    wanted = set(columns)
    if unknown := wanted - set(FACT_COLUMNS):
        raise ValueError(f"not in the order fact: {sorted(unknown)}")
    # The buyer join (keyed by customer) comes first, so the order-keyed joins after it,
    # and a later join of reviews by order, share one hash partitioning by order id.
    fact = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                         "order_estimated_delivery_date", "order_delivered_customer_date")
    centroids = zip_centroids(zip_points).select("zip_prefix", "lat", "lon")
    if wanted & BUYER_POINT_COLUMNS:
        fact = fact.join(buyer_points(buyers, centroids).drop("customer_zip_code_prefix"), "customer_id", "left")
    elif wanted & BUYER_COLUMNS:
        fact = fact.join(buyers.select("customer_id", *sorted(BUYER_COLUMNS)), "customer_id", "left")
    if "category_en" in wanted:
        top = top_item_with_product(lines, products, category_names).select(
            "order_id", *sorted(TOP_ITEM_COLUMNS), "category_en")
        fact = fact.join(top, "order_id", "left")
    elif wanted & (TOP_ITEM_COLUMNS | SELLER_POINT_COLUMNS):
        top = top_item_per_order(lines.select("order_id", "order_item_id", *sorted(TOP_ITEM_COLUMNS)))
        fact = fact.join(top.select("order_id", *sorted(TOP_ITEM_COLUMNS)), "order_id", "left")
    if wanted & PAYMENT_COLUMNS:
        fact = fact.join(payment_rollup(payments).select("order_id", *sorted(PAYMENT_COLUMNS)), "order_id", "left")
    if wanted & SELLER_POINT_COLUMNS:
        fact = fact.join(seller_points(merchants, centroids).drop("seller_zip_code_prefix"), "seller_id", "left")
    if "distance_km" in wanted:
        fact = fact.withColumn("distance_km", haversine_km("sell_lon", "sell_lat", "cust_lon", "cust_lat"))
    return with_delivery_measures(fact).select(*columns)


def order_fact(t: MarketTables, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """The named columns of the order fact over the tables of one folder (lazy; nothing is computed yet)."""
    return order_fact_from(t.orders, t.lines, t.products, t.category_names, t.payments, t.buyers,
                           t.merchants, t.zip_points, columns)


def order_review_rows(fact: DataFrame, reviews: DataFrame, policy: str = "all") -> DataFrame:
    """Orders with their review scores.

    ``policy="all"`` is the dashboard's row set: each order once per review row (repeats
    included), or once with a null score. ``policy="latest"`` keeps one row per order with
    the score of its latest review.
    """
    if policy == "latest":
        from marketlens.operators.picks import latest_review

        return fact.join(latest_review(reviews).select("order_id", "review_score"), "order_id", "left")
    return fact.join(reviews.select("order_id", "review_score"), "order_id", "left")


def review_weights(fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each order once, with ``weight``: how many of ``order_review_rows`` are its own."""
    counts = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("weight"))
    return fact.join(counts, "order_id", "left").withColumn("weight", F.coalesce("weight", F.lit(1)))


def delivered_orders(fact: DataFrame, require: tuple[str, ...] = ()) -> DataFrame:
    """Orders with a delivery time and a purchase time, and non-null ``require`` columns."""
    cond = F.col("order_delivered_customer_date").isNotNull() & F.col("order_purchase_timestamp").isNotNull()
    for c in require:
        cond = cond & F.col(c).isNotNull()
    return fact.where(cond)


def order_distance(orders: DataFrame, lines: DataFrame, buyers: DataFrame, merchants: DataFrame,
                   zip_points: DataFrame) -> DataFrame:
    """Buyer-to-seller km per order under two seller choices, ``top_item`` and ``first``."""
    centroids = zip_centroids(zip_points).select("zip_prefix", "lat", "lon")
    # One pass over the lines yields both seller choices.
    summary = line_summary(lines.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                                        "freight_value"))
    picks = summary.select("order_id", F.explode(F.array(
        F.struct(F.lit("top_item").alias("policy"), F.col("top.seller_id").alias("seller_id")),
        F.struct(F.lit("first").alias("policy"), F.col("first_seller_id").alias("seller_id")))).alias("p")).select(
        "order_id", "p.policy", "p.seller_id")
    buyer = orders.select("order_id", "customer_id").join(
        buyer_points(buyers, centroids).select("customer_id", "cust_lat", "cust_lon"), "customer_id", "left")
    out = (picks.join(buyer, "order_id", "left")
           .join(seller_points(merchants, centroids).select("seller_id", "sell_lat", "sell_lon"), "seller_id", "left"))
    return out.select("order_id", "policy", "seller_id",
                      haversine_km("sell_lon", "sell_lat", "cust_lon", "cust_lat").alias("distance_km"))


# The order fact in plain SQL (DuckDB dialect) over the raw tables, stating what
# ``order_fact`` returns; tests compare the two.
ORDER_FACT_SQL = """
WITH top AS (
  SELECT * FROM (
    SELECT l.*, row_number() OVER (PARTITION BY order_id ORDER BY price DESC, order_item_id) AS rn
    FROM order_lines l) WHERE rn = 1),
cent AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lon
  FROM zip_points GROUP BY 1),
pay AS (
  SELECT order_id, sum(payment_value) AS total_payment, count(*) AS n_payments,
         string_agg(DISTINCT coalesce(payment_type, 'nan'), ', ' ORDER BY coalesce(payment_type, 'nan')) AS pay_types
  FROM order_payments GROUP BY 1),
base AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_estimated_delivery_date,
         o.order_delivered_customer_date, t.product_id, t.seller_id, t.price, t.freight_value,
         c.product_category_name_english AS category_en, p.total_payment, p.n_payments, p.pay_types,
         b.customer_unique_id, b.customer_city, b.customer_state,
         bc.lat AS cust_lat, bc.lon AS cust_lon, sc.lat AS sell_lat, sc.lon AS sell_lon
  FROM shop_orders o
  LEFT JOIN top t ON t.order_id = o.order_id
  LEFT JOIN products pr ON pr.product_id = t.product_id
  LEFT JOIN category_names c ON c.product_category_name = pr.product_category_name
  LEFT JOIN pay p ON p.order_id = o.order_id
  LEFT JOIN buyers b ON b.customer_id = o.customer_id
  LEFT JOIN cent bc ON bc.zip = b.customer_zip_code_prefix
  LEFT JOIN merchants m ON m.seller_id = t.seller_id
  LEFT JOIN cent sc ON sc.zip = m.seller_zip_code_prefix)
SELECT *,
  CAST(order_delivered_customer_date IS NOT NULL AS INTEGER) AS delivered_flag,
  CAST(coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS INTEGER) AS late_flag,
  (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0 AS lateness_days,
  CASE WHEN order_delivered_customer_date > order_estimated_delivery_date
       THEN (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0
       WHEN order_delivered_customer_date IS NOT NULL THEN 0.0 END AS late_days_only,
  (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS lead_time_days,
  strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
  strftime(order_purchase_timestamp, '%Y') || 'Q' || CAST(quarter(order_purchase_timestamp) AS VARCHAR)
    AS purchase_quarter,
  2 * 6371.0 * asin(sqrt(
    pow(sin(radians(cust_lat - sell_lat) / 2), 2)
    + cos(radians(sell_lat)) * cos(radians(cust_lat)) * pow(sin(radians(cust_lon - sell_lon) / 2), 2)))
    AS distance_km
FROM base
"""
