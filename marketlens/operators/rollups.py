"""Order-grain and ZIP-grain roll-ups of the child tables.

Each is a plain group-by, so Spark aggregates partially in every map task before the
shuffle; a key that holds many rows costs one partial row per task, not one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def payment_rollup(payments: DataFrame, sep: str = ", ") -> DataFrame:
    """Per order: total paid, number of payment rows, sorted distinct types as text, primary type.

    Repeated payment rows each count in the total and the row count. A null type is
    written ``nan`` in the type text. The primary type is the type of the lowest
    ``payment_sequential``.
    """
    type_text = F.coalesce(F.col("payment_type"), F.lit("nan"))
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment"),
        F.count(F.lit(1)).alias("n_payments"),
        F.array_join(F.sort_array(F.collect_set(type_text)), sep).alias("pay_types"),
        F.min_by("payment_type", F.struct(F.col("payment_sequential"), F.col("payment_type"))).alias(
            "primary_payment"
        ),
    )


def item_rollup(lines: DataFrame) -> DataFrame:
    """Per order: item count, total price, total freight, mean and highest price."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
        F.avg("price").alias("avg_item_price"),
        F.max("price").alias("max_item_price"),
    )


def zip_centroids(zip_points: DataFrame, complete_only: bool = False) -> DataFrame:
    """Mean latitude and longitude per ZIP prefix, with the number of points.

    With ``complete_only`` only points that have both coordinates are used (the map's
    variant); otherwise each mean skips its own nulls.
    """
    pts = zip_points
    if complete_only:
        pts = pts.where(F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull())
    return pts.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_prefix")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lon"),
    )


def order_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order with the sum of its payments; null when it has none."""
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("order_revenue"))
    return orders.select("order_id", "customer_id", "order_purchase_timestamp").join(paid, "order_id", "left")


def line_summary(lines: DataFrame) -> DataFrame:
    """Per order in one pass over the lines: the item roll-up, the dearest line (ties to the
    lowest ``order_item_id``) and the seller of the first line.

    One group-by replaces three separate shuffles of the line table.
    """
    top = F.struct("order_item_id", "product_id", "seller_id", "price", "freight_value")
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
        F.avg("price").alias("avg_item_price"),
        F.max("price").alias("max_item_price"),
        F.max_by(top, F.struct(F.col("price"), -F.col("order_item_id"))).alias("top"),
        F.min_by("seller_id", F.struct(F.col("order_item_id"), F.col("seller_id"))).alias("first_seller_id"),
    )
