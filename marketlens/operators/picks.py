"""One row per order picked from its lines, payments or reviews.

Every pick has a total order (a key tie-break), so the result does not depend on file
order or partitioning. ``row_number() == 1`` over an order-keyed window is planned as a
``WindowGroupLimit``: each map task keeps only its best row per order before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _first_by(df: DataFrame, key: str, *order) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_item_per_order(lines: DataFrame) -> DataFrame:
    """The dearest line of each order; a price tie goes to the lowest ``order_item_id``."""
    return _first_by(lines, "order_id", F.col("price").desc_nulls_last(), F.col("order_item_id").asc())


def first_seller_per_order(lines: DataFrame) -> DataFrame:
    """The seller of each order's lowest ``order_item_id``."""
    picked = _first_by(lines.select("order_id", "order_item_id", "seller_id"), "order_id",
                       F.col("order_item_id").asc_nulls_last(), F.col("seller_id").asc())
    return picked.select("order_id", "seller_id")


def first_payment_type(payments: DataFrame) -> DataFrame:
    """The type of each order's lowest ``payment_sequential`` (identical repeated rows agree)."""
    agg = payments.groupBy("order_id").agg(
        F.min_by("payment_type", F.struct(F.col("payment_sequential"), F.col("payment_type"))).alias("payment_type")
    )
    return agg


def latest_review(reviews: DataFrame) -> DataFrame:
    """Each order's latest review by answer time.

    A null answer time counts as later than any time and so wins; among equal times the
    greater ``review_id`` wins. Repeated identical rows pick the same review.
    """
    return _first_by(
        reviews.select("order_id", "review_id", "review_score", "review_answer_timestamp"),
        "order_id",
        F.col("review_answer_timestamp").desc_nulls_first(),
        F.col("review_id").desc(),
        F.col("review_score").desc(),
    )


def latest_review_labels(reviews: DataFrame) -> DataFrame:
    """The latest review per order with ``label_high`` = score of 4 or 5.

    Orders whose latest review has a score outside 1-5 are dropped.
    """
    latest = latest_review(reviews)
    return latest.where(F.col("review_score").between(1, 5)).select(
        "order_id", "review_id", "review_score", (F.col("review_score") >= 4).cast("int").alias("label_high")
    )
