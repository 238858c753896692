"""Merchants: late rates and weekly scorecards.

Merchants grow with the marketplace, so totals over all of them come from scalar subqueries
and not from a window that would gather them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import late_flag
from marketlens.operators.picks import latest_review_labels
from marketlens.operators.significance import bonferroni, direction, rate_vs_pooled
from marketlens.plans.delivery import DELIVERED_SQL, delivered
from marketlens.sources.tables import read_tables


def seller_late_rate(spark: SparkSession, data_dir: str, min_orders: int = 50) -> DataFrame:
    """Merchants with enough delivered orders, each tested against their pooled late rate, Bonferroni-adjusted.

    An order belongs to the merchant of its dearest line.
    """
    per_seller = delivered(spark, data_dir, ("seller_id", "late_flag")).where("seller_id is not null").groupBy(
        "seller_id").agg(F.count("*").alias("n_orders"), F.sum("late_flag").cast("long").alias("late_orders"))
    kept = per_seller.where(F.col("n_orders") >= min_orders)
    pooled = kept.select(F.sum("late_orders") / F.sum("n_orders")).scalar()
    tests = rate_vs_pooled(kept, [], "n_orders", "late_orders", pooled=pooled)
    tests = bonferroni(tests, [], n_tests=kept.select(F.count("*")).scalar())
    return tests.select(
        "seller_id", "n_orders", "late_orders", "late_rate", "p_overall", "z", "p_value", "p_adj", "significant",
        direction(F.col("significant"), F.col("late_rate"), F.col("p_overall")).alias("direction"))


def weekly_scorecards(orders: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders, sales, lateness and review score per merchant and week of purchase, weeks starting on Monday.

    An order with lines of several merchants counts for each of them.
    """
    own = lines.where("seller_id is not null").groupBy("order_id", "seller_id").agg(
        F.sum("price").alias("sales"), F.min("shipping_limit_date").alias("hand_over_by"))
    scores = latest_review_labels(reviews).select("order_id", "review_score")
    late = late_flag("order_delivered_customer_date", "order_estimated_delivery_date")
    rows = orders.where("order_purchase_timestamp is not null").join(own, "order_id").join(scores, "order_id", "left")
    cards = rows.groupBy("seller_id", F.date_trunc("week", "order_purchase_timestamp").cast("date").alias("week_start"))
    return cards.agg(
        F.count("*").alias("n_orders"),
        F.sum("sales").alias("sales"),
        F.count("order_delivered_customer_date").alias("delivered_orders"),
        F.sum(late).cast("long").alias("late_orders"),
        F.try_divide(F.sum(late), F.count("order_delivered_customer_date")).alias("late_rate"),
        F.count_if(F.col("order_delivered_carrier_date") > F.col("hand_over_by")).alias("late_handovers"),
        F.avg("review_score").alias("avg_review_score"))


def seller_weekly_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly scorecard per merchant, for coaching merchants."""
    t = read_tables(spark, data_dir)
    return weekly_scorecards(t.orders, t.lines, t.reviews)


# The reports in plain SQL (DuckDB dialect) over the raw tables; tests compare the two.
SELLER_COUNTS_SQL = DELIVERED_SQL + (
    "SELECT seller_id, count(*) AS n_orders, CAST(sum(late_flag) AS BIGINT) AS late_orders, "
    "sum(late_flag) / count(*) AS late_rate FROM d WHERE seller_id IS NOT NULL GROUP BY 1")
SELLER_WEEKLY_SCORECARDS_SQL = """
WITH own AS (SELECT order_id, seller_id, sum(price) AS sales, min(shipping_limit_date) AS due FROM order_lines
             WHERE seller_id IS NOT NULL GROUP BY 1, 2),
score AS (SELECT order_id, review_score FROM (SELECT * FROM order_reviews QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS FIRST, review_id DESC) = 1)
          WHERE review_score BETWEEN 1 AND 5)
SELECT seller_id, CAST(date_trunc('week', order_purchase_timestamp) AS DATE) AS week_start, count(*) AS n_orders,
       sum(sales) AS sales, count(order_delivered_customer_date) AS delivered_orders,
       count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       late_orders / nullif(delivered_orders, 0) AS late_rate,
       count(*) FILTER (order_delivered_carrier_date > due) AS late_handovers, avg(review_score) AS avg_review_score
FROM shop_orders JOIN own USING (order_id) LEFT JOIN score USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
"""
