"""Delivery analysis over delivered orders: category summaries and significance tests.

The row set is the order fact (one row per order, no review fan-out) restricted to
orders with a delivery and a purchase time. Rates here are shares of delivered orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.tails import normal_two_sided_p
from marketlens.operators.fact import ORDER_FACT_SQL, delivered_orders, order_fact
from marketlens.operators.picks import first_payment_type
from marketlens.operators.ranks import rank_sum_stats
from marketlens.operators.significance import (
    bonferroni,
    chi2_two_columns,
    direction,
    rate_vs_pooled,
    two_proportion_z,
)
from marketlens.sources.tables import read_tables


def delivered(spark: SparkSession, data_dir: str, columns: Sequence[str] = ("category_en", "late_flag")) -> DataFrame:
    """The named order-fact columns of delivered orders (delivery and purchase times present)."""
    needed = ("order_delivered_customer_date", "order_purchase_timestamp")
    fact = order_fact(read_tables(spark, data_dir), tuple(dict.fromkeys((*needed, *columns))))
    return delivered_orders(fact)


def category_summary(d: DataFrame) -> DataFrame:
    """Volume, late count and rate, mean positive lateness, lead time, payments and freight per category."""
    return d.where(F.col("category_en").isNotNull()).groupBy("category_en").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("late_flag").cast("long").alias("late_orders"),
        F.avg(F.when(F.col("late_days_only") > 0, F.col("late_days_only"))).alias("avg_lateness_lateonly"),
        F.avg("lead_time_days").alias("avg_purchase_to_delivered"),
        F.coalesce(F.sum("total_payment"), F.lit(0.0)).alias("total_payment"),
        F.avg("freight_value").alias("avg_freight"),
    ).select("category_en", "n_orders", "late_orders", (F.col("late_orders") / F.col("n_orders")).alias("late_rate"),
             "avg_lateness_lateonly", "avg_purchase_to_delivered", "total_payment", "avg_freight")


def category_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery performance per category over delivered orders."""
    return category_summary(delivered(spark, data_dir, (
        "category_en", "late_flag", "late_days_only", "lead_time_days", "total_payment", "freight_value")))


def top_late_categories(d: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` categories with most late orders (ties: more orders, then name), ranked 1..k."""
    cats = d.where(F.col("category_en").isNotNull()).groupBy("category_en").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("late_flag").cast("long").alias("late_orders"))
    order = [F.col("late_orders").desc(), F.col("n_orders").desc(), F.col("category_en").asc()]
    top = cats.orderBy(*order).limit(k)
    # At most k rows remain, so ranking them in one window is trivial.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def late_contingency(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Late and on-time counts of the twelve categories with most late orders, ranked."""
    top = top_late_categories(delivered(spark, data_dir), k)
    return top.select("rank", "category_en", F.col("late_orders").alias("late"),
                      (F.col("n_orders") - F.col("late_orders")).alias("on_time"))


def category_late_chi2(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Chi-square test of equal late rates across the top-k late categories."""
    top = top_late_categories(delivered(spark, data_dir), k).withColumn(
        "on_time", F.col("n_orders") - F.col("late_orders"))
    res = chi2_two_columns(top, [], "late_orders", "on_time")
    return res.select(F.col("n_rows").alias("n_categories"), "chi2", "dof", "p_value")


def category_posthoc(d: DataFrame, k: int = 12) -> DataFrame:
    """Each top-k category against the pooled late rate, Bonferroni-adjusted, highest rate first."""
    top = top_late_categories(d, k)
    tests = rate_vs_pooled(top, [], "n_orders", "late_orders")
    tests = bonferroni(tests, [])
    return tests.select(
        "category_en", "n_orders", "late_orders", "late_rate", "p_overall", "z", "p_value", "p_adj", "significant",
        direction(F.col("significant"), F.col("late_rate"), F.col("p_overall")).alias("direction"),
        "ci_lower", "ci_upper")


def category_posthoc_tests(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Each of the top late categories against their pooled rate, Bonferroni-adjusted."""
    return category_posthoc(delivered(spark, data_dir), k)


def worst_best_category_ztest(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Two-proportion z-test of the highest against the lowest late rate among the top-k."""
    top = top_late_categories(delivered(spark, data_dir), k).withColumn(
        "rate", F.col("late_orders") / F.col("n_orders"))
    cols = F.struct("category_en", "late_orders", "n_orders", "rate")
    # At most k rows: ranking them in whole-frame windows is trivial.
    worst_first = Window.orderBy(F.col("rate").desc(), F.col("n_orders").desc(), F.col("category_en").asc())
    best_first = Window.orderBy(F.col("rate").asc(), F.col("n_orders").desc(), F.col("category_en").asc())
    ranked = top.withColumns({"_rw": F.row_number().over(worst_first), "_rb": F.row_number().over(best_first)})
    picked = ranked.agg(
        F.count(F.lit(1)).alias("n_cat"),
        F.max(F.when(F.col("_rw") == 1, cols)).alias("w"),
        F.max(F.when(F.col("_rb") == 1, cols)).alias("b"),
    ).where(F.col("n_cat") >= 2)
    z, p = two_proportion_z(F.col("w.late_orders"), F.col("w.n_orders"), F.col("b.late_orders"), F.col("b.n_orders"))
    return picked.select(F.col("w.category_en").alias("worst_category"), F.col("w.rate").alias("worst_rate"),
                         F.col("b.category_en").alias("best_category"), F.col("b.rate").alias("best_rate"),
                         z.alias("z"), p.alias("p_value"))


def mann_whitney(df: DataFrame, value_col: str, label_col: str) -> DataFrame:
    """Two-sided Mann-Whitney U test of label-0 against label-1 values.

    Normal approximation with tie and continuity corrections; U belongs to label 0.
    """
    s = rank_sum_stats(df, value_col, label_col)
    n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
    n = n0 + n1
    sigma = F.sqrt(n0 * n1 / 12.0 * (n + 1 - F.try_divide(F.col("tie_term"), n * (n - 1))))
    z = F.try_divide(F.abs(F.col("u0") - n0 * n1 / 2.0) - 0.5, sigma)
    p = F.when(z.isNull(), F.lit(None).cast("double")).when(z <= 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), normal_two_sided_p(z)))
    return s.select(F.col("n0").alias("n_on_time"), F.col("n1").alias("n_late"), F.col("u0").alias("u"),
                    z.alias("z"), p.alias("p_value"))


def lead_time_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney U test of lead times of on-time against late delivered orders."""
    return mann_whitney(delivered(spark, data_dir, ("lead_time_days", "late_flag")), "lead_time_days", "late_flag")


def payment_crosstab(d: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered orders by first payment type and late flag; missing combinations are 0."""
    first = first_payment_type(payments)
    return d.select("order_id", "late_flag").join(first, "order_id", "inner").groupBy("payment_type").agg(
        F.sum(1 - F.col("late_flag")).cast("long").alias("on_time"),
        F.sum("late_flag").cast("long").alias("late"))


def payment_late_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders by first payment type and late flag."""
    d = delivered(spark, data_dir, ("order_id", "late_flag"))
    return payment_crosstab(d, read_tables(spark, data_dir).payments)


def payment_type_late_chi2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence of first payment type and lateness."""
    res = chi2_two_columns(payment_late_crosstab(spark, data_dir), [], "on_time", "late")
    return res.select(F.col("n_rows").alias("n_types"), "chi2", "dof", "p_value")


def late_waterfall(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Top-k late categories as waterfall bars with starting offsets, then the overall total."""
    d = delivered(spark, data_dir)
    top = top_late_categories(d, k)
    before = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    bars = top.select(F.col("rank").alias("position"), F.col("category_en").alias("label"), "late_orders",
                      F.coalesce(F.sum("late_orders").over(before), F.lit(0)).cast("long").alias("offset"))
    total = d.agg(F.lit(k + 1).cast("int").alias("position"), F.lit("Total").alias("label"),
                  F.coalesce(F.sum("late_flag"), F.lit(0)).cast("long").alias("late_orders"),
                  F.lit(0).cast("long").alias("offset"))
    return bars.unionByName(total)


# The exact reports in plain SQL (DuckDB dialect) over the raw tables; tests compare
# the reports with these.

DELIVERED_SQL = (
    "WITH fact AS (" + ORDER_FACT_SQL + "), d AS (SELECT * FROM fact WHERE order_delivered_customer_date IS NOT NULL "
    "AND order_purchase_timestamp IS NOT NULL) "
)
CATEGORY_DELIVERY_SUMMARY_SQL = DELIVERED_SQL + (
    "SELECT category_en, count(*) AS n_orders, CAST(sum(late_flag) AS BIGINT) AS late_orders, "
    "sum(late_flag) / count(*) AS late_rate, avg(CASE WHEN late_days_only > 0 THEN late_days_only END) "
    "AS avg_lateness_lateonly, avg(lead_time_days) AS avg_purchase_to_delivered, "
    "coalesce(sum(total_payment), 0) AS total_payment, avg(freight_value) AS avg_freight "
    "FROM d WHERE category_en IS NOT NULL GROUP BY 1")
TOP_LATE_SQL = DELIVERED_SQL + (
    ", cats AS (SELECT category_en, count(*) AS n_orders, CAST(sum(late_flag) AS BIGINT) AS late_orders FROM d "
    "WHERE category_en IS NOT NULL GROUP BY 1), top AS (SELECT *, CAST(row_number() OVER (ORDER BY late_orders DESC, "
    "n_orders DESC, category_en) AS INTEGER) AS rank FROM cats QUALIFY rank <= 12) ")
LATE_CONTINGENCY_SQL = TOP_LATE_SQL + (
    "SELECT rank, category_en, late_orders AS late, n_orders - late_orders AS on_time FROM top")
LATE_WATERFALL_SQL = TOP_LATE_SQL + (
    "SELECT rank AS position, category_en AS label, late_orders, CAST(coalesce(sum(late_orders) OVER (ORDER BY rank "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS offset FROM top "
    "UNION ALL SELECT 13, 'Total', CAST(coalesce(sum(late_flag), 0) AS BIGINT), 0 FROM d")
PAYMENT_LATE_CROSSTAB_SQL = DELIVERED_SQL + (
    ", firstpay AS (SELECT order_id, arg_min(payment_type, payment_sequential) AS payment_type FROM order_payments "
    "GROUP BY 1) SELECT payment_type, CAST(sum(1 - late_flag) AS BIGINT) AS on_time, "
    "CAST(sum(late_flag) AS BIGINT) AS late FROM d JOIN firstpay USING (order_id) GROUP BY 1")
