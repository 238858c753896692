"""The delivery dashboard: headline figures, monthly trend, category charts and boxes.

All reports run on the dashboard's row set: the order fact joined to every review row of
the order (see ``order_review_rows``), then filtered by date, state and category. The
fan-out is deliberate: the dashboard's rates are shares of these rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.fact import FACT_COLUMNS, ORDER_FACT_SQL, order_fact, order_review_rows, review_weights
from marketlens.operators.filters import filter_domains as _filter_domains
from marketlens.operators.filters import filter_rows
from marketlens.operators.ranks import quantiles_from_counts, value_counts
from marketlens.session import stored
from marketlens.sources.tables import read_tables


def dashboard_rows(spark: SparkSession, data_dir: str, start: dt.date | str | None = None,
                   end: dt.date | str | None = None, states: Sequence[str] = (),
                   categories: Sequence[str] = (), fact_path: str | None = None,
                   columns: Sequence[str] = FACT_COLUMNS, weighted: bool = False) -> DataFrame:
    """The filtered review-level rows every dashboard figure is computed from.

    With ``weighted`` each order comes once, and ``weight`` tells how many rows it stands for.
    A report names the ``columns`` of the order fact that it uses, so that only the
    joins behind them and behind the filters are built.
    With ``fact_path`` the order fact written by ``build_order_fact`` is read instead of
    rebuilt, and a date range prunes its month partitions.
    """
    t = read_tables(spark, data_dir)
    if fact_path is not None:
        from marketlens.plans.orders import read_fact

        fact = read_fact(spark, fact_path)
    else:
        used = {"order_id", "order_purchase_timestamp", *columns}
        used |= ({"purchase_month"} if start or end else set()) | ({"customer_state"} if states else set())
        used |= {"category_en"} if categories else set()
        fact = order_fact(t, [c for c in FACT_COLUMNS if c in used])
    rows = review_weights(fact, t.reviews) if weighted else order_review_rows(fact, t.reviews)
    return filter_rows(rows, start, end, states, categories)


def weighted_mean(value: str) -> Column:
    """Mean of ``value`` over the rows that the orders stand for; nulls don't count."""
    v = F.col(value).cast("double")
    return F.try_divide(F.sum(v * F.col("weight")), F.sum(F.when(v.isNotNull(), F.col("weight"))))


def headline_kpis(orders: DataFrame) -> DataFrame:
    """Orders, late share of rows, mean lead time and mean distance, as one row, from weighted orders."""
    return orders.agg(
        F.count("order_id").alias("orders"),
        weighted_mean("late_flag").alias("late_rate"),
        weighted_mean("lead_time_days").alias("avg_lead_time_days"),
        weighted_mean("distance_km").alias("avg_distance_km"),
    )


def dashboard_headline_kpis(spark: SparkSession, data_dir: str, start=None, end=None, states=(),
                            categories=(), fact_path=None) -> DataFrame:
    """Distinct orders, late share of rows, mean lead time and mean distance of the filtered rows."""
    return headline_kpis(dashboard_rows(spark, data_dir, start, end, states, categories, fact_path,
        columns=("late_flag", "lead_time_days", "distance_km"), weighted=True))


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """Display text of the headline figures: ``12,345``, ``8.1%``, ``12.6``; null gives ``nan``.

    ``format_number`` rounds half to even on the double's exact binary value, as Java's
    decimal formatting does; its thousands separators are removed from the one-decimal
    figures.
    """

    def one_decimal(c):
        return F.coalesce(F.regexp_replace(F.format_number(c, 1), ",", ""), F.lit("nan"))

    return kpis.select(
        F.coalesce(F.format_number(F.col("orders"), 0), F.lit("nan")).alias("orders_label"),
        F.when(F.col("late_rate").isNull(), F.lit("nan"))
        .otherwise(F.concat(one_decimal(F.col("late_rate") * 100), F.lit("%"))).alias("late_rate_label"),
        one_decimal(F.col("avg_lead_time_days")).alias("lead_time_label"),
        one_decimal(F.col("avg_distance_km")).alias("distance_label"),
    )


def dashboard_kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of the headline figures with default filters."""
    return kpi_labels(dashboard_headline_kpis(spark, data_dir))


def monthly_trend(orders: DataFrame) -> DataFrame:
    """Orders and late share of rows per purchase month, from weighted orders."""
    return orders.where(F.col("purchase_month").isNotNull()).groupBy("purchase_month").agg(
        F.count("order_id").alias("orders"), weighted_mean("late_flag").alias("late_rate"))


def dashboard_monthly_trend(spark: SparkSession, data_dir: str, start=None, end=None, states=(),
                            categories=(), fact_path=None) -> DataFrame:
    """Distinct orders and late share of rows per purchase month."""
    return monthly_trend(dashboard_rows(spark, data_dir, start, end, states, categories, fact_path,
        columns=("purchase_month", "late_flag"), weighted=True))


def approx_monthly_trend(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly trend with a HyperLogLog++ distinct-order estimate (relative s.d. ``rsd``).

    A single pass with fixed-size sketches per month instead of the exact distinct count's
    extra shuffle on (month, order).
    """
    return rows.where(F.col("purchase_month").isNotNull()).groupBy("purchase_month").agg(
        F.approx_count_distinct("order_id", rsd).alias("orders_approx"),
        F.avg(F.col("late_flag").cast("double")).alias("late_rate"),
    )


def approx_monthly_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend with a sketch-based distinct-order estimate, for very large row sets."""
    return approx_monthly_trend(dashboard_rows(spark, data_dir, columns=("purchase_month", "late_flag")))


def late_by_category(rows: DataFrame) -> DataFrame:
    """Rows, late rows and late share per non-null English category."""
    return rows.where(F.col("category_en").isNotNull()).groupBy("category_en").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("late_flag").cast("long").alias("late_orders"),
    ).withColumn("late_rate", F.col("late_orders") / F.col("n_orders"))


def top_late_categories(rows: DataFrame, k: int = 15, min_orders: int = 200) -> DataFrame:
    """The ``k`` categories with most late rows among those with at least ``min_orders`` rows."""
    return (late_by_category(rows).where(F.col("n_orders") >= min_orders)
            .orderBy(F.col("late_orders").desc(), F.col("category_en").asc()).limit(k)
            .select("category_en", "n_orders", "late_orders", "late_rate"))


def dashboard_top_late_categories(spark: SparkSession, data_dir: str, k: int = 15, min_orders: int = 200,
                                  start=None, end=None, states=(), categories=(), fact_path=None) -> DataFrame:
    """The ``k`` categories with most late rows among those with at least ``min_orders`` rows."""
    rows = dashboard_rows(spark, data_dir, start, end, states, categories, fact_path,
        columns=("category_en", "late_flag"))
    return top_late_categories(rows, k, min_orders)


def category_distance(rows: DataFrame, min_orders: int = 200) -> DataFrame:
    """Volume, late share, mean distance and mean lead time per category with enough rows."""
    return rows.where(F.col("category_en").isNotNull()).groupBy("category_en").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg(F.col("late_flag").cast("double")).alias("late_rate"),
        F.avg("distance_km").alias("avg_distance_km"),
        F.avg("lead_time_days").alias("avg_lead_time"),
    ).where(F.col("n_orders") >= min_orders)


def dashboard_category_distance(spark: SparkSession, data_dir: str, min_orders: int = 200, start=None,
                                end=None, states=(), categories=(), fact_path=None) -> DataFrame:
    """Volume, late share, mean distance and lead time per category with enough rows."""
    rows = dashboard_rows(spark, data_dir, start, end, states, categories, fact_path,
        columns=("category_en", "late_flag", "distance_km", "lead_time_days"))
    return category_distance(rows, min_orders)


BOX_MEASURES = ("lead_time_days", "freight_value")


def _measure_long(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row per (measure, late_flag, value) for non-null values."""
    stacked = rows.select(
        "late_flag",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                            for m in measures])).alias("m"),
    ).select("m.measure", "late_flag", "m.value")
    return stacked.where(F.col("value").isNotNull())


def box_stats(rows: DataFrame, measures: Sequence[str] = BOX_MEASURES) -> DataFrame:
    """Exact box-plot statistics per measure and late flag.

    Quartiles interpolate linearly between order statistics; whiskers are the most
    extreme values within 1.5 IQR of the box. Quartiles come from the distributed exact
    rank kernel, and whiskers from one more pass over the distinct values, so no group's
    values are ever held by one task.
    """
    long = _measure_long(rows, measures)
    keys = ["measure", "late_flag"]
    # Distinct values with counts: computed once, used by the quartiles and the whiskers.
    counts = stored(value_counts(long, keys, "value"), "value-counts")
    quart = quantiles_from_counts(counts, keys, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    # One row of quartiles per group.
    return counts.join(F.broadcast(quart), keys).groupBy(*keys, *quart.columns[2:]).agg(
        F.min(F.when(F.col("value") >= F.col("q1") - reach, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("q3") + reach, F.col("value"))).alias("upper_whisker"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ).select(
        "measure", F.col("late_flag").cast("int").alias("late_flag"), F.col("n").cast("long").alias("n"),
        "q1", "median", "q3", "lower_whisker", "upper_whisker", "min", "max")


def dashboard_status_boxes(spark: SparkSession, data_dir: str, start=None, end=None, states=(),
                           categories=(), fact_path=None) -> DataFrame:
    """Exact box-plot statistics of lead time and freight for on-time and late rows."""
    return box_stats(dashboard_rows(spark, data_dir, start, end, states, categories, fact_path,
        columns=("late_flag", *BOX_MEASURES)))


def approx_box_stats(rows: DataFrame, measures: Sequence[str] = BOX_MEASURES, accuracy: int = 10_000) -> DataFrame:
    """Box quartiles from ``percentile_approx`` sketches: one pass, bounded memory per group.

    With ``accuracy`` 10,000 the rank error is at most n / 10,000; n, min and max are exact.
    """
    long = _measure_long(rows, measures)
    return long.groupBy("measure", "late_flag").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ).select("measure", F.col("late_flag").cast("int").alias("late_flag"), "n",
             F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "min", "max")


def dashboard_approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box quartiles from quantile sketches, for row sets too large for exact percentiles."""
    return approx_box_stats(dashboard_rows(spark, data_dir, columns=("late_flag", *BOX_MEASURES)))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's filter menus over the order fact."""
    return _filter_domains(order_fact(
        read_tables(spark, data_dir), ("order_purchase_timestamp", "customer_state", "category_en")))


# What the dashboard reports return with default filters, in plain SQL (DuckDB dialect)
# over the raw tables; tests compare the reports with these.

DASHBOARD_ROWS_SQL = (
    "WITH fact AS (" + ORDER_FACT_SQL + "), rows AS (SELECT f.*, r.review_score FROM fact f "
    "LEFT JOIN order_reviews r ON r.order_id = f.order_id WHERE f.order_purchase_timestamp IS NOT NULL) "
)
HEADLINE_KPIS_SQL = DASHBOARD_ROWS_SQL + (
    "SELECT count(DISTINCT order_id) AS orders, avg(late_flag) AS late_rate, "
    "avg(lead_time_days) AS avg_lead_time_days, avg(distance_km) AS avg_distance_km FROM rows")
MONTHLY_TREND_SQL = DASHBOARD_ROWS_SQL + (
    "SELECT purchase_month, count(DISTINCT order_id) AS orders, avg(late_flag) AS late_rate FROM rows "
    "WHERE purchase_month IS NOT NULL GROUP BY 1")
TOP_LATE_CATEGORIES_SQL = DASHBOARD_ROWS_SQL + (
    "SELECT category_en, count(*) AS n_orders, CAST(sum(late_flag) AS BIGINT) AS late_orders, "
    "sum(late_flag) / count(*) AS late_rate FROM rows WHERE category_en IS NOT NULL GROUP BY 1 "
    "HAVING count(*) >= 200 ORDER BY late_orders DESC, category_en LIMIT 15")
CATEGORY_DISTANCE_SQL = DASHBOARD_ROWS_SQL + (
    "SELECT category_en, count(*) AS n_orders, avg(late_flag) AS late_rate, avg(distance_km) AS avg_distance_km, "
    "avg(lead_time_days) AS avg_lead_time FROM rows WHERE category_en IS NOT NULL GROUP BY 1 HAVING count(*) >= 200")
STATUS_BOXES_SQL = DASHBOARD_ROWS_SQL + """,
long AS (
  SELECT 'lead_time_days' AS measure, late_flag, lead_time_days AS v FROM rows WHERE lead_time_days IS NOT NULL
  UNION ALL
  SELECT 'freight_value', late_flag, freight_value FROM rows WHERE freight_value IS NOT NULL),
q AS (
  SELECT measure, late_flag, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3, min(v) AS min, max(v) AS max
  FROM long GROUP BY 1, 2)
SELECT q.measure, CAST(q.late_flag AS INTEGER) AS late_flag, q.n, q.q1, q.median, q.q3,
  (SELECT min(v) FROM long l WHERE l.measure = q.measure AND l.late_flag = q.late_flag
     AND v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  (SELECT max(v) FROM long l WHERE l.measure = q.measure AND l.late_flag = q.late_flag
     AND v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  q.min, q.max
FROM q
"""
KPI_LABELS_SQL = "WITH k AS (" + HEADLINE_KPIS_SQL + """)
SELECT coalesce(format('{:,}', orders), 'nan') AS orders_label,
       coalesce(printf('%.1f', late_rate * 100) || '%', 'nan') AS late_rate_label,
       coalesce(printf('%.1f', avg_lead_time_days), 'nan') AS lead_time_label,
       coalesce(printf('%.1f', avg_distance_km), 'nan') AS distance_label
FROM k
"""
