"""What makes deliveries late, and how much more time to promise.

All reports run on delivered orders, one row per order (see ``delivery.delivered``).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.fact import translate_categories
from marketlens.operators.ranks import exact_quantiles
from marketlens.plans.delivery import DELIVERED_SQL, TOP_LATE_SQL, delivered, top_late_categories
from marketlens.sources.tables import read_tables


def category_late_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate per category and purchase month, to see whether a category's lateness is seasonal."""
    d = delivered(spark, data_dir, ("category_en", "purchase_month", "late_flag"))
    counts = d.where("category_en is not null").groupBy("category_en", "purchase_month").agg(
        F.count("*").alias("n_orders"), F.sum("late_flag").cast("long").alias("late_orders"))
    return counts.withColumn("late_rate", F.col("late_orders") / F.col("n_orders"))


def last_shipped_category(lines: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """``order_id, alt_category``: the category of each order's line with the latest shipping limit."""
    order = (F.col("shipping_limit_date").desc_nulls_last(), F.col("price").desc_nulls_last(), F.col("order_item_id"))
    last = lines.select("order_id", "product_id", "shipping_limit_date", "price", "order_item_id").withColumn(
        "place", F.row_number().over(Window.partitionBy("order_id").orderBy(*order))).where("place = 1")
    names = translate_categories(products.select("product_id", "product_category_name"), category_names)
    return last.join(names, "product_id").select("order_id", F.col("category_en").alias("alt_category"))


def category_robustness(d: DataFrame, alt: DataFrame) -> DataFrame:
    """Late rates per category beside those expected from its customers' regions and under another category rule.

    One pass counts orders by both categories and region; everything else is computed from these few counts.
    """
    cells = d.join(alt, "order_id", "left").groupBy("category_en", "alt_category", "customer_state").agg(
        F.count("*").alias("n"), F.sum("late_flag").alias("late"))
    region = Window.partitionBy("customer_state")
    cells = cells.withColumn("expected", F.col("n") * F.sum("late").over(region) / F.sum("n").over(region))
    none = F.lit(0).cast("long")
    both = cells.select(F.explode(F.array(
        F.struct(F.col("category_en"), F.col("n"), F.col("late"), F.col("expected"), none.alias("alt_n"),
                 none.alias("alt_late")),
        F.struct(F.col("alt_category").alias("category_en"), none.alias("n"), none.alias("late"),
                 F.lit(0.0).alias("expected"), F.col("n").alias("alt_n"), F.col("late").alias("alt_late")),
    )).alias("c")).select("c.*")
    sums = both.where("category_en is not null").groupBy("category_en").agg(
        *[F.sum(c).alias(c) for c in ("n", "late", "expected", "alt_n", "alt_late")])
    return sums.select(
        "category_en", F.col("n").alias("n_orders"), F.col("late").alias("late_orders"),
        F.try_divide("late", "n").alias("late_rate"), F.col("expected").alias("expected_late"),
        F.try_divide("late", "expected").alias("region_ratio"), F.col("alt_n").alias("alt_n_orders"),
        F.col("alt_late").alias("alt_late_orders"), F.try_divide("alt_late", "alt_n").alias("alt_late_rate"))


def category_late_rate_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do category late rates hold up with regions evened out, and with the category of the last-shipped item?"""
    t = read_tables(spark, data_dir)
    d = delivered(spark, data_dir, ("order_id", "category_en", "customer_state", "late_flag"))
    return category_robustness(d, last_shipped_category(t.lines, t.products, t.category_names))


def promise_padding(d: DataFrame, n_categories: int = 5, keep_percent: int = 80) -> DataFrame:
    """Whole days to add to the promised date so that at most ``keep_percent`` of the late orders stay late.

    For the categories with most late orders, by freight above or up to the category's median.
    """
    worst = top_late_categories(d, n_categories).select("category_en")
    chosen = d.join(F.broadcast(worst), "category_en")
    freight = chosen.where("freight_value is not null")
    medians = exact_quantiles(freight, ["category_en"], "freight_value", [0.5], ["median"]).select("category_en", "median")
    band = F.when(F.col("freight_value") > F.col("median"), "high").otherwise("low")
    # An order is on time once this many days are added.
    days = F.when(F.col("late_flag") == 1, F.ceil("lateness_days")).otherwise(0)
    counts = chosen.join(F.broadcast(medians), "category_en", "left").groupBy(
        "category_en", band.alias("freight_band"), days.alias("days")).agg(F.count("*").alias("n"))
    group = Window.partitionBy("category_en", "freight_band")
    longer = group.orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumns({
        "late": F.sum(F.when(F.col("days") > 0, F.col("n")).otherwise(0)).over(group),
        "still_late": F.coalesce(F.sum("n").over(longer), F.lit(0))})
    enough = 100 * F.col("still_late") <= keep_percent * F.col("late")
    out = counts.groupBy("category_en", "freight_band").agg(
        F.sum("n").alias("n_orders"), F.max("late").alias("late_orders"),
        F.min(F.when(enough, F.col("days"))).cast("int").alias("padding_days"),
        F.max(F.when(enough, F.col("still_late"))).alias("still_late"))
    return out.select("category_en", "freight_band", "n_orders", "late_orders",
                      (F.col("late_orders") / F.col("n_orders")).alias("late_rate"), "padding_days",
                      (F.col("still_late") / F.col("n_orders")).alias("padded_late_rate"))


def delivery_promise_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to add to the promised date in the five worst categories, to cut their late rate by a fifth."""
    return promise_padding(delivered(spark, data_dir, ("category_en", "late_flag", "lateness_days", "freight_value")))


def target_tracker(d: DataFrame, start: Column, n_categories: int = 5, weeks: int = 8, keep_percent: int = 80) -> DataFrame:
    """Late rate per week since ``start`` in the categories that had most late orders before it.

    A category is on target while its late rate since ``start`` is at most ``keep_percent`` of the one before. One
    pass counts all weeks; everything else is computed from one row per category.
    """
    bought = F.col("order_purchase_timestamp")
    week = F.when(bought < F.col("start"), 0).otherwise(F.floor(F.timestamp_diff("DAY", F.col("start"), bought) / 7) + 1)
    rows = d.where("category_en is not null").withColumn("start", start).withColumn("week", week)
    at = lambda w: F.col("week") == w
    counts = rows.groupBy("category_en").agg(
        F.count_if(at(0)).alias("base_n"), F.count_if(at(0) & (F.col("late_flag") == 1)).alias("base_late"),
        F.array(*[F.struct(F.lit(w).alias("week"), F.count_if(at(w)).alias("n_orders"),
                           F.count_if(at(w) & (F.col("late_flag") == 1)).alias("late_orders"))
                  for w in range(1, weeks + 1)]).alias("weeks"))
    worst = counts.where("base_n > 0").orderBy(F.col("base_late").desc(), F.col("base_n").desc(), "category_en").limit(n_categories)
    until = Window.partitionBy("category_en").orderBy("week")
    n, late = F.sum("n_orders").over(until), F.sum("late_orders").over(until)
    return worst.select("category_en", "base_n", "base_late", F.inline("weeks")).select(
        "category_en", "week", "n_orders", "late_orders", F.try_divide("late_orders", "n_orders").alias("late_rate"),
        F.try_divide(late, n).alias("rate_to_date"), (F.col("base_late") / F.col("base_n")).alias("baseline_rate"),
        (F.col("base_late") * keep_percent / (F.col("base_n") * 100)).alias("target_rate"),
        F.when(n > 0, 100 * late * F.col("base_n") <= keep_percent * F.col("base_late") * n).alias("on_target"))


def late_target_tracker(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """Do the five categories with most late orders cut their late rate by a fifth within eight weeks?

    ``start`` is a time such as ``2018-03-01``; by default the eight weeks end with the latest day of purchases.
    """
    last_day = read_tables(spark, data_dir).orders.select(F.max("order_purchase_timestamp").cast("date"))
    begin = F.lit(start) if start else F.date_sub(last_day.scalar(), 55)
    d = delivered(spark, data_dir, ("category_en", "order_purchase_timestamp", "late_flag"))
    return target_tracker(d, begin.cast("timestamp_ntz"))


DRIVERS = ("distance_km", "freight_value", "product_weight_g")


def late_drivers(d: DataFrame, regressors: tuple[str, ...] = DRIVERS) -> DataFrame:
    """Least-squares effect of each regressor on the chance of a late delivery, purchase months held constant.

    Months are aggregated to covariances, which are all that the fit needs; the driver solves
    a system of one equation per regressor.
    """
    rows = d.dropna(subset=list(regressors)).withColumn("late", F.col("late_flag").cast("double"))
    names = [*regressors, "late"]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    months = rows.groupBy("purchase_month").agg(
        F.count("*").alias("n"), *[F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in pairs])
    total = months.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("months"),
                       *[F.sum(F.col("n") * F.col(f"c{i}_{j}")).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cross = np.zeros((len(names), len(names)))
    for i, j in pairs:
        cross[i, j] = cross[j, i] = total[f"c{i}_{j}"] or 0.0
    k, n = len(regressors), total["n"]
    free = n - total["months"] - k
    scale = np.sqrt(np.diag(cross)[:k])
    results = [(r, None, None, None, None, n) for r in regressors]
    # In units of their own spread, dependent regressors show as a determinant of nearly zero.
    if free > 0 and scale.all() and np.linalg.det(cross[:k, :k] / np.outer(scale, scale)) > 1e-12:
        inverse = np.linalg.inv(cross[:k, :k] / np.outer(scale, scale)) / np.outer(scale, scale)
        effect = inverse @ cross[:k, k]
        residual = max(0.0, cross[k, k] - effect @ cross[:k, k]) / free
        results = []
        for r, b, v in zip(regressors, effect.tolist(), np.diag(inverse).tolist(), strict=True):
            error = math.sqrt(residual * v)
            z = b / error if error else None
            results.append((r, b, error, z, None if z is None else math.erfc(abs(z) / math.sqrt(2)), n))
    return d.sparkSession.createDataFrame(
        results, "regressor string, coefficient double, std_error double, z double, p_value double, n_orders long")


def late_delivery_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much distance, freight and product weight each raise the chance of a late delivery."""
    weights = read_tables(spark, data_dir).products.select("product_id", "product_weight_g")
    d = delivered(spark, data_dir, ("product_id", "purchase_month", "late_flag", "distance_km", "freight_value"))
    return late_drivers(d.join(weights, "product_id"))


# The exact reports in plain SQL (DuckDB dialect) over the raw tables; tests compare the two.
CATEGORY_LATE_RATE_BY_MONTH_SQL = DELIVERED_SQL + (
    "SELECT category_en, purchase_month, count(*) AS n_orders, CAST(sum(late_flag) AS BIGINT) AS late_orders, "
    "sum(late_flag) / count(*) AS late_rate FROM d WHERE category_en IS NOT NULL GROUP BY 1, 2")
CATEGORY_LATE_RATE_ROBUSTNESS_SQL = DELIVERED_SQL + """,
r AS (SELECT *, avg(late_flag) OVER (PARTITION BY customer_state) AS usual FROM d),
main AS (SELECT category_en, count(*) AS n, sum(late_flag) AS late, sum(usual) AS expected FROM r
         WHERE category_en IS NOT NULL GROUP BY 1),
last AS (SELECT order_id, product_id FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_id
         ORDER BY shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, order_item_id) = 1),
alt AS (SELECT c.product_category_name_english AS category_en, count(*) AS n, sum(late_flag) AS late FROM d
        JOIN last USING (order_id) JOIN products p ON p.product_id = last.product_id
        JOIN category_names c ON c.product_category_name = p.product_category_name
        WHERE c.product_category_name_english IS NOT NULL GROUP BY 1)
SELECT category_en, CAST(coalesce(m.n, 0) AS BIGINT) AS n_orders, CAST(coalesce(m.late, 0) AS BIGINT) AS late_orders,
       m.late / m.n AS late_rate, coalesce(expected, 0) AS expected_late, m.late / nullif(expected, 0) AS region_ratio,
       CAST(coalesce(a.n, 0) AS BIGINT) AS alt_n_orders, CAST(coalesce(a.late, 0) AS BIGINT) AS alt_late_orders,
       a.late / a.n AS alt_late_rate
FROM main m FULL JOIN alt a USING (category_en)
"""
DELIVERY_PROMISE_PADDING_SQL = TOP_LATE_SQL + """,
b AS (SELECT d.*, CASE WHEN freight_value > median(freight_value) OVER (PARTITION BY category_en)
                       THEN 'high' ELSE 'low' END AS freight_band
      FROM d WHERE category_en IN (SELECT category_en FROM top WHERE rank <= 5)),
g AS (SELECT category_en, freight_band, count(*) AS n_orders, CAST(sum(late_flag) AS BIGINT) AS late_orders
      FROM b GROUP BY 1, 2),
tried AS (SELECT g.*, days, (SELECT count(*) FROM b WHERE b.category_en = g.category_en
            AND b.freight_band = g.freight_band AND order_delivered_customer_date
            > order_estimated_delivery_date + to_days(CAST(days AS INTEGER))) AS still
          FROM g, range(0, 400) t(days))
SELECT category_en, freight_band, any_value(n_orders) AS n_orders, any_value(late_orders) AS late_orders,
       any_value(late_orders / n_orders) AS late_rate, CAST(min(days) AS INTEGER) AS padding_days,
       max(still / n_orders) AS padded_late_rate
FROM tried WHERE 5 * still <= 4 * late_orders GROUP BY 1, 2
"""
LATE_TARGET_TRACKER_SQL = DELIVERED_SQL + """,
s AS (SELECT date_trunc('day', max(order_purchase_timestamp)) - INTERVAL 55 DAY AS start FROM shop_orders),
base AS (SELECT category_en, count(*) AS bn, sum(late_flag) AS bl FROM d, s
         WHERE order_purchase_timestamp < start AND category_en IS NOT NULL GROUP BY 1
         ORDER BY bl DESC, bn DESC, category_en LIMIT 5),
w AS (SELECT b.*, week, start + to_days(CAST(7 * (week - 1) AS INTEGER)) AS low, start + to_days(CAST(7 * week AS INTEGER)) AS high, start
      FROM base b, s, range(1, 9) t(week)),
c AS (SELECT w.*, (SELECT count(*) FROM d WHERE d.category_en = w.category_en AND order_purchase_timestamp >= low
                   AND order_purchase_timestamp < high) AS n,
             (SELECT coalesce(sum(late_flag), 0) FROM d WHERE d.category_en = w.category_en AND order_purchase_timestamp >= low
              AND order_purchase_timestamp < high) AS late,
             (SELECT count(*) FROM d WHERE d.category_en = w.category_en AND order_purchase_timestamp >= start
              AND order_purchase_timestamp < high) AS n_to_date,
             (SELECT sum(late_flag) FROM d WHERE d.category_en = w.category_en AND order_purchase_timestamp >= start
              AND order_purchase_timestamp < high) AS late_to_date FROM w)
SELECT category_en, CAST(week AS INTEGER) AS week, n AS n_orders, CAST(late AS BIGINT) AS late_orders, late / nullif(n, 0) AS late_rate,
       late_to_date / nullif(n_to_date, 0) AS rate_to_date, bl / bn AS baseline_rate, 0.8::DOUBLE * bl / bn AS target_rate,
       CASE WHEN n_to_date > 0 THEN 5 * late_to_date * bn <= 4 * bl * n_to_date END AS on_target
FROM c
"""
