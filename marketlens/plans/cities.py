"""City-level delivery and sales analysis over delivered orders.

A city is the buyer's ``customer_city`` text exactly as stored, so spelling variants
are separate cities. Families of tests are partitioned by city inside one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.fact import ORDER_FACT_SQL, delivered_orders, order_fact
from marketlens.operators.significance import chi2_two_columns, direction, holm, rate_vs_pooled
from marketlens.session import stored
from marketlens.sources.tables import read_tables


def delivered_city_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders with a city and a category."""
    fact = order_fact(read_tables(spark, data_dir), (
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date", "price", "category_en",
        "customer_city", "late_flag", "purchase_quarter"))
    return delivered_orders(fact, require=("customer_city", "category_en"))


def city_category_cells(dc: DataFrame) -> DataFrame:
    """Orders, late orders and late rate per (city, category)."""
    return dc.groupBy("customer_city", "category_en").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("late_flag").cast("long").alias("late_orders")
    ).withColumn("late_rate", F.col("late_orders") / F.col("n_orders"))


def supported_cells(dc: DataFrame, min_n: int = 50) -> DataFrame:
    """City-category cells with at least ``min_n`` delivered orders."""
    return city_category_cells(dc).where(F.col("n_orders") >= min_n)


def city_category_late_rate(spark: SparkSession, data_dir: str, min_n: int = 50) -> DataFrame:
    """Late rate of delivered orders per customer city and category, for cells with enough orders."""
    return supported_cells(delivered_city_rows(spark, data_dir), min_n).select(
        "customer_city", "category_en", "n_orders", "late_orders", "late_rate")


def city_chi2(cells: DataFrame) -> DataFrame:
    """Per city, chi-square of late rate across its supported categories.

    Only cities with at least two cells and both late and on-time orders are tested.
    """
    tables = cells.withColumn("on_time", F.col("n_orders") - F.col("late_orders"))
    res = chi2_two_columns(tables, ["customer_city"], "late_orders", "on_time")
    return res.where(F.col("chi2").isNotNull()).select(
        "customer_city", F.col("n_rows").alias("n_categories"), "chi2", "dof", "p_value")


def city_category_chi2(spark: SparkSession, data_dir: str, min_n: int = 50) -> DataFrame:
    """Per city, a chi-square test of late rate across its well-supported categories."""
    return city_chi2(supported_cells(delivered_city_rows(spark, data_dir), min_n))


def city_posthoc(cells: DataFrame, cities: DataFrame) -> DataFrame:
    """Each supported cell of the given cities against its city's pooled rate, Holm-adjusted per city.

    ``cities`` is a bounded list (a top-k), so it is broadcast for the semi-join.
    """
    chosen = cells.join(F.broadcast(cities.select("customer_city")), "customer_city", "left_semi")
    counted = chosen.withColumn("_cells", F.count(F.lit(1)).over(Window.partitionBy("customer_city")))
    chosen = counted.where(F.col("_cells") >= 2).drop("_cells", "late_rate")
    tests = rate_vs_pooled(chosen, ["customer_city"], "n_orders", "late_orders", pooled_name="city_late_rate")
    tests = holm(tests, ["customer_city"], tie_cols=["category_en"])
    return tests.select(
        "customer_city", "category_en", "n_orders", "late_orders", "late_rate", "city_late_rate", "z", "p_value",
        "p_adj", "significant",
        direction(F.col("significant"), F.col("late_rate"), F.col("city_late_rate")).alias("direction"),
        "ci_lower", "ci_upper")


def most_significant_cities(chi: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` tested cities with the smallest p-values (ties: larger statistic, then name)."""
    return chi.orderBy(F.col("p_value").asc(), F.col("chi2").desc(), F.col("customer_city").asc()).limit(k)


def city_posthoc_tests(spark: SparkSession, data_dir: str, k: int = 5, min_n: int = 50) -> DataFrame:
    """Category tests against the city rate, Holm-adjusted, in the five most significant cities."""
    cells = supported_cells(delivered_city_rows(spark, data_dir), min_n)
    return city_posthoc(cells, most_significant_cities(city_chi2(cells), k))


def quarter_sales(dc: DataFrame) -> DataFrame:
    """Top-item sales per city and purchase quarter, with growth over the previous quarter that has sales."""
    cq = dc.groupBy("customer_city", F.col("purchase_quarter").alias("quarter")).agg(
        F.sum("price").alias("total_sales")).where(F.col("quarter").isNotNull())
    prev = F.lag("total_sales").over(Window.partitionBy("customer_city").orderBy("quarter"))
    growth = F.when(prev != 0, F.col("total_sales") / prev - 1)
    return cq.withColumn("qoq_growth", growth)


def city_quarter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-item sales per city and purchase quarter, with growth over the previous quarter that has sales."""
    return quarter_sales(delivered_city_rows(spark, data_dir)).select(
        "customer_city", "quarter", "total_sales", "qoq_growth")


def growth_cities(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the highest mean non-null quarterly growth, ranked 1..k."""
    per_city = sales.where(F.col("qoq_growth").isNotNull()).groupBy("customer_city").agg(
        F.avg("qoq_growth").alias("avg_qoq_growth"), F.count(F.lit(1)).alias("n_quarters"))
    order = [F.col("avg_qoq_growth").desc(), F.col("customer_city").asc()]
    top = per_city.orderBy(*order).limit(k)
    # At most k rows remain.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "customer_city", "avg_qoq_growth", "n_quarters")


def top_growth_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten cities with the highest mean quarter-over-quarter sales growth."""
    return growth_cities(quarter_sales(delivered_city_rows(spark, data_dir)), k)


def growth_city_posthoc(spark: SparkSession, data_dir: str, k: int = 10, min_n: int = 50) -> DataFrame:
    """Category tests against the city rate, Holm-adjusted, in the ten fastest-growing cities."""
    dc = delivered_city_rows(spark, data_dir)
    return city_posthoc(supported_cells(dc, min_n), growth_cities(quarter_sales(dc), k))


def sales_cells(dc: DataFrame) -> DataFrame:
    """Delivered orders added up by city, purchase quarter and category."""
    return dc.groupBy("customer_city", "purchase_quarter", "category_en").agg(
        F.sum("price").alias("price"), F.count(F.lit(1)).alias("n_orders"), F.sum("late_flag").alias("late_orders"))


def mekko(sales: DataFrame, cities: DataFrame) -> DataFrame:
    """Sales shares and mosaic coordinates of categories within the chosen cities, from ``sales_cells``."""
    chosen = sales.join(F.broadcast(cities.select("customer_city")), "customer_city", "left_semi")
    cells = chosen.groupBy("customer_city", "category_en").agg(
        F.sum("price").alias("total_sales"), F.sum("n_orders").alias("n_orders"),
        F.sum("late_orders").cast("long").alias("late_orders"))
    by_city = Window.partitionBy("customer_city")
    # The chosen cities are a bounded list, so whole-frame windows here see at most
    # (cities x categories) rows.
    everything = Window.partitionBy()
    cells = cells.withColumns({
        "_city_sales": F.sum("total_sales").over(by_city),
        "late_rate": F.col("late_orders") / F.col("n_orders"),
    }).withColumns({
        "city_share": F.try_divide(F.col("_city_sales"), F.sum("total_sales").over(everything)),
        "cat_share": F.try_divide(F.col("total_sales"), F.col("_city_sales")),
    })
    city_rows = cells.select("customer_city", "city_share").distinct()
    x = city_rows.withColumn("x_start", F.coalesce(F.sum("city_share").over(
        Window.orderBy(F.col("city_share").desc(), F.col("customer_city").asc())
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))).select("customer_city", "x_start")
    y_order = by_city.orderBy(F.col("cat_share").desc(), F.col("category_en").asc()).rowsBetween(
        Window.unboundedPreceding, -1)
    cells = cells.withColumn("y_start", F.coalesce(F.sum("cat_share").over(y_order), F.lit(0.0)))
    return cells.join(x, "customer_city", "inner").select(
        "customer_city", "category_en", "total_sales", "n_orders", "late_rate", "city_share", "cat_share",
        "x_start", "y_start")


def city_sales_mekko(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Sales shares and mosaic layout of categories in the ten fastest-growing cities, with late rates."""
    sales = stored(sales_cells(delivered_city_rows(spark, data_dir)), "city-sales")
    return mekko(sales, growth_cities(quarter_sales(sales), k))


# The exact city reports in plain SQL (DuckDB dialect); tests compare with these.

DELIVERED_CITY_SQL = (
    "WITH fact AS (" + ORDER_FACT_SQL + "), dc AS (SELECT * FROM fact WHERE order_delivered_customer_date IS NOT NULL "
    "AND order_purchase_timestamp IS NOT NULL AND customer_city IS NOT NULL AND category_en IS NOT NULL) "
)
CITY_CATEGORY_LATE_RATE_SQL = DELIVERED_CITY_SQL + (
    "SELECT customer_city, category_en, count(*) AS n_orders, CAST(sum(late_flag) AS BIGINT) AS late_orders, "
    "sum(late_flag) / count(*) AS late_rate FROM dc GROUP BY 1, 2 HAVING count(*) >= 50")
CITY_QUARTER_SALES_SQL = DELIVERED_CITY_SQL + (
    ", cq AS (SELECT customer_city, purchase_quarter AS quarter, sum(price) AS total_sales FROM dc GROUP BY 1, 2) "
    "SELECT customer_city, quarter, total_sales, CASE WHEN lag(total_sales) OVER w <> 0 "
    "THEN total_sales / lag(total_sales) OVER w - 1 END AS qoq_growth FROM cq "
    "WINDOW w AS (PARTITION BY customer_city ORDER BY quarter)")
TOP_GROWTH_CITIES_SQL = "WITH s AS (" + CITY_QUARTER_SALES_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY avg_qoq_growth DESC, customer_city) AS INTEGER) AS rank, customer_city,
       avg_qoq_growth, n_quarters
FROM (SELECT customer_city, avg(qoq_growth) AS avg_qoq_growth, count(*) AS n_quarters FROM s
      WHERE qoq_growth IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
"""
CITY_SALES_MEKKO_SQL = DELIVERED_CITY_SQL + ", top AS (" + TOP_GROWTH_CITIES_SQL + """),
cells AS (
  SELECT customer_city, category_en, sum(price) AS total_sales, count(*) AS n_orders,
         sum(late_flag) / count(*) AS late_rate
  FROM dc WHERE customer_city IN (SELECT customer_city FROM top) GROUP BY 1, 2),
shares AS (
  SELECT *, sum(total_sales) OVER (PARTITION BY customer_city) / sum(total_sales) OVER () AS city_share,
         total_sales / sum(total_sales) OVER (PARTITION BY customer_city) AS cat_share
  FROM cells),
xs AS (
  SELECT customer_city, coalesce(sum(city_share) OVER (ORDER BY city_share DESC, customer_city
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS x_start
  FROM (SELECT DISTINCT customer_city, city_share FROM shares))
SELECT s.customer_city, s.category_en, s.total_sales, s.n_orders, s.late_rate, s.city_share, s.cat_share, x.x_start,
       coalesce(sum(s.cat_share) OVER (PARTITION BY s.customer_city ORDER BY s.cat_share DESC, s.category_en
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS y_start
FROM shares s JOIN xs x USING (customer_city)
"""
