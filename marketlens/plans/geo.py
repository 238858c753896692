"""Orders on the map: buyer coordinates per order, yearly top cities, sampled frames and extents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import quarter_label
from marketlens.operators.rollups import zip_centroids
from marketlens.operators.sampling import stratified_sample
from marketlens.sources.tables import read_tables


def order_points_from(orders: DataFrame, buyers: DataFrame, zip_points: DataFrame) -> DataFrame:
    """Orders with the centroid of the buyer's ZIP prefix (complete points only), year and quarter.

    Orders lacking a purchase time, a city or a centroid are dropped.
    """
    cent = zip_centroids(zip_points, complete_only=True).select(
        F.col("zip_prefix").alias("customer_zip_code_prefix"), "lat", "lon")
    pts = (orders.select("order_id", "customer_id", "order_purchase_timestamp")
           .where(F.col("order_purchase_timestamp").isNotNull())
           .join(buyers.select("customer_id", "customer_unique_id", "customer_city", "customer_state",
                               "customer_zip_code_prefix"), "customer_id", "inner")
           .where(F.col("customer_city").isNotNull())
           .join(cent, "customer_zip_code_prefix", "inner")
           .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    return pts.select("order_id", "customer_unique_id", "customer_city", "customer_state", "lat", "lon",
                      F.year("order_purchase_timestamp").alias("year"),
                      quarter_label("order_purchase_timestamp").alias("quarter"))


def order_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed on the map with buyer centroid, city, state, year and quarter."""
    t = read_tables(spark, data_dir)
    return order_points_from(t.orders, t.buyers, t.zip_points)


def yearly_top_cities(points: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` cities with most mapped orders in each year (ties by name), ranked within the year."""
    counts = points.groupBy("year", "customer_city").agg(F.count(F.lit(1)).alias("n_orders"))
    w = Window.partitionBy("year").orderBy(F.col("n_orders").desc(), F.col("customer_city").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def top_cities_per_year(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """The ``n`` cities with most mapped orders in each purchase year."""
    return yearly_top_cities(order_points(spark, data_dir), n).select("year", "customer_city", "n_orders", "rank")


def animation_frames(points: DataFrame, n_cities: int = 12, max_points: int = 20_000, seed: int = 42) -> DataFrame:
    """Per year, a stratified sample by (city group, quarter); cities outside the year's top are ``Other``."""
    top = yearly_top_cities(points, n_cities).select("year", "customer_city", F.lit(True).alias("_top"))
    # The top list holds at most n_cities rows per year.
    grouped = points.join(F.broadcast(top), ["year", "customer_city"], "left").withColumn(
        "city_group", F.when(F.col("_top"), F.col("customer_city")).otherwise(F.lit("Other")))
    sample = stratified_sample(grouped, ["city_group", "quarter"], max_points, "order_id", seed, outer=["year"])
    return sample.select("order_id", "year", "city_group", "quarter", "lat", "lon")


def geo_animation_frames(spark: SparkSession, data_dir: str, n_cities: int = 12, max_points: int = 20_000,
                         seed: int = 42) -> DataFrame:
    """Per year, a repeatable stratified sample of mapped orders by city group and quarter."""
    return animation_frames(order_points(spark, data_dir), n_cities, max_points, seed)


def stratified_order_sample(spark: SparkSession, data_dir: str, n_total: int = 10_000, seed: int = 42) -> DataFrame:
    """Proportional sample of mapped orders by customer state, with each stratum's size."""
    pts = order_points(spark, data_dir)
    return stratified_sample(pts, ["customer_state"], n_total, "order_id", seed).select(
        "order_id", "customer_state", "stratum_rows")


def year_extent(points: DataFrame) -> DataFrame:
    """Bounding box and sorted quarters present per year."""
    return points.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
        F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"),
        F.sort_array(F.collect_set("quarter")).alias("quarters"))


def geo_year_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box and quarters present of mapped orders per year."""
    return year_extent(order_points(spark, data_dir))


# The map's order points and yearly top cities in plain SQL (DuckDB dialect); tests
# compare the reports with these.
ORDER_POINTS_SQL = """
WITH cent AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lon
              FROM zip_points WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL GROUP BY 1)
SELECT o.order_id, b.customer_unique_id, b.customer_city, b.customer_state, c.lat, c.lon,
       CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       strftime(o.order_purchase_timestamp, '%Y') || 'Q' || CAST(quarter(o.order_purchase_timestamp) AS VARCHAR)
         AS quarter
FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id JOIN cent c ON c.zip = b.customer_zip_code_prefix
WHERE o.order_purchase_timestamp IS NOT NULL AND b.customer_city IS NOT NULL
"""
TOP_CITIES_PER_YEAR_SQL = "WITH p AS (" + ORDER_POINTS_SQL + """)
SELECT year, customer_city, n_orders, rank FROM (
  SELECT year, customer_city, count(*) AS n_orders,
         CAST(row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, customer_city) AS INTEGER) AS rank
  FROM p GROUP BY 1, 2) WHERE rank <= 12
"""
