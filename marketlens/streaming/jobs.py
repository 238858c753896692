"""Streaming jobs over arriving order, review and payment rows.

Each job reads Parquet files as they land, keeps its state in a checkpoint folder, and
writes a result that can be read at any time. Restarting a job with the same checkpoint
resumes where it stopped: files already processed are not read again and a repeated
micro-batch replaces its own output.

None of the aggregations uses a watermark, on purpose: rows may arrive weeks late and
must still count. Their state is bounded by the number of keys (months, days, orders),
not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import days_between, late_flag, month_label
from marketlens.sources.tables import TABLE_SCHEMAS
from marketlens.streaming.changelog import parquet_stream, read_current, write_changes


def monthly_late_rate(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str) -> DataFrame:
    """Orders, delivered orders, late orders and late rate per purchase month."""
    orders = parquet_stream(spark, source_dir, TABLE_SCHEMAS["shop_orders"])
    agg = orders.where(F.col("order_purchase_timestamp").isNotNull()).groupBy(
        month_label("order_purchase_timestamp").alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_delivered_customer_date").alias("delivered"),
        F.sum(late_flag("order_delivered_customer_date", "order_estimated_delivery_date")).cast("long").alias(
            "late_orders"))
    write_changes(agg, out_path, checkpoint)
    cur = read_current(spark, out_path, ["purchase_month"],
                       "purchase_month STRING, orders BIGINT, delivered BIGINT, late_orders BIGINT")
    return cur.withColumn("late_rate", F.col("late_orders") / F.col("orders"))


def latest_review_per_order(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str) -> DataFrame:
    """Each order's latest review (a null answer time wins, then the greater review id) and its label."""
    reviews = parquet_stream(spark, source_dir, TABLE_SCHEMAS["order_reviews"])
    ts = F.col("review_answer_timestamp")
    latest = reviews.groupBy("order_id").agg(
        F.max(F.struct(ts.isNull().alias("no_time"), ts.alias("ts"), F.col("review_id").alias("review_id"),
                       F.col("review_score").alias("review_score"))).alias("r"))
    flat = latest.select("order_id", F.col("r.review_id").alias("review_id"),
                         F.col("r.review_score").alias("review_score"))
    write_changes(flat, out_path, checkpoint)
    cur = read_current(spark, out_path, ["order_id"], "order_id STRING, review_id STRING, review_score INT")
    return cur.where(F.col("review_score").between(1, 5)).withColumn(
        "label_high", (F.col("review_score") >= 4).cast("int"))


def payment_rollup_stream(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str) -> DataFrame:
    """Per order: total paid, payment rows, sorted distinct types and the first payment's type."""
    pays = parquet_stream(spark, source_dir, TABLE_SCHEMAS["order_payments"])
    agg = pays.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment"),
        F.count(F.lit(1)).alias("n_payments"),
        F.collect_set(F.coalesce(F.col("payment_type"), F.lit("nan"))).alias("types"),
        F.min(F.struct(F.col("payment_sequential").alias("seq"), F.col("payment_type").alias("t"))).alias("first"))
    flat = agg.select("order_id", "total_payment", "n_payments",
                      F.array_join(F.sort_array("types"), ", ").alias("pay_types"),
                      F.col("first.t").alias("primary_payment"))
    write_changes(flat, out_path, checkpoint)
    return read_current(spark, out_path, ["order_id"], "order_id STRING, total_payment DOUBLE, n_payments BIGINT, "
                                                       "pay_types STRING, primary_payment STRING")


def late_delivery_alerts(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str) -> DataFrame:
    """One alert per order delivered after its estimate, appended exactly once to a Parquet sink."""
    orders = parquet_stream(spark, source_dir, TABLE_SCHEMAS["shop_orders"])
    alerts = orders.where(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).select(
        "order_id", "order_purchase_timestamp", "order_estimated_delivery_date", "order_delivered_customer_date",
        days_between("order_estimated_delivery_date", "order_delivered_customer_date").alias("lateness_days"),
    ).dropDuplicates(["order_id"])
    q = (alerts.writeStream.format("parquet").outputMode("append").option("path", out_path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(
        "order_id STRING, order_purchase_timestamp TIMESTAMP_NTZ, order_estimated_delivery_date TIMESTAMP_NTZ, "
        "order_delivered_customer_date TIMESTAMP_NTZ, lateness_days DOUBLE").parquet(out_path)


def review_daily_scores(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str) -> DataFrame:
    """Daily review volume, distinct orders, mean score and share of scores 1-2, by creation date.

    The stream keeps one state row per (day, order), so distinct orders per day stay exact
    however late a row arrives; the daily figures are summed from those cells on read.
    """
    reviews = parquet_stream(spark, source_dir, TABLE_SCHEMAS["order_reviews"])
    cells = reviews.groupBy(F.to_date("review_creation_date").alias("review_date"), "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("review_score").cast("long").alias("score_sum"),
        F.sum(F.col("review_score").isin(1, 2).cast("long")).alias("low"))
    write_changes(cells, out_path, checkpoint)
    cur = read_current(spark, out_path, ["review_date", "order_id"],
                       "review_date DATE, order_id STRING, n BIGINT, score_sum BIGINT, low BIGINT")
    return cur.where(F.col("review_date").isNotNull()).groupBy("review_date").agg(
        F.sum("n").alias("n_reviews"), F.count(F.lit(1)).alias("n_orders"),
        (F.sum("score_sum") / F.sum("n")).alias("mean_score"), (F.sum("low") / F.sum("n")).alias("low_share"))
