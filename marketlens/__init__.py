"""Marketplace analytics on Spark.

Order, line, payment, review, product, buyer, merchant and ZIP-point tables go in;
an order-level fact table, delivery dashboards, significance tests, customer segments,
review-score models and streaming roll-ups come out, all as Spark DataFrames.

Layout:
    sources    reading the raw tables (Parquet or CSV) and writing exports
    functions  Column expressions: delivery flags, durations, distances, tail probabilities
    operators  DataFrame kernels: per-order picks and roll-ups, the order fact, exact ranks,
               grouped tests, stratified sampling, clustering helpers
    plans      the reports themselves, one function per report taking (spark, data_dir)
    streaming  Structured Streaming jobs over arriving rows
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
