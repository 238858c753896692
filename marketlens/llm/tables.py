"""Reading corpus tables and applying row decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: One or more white-space characters of ASCII; everything else belongs to words.
BLANKS = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A hash of id and text, which tells rows apart even where ids are null or repeated."""
    return F.xxhash64(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")))


def keep_rows(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in the one column of ``keys``, with all their columns.

    Rows that repeat both id and text are one document and stay once. The window runs on the
    partitioning of the join, so texts move once.
    """
    keyed = docs.withColumn("__row", row_key(id_col, text_col))
    kept = keyed.join(keys.toDF("__wanted"), F.col("__row") == F.col("__wanted"), "left_semi")
    copies = Window.partitionBy("__row").orderBy(F.lit(1))
    return kept.withColumn("__copy", F.row_number().over(copies)).where("__copy = 1").drop("__row", "__copy")
