"""Merging new and changed orders into a written order fact.

The fact is partitioned by purchase month, so a batch of changes only rewrites the
months it touches. The merge is staged and restartable:

1. the merged rows of every touched month (old rows not in the batch, plus the batch)
   and a row without an id, are written to a staging folder named after the batch;
2. the touched month partitions of the table are replaced from that staging folder;
3. a marker records that the batch is applied.

A run stopped during step 1 leaves the table untouched and recomputes the staging rows;
a run stopped during step 2 replaces the months again from the complete staging rows;
a batch already marked applied is skipped. Rerunning therefore always gives the table a
fresh build would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.orders import FACT_SCHEMA, read_fact


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def _staging_root(table_path: str, batch_id: str) -> str:
    return f"{table_path.rstrip('/')}_refresh/{batch_id}"


def stage_changes(spark: SparkSession, table_path: str, changes: DataFrame, batch_id: str) -> str:
    """Step 1: write the merged rows of every month the batch touches to the batch's staging folder.

    Skipped when a complete staging folder exists, since it may already have been used to
    replace some months and must then stay the source of truth. Returns the folder.
    """
    staged = f"{_staging_root(table_path, batch_id)}/rows"
    if _exists(spark, f"{staged}/_SUCCESS"):
        return staged
    cols = [c.split(" ")[0] for c in FACT_SCHEMA.split(", ")]
    current = read_fact(spark, table_path)
    changes = changes.select(*cols)
    keys = changes.select("order_id").distinct()
    touched = (current.join(keys, "order_id", "left_semi").select("purchase_month")
               .union(changes.select("purchase_month")).distinct())
    # One value per month: a bounded list.
    months = [r[0] for r in touched.collect()]
    kept = (current.where(F.col("purchase_month").isin([m for m in months if m is not None]) |
                          (F.col("purchase_month").isNull() if None in months else F.lit(False)))
            .join(keys, "order_id", "left_anti"))
    # Only months with rows are replaced, so each month gets a row without an id; readers leave it out. Without it,
    # a month would keep its old rows after its last order has moved to another month.
    names = {f.name: f.dataType for f in current.schema.fields}
    marks = spark.createDataFrame([(m,) for m in months], "purchase_month string").select(
        *[F.col(c).cast(names[c]) if c == "purchase_month" else F.lit(None).cast(names[c]).alias(c) for c in cols])
    merged = kept.unionByName(changes).unionByName(marks).hint("rebalance", "purchase_month")
    merged.write.mode("overwrite").partitionBy("purchase_month").parquet(staged)
    return staged


def apply_staged(spark: SparkSession, table_path: str, batch_id: str) -> None:
    """Step 2: replace the touched month partitions from the staging folder and mark the batch applied."""
    root = _staging_root(table_path, batch_id)
    cols = [c.split(" ")[0] for c in FACT_SCHEMA.split(", ")]
    rows = spark.read.schema(FACT_SCHEMA).parquet(f"{root}/rows").select(*cols)
    (rows.hint("rebalance", "purchase_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("purchase_month").parquet(table_path))
    _touch(spark, f"{root}/_APPLIED")


def upsert_fact(spark: SparkSession, table_path: str, changes: DataFrame, batch_id: str) -> None:
    """Upsert fact rows ``changes`` (new or changed orders) into the fact at ``table_path`` by order id."""
    if _exists(spark, f"{_staging_root(table_path, batch_id)}/_APPLIED"):
        return
    stage_changes(spark, table_path, changes, batch_id)
    apply_staged(spark, table_path, batch_id)
