"""Shape, missing values and join coverage of the input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from marketlens.sources.tables import TABLE_NAMES, TABLE_SCHEMAS, read_tables


def profile_columns(df: DataFrame, name: str) -> DataFrame:
    """One row per column: type name, row and column counts, and the missing fraction (4 places).

    One aggregate pass per table; NaN counts as missing, an empty string does not.
    """
    fields = df.schema.fields
    missing = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        miss = c.isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            miss = miss | F.isnan(c)
        missing.append(F.sum(miss.cast("long")).alias(f"_m{i}"))
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), *missing)
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                      F.col(f"_m{i}").alias("n_missing")) for i, f in enumerate(fields)]
    return agg.select(F.lit(name).alias("table_name"), "n_rows", F.explode(F.array(*cells)).alias("c")).select(
        "table_name", "c.column_name", "c.data_type", "n_rows", F.lit(len(fields)).alias("n_columns"),
        F.when(F.col("n_rows") > 0, F.bround(F.col("c.n_missing") / F.col("n_rows"), 4)).alias("missing_fraction"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, type and missing fraction of every column of the nine input tables."""
    t = read_tables(spark, data_dir)
    out = None
    for name in TABLE_NAMES:
        p = profile_columns(t.by_name(name), name)
        out = p if out is None else out.unionByName(p)
    return out


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns per input table."""
    return table_profile(spark, data_dir).select("table_name", "n_rows", "n_columns").distinct()


#: How the tables join: child table and key, parent table and key.
JOINS = (
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "buyers", "customer_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "seller_id", "merchants", "seller_id"),
    ("buyers", "customer_zip_code_prefix", "zip_points", "geolocation_zip_code_prefix"),
    ("merchants", "seller_zip_code_prefix", "zip_points", "geolocation_zip_code_prefix"),
    ("products", "product_category_name", "category_names", "product_category_name"),
)


def key_coverage(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: child rows without a parent, parent keys without a child, and most rows per shared key on each side.

    Both sides are reduced to one row per key before they are joined, so a frequent key costs no more than others.
    """
    a = child.groupBy(F.col(child_key).alias("key")).agg(F.count("*").alias("n_child"))
    b = parent.groupBy(F.col(parent_key).alias("key")).agg(F.count("*").alias("n_parent")).where("key is not null")
    no_key, lone = F.col("key").isNull(), F.col("key").isNotNull() & F.col("n_parent").isNull()
    shared = F.col("n_child").isNotNull() & F.col("n_parent").isNotNull()
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return a.join(b, "key", "full").agg(
        whole(F.sum("n_child")).alias("n_rows"),
        whole(F.sum(F.when(no_key, F.col("n_child")))).alias("null_keys"),
        whole(F.sum(F.when(lone, F.col("n_child")))).alias("unmatched_rows"),
        F.count_if(lone).alias("unmatched_keys"),
        F.count_if(F.col("n_child").isNull()).alias("unused_parent_keys"),
        whole(F.max(F.when(shared, F.col("n_child")))).alias("max_child_rows"),
        whole(F.max(F.when(shared, F.col("n_parent")))).alias("max_parent_rows"))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the nine tables join: keys without a match, keys never used, and joins that would repeat rows."""
    t = read_tables(spark, data_dir)
    return reduce(DataFrame.unionByName, [
        key_coverage(t.by_name(child), child_key, t.by_name(parent), parent_key).select(
            F.lit(child).alias("child_table"), F.lit(child_key).alias("child_column"), F.lit(parent).alias("parent_table"), "*")
        for child, child_key, parent, parent_key in JOINS])


def _profile_sql() -> str:
    """One SELECT per column of every table, in plain SQL (DuckDB dialect)."""
    parts = []
    for name in TABLE_NAMES:
        fields = [c.strip().split(" ") for c in TABLE_SCHEMAS[name].split(",")]
        for col, ddl_type in fields:
            miss = f'"{col}" IS NULL'
            if ddl_type in ("DOUBLE", "FLOAT"):
                miss += f' OR isnan("{col}")'
            parts.append(
                f"SELECT '{name}' AS table_name, '{col}' AS column_name, '{ddl_type.lower()}' AS data_type, "
                f"count(*) AS n_rows, CAST({len(fields)} AS INTEGER) AS n_columns, "
                f"round_even(CAST(sum(CASE WHEN {miss} THEN 1 ELSE 0 END) AS DOUBLE) / count(*), 4) "
                f"AS missing_fraction FROM {name}")
    return "\nUNION ALL\n".join(parts)


# The table profile in plain SQL (DuckDB dialect), one statement per column of the fixed schemas.
TABLE_PROFILE_SQL = _profile_sql()
# Join coverage in plain SQL, one statement per join.
JOIN_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{ck}' AS child_column, '{p}' AS parent_table, (SELECT count(*) FROM {c}) AS n_rows, "
    f"(SELECT count(*) FROM {c} WHERE {ck} IS NULL) AS null_keys, "
    f"(SELECT count(*) FROM {c} x ANTI JOIN {p} y ON x.{ck} = y.{pk} WHERE {ck} IS NOT NULL) AS unmatched_rows, "
    f"(SELECT count(DISTINCT {ck}) FROM {c} x ANTI JOIN {p} y ON x.{ck} = y.{pk}) AS unmatched_keys, "
    f"(SELECT count(DISTINCT {pk}) FROM {p} y ANTI JOIN {c} x ON x.{ck} = y.{pk}) AS unused_parent_keys, "
    f"coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {c} x SEMI JOIN {p} y ON x.{ck} = y.{pk} GROUP BY {ck})), 0) AS max_child_rows, "
    f"coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {p} y SEMI JOIN {c} x ON x.{ck} = y.{pk} GROUP BY {pk})), 0) AS max_parent_rows"
    for c, ck, p, pk in JOINS)
