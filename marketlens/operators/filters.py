"""The dashboard's filters and the choices it offers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_rows(rows: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None,
                states: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """Keep purchases from ``start`` 00:00 to ``end`` + 1 day 00:00, both ends inclusive.

    Missing bounds default to the first and last purchase dates, which keeps every row
    with a purchase time, so no extra pass is needed to find them. Non-empty ``states``
    and ``categories`` add exact-text membership tests.
    """
    purchase = F.col("order_purchase_timestamp")
    cond = purchase.isNotNull()
    # On a written fact partitioned by purchase month, the same bounds on the month
    # column let the scan skip whole partitions.
    by_month = "purchase_month" in rows.columns
    if start is not None:
        lo = F.to_timestamp_ntz(F.lit(str(start)))
        cond = cond & (purchase >= lo)
        if by_month:
            cond = cond & (F.col("purchase_month") >= F.date_format(lo, "yyyy-MM"))
    if end is not None:
        hi = F.to_timestamp_ntz(F.lit(str(end))) + F.expr("INTERVAL 1 DAY")
        cond = cond & (purchase <= hi)
        if by_month:
            cond = cond & (F.col("purchase_month") <= F.date_format(hi, "yyyy-MM"))
    out = rows.where(cond)
    if states:
        out = out.where(F.col("customer_state").isin(list(states)))
    if categories:
        out = out.where(F.col("category_en").isin(list(categories)))
    return out


def filter_domains(fact: DataFrame) -> DataFrame:
    """Date range of purchases and sorted distinct states and categories, as one row.

    ``collect_set`` is bounded by the number of distinct states and categories, which are
    the dashboard's menus.
    """
    return fact.agg(
        F.to_date(F.min("order_purchase_timestamp")).alias("min_purchase_date"),
        F.to_date(F.max("order_purchase_timestamp")).alias("max_purchase_date"),
        F.sort_array(F.collect_set("customer_state")).alias("states"),
        F.sort_array(F.collect_set("category_en")).alias("categories"),
    )


def clean_missing(df: DataFrame, drop: Sequence[str] = (), fill: dict | None = None) -> DataFrame:
    """Infinities and NaN of double columns become null, rows null in ``drop`` columns go,
    and ``fill`` maps columns to constant fill values."""
    from pyspark.sql.types import DoubleType, FloatType

    from marketlens.functions.expressions import nan_to_null

    out = df.select(*[nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (DoubleType, FloatType))
                      else F.col(f.name) for f in df.schema.fields])
    if drop:
        out = out.dropna(subset=list(drop))
    if fill:
        out = out.fillna(fill)
    return out
