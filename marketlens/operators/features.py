"""Review-model features and their preprocessing.

Preprocessing is fitted on training rows only and is reduced to small parameters that
are collected to the driver: 20 medians, 3 modes, at most 50 levels per categorical and
20 means and deviations. Applying it is a projection plus one join per categorical
against its training levels, so scoring is fully distributed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import days_between, delivered_flag, haversine_km, late_flag, nan_to_null
from marketlens.operators.fact import buyer_points, seller_points, translate_categories
from marketlens.operators.picks import latest_review_labels
from marketlens.operators.rollups import line_summary, payment_rollup, zip_centroids
from marketlens.session import stored
from marketlens.sources.tables import MarketTables

NUMERIC_FEATURES = (
    "n_items", "total_price", "total_freight", "avg_item_price", "max_item_price", "payment_total", "n_payments",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    "purchase_to_delivery_days", "purchase_to_carrier_days", "eta_diff_days", "delivered_flag", "late_flag",
    "purchase_year", "purchase_month", "purchase_dow", "cust_seller_distance_km",
)
CATEGORICAL_FEATURES = ("category_en", "primary_payment", "customer_state")
MAX_LEVELS = 50


def review_features(t: MarketTables, reviewed_only: bool = True) -> DataFrame:
    """One row per reviewed order: 20 numeric and 3 categorical features, the label and the score.

    Without ``reviewed_only`` every order has a row; label and score are null where there is no review.
    """
    labels = latest_review_labels(t.reviews).select("order_id", "label_high", "review_score")
    lines = line_summary(t.lines)
    prod = translate_categories(
        t.products.select("product_id", "product_category_name", "product_weight_g", "product_length_cm",
                          "product_height_cm", "product_width_cm"), t.category_names).drop("product_category_name")
    pay = payment_rollup(t.payments).select("order_id", F.col("total_payment").alias("payment_total"),
                                            "n_payments", "primary_payment")
    centroids = zip_centroids(t.zip_points).select("zip_prefix", "lat", "lon")
    purchase = F.col("order_purchase_timestamp")
    base = (t.orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_delivered_carrier_date",
                            "order_delivered_customer_date", "order_estimated_delivery_date")
            .join(labels, "order_id", "inner" if reviewed_only else "left")
            .join(buyer_points(t.buyers, centroids).select("customer_id", "customer_state", "cust_lat", "cust_lon"),
                  "customer_id", "left")
            .join(lines, "order_id", "left")
            .join(pay, "order_id", "left")
            .withColumns({"product_id": F.col("top.product_id"), "seller_id": F.col("first_seller_id")})
            .join(prod, "product_id", "left")
            .join(seller_points(t.merchants, centroids).select("seller_id", "sell_lat", "sell_lon"), "seller_id",
                  "left")
            .withColumn("cust_seller_distance_km", haversine_km("sell_lon", "sell_lat", "cust_lon", "cust_lat")))
    derived = base.withColumns({
        "purchase_to_delivery_days": days_between(purchase, "order_delivered_customer_date"),
        "purchase_to_carrier_days": days_between(purchase, "order_delivered_carrier_date"),
        "eta_diff_days": days_between("order_estimated_delivery_date", "order_delivered_customer_date"),
        "delivered_flag": delivered_flag("order_delivered_customer_date"),
        "late_flag": late_flag("order_delivered_customer_date", "order_estimated_delivery_date"),
        "purchase_year": F.year(purchase),
        "purchase_month": F.month(purchase),
        "purchase_dow": F.weekday(purchase),
    })
    return derived.select(*[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES], "order_id",
                          *CATEGORICAL_FEATURES, "label_high", "review_score")


def long_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(feature, value) rows of the finite, non-null numeric values."""
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                                     nan_to_null(F.col(c)).alias("value")) for c in cols])).alias("x"))
    return stacked.select("x.feature", "x.value").where(F.col("value").isNotNull())


def exact_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count) of each column."""
    clean = df.select(*[nan_to_null(F.col(c)).alias(c) for c in cols])
    # Quantile sketches are off by at most a thousandth of the rows, so the middle values lie between these two.
    near = clean.agg(*[F.percentile_approx(c, [0.49, 0.51], 1000).alias(c) for c in cols], *[F.count(c).alias(f"n_{c}") for c in cols]).first()
    known = [c for c in cols if near[f"n_{c}"]]
    if not known:
        return dict.fromkeys(cols)
    bounds = {c: [F.lit(float(x)) for x in near[c]] for c in known}
    below = clean.agg(*[F.count_if(F.col(c) < bounds[c][0]).alias(c) for c in known]).first()
    middle = [F.when(F.col(c).between(*bounds[c]), F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))) for c in known]
    counts = clean.select(F.inline(F.filter(F.array(*middle), lambda x: x.isNotNull()))).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("feature").orderBy("value"))

    def at(place: Callable[[int], int]) -> Column:
        places = F.create_map(*[F.lit(x) for c in known for x in (c, place(near[f"n_{c}"]) - below[c])])
        return F.min(F.when(F.col("upto") > places[F.col("feature")], F.col("value")))

    found = counts.withColumn("upto", upto).groupBy("feature").agg(
        at(lambda n: (n - 1) // 2).alias("low"), at(lambda n: n // 2).alias("high")).collect()
    got = {r["feature"]: r["low"] + 0.5 * (r["high"] - r["low"]) for r in found}
    return {c: got.get(c) for c in cols}


def modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Commonest non-null value of each column, the smallest on ties."""
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("v"))
                                            for c in cols])).alias("x")).select("x.feature", "x.v")
    counts = stacked.where(F.col("v").isNotNull()).groupBy("feature", "v").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("v").asc())
    top = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    got = {r["feature"]: r["v"] for r in top.collect()}
    return {c: got.get(c) for c in cols}


def level_slots(df: DataFrame, col: str, max_levels: int = MAX_LEVELS) -> tuple[DataFrame, int]:
    """Training levels of ``col`` with their one-hot slot, and the number of slots.

    With more than ``max_levels`` levels, the ``max_levels - 1`` commonest (ties by value)
    get their own slot and all other training levels share the last one.
    """
    counts = df.groupBy(F.col(col).alias("level")).agg(F.count(F.lit(1)).alias("n")).where(F.col("level").isNotNull())
    n_levels = counts.count()
    own = max_levels if n_levels <= max_levels else max_levels - 1
    order = (F.col("n").desc(), F.col("level").asc())
    # Only levels with a slot of their own are ranked; there are at most ``max_levels``.
    top = counts.orderBy(*order).limit(own).select(
        "level", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("slot"))
    if n_levels <= max_levels:
        return top, n_levels
    slots = counts.select("level").join(F.broadcast(top), "level", "left")
    return slots.select("level", F.coalesce("slot", F.lit(max_levels - 1)).alias("slot")), max_levels


def one_hot(slot: Column, width: int) -> Column:
    """An array of ``width`` zeros with a one at ``slot``, if there is one.

    The places are compared in a loop, as Java runs the long code of an expression for each of them slowly.
    """
    return F.transform(F.array(*map(F.lit, range(width))), lambda i: F.when(slot == i, 1.0).otherwise(0.0))


@dataclass
class Preprocessor:
    """Fitted preprocessing: fill values, one-hot slots and (optionally) scaling of numerics."""

    medians: dict[str, float | None]
    modes: dict[str, str | None]
    slots: dict[str, DataFrame]
    widths: dict[str, int]
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES

    def feature_names(self) -> list[str]:
        """Names of the expanded vector's entries: numerics, then ``feature=level`` per slot."""
        names = list(self.numeric)
        for c in self.categorical:
            # At most one row per slot, however many levels share one.
            slots = self.slots[c].groupBy("slot").agg(F.count(F.lit(1)).alias("n"), F.min("level").alias("level")).collect()
            by_slot = {r["slot"]: r["level"] if r["n"] == 1 else "infrequent" for r in slots}
            names += [f"{c}={by_slot.get(i, 'infrequent')}" for i in range(self.widths[c])]
        return names

    def level_widths(self) -> list[int]:
        """How many one-hot entries each categorical has at the end of the vector."""
        return [self.widths[c] for c in self.categorical]

    def save(self, path: str) -> None:
        """Write the fitted values to a new folder."""
        spark = next(iter(self.slots.values())).sparkSession
        values = {name: getattr(self, name) for name in ("medians", "modes", "widths", "means", "stds")}
        spark.createDataFrame([(json.dumps(values),)], "value string").write.text(f"{path}/values")
        for c, slots in self.slots.items():
            slots.write.parquet(f"{path}/slots/{c}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        """Read what ``save`` wrote."""
        values = json.loads(spark.read.text(f"{path}/values").first()["value"])
        return cls(slots={c: spark.read.parquet(f"{path}/slots/{c}") for c in values["widths"]}, **values)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features`` (a dense vector) to every row."""
        out = df
        for c in self.numeric:
            filled = F.coalesce(nan_to_null(F.col(c)), F.lit(self.medians.get(c)).cast("double"))
            if c in self.means:
                s = self.stds.get(c) or 0.0
                filled = (filled - F.lit(self.means[c])) / F.lit(s) if s > 0 else F.lit(0.0)
            out = out.withColumn(f"_num_{c}", filled)
        parts = [F.col(f"_num_{c}") for c in self.numeric]
        for c in self.categorical:
            filled = F.coalesce(F.col(c).cast("string"), F.lit(self.modes.get(c)))
            out = out.withColumn(f"_lvl_{c}", filled)
            slots = self.slots[c].select(F.col("level").alias(f"_lvl_{c}"), F.col("slot").alias(f"_slot_{c}"))
            # At most one row per training level: a small dimension joined by value.
            out = out.join(slots, f"_lvl_{c}", "left")
        groups = [one_hot(F.col(f"_slot_{c}"), self.widths[c]) for c in self.categorical if self.widths[c]]
        vec = array_to_vector(F.concat(F.array(*[F.coalesce(p, F.lit(0.0)) for p in parts]), *groups))
        drop = [f"_num_{c}" for c in self.numeric] + [f"_lvl_{c}" for c in self.categorical] + \
               [f"_slot_{c}" for c in self.categorical]
        return out.withColumn("features", vec).drop(*drop)


def fit_preprocessor(train: DataFrame, scale: bool = False) -> Preprocessor:
    """Fit fills and encodings on training rows; with ``scale`` also z-score the filled numerics."""
    meds = exact_medians(train, NUMERIC_FEATURES)
    mds = modes(train, CATEGORICAL_FEATURES)
    slots, widths = {}, {}
    for c in CATEGORICAL_FEATURES:
        filled = train.select(F.coalesce(F.col(c).cast("string"), F.lit(mds.get(c))).alias(c))
        s, w = level_slots(filled, c)
        slots[c], widths[c] = stored(s, "levels"), w
    pre = Preprocessor(meds, mds, slots, widths)
    return scaled(pre, train) if scale else pre


def scaled(pre: Preprocessor, train: DataFrame) -> Preprocessor:
    """``pre`` with z-scores of the filled numerics."""
    filled = train.select(*[F.coalesce(nan_to_null(F.col(c)), F.lit(pre.medians.get(c)).cast("double")).alias(c)
                            for c in NUMERIC_FEATURES])
    row = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC_FEATURES],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC_FEATURES]).first()
    return replace(pre, means={c: row[f"m_{c}"] or 0.0 for c in NUMERIC_FEATURES}, stds={c: row[f"s_{c}"] or 0.0 for c in NUMERIC_FEATURES})
