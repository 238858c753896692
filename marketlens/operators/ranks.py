"""Exact global ranks without a single-task window.

A rank over a whole table is a running count over the sorted values. An unpartitioned
window would sort everything in one task, so instead:

1. collapse the rows to one row per distinct value with its weights (a group-by, so a
   value shared by a third of the rows is still one row);
2. cut the value range into buckets at approximate quantiles of the distinct values;
3. total each bucket, and turn the bucket totals (a few rows per group) into offsets;
4. run the cumulative sum inside each bucket only, and add the bucket's offset.

Each bucket holds about ``distinct values / n_buckets`` rows, so the windows spread
over as many tasks as there are buckets. Everything is exact; only the bucket edges
are approximate. Group counts are expected to be small (their cut lists and bucket
offsets are broadcast, bounded by groups x buckets rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import stored

_GROUP = "_rank_group"


def group_key(cols: Sequence[str]) -> Column:
    """One text for the values of ``cols``, never null, so that groups with null values join too."""
    return F.to_json(F.struct(*cols)) if cols else F.lit("")


def cumulative_below(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                     weight_cols: Sequence[str], n_buckets: int = 64) -> DataFrame:
    """Add ``<w>_below`` = sum of weight ``w`` over strictly smaller values of the same group.

    ``counts`` must hold one row per (group, value) with non-null values. Every group is spread
    over up to ``n_buckets`` tasks.
    """
    groups = [_GROUP]
    df = counts.withColumn(_GROUP, group_key(group_cols))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.groupBy(*groups).agg(F.percentile_approx(value_col, probs, 10000).alias("_cuts"))
    v = F.col(value_col)
    bucketed = df.join(F.broadcast(cuts), groups, "inner").withColumn(
        "_bucket", F.size(F.filter(F.col("_cuts"), lambda c: c < v))).drop("_cuts")
    totals = bucketed.groupBy(*groups, "_bucket").agg(*[F.sum(w).alias(f"_tot_{w}") for w in weight_cols])
    w_off = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(f"_tot_{w}").over(w_off), F.lit(0)).alias(f"_off_{w}") for w in weight_cols])
    w_in = Window.partitionBy(*groups, "_bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    out = bucketed.join(F.broadcast(offsets), [*groups, "_bucket"], "inner").select(
        *bucketed.columns,
        *[(F.col(f"_off_{w}") + F.coalesce(F.sum(w).over(w_in), F.lit(0))).alias(f"{w}_below")
          for w in weight_cols])
    return out.drop("_bucket", _GROUP)


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """One row per (group, non-null value) with its row count ``_n``."""
    return df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(
        F.count(F.lit(1)).alias("_n"))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], names: Sequence[str], n_buckets: int = 64) -> DataFrame:
    """Exact quantiles per group with linear interpolation between order statistics.

    The quantile at ``p`` sits at 0-based position ``p * (n - 1)`` of the sorted non-null
    values, as in NumPy's default. Returns the group columns, ``n`` and one column per name.
    """
    counts = stored(value_counts(df, group_cols, value_col), "value-counts")
    return quantiles_from_counts(counts, group_cols, value_col, probs, names, n_buckets)


def quantiles_from_counts(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                          probs: Sequence[float], names: Sequence[str], n_buckets: int = 64) -> DataFrame:
    """``exact_quantiles`` over a table of distinct values with their counts ``_n``.

    Values are counted per range first. Only the ranges in which a quantile lies, at most two for each, are sorted.
    """
    keyed = counts.withColumn(_GROUP, group_key(group_cols))
    shares = [i / n_buckets for i in range(1, n_buckets)]
    # One row per group.
    cuts = F.broadcast(keyed.groupBy(_GROUP).agg(
        F.percentile_approx(value_col, shares, 20 * n_buckets).alias("_cuts"), F.sum("_n").alias("n")))
    v = F.col(value_col)
    ranged = keyed.join(cuts, _GROUP).withColumn("_bucket", F.size(F.filter("_cuts", lambda c: c < v))).drop("_cuts")
    places = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    ends = [(F.floor(place), F.ceil(place)) for place in places]
    earlier = Window.partitionBy(_GROUP).orderBy("_bucket")
    totals = ranged.groupBy(_GROUP, "n", "_bucket").agg(F.sum("_n").alias("_size")).withColumn(
        "_before", F.sum("_size").over(earlier) - F.col("_size"))
    wanted = F.exists(F.array(*[r for pair in ends for r in pair]), lambda r: (r >= F.col("_before")) & (r < F.col("_before") + F.col("_size")))
    hit = F.broadcast(totals.where(wanted).select(_GROUP, "_bucket", "_before"))
    within = Window.partitionBy(_GROUP, "_bucket").orderBy(value_col)
    first = F.col("_before") + F.sum("_n").over(within) - F.col("_n")
    placed = ranged.join(hit, [_GROUP, "_bucket"]).withColumn("_first", first)
    at = lambda r: F.max(F.when((F.col("_first") <= r) & (r < F.col("_first") + F.col("_n")), v))
    found = placed.groupBy(_GROUP, *group_cols, "n").agg(*[at(r).alias(f"_{side}{i}") for i, pair in enumerate(ends) for side, r in zip(("lo", "hi"), pair)])
    between = [F.col(f"_lo{i}") + (place - F.floor(place)) * (F.col(f"_hi{i}") - F.col(f"_lo{i}")) for i, place in enumerate(places)]
    return found.select(*group_cols, "n", *[q.alias(name) for q, name in zip(between, names, strict=True)])


def rank_sum_stats(df: DataFrame, value_col: str, label_col: str) -> DataFrame:
    """Pairwise-comparison totals of a two-sample rank test, as one row.

    ``label_col`` is 0 or 1. Returns ``n0``, ``n1``, ``u0`` = number of (label-0, label-1)
    pairs where the label-0 value is larger, ties counting half (the Mann-Whitney U of
    sample 0), and ``tie_term`` = sum of ``t^3 - t`` over tie groups of size ``t`` (as a
    double, since ``t^3`` overflows a long). ``u1 = n0 n1 - u0``.
    """
    counts = df.where(F.col(value_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(value_col).agg(
        F.sum(F.when(F.col(label_col) == 0, 1).otherwise(0)).cast("long").alias("_c0"),
        F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).cast("long").alias("_c1"),
    )
    cum = cumulative_below(counts, [], value_col, ["_c1"])
    t = (F.col("_c0") + F.col("_c1")).cast("double")
    return cum.agg(
        F.coalesce(F.sum("_c0"), F.lit(0)).cast("long").alias("n0"),
        F.coalesce(F.sum("_c1"), F.lit(0)).cast("long").alias("n1"),
        F.coalesce(F.sum(F.col("_c0").cast("double") * (F.col("_c1_below") + 0.5 * F.col("_c1"))),
                   F.lit(0.0)).alias("u0"),
        F.coalesce(F.sum(t * t * t - t), F.lit(0.0)).alias("tie_term"),
    )


def roc_auc(scored: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Area under the ROC curve as one row ``roc_auc``: the share of (positive, negative)
    pairs where the positive scores higher, ties counting half; null without both classes."""
    s = rank_sum_stats(scored, score_col, label_col)
    # u0 counts pairs where the negative (label 0) scores higher; the rest favour positives.
    return s.select(F.when((F.col("n0") > 0) & (F.col("n1") > 0),
                           1.0 - F.col("u0") / (F.col("n0").cast("double") * F.col("n1"))).alias("roc_auc"))
