"""Grouped significance tests over aggregated count tables.

Every test takes long-form counts (one row per group and cell) and handles all groups
in one plan: group totals come from windows partitioned by the group keys, so cities or
other families never loop on the driver. The inputs are already aggregated (a few rows
per group), so these windows are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import clip
from marketlens.functions.tails import chi2_upper_tail, normal_two_sided_p


def _family(group_cols: Sequence[str]) -> Window:
    return Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()


def chi2_two_columns(cells: DataFrame, group_cols: Sequence[str], a_col: str, b_col: str) -> DataFrame:
    """Pearson chi-square of an r x 2 table per group, without continuity correction.

    ``cells`` holds one row per table row with the two counts. Returns the group columns,
    ``n_rows``, ``chi2``, ``dof = n_rows - 1`` and the upper-tail ``p_value``; all three are
    null when a column total is 0 or there are fewer than two rows. Empty cells count.
    """
    w = _family(group_cols)
    a, b = F.col(a_col).cast("double"), F.col(b_col).cast("double")
    with_tot = cells.select(
        *group_cols, a.alias("_a"), b.alias("_b"),
        F.sum(a).over(w).alias("_ca"), F.sum(b).over(w).alias("_cb"))
    with_tot = with_tot.withColumns({"_r": F.col("_a") + F.col("_b"), "_n": F.col("_ca") + F.col("_cb")})
    ea = F.col("_r") * F.col("_ca") / F.col("_n")
    eb = F.col("_r") * F.col("_cb") / F.col("_n")
    term = F.try_divide(F.pow(F.col("_a") - ea, 2), ea) + F.try_divide(F.pow(F.col("_b") - eb, 2), eb)
    agg = with_tot.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.sum(term).alias("_chi2"),
        F.first("_ca").alias("_ca"), F.first("_cb").alias("_cb"))
    valid = (F.col("n_rows") >= 2) & (F.col("_ca") > 0) & (F.col("_cb") > 0)
    dof = F.when(valid, F.col("n_rows") - 1).cast("int")
    chi2 = F.when(valid, F.col("_chi2"))
    return agg.select(*group_cols, "n_rows", chi2.alias("chi2"), dof.alias("dof"),
                      chi2_upper_tail(chi2, dof).alias("p_value"))


def rate_vs_pooled(cells: DataFrame, group_cols: Sequence[str], n_col: str, x_col: str,
                   pooled_name: str = "p_overall", z_crit: float = 1.96, pooled: Column | None = None) -> DataFrame:
    """Test each cell's rate ``x / n`` against its group's pooled rate, two-sided.

    ``z = (p - p0) / sqrt(p (1 - p) / n)`` with the cell's own rate in the variance. A
    rate of 0 or 1 has no variance: z is null and the p-value is 0 when the rate differs
    from the pooled one, else 1. Adds the Wald interval ``p -/+ z_crit * se`` clipped to
    [0, 1]. A caller with very many cells in one group passes the ``pooled`` rate itself.
    """
    w = _family(group_cols)
    n = F.col(n_col).cast("double")
    x = F.col(x_col).cast("double")
    out = cells.withColumns({
        "late_rate": x / n,
        pooled_name: F.sum(x).over(w) / F.sum(n).over(w) if pooled is None else pooled,
    })
    p = F.col("late_rate")
    p0 = F.col(pooled_name)
    se = F.sqrt(p * (1 - p) / n)
    degenerate = (p == 0) | (p == 1)
    z = F.when(degenerate, F.lit(None).cast("double")).otherwise((p - p0) / se)
    out = out.withColumn("z", z)
    pval = F.when(degenerate, F.when(p != p0, F.lit(0.0)).otherwise(F.lit(1.0))).otherwise(
        normal_two_sided_p(F.col("z")))
    return out.withColumns({
        "p_value": pval,
        "ci_lower": clip(p - z_crit * se, 0.0, 1.0),
        "ci_upper": clip(p + z_crit * se, 0.0, 1.0),
    })


def bonferroni(tests: DataFrame, group_cols: Sequence[str], p_col: str = "p_value", alpha: float = 0.05,
               n_tests: Column | None = None) -> DataFrame:
    """``p_adj = min(1, m p)`` over each family of ``m`` tests; significant when below ``alpha``.

    A caller with very many tests in one family passes their number itself.
    """
    m = F.count(F.lit(1)).over(_family(group_cols)) if n_tests is None else n_tests
    adj = F.least(F.lit(1.0), m * F.col(p_col))
    return tests.withColumn("p_adj", adj).withColumn("significant", F.col("p_adj") < alpha)


def holm(tests: DataFrame, group_cols: Sequence[str], p_col: str = "p_value", tie_cols: Sequence[str] = (),
         alpha: float = 0.05) -> DataFrame:
    """Holm's step-down adjustment per family; significant when ``p_adj <= alpha``.

    With p ascending, ``p_adj`` is the running maximum of ``min(1, (m - i + 1) p_i)``.
    """
    fam = _family(group_cols)
    ordered = fam.orderBy(F.col(p_col).asc(), *[F.col(c).asc() for c in tie_cols])
    out = tests.withColumns({
        "_m": F.count(F.lit(1)).over(fam),
        "_i": F.row_number().over(ordered),
    })
    step = F.least(F.lit(1.0), (F.col("_m") - F.col("_i") + 1) * F.col(p_col))
    out = out.withColumn("_step", step)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = out.withColumn("p_adj", F.max("_step").over(running)).drop("_m", "_i", "_step")
    return out.withColumn("significant", F.col("p_adj") <= alpha)


def direction(significant: Column, rate: Column, pooled: Column) -> Column:
    """``Worse`` / ``Better`` for a significant rate above / below the pooled rate, else ``No sig diff``."""
    return (F.when(significant & (rate > pooled), F.lit("Worse"))
            .when(significant & (rate < pooled), F.lit("Better"))
            .otherwise(F.lit("No sig diff")))


def two_proportion_z(x1: Column, n1: Column, x2: Column, n2: Column) -> tuple[Column, Column]:
    """Pooled two-proportion z statistic and its two-sided p-value (z null when undefined)."""
    x1, n1, x2, n2 = (c.cast("double") for c in (x1, n1, x2, n2))
    pooled = (x1 + x2) / (n1 + n2)
    denom = F.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))
    z = F.when(denom > 0, (x1 / n1 - x2 / n2) / denom)
    return z, normal_two_sided_p(z)
