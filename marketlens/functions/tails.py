"""Tail probabilities of the normal and chi-square distributions as Column expressions.

Spark has no ``erfc`` or incomplete gamma function, but its runtime ships Apache
Commons Math, and ``reflect`` calls a static Java method per row inside the JVM. These
expressions run on aggregated rows (one per test), so the reflection cost is negligible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SQRT2 = 2.0 ** 0.5


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided normal p-value ``2 * (1 - Phi(|z|)) = erfc(|z| / sqrt 2)``; null for null z."""
    return F.when(z.isNull(), F.lit(None).cast("double")).otherwise(
        _reflect_double("org.apache.commons.math3.special.Erf", "erfc", F.abs(z) / F.lit(_SQRT2))
    )


def chi2_upper_tail(stat: Column, dof: Column) -> Column:
    """Upper tail ``P(X >= stat)`` of a chi-square variable with ``dof`` degrees of freedom.

    Computed as the regularised upper incomplete gamma ``Q(dof / 2, stat / 2)``.
    """
    return F.when(stat.isNull() | dof.isNull() | (dof <= 0), F.lit(None).cast("double")).otherwise(
        _reflect_double(
            "org.apache.commons.math3.special.Gamma", "regularizedGammaQ", dof.cast("double") / 2.0, stat / 2.0
        )
    )
