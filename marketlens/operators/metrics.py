"""Classification metrics over any scored DataFrame (label, prediction, score columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ranks import roc_auc


def confusion_counts(pred: DataFrame, label: str = "label_high", prediction: str = "prediction") -> DataFrame:
    """One row with tn, fp, fn and tp (empty cells are 0)."""
    y, p = F.col(label), F.col(prediction)
    return pred.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def _div(a, b):
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def binary_report(pred: DataFrame, label: str = "label_high", prediction: str = "prediction",
                  score: str = "probability") -> DataFrame:
    """One row: confusion counts, accuracy, per-class precision / recall / F1, supports,
    macro and weighted F1, and ROC AUC of ``score`` (ties count half). Zero denominators give 0."""
    c = confusion_counts(pred, label, prediction)
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    out = c.select(
        "tn", "fp", "fn", "tp",
        _div(tp + tn, n).alias("accuracy"),
        p1.alias("precision_1"), r1.alias("recall_1"), _div(2 * p1 * r1, p1 + r1).alias("f1_1"),
        p0.alias("precision_0"), r0.alias("recall_0"), _div(2 * p0 * r0, p0 + r0).alias("f1_0"),
        (tn + fp).alias("support_0"), (tp + fn).alias("support_1"))
    out = out.withColumns({
        "macro_f1": (F.col("f1_0") + F.col("f1_1")) / 2,
        "weighted_f1": _div(F.col("f1_0") * F.col("support_0") + F.col("f1_1") * F.col("support_1"),
                            F.col("support_0") + F.col("support_1")),
    })
    auc = roc_auc(pred, score, label).select(F.col("roc_auc"))
    # Both sides are single aggregate rows; the scalar subquery attaches the AUC without a join.
    return out.withColumn("roc_auc", auc.scalar())


def long_metrics(report: DataFrame, names: list[str], *kept: str) -> DataFrame:
    """Turn a report into (metric, value) rows, each with the columns ``kept``."""
    return report.select(*kept, F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])).alias("m")
    ).select(*kept, "m.metric", "m.value")
