"""Ways to make the review model notice low scores, which are rare.

The forest is fitted on the same training rows with class weights, with as many high as low scores, or
as it is with a higher threshold, and each way is judged on the same held-out orders.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.metrics import binary_report
from marketlens.operators.sampling import first_by_hash
from marketlens.plans.reviews import MODELS, SEED, _prepared, _scored
from marketlens.session import stored

#: Thresholds tried, from 0.5 to 1.
STEPS = 200


def best_threshold(scores: DataFrame) -> float:
    """The threshold from 0.5 on with the highest mean recall of both classes; the lowest on ties."""
    step = F.floor(F.col("probability") * STEPS).cast("int")
    counts = scores.groupBy(step.alias("step")).agg(
        F.count_if(F.col("label_high") == 0).alias("low"), F.count_if(F.col("label_high") == 1).alias("high")).collect()
    n_low, n_high = max(1, sum(r["low"] for r in counts)), max(1, sum(r["high"] for r in counts))

    def mean_recall(k: int) -> float:
        return sum(r["low"] for r in counts if r["step"] < k) / n_low + sum(r["high"] for r in counts if r["step"] >= k) / n_high

    return max(range(STEPS // 2, STEPS + 1), key=lambda k: (mean_recall(k), -k)) / STEPS


def review_imbalance_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the review forest catches low scores as it is, with class weights, undersampling and a tuned threshold.

    The threshold is chosen on a fifth of the training rows, by a forest that is fitted on the others.
    """
    data, pre = _prepared(spark, data_dir)
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    sizes = {r["label_high"]: r["count"] for r in train.groupBy("label_high").count().collect()}
    n, smaller = sum(sizes.values()), min(sizes.values(), default=0)
    size = F.when(F.col("label_high") == 1, sizes.get(1, 0)).otherwise(sizes.get(0, 0))
    weighted = train.withColumn("weight", n / (2 * size))
    cut = first_by_hash(train, ["label_high"], "order_id", SEED, F.lit(smaller)).where("chosen").drop("chosen", "stratum_rows")
    dealt = stored(first_by_hash(train, ["label_high"], "order_id", SEED + 1, F.floor(F.col("stratum_rows") / 5)), "threshold-rows")
    fits = {
        "none": (train, None, test),
        "class_weight": (weighted, "weight", test),
        "undersampling": (cut, None, test),
        "threshold": (dealt.where("not chosen"), None, dealt.where("chosen")),
    }

    def fit(job: tuple[DataFrame, str | None, DataFrame]) -> DataFrame:
        rows, weight, held_out = job
        fitted = MODELS["random_forest"]().fit(stored(rows, "fitted-rows"), pre.level_widths(), weight=weight)
        return stored(_scored(fitted, held_out), "scores")

    with ThreadPoolExecutor(len(fits)) as pool:
        scores = dict(zip(fits, pool.map(fit, fits.values()), strict=True))
    thresholds = dict.fromkeys(fits, 0.5) | {"threshold": best_threshold(scores["threshold"])}
    scores["threshold"] = scores["none"]
    return reduce(DataFrame.unionByName, [
        binary_report(scores[name].withColumn("prediction", (F.col("probability") >= t).cast("int"))).select(
            F.lit(name).alias("adjustment"), F.lit(t).alias("threshold"), "tn", "fp", "fn", "tp",
            F.col("precision_1").alias("precision_high"), F.col("recall_1").alias("recall_high"),
            F.col("precision_0").alias("precision_low"), F.col("recall_0").alias("recall_low"))
        for name, t in thresholds.items()])
