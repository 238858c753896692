"""Review-score prediction: feature table, split, preprocessing, models and evaluation.

The label is whether an order's latest review scores 4 or 5. Several features describe
the delivery outcome, so this is an after-delivery model and its scores are optimistic
for predicting reviews before delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import delivered_flag, late_flag, nan_to_null
from marketlens.operators.boosting import BoostedTrees
from marketlens.operators.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    Preprocessor,
    exact_medians,
    fit_preprocessor,
    long_numeric,
    review_features,
    scaled,
)
from marketlens.operators.forest import ForestTrees
from marketlens.operators.metrics import binary_report, long_metrics
from marketlens.operators.picks import latest_review_labels
from marketlens.operators.random_trees import RandomTrees
from marketlens.operators.sampling import first_by_hash
from marketlens.session import ensure_checkpoint_dir, new_output_dir, stored
from marketlens.sources.tables import read_tables

SEED = 42


def review_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reviewed order with the model's features, label and score."""
    return review_features(read_tables(spark, data_dir))


def correlation_matrix(df: DataFrame, cols=NUMERIC_FEATURES) -> DataFrame:
    """Pearson correlation of every ordered pair after inf -> null -> median filling.

    All pairs are computed in one aggregate pass; a constant feature gives null.
    """
    df = stored(df.select(*cols), "model-features")
    meds = exact_medians(df, cols)
    filled = df.select(*[F.coalesce(nan_to_null(F.col(c)), F.lit(meds[c]).cast("double")).alias(c) for c in cols])
    aggs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if j < i:
                continue
            aggs.append(F.covar_pop(x, y).alias(f"c_{i}_{j}"))
    aggs += [F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)]
    wide = filled.agg(*aggs)
    cells = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            a, b = min(i, j), max(i, j)
            denom = F.col(f"s_{i}") * F.col(f"s_{j}")
            corr = F.when(denom > 0, F.col(f"c_{a}_{b}") / denom)
            cells.append(F.struct(F.lit(x).alias("feature_x"), F.lit(y).alias("feature_y"), corr.alias("corr")))
    return wide.select(F.explode(F.array(*cells)).alias("c")).select("c.feature_x", "c.feature_y", "c.corr")


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the numeric model features after median filling."""
    return correlation_matrix(review_feature_table(spark, data_dir))


def approx_medians(df: DataFrame, cols=NUMERIC_FEATURES, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and exact non-null count per numeric feature, from quantile sketches."""
    long = long_numeric(df, cols)
    got = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"),
                                      F.percentile_approx("value", 0.5, accuracy).alias("median_approx"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return names.join(got, "feature", "left").select("feature", F.coalesce("n", F.lit(0)).alias("n"),
                                                     "median_approx")


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based medians of the numeric model features, for filling at scale."""
    return approx_medians(review_feature_table(spark, data_dir))


def export_features(feat: DataFrame, path: str, n: int = 10_000) -> DataFrame:
    """Write the first ``n`` rows by order id as one headered CSV file and read it back."""
    cols = ["order_id", "label_high", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    first = feat.select(*cols).orderBy("order_id").limit(n)
    first.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
    schema = ", ".join(["order_id STRING", "label_high INT"] + [f"{c} DOUBLE" for c in NUMERIC_FEATURES] +
                       [f"{c} STRING" for c in CATEGORICAL_FEATURES])
    return feat.sparkSession.read.schema(schema).option("header", True).csv(path)


def export_review_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the first 10,000 model rows by order id as one CSV file and read it back."""
    path = out_path or new_output_dir(spark, "review_features_csv")
    return export_features(review_feature_table(spark, data_dir), path)


def split_train_test(feat: DataFrame, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Seeded stratified split: each label class puts ``round(test_share * c)`` of its orders in test."""
    dealt = first_by_hash(feat, ["label_high"], "order_id", seed, F.bround(F.col("stratum_rows") * test_share, 0))
    return dealt.withColumn("split", F.when(F.col("chosen"), F.lit("test")).otherwise(F.lit("train"))).drop(
        "chosen", "stratum_rows")


def labelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of the feature table with their label, without the joins of the features."""
    t = read_tables(spark, data_dir)
    return t.orders.select("order_id").join(
        latest_review_labels(t.reviews).select("order_id", "label_high"), "order_id")


def stratified_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of reviewed orders that keeps label shares."""
    return split_train_test(labelled_orders(spark, data_dir)).select("order_id", "label_high", "split")


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with their train / test split, kept for reuse by several models."""
    ensure_checkpoint_dir(spark)
    return stored(split_train_test(stored(review_feature_table(spark, data_dir), "review-features")), "review-split")


def _prepared(spark: SparkSession, data_dir: str, scale: bool = False, split: DataFrame | None = None, fitted: Preprocessor | None = None):
    """Feature vectors and their preprocessing; ``fitted`` is one without scaling from the same split."""
    split = split if split is not None else _split(spark, data_dir)
    train = split.where(F.col("split") == "train")
    pre = fitted or fit_preprocessor(train)
    pre = scaled(pre, train) if scale else pre
    data = stored(pre.transform(split).select("order_id", "label_high", "split", "features"), "model-vectors")
    return data, pre


def review_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review-model row as a dense feature vector (fitted on training rows), as an array."""
    data, _ = _prepared(spark, data_dir)
    return data.select("order_id", "label_high", "split", vector_to_array("features").alias("features"))


#: Boosting set-ups, each of 600 rounds at rate 0.05.
BOOSTERS = {
    "leaves_31": BoostedTrees(max_leaves=31, max_depth=64, leaf_penalty=0.0),
    "depth_6": BoostedTrees(max_depth=6),
    "depth_6_l2_3": BoostedTrees(max_depth=6, leaf_penalty=3.0, row_share=1.0, feature_share=1.0),
}

MODELS = {
    "random_forest": lambda: ForestTrees(trees=300, max_depth=30, seed=SEED),
    "extra_trees": lambda: RandomTrees(trees=400, seed=SEED),
    "logistic_regression": None,
    "boosted_trees": lambda: BOOSTERS["depth_6"],
}


def _logistic(n_train: int) -> LogisticRegression:
    # An L2 penalty of strength 1 on the summed loss is regParam = 1 / n on MLlib's mean loss.
    return LogisticRegression(maxIter=2000, regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                              standardization=False, labelCol="label_high", featuresCol="features", tol=1e-8)


def _scored(fitted, test: DataFrame) -> DataFrame:
    scored = fitted.transform(test).select(
        "order_id", "label_high", vector_to_array("probability")[1].alias("probability"))
    return scored.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))


def fit_and_score(spark: SparkSession, data_dir: str, model: str, rows_per_partition: int = 250_000,
                  split: DataFrame | None = None, prepared: tuple | None = None):
    """Fit one model on the training rows and score the test rows; ``prepared`` is the result of ``_prepared``."""
    data, pre = prepared or _prepared(spark, data_dir, scale=(model == "logistic_regression"), split=split)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    est = MODELS[model]() if MODELS[model] else None
    if isinstance(est, BoostedTrees | ForestTrees | RandomTrees):
        fitted = est.fit(train, pre.level_widths())
        return _scored(fitted, test), fitted, pre
    n_train = train.count()
    # Iterative trainers run one or more jobs per round; partitions sized by rows keep
    # every task busy at scale without paying per-task overhead on small inputs.
    train = train.repartition(max(1, -(-n_train // rows_per_partition))).persist()
    fitted = (est or _logistic(n_train)).fit(train)
    train.unpersist()
    return _scored(fitted, test), fitted, pre


def review_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 300 trees; scores of the held-out orders."""
    return fit_and_score(spark, data_dir, "random_forest")[0]


def review_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """400 extremely randomised trees without bootstrap; scores of the held-out orders."""
    return fit_and_score(spark, data_dir, "extra_trees")[0]


def review_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression on standardised numerics; held-out scores."""
    return fit_and_score(spark, data_dir, "logistic_regression")[0]


def review_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees, 600 rounds; scores of the held-out orders."""
    return fit_and_score(spark, data_dir, "boosted_trees")[0]


REPORT_METRICS = ["tn", "fp", "fn", "tp", "accuracy", "precision_1", "recall_1", "f1_1", "precision_0", "recall_0",
                  "f1_0", "support_0", "support_1", "macro_f1", "weighted_f1", "roc_auc"]
COMPARED_MODELS = ("random_forest", "extra_trees", "logistic_regression", "boosted_trees")


def _ranked(scores: dict[str, DataFrame], name: str) -> DataFrame:
    """A report for each entry of ``scores`` in column ``name``, ranked by F1, then ROC AUC, accuracy and name."""
    reports = [stored(binary_report(s).select(F.lit(n).alias(name), "*"), "model-report") for n, s in scores.items()]
    order = [F.col("f1_1").desc(), F.col("roc_auc").desc(), F.col("accuracy").desc(), F.col(name).asc()]
    # One row per model.
    return reduce(DataFrame.unionByName, reports).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


CLASS_1 = "precision_1 AS precision", "recall_1 AS recall", "f1_1 AS f1"


def _prepared_for(spark: SparkSession, data_dir: str, models: Sequence[str]) -> dict[str, tuple]:
    """``_prepared`` for each model, all from one split; fill values and levels are only found once."""
    split = _split(spark, data_dir)
    fitted = fit_preprocessor(split.where(F.col("split") == "train"))
    scales = {name: name == "logistic_regression" for name in models}
    prepared = {scale: _prepared(spark, data_dir, scale, split, fitted) for scale in set(scales.values())}
    return {name: prepared[scale] for name, scale in scales.items()}


def _compared(spark: SparkSession, data_dir: str, models: Sequence[str]) -> DataFrame:
    prepared = _prepared_for(spark, data_dir, models)

    def scores(name: str) -> DataFrame:
        return stored(fit_and_score(spark, data_dir, name, prepared=prepared[name])[0], "scores")

    # The fits are independent and each leaves cores idle between its many short jobs, so they run side by side.
    with ThreadPoolExecutor(len(models)) as pool:
        return _ranked(dict(zip(models, pool.map(scores, models), strict=True)), "model")


def review_model_comparison(spark: SparkSession, data_dir: str, models: Sequence[str] = COMPARED_MODELS) -> DataFrame:
    """Fit each model on the same split and rank by F1, ROC AUC and accuracy on the test rows."""
    return _compared(spark, data_dir, models).selectExpr("model", "accuracy", *CLASS_1, "roc_auc", "rank")


def review_winner_report(spark: SparkSession, data_dir: str, models: Sequence[str] = COMPARED_MODELS) -> DataFrame:
    """Every metric of the model that ranks first: what it gets right and wrong in each class."""
    best = _compared(spark, data_dir, models).where("rank = 1")
    metrics = long_metrics(best, REPORT_METRICS, "model")
    return metrics.select("model", "metric", "value")


def review_booster_comparison(spark: SparkSession, data_dir: str, setups: dict[str, BoostedTrees] = BOOSTERS) -> DataFrame:
    """Fit boosted trees with a limit on leaves, on depth, and with a stronger penalty on one split, and rank them."""
    data, pre = _prepared(spark, data_dir)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    with ThreadPoolExecutor(len(setups)) as pool:
        scores = pool.map(lambda s: stored(_scored(s.fit(train, pre.level_widths()), test), "scores"), setups.values())
        ranked = _ranked(dict(zip(setups, scores, strict=True)), "setup")
    return ranked.selectExpr("setup", "tn", "fp", "fn", "tp", "accuracy", *CLASS_1, "roc_auc", "rank")


def score_every_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order with a saved and reloaded review model, to find unhappy customers who left no review."""
    path = new_output_dir(spark, "review-model")
    _, fitted, pre = fit_and_score(spark, data_dir, "random_forest")
    fitted.save(f"{path}/forest")
    pre.save(f"{path}/preprocessing")
    model = type(fitted).load(f"{path}/forest")
    split = stratified_train_test_split(spark, data_dir).select("order_id", "split")
    orders = review_features(read_tables(spark, data_dir), reviewed_only=False).join(split, "order_id", "left")
    scored = model.transform(Preprocessor.load(spark, f"{path}/preprocessing").transform(orders))
    probability = vector_to_array("probability")[1]
    return scored.select(
        "order_id", "label_high", F.coalesce("split", F.lit("new")).alias("split"), probability.alias("probability"),
        (probability >= 0.5).cast("int").alias("prediction"))


def review_feature_importance(spark: SparkSession, data_dir: str, top_n: int = 20,
                              models=("random_forest", "logistic_regression")) -> DataFrame:
    """Top expanded features per model: tree importances, or absolute coefficients of the linear model."""
    rows = []
    prepared = _prepared_for(spark, data_dir, models)
    with ThreadPoolExecutor(len(models)) as pool:
        fits = list(pool.map(lambda name: fit_and_score(spark, data_dir, name, prepared=prepared[name]), models))
    for name, (_, fitted, pre) in zip(models, fits, strict=True):
        names = pre.feature_names()
        if name == "logistic_regression":
            values = [abs(v) for v in fitted.coefficients.toArray()]
        else:
            values = fitted.importances
        ranked = sorted(zip(names, values), key=lambda x: (-x[1], x[0]))[:top_n]
        rows += [(name, i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")


def rule_score_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a fixed delivery-based score (0.9 on time, 0.5 late, 0.1 undelivered) against the labels."""
    t = read_tables(spark, data_dir)
    delivered, estimated = "order_delivered_customer_date", "order_estimated_delivery_date"
    labels = latest_review_labels(t.reviews).select("order_id", "label_high")
    score = (F.when(delivered_flag(delivered) == 0, F.lit(0.1))
             .when(late_flag(delivered, estimated) == 1, F.lit(0.5)).otherwise(F.lit(0.9)))
    scored = t.orders.join(labels, "order_id").select("order_id", "label_high", score.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))
    rep = binary_report(stored(scored, "scores"))
    return long_metrics(rep, REPORT_METRICS)


# The review-model feature table in plain SQL (DuckDB dialect); tests compare with it.
REVIEW_FEATURE_TABLE_SQL = """
WITH lab AS (
  SELECT order_id, review_score, CAST(review_score >= 4 AS INTEGER) AS label_high FROM (
    SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY order_id
      ORDER BY review_answer_timestamp DESC NULLS FIRST, review_id DESC) = 1)
  WHERE review_score BETWEEN 1 AND 5),
items AS (
  SELECT order_id, count(*) AS n_items, sum(price) AS total_price, sum(freight_value) AS total_freight,
         avg(price) AS avg_item_price, max(price) AS max_item_price,
         arg_min(seller_id, order_item_id) AS first_seller
  FROM order_lines GROUP BY 1),
top AS (SELECT order_id, product_id FROM order_lines
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY price DESC, order_item_id) = 1),
pay AS (SELECT order_id, sum(payment_value) AS payment_total, count(*) AS n_payments,
               arg_min(payment_type, payment_sequential) AS primary_payment FROM order_payments GROUP BY 1),
cent AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lon
         FROM zip_points GROUP BY 1),
base AS (
  SELECT o.*, l.label_high, l.review_score, i.*, p.payment_total, p.n_payments, p.primary_payment,
         c.product_category_name_english AS category_en, pr.product_weight_g, pr.product_length_cm,
         pr.product_height_cm, pr.product_width_cm, b.customer_state,
         bc.lat AS la1, bc.lon AS lo1, sc.lat AS la2, sc.lon AS lo2
  FROM shop_orders o JOIN lab l USING (order_id)
  LEFT JOIN items i USING (order_id) LEFT JOIN pay p USING (order_id) LEFT JOIN top t USING (order_id)
  LEFT JOIN products pr ON pr.product_id = t.product_id
  LEFT JOIN category_names c ON c.product_category_name = pr.product_category_name
  LEFT JOIN buyers b ON b.customer_id = o.customer_id LEFT JOIN cent bc ON bc.zip = b.customer_zip_code_prefix
  LEFT JOIN merchants m ON m.seller_id = i.first_seller LEFT JOIN cent sc ON sc.zip = m.seller_zip_code_prefix)
SELECT CAST(n_items AS DOUBLE) AS n_items, total_price, total_freight, avg_item_price, max_item_price, payment_total,
  CAST(n_payments AS DOUBLE) AS n_payments, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
  (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0
    AS purchase_to_delivery_days,
  (epoch_us(order_delivered_carrier_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0
    AS purchase_to_carrier_days,
  (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0
    AS eta_diff_days,
  CAST(order_delivered_customer_date IS NOT NULL AS DOUBLE) AS delivered_flag,
  CAST(coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS DOUBLE) AS late_flag,
  CAST(year(order_purchase_timestamp) AS DOUBLE) AS purchase_year,
  CAST(month(order_purchase_timestamp) AS DOUBLE) AS purchase_month,
  CAST(isodow(order_purchase_timestamp) - 1 AS DOUBLE) AS purchase_dow,
  2 * 6371.0 * asin(sqrt(pow(sin(radians(la1 - la2) / 2), 2)
    + cos(radians(la2)) * cos(radians(la1)) * pow(sin(radians(lo1 - lo2) / 2), 2))) AS cust_seller_distance_km,
  order_id, category_en, primary_payment, customer_state, label_high, review_score
FROM base
"""
