"""Laws of the split, the segments and a fitted model on the sf0.01 tables."""

import numpy as np

from marketlens.operators.metrics import binary_report
from marketlens.plans import reviews


def test_split_is_complete_disjoint_and_stratified(spark, sf001):
    split = reviews.stratified_train_test_split(spark, sf001).persist()
    feat = reviews.review_feature_table(spark, sf001)
    assert split.count() == split.select("order_id").distinct().count() == feat.count()
    per = {(r["label_high"], r["split"]): r["count"] for r in split.groupBy("label_high", "split").count().collect()}
    for label in (0, 1):
        c = per.get((label, "train"), 0) + per.get((label, "test"), 0)
        assert abs(per.get((label, "test"), 0) - round(0.2 * c)) <= 1
    test_share = per[(1, "test")] / (per[(1, "test")] + per[(0, "test")])
    train_share = per[(1, "train")] / (per[(1, "train")] + per[(0, "train")])
    assert abs(test_share - train_share) < 0.01
    again = reviews.stratified_train_test_split(spark, sf001)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_logistic_model_beats_majority(spark, sf001):
    scored = reviews.review_logistic_regression(spark, sf001).persist()
    rep = binary_report(scored).first()
    majority = max(rep["support_0"], rep["support_1"]) / (rep["support_0"] + rep["support_1"])
    assert scored.count() == scored.select("order_id").distinct().count()
    assert rep["accuracy"] >= majority
    assert rep["roc_auc"] >= 0.6


def test_rule_score_metrics_agree_with_counts(spark, sf001):
    m = {r["metric"]: r["value"] for r in reviews.rule_score_evaluation(spark, sf001).collect()}
    n = m["tn"] + m["fp"] + m["fn"] + m["tp"]
    assert m["accuracy"] == (m["tn"] + m["tp"]) / n
    assert m["support_1"] == m["tp"] + m["fn"] and 0 <= m["roc_auc"] <= 1


def test_dashboard_on_written_fact_equals_rebuilt(spark, sf001):
    from marketlens.plans import dashboard, orders

    written = orders.build_order_fact(spark, sf001)
    path = written.inputFiles()[0].split("/purchase_month=")[0]
    for report in (dashboard.dashboard_headline_kpis, dashboard.dashboard_monthly_trend,
                   dashboard.dashboard_top_late_categories):
        kw = {"start": "2020-03-01", "end": "2020-06-30", "states": (), "categories": ()}
        a = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in report(spark, sf001, **kw).collect())
        b = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in report(spark, sf001, fact_path=path, **kw).collect())
        assert a == b
