"""The approximate reports stay within their stated error of the exact answers on sf0.01."""

import math

import numpy as np

from marketlens.plans import dashboard, reviews


def test_approx_boxes_within_rank_error(spark, sf001):
    rows = dashboard.dashboard_rows(spark, sf001).select("late_flag", "lead_time_days", "freight_value").toPandas()
    for r in dashboard.dashboard_approx_box_stats(spark, sf001).collect():
        vals = np.sort(rows.loc[rows["late_flag"] == r["late_flag"], r["measure"]].dropna().to_numpy())
        n = len(vals)
        assert r["n"] == n and r["min"] == vals[0] and r["max"] == vals[-1]
        assert r["min"] <= r["q1"] <= r["median"] <= r["q3"] <= r["max"]
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            lo = np.searchsorted(vals, r[name], side="left") + 1
            hi = np.searchsorted(vals, r[name], side="right")
            target = math.ceil(p * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_orders_within_five_percent(spark, sf001):
    exact = {r["purchase_month"]: r for r in dashboard.dashboard_monthly_trend(spark, sf001).collect()}
    approx = {r["purchase_month"]: r for r in dashboard.approx_monthly_distinct_orders(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for m, r in approx.items():
        assert abs(r["orders_approx"] - exact[m]["orders"]) <= 0.05 * exact[m]["orders"]
        assert math.isclose(r["late_rate"], exact[m]["late_rate"], rel_tol=1e-12)


def test_approx_medians_within_rank_error(spark, sf001):
    feat = reviews.review_feature_table(spark, sf001).toPandas()
    for r in reviews.approx_feature_medians(spark, sf001).collect():
        vals = np.sort(feat[r["feature"]].replace([np.inf, -np.inf], np.nan).dropna().to_numpy())
        n = len(vals)
        assert r["n"] == n
        if n == 0:
            assert r["median_approx"] is None
            continue
        lo = np.searchsorted(vals, r["median_approx"], side="left") + 1
        hi = np.searchsorted(vals, r["median_approx"], side="right")
        assert lo - 0.001 * n <= math.ceil(n / 2) <= hi + 0.001 * n
