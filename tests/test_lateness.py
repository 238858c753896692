"""Reports on what makes deliveries late, against independent computations and their own laws."""

import math

import numpy as np
import pandas as pd
import pytest

from marketlens.plans import dashboard, delivery, lateness, sellers
from tests.compare import duck


def plan_text(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_drivers_match_a_fit_with_one_constant_per_month(spark):
    rng = np.random.default_rng(1)
    n = 400
    rows = pd.DataFrame({"purchase_month": rng.choice(["2020-01", "2020-02", "2020-03"], n), "a": rng.normal(50, 20, n),
                         "b": rng.gamma(2, 9, n)})
    rows["late_flag"] = (rng.random(n) < 0.2 + 0.004 * rows["a"]).astype(int)
    got = lateness.late_drivers(spark.createDataFrame(rows), ("a", "b")).toPandas().set_index("regressor")
    x = np.column_stack([rows["a"], rows["b"], pd.get_dummies(rows["purchase_month"]).to_numpy(float)])
    fit = np.linalg.lstsq(x, rows["late_flag"], rcond=None)[0]
    residual = rows["late_flag"] - x @ fit
    errors = np.sqrt(residual @ residual / (n - 5) * np.diag(np.linalg.inv(x.T @ x)))
    for i, name in enumerate("ab"):
        r = got.loc[name]
        assert math.isclose(r["coefficient"], fit[i], rel_tol=1e-6) and math.isclose(r["std_error"], errors[i], rel_tol=1e-6)
        assert abs(r["p_value"] - math.erfc(abs(fit[i] / errors[i]) / math.sqrt(2))) < 1e-6
    dependent = lateness.late_drivers(spark.createDataFrame(rows.assign(b=2 * rows["a"])), ("a", "b")).toPandas()
    assert dependent["coefficient"].isna().all() and (dependent["n_orders"] == n).all()


def test_drivers_of_stored_orders(spark, sf001):
    got = lateness.late_delivery_drivers(spark, sf001).toPandas()
    assert sorted(got["regressor"]) == sorted(lateness.DRIVERS) and (got["n_orders"] > 0).all()
    assert got["p_value"].between(0, 1).all()


def test_sellers_against_their_pooled_rate(spark, sf001):
    counts = duck(sf001, sellers.SELLER_COUNTS_SQL)
    least = int(counts["n_orders"].quantile(0.9))
    kept = counts[counts["n_orders"] >= least].set_index("seller_id")
    got = sellers.seller_late_rate(spark, sf001, min_orders=least).toPandas()
    assert len(got) == len(kept) > 0
    pooled = kept["late_orders"].sum() / kept["n_orders"].sum()
    for r in got.itertuples():
        n, late = kept.loc[r.seller_id, ["n_orders", "late_orders"]]
        p = late / n
        raw = float(p == pooled) if p in (0, 1) else math.erfc(abs(p - pooled) / math.sqrt(p * (1 - p) / n) / math.sqrt(2))
        assert r.n_orders == n and r.late_orders == late and math.isclose(r.p_overall, pooled)
        assert abs(r.p_value - raw) < 1e-6 and abs(r.p_adj - min(1, raw * len(kept))) < 1e-4
        side = "Worse" if p > pooled else "Better"
        assert r.direction == (side if r.significant else "No sig diff")


def test_reports_scan_only_what_they_use(spark, sf001):
    trend = plan_text(dashboard.dashboard_monthly_trend(spark, sf001))
    assert trend.count("Relation [") == 2 and "review_id" in trend
    assert plan_text(delivery.delivered(spark, sf001, ("lead_time_days", "late_flag"))).count("Relation [") == 1
