"""The statistical reports on the sf0.01 tables against brute-force pandas versions."""

import math

import pandas as pd

from marketlens.plans import cities, delivery


def chi2_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution from the series of the lower incomplete gamma."""
    a, h = dof / 2.0, x / 2.0
    if h == 0:
        return 1.0
    total, n = 0.0, 0
    while True:
        term = math.exp((a + n) * math.log(h) - h - math.lgamma(a + n + 1))
        total += term
        n += 1
        if n > h + 50 and term < 1e-17:
            break
    return max(0.0, 1.0 - total)


def norm_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def chi2_table(late, on_time):
    rows = list(zip(late, on_time))
    n = sum(late) + sum(on_time)
    cl, co = sum(late), sum(on_time)
    stat = 0.0
    for a, b in rows:
        r = a + b
        stat += (a - r * cl / n) ** 2 / (r * cl / n) + (b - r * co / n) ** 2 / (r * co / n)
    return stat, len(rows) - 1


def rate_tests(cells: pd.DataFrame):
    p0 = cells["late_orders"].sum() / cells["n_orders"].sum()
    out = []
    for _, c in cells.iterrows():
        p = c["late_orders"] / c["n_orders"]
        if p in (0.0, 1.0):
            z, pv = None, (0.0 if p != p0 else 1.0)
        else:
            z = (p - p0) / math.sqrt(p * (1 - p) / c["n_orders"])
            pv = norm_p(z)
        out.append((p, p0, z, pv))
    return out


def test_category_chi2_and_posthoc(spark, sf001):
    cont = delivery.late_contingency(spark, sf001).toPandas().sort_values("rank")
    stat, dof = chi2_table(cont["late"].tolist(), cont["on_time"].tolist())
    got = delivery.category_late_chi2(spark, sf001).first()
    assert got["dof"] == dof and math.isclose(got["chi2"], stat, rel_tol=1e-9)
    assert abs(got["p_value"] - chi2_sf(stat, dof)) < 1e-6

    cells = cont.rename(columns={"late": "late_orders"})
    cells["n_orders"] = cells["late_orders"] + cells["on_time"]
    expect = dict(zip(cells["category_en"], rate_tests(cells)))
    m = len(cells)
    for r in delivery.category_posthoc_tests(spark, sf001).collect():
        p, p0, z, pv = expect[r["category_en"]]
        assert math.isclose(r["late_rate"], p) and math.isclose(r["p_overall"], p0)
        assert (r["z"] is None and z is None) or math.isclose(r["z"], z, rel_tol=1e-9)
        assert abs(r["p_value"] - pv) < 1e-6
        assert abs(r["p_adj"] - min(1.0, m * pv)) < 1e-6
        assert r["significant"] == (min(1.0, m * pv) < 0.05)


def test_worst_best(spark, sf001):
    cont = delivery.late_contingency(spark, sf001).toPandas()
    cont["n"] = cont["late"] + cont["on_time"]
    cont["rate"] = cont["late"] / cont["n"]
    w = cont.sort_values(["rate", "n", "category_en"], ascending=[False, False, True]).iloc[0]
    b = cont.sort_values(["rate", "n", "category_en"], ascending=[True, False, True]).iloc[0]
    pooled = (w["late"] + b["late"]) / (w["n"] + b["n"])
    z = (w["rate"] - b["rate"]) / math.sqrt(pooled * (1 - pooled) * (1 / w["n"] + 1 / b["n"]))
    got = delivery.worst_best_category_ztest(spark, sf001).first()
    assert got["worst_category"] == w["category_en"] and got["best_category"] == b["category_en"]
    assert math.isclose(got["z"], z, rel_tol=1e-9) and abs(got["p_value"] - norm_p(z)) < 1e-6


def test_payment_chi2(spark, sf001):
    ct = delivery.payment_late_crosstab(spark, sf001).toPandas()
    stat, dof = chi2_table(ct["on_time"].tolist(), ct["late"].tolist())
    got = delivery.payment_type_late_chi2(spark, sf001).first()
    assert got["dof"] == dof and math.isclose(got["chi2"], stat, rel_tol=1e-9)
    assert abs(got["p_value"] - chi2_sf(stat, dof)) < 1e-6


def test_mann_whitney_matches_average_ranks(spark, sf001):
    d = delivery.delivered(spark, sf001, ("lead_time_days", "late_flag")).select("lead_time_days", "late_flag").toPandas()
    d = d.dropna()
    ranks = d["lead_time_days"].rank(method="average")
    n1, n2 = int((d["late_flag"] == 0).sum()), int((d["late_flag"] == 1).sum())
    u = ranks[d["late_flag"] == 0].sum() - n1 * (n1 + 1) / 2
    t = d["lead_time_days"].value_counts().to_numpy().astype(float)
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * (n + 1 - (t ** 3 - t).sum() / (n * (n - 1))))
    z = (abs(u - n1 * n2 / 2) - 0.5) / sigma
    got = delivery.lead_time_mann_whitney(spark, sf001).first()
    assert got["n_on_time"] == n1 and got["n_late"] == n2 and math.isclose(got["u"], u, rel_tol=1e-12)
    assert math.isclose(got["z"], z, rel_tol=1e-9) and abs(got["p_value"] - min(1.0, norm_p(z))) < 1e-6


def holm(pvals):
    order = sorted(range(len(pvals)), key=lambda i: pvals[i])
    m, running, out = len(pvals), 0.0, [0.0] * len(pvals)
    for rank, i in enumerate(order, start=1):
        running = max(running, min(1.0, (m - rank + 1) * pvals[i]))
        out[i] = running
    return out


def test_city_chi2_and_posthoc(spark, sf001):
    cells = cities.city_category_late_rate(spark, sf001, min_n=5).toPandas()
    chi = {r["customer_city"]: r for r in cities.city_category_chi2(spark, sf001, min_n=5).collect()}
    expected_cities = []
    for city, g in cells.groupby("customer_city"):
        late, on = g["late_orders"].tolist(), (g["n_orders"] - g["late_orders"]).tolist()
        if len(g) < 2 or sum(late) == 0 or sum(on) == 0:
            assert city not in chi
            continue
        stat, dof = chi2_table(late, on)
        r = chi[city]
        assert r["dof"] == dof and math.isclose(r["chi2"], stat, rel_tol=1e-9)
        assert abs(r["p_value"] - chi2_sf(stat, dof)) < 1e-6
        expected_cities.append((round(r["p_value"], 12), -stat, city))
    top5 = [c for _, _, c in sorted(expected_cities)[:5]]
    assert top5
    got = cities.city_posthoc_tests(spark, sf001, min_n=5).toPandas()
    assert sorted(got["customer_city"].unique()) == sorted(top5)
    for city, g in got.groupby("customer_city"):
        ref = cells[cells["customer_city"] == city].set_index("category_en")
        tests = rate_tests(ref.reset_index())
        pv = [t[3] for t in tests]
        adj = dict(zip(ref.index, holm(pv)))
        raw = dict(zip(ref.index, pv))
        for _, r in g.iterrows():
            assert abs(r["p_value"] - raw[r["category_en"]]) < 1e-6
            assert abs(r["p_adj"] - adj[r["category_en"]]) < 1e-6
