"""Sampled map frames and the state sample against quotas computed with pandas."""

from marketlens.plans import geo


def quotas(sizes, n_total):
    total = sum(sizes.values())
    if total <= n_total:
        return dict(sizes)
    return {k: min(v, round(v / total * n_total)) for k, v in sizes.items()}


def test_state_sample_quotas_and_repeatability(spark, sf001):
    pts = geo.order_points(spark, sf001).toPandas()
    sizes = pts.groupby("customer_state").size().to_dict()
    want = quotas(sizes, 1000)
    got = geo.stratified_order_sample(spark, sf001, n_total=1000).toPandas()
    assert got.groupby("customer_state").size().to_dict() == {k: v for k, v in want.items() if v > 0}
    assert (got["stratum_rows"] == got["customer_state"].map(sizes)).all()
    assert set(got["order_id"]) <= set(pts["order_id"])
    again = geo.stratified_order_sample(spark, sf001, n_total=1000).toPandas()
    assert sorted(got["order_id"]) == sorted(again["order_id"])


def test_frames_follow_yearly_quotas(spark, sf001):
    pts = geo.order_points(spark, sf001).toPandas()
    top = geo.top_cities_per_year(spark, sf001, n=3).toPandas()
    keep = set(zip(top["year"], top["customer_city"]))
    pts["city_group"] = [c if (y, c) in keep else "Other" for y, c in zip(pts["year"], pts["customer_city"])]
    got = geo.geo_animation_frames(spark, sf001, n_cities=3, max_points=500).toPandas()
    for year, g in pts.groupby("year"):
        sizes = g.groupby(["city_group", "quarter"]).size().to_dict()
        want = {k: v for k, v in quotas(sizes, 500).items() if v > 0}
        have = got[got["year"] == year].groupby(["city_group", "quarter"]).size().to_dict()
        assert have == want
