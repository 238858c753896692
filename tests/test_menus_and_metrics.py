"""Filters, menus, map extents, correlations and metrics against pandas."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators.filters import filter_domains, filter_rows
from marketlens.operators.metrics import binary_report
from marketlens.plans import cities, geo, profile, reviews


@pytest.fixture(scope="module")
def points(spark):
    rows = [("o1", dt.datetime(2020, 1, 5), "SP", "toys"), ("o2", dt.datetime(2020, 3, 1, 23), "RJ", None), ("o3", dt.datetime(2021, 2, 1), "SP", "art"), ("o4", None, None, "toys")]
    return spark.createDataFrame(rows, "order_id string, order_purchase_timestamp timestamp_ntz, customer_state string, category_en string")


def test_filters_keep_only_chosen_states_and_categories(points):
    found = lambda **chosen: sorted(r["order_id"] for r in filter_rows(points, **chosen).collect())
    assert found(states=["SP"]) == ["o1", "o3"] and found(categories=["toys"]) == ["o1"]
    assert found(states=["SP", "RJ"], categories=["art"]) == ["o3"]
    assert found(start="2020-03-01", end="2020-03-01") == ["o2"]


def test_menus_hold_each_choice_once(points):
    row = filter_domains(points.unionAll(points)).first().asDict()
    lists = [v for v in row.values() if isinstance(v, list)]
    assert ["RJ", "SP"] in lists and ["art", "toys"] in lists


def test_map_extent(spark):
    rows = [(2020, 1.0, -5.0, "2020Q2"), (2020, 3.0, -7.0, "2020Q1"), (2020, 2.0, -6.0, "2020Q1"), (2021, 9.0, 9.0, "2021Q4")]
    found = geo.year_extent(spark.createDataFrame(rows, "year int, lat double, lon double, quarter string")).orderBy("year").collect()
    assert [tuple(r) for r in found] == [(2020, 3, 1.0, 3.0, -7.0, -5.0, ["2020Q1", "2020Q2"]), (2021, 1, 9.0, 9.0, 9.0, 9.0, ["2021Q4"])]


def test_correlations_equal_pandas(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(80, 3)), columns=["a", "b", "c"])
    pdf["b"] += pdf["a"]
    pdf["d"] = 1.0
    pdf.loc[::9, "c"] = None
    got = reviews.correlation_matrix(spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, b double, c double, d double"), list(pdf))
    want = pdf.fillna(pdf.median()).corr()
    for r in got.collect():
        expected = want.loc[r["feature_x"], r["feature_y"]]
        assert r["corr"] is None if np.isnan(expected) else np.isclose(r["corr"], expected)


def test_class_report_follows_its_definitions(spark):
    rng = np.random.default_rng(1)
    label, score = rng.integers(0, 2, 200), rng.integers(0, 11, 200) / 10
    prediction = (score >= 0.5).astype(int)
    table = pd.DataFrame({"label_high": label, "prediction": prediction, "probability": score})
    m = binary_report(spark.createDataFrame(table)).first()
    for c in (0, 1):
        hit, said, real = ((label == c) & (prediction == c)).sum(), (prediction == c).sum(), (label == c).sum()
        assert m[f"support_{c}"] == real and np.isclose(m[f"precision_{c}"], hit / said) and np.isclose(m[f"recall_{c}"], hit / real)
        assert np.isclose(m[f"f1_{c}"], 2 * hit / (said + real))
    assert np.isclose(m["weighted_f1"], (m["f1_0"] * (label == 0).sum() + m["f1_1"] * (label == 1).sum()) / 200)
    ones, zeros = score[label == 1][:, None], score[label == 0]
    assert np.isclose(m["roc_auc"], ((ones > zeros) + (ones == zeros) / 2).mean())


def test_table_shapes_and_growth_city_tests(spark, sf001):
    shapes = {r[0]: tuple(r)[1:] for r in profile.table_shapes(spark, sf001).collect()}
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    assert shapes["shop_orders"] == (orders.count(), len(orders.columns)) and len(shapes) == 9
    # The fastest-growing cities of a small table are small themselves, so every cell counts here.
    tests = cities.growth_city_posthoc(spark, sf001, min_n=1)
    growing = cities.top_growth_cities(spark, sf001).select("customer_city")
    assert tests.count() > 0 and tests.join(growing, "customer_city", "left_anti").count() == 0
    assert tests.where(F.col("p_adj") < F.col("p_value")).count() == 0
