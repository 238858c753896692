"""City names, segments followed over time, and ways to catch rare low scores."""

import random
import unicodedata
from collections import Counter

import pytest

from marketlens.plans import city_names, imbalance
from marketlens.sources.tables import read_tables


def test_common_name_of_a_city(spark):
    rows = [("A", "são rema")] * 5 + [("A", " são  rema ")] + [("A", "SAO REMA")] * 2 + [("B", "SAO REMA"), ("B", "Sao Rema"), ("B", None), (None, "x")]
    got = {(r["state"], r["spelling"]): (r["city"], r["n_rows"]) for r in city_names.name_cities(
        spark.createDataFrame(rows, "state string, spelling string")).collect()}
    assert got == {
        ("A", "são rema"): ("são rema", 5), ("A", " são  rema "): ("são rema", 1), ("A", "SAO REMA"): ("são rema", 2),
        ("B", "SAO REMA"): ("SAO REMA", 1), ("B", "Sao Rema"): ("SAO REMA", 1), ("B", None): (None, 1), (None, "x"): ("x", 1)}


def test_spellings_of_one_city_share_a_key():
    rng = random.Random(1)
    for _ in range(300):
        name = "".join(rng.choice("aãeéİßçñ Øk") for _ in range(8))
        bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
        assert len({city_names.plain(x) for x in (name, name.lower(), bare, f"\u00a0{name}\t", unicodedata.normalize("NFD", name))}) == 1


def test_city_names_of_stored_tables(spark, sf001):
    t = read_tables(spark, sf001)
    places = Counter((r[0], r[1]) for df in (t.buyers.select("customer_state", "customer_city"), t.merchants.select("seller_state", "seller_city"),
                                             t.zip_points.select("geolocation_state", "geolocation_city")) for r in df.collect())
    used = Counter()
    for (state, spelling), n in places.items():
        used[state, city_names.plain(spelling), city_names.tidy(spelling)] += n
    best = {}
    for (state, key, tidied), n in sorted(used.items(), key=lambda x: (-x[1], x[0][2])):
        best.setdefault((state, key), tidied)
    got = {(r["state"], r["spelling"]): (r["city"], r["n_rows"]) for r in city_names.city_name_map(spark, sf001).collect()}
    assert got == {(s, x): (best[s, city_names.plain(x)], n) for (s, x), n in places.items()}


def test_best_threshold(spark):
    rows = [(0, 0.3), (0, 0.6), (0, 0.7), (1, 0.65), (1, 0.8), (1, 0.9), (1, 0.95)]
    assert imbalance.best_threshold(spark.createDataFrame(rows, "label_high int, probability double")) == pytest.approx(0.705)


def test_adjustments_judge_the_same_orders(spark, data_root):
    got = imbalance.review_imbalance_tradeoffs(spark, f"{data_root}/sf0.001").toPandas().set_index("adjustment")
    assert set(got.index) == {"none", "class_weight", "undersampling", "threshold"}
    assert (got["tn"] + got["fp"]).nunique() == (got["fn"] + got["tp"]).nunique() == 1
    assert got["recall_low"]["threshold"] >= got["recall_low"]["none"]
    assert got["recall_low"]["undersampling"] > got["recall_low"]["none"]
