"""Boosted and random trees, and scoring with a saved model."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from marketlens.operators import forest
from marketlens.operators.binning import Binning
from marketlens.operators.boosting import BINS, BoostedTrees, _Growth
from marketlens.operators.features import exact_medians
from marketlens.operators.forest import Forest, ForestTrees
from marketlens.operators.random_trees import RandomTrees
from marketlens.plans import reviews

WIDTHS = [5, 3]


@pytest.fixture(scope="module")
def values():
    """Two numbers and two one-hot groups; the label depends on the first number and on a level of the first group."""
    rng = np.random.default_rng(3)
    level = rng.integers(-1, 5, 600)
    x = np.hstack([rng.normal(size=(600, 2)).round(2), np.eye(6)[level][:, :5], np.eye(3)[rng.integers(0, 3, 600)]])
    return x, ((x[:, 0] > 0.3) ^ (level == 2)).astype(int)


@pytest.fixture(scope="module")
def data(spark, values):
    rows = pd.DataFrame({"order_id": [f"o{i}" for i in range(600)], "values": values[0].tolist(), "label_high": values[1]})
    return spark.createDataFrame(rows).select("order_id", "label_high", array_to_vector("values").alias("features")).persist()


def _accuracy(fitted, data):
    got = fitted.transform(data).select("label_high", vector_to_array("probability")[1].alias("p")).toPandas()
    assert len(got) == data.count() and got["p"].between(0, 1).all()
    return ((got["p"] >= 0.5) == (got["label_high"] == 1)).mean()


@pytest.mark.parametrize("trees", [BoostedTrees(rounds=40, rate=0.3), BoostedTrees(rounds=40, rate=0.3, max_leaves=8, max_depth=64, leaf_penalty=0.0), RandomTrees(trees=30), ForestTrees(trees=30)])
def test_trees_learn_numbers_and_levels(data, trees):
    train, test = data.randomSplit([0.7, 0.3], 1)
    assert _accuracy(trees.fit(train, WIDTHS), test) > 0.93


def test_trees_do_not_depend_on_how_rows_are_dealt(data):
    one = BoostedTrees(rounds=2, max_depth=2).fit(data, WIDTHS)
    three = BoostedTrees(rounds=2, max_depth=2, rows_per_task=200).fit(data.repartition(5), WIDTHS)
    assert all((a[c].to_numpy() == b[c].to_numpy()).all() for a, b in zip(one.trees, three.trees, strict=True) for c in ("feature", "code", "left", "value"))


def test_rows_that_share_a_key_are_dealt_evenly(data, monkeypatch):
    dealt, real = [], type(data).mapInArrow
    monkeypatch.setattr(type(data), "mapInArrow", lambda df, *a, **b: dealt.append(df) or real(df, *a, **b))
    setup = BoostedTrees(rounds=1, max_depth=1, row_share=1.0, rows_per_task=200)
    assert len(setup.fit(data.withColumn("order_id", F.lit("o")), WIDTHS).trees) == 2
    sizes = dealt[0].select(F.spark_partition_id().alias("task")).toPandas()["task"].value_counts()
    assert len(sizes) == 3 and sizes.max() < 300


def _chances(fitted, data):
    return fitted.transform(data).select("order_id", vector_to_array("probability")[1].alias("p")).toPandas().set_index("order_id")["p"].sort_index()


def test_forest_uses_all_rows_in_blocks(data, tmp_path):
    setup = ForestTrees(trees=16, block_rows=200)
    forest = setup.fit(data, WIDTHS)
    assert forest.trees.count() == 16 and _accuracy(forest, data) > 0.9
    assert forest.importances[[0, 4]].sum() > 0.5 and np.isclose(forest.importances.sum(), 1)
    forest.save(f"{tmp_path}/forest")
    found = _chances(forest, data)
    assert np.allclose(found, _chances(Forest.load(f"{tmp_path}/forest"), data))
    assert np.allclose(found, _chances(setup.fit(data.repartition(5), WIDTHS), data))


def test_gradients_are_summed_by_feature_and_code():
    rng = np.random.default_rng(5)
    codes, gradient, slot = rng.integers(0, BINS, (900, 3)).astype(np.uint8), rng.integers(-99, 99, (2, 900)).astype(float), rng.integers(0, 2, 700)
    rows = np.sort(rng.choice(900, 700, replace=False))
    growth = _Growth(BoostedTrees(), Binning([np.arange(BINS - 1.0)] * 3, []), np.arange(900), np.zeros(900), codes, lambda part: part)
    right = np.zeros((2, 2, 3, BINS), np.int64)
    for f in range(3):
        for k in range(2):
            np.add.at(right, (slot, k, f, codes[rows, f]), gradient[k, rows].astype(np.int64))
    assert (growth._histograms(gradient, rows, slot, 2) == right).all()


def _grown(values, **setup):
    x, y = values
    binning = Binning([np.unique(x[:, i])[:BINS - 1] for i in range(2)], WIDTHS)
    settings = BoostedTrees(rounds=1, rate=1.0, row_share=1.0, feature_share=1.0, **setup)
    codes = binning.codes(x)
    return binning, codes, y, list(_Growth(settings, binning, np.arange(len(y)), y.astype(float), codes, lambda part: part).trees())[1]


def test_first_split_lowers_the_loss_most(values):
    binning, codes, y, tree = _grown(values, max_depth=1, leaf_penalty=2.0)
    p = (y.sum() + 1) / (len(y) + 2)
    g, h = p - y, np.full(len(y), p * (1 - p))
    worth = lambda m: g[m].sum() ** 2 / (h[m].sum() + 2)
    gains = {}
    for f in range(codes.shape[1]):
        for c in np.unique(codes[:, f]):
            left = codes[:, f] == c if binning.categorical[f] else codes[:, f] <= c
            if min(h[left].sum(), h[~left].sum()) >= 1:
                gains[f, int(c)] = worth(left) + worth(~left), left
    best = max(gains, key=lambda k: gains[k][0])
    assert (tree["feature"][0], tree["code"][0]) == best
    sides = [-g[m].sum() / (h[m].sum() + 2) for m in (gains[best][1], ~gains[best][1])]
    assert np.allclose(tree["value"][1:], sides, atol=1e-4)


def test_limit_on_leaves_keeps_the_best_splits(values):
    inner = lambda tree: (tree["left"] >= 0).sum()
    trees = [_grown(values, max_depth=64, max_leaves=n)[3] for n in (2, 5, 9, None)]
    assert [inner(t) for t in trees[:3]] == [1, 4, 8] and inner(trees[3]) > 8


def test_no_two_random_trees_share_cut_points(data):
    forest = RandomTrees(trees=12).fit(data, WIDTHS)
    cuts = [set(t["cut"][(t["left"] >= 0) & (t["feature"] < 2)].tolist()) for t in forest.trees.value]
    assert all(cuts) and sum(map(len, cuts)) == len(set().union(*cuts))


@pytest.fixture
def small_models(monkeypatch):
    forest = RandomForestClassifier(numTrees=5, maxDepth=4, seed=1, labelCol="label_high", featuresCol="features")
    monkeypatch.setitem(reviews.MODELS, "random_forest", lambda: forest)
    monkeypatch.setitem(reviews.MODELS, "extra_trees", lambda: RandomTrees(trees=20))
    monkeypatch.setitem(reviews.MODELS, "boosted_trees", lambda: BoostedTrees(rounds=20))


def test_every_order_is_scored_with_the_reloaded_model(spark, data_root, small_models):
    folder = f"{data_root}/sf0.001"
    got = reviews.score_every_order(spark, folder).toPandas()
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet").count()
    assert len(got) == orders == got["order_id"].nunique() and got["probability"].between(0, 1).all()
    assert (got["label_high"].isna() == (got["split"] == "new")).all()
    assert set(got["split"]) >= {"train", "test"}


def test_winner_report_follows_from_its_counts(spark, data_root, small_models):
    got = reviews.review_winner_report(spark, f"{data_root}/sf0.001").toPandas()
    assert got["model"].nunique() == 1 and set(got["metric"]) == set(reviews.REPORT_METRICS)
    m = got.set_index("metric")["value"]
    assert m["tn"] + m["fp"] == m["support_0"] and m["fn"] + m["tp"] == m["support_1"]
    assert np.isclose(m["accuracy"], (m["tn"] + m["tp"]) / (m["support_0"] + m["support_1"]))
    assert np.isclose(m["f1_1"], 2 * m["tp"] / (2 * m["tp"] + m["fp"] + m["fn"]))
    assert np.isclose(m["macro_f1"], (m["f1_0"] + m["f1_1"]) / 2)


def test_boosting_setups_are_ranked_on_one_split(spark, data_root):
    setups = {name: BoostedTrees(rounds=15, rate=0.2, max_leaves=leaves) for name, leaves in (("a", None), ("b", 4))}
    got = reviews.review_booster_comparison(spark, f"{data_root}/sf0.01", setups).toPandas().set_index("setup")
    assert sorted(got["rank"]) == [1, 2] and (got["tn"] + got["fp"]).nunique() == 1 and (got["fn"] + got["tp"]).nunique() == 1
    assert (got["roc_auc"] > 0.6).all() and got.loc[got["rank"] == 1, "f1"].item() == got["f1"].max()


def test_exported_features_have_all_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = reviews.export_review_features(spark, folder).toPandas().sort_values("order_id", ignore_index=True)
    right = reviews.review_feature_table(spark, folder).drop("review_score").toPandas()[got.columns].sort_values("order_id", ignore_index=True)
    assert len(got.columns) == 25
    pd.testing.assert_frame_equal(got, right, check_dtype=False)


def test_growing_reads_numbers_only_for_nodes_that_drew_them(monkeypatch):
    rng = np.random.default_rng(4)
    codes, labels, read = rng.integers(0, BINS, (40, 2000)).astype(np.uint8), rng.integers(0, 2, 2000), []
    pick = forest.pick
    monkeypatch.setattr(forest, "pick", lambda values, places: read.append(len(places) * (values.base is codes)) or pick(values, places))
    tree = forest.grow_tree(codes, labels, np.ones(2000), Binning([np.arange(BINS - 1.0)] * 40, []), 1, rng)
    assert tree["next"][0] == 1 and 0 < sum(read) <= 2000 * 8


def test_growing_sums_only_rows_whose_level_was_drawn(monkeypatch):
    rng = np.random.default_rng(4)
    codes, labels, summed, sums = rng.integers(1, 51, (1, 2000)).astype(np.uint8), rng.integers(0, 2, 2000), [], forest._sums
    monkeypatch.setattr(forest, "_sums", lambda cell, values, cells: summed.append(len(cell)) or sums(cell, values, cells))
    tree = forest.grow_tree(codes, labels, np.ones(2000), Binning([], [50]), 1, rng)
    # The first sum is over all rows of the root, the second over those with one of at most 8 drawn levels out of 50.
    assert tree["next"][0] == 1 and summed[0] == 2000 and 0 < summed[1] < 500


def test_medians_of_ties_and_missing_values(spark):
    rng = np.random.default_rng(6)
    rows = pd.DataFrame({"a": rng.normal(size=3000), "b": rng.integers(0, 2, 3000).astype(float), "c": [np.nan] * 3000, "d": [1.0, 4.0] + [np.nan] * 2998})
    rows.loc[:99, "a"] = np.nan
    found = exact_medians(spark.createDataFrame(rows), list(rows))
    assert found == {"a": rows["a"].median(), "b": rows["b"].median(), "c": None, "d": 2.5}


def test_compared_models_share_fill_values_and_levels(spark, data_root, small_models, monkeypatch):
    fits, fit = [], reviews.fit_preprocessor
    monkeypatch.setattr(reviews, "fit_preprocessor", lambda *a, **b: fits.append(1) or fit(*a, **b))
    got = reviews.review_model_comparison(spark, f"{data_root}/sf0.001", ("boosted_trees", "logistic_regression")).toPandas()
    assert sorted(got["rank"]) == [1, 2] and len(fits) == 1
