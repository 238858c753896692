"""Property tests on generated inputs: exact quantiles and p-value adjustments."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.operators.ranks import exact_quantiles, roc_auc
from marketlens.operators.significance import bonferroni, holm, rate_vs_pooled

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=200))
def test_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(float(v), v % 2) for v in values], "v double, g long")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.0, 0.25, 0.5, 0.9, 1.0], ["a", "b", "c", "d", "e"],
                                              n_buckets=4).collect()}
    for g in set(v % 2 for v in values):
        vs = [float(v) for v in values if v % 2 == g]
        for name, p in zip("abcde", [0.0, 0.25, 0.5, 0.9, 1.0]):
            assert math.isclose(got[g][name], float(np.quantile(vs, p)), abs_tol=1e-9)
        assert got[g]["n"] == len(vs)


@SETTINGS
@given(cells=st.lists(st.tuples(st.integers(min_value=1, max_value=300), st.floats(min_value=0, max_value=1)),
                      min_size=2, max_size=12))
def test_raw_le_holm_le_bonferroni(spark, cells):
    rows = [(f"c{i}", n, int(round(n * f))) for i, (n, f) in enumerate(cells)]
    df = spark.createDataFrame(rows, "cat string, n long, x long")
    t = rate_vs_pooled(df, [], "n", "x")
    t = holm(bonferroni(t, []).withColumnRenamed("p_adj", "bonf").drop("significant"), [], tie_cols=["cat"])
    for r in t.collect():
        assert 0.0 <= r["p_value"] <= r["p_adj"] + 1e-12 <= r["bonf"] + 2e-12 <= 1.0 + 2e-12


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(min_value=0, max_value=5), st.integers(min_value=0, max_value=1)),
                      min_size=2, max_size=60))
def test_auc_matches_pair_count(spark, pairs):
    df = spark.createDataFrame([(float(s), y) for s, y in pairs], "s double, y int")
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    got = roc_auc(df, "s", "y").first()["roc_auc"]
    if not pos or not neg:
        assert got is None
        return
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert math.isclose(got, wins / (len(pos) * len(neg)), abs_tol=1e-12)
