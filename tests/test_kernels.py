"""Known values and edge rules of the kernels, on small rows built here."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.functions.expressions import haversine_km, late_flag, recency_days
from marketlens.operators.filters import filter_rows
from marketlens.operators.picks import latest_review_labels, top_item_per_order
from marketlens.operators.ranks import exact_quantiles, roc_auc
from marketlens.operators.rollups import payment_rollup
from marketlens.operators.significance import bonferroni, chi2_two_columns, holm, rate_vs_pooled, two_proportion_z
from marketlens.plans.dashboard import box_stats
from marketlens.plans.delivery import mann_whitney

T = dt.datetime


def three_categories(spark):
    return spark.createDataFrame([("a", 100, 10), ("b", 100, 20), ("c", 100, 30)], "cat string, n long, x long")


def test_chi2_known_value(spark):
    cells = three_categories(spark).withColumn("on_time", F.col("n") - F.col("x"))
    r = chi2_two_columns(cells, [], "x", "on_time").first()
    assert r["dof"] == 2 and math.isclose(r["chi2"], 12.5, rel_tol=1e-9)
    assert abs(r["p_value"] - 0.001930) < 1e-6


def test_rate_tests_known_values(spark):
    t = rate_vs_pooled(three_categories(spark), [], "n", "x")
    t = holm(bonferroni(t, []).withColumnRenamed("p_adj", "bonf").drop("significant"), [], tie_cols=["cat"])
    got = {r["cat"]: r for r in t.collect()}
    assert abs(got["a"]["z"] - -3.333333) < 1e-6 and abs(got["a"]["p_value"] - 0.000858) < 1e-6
    assert got["b"]["z"] == 0 and got["b"]["p_value"] == 1.0
    assert abs(got["c"]["p_value"] - 0.029096) < 1e-6
    assert abs(got["a"]["bonf"] - 0.002574) < 1e-6 and abs(got["c"]["bonf"] - 0.087289) < 1e-6
    assert abs(got["a"]["p_adj"] - 0.002574) < 1e-6 and abs(got["c"]["p_adj"] - 0.058193) < 1e-6
    assert got["b"]["p_adj"] == 1.0
    assert abs(got["a"]["ci_lower"] - 0.0412) < 1e-6 and abs(got["c"]["ci_upper"] - 0.389818) < 1e-6
    for r in got.values():
        assert r["p_value"] <= r["p_adj"] <= r["bonf"] + 1e-12


def test_degenerate_rate_has_no_z(spark):
    cells = spark.createDataFrame([("a", 50, 0), ("b", 50, 10)], "cat string, n long, x long")
    got = {r["cat"]: r for r in rate_vs_pooled(cells, [], "n", "x").collect()}
    assert got["a"]["z"] is None and got["a"]["p_value"] == 0.0


def test_two_proportion_known_value(spark):
    df = spark.createDataFrame([(30, 100, 10, 100)], "x1 long, n1 long, x2 long, n2 long")
    z, p = two_proportion_z(F.col("x1"), F.col("n1"), F.col("x2"), F.col("n2"))
    r = df.select(z.alias("z"), p.alias("p")).first()
    assert abs(r["z"] - 3.535534) < 1e-6 and abs(r["p"] - 0.000407) < 1e-6


def test_mann_whitney_known_value(spark):
    rows = [(v, 0) for v in [1.0, 2.0, 2.0, 4.0, 5.0]] + [(v, 1) for v in [2.0, 5.0, 6.0, 7.0]]
    df = spark.createDataFrame(rows, "lead double, late int")
    r = mann_whitney(df, "lead", "late").first()
    assert r["u"] == 3.5 and abs(r["z"] - 1.501304) < 1e-6 and abs(r["p_value"] - 0.133277) < 1e-6


def test_haversine_equator(spark):
    df = spark.createDataFrame([(1.0,), (90.0,), (180.0,), (None,)], "lon double")
    got = [r[0] for r in df.select(haversine_km(F.lit(0.0), F.lit(0.0), F.col("lon"), F.lit(0.0))).collect()]
    assert abs(got[0] - 111.194927) < 1e-6 and abs(got[1] - 10007.543398) < 1e-6
    assert abs(got[2] - 20015.086796) < 1e-6 and got[3] is None


def test_exact_quartiles_and_whiskers(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 100]
    rows = spark.createDataFrame([(float(v), 0, 1.0) for v in vals] + [(None, 0, None)],
                                 "lead_time_days double, late_flag int, freight_value double")
    q = exact_quantiles(rows, [], "lead_time_days", [0.25, 0.5, 0.75], ["q1", "m", "q3"]).first()
    assert (q["q1"], q["m"], q["q3"]) == (2.75, 4.5, 6.25) and q["n"] == 8
    b = {r["measure"]: r for r in box_stats(rows).collect()}["lead_time_days"]
    assert (b["lower_whisker"], b["upper_whisker"], b["min"], b["max"]) == (1.0, 7.0, 1.0, 100.0)


def test_exact_quantiles_many_buckets_match_numpy(spark):
    import numpy as np

    vals = [float((i * 37) % 101) for i in range(500)] + [5.0] * 300
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    q = exact_quantiles(df, [], "v", [0.1, 0.5, 0.9], ["a", "b", "c"], n_buckets=16).first()
    for name, p in zip("abc", [0.1, 0.5, 0.9]):
        assert math.isclose(q[name], float(np.quantile(vals, p)), abs_tol=1e-9)


def test_roc_auc_known_value(spark):
    df = spark.createDataFrame([(0.9, 1), (0.6, 1), (0.4, 1), (0.6, 0), (0.2, 0)], "s double, y int")
    assert roc_auc(df, "s", "y").first()["roc_auc"] == 0.75


def test_query_may_end_in_a_comment(spark):
    from marketlens.plans.sql_lab import run_user_sql

    assert run_user_sql(spark, "SELECT 1 AS a -- note").frame.collect() == [(1,)]
    assert run_user_sql(spark, "DROP TABLE df -- note").rejected


def test_months_left_by_their_last_order_are_emptied(spark, tmp_path):
    from marketlens.plans.orders import FACT_SCHEMA, read_fact, write_fact
    from marketlens.plans.refresh import apply_staged, stage_changes, upsert_fact

    def fact(*orders):
        rows = spark.createDataFrame(list(orders), "order_id string, purchase_month string")
        missing = [c.split(" ") for c in FACT_SCHEMA.split(", ") if c.split(" ")[0] not in rows.columns]
        return rows.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in missing])

    path = str(tmp_path / "fact")
    write_fact(fact(("o1", "2020-01"), ("o2", "2020-02")), path)
    changes = fact(("o1", "2020-02"))
    months = lambda: sorted((r["order_id"], r["purchase_month"]) for r in read_fact(spark, path).collect())
    # Stopped after either step, then run again.
    stage_changes(spark, path, changes, "b")
    assert months() == [("o1", "2020-01"), ("o2", "2020-02")]
    apply_staged(spark, path, "b")
    apply_staged(spark, path, "b")
    upsert_fact(spark, path, changes, "b")
    assert months() == [("o1", "2020-02"), ("o2", "2020-02")]


def test_late_flag_edges(spark):
    est = T(2020, 1, 10)
    df = spark.createDataFrame([(est, est), (T(2020, 1, 10, 0, 0, 1), est), (None, est)],
                               "d timestamp_ntz, e timestamp_ntz")
    assert [r[0] for r in df.select(late_flag("d", "e")).collect()] == [0, 1, 0]


def test_recency_whole_days(spark):
    df = spark.createDataFrame([(T(2020, 1, 1, 23), T(2020, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(recency_days("a", "b")).first()[0] == 0


def test_date_filter_includes_next_midnight(spark):
    df = spark.createDataFrame([(T(2020, 2, 1),), (T(2020, 2, 1, 0, 0, 1),), (T(2020, 1, 15),)],
                               "order_purchase_timestamp timestamp_ntz")
    kept = filter_rows(df, start="2020-01-01", end="2020-01-31").collect()
    assert sorted(r[0] for r in kept) == [T(2020, 1, 15), T(2020, 2, 1)]


def test_top_item_tie_goes_to_first_item(spark):
    lines = spark.createDataFrame([("o1", 2, "p2", "s2", 50.0, 1.0), ("o1", 1, "p1", "s1", 50.0, 1.0)],
                                  "order_id string, order_item_id int, product_id string, seller_id string, "
                                  "price double, freight_value double")
    assert top_item_per_order(lines).first()["order_item_id"] == 1


def test_latest_review_null_time_wins(spark):
    reviews = spark.createDataFrame([("r1", "o1", 5, T(2020, 1, 5)), ("r2", "o1", 2, None),
                                     ("r2", "o1", 2, None), ("r3", "o2", 9, None)],
                                    "review_id string, order_id string, review_score int, "
                                    "review_answer_timestamp timestamp_ntz")
    got = {r["order_id"]: r for r in latest_review_labels(reviews).collect()}
    assert got["o1"]["review_score"] == 2 and got["o1"]["label_high"] == 0
    assert "o2" not in got


def test_payment_rollup_types_text(spark):
    pays = spark.createDataFrame([("o1", 1, "voucher", 10.0), ("o1", 2, "card", 5.0), ("o1", 3, "voucher", 1.0)],
                                 "order_id string, payment_sequential int, payment_type string, payment_value double")
    r = payment_rollup(pays).first()
    assert r["n_payments"] == 3 and r["pay_types"] == "card, voucher" and r["primary_payment"] == "voucher"


@pytest.mark.parametrize("text,accepted", [("SELECT 1", True), ("DROP TABLE x", False)])
def test_sql_guard(spark, text, accepted):
    from marketlens.plans.sql_lab import run_user_sql

    res = run_user_sql(spark, text)
    assert res.accepted is accepted and res.rejected is (not accepted)


def test_kpi_labels_round_half_even_on_binary_value(spark):
    from marketlens.plans.dashboard import kpi_labels

    rows = [(12345, 0.08125, 12.65, 2.675), (7, None, None, 1805.25)]
    df = spark.createDataFrame(rows, "orders long, late_rate double, avg_lead_time_days double, avg_distance_km double")
    got = [tuple(r) for r in kpi_labels(df).collect()]
    expect = [("12,345", "%.1f%%" % (0.08125 * 100), "%.1f" % 12.65, "%.1f" % 2.675), ("7", "nan", "nan", "1805.2")]
    assert got == expect


def test_one_hot_caps_levels_and_zeroes_unseen(spark):
    from pyspark.ml.functions import vector_to_array

    from marketlens.operators.features import Preprocessor, level_slots

    # Level i appears 100 - i times, so the commonest levels are l00, l01, ...
    train = spark.createDataFrame([(f"l{i:02d}",) for i in range(60) for _ in range(100 - i)], "c string")
    slots, width = level_slots(train, "c")
    assert width == 50
    got = {r["level"]: r["slot"] for r in slots.collect()}
    assert got["l00"] == 0 and got["l48"] == 48 and got["l49"] == 49 and got["l59"] == 49
    pre = Preprocessor({}, {"c": "l00"}, {"c": slots}, {"c": width}, numeric=(), categorical=("c",))
    rows = spark.createDataFrame([("l03",), ("l55",), ("unseen",), (None,)], "c string")
    out = {r["c"]: r["f"] for r in pre.transform(rows).select("c", vector_to_array("features").alias("f")).collect()}
    assert len(out["l03"]) == 50 and out["l03"][3] == 1.0 and sum(out["l03"]) == 1.0
    assert out["l55"][49] == 1.0 and sum(out["l55"]) == 1.0
    assert sum(out["unseen"]) == 0.0
    assert out[None][0] == 1.0
    assert pre.feature_names()[:2] == ["c=l00", "c=l01"] and pre.feature_names()[-1] == "c=infrequent"


def test_dashboard_and_delivered_late_rates_differ(spark):
    from marketlens.operators.fact import delivered_orders, with_delivery_measures
    from marketlens.plans.dashboard import headline_kpis

    est = T(2020, 1, 10)
    orders = spark.createDataFrame(
        [("o1", T(2020, 1, 1), est, T(2020, 1, 12)), ("o2", T(2020, 1, 1), est, T(2020, 1, 8)),
         ("o3", T(2020, 1, 1), est, None)],
        "order_id string, order_purchase_timestamp timestamp_ntz, order_estimated_delivery_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz")
    fact = with_delivery_measures(orders).withColumn("distance_km", F.lit(None).cast("double"))
    assert abs(headline_kpis(fact.withColumn("weight", F.lit(1))).first()["late_rate"] - 1 / 3) < 1e-12
    d = delivered_orders(fact)
    assert d.agg(F.avg("late_flag")).first()[0] == 0.5
    undelivered = fact.where(F.col("order_id") == "o3").first()
    assert undelivered["delivered_flag"] == 0 and undelivered["late_flag"] == 0
    assert undelivered["lead_time_days"] is None and undelivered["late_days_only"] is None
