"""CSV loading edge cases and the one-pass line summary, on files and rows built here."""

import csv
import datetime as dt
import random

import pytest

from marketlens.operators.filters import clean_missing
from marketlens.operators.rollups import line_summary
from marketlens.sources.csv_ingest import check_csv_files, ingest_csv, read_csv_table
from marketlens.sources.tables import TABLE_NAMES


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_with_bom_crlf_quotes_extra_column_and_bad_date(spark, tmp_path):
    # Made-up rows: a byte-order mark, CRLF line ends, a quoted line break and comma,
    # columns out of order plus an unknown one, and an impossible date.
    text = ("﻿review_score,order_id,review_id,extra,review_comment_message,review_creation_date,"
            "review_answer_timestamp\r\n"
            '5,o1,r1,x,"fine, thanks\r\nsecond line",2020-01-01 00:00:00,2020-01-02 10:00:00\r\n'
            "2,o2,r2,y,,2020-02-30 00:00:00,\r\n")
    path = tmp_path / "order_reviews.csv"
    _write(path, text)
    df = read_csv_table(spark, str(path), "order_reviews")
    rows = {r["order_id"]: r for r in df.collect()}
    assert df.columns[:3] == ["review_id", "order_id", "review_score"]
    assert rows["o1"]["review_comment_message"] == "fine, thanks\r\nsecond line"
    assert rows["o1"]["review_answer_timestamp"] == dt.datetime(2020, 1, 2, 10)
    assert rows["o2"]["review_creation_date"] is None and rows["o2"]["review_comment_message"] is None
    assert rows["o2"]["review_score"] == 2


def test_missing_files_are_reported_together(spark, tmp_path):
    _write(tmp_path / "shop_orders.csv", "order_id\r\nx\r\n")
    with pytest.raises(FileNotFoundError) as err:
        check_csv_files(spark, str(tmp_path))
    missing = str(err.value)
    assert all(f"{n}.csv" in missing for n in TABLE_NAMES if n != "shop_orders")


def test_ingest_reports_shapes(spark, tmp_path):
    src = tmp_path / "csv"
    src.mkdir()
    for name in TABLE_NAMES:
        _write(src / f"{name}.csv", "unrelated\r\n1\r\n")
    _write(src / "shop_orders.csv", "order_id,order_purchase_timestamp\r\na,2020-01-01 10:00:00\r\nb,not a date\r\n")
    out = {r["table_name"]: r for r in ingest_csv(spark, str(src), str(tmp_path / "typed")).collect()}
    assert out["shop_orders"]["row_count"] == 2 and out["shop_orders"]["column_count"] == 8
    # Five timestamp columns, of which only one parsed value is present.
    assert out["shop_orders"]["null_timestamps"] == 9


def test_line_summary_ties_and_first_seller(spark):
    lines = spark.createDataFrame(
        [("o1", 2, "p2", "s2", 50.0, 1.0), ("o1", 1, "p1", "s1", 50.0, 2.0), ("o1", 3, "p3", "s3", 10.0, 0.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, "
        "freight_value double")
    r = line_summary(lines).first()
    assert r["top"]["order_item_id"] == 1 and r["first_seller_id"] == "s1"
    assert r["n_items"] == 3 and r["total_price"] == 110.0 and r["max_item_price"] == 50.0


def test_a_table_may_come_as_many_files(spark, tmp_path):
    folder = tmp_path / "shop_orders.csv"
    folder.mkdir()
    for i in range(3):
        _write(folder / f"part-{i}.csv", f'customer_id,order_id\n" c,{i}",o{i}\n')
    rows = read_csv_table(spark, str(folder), "shop_orders").orderBy("order_id").collect()
    assert [(r["order_id"], r["customer_id"]) for r in rows] == [(f"o{i}", f" c,{i}") for i in range(3)]


def test_clean_missing_drops_and_fills(spark):
    rows = spark.createDataFrame(
        [(1, float("nan"), "a"), (2, float("inf"), None), (None, 3.0, "b"), (4, 5.0, None)], "k int, x double, s string")
    out = clean_missing(rows, drop=["k"], fill={"s": "none"}).orderBy("k").collect()
    assert [tuple(r) for r in out] == [(1, None, "a"), (2, None, "none"), (4, 5.0, "none")]


def test_one_file_is_read_by_many_tasks_with_unchanged_values(spark, tmp_path):
    """Made-up messages with line breaks, quotes and commas, some longer than a byte range."""
    rng = random.Random(4)
    parts = ["\n", '"', ",", "a", "é", " ", "\r\n", "b" * 50, "\n\n"]
    rows = [(f"r{i}", "".join(rng.choices(parts, k=rng.choice([0, 3, 12, 60]))), f"o{i}") for i in range(300)]
    path = tmp_path / "reviews.csv"
    with open(path, "w", encoding="utf-8", newline="") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(["review_id", "review_comment_message", "order_id"])
        writer.writerows(rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 20
        found = read_csv_table(spark, str(path), "order_reviews").select("review_id", "review_comment_message", "order_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == sorted((a, b or None, c) for a, b, c in rows)
