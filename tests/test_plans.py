"""Plan shape: the reports evaluate no Python and push filters and column pruning into the scans."""

import pytest

from marketlens.plans import  delivery, orders


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_delivered_filter_reaches_the_scan(spark, sf001):
    text = plan_text(delivery.category_delivery_summary(spark, sf001))
    assert "IsNotNull(order_delivered_customer_date)" in text
    assert "review_comment_message" not in text
