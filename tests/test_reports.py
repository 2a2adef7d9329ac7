"""Approximate variants within their stated error, report laws, validation and sinks."""

from __future__ import annotations

import os
import tempfile

import pytest

from churnwise.operators import features
from churnwise.plans import jobs
from tests.conftest import to_pandas


def test_approximate_quintile_scores_stay_within_one_step(spark, sf001):
    exact = {r["customer_id"]: r for r in jobs.quintile_scores(spark, sf001).collect()}
    approx = {r["customer_id"]: r for r in jobs.approx_quintile_scores(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for cid, row in exact.items():
        for col in ("R_score", "F_score", "M_score"):
            assert abs(row[col] - approx[cid][col]) <= 1 and 1 <= approx[cid][col] <= 5


def test_approximate_summary_within_its_bounds(spark, sf001):
    exact = jobs.order_summary(spark, sf001).collect()[0]
    approx = jobs.approx_order_summary(spark, sf001).collect()[0]
    for col in ("rows", "first_date", "last_date", "source"):
        assert exact[col] == approx[col]
    assert abs(exact["mean_amount"] - approx["mean_amount"]) < 1e-6
    assert abs(approx["customers"] - exact["customers"]) <= 0.05 * exact["customers"]
    amounts = to_pandas(jobs.clean_orders(spark, sf001))["sales_amount"].sort_values().reset_index(drop=True)
    n = len(amounts)
    rank = (amounts < approx["median_amount"]).sum()
    assert abs(rank - n / 2) <= 0.01 * n + 1


def test_histogram_and_distributions_add_up(spark, sf001):
    hist = jobs.recency_histogram(spark, sf001).collect()
    n = jobs.current_recency(spark, sf001).count()
    assert len(hist) == 40 and sum(r["customers"] for r in hist) == n
    dist = {r["status"]: r for r in jobs.churn_distribution(spark, sf001).collect()}
    assert dist["Active"]["customers"] + dist["Churned"]["customers"] == n
    seg = jobs.segment_distribution(spark, sf001).collect()
    assert [r["segment"] for r in seg] == ["Loyal", "Growth", "Standard", "Inactive"]
    assert sum(r["customers"] for r in seg) == jobs.customer_features(spark, sf001).count()
