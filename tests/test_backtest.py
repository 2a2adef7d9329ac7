"""Features at past cutoffs, the model's test over time and scores as of now."""

from __future__ import annotations

import dataclasses
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from churnwise.operators import backtest, features, models
from churnwise.plans import jobs, pipeline
from churnwise.settings import FEATURE_COLUMNS, RetentionSettings
from tests.conftest import assert_frames_match, to_pandas

END = dt.datetime(2023, 6, 30, 12)


@pytest.fixture(scope="module")
def purchases(spark):
    """Made-up purchases, many of them exactly at a cutoff."""
    rng = random.Random(5)
    cutoff = END + dt.timedelta(days=1 - 90)
    rows = [(0, END, 1.0)]
    for customer in range(1, 60):
        for _ in range(rng.randint(1, 12)):
            at_cutoff = cutoff - dt.timedelta(days=90 * rng.randint(0, 6))
            time = rng.choice([at_cutoff, END - dt.timedelta(minutes=rng.randint(0, 900_000)), at_cutoff + dt.timedelta(seconds=1)])
            rows.append((customer, time, float(rng.randint(0, 50))))
    return spark.createDataFrame(rows, "customer_id long, invoice_date timestamp_ntz, sales_amount double")


def test_every_cutoff_equals_a_separate_run(purchases):
    both = backtest.activity_at_cutoffs(purchases).persist()
    last = both.agg(F.max("cutoff_no")).first()[0]
    assert last >= 6
    for number in range(last + 1):
        # a run whose data ends one churn window after the cutoff
        cutoff = END + dt.timedelta(days=1 - 90 * (number + 1))
        until = cutoff + dt.timedelta(days=90)
        known = purchases.filter(F.col("invoice_date") <= F.lit(until))
        alone = known.groupBy("customer_id", "invoice_date").agg(F.count("*").alias("lines"), F.sum("sales_amount").alias("amount"))
        closing = purchases.sparkSession.createDataFrame([(-1, until - dt.timedelta(days=1), 0, 0.0)], alone.schema)
        alone = alone.filter(F.col("invoice_date") <= F.lit(until)).withColumn("late", F.col("invoice_date") > F.lit(until - dt.timedelta(days=1)))
        alone = alone.withColumn("invoice_date", F.when(F.col("late"), F.lit(until - dt.timedelta(days=1))).otherwise(F.col("invoice_date"))).drop("late")
        want = to_pandas(features.customer_activity(alone.union(closing)))
        got = to_pandas(both.filter(F.col("cutoff_no") == number).drop("cutoff_no"))
        assert_frames_match(got[list(want.columns)], want, keys=["customer_id"])


def test_backtest_on_orders(spark, sf001):
    found = jobs.backtest_churn_model(spark, sf001).orderBy(F.desc("cutoff_date")).collect()
    matrix = jobs.model_input(spark, sf001)
    assert len(found) >= 5 and found[0].customers == matrix.count()
    assert found[0].churned == matrix.filter("churned = 1").count()
    for newer, older in zip(found, found[1:]):
        assert newer.customers_trained == older.customers
        assert newer.cutoff_date - older.cutoff_date == dt.timedelta(days=90)
    assert all(r.auc >= 0.7 for r in found if r.customers_trained >= 300)


def test_current_scores(spark, sf001):
    settings = RetentionSettings()
    matrix = jobs.model_input(spark, sf001)
    model = models.fit_candidate(models.candidate("LogReg (baseline)"), matrix, FEATURE_COLUMNS)
    tx = jobs.transactions(spark, sf001)
    scored = to_pandas(pipeline.score_current_customers(tx, model, "LogReg (baseline)", settings))
    now = to_pandas(jobs.current_recency(spark, sf001))
    recency = dict(zip(now["customer_id"], now["recency_now"]))
    assert dict(zip(scored["customer_id"], scored["recency"])) == recency
    idle = scored["recency"] > 90
    ranks = scored["risk_score"].rank()
    auc = (ranks[idle].sum() - idle.sum() * (idle.sum() + 1) / 2) / (idle.sum() * (~idle).sum())
    assert auc >= 0.85
    with pytest.raises(ValueError, match="trained on"):
        reordered = dataclasses.replace(settings, features=FEATURE_COLUMNS[::-1])
        pipeline.score_current_customers(tx, model, "LogReg (baseline)", reordered)
