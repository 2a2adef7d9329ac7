"""Order lines, cleaning and the customer table against reference SQL and hand-made rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.functions.ranking import running_totals
from churnwise.operators import cleaning, features
from churnwise.operators.cleaning import CLEAN_ORDERS_SQL, with_clean_orders
from churnwise.operators.features import CUSTOMER_FEATURES_SQL, FEATURE_MATRIX_SQL
from churnwise.operators.rfm import exact_quantile_edges, quintile_bin
from churnwise.plans import jobs
from churnwise.sources.order_lines import ORDER_LINES_SQL, type_order_lines
from tests.conftest import assert_frames_match, duck, to_pandas


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_order_lines_match_sql(spark, which, request):
    tables = request.getfixturevalue(which)
    got = to_pandas(jobs.read_orders_csv(spark, tables))
    want = duck(tables, ORDER_LINES_SQL)
    assert_frames_match(got, want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clean_orders_match_sql(spark, which, request):
    tables = request.getfixturevalue(which)
    got = to_pandas(jobs.clean_orders(spark, tables))
    assert_frames_match(got, duck(tables, CLEAN_ORDERS_SQL))
    assert (got["sales_amount"] >= 0).all()


def test_time_anchors_match_sql(spark, sf001):
    got = to_pandas(jobs.time_anchors(spark, sf001))
    want = duck(sf001, with_clean_orders("SELECT * FROM anchors"))
    assert_frames_match(got, want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_customer_features_match_sql(spark, which, request):
    tables = request.getfixturevalue(which)
    got = to_pandas(jobs.customer_features(spark, tables))
    assert_frames_match(got, duck(tables, CUSTOMER_FEATURES_SQL), keys=["customer_id"])
    shares = got[["share_Q1", "share_Q2", "share_Q3", "share_Q4"]].sum(axis=1)
    assert ((shares - 1.0).abs() < 1e-9).all()
    assert not got.isna().any().any()


def test_feature_matrix_match_sql(spark, sf001):
    got = to_pandas(jobs.feature_matrix(spark, sf001))
    assert_frames_match(got, duck(sf001, FEATURE_MATRIX_SQL), keys=["customer_id"])


def test_parsing_rules(spark):
    # Made-up export lines covering each typing rule.
    rows = [
        ("1", "A", "x", " 3 ", "3/7/2022 9:05", "2.50", "20417.0", "UK", "f.csv"),
        ("2", "A", "x", "?", "2022-02-30 10:00:00", "N/A", "20417.5", "UK", "f.csv"),
        ("3", "A", "x", "", "12/31/2022 23:59:58", "1,15", "", "UK", "f.csv"),
        ("C4", "A", "x", "-2", "2022-01-01 00:00:00", "4", " 20418 ", "UK", "f.csv"),
        ("5", "A", "x", "2", "not a date", None, None, "UK", "f.csv"),
    ]
    cols = "invoice_no string, stock_code string, description string, quantity string, invoice_date string, unit_price string, customer_id string, country string, source_file string"
    by_no = {r["invoice_no"]: r for r in type_order_lines(spark.createDataFrame(rows, cols)).collect()}
    got = [by_no[k] for k in ("1", "2", "3", "C4", "5")]
    assert got[0]["quantity"] == 3 and got[0]["unit_price"] == 2.5 and got[0]["customer_id"] == 20417
    assert got[0]["invoice_date"] == dt.datetime(2022, 3, 7, 9, 5)
    assert got[0]["sales_amount"] == 7.5
    assert got[1]["invoice_date"] is None and got[1]["customer_id"] is None and got[1]["sales_amount"] == 0.0
    assert got[2]["unit_price"] is None and got[2]["quantity"] is None
    assert got[2]["invoice_date"] == dt.datetime(2022, 12, 31, 23, 59, 58)
    assert got[3]["sales_amount"] == -8.0 and got[3]["customer_id"] == 20418
    assert got[4]["invoice_date"] is None
    clean = cleaning.clean_orders(type_order_lines(spark.createDataFrame(rows, cols)))
    assert sorted(r["invoice_no"] for r in clean.collect()) == ["1"]


def _tx(spark, rows):
    return spark.createDataFrame(
        [(c, dt.datetime.fromisoformat(d), a) for c, d, a in rows],
        "customer_id bigint, invoice_date timestamp_ntz, sales_amount double",
    )


def test_boundaries_at_cutoff_and_lookback(spark):
    # Latest time 2023-12-31 12:00 -> reference 2024-01-01 12:00, cutoff 2023-10-03 12:00,
    # lookback 2023-07-05 12:00.
    tx = _tx(
        spark,
        [
            (1, "2023-10-03 12:00:00", 10.0),  # exactly at the cutoff: history and recent
            (1, "2023-07-05 12:00:00", 5.0),  # exactly at the lookback: recent
            (2, "2023-10-02 00:00:00", 1.0),  # 36 hours before the cutoff: recency 1
            (2, "2023-12-31 12:00:00", 1.0),  # future purchase: not churned
            (3, "2023-11-01 00:00:00", 1.0),  # only after the cutoff: no row
        ],
    )
    got = {r["customer_id"]: r for r in features.customer_features(tx).collect()}
    assert set(got) == {1, 2}
    assert got[1]["frequency_recent"] == 2 and got[1]["recency"] == 0 and got[1]["churned"] == 1
    assert got[2]["recency"] == 1 and got[2]["churned"] == 0 and got[2]["frequency_future"] == 1


def test_quintile_examples(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 6])], "id long, v double")
    edges = exact_quantile_edges(df, ["v"])["v"]
    got = [r["b"] for r in df.select("id", quintile_bin(F.col("v"), edges).alias("b")).orderBy("id").collect()]
    assert got == [1, 1, 2, 3, 4, 5]
    tied = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 1, 1, 1, 9])], "id long, v double")
    edges = exact_quantile_edges(tied, ["v"])["v"]
    assert [r["b"] for r in tied.select(quintile_bin(F.col("v"), edges).alias("b")).collect()] == [3] * 5


def test_separately_joined_blocks_equal_the_fused_table(spark, sf0001):
    tx = jobs.transactions(spark, sf0001)
    act = features.derive_customer_columns(features.customer_activity(tx))
    lifetime = act.select("customer_id", "first_purchase", "last_purchase", "frequency_lifetime", "monetary_lifetime")
    recent = act.select("customer_id", "frequency_recent", "monetary_recent").filter("frequency_recent > 0")
    future = act.select("customer_id", "frequency_future", "monetary_future").filter("frequency_future > 0")
    joined = features.attach_future_activity(features.join_feature_blocks(lifetime, recent), future)
    joined = joined.na.fill({"frequency_recent": 0, "monetary_recent": 0.0})
    fused = act.select(*joined.columns)
    assert joined.exceptAll(fused).count() == 0 and fused.exceptAll(joined).count() == 0
    with pytest.raises(ValueError):
        features.join_feature_blocks(lifetime, recent.unionByName(recent))
    rfm_cols = jobs.customer_features(spark, sf0001).select("customer_id", "recency", "segment")
    attached = features.attach_rfm(lifetime.withColumn("recency", F.lit(0)), rfm_cols)
    assert {"recency", "recency_rfm", "segment"} <= set(attached.columns)


def test_running_totals_stay_right_after_coalesce_and_union(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        rows = spark.range(0, 1000, 1, 8).select("id", F.lit(2).cast("long").alias("n"))
        totals = running_totals(rows, ["id"], ["n"])
        want = [(i, 2, 2 * i + 2) for i in range(1000)]
        assert totals.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, totals.collect())) == want
        assert sorted(map(tuple, totals.coalesce(1).collect())) == want
        assert sorted(map(tuple, totals.union(totals).collect())) == sorted(want * 2)
    finally:
        spark.conf.unset(setting)


def test_quantile_edges_with_mostly_equal_values(spark):
    values = [3.0] * 600 + [float(i) for i in range(400)]
    frame = spark.createDataFrame([(v, -v if i % 7 else None) for i, v in enumerate(values)], "a double, b double")
    edges = exact_quantile_edges(frame, ["a", "b"])
    quintiles = np.arange(6) / 5
    assert np.allclose(edges["a"], np.quantile(values, quintiles))
    assert np.allclose(edges["b"], np.quantile([-v for i, v in enumerate(values) if i % 7], quintiles))
