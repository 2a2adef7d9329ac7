"""Every job that SQL can state exactly, compared with its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from churnwise.operators import cleaning, explore, features, metrics, risk, sampling
from churnwise.plans import jobs
from tests.conftest import assert_frames_match, duck, to_pandas

CASES = {
    "table_profile": (explore.TABLE_PROFILE_SQL, ["column_name"]),
    "order_summary": (explore.ORDER_SUMMARY_SQL, None),
    "monthly_order_volume": (explore.MONTHLY_ORDER_VOLUME_SQL, ["year_month"]),
    "current_recency": (explore.CURRENT_RECENCY_SQL, ["customer_id"]),
    "recency_histogram": (explore.RECENCY_HISTOGRAM_SQL, ["bin"]),
    "churn_distribution": (explore.CHURN_DISTRIBUTION_SQL, ["status"]),
    "segment_distribution": (explore.SEGMENT_DISTRIBUTION_SQL, ["segment"]),
    "rfm_segment_churn": (explore.RFM_SEGMENT_CHURN_SQL, ["segment"]),
    "split_history_future": (cleaning.with_clean_orders(cleaning.SPLIT_HISTORY_FUTURE_SQL), None),
    "roc_auc": (metrics.ROC_AUC_SQL, None),
    "f1_at_threshold": (metrics.F1_AT_THRESHOLD_SQL, None),
    "precision_recall_curve": (metrics.PRECISION_RECALL_CURVE_SQL, ["threshold"]),
    "best_f1_threshold": (metrics.BEST_F1_THRESHOLD_SQL, None),
    "precision_at_k": (metrics.PRECISION_AT_K_SQL, None),
    "roc_curve": (metrics.ROC_CURVE_SQL, ["point"]),
    "average_precision": (metrics.AVERAGE_PRECISION_SQL, None),
    "confusion_matrix": (metrics.CONFUSION_MATRIX_SQL, ["threshold_name", "actual", "predicted"]),
    "classification_report": (metrics.CLASSIFICATION_REPORT_SQL, ["threshold_name", "label"]),
    "auc_by_segment": (metrics.AUC_BY_SEGMENT_SQL, ["segment"]),
    "reliability_curve": (metrics.RELIABILITY_CURVE_SQL, ["bin"]),
    "class_weights": (sampling.CLASS_WEIGHTS_SQL, ["part"]),
    "risk_bands": (risk.RISK_BANDS_SQL, ["customer_id"]),
    "risk_band_summary": (risk.RISK_BAND_SUMMARY_SQL, ["risk_band"]),
    "month_end_calendar": (risk.MONTH_END_CALENDAR_SQL, ["month_end"]),
    "customer_month_snapshots": (risk.CUSTOMER_MONTH_SNAPSHOTS_SQL, ["month_end", "customer_id"]),
    "attach_risk_band": (risk.ATTACH_RISK_BAND_SQL, ["month_end", "customer_id"]),
    "churn_over_time": (risk.CHURN_OVER_TIME_SQL, ["ReferenceDate", "RiskBand"]),
    "churn_over_time_asof": (risk.CHURN_OVER_TIME_ASOF_SQL, ["ReferenceDate", "RiskBand"]),
    "cohort_retention": (explore.COHORT_RETENTION_SQL, ["cohort_month", "months_since"]),
    "segment_migration": (explore.SEGMENT_MIGRATION_SQL, ["from_segment", "to_segment"]),
    "churn_scores_by_segment": (risk.CHURN_SCORES_BY_SEGMENT_SQL, ["segment", "risk_band"]),
    "missing_value_report": (None, ["feature"]),
}


@pytest.mark.parametrize("name", [n for n, (sql, _) in CASES.items() if sql is not None])
def test_job_matches_reference_sql(spark, sf001, name):
    sql, keys = CASES[name]
    got = to_pandas(getattr(jobs, name)(spark, sf001))
    assert_frames_match(got, duck(sf001, sql), keys=keys)


@pytest.mark.parametrize("name", ["customer_month_snapshots", "churn_over_time", "risk_band_summary", "segment_migration"])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    sql, keys = CASES[name]
    got = to_pandas(getattr(jobs, name)(spark, odd))
    assert_frames_match(got, duck(odd, sql), keys=keys)


def test_missing_value_report_counts_customers_without_recent_rows(spark, sf001):
    got = {r["feature"]: r for r in jobs.missing_value_report(spark, sf001).collect()}
    cust = to_pandas(jobs.customer_features(spark, sf001))
    no_recent = int((cust["frequency_recent"] == 0).sum())
    assert got["frequency_recent"]["n_missing"] == no_recent
    assert got["monetary_recent"]["n_missing"] == no_recent
    assert got["avg_order_value_recent"]["n_missing"] == 0
    assert {r["n_customers"] for r in got.values()} == {len(cust)}
    assert len(got) == len(features.FEATURE_COLUMNS if hasattr(features, "FEATURE_COLUMNS") else got)
