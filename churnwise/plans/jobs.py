"""Published jobs: each reads the order tables from a folder and returns one result frame.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds the Parquet
tables ``invoice_lines`` (order lines as exported, all text), ``api_pages``
(fetched pages of the orders API) and ``workbooks`` (spreadsheet exports as
whole files).  The functions compose the library operators; they add no logic
of their own beyond choosing inputs and output columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import cleaning, features, rfm
from churnwise.session import cut_lineage, read_table, scratch_path
from churnwise.settings import FEATURE_COLUMNS, RetentionSettings
from churnwise.sources import order_lines

SETTINGS = RetentionSettings()
log = logging.getLogger(__name__)


# ---------------------------------------------------------------- inputs

def order_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_lines.type_order_lines(read_table(spark, tables_dir, "invoice_lines"))


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_orders(order_lines_table(spark, tables_dir))


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per customer and time, stored, for jobs that need them more than once."""
    return features.purchase_rollup(transactions(spark, tables_dir))


def customer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.customer_features(transactions(spark, tables_dir), SETTINGS)


def model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature matrix; it needs no RFM scores, so no quintile edges are computed."""
    return features.feature_matrix(unscored_customers(transactions(spark, tables_dir)))


def unscored_customers(tx: DataFrame) -> DataFrame:
    """Customer columns without RFM scores, stored."""
    return cut_lineage(features.derive_customer_columns(features.customer_activity(tx, SETTINGS), SETTINGS))


def stand_in_scores(spark: SparkSession, tables_dir: str, customers: DataFrame | None = None) -> DataFrame:
    """customer_id, churned and a formula score s = recency / (recency + 45) for checking metrics."""
    fm = features.feature_matrix(customers) if customers is not None else model_input(spark, tables_dir)
    return fm.select(
        "customer_id", "churned", (F.col("recency") / (F.col("recency") + 45.0)).alias("score")
    )


# ---------------------------------------------------------------- order lines and cleaning

def read_orders_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_lines_table(spark, tables_dir)


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions(spark, tables_dir)


def time_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.time_anchors(transactions(spark, tables_dir), SETTINGS)


def split_history_future(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.split_history_future(transactions(spark, tables_dir), SETTINGS)


# ---------------------------------------------------------------- customer blocks

def _customer_columns(spark: SparkSession, tables_dir: str, cols: list[str]) -> DataFrame:
    act = features.derive_customer_columns(
        features.customer_activity(transactions(spark, tables_dir), SETTINGS), SETTINGS
    )
    return act.select("customer_id", *cols)


def lifetime_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customer_columns(
        spark, tables_dir, ["first_purchase", "last_purchase", "frequency_lifetime", "monetary_lifetime"]
    )


def recent_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customer_columns(spark, tables_dir, ["frequency_recent", "monetary_recent"])


def future_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customer_columns(spark, tables_dir, ["frequency_future", "monetary_future"])


def season_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customer_columns(spark, tables_dir, ["share_Q1", "share_Q2", "share_Q3", "share_Q4"])


def recency_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customer_columns(spark, tables_dir, ["recency", "days_since_first_purchase"])


def rfm_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customer_columns(spark, tables_dir, ["last_purchase", "recency_rfm", "frequency", "monetary"])


def average_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customer_columns(spark, tables_dir, ["avg_order_value_lifetime", "avg_order_value_recent"])


def weekly_buyer_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customer_columns(spark, tables_dir, ["frequency_recent", "is_weekly_buyer"])


def churn_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customer_columns(spark, tables_dir, ["frequency_future", "churned", "churned_future"])


def past_churn_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customer_columns(spark, tables_dir, ["recency", "frequency_lifetime", "churned_past"])


def quintile_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = cut_lineage(_customer_columns(spark, tables_dir, ["recency_rfm", "frequency", "monetary"]))
    return rfm.quintile_scores(values).select("customer_id", "R_score", "F_score", "M_score")


def approx_quintile_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = cut_lineage(_customer_columns(spark, tables_dir, ["recency_rfm", "frequency", "monetary"]))
    return rfm.quintile_scores(values, approximate=True).select("customer_id", "R_score", "F_score", "M_score")


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_table(spark, tables_dir).select(
        "customer_id", "R_score", "F_score", "M_score", "RFM_sum", "segment"
    )


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_table(spark, tables_dir)


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_input(spark, tables_dir)


def missing_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.missing_value_report(customer_table(spark, tables_dir), FEATURE_COLUMNS)


def rfm_segment_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and churned customers per RFM segment, all four segments always present."""
    from churnwise.operators.explore import segment_churn

    return segment_churn(customer_table(spark, tables_dir))


# ---------------------------------------------------------------- exploration

def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import explore

    return explore.table_profile(transactions(spark, tables_dir))


def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import explore

    return explore.order_summary(transactions(spark, tables_dir), source="csv")


def approx_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import explore

    return explore.order_summary(transactions(spark, tables_dir), source="csv", approximate=True)


def monthly_order_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import explore

    return explore.monthly_order_volume(transactions(spark, tables_dir))


def current_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import explore

    return explore.current_recency(transactions(spark, tables_dir), SETTINGS)


def recency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import explore

    return explore.recency_histogram(current_recency(spark, tables_dir))


def churn_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import explore

    return explore.churn_distribution(current_recency(spark, tables_dir))


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import explore

    return explore.segment_distribution(customer_table(spark, tables_dir))


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How customers moved between RFM segments over the label window before the cutoff."""
    from churnwise.operators import explore

    return explore.segment_migration(transactions(spark, tables_dir), SETTINGS)


# ---------------------------------------------------------------- metrics on a formula score

def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import metrics

    return metrics.roc_auc(stand_in_scores(spark, tables_dir))


def f1_at_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import metrics

    return metrics.f1_at_threshold(stand_in_scores(spark, tables_dir), SETTINGS.threshold)


def precision_recall_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import metrics

    return metrics.precision_recall_curve(stand_in_scores(spark, tables_dir))


def best_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import metrics

    return metrics.best_f1_threshold(metrics.precision_recall_curve(stand_in_scores(spark, tables_dir)))


def precision_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import metrics

    return metrics.precision_at_k(stand_in_scores(spark, tables_dir), SETTINGS.top_k)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import metrics

    return metrics.roc_curve(stand_in_scores(spark, tables_dir))


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import metrics

    return metrics.average_precision(stand_in_scores(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import metrics

    scores = stand_in_scores(spark, tables_dir)
    best = metrics.best_f1_threshold(metrics.precision_recall_curve(scores)).collect()[0]["best_threshold"]
    return metrics.confusion_matrix(scores, {"default": SETTINGS.threshold, "best": best})


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import metrics

    return metrics.classification_report(confusion_matrix(spark, tables_dir))


def auc_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import metrics

    customers = customer_table(spark, tables_dir)
    scored = customers.select(
        "customer_id", "segment", "churned",
        (F.col("recency").cast("double") / (F.col("recency").cast("double") + 45.0)).alias("score"),
    )
    return metrics.roc_auc(scored, groups=["segment"])


def reliability_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import metrics

    return metrics.reliability_curve(stand_in_scores(spark, tables_dir))


# ---------------------------------------------------------------- splits and weights

def split_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import sampling

    return sampling.stratified_split(model_input(spark, tables_dir), SETTINGS.test_size, SETTINGS.random_state)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_customers(spark, tables_dir).select("customer_id", "churned", "split")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import sampling

    train = stratified_split(spark, tables_dir).filter(F.col("split") == "train")
    return sampling.stratified_folds(train, SETTINGS.cv_folds, SETTINGS.random_state).select(
        "customer_id", "churned", "fold"
    )


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import sampling

    return sampling.class_weights(stratified_split(spark, tables_dir))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import sampling

    return sampling.standardize_features(split_customers(spark, tables_dir))


# ---------------------------------------------------------------- bands, stamps and trends (formula score)

def _stand_in_bands(spark: SparkSession, tables_dir: str, customers: DataFrame | None = None) -> DataFrame:
    from churnwise.operators import risk

    return risk.risk_bands(stand_in_scores(spark, tables_dir, customers))


def risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stand_in_bands(spark, tables_dir).select("customer_id", "risk_score", "pct", "risk_band")


def churn_scores_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix of risk bands within each RFM segment."""
    from churnwise.operators import explore
    from churnwise.settings import RISK_BANDS, SEGMENTS

    customers = customer_table(spark, tables_dir)
    bands = _stand_in_bands(spark, tables_dir, customers).select("customer_id", "risk_band")
    joined = customers.select("customer_id", "segment").join(bands, "customer_id")
    return explore.cross_table(joined, ("segment", SEGMENTS), ("risk_band", [band for band, _ in RISK_BANDS]))


def _reference_date(spark: SparkSession, tables_dir: str):
    row = cleaning.time_anchors(transactions(spark, tables_dir), SETTINGS).collect()[0]
    return row["reference_date"]


def stamp_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = purchases(spark, tables_dir)
    return _stamped(spark, tables_dir, tx, unscored_customers(tx))


def _stamped(spark: SparkSession, tables_dir: str, tx: DataFrame, customers: DataFrame) -> DataFrame:
    from churnwise.operators import risk

    ref = cleaning.time_anchors(tx, SETTINGS).collect()[0]["reference_date"]
    stamped = risk.stamp_scores(
        _stand_in_bands(spark, tables_dir, customers), F.lit(ref), model_name="stand-in", model_version="v1"
    )
    return stamped.select(
        "customer_id", "risk_score", "risk_band", "scored_at", "reference_date", "model_name", "model_version"
    )


def risk_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import risk

    return risk.risk_band_summary(_stand_in_bands(spark, tables_dir))


def month_end_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import risk

    span = risk.customer_span(customer_table(spark, tables_dir))
    return risk.month_end_calendar(span).select("month_end", "year_month")


def customer_month_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import risk

    return risk.customer_month_snapshots(transactions(spark, tables_dir), SETTINGS)


def attach_risk_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import risk

    tx = purchases(spark, tables_dir)
    bands = _stand_in_bands(spark, tables_dir, unscored_customers(tx))
    return risk.attach_risk_band(risk.customer_month_snapshots(tx, SETTINGS), bands)


def churn_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import risk

    customers = customer_table(spark, tables_dir)
    bands = _stand_in_bands(spark, tables_dir, customers).select("customer_id", "risk_band")
    return risk.churn_over_time(customers.join(bands, "customer_id"), SETTINGS)


def churn_over_time_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import risk

    return risk.churn_over_time_asof(attach_risk_band(spark, tables_dir))


def scored_customer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """customer_features joined to the stamped formula-score bands (for reporting sinks)."""
    tx = purchases(spark, tables_dir)
    customers = features.customer_features(tx, SETTINGS)
    return cut_lineage(customers.join(_stamped(spark, tables_dir, tx, customers), "customer_id"))


def bi_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import risk

    return risk.bi_projection(scored_customer_table(spark, tables_dir))


# ---------------------------------------------------------------- other order sources

def _api_snapshot_path(spark: SparkSession, tables_dir: str) -> str:
    """Snapshot location of the normalised API orders, one per version of the recorded pages."""
    from churnwise.session import scratch_root

    return f"{scratch_root(spark)}/orders-api-snapshot-{_fingerprint(spark, tables_dir, ('api_pages',))}"


def api_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded responses of the orders API, one row per fetch."""
    return read_table(spark, tables_dir, "api_pages")


def unwrap_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.sources import api

    fetches = api_fetches(spark, tables_dir)
    report = scratch_path(spark, "unusable-fetches")
    api.unusable_fetches(fetches).write.parquet(report)
    log.info("pages that never loaded are listed in %s", report)
    return api.unwrap_api_pages(fetches).select(
        "page_no", "element_index", "envelope", "order_id"
    )


def normalize_api_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.sources import api

    return api.normalize_api_orders(api.unwrap_api_pages(api_fetches(spark, tables_dir))).select(
        *api.API_ORDER_COLUMNS
    )


def orders_api_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paged API load with a snapshot, so the API is read once per run folder."""
    from churnwise.sources import api

    return api.ingest_api_orders(api_fetches(spark, tables_dir), _api_snapshot_path(spark, tables_dir), recorded=True)


def orders_api_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed ingest of the fetch files; the final state equals the batch normalisation."""
    from churnwise.streaming.api_pages import run_page_ingest

    root = scratch_path(spark, "api-stream")
    return run_page_ingest(spark, tables_dir, f"{root}/latest", f"{root}/checkpoint", "api_pages*.parquet")


def read_orders_xlsx(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.sources import workbooks

    report = scratch_path(spark, "unreadable-workbooks")
    log.info("workbooks that can't be opened are listed in %s", report)
    return workbooks.read_orders_xlsx(read_table(spark, tables_dir, "workbooks"), report)


def rejected_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all three sources that loading leaves out, written to a quarantine table."""
    from churnwise.sources import rejects

    tables = [read_table(spark, tables_dir, name) for name in ("invoice_lines", "api_pages", "workbooks")]
    return rejects.rejected_orders(*tables, scratch_path(spark, "rejected-orders"))


def load_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions of the first source with data: API, then CSV exports, then spreadsheets."""
    return _first_source(spark, tables_dir)[0]


def _first_source(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    from churnwise.sources import loading

    snapshot = _api_snapshot_path(spark, tables_dir)
    return loading.choose_source(
        [
            ("api", lambda: loading.api_transactions(api_fetches(spark, tables_dir), snapshot, recorded=True)),
            ("csv", lambda: loading.clean_orders(order_lines_table(spark, tables_dir))),
            ("xlsx", lambda: loading.xlsx_transactions(read_table(spark, tables_dir, "workbooks"))),
        ]
    )


# ---------------------------------------------------------------- models

def training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature matrix, stored: choosing, fitting and applying a model read the order lines once."""
    return materialized(spark, tables_dir, "feature-matrix", lambda: model_input(spark, tables_dir))


def _split_parts(spark: SparkSession, tables_dir: str):
    from churnwise.operators import sampling

    split = sampling.stratified_split(training_matrix(spark, tables_dir), SETTINGS.test_size, SETTINGS.random_state)
    split = cut_lineage(split)
    return split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")


def _train_and_score(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    from churnwise.operators import models

    train, test = _split_parts(spark, tables_dir)
    model = models.fit_candidate(models.candidate(name), train, FEATURE_COLUMNS, SETTINGS.random_state)
    return models.predict_probability(model, test).select("customer_id", "churned", "probability")


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train_and_score(spark, tables_dir, "LogReg (baseline)")


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train_and_score(spark, tables_dir, "RandomForest")


def train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train_and_score(spark, tables_dir, "BoostedTrees")


def _fingerprint(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> str:
    """Key of an input folder: path, size and modification time of the named tables."""
    import hashlib

    jvm = spark._jvm
    parts = [tables_dir]
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir}/{name}.parquet")
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            status = fs.getFileStatus(path)
            parts.append(f"{name}:{summary.getLength()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def materialized(spark: SparkSession, tables_dir: str, name: str, build) -> DataFrame:
    """A result written once to the shared scratch folder per input and settings, then read back.

    Used for the feature matrix, and for the cross-validation table, which several jobs
    need and which costs fifteen model fits; changed input, settings, candidates or package version get a new key.
    """
    import hashlib

    import churnwise
    from churnwise.operators import models
    from churnwise.session import path_exists, scratch_root, write_once

    chosen = hashlib.sha1(repr((SETTINGS, models.CANDIDATES, churnwise.__version__)).encode()).hexdigest()[:16]
    path = f"{scratch_root(spark)}/{name}-{chosen}-{_fingerprint(spark, tables_dir, ('invoice_lines',))}"
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return write_once(build(), path)


def _folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.plans import pipeline

    return pipeline.split_with_folds(training_matrix(spark, tables_dir), SETTINGS)


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import models

    def build() -> DataFrame:
        train = _folded(spark, tables_dir).filter(F.col("split") == "train")
        return models.cross_validate(train, models.CANDIDATES, FEATURE_COLUMNS, SETTINGS.random_state)

    return materialized(spark, tables_dir, "cross-validation", build).orderBy(
        F.when(F.col("model") == "LogReg (baseline)", 0).when(F.col("model") == "RandomForest", 1).otherwise(2)
    )


def tune_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings of the tree-based candidates compared on the training folds; the best one is tested."""
    from churnwise.operators import tuning

    folded = _folded(spark, tables_dir)
    train, test = (folded.where(F.col("split") == part) for part in ("train", "test"))
    return tuning.tune_models(train, test, seed=SETTINGS.random_state)


def evaluate_own_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's classifier, here one shallow decision tree, evaluated like the built-in candidates."""
    from pyspark.ml.classification import DecisionTreeClassifier

    from churnwise.operators import models
    from churnwise.plans import pipeline

    own = models.own_candidate("Own", DecisionTreeClassifier(maxDepth=3, seed=SETTINGS.random_state))
    return pipeline.evaluate_with_calibration(own, *_split_parts(spark, tables_dir), settings=SETTINGS)


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import models

    return models.select_best_model(cross_validate(spark, tables_dir))


def _winner(spark: SparkSession, tables_dir: str) -> str:
    return select_best_model(spark, tables_dir).collect()[0]["model"]


def _fitted_on_train(spark: SparkSession, tables_dir: str, name: str):
    from churnwise.operators import models

    train, test = _split_parts(spark, tables_dir)
    model = models.fit_candidate(models.candidate(name), train, FEATURE_COLUMNS, SETTINGS.random_state)
    return model, train, test


def predict_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import models

    model, _, _ = _fitted_on_train(spark, tables_dir, "LogReg (baseline)")
    return models.predict_probability(model, training_matrix(spark, tables_dir)).select("customer_id", "probability")


def evaluate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.plans import pipeline

    name = _winner(spark, tables_dir)
    model, _, test = _fitted_on_train(spark, tables_dir, name)
    return pipeline.evaluate_candidate(model, test, name, SETTINGS)


def _calibrated(spark: SparkSession, tables_dir: str, method: str):
    from churnwise.operators import calibration, models

    train, test = _split_parts(spark, tables_dir)
    cand = models.candidate(_winner(spark, tables_dir))
    model, used = calibration.calibrate(cand, train, method, SETTINGS.cv_folds, FEATURE_COLUMNS, SETTINGS.random_state)
    return model, used, test


def isotonic_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.plans import pipeline

    model, _, test = _calibrated(spark, tables_dir, "isotonic")
    return pipeline.predict_any(model, test).select("customer_id", "churned", "probability")


def sigmoid_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.plans import pipeline

    model, _, test = _calibrated(spark, tables_dir, "sigmoid")
    return pipeline.predict_any(model, test).select("customer_id", "churned", "probability")


def calibrate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.plans import pipeline

    model, used, test = _calibrated(spark, tables_dir, "isotonic")
    return pipeline.predict_any(model, test).select("customer_id", "probability", F.lit(used).alias("method_used"))


def permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import explain

    model, _, test = _fitted_on_train(spark, tables_dir, _winner(spark, tables_dir))
    return explain.permutation_importance(model, test, FEATURE_COLUMNS, SETTINGS.perm_repeats, SETTINGS.random_state)


def shap_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree Shapley importance of the winner when it is a tree ensemble, else of the random forest."""
    from churnwise.operators import explain

    name = _winner(spark, tables_dir)
    if name not in ("RandomForest", "BoostedTrees"):
        name = "RandomForest"
    model, _, test = _fitted_on_train(spark, tables_dir, name)
    return explain.shap_importance(model, test, FEATURE_COLUMNS)


def explain_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contribution of every feature to every customer's score by the final model."""
    from churnwise.operators import explain

    return explain.explain_customers(_final(spark, tables_dir).model, training_matrix(spark, tables_dir), FEATURE_COLUMNS)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import explain

    model, _, test = _fitted_on_train(spark, tables_dir, _winner(spark, tables_dir))
    return explain.feature_importance(model, test, FEATURE_COLUMNS, SETTINGS.perm_repeats, SETTINGS.random_state)


def _final(spark: SparkSession, tables_dir: str):
    from churnwise.plans import pipeline

    return pipeline.fit_final_model(training_matrix(spark, tables_dir), _winner(spark, tables_dir), settings=SETTINGS)


def fit_final_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    final = _final(spark, tables_dir)
    return spark.createDataFrame(
        [(final.model_name, final.calibration_used, final.customers_trained)],
        "model_name string, calibration_used string, customers_trained bigint",
    )


def score_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.plans import pipeline

    final = _final(spark, tables_dir)
    return pipeline.score_customers(final.model, training_matrix(spark, tables_dir)).select(
        "customer_id", "churned", "risk_score", "risk_band"
    )


def save_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.plans import pipeline
    from churnwise.sinks import model_store

    final = _final(spark, tables_dir)
    path = f"{scratch_path(spark, 'models')}/{model_store.model_dir_name(final.model_name)}"
    model_store.save_model(final.model, path)
    loaded = model_store.load_model(path)
    matrix = training_matrix(spark, tables_dir)
    before = pipeline.predict_any(final.model, matrix).select("customer_id", F.col("probability").alias("score_before"))
    after = pipeline.predict_any(loaded, matrix).select("customer_id", F.col("probability").alias("score_after"))
    return before.join(after, "customer_id")


def score_current_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current churn risk of every customer, by the final model as saved and loaded back."""
    from churnwise.plans import pipeline
    from churnwise.sinks import model_store

    final = _final(spark, tables_dir)
    path = f"{scratch_path(spark, 'models')}/{model_store.model_dir_name(final.model_name)}"
    loaded = model_store.load_model(model_store.save_model(final.model, path))
    return pipeline.score_current_customers(transactions(spark, tables_dir), loaded, final.model_name, SETTINGS)


def backtest_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test of the baseline model at every past cutoff."""
    from churnwise.operators import backtest

    return backtest.backtest(transactions(spark, tables_dir), settings=SETTINGS)


def write_model_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.sinks import model_store

    final = _final(spark, tables_dir)
    path = f"{scratch_path(spark, 'models')}/{model_store.model_dir_name(final.model_name)}"
    model_store.save_model(final.model, path)
    meta = model_store.model_metadata(
        spark, final.model, final.model_name, final.calibration_used, "v1", _reference_date(spark, tables_dir),
        SETTINGS.random_state, SETTINGS.churn_days,
    )
    target = model_store.write_model_metadata(meta, path)
    return spark.read.schema(model_store.METADATA_SCHEMA).json(target)


def write_csv_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import risk
    from churnwise.sinks import reports

    scored = scored_customer_table(spark, tables_dir)
    summary = risk.risk_band_summary(scored)
    trend = risk.churn_over_time(scored, SETTINGS)
    return reports.write_csv_reports(scratch_path(spark, "reports"), scored, summary, trend)


def write_bi_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.operators import risk
    from churnwise.sinks import reports

    scored = scored_customer_table(spark, tables_dir)
    trend = risk.churn_over_time(scored, SETTINGS)
    return reports.write_bi_tables(scratch_path(spark, "tables"), risk.bi_projection(scored), trend)


def validate_inputs(spark: SparkSession, tables_dir: str, model_name: str = "LogReg (baseline)") -> DataFrame:
    """Check the inputs of a run that is to train ``model_name``."""
    from churnwise.operators import validation

    tx = transactions(spark, tables_dir)
    customers = features.customer_features(tx, SETTINGS)
    return validation.validate_inputs(tx, customers, features.feature_matrix(customers), model_name)


def export_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnwise.plans import pipeline

    tx = transactions(spark, tables_dir)
    customers = features.customer_features(tx, SETTINGS)
    matrix = features.feature_matrix(customers)
    return pipeline.export_results(
        tx, customers, matrix, _winner(spark, tables_dir), scratch_path(spark, "export"), "v1", SETTINGS,
        cv=cross_validate(spark, tables_dir),
    )


def churn_scoring_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run: source fallback, features, model selection, evaluation, calibration, explanation, export."""
    from churnwise.plans import pipeline

    tx, source = _first_source(spark, tables_dir)
    return pipeline.churn_scoring_run(tx.drop("source"), scratch_path(spark, "run"), "v1", SETTINGS, source=source)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-purchase month's customers who buy again N months later."""
    from churnwise.operators import explore

    return explore.cohort_retention(transactions(spark, tables_dir))


def calibration_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-set metrics of the winner before and after isotonic calibration, side by side."""
    from churnwise.plans import pipeline

    name = _winner(spark, tables_dir)
    model, _, test = _fitted_on_train(spark, tables_dir, name)
    calibrated, used, _ = _calibrated(spark, tables_dir, "isotonic")
    return pipeline.calibration_comparison(
        pipeline.evaluate_candidate(model, test, name, SETTINGS),
        pipeline.evaluate_candidate(calibrated, test, f"{name} + Calibrated ({used})", SETTINGS),
    )
