"""The model and export stages, and the whole run from raw orders to published churn risk.

One submitted job goes: load (source fallback) -> clean -> customer table
(checkpointed) -> feature matrix -> stratified split and folds -> concurrent
cross-validation -> winner -> evaluation, calibration, explanation -> refit on
all customers -> scores, bands, trend -> reports, reporting tables, model and
metadata.  Customer-level frames are checkpointed where several later stages
read them, so a lost executor re-reads a checkpoint instead of replaying the
plan from the raw files.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators import calibration, explain, features, metrics, models, risk, sampling, validation
from churnwise.session import cut_lineage
from churnwise.settings import RetentionSettings
from churnwise.sinks import model_store, reports


def predict_any(model, df: DataFrame) -> DataFrame:
    """customer_id, churned (when present) and probability from any fitted churn model."""
    if isinstance(model, PipelineModel):
        return models.predict_probability(model, df)
    return model.predict(df)


def split_with_folds(matrix: DataFrame, settings: RetentionSettings) -> DataFrame:
    """Feature matrix with ``split`` and, for training customers, ``fold``."""
    split = cut_lineage(sampling.stratified_split(matrix, settings.test_size, settings.random_state))
    train = split.filter(F.col("split") == "train")
    folds = sampling.stratified_folds(train, settings.cv_folds, settings.random_state).select("customer_id", "fold")
    return cut_lineage(split.join(folds, "customer_id", "left"))


@dataclass
class FinalModel:
    model: object
    model_name: str
    calibration_used: str
    customers_trained: int


def fit_final_model(
    matrix: DataFrame, winner: str, use_calibrated: bool = False, method: str = "isotonic",
    settings: RetentionSettings = RetentionSettings(), candidates: tuple = models.CANDIDATES,
) -> FinalModel:
    """Refit the winner on every customer; optionally calibrate (both classes and at least 10 rows needed)."""
    cand = models.candidate(winner, candidates)
    counts = sampling.class_counts(matrix)
    n = sum(counts.values())
    if use_calibrated and len([c for c in counts.values() if c > 0]) == 2 and n >= 10:
        model, used = calibration.calibrate(cand, matrix, method, settings.cv_folds, settings.features, settings.random_state)
        name = f"{winner} + Calibrated" if used != "none" else winner
        return FinalModel(model, name, used, n)
    return FinalModel(models.fit_candidate(cand, matrix, settings.features, settings.random_state), winner, "none", n)


def score_customers(model, matrix: DataFrame) -> DataFrame:
    """customer_id, churned, risk_score (4 dp, after banding) and risk_band for every customer."""
    probs = predict_any(model, matrix).select("customer_id", "churned", F.col("probability").alias("score"))
    return risk.risk_bands(probs).select("customer_id", "churned", "risk_score", "risk_band", "pct")


def score_current_customers(transactions: DataFrame, model, model_name: str, settings: RetentionSettings = RetentionSettings()) -> DataFrame:
    """Risk of every customer, also new ones, not to buy in the coming ``churn_days``, from all purchases so far.

    ``model`` learned from features at the label cutoff; here the same features are taken
    at the reference date.  It must have been trained on ``settings.features`` in this order.
    """
    model_store.check_features(model, settings.features)
    activity = features.customer_activity(transactions, settings, as_of_now=True)
    customers = cut_lineage(features.derive_customer_columns(activity, settings))
    matrix = features.feature_matrix(customers, settings.features).drop("churned")
    bands = risk.risk_bands(predict_any(model, matrix).select("customer_id", F.col("probability").alias("score")))
    facts = customers.select("customer_id", "recency", "frequency_lifetime", F.to_date("cutoff_date").alias("reference_date"))
    return facts.join(bands, "customer_id").select(
        "customer_id", "recency", "frequency_lifetime", "risk_score", "risk_band", "reference_date", F.lit(model_name).alias("model_name")
    )


def export_results(
    transactions: DataFrame,
    customers: DataFrame,
    matrix: DataFrame,
    winner: str,
    out_root: str,
    model_version: str,
    settings: RetentionSettings = RetentionSettings(),
    use_calibrated: bool = False,
    cv: DataFrame | None = None,
    importance: DataFrame | None = None,
    comparison: DataFrame | None = None,
    scored_at: dt.datetime | None = None,
    candidates: tuple = models.CANDIDATES,
) -> DataFrame:
    """Validate, refit, score and band every customer, then write reports, tables, model and metadata."""
    validation.validate_inputs(transactions, customers, matrix, winner, settings.features)
    final = fit_final_model(matrix, winner, use_calibrated, settings=settings, candidates=candidates)
    anchors = transactions.agg((F.max("invoice_date") + F.expr("INTERVAL 1 DAY")).alias("ref")).collect()[0]
    bands = score_customers(final.model, matrix).drop("churned")
    stamped = risk.stamp_scores(bands, F.lit(anchors["ref"]), final.model_name, model_version, scored_at)
    scored = cut_lineage(customers.join(stamped, "customer_id"))
    summary = risk.risk_band_summary(scored)
    trend = risk.churn_over_time(scored, settings)
    reports.write_csv_reports(
        f"{out_root}/reports", scored.drop("pct"), summary, trend, cv, importance, comparison
    )
    reports.write_bi_tables(f"{out_root}/tables", risk.bi_projection(scored.drop("pct")), trend)
    model_path = f"{out_root}/models/{model_store.model_dir_name(final.model_name)}"
    model_store.save_model(final.model, model_path)
    meta = model_store.model_metadata(
        transactions.sparkSession, final.model, final.model_name, final.calibration_used, model_version,
        anchors["ref"], settings.random_state, settings.churn_days, settings.features,
    )
    model_store.write_model_metadata(meta, model_path)
    return scored.select(
        "customer_id", "churned", "segment", "recency", "frequency_lifetime", "risk_score", "risk_band",
        "scored_at", "reference_date", "model_name", "model_version",
    )


def evaluate_candidate(model, test: DataFrame, name: str, settings: RetentionSettings) -> DataFrame:
    probs = predict_any(model, test)
    return metrics.evaluation_row(probs, name, settings.top_k, settings.threshold, score="probability")


def evaluate_with_calibration(
    cand: models.Candidate, train: DataFrame, test: DataFrame, method: str = "isotonic", settings: RetentionSettings = RetentionSettings()
) -> DataFrame:
    """Test metrics of a candidate, also a caller's own one, as it is and after calibration."""
    plain = models.fit_candidate(cand, train, settings.features, settings.random_state)
    calibrated, used = calibration.calibrate(cand, train, method, settings.cv_folds, settings.features, settings.random_state)
    rows = [(plain, cand.name, "none"), (calibrated, f"{cand.name} (Calibrated)", used)]
    before, after = (evaluate_candidate(m, test, name, settings).withColumn("calibration_used", F.lit(how)) for m, name, how in rows)
    return before.union(after).select("name", "calibration_used", "auc", "f1_05", "f1_best", "best_thr", "precision_at_k")


def calibration_comparison(uncalibrated: DataFrame, calibrated: DataFrame) -> DataFrame:
    """Rows Model, AUC, F1@0.50, BestF1, BestThr, Precision@10 (3 dp) for both evaluations."""
    from churnwise.functions.timing import round_half_even

    both = uncalibrated.unionByName(calibrated)
    return both.select(
        F.col("name").alias("Model"),
        round_half_even(F.col("auc"), 3).alias("AUC"),
        round_half_even(F.col("f1_05"), 3).alias("F1@0.50"),
        round_half_even(F.col("f1_best"), 3).alias("BestF1"),
        round_half_even(F.col("best_thr"), 3).alias("BestThr"),
        round_half_even(F.col("precision_at_k"), 3).alias("Precision@10"),
    )


def churn_scoring_run(
    transactions: DataFrame,
    out_root: str,
    model_version: str = "v1",
    settings: RetentionSettings = RetentionSettings(),
    calibration_method: str = "isotonic",
    use_calibrated: bool = False,
    cv_parallelism: int = 16,
    candidates: tuple = models.CANDIDATES,
    source: str | None = None,
) -> DataFrame:
    """The whole run over one source's transactions; returns the scored customer table.

    ``candidates`` are compared in order by cross-validated AUC (default: logistic
    regression, random forest, boosted trees).  Inputs are checked before any training.
    ``source`` names where the orders came from; each run adds it to ``order_sources``.
    """
    customers = features.customer_features(transactions, settings)
    matrix = cut_lineage(features.feature_matrix(customers, settings.features))
    validation.validate_inputs(transactions, customers, matrix, features=settings.features)
    if source:
        run = transactions.sparkSession.range(1).select(
            F.current_timestamp().alias("started_at"), F.lit(source).alias("source"), F.lit(model_version).alias("model_version")
        )
        run.write.mode("append").parquet(f"{out_root}/order_sources")
    folded = split_with_folds(matrix, settings)
    train = folded.filter(F.col("split") == "train")
    test = folded.filter(F.col("split") == "test")
    cv = models.cross_validate(train, candidates, settings.features, settings.random_state, cv_parallelism)
    cv = cut_lineage(cv)
    winner = models.select_best_model(cv, candidates).collect()[0]["model"]
    cand = models.candidate(winner, candidates)
    fitted = models.fit_candidate(cand, train.drop("fold", "split"), settings.features, settings.random_state)
    uncal = evaluate_candidate(fitted, test, winner, settings)
    calibrated, used = calibration.calibrate(
        cand, train.drop("fold", "split"), calibration_method, settings.cv_folds, settings.features, settings.random_state
    )
    cal = evaluate_candidate(calibrated, test, f"{winner} + Calibrated ({used})", settings)
    comparison = cut_lineage(calibration_comparison(uncal, cal))
    importance = cut_lineage(explain.feature_importance(fitted, test, settings.features, settings.perm_repeats, settings.random_state))
    scored = export_results(
        transactions, customers, matrix, winner, out_root, model_version, settings, use_calibrated,
        cv=cv, importance=importance, comparison=comparison, candidates=candidates,
    )
    return scored.select(
        "customer_id", "churned", "segment", "risk_score", "risk_band", "scored_at", "reference_date",
        "model_name", "model_version",
    )

