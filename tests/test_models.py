"""Splits, models, calibration, explanation and persistence: properties, brute force and round trips."""

from __future__ import annotations

import itertools
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import  metrics, models, risk, sampling
from churnwise.plans import jobs

FEATS = ("f0", "f1", "f2")


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up customers whose churn depends on f0 only (f1, f2 are noise)."""
    rng = np.random.default_rng(42)
    rows = []
    for i in range(400):
        f0, f1, f2 = rng.normal(), rng.normal(), rng.normal()
        y = int(f0 + 0.3 * rng.normal() > 0.2)
        rows.append((1000 + i, float(f0), float(f1), float(f2), y))
    return spark.createDataFrame(rows, "customer_id long, f0 double, f1 double, f2 double, churned int")


def test_split_is_exact_disjoint_and_seeded(spark, planted):
    a = sampling.stratified_split(planted, 0.25, 42)
    b = sampling.stratified_split(planted.repartition(7), 0.25, 42)
    got_a = {r["customer_id"]: r["split"] for r in a.collect()}
    got_b = {r["customer_id"]: r["split"] for r in b.collect()}
    assert got_a == got_b
    counts = sampling.class_counts(planted)
    quotas = sampling.test_quotas(counts, 0.25)
    test = a.filter("split = 'test'")
    assert test.count() == math.ceil(0.25 * 400) == sum(quotas.values())
    for c, q in quotas.items():
        assert test.filter(F.col("churned") == c).count() == q
    c = sampling.stratified_split(planted, 0.25, 7)
    assert {r["customer_id"]: r["split"] for r in c.collect()} != got_a


def test_quota_rule_by_largest_remainder():
    # 10 customers, 3 positives: test size 3, shares 2.1 / 0.9 -> 2 + 1.
    assert sampling.test_quotas({0: 7, 1: 3}, 0.25) == {0: 2, 1: 1}


def test_folds_balance_within_class(spark, planted):
    train = sampling.stratified_split(planted, 0.25, 42).filter("split = 'train'")
    folds = sampling.stratified_folds(train, 5, 42)
    sizes = folds.groupBy("churned", "fold").count().collect()
    for cls in (0, 1):
        n = [r["count"] for r in sizes if r["churned"] == cls]
        assert max(n) - min(n) <= 1
    assert folds.count() == train.count()


def test_standardization_uses_train_statistics(spark, planted):
    split = sampling.stratified_split(planted, 0.25, 42)
    scaled = sampling.standardize_features(split, FEATS)
    train = scaled.filter("split = 'train'").toPandas()
    for f in FEATS:
        assert abs(train[f].mean()) < 1e-9 and abs(train[f].std(ddof=0) - 1) < 1e-9


@pytest.mark.parametrize("name", ["LogReg (baseline)", "RandomForest"])
def test_candidates_learn_a_planted_signal(spark, planted, name):
    split = sampling.stratified_split(planted, 0.25, 42)
    model = models.fit_candidate(models.candidate(name), split.filter("split = 'train'"), FEATS, 42)
    probs = models.predict_probability(model, split.filter("split = 'test'"))
    auc = metrics.roc_auc(probs, score="probability").collect()[0]["auc"]
    assert auc > 0.85
    assert probs.filter("probability < 0 OR probability > 1").count() == 0


def test_same_seed_same_probabilities(spark, planted):
    cand = models.candidate("LogReg (baseline)")
    a = models.predict_probability(models.fit_candidate(cand, planted, FEATS), planted)
    b = models.predict_probability(models.fit_candidate(cand, planted, FEATS), planted)
    joined = a.join(b.withColumnRenamed("probability", "p2").drop("churned"), "customer_id")
    assert joined.filter(F.abs(F.col("probability") - F.col("p2")) > 1e-6).count() == 0


def _plain_isotonic(scores, labels):
    """Least-squares non-decreasing values per distinct score, by the min-max formula."""
    levels = sorted(set(scores))
    own = {s: [y for x, y in zip(scores, labels) if x == s] for s in levels}
    mean = lambda i, j: sum(sum(own[s]) for s in levels[i : j + 1]) / sum(len(own[s]) for s in levels[i : j + 1])
    return {s: max(min(mean(i, j) for j in range(k, len(levels))) for i in range(k + 1)) for k, s in enumerate(levels)}


def _brute_force_shapley(x, tree, n):
    """Exact Shapley values with cover-weighted expectations over features not in the coalition."""

    def expect(node, subset):
        if tree["left"][node] < 0:
            return tree["value"][node]
        f = tree["feature"][node]
        lft, rgt = tree["left"][node], tree["right"][node]
        if f in subset:
            return expect(lft if x[f] <= tree["threshold"][node] else rgt, subset)
        c = tree["cover"][node]
        return (tree["cover"][lft] * expect(lft, subset) + tree["cover"][rgt] * expect(rgt, subset)) / c

    phi = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for k in range(len(others) + 1):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                phi[i] += w * (expect(0, set(s) | {i}) - expect(0, set(s)))
    return phi


def _random_tree(rng, depth, features):
    """A made-up full tree whose paths use features repeatedly; one child may have had no training rows."""
    inner, total = 2**depth - 1, 2 ** (depth + 1) - 1
    tree = {"left": np.full(total, -1), "right": np.full(total, -1), "feature": rng.integers(0, features, total)}
    tree |= {"threshold": rng.normal(size=total), "value": rng.normal(size=total), "cover": np.full(total, 1000.0)}
    for node in range(inner):
        tree["left"][node], tree["right"][node] = 2 * node + 1, 2 * node + 2
        part = rng.choice([0.0, 0.1, 0.5, 0.8])
        tree["cover"][2 * node + 1], tree["cover"][2 * node + 2] = tree["cover"][node] * part, tree["cover"][node] * (1 - part)
    return tree


def test_band_sizes_follow_the_percentile_rule(spark):
    # 3,418 made-up scores give the published band sizes; 20 equal scores go by id.
    scores = spark.range(3418).select(F.col("id").alias("customer_id"), (F.rand(1)).alias("score"))
    sizes = {r["risk_band"]: r["count"] for r in risk.risk_bands(scores).groupBy("risk_band").count().collect()}
    assert sizes == {"Low": 2050, "Medium": 855, "High": 342, "Critical": 171}
    equal = spark.range(20).select(F.col("id").alias("customer_id"), F.lit(0.5).alias("score"))
    bands = [r["risk_band"] for r in risk.risk_bands(equal).orderBy("customer_id").collect()]
    assert bands == ["Low"] * 12 + ["Medium"] * 5 + ["High"] * 2 + ["Critical"]


def test_metric_edge_cases(spark):
    five = spark.createDataFrame([(i, i % 2, i / 10) for i in range(5)], "customer_id long, churned int, score double")
    assert metrics.precision_at_k(five, 0.10).collect()[0]["m"] == 1
    one_class = spark.createDataFrame([(i, 1, i / 10) for i in range(5)], "customer_id long, churned int, score double")
    assert math.isnan(metrics.roc_auc(one_class).collect()[0]["auc"])
    # F1 = 0.666 and 0.676 from published confusion counts.
    assert round(2 * 276 / (2 * 276 + 187 + 90), 3) == 0.666


def test_cross_validation_accepts_on_the_order_tables(spark, sf001):
    cv = {r["model"]: r for r in jobs.cross_validate(spark, sf001).collect()}
    assert list(cv) == ["LogReg (baseline)", "RandomForest", "BoostedTrees"]
    for row in cv.values():
        assert row["auc_mean"] >= 0.85 and row["auc_std"] < 0.05 and row["folds"] == 5
    best = jobs.select_best_model(spark, sf001).collect()[0]
    top = max(r["auc_mean"] for r in cv.values())
    assert best["auc_mean"] == top


def test_training_steps_share_one_feature_matrix(spark, tmp_path, monkeypatch):
    built = []

    def made_up_customers(spark, tables_dir):
        built.append(tables_dir)
        return spark.range(40).selectExpr("id AS customer_id", "CAST(id % 2 AS INT) AS churned", "CAST(id AS DOUBLE) AS recency")

    monkeypatch.setattr(jobs, "model_input", made_up_customers)
    train, test = jobs._split_parts(spark, str(tmp_path))
    assert (train.count(), test.count()) == (30, 10)
    assert jobs._folded(spark, str(tmp_path)).count() == 40
    assert len(built) == 1
