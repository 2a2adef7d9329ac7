"""Search over settings, and classifiers of the caller's, on made-up customers."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC
from pyspark.sql import functions as F

from churnwise.operators import metrics, models, tuning
from churnwise.plans import pipeline
from churnwise.settings import RetentionSettings

FEATS = ("f0", "f1")


@pytest.fixture(scope="module")
def folded(spark):
    """Made-up customers who churn when f0 is high, with split and folds."""
    rng = random.Random(1)
    rows = [(i, f0 := rng.gauss(0, 1), rng.gauss(0, 1), int(f0 + rng.gauss(0, 0.3) > 0)) for i in range(300)]
    customers = spark.createDataFrame(rows, "customer_id long, f0 double, f1 double, churned int")
    return pipeline.split_with_folds(customers, RetentionSettings()).persist()


class AboveZero(Estimator):
    """A classifier that gives labels only."""

    def _fit(self, dataset):
        return AboveZeroModel()


class AboveZeroModel(Model):
    def _transform(self, dataset):
        return dataset.withColumn("prediction", (F.col("f0") > 0).cast("double"))


@pytest.mark.parametrize("classifier", [DecisionTreeClassifier, LinearSVC, AboveZero], ids=["probability", "margin", "label"])
def test_own_classifiers_are_evaluated_and_calibrated(folded, classifier):
    own = models.own_candidate("Own", classifier())
    train, test = (folded.where(F.col("split") == part).drop("fold", "split") for part in ("train", "test"))
    found = pipeline.evaluate_with_calibration(own, train, test, settings=RetentionSettings(features=FEATS)).collect()
    assert [(r.name, r.calibration_used) for r in found] == [("Own", "none"), ("Own (Calibrated)", "isotonic")]
    assert all(r.auc > 0.85 for r in found)
    given = models.predict_probability(models.fit_candidate(own, train, FEATS), test).agg(F.min("probability"), F.max("probability")).first()
    assert 0 <= given[0] < given[1] <= 1


def test_test_customers_never_change_the_choice(folded):
    small = (models.Candidate("RandomForest", "forest", {"numTrees": 5, "maxDepth": 3}),)
    train, test = (folded.where(F.col("split") == part) for part in ("train", "test"))
    to_try = {"RandomForest": [{"maxDepth": 1}, {"maxDepth": 3}, {"numTrees": 9, "maxDepth": 3}]}
    found = tuning.tune_models(train, test, to_try, FEATS, candidates=small).collect()
    assert [r.setting for r in found] == ["default", "maxDepth=1", "numTrees=9"]
    (best,) = [r for r in found if r.chosen]
    assert best.auc_mean == max(r.auc_mean for r in found) and best.test_auc > 0.85
    assert all(r.test_auc is None for r in found if not r.chosen)
    turned = tuning.tune_models(train, test.withColumn("churned", 1 - F.col("churned")), to_try, FEATS, candidates=small).collect()
    assert [r[:5] for r in turned] == [r[:5] for r in found]
    (again,) = [r for r in turned if r.chosen]
    assert again.test_auc == pytest.approx(1 - best.test_auc)
    own = [metrics.roc_auc(models.predict_probability(models.fit_candidate(small[0], train.where(F.col("fold") != k), FEATS), train.where(F.col("fold") == k)), score="probability").first()["auc"] for k in range(5)]
    assert found[0].auc_mean == pytest.approx(sum(own) / 5)
