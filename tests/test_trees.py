"""Training of tree ensembles by several tasks, on made-up customers."""

from __future__ import annotations

import tempfile
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import metrics, models, trees


@pytest.fixture(scope="module")
def customers(spark):
    """Made-up customers who mostly churn when f0 is high."""
    made = spark.range(600).select(F.col("id").alias("customer_id"), F.randn(1).alias("f0"), F.randn(2).alias("f1"))
    return made.withColumn("churned", (F.col("f0") + 0.3 * F.randn(3) > 0).cast("int")).persist()


@pytest.mark.parametrize("kind, few, many", [("forest", {"numTrees": 2}, {"numTrees": 40}), ("boosted", {"maxIter": 2}, {"maxIter": 40})])
def test_more_trees_take_no_more_jobs(spark, customers, monkeypatch, kind, few, many):
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 300)  # two tasks that exchange sums
    jobs = []
    for params in (few, many):
        group = f"{kind}-{params}"
        spark.sparkContext.setJobGroup(group, "training")
        model = models.fit_candidate(models.Candidate("any", kind, params), customers, ("f0", "f1"))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0]
    found = models.predict_probability(model, customers)
    assert metrics.roc_auc(found, score="probability").first()["auc"] > 0.95


@pytest.mark.parametrize("kind, params", [("forest", {"numTrees": 6}), ("boosted", {"maxIter": 6})])
def test_folds_share_a_job_and_leave_out_their_own_customers(spark, customers, monkeypatch, kind, params):
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 300)
    cand, folded = models.Candidate("any", kind, params), customers.withColumn("fold", (F.col("customer_id") % 3).cast("int"))
    jobs = []
    for folds in ([0], [0, 1, 2]):
        group = f"folds-{kind}-{len(folds)}"
        spark.sparkContext.setJobGroup(group, "training")
        fitted = models.fit_without_each_fold(cand, folded, folds, ("f0", "f1"))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0]
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 10_000)  # one task, so that samples don't depend on the parts
    assemble, ensemble = models.build_pipeline(cand, ("f0", "f1"), 0).getStages()
    for k, model in enumerate(ensemble.fit_without_each(assemble.transform(folded), [0, 1, 2])):
        alone = models.fit_candidate(cand, folded.where(F.col("fold") != k), ("f0", "f1"))
        for a, b in zip(model.tables()[1], alone.stages[-1].tables()[1], strict=True):
            assert all(np.array_equal(a[name], b[name]) for name in b)
        assert metrics.roc_auc(models.predict_probability(fitted[k], folded.where(F.col("fold") == k)), score="probability").first()["auc"] > 0.9


@pytest.mark.parametrize("kind, params", [("forest", {"numTrees": 12}), ("boosted", {"maxIter": 3})])
def test_few_customers_need_no_more_jobs_for_more_folds(spark, customers, kind, params):
    cand, folded = models.Candidate("any", kind, params), customers.withColumn("fold", (F.col("customer_id") % 3).cast("int"))
    jobs = []
    for folds in ([0], [0, 1, 2]):
        group = f"few-{kind}-{len(folds)}"
        spark.sparkContext.setJobGroup(group, "training")
        fitted = models.fit_without_each_fold(cand, folded, folds, ("f0", "f1"))
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0]
    assert [len(model.stages[-1].tables()[1]) for model in fitted] == 3 * list(params.values())


def test_a_forest_is_the_same_however_many_tasks_share_its_trees(customers, monkeypatch):
    found = []
    for tasks in (1, 3):
        monkeypatch.setattr(trees, "MOST_TASKS", tasks)
        model = models.fit_candidate(models.Candidate("any", "forest", {"numTrees": 17}), customers, ("f0", "f1"))
        found.append(model.stages[-1].tables()[1])
    for a, b in zip(*found, strict=True):
        assert all(np.array_equal(a[name], b[name]) for name in b)


def test_few_customers_are_trained_on_without_exchanges(spark):
    assert trees.training_tasks(spark, 20_000) == 1 < trees.training_tasks(spark, 10_000_000)


def test_long_totals_are_made_in_parts(monkeypatch):
    monkeypatch.setattr(trees, "NUMBERS_TO_PART", 8)
    folder, parts = tempfile.mkdtemp(prefix="sums-"), np.arange(30.0).reshape(3, 2, 5)

    def run(task):
        merge = trees.shared_sums(folder, task, 3)
        return [merge(parts[task] * turn) for turn in range(4)]

    with ThreadPoolExecutor(3) as pool:
        for totals in pool.map(run, range(3)):
            assert all((total == parts.sum(axis=0) * turn).all() for turn, total in enumerate(totals))


def test_a_failed_training_ends_those_beside_it():
    def fails(merge):
        raise ValueError("no customers")

    with pytest.raises(ValueError, match="no customers"):
        trees.side_by_side([lambda merge: merge(np.ones(2)), fails], lambda own: own)


def test_tasks_get_the_same_total():
    folder, parts = tempfile.mkdtemp(prefix="sums-"), np.arange(24.0).reshape(3, 2, 4)

    def run(task):
        merge = trees.shared_sums(folder, task, 3)
        return [merge(parts[task] * turn) for turn in range(5)]

    with ThreadPoolExecutor(3) as pool:
        for totals in pool.map(run, range(3)):
            assert all((total == parts.sum(axis=0) * turn).all() for turn, total in enumerate(totals))


def test_parts_of_the_customers_give_the_tree_of_all():
    rng = np.random.default_rng(0)
    places = rng.integers(0, trees.RANGES, (3, 500)).astype(np.uint8)
    label = (places[0] > 12).astype(float)
    gain = lambda a, b: trees.gini_gain(a, b, np.ones(2), 5)
    (tree,) = trees.grow(places, [(np.arange(500), 1 - label, label)], lambda _, n: np.tile([2, 0, 1], (n, 1)), 4, gain, lambda own: own)
    assert (tree["feature"][0], tree["place"][0]) == (0, 12) and len(tree["left"]) == 3
    assert tree["sums"][1].tolist() == [500 - label.sum(), 0] and tree["sums"][2].tolist() == [0, label.sum()]
    assert (trees.leaf_of(tree, places, tree["place"]) == 1 + label).all()
