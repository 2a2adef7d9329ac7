"""Search over the settings of the tree-based churn models.

All settings are judged on the same folds of the training customers, and their
fits run side by side.  The test customers only measure the setting that won.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from statistics import fmean, pstdev

from pyspark.sql import DataFrame

from churnwise.operators import metrics, models
from churnwise.settings import FEATURE_COLUMNS

#: Changed values to try per candidate, besides its own settings.
SETTINGS_TO_TRY: dict[str, tuple[dict, ...]] = {
    "RandomForest": ({"minInstancesPerNode": 20},),
    "BoostedTrees": ({"maxIter": 100, "stepSize": 0.2},),
}


def settings_of(own: models.Candidate, changes: Sequence[dict]) -> dict[str, models.Candidate]:
    """The candidate's own settings as 'default', and each distinct change under the values it sets."""
    tried = {"default": own}
    for change in changes:
        new = {k: v for k, v in sorted(change.items()) if own.params.get(k) != v}
        if new:
            tried[", ".join(f"{k}={v}" for k, v in new.items())] = replace(own, params=own.params | new)
    return tried


def tune_models(
    train_with_folds: DataFrame,
    test: DataFrame,
    to_try: Mapping[str, Sequence[dict]] = SETTINGS_TO_TRY,
    features: Sequence[str] = FEATURE_COLUMNS,
    seed: int = 42,
    parallelism: int = 16,
    candidates: Sequence[models.Candidate] = models.CANDIDATES,
) -> DataFrame:
    """A row per candidate and setting: mean and population deviation of its fold AUCs, and the choice.

    The highest mean wins, the earlier row on a tie.  Only then is the winner fitted
    on all training customers and tested: ``test_auc``, null in the other rows.
    """
    tried = [
        (name, setting, cand)
        for name, changes in to_try.items()
        for setting, cand in settings_of(models.candidate(name, candidates), changes).items()
    ]
    results = models.fold_aucs(train_with_folds, [cand for *_, cand in tried], features, seed, parallelism)
    aucs = [[auc for place, _, auc in results if place == i] for i in range(len(tried))]
    best = max(range(len(tried)), key=lambda i: fmean(aucs[i]))
    model = models.fit_candidate(tried[best][2], train_with_folds, features, seed)
    tested = metrics.roc_auc(models.predict_probability(model, test), score="probability").first()["auc"]
    rows = [
        (name, setting, fmean(aucs[i]), pstdev(aucs[i]), i == best, tested if i == best else None)
        for i, (name, setting, _) in enumerate(tried)
    ]
    schema = "model string, setting string, auc_mean double, auc_std double, chosen boolean, test_auc double"
    return train_with_folds.sparkSession.createDataFrame(rows, schema)
