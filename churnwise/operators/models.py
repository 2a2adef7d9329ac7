"""Churn classifiers: candidates, class weighting, probabilities, cross-validation.

Every candidate is a ``pyspark.ml.Pipeline`` (assembler, optional scaler,
classifier) trained with a per-row ``weight`` column, so the fits are
distributed jobs (MLlib's, or those of ``trees``) and the fitted ``PipelineModel`` can be saved and loaded.
The fold fits of a cross-validation share one job for ensembles of trees, and run
side by side for other candidates.  Only fold AUCs and model parameters reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.timing import round_half_even
from churnwise.operators import metrics, trees
from churnwise.operators.sampling import class_weight_row
from churnwise.operators.trees import TreeEnsemble
from churnwise.settings import FEATURE_COLUMNS

LABEL = "churned"
WEIGHT = "weight"


class PopulationScaler(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Centre and scale a vector column by the mean and POPULATION deviation of the fitting rows.

    MLlib's StandardScaler divides by the sample deviation; the churn models are
    specified with the population deviation.  A zero deviation scales by 1.
    """

    @keyword_only
    def __init__(self, inputCol: str = "features", outputCol: str = "scaled"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        arr = vector_to_array(F.col(self.getInputCol()))
        first = dataset.select(F.size(arr).alias("k")).head()
        k = int(first["k"]) if first else 0
        cols = [arr[i] for i in range(k)]
        row = dataset.agg(
            *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)],
        ).collect()[0]
        means = [float(row[f"m{i}"] or 0.0) for i in range(k)]
        sds = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(k)]
        model = PopulationScalerModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(), means=means, sds=sds)
        return model


class PopulationScalerModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "feature means", typeConverter=TypeConverters.toListFloat)
    sds = Param(Params._dummy(), "sds", "feature population deviations", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol: str = "features", outputCol: str = "scaled", means=None, sds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from pyspark.ml.functions import array_to_vector

        arr = vector_to_array(F.col(self.getInputCol()))
        means, sds = self.getOrDefault(self.means), self.getOrDefault(self.sds)
        scaled = F.array(*[(arr[i] - F.lit(m)) / F.lit(s) for i, (m, s) in enumerate(zip(means, sds))])
        return dataset.withColumn(self.getOutputCol(), array_to_vector(scaled))


@dataclass(frozen=True)
class Candidate:
    """A named model recipe; ``kind`` is 'logistic', 'forest', 'boosted' or 'own'.

    An 'own' candidate brings any ``estimator``.  It is fitted on the vector column
    ``features`` and the label ``churned``; the balanced row weights are in ``weight``,
    for estimators that are told to use them.
    """

    name: str
    kind: str
    params: dict = field(default_factory=dict)
    estimator: Estimator | None = None


def own_candidate(name: str, estimator: Estimator) -> Candidate:
    """A candidate from a caller's classifier that gives a probability, a margin or a label."""
    columns = {"featuresCol": "features", "labelCol": LABEL}
    known = {estimator.getParam(p): column for p, column in columns.items() if estimator.hasParam(p)}
    return Candidate(name, "own", estimator=estimator.copy(known))


# Candidates in selection order, with their default settings.
CANDIDATES: tuple[Candidate, ...] = (
    Candidate("LogReg (baseline)", "logistic", {"maxIter": 1000, "C": 1.0}),
    # The depth bounds the forest's size, which would otherwise grow with the customers.
    Candidate("RandomForest", "forest", {"numTrees": 300, "minInstancesPerNode": 5, "maxDepth": 10}),
    Candidate(
        "BoostedTrees",
        "boosted",
        {"maxIter": 400, "maxDepth": 4, "stepSize": 0.05, "subsamplingRate": 0.9, "featureFraction": 0.9},
    ),
)


def candidate(name: str, among: Sequence[Candidate] = CANDIDATES) -> Candidate:
    for c in among:
        if c.name == name:
            return c
    raise KeyError(name)


def with_training_weights(df: DataFrame, kind: str) -> DataFrame:
    """Add the row weight a candidate trains with, from df's own class counts.

    Logistic regression and the forest use balanced weights n / (2 n_class);
    boosting weights positives by negatives / positives and negatives by 1.
    """
    w = class_weight_row(df, LABEL).select("weight_pos", "weight_neg", "scale_pos_weight")
    joined = df.crossJoin(F.broadcast(w))
    pos = F.col(LABEL) == 1
    if kind == "boosted":
        weight = F.when(pos, F.col("scale_pos_weight")).otherwise(F.lit(1.0))
    else:
        weight = F.when(pos, F.coalesce("weight_pos", F.lit(1.0))).otherwise(F.coalesce("weight_neg", F.lit(1.0)))
    return joined.withColumn(WEIGHT, weight.cast("double")).drop("weight_pos", "weight_neg", "scale_pos_weight")


def build_pipeline(cand: Candidate, features: Sequence[str], n_train: int, seed: int = 42) -> Pipeline:
    """Pipeline for one candidate; ``n_train`` turns sklearn's C into MLlib's regParam."""
    assemble = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    p = cand.params
    if cand.kind == "logistic":
        # sklearn minimises 0.5|w|^2 + C sum(w_i loss_i); MLlib averages the weighted loss, and balanced
        # weights sum to n, so regParam = 1 / (C n).
        lr = LogisticRegression(
            featuresCol="scaled", labelCol=LABEL, weightCol=WEIGHT, maxIter=p.get("maxIter", 1000),
            regParam=1.0 / (p.get("C", 1.0) * max(n_train, 1)), elasticNetParam=0.0, standardization=False,
            tol=1e-6,
        )
        return Pipeline(stages=[assemble, PopulationScaler(inputCol="features", outputCol="scaled"), lr])
    if cand.kind == "forest":
        settings = {"trees": p.get("numTrees", 300), "depth": p.get("maxDepth", 10), "least": p.get("minInstancesPerNode", 5)}
        return Pipeline(stages=[assemble, TreeEnsemble("forest", settings, seed)])
    if cand.kind == "boosted":
        settings = {
            "trees": p.get("maxIter", 400), "depth": p.get("maxDepth", 4), "rate": p.get("stepSize", 0.05),
            "row_share": p.get("subsamplingRate", 0.9), "feature_share": p.get("featureFraction", 0.9),
            "least": p.get("minChildWeight", 1.0), "penalty": p.get("leafPenalty", 1.0),
        }
        return Pipeline(stages=[assemble, TreeEnsemble("boosted", settings, seed)])
    if cand.kind == "own":
        return Pipeline(stages=[assemble, cand.estimator])
    raise ValueError(f"unknown candidate kind {cand.kind!r}")


def fit_candidate(cand: Candidate, train: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, seed: int = 42) -> PipelineModel:
    """Fit one candidate on ``train`` (customer rows with features and the label)."""
    if cand.kind in ("forest", "boosted"):  # these weigh the classes themselves
        return fit_without_each_fold(cand, train.withColumn("fold", F.lit(-1)), [0], features, seed)[0]
    weighted = with_training_weights(train, cand.kind)
    n = weighted.count()
    # Iterative learners run several jobs per iteration: size partitions to the rows, not to the cluster.
    parts = training_partitions(n)
    data = weighted.repartition(parts).persist()
    try:
        return build_pipeline(cand, features, n, seed).fit(data)
    finally:
        data.unpersist()


def fit_without_each_fold(
    cand: Candidate, folded: DataFrame, folds: Sequence[int], features: Sequence[str] = FEATURE_COLUMNS, seed: int = 42
) -> list[PipelineModel]:
    """For each of ``folds``, the candidate fitted on the customers of the other folds.

    Ensembles of trees are trained together by one job.  Other fits run side by side.
    """
    if cand.kind in ("forest", "boosted"):
        assemble, ensemble = build_pipeline(cand, features, 0, seed).getStages()
        data = assemble.transform(folded).select("features", LABEL, "fold").persist()
        try:
            return [PipelineModel([assemble, model]) for model in ensemble.fit_without_each(data, folds)]
        finally:
            data.unpersist()
    with ThreadPoolExecutor(max_workers=len(folds)) as pool:
        return list(pool.map(lambda k: fit_candidate(cand, folded.filter(F.col("fold") != k), features, seed), folds))


def training_partitions(n_rows: int, rows_per_partition: int = 50000) -> int:
    """Partitions for a training set: one per ``rows_per_partition`` rows."""
    return max(1, -(-n_rows // rows_per_partition))


def classifier_of(model) -> object:
    """The last stage of a fitted pipeline (the classifier), or the model itself."""
    return model.stages[-1] if isinstance(model, PipelineModel) else model


def probability_column(scored: DataFrame) -> Column:
    """Class-1 probability; else the margin; else the hard label."""
    cols = scored.columns
    if "probability" in cols:
        p = vector_to_array(F.col("probability"))
        raw = F.when(F.size(p) > 1, p[1]).otherwise(F.lit(0.0))  # trained on class 0 only
    elif "rawPrediction" in cols:
        m = vector_to_array(F.col("rawPrediction"))
        raw = F.when(F.size(m) > 1, m[1]).otherwise(m[0])
    else:
        raw = F.col("prediction").cast("double")
    return raw


def predict_probability(model, df: DataFrame, id_cols: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Rows of ``df`` (id columns and label when present) with one churn ``probability`` in [0, 1]."""
    scored = model.transform(df)
    keep = [c for c in (*id_cols, LABEL) if c in df.columns]
    raw = probability_column(scored)
    out = scored.select(*keep, raw.alias("_raw"))
    if "probability" not in scored.columns and "rawPrediction" in scored.columns:
        span = out.agg(F.min("_raw").alias("lo"), F.max("_raw").alias("hi"))
        out = out.crossJoin(F.broadcast(span)).withColumn(
            "_raw",
            F.when(F.col("hi") > F.col("lo"), (F.col("_raw") - F.col("lo")) / (F.col("hi") - F.col("lo"))).otherwise(0.5),
        ).drop("lo", "hi")
    clean = (
        F.when(F.isnan("_raw"), 0.0)
        .when(F.col("_raw") == float("inf"), 1.0)
        .when(F.col("_raw") == float("-inf"), 0.0)
        .otherwise(F.col("_raw"))
    )
    return out.withColumn("probability", F.least(F.greatest(clean, F.lit(0.0)), F.lit(1.0))).drop("_raw")


def margin_or_probability(model, df: DataFrame, columns: Sequence[str] = ("customer_id", LABEL)) -> DataFrame:
    """``columns`` and the score that calibration maps.

    It is the decision margin for linear models, else the class-1 probability, and
    for classifiers without one what they give: a margin or a label.
    """
    scored = model.transform(df)
    keep = [c for c in columns if c in df.columns]
    if classifier_of(model).__class__.__name__ == "LogisticRegressionModel":
        m = vector_to_array(F.col("rawPrediction"))
        return scored.select(*keep, m[1].alias("score"))
    return scored.select(*keep, probability_column(scored).alias("score"))


def fold_aucs(
    train_with_folds: DataFrame, candidates: Sequence[Candidate], features: Sequence[str], seed: int, parallelism: int
) -> list[tuple[int, int, float]]:
    """Held-out AUC of every candidate and fold, as (place in ``candidates``, fold, AUC).

    Up to ``parallelism`` candidates are fitted and scored side by side.  With many customers they are
    fitted one after the other, as ensembles of trees then need free cores for all their tasks at once.
    """
    data = train_with_folds.persist()
    folds = sorted(r["fold"] for r in data.select("fold").distinct().collect())

    def score(fitted: Sequence[PipelineModel]) -> list[tuple[int, float]]:
        held = [predict_probability(m, data.filter(F.col("fold") == k), ("customer_id", "fold")) for k, m in zip(folds, fitted)]
        aucs = metrics.roc_auc(reduce(DataFrame.unionByName, held), score="probability", groups=["fold"])
        return sorted((r["fold"], float(r["auc"])) for r in aucs.collect())

    try:
        at_once = parallelism if data.count() <= trees.ROWS_PER_TASK else 1
        with ThreadPoolExecutor(max_workers=max(1, at_once)) as pool:
            fitted = list(pool.map(lambda cand: fit_without_each_fold(cand, data, folds, features, seed), candidates))
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return [(place, fold, auc) for place, found in enumerate(pool.map(score, fitted)) for fold, auc in found]
    finally:
        data.unpersist()


def cross_validate(
    train_with_folds: DataFrame,
    candidates: Sequence[Candidate] = CANDIDATES,
    features: Sequence[str] = FEATURE_COLUMNS,
    seed: int = 42,
    parallelism: int = 16,
) -> DataFrame:
    """Per candidate: mean and population deviation of the fold AUCs (3 dp), and the fold count."""
    spark = train_with_folds.sparkSession
    results = fold_aucs(train_with_folds, candidates, features, seed, parallelism)
    named = [(candidates[place].name, fold, auc) for place, fold, auc in results]
    rows = spark.createDataFrame(named, "model string, fold int, auc double")
    order = spark.createDataFrame([(c.name, i) for i, c in enumerate(candidates)], "model string, _ord int")
    return (
        rows.groupBy("model")
        .agg(
            round_half_even(F.avg("auc"), 3).alias("auc_mean"),
            round_half_even(F.stddev_pop("auc"), 3).alias("auc_std"),
            F.count(F.lit(1)).cast("int").alias("folds"),
        )
        .join(F.broadcast(order), "model")
        .orderBy("_ord")
        .drop("_ord")
    )


def select_best_model(cv: DataFrame, candidates: Sequence[Candidate] = CANDIDATES) -> DataFrame:
    """The candidate with the highest rounded mean AUC; the earlier candidate wins ties."""
    order = cv.sparkSession.createDataFrame([(c.name, i) for i, c in enumerate(candidates)], "model string, _ord int")
    ranked = cv.join(F.broadcast(order), "model").select(
        "model", round_half_even(F.col("auc_mean"), 3).alias("auc_mean"), "_ord"
    )
    best = ranked.agg(F.min_by(F.struct("model", "auc_mean"), F.struct(-F.col("auc_mean"), F.col("_ord"))).alias("b"))
    return best.select("b.model", "b.auc_mean")
