"""Evaluation of a churn score against the churn label.

Every function takes a frame with an id, a 0/1 label and a numeric score, so
the same code checks trained models and formula scores.  The curves share one
base: positives and negatives per DISTINCT score (a partial/final aggregate),
accumulated in score order with ``running_totals`` - range-partitioned, never a
single-task window - so the work scales with the number of distinct scores and
is spread across executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.ranking import global_position, running_totals
from churnwise.functions.timing import round_half_even
from churnwise.operators.features import STAND_IN_SCORES_CTE, reference_sql


def score_curve(
    df: DataFrame,
    score: str = "score",
    label: str = "churned",
    groups: Sequence[str] = (),
    descending: bool = True,
) -> DataFrame:
    """Per group and distinct score: pos, neg, inclusive running cum_pos / cum_neg, and class totals P, N.

    With ``descending`` the running counts are those with score >= the row's
    score (the confusion counts at that threshold); otherwise score <= it.
    ``groups`` must have few distinct values (their totals are broadcast).
    """
    g = list(groups)
    base = df.groupBy(*g, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    order = [*[F.col(c).asc() for c in g], F.col("score").desc() if descending else F.col("score").asc()]
    cum = running_totals(base, order, ["pos", "neg"])
    if not g:
        totals = base.agg(
            F.coalesce(F.sum("pos"), F.lit(0)).alias("P"), F.coalesce(F.sum("neg"), F.lit(0)).alias("N")
        )
        return cum.crossJoin(F.broadcast(totals))
    totals = base.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # One row per group: small, as ``groups`` must have few values.
    before = Window.orderBy(*[F.col(c).asc() for c in g]).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *g,
        "P",
        "N",
        F.coalesce(F.sum("P").over(before), F.lit(0)).alias("_pb"),
        F.coalesce(F.sum("N").over(before), F.lit(0)).alias("_nb"),
    )
    joined = cum.join(F.broadcast(totals), g)
    return joined.withColumn("cum_pos", F.col("cum_pos") - F.col("_pb")).withColumn(
        "cum_neg", F.col("cum_neg") - F.col("_nb")
    ).drop("_pb", "_nb")


def roc_auc(df: DataFrame, score: str = "score", label: str = "churned", groups: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC (ties count half) per group; NaN when a class is empty."""
    g = list(groups)
    curve = score_curve(df, score, label, g, descending=False)
    below = F.col("cum_neg") - F.col("neg")
    agg = curve.groupBy(*g).agg(
        F.sum(F.col("pos").cast("double") * (below.cast("double") + 0.5 * F.col("neg"))).alias("_u"),
        F.max("P").alias("positives"),
        F.max("N").alias("negatives"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives")
    auc = F.when(pairs > 0, F.col("_u") / pairs).otherwise(F.lit(float("nan")))
    out = agg.select(*g, auc.alias("auc"), F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"))
    if g:
        return out
    # Keep a row even for empty input.
    empty = df.sparkSession.createDataFrame([(0,)], "k int")
    return empty.join(out, F.lit(True), "left").select(
        F.coalesce("auc", F.lit(float("nan"))).alias("auc"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
    )


def confusion_counts(df: DataFrame, threshold: float | Column, score: str = "score", label: str = "churned") -> DataFrame:
    """One row: tp, fp, fn, tn at ``score >= threshold``."""
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = F.col(score) >= thr
    y = F.col(label) == 1
    return df.agg(
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(~pred & ~y).alias("tn"),
    )


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    denom = 2 * tp + fp + fn
    return F.when(denom > 0, (2.0 * tp) / denom).otherwise(F.lit(0.0))


def f1_at_threshold(df: DataFrame, threshold: float = 0.5, score: str = "score", label: str = "churned") -> DataFrame:
    """Confusion counts and positive-class F1 at ``score >= threshold``."""
    c = confusion_counts(df, threshold, score, label)
    return c.select(
        F.lit(float(threshold)).alias("threshold"),
        *[F.col(k).cast("bigint").alias(k) for k in ("tp", "fp", "fn", "tn")],
        _f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
    )


def precision_recall_curve(df: DataFrame, score: str = "score", label: str = "churned") -> DataFrame:
    """Precision and recall per distinct score threshold, plus the closing (recall 0, precision 1) row."""
    curve = score_curve(df, score, label, descending=True)
    tp, fp = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double")
    n = F.col("P") + F.col("N")
    base_rate = F.try_divide(F.col("P").cast("double"), n)
    points = curve.select(
        F.col("score").cast("double").alias("threshold"),
        (tp / (tp + fp)).alias("precision"),
        F.when(F.col("P") > 0, tp / F.col("P")).otherwise(F.lit(1.0)).alias("recall"),
        base_rate.alias("base_rate"),
    )
    totals = df.agg(
        F.try_divide(F.count_if(F.col(label) == 1).cast("double"), F.count(F.lit(1))).alias("base_rate")
    )
    closing = totals.select(
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
        "base_rate",
    )
    return points.unionByName(closing)


def best_f1_threshold(pr_curve: DataFrame) -> DataFrame:
    """Threshold with the greatest 2PR / (P + R + 1e-9); the lowest threshold wins ties."""
    pts = pr_curve.filter(F.col("threshold").isNotNull())
    f1 = 2.0 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + 1e-9)
    best = pts.select(F.struct(f1.alias("f1"), (-F.col("threshold")).alias("neg_thr")).alias("b")).agg(
        F.max("b").alias("b")
    )
    return best.select((-F.col("b.neg_thr")).alias("best_threshold"), F.col("b.f1").alias("best_f1"))


def precision_at_k(
    df: DataFrame, k: float = 0.10, score: str = "score", label: str = "churned", id_col: str = "customer_id"
) -> DataFrame:
    """Share of positives among the top max(1, floor(n k)) scores, ties by lower id first."""
    n = df.count()
    m = max(1, int(n * k))
    ranked = global_position(df.select(id_col, score, label), [F.col(score).desc(), F.col(id_col).asc()], "_pos")
    top = ranked.filter(F.col("_pos") <= m).agg(F.count_if(F.col(label) == 1).alias("positives"))
    return top.select(
        F.lit(float(k)).alias("k"),
        F.lit(m).cast("bigint").alias("m"),
        F.col("positives").cast("bigint"),
        (F.col("positives") / F.lit(float(m))).alias("precision"),
    )


def roc_curve(df: DataFrame, score: str = "score", label: str = "churned") -> DataFrame:
    """ROC points from the origin; inner points collinear with both neighbours are dropped."""
    curve = score_curve(df, score, label, descending=True)
    pts = global_position(curve, [F.col("score").desc()], "_i").select(
        "_i", "score", F.col("cum_neg").alias("fp"), F.col("cum_pos").alias("tp"), "P", "N"
    )
    last = pts.agg(F.max("_i").alias("_last"))
    prev = pts.select((F.col("_i") + 1).alias("_i"), F.col("fp").alias("fp_prev"), F.col("tp").alias("tp_prev"))
    nxt = pts.select((F.col("_i") - 1).alias("_i"), F.col("fp").alias("fp_next"), F.col("tp").alias("tp_next"))
    wide = pts.join(prev, "_i", "left").join(nxt, "_i", "left").crossJoin(F.broadcast(last))
    inner = (F.col("_i") > 1) & (F.col("_i") < F.col("_last"))
    flat = (
        (F.col("fp_prev") - 2 * F.col("fp") + F.col("fp_next") == 0)
        & (F.col("tp_prev") - 2 * F.col("tp") + F.col("tp_next") == 0)
    )
    kept = wide.filter(~(inner & flat))
    numbered = global_position(kept, [F.col("score").desc()], "point")

    def rate(c: str, total: str) -> Column:
        return F.when(F.col(total) > 0, F.col(c) / F.col(total)).otherwise(F.lit(float("nan")))

    body = numbered.select(
        F.col("point").cast("int"),
        F.col("score").cast("double").alias("threshold"),
        rate("fp", "N").alias("fpr"),
        rate("tp", "P").alias("tpr"),
    )
    totals = df.agg(F.count_if(F.col(label) == 1).alias("P"), F.count_if(F.col(label) == 0).alias("N"))
    origin = totals.select(
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).otherwise(F.lit(float("nan"))).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).otherwise(F.lit(float("nan"))).alias("tpr"),
    )
    return origin.unionByName(body)


def average_precision(df: DataFrame, score: str = "score", label: str = "churned") -> DataFrame:
    """Step-wise area under the PR curve: sum of (recall gain) x precision; NaN without positives."""
    curve = score_curve(df, score, label, descending=True)
    tp, fp = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double")
    step = (F.col("pos") / F.col("P").cast("double")) * (tp / (tp + fp))
    agg = curve.agg(F.sum(step).alias("ap"), F.max("P").alias("P"))
    empty = df.sparkSession.createDataFrame([(0,)], "k int")
    return empty.join(agg, F.lit(True), "left").select(
        F.when(F.coalesce("P", F.lit(0)) > 0, F.col("ap")).otherwise(F.lit(float("nan"))).alias("average_precision")
    )


def confusion_matrix(
    df: DataFrame, thresholds: dict[str, float], score: str = "score", label: str = "churned"
) -> DataFrame:
    """Every (threshold_name, actual, predicted) cell for each named threshold, zeros included."""
    spark = df.sparkSession
    named = spark.createDataFrame([(k, float(v)) for k, v in thresholds.items()], "threshold_name string, threshold double")
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    grid = named.crossJoin(cells)
    scored = df.select(F.col(label).cast("int").alias("actual"), F.col(score).alias("_s")).crossJoin(F.broadcast(named))
    counts = scored.groupBy("threshold_name", "actual", (F.col("_s") >= F.col("threshold")).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return (
        grid.join(counts, ["threshold_name", "actual", "predicted"], "left")
        .select("threshold_name", "threshold", "actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    )


def classification_report(confusion: DataFrame, digits: int = 3) -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted averages per threshold name."""
    c = confusion.groupBy("threshold_name").agg(
        *[
            F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("count")).otherwise(0)).alias(f"c{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )

    def safe(num: Column, den: Column) -> Column:
        return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    n = F.col("c00") + F.col("c01") + F.col("c10") + F.col("c11")
    p0, r0 = safe(F.col("c00"), F.col("c00") + F.col("c10")), safe(F.col("c00"), F.col("c00") + F.col("c01"))
    p1, r1 = safe(F.col("c11"), F.col("c11") + F.col("c01")), safe(F.col("c11"), F.col("c11") + F.col("c10"))
    s0, s1 = F.col("c00") + F.col("c01"), F.col("c10") + F.col("c11")
    wide = c.select(
        "threshold_name",
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        safe(F.col("c00") + F.col("c11"), n).alias("acc"), n.alias("n"),
    )

    def wavg(a: str, b: str) -> Column:
        return safe(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(lab: str, p, r, f, s) -> Column:
        return F.struct(
            F.lit(lab).alias("label"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), s.cast("bigint").alias("support"),
        )

    nul = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", nul, nul, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2, (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("n")),
    )
    return wide.select("threshold_name", F.explode(rows).alias("x")).select(
        "threshold_name",
        "x.label",
        round_half_even(F.col("x.precision"), digits).alias("precision"),
        round_half_even(F.col("x.recall"), digits).alias("recall"),
        round_half_even(F.col("x.f1"), digits).alias("f1"),
        "x.support",
    )


def reliability_curve(df: DataFrame, score: str = "score", label: str = "churned", bins: int = 10) -> DataFrame:
    """Mean score and positive share in equal right-closed score bins; empty bins omitted."""
    s = F.col(score).cast("double")
    b = F.lit(1)
    for j in range(1, bins):
        b = b + (s > F.lit(j / bins)).cast("int")
    return (
        df.groupBy(b.alias("bin"))
        .agg(
            F.avg(s).alias("mean_score"),
            F.avg(F.col(label).cast("double")).alias("fraction_positive"),
            F.count(F.lit(1)).alias("customers"),
        )
        .select(F.col("bin").cast("int"), "mean_score", "fraction_positive", F.col("customers").cast("bigint"))
    )


def evaluation_row(
    df: DataFrame, name: str, k: float = 0.10, threshold: float = 0.5, score: str = "score", label: str = "churned",
    id_col: str = "customer_id",
) -> DataFrame:
    """One row: name, auc, f1 at the threshold, best F1 and its threshold, precision in the top k."""
    auc = roc_auc(df, score, label).select("auc")
    f1 = f1_at_threshold(df, threshold, score, label).select(F.col("f1").alias("f1_05"))
    best = best_f1_threshold(precision_recall_curve(df, score, label)).select(
        F.col("best_f1").alias("f1_best"), F.col("best_threshold").alias("best_thr")
    )
    pak = precision_at_k(df, k, score, label, id_col).select(F.col("precision").alias("precision_at_k"))
    return (
        auc.crossJoin(f1).crossJoin(best).crossJoin(pak)
        .select(F.lit(name).alias("name"), "auc", "f1_05", "f1_best", "best_thr", "precision_at_k")
    )


# Reference SQL (DuckDB) bodies over a CTE ``scores`` (customer_id, churned, score); brute force where possible.
ROC_AUC_BODY = """
SELECT CASE WHEN p.n > 0 AND q.n > 0 THEN
         (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END)
          FROM scores a, scores b WHERE a.churned = 1 AND b.churned = 0) / (p.n * q.n)
       ELSE 'NaN'::DOUBLE END AS auc,
       p.n AS positives, q.n AS negatives
FROM (SELECT count(*) AS n FROM scores WHERE churned = 1) p, (SELECT count(*) AS n FROM scores WHERE churned = 0) q"""

F1_AT_THRESHOLD_BODY = """
SELECT 0.5::DOUBLE AS threshold, tp, fp, fn, tn,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM (SELECT count(*) FILTER (WHERE score >= 0.5 AND churned = 1) AS tp,
             count(*) FILTER (WHERE score >= 0.5 AND churned = 0) AS fp,
             count(*) FILTER (WHERE score < 0.5 AND churned = 1) AS fn,
             count(*) FILTER (WHERE score < 0.5 AND churned = 0) AS tn FROM scores) c"""

PR_CURVE_BODY = """
SELECT t.score AS threshold,
       count(*) FILTER (WHERE s.churned = 1) / count(*) AS precision,
       CASE WHEN (SELECT count(*) FROM scores WHERE churned = 1) > 0
            THEN count(*) FILTER (WHERE s.churned = 1) / (SELECT count(*) FROM scores WHERE churned = 1)
            ELSE 1.0 END AS recall,
       (SELECT count(*) FILTER (WHERE churned = 1) / count(*) FROM scores) AS base_rate
FROM (SELECT DISTINCT score FROM scores) t JOIN scores s ON s.score >= t.score
GROUP BY t.score
UNION ALL
SELECT NULL, 1.0, 0.0, (SELECT count(*) FILTER (WHERE churned = 1) / count(*) FROM scores)"""

BEST_F1_BODY = f"""
SELECT threshold AS best_threshold, f1 AS best_f1
FROM (SELECT threshold, 2 * precision * recall / (precision + recall + 1e-9) AS f1
      FROM ({PR_CURVE_BODY}) pr WHERE threshold IS NOT NULL)
ORDER BY f1 DESC, threshold ASC LIMIT 1"""

PRECISION_AT_K_BODY = """
SELECT 0.1::DOUBLE AS k, m, CAST(count(*) FILTER (WHERE churned = 1) AS BIGINT) AS positives,
       count(*) FILTER (WHERE churned = 1) / m AS precision
FROM (SELECT greatest(1, CAST(floor(count(*) * 0.1) AS BIGINT)) AS m FROM scores) mm,
     (SELECT churned, row_number() OVER (ORDER BY score DESC, customer_id ASC) AS r FROM scores) ranked
WHERE r <= m GROUP BY m"""

ROC_CURVE_BODY = """
WITH pts AS (
  SELECT t.score AS threshold, count(*) FILTER (WHERE s.churned = 0) AS fp, count(*) FILTER (WHERE s.churned = 1) AS tp
  FROM (SELECT DISTINCT score FROM scores) t JOIN scores s ON s.score >= t.score GROUP BY t.score),
ordered AS (
  SELECT *, lag(fp) OVER w AS fp_prev, lead(fp) OVER w AS fp_next, lag(tp) OVER w AS tp_prev,
         lead(tp) OVER w AS tp_next FROM pts WINDOW w AS (ORDER BY threshold DESC)),
kept AS (
  SELECT threshold, fp, tp FROM ordered
  WHERE fp_prev IS NULL OR fp_next IS NULL
     OR NOT (fp_prev - 2 * fp + fp_next = 0 AND tp_prev - 2 * tp + tp_next = 0)),
tot AS (SELECT count(*) FILTER (WHERE churned = 1) AS p, count(*) FILTER (WHERE churned = 0) AS n FROM scores)
SELECT 0 AS point, NULL::DOUBLE AS threshold, CASE WHEN n > 0 THEN 0.0 ELSE 'NaN'::DOUBLE END AS fpr,
       CASE WHEN p > 0 THEN 0.0 ELSE 'NaN'::DOUBLE END AS tpr FROM tot
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY threshold DESC) AS INT), threshold,
       CASE WHEN n > 0 THEN fp / n ELSE 'NaN'::DOUBLE END, CASE WHEN p > 0 THEN tp / p ELSE 'NaN'::DOUBLE END
FROM kept, tot"""

AVERAGE_PRECISION_BODY = f"""
SELECT CASE WHEN (SELECT count(*) FROM scores WHERE churned = 1) = 0 THEN 'NaN'::DOUBLE
            ELSE sum((recall - prev) * precision) END AS average_precision
FROM (SELECT recall, precision, coalesce(lag(recall) OVER (ORDER BY threshold DESC), 0.0) AS prev
      FROM ({PR_CURVE_BODY}) pr WHERE threshold IS NOT NULL)"""

CONFUSION_MATRIX_BODY = f"""
SELECT th.threshold_name, th.threshold, g.actual, g.predicted,
       CAST(count(s.customer_id) AS BIGINT) AS count
FROM (SELECT 'default' AS threshold_name, 0.5::DOUBLE AS threshold
      UNION ALL SELECT 'best', (SELECT best_threshold FROM ({BEST_F1_BODY}) b)) th
CROSS JOIN (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(actual, predicted)
LEFT JOIN scores s ON s.churned = g.actual AND CAST(s.score >= th.threshold AS INT) = g.predicted
GROUP BY th.threshold_name, th.threshold, g.actual, g.predicted"""

CLASSIFICATION_REPORT_BODY = f"""
WITH cm AS ({CONFUSION_MATRIX_BODY}),
w AS (
  SELECT threshold_name,
         sum(count) FILTER (WHERE actual = 0 AND predicted = 0) AS c00, sum(count) FILTER (WHERE actual = 0 AND predicted = 1) AS c01,
         sum(count) FILTER (WHERE actual = 1 AND predicted = 0) AS c10, sum(count) FILTER (WHERE actual = 1 AND predicted = 1) AS c11
  FROM cm GROUP BY threshold_name),
r AS (
  SELECT threshold_name,
         CASE WHEN c00 + c10 > 0 THEN c00 / (c00 + c10) ELSE 0.0 END AS p0, CASE WHEN c00 + c01 > 0 THEN c00 / (c00 + c01) ELSE 0.0 END AS r0,
         CASE WHEN c11 + c01 > 0 THEN c11 / (c11 + c01) ELSE 0.0 END AS p1, CASE WHEN c11 + c10 > 0 THEN c11 / (c11 + c10) ELSE 0.0 END AS r1,
         c00 + c01 AS s0, c10 + c11 AS s1, c00 + c01 + c10 + c11 AS n, (c00 + c11) / (c00 + c01 + c10 + c11) AS acc
  FROM w),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
             CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1 FROM r)
SELECT threshold_name, label, round_even(precision, 3) AS precision, round_even(recall, 3) AS recall,
       round_even(f1, 3) AS f1, CAST(support AS BIGINT) AS support FROM (
  SELECT threshold_name, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
  UNION ALL SELECT threshold_name, '1', p1, r1, f1, s1 FROM f
  UNION ALL SELECT threshold_name, 'accuracy', NULL, NULL, acc, n FROM f
  UNION ALL SELECT threshold_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
  UNION ALL SELECT threshold_name, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f)"""

AUC_BY_SEGMENT_BODY = """
SELECT segment,
       CASE WHEN sum(churned) > 0 AND sum(1 - churned) > 0 THEN
         (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END)
          FROM seg_scores a, seg_scores b
          WHERE a.segment = g.segment AND b.segment = g.segment AND a.churned = 1 AND b.churned = 0)
         / (sum(churned) * sum(1 - churned))
       ELSE 'NaN'::DOUBLE END AS auc,
       CAST(sum(churned) AS BIGINT) AS positives, CAST(sum(1 - churned) AS BIGINT) AS negatives
FROM seg_scores g GROUP BY segment"""

RELIABILITY_CURVE_BODY = """
SELECT CAST(bin AS INT) AS bin, avg(score) AS mean_score, avg(churned) AS fraction_positive,
       CAST(count(*) AS BIGINT) AS customers
FROM (SELECT score, churned, 1 + CAST(score > 0.1 AS INT) + CAST(score > 0.2 AS INT) + CAST(score > 0.3 AS INT)
             + CAST(score > 0.4 AS INT) + CAST(score > 0.5 AS INT) + CAST(score > 0.6 AS INT)
             + CAST(score > 0.7 AS INT) + CAST(score > 0.8 AS INT) + CAST(score > 0.9 AS INT) AS bin FROM scores)
GROUP BY bin"""

ROC_AUC_SQL = reference_sql(STAND_IN_SCORES_CTE, ROC_AUC_BODY)
F1_AT_THRESHOLD_SQL = reference_sql(STAND_IN_SCORES_CTE, F1_AT_THRESHOLD_BODY)
PRECISION_RECALL_CURVE_SQL = reference_sql(STAND_IN_SCORES_CTE, PR_CURVE_BODY)
BEST_F1_THRESHOLD_SQL = reference_sql(STAND_IN_SCORES_CTE, BEST_F1_BODY)
PRECISION_AT_K_SQL = reference_sql(STAND_IN_SCORES_CTE, PRECISION_AT_K_BODY)
ROC_CURVE_SQL = reference_sql(STAND_IN_SCORES_CTE, ROC_CURVE_BODY)
AVERAGE_PRECISION_SQL = reference_sql(STAND_IN_SCORES_CTE, AVERAGE_PRECISION_BODY)
CONFUSION_MATRIX_SQL = reference_sql(STAND_IN_SCORES_CTE, CONFUSION_MATRIX_BODY)
CLASSIFICATION_REPORT_SQL = reference_sql(STAND_IN_SCORES_CTE, CLASSIFICATION_REPORT_BODY)
AUC_BY_SEGMENT_SQL = reference_sql(STAND_IN_SCORES_CTE, AUC_BY_SEGMENT_BODY)
RELIABILITY_CURVE_SQL = reference_sql(STAND_IN_SCORES_CTE, RELIABILITY_CURVE_BODY)
