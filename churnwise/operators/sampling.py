"""Seeded stratified splits and folds, class weights and feature standardization.

Which customers go to the test part depends only on the seed and customer_id:
each customer gets a seeded 64-bit hash, and within each class the customers
with the smallest hashes fill that class's exact quota.  The order is taken with
``global_position`` (range-partitioned), never a per-class window, which would
put each class in one task.  Quotas need only the two class counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.ranking import global_position
from churnwise.operators.features import reference_sql
from churnwise.settings import FEATURE_COLUMNS


def seeded_hash(seed: int, id_col: str = "customer_id", salt: str = "") -> Column:
    """Deterministic 64-bit hash of (seed, salt, id), independent of partitioning and row order."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col(id_col))


def class_counts(df: DataFrame, label: str = "churned") -> dict[int, int]:
    return {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def test_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Exact per-class test places: floor shares of ceil(n * test_size), leftovers by largest remainder."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    total = math.ceil(test_size * n)
    quota = {c: (total * k) // n for c, k in counts.items()}
    remainder = {c: (total * k) % n for c, k in counts.items()}
    left = total - sum(quota.values())
    for c in sorted(counts, key=lambda c: (-remainder[c], c))[:left]:
        quota[c] += 1
    return quota


def _rank_within_class(df: DataFrame, label: str, key: Column, id_col: str, counts: dict[int, int]) -> DataFrame:
    ranked = global_position(df.withColumn("_h", key), [F.col(label).asc(), F.col("_h").asc(), F.col(id_col).asc()], "_pos")
    start, acc = {}, 0
    for c in sorted(counts):
        start[c] = acc
        acc += counts[c]
    offset = F.lit(0)
    for c, s in start.items():
        offset = F.when(F.col(label) == c, F.lit(s)).otherwise(offset)
    return ranked.withColumn("_within", F.col("_pos") - offset).drop("_pos", "_h")


def stratified_split(
    df: DataFrame, test_size: float = 0.25, seed: int = 42, label: str = "churned", id_col: str = "customer_id"
) -> DataFrame:
    """Add ``split`` ('train' / 'test') with exact class-preserving quotas."""
    counts = class_counts(df, label)
    quotas = test_quotas(counts, test_size)
    ranked = _rank_within_class(df, label, seeded_hash(seed, id_col, "split"), id_col, counts)
    limit = F.lit(0)
    for c, q in quotas.items():
        limit = F.when(F.col(label) == c, F.lit(q)).otherwise(limit)
    return ranked.withColumn("split", F.when(F.col("_within") <= limit, "test").otherwise("train")).drop("_within")


def stratified_folds(
    train: DataFrame, folds: int = 5, seed: int = 42, label: str = "churned", id_col: str = "customer_id"
) -> DataFrame:
    """Add ``fold`` in 0..folds-1; within each class fold sizes differ by at most one."""
    counts = class_counts(train, label)
    ranked = _rank_within_class(train, label, seeded_hash(seed, id_col, "fold"), id_col, counts)
    return ranked.withColumn("fold", ((F.col("_within") - 1) % folds).cast("int")).drop("_within")


def ordered_folds(
    train: DataFrame, folds: int = 5, label: str = "churned", id_col: str = "customer_id"
) -> DataFrame:
    """Unshuffled stratified folds: within each class, customers in id order cut into contiguous folds."""
    counts = class_counts(train, label)
    ranked = _rank_within_class(train, label, F.lit(0), id_col, counts)
    # Fold f of a class with n members holds positions [f*n//k + ..., (f+1)*n//k] (first folds larger).
    fold = F.lit(0)
    for c, n in counts.items():
        sizes = [n // folds + (1 if i < n % folds else 0) for i in range(folds)]
        edges, acc = [], 0
        for s in sizes:
            acc += s
            edges.append(acc)
        expr = F.lit(folds - 1)
        for i in reversed(range(folds)):
            expr = F.when(F.col("_within") <= edges[i], F.lit(i)).otherwise(expr)
        fold = F.when(F.col(label) == c, expr).otherwise(fold)
    return ranked.withColumn("fold", fold.cast("int")).drop("_within")


def class_weight_row(df: DataFrame, label: str = "churned") -> DataFrame:
    """customers, positives, negatives, churn_rate, scale_pos_weight, weight_pos, weight_neg."""
    c = df.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    )
    n, p, q = F.col("customers"), F.col("positives"), F.col("negatives")
    return c.select(
        n.cast("bigint").alias("customers"),
        p.cast("bigint").alias("positives"),
        q.cast("bigint").alias("negatives"),
        F.try_divide(p.cast("double"), n).alias("churn_rate"),
        F.when(p > 0, q / p.cast("double")).otherwise(F.lit(1.0)).alias("scale_pos_weight"),
        F.when(p > 0, n / (2.0 * p)).alias("weight_pos"),
        F.when(q > 0, n / (2.0 * q)).alias("weight_neg"),
    )


def class_weights(split: DataFrame, label: str = "churned") -> DataFrame:
    """Class counts, churn rate and balancing weights for parts 'all', 'train' and 'test'."""
    parts = [
        class_weight_row(split, label).select(F.lit("all").alias("part"), "*"),
        class_weight_row(split.filter(F.col("split") == "train"), label).select(F.lit("train").alias("part"), "*"),
        class_weight_row(split.filter(F.col("split") == "test"), label).select(F.lit("test").alias("part"), "*"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_balanced_weight(df: DataFrame, label: str = "churned", name: str = "weight") -> DataFrame:
    """Add n / (2 n_class) per row (the balanced class weight), computed from df's own counts."""
    w = class_weight_row(df, label).select("weight_pos", "weight_neg")
    return df.crossJoin(F.broadcast(w)).withColumn(
        name, F.when(F.col(label) == 1, F.col("weight_pos")).otherwise(F.col("weight_neg"))
    ).drop("weight_pos", "weight_neg")


def standardization_stats(train: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row: mean and population deviation (0 replaced by 1) of each feature."""
    return train.agg(
        *[F.avg(f).alias(f"{f}__m") for f in features],
        *[
            F.coalesce(F.when(F.stddev_pop(f) > 0, F.stddev_pop(f)), F.lit(1.0)).alias(f"{f}__s")
            for f in features
        ],
    )


def apply_standardization(df: DataFrame, stats: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Replace each feature by (x - mean) / sd using a one-row stats frame (broadcast)."""
    joined = df.crossJoin(F.broadcast(stats))
    scaled = joined.withColumns({f: (F.col(f) - F.col(f"{f}__m")) / F.col(f"{f}__s") for f in features})
    return scaled.drop(*[c for c in stats.columns])


def standardize_features(split: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Scale every customer's features with statistics fitted on the 'train' part only."""
    stats = standardization_stats(split.filter(F.col("split") == "train"), features)
    return apply_standardization(split, stats, features).select("customer_id", "split", "churned", *features)


# Reference SQL (DuckDB): class counts follow from the exact test quotas, so every column is fixed.
CLASS_WEIGHTS_SQL = reference_sql(
    """,
    counts AS (SELECT count(*) AS n, count(*) FILTER (WHERE churned = 1) AS n1,
                      count(*) FILTER (WHERE churned = 0) AS n0 FROM features),
    quota AS (SELECT n, n1, n0, CAST(ceil(0.25 * n) AS BIGINT) AS t FROM counts),
    q2 AS (SELECT *, (t * n1) // n AS q1, (t * n0) // n AS q0, (t * n1) % n AS r1, (t * n0) % n AS r0 FROM quota),
    q3 AS (SELECT n, n1, n0,
                  q0 + CASE WHEN t - q0 - q1 > 0 AND r0 >= r1 THEN 1 ELSE 0 END AS t0,
                  q1 + CASE WHEN t - q0 - q1 > 0 AND r1 > r0 THEN 1 ELSE 0 END AS t1 FROM q2),
    parts AS (SELECT 'all' AS part, n AS customers, n1 AS positives, n0 AS negatives FROM q3
              UNION ALL SELECT 'train', n - t0 - t1, n1 - t1, n0 - t0 FROM q3
              UNION ALL SELECT 'test', t0 + t1, t1, t0 FROM q3)""",
    """SELECT part, CAST(customers AS BIGINT) AS customers, CAST(positives AS BIGINT) AS positives,
              CAST(negatives AS BIGINT) AS negatives, positives / customers AS churn_rate,
              CASE WHEN positives > 0 THEN negatives / positives ELSE 1.0 END AS scale_pos_weight,
              CASE WHEN positives > 0 THEN customers / (2.0 * positives) END AS weight_pos,
              CASE WHEN negatives > 0 THEN customers / (2.0 * negatives) END AS weight_neg FROM parts""",
)
