"""RFM quintile scores and segments.

Quintile edges are order statistics of the customer values.  The exact edges
come from running counts over the distinct values of the three columns, stacked
into one long frame, so only the 12 bracketing values per column reach the driver;
no task buffers every distinct value or all rows of a common one.  Scoring is then a plain
projection with the six edges as literals: no join, no extra shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.ranking import running_totals

QUINTILES: tuple[float, ...] = tuple(i / 5 for i in range(6))
RFM_COLUMNS = (("recency_rfm", "R_score", True), ("frequency", "F_score", False), ("monetary", "M_score", False))


def exact_quantile_edges(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUINTILES
) -> dict[str, list[float]]:
    """Linear-interpolated quantiles of each column: ``v[lo] + (p - lo) * (v[hi] - v[lo])``, p = (n-1)q."""
    cols = list(columns)
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("k"), F.col(c).cast("double").alias("v"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("x")
    ).select("x.k", "x.v").filter(F.col("v").isNotNull())
    # Ties are counted before anything is sorted, so a value shared by most customers is one row.
    distinct = stacked.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(distinct, ["k", "v"], ["n"])
    counts = {r["k"]: r["n"] for r in ranked.groupBy("k").agg(F.sum("n").alias("n")).collect()}
    starts, acc = {}, 0
    for k in sorted(counts):
        starts[k] = acc
        acc += counts[k]
    ranks = {starts[k] + i for k, n in counts.items() for q in probs for i in (math.floor((n - 1) * q), math.ceil((n - 1) * q))}
    before, wanted = F.col("cum_n") - F.col("n"), F.lit(False)
    for rank in sorted(ranks):
        wanted |= (before <= rank) & (F.col("cum_n") > rank)
    picked = ranked.filter(wanted).select(before.alias("low"), F.col("cum_n").alias("high"), "v").collect()
    values = {rank: r["v"] for r in picked for rank in ranks if r["low"] <= rank < r["high"]}
    edges: dict[str, list[float]] = {}
    for k, c in enumerate(cols):
        n = counts.get(k, 0)
        if n == 0:
            edges[c] = [float("nan")] * len(probs)
            continue
        out = []
        for q in probs:
            p = (n - 1) * q
            lo, hi = math.floor(p), math.ceil(p)
            v_lo, v_hi = values[starts[k] + lo], values[starts[k] + hi]
            out.append(v_lo + (p - lo) * (v_hi - v_lo))
        edges[c] = out
    return edges


def approx_quantile_edges(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUINTILES, accuracy: int = 10000
) -> dict[str, list[float]]:
    """Quantile edges from Spark's streaming sketch; rank error about n / accuracy."""
    row = df.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(c)
            for c in columns
        ]
    ).collect()[0]
    return {c: [float(v) for v in row[c]] for c in columns}


def quintile_bin(value: Column, edges: Sequence[float]) -> Column:
    """1 + number of inner edges strictly below the value; all 3 when any two edges tie."""
    if len(set(edges)) < len(edges) or any(math.isnan(e) for e in edges):
        return F.lit(3)
    inner = edges[1:-1]
    total = F.lit(1)
    for e in inner:
        total = total + (value.cast("double") > F.lit(float(e))).cast("int")
    return total


def with_rfm_scores(df: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """Add R_score, F_score and M_score from edges of recency_rfm, frequency and monetary."""
    out = df
    for col, score, reverse in RFM_COLUMNS:
        b = quintile_bin(F.col(col), edges[col])
        out = out.withColumn(score, ((F.lit(6) - b) if reverse else b).cast("int"))
    return out


def segment_expr(r: Column, f: Column, m: Column) -> Column:
    """First matching rule: Loyal, Growth, Inactive, else Standard."""
    total = r + f + m
    return (
        F.when(total >= 12, "Loyal")
        .when((r >= 4) & (f >= 3), "Growth")
        .when((r <= 2) & (f <= 2), "Inactive")
        .otherwise("Standard")
    )


def with_segments(df: DataFrame) -> DataFrame:
    """Add RFM_sum and segment from the three scores."""
    r, f, m = F.col("R_score"), F.col("F_score"), F.col("M_score")
    return df.withColumn("RFM_sum", (r + f + m).cast("int")).withColumn("segment", segment_expr(r, f, m))


def quintile_scores(rfm_values: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Scores 1-5 per customer from exact (or sketch) quintile edges over all customers."""
    cols = [c for c, _, _ in RFM_COLUMNS]
    edges = (
        approx_quantile_edges(rfm_values, cols, accuracy=accuracy)
        if approximate
        else exact_quantile_edges(rfm_values, cols)
    )
    return with_rfm_scores(rfm_values, edges)


def _edge_sql(col: str) -> str:
    # Edges by the interpolation rule over the sorted values of one column.
    return f"""
    {col}_sorted AS (SELECT {col} AS v, row_number() OVER (ORDER BY {col}) - 1 AS i FROM rfm),
    {col}_edges AS (
      SELECT q, lo.v + (p - floor(p)) * (hi.v - lo.v) AS e
      FROM (SELECT q, (cnt - 1) * q AS p FROM (SELECT count(*) AS cnt FROM rfm),
                 (SELECT unnest([0.0, 0.2, 0.4, 0.6, 0.8, 1.0]::DOUBLE[]) AS q)) AS ps
      JOIN {col}_sorted AS lo ON lo.i = CAST(floor(p) AS BIGINT)
      JOIN {col}_sorted AS hi ON hi.i = CAST(ceil(p) AS BIGINT)),
    {col}_bins AS (
      SELECT CASE WHEN (SELECT count(DISTINCT e) FROM {col}_edges) < 6 THEN 0 ELSE 1 END AS ok,
             (SELECT e FROM {col}_edges WHERE q = 0.2::DOUBLE) AS e1, (SELECT e FROM {col}_edges WHERE q = 0.4::DOUBLE) AS e2,
             (SELECT e FROM {col}_edges WHERE q = 0.6::DOUBLE) AS e3, (SELECT e FROM {col}_edges WHERE q = 0.8::DOUBLE) AS e4)"""


def _bin_sql(col: str) -> str:
    return (
        f"CASE WHEN {col}_bins.ok = 0 THEN 3 ELSE 1 + CAST(CAST(rfm.{col} AS DOUBLE) > {col}_bins.e1 AS INT)"
        f" + CAST(CAST(rfm.{col} AS DOUBLE) > {col}_bins.e2 AS INT) + CAST(CAST(rfm.{col} AS DOUBLE) > {col}_bins.e3 AS INT)"
        f" + CAST(CAST(rfm.{col} AS DOUBLE) > {col}_bins.e4 AS INT) END"
    )


# Reference SQL (DuckDB) fragment: CTEs scoring a CTE ``rfm`` (customer_id, recency_rfm, frequency, monetary).
RFM_SCORES_SQL = (
    ",".join(_edge_sql(c) for c in ("recency_rfm", "frequency", "monetary"))
    + f""",
    rfm_scored AS (
      SELECT rfm.*, CAST(6 - ({_bin_sql('recency_rfm')}) AS INT) AS R_score,
             CAST({_bin_sql('frequency')} AS INT) AS F_score,
             CAST({_bin_sql('monetary')} AS INT) AS M_score
      FROM rfm, recency_rfm_bins, frequency_bins, monetary_bins),
    rfm_segmented AS (
      SELECT *, R_score + F_score + M_score AS RFM_sum,
             CASE WHEN R_score + F_score + M_score >= 12 THEN 'Loyal'
                  WHEN R_score >= 4 AND F_score >= 3 THEN 'Growth'
                  WHEN R_score <= 2 AND F_score <= 2 THEN 'Inactive'
                  ELSE 'Standard' END AS segment
      FROM rfm_scored)"""
)
