"""Customer features at many past cutoffs from one aggregate, and the churn model's test over time.

Cutoffs lie one churn window apart, so each purchase falls into one period between two
of them.  Purchases are added up per customer and period; what a customer looked like at
a cutoff is then a running total over their few periods, and whether they churned shows
in the next period.  No cutoff needs a pass of its own over the purchases.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.timing import whole_days
from churnwise.operators import features, metrics, models
from churnwise.operators.cleaning import with_anchors
from churnwise.session import cut_lineage
from churnwise.settings import RetentionSettings

QUARTERS = tuple(f"q{q}" for q in range(1, 5))


def _per_period(tx: DataFrame, settings: RetentionSettings) -> DataFrame:
    """Totals per customer and period; period 0 ends at the latest cutoff, -1 follows it.

    A period holds the purchases after the cutoff before it and up to its own.  Those
    exactly at its end (``end_lines``, ``end_amount``) also open the next recent window.
    """
    t = with_anchors(features.purchase_rollup(tx), settings)
    time, cutoff, days = F.col("invoice_date"), F.col("cutoff_date"), settings.churn_days
    period = F.when(time > cutoff, -1).otherwise(F.floor(whole_days(time, cutoff) / days)).cast("int")
    t = t.withColumn("period", period)
    at_end = time == cutoff - F.make_dt_interval(F.col("period") * days)
    return t.groupBy("customer_id", "period").agg(
        F.max("cutoff_date").alias("latest_cutoff"),
        F.min("invoice_date").alias("first"),
        F.max("invoice_date").alias("last"),
        F.sum("lines").alias("lines"),
        F.sum("amount").alias("amount"),
        F.sum(F.when(at_end, F.col("lines")).otherwise(0)).alias("end_lines"),
        F.sum(F.when(at_end, F.col("amount")).otherwise(0.0)).alias("end_amount"),
        *[F.sum(F.when(F.quarter("invoice_date") == i, F.col("lines")).otherwise(0)).alias(q) for i, q in enumerate(QUARTERS, 1)],
    )


def activity_at_cutoffs(tx: DataFrame, settings: RetentionSettings = RetentionSettings()) -> DataFrame:
    """``customer_activity`` at every cutoff: one row per customer and ``cutoff_no``, from their first purchase on.

    ``cutoff_no`` 0 is the run's cutoff, each next one lies ``churn_days`` earlier.  The
    future of a cutoff is the ``churn_days`` after it.
    """
    order = Window.partitionBy("customer_id").orderBy(F.desc("period"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    runs = _per_period(tx, settings).select(
        "customer_id", "period", "latest_cutoff", "lines", "amount", "end_lines", "end_amount",
        F.min("first").over(so_far).alias("first_purchase"),
        F.max("last").over(so_far).alias("last_purchase"),
        F.sum("lines").over(so_far).cast("bigint").alias("frequency_lifetime"),
        F.sum("amount").over(so_far).alias("monetary_lifetime"),
        *[F.sum(q).over(so_far).cast("bigint").alias(q) for q in QUARTERS],
        F.lag(F.struct("period", "end_lines", "end_amount")).over(order).alias("before"),
        F.lead(F.struct("period", "lines", "amount")).over(order).alias("after"),
    )
    # a customer's totals hold at all cutoffs until the next period with purchases
    last = F.greatest(F.lit(0), F.coalesce(F.col("after.period") + 1, F.lit(0)))
    held = runs.filter("period >= 0").withColumn("cutoff_no", F.explode(F.sequence("period", last, F.lit(-1))))
    number = F.col("cutoff_no")

    def recent(total: str):
        """Purchases of the cutoff's own period, and those exactly at the cutoff before."""
        just_before = F.when(F.col("before.period") == number + 1, F.col(f"before.end_{total}")).otherwise(0)
        return F.when(number == F.col("period"), F.col(total) + just_before).when(number == F.col("period") - 1, F.col(f"end_{total}")).otherwise(0)

    def future(total: str):
        return F.when(F.col("after.period") == number - 1, F.col(f"after.{total}")).otherwise(0)

    return held.select(
        "customer_id", "cutoff_no",
        (F.col("latest_cutoff") - F.make_dt_interval(number * settings.churn_days)).alias("cutoff_date"),
        "first_purchase", "last_purchase", "frequency_lifetime", "monetary_lifetime",
        recent("lines").cast("bigint").alias("frequency_recent"),
        recent("amount").cast("double").alias("monetary_recent"),
        future("lines").cast("bigint").alias("frequency_future"),
        future("amount").cast("double").alias("monetary_future"),
        *QUARTERS,
    )


def backtest(
    tx: DataFrame, candidate: models.Candidate = models.CANDIDATES[0], settings: RetentionSettings = RetentionSettings(), parallelism: int = 8
) -> DataFrame:
    """Per cutoff: how well a model trained at the cutoff before it ranks customers by what they did next.

    Only cutoffs whose predecessor has customers of both classes are tested.  Each fit is
    a distributed job of its own; up to ``parallelism`` run at once.
    """
    spark = tx.sparkSession
    customers = cut_lineage(features.derive_customer_columns(activity_at_cutoffs(tx, settings), settings))
    counts = customers.groupBy("cutoff_no", "cutoff_date").agg(F.count("*").alias("n"), F.sum("churned").alias("churned"))
    found = {r.cutoff_no: r for r in counts.collect()}  # a row per churn window of the data

    def test(number: int) -> tuple:
        then, now = (features.feature_matrix(customers.filter(F.col("cutoff_no") == k), settings.features) for k in (number + 1, number))
        model = models.fit_candidate(candidate, then, settings.features, settings.random_state)
        scored = cut_lineage(models.predict_probability(model, now))
        auc = metrics.roc_auc(scored, score="probability").first()["auc"]
        precision = metrics.precision_at_k(scored, settings.top_k, score="probability").first()["precision"]
        return found[number].cutoff_date, found[number + 1].n, found[number].n, found[number].churned, auc, precision

    tested = [k for k in sorted(found) if k + 1 in found and 0 < found[k + 1].churned < found[k + 1].n]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(test, tested))
    schema = "cutoff_date timestamp_ntz, customers_trained bigint, customers bigint, churned bigint, auc double, precision_at_k double"
    return spark.createDataFrame(rows, schema)
