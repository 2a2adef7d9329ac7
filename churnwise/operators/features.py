"""Per-customer activity, seasonality, RFM and churn labels.

Every per-customer block (lifetime, recent window, quarters, future) comes from
ONE conditional aggregate keyed by ``customer_id``: a single shuffle whose
partial (map-side) aggregation collapses even the hottest account to one row
per input partition before the exchange.  Derived columns are projections;
RFM scores use literal quintile edges.  Catalyst does not merge different
group-bys, so writing the blocks as separate aggregates and joining them would
cost four shuffles instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.timing import whole_days
from churnwise.operators.cleaning import with_anchors, with_clean_orders
from churnwise.operators.rfm import RFM_SCORES_SQL, quintile_scores, with_segments
from churnwise.session import cut_lineage
from churnwise.settings import FEATURE_COLUMNS, RetentionSettings

# Names that must never reach the model: the listed ones and any name holding a leakage term.
LEAKAGE_NAMES = ("frequency_churn", "monetary_churn", "avg_order_value_churn", "target", "label")
LEAKAGE_TERMS = ("future", "target", "label")

CUSTOMER_TABLE_COLUMNS = (
    "customer_id", "first_purchase", "last_purchase", "frequency_lifetime", "monetary_lifetime",
    "frequency_recent", "monetary_recent", "share_Q1", "share_Q2", "share_Q3", "share_Q4",
    "frequency_future", "monetary_future", "recency", "days_since_first_purchase",
    "avg_order_value_lifetime", "avg_order_value_recent", "is_weekly_buyer", "churned",
    "recency_rfm", "frequency", "monetary", "R_score", "F_score", "M_score", "RFM_sum", "segment",
    "frequency_future_rfm", "churned_future", "churned_past",
)


def purchase_rollup(tx: DataFrame) -> DataFrame:
    """Lines rolled up per (customer, purchase time): line count and amount, checkpointed.

    Lines of one invoice share their time, so this is roughly one row per
    invoice; map-side partial aggregation collapses a hot account's lines
    before the exchange.  The rollup is written to the shared checkpoint folder,
    so the raw lines are scanned and parsed once even though the anchors (the
    latest time) and the per-customer aggregate both read it.
    """
    if "lines" in tx.columns and "amount" in tx.columns:
        return tx
    return cut_lineage(
        tx.groupBy("customer_id", "invoice_date").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("amount")
        )
    )


def customer_activity(tx: DataFrame, settings: RetentionSettings = RetentionSettings(), as_of_now: bool = False) -> DataFrame:
    """All per-customer aggregates in one pass, for customers with at least one history row.

    The raw lines are read once: the anchors (latest time) and the
    per-customer conditional aggregate both come from the checkpointed purchase
    rollup.  Output: customer_id,
    cutoff_date, first/last purchase, lifetime, recent and future counts and
    sums, and the four quarter counts ``q1``..``q4``.  ``as_of_now`` moves the
    cutoff to the reference date, so that every purchase is history.
    """
    rollup = purchase_rollup(tx)
    t = with_anchors(rollup, settings)
    if as_of_now:
        t = t.withColumns({"lookback_date": F.col("cutoff_date"), "cutoff_date": F.col("reference_date")})
    d, n, amt = F.col("invoice_date"), F.col("lines"), F.col("amount")
    hist = d <= F.col("cutoff_date")
    recent = hist & (d >= F.col("lookback_date"))
    future = ~hist

    def count_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    aggs = [
        F.max("cutoff_date").alias("cutoff_date"),
        F.min(F.when(hist, d)).alias("first_purchase"),
        F.max(F.when(hist, d)).alias("last_purchase"),
        count_where(hist).alias("frequency_lifetime"),
        F.coalesce(F.sum(F.when(hist, amt)), F.lit(0.0)).alias("monetary_lifetime"),
        count_where(recent).alias("frequency_recent"),
        F.coalesce(F.sum(F.when(recent, amt)), F.lit(0.0)).alias("monetary_recent"),
        count_where(future).alias("frequency_future"),
        F.coalesce(F.sum(F.when(future, amt)), F.lit(0.0)).alias("monetary_future"),
    ] + [count_where(hist & (F.quarter(d) == q)).alias(f"q{q}") for q in range(1, 5)]
    return t.groupBy("customer_id").agg(*aggs).filter(F.col("frequency_lifetime") > 0)


def derive_customer_columns(act: DataFrame, settings: RetentionSettings = RetentionSettings()) -> DataFrame:
    """Shares, recency/tenure, order values, weekly flag and both churn labels (no RFM scores)."""
    fl, fr = F.col("frequency_lifetime"), F.col("frequency_recent")
    recency = whole_days(F.col("last_purchase"), F.col("cutoff_date"))
    shares = {f"share_Q{q}": F.try_divide(F.col(f"q{q}").cast("double"), fl) for q in range(1, 5)}
    return (
        act.withColumns(shares)
        .withColumns(
            {
                "recency": recency,
                "days_since_first_purchase": whole_days(F.col("first_purchase"), F.col("cutoff_date")),
                "avg_order_value_lifetime": F.coalesce(F.try_divide(F.col("monetary_lifetime"), fl), F.lit(0.0)),
                "avg_order_value_recent": F.coalesce(F.try_divide(F.col("monetary_recent"), fr), F.lit(0.0)),
                "is_weekly_buyer": (fr >= settings.weekly_lines).cast("int"),
                "churned": (F.col("frequency_future") == 0).cast("int"),
            }
        )
        .withColumns(
            {
                "churned_future": F.col("churned"),
                "recency_rfm": F.col("recency"),
                "frequency": fl,
                "monetary": F.col("monetary_lifetime"),
                "frequency_future_rfm": F.col("frequency_future"),
                "churned_past": (
                    (F.col("recency") > settings.churn_days) & (fl < settings.frequency_threshold)
                ).cast("int"),
            }
        )
    )


def assert_one_row_per_customer(df: DataFrame, what: str) -> None:
    """Fail when a customer appears twice in a per-customer block."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("k")).collect()[0]
    if row["n"] != row["k"]:
        raise ValueError(f"{what}: {row['n'] - row['k']} duplicate customer_id rows")


def customer_features(
    tx: DataFrame,
    settings: RetentionSettings = RetentionSettings(),
    approximate_quintiles: bool = False,
) -> DataFrame:
    """The 30-column customer table for every customer with history.

    The aggregate is checkpointed: it feeds the quintile edges and the final
    projection, and later training and export.
    """
    act = cut_lineage(derive_customer_columns(customer_activity(tx, settings), settings))
    scored = with_segments(quintile_scores(act, approximate=approximate_quintiles))
    return scored.select(*CUSTOMER_TABLE_COLUMNS).na.fill(0, subset=[
        "frequency_recent", "monetary_recent", "share_Q1", "share_Q2", "share_Q3", "share_Q4",
        "frequency_future", "monetary_future",
    ])


def join_feature_blocks(base: DataFrame, *blocks: DataFrame) -> DataFrame:
    """Left-join per-customer blocks onto ``base`` by customer_id, failing on a duplicate key.

    ``customer_features`` computes every block in one aggregate and needs no
    join; this is for blocks computed separately (for example from another source).
    """
    out = base
    assert_one_row_per_customer(base, "base block")
    for i, block in enumerate(blocks):
        assert_one_row_per_customer(block, f"block {i + 1}")
        out = out.join(block, "customer_id", "left")
    return out


def attach_future_activity(customers: DataFrame, future: DataFrame) -> DataFrame:
    """Left-join future counts and sums; customers without future rows get 0 and 0.0."""
    joined = customers.join(future.select("customer_id", "frequency_future", "monetary_future"), "customer_id", "left")
    return joined.na.fill({"frequency_future": 0, "monetary_future": 0.0})


def attach_rfm(customers: DataFrame, rfm_table: DataFrame, suffix: str = "_rfm") -> DataFrame:
    """Left-join RFM columns; names already present on ``customers`` get ``suffix``."""
    renamed = rfm_table.select(
        "customer_id",
        *[F.col(c).alias(c + suffix if c in customers.columns else c) for c in rfm_table.columns if c != "customer_id"],
    )
    return customers.join(renamed, "customer_id", "left")


def is_leakage(name: str) -> bool:
    low = name.lower()
    return name in LEAKAGE_NAMES or any(term in low for term in LEAKAGE_TERMS)


def feature_matrix(customers: DataFrame, features: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """customer_id, the model features as doubles (no gaps), and the label ``churned``."""
    exprs = {
        "log_monetary_lifetime": F.log1p(F.greatest(F.col("monetary_lifetime").cast("double"), F.lit(0.0)))
    }
    cols = [f for f in features if not is_leakage(f)]
    out = customers.select(
        "customer_id",
        *[(exprs[f] if f in exprs else F.col(f).cast("double")).alias(f) for f in cols],
        F.col("churned").cast("int"),
    )
    return out.na.fill(0.0, subset=cols)


def missing_value_report(customers: DataFrame, features: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """Per feature, customers without a source value before zero-filling.

    Only the recent-window count and sum can be absent (no recent rows); the
    recent order value is defined as 0 in that case.
    """
    no_recent = F.col("frequency_recent") == 0
    counts = customers.agg(
        F.count(F.lit(1)).alias("n"),
        *[
            F.count_if(no_recent if f in ("frequency_recent", "monetary_recent") else F.lit(False)).alias(f)
            for f in features
        ],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("n_missing")) for f in features])
    ).alias("x")
    return counts.select("n", stacked).select(
        "x.feature", F.col("x.n_missing").cast("bigint").alias("n_missing"), F.col("n").alias("n_customers")
    )


# Reference SQL (DuckDB): the 30-column customer table as CTE ``customers``.
_CUSTOMERS_CTES = """,
activity AS (
  SELECT customer_id, max(cutoff_date) AS cutoff_date,
         min(invoice_date) FILTER (WHERE invoice_date <= cutoff_date) AS first_purchase,
         max(invoice_date) FILTER (WHERE invoice_date <= cutoff_date) AS last_purchase,
         count(*) FILTER (WHERE invoice_date <= cutoff_date) AS frequency_lifetime,
         coalesce(sum(sales_amount) FILTER (WHERE invoice_date <= cutoff_date), 0.0) AS monetary_lifetime,
         count(*) FILTER (WHERE invoice_date <= cutoff_date AND invoice_date >= lookback_date) AS frequency_recent,
         coalesce(sum(sales_amount) FILTER (WHERE invoice_date <= cutoff_date AND invoice_date >= lookback_date), 0.0) AS monetary_recent,
         count(*) FILTER (WHERE invoice_date > cutoff_date) AS frequency_future,
         coalesce(sum(sales_amount) FILTER (WHERE invoice_date > cutoff_date), 0.0) AS monetary_future,
         count(*) FILTER (WHERE invoice_date <= cutoff_date AND quarter(invoice_date) = 1) AS q1,
         count(*) FILTER (WHERE invoice_date <= cutoff_date AND quarter(invoice_date) = 2) AS q2,
         count(*) FILTER (WHERE invoice_date <= cutoff_date AND quarter(invoice_date) = 3) AS q3,
         count(*) FILTER (WHERE invoice_date <= cutoff_date AND quarter(invoice_date) = 4) AS q4
  FROM clean_orders CROSS JOIN anchors GROUP BY customer_id
  HAVING count(*) FILTER (WHERE invoice_date <= cutoff_date) > 0),
rfm AS (
  SELECT *, q1 / frequency_lifetime AS share_Q1, q2 / frequency_lifetime AS share_Q2,
         q3 / frequency_lifetime AS share_Q3, q4 / frequency_lifetime AS share_Q4,
         date_sub('day', last_purchase, cutoff_date) AS recency,
         date_sub('day', first_purchase, cutoff_date) AS days_since_first_purchase,
         monetary_lifetime / frequency_lifetime AS avg_order_value_lifetime,
         CASE WHEN frequency_recent = 0 THEN 0.0 ELSE monetary_recent / frequency_recent END AS avg_order_value_recent,
         CAST(frequency_recent >= 12 AS INT) AS is_weekly_buyer,
         CAST(frequency_future = 0 AS INT) AS churned,
         CAST(frequency_future = 0 AS INT) AS churned_future,
         date_sub('day', last_purchase, cutoff_date) AS recency_rfm,
         frequency_lifetime AS frequency, monetary_lifetime AS monetary,
         frequency_future AS frequency_future_rfm,
         CAST(date_sub('day', last_purchase, cutoff_date) > 90 AND frequency_lifetime < 5 AS INT) AS churned_past
  FROM activity),"""

CUSTOMERS_SQL_CTES = _CUSTOMERS_CTES + RFM_SCORES_SQL + """,
customers AS (SELECT """ + ", ".join(CUSTOMER_TABLE_COLUMNS) + """ FROM rfm_segmented)"""

FEATURE_MATRIX_SQL_CTE = """,
features AS (
  SELECT customer_id, CAST(recency AS DOUBLE) AS recency, CAST(frequency_lifetime AS DOUBLE) AS frequency_lifetime,
         avg_order_value_lifetime, avg_order_value_recent,
         CAST(days_since_first_purchase AS DOUBLE) AS days_since_first_purchase,
         CAST(frequency_recent AS DOUBLE) AS frequency_recent, monetary_recent,
         CAST(is_weekly_buyer AS DOUBLE) AS is_weekly_buyer, share_Q1, share_Q2, share_Q3, share_Q4,
         ln(1 + greatest(monetary_lifetime, 0.0)) AS log_monetary_lifetime, churned
  FROM customers)"""


def customers_sql(body: str) -> str:
    """Reference SQL: ``body`` over CTEs clean_orders, anchors, customers and features."""
    return with_clean_orders("") .rstrip() + CUSTOMERS_SQL_CTES + FEATURE_MATRIX_SQL_CTE + "\n" + body


CUSTOMER_FEATURES_SQL = customers_sql("SELECT * FROM customers")
FEATURE_MATRIX_SQL = customers_sql("SELECT * FROM features")


def reference_sql(ctes: str, body: str) -> str:
    """Reference SQL: extra CTEs (each starting with a comma) and a body over the customer CTEs."""
    return customers_sql(ctes + "\nSELECT * FROM (" + body + ") AS q")


# Formula score used to check evaluation and banding without a trained model.
STAND_IN_SCORES_CTE = """,
scores AS (SELECT customer_id, churned, recency / (recency + 45.0) AS score FROM features),
seg_scores AS (SELECT customer_id, churned, segment,
                      CAST(recency AS DOUBLE) / (CAST(recency AS DOUBLE) + 45.0) AS score FROM customers)"""
