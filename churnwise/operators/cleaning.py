"""From typed order lines to the transaction table and the run's time anchors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.timing import filter_computed
from churnwise.settings import RetentionSettings
from churnwise.sources.order_lines import ORDER_LINES_SQL, standardize_columns

NEGATIVE_POLICIES = ("drop", "keep", "zero")


def derive_sales_amount(df: DataFrame) -> DataFrame:
    """Ensure a numeric ``sales_amount``: price x quantity when absent, non-numeric or missing as 0."""
    if "sales_amount" in df.columns:
        amount = F.col("sales_amount").try_cast("double")
    else:
        qty = F.col("quantity").try_cast("double") if "quantity" in df.columns else F.lit(0.0)
        price = F.col("unit_price").try_cast("double") if "unit_price" in df.columns else F.lit(0.0)
        amount = qty * price
    clean = F.coalesce(F.nanvl(amount, F.lit(None).cast("double")), F.lit(0.0))
    return df.withColumn("sales_amount", clean)


def clean_orders(lines: DataFrame, negative: str = "drop") -> DataFrame:
    """Transactions: lines with a customer, a readable time and a usable amount.

    ``negative`` decides what happens to negative amounts (cancellations and
    write-offs): ``drop`` them (default), ``keep`` them, or set them to ``zero``.
    Repeated lines are kept; this is one projection and filter, no shuffle.
    """
    if negative not in NEGATIVE_POLICIES:
        raise ValueError(f"negative must be one of {NEGATIVE_POLICIES}, got {negative!r}")
    df = derive_sales_amount(standardize_columns(lines))
    if negative == "zero":
        df = df.withColumn("sales_amount", F.greatest(F.col("sales_amount"), F.lit(0.0)))
    keep = F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()
    if negative == "drop":
        keep = keep & (F.col("sales_amount") >= 0)
    return filter_computed(df, keep)


def time_anchors(tx: DataFrame, settings: RetentionSettings = RetentionSettings()) -> DataFrame:
    """One row: reference = latest time + 1 day, cutoff = reference - churn_days, lookback = cutoff - churn_days."""
    days = settings.churn_days
    ref = F.max("invoice_date") + F.expr("INTERVAL 1 DAY")
    return (
        tx.agg(ref.alias("reference_date"))
        .withColumn("cutoff_date", F.col("reference_date") - F.make_dt_interval(F.lit(days)))
        .withColumn("lookback_date", F.col("cutoff_date") - F.make_dt_interval(F.lit(days)))
    )


def with_anchors(tx: DataFrame, settings: RetentionSettings = RetentionSettings()) -> DataFrame:
    """Attach the three anchors to every row through a broadcast one-row frame."""
    return tx.crossJoin(F.broadcast(time_anchors(tx, settings)))


def split_history_future(tx: DataFrame, settings: RetentionSettings = RetentionSettings()) -> DataFrame:
    """Tag each transaction ``history`` (at or before the cutoff) or ``future``."""
    return with_anchors(tx, settings).select(
        "customer_id",
        "invoice_date",
        "sales_amount",
        F.when(F.col("invoice_date") <= F.col("cutoff_date"), "history")
        .otherwise("future")
        .alias("period"),
    )


# Reference SQL (DuckDB) for the transaction table over ``invoice_lines``.
CLEAN_ORDERS_SQL = f"""
SELECT * FROM ({ORDER_LINES_SQL}) AS lines
WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND sales_amount >= 0
"""

# Reference SQL (DuckDB) for the three anchors, as a CTE body over ``clean_orders``.
TIME_ANCHORS_SQL = """
SELECT max(invoice_date) + INTERVAL 1 DAY AS reference_date,
       max(invoice_date) + INTERVAL 1 DAY - INTERVAL 90 DAY AS cutoff_date,
       max(invoice_date) + INTERVAL 1 DAY - INTERVAL 180 DAY AS lookback_date
FROM clean_orders
"""

SPLIT_HISTORY_FUTURE_SQL = """
SELECT customer_id, invoice_date, sales_amount,
       CASE WHEN invoice_date <= cutoff_date THEN 'history' ELSE 'future' END AS period
FROM clean_orders CROSS JOIN anchors
"""


def with_clean_orders(body: str) -> str:
    """Wrap a query over ``clean_orders`` and ``anchors`` in the CTEs that define them."""
    return (
        f"WITH clean_orders AS ({CLEAN_ORDERS_SQL}),\n"
        f"anchors AS ({TIME_ANCHORS_SQL})\n{body}"
    )
