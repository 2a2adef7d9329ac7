"""Exploratory aggregates over transactions and customers.

All are global or low-cardinality aggregates (one partial/final pair, tiny
results).  Calendars and label lists are generated small frames and joined by
broadcast; their size is bounded by the number of months or labels, not by data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.timing import round_half_even, whole_days, year_month
from churnwise.operators.cleaning import with_anchors, with_clean_orders
from churnwise.operators.features import purchase_rollup, reference_sql
from churnwise.operators.rfm import RFM_SCORES_SQL, exact_quantile_edges, with_rfm_scores, with_segments
from churnwise.session import cut_lineage
from churnwise.settings import SEGMENTS, RetentionSettings


def _labels(spark, name: str, labels: tuple[str, ...]) -> DataFrame:
    return spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], f"{name} string, _ord int")


def segment_churn(customers: DataFrame) -> DataFrame:
    """Customers and churned customers per segment; all four segments, in display order."""
    counts = customers.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(F.col("churned").cast("bigint")).alias("churned")
    )
    segs = _labels(customers.sparkSession, "segment", SEGMENTS)
    return (
        segs.join(F.broadcast(counts), "segment", "left")
        .select(
            "segment",
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
            F.coalesce("churned", F.lit(0)).cast("bigint").alias("churned"),
            "_ord",
        )
        .orderBy("_ord")
        .drop("_ord")
    )


def cross_table(customers: DataFrame, rows: tuple[str, Sequence[str]], columns: tuple[str, Sequence[str]]) -> DataFrame:
    """Customers per pair of labels, and their share of all with the first label.

    ``rows`` and ``columns`` are a column's name and its labels.  Every pair has a row;
    the share is null where no customer has the first label.
    """
    (a, firsts), (b, seconds) = rows, columns
    pairs = customers.sparkSession.createDataFrame([(x, y) for x in firsts for y in seconds], f"{a} string, {b} string")
    counts = customers.groupBy(a, b).agg(F.count("*").alias("customers"))  # a row per pair at most
    filled = pairs.join(F.broadcast(counts), [a, b], "left").na.fill(0, ["customers"])
    total = F.sum("customers").over(Window.partitionBy(a))
    return filled.select(a, b, "customers", F.try_divide(F.col("customers").cast("double"), total).alias("share"))


def segment_migration(tx: DataFrame, settings: RetentionSettings = RetentionSettings()) -> DataFrame:
    """Customers who moved from each RFM segment at the lookback date to each one at the cutoff.

    Both instants come from one aggregate over the purchases.  Each has quintile edges of
    its own, over the customers present then; those without a purchase by the first are New.
    """
    bought = with_anchors(purchase_rollup(tx), settings).where("invoice_date <= cutoff_date")
    instants = {"from_segment": "lookback_date", "to_segment": "cutoff_date"}
    facts = []
    for name, instant in instants.items():
        by_then = F.col("invoice_date") <= F.col(instant)
        recency = whole_days(F.max(F.when(by_then, F.col("invoice_date"))), F.max(instant))
        frequency = F.sum(F.when(by_then, F.col("lines")))
        facts.append(F.struct(recency.alias("recency_rfm"), frequency.alias("frequency"), F.sum(F.when(by_then, F.col("amount"))).alias("monetary")).alias(name))
    customers = cut_lineage(bought.groupBy("customer_id").agg(*facts))
    for name in instants:
        values = customers.select("*", f"{name}.*")
        edges = exact_quantile_edges(values.where("frequency > 0"), ["recency_rfm", "frequency", "monetary"])
        scored = with_segments(with_rfm_scores(values, edges))
        segment = F.when(F.col("frequency") > 0, F.col("segment")).otherwise("New").alias(name)
        customers = scored.select("customer_id", *[segment if other == name else other for other in instants])
    return cross_table(customers, ("from_segment", (*SEGMENTS, "New")), ("to_segment", SEGMENTS))


def segment_distribution(customers: DataFrame) -> DataFrame:
    """Count and percent (half-even, 1 decimal) per segment, zeros for absent segments."""
    sc = segment_churn(customers)
    total = customers.agg(F.count(F.lit(1)).alias("_total"))
    return sc.crossJoin(F.broadcast(total)).select(
        "segment",
        "customers",
        F.coalesce(round_half_even(100.0 * F.try_divide(F.col("customers"), F.col("_total")), 1), F.lit(0.0)).alias(
            "percent"
        ),
    )


def table_profile(tx: DataFrame) -> DataFrame:
    """Per column: type name, non-null count; with total rows and distinct customers."""
    cols = tx.columns
    types = {f.name: f.dataType.simpleString() for f in tx.schema.fields}
    agg = tx.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("customer_id").alias("_customers"),
        *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(types[c]).alias("data_type"),
                    F.col(f"_nn_{i}").alias("non_null"),
                    F.lit(i).alias("_ord"),
                )
                for i, c in enumerate(cols)
            ]
        )
    ).alias("x")
    return agg.select("_rows", "_customers", stacked).select(
        "x.column_name",
        "x.data_type",
        F.col("x.non_null").cast("bigint").alias("non_null"),
        F.col("_rows").cast("bigint").alias("rows"),
        F.col("_customers").cast("bigint").alias("customers"),
    )


def monthly_order_volume(tx: DataFrame) -> DataFrame:
    """Lines per calendar month from the first to the last month, empty months as 0."""
    month = F.trunc(F.col("invoice_date"), "MM")
    counts = tx.groupBy(month.alias("_m")).agg(F.count(F.lit(1)).alias("rows"))
    span = counts.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi"))
    calendar = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("_m")
    ).filter(F.col("_m").isNotNull())
    return (
        calendar.join(F.broadcast(counts), "_m", "left")
        .select(year_month(F.col("_m")).alias("year_month"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
        .orderBy("year_month")
    )


def order_summary(tx: DataFrame, source: str = "csv", approximate: bool = False) -> DataFrame:
    """One row: size, customers, date range, median monthly lines, mean and median line amount.

    The exact median amount is looked up by rank among the sorted distinct amounts;
    the approximate form needs no sort and uses sketches with a fixed memory bound.
    """
    if approximate:
        customers = F.approx_count_distinct("customer_id", 0.01)
        median_amount = F.percentile_approx("sales_amount", 0.5, 10000)
        median_month = F.percentile_approx("rows", 0.5, 10000)
    else:
        customers = F.count_distinct("customer_id")
        median_amount = F.nanvl(F.lit(exact_quantile_edges(tx, ["sales_amount"], [0.5])["sales_amount"][0]), F.lit(None))
        median_month = F.median("rows")
    main = tx.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        customers.cast("bigint").alias("customers"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        F.avg("sales_amount").alias("mean_amount"),
        median_amount.cast("double").alias("median_amount"),
    )
    months = monthly_order_volume(tx).agg(F.floor(median_month).cast("bigint").alias("median_rows_per_month"))
    return main.crossJoin(months).select(
        F.lit(source).alias("source"),
        "rows",
        "customers",
        "first_date",
        "last_date",
        "median_rows_per_month",
        "mean_amount",
        "median_amount",
    )


def current_recency(tx: DataFrame, settings: RetentionSettings = RetentionSettings()) -> DataFrame:
    """Per customer over all rows: last purchase, whole days to the reference date, idle flag."""
    from churnwise.operators.features import purchase_rollup

    rollup = purchase_rollup(tx)
    ref = rollup.agg((F.max("invoice_date") + F.expr("INTERVAL 1 DAY")).alias("_ref"))
    last = rollup.groupBy("customer_id").agg(F.max("invoice_date").alias("last_purchase"))
    rec = whole_days(F.col("last_purchase"), F.col("_ref"))
    return last.crossJoin(F.broadcast(ref)).select(
        "customer_id",
        "last_purchase",
        rec.alias("recency_now"),
        (rec > settings.churn_days).cast("int").alias("churned_now"),
    )


def recency_histogram(recency: DataFrame, bins: int = 40, column: str = "recency_now") -> DataFrame:
    """Equal-width histogram: bin i holds lower <= r < upper, the last bin also holds the maximum."""
    spark = recency.sparkSession
    stats = recency.agg(F.min(column).cast("double").alias("lo"), F.max(column).cast("double").alias("hi"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    r = F.col(column).cast("double")
    lo, w = F.col("lo"), F.col("w")
    guess = F.floor((r - lo) / w).cast("int") + 1
    # Correct the division estimate against the bin bounds as the bounds are defined.
    fixed = (
        F.when(lo + (guess - 1) * w > r, guess - 1)
        .when(lo + guess * w <= r, guess + 1)
        .otherwise(guess)
    )
    binned = F.when(w == 0, F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))
    counts = (
        recency.crossJoin(F.broadcast(stats))
        .groupBy(binned.alias("bin"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * w).alias("lower"),
            (lo + F.col("bin") * w).alias("upper"),
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        )
        .orderBy("bin")
    )


def churn_distribution(recency: DataFrame) -> DataFrame:
    """Active and Churned counts with proportion (3 dp) and percent (1 dp), half to even."""
    counts = recency.agg(
        F.count_if(F.col("churned_now") == 0).alias("a"), F.count_if(F.col("churned_now") == 1).alias("c")
    )
    stacked = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("Active").alias("status"), F.col("a").alias("customers")),
                F.struct(F.lit("Churned").alias("status"), F.col("c").alias("customers")),
            )
        ).alias("x"),
        (F.col("a") + F.col("c")).alias("n"),
    )
    share = F.try_divide(F.col("x.customers").cast("double"), F.col("n"))
    return stacked.select(
        "x.status",
        F.col("x.customers").cast("bigint").alias("customers"),
        round_half_even(share, 3).alias("proportion"),
        round_half_even(share * 100.0, 1).alias("percent"),
    )


_CLEAN_COLUMNS = (
    ("invoice_no", "string"), ("stock_code", "string"), ("description", "string"), ("quantity", "bigint"),
    ("invoice_date", "timestamp_ntz"), ("unit_price", "double"), ("customer_id", "bigint"), ("country", "string"),
    ("source_file", "string"), ("sales_amount", "double"),
)

# Reference SQL (DuckDB) bodies over the CTEs clean_orders, anchors and customers.
TABLE_PROFILE_BODY = (
    "SELECT column_name, data_type, non_null, rows, customers FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null FROM clean_orders"
        for c, t in _CLEAN_COLUMNS
    )
    + ") AS p CROSS JOIN (SELECT count(*) AS rows, count(DISTINCT customer_id) AS customers FROM clean_orders) AS t"
)

MONTHLY_ORDER_VOLUME_BODY = """
SELECT strftime(m, '%Y-%m') AS year_month, CAST(count(o.invoice_date) AS BIGINT) AS rows
FROM (SELECT unnest(generate_series(date_trunc('month', min(invoice_date)), date_trunc('month', max(invoice_date)),
                                     INTERVAL 1 MONTH)) AS m FROM clean_orders) AS cal
LEFT JOIN clean_orders AS o ON date_trunc('month', o.invoice_date) = cal.m
GROUP BY m ORDER BY m"""

ORDER_SUMMARY_BODY = f"""
SELECT 'csv' AS source, count(*) AS rows, count(DISTINCT customer_id) AS customers,
       min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       (SELECT CAST(floor(median(rows)) AS BIGINT) FROM ({MONTHLY_ORDER_VOLUME_BODY}) AS mv) AS median_rows_per_month,
       avg(sales_amount) AS mean_amount, median(sales_amount) AS median_amount
FROM clean_orders"""

CURRENT_RECENCY_BODY = """
SELECT customer_id, max(invoice_date) AS last_purchase,
       date_sub('day', max(invoice_date), any_value(reference_date)) AS recency_now,
       CAST(date_sub('day', max(invoice_date), any_value(reference_date)) > 90 AS INT) AS churned_now
FROM clean_orders CROSS JOIN anchors GROUP BY customer_id"""

RECENCY_HISTOGRAM_BODY = f"""
SELECT CAST(b AS INT) AS bin, lo + (b - 1) * w AS lower, lo + b * w AS upper,
       CAST(count(r.recency_now) AS BIGINT) AS customers
FROM (SELECT CAST(min(recency_now) AS DOUBLE) AS lo, CAST(max(recency_now) AS DOUBLE) AS hi,
             (CAST(max(recency_now) AS DOUBLE) - CAST(min(recency_now) AS DOUBLE)) / 40 AS w
      FROM ({CURRENT_RECENCY_BODY}) AS cr) AS s
CROSS JOIN (SELECT unnest(generate_series(1, 40)) AS b) AS bins
LEFT JOIN ({CURRENT_RECENCY_BODY}) AS r
  ON CASE WHEN w = 0 THEN b = 1
          ELSE (lo + (b - 1) * w <= r.recency_now AND r.recency_now < lo + b * w)
               OR (b = 40 AND r.recency_now = hi) END
GROUP BY b, lo, w ORDER BY b"""

CHURN_DISTRIBUTION_BODY = f"""
SELECT status, customers, round_even(customers / total, 3) AS proportion,
       round_even(100.0 * customers / total, 1) AS percent
FROM (SELECT s.status, CAST(count(cr.customer_id) AS BIGINT) AS customers,
             CAST((SELECT count(*) FROM ({CURRENT_RECENCY_BODY}) AS x) AS DOUBLE) AS total
      FROM (VALUES ('Active', 0), ('Churned', 1)) AS s(status, flag)
      LEFT JOIN ({CURRENT_RECENCY_BODY}) AS cr ON cr.churned_now = s.flag
      GROUP BY s.status) AS t"""

RFM_SEGMENT_CHURN_BODY = """
SELECT s.segment, CAST(count(c.customer_id) AS BIGINT) AS customers,
       CAST(coalesce(sum(c.churned), 0) AS BIGINT) AS churned
FROM (VALUES ('Loyal', 0), ('Growth', 1), ('Standard', 2), ('Inactive', 3)) AS s(segment, o)
LEFT JOIN customers AS c ON c.segment = s.segment
GROUP BY s.segment, s.o ORDER BY s.o"""

SEGMENT_DISTRIBUTION_BODY = f"""
SELECT segment, customers,
       coalesce(round_even(100.0 * customers / nullif((SELECT count(*) FROM customers), 0), 1), 0.0) AS percent
FROM ({RFM_SEGMENT_CHURN_BODY}) AS sc"""

TABLE_PROFILE_SQL = reference_sql("", TABLE_PROFILE_BODY)
MONTHLY_ORDER_VOLUME_SQL = reference_sql("", MONTHLY_ORDER_VOLUME_BODY)
ORDER_SUMMARY_SQL = reference_sql("", ORDER_SUMMARY_BODY)
CURRENT_RECENCY_SQL = reference_sql("", CURRENT_RECENCY_BODY)
RECENCY_HISTOGRAM_SQL = reference_sql("", RECENCY_HISTOGRAM_BODY)
CHURN_DISTRIBUTION_SQL = reference_sql("", CHURN_DISTRIBUTION_BODY)
RFM_SEGMENT_CHURN_SQL = reference_sql("", RFM_SEGMENT_CHURN_BODY)
SEGMENT_DISTRIBUTION_SQL = reference_sql("", SEGMENT_DISTRIBUTION_BODY)


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Per first-purchase month and months since: customers buying in that month, cohort size and share.

    Built on the per-purchase rollup: (customer, month) pairs are a partial
    aggregate, the first month is one row per customer, and the final counts are
    (cohort x offset) rows.
    """
    months = purchase_rollup(tx).select("customer_id", F.trunc("invoice_date", "MM").alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    offsets = months.join(first, "customer_id").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since")
    )
    counts = offsets.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.filter(F.col("months_since") == 0).select("cohort", F.col("customers").alias("cohort_size"))
    return (
        counts.join(F.broadcast(sizes), "cohort")
        .select(
            year_month(F.col("cohort")).alias("cohort_month"),
            "months_since",
            F.col("customers").cast("bigint"),
            F.col("cohort_size").cast("bigint"),
            (F.col("customers") / F.col("cohort_size")).alias("retention"),
        )
        .orderBy("cohort_month", "months_since")
    )


COHORT_RETENTION_BODY = """
WITH months AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS m FROM clean_orders),
first AS (SELECT customer_id, min(m) AS cohort FROM months GROUP BY customer_id),
counts AS (
  SELECT f.cohort, CAST(date_diff('month', f.cohort, mo.m) AS INT) AS months_since, count(*) AS customers
  FROM months mo JOIN first f USING (customer_id) GROUP BY 1, 2)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, c.months_since, CAST(c.customers AS BIGINT) AS customers,
       CAST(s.customers AS BIGINT) AS cohort_size, c.customers / s.customers AS retention
FROM counts c JOIN counts s ON s.cohort = c.cohort AND s.months_since = 0"""

COHORT_RETENTION_SQL = reference_sql("", COHORT_RETENTION_BODY)


def _segments_at(instant: str) -> str:
    return f"""(
  WITH rfm AS (
    SELECT customer_id, date_sub('day', max(invoice_date), max({instant})) AS recency_rfm, count(*) AS frequency, sum(sales_amount) AS monetary
    FROM clean_orders CROSS JOIN anchors WHERE invoice_date <= {instant} GROUP BY customer_id),
  {RFM_SCORES_SQL}
  SELECT customer_id, segment FROM rfm_segmented)"""


SEGMENT_MIGRATION_SQL = with_clean_orders(f"""
SELECT from_segment, to_segment, customers, customers / nullif(sum(customers) OVER (PARTITION BY from_segment), 0) AS share
FROM (
  SELECT from_segment, to_segment, count(moved.customer_id) AS customers
  FROM (SELECT unnest(['Loyal', 'Growth', 'Standard', 'Inactive', 'New']) AS from_segment)
  CROSS JOIN (SELECT unnest(['Loyal', 'Growth', 'Standard', 'Inactive']) AS to_segment)
  LEFT JOIN (
    SELECT customer_id, coalesce(earlier.segment, 'New') AS from_segment, later.segment AS to_segment
    FROM {_segments_at('cutoff_date')} AS later LEFT JOIN {_segments_at('lookback_date')} AS earlier USING (customer_id)
  ) AS moved USING (from_segment, to_segment)
  GROUP BY ALL) AS counted""")
