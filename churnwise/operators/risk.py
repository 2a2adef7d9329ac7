"""Risk bands, run provenance, band summary, month-end calendars and churn trends.

Scale notes
* Bands are percentiles of an exact global rank (``global_position``), not a
  single-task window.
* Month ends are addressed by an integer month number, so "the first month end
  at or after t" is arithmetic on t; no calendar join over raw rows is needed.
* The package trend reduces each customer to two month numbers (counted from /
  idle from) and accumulates tiny (band x month) count tables, instead of
  pairing every customer with every month end.
* The as-of snapshots reduce transactions to the last purchase per customer and
  month first (partial aggregation absorbs hot accounts), then fill the months up
  to the next purchase with ``sequence``; the window is per customer over at most
  one row per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.ranking import global_position
from churnwise.functions.timing import round_half_even, whole_days, year_month
from churnwise.operators.features import STAND_IN_SCORES_CTE, reference_sql
from churnwise.settings import RISK_BANDS, RetentionSettings

BAND_NAMES = tuple(b for b, _ in RISK_BANDS)


def band_expr(pct: Column) -> Column:
    """Low <= 0.60 < Medium <= 0.85 < High <= 0.95 < Critical."""
    expr = F.lit(RISK_BANDS[-1][0])
    for name, upper in reversed(RISK_BANDS[:-1]):
        expr = F.when(pct <= upper, F.lit(name)).otherwise(expr)
    return expr


def risk_bands(scored: DataFrame, score: str = "score", id_col: str = "customer_id") -> DataFrame:
    """Add pct = ascending rank / n (ties by id), risk_band, and risk_score rounded to 4 dp after banding."""
    n = scored.count()
    ranked = global_position(scored, [F.col(score).asc(), F.col(id_col).asc()], "_rank")
    pct = F.col("_rank") / F.lit(float(max(n, 1)))
    return (
        ranked.withColumn("pct", pct)
        .withColumn("risk_band", band_expr(F.col("pct")))
        .withColumn("risk_score", round_half_even(F.col(score).cast("double"), 4))
        .drop("_rank")
    )


def stamp_scores(
    bands: DataFrame,
    reference_date: Column,
    model_name: str,
    model_version: str,
    scored_at: dt.datetime | None = None,
) -> DataFrame:
    """Add scored_at (one UTC instant per run), reference_date (date), model_name and model_version."""
    at = scored_at or dt.datetime.now(dt.timezone.utc)
    return bands.withColumns(
        {
            "scored_at": F.lit(at).cast("timestamp"),
            "reference_date": F.to_date(reference_date),
            "model_name": F.lit(model_name),
            "model_version": F.lit(model_version),
        }
    )


def _bands_frame(spark) -> DataFrame:
    return spark.createDataFrame([(b, i) for i, b in enumerate(BAND_NAMES)], "risk_band string, _ord int")


def risk_band_summary(bands: DataFrame) -> DataFrame:
    """n and mean rounded score (4 dp, half-even) per band; all four bands in order, empty ones included."""
    agg = bands.groupBy("risk_band").agg(F.count(F.lit(1)).alias("n"), F.avg("risk_score").alias("_avg"))
    return (
        _bands_frame(bands.sparkSession)
        .join(F.broadcast(agg), "risk_band", "left")
        .select(
            "risk_band",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            round_half_even(F.col("_avg"), 4).alias("avg_score"),
            "_ord",
        )
        .orderBy("_ord")
        .drop("_ord")
    )


# ---------------------------------------------------------------- month ends

def _month_number(t: Column) -> Column:
    return F.year(t) * 12 + F.month(t) - 1


def _month_end_at(month_no: Column, tod: Column) -> Column:
    """Last calendar day of month number ``month_no`` at time of day ``tod`` (an interval)."""
    first_day = F.make_date((month_no / 12).cast("int"), (month_no % 12 + 1).cast("int"), F.lit(1))
    return F.last_day(first_day).cast("timestamp_ntz") + tod


def _time_of_day(t: Column) -> Column:
    return t - F.date_trunc("DAY", t).cast("timestamp_ntz")


def _month_index(t: Column, tod: Column) -> Column:
    """Number of the first month whose month end (at ``tod``) is at or after ``t``."""
    k = _month_number(t)
    return F.when(t <= _month_end_at(k, tod), k).otherwise(k + 1)


def calendar_span(first: Column, last: Column) -> tuple[Column, Column, Column]:
    """(time of day, first month number, last month number) of the month ends inside [first, last]."""
    tod = _time_of_day(first)
    k_first = _month_number(first)
    k_last = F.when(_month_end_at(_month_number(last), tod) <= last, _month_number(last)).otherwise(
        _month_number(last) - 1
    )
    return tod, k_first, k_last


def month_end_calendar(first_last: DataFrame, first: str = "first", last: str = "last") -> DataFrame:
    """Month ends in [first, last] at first's time of day, from a one-row frame; partial last month left out."""
    tod, k0, k1 = calendar_span(F.col(first), F.col(last))
    span = first_last.select(tod.alias("_tod"), k0.alias("_k0"), k1.alias("_k1"))
    months = span.filter(F.col("_k1") >= F.col("_k0")).select(
        "_tod", F.explode(F.sequence("_k0", "_k1")).alias("_k")
    )
    me = _month_end_at(F.col("_k"), F.col("_tod"))
    return months.select(me.alias("month_end"), year_month(me).alias("year_month"), F.col("_k").alias("month_no"))


def customer_span(customers: DataFrame) -> DataFrame:
    return customers.agg(F.min("first_purchase").alias("first"), F.max("last_purchase").alias("last"))


def transaction_span(tx: DataFrame) -> DataFrame:
    return tx.agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last"))


# ---------------------------------------------------------------- as-of snapshots

def customer_month_snapshots(tx: DataFrame, settings: RetentionSettings = RetentionSettings()) -> DataFrame:
    """For every month end m and customer with a purchase at or before m: latest purchase, recency, idle flag."""
    from churnwise.operators.features import purchase_rollup

    tx = purchase_rollup(tx)
    span = transaction_span(tx)
    tod, k0, k1 = calendar_span(F.col("first"), F.col("last"))
    bounds = span.select(tod.alias("_tod"), k0.alias("_k0"), k1.alias("_k1"))
    t = tx.select("customer_id", "invoice_date").crossJoin(F.broadcast(bounds))
    idx = _month_index(F.col("invoice_date"), F.col("_tod"))
    per_month = (
        t.withColumn("_k", idx)
        .filter(F.col("_k") <= F.col("_k1"))
        .groupBy("customer_id", "_k")
        .agg(F.max("invoice_date").alias("last_purchase"), F.first("_tod").alias("_tod"), F.first("_k1").alias("_k1"))
    )
    w = Window.partitionBy("customer_id").orderBy("_k")
    filled = per_month.withColumn(
        "_next", F.coalesce(F.lead("_k").over(w) - 1, F.col("_k1"))
    ).select("customer_id", "last_purchase", "_tod", F.explode(F.sequence("_k", "_next")).alias("_m"))
    m = _month_end_at(F.col("_m"), F.col("_tod"))
    rec = whole_days(F.col("last_purchase"), m)
    return filled.select(
        m.alias("month_end"),
        "customer_id",
        "last_purchase",
        rec.alias("recency"),
        (rec > settings.churn_days).cast("int").alias("churned"),
    )


def attach_risk_band(snapshots: DataFrame, bands: DataFrame) -> DataFrame:
    """Each snapshot row once, with the customer's band or 'Unclassified' when unscored."""
    b = bands.select("customer_id", F.col("risk_band").alias("_band"))
    return snapshots.join(b, "customer_id", "left").select(
        "month_end", "customer_id", "recency", "churned", F.coalesce("_band", F.lit("Unclassified")).alias("risk_band")
    )


def _trend_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("ChurnRate").cast("double"),
        F.col("Customers").cast("bigint"),
        F.col("ReferenceDate"),
        year_month(F.col("ReferenceDate")).alias("YearMonth"),
        F.col("RiskBand"),
    )


def churn_over_time(scored: DataFrame, settings: RetentionSettings = RetentionSettings()) -> DataFrame:
    """Per month end and band: customers whose final purchase is by then, and the share idle > churn_days.

    ``scored`` holds one row per customer with first_purchase, last_purchase and
    risk_band.  Months with no counted customer are skipped; empty bands give 0
    customers and a null rate.
    """
    spark = scored.sparkSession
    span = customer_span(scored)
    tod, k0, k1 = calendar_span(F.col("first"), F.col("last"))
    bounds = span.select(tod.alias("_tod"), k0.alias("_k0"), k1.alias("_k1"))
    idle_after = F.col("last_purchase") + F.make_dt_interval(F.lit(settings.churn_days + 1))
    keyed = scored.crossJoin(F.broadcast(bounds)).select(
        "risk_band",
        _month_index(F.col("last_purchase"), F.col("_tod")).alias("_kc"),
        _month_index(idle_after, F.col("_tod")).alias("_ki"),
    )
    counted = keyed.groupBy("risk_band", F.col("_kc").alias("_k")).agg(F.count(F.lit(1)).alias("_c"))
    idle = keyed.groupBy("risk_band", F.col("_ki").alias("_k")).agg(F.count(F.lit(1)).alias("_i"))
    calendar = month_end_calendar(span).select("month_end", F.col("month_no").alias("_m"))
    grid = calendar.crossJoin(_bands_frame(spark))
    # Both count tables are (bands x months): tiny, so the cumulative theta joins are cheap.
    cum_c = grid.join(F.broadcast(counted), ["risk_band"]).filter(F.col("_k") <= F.col("_m")).groupBy(
        "_m", "risk_band"
    ).agg(F.sum("_c").alias("Customers"))
    cum_i = grid.join(F.broadcast(idle), ["risk_band"]).filter(F.col("_k") <= F.col("_m")).groupBy(
        "_m", "risk_band"
    ).agg(F.sum("_i").alias("_idle"))
    full = (
        grid.join(cum_c, ["_m", "risk_band"], "left")
        .join(cum_i, ["_m", "risk_band"], "left")
        .withColumn("Customers", F.coalesce("Customers", F.lit(0)))
        .withColumn("_idle", F.coalesce("_idle", F.lit(0)))
    )
    month_total = F.sum("Customers").over(Window.partitionBy("_m"))
    out = (
        full.withColumn("_tot", month_total)
        .filter(F.col("_tot") > 0)
        .select(
            F.when(F.col("Customers") > 0, F.col("_idle") / F.col("Customers").cast("double")).alias("ChurnRate"),
            "Customers",
            F.col("month_end").alias("ReferenceDate"),
            F.col("risk_band").alias("RiskBand"),
            "_ord",
        )
        .orderBy("ReferenceDate", "_ord")
    )
    return _trend_columns(out)


def churn_over_time_asof(banded_snapshots: DataFrame) -> DataFrame:
    """Per month end and scored band with customers: snapshot count and mean idle flag."""
    return _trend_columns(
        banded_snapshots.filter(F.col("risk_band").isin(*BAND_NAMES))
        .groupBy(F.col("month_end").alias("ReferenceDate"), F.col("risk_band").alias("RiskBand"))
        .agg(F.avg(F.col("churned").cast("double")).alias("ChurnRate"), F.count(F.lit(1)).alias("Customers"))
    )


# Reporting names for the scored customer table; other columns keep theirs.
BI_NAMES = {
    "customer_id": "CustomerID",
    "first_purchase": "FirstPurchase",
    "last_purchase": "LastPurchase",
    "frequency_lifetime": "FrequencyLifetime",
    "monetary_lifetime": "MonetaryLifetime",
    "frequency_recent": "FrequencyRecent",
    "monetary_recent": "MonetaryRecent",
    "frequency_future": "FrequencyFuture",
    "monetary_future": "MonetaryFuture",
    "share_Q1": "ShareQ1",
    "share_Q2": "ShareQ2",
    "share_Q3": "ShareQ3",
    "share_Q4": "ShareQ4",
    "recency": "Recency",
    "days_since_first_purchase": "DaysSinceFirstPurchase",
    "avg_order_value_lifetime": "AvgOrderValueLifetime",
    "avg_order_value_recent": "AvgOrderValueRecent",
    "is_weekly_buyer": "IsWeeklyBuyer",
    "churned": "Churned",
    "risk_score": "RiskScore",
    "risk_band": "RiskBand",
    "scored_at": "ScoredAt",
    "reference_date": "ReferenceDate",
}


def bi_projection(scored_customers: DataFrame) -> DataFrame:
    """Rename the reporting columns to PascalCase for the reporting database."""
    present = {k: v for k, v in BI_NAMES.items() if k in scored_customers.columns}
    return scored_customers.withColumnsRenamed(present)



def _calendar_sql(span: str) -> str:
    # Month ends at the first instant's time of day, kept when inside [f, l]; span is a query of (f, l).
    return f"""
    SELECT month_end, strftime(month_end, '%Y-%m') AS year_month FROM (
      SELECT CAST(last_day(m) AS TIMESTAMP) + (f - date_trunc('day', f)) AS month_end, f, l
      FROM ({span}) AS sp,
           (SELECT unnest(generate_series(date_trunc('month', (SELECT f FROM ({span}) a)),
                                          date_trunc('month', (SELECT l FROM ({span}) b)), INTERVAL 1 MONTH)) AS m) AS ms)
    WHERE month_end >= f AND month_end <= l"""


_CUSTOMER_SPAN = "SELECT min(first_purchase) AS f, max(last_purchase) AS l FROM customers"
_ORDER_SPAN = "SELECT min(invoice_date) AS f, max(invoice_date) AS l FROM clean_orders"

# Reference SQL (DuckDB) for bands, calendars, snapshots and trends on the formula score.
RISK_CTES = STAND_IN_SCORES_CTE + """,
bands AS (
  SELECT customer_id, round_even(score, 4) AS risk_score, pct,
         CASE WHEN pct <= 0.6::DOUBLE THEN 'Low' WHEN pct <= 0.85::DOUBLE THEN 'Medium'
              WHEN pct <= 0.95::DOUBLE THEN 'High' ELSE 'Critical' END AS risk_band
  FROM (SELECT customer_id, score, row_number() OVER (ORDER BY score, customer_id) / count(*) OVER () AS pct
        FROM scores)),
customer_calendar AS (""" + _calendar_sql(_CUSTOMER_SPAN) + """),
order_calendar AS (""" + _calendar_sql(_ORDER_SPAN) + """),
snapshots AS (
  SELECT c.month_end, o.customer_id, max(o.invoice_date) AS last_purchase,
         date_sub('day', max(o.invoice_date), c.month_end) AS recency,
         CAST(date_sub('day', max(o.invoice_date), c.month_end) > 90 AS INT) AS churned
  FROM order_calendar c JOIN clean_orders o ON o.invoice_date <= c.month_end
  GROUP BY c.month_end, o.customer_id),
banded AS (
  SELECT s.month_end, s.customer_id, s.recency, s.churned, coalesce(b.risk_band, 'Unclassified') AS risk_band
  FROM snapshots s LEFT JOIN bands b ON b.customer_id = s.customer_id)"""

RISK_BANDS_SQL = reference_sql(RISK_CTES, "SELECT customer_id, risk_score, pct, risk_band FROM bands")
RISK_BAND_SUMMARY_SQL = reference_sql(
    RISK_CTES,
    """SELECT o.risk_band, CAST(count(b.customer_id) AS BIGINT) AS n, round_even(avg(b.risk_score), 4) AS avg_score
       FROM (VALUES ('Low', 0), ('Medium', 1), ('High', 2), ('Critical', 3)) AS o(risk_band, k)
       LEFT JOIN bands b ON b.risk_band = o.risk_band GROUP BY o.risk_band, o.k ORDER BY o.k""",
)
MONTH_END_CALENDAR_SQL = reference_sql(RISK_CTES, "SELECT * FROM customer_calendar")
CUSTOMER_MONTH_SNAPSHOTS_SQL = reference_sql(RISK_CTES, "SELECT * FROM snapshots")
ATTACH_RISK_BAND_SQL = reference_sql(RISK_CTES, "SELECT * FROM banded")
CHURN_OVER_TIME_SQL = reference_sql(
    RISK_CTES,
    """WITH scored AS (SELECT c.customer_id, c.last_purchase, b.risk_band FROM customers c JOIN bands b USING (customer_id)),
       counted AS (
         SELECT cal.month_end, s.risk_band, count(*) AS n,
                count(*) FILTER (WHERE date_sub('day', s.last_purchase, cal.month_end) > 90) AS idle
         FROM customer_calendar cal JOIN scored s ON s.last_purchase <= cal.month_end GROUP BY 1, 2),
       months AS (SELECT DISTINCT month_end FROM counted)
       SELECT CASE WHEN coalesce(c.n, 0) > 0 THEN c.idle / c.n END AS ChurnRate,
              CAST(coalesce(c.n, 0) AS BIGINT) AS Customers, m.month_end AS ReferenceDate,
              strftime(m.month_end, '%Y-%m') AS YearMonth, b.band AS RiskBand
       FROM months m CROSS JOIN (VALUES ('Low'), ('Medium'), ('High'), ('Critical')) AS b(band)
       LEFT JOIN counted c ON c.month_end = m.month_end AND c.risk_band = b.band""",
)
CHURN_OVER_TIME_ASOF_SQL = reference_sql(
    RISK_CTES,
    """SELECT avg(churned) AS ChurnRate, CAST(count(*) AS BIGINT) AS Customers, month_end AS ReferenceDate,
              strftime(month_end, '%Y-%m') AS YearMonth, risk_band AS RiskBand
       FROM banded WHERE risk_band IN ('Low', 'Medium', 'High', 'Critical') GROUP BY month_end, risk_band""",
)

CHURN_SCORES_BY_SEGMENT_SQL = reference_sql(RISK_CTES, """
SELECT segment, risk_band, customers, customers / nullif(sum(customers) OVER (PARTITION BY segment), 0) AS share
FROM (
  SELECT segment, risk_band, count(customer_id) AS customers
  FROM (SELECT unnest(['Loyal', 'Growth', 'Standard', 'Inactive']) AS segment)
  CROSS JOIN (SELECT unnest(['Low', 'Medium', 'High', 'Critical']) AS risk_band)
  LEFT JOIN (SELECT * FROM customers JOIN bands USING (customer_id)) AS scored USING (segment, risk_band)
  GROUP BY ALL) AS counted""")
