"""Elapsed-time and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed days from ``start`` to ``end`` (hours / 24, rounded down).

    Not a count of midnights: 36 hours give 1.
    """
    return F.timestamp_diff("DAY", start, end)


def year_month(c: Column) -> Column:
    """``yyyy-MM`` label of a time."""
    return F.date_format(c, "yyyy-MM")


def round_half_even(c: Column, digits: int) -> Column:
    """Round half to even on the decimal value, as NumPy's ``round`` does for reports."""
    return F.bround(c, digits)


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns, evaluating them once and after any repartition below.

    Catalyst pushes a filter through deterministic projections by substituting
    their expressions, so a filter on parsed values would re-run every parse in
    the filter and run it before a spreading exchange.  A non-deterministic
    marker referenced by the condition keeps the filter above the projection.
    """
    marked = df.withColumn("_task", F.spark_partition_id())
    return marked.filter(condition & (F.col("_task") >= 0)).drop("_task")
