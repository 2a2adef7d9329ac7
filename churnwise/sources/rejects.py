"""The quarantine table: every order record that loading leaves out, with where it came from and why.

Each source is parsed by the same functions as its transactions, and a record is kept or
rejected by the same three fields, so kept and rejected records together are all that
was read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.timing import filter_computed
from churnwise.session import cut_lineage
from churnwise.sources import api, workbooks
from churnwise.sources.order_lines import type_order_lines


def _rejected(parsed: DataFrame, source: str, origin: str, record_id: str) -> DataFrame:
    reason = (
        F.when(F.col("customer_id").isNull(), "no customer")
        .when(F.col("invoice_date").isNull(), "no date")
        .when(F.col("sales_amount") < 0, "negative amount")
    )
    found = parsed.select(
        F.lit(source).alias("source"), F.col(origin).cast("string").alias("origin"), F.col(record_id).cast("string").alias("record_id"), reason.alias("reason")
    )
    return filter_computed(found, F.col("reason").isNotNull())


def _unreadable(source: str, origins: DataFrame, origin: Column) -> DataFrame:
    return origins.select(F.lit(source).alias("source"), origin.cast("string").alias("origin"), F.lit(None).cast("string").alias("record_id"), F.lit("unreadable").alias("reason"))


def rejected_orders(lines: DataFrame | None, pages: DataFrame | None, files: DataFrame | None, quarantine: str) -> DataFrame:
    """Write the rejected records of raw order ``lines``, API ``pages`` and workbook ``files`` to ``quarantine``.

    Columns: ``source, origin, record_id, reason``.  A page or workbook that can't be read
    at all is one row.  A source that is None is left out; records appear as often as they were delivered.
    """
    if lines is not None:
        _rejected(type_order_lines(lines), "csv", "source_file", "invoice_no").write.mode("append").parquet(quarantine)
    if pages is not None:
        orders = api.parse_api_orders(api.unwrap_api_pages(pages))
        never = _unreadable("api", api.pages_never_loaded(pages), F.col("page_no"))
        _rejected(orders, "api", "page_no", "order_id").union(never).write.mode("append").parquet(quarantine)
    if files is not None:
        cells = cut_lineage(workbooks.decode_workbooks(files))
        damaged = _unreadable("xlsx", cells.filter("error is not null"), F.col("path"))
        _rejected(workbooks.type_sheet_rows(cells), "xlsx", "path", "invoice_no").union(damaged).write.mode("append").parquet(quarantine)
    source = next(df for df in (lines, pages, files) if df is not None)
    return source.sparkSession.read.parquet(quarantine)
