"""Order lines from the monthly CSV exports.

``read_order_exports`` reads the files the way the exports are written (header
row, ISO-8859-1, every field text) and keeps the file each line came from.
``type_order_lines`` turns those text fields into typed values and a line amount
without dropping any row; it works on any frame with the snake_case columns, for
instance the same exports already landed as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.parsing import (
    account_number,
    decimal_point_number,
    order_line_time,
    whole_number,
)

# Export headers and their snake_case names.
RETAIL_COLUMNS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

EXPORT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in RETAIL_COLUMNS])

ORDER_LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "source_file",
    "sales_amount",
)


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename the eight retail headers to snake_case; absent headers are ignored."""
    present = {k: v for k, v in RETAIL_COLUMNS.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def read_order_exports(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV exports (a folder, a glob or a list) as all-text lines with their source file.

    The explicit all-string schema avoids a schema-inference pass over the data
    and keeps every value as written, so typing rules live in one place.
    """
    raw = (
        spark.read.option("header", True)
        .option("encoding", "ISO-8859-1")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .schema(EXPORT_SCHEMA)
        .csv(path)
    )
    with_file = raw.withColumn("source_file", F.col("_metadata.file_name"))
    return standardize_columns(with_file)


def type_order_lines(raw: DataFrame) -> DataFrame:
    """Typed order lines with ``sales_amount``; one output row per input row.

    quantity and unit_price are trimmed and read strictly (whole number, decimal
    with a point); customer ids keep only whole values; times follow the two
    export formats.  sales_amount is quantity x unit_price, or 0 when either is
    missing.
    """
    quantity = whole_number("quantity")
    price = decimal_point_number("unit_price")
    typed = raw.select(
        F.col("invoice_no").cast("string"),
        F.col("stock_code").cast("string"),
        F.col("description").cast("string"),
        quantity.alias("quantity"),
        order_line_time("invoice_date").alias("invoice_date"),
        price.alias("unit_price"),
        account_number("customer_id").alias("customer_id"),
        F.col("country").cast("string"),
        F.col("source_file").cast("string")
        if "source_file" in raw.columns
        else F.lit(None).cast("string").alias("source_file"),
    )
    amount = F.when(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull(),
        F.col("quantity").cast("double") * F.col("unit_price"),
    ).otherwise(F.lit(0.0))
    return typed.withColumn("sales_amount", amount)


_US = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$'"
_ISO = "'^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$'"

# Reference SQL (DuckDB) for typed order lines over the table ``invoice_lines``.
ORDER_LINES_SQL = f"""
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
       country, source_file,
       CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL
            THEN CAST(quantity AS DOUBLE) * unit_price ELSE 0.0 END AS sales_amount
FROM (
  SELECT invoice_no, stock_code, description,
    CASE WHEN regexp_matches(trim(quantity), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(quantity) AS BIGINT) END AS quantity,
    CASE WHEN regexp_matches(invoice_date, {_US}) THEN try(make_timestamp(
            CAST(regexp_extract(invoice_date, {_US}, 3) AS BIGINT),
            CAST(regexp_extract(invoice_date, {_US}, 1) AS BIGINT),
            CAST(regexp_extract(invoice_date, {_US}, 2) AS BIGINT),
            CAST(regexp_extract(invoice_date, {_US}, 4) AS BIGINT),
            CAST(regexp_extract(invoice_date, {_US}, 5) AS BIGINT),
            CAST(coalesce(nullif(regexp_extract(invoice_date, {_US}, 7), ''), '0') AS DOUBLE)))
         WHEN regexp_matches(invoice_date, {_ISO}) THEN try(make_timestamp(
            CAST(regexp_extract(invoice_date, {_ISO}, 1) AS BIGINT),
            CAST(regexp_extract(invoice_date, {_ISO}, 2) AS BIGINT),
            CAST(regexp_extract(invoice_date, {_ISO}, 3) AS BIGINT),
            CAST(regexp_extract(invoice_date, {_ISO}, 4) AS BIGINT),
            CAST(regexp_extract(invoice_date, {_ISO}, 5) AS BIGINT),
            CAST(regexp_extract(invoice_date, {_ISO}, 6) AS DOUBLE)))
    END AS invoice_date,
    CASE WHEN regexp_matches(trim(unit_price), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN TRY_CAST(trim(unit_price) AS DOUBLE) END AS unit_price,
    CASE WHEN regexp_matches(trim(customer_id), '^[+-]?[0-9]+([.]0*)?$')
         THEN TRY_CAST(regexp_extract(trim(customer_id), '^([+-]?[0-9]+)', 1) AS BIGINT) END
      AS customer_id,
    country, source_file
  FROM invoice_lines
) AS typed
"""
