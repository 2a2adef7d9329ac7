"""Continuous ingest of fetched API pages with Structured Streaming.

Fetches arrive as files of (page_no, fetched_at, http_status, body).  Each
micro-batch keeps, per page, its latest usable fetch (``max_by`` on fetched_at)
and merges it into a Parquet table of latest fetches, one row per page, written
as a new version folder named by the batch id.  A batch replayed after a
restart rewrites the same version from the same predecessor instead of adding
rows, and the stream checkpoint records which files were consumed.  No
watermark is used, so no order is dropped for being late.  Transactions are then the
normalised orders of that table: a refetched page replaces its earlier orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.parsing import json_whole_number
from churnwise.sources.api import _parsed_fetch, normalize_api_orders

FETCH_FILE_SCHEMA = T.StructType(
    [
        T.StructField("page_no", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

_LATEST_SCHEMA = "page_no bigint, fetched_at timestamp, envelope string, elements array<string>"


def _version_dirs(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append((int(name[2:]), status.getPath().toString()))
    return sorted(out)


def latest_pages(spark: SparkSession, table_root: str) -> DataFrame:
    """The current table of latest usable fetches (the highest committed version)."""
    versions = _version_dirs(spark, table_root)
    if not versions:
        return spark.createDataFrame([], _LATEST_SCHEMA)
    return spark.read.parquet(versions[-1][1])


def _upsert(table_root: str):
    def write_batch(fetches: DataFrame, batch_id: int) -> None:
        spark = fetches.sparkSession
        parsed = _parsed_fetch(fetches)
        rejected = parsed.filter(~F.col("usable")).select("page_no", "fetched_at", "http_status", "reason")
        rejected.write.mode("overwrite").parquet(f"{table_root}_rejected/batch={batch_id}")
        changed = parsed.filter("usable").groupBy("page_no").agg(
            F.max_by(F.struct("fetched_at", "envelope", "elements"), "fetched_at").alias("g")
        ).select("page_no", "g.fetched_at", "g.envelope", "g.elements")
        versions = [v for v in _version_dirs(spark, table_root) if v[0] < batch_id]
        if versions:
            current = spark.read.parquet(versions[-1][1])
            merged = current.unionByName(changed).groupBy("page_no").agg(
                F.max_by(F.struct("fetched_at", "envelope", "elements"), "fetched_at").alias("g")
            ).select("page_no", "g.fetched_at", "g.envelope", "g.elements")
        else:
            merged = changed
        merged.write.mode("overwrite").parquet(f"{table_root}/v={batch_id}")

    return write_batch


def start_page_ingest(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
):
    """Start the stream over fetch files in ``source_dir``; returns the StreamingQuery.

    ``available_now`` processes what is there and stops (for scheduled runs);
    otherwise the query keeps running and picks up new files as they land.
    Unusable fetches of each batch are written beside the table (``_rejected``).
    """
    fetches = (
        spark.readStream.schema(FETCH_FILE_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", 1)
        .parquet(source_dir)
    )
    writer = fetches.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_upsert(table_root))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def rejected_fetches(spark: SparkSession, table_root: str) -> DataFrame:
    """Unusable fetches seen by the stream, for reporting."""
    return spark.read.schema("page_no bigint, fetched_at timestamp, http_status int, reason string").parquet(
        f"{table_root}_rejected"
    )


def stream_transactions(spark: SparkSession, table_root: str) -> DataFrame:
    """Normalised orders of the latest fetch of every page ingested so far."""
    pages = latest_pages(spark, table_root)
    elements = pages.select(
        "page_no", F.posexplode("elements").alias("element_index", "element")
    ).withColumn("order_id", json_whole_number(F.get_json_object("element", "$.id")))
    return normalize_api_orders(elements).select("order_id", "page_no", "customer_id", "invoice_date", "sales_amount")


def run_page_ingest(spark: SparkSession, source_dir: str, table_root: str, checkpoint: str, file_glob: str = "*.parquet") -> DataFrame:
    """Process every fetch file available now, then return the current transactions.

    Unusable fetches are reported in the log; restarting with the same
    ``checkpoint`` and ``table_root`` continues where the last run stopped.
    """
    query = start_page_ingest(spark, source_dir, table_root, checkpoint, file_glob, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream_transactions(spark, table_root)
