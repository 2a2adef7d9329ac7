"""Helpers shared by the corpus operators: staged tables, Arrow batches, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnwise.session import scratch_path, ship_package

#: Rows and bytes of text handled at a time inside a Python task, so that memory follows the texts in hand, not the Arrow batch.
SLICE_ROWS = 500
SLICE_BYTES = 16 << 20
#: Rows in an Arrow batch at most.
BATCH_ROWS = 2000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Cuts the lineage, survives lost executors, and gives the optimiser the true
    size of the table, so that it broadcasts only what is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to Python workers, and keep the session's Arrow batches small.

    Batches are limited by rows alone, and both Spark and the worker hold them whole, so
    the default of 10,000 is a lot of text.
    """
    ship_package(spark)
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, str(BATCH_ROWS))


def _text_bytes(column: pa.Array) -> np.ndarray:
    """Bytes of text in each element, also of lists."""
    if pa.types.is_list(column.type):
        return np.diff(np.append(0, np.cumsum(_text_bytes(column.values)))[column.offsets.to_numpy()])
    if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
        return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.zeros(len(column), np.int64)


def slices(batch: pa.RecordBatch, max_rows: int = SLICE_ROWS, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of at most ``max_rows`` rows and ``max_bytes`` of text; a longer text comes alone."""
    start, read = 0, np.cumsum(sum(map(_text_bytes, batch.columns), np.zeros(batch.num_rows, np.int64)))
    while start < batch.num_rows:
        before = read[start - 1] if start else 0
        stop = max(start + 1, min(start + max_rows, int(np.searchsorted(read, before + max_bytes, "right"))))
        yield batch.slice(start, stop - start)
        start = stop


def map_rows(df: DataFrame, make: Callable[[dict[str, list]], dict], schema: str, slice_rows: int = SLICE_ROWS, slice_bytes: int = SLICE_BYTES, finish: Callable[[], None] | None = None) -> DataFrame:
    """Apply ``make`` (columns in and out, as lists or arrays) to slices of rows on the executors.

    ``finish`` is called when a task's rows end; Python workers live on, and so does what they hold.
    """
    prepare_workers(df.sparkSession)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for part in slices(batch, slice_rows, slice_bytes):
                    out = make(part.to_pydict())
                    yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)
        finally:
            if finish:
                finish()
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def pack(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that their names clash with nothing."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(None).cast("int")).alias("rest"))


def unpack(packed: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that ``pack`` was given."""
    return packed.select(*[F.col(c) if c in ("doc_id", "text") else F.col("rest").getField(c).alias(c) for c in columns])


def add_columns(df: DataFrame, make: Callable[[list[str | None]], dict], added: str) -> DataFrame:
    """``df`` with the columns ``added`` that ``make`` derives from ``text``, a slice of rows at a time."""
    prepare_workers(df.sparkSession)
    new = StructType.fromDDL(added)
    schema = to_arrow_schema(StructType(df.schema.fields + new.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out = make(part.column("text").to_pylist())
                arrays = [pa.array(out[n], schema.field(n).type) for n in new.names]
                yield pa.RecordBatch.from_arrays(part.columns + arrays, names=schema.names)

    return df.mapInArrow(run, StructType(df.schema.fields + new.fields))


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit code per word, the same in every process."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)


def sequence_codes(codes: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A 64-bit code for each run of ``length`` consecutive ``codes``; ``factor`` is an odd multiplier."""
    out = np.zeros(max(0, len(codes) - length + 1), np.uint64)
    for i in range(length if len(out) else 0):
        out = out * np.uint64(factor) + codes[i : i + len(out)]
    return out ^ (out >> np.uint64(32))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has long columns ``a`` and ``b``.  Returns ``node``, ``root`` for
    every node with a link to another.  Alternates the large-star and small-star
    steps, which hang all neighbours of a node on its smallest one; the number of
    steps grows with the logarithm of the longest chain.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs, before = staged(pairs, "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long")), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = staged(small.union(lowest.select("u", "low")).distinct(), "links")
