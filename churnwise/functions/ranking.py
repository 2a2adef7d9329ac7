"""Exact global positions and running totals without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task.
These helpers instead range-partition the rows by the sort key (``orderBy``),
count or total each partition, turn the per-partition totals (one small row per
partition) into offsets, and finish each partition locally:

* ``global_position`` stays on the JVM: ``monotonically_increasing_id`` holds
  the partition number and the position inside it after the sort.
* ``running_totals`` runs a vectorised cumulative sum per partition with
  ``mapInPandas`` on the already sorted partitions, so there is no extra shuffle.

The sorted frame is checkpointed to the shared folder first, so both passes see
exactly the same partitions even if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def _sorted_with_ids(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    ordered = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    return cut_lineage(ordered)


def global_position(
    df: DataFrame, order_cols: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order_cols``.

    The order should be total (end it with a key) so positions are reproducible.
    """
    ordered = _sorted_with_ids(df, order_cols)
    pid = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is small by construction.
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_off"),
    )
    joined = ordered.join(F.broadcast(offsets), pid == F.col("_pid"))
    position = F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1
    return joined.withColumn(name, position).drop("_mid", "_pid", "_off")


def running_totals(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    value_cols: Sequence[str],
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``prefix + c``: the inclusive running sum of each numeric ``c`` in ``order_cols`` order.

    Value columns must be integral or floating; the result columns are bigint for
    integral inputs and double otherwise.
    """
    # The sorted rows carry their partition's number, so a later coalesce or union can't mix up the offsets.
    ordered = _sorted_with_ids(df, order_cols).withColumn("_pid", F.shiftright("_mid", 33)).drop("_mid")
    part = ordered.groupBy("_pid").agg(
        *[F.sum(c).alias(c) for c in value_cols]
    )
    # Bounded by the number of partitions, not by the data.
    totals = {r["_pid"]: [r[c] or 0 for c in value_cols] for r in part.collect()}
    offsets: dict[int, list] = {}
    acc = [0] * len(value_cols)
    for pid in sorted(totals):
        offsets[pid] = list(acc)
        acc = [a + t for a, t in zip(acc, totals[pid])]

    fields = [f for f in ordered.schema.fields if f.name != "_pid"]
    out_fields = []
    for c in value_cols:
        dtype = ordered.schema[c].dataType
        integral = isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
        out_fields.append(T.StructField(prefix + c, T.LongType() if integral else T.DoubleType()))
    schema = T.StructType(fields + out_fields)
    names = list(value_cols)
    kinds = [f.dataType for f in out_fields]

    def _cumulate(batches):
        current, base = None, []
        for batch in batches:
            for pid, rows in batch.groupby("_pid", sort=False):
                if pid != current:
                    current, base = pid, list(offsets[pid])
                pdf = rows.drop(columns="_pid")
                for i, c in enumerate(names):
                    vals = pdf[c].fillna(0)
                    if isinstance(kinds[i], T.LongType):
                        cum = vals.astype("int64").cumsum() + int(base[i])
                    else:
                        cum = vals.astype("float64").cumsum() + float(base[i])
                    pdf[prefix + c] = cum
                    base[i] = cum.iloc[-1]
                yield pdf

    return ordered.mapInPandas(_cumulate, schema)
