"""Shard assignment through a fixed set of virtual slots.

Each record is hashed into one of a few thousand slots; the slots, not the
records, are dealt to shards by their total bytes.  The slot-to-shard map is kept
as a small versioned table: a later version moves only the slots that an overloaded
or new shard calls for, so most records stay where they are.
Everything here is DataFrame operations; the only single-row step handles the map,
whose size is the number of slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.common import read, staged
from churnwise.session import path_exists, scratch_path

SLOTS = 4096
SHARDS = 24
#: Bytes that a record takes besides its text.
RECORD_BYTES = 8
#: Share by which a shard may exceed an equal part before some of its slots move.
TOLERANCE = 0.01


def _record(docs: DataFrame, slots: int) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + F.lit(RECORD_BYTES).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return rows.select("*", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int").alias("virtual_slot"))


def deal_slots(slot_bytes: DataFrame, shards: int, current: DataFrame | None = None, version: int = 1) -> DataFrame:
    """The slot-to-shard map ``version, virtual_slot, shard`` for ``slot_bytes`` (``virtual_slot``, ``bytes``).

    Slots are dealt from the largest down, each to the shard with the fewest bytes so
    far.  With ``current``, an earlier map, a shard that still exists keeps its largest
    slot, and others while they fit an equal share and TOLERANCE; only the rest moves.
    """
    held = F.lit(None).cast("int").alias("held")
    known = slot_bytes.select("virtual_slot", "bytes", held)
    if current is not None:
        share = slot_bytes.agg((F.sum("bytes") / shards).alias("share"))
        old = slot_bytes.join(current.select("virtual_slot", "shard"), "virtual_slot", "left").crossJoin(F.broadcast(share))
        filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
        old = old.withColumn("filled", filled)
        fits = (F.col("filled") == F.col("bytes")) | (F.col("filled") <= F.col("share") * (1 + TOLERANCE))
        known = old.select("virtual_slot", "bytes", F.when((F.col("shard") < shards) & fits, F.col("shard")).alias("held"))
    slots = F.array_sort(F.collect_list(F.struct(F.col("held").isNull().alias("moves"), (-F.col("bytes")).alias("less"), "virtual_slot", "held")))
    empty = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.struct(F.lit(0).cast("long").alias("bytes"), F.array().cast("array<int>").alias("slots")))

    def put(loads: Column, slot: Column) -> Column:
        sizes = F.transform(loads, lambda s: s["bytes"])
        to = F.coalesce(slot["held"], (F.array_position(sizes, F.array_min(sizes)) - 1).cast("int"))
        return F.transform(
            loads,
            lambda s, i: F.when(
                i == to,
                F.struct((s["bytes"] - slot["less"]).alias("bytes"), F.concat(s["slots"], F.array(slot["virtual_slot"])).alias("slots")),
            ).otherwise(s),
        )

    dealt = known.agg(slots.alias("slots")).select(F.posexplode(F.aggregate("slots", empty, put)).alias("shard", "load"))
    return dealt.select(F.lit(version).alias("version"), F.explode("load.slots").alias("virtual_slot"), "shard")


def latest_map(spark: SparkSession, maps: str) -> DataFrame | None:
    """The newest version of the slot map kept in the folder ``maps``; None if there is none yet."""
    if not path_exists(spark, maps):
        return None
    versions = spark.read.parquet(maps)
    return versions.where(F.col("version") == versions.agg(F.max("version")).first()[0])


def rebalance(slot_bytes: DataFrame, maps: str, shards: int = SHARDS) -> DataFrame:
    """The slot map to use for ``slot_bytes``: the newest one in ``maps``, if it still suits them.

    Otherwise an edited map is stored there as the next version.
    """
    current = latest_map(slot_bytes.sparkSession, maps)
    version = 1 if current is None else current.first()["version"] + 1
    dealt = staged(deal_slots(slot_bytes, shards, current, version), "slot-map")
    if current is not None and dealt.join(current, ["virtual_slot", "shard"], "left_anti").isEmpty():
        return current
    dealt.write.mode("append").parquet(maps)
    return dealt


def assign_shards(docs: DataFrame, maps: str, shards: int = SHARDS, slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """Shard and place of every row of ``docs`` (``doc_id``, ``text``), and the map that was used.

    ``maps`` is the folder with the versions of the slot map; a first one is made if it is missing.

    Rows: ``doc_id, size, text_crc32, virtual_slot, shard, slot``, where ``slot`` is the
    place within the shard, counted from 0 without gaps: rows are numbered within their
    virtual slot only, after the rows of the shard's earlier slots.  A null text counts as
    empty; null ids and repeated rows are placed like others.  An empty table gives no rows.
    """
    rows = staged(_record(docs, slots), "records")
    filled = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    every = docs.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    per_slot = staged(every.join(filled, "virtual_slot", "left").na.fill(0), "slot-bytes")
    # A byte more for each slot spreads the empty ones too, for records to come.
    slot_map = rebalance(per_slot.select("virtual_slot", (F.col("bytes") + 1).alias("bytes")), maps, shards)
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_slot.join(slot_map, "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    placed = rows.withColumn("place", within).join(F.broadcast(starts), "virtual_slot")  # a row per slot at most
    return placed.select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("place") - 1).alias("slot")), slot_map


def shard_plan(spark: SparkSession, tables_dir: str, maps: str | None = None) -> DataFrame:
    """Every document's shard under near-equal bytes.

    Name the folder ``maps`` to keep the slot map, so that later runs move few documents.
    """
    placed, _ = assign_shards(read(spark, tables_dir, "documents"), maps or scratch_path(spark, "slot-maps"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )
