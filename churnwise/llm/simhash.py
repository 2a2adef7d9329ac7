"""Near-duplicate documents by SimHash fingerprints, with pigeonring filtering of candidate pairs.

A fingerprint has 64 bits, cut into ``max_bits + 1`` segments that form a ring.
If two fingerprints differ in at most ``max_bits`` bits, some segment starts a
chain along the ring whose cumulative differences never exceed the proportional
budget: with 3 bits and 4 segments at most 0, 1, 2 and 3 bits after 1, 2, 3 and 4
segments.  So the first segment is equal, and of the second at least one half is:
these bits are the join key.  The rest of the chain is checked on each candidate
before the full Hamming distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import connected_components, map_rows, pack, read, staged, unpack

SHINGLE_WORDS = 3
MAX_BITS = 3
#: From this size on, a bucket is linked through shared neighbour points instead of pairs.
LARGE_BUCKET = 2000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ones, total = np.zeros(64, np.int64), max(1, len(words) - shingle_words + 1)
    for start in range(0, total, 50_000):
        part = words[start : start + 50_000 + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if total > 1 else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fp`` (signed long) of every row of ``docs`` (``doc_id``, ``text``)."""
    return map_rows(
        docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"),
        lambda rows: rows | {"fp": [fingerprint(t, shingle_words) for t in rows["text"]]},
        "doc_id long, text_hash long, fp long",
    )


def _mask(low: int, high: int) -> int:
    return ((1 << high) - 1) ^ ((1 << low) - 1)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _differing(mask: int) -> Column:
    return F.bit_count(F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(F.lit(_signed(mask))))


def near_links(points: DataFrame, max_bits: int = MAX_BITS, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fp`` of ``points`` at ``max_bits`` (1 to 7) or fewer bits.

    Every pair at that distance is returned, but for buckets of ``large_bucket``
    fingerprints or more: there, enough true links are returned to connect the same ones.
    """
    m = max_bits + 1
    edges = [64 * i // m for i in range(m + 1)]
    segments = [_mask(edges[i], edges[i + 1]) for i in range(m)]
    keys, chains = [], []
    for i in range(m):
        low, high = edges[(i + 1) % m], edges[(i + 1) % m + 1]
        middle, chain, fits = (low + high) // 2, 0, F.lit(True)
        for length in range(1, m + 1):
            chain |= segments[(i + length - 1) % m]
            fits &= _differing(chain) <= length * max_bits // m
        chains += [fits, fits]
        keys += [segments[i] | _mask(low, middle), segments[i] | _mask(middle, high)]
    keyed = points.select("fp").distinct().select(
        "fp",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("kind"), F.col("fp").bitwiseAND(F.lit(_signed(x))).alias("bits")) for k, x in enumerate(keys)])
        ).alias("key"),
    ).select("fp", "key.kind", "key.bits")
    keyed = staged(keyed, "fingerprint-keys")
    sizes = keyed.groupBy("kind", "bits").count()
    shared = sizes.where((F.col("count") > 1) & (F.col("count") < large_bucket)).select("kind", "bits")
    members = staged(keyed.join(shared, ["kind", "bits"]), "fingerprint-buckets")
    pairs = members.withColumnRenamed("fp", "a").join(members.withColumnRenamed("fp", "b"), ["kind", "bits"]).where("a < b")
    in_chain = F.lit(False)
    for kind, fits in enumerate(chains):
        in_chain |= (F.col("kind") == kind) & fits
    links = pairs.where(in_chain & (_differing(_mask(0, 64)) <= max_bits)).select("a", "b").distinct()
    large = staged(sizes.where(F.col("count") >= large_bucket).select("kind", "bits"), "large-buckets")
    return links if large.isEmpty() else links.union(_links_by_points(keyed.join(large, ["kind", "bits"]), keys, max_bits))


def _links_by_points(members: DataFrame, keys: list[int], max_bits: int) -> DataFrame:
    """Link the members of large buckets without comparing all pairs.

    Every point near a member (half the distance, rounded down) gathers the members
    within the other half; all of them are hung on one of its near members.  Two
    fingerprints at distance ``max_bits`` share such a point on the way between them.
    Rows grow with the number of members, not with its square.
    """
    near = max_bits // 2
    flips = []
    for kind, key in enumerate(keys):
        free = [1 << b for b in range(64) if not key >> b & 1]
        flips += [(kind, _signed(sum(c)), n <= near) for n in range(max_bits - near + 1) for c in combinations(free, n)]
    flips = members.sparkSession.createDataFrame(flips, "kind int, flip long, near boolean")
    around = members.join(F.broadcast(flips), "kind").select(
        "kind", "bits", F.col("fp").bitwiseXOR(F.col("flip")).alias("point"), "fp", "near"
    )
    point = ["kind", "bits", "point"]
    hubs = around.where("near").groupBy(*point).agg(F.min("fp").alias("a"))
    return around.join(hubs, point).where("a <> fp").select("a", F.col("fp").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, large_bucket: int = LARGE_BUCKET
) -> DataFrame:
    """Each row's ``doc_id, text_hash, fp, component_id`` (smallest reachable ``doc_id``) and ``first``.

    ``first`` marks the one document of a component that has its id; documents with equal
    ids are told apart by the hash of their text, and null ids come last.  Words are
    separated by ASCII white space, compared with A-Z in lower case.  A null or empty text
    has fingerprint 0 and links like any other.  Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    points = staged(prints.groupBy("fp").agg(F.min(order).alias("lowest")), "fingerprint-points")
    roots = connected_components(near_links(points, max_bits, large_bucket)).withColumnRenamed("node", "fp")
    rooted = points.join(roots, "fp", "left").select("fp", "lowest", F.coalesce("root", "fp").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("lowest").alias("lowest"))
    groups = staged(rooted.drop("lowest").join(lowest, "root").select("fp", "lowest"), "fingerprint-groups")
    return prints.join(groups, "fp").select(
        "doc_id", "text_hash", "fp", F.col("lowest.doc_id").alias("component_id"), (order == F.col("lowest")).alias("first")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the first document of each near-duplicate component only; rows repeated as a whole count once."""
    first = near_duplicate_groups(docs, shingle_words, max_bits).where("first").select(F.coalesce("doc_id", F.lit(-1)).alias("id"), "text_hash").distinct()
    packed = pack(docs).withColumns({"id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "text_hash": F.xxhash64("text")})
    return unpack(packed.join(staged(first, "first-documents"), ["id", "text_hash"]).dropDuplicates(["id", "text_hash"]), docs.columns)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_groups(read(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
