"""Removal of passages that occurred earlier in the corpus, found through difference-cover anchors.

A passage is repeated when 20 consecutive words also start at an earlier place.
Hashing every 20-word window of the corpus would shuffle a row per word.  Instead
only 8-word anchors are hashed, and only at word positions whose remainder modulo
13 lies in the difference cover {0, 1, 3, 9}.  Every difference modulo 13 is a
difference of two cover elements, so two equal windows, wherever they start, have an
offset below 13 at which both hold an anchor: the same one.  Windows around anchors
that occur twice are then compared as a whole.

Very common passages are combined inside each slice of documents before anything is
shuffled, so that no task gathers all their occurrences.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.common import map_rows, pack, read, sequence_codes, staged, unpack, word_codes
from churnwise.session import ship_package

WINDOW_WORDS = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1
#: Odd multipliers of the two window hashes, of 64 and 32 bits.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Documents whose common passages are combined before the shuffle.
COMBINED_ROWS = 2000
#: Stands for a null id, which comes last.
LAST = 2**63 - 1
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _codes(text: str | None) -> np.ndarray:
    return word_codes((text or "").encode().split())


def _flat(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, kind)


def _anchors(rows: dict[str, list]) -> dict:
    """Anchors of a slice of documents: ``code`` and where it is; if it is already known to be repeated, ``~place``."""
    codes, row, place = [], [], []
    for key, text, copy in zip(rows["row"], rows["text"], rows["copy"]):
        words = np.empty(0, np.uint64) if copy else _codes(text)
        if len(words) >= WINDOW_WORDS:
            at = np.arange(len(words) - ANCHOR_WORDS + 1)
            at = at[np.isin(at % PERIOD, COVER)]
            codes.append(sequence_codes(words, ANCHOR_WORDS, FACTORS[0])[at])
            row.append(np.full(len(at), key, np.int64))
            place.append(at)
    codes, row, place = _flat(codes, np.uint64), _flat(row, np.int64), _flat(place, np.int64)
    _, first, group, count = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[group] > 1)
    # One occurrence stands for the slice; the repeated ones only need to reach their own document.
    spread = row[again].view(np.uint64) + place[again].astype(np.uint64) * np.uint64(FACTORS[1])
    both = np.concatenate([first, again])
    by = np.argsort(both, kind="stable")  # neighbours share their document, which packs well
    return {
        "row": row[both][by],
        "place": np.concatenate([place[first], ~place[again]])[by],
        "code": np.concatenate([codes[first], spread]).view(np.int64)[by],
    }


def _windows(rows: dict[str, list]) -> dict:
    """Whole windows that hold a repeated anchor; if an earlier equal one is already known, with ``~place``."""
    parts = []
    for key, order, text, places in zip(rows["row"], rows["doc_id"], rows["text"], rows["places"]):
        if not places:
            continue
        words = _codes(text)
        held = np.zeros(len(words) + 1, bool)
        starts = (np.array(places)[:, None] - np.arange(PERIOD)).ravel()
        held[starts[(starts >= 0) & (starts <= len(words) - WINDOW_WORDS)]] = True
        at = np.flatnonzero(held)
        a, b = (sequence_codes(words, WINDOW_WORDS, f)[at].view(np.int64) for f in FACTORS)
        parts.append(np.stack([a, b >> 32, np.full(len(at), LAST if order is None else order), np.full(len(at), key), at]))
    a, b, order, row, place = np.concatenate(parts, axis=1) if parts else np.empty((5, 0), np.int64)
    by = np.lexsort((place, row, order, b, a))
    a, b, order, row, place = a[by], b[by], order[by], row[by], place[by]
    new = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][: len(a)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(a) else by
    known = (order != order[first]) | (row != row[first]) | (place != place[first])
    out = {"position": order, "row": row, "place": np.where(known, ~place, place), "a": np.where(known, row, a), "b": np.where(known, place, b).astype(np.int32)}
    return {name: column[np.argsort(by)] for name, column in out.items()}


def find_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, others) with ``copy`` and ``starts``.

    ``copy``: the whole text equals that of an earlier document.  ``starts``: word
    positions at which 20 words start that also start earlier (smaller ``doc_id``, or
    the same document and an earlier start); null if there are none or ``copy`` is set.
    Documents with equal ids are ordered by a hash of their text; null ids come last.
    Rows repeated as a whole count as one document.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    base = docs.select(
        F.xxhash64("doc_id", "text").alias("row"),
        "doc_id",
        "text",
        F.struct(*others).alias("others") if others else F.lit(None).cast("int").alias("others"),
    )
    same = [F.xxhash64("text").alias("hash"), F.crc32("text").alias("crc"), F.octet_length("text").alias("bytes")]
    narrow = base.select("row", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("position"), *same)
    firsts = narrow.groupBy("hash", "crc", "bytes").agg(F.min(F.struct("position", "row")).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = narrow.join(firsts, ["hash", "crc", "bytes"]).where("row <> first.row").select("row").distinct().withColumn("copy", F.lit(True))
    copies = staged(copies, "copies")
    # The three joins below read the same shuffled texts; hashing the small side spares sorting them.
    marked = base.join(copies.hint("shuffle_hash"), "row", "left").withColumn("copy", F.coalesce("copy", F.lit(False)))
    anchors = map_rows(marked, _anchors, "row long, place int, code long", COMBINED_ROWS)
    place = F.when(F.col("place") < 0, F.bitwise_not("place")).otherwise(F.col("place"))
    shared = anchors.withColumn("n", F.count("*").over(Window.partitionBy("code"))).where("place < 0 or n > 1")
    places = shared.groupBy("row").agg(F.collect_set(place).alias("places"))
    windows = map_rows(
        base.join(places.hint("shuffle_hash"), "row", "left"),
        _windows,
        "position long, row long, place int, a long, b int",
        COMBINED_ROWS,
    )
    order = F.rank().over(Window.partitionBy("a", "b").orderBy("position", "row", "place"))
    starts = windows.withColumn("order", order).where("place < 0 or order > 1").groupBy("row").agg(F.collect_set(place).alias("starts"))
    found = copies.join(starts, "row", "full")
    out = base.join(found.hint("shuffle_hash"), "row", "left").withColumn("copy", F.coalesce("copy", F.lit(False)))
    return out.select("doc_id", "text", *[F.col(f"others.`{c}`").alias(c) for c in others], "copy", "starts")


def _removed(n_words: int, copy: bool, starts: list[int] | None) -> np.ndarray:
    """For each word, whether a repeated window covers it."""
    if copy:
        return np.full(n_words, n_words >= WINDOW_WORDS)
    step = np.zeros(n_words + 1, np.int64)
    if starts:
        np.add.at(step, starts, 1)
        np.add.at(step, np.array(starts) + WINDOW_WORDS, -1)
    return np.cumsum(step[:-1]) > 0


def _digest(rows: dict[str, list]) -> dict:
    out = {"doc_id": rows["doc_id"], "n_words": [], "n_removed": [], "kept_sha256": []}
    for text, copy, starts in zip(rows["text"], rows["copy"], rows["starts"]):
        words = (text or "").encode().split()
        gone = _removed(len(words), copy, starts)
        if gone.any():
            kept = [w for w, g in zip(words, gone.tolist()) if not g]
        else:
            kept = words
        out["n_words"].append(len(words))
        out["n_removed"].append(len(words) - len(kept))
        out["kept_sha256"].append(hashlib.sha256(b" ".join(kept)).hexdigest())
    return out


def _cut(text: str | None, copy: bool, starts: list[int] | None) -> str | None:
    if text is None or not (copy or starts):
        return text
    data = text.encode()
    spans = [m.span() for m in WORD.finditer(data)]
    gone = _removed(len(spans), copy, starts)
    ends = [s for s, _ in spans[1:]] + [len(data)]
    kept = [data[: spans[0][0]]] + [data[s:e] for (s, _), e, g in zip(spans, ends, gone.tolist()) if not g] if spans else [data]
    return b"".join(kept).decode()


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; rows, other columns and the remaining layout stay.

    A null text stays null.  A text of which nothing remains becomes empty.
    """
    ship_package(docs.sparkSession)
    found = find_repeats(pack(docs))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(n).to_pylist() for n in ("text", "copy", "starts")))
            text = batch.schema.get_field_index("text")
            field = batch.schema.field(text)
            yield batch.set_column(text, field, pa.array([_cut(*r) for r in rows], field.type)).select(["doc_id", "text", "rest"])

    return unpack(found.mapInArrow(cut, found.select("doc_id", "text", "rest").schema), docs.columns)


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat earlier passages, and a digest of those that stay."""
    found = find_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return map_rows(found, _digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
