"""Benchmark passages in training documents, found by winnowing.

Every window of 10 words keeps the smallest hash of its 6-word runs as fingerprint.
Documents and benchmark items that share a window share its fingerprint, whatever
surrounds it, so a join of the few distinct fingerprints finds every candidate.  In
the candidates, hits are extended to the windows around them, which are compared
word by word.  All of it is built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read, staged

WINDOW_WORDS = 10
RUN_WORDS = 6
#: A word: digits, letters and everything beyond ASCII; A-Z are in lower case by then.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(WORD), F.lit(0))


def _run(length: int) -> int:
    return min(RUN_WORDS, length)


def _starts(items: Column, length: int) -> Column:
    """Starts, from 1, of all runs of ``length`` elements."""
    return F.when(F.size(items) >= length, F.sequence(F.lit(1), F.size(items) - (length - 1))).otherwise(F.array().cast("array<int>"))


def _slide(name: str, length: int, make: Callable[[Column], Column]) -> Column:
    """``make`` of each ``length`` consecutive elements of the array column ``name``."""
    return F.transform(_starts(F.col(name), length), lambda i: make(F.slice(name, i, length)))


def _fingerprints(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """One row per distinct fingerprint of each row of ``texts`` (``words``, others) for windows of ``lengths`` words."""
    others = [c for c in texts.columns if c != "words"]
    hashed = texts.select(*others, *[_slide("words", _run(n), F.xxhash64).alias(f"runs_{n}") for n in lengths])
    kept = [_slide(f"runs_{n}", n - _run(n) + 1, F.array_min) for n in lengths]
    return hashed.select(*others, F.explode(F.array_distinct(F.concat(*kept))).alias("fingerprint"))


def find_benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Texts of ``docs`` that hold benchmark windows: ``text_hash, text_crc, n_hit, items``.

    ``benchmark`` has ``item_id`` and ``text``; an item of fewer than 10 words, but not
    none, is one window.  ``n_hit`` counts the words inside any hit, ``items`` holds the
    distinct ids as strings.  Results are per distinct text, so copies are joined once.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = staged(items.withColumn("length", F.least(F.lit(WINDOW_WORDS), F.size("words"))), "benchmark-words")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # 10 at most
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_hash"), F.crc32("text").alias("text_crc"), "text")
    texts = texts.select("text_hash", "text_crc", _words(F.col("text")).alias("words"))
    if not lengths:
        return texts.select("text_hash", "text_crc", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items")).limit(0)
    windows = None
    prints = None
    for n in lengths:
        own = items.where(F.col("length") == n)
        cut = own.select("length", "item_id", F.explode(_slide("words", n, lambda w: F.array_join(w, " "))).alias("window"))
        windows = cut if windows is None else windows.union(cut)
        own_prints = _fingerprints(own.select("words"), [n])
        prints = own_prints if prints is None else prints.union(own_prints)
    windows = windows.groupBy("length", "window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    key = ["text_hash", "text_crc"]
    prints = staged(prints.distinct(), "benchmark-fingerprints")
    shared = _fingerprints(texts, lengths).join(prints, "fingerprint").groupBy(*key).agg(F.collect_set("fingerprint").alias("shared"))
    candidates = texts.join(staged(shared, "shared-fingerprints"), key)

    def around(n: int) -> Column:
        """Windows of ``n`` words that hold a shared run."""
        runs = F.filter(_starts(F.col("words"), _run(n)), lambda i: F.array_contains("shared", F.xxhash64(F.slice("words", i, _run(n)))))
        starts = F.transform(runs, lambda i: F.sequence(F.greatest(F.lit(1), i - (n - _run(n))), F.greatest(F.lit(1), F.least(i, F.size("words") - (n - 1)))))
        fits = F.filter(F.array_distinct(F.flatten(starts)), lambda i: i + (n - 1) <= F.size("words"))
        return F.transform(fits, lambda i: F.struct(F.lit(n).alias("length"), i.alias("start"), F.array_join(F.slice("words", i, n), " ").alias("window")))

    extended = candidates.select(*key, F.inline(F.concat(*map(around, lengths))))
    hits = extended.join(staged(windows, "benchmark-windows"), ["length", "window"])
    words = hits.select(*key, "items", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word"))
    return words.groupBy(*key).agg(
        F.size(F.collect_set("word")).cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )


def mark_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``n_hit``, ``items`` and ``contaminated``, in place of any columns of these names.

    A null or empty text has no hits.
    """
    names = ["text_hash", "text_crc", "n_hit", "items"]
    hits = staged(find_benchmark_hits(docs.select("text"), benchmark), "benchmark-hits").toDF(*[f"_{n}" for n in names])
    marked = docs.join(hits, (F.xxhash64(docs["text"]) == hits["_text_hash"]) & (F.crc32(docs["text"]) == hits["_text_crc"]), "left")
    n_hit = F.coalesce("_n_hit", F.lit(0).cast("long"))
    items = F.coalesce("_items", F.array().cast("array<string>"))
    others = [docs[c] for c in docs.columns if c not in ("n_hit", "items", "contaminated")]
    return marked.select(*others, n_hit.alias("n_hit"), items.alias("items"), (n_hit > 0).alias("contaminated"))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and benchmark hits of every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark_contaminated(docs, read(spark, tables_dir, "benchmark"))
    return marked.select(
        "doc_id",
        F.coalesce(F.regexp_count("text", F.lit(ANY_CASE_WORD)), F.lit(0)).cast("long").alias("n_words"),
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
