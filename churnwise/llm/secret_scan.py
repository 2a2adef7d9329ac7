"""Secrets in every version of every text, with a ledger of what has been scanned.

Texts are addressed by their SHA-256, so copies and unchanged versions are one blob.  The
ledger records which blobs were scanned with which version of each rule.  A scan reads
only the blobs with a rule version they haven't seen, adds what it finds to the ledger,
and joins all findings back to every place that holds the blob.  All of it is built-in
expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.common import read, staged
from churnwise.session import path_exists, scratch_path


class Rule(NamedTuple):
    """A kind of secret: ``pattern`` finds candidates, ``group`` of which must have ``min_length`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    min_length: int

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


#: In this order, kinds that start at the same place are listed.  Raise a rule's version when it changes.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 64),
    Rule("url_login", 1, r"://[^\s/:@]+:([^\s/:@]+)@", 1, 1),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 32),
)
#: Kinds that the report counts; the others only add spans.
BASE = ("assign", "access", "hex")
LEDGER = "blob binary, rules array<string>, spans array<struct<start: int, rule: string, end: int>>"
CANDIDATES = "array<struct<rule: string, gap: int, width: int, held: int>>"
#: Places that hold one blob are spread over so many keys when findings are joined to them.
SALTS = 16


def _candidates(rule: Rule) -> Column:
    """The matches of ``rule`` in ``text``, in order: characters since the last one, in it, and in its group."""
    matches = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    gaps = F.split("text", rule.pattern, -1)  # one more than matches
    found = F.zip_with(
        gaps,
        matches,
        lambda gap, match: F.struct(
            F.lit(rule.label).alias("rule"),
            F.length(gap).alias("gap"),
            F.length(match).alias("width"),
            F.length(F.regexp_extract(match, rule.pattern, rule.group)).alias("held"),
        ),
    )
    wanted = F.array_contains("missing", rule.label) & F.col("text").rlike(rule.pattern)
    return F.when(wanted, found.cast(CANDIDATES)).otherwise(F.array().cast(CANDIDATES))


def _spans(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``blob`` and ``spans`` for each of ``texts`` (``blob``, ``text``, ``missing``) with secrets."""
    found = texts.select("blob", F.posexplode(F.concat(*map(_candidates, rules))).alias("place", "found")).select("blob", "place", "found.*")
    so_far = Window.partitionBy("blob", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    ends = found.withColumn("end", F.sum(F.col("gap") + F.coalesce("width", F.lit(0))).over(so_far).cast("int"))
    shortest = F.create_map(*[F.lit(x) for rule in rules for x in (rule.label, rule.min_length)])
    spans = ends.where(F.col("held") >= shortest[F.col("rule")]).withColumn("start", F.col("end") - F.col("width"))
    return spans.groupBy("blob").agg(F.collect_set(F.struct("start", "rule", "end")).alias("spans"))


def scan_secrets(versions: DataFrame, keys: list[str], ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``keys``, ``blob`` and ``spans`` (``start``, ``kind``, ``end``) of every row of ``versions`` (``keys``, ``text``).

    ``keys`` say where a text is, such as a path and a commit.  ``ledger`` is the folder of
    the ledger, made by the first scan; later ones read only what is new in the texts or in
    ``rules``.  Positions count characters from 0, ``end`` is the first one after the secret.
    A null text is an empty one; repeated rows and equal keys get the findings of their text.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = versions.select(F.struct(*keys).alias("key"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))
    places = staged(texts.select("key", "blob"), "blob-places")
    labels = F.array(*[F.lit(rule.label) for rule in rules])
    unseen = places.groupBy("blob").agg(F.min("key").alias("key"))
    if path_exists(spark, ledger):
        seen = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        unseen = unseen.join(seen, "blob", "left").select("blob", "key", F.array_except(labels, F.coalesce("seen", F.array().cast("array<string>"))).alias("missing"))
        unseen = unseen.where(F.size("missing") > 0)
    else:
        unseen = unseen.withColumn("missing", labels)
    unseen = staged(unseen, "unseen-blobs")
    spans = _spans(texts.join(unseen, ["key", "blob"]), rules)
    none = F.array().cast("array<struct<start: int, rule: string, end: int>>")
    unseen.join(spans, "blob", "left").select("blob", F.col("missing").alias("rules"), F.coalesce("spans", none).alias("spans")).write.mode("append").parquet(ledger)

    order = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.label, i)])
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.size("spans") > 0).select("blob", F.inline("spans")).where(F.col("rule").isin([rule.label for rule in rules]))
    known = known.groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("start", order[F.col("rule")].alias("order"), "end"))).alias("spans"))
    known = known.withColumn("spans", F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.get(kinds, s["order"]).alias("kind"), s["end"].alias("end"))))
    known = staged(known.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), "secrets")
    found = places.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(SALTS)).cast("int")).join(known, ["blob", "salt"], "left")
    empty = F.array().cast("array<struct<start: int, kind: string, end: int>>")
    return found.select("key.*", "blob", F.coalesce("spans", empty).alias("spans"))


def secret_report(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document by kind, with a ledger of its own unless one is named."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, ["doc_id"], ledger or scratch_path(spark, "secret-ledger"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*BASE)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
