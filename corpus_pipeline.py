"""From raw documents to subword ids: the corpus operators as one pipeline.

Each stage reads what its predecessor kept.  All but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import decontaminate, language, passages, simhash, subwords
from churnwise.llm.common import pack, read, unpack
from churnwise.session import remove_folder, scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and those without letters.

    A missing ``lang`` is filled with the predicted one.
    """
    net, languages = language.fit(docs.where(~language.held_out()))
    if net is None:  # no labels to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(pack(docs), net, languages)
    lang = F.coalesce(F.col("rest").getField("lang"), "lang_pred")
    filled = found.where(F.col("lang_pred") != language.UNKNOWN).withColumn("rest", F.col("rest").withField("lang", lang))
    return unpack(filled, docs.columns)


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred earlier; drop documents of which nothing remains."""
    cut = passages.cut_repeats(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages; null and empty texts hold none."""
    marked = decontaminate.mark_contaminated(pack(docs), read(spark, sf_dir, "benchmark"))
    return unpack(marked.where("not contaminated"), docs.columns)


def subword_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled segmentations of every remaining document; a null or empty text has one without pieces."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subwords.sample_segmentations(docs, vocabulary)


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_per_group),
    ("substring dedup", new_passages),
    ("benchmark decontamination", without_benchmarks),
    ("SentencePiece encoding", subword_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet and read by the next.

    A stage's table is removed once the next one is written.
    """
    docs, before = read(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-").lower())
        kept = stage(spark, docs, sf_dir)
        kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
        if before:
            remove_folder(spark, before)
        before = path
    return docs
