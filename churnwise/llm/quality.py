"""Quality rules whose cutoffs are chosen so that they rarely reject good documents.

Plain measures (symbols, repeated lines, repeated word windows, word length) become
rules once they have a cutoff.  Cutoffs are chosen per language on labelled documents:
starting from the most lenient one, a rule is tightened as long as an exact binomial
bound shows that it rejects at most a given share of good documents.  The error
probability is divided by the number of rules and languages (Bonferroni); the cutoffs
of one rule are tested in a fixed order, which needs no further correction.  A rule
that can't be shown to be safe is not applied.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import map_rows, read, sequence_codes, staged, word_codes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Greatest share of good documents that all rules together may reject, and the chance of missing that.
FALSE_REJECTS = 0.02
ERROR_CHANCE = 0.05
SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
#: Rules, as shares; a document is rejected if its share is above the cutoff.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "try_divide(word_chars, 50 * n_words)",
}
#: Cutoffs tried, in this order: 0.99, 0.98, ... 0.00.
STEPS = 100
COUNTS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, stratum string"


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows of ``window`` words that occur at least twice in the text."""
    codes = sequence_codes(word_codes(words), window, 0x9E3779B97F4A7C15)
    _, group, count = np.unique(codes, return_inverse=True, return_counts=True)
    step = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(count[group] > 1)
    step[starts] += 1
    step[starts + window] -= 1
    return int((np.cumsum(step) > 0).sum())


def _count(rows: dict[str, list]) -> dict:
    out = {name.split()[0]: [] for name in COUNTS.split(", ")}
    out["doc_id"], out["stratum"] = rows["doc_id"], rows["stratum"]
    for text in rows["text"]:
        text = text or ""
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.strip(SPACE)]
        out["n_words"].append(len(words))
        out["word_chars"].append(len(text) - sum(map(text.count, SPACE)))
        out["n_symbols"].append(sum(map(text.count, SYMBOLS)))
        out["n_lines"].append(len(lines))
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
        out["n_repeat_words"].append(repeated_words(words))
    return out


def at_most(rejected: int, total: int, share: float, chance: float) -> bool:
    """Whether ``rejected`` of ``total`` shows, but for ``chance``, that the true share is at most ``share``.

    Exact: the chance of so few rejections, were the share just that, is at most ``chance``.
    """
    if total == 0 or rejected >= total * share:
        return False
    k = np.arange(rejected + 1)
    log = np.array([math.lgamma(total + 1) - math.lgamma(i + 1) - math.lgamma(total - i + 1) for i in k.tolist()])
    return float(np.exp(log + k * math.log(share) + (total - k) * math.log1p(-share)).sum()) <= chance


def choose_cutoffs(good: Iterable[tuple[str, str, int, int]], false_rejects: float = FALSE_REJECTS, error_chance: float = ERROR_CHANCE) -> dict[tuple[str, str], int]:
    """Cutoff (in steps) by stratum and rule, for ``good``: stratum, rule, step and number of good documents at that step."""
    tables: dict[tuple[str, str], np.ndarray] = {}
    for stratum, rule, step, n in good:
        tables.setdefault((stratum, rule), np.zeros(STEPS + 1, np.int64))[step] += n
    chance, share, chosen = error_chance / max(1, len(tables)), false_rejects / len(RULES), {}
    for key, counts in tables.items():
        reached = counts[::-1].cumsum()[::-1]
        for cutoff in range(STEPS - 1, -1, -1):
            if not at_most(int(reached[cutoff + 1]), int(reached[0]), share, chance):
                break
            chosen[key] = cutoff
    return chosen


def score_quality(docs: DataFrame, labels: DataFrame, false_rejects: float = FALSE_REJECTS, error_chance: float = ERROR_CHANCE) -> DataFrame:
    """Counts, ``base_failed``, ``failed_rules`` and ``kept`` of every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  Null texts have no words, and so
    fail; documents of null language form a stratum of their own.  Labels without a
    document, null labels and repeated ones don't count.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("lang", F.lit("")).alias("stratum"))
    counts = staged(map_rows(keyed, _count, COUNTS), "quality-counts")
    step = "struct('{0}' as rule, cast(least({1}, ceil({1} * coalesce({2}, 0))) as int) as step)"
    counts = counts.withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"))
    counts = counts.withColumn("steps", F.array(*[F.expr(step.format(rule, STEPS, share)) for rule, share in RULES.items()]))
    good = labels.where("quality = 1").select("doc_id").distinct()
    held = counts.where("not base_failed").join(good, "doc_id").select("stratum", F.inline("steps"))
    table = held.groupBy("stratum", "rule", "step").count().collect()  # languages x rules x steps
    cutoffs = choose_cutoffs([tuple(r) for r in table], false_rejects, error_chance)
    allowed = F.create_map(*[F.lit(x) for (stratum, rule), cutoff in cutoffs.items() for x in (f"{rule} {stratum}", cutoff)])
    failed = F.filter("steps", lambda s: s["step"] > F.try_element_at(allowed, F.concat_ws(" ", s["rule"], "stratum"))) if cutoffs else F.array()
    return counts.withColumn("failed_rules", F.transform(failed, lambda s: s["rule"]) if cutoffs else F.array().cast("array<string>")).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    scored = score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
