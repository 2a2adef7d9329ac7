"""URL filter: rules on host and path, and character language models where no rule fits.

Two variable-order Markov models over the characters of a URL are counted on all URLs
that the rules accept and reject.  A character's probability mixes its counts after
the last 5, 4, ... 0 characters; long contexts weigh more the more often they were
seen.  It depends on these six characters alone, so it is worked out once for each
distinct run of six, in a table that grows with the URLs, and joined to them.  A URL without a rule is judged by the difference of its two log-likelihoods per
character, against a threshold calibrated on a fifth of the URLs with rules, which the
models didn't see.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.common import read, staged

#: Verdict by host and start of path; a rule also holds for subdomains, and the longest one wins.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
ORDERS = 6
#: Bytes before and after each URL; no UTF-8 text has them.
START, END = "FF" * (ORDERS - 1), "FE"
#: Weight of the shorter context, in observations.
PRIOR = 2.0
#: Scores are calibrated to a hundredth.
STEP = 100
#: Log-probabilities are added up as whole multiples of 1 / UNIT, so that the order of rows doesn't matter.
UNIT = 1 << 32
HELD_OUT = 5


def parse_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``pages`` (with ``url``) plus ``host``, ``path`` and ``rule``; empty and null where there is none."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract("url", pattern, 1), ascii_uppercase, ascii_lowercase)
    parsed = pages.withColumn("host", F.coalesce(host, F.lit(""))).withColumn("path", F.coalesce(F.regexp_extract("url", pattern, 2), F.lit("")))
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = (F.col("host") == domain) | F.col("host").endswith("." + domain)
        found = F.when(fits & F.col("path").startswith(slash + start), F.lit(rule)).otherwise(found)
    return parsed.withColumn("rule", found)


def url_grams(urls: DataFrame) -> DataFrame:
    """A row for each character of ``url`` and its end, with ``gram``: the byte and its five predecessors."""
    url = F.coalesce(F.col("url"), F.lit("")).cast("binary")
    padded = urls.withColumn("padded", F.concat(F.expr(f"X'{START}'"), url, F.expr(f"X'{END}'")))
    places = padded.withColumn("place", F.explode(F.sequence(F.lit(1), F.octet_length("padded") - (ORDERS - 1))))
    return places.withColumn("gram", F.substring("padded", F.col("place"), F.lit(ORDERS))).drop("padded", "place", "url")


def gram_gains(counts: DataFrame) -> DataFrame:
    """``gram, gain`` for each row of ``counts`` (``gram, accepted, rejected``, each gram once).

    ``gain`` is how much likelier the last byte is among accepted URLs than among rejected
    ones, as a difference of logarithms in units of 1 / UNIT.  A shorter gram's count is the
    sum over the long ones that end with it, and no join or window has more than 256 rows a key.
    """
    classes, shorter = ("accepted", "rejected"), None
    for order in range(ORDERS):
        ending = F.substring("gram", ORDERS - order, order + 1)
        level = counts.groupBy(ending.alias("gram")).agg(*[F.sum(c).alias(c) for c in classes])
        context = Window.partitionBy(F.substring("gram", 1, order))
        level = level.select("gram", F.substring("gram", 2, order).alias("tail"), *classes, *[F.sum(c).over(context).alias(f"{c}_all") for c in classes])
        if shorter is None:
            level = level.withColumns({f"{c}_before": F.lit(1 / 256) for c in classes})
        else:
            level = level.join(shorter, "tail")
        mixed = [((F.col(c) + PRIOR * F.col(f"{c}_before")) / (F.col(f"{c}_all") + PRIOR)).alias(f"{c}_before") for c in classes]
        shorter = level.select(F.col("gram").alias("tail"), *mixed)
    gain = F.log("accepted_before") - F.log("rejected_before")
    return shorter.select(F.col("tail").alias("gram"), F.round(gain * UNIT).cast("long").alias("gain"))


def choose_threshold(table: list[tuple[bool, int, int]]) -> float:
    """The score from which a URL is accepted, for ``table``: accepted by rule, score in steps, number of URLs.

    The one with the fewest errors, each kind taken as a share of its class; without
    URLs of both classes nothing is rejected.
    """
    totals = {a: sum(n for x, _, n in table if x == a) for a in (False, True)}
    if not all(totals.values()):
        return float("-inf")
    errors = best = 1.0  # a threshold below all scores accepts every rejected URL
    steps = sorted({s for _, s, _ in table})
    threshold = steps[0]
    for step in steps:
        errors += sum(n / totals[a] * (1 if a else -1) for a, s, n in table if s == step)
        if errors < best:
            best, threshold = errors, step + 1
    return (threshold - 0.5) / STEP


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id, url, host, path, rule, score, verdict`` for every row of ``pages`` (``page_id``, ``url``).

    ``verdict`` is that of the longest rule that fits, else the models'.  A null URL, or
    one without ``://``, has an empty host and path and is judged by the models; repeated
    rows are judged alike.
    """
    parsed = parse_urls(pages.select(F.col("page_id").cast("long"), "url"), rules)
    urls = staged(parsed.withColumn("row", F.monotonically_increasing_id()), "parsed-urls")
    accepted = F.col("rule").isin([r for r, v in rules.items() if v == "allow"])
    held_out = F.pmod(F.crc32("url"), F.lit(HELD_OUT)) == 0
    ruled = F.col("rule").isNotNull()
    counted = url_grams(urls.select("url", (ruled & ~held_out & accepted).alias("a"), (ruled & ~held_out & ~accepted).alias("r")))
    counts = staged(counted.groupBy("gram").agg(F.count_if("a").alias("accepted"), F.count_if("r").alias("rejected")), "url-grams")
    gains = staged(gram_gains(counts), "url-gram-gains")
    scores = url_grams(urls.select("url", "row")).join(gains, "gram").groupBy("row").agg((F.sum("gain") / F.count("*") / UNIT).alias("score"))
    scored = staged(urls.join(scores, "row").drop("row"), "scored-urls")
    step = F.round(F.col("score") * STEP).cast("int")
    steps = scored.where(ruled & held_out).groupBy(accepted.alias("accepted"), step.alias("step")).count()
    threshold = choose_threshold([tuple(r) for r in steps.collect()])
    likely = F.when(step > threshold * STEP, "allow").otherwise("block")
    return scored.withColumn("verdict", F.when(ruled, F.when(accepted, "allow").otherwise("block")).otherwise(likely))


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return filter_urls(read(spark, tables_dir, "pages")).select("page_id", "host", "path", "rule", "verdict", "score")
