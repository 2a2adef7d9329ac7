"""Ranked search, spelling variants and secret scans against brute force, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from churnwise.llm import common, ranked_search, secret_scan, spelling

SYLLABLES = ["ba", "do", "é", "ri", "ŝt", "LU", "x1", "n"]


def prose(seed: int, n: int) -> str:
    """Random words, made up for the test."""
    rng = random.Random(seed)
    return "".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice([" ", "  ", "-", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Short, long, equal, empty and null texts."""
    made = [prose(i, 3 + i * 7 % 90) for i in range(60)]
    made += [made[5]] * 30 + [None, "", "...", "one", prose(7, 40_000)]
    return list(enumerate(made))


def best_documents(docs, items, best):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower().decode())
    counted = [(i, Counter(split(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counted]
    total, terms, holders = sum(n > 0 for n in sizes), sum(sizes), Counter(t for _, c in counted for t in c)
    for item, text in items:
        scored = []
        for (i, c), n in zip(counted, sizes):
            m = 75 + 25 * n * total // max(1, terms)
            weights = ((t, math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1)))) for t in split(text) if t in c)
            if score := sum(w * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, w in weights):
                scored.append((-score, i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:best], 1))


def test_search_equals_scoring_every_document(spark, texts, monkeypatch):
    items = [(1, prose(100, 12)), (2, texts[5][1]), (2, texts[5][1]), (3, None), (4, "nothing like it"), (None, "One ba"), (5, prose(101, 900))]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(best_documents(texts, dict.fromkeys(items), 20), key=str)
    index = ranked_search.build_index(docs)
    assert sorted(map(tuple, ranked_search.search(index, queries).collect()), key=str) == expected
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 50)  # several passes over the index
    monkeypatch.setattr(ranked_search, "WEIGHT_CELLS", 100)
    assert sorted(map(tuple, ranked_search.search(index, queries).collect()), key=str) == expected
    assert ranked_search.search(ranked_search.build_index(docs.limit(0)), queries).count() == 0
    assert ranked_search.search(index, queries.limit(0)).count() == 0


def test_search_repeated_documents_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 100)
    rows = [(7, "ab cd"), (7, "ab cd"), (None, "ab"), (3, "ab ab"), *((i, f"w{i} cd") for i in range(10, 60))]
    index = ranked_search.build_index(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert index.select("block").distinct().count() > 2
    found = ranked_search.search(index, spark.createDataFrame([(1, "ab")], "item_id int, text string")).collect()
    assert [r.doc_id for r in sorted(found, key=lambda r: r["rank"])] == [3, 7, 7]


def edits(word: str, letters: str) -> set[str]:
    """All strings that are one letter away."""
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters} | {a + c + b[1:] for a, b in cut if b for c in letters}
    return found - {word}


@pytest.mark.parametrize("crowd", [5000, 3])
def test_variants_equal_all_edits(spark, crowd):
    rng = random.Random(3)
    words = {"".join(rng.choices("aaabé", k=rng.randint(6, 9))): rng.choice([5, 6, 30, 31, 200]) for _ in range(400)}
    words |= {"a" * n: 5**k for n, k in ((6, 4), (7, 3), (8, 2), (9, 1), (300, 1), (301, 2))} | {"seldom": 4, "short": 99}
    texts = [(" ".join([w] * n).upper().replace("É", "é"),) for w, n in words.items()] + [(None,), ("",), ("1 2 3",)]
    n = {w: c for w, c in words.items() if c >= 5 and len(w) >= 6}
    near = {w: [v for v in edits(w, "abé") if v in n] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if n[v] >= 5 * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    found = spelling.spelling_variants(spark.createDataFrame(texts, "text string"), crowd).collect()
    assert {tuple(r) for r in found} == {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    assert len(found) == len(n)


def test_variants_without_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert [tuple(r) for r in spelling.spelling_variants(spark.createDataFrame([("lonely " * 5,)], "text string")).collect()] == [("lonely", None, "lonely", 5, 0, None)]


def test_secret_scan_reads_only_what_is_new(spark, tmp_path):
    # all credentials here are made up for the test
    key = "AKIA" + "Z" * 16
    texts = ["é password: hunter2hunter2 " + key, "token: secret: abcdefghij", "", None, "Api_Key='0123456789' " + "ab" * 20 + " x" * 50_000 + key]
    rows = [("a", i, t) for i, t in enumerate(texts)] + [("b", i, texts[0]) for i in range(40)] + [("b", 0, texts[0])]
    schema, ledger = "path string, blob int, text string", str(tmp_path / "ledger")
    scan = lambda rows, rules=secret_scan.RULES: secret_scan.scan_secrets(spark.createDataFrame(rows, schema), ["path"], ledger, rules).collect()
    found = scan(rows)
    assert len(found) == len(rows)
    spans = Counter(tuple(tuple(s) for s in r.spans) for r in found)
    last = 21 + 41 + 100_000
    assert spans == {
        ((2, "assign", 26), (27, "access", 47)): 42,
        (): 3,
        ((0, "assign", 19), (21, "hex", 61), (last - 1, "access", last + 19)): 1,
    }
    blobs = lambda: sorted(len(r.rules) for r in spark.read.parquet(ledger).collect())
    assert blobs() == [len(secret_scan.RULES)] * 4  # copies are scanned once, null as empty
    assert Counter(map(str, scan(rows))) == Counter(map(str, found)) and len(blobs()) == 4
    scan([("c", 0, "new text")])
    assert len(blobs()) == 5
    newer = tuple(r._replace(version=2, min_length=30) if r.kind == "access" else r for r in secret_scan.RULES)
    assert all(s.kind != "access" for r in scan(rows, newer) for s in r.spans)
    assert blobs() == [1] * 4 + [len(secret_scan.RULES)] * 5
    assert scan([]) == []


def test_slices_are_bounded_by_bytes():
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"t": ["x" * n for n in (5, 5, 30, 1, 1, 1)] + [None], "n": [["abc", None]] * 7})
    assert [p.num_rows for p in common.slices(batch, 3, 16)] == [2, 1, 3, 1]
    assert [p.num_rows for p in common.slices(batch.slice(1), 10, 1 << 20)] == [6]
