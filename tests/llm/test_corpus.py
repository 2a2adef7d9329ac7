"""Corpus operators against brute force and exact round trips, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from churnwise.llm import decontaminate, language, passages, quality, shards, simhash, subwords, token_files, url_filter, warc

DOCS = "doc_id long, text string, lang string, copy string, rest int"


def prose(seed: int, n: int) -> str:
    """Random words, made up for the test."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["ab", "cde", "Fg", "éa", "x1", "ho", "Ünt", "zz."]) + rng.choice(["", "q", "r", "st"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, shared passages, nulls, empty and repeated rows."""
    shared = prose(99, 45)
    texts = [prose(i, 40 + i) for i in range(30)]
    texts += [f"{prose(50 + i, 9)}\n{shared}  {prose(70 + i, 7)}" for i in range(6)]
    texts += [texts[3], texts[3], texts[4] + " end", None, "", "one", "w " * 70, shared]
    found = [(i, t, None if i % 9 == 0 else "en", "c", i) for i, t in enumerate(texts)]
    return found + [found[5], (None, texts[7], "en", "c", 0), (2, texts[8], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = {t: simhash.fingerprint(t) for _, t, *_ in rows}
    parent = {f: f for f in prints.values()}

    def top(f):
        return f if parent[f] == f else top(parent[f])

    for a in parent:
        for b in parent:
            if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3:
                parent[top(a)] = top(b)
    lowest = {}
    for doc_id, text, *_ in rows:
        root = top(prints[text])
        lowest[root] = min(lowest.get(root, 1 << 60), 1 << 60 if doc_id is None else doc_id)
    expected = collections.Counter((d, lowest[top(prints[t])]) for d, t, *_ in rows)
    for large_bucket in (2000, 2):
        found = simhash.near_duplicate_groups(docs, large_bucket=large_bucket).collect()
        assert collections.Counter((r.doc_id, r.component_id) for r in found) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(lowest)


def test_repeated_passages_match_brute_force(docs, rows):
    order = sorted({(1 << 60 if d is None else d, t) for d, t, *_ in rows if d not in (2, None)}, key=lambda r: r[0])
    seen, expected = set(), {}
    for doc_id, text in order:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = [w for w, g in zip(words, gone) if not g]
    unique = docs.where("doc_id <> 2")
    assert {r.doc_id: (r.text or "").encode().split() for r in passages.cut_repeats(unique).collect()} == expected
    assert passages.cut_repeats(docs).count() == len(rows)


def test_benchmark_hits_match_brute_force(spark, docs, rows):
    items = [(1, rows[2][1]), (2, "ONE"), (3, None), (4, "..."), (5, " ".join(rows[9][1].split()[5:17])), (6, " ".join(rows[9][1].split()[20:27])), (5, "zz")]
    word = re.compile(decontaminate.WORD)
    split = lambda t: word.findall((t or "").encode().lower().decode())
    windows = collections.defaultdict(set)
    for item, text in items:
        words = split(text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i : i + n])].add(str(item))
    marked = decontaminate.mark_contaminated(docs.select("doc_id", "text"), spark.createDataFrame(items, "item_id long, text string"))
    for row in marked.collect():
        words, hit, found = split(row.text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if (part := tuple(words[i : i + n])) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[part]
        assert (row.n_hit, row["items"], row.contaminated) == (len(hit), sorted(found), bool(hit))


def test_shards_are_even_gapless_and_stable(spark, docs, rows, tmp_path):
    maps = str(tmp_path / "maps")
    placed, slot_map = shards.assign_shards(docs, maps, shards=3, slots=64)
    by_shard = collections.defaultdict(list)
    for row in placed.collect():
        by_shard[row.shard].append(row)
    given = sorted((d, 8 + len((t or "").encode()), zlib.crc32((t or "").encode())) for d, t, *_ in rows if d is not None)
    assert sorted((r.doc_id, r.size, r.text_crc32) for v in by_shard.values() for r in v if r.doc_id is not None) == given
    assert sum(map(len, by_shard.values())) == len(rows)
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by_shard.values())
    sizes = [sum(r.size for r in v) for v in by_shard.values()]
    assert max(sizes) - min(sizes) <= max(r.size for v in by_shard.values() for r in v) * 2
    before = {r.virtual_slot: r.shard for r in slot_map.collect()}
    assert sorted(before) == list(range(64)) and {r.version for r in slot_map.collect()} == {1}
    _, grown = shards.assign_shards(docs, maps, shards=4, slots=64)
    after = {r.virtual_slot: r.shard for r in grown.collect()}
    used = {r.virtual_slot for v in by_shard.values() for r in v}
    moved = [s for s in used if after[s] != before[s]]
    assert {after[s] for s in used} == {0, 1, 2, 3} and 0 < len(moved) < len(used) / 2
    versions = collections.Counter(r.version for r in spark.read.parquet(maps).collect())
    assert versions == {1: 64, 2: 64}


def test_a_balanced_slot_map_is_kept(spark, tmp_path):
    maps = str(tmp_path / "maps")
    even = spark.createDataFrame([(i, 100) for i in range(40)], "virtual_slot int, bytes long")
    first = shards.rebalance(even, maps, 4).collect()
    assert sorted(shards.rebalance(even, maps, 4).collect()) == sorted(first)
    heavy = spark.createDataFrame([(i, 900 if i < 4 else 100) for i in range(40)], "virtual_slot int, bytes long")
    shards.rebalance(heavy, maps, 4)
    latest = shards.latest_map(spark, maps).collect()
    load = collections.Counter()
    for r in latest:
        load[r.shard] += 900 if r.virtual_slot < 4 else 100
    assert max(load.values()) - min(load.values()) <= 100
    assert sorted(shards.rebalance(heavy, maps, 4).collect()) == sorted(latest)


def test_archives_round_trip_and_look_up(spark, tmp_path):
    long = "<p>" + "é" * 900
    pages = [(1, "http://B.org/x", long), (2, "http://a.b.org/?q", long), (3, None, None), (4, "no scheme", ""), (None, "http://b.org/y", long), (5, "http://b.org/x", "short")]
    folder = str(tmp_path / "warc")
    captures = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    index = warc.write_index(captures, folder)
    found = {r.page_id: r for r in warc.read_archives(captures, folder).collect()}
    assert {p: r.record_type for p, r in found.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response", None: "revisit", 5: "response"}
    assert found[1].refers_to == 2 and bytes(found[2].payload).decode() == long
    assert all(found[p].payload_digest == hashlib.sha1((h or "").encode()).hexdigest() for p, _, h in pages)
    urls = lambda *u: spark.createDataFrame([(x,) for x in u], "url string")
    asked = warc.look_up(urls("http://b.org/x", "http://B.org/x", "http://nowhere.org/"), index, folder)
    assert sorted(r.page_id for r in warc.read_archives(asked, folder).collect()) == [1, 5]
    assert warc.look_up(urls("http://nowhere.org/", "zzz"), index, folder).count() == 0
    assert sorted(str(r.page_id) for r in warc.look_up(urls(*[u for _, u, _ in pages]), index, folder).collect()) == sorted(str(p) for p, *_ in pages)


def test_look_up_finds_keys_across_blocks_and_files(spark, tmp_path):
    """A third of the captures have one URL, and fill several blocks and index files."""
    folder, n = str(tmp_path / "warc"), 15000
    url = F.expr("if(id % 3 = 0, 'http://hot.org/', concat('http://h', id % 97, '.org/', id % 5000))")  # made up for the test
    pages = spark.range(n).select(F.col("id").alias("page_id"), url.alias("url"), F.lit("x").alias("html"))
    captures = warc.write_archives(pages, folder)
    parts = [captures.where(c) for c in ("key < 'org,hot' or key = 'org,hot)/' and page_id < 7000", "key > 'org,hot)/' or key = 'org,hot)/' and page_id >= 7000")]
    index = warc.write_index(parts[0], folder).union(warc.write_index(parts[1], folder))
    assert index.count() >= 2
    assert sorted(r.page_id for r in warc.look_up(pages, index, folder).collect()) == list(range(n))
    some = pages.where("page_id in (3, 4, 5)")
    expected = {r.page_id for r in pages.join(some.select("url").distinct(), "url").collect()}
    assert {r.page_id for r in warc.look_up(some, index, folder).collect()} == expected


def test_packed_ids_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 1023, 1024, 1025, 5000):
        for high in (1, 2, 900, 60_000, 1 << 19, 1 << 40):
            ids = rng.integers(0, high, n)
            assert (token_files.unpack(*token_files.pack(ids), n) == ids).all()


def test_token_files_equal_plain_encoding(spark, docs, rows, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = token_files.Encoder(path)
    odd = ["don't can''t  x 's a_b, (w) \n\n  y\t z", "  lead", "trail  ", "", "'s", "a' b'c 'd' ''e", "<|endoftext|>"] + [t or "" for _, t, *_ in rows]
    odd += ["one.\n\nTwo", "a\n\n1", "a\xa0\xa0b", "x\r\n\r\n'll \u3000\u3000y", "!\x1c\x1fz\n\n"]  # white space right before letters and digits
    odd += ["abcд,e", "don't,'s", "x²y", "é's a1b2", "e\u0301a b_c", "中a中 a中."]  # ends of Latin words
    odd += ["x <|endoftext|> y", "a<|endoftext|>b c", "<|endoftext|><|endoftext|>\n\nz"]  # a special token is one id
    plain = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in odd]
    assert plain[-3] == [87, 220, 50256, 331]
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(odd)] == plain
    folder = str(tmp_path / "tokens")
    found = sorted(token_files.read_token_files(token_files.write_token_files(docs, folder, path), folder).collect(), key=lambda r: r.start)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    assert len(found) == len(rows) and [r.doc_id for r in found if r.doc_id is not None] == sorted(r[0] for r in rows if r[0] is not None)


def test_segmentations_are_distinct_and_decode(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    known = subwords.Lattices(path)
    start = known.first_nodes(["the cat"])[0]
    search, weight, first = subwords.Search(known), 0.0, collections.Counter()
    keys = subwords.scatter(np.arange(3000, dtype=np.uint64))
    together = search.top([start] * 3000, keys, 3)
    for drawn in together:
        assert len({tuple(e) for e, _, _ in drawn}) == 3
        first[tuple(drawn[0][0])] += 1
        weight += sum(np.exp(p) / i for _, p, i in drawn)
    assert abs(weight / 3000 - 1) < 0.02  # inclusion scores make sums unbiased
    edges, n = first.most_common(1)[0]
    assert abs(n / 3000 - np.exp(search.log_p[list(edges)].sum())) < 0.05
    every = search.top([start], keys[:1], 1000)[0]
    assert len({tuple(e) for e, _, _ in every}) == len(every) < 1000
    assert sum(np.exp(p) for _, p, _ in every) == pytest.approx(1)
    alone = search.top([start], keys[7:8], 3)[0]  # neighbours don't change a text's segmentations
    assert [tuple(e) for e, _, _ in alone] == [tuple(e) for e, _, _ in together[7]]
    found = subwords.sample_segmentations(docs, path).collect()
    assert all(r.round_trip for r in found)


def test_language_gradients_and_accuracy():
    rng = np.random.default_rng(0)
    net = language.train(["abcab", "xyzzy"] * 20, [0, 1] * 20, 2, units=3, steps=2)
    net = {k: v.astype(float) for k, v in net.items()}
    bytes_, size, label = rng.integers(97, 100, (6, 4)).astype(np.uint8), np.array([6, 6, 3, 6]), np.array([0, 1, 1, 0])
    _, grad = language.gradients(net, bytes_, size, label)
    for name in ("state_f", "state_b", "out_f", "bias"):
        at = tuple(0 for _ in net[name].shape)
        change = {k: v.copy() for k, v in net.items()}
        change[name][at] += 1e-2
        more = language.gradients(change, bytes_, size, label)[0]
        change[name][at] -= 2e-2
        less = language.gradients(change, bytes_, size, label)[0]
        assert abs((more - less) / 2e-2 - grad[name][at]) < 1e-3
    made_up = [("the cat sat on that mat " * 3, 0), ("der hund und das haus sind " * 3, 1)] * 50
    net = language.train([t for t, _ in made_up], [y for _, y in made_up], 2, steps=60)
    named, scores = language.predict(net, ["en", "de"], ["that cat sat", "das haus und der hund", None, "12 !", ""])
    assert named == ["en", "de", "und", "und", "und"] and scores[2:] == [0, 0, 0]


def test_quality_counts_and_safe_cutoffs(spark, docs, rows):
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (None, 1), (900, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, labels)
    assert scored.count() == len(rows)
    assert {r.doc_id: r.kept for r in scored.collect()}[40] is False  # one word, many times
    assert quality.repeated_words(b"a b c x a b c".split()) == 6
    assert quality.at_most(0, 1000, 0.01, 0.05) and not quality.at_most(0, 200, 0.01, 0.05) and not quality.at_most(20, 1000, 0.01, 0.05)
    steps = [("en", "symbols", 3, 3000), ("en", "symbols", 40, 30)]
    assert quality.choose_cutoffs(steps) == {("en", "symbols"): 40}


def test_url_rules_and_models(spark):
    urls = ["http://a.org/x", "https://example.org/es/1", "http://x.com/fr/a", "http://x.com/de/a", "http://notorg/x", "http://a.org", None, "nothing", "HTTP://B.Example.ORG/en/1?q"]
    found = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["org/", "example.org/es/", "com/fr/", "com/de/", None, None, None, None, "example.org/en/1"]
    assert found[8].host == "b.example.org" and found[8].path == "/en/1" and found[6].host == found[7].path == ""
    assert url_filter.choose_threshold([(True, 50, 9), (False, -20, 5)]) == pytest.approx(-0.195)


def test_url_scores_equal_exact_counts(spark):
    rng = random.Random(0)
    hosts = ["a.org", "b.com/de", "c.net"]
    urls = [f"http://{hosts[i % 3]}/{''.join(rng.choices('abcdefghijklmnopqrstuvwxyzé', k=30))}" for i in range(1500)] + [None]  # made up for the test
    found = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    pad = lambda u: b"\xff" * 5 + (u or "").encode() + b"\xfe"
    seen, total = collections.Counter(), collections.Counter()
    for url in urls:
        if url and "c.net" not in url and zlib.crc32(url.encode()) % url_filter.HELD_OUT:
            text = pad(url)
            for end in range(5, len(text)):
                for order in range(6):
                    seen["org" in url, text[end - order : end + 1]] += 1
                    total["org" in url, text[end - order : end]] += 1

    def likelihood(text: bytes, accepted: bool) -> float:
        logs = []
        for end in range(5, len(text)):
            p = 1 / 256
            for order in range(6):
                p = (seen[accepted, text[end - order : end + 1]] + 2 * p) / (total[accepted, text[end - order : end]] + 2)
            logs.append(np.log(p))
        return float(np.mean(logs))

    assert len(found) == len(urls)
    for row in found:
        assert row.score == pytest.approx(likelihood(pad(row.url), True) - likelihood(pad(row.url), False), abs=1e-6)


def test_unlabelled_documents_keep_their_place(spark):
    rows = [(1, "one", None), (2, None, None), (3, "12 !", None), (4, "é", None), (5, "", None)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert kept.columns == ["doc_id", "text", "lang"] and sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_missing_languages_are_filled(spark):
    made_up = ["the cat sat on that mat " * 3, "der hund und das haus sind " * 3]
    rows = [(i, made_up[i % 2] + str(i), ["en", "de"][i % 2] if i < 200 else None) for i in range(210)] + [(999, "12 !", "en")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    assert {r.doc_id: r.lang for r in kept} == {i: ["en", "de"][i % 2] for i in range(210)}


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert simhash.near_duplicate_groups(none).count() == passages.cut_repeats(none).count() == 0
    assert shards.assign_shards(none, str(tmp_path / "maps"))[0].count() == 0
    captures = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "warc"))
    index = warc.write_index(captures, str(tmp_path / "warc"))
    found = warc.look_up(spark.createDataFrame([("http://a.org",)], "url string"), index, str(tmp_path / "warc"))
    assert warc.read_archives(found, str(tmp_path / "warc")).count() == 0
    assert language.fit(none) == (None, [])
    assert decontaminate.mark_contaminated(docs.select("text"), spark.createDataFrame([], "item_id long, text string")).where("contaminated").count() == 0
