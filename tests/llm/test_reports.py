"""Quality counts against brute force, and language prediction on rows that training never saw."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import pytest
from sentencepiece import SentencePieceProcessor

from churnwise.llm import language, quality, subwords

ODD_TEXTS = [None, "", " \t\n", "a", "a b", "a b c a b c", "x\nx\n x\nx \n\n\n", "a b c\x85d", "#*$%&|<> a#b\r\nq\r\nq\n", "a a a a a", "é\x0bü\x0cß\n" * 4]


def counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, repeated_lines = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    places = collections.defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    covered = {i + j for found in places.values() if len(found) > 1 for i in found for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(covered)


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(3)
    made_up = ["".join(rng.choices(["a", "b", "é", "#", " ", " ", "\n", "\t", "<"], k=rng.randrange(400))) for _ in range(200)]
    texts = ODD_TEXTS + made_up + [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=120_000))]  # the last one is very long
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = quality.score_quality(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert len(found) == len(texts)
    for r in found:
        expected = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, texts[r.doc_id]
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert r.kept == (not r.base_failed)  # no labels, so no rule has a cutoff


@pytest.fixture(scope="module")
def sentences() -> dict[int, tuple[str, str]]:
    """Made-up texts in two languages by id."""
    words = {"en": "the cat sat on that mat with two small dogs near old houses".split(), "de": "der hund und das haus sind nicht weit von einer alten katze".split()}
    rng = random.Random(5)
    return {i: (lang := rng.choice(["en", "de"]), " ".join(rng.choices(words[lang], k=12))) for i in range(300)}


def test_languages_of_held_out_documents(spark, sentences, tmp_path):
    def report(name: str, wrong_where_held_out: bool) -> dict:
        rows = [(i, text, "xx" if wrong_where_held_out and zlib.crc32(str(i).encode()) % 5 == 0 else lang) for i, (lang, text) in sentences.items()]
        rows += [(1000, None, "en"), (1001, "12 !", "de"), (1002, "", None)]
        spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1).write.parquet(str(tmp_path / name / "documents.parquet"))
        return {r.doc_id: r for r in language.language_report(spark, str(tmp_path / name)).collect()}

    found = report("right", False)
    held = [i for i in sentences if zlib.crc32(str(i).encode()) % 5 == 0]
    assert len(held) > 40 and [i for i in sentences if found[i].held_out] == held
    assert sum(found[i].lang_pred == sentences[i][0] for i in held) > 0.95 * len(held)
    assert {found[i].lang_pred for i in (1000, 1001, 1002)} == {language.UNKNOWN}
    assert report("wrong", True) == found  # their labels never reach the training


def test_subword_report_gives_the_ids_of_every_segmentation(spark, tmp_path):
    texts = [None, "", "the cat sat on that mat", "zwei  Katzen,\nё 中 x2"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = subwords.subword_report(spark, str(tmp_path)).collect()
    plain = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert collections.Counter(r.doc_id for r in found) == {0: 1, 1: 1, 2: 2, 3: 2}
    for r in found:
        assert len(r.ids) == r.n_pieces and plain.decode(r.ids) == (texts[r.doc_id] or "")
