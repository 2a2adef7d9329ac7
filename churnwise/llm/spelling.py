"""Spelling variants: frequent words grouped with the rarer ones that are a letter away.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Such pairs are what the composition of three machines accepts: the acceptor of the
vocabulary, a transducer that makes one edit, and the acceptor again.  The acceptor is
minimised, so endings that many words share are walked once.

The composition is split by its first states: words with the same first letters are
composed together as long as they are few.  A crowded group is split by its next
``STEP`` letters.  Pairs that differ within these letters agree in all that follows, so
they meet in small groups of their own.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.common import map_rows, staged

#: A word: letters of western European languages; only A-Z are put in lower case.
LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 6
MIN_COUNT = 5
#: A word is a variant of a near one that is at least so many times as frequent.
FORM_RATIO = 5
#: Words that are composed together at most, unless all but a few of their letters agree.
CROWD = 5000
STEP = 3
#: Letters of the words that a task composes at a time.
SLICE_LETTERS = 1 << 20


def _lists(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, the numbers from ``start[i]`` on, ``size[i]`` of them; and i beside each."""
    of = np.repeat(np.arange(len(size)), size)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + start[of]


class Acceptor:
    """The minimal acceptor of several groups of words, given in ascending order within each ``group``.

    States with the same endings are one.  ``below`` counts the words that a transition
    skips, so that the sum along a path is a word's place among those of its first state.
    """

    def __init__(self, words: list[str], group: np.ndarray):
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.length = length = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(length) - length
        # letters that each word shares with the one before it; -1 at the start of a group
        both = np.minimum(length, np.append(0, length[:-1]))
        shared = both.copy()
        word, at = _lists(begin, both)
        differ = letters[at] != letters[at - begin[word] + begin[word - 1]]
        np.minimum.at(shared, word[differ], (at - begin[word])[differ])
        shared[np.flatnonzero(np.diff(group, prepend=-1))] = -1
        # the tree of all beginnings: each word adds a node for every letter that it doesn't share
        self.word, self.depth = word, depth = _lists(shared + 1, length - shared)
        letter = np.where(depth > 0, letters[np.maximum(begin[word] + depth - 1, 0)] if len(letters) else 0, 0)
        number = np.arange(len(word))
        by_depth = np.argsort(depth, kind="stable")
        places = depth[by_depth] * len(word) + by_depth
        parent = by_depth[np.searchsorted(places, (depth - 1) * len(word) + number) - 1]
        # a node's code is the sum over its endings, so equal codes mean equal endings
        ends = depth == length[word]
        code = np.where(ends, np.uint64(0x9E3779B97F4A7C15), np.uint64(0))
        levels = np.searchsorted(depth[by_depth], np.arange(1, depth.max() + 2))
        for low, high in reversed(list(zip(levels, levels[1:]))):
            level = by_depth[low:high]
            mixed = (code[level] ^ (letter[level].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0xFF51AFD7ED558CCD)
            np.add.at(code, parent[level], (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53))
        _, example, state = np.unique(code, return_index=True, return_inverse=True)
        self.final = ends[example]
        self.by_state = np.argsort(state, kind="stable")
        self.nodes = np.searchsorted(state[self.by_state], np.arange(len(example) + 1))
        # transitions, by state and letter
        edge = np.flatnonzero((depth > 0) & (example[state[parent]] == parent))
        edge = edge[np.lexsort((letter[edge], state[parent[edge]]))]
        self.source, self.letter, self.target = state[parent[edge]], letter[edge], state[edge]
        self.below = word[edge] - word[parent[edge]]
        self.key = (self.source << 32) + self.letter
        self.out = np.searchsorted(self.source, np.arange(len(example) + 1))

    def follow(self, state: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The transitions from ``state`` with ``letter``, and which of them exist."""
        key = (state << 32) + letter
        found = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return found, self.key[found] == key

    def near_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of words of a group that are one edit apart, once each, and how many letters they share before it."""
        if not len(self.key):
            return (np.empty(0, np.int64),) * 3
        # the edit comes right after all shared letters: another letter instead, or one letter more
        last = self.out[self.source + 1]
        one, other = _lists(np.arange(len(last)) + 1, last - np.arange(len(last)) - 1)
        replaced = (self.source[one], self.target[one], self.target[other], self.below[one], self.below[other])
        more, after = _lists(self.out[self.source], last - self.out[self.source])
        found, exists = self.follow(self.target[more], self.letter[after])
        exists &= self.letter[more] != self.letter[after]
        more, after, found = more[exists], after[exists], found[exists]
        inserted = (self.source[more], self.target[found], self.target[after], self.below[more] + self.below[found], self.below[after])
        at_end = np.flatnonzero(self.final[self.source] & self.final[self.target])
        pairs = [(self.source[at_end], self.below[at_end], np.zeros(len(at_end), np.int64))]
        origin, a, b, place_a, place_b = map(np.concatenate, zip(replaced, inserted))
        while len(origin):  # the rest must be equal: walk both sides with the same letters
            both = self.final[a] & self.final[b]
            pairs.append((origin[both], place_a[both], place_b[both]))
            of, edge = _lists(self.out[a], self.out[a + 1] - self.out[a])
            found, exists = self.follow(b[of], self.letter[edge])
            of, edge, found = of[exists], edge[exists], found[exists]
            origin, a, b = origin[of], self.target[edge], self.target[found]
            place_a, place_b = place_a[of] + self.below[edge], place_b[of] + self.below[found]
        origin, place_a, place_b = map(np.concatenate, zip(*pairs))
        of, node = _lists(self.nodes[origin], self.nodes[origin + 1] - self.nodes[origin])
        node = self.by_state[node]
        first = self.word[node]
        return first + place_a[of], first + place_b[of], self.depth[node]


def _near_in_groups(rows: dict[str, list]) -> dict:
    """For each word with near ones in its group: their number, and the most frequent one."""
    words = [w for group in rows["words"] for w in group]
    n = np.array([x for group in rows["counts"] for x in group], np.int64)
    group = np.repeat(np.arange(len(rows["words"])), list(map(len, rows["words"])))
    acceptor = Acceptor(words, group)
    a, b, shared = acceptor.near_pairs()
    start, rest = np.array(rows["start"], np.int64)[group[a]], np.array(rows["rest"], np.int64)[group[a]]
    longer = np.maximum(acceptor.length[a], acceptor.length[b])
    own = (rest < 0) | ((shared < start + STEP) & (rest == np.maximum(0, longer - start - STEP)))
    a, b = np.concatenate([a[own], b[own]]), np.concatenate([b[own], a[own]])
    order = np.lexsort((b, -n[b], a))
    a, b = a[order], b[order]
    word, first, n_near = np.unique(a, return_index=True, return_counts=True)
    best = b[first]
    return {"word": [words[i] for i in word.tolist()], "n_near": n_near, "form": [words[i] for i in best.tolist()], "form_n": n[best]}


def near_words(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``word, n_near, form, form_n`` for all of ``words`` (``word``, ``n``, each word once) with near ones.

    ``form`` is the near word with the largest ``n``, the first in code-point order among equals.
    """
    members = F.array_sort(F.collect_set(F.struct("word", "n"))).alias("members")
    start, groups = 0, []
    while True:
        words = words.withColumn("beginning", F.substring("word", 1, start))
        crowded = staged(words.groupBy("beginning").count().where(F.col("count") > crowd).select("beginning"), "crowded-beginnings")
        calm = words.join(crowded, "beginning", "left_anti")
        groups.append(calm.groupBy("beginning").agg(members).select("members", F.lit(start).alias("start"), F.lit(-1).alias("rest")))
        if crowded.isEmpty():
            break
        words = staged(words.join(crowded, "beginning", "left_semi"), "crowded-words")
        rests = F.array(*[F.substr("word", F.lit(start + skipped + 1)) for skipped in (STEP, STEP - 1)])
        alike = words.withColumn("ending", F.explode(F.array_distinct(rests))).groupBy("beginning", "ending").agg(members)
        groups.append(alike.select("members", F.lit(start).alias("start"), F.length("ending").alias("rest")))
        start += STEP
        words = words.where(F.length("word") >= start)
    groups = reduce(DataFrame.union, groups).where(F.size("members") > 1)
    groups = groups.select(F.col("members.word").alias("words"), F.col("members.n").alias("counts"), "start", "rest")
    found = map_rows(groups, _near_in_groups, "word string, n_near long, form string, form_n long", slice_rows=100_000, slice_bytes=SLICE_LETTERS)
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def _count_words(rows: dict[str, list]) -> dict:
    counts = Counter()
    for text in rows["text"]:
        counts.update(LETTERS.findall((text or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if len(w) >= MIN_LETTERS}
    return {"word": list(counts), "n": list(counts.values())}


def spelling_variants(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """The words of ``docs`` (``text``) with the forms that they are probably variants of.

    Words have at least 6 letters and 5 occurrences (``n``).  ``form`` is a word's most
    frequent near word, if that is at least 5 times as frequent; ``root`` is where following
    the forms ends, the word itself if it has none; ``n_near`` counts near words.  A null
    or empty text has no words.
    """
    counted = map_rows(docs.select("text"), _count_words, "word string, n long", slice_rows=5000)
    words = staged(counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT), "vocabulary")
    near = words.join(near_words(words, crowd), "word", "left")
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    forms = {c: F.when(is_form, F.col(c)).alias(c) for c in ("form", "form_n")}
    near = staged(near.select("word", forms["form"], "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), forms["form_n"]), "near-words")
    # follow all forms at once, twice as far each time
    steps = near.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while not steps.where("moved").isEmpty():
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = staged(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    roots = near.join(steps.select("word", "root"), "word", "left")
    return roots.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
