"""Sampled SentencePiece segmentations, without repeats, by Gumbel top-k search.

A text's lattice holds every way to cut it into vocabulary pieces.  A segmentation's
weight is the product of its pieces' weights, which fall with their rank in the
vocabulary.  Adding Gumbel noise to the log-probabilities and taking the k largest
draws k different segmentations without replacement.  The best-first search never lists
them all: the largest noisy value below a node is drawn for the node as a whole, the
best node is followed to a full segmentation, and what branches off on the way gets
bounds of its own, drawn below the value found.

Pieces never span the gap between words, so each word's lattice is built once and a
text's words are drawn side by side.  The noise is seeded by the row's key.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from churnwise.llm.common import map_rows, read

SAMPLES = 2
SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Latin letters or a run without them, each with the spaces before it; a line break; spaces at the end of a line.
WORD = re.compile(rf"{SPACE}*[{LATIN}]+|{SPACE}*[^{LATIN}{SPACE}\n]+|\n|{SPACE}+")
#: Lattice edges that a task remembers.
REMEMBERED = 2_000_000
#: Words of texts that are drawn side by side; a longer text is drawn alone.
WORDS_AT_ONCE = 50_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD1342543DE82EF95)


class Lattices:
    """The vocabulary, and the lattices of all words met so far.

    Nodes are numbered across words.  ``reach`` holds the cumulative probability of each
    node's edges, so edges are drawn for many nodes at once.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        text = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(text))]
        self.bytes = {int(p[1:-1], 16): i for i, p in enumerate(text) if model.is_byte(i)}
        self.raw = [p.replace(SPACE, " ").encode() for p in text]
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        self.raw = np.array(self.raw, dtype=object)
        # Weight by rank, as words follow Zipf's law; a piece's id gives its rank.
        self.log_weight = -np.log(np.maximum(np.arange(len(text)) - sum(special), 0) + 2.0)
        pieces = {p: i for i, p in enumerate(text) if not special[i]}
        starts = {p[:n] for p in pieces for n in range(1, len(p))}
        known = sorted((self._code(p), pieces.get(p, -1), p in starts) for p in starts | pieces.keys())
        self.codes = np.array([k[0] for k in known], np.uint64)
        self.found = np.array([k[1] for k in known] + [-1])
        self.longer = np.array([k[2] for k in known] + [False])
        self.forget()

    @staticmethod
    def _code(piece: str) -> int:
        code = 0
        for c in piece:
            code = (code * int(FACTOR) + ord(c) + 1) * int(FACTOR) % (1 << 64)
        return code

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.n_edges = self.n_nodes = 0
        self.reach, self.log_p = np.empty(0), np.empty(0)
        self.piece, self.node, self.to, self.first = *(np.empty(0, np.int32) for _ in range(3)), np.zeros(1, np.int32)

    def _append(self, name: str, at: int, values: np.ndarray) -> None:
        """Write ``values`` to an array from ``at`` on; its room doubles when it is full."""
        held = getattr(self, name)
        if at + len(values) > len(held):
            held = np.concatenate([held[:at], np.empty(at + 2 * len(values), held.dtype)])
            setattr(self, name, held)
        held[at : at + len(values)] = values

    def _edges(self, chars: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, end and piece of every piece inside a word; -1 and below for characters without a piece."""
        start, code, length, found = np.arange(len(chars)), np.zeros(len(chars), np.uint64), 0, []
        while len(start):
            code = (code * FACTOR + chars[start + length] + np.uint64(1)) * FACTOR
            length += 1
            at = np.searchsorted(self.codes, code)
            at[self.codes[np.minimum(at, len(self.codes) - 1)] != code] = len(self.codes)
            piece = self.found[at]
            if length == 1:
                piece = np.where(piece < 0, -chars.astype(np.int64) - 1, piece)
            held = (piece >= 0) | (length == 1)
            found.append((start[held], start[held] + length, piece[held]))
            more = self.longer[at] & (start + length < end[start])
            start, code = start[more], code[more]
        start, stop, piece = map(np.concatenate, zip(*found))
        order = np.argsort(start, kind="stable")
        return start[order], stop[order], piece[order]

    def add(self, words: list[str]) -> None:
        """Add the lattices of new ``words``."""
        size = np.array([len(w) for w in words])
        stops = np.cumsum(size)
        end = np.repeat(stops, size)
        start, stop, piece = self._edges(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64), end)
        weight = np.where(piece < 0, -np.log(len(self.raw)), self.log_weight[piece])
        # Log of the total weight from each node to the end of its word, from the last character back.
        left, last = end[start] - start, stop == end[start]
        order = np.argsort(left, kind="stable")
        cuts = np.r_[0, np.flatnonzero(np.diff(left[order])) + 1, len(order)]
        total = np.zeros(len(end) + 1)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            own = order[a:b]
            groups = np.r_[0, np.flatnonzero(np.diff(start[own])) + 1]
            total[start[own[groups]]] = np.logaddexp.reduceat(weight[own] + np.where(last[own], 0, total[stop[own]]), groups)
        log_p = np.minimum(weight + np.where(last, 0, total[stop]) - total[start], 0)
        likely = np.lexsort((-log_p, start))  # a draw goes through a node's edges in this order
        start, stop, piece, last, log_p = (a[likely] for a in (start, stop, piece, last, log_p))
        first = np.r_[np.flatnonzero(np.diff(start, prepend=-1)), len(start)]
        share = np.cumsum(np.exp(log_p))
        share -= np.r_[0, share][first[:-1]][start]
        share = np.clip(share, 0, 1)
        share[first[1:] - 1] = 1
        node, edge = self.n_nodes, self.n_edges
        self.words.update(zip(words, (stops - size + node).tolist()))
        self._append("reach", edge, share)
        self._append("log_p", edge, log_p)
        self._append("piece", edge, piece)
        self._append("node", edge, start + node)
        self._append("to", edge, np.where(last, -1, stop + node))
        self._append("first", node + 1, first[1:] + edge)
        self.n_nodes, self.n_edges = node + len(end), edge + len(start)

    def first_nodes(self, texts: list[str | None]) -> list[np.ndarray]:
        """The first node of each word of each text."""
        if self.n_edges > REMEMBERED:
            self.forget()
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list(set().union(*split).difference(self.words))
        for start in range(0, len(new), WORDS_AT_ONCE // 5):
            self.add(new[start : start + WORDS_AT_ONCE // 5])
        return [np.array([*map(self.words.__getitem__, words)], np.int64) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        return b"".join(self.raw[ids].tolist())[1:].decode(errors="replace")


def scatter(codes: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit numbers that follow from ``codes`` alone."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def uniform(codes: np.ndarray) -> np.ndarray:
    """A number between 0 and 1, both excluded, for each code."""
    return ((scatter(codes) >> np.uint64(12)) + 0.5) * 2.0**-52


class Search:
    """Gumbel top-k search over the lattices as they are now, for many texts side by side.

    All noise is computed from a text's key and the place it is for, so a text's
    segmentations don't depend on its neighbours.
    """

    def __init__(self, known: Lattices):
        self.bytes, self.reach, self.log_p = known.bytes, known.reach, known.log_p
        self.piece, self.node, self.to, self.first = known.piece, known.node, known.to, known.first

    def _draw(self, nodes: np.ndarray, codes: np.ndarray, at: list[int], given: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Random edges from each of ``nodes`` to the end of its word, in order, and the place in ``nodes`` of each.

        From the nodes at the places ``at``, the first edges are ``given``.
        """
        row, length, steps = np.arange(len(nodes)), np.zeros(len(nodes), np.int64), []
        while len(nodes):
            goal = uniform(codes)
            edge = self.first[nodes]
            short = np.flatnonzero(self.reach[edge] <= goal)
            while len(short):
                edge[short] += 1
                short = short[self.reach[edge[short]] <= goal[short]]
            if not steps:
                edge[at] = given
            steps.append((row, edge))
            length[row] += 1
            nodes = self.to[edge]
            inside = np.flatnonzero(nodes >= 0)
            row, nodes, codes = row[inside], nodes[inside], codes[inside] + STEP
        start = np.cumsum(length) - length
        edges = np.empty(length.sum(), np.int64)
        for step, (row, edge) in enumerate(steps):
            edges[start[row] + step] = edge
        return edges, np.repeat(np.arange(len(length)), length)

    def _other(self, gone: tuple[int, ...], chance: float) -> int:
        """A random edge from the node of the edges ``gone``, but none of them."""
        node = self.node[gone[0]]
        left = [e for e in range(self.first[node], self.first[node + 1]) if e not in gone]
        reach = np.cumsum(np.exp(self.log_p[left]))
        return left[min(int(np.searchsorted(reach, chance * reach[-1], side="right")), len(left) - 1)]

    def top(self, texts: list[np.ndarray], keys: np.ndarray, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
        """Up to ``k`` different segmentations of each text: edges, log-probability, inclusion score.

        ``texts`` holds the first nodes of each text's words.  The score estimates the
        chance that a segmentation is among the k, given the next largest noisy value; it
        is 1 if there are no others.
        """
        # Per segmentation: its edges, their words, the log-probability before each edge and that of the whole.
        found = [[] if len(t) else [(t, t, t, 0.0)] for t in texts]
        # Subtrees, best first: largest noisy value (negated), the segmentation and place where it branches off, edges it excludes.
        heaps = [[(v, 0, 0, ())] if len(t) else [] for t, v in zip(texts, np.log(-np.log(uniform(~keys))).tolist())]
        for turn in range(k):
            live = [t for t, heap in enumerate(heaps) if heap]
            if not live:
                break
            codes = scatter(keys[live] + np.uint64((turn + 1) * int(STEP) % (1 << 64)))
            trees = [heapq.heappop(heaps[t]) for t in live]
            nodes, word, fixed, branched, given = [], [], [], [], []
            for i, (t, (_, parent, place, gone), chance) in enumerate(zip(live, trees, uniform(codes).tolist())):
                word.append(int(found[t][parent][1][place]) if gone else 0)
                fixed.append(float(found[t][parent][2][place]) if gone else 0.0)
                nodes.append(texts[t][word[-1] :])
                if gone:
                    nodes[-1] = nodes[-1].copy()
                    nodes[-1][0] = self.node[gone[0]]
                    branched.append(i)
                    given.append(self._other(gone, chance))
            size = np.array([len(n) for n in nodes])
            start = np.cumsum(size) - size
            owner = np.repeat(np.arange(len(live)), size)
            words = np.arange(len(owner)) + (np.array(word) - start)[owner]
            edges, row = self._draw(np.concatenate(nodes), codes[owner] + (words.astype(np.uint64) + np.uint64(1)) * FACTOR, start[branched], given)
            cuts = np.searchsorted(row, np.r_[start, len(owner)])
            words, owner = words[row], owner[row]
            log_p, node = self.log_p[edges], self.node[edges]
            before = np.cumsum(log_p) - log_p
            before += (np.array(fixed) - before[cuts[:-1]])[owner]
            # What branches off at each new edge, with its largest noisy value below this segmentation's.
            others, mass = self.first[node + 1] - self.first[node] - 1, -np.expm1(log_p)
            for i in branched:
                gone = list(trees[i][3])
                others[cuts[i]] -= len(gone)
                mass[cuts[i]] -= np.exp(self.log_p[gone]).sum()
            place = before + np.log(np.maximum(mass, 1e-18))
            noise = -np.log(uniform(~codes[owner] + (np.arange(len(edges)) - cuts[owner]).astype(np.uint64) * FACTOR))
            bounds = np.log(np.exp(np.minimum(place + np.array([tree[0] for tree in trees])[owner], 700)) + noise) - place
            bounds[others <= 0] = np.inf
            wanted = k - turn  # with the next largest value, for the scores
            for t, (_, parent, at, gone), a, b in zip(live, trees, cuts[:-1].tolist(), cuts[1:].tolist()):
                new = edges[a:b], words[a:b], before[a:b]
                if gone:
                    new = [np.concatenate([old[:at], own]) for old, own in zip(found[t][parent], new)]
                found[t].append((*new, float(before[b - 1] + log_p[b - 1])))
                own = bounds[a:b]
                for i in np.argpartition(own, wanted)[:wanted].tolist() if b - a > wanted else range(b - a):
                    if own[i] < np.inf:
                        heapq.heappush(heaps[t], (float(own[i]), len(found[t]) - 1, at + i, (int(edges[a + i]), *(gone if i == 0 else ()))))
        score = lambda p, heap: -math.expm1(-math.exp(min(p + heap[0][0], 700))) if heap else 1.0
        return [[(edges, p, score(p, heap)) for edges, _, _, p in own] for own, heap in zip(found, heaps)]

    def ids(self, edges: list[np.ndarray]) -> list[np.ndarray]:
        """Piece ids along each of ``edges``; characters without a piece become their bytes."""
        pieces = self.piece[np.concatenate(edges)]
        size = np.ones(len(pieces), np.int64)
        missing = np.flatnonzero(pieces < 0)
        chars, which = np.unique(pieces[missing], return_inverse=True)
        encoded = [chr(-c - 1).encode() for c in chars.tolist()]
        length = np.array([len(e) for e in encoded], np.int64)[which]
        table = np.array([[self.bytes[b] for b in e.ljust(4, b"\0")] for e in encoded], np.int32).reshape(-1, 4)
        size[missing] = length
        ends = np.cumsum(size)
        ids, start = np.repeat(pieces, size), (ends - size)[missing]
        for i in range(4):
            held = length > i
            ids[start[held] + i] = table[which[held], i]
        return np.split(ids, np.r_[0, ends][np.cumsum([len(e) for e in edges])[:-1]])


_LATTICES: dict[str, Lattices] = {}


def lattices(path: str) -> Lattices:
    """One set of lattices per process and vocabulary."""
    if path not in _LATTICES:
        _LATTICES[path] = Lattices(path)
    return _LATTICES[path]


def sample_segmentations(docs: DataFrame, vocabulary: str, samples: int = SAMPLES, seed: int = 0, with_ids: bool = True) -> DataFrame:
    """Up to ``samples`` different segmentations of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, sample`` (from 1, in order of noisy value), ``n_pieces, log_prob,
    inclusion, ids_crc32`` (of 32-bit ids), ``round_trip`` (decoding gives the text again)
    and, if asked for, ``ids``.  A null or empty text has one segmentation without pieces.
    The character U+2581 stands for a space in the vocabulary and decodes to one.
    """
    names = ("doc_id", "sample", "n_pieces", "log_prob", "inclusion", "ids_crc32", "round_trip", "ids")

    def draw(rows: dict[str, list]) -> dict:
        known, out = lattices(vocabulary), {n: [] for n in names}
        starts = known.first_nodes(rows["text"])
        keys = scatter(np.array([((d or 0) + seed * int(FACTOR)) % (1 << 64) for d in rows["doc_id"]], np.uint64))
        search = Search(known)
        group = np.cumsum([len(s) for s in starts]) // WORDS_AT_ONCE
        cuts = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(starts)].tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            found = search.top(starts[a:b], keys[a:b], samples)
            ids = iter(search.ids([edges for own in found for edges, _, _ in own]))
            for doc_id, text, own in zip(rows["doc_id"][a:b], rows["text"][a:b], found):
                plain = (text or "").replace(SPACE, " ")
                for n, (_, log_p, inclusion) in enumerate(own, 1):
                    drawn = next(ids)
                    crc = zlib.crc32(drawn.astype("<u4").tobytes())
                    values = (doc_id, n, len(drawn), log_p, inclusion, crc, known.decode(drawn) == plain, drawn if with_ids else None)
                    for name, value in zip(names, values):
                        out[name].append(value)
        return out

    schema = "doc_id long, sample int, n_pieces long, log_prob double, inclusion double, ids_crc32 long, round_trip boolean, ids array<int>"
    drawn = map_rows(docs.select(F.col("doc_id").cast("long"), "text"), draw, schema, finish=lambda: lattices(vocabulary).forget())
    return drawn if with_ids else drawn.drop("ids")


def subword_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled segmentations of every document, with their piece ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_segmentations(read(spark, tables_dir, "documents"), vocabulary)
