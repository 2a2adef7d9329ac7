"""Language identification by a small bidirectional gated recurrent network over bytes.

One pass reads the bytes forwards, one backwards; from both states every position gets
a probability per language, and a document's score is the mean over all its positions.
Texts are read in stretches of 64 bytes that start from an empty state, so that long
and short texts cost the same per byte.  The network is trained here, in numpy, by
backpropagation through time, on a bounded sample of labelled documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import add_columns, read

STRETCH = 64
UNITS = 8
#: Labelled documents per language used for training, and stretches taken from each: the sample's bound.
SAMPLE_DOCUMENTS = 500
SAMPLE_STRETCHES = 6
STEPS = 400
BATCH = 256
UNKNOWN = "und"
#: Stretches handled at a time.
BLOCK = 4096

Network = dict[str, np.ndarray]


def _bytes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches (places x stretches) of lower-cased bytes, the bytes in each, and each text's first stretch."""
    data = [(t or "").encode().lower() for t in texts]
    count = np.array([max(1, -(-len(d) // STRETCH)) for d in data])
    first = np.r_[0, np.cumsum(count)]
    padded = np.frombuffer(b"".join(d.ljust(c * STRETCH, b"\0") for d, c in zip(data, count.tolist())), np.uint8)
    size = np.full(first[-1], STRETCH)
    size[first[1:] - 1] = [len(d) - (c - 1) * STRETCH for d, c in zip(data, count.tolist())]
    return np.ascontiguousarray(padded.reshape(-1, STRETCH).T), size, first[:-1]


def _step(net: Network, way: str, byte: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """Next state; gates use sigmoid(x) = (1 + tanh(x / 2)) / 2, with the half inside the weights."""
    n = len(state)
    given = net["in_" + way][:, byte]
    own = net["state_" + way] @ state
    gates = np.tanh(given[: 2 * n] + own[: 2 * n])
    gates *= 0.5
    gates += 0.5
    keep, reset = gates[:n], gates[n:]
    new = np.tanh(given[2 * n :] + reset * own[2 * n :])
    return new + keep * (state - new), keep, reset, new, own[2 * n :]


def position_probabilities(net: Network, bytes_: np.ndarray) -> np.ndarray:
    """Probabilities (places x languages x stretches) at every position."""
    length, n = bytes_.shape
    units = len(net["state_f"][0])
    score = np.empty((length, len(net["bias"]), n), np.float32)
    for way, places in (("f", range(length)), ("b", range(length - 1, -1, -1))):
        state = np.zeros((units, n), np.float32)
        for t in places:
            state = _step(net, way, bytes_[t], state)[0]
            if way == "f":
                score[t] = net["out_f"] @ state + net["bias"][:, None]
            else:
                score[t] += net["out_b"] @ state
    np.exp(score - score.max(axis=1, keepdims=True), out=score)
    return score / score.sum(axis=1, keepdims=True)


def gradients(net: Network, bytes_: np.ndarray, size: np.ndarray, label: np.ndarray) -> tuple[float, Network]:
    """Mean cross-entropy over all positions, and its gradient by backpropagation through time."""
    length, n = bytes_.shape
    units = len(net["state_f"][0])
    grad = {k: np.zeros_like(v) for k, v in net.items()}
    steps, states = {}, {}
    for way, places in (("f", range(length)), ("b", range(length - 1, -1, -1))):
        state = np.zeros((units, n), np.float32)
        for t in places:
            before = state
            state, *gates = _step(net, way, bytes_[t], state)
            steps[way, t], states[way, t] = (before, *gates), state
    forward, backward = (np.stack([states[w, t] for t in range(length)]) for w in "fb")
    score = net["out_f"] @ forward + net["out_b"] @ backward + net["bias"][:, None]
    score = np.exp(score - score.max(axis=1, keepdims=True))
    score /= score.sum(axis=1, keepdims=True)
    inside = (np.arange(length)[:, None] < size) / size.sum()
    picked = np.take_along_axis(score, label[None, None, :].repeat(length, 0), 1)[:, 0]
    loss = float(-(np.log(picked + 1e-9) * inside).sum())
    score[:, label, np.arange(n)] -= 1
    score *= inside[:, None]
    score = score.astype(np.float32)
    grad["bias"] = score.sum(axis=(0, 2))
    for way, seen, places in (("f", forward, range(length - 1, -1, -1)), ("b", backward, range(length))):
        grad["out_" + way] = np.einsum("tln,tun->lu", score, seen, optimize=True)
        back = np.zeros((units, n), np.float32)
        for t in places:
            before, keep, reset, new, own = steps[way, t]
            back = back + net["out_" + way].T @ score[t]
            d_new = back * (1 - keep) * (1 - new * new)
            d_keep = back * (before - new) * 2 * keep * (1 - keep)
            d_reset = d_new * own * 2 * reset * (1 - reset)
            given = np.concatenate([d_keep, d_reset, d_new])
            np.add.at(grad["in_" + way].T, bytes_[t], given.T)
            through = np.concatenate([d_keep, d_reset, d_new * reset])
            grad["state_" + way] += through @ before.T
            back = back * keep + net["state_" + way].T @ through
    return loss, grad


def train(texts: list[str], labels: list[int], languages: int, units: int = UNITS, steps: int = STEPS, seed: int = 0) -> Network:
    """Fit a network to labelled stretches with Adam; the same input gives the same network."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = {"bias": np.zeros(languages, np.float32)}
    for way in "fb":
        net |= {"in_" + way: draw(3 * units, 256), "state_" + way: draw(3 * units, units), "out_" + way: draw(languages, units)}
    bytes_, size, first = _bytes([t.encode()[:STRETCH].decode(errors="ignore") for t in texts])
    label = np.array(labels)
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(label), BATCH)
        _, grad = gradients(net, bytes_[:, first[pick]], np.maximum(size[first[pick]], 1), label[pick])
        rate = 0.03 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grad.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            net[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return net


def predict(net: Network, languages: list[str], texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and mean probability of each text; UNKNOWN and 0 for a text without letters."""
    bytes_, size, first = _bytes(texts)
    sums = []
    for start in range(0, len(size), BLOCK):
        part = slice(start, start + BLOCK)
        shares = position_probabilities(net, bytes_[:, part])
        inside = np.arange(STRETCH)[:, None] < size[part]
        sums.append(np.einsum("tln,tn->nl", shares, inside.astype(np.float32)))
    total = np.add.reduceat(np.concatenate(sums).astype(float), first, axis=0)
    best = total.argmax(axis=1)
    score = total[np.arange(len(texts)), best] / np.maximum(total.sum(axis=1), 1e-9)
    known = [any(map(str.isalpha, t or "")) for t in texts]
    return [languages[b] if k else UNKNOWN for b, k in zip(best, known)], [float(min(s, 1)) if k else 0.0 for s, k in zip(score, known)]


def fit(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> tuple[Network | None, list[str]]:
    """Train on a sample of ``labelled`` (``doc_id``, ``text``, ``lang``) of about ``documents`` per language.

    Stretches are taken from all over each sampled text.  Null languages and texts don't
    count; without any other there is no network.
    """
    usable = labelled.where("lang is not null and length(text) > 0")
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None, []
    size = F.element_at(F.create_map(*[F.lit(x) for pair in counts.items() for x in pair]), F.col("lang"))
    sampled = usable.where(F.pmod(F.xxhash64("doc_id", "lang"), size) < documents)
    place = lambda i: (F.pmod(F.xxhash64("doc_id", i), F.greatest(F.lit(1), F.length("text") - STRETCH)) + 1).cast("int")
    stretches = F.transform(F.sequence(F.lit(1), F.lit(SAMPLE_STRETCHES)), lambda i: F.substring("text", place(i), F.lit(STRETCH)))
    rows = sorted(sampled.select("lang", F.explode(stretches).alias("part")).distinct().collect())
    languages = sorted(counts)
    return train([r.part for r in rows], [languages.index(r.lang) for r in rows], len(languages)), languages


def identify(docs: DataFrame, net: Network | None, languages: list[str]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for their whole ``text``; ``docs`` must not have such columns."""

    def label(texts: list[str | None]) -> dict:
        found = predict(net, languages, texts) if net else ([UNKNOWN] * len(texts), [0.0] * len(texts))
        return {"lang_pred": found[0], "score": found[1]}

    return add_columns(docs, label, "lang_pred string, score double")


def held_out() -> Column:
    """A fixed fifth of all ids, which training never sees."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth is held out from training."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    net, languages = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), net, languages).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
