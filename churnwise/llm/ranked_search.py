"""Ranked word search over a length-stratified index.

Documents of similar length share a normaliser, and all documents with the same one form
a stratum.  Within a stratum a word's impact depends on its frequency alone, so it is
worked out once per frequency.  The index is cut into blocks of a few megabytes of text.
A search goes through the blocks side by side: in each one, the greatest impacts of a
stratum bound what its documents can score, the most promising strata are visited first,
and those that can't reach a query's best documents so far are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnwise.llm.common import map_rows, read, slices, staged
from churnwise.session import ship_package

BEST = 20
#: Bytes to terms: digits, letters in lower case and all beyond ASCII stay, the others separate terms.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b) in digits + ascii_letters else 32 for b in range(256))
#: Bytes of text in an index block.
BLOCK_BYTES = 16 << 20
#: Query terms, with repeats, that one pass over the index answers.
QUERY_TERMS = 1_000_000
#: Cells of the table of weights, terms by queries, that a task holds.
WEIGHT_CELLS = 4_000_000
DOCS_AT_ONCE = 512
INDEX = "block long, term string, n_docs long, docs array<int>, tfs array<int>, doc_ids array<long>, norms array<int>"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, with only A-Z lower-cased."""
    return (text or "").encode().translate(TERM_BYTES).split()


def _index_block(number: int, ids: list[int], texts: list[str | None], total_docs: int, total_terms: int, schema: pa.Schema) -> pa.RecordBatch:
    """One row with the block's documents, by normaliser, then one for each term in it."""
    words, ends, kept = [], [0], []
    for doc_id, text in zip(ids, texts):
        words += terms_of(text)
        if len(words) > ends[-1]:
            ends.append(len(words))
            kept.append(doc_id)
    lengths, kept = np.diff(ends), np.array(kept, np.int64)
    norms = np.array([75 + 25 * n * total_docs // total_terms for n in lengths.tolist()], np.int64)
    order = np.lexsort((kept, norms))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    norms = norms[order]
    coded = pa.array(words, pa.string()).dictionary_encode()
    alphabetical = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(alphabetical), np.int64)
    rank[alphabetical] = np.arange(len(alphabetical))
    pairs, tf = np.unique(rank[coded.indices.to_numpy()] * len(order) + np.repeat(place, lengths), return_counts=True)
    term, doc = np.divmod(pairs, max(1, len(order)))
    by_tf = np.lexsort((doc, tf, norms[doc], term))
    ends = np.searchsorted(term, np.arange(len(rank) + 1))
    first, none = pa.array([None], pa.list_(pa.int32())), pa.nulls(len(rank))

    def lists(values: np.ndarray) -> pa.Array:
        return pa.concat_arrays([first, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[by_tf], pa.int32()))])

    columns = {
        "block": pa.array(np.full(len(rank) + 1, number)),
        "term": pa.concat_arrays([pa.array([None], pa.string()), coded.dictionary.take(pa.array(alphabetical))]),
        "n_docs": pa.array(np.append(len(order), np.diff(ends))),
        "docs": lists(doc),
        "tfs": lists(tf),
        "doc_ids": pa.concat_arrays([pa.array([kept[order]], pa.list_(pa.int64())), none.cast(pa.list_(pa.int64()))]),
        "norms": pa.concat_arrays([pa.array([norms], pa.list_(pa.int32())), none.cast(pa.list_(pa.int32()))]),
    }
    return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in schema], schema=schema)


def build_index(docs: DataFrame) -> DataFrame:
    """The index of all ``docs`` (``doc_id``, ``text``), written to the shared scratch folder.

    A block's first row has no ``term``: it holds the ``doc_ids`` and normalisers
    (``norms``) of its documents, numbered from 0 in order of normaliser.  Each other row
    lists the documents (``docs``) that hold a term and how often (``tfs``), by stratum,
    then frequency.  Documents without terms or without ``doc_id`` are left out; repeated
    rows are documents of their own.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    sizes = map_rows(texts.select("text"), lambda rows: {"n": [len(terms_of(t)) for t in rows["text"]]}, "n long")
    total_docs, total_terms = sizes.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    ship_package(docs.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(INDEX))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for part in (p for batch in batches for p in slices(batch, max_bytes=BLOCK_BYTES)):
            ids += part.column("doc_id").to_pylist()
            texts += part.column("text").to_pylist()
            size += part.nbytes
            if size >= BLOCK_BYTES:
                yield _index_block(number, ids, texts, total_docs, total_terms, schema)
                number, ids, texts, size = number + 1, [], [], 0
        if ids and total_terms:
            yield _index_block(number, ids, texts, total_docs, total_terms, schema)

    return staged(texts.mapInArrow(index, INDEX), "search-index")


class Weights:
    """Weights of some queries' terms: ``table`` has a row per term and a column per query."""

    def __init__(self, queries: dict[int, dict[str, int]]):
        self.numbers = np.array(list(queries))
        self.terms = {t: i for i, t in enumerate(sorted({t for found in queries.values() for t in found}))}
        self.cells = [(self.terms[t], i, w) for i, found in enumerate(queries.values()) for t, w in found.items()]

    def table(self) -> np.ndarray:
        row, column, weight = np.array(self.cells, np.int64).reshape(-1, 3).T
        total = np.zeros(len(self.numbers), np.int64)
        np.add.at(total, column, weight)
        # an impact is below 10^6, so doubles add up all scores exactly unless a query is enormous
        table = np.zeros((len(self.terms), len(self.numbers)), np.float64 if total.max() * 10**6 < 2**53 else np.int64)
        table[row, column] = weight
        return table


def _groups(queries: dict[int, dict[str, int]]) -> list[Weights]:
    """``queries`` in groups whose table of weights stays small."""
    groups, group, terms = [], {}, 0
    for number in sorted(queries, key=lambda q: len(queries[q])):
        terms += len(queries[number])
        if group and terms * (len(group) + 1) > WEIGHT_CELLS:
            groups.append(Weights(group))
            group, terms = {}, len(queries[number])
        group[number] = queries[number]
    return [*groups, Weights(group)] if group else groups


def _best_in_block(weights: Weights, names: list[str], n_docs: np.ndarray, doc: np.ndarray, tf: np.ndarray, doc_ids: np.ndarray, norms: np.ndarray, best: int) -> tuple:
    """The ``best`` documents of a block for each query: query number, document id, score."""
    known = np.array([weights.terms.get(name, -1) for name in names], np.int64)
    term = np.repeat(known, n_docs)
    order = np.flatnonzero(term >= 0)
    order = order[np.argsort(doc[order], kind="stable")]
    doc, tf, term, table = doc[order], tf[order].astype(np.int64), term[order], weights.table()
    frequency, same = np.unique((norms[doc] << 32) + tf, return_inverse=True)
    norm, frequency = frequency >> 32, frequency & 0xFFFFFFFF
    impact = (1_000_000_000 * frequency // (1000 * frequency + 12 * norm))[same].astype(table.dtype)
    starts = np.flatnonzero(np.diff(norms, prepend=-1))
    starts = np.concatenate([np.arange(a, b, DOCS_AT_ONCE) for a, b in zip(starts, [*starts[1:], len(norms)])])
    cuts = np.searchsorted(doc, [*starts, len(norms)])
    parts, bounds = [], []
    for a, b in zip(cuts, cuts[1:]):
        present, column = np.unique(term[a:b], return_inverse=True)
        greatest = np.zeros(len(present), table.dtype)
        np.maximum.at(greatest, column, impact[a:b])
        parts.append((present, column))
        bounds.append(greatest @ table[present])
    bounds = np.array(bounds)
    top = np.zeros((best, table.shape[1]), table.dtype)  # best scores so far; the last one must be reached
    found = []
    for i in np.argsort(-bounds.sum(axis=1), kind="stable"):
        hopeful = np.flatnonzero((bounds[i] >= top[-1]) & (bounds[i] > 0))
        a, b, first = cuts[i], cuts[i + 1], starts[i]
        if not len(hopeful):
            continue
        present, column = parts[i]
        held = np.zeros((doc[b - 1] - first + 1, len(present)), table.dtype)
        held[doc[a:b] - first, column] = impact[a:b]
        scores = held @ table[np.ix_(present, hopeful)]
        row, query = np.nonzero((scores >= top[-1, hopeful]) & (scores > 0))
        found.append((hopeful[query], row + first, scores[row, query]))
        top[:, hopeful] = -np.sort(-np.concatenate([top[:, hopeful], scores]), axis=0)[:best]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    query, row, score = map(np.concatenate, zip(*found))
    order = np.lexsort((doc_ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < best
    return weights.numbers[query[kept]], doc_ids[row[kept]], score[kept].astype(np.int64)


def search(index: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each of ``queries`` (``item_id``, ``text``): ``item_id, rank, doc_id, score``.

    Only documents that share a term with the query are returned, equal scores by
    ascending ``doc_id``.  Equal rows of ``queries`` count once; different texts of one
    ``item_id`` are taken together.  A null text has no terms, so no results.
    """
    spark = index.sparkSession
    total = index.where("term is null").agg(F.sum("n_docs")).first()[0] or 0
    words = map_rows(
        queries.select(F.to_json(F.struct("item_id")).alias("item"), "text").distinct(),
        lambda rows: {"item": [i for i, t in zip(rows["item"], rows["text"]) for _ in terms_of(t)], "term": [w for t in rows["text"] for w in terms_of(t)]},
        "item string, term string",
    )
    words = staged(words.groupBy("item", "term").agg(F.count("*").alias("n")), "query-terms")
    passes = max(1, math.ceil((words.agg(F.sum("n")).first()[0] or 0) / QUERY_TERMS))
    share = F.pmod(F.xxhash64("item"), F.lit(passes))
    found = [_search_pass(index, words.where(share == i), total, best) for i in range(passes)]
    found = reduce(DataFrame.union, found)
    items = queries.select("item_id", F.to_json(F.struct("item_id")).alias("item")).distinct()
    ranked = found
    for key in (["item", F.pmod("doc_id", F.lit(64))], ["item"]):  # in two steps, so that no task sorts the results of all blocks
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "doc_id")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(items, "item").select("item_id", "rank", "doc_id", "score")


def _search_pass(index: DataFrame, words: DataFrame, total: int, best: int) -> DataFrame:
    """Results of some queries' terms (``item``, ``term``, ``n``), about QUERY_TERMS at most, from each block."""
    rows = words.collect()
    terms = sorted({r.term for r in rows})
    wanted = index.sparkSession.createDataFrame([(t,) for t in terms], "term string")
    held = index.where(F.col("term").between(terms[0], terms[-1]) if terms else F.lit(False)).join(F.broadcast(wanted), "term")
    holders = dict(held.groupBy("term").agg(F.sum("n_docs")).collect())
    queries: dict[str, dict[str, int]] = {}
    for item, term, n in rows:
        if term in holders:
            weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holders[term] + 1)))
            queries.setdefault(item, {})[term] = n * weight
    items = list(queries)
    groups = _groups(dict(enumerate(queries.values())))

    def search_block(block: pa.Table) -> pa.Table:
        is_term = pc.is_valid(block["term"])
        own, rows = block.filter(pc.invert(is_term)), block.filter(is_term)
        flat = {c: pc.list_flatten(t[c]).to_numpy() for c, t in (("doc_ids", own), ("norms", own), ("docs", rows), ("tfs", rows))}
        names, sizes = rows["term"].to_pylist(), rows["n_docs"].to_numpy()
        found = [_best_in_block(g, names, sizes, flat["docs"], flat["tfs"], flat["doc_ids"], flat["norms"].astype(np.int64), best) for g in groups if names]
        item = [items[q] for numbers, _, _ in found for q in numbers.tolist()]
        ids, scores = ([x for part in found for x in part[i].tolist()] for i in (1, 2))
        return pa.table({"item": pa.array(item, pa.string()), "doc_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.int64())})

    blocks = index.where("term is null").unionByName(held)
    return blocks.groupBy("block").applyInArrow(search_block, "item string, doc_id long, score long")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return search(build_index(read(spark, tables_dir, "documents")), read(spark, tables_dir, "benchmark"))
