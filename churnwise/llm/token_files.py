"""Token-id files in Simple-8b word-aligned coding.

A 64-bit word holds a 4-bit selector and as many ids as fit the other 60 bits at one
width: sixty 1-bit ids, or five of 12 bits, or a single long one.  Ids come in blocks of
1024 that start on a word, and the offsets of all blocks are stored, so that numpy
decodes every block of a frame at once.  Ids of more than 20 bits would widen their
neighbours; they are escaped: stored apart, with their places.

A file is a sequence of frames; each holds whole documents and can be read alone.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnwise.llm.common import read, staged
from churnwise.llm.warc import open_folder
from churnwise.session import scratch_path, ship_package

#: Ids per word, by selector.
COUNTS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
BLOCK = 1024
ESCAPE_BITS = 20
#: A frame is closed once it has this many ids, a file once it has this many bytes.
FRAME_IDS = 1 << 20
FILE_BYTES = 256 << 20
END_ID = 2
#: Bits of each id that isn't escaped.
WIDTHS = np.repeat(np.arange(ESCAPE_BITS + 1), [1, *(1 << b for b in range(ESCAPE_BITS))]).astype(np.uint8)
#: Pieces of text whose ids a task remembers.
REMEMBERED = 1_000_000
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Latin letters up to the end of the word, or a run of any characters but white space, with all white space before it;
#: or white space that ends a text.  The tokenizer splits white space by what follows it, and always splits before white
#: space and where letters end, so pieces get the same ids alone as in their text.  Python alone takes the separators
#: 1C to 1F for white space.
PIECE = re.compile(rf"[^\S\x1c-\x1f]*(?:[{LATIN}]++(?![^\W\d_])|[\S\x1c-\x1f]+)|[^\S\x1c-\x1f]+")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, first word of each block, places of escaped ids and those ids."""
    escaped = np.flatnonzero(ids >> ESCAPE_BITS)
    blocks = -(-len(ids) // BLOCK)
    table = np.zeros((blocks, BLOCK + max(COUNTS)), np.int64)
    flat = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0)  # the last id fills the last block
    flat[: len(ids)] = ids
    flat[flat >> ESCAPE_BITS > 0] = 0
    table[:, :BLOCK] = flat.reshape(-1, BLOCK)
    table[:, BLOCK:] = table[:, BLOCK - 1 : BLOCK]
    width = WIDTHS[table]
    widest, fits = np.zeros((blocks, BLOCK), np.uint8), np.zeros((blocks, BLOCK), np.uint8)
    for n in range(1, max(COUNTS) + 1):
        np.maximum(widest, width[:, n - 1 : n - 1 + BLOCK], out=widest)
        if n in COUNTS:
            fit = widest <= 60 // n
            if not fit.any():
                break
            fits[fit] = COUNTS.index(n)
    at, rows, steps = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(rows):  # one word of every unfinished block at a time
        selector = fits[rows, at]
        steps.append(np.stack([rows, at, selector]))
        at = at + np.array(COUNTS)[selector]
        rows, at = rows[at < BLOCK], at[at < BLOCK]
    row, start, selector = np.concatenate(steps, axis=1) if steps else np.zeros((3, 0), np.int64)
    order = np.argsort(row * BLOCK + start)
    row, start, selector = row[order], start[order], selector[order]
    words = selector.astype(np.uint64) << np.uint64(60)
    data, first = table.ravel().view(np.uint64), row * table.shape[1] + start
    for s, n in enumerate(COUNTS):
        own = np.flatnonzero(selector == s)
        at = first[own]
        for i in range(n if len(own) else 0):
            words[own] |= data[at + i] << np.uint64(i * (60 // n))
    return words, np.searchsorted(row, np.arange(blocks)), escaped, ids[escaped]


def unpack(words: np.ndarray, offsets: np.ndarray, escaped: np.ndarray, values: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    n = np.array(COUNTS)[selector]
    before = np.cumsum(n) - n
    row = np.repeat(np.arange(len(offsets)), np.diff(np.r_[offsets, len(words)]))
    start = before - before[offsets][row] if len(words) else before
    table = np.zeros((len(offsets), BLOCK + max(COUNTS)), np.int64)
    for s, count in enumerate(COUNTS):
        own, width = np.flatnonzero(selector == s), 60 // count
        for i in range(count if len(own) else 0):
            table[row[own], start[own] + i] = (words[own] >> np.uint64(i * width) & np.uint64((1 << width) - 1)).astype(np.int64)
    ids = table[:, :BLOCK].ravel()[:n_ids]
    ids[escaped] = values
    return ids


def to_frame(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """A frame: seven counts and sizes, then each part as little-endian numbers."""
    words, offsets, escaped, values = pack(ids)
    known = np.array([d is not None for d in doc_ids], "<u8")
    parts = [known, np.array([d or 0 for d in doc_ids], "<i8"), np.array(lengths, "<u8"), offsets.astype("<u8"), escaped.astype("<u8"), values.astype("<u8"), words.astype("<u8")]
    return b"".join([np.array([len(p) for p in parts], "<u8").tobytes(), *(p.tobytes() for p in parts)])


def from_frame(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, number of ids of each document, and all ids."""
    sizes = np.frombuffer(data, "<u8", 7).astype(np.int64)
    ends = 7 + np.cumsum(sizes)
    known, doc_ids, lengths, offsets, escaped, values, words = (np.frombuffer(data, "<i8", n, 8 * (e - n)) for n, e in zip(sizes.tolist(), ends.tolist()))
    ids = unpack(words.view("<u8"), offsets, escaped, values, int(lengths.sum()))
    return [d if k else None for d, k in zip(doc_ids.tolist(), known.tolist())], lengths, ids


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers; each piece is encoded once and remembered."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # A byte-level vocabulary writes each byte as one character, so ids tell how much text they cover.
        self.sizes = np.array([len(self.tokenizer.id_to_token(i)) for i in range(self.tokenizer.get_vocab_size())])
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        split = [PIECE.findall(t or "") for t in texts]
        new = list(set().union(*split).difference(self.known))
        # Pieces from white space to something else can be encoded in one go; others could join their neighbours.
        words, others = [], []
        for p in new:
            (words if p[0] in " \n" and not p[-1].isspace() else others).append(p)
        for start in range(0, len(others), 1000):
            part = others[start : start + 1000]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(part, found))
        for start in range(0, len(words), 20_000):
            part = words[start : start + 20_000]
            joined = ["".join(part[i : i + 200]) for i in range(0, len(part), 200)]
            ids = np.array([i for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False) for i in e.ids], "<u4")
            ends = np.cumsum([len(p.encode()) for p in part])
            cuts = np.r_[0, np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1] * 4
            data = ids.tobytes()
            self.known.update((p, data[a:b]) for p, a, b in zip(part, cuts[:-1].tolist(), cuts[1:].tolist()))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """One encoder per process and vocabulary."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into files under ``folder``, in ascending order of ``doc_id``.

    Returns a row per frame: ``file, offset, length``, its number of documents and ids, and
    ``start``, the ids of all frames before it.  A null text has only its end id; null ids
    come first, equal ones in order of a hash of their text.
    """
    ship_package(docs.sparkSession)
    names = ("part", "frame", "file", "offset", "length", "n_ids")
    schema = pa.schema([(n, pa.string() if n == "file" else pa.int64()) for n in names])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        tokens, end = encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        part, file, size, out, frames = TaskContext.get().partitionId(), "", 0, None, []
        doc_ids, held = [], []

        def close_frame() -> None:
            nonlocal file, size, out, doc_ids, held
            if out is None or size >= FILE_BYTES:
                if out:
                    out.close()
                file, size = f"{part:06d}-{uuid.uuid4().hex}.tokens", 0
                out = store.open_output_stream(f"{root}/{file}", compression=None)
            ids = np.frombuffer(b"".join(held), "<u4").astype(np.int64)
            frame = to_frame(doc_ids, [len(h) // 4 for h in held], ids)
            out.write(frame)
            frames.append((part, len(frames), file, size, len(frame), len(ids)))
            size, doc_ids, held = size + len(frame), [], []

        n = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = batch.slice(start, 200).to_pydict()
                for doc_id, ids in zip(rows["doc_id"], tokens.encode(rows["text"])):
                    doc_ids.append(doc_id)
                    held.append(ids + end)
                    n += len(held[-1]) // 4
                    if n >= FRAME_IDS:
                        close_frame()
                        n = 0
        if held:
            close_frame()
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in frames], k.type) for i, k in enumerate(schema)], schema=schema)

    store, root = open_folder(folder)
    store.create_dir(root, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    frames = staged(ordered.mapInArrow(write, "part long, frame long, file string, offset long, length long, n_ids long"), "token-frames")
    before = Window.orderBy("part", "frame").rowsBetween(Window.unboundedPreceding, -1)  # a row per million ids
    return frames.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(frames: DataFrame, folder: str) -> DataFrame:
    """Every document of ``frames``: ``doc_id, start, n_tokens`` and ``ids_crc32`` of its ids as 32-bit numbers."""
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()}

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['file']}") as f:
                    doc_ids, lengths, ids = from_frame(f.read_at(row["length"], row["offset"]))
                ends = np.cumsum(lengths)
                data, starts = memoryview(ids.astype("<u4").tobytes()), ends - lengths
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [doc_ids, starts + row["start"], lengths, crc]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    spread = frames.select("file", "offset", "length", "start").repartition(frames.sparkSession.sparkContext.defaultParallelism * 4, "file", "offset")
    return spread.mapInArrow(load, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe every document as read back."""
    folder = scratch_path(spark, "tokens")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(read(spark, tables_dir, "documents"), folder, vocabulary), folder)
