"""WARC archives with a two-level capture index.

Pages are written as gzip members of WARC files.  Equal payloads are stored once: the
others are revisit records.  The index sorts all captures by URL, with the host
reversed so that a site's pages stand together, into compressed blocks; a sparse
directory keeps the first and last key of each block.  A look-up of many URLs is a
Spark job: each searches the directory by bisection, reads the block it points to,
and then only the bytes of the records it found.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import map_rows, read, staged
from churnwise.session import scratch_path, ship_package

#: Smaller payloads are always stored.
REVISIT_BYTES = 1000
#: An archive is closed once it has this size.
ARCHIVE_BYTES = 64 << 20
#: Captures per index block.
BLOCK_LINES = 2000
CAPTURE = "key string, page_id long, archive string, offset long, length long"
CAPTURE_SCHEMA = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
INDEX_FILE = "first string, last string, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a local path or URI."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def url_key(url: str | None) -> str:
    """Sort key of a URL: host from right to left, then the rest, without the scheme."""
    rest = (url or "").partition("://")[2] or (url or "")
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:end].lower().split("."))) + ")" + rest[end:]


def record(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which has the HTTP header but no payload."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        head["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of RECORD from one uncompressed WARC record; of a stored payload, size and digest are measured."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    stored = fields["WARC-Type"] == "response"
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": len(payload) if stored else size,
        "payload_digest": hashlib.sha1(payload).hexdigest() if stored else digest,
        "payload": payload if stored else None,
    }


def _table(rows: list[dict] | list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*(r.values() if isinstance(r, dict) else r for r in rows)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; return the captures.

    Of equal payloads of at least REVISIT_BYTES the largest ``page_id`` is stored.  A null
    ``html`` is an empty payload.  A task that is run again writes new files, and only those
    of the run that counts are in the captures.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    digested = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(html).alias("digest"))
    large = digested.where(F.octet_length("html") >= REVISIT_BYTES)
    stored = staged(large.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    rows = digested.join(stored, "digest", "left").select(
        "page_id", "url", "html", "digest", F.expr("if(page_id < stored or page_id is null, stored, null)").alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        out, size, name = None, 0, ""
        for batch in batches:
            captures = []
            for start in range(0, batch.num_rows, 200):
                for row in batch.slice(start, 200).to_pylist():
                    if out is None or size >= ARCHIVE_BYTES:
                        if out:
                            out.close()
                        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    member = gzip.compress(record(**row, date=date), 5, mtime=0)
                    out.write(member)
                    captures.append((url_key(row["url"]), row["page_id"], name, size, len(member)))
                    size += len(member)
            yield _table(captures, CAPTURE_SCHEMA)
        if out:
            out.close()

    store, root = open_folder(folder)
    store.create_dir(root, recursive=True)
    return staged(rows.mapInArrow(write, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted, compressed index blocks under ``folder``; return a row per index file.

    Each file ends with its directory: first and last key and place of its blocks.
    """
    schema = pa.schema([(n, pa.string() if n in ("first", "last", "file") else pa.int64()) for n in ("first", "last", "file", "offset", "length")])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        name, size, lines, blocks, out = f"{uuid.uuid4().hex}.idx.gz", 0, [], [], None

        def put(rows: list) -> tuple[int, int]:
            nonlocal size, out
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            block = gzip.compress("\n".join(map(json.dumps, rows)).encode(), mtime=0)
            out.write(block)
            size += len(block)
            return size - len(block), len(block)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(row)
                if len(lines) == BLOCK_LINES:
                    blocks.append((lines[0][0], lines[-1][0], *put(lines)))
                    lines = []
        if lines:
            blocks.append((lines[0][0], lines[-1][0], *put(lines)))
        if blocks:
            place = put(blocks)
            out.close()
            yield _table([(blocks[0][0], blocks[-1][1], name, *place)], schema)

    ordered = captures.repartitionByRange("key", "archive", "offset").sortWithinPartitions("key", "archive", "offset")
    return staged(ordered.mapInArrow(write, INDEX_FILE), "capture-index")


def _block(store: fs.FileSystem, root: str, file: str, offset: int, length: int) -> list[list]:
    with store.open_input_file(f"{root}/{file}") as f:
        return [json.loads(line) for line in gzip.decompress(f.read_at(length, offset)).decode().split("\n")]


def look_up(urls: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """All captures of the URLs in the column ``url``, each once; URLs without captures have none.

    Keys are searched in order, so that a task reads neighbouring blocks and each of them
    once.  A key with captures in several index files is searched in each by itself.
    """
    files = sorted((r["last"], r["first"], r["file"], r["offset"], r["length"]) for r in index.collect())  # some 100,000s of captures each
    lasts, firsts = [f[0] for f in files], [f[1] for f in files]

    def place(columns: dict[str, list]) -> dict:
        found = [(i, k) for k in columns["key"] for i in range(bisect_left(lasts, k), bisect_right(firsts, k))]
        return {"file": [i for i, _ in found], "key": [k for _, k in found]}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        at, blocks, held, lines = None, [], None, []
        for batch in batches:
            found = []
            for file, key in zip(*(c.to_pylist() for c in batch.columns)):
                name = files[file][2]
                if file != at:
                    at, blocks = file, _block(store, root, *files[file][2:])
                for first, _, offset, length in blocks[bisect_left(blocks, key, key=itemgetter(1)) :]:
                    if first > key:
                        break
                    if held != (file, offset):
                        held, lines = (file, offset), _block(store, root, name, offset, length)
                    found += lines[bisect_left(lines, key, key=itemgetter(0)) : bisect_right(lines, key, key=itemgetter(0))]
                    if len(found) >= BLOCK_LINES:
                        yield _table(found, CAPTURE_SCHEMA)
                        found = []
            yield _table(found, CAPTURE_SCHEMA)

    keys = map_rows(urls.select("url"), lambda columns: {"key": [url_key(u) for u in columns["url"]]}, "key string").distinct()
    tasks = max(len(files), urls.sparkSession.sparkContext.defaultParallelism)
    placed = map_rows(keys, place, "file int, key string").repartitionByRange(tasks, "file", "key").sortWithinPartitions("file", "key")
    return staged(placed.mapInArrow(search, CAPTURE), "found-captures")


def read_archives(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of ``captures``, as RECORD; each task reads neighbouring ranges of the archives."""
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    records = pa.schema([(c.split()[0], k) for c, k in zip(RECORD.split(", "), kinds)])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        name, f = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                out = []
                for row in batch.slice(start, 200).to_pylist():
                    if row["archive"] != name:
                        if f:
                            f.close()
                        name = row["archive"]
                        f = store.open_input_file(f"{root}/{name}")
                    parsed = parse_record(gzip.decompress(f.read_at(row["length"], row["offset"])))
                    out.append(parsed if payloads else parsed | {"payload": None})
                yield _table(out, records)
        if f:
            f.close()

    # Captures are small, but what they stand for isn't: size the tasks by the archives.
    stored = captures.agg(F.sum("length")).first()[0] or 0
    tasks = max(-(-stored // ARCHIVE_BYTES), captures.sparkSession.sparkContext.defaultParallelism)
    places = captures.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return places.sortWithinPartitions("archive", "offset").mapInArrow(fetch, RECORD)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, index them, look all their URLs up, and describe every record as read back."""
    folder, pages = scratch_path(spark, "warc"), read(spark, tables_dir, "pages")
    index = write_index(write_archives(pages, folder), folder)
    return read_archives(look_up(pages, index, folder), folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
