"""Orders from the paged orders API.

Fetches have the shape ``(page_no, fetched_at, http_status, body)`` whether
they come live from ``OrdersApiDataSource`` or from a recorded table of
responses.  ``unwrap_api_pages`` keeps, per page, the latest usable fetch and
explodes its orders; ``normalize_api_orders`` flattens the three record shapes
into transactions.  Bodies are parsed with built-in JSON functions on the
executors; only page-level keys are shuffled besides the one body per page.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.parsing import json_number, json_whole_number, utc_wall_time
from churnwise.functions.timing import filter_computed

log = logging.getLogger(__name__)

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("page_no", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

API_ORDER_COLUMNS = ("order_id", "page_no", "customer_id", "invoice_date", "sales_amount")


class ApiPageError(RuntimeError):
    """A page of the orders API never returned a usable response."""


def _parsed_fetch(pages: DataFrame) -> DataFrame:
    """Every fetch with what its body holds.  Later steps use the parsed fields, so each body is parsed once."""
    body = F.trim(F.col("body"))
    # A malformed object fills _corrupt_record instead of failing, so truncated bodies are caught
    # even when the parser could recover part of the data array.
    as_object = F.from_json(
        F.col("body"),
        "struct<data: array<string>, `limit`: bigint, _corrupt_record: string>",
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
    )
    parsed = pages.select(
        "page_no",
        "fetched_at",
        "http_status",
        body.startswith("[").alias("is_list"),
        body.startswith("{").alias("is_object"),
        F.when(body.startswith("["), F.from_json(F.col("body"), "array<string>")).alias("as_list"),
        F.when(body.startswith("{"), as_object).alias("as_object"),
    )
    is_list, is_object, as_list, as_object = (F.col(c) for c in ("is_list", "is_object", "as_list", "as_object"))
    object_ok = as_object.isNotNull() & as_object["_corrupt_record"].isNull()
    elements = F.when(is_list, as_list).when(is_object & object_ok, as_object["data"])
    envelope = F.when(is_list & as_list.isNotNull(), "list").when(
        is_object & object_ok & as_object["data"].isNotNull(), "data"
    )
    usable = (F.col("http_status") == 200) & envelope.isNotNull()
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status").cast("string")))
        .when(~(is_list | is_object), "not JSON")
        .when(is_object & ~object_ok, "malformed JSON")
        .when(is_list & as_list.isNull(), "malformed JSON")
        .when(is_object & as_object["data"].isNull(), "object without a data array")
    )
    return parsed.select(
        "page_no",
        "fetched_at",
        "http_status",
        usable.alias("usable"),
        envelope.alias("envelope"),
        elements.alias("elements"),
        as_object["limit"].alias("page_limit"),
        reason.alias("reason"),
    )


def _by_page(pages: DataFrame) -> DataFrame:
    """``pages`` spread over all tasks by number.  A few files, or a few MB, of JSON are a lot of work."""
    return pages.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "page_no")


def latest_usable_fetches(pages: DataFrame) -> DataFrame:
    """Per page_no, the latest usable fetch: page_no, fetched_at, envelope, elements, page_limit."""
    return _latest_usable(_parsed_fetch(_by_page(pages)))


def _latest_usable(parsed: DataFrame) -> DataFrame:
    # A filter on ``usable`` before the grouping would parse each body a second time.
    latest = parsed.groupBy("page_no").agg(
        F.max_by(F.struct("fetched_at", "envelope", "elements", "page_limit"), F.when(F.col("usable"), F.col("fetched_at"))).alias("f")
    )
    return latest.filter("f is not null").select("page_no", "f.fetched_at", "f.envelope", "f.elements", "f.page_limit")


def unusable_fetches(pages: DataFrame) -> DataFrame:
    """Unusable fetches with no later usable fetch of the same page: page_no, fetched_at, http_status, reason."""
    return _unusable(_parsed_fetch(pages))


def _unusable(parsed: DataFrame) -> DataFrame:
    last_good = parsed.filter("usable").groupBy("page_no").agg(F.max("fetched_at").alias("_good"))
    bad = parsed.filter(~F.col("usable"))
    return (
        bad.join(last_good, "page_no", "left")
        .filter(F.col("_good").isNull() | (F.col("_good") < F.col("fetched_at")))
        .select("page_no", "fetched_at", "http_status", "reason")
        .dropDuplicates(["page_no", "fetched_at"])
    )


def unwrap_api_pages(pages: DataFrame) -> DataFrame:
    """One row per order element of each page's latest usable fetch, in array order."""
    return _orders_of(latest_usable_fetches(pages))


def _orders_of(latest: DataFrame) -> DataFrame:
    exploded = latest.select("page_no", "envelope", F.posexplode("elements").alias("element_index", "element"))
    return exploded.select(
        F.col("page_no").cast("bigint"),
        F.col("element_index").cast("int"),
        "envelope",
        json_whole_number(F.get_json_object("element", "$.id")).alias("order_id"),
        "element",
    )


# Fields an order element may carry besides its time, read as JSON text in one parse per element.
ORDER_FIELDS_SCHEMA = "id string, customer string, `customer.id` string, customer_id string, total string, amount string"
TIME_FIELDS = ("created_at", "order_date")


def parse_api_orders(elements: DataFrame, time_fields: Sequence[str] = TIME_FIELDS) -> DataFrame:
    """Customer, UTC time without zone and non-negative amount of every order element.

    Customer: nested customer.id, else the literal key "customer.id", else
    customer_id.  Time: the first of ``time_fields`` that an order has.  Amount: total, else amount;
    missing, unreadable or negative give 0.  An unreadable customer or time is null.
    Each element is parsed once into text fields; only the small nested customer
    object is parsed again for its id.
    """
    times = "".join(f", `{name}` string" for name in time_fields)
    parsed = elements.select("order_id", "page_no", F.from_json("element", ORDER_FIELDS_SCHEMA + times).alias("o"))
    o = F.col("o")
    text = parsed.select(
        "order_id",
        "page_no",
        F.coalesce(F.get_json_object(o["customer"], "$.id"), o.getField("customer.id"), o["customer_id"]).alias("customer"),
        F.coalesce(*[o.getField(name) for name in time_fields]).alias("time"),
        F.coalesce(o["total"], o["amount"]).alias("amount"),
    )
    amount = F.greatest(F.coalesce(json_number("amount"), F.lit(0.0)), F.lit(0.0))
    return text.select(
        "order_id",
        "page_no",
        json_whole_number("customer").alias("customer_id"),
        utc_wall_time("time").alias("invoice_date"),
        amount.alias("sales_amount"),
    )


def normalize_api_orders(elements: DataFrame, time_fields: Sequence[str] = TIME_FIELDS) -> DataFrame:
    """Transactions from order elements; those without customer or time are dropped."""
    found = F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()
    return filter_computed(parse_api_orders(elements, time_fields), found)


def pages_never_loaded(pages: DataFrame) -> DataFrame:
    """``page_no`` of all pages without any usable fetch."""
    return _parsed_fetch(pages).groupBy("page_no").agg(F.max("usable").alias("ok")).filter("not ok").select("page_no")


def paged_range(pages: DataFrame, on_error: str = "raise") -> DataFrame:
    """The fetches of all pages, after checking that none is missing.

    A page between 1 and the last one without a usable fetch is an ``ApiPageError``,
    unless ``on_error='stop'``, which ends the data just before that page.  Short and
    empty pages count like any other; where paging ends is up to who fetches.
    """
    return _before_gap(pages, _parsed_fetch(pages), on_error, recorded=False)


def _before_gap(pages: DataFrame, parsed: DataFrame, on_error: str, recorded: bool) -> DataFrame:
    """``pages`` up to the first page without a usable fetch; ``parsed`` holds their parsed fetches."""
    if on_error not in ("raise", "stop"):
        raise ValueError("on_error must be 'raise' or 'stop'")
    if not recorded:
        pages, parsed = pages.filter("page_no >= 1"), parsed.filter("page_no >= 1")
    loaded = parsed.groupBy("page_no").agg(F.max("usable").alias("ok"))
    # Three numbers reach the driver, whatever the number of pages.
    top, n_usable, gap = loaded.agg(
        F.coalesce(F.max("page_no"), F.lit(0)), F.count_if("ok"), F.min(F.when(~F.col("ok"), F.col("page_no")))
    ).first()
    if not recorded and n_usable < top:  # the first gap is page 1 or follows a usable page
        usable = loaded.filter("ok").select("page_no")
        expected = usable.select((F.col("page_no") + 1).alias("page_no")).union(pages.sparkSession.range(1, 2))
        gap = expected.join(usable, "page_no", "left_anti").agg(F.min("page_no")).first()[0]
    if gap is None:
        return pages
    if on_error == "raise":
        raise ApiPageError(f"there is no usable response for page {gap}")
    return pages.filter(F.col("page_no") < gap)


def ingest_api_orders(
    pages: DataFrame,
    snapshot_path: str,
    on_error: str = "raise",
    time_fields: Sequence[str] = TIME_FIELDS,
    recorded: bool = False,
) -> DataFrame:
    """Normalised API orders, written once to ``snapshot_path`` and read from there afterwards.

    Later runs read the snapshot instead of calling the API again.  A page without a usable
    fetch is an ``ApiPageError``, or ends the data with ``on_error='stop'``.  So is a page that
    was never asked for, unless ``pages`` are ``recorded`` responses: all of those count,
    whatever their numbers.
    """
    from churnwise.session import cut_lineage, path_exists, write_once

    spark = pages.sparkSession
    if path_exists(spark, snapshot_path):
        return spark.read.parquet(snapshot_path)
    parsed = cut_lineage(_parsed_fetch(_by_page(pages)))  # a live API is read once; all checks use this copy
    rejected = _unusable(parsed).count()
    if rejected:
        log.warning("%d unusable API fetches were not followed by a usable one", rejected)
    elements = _orders_of(_latest_usable(_before_gap(parsed, parsed, on_error, recorded)))
    orders = cut_lineage(normalize_api_orders(elements, time_fields).select(*API_ORDER_COLUMNS))
    return orders if orders.isEmpty() else write_once(orders, snapshot_path)  # an empty load is tried again next time


# ---------------------------------------------------------------- live API reader

try:
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
except ImportError:  # pragma: no cover - older Spark without Python data sources
    DataSource = object
    DataSourceReader = object
    InputPartition = object


class _Pages(InputPartition):
    def __init__(self, first: int, last: int | None):
        self.first = first
        self.last = last


def _orders_on_page(body: str) -> tuple[int, bool] | None:
    """Number of orders on a page and whether it is the last one; None if it can't be used.

    Servers may grant fewer orders a page than asked for.  So a page is short only
    against the limit that it states itself, and a bare array is the last only if empty.
    """
    try:
        payload = json.loads(body)
    except ValueError:
        return None
    orders = payload.get("data") if isinstance(payload, dict) else payload
    if not isinstance(orders, list):
        return None
    limit = payload.get("limit") if isinstance(payload, dict) else None
    return len(orders), len(orders) < max(1, limit if isinstance(limit, int) else 1)


class OrdersApiReader(DataSourceReader):
    """Finds the last page by probing, then gives each task a range of pages.

    Probes double the page number until one is empty, then halve the gap, so their number
    grows with the logarithm of the pages.  The last task reads on until paging ends, in
    case orders came in meanwhile.
    """

    def __init__(self, options: dict[str, str], fetch):
        self.url = options.get("url", "")
        self._token = options.get("token", "")
        self.page_size = int(options.get("page_size", "5000"))
        self.max_pages = int(options.get("max_pages", "0"))  # 0: no limit
        self.n_partitions = int(options.get("partitions", "4"))
        self.retries = int(options.get("retries", "3"))
        self.bounds = {name: options[name] for name in ("from", "to") if options.get(name)}
        self.fetch = fetch

    def __repr__(self) -> str:
        return f"OrdersApiReader(url={self.url!r}, token=***)"

    def _fetches(self, page: int) -> Iterator[tuple[int, str, tuple[int, bool] | None]]:
        """Status, body and content of each attempt at a page, up to the first usable one."""
        for _ in range(self.retries + 1):
            status, body = self.fetch(self.url, self._token, {"page": page, "limit": self.page_size, **self.bounds})
            found = _orders_on_page(body) if status == 200 else None
            yield int(status), body, found
            if found:
                return

    def _has_orders(self, page: int) -> bool:
        *_, (status, _, found) = self._fetches(page)
        if not found:
            raise ApiPageError(f"there is no usable response for page {page} (status {status})")
        return found[0] > 0

    def _last_page(self) -> int:
        last, beyond = 0, 1
        while self._has_orders(beyond):
            if 0 < self.max_pages <= beyond:
                return self.max_pages
            last, beyond = beyond, 2 * beyond
        while beyond - last > 1:
            middle = (last + beyond) // 2
            last, beyond = (middle, beyond) if self._has_orders(middle) else (last, middle)
        return min(last, self.max_pages) if self.max_pages else last

    def partitions(self):
        last = self._last_page()
        size = max(1, -(-last // self.n_partitions))
        firsts = list(range(1, max(last, 1) + 1, size))
        return [_Pages(a, b - 1 if b else None) for a, b in zip(firsts, [*firsts[1:], None])]

    def read(self, partition: _Pages) -> Iterator[tuple]:
        page = partition.first
        while partition.last is None or page <= partition.last:
            found = None
            for status, body, found in self._fetches(page):
                yield (page, dt.datetime.now(dt.timezone.utc), status, body)
            if partition.last is None and (not found or found[1]):
                return
            if page == self.max_pages:
                if found and not found[1]:
                    raise ApiPageError(f"page {page}, the last one allowed, is full: there may be more orders")
                return
            page += 1


def http_fetch(url: str, token: str, params: dict) -> tuple[int, str]:
    """GET one page with a bearer token and a 30 s timeout; returns (status, body)."""
    import urllib.error
    import urllib.parse
    import urllib.request

    req = urllib.request.Request(
        f"{url}?{urllib.parse.urlencode(params)}", headers={"Authorization": f"Bearer {token}"}
    )
    try:
        with urllib.request.urlopen(req, timeout=30) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except OSError as err:
        return 0, f"transport error: {type(err).__name__}"


class OrdersApiDataSource(DataSource):
    """``spark.read.format("orders_api")``: fetches of the paged orders API as (page_no, fetched_at, http_status, body).

    Options: url, token, page_size (5000), max_pages (no limit), partitions (4),
    retries (3), from, to.  The token is used only in request headers.
    Subclasses may override ``fetch`` to use another transport.
    """

    fetch = staticmethod(http_fetch)

    @classmethod
    def name(cls) -> str:
        return "orders_api"

    def schema(self):
        return FETCH_SCHEMA

    def reader(self, schema):
        return OrdersApiReader(self.options, type(self).fetch)


_ISO_SQL = (
    "'^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(?::([0-5][0-9])(?:[.,]([0-9]+))?)?"
    "(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$'"
)


def _sql_whole(expr: str) -> str:
    # A JSON scalar rendered as text: whole numbers (optionally 20417.0 or 2.0417e4) as bigint.
    return (
        f"CASE WHEN regexp_matches(trim({expr}), '^[+-]?[0-9]+([.]0*)?([eE][+]?[0-9]+)?$') THEN "
        f"CASE WHEN TRY_CAST(trim({expr}) AS DOUBLE) = floor(TRY_CAST(trim({expr}) AS DOUBLE)) "
        f"THEN CAST(TRY_CAST(trim({expr}) AS DOUBLE) AS BIGINT) END END"
    )


def _sql_time(expr: str) -> str:
    t = f"trim({expr})"

    def part(i: int) -> str:
        return f"regexp_extract({t}, {_ISO_SQL}, {i})"

    zone = part(8)
    digits = f"regexp_replace({zone}, '[+:-]', '', 'g')"
    offset = (
        f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE (CASE WHEN starts_with({zone}, '-') THEN -1 ELSE 1 END) * "
        f"(CAST(substr({digits}, 1, 2) AS INT) * 60 + coalesce(TRY_CAST(substr({digits}, 3, 2) AS INT), 0)) END"
    )
    local = (
        f"try(make_timestamp(CAST({part(1)} AS BIGINT), CAST({part(2)} AS BIGINT), CAST({part(3)} AS BIGINT), "
        f"CAST({part(4)} AS BIGINT), CAST({part(5)} AS BIGINT), CAST('0' || {part(6)} || '.' || substr({part(7)}, 1, 6) || '0' AS DOUBLE)))"
    )
    return f"CASE WHEN regexp_matches({t}, {_ISO_SQL}) THEN {local} - to_minutes(CAST({offset} AS BIGINT)) END"


# Reference SQL (DuckDB) for API order elements and normalised orders over ``api_pages``.
API_ELEMENTS_SQL = """
WITH fetches AS (
  SELECT page_no, fetched_at, body,
         CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' THEN 'list'
              WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.data') = 'ARRAY' THEN 'data' END AS envelope
  FROM api_pages),
latest AS (
  SELECT page_no, envelope,
         CASE WHEN envelope = 'list' THEN CAST(body AS JSON) ELSE json_extract(body, '$.data') END AS arr
  FROM (SELECT *, row_number() OVER (PARTITION BY page_no ORDER BY fetched_at DESC) AS k
        FROM fetches WHERE envelope IS NOT NULL)
  WHERE k = 1),
elements AS (
  SELECT page_no, envelope, CAST(i AS INT) AS element_index, json_extract(arr, '$[' || i || ']') AS element
  FROM latest, (SELECT unnest(range(0, 100000)) AS i) AS r
  WHERE i < json_array_length(arr))
SELECT page_no, element_index, envelope,
""" + "       " + _sql_whole("json_extract(element, '$.id')::VARCHAR") + """ AS order_id, element
FROM elements"""

UNWRAP_API_PAGES_SQL = (
    "SELECT page_no, element_index, envelope, order_id FROM (" + API_ELEMENTS_SQL + ") AS e"
)

NORMALIZE_API_ORDERS_SQL = (
    "SELECT order_id, page_no, customer_id, invoice_date, sales_amount FROM (SELECT order_id, page_no, "
    + _sql_whole(
        "coalesce(json_extract_string(element, '$.customer.id'), json_extract_string(element, '$.\"customer.id\"'), "
        "json_extract_string(element, '$.customer_id'))"
    )
    + " AS customer_id, "
    + _sql_time("coalesce(json_extract_string(element, '$.created_at'), json_extract_string(element, '$.order_date'))")
    + " AS invoice_date, greatest(coalesce(CASE WHEN regexp_matches(trim(coalesce(json_extract_string(element, '$.total'), "
    "json_extract_string(element, '$.amount'))), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN "
    "TRY_CAST(trim(coalesce(json_extract_string(element, '$.total'), json_extract_string(element, '$.amount'))) AS DOUBLE) END, 0.0), 0.0) "
    "AS sales_amount FROM (" + API_ELEMENTS_SQL + ") AS e) AS n WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL"
)

# The source fallback picks the API whenever it yields orders; its transactions are then these rows.
LOAD_ORDERS_FROM_API_SQL = (
    "SELECT 'api' AS source, customer_id, invoice_date, sales_amount FROM (" + NORMALIZE_API_ORDERS_SQL + ") AS o"
)
