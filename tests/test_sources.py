"""Order sources: API pages, paging rules, the streaming ingest, spreadsheets, CSV exports, fallback."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import tempfile
import zipfile

import pandas as pd
import pytest

from churnwise.sources import api, order_lines
from churnwise.streaming.api_pages import run_page_ingest
from churnwise.plans import jobs
from tests.conftest import assert_frames_match, duck, to_pandas


def _py_whole(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    return int(f) if f == int(f) else None


def _py_time(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def brute_force_orders(tables_dir: str) -> pd.DataFrame:
    """The normalised API orders computed with the json module, page by page."""
    pages = pd.read_parquet(os.path.join(tables_dir, "api_pages.parquet"))
    latest = {}
    for row in pages.itertuples():
        if row.http_status != 200:
            continue
        try:
            payload = json.loads(row.body)
        except ValueError:
            continue
        items = payload.get("data") if isinstance(payload, dict) else payload
        if not isinstance(items, list):
            continue
        if row.page_no not in latest or latest[row.page_no][0] < row.fetched_at:
            latest[row.page_no] = (row.fetched_at, items)
    out = []
    for page, (_, items) in latest.items():
        for item in items:
            cust = item.get("customer") if isinstance(item.get("customer"), dict) else {}
            cid = cust.get("id") if "id" in cust and cust.get("id") is not None else item.get("customer.id")
            if cid is None:
                cid = item.get("customer_id")
            when = item.get("created_at") if item.get("created_at") is not None else item.get("order_date")
            amount = item.get("total") if item.get("total") is not None else item.get("amount")
            try:
                amount = max(float(amount), 0.0)
            except (TypeError, ValueError):
                amount = 0.0
            cid, when = _py_whole(cid), _py_time(when)
            if cid is not None and when is not None:
                out.append((_py_whole(item.get("id")), int(page), cid, when, amount))
    return pd.DataFrame(out, columns=["order_id", "page_no", "customer_id", "invoice_date", "sales_amount"])


def _sorted(df):
    return df.sort_values(["page_no", "order_id", "invoice_date"]).reset_index(drop=True)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_normalized_orders_match_brute_force(spark, which, request):
    tables = request.getfixturevalue(which)
    got = _sorted(to_pandas(jobs.normalize_api_orders(spark, tables)))
    want = _sorted(brute_force_orders(tables))
    assert len(got) == len(want)
    assert (got["customer_id"].to_numpy() == want["customer_id"].to_numpy()).all()
    assert (pd.to_datetime(got["invoice_date"]) == pd.to_datetime(want["invoice_date"])).all()
    assert ((got["sales_amount"] - want["sales_amount"]).abs() < 1e-9).all()
    assert (got["sales_amount"] >= 0).all()


def _pages(spark, rows):
    # Made-up API fetches for the test.
    return spark.createDataFrame(
        [(p, dt.datetime(2024, 1, 1, 0, 0, s), st, b) for p, s, st, b in rows], api.FETCH_SCHEMA
    )


def test_unwrap_keeps_latest_usable_fetch_and_reports_failures(spark):
    full = json.dumps({"data": [{"id": 1}, {"id": 2}], "page": 1, "limit": 2})
    refetched = json.dumps([{"id": 3}, {"id": 4.0}])
    pages = _pages(
        spark,
        [
            (1, 1, 200, full),
            (2, 2, 429, '{"error": "rate_limited"}'),
            (2, 3, 200, json.dumps([{"id": 9}])),
            (2, 4, 200, refetched),
            (3, 5, 200, '{"data": [{"id": 5}'),
            (4, 6, 200, '{"page": 4}'),
        ],
    )
    got = sorted((r["page_no"], r["element_index"], r["envelope"], r["order_id"]) for r in api.unwrap_api_pages(pages).collect())
    assert got == [(1, 0, "data", 1), (1, 1, "data", 2), (2, 0, "list", 3), (2, 1, "list", 4)]
    reported = sorted((r["page_no"], r["reason"]) for r in api.unusable_fetches(pages).collect())
    assert reported == [(3, "malformed JSON"), (4, "object without a data array")]
    with pytest.raises(api.ApiPageError):
        api.paged_range(pages)
    kept = api.paged_range(pages, on_error="stop").select("page_no").distinct().collect()
    assert sorted(r["page_no"] for r in kept) == [1, 2]


def test_good_pages_before_a_missing_one_are_kept(spark):
    body = json.dumps({"data": [{"id": 1}], "limit": 1})  # made up for the test: every page is full
    for fetched, kept in (((1, 2, 4, 5), [1, 2]), ((2, 3), []), ((1, 3, 4), [1])):
        pages = _pages(spark, [(n, n, 200, "{" if n == 5 else body) for n in fetched])
        found = api.paged_range(pages, on_error="stop").select("page_no").collect()
        assert sorted(r["page_no"] for r in found) == kept
        with pytest.raises(api.ApiPageError):
            api.paged_range(pages)


def test_normalize_rules_on_made_up_records(spark):
    records = [
        {"id": 1, "customer": {"id": "20417"}, "total": "12.50", "created_at": "2021-07-12T12:00:00+02:00"},
        {"id": 2, "customer.id": 20418.0, "total": -3, "created_at": "2021-07-12T12:00:00Z"},
        {"id": 3, "customer_id": 20419, "amount": "n/a", "order_date": "2021-07-12 12:00:00"},
        {"id": 4, "customer_id": 20420, "amount": 1, "order_date": "soon"},
        {"id": 5, "total": 1, "created_at": "2021-07-12T12:00:00Z"},
        {"id": 6, "customer": {"id": 20421.5}, "total": 1, "created_at": "2021-07-12T12:00:00Z"},
    ]
    pages = _pages(spark, [(1, 1, 200, json.dumps({"data": records}))])
    got = {r["order_id"]: r for r in api.normalize_api_orders(api.unwrap_api_pages(pages)).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["invoice_date"] == dt.datetime(2021, 7, 12, 10, 0) and got[1]["sales_amount"] == 12.5
    assert got[2]["customer_id"] == 20418 and got[2]["sales_amount"] == 0.0
    assert got[3]["invoice_date"] == dt.datetime(2021, 7, 12, 12, 0) and got[3]["sales_amount"] == 0.0


def test_ingest_writes_snapshot_and_reads_it_back(spark, sf001):
    snapshot = os.path.join(tempfile.mkdtemp(prefix="snap-"), "api")
    pages = jobs.api_fetches(spark, sf001)
    first = api.ingest_api_orders(pages, snapshot)
    n = first.count()
    assert n == jobs.normalize_api_orders(spark, sf001).count()
    # A second run reads the snapshot even if the pages are gone.
    empty = spark.createDataFrame([], api.FETCH_SCHEMA)
    assert api.ingest_api_orders(empty, snapshot).count() == n


def test_stream_restart_gives_the_batch_result(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(root, "in")
    os.makedirs(src)
    pages = pd.read_parquet(os.path.join(sf001, "api_pages.parquet")).sort_values("fetched_at")
    half = len(pages) // 2
    pages.iloc[:half].to_parquet(os.path.join(src, "part-0.parquet"))
    run_page_ingest(spark, src, os.path.join(root, "latest"), os.path.join(root, "ckpt"))
    pages.iloc[half:].to_parquet(os.path.join(src, "part-1.parquet"))
    again = run_page_ingest(spark, src, os.path.join(root, "latest"), os.path.join(root, "ckpt"))
    got = _sorted(to_pandas(again))
    want = _sorted(to_pandas(jobs.normalize_api_orders(spark, sf001)))
    assert len(got) == len(want)
    assert (got["order_id"].to_numpy() == want["order_id"].to_numpy()).all()


def _xlsx(rows: list[list], sheet_name: str = "Orders") -> bytes:
    """A minimal made-up xlsx with inline strings and numbers."""

    def cell(ref, v):
        if isinstance(v, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    body = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r) if v is not None) + "</row>"
        for i, r in enumerate(rows)
    )
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="{sheet_name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def test_csv_exports_round_trip_to_the_typed_lines(spark, sf0001):
    lines = pd.read_parquet(os.path.join(sf0001, "invoice_lines.parquet"))
    out = tempfile.mkdtemp(prefix="csv-")
    headers = {v: k for k, v in order_lines.RETAIL_COLUMNS.items()}
    for name, part in lines.groupby("source_file"):
        part.drop(columns=["source_file"]).rename(columns=headers).to_csv(
            os.path.join(out, name), index=False, encoding="ISO-8859-1", errors="replace"
        )
    from_csv = order_lines.type_order_lines(order_lines.read_order_exports(spark, out))
    from_table = jobs.read_orders_csv(spark, sf0001)
    assert from_csv.count() == from_table.count()
    cols = ["customer_id", "invoice_date", "sales_amount"]
    assert from_csv.select(*cols).exceptAll(from_table.select(*cols)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_api_jobs_match_reference_sql(spark, which, request):
    tables = request.getfixturevalue(which)
    got = to_pandas(jobs.unwrap_api_pages(spark, tables))
    assert_frames_match(got, duck(tables, api.UNWRAP_API_PAGES_SQL), keys=["page_no", "element_index"])
    keys = ["page_no", "order_id", "customer_id", "invoice_date", "sales_amount"]
    want = duck(tables, api.NORMALIZE_API_ORDERS_SQL)
    assert_frames_match(to_pandas(jobs.normalize_api_orders(spark, tables)), want, keys=keys)
    assert_frames_match(to_pandas(jobs.orders_api_ingest(spark, tables)), want, keys=keys)
    loaded = to_pandas(jobs.load_orders(spark, tables))
    assert_frames_match(loaded, duck(tables, api.LOAD_ORDERS_FROM_API_SQL), keys=["customer_id", "invoice_date", "sales_amount"])


def _fake_api(url, token, params):
    """Made-up paged API for the test: 7 orders served in pages of the requested size."""
    orders = [{"id": i, "customer_id": 100 + i, "amount": 1.0, "order_date": "2024-01-0%d 10:00:00" % (i + 1)} for i in range(7)]
    page, limit = params["page"], params["limit"]
    assert token == "made-up-token"
    chunk = orders[(page - 1) * limit : page * limit]
    return 200, json.dumps({"data": chunk, "page": page, "limit": limit})


class _FakeOrdersApi(api.OrdersApiDataSource):
    fetch = staticmethod(_fake_api)


def test_paged_api_source_reads_every_page_once(spark):
    from churnwise.session import ship_package

    ship_package(spark)
    spark.dataSource.register(_FakeOrdersApi)
    pages = (
        spark.read.format("orders_api")
        .option("url", "http://api.invalid/v1/orders")
        .option("token", "made-up-token")
        .option("page_size", "3")
        .option("partitions", "2")
        .load()
    )
    orders = api.normalize_api_orders(api.unwrap_api_pages(pages)).collect()
    assert sorted(r["order_id"] for r in orders) == list(range(7))
    assert "made-up-token" not in repr(api.OrdersApiReader({"token": "made-up-token"}, _fake_api))
