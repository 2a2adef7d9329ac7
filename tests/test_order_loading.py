"""Order sources that are missing, empty, limited or hold impossible times."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from churnwise.functions.parsing import order_line_time
from churnwise.plans import jobs
from churnwise.sources import api, rejects

FETCH = "page_no long, fetched_at timestamp, http_status int, body string"


def pages(spark, sizes):
    """Made-up API pages with full size 2."""
    order = '{"id": 1, "customer_id": 7, "amount": 5, "order_date": "2022-03-04 10:00:00"}'
    body = lambda n: '{"data": [' + ", ".join([order] * n) + '], "limit": 2}'
    return spark.createDataFrame([(i, dt.datetime(2022, 5, 1), 200, body(n)) for i, n in enumerate(sizes, 1)], FETCH)


def test_second_60_is_no_time(spark):
    rows = spark.createDataFrame([("3/7/2022 9:05:60",), ("2022-03-07 09:05:60",), ("3/7/2022 9:05:59",)], "t string")
    assert [r.t is None for r in rows.select(order_line_time(F.col("t")).alias("t")).collect()] == [True, True, False]


def capped_api(total: int, envelope: bool, fails: int = 0):
    """A made-up API that serves at most 250 orders a page, whatever it is asked for."""

    def fetch(url, token, params):
        page = params["page"]
        if page == fails:
            return 503, "busy"
        orders = [{"id": i, "customer_id": 7, "amount": 1, "order_date": "2022-03-04 10:00:00"} for i in range((page - 1) * 250, min(page * 250, total))]
        return 200, json.dumps({"data": orders, "limit": 250} if envelope else orders)

    return fetch


def read_all(options, fetch):
    reader = api.OrdersApiReader({"retries": "1", **options}, fetch)
    return [row for part in reader.partitions() for row in reader.read(part)]


@pytest.mark.parametrize("envelope", [True, False])
@pytest.mark.parametrize("total", [0, 3, 250, 251, 10_250, 10_001])
def test_every_order_is_read_once_from_a_server_that_caps_pages(total, envelope):
    for partitions in ("1", "4", "100"):
        found = [json.loads(body) for *_, body in read_all({"partitions": partitions}, capped_api(total, envelope))]
        ids = [o["id"] for page in found for o in (page["data"] if envelope else page)]
        assert sorted(ids) == list(range(total))


def test_page_limit_and_failed_pages_never_cut_silently(spark):
    with pytest.raises(api.ApiPageError):
        read_all({"max_pages": "3"}, capped_api(10_250, True))
    assert len(read_all({"max_pages": "3"}, capped_api(700, True))) == 3
    with pytest.raises(api.ApiPageError):
        read_all({}, capped_api(10_250, True, fails=4))  # met while looking for the last page
    fetched = spark.createDataFrame(read_all({}, capped_api(10_250, True, fails=7)), api.FETCH_SCHEMA)
    with pytest.raises(api.ApiPageError, match="page 7"):
        api.paged_range(fetched)
    assert api.unwrap_api_pages(api.paged_range(fetched, on_error="stop")).count() == 6 * 250


def test_short_and_empty_pages_in_the_middle_count(spark):
    recorded = pages(spark, [2, 1, 0, 2, 1])
    assert api.unwrap_api_pages(api.paged_range(recorded)).count() == 6


def test_recorded_pages_count_whatever_their_numbers(spark, tmp_path):
    numbers = F.when(F.col("page_no") == 1, 0).when(F.col("page_no") == 2, 7).otherwise(10_000)
    recorded = pages(spark, [2, 1, 2]).withColumn("page_no", numbers.cast("long"))
    recorded.write.parquet(str(tmp_path / "api_pages.parquet"))
    found = jobs.orders_api_ingest(spark, str(tmp_path))
    assert sorted(r.page_no for r in found.collect()) == [0, 0, 7, 10_000, 10_000]
    assert {r.source for r in jobs.load_orders(spark, str(tmp_path)).collect()} == {"api"}
    failed = recorded.withColumn("http_status", F.when(F.col("page_no") == 7, 503).otherwise(200))
    with pytest.raises(api.ApiPageError, match="page 7"):
        api.ingest_api_orders(failed, str(tmp_path / "failed"), recorded=True)
    kept = api.ingest_api_orders(failed, str(tmp_path / "kept"), on_error="stop", recorded=True)
    assert [r.page_no for r in kept.collect()] == [0, 0]


def test_iso_times_and_chosen_time_field(spark):
    times = ["2021-07-12T12:00Z", "2021-07-12T14:00:00.123456789+02", "2021-07-12T07:30:00,5-0430", "2021-07-12 12:00", "2021-07-12T12:00:60Z", "2021-07-12T12Z"]
    body = json.dumps([{"id": i, "customer_id": 7, "paid_at": t, "order_date": "2020-01-01 00:00:00"} for i, t in enumerate(times)])
    elements = api.unwrap_api_pages(spark.createDataFrame([(1, dt.datetime(2022, 5, 1), 200, body)], FETCH))
    found = {r.order_id: r.invoice_date for r in api.normalize_api_orders(elements, ["paid_at"]).collect()}
    noon = dt.datetime(2021, 7, 12, 12)
    assert found == {0: noon, 1: noon.replace(microsecond=123456), 2: noon.replace(microsecond=500000), 3: noon}
    assert {r.invoice_date.year for r in api.normalize_api_orders(elements).collect()} == {2020}


def test_empty_load_is_not_kept(spark, tmp_path):
    snapshot = str(tmp_path / "snapshot")
    assert api.ingest_api_orders(pages(spark, [0]), snapshot).count() == 0
    assert api.ingest_api_orders(pages(spark, [2, 1]), snapshot).count() == 3


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_kept_and_rejected_records_are_all_records(spark, which, request):
    tables = request.getfixturevalue(which)
    found = jobs.rejected_orders(spark, tables)
    n = {r["source"]: r["count"] for r in found.filter("reason <> 'unreadable'").groupBy("source").count().collect()}
    assert n["csv"] == jobs.read_orders_csv(spark, tables).count() - jobs.clean_orders(spark, tables).count()
    assert n["api"] == jobs.unwrap_api_pages(spark, tables).count() - jobs.normalize_api_orders(spark, tables).count()
    sheets = jobs.read_orders_xlsx(spark, tables)
    assert n["xlsx"] == sheets.filter("customer_id is null or invoice_date is null or sales_amount < 0").count()
    assert found.filter("source = 'api' and reason = 'negative amount'").isEmpty()
    readable = sheets.select("path").distinct().count()
    damaged = found.filter("source = 'xlsx' and reason = 'unreadable'").select("origin").collect()
    assert len(damaged) == spark.read.parquet(f"{tables}/workbooks.parquet").count() - readable


def test_pages_that_never_loaded_are_rejected(spark, tmp_path):
    made_up = [(1, 200, '[{"id": 5}]'), (2, 429, ""), (2, 200, "[]"), (3, 500, "")]
    fetched = spark.createDataFrame([(p, dt.datetime(2022, 5, 1, 0, 0, i), s, b) for i, (p, s, b) in enumerate(made_up)], FETCH)
    found = rejects.rejected_orders(None, fetched, None, str(tmp_path / "rejected")).collect()
    assert sorted(map(tuple, found), key=str) == [("api", "1", "5", "no customer"), ("api", "3", None, "unreadable")]
