"""Web sources. The services are plain functions that are made up for the tests; nothing uses the network."""

import io
import json
import re
import time
from datetime import UTC, datetime
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, isnotnull

from quayside import CheckFailed, ServiceError
from quayside.operators.columns import is_long_text
from quayside.operators.geocode import geocode
from quayside.plans.geocoding import geocode_addresses
from quayside.plans.layer_loads import load_live_layer
from quayside.plans.portal_loads import (
    load_ckan,
    load_continued_results,
    load_portal_query,
)
from quayside.plans.promotion import MergeKey, promote_replace
from quayside.sources.databases import NamedFrames
from quayside.sources.geocoders import ServiceProvider
from quayside.sources.http import Client, HttpConnection
from quayside.sources.paged import DIALECTS, PagedService
from quayside.sources.portals import LivePortal
from quayside.sources.responses import get_latest_pages
from tests.support import SimulatedCrash, assert_rows, executed_plans, crash_after

RESPONSE_SCHEMA = "response_id bigint, resource string, page_offset int, page_limit int, status int, body string"


def make_numbers_service(total, page_cap=1000):
    """Return a client for a fake service that serves ``range(total)`` in any dialect and requires ``n >= 0`` as its filter."""

    def connection(url):
        params = dict(parse_qsl(urlsplit(url).query))
        if "n >= 0" not in params.values():
            return 400, "{}"
        offset = int(
            params.get("offset")
            or params.get("$offset")
            or params.get("resultOffset")
            or 0
        )
        limit = int(
            params.get("limit")
            or params.get("$limit")
            or params.get("resultRecordCount")
            or 0
        )
        page = range(total)[offset : offset + min(limit, page_cap)]
        if "filters" in params:
            return 200, json.dumps(
                {"result": {"total": total, "records": [{"n": n} for n in page]}}
            )
        if "$where" in params:
            return 200, json.dumps(
                [{"count": str(total)}]
                if "$select" in params
                else [{"n": str(n)} for n in page]
            )
        return 200, json.dumps(
            {"count": total, "features": [{"properties": {"n": n}} for n in page]}
        )

    return Client(connection, backoff_seconds=0, max_concurrent=2)


@pytest.mark.parametrize("dialect", DIALECTS)
@pytest.mark.parametrize("total", [0, 2, 3, 4, 6])
def test_pagination_reads_each_record_exactly_once(spark, dialect, total):
    service = PagedService(
        "https://data.example/n?id=1",
        dialect,
        "n",
        make_numbers_service(total),
        3,
        "n >= 0",
    )
    assert_rows(
        service.read(spark, "n int, absent string"),
        [(n // 3 * 3, n, None) for n in range(total)],
    )


def test_truncated_pages_raise(spark):
    service = PagedService(
        "https://data.example/n",
        "ckan",
        "n",
        make_numbers_service(6, page_cap=2),
        3,
        "n >= 0",
    )
    with pytest.raises(ServiceError, match="4 of 6"):
        service.responses(spark)


def test_retries_are_bounded_and_only_for_transient_errors():
    def make_client(*responses):
        remaining = iter(responses)
        return Client(lambda _: next(remaining), attempts=4, backoff_seconds=0)

    assert make_client((None, None), (429, ""), (200, "[1,"), (200, "[1]")).require(
        "u"
    ).document == [1]
    assert make_client((404, "{}")).get("u").attempts == 1
    with pytest.raises(ServiceError, match="https://data.example/x in 4 attempts"):
        make_client(*[(503, "")] * 4).require("https://data.example/x?hidden=1")
    error_response = 200, '{"error": {"code": 498}}'
    assert make_client(error_response, (200, "[2]")).require("u").document == [2]
    with pytest.raises(ServiceError, match="in 4 attempts"):
        make_client(*[error_response] * 4).require("u")
    with pytest.raises(ValueError, match="http"):
        HttpConnection()("file:///anything")


def test_connection_reports_statuses_and_timeouts_and_omits_headers_on_redirect(
    monkeypatch,
):
    def fake_urlopen(request, timeout):
        assert (request.unredirected_hdrs, timeout) == (
            {"X-key": "made up for the test"},
            5,
        )
        if request.selector == "/slow":
            raise TimeoutError
        if request.selector == "/busy":
            raise HTTPError(request.full_url, 429, "", {}, io.BytesIO(b"later"))
        return addinfourl(io.BytesIO('"é"'.encode()), {}, request.full_url, 200)

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    connection = HttpConnection({"X-Key": "made up for the test"}, timeout_seconds=5)
    responses = [
        connection(f"https://data.example/{path}") for path in ("fine", "busy", "slow")
    ]
    assert responses == [(200, '"é"'), (429, "later"), (None, None)]


def test_fetch_limits_concurrency_and_request_rate(spark):
    def connection(_):
        return 200, json.dumps([TaskContext.get().partitionId(), time.time()])

    client = Client(connection, max_concurrent=2, requests_per_second=20)
    responses_df = client.fetch(spark.range(22).selectExpr("string(id) AS url"))
    partition_ids, timestamps = zip(
        *(json.loads(response.body) for response in responses_df.collect())
    )
    assert len(set(partition_ids)) == 2
    assert max(timestamps) - min(timestamps) >= 0.99
    assert sorted(timestamps) == sorted(
        json.loads(response.body)[1] for response in responses_df.collect()
    )


def test_ckan_load_stops_at_first_partial_page_and_quarantines_failed_pages(
    frame, feed
):
    def make_page(*ids):
        return json.dumps({"result": {"records": [{"_id": n} for n in ids]}})

    attempts = [
        (0, 200, make_page(0, 0)),
        (0, 200, make_page(1, 1)),
        (0, 200, make_page(7, 7)[:-1]),
        (0, 503, make_page(8, 8)),
    ]
    attempts += [
        (2, None, None),
        (2, 429, "<html>"),
        (4, 200, make_page(5)),
        (6, 200, make_page(9, 9)),
    ]
    responses_df = frame(
        RESPONSE_SCHEMA,
        [
            (n, "r", offset, 2, *response)
            for n, (offset, *response) in enumerate(attempts)
        ],
    )
    assert_rows(
        load_ckan(responses_df, feed, "t").read(), [("r", 1), ("r", 1), ("r", 5)]
    )
    assert_rows(feed.quarantine("t").read(), [("r", 2, 2)])
    with pytest.raises(CheckFailed, match="incomplete"):
        load_ckan(
            responses_df.where("page_offset < 4"), feed, "t", require_complete=True
        )
    assert feed.staging("t").read().count() == 3


@pytest.fixture
def portal():
    results = {
        "q a&b": [{"n": 1}],
        "q c": [{"owner": {"name": "x"}, "n": 2.5}],
        "q none": [],
        "q": [{"n": 9}],
    }
    results["q busy"] = {"error": "try later"}

    def connection(url):
        if url == "https://portal.example/saved/7":
            return 200, json.dumps({"body": "q %LOOP_LOOP%"})
        query = dict(parse_qsl(urlsplit(url).query))["query"]
        return (200, json.dumps(results[query])) if query in results else (400, "")

    return LivePortal(
        "https://portal.example/sql",
        "https://portal.example/saved",
        Client(connection, 2, 0),
    )


def test_loop_results_are_appended_by_column_name(frame, feed, portal):
    for values in (["a&b", "none", "a&b"], ["c", "broken", "busy"]):
        loop_values_df = frame("v string", list(zip(values)))
        staging = load_portal_query(
            portal, feed, "t", "sql", saved_query="7", loop_values=loop_values_df
        )
    assert_rows(
        staging.read().select("loop_value", "n", "owner_name"),
        [("a&b", 1.0, None), ("c", 2.5, "x")],
    )
    assert_rows(
        feed.quarantine("t").read().select("resource"), [("broken",), ("busy",)]
    )


def test_empty_or_failed_result_leaves_staging_unchanged(frame, feed, portal):
    feed.staging("t").overwrite(frame("old int", [(1,)]))
    load_portal_query(portal, feed, "t", "sql", query="q none")
    for options in ({"query": "q none", "accept_empty": False}, {"query": "broken"}):
        with pytest.raises(CheckFailed):
            load_portal_query(portal, feed, "t", "sql", **options)
    assert_rows(feed.staging("t").read(), [(1,)])
    assert_rows(load_portal_query(portal, feed, "t", "sql", query="q").read(), [(9,)])


def test_pagination_follows_next_links_on_same_host_only(feed):
    def make_sparql_result(event_type):
        return {
            "results": {
                "bindings": [{"event_type": {"type": "literal", "value": event_type}}]
            }
        }

    pages = {
        "q?query=a": make_sparql_result("") | {"next": "./more"},
        "more": make_sparql_result("x"),
    }
    pages["q?query=b"] = {"next": "https://elsewhere.example/more"}
    client = Client(lambda url: (200, json.dumps(pages[url.rpartition("/")[2]])))
    portal = LivePortal("https://portal.example/q", client=client)
    staged_df = load_portal_query(portal, feed, "t", "sparql", query="a").read()
    assert staged_df.columns == ["event_type_value"]
    assert_rows(staged_df, [("",), ("x",)])
    with pytest.raises(Exception, match="another host"):
        load_portal_query(portal, feed, "t", "sparql", query="b")


def test_follows_all_continuation_token_styles_and_isolates_failures_per_query(
    frame, feed
):
    continuations = {
        "long": [
            {"next": "1"},
            {"nextUrl": None, "nextExists": True, "NEXT_OFFSET": 2},
            {"nextPageToken": ""},
        ],
        "dead": [{"NextLink": "7"}],
        "loop": [{"next": "1"}, {"next": "1"}],
        "down": [],
    }

    def connection(url):
        params = dict(parse_qsl(urlsplit(url).query))
        pages = continuations[params["query"]]
        page = int(params.get("next", 0))
        return (
            (200, json.dumps({"records": [{"n": page}]} | pages[page]))
            if page < len(pages)
            else (404, "")
        )

    portal = LivePortal("https://portal.example/q", client=Client(connection))
    queries_df = frame(
        "resource string, query string",
        [(None if name == "long" else name, name) for name in continuations],
    )
    expected = [(None, 1, None, 0), (None, 2, "next", 1), (None, 3, "NEXT_OFFSET", 2)]
    expected += [("dead", 1, None, 0), ("loop", 1, None, 0), ("loop", 2, "next", 1)]
    assert_rows(load_continued_results(portal, queries_df, feed, "t").read(), expected)
    expected_errors = [
        ("dead", 1, "dead token"),
        ("loop", 2, "looping token"),
        ("down", 0, "no first page"),
    ]
    assert_rows(feed.quarantine("t").read(), expected_errors)
    with pytest.raises(CheckFailed, match="breaks off"):
        load_portal_query(portal, feed, "t", "sql", query="dead")


def test_get_latest_pages_does_not_sort_or_shuffle_response_bodies(spark):
    columns = [
        "id AS response_id",
        "nullif(id % 90, 0) AS page",
        "200 AS status",
        "format_string('[%d]', id) AS body",
    ]
    with executed_plans(spark) as plans:
        pages_df = get_latest_pages(spark.range(100).selectExpr(*columns), ["page"])
        assert_rows(
            pages_df.select("page", "body"),
            [(n % 90 or None, f"[{n}]") for n in range(10, 100)],
        )
    assert not re.search(
        r"\) (Exchange|Sort\w*)[^\n]*\nInput[^\n]*body", "".join(plans)
    )


def test_live_layer_load_combines_base_filter_with_watermark(feed):
    def make_feature(object_id, day, hour):
        edited_ms = int(datetime(2024, 5, day, hour, tzinfo=UTC).timestamp() * 1000)
        return {
            "properties": {"OBJECTID": object_id, "edited": edited_ms},
            "geometry": None,
        }

    features_by_filter = {
        "open = 1": [make_feature(1, 1, 9), make_feature(2, 2, 1)],
        "(open = 1) AND (edited > DATE '2024-05-02')": [
            make_feature(2, 3, 9),
            make_feature(3, 2, 1),
        ],
    }

    def connection(url):
        features = features_by_filter[dict(parse_qsl(urlsplit(url).query))["where"]]
        return 200, json.dumps({"count": len(features), "features": features})

    service = PagedService(
        "https://maps.example/0/query",
        "feature",
        "OBJECTID",
        Client(connection),
        where="open = 1",
    )
    for _ in range(2):
        load_live_layer(service, feed, "t", update_column="edited")
        (result,) = promote_replace(feed, ["t"], MergeKey(["OBJECTID"]))
    assert (result.deleted, result.inserted) == (1, 2)
    assert_rows(
        feed.master("t").read().select("OBJECTID", "pull_no"), [(1, 1), (2, 2), (3, 2)]
    )
    assert is_long_text(feed.master("t").read().schema["geometry_wkt"])


def test_geocoder_caches_responses_and_retries_only_failures(frame, feed):
    def connection(url):
        payload = {
            "candidates": [{"location": {"x": 1, "y": 2}}] if "1%20elm" in url else []
        }
        return (503, "") if "down" in url else (200, json.dumps(payload))

    cache_table = feed.master("replies")
    provider = ServiceProvider(
        "https://geocoder.example/find",
        cache_table,
        Client(connection, 2, backoff_seconds=0),
    )
    addresses_df = frame(
        "full_address string", [("1 Elm",), ("1 ELM",), ("unknown",), ("down",)]
    )
    for _ in range(2):
        assert_rows(
            geocode(addresses_df, provider).where(isnotnull("latitude")),
            [("1 Elm", 1, 2), ("1 ELM", 1, 2)],
        )
    expected = [(1, "1 elm", 1), (1, "unknown", 1), (1, "down", 2), (2, "down", 2)]
    assert_rows(cache_table.read().select("reply_id", "address", "attempts"), expected)


def test_geocoding_rerun_backfills_rows_missed_during_outage(frame, feed):
    def run_geocoding(failing_address):
        def connection(url):
            payload = {
                "candidates": (
                    [] if "nowhere" in url else [{"location": {"x": 1, "y": 2}}]
                )
            }
            return (503, "") if failing_address in url else (200, json.dumps(payload))

        provider = ServiceProvider(
            "https://geocoder.example", feed.master("replies"), Client(connection, 1)
        )
        source = NamedFrames(
            {
                "t": frame(
                    "id int, line string",
                    [(1, "elm"), (1, "oak"), (2, "oak"), (3, "nowhere")],
                )
            }
        )
        return geocode_addresses(source, feed, "t", "id", col("line"), provider).read()

    assert_rows(run_geocoding(failing_address="oak"), [(3, "nowhere", None, None)])
    assert_rows(
        run_geocoding(failing_address="none"),
        [
            (1, "elm", 1, 2),
            (1, "oak", 1, 2),
            (2, "oak", 1, 2),
            (3, "nowhere", None, None),
        ],
    )


def test_geocoding_resumes_from_cached_responses_after_crash(spark, feed):
    def run_geocoding(feed):
        client = Client(lambda _: (200, '{"candidates": []}'))
        provider = ServiceProvider(
            "https://geocoder.example",
            feed.master("replies"),
            client,
            requests_per_save=20,
        )
        return geocode(
            spark.range(50).selectExpr("string(id) AS full_address"), provider
        )

    with pytest.raises(SimulatedCrash):
        run_geocoding(crash_after(feed, 3))
    assert 0 < feed.master("replies").read().count() < 50
    assert run_geocoding(feed).count() == 50
    assert_rows(
        feed.master("replies").read().select("address"), [(str(n),) for n in range(50)]
    )
