"""Tests for the live readers, using stub clients that replay recorded pages and return 404 for any other request."""

from urllib.parse import parse_qsl, urlsplit

from quayside.jobs import portals, raw, stewards
from quayside.plans.portal_loads import load_portal_query
from quayside.sources.catalog import CatalogService, crawl_records
from quayside.sources.http import Client
from quayside.sources.portals import LOOP_PLACEHOLDER, LivePortal
from tests.support import assert_matches_sql, run_sql


def make_replay_client(data_dir, from_clause, request_columns, query_params):
    _, pages = run_sql(
        data_dir,
        f"SELECT {request_columns}, body FROM ({raw.latest_valid_response_sql(from_clause, request_columns)})",
    )
    responses = {page[:-1]: (200, page[-1]) for page in pages}
    return Client(
        lambda url: responses.get(
            tuple(map(dict(parse_qsl(urlsplit(url).query)).get, query_params)),
            (404, ""),
        )
    )


def test_live_crawl_matches_recorded_responses(spark, data_dir):
    client = make_replay_client(
        data_dir,
        "catalog_pages",
        "kind, parent, page_token",
        ["kind", "parent", "next"],
    )
    urls = {
        kind: f"https://catalog.example/list?kind={kind}&parent={{}}"
        for kind in ("sources", "tables", "columns")
    }
    organisations_df = (
        raw.read(spark, data_dir, "catalog_pages")
        .where("kind = 'sources'")
        .select("parent")
    )
    crawled_df = crawl_records(CatalogService(urls, client).crawl(organisations_df))
    assert_matches_sql(crawled_df, data_dir, stewards.CRAWLED_RECORDS_SQL)


def test_live_query_loop_matches_recorded_responses(spark, data_dir, feed):
    client = make_replay_client(
        data_dir, "portal_pages WHERE api = 'sql'", "resource", ["query"]
    )
    portal = LivePortal("https://portal.example/sql", client=client)
    loop_values_df = (
        raw.read(spark, data_dir, "portal_pages")
        .where("api = 'sql'")
        .select("resource")
    )
    staging = load_portal_query(
        portal, feed, "t", "sql", query=LOOP_PLACEHOLDER, loop_values=loop_values_df
    )
    staged_df = raw.read_table_or_empty(
        staging, f"loop_value string, {portals.DATASET_USAGE_COLUMNS}"
    )
    assert_matches_sql(staged_df, data_dir, portals.DATASET_USAGE_SQL)
