"""Catalog listings and steward notices. All names and addresses are made up for the tests."""

import json
import random
from xml.etree import ElementTree

import pytest

from quayside.jobs.raw import SCHEMAS
from quayside.operators import catalog_links
from quayside.operators.chains import START_NODE, compute_chain_positions
from quayside.operators.digests import build_digest_pages, build_steward_digests
from quayside.plans.notices import queue_digests, queue_notices
from quayside.sources.catalog import CatalogService, broken_listings, crawl_records
from quayside.sources.http import Client
from tests.support import SimulatedCrash, assert_rows, get_query_plan, crash_after

TABLE_SCHEMA = (
    "steward string, table_title string, collection_name string, iri string,"
    " columns array<struct<column_title: string, iri: string>>"
)


def extract_link_texts(html: str) -> list[str]:
    return [
        link.text for link in ElementTree.fromstring(f"<div>{html}</div>").iter("a")
    ]


@pytest.mark.parametrize("short_chain", [0, 8, 100])
def test_chain_traversal_stops_at_end_or_cycle(frame, short_chain):
    rng = random.Random(5)
    chains = {"headless": {"a": "b", "b": None}}
    for length in (1, 2, 3, 4, 7, 8, 9, 33):
        for tail_next in (None, "nowhere", START_NODE, "n1"):
            nodes = [START_NODE, *(f"n{n}" for n in range(1, length))]
            chains[f"{length} {tail_next}"] = dict(
                zip(nodes, [*nodes[1:], tail_next])
            ) | {"stray": rng.choice(nodes)}
    expected = []
    for name, successors in chains.items():
        path, node = [], START_NODE
        while node in successors and node not in path:
            path, node = [*path, node], successors[node]
        expected += [
            (name, visited, position) for position, visited in enumerate(path, start=1)
        ]
    links = frame(
        "c string, node string, next string",
        [(c, *link) for c in chains for link in chains[c].items()],
    )
    assert_rows(
        compute_chain_positions(links, ["c"], short_chain).join(
            links, ["c", "node"], "semi"
        ),
        expected,
    )


def test_crawl_paginates_and_handles_looping_and_invalid_tokens(frame):
    column = {
        "title": "c",
        "table": {"tableId": "t 1"},
        "collections": [{"collectionId": "x"}, {"collectionId": "y"}],
    }
    pages = {
        "sources/org": {"records": [{"id": "db"}, {"id": "db"}, {}]},
        "tables/db": {"records": [], "nextPageToken": "a&b"},
        "tables/db?next=a%26b": {
            "records": [{"id": "t 1", "title": "T"}],
            "nextPageToken": "a&b",
        },
        "columns/db/t%201": {"records": [column], "NextCursor": "gone"},
    }
    urls = {kind: kind + "/{}" for kind in ("sources", "tables", "columns")}
    service = CatalogService(
        urls,
        Client(
            lambda url: (200, json.dumps(pages[url])) if url in pages else (404, "")
        ),
    )
    responses = service.crawl(frame("parent string", [("org",)]))
    expected_columns = [
        ("columns", "db", "t 1", "c", None, collection) for collection in "xy"
    ]
    assert_rows(
        crawl_records(responses),
        [("tables", "db", "t 1", "T", None, None), *expected_columns],
    )
    expected_errors = [
        ("tables", "db", 2, "looping token"),
        ("columns", "db/t 1", 1, "dead token"),
    ]
    assert_rows(broken_listings(responses), expected_errors)


def test_small_tables_have_at_most_four_known_columns(frame):
    known = [(f"t{size}", "c", f"col{n}") for size in (4, 5, 9) for n in range(size)]
    flagged = frame(
        "table_title string, collection_name string, column_title string",
        known * 2 + [("t4", "c", "?")],
    )
    columns = frame(
        "table_id string, collection_id string, title string, iri string",
        [(*k, "i") for k in known],
    )
    small_tables = catalog_links.get_small_table_columns(flagged, columns)
    assert "WindowGroupLimit" in get_query_plan(small_tables)
    assert_rows(small_tables.selectExpr("table_title", "size(columns)"), [("t4", 4)])


def test_owner_is_first_steward_in_sort_order_with_matching_email(frame):
    contacts = [
        (None, "0@x.example"),
        ("b", "a@x.example"),
        ("B", None),
        ("B", "Z@x.example"),
        ("B", "y@x.example"),
    ]
    rows = [("t", "c", *contact) for contact in contacts] + [
        ("u", "c", None, "a@x.example")
    ]
    flagged = frame(
        "table_title string, collection_name string, steward string, steward_email string",
        rows,
    )
    assert_rows(
        catalog_links.get_table_owners(flagged),
        [("t", "c", "B", "y@x.example"), ("u", "c", None, None)],
    )


def test_digests_nest_only_short_lists_across_range_partitions(spark, frame):
    cases = {
        (29, 1): True,
        (30, 1): False,
        (20, 19): True,
        (20, 20): False,
        (3, 0): False,
        (200, 2): False,
    }
    tables, expected = [], []
    for (total, num_small), nested in cases.items():
        steward, titles = f"{total} {num_small}", [f"t{n:03}" for n in range(total)]
        large_titles = titles[: total - num_small]
        tables += [
            (
                steward,
                title,
                "c",
                "i",
                None if title in large_titles else [("col", "j")],
            )
            for title in titles
        ]
        nested_titles = [
            text for title in titles[total - num_small :] for text in (title, "col")
        ] + large_titles
        expected.append(
            (
                steward,
                total,
                num_small,
                nested,
                "\n".join(nested_titles if nested else titles),
            )
        )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        digests = build_steward_digests(
            frame(TABLE_SCHEMA, tables[::-1]), "https://catalog.example/"
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(digest[:5] for digest in digests) == sorted(expected)
    assert all(
        extract_link_texts(digest.html) == digest.link_titles.split("\n")
        for digest in digests
    )


def test_digest_markup(frame):
    owned_tables = [
        ("s", "<a>", "c", None, None),
        ("s", "P&L", "c", "t", [('"x"', 'k"')]),
    ]
    tables = frame(TABLE_SCHEMA, [*owned_tables, (None, "t", "c", "i", None)])
    html = (
        '<ol class="{x}"><li><a href="u/t/columns">P&amp;L</a>'
        '<ul><li><a href="u/k&quot;">&quot;x&quot;</a></li></ul></li>'
        '<li><a href="u//columns">&lt;a&gt;</a></li></ol>'
    )
    assert_rows(
        build_steward_digests(tables, "u/", '<ol class="{x}">{}</ol>').select("html"),
        [(html,)],
    )


def test_digest_pagination(frame):
    titles = {"a": "ba", "b": "edcba"}
    tables = frame(
        TABLE_SCHEMA,
        [
            (steward, title, "c", "i", None)
            for steward in titles
            for title in titles[steward]
        ],
    )
    pages = sorted(
        (*page[:4], "".join(extract_link_texts(page.html)))
        for page in build_digest_pages(tables, "u/", 2).collect()
    )
    assert pages == [
        ("a", 1, 1, 2, "ab"),
        ("b", 1, 3, 2, "ab"),
        ("b", 2, 3, 2, "cd"),
        ("b", 3, 3, 1, "e"),
    ]


@pytest.mark.parametrize("changes", [1, 2])
def test_retry_after_crash_does_not_duplicate_notices(frame, feed, changes):
    initial_ledger = [("told", "told@x.example"), (None, None), ("NEW", None)]
    feed.master("ledger").overwrite(
        frame("steward string, steward_email string", initial_ledger)
    )
    notices = frame(
        "steward string, email string",
        [("told", "other@x.example"), ("new", "new@x.example")],
    )
    crashing_feed = crash_after(feed, changes)
    with pytest.raises(SimulatedCrash):
        queue_notices(
            notices, crashing_feed.master("outbox"), crashing_feed.master("ledger")
        )
    for _ in range(2):
        queue_notices(notices, feed.master("outbox"), feed.master("ledger"))
    assert_rows(feed.master("outbox").read(), [("new", "new@x.example")])
    assert_rows(
        feed.master("ledger").read(), [*initial_ledger, ("new", "new@x.example")]
    )


def test_large_digest_is_paginated_and_queued_once(frame, feed):
    titles = [f"t{n}" for n in range(7)]
    flagged = frame(
        SCHEMAS["flagged_columns"],
        [(t, "c", None, None, "x", "desk", "d@x.example") for t in titles],
    )
    body = json.dumps(
        {
            "records": [
                {"id": title, "collections": [{"collectionId": "x"}]}
                for title in titles
            ]
        }
    )
    responses = frame(SCHEMAS["catalog_pages"], [(1, "tables", "db", None, 200, body)])

    def enqueue(feed):
        outbox = feed.master("outbox")
        ledger = feed.master("ledger")
        queue_digests(
            flagged,
            responses,
            outbox,
            ledger,
            base_url="u/",
            subject="Flags",
            page_size=3,
        )

    with pytest.raises(SimulatedCrash):
        enqueue(crash_after(feed, 3))
    enqueue(feed)
    queued = sorted(
        (row.subject, extract_link_texts(row.message))
        for row in feed.master("outbox").read().collect()
    )
    assert queued == [
        ("Flags (1/3)", titles[:3]),
        ("Flags (2/3)", titles[3:6]),
        ("Flags (3/3)", titles[6:]),
    ]
    assert_rows(feed.master("ledger").read(), [("desk", "d@x.example")])
