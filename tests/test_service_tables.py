"""Paged services as tables. The service is a plain function, made up for the tests, that runs conditions in SQLite."""

import json
import sqlite3
import uuid
from contextlib import closing
from datetime import UTC, date, datetime
from decimal import Decimal
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql import datasource as filters
from pyspark.sql.functions import expr

from quayside.plans.portal_loads import load_service
from quayside.sources.http import Client
from quayside.sources.paged import DIALECTS, PagedService
from quayside.sources.service_filters import combine_filters, get_pushdown_conditions
from quayside.sources.service_tables import read_service_table
from tests.support import assert_rows

SCHEMA = "n int, town string"
RECORDS = [{"n": n, "town": ["O'Hara", "Ross", None][n % 3]} for n in range(30)]


@pytest.fixture
def serve(tmp_path):
    """Return a fake service factory (page size 4) and a function that returns the filters sent since its last call."""
    seen_files = set()

    def make_service(dialect_name, records=RECORDS, page_cap=4, applies_filter=True):
        dialect = DIALECTS[dialect_name]

        def connection(url):
            params = dict(parse_qsl(urlsplit(url).query))
            matches = records
            (tmp_path / uuid.uuid4().hex).write_text(
                where := params.get(dialect.where, "")
            )
            if where and dialect_name == "ckan":
                matches = [
                    record
                    for record in records
                    if all(record[k] in v for k, v in json.loads(where).items())
                ]
            elif where and applies_filter:
                with closing(sqlite3.connect(":memory:")) as database:
                    filter_sql = (
                        f"SELECT 1 FROM (SELECT :n AS n, :town AS town) WHERE {where}"
                    )
                    matches = [
                        record
                        for record in records
                        if database.execute(filter_sql, record).fetchone()
                    ]
            page = matches[int(params.get(dialect.offset, 0)) :][:page_cap]
            features = [
                {"properties": record, "geometry": {"type": "Point"}} for record in page
            ]
            payloads = {
                "ckan": {"result": {"total": len(matches), "records": page}},
                "socrata": (
                    [{"count": str(len(matches))}] if "$select" in params else page
                ),
                "feature": {"count": len(matches), "features": features},
            }
            return 200, json.dumps(payloads[dialect_name])

        return PagedService(
            "https://data.example/t",
            dialect_name,
            "n",
            Client(connection, max_concurrent=3),
            page_size=4,
        )

    def drain_sent_filters():
        new_files = set(tmp_path.iterdir()) - seen_files
        seen_files.update(new_files)
        return {path.read_text() for path in new_files}

    return make_service, drain_sent_filters


@pytest.mark.parametrize(
    ("dialect", "sent", "offsets"),
    [
        ("ckan", '{"town": ["O\'Hara"]}', [0, 4, 4, 8]),
        ("socrata", "n < 27 AND n >= 4 AND town = 'O''Hara'", [0, 0, 4, 4]),
        ("feature", "n < 27 AND n >= 4 AND town = 'O''Hara'", [0, 0, 4, 4]),
    ],
)
def test_filters_are_pushed_down_to_count_and_page_requests(
    feed, serve, dialect, sent, offsets
):
    make_service, drain_sent_filters = serve
    where = expr(
        'n >= 4 AND n < 27 AND town = "O\'Hara" AND n % 2 = 0 AND page_offset < 100'
    )
    staged_df = load_service(
        make_service(dialect), feed, "t", SCHEMA, where=where
    ).read()
    assert_rows(
        staged_df,
        [(offset, n, "O'Hara") for offset, n in zip(offsets, (6, 12, 18, 24))],
    )
    assert drain_sent_filters() == {sent}


def test_pushed_filters_do_not_leak_between_queries(spark, serve):
    make_service, drain_sent_filters = serve
    df = read_service_table(spark, make_service("socrata"), SCHEMA).select("n")
    assert drain_sent_filters() == set()
    for query_df, expected, expected_filter in [
        (df.where("n > 99"), [], "n > 99"),
        (df.where("n < 2"), [0, 1], "n < 2"),
        (df, range(30), ""),
    ]:
        assert_rows(query_df, zip(expected))
        assert drain_sent_filters() == {expected_filter}
    assert_rows(df.where("n = 1").union(df.where("n > 28")), [(1,), (29,)])
    assert df.rdd.getNumPartitions() == 3


def test_values_are_cast_to_schema_types(spark, serve):
    make_service, drain_sent_filters = serve
    valid = {
        "n": "7",
        "fee": "1.5",
        "edited": 86_400_000,
        "day": "2024-02-29T10:00:00.000",
        "open": "true",
        "x": [1],
    }
    invalid = {
        "n": 2**40,
        "fee": "free",
        "edited": "soon",
        "day": {},
        "open": "ajar",
        "x": None,
    }
    schema = "n int, fee decimal(6, 2), edited timestamp, day date, open boolean, x string, geometry string"
    df = read_service_table(
        spark, make_service("feature", [valid, invalid], applies_filter=False), schema
    )
    typed_row = (
        0,
        7,
        Decimal("1.5"),
        datetime(1970, 1, 2, tzinfo=UTC),
        date(2024, 2, 29),
        True,
        "[1]",
        '{"type":"Point"}',
    )
    assert_rows(df, [typed_row, (0, *[None] * 6, typed_row[-1])])
    assert drain_sent_filters() == {"1=1"}
    predicate = "edited > TIMESTAMP '1970-01-01 12:00:00Z' AND fee <= 2 AND day = '2024-02-29' AND geometry LIKE '%Point%'"
    assert_rows(df.where(predicate), [typed_row])
    assert drain_sent_filters() == {
        "day IS NOT NULL AND edited > TIMESTAMP '1970-01-01 12:00:00' AND fee <= 2.00"
    }


def test_truncated_pages_raise(spark, serve):
    with pytest.raises(Exception, match="has 3 of 4 records"):
        read_service_table(spark, serve[0]("ckan", page_cap=3), SCHEMA).collect()


@pytest.mark.parametrize(
    ("given", "in_sql", "in_ckan"),
    [
        (filters.In(("a",), (1, 2)), "a IN (1, 2)", '{"a": [1, 2]}'),
        (filters.Not(filters.In(("a",), (1, 2))), "a NOT IN (1, 2)", None),
        (filters.Not(filters.EqualTo(("a",), 1e-7)), "a <> 0.0000001", None),
        (filters.IsNotNull(("a",)), "a IS NOT NULL", None),
        (filters.EqualTo(("b; DROP",), 1), None, '{"b; DROP": [1]}'),
        (filters.IsNull(("a",)), None, None),
        (filters.Not(filters.EqualTo(("a",), "x")), None, None),
        (filters.GreaterThan(("a",), "x"), None, None),
        (filters.LessThan(("a",), float("inf")), None, None),
        (filters.LessThan(("a",), datetime(2024, 1, 1, microsecond=5)), None, None),
        (filters.In(("a",), (1, None)), None, None),
        (filters.In(("a",), tuple(range(500))), None, None),
        (filters.StringContains(("a",), "x"), None, None),
        (filters.EqualTo(("unknown",), 1), None, None),
    ],
)
def test_filter_translation_per_dialect(given, in_sql, in_ckan):
    for dialect, expected in {
        "socrata": in_sql,
        "feature": in_sql,
        "ckan": in_ckan,
    }.items():
        assert (
            combine_filters(
                dialect,
                None,
                get_pushdown_conditions(dialect, [given], ["a", "b; DROP"]),
            )
            == expected
        )


def test_pushdown_preserves_service_base_filter():
    assert (
        combine_filters("feature", "a = 1 OR b = 2", {"c > 3"})
        == "(a = 1 OR b = 2) AND c > 3"
    )
    assert json.loads(
        combine_filters("ckan", '{"a": 1}', {'{"a": [2]}', '{"b": [3]}'})
    ) == {"a": 1, "b": [3]}
