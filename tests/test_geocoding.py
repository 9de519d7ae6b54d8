import json
import random
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from quayside.functions.geometry import GEOMETRY_SCHEMA
from quayside.jobs import addresses
from quayside.operators import geocode
from quayside.operators.near_matches import suggest_addresses
from quayside.plans.geocoding import (
    geocode_addresses,
    geocode_changes,
    geocode_misses,
    report_failures,
    report_regions,
    report_suggestions,
)
from quayside.sources.databases import NamedFrames
from tests.support import assert_rows, read_raw_rows, collect_rows

POINT = "point_id bigint, address string, longitude double, latitude double"
REPLY_SCHEMA = "reply_id bigint, address string, status int, body string"


def make_reply(*locations):
    return json.dumps(
        {"candidates": [{"location": location} for location in locations]}
    )


@dataclass
class SpyProvider:
    """Provider wrapper that records the requested addresses."""

    provider: geocode.Provider
    asked: list = field(default_factory=list)

    def locate(self, addresses_df):
        self.asked += sorted(address for (address,) in collect_rows(addresses_df))
        return self.provider.locate(addresses_df)


@pytest.fixture
def register(frame):
    points = [
        (1, "1 ELM", 9.0, None),
        (3, "1 elm", 3.0, 3.0),
        (2, " 1  Elm", 1.0, 2.0),
        (4, None, 0.0, 0.0),
    ]
    return SpyProvider(geocode.RegisterProvider(frame(POINT, points)))


@pytest.fixture
def run(frame, feed, register):
    def geocode_rows(rows, **kwargs):
        source = NamedFrames({"t": frame("id int, line string", rows)})
        return geocode_addresses(
            source, feed, "t", "id", col("line"), register, **kwargs
        )

    return geocode_rows


def test_geocodes_only_new_ids_and_deduplicates_addresses(run, register):
    first = [(1, "1 Elm"), (1, "1 Elm"), (2, "1 ELM"), (3, "nowhere"), (None, "no id")]
    run(first)
    geocodes = run([*first, (3, "1 Elm"), (4, "new")])
    misses = [(3, "nowhere", None, None), (4, "new", None, None)]
    assert_rows(geocodes.read(), [(1, "1 Elm", 1, 2), (2, "1 ELM", 1, 2), *misses])
    assert register.asked == ["1 elm", "nowhere", "new"]
    last_change = geocodes.as_change()
    assert run(first).as_change() == last_change
    assert run([], refresh=True).as_change() == last_change
    assert_rows(run([(3, "1 Elm")], refresh=True).read(), [(3, "1 Elm", 1, 2)])


def test_upserts_geocodes_only_for_ids_with_changed_addresses(
    frame, feed, register, either_join
):
    first = [(1, "typo"), (2, "stays"), (3, "purged"), (4, "one of two")]
    second = [
        (1, "1 Elm"),
        (2, "stays"),
        (4, "one of two"),
        (4, "other"),
        (5, "new"),
        (None, "no id"),
    ]
    for rows in (first, second, second):
        source = NamedFrames({"t": frame("id int, line string", rows)})
        geocodes = geocode_changes(source, feed, "t", "id", col("line"), register)
    assert_rows(
        geocodes.read(),
        [
            (1, "1 Elm", 1, 2),
            *[(*pair, None, None) for pair in [(3, "purged"), *second[1:5]]],
        ],
    )
    assert register.asked[len(first) :] == ["1 elm", "new", "one of two", "other"]
    assert geocodes.as_change().number == 2


def test_fallback_provider_tries_each_unmatched_address_once(frame, feed, run):
    run([(1, "1 Elm"), (2, "Oak"), (3, "Ash"), (4, "Fir")])
    replies = [
        (1, "oak", 200, make_reply({"x": 1, "y": 0.5})),
        (2, "ASH", 200, make_reply({"x": 1, "y": 1})),
    ]
    replies.append((3, "ash", 503, ""))
    provider = SpyProvider(geocode.RecordedProvider(frame(REPLY_SCHEMA, replies)))
    triangle = {"type": "Polygon", "coordinates": "[[[0, 0], [4, 0], [0, 4], [0, 0]]]"}
    regions = frame(
        f"shape_id int, geometry {GEOMETRY_SCHEMA}, county string",
        [(7, triangle, "Zol")],
    )
    for where in ("id < 4", None, None):
        geocodes = geocode_misses(feed, "t", "id", provider, regions, where=where)
    assert provider.asked == ["ash", "oak", "fir"]
    assert geocodes.as_change().number == 2
    assert_rows(
        geocodes.read(),
        [
            (2, "Oak", 1, 0.5, 7, "Zol"),
            (3, "Ash", *[None] * 4),
            (4, "Fir", *[None] * 4),
        ],
    )


def test_failure_report(frame, feed, run, tmp_path):
    run([(1, "1 Elm"), (2, "Oak"), (2, "Ash"), (3, "Fir"), (4, "Yew")])
    source = NamedFrames(
        {
            "t": frame(
                "id int, status string",
                [(1, "open"), (2, "open"), (2, "open"), (3, "closed")],
            )
        }
    )
    where = "t.status IS DISTINCT FROM 'closed' AND full_address != 'Ash'"
    report = report_failures(
        source, feed, "t", "id", str(tmp_path), source_columns=["status"], where=where
    )
    assert_rows(report, [(2, "Oak", "open"), (2, "Oak", "open"), (4, "Yew", None)])
    lines = {
        line
        for part in tmp_path.glob("*.csv")
        for line in part.read_text().splitlines()
    }
    assert lines == {"id,full_address,status", "2,Oak,open", "4,Yew,NA"}


def test_suggestions_are_reported_for_stored_unmatched_addresses(frame, feed, run):
    run([(1, "1 Elm"), (2, "2 Oka St"), (3, "2 OKA St"), (4, "nowhere")])
    report = report_suggestions(feed, "t", frame(POINT, [(8, "2 OAK ST", 0.0, 0.0)]))
    assert_rows(
        report.read(),
        [("2 oka st", 2, 8, "2 OAK ST", 2), ("nowhere", 1, None, None, None)],
    )


def test_duplicate_regions_resolve_to_lowest_shape_id(frame, feed):
    triangle = {"type": "Polygon", "coordinates": "[[[0, 0], [4, 0], [0, 4], [0, 0]]]"}
    regions = frame(
        f"shape_id int, geometry {GEOMETRY_SCHEMA}, county string",
        [(9, triangle, "Ben"), (7, triangle, "Zol")],
    )
    source = NamedFrames({"t": frame("x int, y int", [(1, 1), (9, 9), (1, None)])})
    report = report_regions(source, feed, "t", regions, coordinates=["x", "y"])
    assert_rows(
        report.read(), [(1, 1, 7, "Zol"), (9, 9, None, None), (1, None, None, None)]
    )


def test_reply_outcomes(frame):
    found = make_reply({"x": 1, "y": 2.5}, {"x": 0, "y": 0})
    error = '{"error": {"code": 498}}'
    cases = [
        (200, found, "found", 1.0, 2.5, None),
        (None, found, "error", None, None, None),
        (200, found[:-1], "error", None, None, None),
        (200, None, "error", None, None, None),
        (500, error, "error", None, None, 498),
        (200, error, "no_candidates", None, None, 498),
        (200, make_reply(), "no_candidates", None, None, None),
        (200, '{"candidates": null}', "no_candidates", None, None, None),
        (200, "[]", "no_candidates", None, None, None),
        (200, "null", "no_candidates", None, None, None),
        (200, '{"candidates": [null]}', "no_location", None, None, None),
        (200, make_reply(None, {"x": 1, "y": 2}), "no_location", None, None, None),
        (200, make_reply({"x": "1", "y": 2}), "no_location", None, None, None),
    ]
    replies = frame("status int, body string", [case[:2] for case in cases])
    assert_rows(geocode.with_top_candidate(replies), cases)


def test_finds_address_changes(frame):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 6, 1)
    history = [(1, 1, early, "Elm"), (1, 2, early, "Oak"), (1, 3, late, " ELM")]
    history += [(2, 1, early, "Elm"), (2, 1, late, "Oak")]
    history += [(3, 1, late, "Elm"), (3, 4, None, "Ash"), (3, 4, early, "Bay")]
    history += [
        (3, 4, late, "oak"),
        (3, 4, late, "Yew"),
        (None, 1, None, "a"),
        (None, 2, None, "b"),
    ]
    history_df = frame("id int, load int, at timestamp_ntz, line string", history)
    assert_rows(
        geocode.find_address_changes(history_df, "id", col("line"), "load", "at"),
        [(3, 1, 4, "Yew")],
    )


def edit_distance(first: str, second: str) -> int:
    prev_row = list(range(len(second) + 1))
    for i, a in enumerate(first, start=1):
        row = [i]
        for j, b in enumerate(second, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def brute_force_matches(lines: list[str], points: list[tuple]) -> list[tuple]:
    def normalize(line):
        return " ".join(filter(None, line.lower().split(" ")))

    def blocking_key(line):
        return line.split(" ")[0], line.split(" ")[-1]

    blocks = defaultdict(list)
    for point_id, line, *coordinates in points:
        if line is not None and None not in coordinates:
            blocks[blocking_key(normalize(line))].append((point_id, line))
    expected = []
    for query, row_count in Counter(map(normalize, lines)).items():
        scored = [
            (edit_distance(query, normalize(line)), point_id, line)
            for point_id, line in blocks[blocking_key(query)]
        ]
        distance, point_id, line = min(
            (entry for entry in scored if entry[0] <= 2), default=(None, None, None)
        )
        if distance != 0:
            expected.append((query, row_count, point_id, line, distance))
    return expected


@pytest.mark.parametrize("crowded_block", [0, 8, 1000])
def test_blocking_and_deletion_strategies_match_brute_force(frame, crowded_block):
    rng = random.Random(2)

    def make_address():
        return (
            f"{rng.choice('12')} {''.join(rng.choices('abÉ😀 ', k=rng.randrange(9)))} 9"
        )

    lines = [make_address() for _ in range(250)] + [",", "1", ""]
    points = [
        (n, make_address(), 0.0, rng.choice([0.0, 0.0, None])) for n in range(150)
    ] + [(999, None, 0.0, 0.0)]
    addresses_df = frame("full_address string", list(zip(lines)))
    suggestions = suggest_addresses(
        addresses_df, frame(POINT, points), crowded_block=crowded_block
    )
    assert_rows(suggestions, brute_force_matches(lines, points))


def test_service_request_suggestions_match_brute_force(spark, data_dir):
    requests = [
        {name: value or "" for name, value in row.items()}
        for row in read_raw_rows(data_dir, "service_requests")
    ]
    lines = [
        "{num} {street} {city}, {state} {zip}".format(**request) for request in requests
    ]
    points = [
        tuple(point.values()) for point in read_raw_rows(data_dir, "address_points")
    ]
    assert_rows(
        addresses.geocode_near_matches(spark, data_dir),
        brute_force_matches(lines, points),
    )
