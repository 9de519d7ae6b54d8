import json
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from quayside.functions.geometry import GEOMETRY_SCHEMA
from quayside.operators.spatial import ShapeIndex
from quayside.plans.exports import export_boundaries
from quayside.sources.geojson import parse_valid_features
from tests.support import assert_rows, get_query_plan


def square(west, south, side):
    return [
        [west, south],
        [west + side, south],
        [west + side, south + side],
        [west, south + side],
        [west, south],
    ]


def holds(rings, x, y):
    """Return whether the point is in the polygon or on its boundary, using the even-odd rule with exact arithmetic."""
    x, y, inside = Fraction(x), Fraction(y), False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(
                y1, y2
            )
            if in_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
                return True
            inside ^= (y1 > y) != (y2 > y) and x < x1 + (y - y1) * Fraction(
                x2 - x1, y2 - y1
            )
    return inside


@pytest.fixture
def locate(frame):
    def locate_points(shapes, points, **options):
        geometries = [
            (n, {"type": "MultiPolygon", "coordinates": json.dumps(polygons)})
            for n, polygons in shapes.items()
        ]
        non_polygons = [
            (-1, None),
            (
                -2,
                {
                    "type": "MultiLineString",
                    "coordinates": json.dumps([square(-99, -99, 200)]),
                },
            ),
        ]
        boundaries_df = frame(
            f"shape_id bigint, geometry {GEOMETRY_SCHEMA}", geometries + non_polygons
        )
        return ShapeIndex(boundaries_df, **options).locate(
            frame("longitude double, latitude double", points)
        )

    return locate_points


def test_holes_edges_overlaps_and_missing_coordinates(locate):
    shapes = {
        5: [[square(0, 0, 10), square(2, 2, 4)], [square(30, 30, 1)]],
        3: [[square(10, 0, 10)]],
        9: [[square(3, 3, 1)], [square(8, 8, 4)]],
        4: [[square(50, 0, 4)], [square(52, 0, 4)[:-1]]],
    }
    expected = {
        (1, 1): 5,
        (5, 5): None,
        (2, 3): 5,
        (6, 6): 5,
        (3.5, 3.5): 9,
        (10, 5): 3,
        (0, 10): 5,
        (30.5, 31): 5,
    }
    expected |= {
        (9, 9): 5,
        (9, 11): 9,
        (53, 1): 4,
        (55, 1): 4,
        (-0.0, 0): 5,
        (-1, 10): None,
        (1e300, 1): None,
    }
    expected |= dict.fromkeys([(None, 1), (1, None), (math.nan, 1), (1, math.inf)])
    located_df = locate(shapes, [*expected, (1, 1)])
    assert_rows(
        located_df,
        [*((*point, shape_id) for point, shape_id in expected.items()), (1, 1, 5)],
    )


def test_empty_index_leaves_points_unmatched(locate):
    assert_rows(locate({}, [(1, 1)]), [(1, 1, None)])


@pytest.mark.parametrize("options", [{}, {"cell_size": 0.5}, {"cell_size": 64}])
def test_grid_index_matches_brute_force_reference(locate, either_join, options):
    rng = random.Random(4)

    def make_ring(x, y):
        return [
            [x + rng.randint(-5, 5), y + rng.randint(-5, 5)]
            for _ in range(rng.randint(3, 9))
        ]

    centres = [(rng.randint(-9, 9), rng.randint(-9, 9)) for _ in range(12)]
    shapes = {
        n: [[make_ring(*centre), make_ring(*centre)], [make_ring(*centre)]]
        for n, centre in enumerate(centres)
    }
    points = [(rng.randint(-30, 30) / 2, rng.randint(-30, 30) / 2) for _ in range(700)]
    expected = [
        (
            x,
            y,
            min(
                (
                    n
                    for n, polygons in shapes.items()
                    if any(holds(rings, x, y) for rings in polygons)
                ),
                default=None,
            ),
        )
        for x, y in points
    ]
    located_df = locate(shapes, points, **options)
    plan = get_query_plan(located_df)
    assert ("BroadcastHashJoin" in plan) == (either_join == "broadcast")
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "Python" not in plan
    assert_rows(located_df, expected)


def test_export_boundaries_preserves_geometry_and_adds_state_names(frame, tmp_path):
    geometry = {
        "type": "Polygon",
        "coordinates": [[[-0.000001, 1.123456789012], [2, 3], [4, 5]]],
    }
    features = [
        {
            "type": "Feature",
            "properties": {"STATE": "01", "NAME": 'É "x"', "AREA": 1.5},
            "geometry": geometry,
        },
        {"type": "Feature", "properties": {"STATE": "1"}, "geometry": None},
        {"type": "Feature", "properties": None, "geometry": None},
    ]
    raw_df = frame(
        "shape_id bigint, feature string",
        [*enumerate(map(json.dumps, features)), (9, '{"type": "Fea')],
    )
    codes_df = frame(
        "state_code string, county_code string, place_code string, city_code string, area_name string",
        [
            ("01", "000", "00000", "00000", "Zol"),
            ("01", "003", "00000", "00000", "Ben County"),
        ],
    )
    export_boundaries(
        parse_valid_features(raw_df, col("feature"), ["shape_id"]),
        codes_df,
        str(tmp_path),
    )
    exported = [
        f
        for part in tmp_path.glob("counties*.geojson")
        for f in json.loads(part.read_text())["features"]
    ]
    assert sorted(exported, key=lambda feature: feature["id"]) == [
        feature
        | {"id": n, "properties": (feature["properties"] or {}) | {"STATE_NAME": name}}
        for n, (feature, name) in enumerate(zip(features, ["Zol", None, None]))
    ]
