import json
import random
from datetime import UTC, date, datetime
from urllib.parse import quote

import pytest
from pyspark.sql.functions import col

from quayside.functions import dates, geometry, json_values, names, numbers, text
from tests.support import assert_rows


@pytest.fixture
def check(frame):
    def assert_cases(function, data_type, cases):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        input_df = frame(f"given {data_type}", [(value,) for value, _ in cases])
        assert_rows(input_df.select("given", function(col("given"))), cases)

    return assert_cases


def test_styled_time_accepts_only_valid_timestamps_in_expected_format(check):
    bad = [
        None,
        "",
        "2024-02-30",
        "2023-02-29",
        "0000-01-01",
        "2024-2-3",
        "2024-02-03T01:02:03",
        "2024-02-03 24:00:00",
    ]
    bad += [
        "2024-02-03 01:02",
        "2024-02-03 01:02:60",
        "2024-02-03 01:02:03.",
        "2024-02-03 01:02:03.1234567",
    ]
    bad += [
        "2024-02-03\n",
        "\t2024-02-03",
        "2024-02-03  01:02:03",
        "٢٠٢٤-02-03",
        "02/03/2024",
    ]
    good = {
        "2024-02-03 00:00:00.5": datetime(2024, 2, 3, 0, 0, 0, 500_000),
        " 2024-02-03 ": datetime(2024, 2, 3),
        "0001-01-01": datetime(1, 1, 1),
        "1582-10-10": datetime(1582, 10, 10),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "9999-12-31 23:59:59.999999": datetime.max,
    }
    check(dates.styled_time, "string", dict.fromkeys(bad) | good)


@pytest.mark.parametrize(
    ("style", "written"),
    [
        (20, "2024-02-03 "),
        (21, "2024-02-03 "),
        (23, "2024-02-03 "),
        (101, "02/03/2024 "),
        (103, "03/02/2024 "),
    ]
    + [
        (104, "03.02.2024 "),
        (110, "02-03-2024 "),
        (111, "2024/02/03 "),
        (112, "20240203 "),
        (126, "2024-02-03T"),
    ],
)
def test_parses_every_date_style(check, style, written):
    cases = {
        written[:-1]: datetime(2024, 2, 3),
        f"{written}04:05:06": datetime(2024, 2, 3, 4, 5, 6),
    }
    check(
        lambda value: dates.styled_time(value, style),
        "string",
        cases | {"03x02x2024": None},
    )


def test_unknown_date_style_raises(spark):
    with pytest.raises(ValueError, match="style 1 "):
        dates.styled_time(col("text"), 1)


def test_julian_dates(check):
    good = {
        124060: date(2024, 2, 29),
        124366: date(2024, 12, 31),
        99365: date(1999, 12, 31),
        1: date(1900, 1, 1),
    }
    check(
        dates.julian_date,
        "int",
        good | dict.fromkeys([123366, 124000, 366, 0, -1, 1_000_001, 2**31 - 1, None]),
    )


def test_epoch_milliseconds(check):
    cases = {
        1_700_000_000_123: datetime(2023, 11, 14, 22, 13, 20, 123_000, UTC),
        2**62: None,
        None: None,
    }
    check(dates.from_epoch_millis, "bigint", cases)


def test_utc_functions_ignore_session_time_zone(check):
    dst_overlap = [datetime(2024, 11, 3, hour, 30, 0, 123_456, UTC) for hour in (5, 6)]
    instants = [*dst_overlap, datetime(1969, 12, 31, 1, tzinfo=UTC)]
    check(
        dates.utc_clock_time,
        "timestamp",
        {instant: instant.replace(tzinfo=None) for instant in instants},
    )
    check(
        dates.utc_midnight,
        "timestamp",
        {t: datetime(t.year, t.month, t.day, tzinfo=UTC) for t in instants},
    )


def test_iso_dates(check):
    cases = {
        "2021-05-30T01:02:03.123456789": datetime(2021, 5, 30, 1, 2, 3, 123_456),
        "2021-05-30 01:02:03": None,
    }
    check(dates.iso_time, "string", cases)
    cases = {"2020-10-03 anything": date(2020, 10, 3), "2020-13-03": None, "2020": None}
    check(dates.leading_iso_date, "string", cases)


def test_spreadsheet_serial_dates(check):
    check(
        dates.spreadsheet_date,
        "double",
        {45520.9: date(2024, 8, 16), 0.0: date(1899, 12, 30), 1e30: None},
    )
    check(
        dates.spreadsheet_time,
        "double",
        {45520.75: datetime(2024, 8, 16, 18), 1e30: None},
    )


def test_numeric_string_parsing(check):
    integers = {
        "3.7": 3,
        "-3.7": -3,
        "3e10": None,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "n/a": None,
        "": None,
    }
    check(numbers.truncated_int, "string", integers)
    decimals = {".5": 0.5, "1.0E-5": 1e-5} | dict.fromkeys(
        ["NaN", "Infinity", "1d", "1,5"]
    )
    check(numbers.decimal_number, "string", decimals)
    digits = {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["1" * 19, "-1", "1\n", ""]
    )
    check(numbers.digits_number, "string", digits)


def test_every_windows_1252_byte_decodes_to_one_character(check):
    unassigned = b"\x81\x8d\x8f\x90\x9d"
    assigned = bytes(code for code in range(256) if code not in unassigned)
    cases = {
        assigned: assigned.decode("cp1252"),
        unassigned: unassigned.decode("latin-1"),
        b"": "",
        None: None,
    }
    check(
        text.decode_text,
        "binary",
        cases | {b"\x80\xe9": "€é", b"\xc3\xa9": "Ã©", b"plain": "plain"},
    )


def test_utf_8_decoding_strips_byte_order_mark(check):
    check(
        lambda data: text.decode_text(data, "UTF-8"),
        "binary",
        {b"\xef\xbb\xbf\xc3\xa9": "é", b"a\xff": "a�"},
    )


def test_percent_encoding(check):
    samples = ["1 Main St, #2~*", "%7E+é😀", "".join(map(chr, range(128)))]
    check(
        text.percent_encode,
        "string",
        {sample: quote(sample, safe="") for sample in samples},
    )


def test_address_formatting_and_normalization(frame, check):
    parts = frame(
        "a string, b string, c string, d string, e string",
        [(None,) * 5, ("7", "Zol St", None, "QJ", "01 ")],
    )
    assert_rows(
        parts.select(text.full_address(*"abcde")), [(",",), ("7 Zol St , QJ 01",)]
    )
    check(text.plain_address, "string", {"  7   ÉLM\tSt ": "7 élm\tst", None: None})


def test_name_normalization():
    samples = [
        "RequestID",
        "ZIP.Code",
        "GPSFix",
        " Inspect  Date ",
        "isUrgent",
        "Café Área",
        "2 Visits",
        "?",
    ]
    expected = [
        "request_id",
        "zip_code",
        "gps_fix",
        "inspect_date",
        "is_urgent",
        "café_área",
        "2_visits",
        "",
    ]
    assert list(map(names.snake_case, samples)) == expected
    assert list(map(names.clean_name, samples[-3:])) == ["cafe_area", "x2_visits", "x"]
    assert names.deduplicate_names(["a", "A", "a_2", "id"], taken=["ID"]) == [
        "a",
        "A_2",
        "a_2_2",
        "id_2",
    ]


def test_name_normalization_matches_between_python_and_spark(check):
    rng = random.Random(1)
    samples = [
        "".join(rng.choices("abXYZ19 _.-éÁßøµª²€ŠǄ", k=rng.randrange(9)))
        for _ in range(500)
    ]
    check(
        names.snake_case_of,
        "string",
        {sample: names.snake_case(sample) for sample in samples},
    )
    check(
        names.clean_name_of,
        "string",
        {sample: names.clean_name(sample) for sample in samples},
    )


def test_well_formed_json_is_exactly_one_strict_value(check):
    # Synthetic bodies that are truncated or otherwise malformed.
    bad = [
        None,
        "",
        '{"a": 1} x',
        '{"a": 1}}',
        "{'a': 1}",
        '{"a": NaN}',
        "[1,",
        "[1,]",
        '"a\nb"',
        "<html>",
        "1, 2",
    ]
    good = ['{"a": 1, "a": 2}', " [] ", "null", "5"]
    check(
        json_values.is_well_formed,
        "string",
        dict.fromkeys(bad, False) | dict.fromkeys(good, True),
    )


def test_non_object_element_does_not_invalidate_json_array(check):
    def extract_values(body):
        return json_values.json_objects(body, ["r"], "struct<a: string>")["a"]

    check(
        extract_values,
        "string",
        {
            '{"r": [{"a": 1}, 5, null, {"a": "x"}]}': ["1", None, None, "x"],
            '{"r": {}}': None,
        },
    )
    check(
        lambda body: json_values.json_length(body, []),
        "string",
        {"[1, {}, null]": 3, '{"a": 1}': 0, None: 0},
    )


def test_geometry_to_wkt(check):
    ring = [[0, 0], [1, 0, 9], [0, 0]]
    ring_wkt = "(0.0 0.0, 1.0 0.0, 0.0 0.0)"
    shapes = [
        ("Point", [1.5, -2, 7], "POINT (1.5 -2.0)"),
        ("MultiPoint", [[1, 2]], "MULTIPOINT ((1.0 2.0))"),
        ("MultiPoint", [[1, 2], [3, 4]], "MULTIPOINT ((1.0 2.0), (3.0 4.0))"),
        ("LineString", ring, f"LINESTRING {ring_wkt}"),
        ("MultiLineString", [ring, ring], f"MULTILINESTRING ({ring_wkt}, {ring_wkt})"),
        ("Polygon", [ring], f"POLYGON ({ring_wkt})"),
        (
            "MultiPolygon",
            [[ring, ring], [ring]],
            f"MULTIPOLYGON (({ring_wkt}, {ring_wkt}), ({ring_wkt}))",
        ),
        ("MultiPolygon", [[], [ring, []]], f"MULTIPOLYGON (({ring_wkt}))"),
        ("Point", [], "POINT EMPTY"),
        ("Polygon", [], "POLYGON EMPTY"),
    ]
    cases = [
        ((geometry_type, json.dumps(coordinates), None), wkt)
        for geometry_type, coordinates, wkt in shapes
    ]
    check(
        lambda shape: geometry.to_wkt(shape, decimals=1),
        geometry.GEOMETRY_SCHEMA,
        [*cases, (None, None)],
    )
