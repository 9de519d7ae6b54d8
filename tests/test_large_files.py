"""Tests comparing chunked file reads with serial parsers. The files are synthetic, and some are deliberately malformed."""

import csv
import io
import json
import random

import pytest
from pyspark.sql.functions import col

from quayside import CheckFailed
from quayside.operators.columns import is_long_text
from quayside.plans.file_loads import load_geojson, load_split_csv, load_split_geojson
from quayside.sources import large_geojson
from quayside.sources.large_csv import split_csv
from quayside.sources.large_geojson import InvalidFeatureCollectionError, split_geojson
from quayside.sources.pieces import LargeFile
from tests.support import assert_rows, collect_rows

GEOMETRIES = [
    None,
    {"type": "Point", "coordinates": [1.5, -2, 30]},
    {
        "type": "MultiPolygon",
        "coordinates": [
            [[[0, 0], [1, 0], [0, 1], [0, 0]]],
            [[[5, 5], [6, 5], [5, 6], [5, 5]]],
        ],
    },
    {
        "type": "GeometryCollection",
        "geometries": [{"type": "LineString", "coordinates": [[0, 0], [1, 1]]}],
    },
]


@pytest.fixture
def stored(tmp_path):
    def write_file(content):
        (tmp_path / "delivery").write_bytes(content)
        return str(tmp_path / "delivery")

    return write_file


@pytest.mark.parametrize("piece_bytes", [1, 2, 3, 7, 100, 10**6])
def test_split_csv_matches_serial_reader(spark, stored, piece_bytes):
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        " ",
        "\\",
        "😀",
        "NA",
        "\N{BOM}",
    ]
    text = '"a\r\nb",c\n' + "".join(random.Random(piece_bytes).choices(tokens, k=3000))
    header, *records = (
        [field or None for field in row]
        for row in csv.reader(io.StringIO(text, newline=""))
        if row
    )
    actual = split_csv(spark, stored(text.encode("utf-8-sig")), "utf-8", piece_bytes)
    assert_rows(actual[0], [(header,)])
    assert_rows(actual[1], enumerate(records, start=1))


@pytest.mark.parametrize(
    ("declared", "written", "mark", "delimiter", "piece_bytes"),
    [
        ("utf-16", "utf-16-le", "\N{BOM}", "\t", 1),
        ("utf-16", "utf-16-be", "\N{BOM}", "|", 7),
        ("utf-16", "utf-16-le", "", ",", 100),
        ("UTF-16BE", "utf-16-be", "", ";", 10**6),
        ("utf8", "utf-8", "", "^", 3),
    ],
)
def test_split_csv_supports_other_encodings_and_delimiters(
    spark, stored, declared, written, mark, delimiter, piece_bytes
):
    # In UTF-16, the last four tokens contain the same bytes as quotes, delimiters and line breaks.
    tokens = [
        '"',
        '"',
        '""',
        delimiter,
        delimiter,
        ",",
        "\n",
        "\r\n",
        "a",
        "😀",
        "\N{LINE SEPARATOR}",
        *"•Ģऊബ",
    ]
    text = "a\n" + "".join(random.Random(piece_bytes).choices(tokens, k=2000))
    serial_reader = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
    header, *records = (
        [field or None for field in row] for row in serial_reader if row
    )
    actual = split_csv(
        spark, stored((mark + text).encode(written)), declared, piece_bytes, delimiter
    )
    assert_rows(actual[0], [(header,)])
    assert_rows(actual[1], enumerate(records, start=1))


def test_split_csv_accepts_empty_utf_16_and_rejects_truncation_and_invalid_delimiters(
    spark, stored
):
    for content in (b"", "".encode("utf-16")):
        assert all(
            df.isEmpty() for df in split_csv(spark, stored(content), "utf-16", 4)
        )
    with pytest.raises(CheckFailed, match="cut off"):
        split_csv(spark, stored("a\n1".encode("utf-16")[:-1]), "utf-16", 4)
    for delimiter in ("", "||", '"', "§"):
        with pytest.raises(ValueError, match="one ASCII character"):
            split_csv(spark, stored(b"a"), "ascii", 4, delimiter)


def test_csv_file_is_staged_in_parallel(feed, stored):
    note = 'caf\xe9 € "5"\r\n1,2,3,4\n' * 300
    lines = [
        "",
        "Site ID,Record No,#,siteId",
        '1,5" pipe,,""',
        "2",
        "",
        '3,"' + note.replace('"', '""') + '",NA, ',
    ]
    content = "\r\n".join(lines + [f"{n},,," for n in range(4, 2000)]).encode("cp1252")
    staged_df = load_split_csv(stored(content), feed, "t", piece_bytes=500).read()
    assert staged_df.columns == [
        "record_no",
        "site_id",
        "record_no_2",
        "column_3",
        "site_id_2",
    ]
    filler_rows = [(n, str(n), None, None, None) for n in range(4, 2000)]
    assert_rows(
        staged_df,
        [(1, "1", '5" pipe', None, None), (3, "3", note, "NA", " "), *filler_rows],
    )
    assert_rows(feed.quarantine("t").read(), [(2, ["2"])])
    assert (
        is_long_text(staged_df.schema["record_no_2"])
        and len(staged_df.inputFiles()) > 1
    )


@pytest.mark.parametrize(
    ("content", "columns"), [(b"", []), (b"\r\n\n", []), (b"A,B", ["a", "b"])]
)
def test_csv_without_records_stages_empty_table(feed, stored, content, columns):
    staged_df = load_split_csv(stored(content), feed, "t", piece_bytes=2).read()
    assert staged_df.columns == ["record_no", *columns] and staged_df.isEmpty()


def test_chunked_read_rejects_unsupported_modified_malformed_or_missing_files(
    spark, feed, stored, monkeypatch
):
    file = LargeFile.at(stored(b"a\n1\n"))
    with pytest.raises(ValueError, match="cannot be read in pieces"):
        load_split_csv(stored(b'a\n"unclosed\n1\n2\n'), feed, "t", encoding="shift_jis")
    with pytest.raises(CheckFailed, match="changed while"):
        file.read(0, 2)
    monkeypatch.setattr("quayside.sources.pieces._LARGEST_RANGE", 10)
    with pytest.raises(CheckFailed, match="quote unclosed"):
        load_split_csv(file.location, feed, "t", piece_bytes=4)
    with pytest.raises(FileNotFoundError):
        load_split_csv(file.location + ".absent", feed, "t")


def make_feature_collection(seed):
    rng = random.Random(seed)
    tokens = [
        '"',
        "\\",
        "\\\\",
        "[",
        "]",
        "{",
        "}",
        ",",
        "\n",
        "😀",
        '"features":[',
        "",
    ]
    notes = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(40)]
    features = [
        {
            "type": "Feature",
            "geometry": rng.choice(GEOMETRIES),
            "properties": {"Case Notes": note, "siteNo": site_no},
        }
        for site_no, note in enumerate(notes, start=1)
    ]
    leading_members = {
        "name": '"features": [',
        "crs": {"features": [1, {"a": []}], "b": 2},
        "none": [],
        "empty": {},
    }
    return notes, leading_members | {
        "features": features,
        "bbox": [0, 0, 6, 6],
        "type": "FeatureCollection",
    }


@pytest.mark.parametrize("piece_bytes", [1, 2, 3, 50, 1001, 10**6])
def test_split_geojson_matches_serial_reader(spark, stored, piece_bytes):
    notes, document = make_feature_collection(piece_bytes)
    text = json.dumps(
        document, indent=piece_bytes % 2 or None, ensure_ascii=piece_bytes < 3
    )
    features_df = split_geojson(spark, stored(text.encode("utf-8-sig")), piece_bytes)
    actual_df = features_df.select(
        "feature_no", col("fields")["Case Notes"].cast("string"), "is_malformed"
    )
    assert_rows(
        actual_df,
        [(feature_no, note, False) for feature_no, note in enumerate(notes, start=1)],
    )


def test_split_geojson_load_matches_whole_file_load(frame, feed, stored):
    document = make_feature_collection(0)[1]
    content = json.dumps(
        document | {"features": [*document["features"], None, {}]}
    ).encode()
    files_df = frame(
        "file_id int, name string, content binary", [(1, "a.geojson", content)]
    )
    expected_df = load_geojson(files_df, feed, "small").read().drop("file_id")
    staged_df = load_split_geojson(stored(content), feed, "t", piece_bytes=300).read()
    assert staged_df.columns == expected_df.columns and len(staged_df.inputFiles()) > 1
    assert_rows(staged_df, collect_rows(expected_df))
    assert (
        load_split_geojson(stored(b'{"features": [ \n ]}'), feed, "t", piece_bytes=2)
        .read()
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ("", "not well-formed"),
        ('{"features": [{"a": 1}, {"a": "cut', "not well-formed"),
        ('{"features": [{"a": 1}, {"a": tru}, {}]}', "not well-formed"),
        ('{"features": [{}, {},]}', "not well-formed"),
        ('{"features": [{} {}]}', "not well-formed"),
        ('{"features": [{}}]', "not well-formed"),
        ('{"features": [{}], "crs": {"a": 1,}}', "not well-formed"),
        ('{"features": [{}]} {"features": []}', "not well-formed"),
        ('][{"features": []}', "not well-formed"),
        ('{"features": {"a": [1]}}', "no features"),
        ('[{"features": []}]', "no features"),
        ('{"geometry": {}, "properties": {}}\n' * 40, "arrays and objects at the top"),
    ],
)
def test_malformed_feature_collection_is_quarantined_and_not_staged(
    feed, stored, monkeypatch, text, problem
):
    monkeypatch.setattr(large_geojson, "_MOST_MEMBERS", 10)
    with pytest.raises(InvalidFeatureCollectionError, match=problem):
        load_split_geojson(
            stored(text.encode()), feed, "t", piece_bytes=len(text) // 4 + 1
        )
    assert (
        not feed.staging("t").exists()
        and problem in feed.quarantine("t").read().first().problem
    )
