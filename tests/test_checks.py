import json
from pathlib import Path

import pytest

from quayside import CheckFailed
from quayside.operators import checks, profiles, versions
from quayside.operators.columns import GEOGRAPHY, tag_columns
from quayside.operators.contracts import Contract
from quayside.plans.validation import read_contract, validate, write_contract
from quayside.sources.databases import WarehouseZone
from quayside.warehouse import STAGING
from tests.support import assert_rows


def test_contract_reports_all_finding_types(frame):
    df = frame(
        "id int, zip string, note string, dept string",
        [(None, None, "x", None), (None, "1", "y", "d")],
    )
    entries = [
        ("dept", "varchar", True),
        ("id", "int", False),
        ("zip", "int", False),
        ("shape", "geography", False),
    ]
    contract = Contract.from_json(
        json.dumps([dict(zip(["COLUMN_NAME", "DATA_TYPE", "NAs"], e)) for e in entries])
    )
    expected = [
        ("dept", "varchar", "varchar", None, "ok"),
        ("id", "int", "int", 2, "has_nulls"),
        ("zip", "int", "varchar", 1, "retyped"),
        ("shape", "geography", None, None, "missing"),
        ("note", None, "varchar", None, "extra"),
    ]
    assert_rows(contract.findings(df), expected)
    with pytest.raises(CheckFailed, match="id.*zip.*shape.*note"):
        contract.require(df)


def test_generated_contract_accepts_source_table(frame, feed, tmp_path):
    df = tag_columns(
        frame("id int, shape string", [(1, "POINT (1 2)")]), ["shape"], GEOGRAPHY
    )
    feed.staging("t").overwrite(df)
    path = write_contract(
        WarehouseZone(feed.warehouse, STAGING),
        "works_ops_t",
        f"{tmp_path}/new",
        ["id", "absent"],
    )
    assert json.loads(Path(tmp_path, "new", "works_ops_t_schema.json").read_text()) == [
        {"COLUMN_NAME": "id", "DATA_TYPE": "int", "NAs": False},
        {"COLUMN_NAME": "shape", "DATA_TYPE": "geography"},
    ]
    validate(feed, "t", read_contract(path))
    feed.staging("t").append(frame("shape string", [("POINT EMPTY",)]))
    with pytest.raises(CheckFailed, match="has_nulls"):
        validate(feed, "t", read_contract(path))


def test_blank_strings_are_not_counted_as_null(frame):
    df = frame(
        "load int, a string, b int", [(1, "", None), (1, " ", None), (2, "x", 1)]
    )
    expected = [
        (1, "a", 2, 0, True),
        (1, "b", 2, 2, False),
        (2, "a", 1, 0, True),
        (2, "b", 1, 0, True),
    ]
    assert_rows(checks.null_counts(df, ["a", "b"], ["load"]), expected)
    checks.require_no_nulls(df, ["a"])
    with pytest.raises(CheckFailed):
        checks.require_no_nulls(df, ["a", "b"], ["load"])


def test_duplicate_keys_violate_many_to_one_join(frame):
    left = frame("k int", [(1,), (1,), (1,), (2,)])
    right = frame("k int", [(1,), (1,), (2,), (None,), (None,)])
    assert_rows(checks.find_many_to_one_violations(left, right, ["k"]), [(1, 2, 3, 3)])
    checks.require_unique(right.where("k IS DISTINCT FROM 1"), ["k"])
    with pytest.raises(CheckFailed):
        checks.require_unique(right, ["k"])


def test_strings_over_255_code_points_are_wide(frame):
    df = frame(
        "full string, over string, none string, n int",
        [("😀" * 255, "x" * 255 + " ", None, 1)],
    )
    assert_rows(
        profiles.profile_text_widths(df),
        [("full", 255, False), ("over", 256, True), ("none", None, False)],
    )
    assert profiles.find_wide_columns(df.select("n")) == []


def test_key_profile_counts_empty_strings_and_handles_empty_table(frame):
    df = frame(
        "load int, k string", [(1, ""), (1, "a"), (1, None), (2, "a"), (3, None)]
    )
    expected = [
        ("k", 1, 3, 1, 2),
        ("k", 2, 1, 0, 1),
        ("k", 3, 1, 1, 0),
        ("k", None, 5, 2, 2),
    ]
    assert_rows(profiles.profile_keys(df, ["k"], "load"), expected)
    assert_rows(
        profiles.profile_keys(df.limit(0), ["k"], "load"), [("k", None, 0, 0, 0)]
    )


def test_replace_by_key_replaces_all_rows_matching_non_null_keys(frame):
    master = frame("k int, v string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")])
    staged_rows = [(1, "x"), (3, "y"), (3, "z"), (None, "w")]
    staged = frame("k int, v string", staged_rows)
    assert_rows(
        versions.replace_by_key(master, staged, ["k"]),
        [(2, "c"), (None, "d"), *staged_rows],
    )
    assert_rows(
        versions.compute_replacement_counts(master, staged, ["k"]), [(4, 2, 4, 6, 0)]
    )
    assert_rows(
        versions.compute_replacement_counts(master, staged.where("k = 1"), ["k"]),
        [(4, 2, 1, 3, 1)],
    )
    assert_rows(
        versions.compute_replacement_counts(master.limit(0), staged.limit(0), ["k"]),
        [(0, 0, 0, 0, 0)],
    )


def test_compare_by_key_counts_duplicates(frame):
    master = frame(
        "k int, v string",
        [(1, None), (1, "b"), (2, "a"), (2, "a"), (2, "b"), (3, "c"), (None, "d")],
    )
    staged = frame(
        "k int, v string", [(1, "b"), (1, None), (2, "a"), (2, "b"), (2, "b"), (4, "e")]
    )
    expected = [
        (1, 2, 2, "same"),
        (2, 3, 3, "changed"),
        (3, 1, 0, "untouched"),
        (4, 0, 1, "new"),
    ]
    assert_rows(versions.compare_by_key(master, staged, ["k"], ["v"]), expected)


def test_infers_date_style_with_fewest_parse_failures(frame):
    df = frame(
        "a string, b string",
        [("01/02/2024", "x"), ("13/02/2024", None), ("2024-01-01", "")],
    )
    assert_rows(
        profiles.infer_date_styles(df, ["a", "b"]),
        [("a", 103, 3, 1), ("b", None, 2, 2)],
    )
