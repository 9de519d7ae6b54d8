import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import from_json

from quayside.functions.json_values import RECORD_TYPE
from quayside.operators import columns, convert, records
from tests.support import assert_rows


@pytest.fixture
def records_of(frame):
    def parse(*documents):
        json_df = frame(
            "text string", [(json.dumps(document),) for document in documents]
        )
        return json_df.select(from_json("text", RECORD_TYPE).alias("fields"))

    return parse


def test_rename_columns_keeps_names_unique(frame):
    df = frame("`pay.type` int, paytype int, `Dept Name` int, `?` int", [])
    assert columns.rename_columns(df, "upper").columns == [
        "PAYTYPE",
        "PAYTYPE_2",
        "DEPT NAME",
        "?",
    ]
    assert columns.rename_columns(df, "snake").columns == [
        "pay_type",
        "paytype",
        "dept_name",
        "x",
    ]


def test_long_text_columns_move_last_in_schema_order(frame):
    reordered = columns.move_long_text_last(
        frame("`a.b` string, c int, d string, e int", []), ["d", "a.b", "absent"]
    )
    assert [(c.name, columns.is_long_text(c)) for c in reordered.schema] == [
        ("c", False),
        ("e", False),
        ("a.b", True),
        ("d", True),
    ]


def test_select_and_drop_columns(frame):
    df = frame("a int, `Unnamed: 1` int, `:@computed.x` int", [(1, 2, 3), (None, 5, 6)])
    assert columns.drop_columns_matching(df, "^Unnamed|:@computed").columns == ["a"]
    assert_rows(
        columns.select_where(df, ["`Unnamed: 1` + 1 AS b"], "a IS NULL"), [(6,)]
    )


def test_union_fills_missing_columns_and_resolves_type_conflicts(frame):
    left = frame("a int, b int", [(1, 2), (1, 2)])
    right = frame("c int, b string, a double", [(3, "x", 0.5)])
    assert_rows(
        columns.union_by_name([left, right]),
        [(1.0, "2", None), (1.0, "2", None), (0.5, "x", 3)],
    )


def test_cast_to_dashboard_types(frame):
    schema = "day date, at timestamp, small int, big bigint, asked bigint, amount decimal(4,2)"
    row = (
        date(2024, 3, 10),
        datetime(2024, 3, 10, 7, tzinfo=UTC),
        1,
        2,
        3,
        Decimal("1.50"),
    )
    converted = convert.cast_to_dashboard_types(
        frame(schema, [row, (None,) * 6]), ["asked"]
    )
    expected_types = [
        "timestamp_ntz",
        "timestamp_ntz",
        "double",
        "bigint",
        "double",
        "decimal(4,2)",
    ]
    assert [data_type for _, data_type in converted.dtypes] == expected_types
    assert_rows(
        converted,
        [
            (datetime(2024, 3, 10), datetime(2024, 3, 10, 7), 1.0, 2, 3.0, row[5]),
            (None,) * 6,
        ],
    )


def test_dashboard_cast_detects_timestamp_columns_by_name(frame):
    df = frame(
        "StartTime string, note string",
        [("2024-02-03 04:05", "2024-02-03"), ("soon", None)],
    )
    expected = [(datetime(2024, 2, 3, 4, 5), "2024-02-03"), (None, None)]
    assert_rows(convert.cast_to_dashboard_types(df, dates_by_name=True), expected)


def test_declared_field_keeps_name_on_collision(records_of):
    df = records.records_to_table(
        records_of({"Status": 1, "status": 2}),
        declared={"status": "text", "id": "whole"},
    )
    assert df.dtypes == [("Status_2", "bigint"), ("status", "string"), ("id", "bigint")]


def test_parse_times_is_idempotent(frame):
    parsed = convert.parse_times(frame("due string", [("02/03/2024",)]), ["due"], 101)
    assert_rows(convert.parse_times(parsed, ["due"], 101), [(datetime(2024, 2, 3),)])


def test_infers_schema_from_all_records(records_of):
    df = records.records_to_table(
        records_of(
            {
                "n": 1,
                "mixed": 1,
                "f": 2,
                "owner": {"name": "a", "desk": {"no": 4}},
                "N": True,
                "none": None,
            },
            {"f": 2.5, "mixed": "one", "owner": None, "tags": [1, 2]},
            {},
        )
    )
    assert dict(df.dtypes) == {
        "f": "double",
        "n": "bigint",
        "mixed": "string",
        "owner_desk_no": "bigint",
        "owner_name": "string",
        "tags": "string",
        "N_2": "boolean",
        "none": "string",
    }
    expected = [
        (2.0, 1, "1", 4, "a", None, True, None),
        (2.5, None, "one", None, None, "[1,2]", None, None),
    ]
    assert_rows(df, [*expected, (None,) * 8])


def test_open_dataset_rule(records_of):
    record = {
        "no": "007",
        "fee": "1.5",
        "n": "-1",
        "due_date": "2024-02-03",
        "all_date": "20240203",
    }
    record[":@computed_region"] = "1"
    point_record = {
        "latitude_longitude": {"coordinates": [1, 2.5]},
        "fee": "2",
        "n": "2",
        "due_date": "soon",
    }
    df = records.records_to_table(
        records_of(record, point_record), records.open_dataset_rule()
    )
    assert_rows(
        df.select("no", "fee", "n", "due_date", "all_date", "longitude", "latitude"),
        [
            (7, "1.5", "-1", datetime(2024, 2, 3), 20240203, None, None),
            (None, "2", "2", None, None, 1.0, 2.5),
        ],
    )
    assert len(df.columns) == 7


def test_profile_epoch_fields(records_of):
    fields = {
        "CloseDate": 1000,
        "update_note": None,
        "text_date": "1000",
        "expires": None,
        "ends": 2000,
        "n": 5,
    }
    actual = records.profile_epoch_fields(
        records_of(fields), listed=["expires", "ends"]
    ).where("converted")
    timestamps = [datetime(1970, 1, 1, 0, 0, n, tzinfo=UTC) for n in range(3)]
    expected = [
        ("CloseDate", timestamps[1]),
        ("update_note", None),
        ("ends", timestamps[2]),
    ]
    assert_rows(actual.select("column_name", "latest"), expected)


def test_high_cardinality_field_names_share_one_map_column(records_of):
    sparse_records = records_of(*({f"field{n}": n} for n in range(5000)))
    df = records.records_to_table(
        sparse_records, declared={"field0": "whole"}, others_as_columns=False
    )
    expected = [(0, []), *((None, [(f"field{n}", str(n))]) for n in range(1, 5000))]
    assert_rows(df.select("field0", columns.OTHER_FIELDS), expected)
