"""Tests that each key lookup strategy matches a nested loop join and that small loads never shuffle the stored table."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from quayside.operators.bloom import BloomFilter
from quayside.operators.broadcasts import fits_broadcast
from quayside.operators.key_sets import KeySet, filter_new_rows
from quayside.operators.versions import get_latest_versions
from tests.support import assert_rows, get_query_plan

ROW_SCHEMA = "`the.id` int, day date, tag string"
KEYS = ["the.id", "day", "tag"]
MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
STORED = [
    (n, day, tag)
    for n in (None, -5, 1, 1, 2, 9)
    for day in (None, MAY, JUNE)
    for tag in (None, "", "a")
]
LOADS = {
    "mixed": [
        (1, MAY, "a"),
        (1, MAY, "a"),
        (2, MAY, ""),
        (3, MAY, "a"),
        (None, JUNE, "a"),
        (9, None, None),
    ],
    "only nulls": [(None, None, None)],
    "empty": [],
}


def get_shuffled_columns(df):
    return " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df)))


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("load", LOADS)
def test_key_lookups_match_nested_loop_join(frame, either_join, load, nulls_match):
    def has_match(row, other_rows):
        return row in other_rows and (nulls_match or None not in row)

    incoming_rows = LOADS[load]
    incoming_df = frame(ROW_SCHEMA, incoming_rows)
    stored_df = frame(ROW_SCHEMA.replace("int", "bigint"), STORED)
    key_set = KeySet(incoming_df, KEYS, nulls_match=nulls_match)
    assert_rows(
        key_set.matching(stored_df),
        [row for row in STORED if has_match(row, incoming_rows)],
    )
    assert_rows(
        key_set.others(stored_df),
        [row for row in STORED if not has_match(row, incoming_rows)],
    )
    assert_rows(
        key_set.unseen(incoming_df, stored_df),
        [row for row in incoming_rows if not has_match(row, STORED)],
    )


def test_small_load_pushes_down_key_bounds_and_avoids_table_shuffle(
    spark, frame, feed, no_broadcast
):
    master = feed.master("t")
    master.overwrite(spark.range(1000).selectExpr("id", "string(id) AS payload"))
    incoming_df = frame("id bigint", [(998,), (1003,)])
    key_set = KeySet(incoming_df, ["id"])
    assert "GreaterThanOrEqual(id,998), LessThanOrEqual(id,1003)" in get_query_plan(
        key_set.matching(master.read())
    )
    assert "payload" not in get_shuffled_columns(key_set.others(master.read()))
    assert_rows(filter_new_rows(incoming_df, master.read(), ["id"]), [(1003,)])


def test_large_load_is_not_broadcast(spark, no_broadcast, broadcast_limit):
    broadcast_limit(1000)
    stored_df = spark.range(200).selectExpr("id", "string(id) AS payload")
    unmatched_df = KeySet(spark.range(199), ["id"]).others(stored_df)
    assert "Broadcast" not in get_query_plan(
        unmatched_df
    ) and "payload" in get_shuffled_columns(unmatched_df)
    assert_rows(unmatched_df, [(199, "199")])


def test_large_load_with_few_distinct_keys_is_broadcast(
    spark, no_broadcast, broadcast_limit
):
    broadcast_limit(1000)
    stored_df = spark.range(12).selectExpr("id", "string(id) AS payload")
    unmatched_df = KeySet(
        spark.range(100_000).selectExpr("id % 10 AS id"), ["id"]
    ).others(stored_df)
    assert "payload" not in get_shuffled_columns(unmatched_df)
    assert_rows(unmatched_df, [(10, "10"), (11, "11")])


def test_hot_key_uses_no_extra_bloom_filter_capacity(
    spark, no_broadcast, broadcast_limit
):
    broadcast_limit(4096)
    key_set = KeySet(
        spark.range(100_000).selectExpr("string(least(id, 1999)) AS key"), ["key"]
    )
    stored_df = spark.range(20_000).selectExpr("string(id) AS key")
    assert not key_set.is_small and 2000 <= key_set.candidates(stored_df).count() < 2300
    assert key_set.matching(stored_df).count() == 2000


@pytest.mark.parametrize("nulls_match", [False, True])
def test_bloom_filter_lookups_match_nested_loop_join(
    frame, no_broadcast, broadcast_limit, nulls_match
):
    broadcast_limit(4096)
    # This many keys overload the single Bloom filter block the limit allows, causing false positives.
    incoming_rows = LOADS["mixed"] + [(n, MAY, "a") for n in range(10, 20_000, 2)]
    stored_rows = STORED + [(n, MAY, "a") for n in range(10, 500)]
    incoming_df = frame(ROW_SCHEMA, incoming_rows)
    stored_df = frame(ROW_SCHEMA.replace("int", "bigint"), stored_rows)
    key_set = KeySet(incoming_df, KEYS, nulls_match=nulls_match)
    common_rows = set(incoming_rows) & set(stored_rows)
    matched_rows = {row for row in common_rows if nulls_match or None not in row}
    assert (
        len(matched_rows) + 10
        < key_set.candidates(stored_df).count()
        < len(stored_rows) - 100
    )
    assert_rows(
        key_set.matching(stored_df), [row for row in stored_rows if row in matched_rows]
    )
    assert_rows(
        key_set.others(stored_df),
        [row for row in stored_rows if row not in matched_rows],
    )
    assert_rows(
        key_set.unseen(incoming_df, stored_df),
        [row for row in incoming_rows if row not in matched_rows],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, broadcast_limit
):
    def make_string_keys(start, end):
        return spark.range(start, end).selectExpr("string(id) AS key")

    bloom = BloomFilter.of(make_string_keys(0, 50_000), 50_000)
    assert bloom.failing(make_string_keys(0, 50_000)).isEmpty()
    assert bloom.passing(make_string_keys(50_000, 150_000)).count() < 600
    assert not bloom.applies_to(spark.range(1).toDF("key"))
    assert (
        BloomFilter.of(
            make_string_keys(0, 9).selectExpr("key COLLATE UTF8_LCASE AS key"), 9
        )
        is None
    )
    broadcast_limit(8192)
    assert BloomFilter.of(make_string_keys(0, 50_000), 50_000) is None


@pytest.mark.parametrize(
    "holder",
    ["text", "binary(text)", "array(struct(text))", "map(1, text)", "text::variant"],
)
def test_single_oversized_value_prevents_broadcast(frame, broadcast_limit, holder):
    broadcast_limit(1000)
    assert fits_broadcast(
        frame("text string", [("short",), (None,)]).selectExpr(holder)
    )
    assert not fits_broadcast(
        frame("text string", [("é" * 500,), (None,)]).selectExpr(holder)
    )


def test_latest_versions_keep_duplicates_and_null_keys(frame, either_join):
    expected = [
        (1, 3, "new"),
        (1, 3, "new"),
        (2, 1, "only"),
        (None, 1, "no key"),
        (None, 2, "no key"),
    ]
    history_df = frame(
        "k int, load int, payload string", [(1, 1, "old"), (1, 2, "old"), *expected]
    )
    latest_df = get_latest_versions(history_df, ["k"], col("load"))
    assert ("payload" in get_shuffled_columns(latest_df)) == (either_join == "shuffle")
    assert_rows(latest_df, expected)
