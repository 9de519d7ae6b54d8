"""Tests that results are unchanged when tasks fail midway and are retried, e.g. after executor loss."""

import json

import pytest
from pyspark.sql.functions import col

from quayside.operators.ordering import with_row_numbers
from quayside.plans.upserts import upsert
from quayside.sinks.geojson import to_point_features, write_geojson
from tests.support import assert_rows, inject_task_failures

ROW_COUNT = 100


@pytest.fixture
def unsteady(spark):
    return inject_task_failures(
        spark.range(0, ROW_COUNT, 1, 2).selectExpr("id", "double(id) AS x", "0d AS y")
    )


def test_table_writes_do_not_drop_or_duplicate_rows(feed, unsteady):
    master = feed.master("t")
    master.append(unsteady)
    assert upsert(master, unsteady, ["id"]) == ROW_COUNT
    assert_rows(master.read().select("id"), zip(range(ROW_COUNT)))
    assert (master.row_count(), *master.last_write()) == (ROW_COUNT,) * 3


def test_row_numbers_stay_consecutive(unsteady):
    assert_rows(
        with_row_numbers(unsteady.select("id"), [col("id")]),
        enumerate(range(ROW_COUNT), start=1),
    )


def test_export_leaves_no_partial_files(unsteady, tmp_path):
    write_geojson(to_point_features(unsteady, "x", "y"), str(tmp_path), "points")
    collections = [json.loads(part.read_text()) for part in tmp_path.glob("*.geojson")]
    assert sum(len(collection["features"]) for collection in collections) == ROW_COUNT
