"""Shared test helpers. Row comparisons ignore order but count duplicates."""

import io
import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from quayside import Feed, Warehouse


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def read_raw_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples via Arrow, so timestamps do not depend on the system time zone."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual_counts = Counter(map(_normalize_value, collect_rows(df)))
    expected_counts = Counter(map(_normalize_value, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the raw tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows(df, expected)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with every physical plan run in the block, including writes and checkpoints."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def run_marker_query() -> int:
        spark.range(0).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList().last().executionId()

    first_execution_id = run_marker_query() + 1
    yield plans
    executions = map(store.execution, range(first_execution_id, run_marker_query()))
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the shuffle write record count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    record_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield record_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    record_counts += [
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    ]


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits half of its first batch."""

    def fail_once(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made up for the test")
            yield batch.slice(len(batch) // 2)

    struct_df = df.selectExpr("struct(*) AS row")
    return struct_df.mapInArrow(fail_once, struct_df.schema).select("row.*")


def list_catalog_tables(feed: Feed) -> list[str]:
    tables = feed.warehouse.spark.sql(
        f"SHOW TABLES IN {feed.warehouse.database}"
    ).where("NOT isTemporary")
    return sorted(row.tableName for row in tables.collect())


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


class CrashingSession:
    """SparkSession proxy that raises SimulatedCrash just before the n-th catalog change (zero-based)."""

    def __init__(self, spark: SparkSession, changes_left: int):
        self._spark = spark
        self._changes_left = changes_left

    def __getattr__(self, name: str) -> object:
        return getattr(self._spark, name)

    def sql(self, statement: str) -> DataFrame:
        if statement.startswith(("CREATE TABLE", "ALTER", "DROP")):
            self._changes_left -= 1
            if self._changes_left < 0:
                raise SimulatedCrash(statement)
        return self._spark.sql(statement)


def crash_after(feed: Feed, num_changes: int) -> Feed:
    """Return a copy of the feed whose session allows `num_changes` catalog changes and crashes on the next."""
    return replace(
        feed,
        warehouse=Warehouse(
            CrashingSession(feed.warehouse.spark, num_changes), feed.warehouse.database
        ),
    )
