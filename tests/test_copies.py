"""Tests that crash table copies at each step and retry them. JDBC tests use an embedded in-memory Derby database."""

import uuid
from itertools import count

import pytest

from quayside import CheckFailed, Warehouse
from quayside.plans.transfers import copy_tables
from quayside.sinks import transactions
from quayside.sinks.transactions import LEDGER_TABLE, Transactions
from quayside.sources.databases import (
    JdbcDatabase,
    NamedFrames,
    ParquetFolder,
    WarehouseZone,
)
from tests.support import (
    SimulatedCrash,
    CrashingSession,
    assert_rows,
    inject_task_failures,
    collect_rows,
)

ROW_SCHEMA = "`the id` int, NOTE string"
OLD = [(1, "old " * 500), (None, "")]
NEW = [(2, "new"), (2, "new"), (None, "é" * 9000), (3, None)]
EXPECTED_BY_MODE = {"overwrite": NEW, "append": OLD + NEW}


def create_database(spark, **options):
    return JdbcDatabase(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        split_by={"T": ""},
        **options,
    )


def table_names(jdbc):
    tables = jdbc.query(
        "SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'", "T"
    )
    return sorted(name for (name,) in collect_rows(tables))


@pytest.fixture
def copy(frame):
    def run_copy(destination, rows, mode="overwrite", run=None):
        return copy_tables(
            NamedFrames({"T": frame(ROW_SCHEMA, rows)}),
            destination,
            ["T"],
            mode=mode,
            run=run,
        )["T"]

    return run_copy


@pytest.mark.parametrize(
    ("mode", "by_rows"), [("overwrite", False), ("overwrite", True), ("append", True)]
)
def test_jdbc_copy_rolls_back_on_crash_after_any_statement(
    spark, copy, monkeypatch, mode, by_rows
):
    monkeypatch.setattr(
        transactions, "_SELF_COMMITTING_DDL", ("derby",) if by_rows else ()
    )
    jdbc = create_database(spark, schema="PARTNER")
    original_execute = Transactions._execute
    copy(jdbc, OLD, mode, run="first")
    for crash_at in count(1):
        statements = []

        def execute_and_crash(database, sql, values=()):
            original_execute(database, sql, values)
            statements.append(sql)
            if len(statements) == crash_at:
                raise SimulatedCrash(sql)

        monkeypatch.setattr(Transactions, "_execute", execute_and_crash)
        try:
            assert copy(jdbc, NEW, mode, run="it's Monday") == "copied"
            break
        except SimulatedCrash:
            assert_rows(jdbc.table("T"), OLD)
    assert (
        crash_at > 3 and any(sql.startswith("RENAME") for sql in statements) != by_rows
    )
    assert [copy(jdbc, NEW, mode, run) for run in ("it's Monday", "first")] == [
        "copied_before"
    ] * 2
    assert_rows(jdbc.table("T"), EXPECTED_BY_MODE[mode])
    assert table_names(jdbc) == [LEDGER_TABLE, "T"]


def test_task_retry_does_not_duplicate_committed_rows(spark, frame, copy, monkeypatch):
    jdbc, original_row_count, pending_duplicates = (
        create_database(spark),
        Transactions.row_count,
        [True],
    )

    def count_after_duplicate_commit(database, table):
        if pending_duplicates and pending_duplicates.pop():
            frame(ROW_SCHEMA, NEW[2:]).write.jdbc(jdbc.url, table, "append")
        return original_row_count(database, table)

    monkeypatch.setattr(Transactions, "row_count", count_after_duplicate_commit)
    jdbc.write("T", inject_task_failures(frame(ROW_SCHEMA, NEW).coalesce(2)), "append")
    pending_duplicates += [True] * 3
    with pytest.raises(CheckFailed, match="3 attempts"):
        copy(jdbc, NEW, "append")
    assert_rows(jdbc.table("T"), NEW)


def test_truncation_error_rolls_back_entire_append(spark, copy):
    jdbc = create_database(spark)
    copy(jdbc, [(1, "short")])
    with pytest.raises(Exception, match="truncation"):
        copy(jdbc, NEW, "append", run="a")
    assert copy(jdbc, NEW[:2], "append", run="a") == "copied"
    assert_rows(jdbc.table("T"), [(1, "short"), *NEW[:2]])


@pytest.mark.parametrize("mode", EXPECTED_BY_MODE)
def test_warehouse_copy_commits_exactly_once_after_crash_at_any_step(spark, copy, mode):
    for num_changes in count():
        zone = WarehouseZone(Warehouse.scratch(spark))
        copy(zone, OLD)
        try:
            copy(
                WarehouseZone(
                    Warehouse(
                        CrashingSession(spark, num_changes), zone.warehouse.database
                    )
                ),
                NEW,
                mode,
                "a",
            )
            crashed = False
        except SimulatedCrash:
            crashed = True
        committed = zone.table("T").count() != len(OLD)
        assert_rows(zone.table("T"), EXPECTED_BY_MODE[mode] if committed else OLD)
        assert copy(zone, NEW, mode, "a") == (
            "copied_before" if committed else "copied"
        )
        assert_rows(zone.table("T"), EXPECTED_BY_MODE[mode])
        assert (
            spark.sql(f"SHOW TABLES IN {zone.warehouse.database}")
            .where("NOT isTemporary")
            .count()
            == 1
        )
        if not crashed:
            break


def test_skips_all_previously_completed_runs(spark, copy, tmp_path):
    for destination in (
        WarehouseZone(Warehouse.scratch(spark)),
        create_database(spark),
    ):
        statuses = [
            copy(destination, NEW, "append", run)
            for run in ("a", "token", "a", "c", "a", "token")
        ]
        assert [status == "copied" for status in statuses] == [
            True,
            True,
            False,
            True,
            False,
            False,
        ]
        assert_rows(destination.table("T"), NEW * 3)
    with pytest.raises(ValueError, match="one step"):
        copy(ParquetFolder(spark, str(tmp_path)), NEW, run="a")
