"""Tests for writing to multiple partner-owned tables in a single transaction, using in-memory Derby."""

import uuid
from itertools import count

import pytest

from quayside import CheckFailed
from quayside.plans.mirrors import mirror_to_database
from quayside.plans.transfers import copy_together, export_to_database
from quayside.sinks.transactions import LEDGER_TABLE, Transactions, connected
from quayside.sources.databases import JdbcDatabase, NamedFrames, WarehouseZone
from quayside.warehouse import REPORTING
from tests.support import SimulatedCrash, assert_rows, collect_rows

TABLES = ["cards", "lines"]
OLD = [[(1, "old")], [(1, 1), (1, 2)]]
NEW = [[(2, "new"), (3, "né")], [(2, 1), (3, 1), (None, 1)]]


def create_database(spark, *statements):
    database = JdbcDatabase(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        schema="PARTNER",
        connections=1,
    )
    with connected(spark, database.url, {}, database.schema) as connection:
        for statement in statements:
            connection._execute(statement)
    return database


def table_names(database):
    return sorted(
        collect_rows(
            database.query(
                "SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'", "names"
            )
        )
    )


def assert_table_contents(database, expected):
    for table, rows in zip(TABLES, expected):
        assert_rows(database.table(table), rows)


@pytest.fixture
def source(frame):
    return lambda cards, lines: NamedFrames(
        {
            "cards": frame("id int, note string", cards),
            "lines": frame("card int, place int", lines),
        }
    )


@pytest.fixture
def partner(spark):
    return create_database(
        spark,
        "CREATE TABLE partner.cards (id INT PRIMARY KEY, note VARCHAR(9))",
        "CREATE TABLE partner.lines (card INT REFERENCES partner.cards, place INT)",
        "INSERT INTO partner.cards VALUES (1, 'old')",
        "INSERT INTO partner.lines VALUES (1, 1), (1, 2)",
    )


@pytest.mark.parametrize("append", [False, True])
def test_multi_table_copy_is_atomic_on_crash_after_any_statement(
    source, partner, monkeypatch, append
):
    original_execute = Transactions._execute
    for crash_point in count(1):
        statements = []

        def execute_then_crash(database, sql, values=()):
            affected_rows = original_execute(database, sql, values)
            statements.append(sql)
            if len(statements) == crash_point:
                raise SimulatedCrash(sql)
            return affected_rows

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Transactions, "_execute", execute_then_crash)
            copy_together(source(*NEW), partner, TABLES, append=append, run="Monday")
        if statements[-1].startswith("DROP"):
            break
        assert_table_contents(partner, OLD)
    outcomes = copy_together(source(*NEW), partner, TABLES, append=append, run="Monday")
    assert crash_point > 4 and outcomes == dict.fromkeys(TABLES, "copied_before")
    assert_table_contents(partner, [old * append + new for old, new in zip(OLD, NEW)])
    assert table_names(partner) == [("CARDS",), ("LINES",), (LEDGER_TABLE,)]


def test_copy_preserves_constraints_and_rolls_back_on_violation(frame, source, partner):
    assert copy_together(source(*NEW), partner, TABLES) == dict.fromkeys(
        TABLES, "copied"
    )
    with pytest.raises(Exception, match="foreign key"):
        copy_together(source(OLD[0], [(7, 1)]), partner, TABLES)
    with pytest.raises(CheckFailed, match="added"):
        copy_together(
            NamedFrames({"cards": frame("id int, added int", [])}), partner, ["cards"]
        )
    with pytest.raises(LookupError, match="absent"):
        copy_together(NamedFrames({"absent": frame("id int", [])}), partner, ["absent"])
    assert_table_contents(partner, NEW)


def test_mirroring_an_export_writes_only_changed_keys(spark, frame, feed):
    schema = "`card.id` int, place int, note string"
    table = feed.warehouse.table(REPORTING, "cards")
    unchanged = [(n, 1, "same") for n in range(10, 500)] + [
        (None, 2, "same"),
        (2, None, "same"),
    ]
    old = [
        (1, 1, "twice"),
        (1, 1, "twice"),
        (3, 1, "gone"),
        (None, 1, "a"),
        (1, None, "a"),
        (None, None, "a"),
    ]
    new = [
        (1, 1, "twice"),
        (4, 1, "new"),
        (None, 1, "b"),
        (1, None, "b"),
        (None, None, "b"),
    ]
    table.overwrite(frame(schema, unchanged + old))
    export_to_database(feed.warehouse, database := create_database(spark), ["cards"])
    for rows, expected in [
        (unchanged + new, (6, 5)),
        (unchanged + new, (0, 0)),
        ([], (len(unchanged + new), 0)),
    ]:
        table.overwrite(frame(schema, rows))
        keys = {"cards": ["card.id", "place"]}
        (result,) = mirror_to_database(
            WarehouseZone(feed.warehouse), database, keys, exported=True
        )
        assert (result.deleted, result.inserted) == expected and table_names(
            database
        ) == [("CARDS",)]
        assert_rows(database.table("CARDS"), rows)


def test_mirror_rolls_back_when_database_treats_distinct_keys_as_equal(spark, frame):
    insert_sql = "INSERT INTO partner.codes VALUES ('REG', 1), ('REG ', 2)"
    database = create_database(
        spark, "CREATE TABLE partner.codes (code VARCHAR(9), rate INT)", insert_sql
    )
    source = NamedFrames(
        {"codes": frame("code string, rate int", [("REG", 5), ("REG ", 2)])}
    )
    with pytest.raises(CheckFailed, match="2 rows instead of 1"):
        mirror_to_database(source, database, {"codes": ["code"]})
    assert_rows(database.table("codes"), [("REG", 1), ("REG ", 2)])


def test_rejects_cascading_deletes_of_rows_that_are_not_reloaded(spark, source):
    database = create_database(
        spark,
        "CREATE TABLE partner.cards (id INT PRIMARY KEY, note VARCHAR(9))",
        "CREATE TABLE partner.lines (card INT REFERENCES partner.cards ON DELETE CASCADE, place INT)",
    )
    copy_together(source(*OLD), database, TABLES)
    updated_source = source([(1, "edited")], OLD[1])
    with pytest.raises(CheckFailed, match="LINES"):
        copy_together(updated_source, database, ["cards"])
    with pytest.raises(CheckFailed, match="LINES"):
        mirror_to_database(updated_source, database, {"cards": ["id"]})
    assert_table_contents(database, OLD)
