"""Copy tables to another warehouse or to a partner's database. The source is never modified."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from quayside.errors import TableExists
from quayside.operators.columns import (
    move_long_text_last,
    rename_columns,
    union_by_name,
)
from quayside.session import run_concurrently
from quayside.sinks.transactions import Revision
from quayside.sources.databases import (
    Database,
    Destination,
    JdbcDatabase,
    WarehouseZone,
)
from quayside.warehouse import MASTER, REPORTING, Warehouse


class MigrationRefused(TableExists):
    """Raised when a migration target exists. ``outcomes`` maps each table to 'copied', 'exists' or 'not_reached'."""

    def __init__(self, outcomes: dict[str, str]):
        super().__init__(
            f"The migration stopped at a table that already exists: {outcomes}"
        )
        self.outcomes = outcomes


def copy_tables(
    source: Database,
    destination: Destination,
    tables: Sequence[str],
    *,
    mode: str = "overwrite",
    long_text: Collection[str] = (),
    run: str | None = None,
) -> dict[str, str]:
    """Copy tables in order between any two databases, in 'overwrite', 'append' or 'create' mode.

    In a warehouse or a JDBC database, each table is written atomically. Pass a ``run`` ID, such as the run date, to
    make retries idempotent: tables already copied by that run are skipped and reported as 'copied_before'. The
    'create' mode is for migrations and raises ``MigrationRefused`` at the first table that already exists.
    """
    outcomes = dict.fromkeys(tables, "not_reached")
    for table in outcomes:
        try:
            was_written = destination.write(
                table, move_long_text_last(source.table(table), long_text), mode, run
            )
        except TableExists as exc:
            raise MigrationRefused(outcomes | {table: "exists"}) from exc
        outcomes[table] = "copied" if was_written else "copied_before"
    return outcomes


def copy_together(
    source: Database,
    destination: JdbcDatabase,
    tables: Sequence[str],
    *,
    append: bool = False,
    run: str | None = None,
) -> dict[str, str]:
    """Overwrite or append to several existing JDBC tables in a single transaction.

    An interruption or a rejected row rolls back all tables, preserving referential integrity. Tables keep their types,
    constraints, indexes and grants; list parent tables before their children. Fails if a foreign key would cascade
    the delete to an unlisted table. Outcomes and ``run`` are the same as for ``copy_tables``.
    """
    written_tables = destination.revise(
        [Revision(table, source.table(table), clear=not append) for table in tables],
        run,
    )
    return {
        table: "copied" if table in written_tables else "copied_before"
        for table in tables
    }


def transfer_tables(
    warehouse: Warehouse,
    destination: Warehouse,
    tables: Sequence[str],
    *,
    zone: str = REPORTING,
    destination_zone: str | None = None,
    mode: str = "overwrite",
    long_text: Collection[str] = (),
    run: str | None = None,
) -> None:
    """Copy tables between warehouses in 'overwrite', 'append' or 'create' mode, into the same zone by default."""
    source = WarehouseZone(warehouse, zone)
    target = WarehouseZone(destination, destination_zone or zone)

    def copy_table(table: str) -> None:
        copy_tables(source, target, [table], mode=mode, long_text=long_text, run=run)

    run_concurrently(warehouse.spark, copy_table, _deduplicate_table_names(tables))


def migrate_tables(
    warehouse: Warehouse,
    destination: Warehouse,
    tables: Sequence[str],
    *,
    zone: str = MASTER,
) -> dict[str, str]:
    """Copy tables in order, raising ``MigrationRefused`` at the first one that already exists in the destination."""
    return copy_tables(
        WarehouseZone(warehouse, zone),
        WarehouseZone(destination, zone),
        tables,
        mode="create",
    )


def build_migration_report(
    warehouse: Warehouse,
    destination: Warehouse,
    outcomes: Mapping[str, str],
    *,
    zone: str = MASTER,
) -> DataFrame:
    """Return each table's ``outcome``, ``source_rows`` and ``destination_rows`` (null if the target is missing)."""

    def build_table_report(table: str, outcome: str) -> DataFrame:
        source = warehouse.table(zone, table)
        target = destination.table(zone, table)
        flags_df = source.read().select(lit(False).alias("is_copy"))
        if target_exists := target.exists():
            flags_df = flags_df.union(target.read().select(lit(True)))
        return flags_df.agg(
            lit(table).alias("table_name"),
            lit(outcome).alias("outcome"),
            count_if(~col("is_copy")).alias("source_rows"),
            when(lit(target_exists), count_if("is_copy")).alias("destination_rows"),
        )

    return union_by_name(
        [build_table_report(table, outcome) for table, outcome in outcomes.items()]
    )


def export_to_database(
    warehouse: Warehouse,
    database: Destination,
    tables: Sequence[str],
    *,
    zone: str = REPORTING,
) -> list[str]:
    """Drop and recreate tables under upper-case names without dots. Returns the new table names."""

    def export_table(table: str) -> str:
        database.write(
            table.upper(), rename_columns(warehouse.table(zone, table).read(), "upper")
        )
        return table.upper()

    return run_concurrently(
        warehouse.spark, export_table, _deduplicate_table_names(tables)
    )


def _deduplicate_table_names(tables: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(table.lower() for table in tables))
