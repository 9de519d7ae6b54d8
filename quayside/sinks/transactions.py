"""Atomic, exactly-once parallel writes to a JDBC database.

Spark tasks commit independently, so they stage their rows in a load table that has no readers. A single transaction
then appends those rows to the target or swaps the load table in, and records the run in the ``QUAYSIDE_COPIES`` ledger.
A failure before that commit leaves the old table, and the retry recreates the load table. A failure after it leaves the
new table, and the retry finds its run in the ledger. Concurrent writers to the same table are not supported.

Oracle and MySQL implicitly commit every DROP and RENAME. On those databases, an overwrite uses DELETE and INSERT within
the transaction if the schema is unchanged. Only a schema change leaves the table briefly missing until it is recreated.

A ``Revision`` only deletes and inserts rows, so revisions to several tables can share one transaction on any database,
and the tables keep their constraints, indexes and grants.
"""

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from quayside.errors import CheckFailed
from quayside.functions.names import column_named

LEDGER_TABLE = "QUAYSIDE_COPIES"

_SELF_COMMITTING_DDL = ("oracle", "mysql", "mariadb")
# Dialect-specific SQL to rename table {old} to {new} within its schema.
_RENAME_SQL_BY_DIALECT = {
    "db2": "RENAME TABLE {old} TO {new}",
    "derby": "RENAME TABLE {old} TO {new}",
    "mariadb": "RENAME TABLE {old} TO {prefix}{new}",
    "mysql": "RENAME TABLE {old} TO {prefix}{new}",
    "sqlserver": "EXEC sp_rename '{old}', '{bare}'",
}
_DEFAULT_RENAME_SQL = "ALTER TABLE {old} RENAME TO {new}"
# SQLSTATE prefixes that databases use to report a missing table or schema.
_MISSING_OBJECT_SQLSTATES = ("42", "S0002", "3F")
# JDBC DELETE_RULE codes for ON DELETE CASCADE, SET NULL and SET DEFAULT.
_CASCADING_FK_RULES = (0, 2, 4)


def get_load_table_name(table: str) -> str:
    """Return the load table name for ``table``. It is stable across retries and short enough for any database."""
    return f"QUAYSIDE_LOAD_{hashlib.sha256(table.upper().encode()).hexdigest()[:12].upper()}"


def get_key_table_name(table: str) -> str:
    """Return the name of the load table that stages the keys to delete from ``table``."""
    return get_load_table_name(f"{table} keys")


@dataclass(frozen=True)
class Revision:
    """``rows`` to insert into a table after deleting all rows (``clear``), those matching ``doomed`` keys, or none.

    Key matching is null-safe. If set, ``doomed_rows`` is the expected delete count, and a mismatch is an error.
    """

    table: str
    rows: DataFrame
    clear: bool = False
    doomed: DataFrame | None = None
    doomed_rows: int | None = None

    def loads(self) -> dict[str, DataFrame]:
        """Return the DataFrames to stage before the transaction, keyed by load table name."""
        key_loads = (
            {} if self.doomed is None else {get_key_table_name(self.table): self.doomed}
        )
        return {get_load_table_name(self.table): self.rows} | key_loads

    def spelled_as(self, columns: Sequence[str]) -> "Revision":
        """Return a copy with column names matching the case of the target's ``columns``. Fails on unknown columns."""
        target_names = {name.lower(): name for name in columns}

        def match_case(df: DataFrame) -> DataFrame:
            if unknown_columns := [
                name for name in df.columns if name.lower() not in target_names
            ]:
                raise CheckFailed(f"{self.table} lacks the columns {unknown_columns}")
            return df.toDF(*[target_names[name.lower()] for name in df.columns])

        return replace(
            self,
            rows=match_case(self.rows),
            doomed=None if self.doomed is None else match_case(self.doomed),
        )


class Transactions:
    """Runs SQL statements over a single JDBC connection on the Spark driver. No table data passes through it."""

    def __init__(self, connection: JavaObject, vendor: str, schema: str | None):
        self._connection = connection
        self._vendor = vendor
        self._prefix = f"{schema}." if schema else ""

    def exists(self, table: str) -> bool:
        """Return whether the table exists. Errors other than a missing table are propagated."""
        return self._columns(table) is not None

    def row_count(
        self, table: str, where: str = "1 = 1", values: Sequence[str] = ()
    ) -> int:
        """Count the rows that match the ``where`` predicate."""
        count_fn = "COUNT_BIG" if self._vendor == "sqlserver" else "COUNT"
        with self._prepared(
            f"SELECT {count_fn}(*) FROM {self._prefix}{table} WHERE {where}", values
        ) as statement:
            result = statement.executeQuery()
            result.next()
            return result.getLong(1)

    def has_taken(self, table: str, run: str) -> bool:
        """Return whether ``run`` has already been committed to the table."""
        predicate = "table_name = ? AND run_name = ?"
        return (
            self.exists(LEDGER_TABLE)
            and self.row_count(LEDGER_TABLE, predicate, (table.upper(), run)) > 0
        )

    def move_in(
        self, table: str, columns: Sequence[str], *, replace: bool, run: str | None
    ) -> None:
        """Replace or append to ``table`` from its load table and record the run. ``columns`` must already be quoted."""
        self._prepare_ledger(run)
        target = self._prefix + table
        source = self._prefix + get_load_table_name(table)
        old_cols = self._columns(table)
        new_cols = self._columns(get_load_table_name(table))
        use_dml = old_cols is not None and (
            not replace
            or (self._vendor in _SELF_COMMITTING_DDL and old_cols == new_cols)
        )
        with self._transaction():
            if old_cols is not None and replace:
                self._execute(
                    f"DELETE FROM {target}" if use_dml else f"DROP TABLE {target}"
                )
            if use_dml:
                self._execute(
                    f"INSERT INTO {target} ({', '.join(columns)}) SELECT {', '.join(columns)} FROM {source}"
                )
            else:
                rename_sql = _RENAME_SQL_BY_DIALECT.get(
                    self._vendor, _DEFAULT_RENAME_SQL
                )
                self._execute(
                    rename_sql.format(
                        old=source,
                        new=table,
                        bare=table.strip('[]"'),
                        prefix=self._prefix,
                    )
                )
            self._list_run(table, run)
            # Drop last, because DROP triggers an implicit commit on some databases.
            if use_dml:
                self._execute(f"DROP TABLE {source}")

    def require_contained(self, revisions: Sequence[Revision]) -> None:
        """Fail if a delete would cascade through a foreign key to a table that the revisions do not fully reload."""
        cleared_tables = {
            self._stored_name(rev.table) for rev in revisions if rev.clear
        }
        for table in (
            rev.table for rev in revisions if rev.clear or rev.doomed is not None
        ):
            if affected_tables := set(self._dependants(table)) - cleared_tables:
                raise CheckFailed(
                    f"Deleting from {table} would change {sorted(affected_tables)} through a foreign key"
                )

    def revise(
        self,
        revisions: Sequence[Revision],
        quote: Callable[[str], str],
        run: str | None,
    ) -> dict[str, tuple[int, int]]:
        """Apply revisions whose data is already staged, and return the (deleted, inserted) row counts per table.

        Deletes run in reverse table order and inserts in the given order, to satisfy foreign key constraints.
        """
        deletions = [(rev, self._deletions(rev, quote)) for rev in revisions]
        deleted_by_table, counts = {}, {}
        self._prepare_ledger(run)
        with self._transaction():
            for rev, statements in reversed(deletions):
                deleted_by_table[rev.table] = deleted = sum(
                    map(self._execute, statements)
                )
                if rev.doomed_rows not in (None, deleted):
                    raise CheckFailed(
                        f"{rev.table} would lose {deleted} rows instead of {rev.doomed_rows}. It has changed "
                        "meanwhile, or its database takes keys that differ in case or trailing spaces for one."
                    )
            for rev in revisions:
                cols, source = ", ".join(
                    map(quote, rev.rows.columns)
                ), self._prefix + get_load_table_name(rev.table)
                inserted = self._execute(
                    f"INSERT INTO {self._prefix}{rev.table} ({cols}) SELECT {cols} FROM {source}"
                )
                counts[rev.table] = deleted_by_table[rev.table], inserted
                self._list_run(rev.table, run)
        return counts

    def drop_load_table(self, load: str) -> None:
        """Drop a load table if it exists, either after use or to clean up after an interrupted attempt."""
        if self.exists(load):
            self._execute(f"DROP TABLE {self._prefix}{load}")

    def _stored_name(self, name: str) -> str:
        metadata = self._connection.getMetaData()
        if name.startswith(('"', "[", "`")):
            return name[1:-1]
        if metadata.storesUpperCaseIdentifiers():
            return name.upper()
        return name.lower() if metadata.storesLowerCaseIdentifiers() else name

    def _dependants(self, table: str) -> Iterator[str]:
        """Yield the tables that a delete from ``table`` cascades to. Tables in other schemas are schema-qualified."""
        *_, schema, name = None, *map(
            self._stored_name, (self._prefix + table).split(".")
        )
        with closing(
            self._connection.getMetaData().getExportedKeys(None, schema, name)
        ) as keys:
            while keys.next():
                if keys.getShort("DELETE_RULE") in _CASCADING_FK_RULES:
                    pk_schema, fk_schema, fk_table = map(
                        keys.getString,
                        ("PKTABLE_SCHEM", "FKTABLE_SCHEM", "FKTABLE_NAME"),
                    )
                    yield (
                        fk_table
                        if pk_schema == fk_schema
                        else f"{fk_schema}.{fk_table}"
                    )

    def _deletions(self, revision: Revision, quote: Callable[[str], str]) -> list[str]:
        """Build one DELETE per null pattern in the keys, since a null-safe comparison could not use an index."""
        target = self._prefix + revision.table
        keys = revision.doomed
        if keys is None:
            return [f"DELETE FROM {target}"] * revision.clear

        def build_predicate(name: str, is_null: bool) -> str:
            return (
                f"d.{name} IS NULL AND {target}.{name} IS NULL"
                if is_null
                else f"d.{name} = {target}.{name}"
            )

        null_masks = (
            keys.select(*[column_named(name).isNull() for name in keys.columns])
            .distinct()
            .collect()
        )
        predicates = (
            " AND ".join(map(build_predicate, map(quote, keys.columns), mask))
            for mask in null_masks
        )
        subquery = f"SELECT 1 FROM {self._prefix}{get_key_table_name(revision.table)} d"
        return [
            f"DELETE FROM {target} WHERE EXISTS ({subquery} WHERE {predicate})"
            for predicate in predicates
        ]

    def _prepare_ledger(self, run: str | None) -> None:
        if run is not None and not self.exists(LEDGER_TABLE):
            cols = "table_name VARCHAR(255) NOT NULL, run_name VARCHAR(255) NOT NULL"
            self._execute(
                f"CREATE TABLE {self._prefix}{LEDGER_TABLE} ({cols}, PRIMARY KEY (table_name, run_name))"
            )

    def _list_run(self, table: str, run: str | None) -> None:
        if run is not None:
            self._execute(
                f"INSERT INTO {self._prefix}{LEDGER_TABLE} VALUES (?, ?)",
                (table.upper(), run),
            )

    def _columns(self, table: str) -> set[tuple] | None:
        """Return each column's name, type, precision and scale, or None if the table does not exist."""
        try:
            with self._prepared(
                f"SELECT * FROM {self._prefix}{table} WHERE 1 = 0"
            ) as statement:
                metadata = statement.executeQuery().getMetaData()
                getters = (
                    metadata.getColumnName,
                    metadata.getColumnTypeName,
                    metadata.getPrecision,
                    metadata.getScale,
                )
                return {
                    tuple(getter(index + 1) for getter in getters)
                    for index in range(metadata.getColumnCount())
                }
        except Py4JJavaError as error:
            if (error.java_exception.getSQLState() or "").startswith(
                _MISSING_OBJECT_SQLSTATES
            ):
                return None
            raise

    def _execute(self, sql: str, values: Sequence[str] = ()) -> int:
        with self._prepared(sql, values) as statement:
            statement.execute()
            return statement.getUpdateCount()

    @contextmanager
    def _prepared(self, sql: str, values: Sequence[str] = ()) -> Iterator[JavaObject]:
        with closing(self._connection.prepareStatement(sql)) as statement:
            for index, value in enumerate(values, start=1):
                statement.setString(index, value)
            yield statement

    @contextmanager
    def _transaction(self) -> Iterator[None]:
        self._connection.setAutoCommit(False)
        try:
            yield
        except BaseException:
            self._connection.rollback()
            raise
        self._connection.commit()
        self._connection.setAutoCommit(True)


@contextmanager
def connected(
    spark: SparkSession, url: str, options: Mapping[str, str], schema: str | None
) -> Iterator[Transactions]:
    """Connect through Spark's connection factory, so the same JDBC driver, credentials and providers apply."""
    jvm = spark._jvm
    scala_options = jvm.PythonUtils.toScalaMap(
        {name: str(value) for name, value in options.items()}
    )
    jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
        url, LEDGER_TABLE, scala_options
    )
    connection_factory = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        url
    ).createConnectionFactory(jdbc_options)
    with closing(connection_factory.apply(-1)) as connection:
        yield Transactions(connection, url.split(":")[1], schema)
