"""Database sources and destinations, backed by JDBC or by tables that Spark stores itself."""

import hashlib
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    length,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from quayside.errors import CheckFailed, TableExists
from quayside.files import child_path
from quayside.functions.names import quoted
from quayside.operators.columns import is_long_text
from quayside.operators.convert import get_columns_of_type
from quayside.operators.incremental import IncrementalFilter, Mark
from quayside.operators.key_ranges import (
    RANGE_NO,
    compute_balanced_ranges,
    compute_boundary_ranks,
    build_ranges_from_boundaries,
    require_orderable_type,
)
from quayside.operators.profiles import NARROW_TEXT_LIMIT, aggregate_per_column
from quayside.session import create_small_dataframe
from quayside.sinks.folders import save_parts
from quayside.sinks.transactions import (
    Revision,
    Transactions,
    connected,
    get_key_table_name,
    get_load_table_name,
)
from quayside.warehouse import REPORTING, WriteId, Warehouse

# Several vendors measure VARCHAR in bytes, and a code point takes up to four bytes.
_NARROW_TEXT_BYTES = 4 * NARROW_TEXT_LIMIT
_MAX_WRITE_ATTEMPTS = 3
# Zone that stores each warehouse table's run history, excluding its latest run.
_RUNS = "runs"

PLACEHOLDER = "VALUE"
# Match string literals, quoted identifiers, comments and aliases first, so the placeholder only matches outside them.
_PLACEHOLDER_OR_OTHER_TEXT = re.compile(
    rf"""'[^']*'|"[^"]*"|`[^`]*`|\[[^\]]*\]|--[^\n]*|/\*.*?\*/|\b(?i:as|next)\s+{PLACEHOLDER}\b"""
    rf"|(?P<placeholder>(?<![\w.@#$]){PLACEHOLDER}(?![\w.(#$]))",
    re.DOTALL,
)


class Database(Protocol):
    """A source database for table loads."""

    def table(self, name: str) -> DataFrame:
        """Read a full table. Filters on the result are pushed down to the source."""

    def increment(
        self, name: str, incremental_filter: IncrementalFilter, watermark: Mark
    ) -> DataFrame:
        """Read the rows of a table that are past the watermark."""

    def in_ranges(self, name: str, key: str, num_ranges: int) -> DataFrame:
        """Read a table in up to ``num_ranges`` balanced key ranges, numbered in ``RANGE_NO``, plus range 0 for null keys."""

    def query(self, sql: str, table: str) -> DataFrame:
        """Load the table using a query in the source's SQL dialect."""

    def literal(self, value: Mark) -> str:
        """Format a value as a literal in the source's SQL dialect."""


class Destination(Protocol):
    """A destination for exported tables."""

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: str = "overwrite",
        run_id: str | None = None,
    ) -> bool:
        """Overwrite a table and its schema, 'append' to it, or 'create' it and raise ``TableExists`` if it exists.

        Writes with a ``run_id`` are idempotent per table. Return False if the run was already applied.
        """


def _to_spark_save_mode(mode: str) -> str:
    if mode not in ("overwrite", "append", "create"):
        raise ValueError(f"Unknown write mode {mode!r}")
    return "errorifexists" if mode == "create" else mode


def fill_placeholder(sql: str, literal: str | None) -> str:
    """Replace each bare VALUE placeholder in the query with a SQL literal."""

    def replace_match(match: re.Match) -> str:
        if match["placeholder"] and literal is None:
            raise ValueError(
                f"The query uses {PLACEHOLDER}, but there is neither a mark nor an initial value"
            )
        return literal if match["placeholder"] else match[0]

    return _PLACEHOLDER_OR_OTHER_TEXT.sub(replace_match, sql)


class _SparkDatabase(ABC):
    """Runs queries in Spark SQL without registering views that other jobs in the session would see."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read the named table."""

    def increment(
        self, name: str, incremental_filter: IncrementalFilter, watermark: Mark
    ) -> DataFrame:
        """Read the rows of a table that are past the watermark."""
        return incremental_filter.rows_past(self.table(name), watermark)

    def in_ranges(self, name: str, key: str, num_ranges: int) -> DataFrame:
        """Scan the table once per range. This is only cheap if files are sorted by the key, allowing data skipping."""
        df, column = self.table(name), col(quoted(key))
        predicates = [
            column.isNull(),
            *[
                key_range.holds(column)
                for key_range in compute_balanced_ranges(df, key, num_ranges)
            ],
        ]
        range_dfs = [
            df.where(predicate).withColumn(RANGE_NO, lit(range_no))
            for range_no, predicate in enumerate(predicates)
        ]
        return reduce(DataFrame.union, range_dfs)

    def table_names(self) -> list[str]:
        """List the tables that a query may join to the table being loaded."""
        return []

    def query(self, sql: str, table: str) -> DataFrame:
        """Run a query against the source's tables and any catalog tables it references."""
        tokens = set(re.findall(r"\w+", sql.lower()))
        names = [name for name in self.table_names() if name.lower() in tokens] or [
            table
        ]
        dfs = {f"table_{index}": self.table(name) for index, name in enumerate(names)}
        ctes = ", ".join(
            f"{quoted(name)} AS (FROM {{{placeholder}}})"
            for name, placeholder in zip(names, dfs)
        )
        escaped_sql = (
            sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        )
        return dfs["table_0"].sparkSession.sql(
            f"WITH {ctes} SELECT * FROM ({escaped_sql}\n)", **dfs
        )

    def literal(self, value: Mark) -> str:
        """Format a value as a Spark SQL literal."""
        return value.spark_sql


@dataclass(frozen=True)
class NamedFrames(_SparkDatabase):
    """Exposes arbitrary DataFrames, such as catalog tables, as named source tables."""

    frames: Mapping[str, DataFrame]

    def table(self, name: str) -> DataFrame:
        """Return the named DataFrame."""
        return self.frames[name]

    def table_names(self) -> list[str]:
        """List the names of all DataFrames."""
        return list(self.frames)


@dataclass(frozen=True)
class WarehouseZone(_SparkDatabase):
    """The tables in one warehouse zone. A ``prefix`` such as 'works_ops_' restricts them to a single feed."""

    warehouse: Warehouse
    zone: str = REPORTING
    prefix: str = ""

    def table(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.warehouse.table(self.zone, self.prefix + name).read()

    def table_names(self) -> list[str]:
        """List the zone's tables that match the prefix, with the prefix removed."""
        names = self.warehouse.table_names(self.zone)
        prefix = self.prefix.lower()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: str = "overwrite",
        run_id: str | None = None,
    ) -> bool:
        """Write a table atomically in mode 'overwrite', 'append' or 'create', unless the run was already applied.

        The table records its latest run in the same commit. The previous run is first saved to a history table.
        """
        table = self.warehouse.table(self.zone, self.prefix + name)
        write_id = (
            None
            if run_id is None
            else WriteId(_RUNS, hashlib.sha256(run_id.encode()).hexdigest(), 0)
        )
        if write_id:
            last_write_id = table.last_change(_RUNS)
            run_history = self.warehouse.table(_RUNS, f"{table.zone}_{table.name}")
            if (
                last_write_id == write_id
                or run_history.exists()
                and run_history.read().where(col("run") == write_id.series).first()
            ):
                return False
            if last_write_id:
                run_history.append(
                    create_small_dataframe(
                        df.sparkSession, [(last_write_id.series,)], "run string"
                    ),
                    last_write_id,
                )
        table.write(df, mode, write_id)
        return True


@dataclass(frozen=True)
class ParquetFolder(_SparkDatabase):
    """A folder that stores each table as ``{name}.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.spark.read.parquet(child_path(self.folder, f"{name}.parquet"))

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: str = "overwrite",
        run_id: str | None = None,
    ) -> bool:
        """Write a table in mode 'overwrite', 'append' or 'create'. Writes are not atomic, so ``run_id`` is rejected."""
        if run_id is not None:
            raise ValueError(
                "A folder cannot take a copy in one step; copy to a warehouse or a JDBC database instead"
            )
        path = child_path(self.folder, f"{name}.parquet")
        writer = df.write.format("parquet")
        if _to_spark_save_mode(mode) == "append":
            writer.save(path, mode=mode)
        else:
            save_parts(
                self.spark, writer, path, "parquet", overwrite=mode == "overwrite"
            )
        return True


@dataclass(frozen=True)
class JdbcDatabase:
    """SQL Server, PostgreSQL, Oracle, Db2 or any other database whose JDBC driver is on the classpath.

    A table or query is read in ``connections`` parallel partitions, split by range on its first column if that is an
    integer, such as an ID. The database counts the keys first, so partitions are balanced regardless of key
    distribution. ``split_by`` overrides this for a table and its query with one of: a numeric, temporal or string
    partition column as written in the database's SQL dialect, '' for a single connection, or a list of predicates of
    which every row matches exactly one. Rows must not move between partitions during a read. ``options`` are Spark's
    JDBC options.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    split_by: Mapping[str, str | Sequence[str]] = field(default_factory=dict)
    connections: int = 16
    batch_rows: int = 20_000

    def table(self, name: str) -> DataFrame:
        """Read a full table. Spark pushes filters and column pruning down to the database."""
        return self._read_in_ranges(self._qualified(name), name)

    def increment(
        self, name: str, incremental_filter: IncrementalFilter, watermark: Mark
    ) -> DataFrame:
        """Read the rows past the watermark, balancing partitions over those rows rather than the full table."""
        relation = self._qualified(name)
        predicate = f"{self._column(relation, incremental_filter.column)} {incremental_filter.comparison} {self.literal(watermark)}"
        return incremental_filter.rows_past(
            self._read_in_ranges(relation, name, predicate), watermark
        )

    def in_ranges(self, name: str, key: str, num_ranges: int) -> DataFrame:
        """Read a table with one task per key range. String keys are ordered and compared using the database's collation."""
        relation = self._qualified(name)
        column = self._column(relation, key)
        predicates = self._even_conditions(
            relation, column, self._key_counts(relation, column)[0], num_ranges
        )
        return self._read(relation, [f"{column} IS NULL", *predicates]).withColumn(
            RANGE_NO, spark_partition_id()
        )

    def query(self, sql: str, table: str) -> DataFrame:
        """Run a query in the database, once per partition. It must return the same rows each time."""
        return self._read_in_ranges(f"({sql.strip().removesuffix(';')}\n) q", table)

    def literal(self, value: Mark) -> str:
        """Format a value as a SQL literal. Dates and timestamps use JDBC escape syntax, which every driver translates."""
        if isinstance(value.data_type, NumericType):
            return f"({value.text})"
        text = "'" + value.text.replace("'", "''") + "'"
        if isinstance(value.data_type, (TimestampType, TimestampNTZType)):
            return f"{{ts {text}}}"
        if isinstance(value.data_type, DateType):
            return f"{{d {text}}}"
        if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
            return text.replace("\\", "\\\\")
        return (
            f"N{text}"
            if self.url.startswith("jdbc:sqlserver:") and not text.isascii()
            else text
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: str = "overwrite",
        run_id: str | None = None,
    ) -> bool:
        """Write a table in mode 'overwrite', 'append' or 'create', unless the run was already applied.

        Tasks write to a load table, which is then published in one transaction; see ``sinks.transactions``.
        In a new table, string columns marked or measured as long use the vendor's unbounded text type.
        """
        fail_if_exists = _to_spark_save_mode(mode) == "errorifexists"
        with connected(self.spark, self.url, self.options, self.schema) as database:
            if run_id is not None and database.has_taken(name, run_id):
                database.drop_load_table(get_load_table_name(name))
                return False
            if fail_if_exists and database.exists(name):
                raise TableExists(f"{self._qualified(name)} already exists")
            self._send(df, database, get_load_table_name(name))
            database.move_in(
                name,
                list(map(self._quoted, df.columns)),
                replace=mode == "overwrite",
                run=run_id,
            )
        return True

    def revise(
        self, revisions: Sequence[Revision], run_id: str | None = None
    ) -> dict[str, tuple[int, int]]:
        """Apply revisions to existing tables in one transaction and return each table's deleted and inserted row counts.

        Column names are matched case-insensitively. Tables to which ``run_id`` was already applied are skipped.
        """
        if len({revision.table.upper() for revision in revisions}) < len(revisions):
            raise ValueError("A transaction takes one revision of each table")
        with connected(self.spark, self.url, self.options, self.schema) as database:
            if missing_tables := [
                revision.table
                for revision in revisions
                if not database.exists(revision.table)
            ]:
                raise LookupError(
                    f"The tables {missing_tables} do not exist; create them, or copy them once by themselves"
                )
            pending = [
                revision
                for revision in revisions
                if run_id is None or not database.has_taken(revision.table, run_id)
            ]
            pending = [
                revision.spelled_as(self._read(self._qualified(revision.table)).columns)
                for revision in pending
            ]
            database.require_contained(pending)
            for revision in pending:
                for load_table, df in revision.loads().items():
                    self._send(df, database, load_table)
            counts = database.revise(pending, self._quoted, run_id)
        self.tidy([revision.table for revision in revisions])
        return counts

    def tidy(self, tables: Sequence[str]) -> None:
        """Drop the load and key tables left by completed or interrupted writes to these tables."""
        with connected(self.spark, self.url, self.options, self.schema) as database:
            for table in tables:
                database.drop_load_table(get_load_table_name(table))
                database.drop_load_table(get_key_table_name(table))

    def _send(self, df: DataFrame, database: Transactions, load_table: str) -> None:
        """Write a load table and verify its row count, since a task lost just after committing writes its rows twice."""
        write_options = {**self.options, "batchsize": self.batch_rows}
        if varchar_columns := self._narrow_text_columns(df):
            column_types = ", ".join(
                f"{quoted(column)} VARCHAR({_NARROW_TEXT_BYTES})"
                for column in varchar_columns
            )
            write_options["createTableColumnTypes"] = column_types
        for _ in range(_MAX_WRITE_ATTEMPTS):
            observation = Observation()
            observed_df = df.coalesce(self.connections).observe(
                observation, count("*").alias("rows")
            )
            observed_df.write.options(**write_options).jdbc(
                self.url, self._qualified(load_table), "overwrite"
            )
            if database.row_count(load_table) == observation.get["rows"]:
                return
        raise CheckFailed(
            f"{self._qualified(load_table)} did not hold exactly the rows sent in {_MAX_WRITE_ATTEMPTS} attempts"
        )

    def _column(self, relation: str, name: str) -> str:
        (column,) = (
            candidate
            for candidate in self._read(relation).columns
            if candidate.lower() == name.lower()
        )
        return self._quoted(column)

    def _quoted(self, column: str) -> str:
        quote = "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        return quote + column.replace(quote, 2 * quote) + quote

    def _qualified(self, name: str) -> str:
        return f"{self.schema}.{name}" if self.schema else name

    def _read(
        self, relation: str, predicates: Sequence[str] | None = None, **options: object
    ) -> DataFrame:
        read_options = {
            "fetchsize": self.batch_rows,
            "preferTimestampNTZ": True,
            **self.options,
            **options,
        }
        return self.spark.read.options(**read_options).jdbc(
            self.url, relation, predicates=predicates
        )

    def _leading_id(self, relation: str) -> str:
        first_field = self._read(relation).schema[0]
        is_integral = (
            isinstance(first_field.dataType, IntegralType)
            or getattr(first_field.dataType, "scale", None) == 0
        )
        return (
            self._quoted(first_field.name)
            if is_integral and not re.search('["`]', first_field.name)
            else ""
        )

    def _read_in_ranges(
        self, relation: str, table: str, filter_sql: str = "1 = 1"
    ) -> DataFrame:
        """Read all rows, with partitions balanced over the rows that match ``filter_sql``."""
        column = (
            self.split_by[table]
            if table in self.split_by
            else self._leading_id(relation)
        )
        if not (column and isinstance(column, str)):
            return self._read(relation, list(column) or None)
        non_null_count, null_count = self._key_counts(relation, column, filter_sql)
        if not non_null_count or self.connections == 1:
            return self._read(relation)
        # Null keys go in the last partition unless they would more than double it, in which case they get their own.
        null_predicate = f"{column} IS NULL"
        separate_nulls = null_count * self.connections > non_null_count
        *predicates, last_predicate = self._even_conditions(
            relation,
            column,
            non_null_count,
            self.connections - separate_nulls,
            filter_sql,
        )
        return self._read(
            relation,
            (
                [*predicates, last_predicate, null_predicate]
                if separate_nulls
                else [*predicates, f"{last_predicate} OR {null_predicate}"]
            ),
        )

    def _key_counts(
        self, relation: str, column: str, filter_sql: str = "1 = 1"
    ) -> tuple[int, int]:
        """Return the row counts for non-null keys and null keys."""
        count_function = (
            "COUNT_BIG" if self.url.startswith("jdbc:sqlserver:") else "COUNT"
        )
        counts_sql = f"(SELECT {count_function}({column}) AS keyed, {count_function}(*) AS total FROM {relation} WHERE {filter_sql}) c"
        ((non_null_count, total_count),) = self._read(counts_sql).collect()
        return int(non_null_count), int(total_count - non_null_count)

    def _even_conditions(
        self,
        relation: str,
        column: str,
        non_null_count: int,
        num_ranges: int,
        filter_sql: str = "1 = 1",
    ) -> list[str]:
        """Build predicates for balanced key ranges. The database ranks the keys and returns only the range boundaries."""
        from_clause = f"FROM {relation} WHERE {column} IS NOT NULL AND {filter_sql}"
        ranked_sql = f"SELECT {column} AS k, ROW_NUMBER() OVER (ORDER BY {column}) AS n {from_clause}"
        if self.url.startswith("jdbc:derby:"):
            ranked_sql = f"SELECT k, ROW_NUMBER() OVER () AS n FROM (SELECT {column} AS k {from_clause} ORDER BY 1) s"
        ranks = ", ".join(map(str, compute_boundary_ranks(non_null_count, num_ranges)))
        boundaries_sql = f"SELECT k, COUNT(*) AS held, MIN(n) AS place FROM ({ranked_sql}) r WHERE n IN ({ranks}) GROUP BY k"
        boundaries_df = self._read(f"({boundaries_sql}) b").toDF("key", "held", "place")
        data_type = require_orderable_type(boundaries_df.schema["key"].dataType)
        boundaries = sorted(
            boundaries_df.select(
                "place", Mark.text_of(col("key"), data_type), "held"
            ).collect()
        )
        key_ranges = build_ranges_from_boundaries(
            [(Mark(text, data_type), rank_count) for _, text, rank_count in boundaries]
        )
        return [key_range.sql(column, self.literal) for key_range in key_ranges]

    def _narrow_text_columns(self, df: DataFrame) -> list[str]:
        candidate_columns = [
            name
            for name in get_columns_of_type(df, StringType)
            if not is_long_text(df.schema[name])
        ]
        # Spark binds nulls as the vendor's unbounded text type, which Derby rejects for a VARCHAR column.
        nulls_allowed = lit(not self.url.startswith("jdbc:derby:"))

        def build_aggregates(text: Column) -> dict[str, Column]:
            return {
                "fits": bool_and(
                    coalesce(length(text) <= NARROW_TEXT_LIMIT, nulls_allowed)
                )
            }

        return [
            row.column_name
            for row in aggregate_per_column(
                df, candidate_columns, build_aggregates
            ).collect()
            if row.fits
        ]
