"""Warehouse zones and tables, stored as Parquet tables in the Spark catalog.

All zones share one catalog database, because Spark can only rename tables within a database and a rename promotes a
staging table to master without copying data. ``staging.x`` maps to the catalog table ``<database>.staging__x``.

Parquet tables have no transactions, so every table is partitioned by a hidden column. Each partition is called a slice,
and writes only ever add slices. A single table property update then commits the new slices and hides the ones they
replace. This makes writes atomic, lets an upsert rewrite only the affected slices, and lets a restarted task detect
what it has already committed.

A full overwrite is written under a temporary name and takes effect when the old table is dropped. Each table supports
one writer at a time and any number of readers.

Row counts are collected during the write, in the job's final stage, where Spark counts each task's metrics only once
even if the task is retried.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, expr, lit
from pyspark.sql.types import AtomicType, StructType

from quayside.errors import CheckFailed, TableExists
from quayside.functions.casts import exact_cast
from quayside.session import default_setting, new_scratch_dir

STAGING = "staging"
MASTER = "master"
REPORTING = "reporting"
QUARANTINE = "quarantine"
EXTRACTS = "extracts"

SLICE_COLUMN = "quayside_slice"
# Flags rows that a write copies unchanged from a replaced slice to a new one. This column is not persisted.
KEPT = "quayside_kept"
# About 1-2 GB per slice with Spark's defaults: few enough partitions for the metastore, yet small enough to rewrite.
TASKS_PER_SLICE = 16
TASKS_PER_SLICE_SETTING = "spark.quayside.tasksPerSlice"
_STATE_PROPERTY = "quayside.state"


@dataclass(frozen=True)
class WriteId:
    """Idempotency key for a write: the sequence ``number`` within a ``series`` of writes from ``writer``."""

    writer: str
    series: str
    number: int

    @property
    def slot(self) -> str:
        """The writer name, hashed because Spark redacts table properties that contain words such as 'token'."""
        return hashlib.sha256(self.writer.encode()).hexdigest()[:16]


@dataclass
class _TableState:
    identity: str = field(default_factory=lambda: uuid.uuid4().hex)
    version: int = 0
    retired: list[str] = field(default_factory=list)
    applied: dict[str, list] = field(default_factory=dict)
    rows: int | None = None
    deleted: int = 0
    inserted: int = 0

    def applied_through(self, write_id: WriteId) -> int:
        series, number = self.applied.get(write_id.slot, (None, -1))
        return number if series == write_id.series else -1


def _slice_prefix(version: int) -> str:
    return f"v{version:09d}"


def assign_slices_by_task(rows: DataFrame) -> DataFrame:
    """Add the slice column, grouping the output of consecutive tasks into the same slice."""
    tasks_per_slice = int(
        rows.sparkSession.conf.get(TASKS_PER_SLICE_SETTING, str(TASKS_PER_SLICE))
    )
    return rows.withColumn(
        SLICE_COLUMN, expr(f"string(spark_partition_id() div {tasks_per_slice})")
    )


def get_slice_sizes(df: DataFrame) -> DataFrame:
    """Return ``files`` and ``bytes`` per slice for a ``read_with_slices`` result, without reading data columns."""
    files_df = df.select(
        SLICE_COLUMN, "_metadata.file_name", "_metadata.file_size"
    ).distinct()
    return files_df.groupBy(SLICE_COLUMN).agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


class Warehouse:
    """A catalog database whose tables are grouped into zones."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"{database!r} is not a valid database name")
        self.spark = spark
        self.database = database
        location_clause = (
            f" LOCATION {json.dumps(location, ensure_ascii=False)}" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location_clause}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, f"quayside_{uuid.uuid4().hex[:12]}", new_scratch_dir(spark))

    def table(self, zone: str, name: str) -> "Table":
        """Return a handle to a table, whether or not it exists."""
        return Table(self, zone, name)

    def table_names(self, zone: str) -> list[str]:
        """List the table names in a zone, including tables whose first write is still in progress."""
        prefix = f"{zone.lower()}__"
        tables = self.spark.sql(f"SHOW TABLES IN `{self.database}`").collect()
        names = [row.tableName for row in tables if not row.isTemporary]
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )


@dataclass(frozen=True)
class Feed:
    """The tables a department ingests from one source, named ``{department}_{source}_{table}`` in every zone."""

    warehouse: Warehouse
    department: str
    source: str
    domain_suffix: str = ""

    def table_name(self, table: str) -> str:
        """Return the normalized name, without the source's domain suffix or the table's leading underscore."""
        parts = (
            self.department,
            self.source.removesuffix(self.domain_suffix),
            table.removeprefix("_"),
        )
        return re.sub(r"\W+", "_", "_".join(parts), flags=re.ASCII).lower()

    def table(self, zone: str, table: str) -> "Table":
        """Return the feed's table in the given zone."""
        return self.warehouse.table(zone, self.table_name(table))

    def staging(self, table: str) -> "Table":
        """Return the staging table, which receives incoming loads."""
        return self.table(STAGING, table)

    def master(self, table: str) -> "Table":
        """Return the master table, which stores validated rows."""
        return self.table(MASTER, table)

    def quarantine(self, table: str) -> "Table":
        """Return the quarantine table, which records what a load rejected."""
        return self.table(QUARANTINE, table)


class Table:
    """A table in a warehouse zone."""

    def __init__(self, warehouse: Warehouse, zone: str, name: str):
        if not (
            re.fullmatch(r"[A-Za-z0-9]+", zone) and re.fullmatch(r"\w+", name, re.ASCII)
        ):
            raise ValueError(f"{zone}.{name} is not a valid table name")
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.zone = zone.lower()
        self.name = name.lower()
        self._current = f"`{warehouse.database}`.`{self.zone}__{self.name}`"
        self._incoming = f"`{warehouse.database}`.`incoming_{self.zone}__{self.name}`"

    def __str__(self) -> str:
        return f"{self.zone}.{self.name}"

    def beside(self, suffix: str) -> "Table":
        """Return the auxiliary table ``{name}_{suffix}`` in the same zone."""
        return self.warehouse.table(self.zone, f"{self.name}_{suffix}")

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return self._state() is not None

    def read(self, after_version: int = 0) -> DataFrame:
        """Read the current snapshot, or only rows written after a version. Read again after rows are replaced."""
        return self.read_with_slices(after_version).drop(SLICE_COLUMN)

    def read_with_slices(self, after_version: int = 0) -> DataFrame:
        """Like ``read``, but include the slice column."""
        state = self._existing_state()
        start = _slice_prefix(after_version + 1)
        end = _slice_prefix(state.version + 1)
        df = self.spark.table(self._current).where(
            f"{SLICE_COLUMN} >= '{start}' AND {SLICE_COLUMN} < '{end}'"
        )
        return df.where(~col(SLICE_COLUMN).isin(state.retired)) if state.retired else df

    def schema(self) -> StructType:
        """Return the table's schema, or an empty schema if the table does not exist."""
        return self.read().schema if self.exists() else StructType()

    def as_change(self) -> WriteId:
        """Return a write ID for applying this table's current version to another table."""
        state = self._existing_state()
        return WriteId(str(self), state.identity, state.version)

    def applied_through(self, write_id: WriteId) -> int:
        """Return the last sequence number committed from the write ID's series, or -1 if there is none."""
        return (self._state() or _TableState()).applied_through(write_id)

    def last_change(self, writer: str) -> WriteId | None:
        """Return the ID of the last write committed by ``writer``, if any."""
        last_applied = (self._state() or _TableState()).applied.get(
            WriteId(writer, "", 0).slot
        )
        return last_applied and WriteId(writer, *last_applied)

    def row_count(self) -> int:
        """Return the row count tracked by writes, or 0 if the table does not exist."""
        state = self._state() or _TableState(rows=0)
        return self.read().count() if state.rows is None else state.rows

    def last_write(self) -> tuple[int, int]:
        """Return the number of rows the last write deleted by key and the number it inserted."""
        state = self._existing_state()
        return state.deleted, state.inserted

    def write(
        self, rows: DataFrame, mode: str, write_id: WriteId | None = None
    ) -> None:
        """Write rows in 'overwrite', 'append' or 'create' mode. 'create' fails if the table exists."""
        if mode not in ("overwrite", "append", "create"):
            raise ValueError(f"Unknown write mode {mode!r}")
        if mode == "create" and self.exists():
            raise TableExists(f"{self} already exists")
        if mode == "append":
            self.append(rows, write_id)
        else:
            self.overwrite(rows, write_id)

    def overwrite(self, rows: DataFrame, write_id: WriteId | None = None) -> None:
        """Replace the data and schema, and record ``write_id``. The new rows may be derived from this table."""
        if state := self._state():
            self._create(self._incoming, rows, write_id, state.applied)
            self._swap_in()
        else:
            self._create(self._current, rows, write_id, {})

    def append(
        self,
        rows: DataFrame,
        write_id: WriteId | None = None,
        *,
        replacing: Sequence[str] = (),
        deleted: int = 0,
    ) -> None:
        """Append rows by column name, creating the table if it does not exist.

        Missing columns are filled with nulls and unknown columns are rejected. The write is skipped if ``write_id``
        is already committed. If the rows include ``SLICE_COLUMN``, each distinct value becomes one new slice.
        The slices in ``replacing`` are removed in the same commit. ``deleted`` is the number of their rows being
        deleted; all their other rows must be included in ``rows`` and flagged as ``KEPT``.
        """
        state = self._state()
        if state is None:
            self._create(self._current, rows, write_id, {})
            return
        self._drop_slices(self._hidden_slices(state))
        if write_id is None or state.applied_through(write_id) < write_id.number:
            self._commit(
                self._current, state, self.fitted(rows), write_id, replacing, deleted
            )
            self._drop_slices(replacing)

    def add_columns(self, rows: DataFrame) -> None:
        """Add any new columns in ``rows`` to the table's schema, if the table exists."""
        if self.exists() and (new_columns := self._unknown_columns(rows)):
            self.spark.sql(
                f"ALTER TABLE {self._current} ADD COLUMNS ({new_columns.toDDL()})"
            )
            # A streaming micro-batch has its own session, which may have cached the old schema.
            rows.sparkSession.catalog.refreshTable(self._current)

    def fitted(self, rows: DataFrame) -> DataFrame:
        """Conform the rows to this table's schema, matching columns by name and rejecting unknown columns.

        Inferred types vary between loads, so a type mismatch is accepted as long as the values cast without loss.
        """
        if unknown_columns := self._unknown_columns(rows):
            raise CheckFailed(f"{self} lacks the columns {unknown_columns.names}")
        schema = (
            self.spark.table(self._current)
            .drop(*{SLICE_COLUMN} - set(rows.columns))
            .schema.toNullable()
        )
        target_types = {column.name.lower(): column.dataType for column in schema}
        for column in rows.schema:
            target_type = target_types.get(column.name.lower(), column.dataType)
            if (
                isinstance(column.dataType, AtomicType)
                and column.dataType != target_type
            ):
                rows = rows.withColumn(column.name, exact_cast(column, target_type))
        return rows.to(schema.add(KEPT, "boolean") if KEPT in rows.columns else schema)

    def tidy(self) -> None:
        """Drop orphaned slices left by an interrupted write. Every append also runs this cleanup first."""
        self._drop_slices(self._hidden_slices(self._existing_state()))

    def move_to(self, target: "Table") -> None:
        """Rename this table to replace ``target`` in the same warehouse, without copying data."""
        if target.warehouse.database != self.warehouse.database:
            raise ValueError("Tables can be moved only within a warehouse")
        # A committed replacement awaiting its rename is the target's only copy and must not be dropped as stale.
        target._adopt_incoming()
        self.spark.sql(f"DROP TABLE IF EXISTS {target._incoming}")
        self.spark.sql(f"ALTER TABLE {self._current} RENAME TO {target._incoming}")
        target._swap_in()

    def finish_move(self) -> None:
        """Complete a move to this table that was interrupted after the source table was renamed."""
        if self._stored_state(self._incoming):
            self._swap_in()

    def drop(self) -> None:
        """Drop the table from the catalog."""
        if self.exists():
            self.spark.sql(f"DROP TABLE IF EXISTS {self._incoming}")
            self.spark.sql(f"DROP TABLE {self._current}")

    def _stored_state(self, identifier: str) -> _TableState | None:
        if not self.spark.catalog.tableExists(identifier):
            return None
        (property_row,) = self.spark.sql(
            f"SHOW TBLPROPERTIES {identifier} ('{_STATE_PROPERTY}')"
        ).collect()
        state = _TableState(**json.loads(property_row.value))
        return state if state.version else None

    def _state(self) -> _TableState | None:
        state = self._stored_state(self._current)
        if state is None and self._adopt_incoming():
            return self._stored_state(self._current)
        return state

    def _existing_state(self) -> _TableState:
        state = self._state()
        if state is None:
            raise LookupError(f"{self} does not exist")
        return state

    def _swap_in(self) -> None:
        """Swap in the replacement. Dropping the old table is the commit point, so only a writer may call this."""
        if self.spark.catalog.tableExists(
            self._current
        ) and self.spark.catalog.tableExists(self._incoming):
            self.spark.sql(f"DROP TABLE {self._current}")
        self._adopt_incoming()

    def _adopt_incoming(self) -> bool:
        """Rename a committed replacement to the table's name if it is free, and return whether that name now exists.

        This is non-destructive, so readers call it too, and concurrent calls are safe.
        """
        table_exists = self.spark.catalog.tableExists
        try:
            if not table_exists(self._current) and self._stored_state(self._incoming):
                self.spark.sql(
                    f"ALTER TABLE {self._incoming} RENAME TO {self._current}"
                )
        except AnalysisException:
            if not table_exists(self._current):
                raise
        return table_exists(self._current)

    def _create(
        self,
        identifier: str,
        rows: DataFrame,
        write_id: WriteId | None,
        applied: dict[str, list],
    ) -> None:
        state = _TableState(applied=applied, rows=0)
        self.spark.sql(f"DROP TABLE IF EXISTS {identifier}")
        self.spark.sql(
            f"CREATE TABLE {identifier} ({rows.drop(SLICE_COLUMN).schema.toNullable().toDDL()}, {SLICE_COLUMN} STRING) "
            f"USING parquet PARTITIONED BY ({SLICE_COLUMN}) {_format_table_properties(state)}"
        )
        self._commit(identifier, state, rows, write_id, (), 0)

    def _commit(
        self,
        identifier: str,
        state: _TableState,
        rows: DataFrame,
        write_id: WriteId | None,
        retired: Sequence[str],
        deleted: int,
    ) -> None:
        # The random component keeps files from a failed attempt out of the retry's slices.
        prefix = f"{_slice_prefix(state.version + 1)}-{uuid.uuid4().hex[:8]}-"
        sliced_df = (
            rows if SLICE_COLUMN in rows.columns else assign_slices_by_task(rows)
        )
        observation = Observation()
        is_new = ~col(KEPT) if KEPT in rows.columns else lit(True)
        observed_df = sliced_df.observe(
            observation, count_if(is_new).alias("inserted")
        ).drop(KEPT)
        # Each task writes to only a few slices at most, so disable the sort Spark adds before a partitioned write.
        with default_setting(
            rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "8"
        ):
            observed_df.withColumn(
                SLICE_COLUMN, concat(lit(prefix), SLICE_COLUMN)
            ).write.insertInto(identifier)
        inserted = observation.get["inserted"]
        row_count = None if state.rows is None else state.rows - deleted + inserted
        applied = (
            {**state.applied, write_id.slot: [write_id.series, write_id.number]}
            if write_id
            else state.applied
        )
        new_state = _TableState(
            state.identity,
            state.version + 1,
            list(retired),
            applied,
            row_count,
            deleted,
            inserted,
        )
        self.spark.sql(
            f"ALTER TABLE {identifier} SET {_format_table_properties(new_state)}"
        )

    def _unknown_columns(self, rows: DataFrame) -> StructType:
        known_names = {
            name.lower() for name in self.spark.table(self._current).columns
        } | {KEPT}
        return StructType(
            [
                column
                for column in rows.schema.toNullable()
                if column.name.lower() not in known_names
            ]
        )

    def _hidden_slices(self, state: _TableState) -> list[str]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self._current}").collect()
        slice_names = [
            row.partition.removeprefix(f"{SLICE_COLUMN}=") for row in partitions
        ]
        retired = set(state.retired)
        return [
            name
            for name in slice_names
            if name in retired or name >= _slice_prefix(state.version + 1)
        ]

    def _drop_slices(self, slice_names: Sequence[str]) -> None:
        if slice_names:
            partition_specs = ", ".join(
                f"PARTITION ({SLICE_COLUMN} = '{name}')" for name in slice_names
            )
            self.spark.sql(
                f"ALTER TABLE {self._current} DROP IF EXISTS {partition_specs}"
            )


def _format_table_properties(state: _TableState) -> str:
    return f"TBLPROPERTIES ('{_STATE_PROPERTY}' = '{json.dumps(asdict(state))}')"
