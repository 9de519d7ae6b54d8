"""Streaming source for incremental table reads, using a high watermark as the offset.

Each micro-batch holds the rows above the previous watermark, up to the column's maximum when the batch was planned.
Spark logs that offset before reading any rows, so a replayed batch has the same bounds even if the table has grown.
Until a watermark exists, a batch is a full load, including rows with a null watermark column. After that, null rows and
late rows at or below the watermark are missed, as in any watermark-based load. ``WatermarkMargins`` makes batches
overlap to pick up late rows.

Spark runs these readers in Python workers, which cannot use JDBC, so databases are accessed through a DB-API module.
"""

import importlib
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import accumulate, groupby, pairwise
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from quayside.errors import CheckFailed
from quayside.files import escape_glob_paths, locate
from quayside.operators.contracts import Contract
from quayside.operators.incremental import Mark
from quayside.operators.key_ranges import require_orderable_type
from quayside.sources.margins import WatermarkMargins
from quayside.sources.registration import register_data_source

# Placeholder for the n-th bind parameter in each DB-API paramstyle.
_PLACEHOLDERS = {
    "qmark": "?",
    "format": "%s",
    "pyformat": "%s",
    "numeric": ":{}",
    "named": ":{}",
}
_BATCH_ROWS = 10_000
_COLUMN_BUFFER_BYTES = 256 << 10


@dataclass(frozen=True)
class WatermarkRange:
    """The rows where ``after < column <= through``. If ``after`` is None, nulls are included too."""

    schema: StructType
    column: str
    after: object
    through: object = None

    def scalar(self, value: object) -> pa.Scalar:
        """Cast a value, or its string form, to an Arrow scalar of the watermark column's type."""
        return pa.scalar(value).cast(
            to_arrow_schema(self.schema).field(self.column).type
        )


class GrowingTable(Protocol):
    """Interface for a table that can be streamed incrementally."""

    def columns(self, spark: SparkSession) -> StructType:
        """Return the table's schema."""

    def newest(self, bounds: WatermarkRange) -> object:
        """Return the watermark column's maximum. May return None if no value exceeds the lower bound."""

    def shares(self, bounds: WatermarkRange) -> Sequence[object]:
        """Divide the range into input splits, one per task."""

    def read(self, bounds: WatermarkRange, split: object) -> Iterator[pa.RecordBatch]:
        """Read one split. Fails if the table's columns no longer match ``bounds.schema``."""


def _iter_fragment_batches(
    fragment: ds.ParquetFileFragment, layout: pa.Schema
) -> Iterator[pa.Table]:
    """Lazily read and decode a fragment in batches, using the column order and types of ``layout``.

    The fragment's own scanner has no backpressure, regardless of its readahead setting, and would buffer every row.
    """
    partition_values = ds.get_partition_keys(fragment.partition_expression)
    group_ids = [group.id for group in fragment.row_groups]

    def get_column_values(batch: pa.RecordBatch, column: pa.Field) -> pa.Array:
        if column.name in partition_values:
            return pa.repeat(
                pa.scalar(partition_values[column.name], column.type), len(batch)
            )
        return batch[column.name].cast(column.type)

    with fragment.open() as stream:
        file = pq.ParquetFile(
            stream,
            buffer_size=_COLUMN_BUFFER_BYTES,
            pre_buffer=False,
            coerce_int96_timestamp_unit="us",
        )
        for batch in file.iter_batches(_BATCH_ROWS, group_ids, use_threads=False):
            yield pa.table(
                [get_column_values(batch, column) for column in layout], schema=layout
            )


@dataclass
class GrowingParquet:
    """A Parquet file or directory. Footer statistics supply the watermark and prune row groups at or below it.

    If the statistics have no exact maximum, as for strings and legacy timestamps, each new file's watermark column is
    scanned once instead. A task holds one batch in memory at a time, regardless of file and row group size.
    """

    path: str
    task_bytes: int = 256 << 20

    def __post_init__(self):
        self._system, self._location = locate(self.path)
        self._newest_by_file = {}

    def columns(self, spark: SparkSession) -> StructType:
        """Return the schema of the most recently modified file, including partition columns."""
        latest_path = max(
            self._files(), key=lambda file: file[1], default=(self._location,)
        )[0]
        path = self.path.rstrip("/") + latest_path.removeprefix(self._location)
        return (
            spark.read.options(basePath=self.path)
            .parquet(*escape_glob_paths([path]))
            .schema
        )

    def newest(self, bounds: WatermarkRange) -> object:
        """Return the watermark column's maximum across all files."""
        return max(
            (
                file_max
                for _, file_max in self._fragments(bounds)
                if file_max is not None
            ),
            default=None,
        )

    def shares(self, bounds: WatermarkRange) -> list[ds.ParquetFileFragment]:
        """Return input splits, each holding consecutive row groups of one file that may contain rows in range."""
        splits = []
        for fragment, file_max in self._fragments(bounds):
            if bounds.after is None or (
                file_max is not None and file_max > bounds.after
            ):
                row_groups = fragment.subset(
                    self._wanted(bounds), to_arrow_schema(bounds.schema)
                ).row_groups
                with_offsets = zip(
                    row_groups,
                    accumulate(
                        (group.total_byte_size for group in row_groups), initial=0
                    ),
                )
                tasks = groupby(
                    with_offsets, key=lambda entry: entry[1] // self.task_bytes
                )
                splits += [
                    fragment.subset(row_group_ids=[group.id for group, _ in task])
                    for _, task in tasks
                ]
        return splits

    def read(
        self, bounds: WatermarkRange, split: ds.ParquetFileFragment
    ) -> Iterator[pa.RecordBatch]:
        """Validate a split's schema and yield its rows that fall within the range."""
        partition_values = ds.get_partition_keys(split.partition_expression)
        data_columns = [
            column for column in bounds.schema if column.name not in partition_values
        ]
        Contract.of(StructType(data_columns)).require_schema(
            from_arrow_schema(split.physical_schema)
        )
        predicate = self._wanted(bounds)
        for batch in _iter_fragment_batches(split, to_arrow_schema(bounds.schema)):
            yield from batch.filter(predicate).to_batches()

    @staticmethod
    def _wanted(bounds: WatermarkRange) -> ds.Expression:
        column = ds.field(bounds.column)
        within_upper = column <= bounds.scalar(bounds.through)
        return (
            within_upper | column.is_null()
            if bounds.after is None
            else within_upper & (column > bounds.scalar(bounds.after))
        )

    def _files(self) -> list[tuple[str, int]]:
        """List each file's path and modification time, skipping hidden and metadata files."""
        entries = [self._system.get_file_info(self._location)]
        if not entries[0].is_file:
            entries = self._system.get_file_info(
                fs.FileSelector(self._location, recursive=True)
            )
        files = (
            (info, info.path.removeprefix(self._location))
            for info in entries
            if info.is_file
        )
        return [
            (info.path, info.mtime_ns)
            for info, rel_path in files
            if "/_" not in rel_path and "/." not in rel_path
        ]

    def _fragments(
        self, bounds: WatermarkRange
    ) -> list[tuple[ds.ParquetFileFragment, object]]:
        """Return each file's fragment and maximum watermark value. Maxima are cached while the stream runs."""
        files = self._files()
        arrow_schema = to_arrow_schema(bounds.schema)
        file_format = ds.ParquetFileFormat(coerce_int96_timestamp_unit="us")
        dataset = ds.dataset(
            [path for path, _ in files],
            arrow_schema,
            file_format,
            self._system,
            "hive",
            self._location,
        )

        def get_file_max(
            file: tuple[str, int], fragment: ds.ParquetFileFragment
        ) -> object:
            if file not in self._newest_by_file:
                maxima = [
                    (group.statistics or {}).get(bounds.column, {}).get("max")
                    for group in fragment.row_groups
                ]
                if any(value is None or isinstance(value, str) for value in maxima):
                    maxima = [
                        pc.max(batch[0]).as_py()
                        for batch in fragment.to_batches(arrow_schema, [bounds.column])
                    ]
                self._newest_by_file[file] = max(
                    (value for value in maxima if value is not None), default=None
                )
            return self._newest_by_file[file]

        fragments = list(dataset.get_fragments())
        with ThreadPoolExecutor() as pool:
            return list(zip(fragments, pool.map(get_file_max, files, fragments)))


@dataclass(frozen=True)
class GrowingSqlTable:
    """A database table described by a DDL ``schema`` and accessed through ``module.connect(**connection)``.

    The module, such as pyodbc, psycopg or oracledb, must be installed on the executors. The database partitions each
    batch into ``connections`` ranges of equal row count.
    """

    module: str
    connection: Mapping[str, object] = field(repr=False)
    table: str
    schema: str
    connections: int = 8
    batch_rows: int = 20_000
    name_quote: str = '"'

    def columns(self, spark: SparkSession) -> StructType:
        """Return the declared schema."""
        return StructType.fromDDL(self.schema)

    def newest(self, bounds: WatermarkRange) -> object:
        """Query the watermark column's maximum, which is cheap if the column is indexed."""
        with self._cursor(
            f"SELECT MAX({self._quoted(bounds)}) FROM {self.table}"
        ) as cursor:
            return bounds.scalar(cursor.fetchone()[0]).as_py()

    def shares(self, bounds: WatermarkRange) -> list[tuple[object, object]]:
        """Return each split's lower and upper bound. ``(None, None)`` selects rows with a null watermark column."""
        upper_bounds, column = [], self._quoted(bounds)
        if bounds.through is not None:
            predicate, params = self._within(bounds, bounds.after, bounds.through)
            ntile_expr = f"NTILE({self.connections}) OVER (ORDER BY {column})"
            subquery = f"SELECT {column} AS mark, {ntile_expr} AS tile FROM {self.table} WHERE {predicate}"
            with self._cursor(
                f"SELECT DISTINCT MAX(mark) FROM ({subquery}) t GROUP BY tile ORDER BY 1",
                params,
            ) as cursor:
                upper_bounds = [
                    *[upper for (upper,) in cursor.fetchall()[:-1]],
                    bounds.through,
                ]
        return list(pairwise([bounds.after, *upper_bounds])) + [(None, None)] * (
            bounds.after is None
        )

    def read(
        self, bounds: WatermarkRange, split: tuple[object, object]
    ) -> Iterator[pa.RecordBatch]:
        """The rows of one range. A value that does not fit its declared type fails the task."""
        (predicate, params), arrow_schema = self._within(
            bounds, *split
        ), to_arrow_schema(bounds.schema)
        with self._cursor(
            f"SELECT * FROM {self.table} WHERE {predicate}", params
        ) as cursor:
            names = [column[0].lower() for column in cursor.description]
            if mismatched := set(names) ^ {name.lower() for name in arrow_schema.names}:
                raise CheckFailed(
                    f"The columns of {self.table} differ from its schema in {sorted(mismatched)}"
                )
            while rows := cursor.fetchmany(self.batch_rows):
                columns = dict(zip(names, zip(*rows)))
                yield pa.record_batch(
                    [
                        pa.array(columns[col.name.lower()]).cast(col.type)
                        for col in arrow_schema
                    ],
                    arrow_schema,
                )

    def _quoted(self, bounds: WatermarkRange) -> str:
        return (
            self.name_quote
            + bounds.column.replace(self.name_quote, 2 * self.name_quote)
            + self.name_quote
        )

    def _within(
        self, bounds: WatermarkRange, lower: object, upper: object
    ) -> tuple[str, list[object]]:
        comparisons = {
            op: value
            for op, value in ((">", lower), ("<=", upper))
            if value is not None
        }
        column = self._quoted(bounds)
        placeholder = _PLACEHOLDERS[importlib.import_module(self.module).paramstyle]
        conditions = [
            f"{column} {op} {placeholder.format(index)}"
            for index, op in enumerate(comparisons, start=1)
        ]
        return " AND ".join(conditions) or f"{column} IS NULL", list(
            comparisons.values()
        )

    @contextmanager
    def _cursor(self, sql: str, params: Sequence[object] = ()) -> Iterator[object]:
        with closing(
            importlib.import_module(self.module).connect(**self.connection)
        ) as connection:
            with closing(connection.cursor()) as cursor:
                cursor.execute(sql, params)
                yield cursor


class _WatermarkReader(DataSourceStreamReader):
    def __init__(self, table: GrowingTable, initial_bounds: WatermarkRange):
        self._table = table
        self._known = initial_bounds
        self._highest = initial_bounds.after
        self._run = uuid.uuid4().hex

    def initialOffset(self) -> dict:
        return {"mark": None}

    def latestOffset(self) -> dict:
        self._highest = _null_safe_max(self._highest, self._newest())
        watermark = self._known.scalar(self._highest).cast(pa.string()).as_py()
        # Changes cannot be detected without a watermark, so the run ID forces one full read per run.
        return (
            {"mark": None, "run": self._run}
            if watermark is None
            else {"mark": watermark}
        )

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        lower, upper = (
            self._known.scalar(offset["mark"]).as_py() for offset in (start, end)
        )
        bounds = WatermarkRange(
            self._known.schema, self._known.column, self._start(lower), upper
        )
        is_empty = (
            bounds.after is not None
            and _null_safe_max(bounds.after, upper) == bounds.after
        )
        return [
            InputPartition((bounds, split))
            for split in ([] if is_empty else self._table.shares(bounds))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self._table.read(*partition.value)

    def _newest(self) -> object:
        return self._table.newest(
            WatermarkRange(self._known.schema, self._known.column, self._highest)
        )

    def _start(self, logged_watermark: object) -> object:
        return _null_safe_max(logged_watermark, self._known.after)


class _LookbackReader(_WatermarkReader):
    def __init__(
        self,
        table: GrowingTable,
        initial_bounds: WatermarkRange,
        margins: WatermarkMargins,
    ):
        super().__init__(table, initial_bounds)
        self._margins = margins
        self._data_type = initial_bounds.schema[initial_bounds.column].dataType
        margins.require_fit(self._data_type)

    def latestOffset(self) -> dict:
        # Late rows do not advance the watermark, so the run ID forces at least one lookback per run.
        return super().latestOffset() | {"run": self._run}

    def _newest(self) -> object:
        ceiling, max_value = self._margins.ceiling(self._data_type), super()._newest()
        return (
            max_value
            if max_value is None or ceiling is None
            else min(max_value, ceiling)
        )

    def _start(self, logged_watermark: object) -> object:
        return self._margins.start_below(
            self._known.after if logged_watermark is None else logged_watermark
        )


def _null_safe_max(left: object, right: object) -> object:
    return max((value for value in (left, right) if value is not None), default=None)


def read_incremental_stream(
    spark: SparkSession,
    table: GrowingTable,
    column: str,
    after: Mark | None = None,
    margins: WatermarkMargins | None = None,
) -> DataFrame:
    """Stream a table incrementally, using ``column`` as the watermark. Rows at or below ``after`` are skipped.

    With ``margins``, ``after`` is only the initial watermark, and rows in the lookback window are emitted again.

    This configures the session so that an ``availableNow`` run catches up fully. Otherwise Spark would stop after
    replaying the batch that a previous run left uncommitted.
    """
    schema = table.columns(spark)
    require_orderable_type(schema[column].dataType)
    initial_bounds = WatermarkRange(
        schema,
        column,
        WatermarkRange(schema, column, None).scalar(after and after.zoned_text).as_py(),
    )
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    reader = (
        _LookbackReader(table, initial_bounds, margins)
        if margins
        else _WatermarkReader(table, initial_bounds)
    )
    return (
        spark.readStream.format(register_data_source(spark, reader))
        .schema(schema)
        .load()
    )
