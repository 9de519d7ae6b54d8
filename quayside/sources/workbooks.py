"""Parse incoming workbooks into grids. Python only extracts cells; Spark handles column naming, casting and unions."""

from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.operators.grids import RECORDS_PER_GRID
from quayside.session import spread
from quayside.sources.xlsx import WORKBOOK_READ_ERRORS, Workbook

# Safe as a sentinel because it is not a valid sheet name.
ALL_SHEETS = "*"

_GRID_SCHEMA = (
    "sheet_no int, sheet_name string, header array<string>,"
    " records array<struct<row_no: int, fields: array<string>, kinds: string>>, problem string"
)


def _iter_grids(
    workbook: Workbook,
    sheet_no: int,
    skip: int | None,
    keep_blank_rows: bool,
    records_per_grid: int,
) -> Iterator[dict]:
    name = workbook.sheet_names[sheet_no - 1]
    rows = (
        row
        for row in workbook.rows(name)
        if row["row_no"] > (skip or 0) and (row["fields"] or keep_blank_rows)
    )
    peeked = list(islice(rows, 1))
    has_header = peeked and (skip is None or peeked[0]["row_no"] == skip + 1)
    sheet = {
        "sheet_no": sheet_no,
        "sheet_name": name,
        "header": peeked.pop()["fields"] if has_header else [],
    }
    records = chain(peeked, rows)
    yield sheet | {"records": list(islice(records, records_per_grid))}
    while chunk := list(islice(records, records_per_grid)):
        yield sheet | {"records": chunk}


def buffer_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterable[pa.RecordBatch]:
    """Materialize all batches before returning any. The in-memory buffer is compressed, like the source workbook."""
    buffer = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(buffer, schema, options=options) as writer:
        for batch in batches:
            writer.write_batch(batch)
    return pa.ipc.open_stream(
        buffer.getvalue(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )


def parse_sheet_grids(
    files: DataFrame,
    sheet: int | str = 1,
    skip: int | None = 0,
    *,
    keep_blank_rows: bool = False,
    records_per_grid: int = RECORDS_PER_GRID,
) -> DataFrame:
    """Parse the selected sheets into grids with ``file_id``, ``name``, ``sheet_no`` and ``sheet_name``.

    Long sheets are split into multiple grids. ``sheet`` is a 1-based sheet number, a sheet name or ``ALL_SHEETS``. The
    header is the row after the first ``skip`` rows, or the first non-empty row if ``skip`` is None. If a selected sheet
    is corrupt or missing, the workbook produces a single row with the error in ``problem`` and no grid data.
    """
    files = files.select("file_id", "name", "content")
    schema = StructType(
        [*files.drop("content").schema, *StructType.fromDDL(_GRID_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_file(file: dict) -> Iterable[pa.RecordBatch]:
        def to_batch(grid: dict) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([file | grid], arrow_schema)

        try:
            workbook = Workbook(file["content"] or b"")
            selected = [
                sheet_no
                for sheet_no, name in enumerate(workbook.sheet_names, start=1)
                if sheet in (ALL_SHEETS, sheet_no, name)
            ]
            if not selected:
                return [to_batch({"problem": f"no sheet {sheet}"})]
            grids = (
                grid
                for sheet_no in selected
                for grid in _iter_grids(
                    workbook, sheet_no, skip, keep_blank_rows, records_per_grid
                )
            )
            return buffer_batches(map(to_batch, grids), arrow_schema)
        except WORKBOOK_READ_ERRORS as error:
            return [to_batch({"problem": f"unreadable: {error}"})]

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield from parse_file(file)

    return spread(files).mapInArrow(parse_partition, schema)


def count_non_empty_rows(files: DataFrame) -> DataFrame:
    """Return ``file_id``, ``sheet_no`` and the non-empty row count ``found_rows`` per sheet of each readable workbook."""

    def count_rows_per_sheet(content: bytes | None) -> list[int] | None:
        with suppress(*WORKBOOK_READ_ERRORS):
            workbook = Workbook(content or b"")
            return [
                sum(1 for row in workbook.rows(name) if row["fields"])
                for name in workbook.sheet_names
            ]
        return None

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array(
                [count_rows_per_sheet(content.as_py()) for content in batch["content"]],
                pa.list_(pa.int64()),
            )
            yield batch.select(["file_id"]).append_column("counts", counts)

    schema = f"{files.select('file_id').schema.toDDL()}, counts array<bigint>"
    counts_by_file = spread(files.select("file_id", "content")).mapInArrow(
        count_partition, schema
    )
    counts_by_sheet = counts_by_file.selectExpr("file_id", "posexplode(counts)")
    return counts_by_sheet.selectExpr(
        "file_id", "pos + 1 AS sheet_no", "col AS found_rows"
    )
