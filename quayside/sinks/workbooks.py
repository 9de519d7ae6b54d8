"""Spreadsheet exports. Spark renders and groups the rows; each task zips its own workbooks."""

import io
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    inline,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    unhex,
    url_decode,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayside.files import child_path, file_exists, new_file
from quayside.functions.dates import (
    to_spreadsheet_serial,
    spreadsheet_time,
    utc_clock_time,
)
from quayside.functions.names import column_named
from quayside.functions.numbers import is_finite
from quayside.functions.text import escape_markup
from quayside.operators.joins import dimension_join
from quayside.operators.key_sets import KeySet
from quayside.operators.ordering import with_row_numbers
from quayside.session import (
    checkpoint_rows,
    get_shuffle_partitions,
    create_small_dataframe,
)
from quayside.sinks.deliveries import delivery
from quayside.sinks.xlsx import (
    DATE_STYLE,
    ROW_NUMBER,
    TIME_STYLE,
    column_letters,
    write_workbook,
)
from quayside.sources.landing import has_extension, scan_folder
from quayside.sources.workbooks import parse_sheet_grids

# Maximum number of data rows per sheet, excluding the header.
SHEET_ROW_LIMIT = 1_048_575

# Escaping can make a sheet seven times larger, and a zip entry without ZIP64 is limited to 2 GiB.
_PLAIN_ZIP_BYTES = 1 << 28
_ROW_TEMPLATE = f'<row r="{ROW_NUMBER}">%s</row>'
_TEXT_CONTENT_TEMPLATE = 't="inlineStr"><is><t xml:space="preserve">%s</t></is>'


def _build_cell_template(index: int, content: str) -> str:
    return f'<c r="{column_letters(index)}{ROW_NUMBER}" {content}</c>'


def _cell(index: int, field: StructField) -> Column:
    value = column_named(field.name)
    data_type = field.dataType
    if isinstance(data_type, BooleanType):
        content = 't="b"><v>%s</v>'
        value = value.cast("int")
    elif isinstance(data_type, NumericType):
        content = 't="n"><v>%s</v>'
        value = when(is_finite(value.cast("double")), value)
    elif isinstance(data_type, DateType):
        content = f's="{DATE_STYLE}"><v>%s</v>'
        value = to_spreadsheet_serial(value).cast("int")
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        timestamp_ntz = (
            utc_clock_time(value) if isinstance(data_type, TimestampType) else value
        )
        content = f's="{TIME_STYLE}"><v>%s</v>'
        value = to_spreadsheet_serial(timestamp_ntz)
    else:
        text = (
            F.hex(value) if isinstance(data_type, BinaryType) else value.cast("string")
        )
        # Escape the leading underscore of literal text that looks like an _xHHHH_ escape sequence.
        content = _TEXT_CONTENT_TEMPLATE
        value = regexp_replace(escape_markup(text), r"_(?=x\p{XDigit}{4})", "_x005F_")
    prefix, suffix = _build_cell_template(index, content).split("%s")
    return concat(lit(prefix), value.cast("string"), lit(suffix))


def _build_file_name(workbook: str, part_no: int) -> str:
    return quote(workbook, safe="") + (f" ({part_no}).xlsx" if part_no > 1 else ".xlsx")


def _with_part_numbers(df: DataFrame, sheet_rows: int) -> DataFrame:
    """Assign each row a ``part_no`` within its workbook. Row numbers are computed only for oversized workbooks."""
    oversized = checkpoint_rows(
        df.groupBy("workbook")
        .count()
        .where(col("count") > sheet_rows)
        .select("workbook")
    )
    first_part = lit(1).cast("bigint").alias("part_no")
    if oversized.isEmpty():
        return df.select("*", first_part)
    oversized_keys = KeySet(oversized, ["workbook"])
    numbered_df = with_row_numbers(oversized_keys.matching(df), [col("workbook")])
    offsets = checkpoint_rows(
        numbered_df.groupBy("workbook").agg(F.min("row_no").alias("first_no"))
    )
    part_no = expr(f"(row_no - first_no) div {sheet_rows} + 1")
    split_df = dimension_join(numbered_df, offsets, ["workbook"]).select(
        *df.columns, part_no
    )
    return oversized_keys.others(df).select("*", first_part).union(split_df)


def write_workbooks(
    df: DataFrame,
    folder: str,
    *,
    export: str = "workbooks",
    sheet_name: str = "Sheet 1",
    overwrite: bool = True,
    sheet_rows: int = SHEET_ROW_LIMIT,
) -> DataFrame:
    """Write each row to the file named by its ``workbook`` column, and return one row per file written.

    A workbook with more than ``sheet_rows`` rows rolls over to 'name (2).xlsx' and so on, with every file but the last
    full. Files of the same name are overwritten, and stale files from the same ``export`` are emptied of rows. If
    ``overwrite`` is false, either case raises an error and nothing changes. Unrelated files are left untouched.
    """
    if not re.fullmatch(r"[^\[\]:*?/\\]{1,31}", sheet_name):
        raise ValueError(f"{sheet_name!r} is not a valid sheet name")
    schema = df.drop("workbook").schema
    header_cells = (
        _build_cell_template(i, _TEXT_CONTENT_TEMPLATE) % escape(name)
        for i, name in enumerate(schema.names)
    )
    header = _ROW_TEMPLATE % "".join(header_cells)
    cells = concat_ws("", *[_cell(i, field) for i, field in enumerate(schema)])
    xml_df = _with_part_numbers(
        df.select("workbook", format_string(_ROW_TEMPLATE, cells).alias("xml")),
        sheet_rows,
    )
    partitioned_df = xml_df.repartition(
        get_shuffle_partitions(df.sparkSession), "workbook", "part_no"
    )
    needs_zip64 = (
        F.sum(octet_length("xml")).over(Window.partitionBy("workbook", "part_no"))
        > _PLAIN_ZIP_BYTES
    )
    empty_workbook = io.BytesIO()
    write_workbook(empty_workbook, sheet_name, [header])

    def write_partition(
        staging_dir: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        for (workbook, part_no, zip64), group in groupby(
            records, key=itemgetter(0, 1, 2)
        ):
            name = _build_file_name(workbook, part_no)
            with new_file(child_path(staging_dir, name)) as stream:
                row_count = (
                    write_workbook(
                        stream,
                        sheet_name,
                        chain([header], map(itemgetter(3), group)),
                        zip64,
                    )
                    - 1
                )
            file_info = {
                "workbook": workbook,
                "part_no": part_no,
                "name": name,
                "row_count": row_count,
            }
            yield pa.RecordBatch.from_pylist([file_info])

    sorted_df = partitioned_df.select(
        "workbook", "part_no", needs_zip64, "xml"
    ).sortWithinPartitions("workbook", "part_no")
    result_schema = "workbook string, part_no bigint, name string, row_count bigint"
    with delivery(df.sparkSession, folder, export, "xlsx", overwrite) as output:
        written_files = checkpoint_rows(
            sorted_df.mapInArrow(partial(write_partition, output.drafts), result_schema)
        )
        output.publish_as_named(empty_workbook.getvalue())
    return written_files


def read_workbooks(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the workbooks exported to a folder, adding a ``workbook`` column. Empty strings are read as null."""

    def decode_column(index: int, field: StructField) -> Column:
        text = get("fields", index)
        timestamp = spreadsheet_time(text.try_cast("double"))
        decoded_by_type = {
            DateType(): timestamp,
            TimestampNTZType(): timestamp,
            TimestampType(): concat(timestamp.cast("string"), lit("Z")),
            BinaryType(): unhex(text),
        }
        return (
            decoded_by_type.get(field.dataType, text)
            .cast(field.dataType)
            .alias(field.name)
        )

    if not file_exists(folder):
        return create_small_dataframe(spark, [], f"workbook string, {schema.toDDL()}")
    sheets = parse_sheet_grids(
        scan_folder(spark, folder).where(has_extension("xlsx")), keep_blank_rows=True
    )
    workbook = url_decode(
        regexp_replace("name", r"(?: \([0-9]+\))?\.xlsx\z", "")
    ).alias("workbook")
    records = sheets.select(
        workbook, inline(coalesce("records", raise_error(col("problem"))))
    )
    return records.select(
        "workbook", *[decode_column(i, field) for i, field in enumerate(schema)]
    )
