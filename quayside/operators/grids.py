"""Combine many small grids, each with its own header, into a single table.

A grid is one DataFrame row that holds a CSV file or sheet (or a chunk of a large one) as a ``header`` array and a
``records`` array. Each record is a struct of ``row_no`` and ``fields``, with empty fields stored as null. Sheet records
also have ``kinds``, a one-letter type code per cell.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    size,
    struct,
    substring,
    transform,
    trim,
    when,
)

from quayside.functions.dates import spreadsheet_date, spreadsheet_time
from quayside.functions.names import (
    clean_name,
    deduplicate_name_array,
    quoted,
    snake_case_of,
    deduplicate_names,
)
from quayside.functions.numbers import decimal_number
from quayside.operators.columns import (
    OTHER_FIELDS,
    collect_discovered_columns,
    with_computed_columns,
)

RECORDS_PER_GRID = 5_000
# Grid rows are large, so joins need a much lower hot-key threshold than for ordinary rows.
GRIDS_PER_TASK = 20

NUMBER_CELL = "n"
DATE_CELL = "d"
TEXT_CELL = "s"

# Converter for each column type. Takes the cell text and whether the cell is numeric.
CELL_TYPES = {
    "date": lambda text, is_numeric: when(
        is_numeric, spreadsheet_date(decimal_number(text))
    ),
    "datetime": lambda text, is_numeric: when(
        is_numeric, spreadsheet_time(decimal_number(text))
    ),
    "numeric": lambda text, is_numeric: decimal_number(text),
    "logical": lambda text, is_numeric: text.try_cast("boolean"),
    "text": lambda text, is_numeric: nullif(trim(text), lit("")),
}


def fits_header(record: Column) -> Column:
    """Check whether a record has the same number of fields as its grid's header."""
    return size(record["fields"]) == size("header")


def ragged() -> Column:
    """Return a grid's ragged records, i.e. those whose field count differs from the header's."""
    return F.filter("records", lambda record: ~fits_header(record))


def ragged_count() -> Column:
    """Count the records in a grid whose field count differs from the header's."""
    return size(ragged()).cast("bigint")


def find_ragged_records(grids: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per record whose field count differs from its header's."""
    return grids.select(*keep_cols, inline(ragged()))


def drop_ragged_records(grids: DataFrame) -> DataFrame:
    """Drop records whose field count differs from their header's."""
    return grids.withColumn("records", F.filter("records", fits_header))


def clear_unnamed_headers(grids: DataFrame) -> DataFrame:
    """Null out header names starting with 'Unnamed', a placeholder other tools generate for missing names."""
    return grids.withColumn(
        "header",
        transform("header", lambda name: when(~name.startswith("Unnamed"), name)),
    )


def header_to_snake_case(header: Column) -> Column:
    """Convert header names to snake_case, so 'Facility Name' and 'facilityName' map to the same column."""
    return transform(header, lambda name: snake_case_of(name, split_acronyms=False))


def fill_blank_header_names(header: Column) -> Column:
    """Replace blank names (missing or originally all punctuation) with positional names such as 'column_3'."""
    return transform(
        header,
        lambda name, i: when(name != "", name).otherwise(concat(lit("column_"), i + 1)),
    )


def union_well_formed_records(
    grids: DataFrame,
    keep_cols: Sequence[str],
    expected_cols: Sequence[str] = (),
    others_as_columns: bool = False,
) -> DataFrame:
    """Drop ragged records, fill blank header names so that no field is lost, and apply ``union_by_header``."""
    well_formed = drop_ragged_records(grids).withColumn(
        "header", fill_blank_header_names(col("header"))
    )
    return union_by_header(well_formed, keep_cols, expected_cols, others_as_columns)


def _collect_header_names(grids: DataFrame) -> list[str]:
    names = grids.select(posexplode("_names").alias("position", "column_name")).where(
        "column_name IS NOT NULL"
    )
    columns = collect_discovered_columns(
        names.groupBy("column_name").agg(F.min("position").alias("position"))
    )
    return [column.column_name for column in columns]


def union_by_header(
    grids: DataFrame,
    keep_cols: Sequence[str],
    expected_cols: Sequence[str] = (),
    others_as_columns: bool = False,
) -> DataFrame:
    """Return one row per record, with ``expected_cols`` as string columns and the other values in ``OTHER_FIELDS``.

    If ``others_as_columns`` is set or ``expected_cols`` is empty, every header name gets its own column instead.
    Duplicate names within a header get a numeric suffix, and unnamed columns are dropped.
    """
    normalized = with_computed_columns(
        grids, _raw=transform("header", lambda name: when(name != "", name))
    )
    named = with_computed_columns(
        normalized, _names=deduplicate_name_array(col("_raw"))
    )
    others_as_map = bool(expected_cols) and not others_as_columns
    names = list(
        dict.fromkeys(
            [*expected_cols, *([] if others_as_map else _collect_header_names(named))]
        )
    )
    positions = transform(
        lit(names).cast("array<string>"),
        lambda name: array_position("_names", name).cast("int"),
    )
    records = named.withColumn("_places", positions).select(
        *keep_cols, "_names", "_places", inline("records")
    )
    exprs = [f"get(fields, _places[{index}] - 1)" for index in range(len(names))]
    if others_as_map:
        is_other = "f._names IS NOT NULL AND f.fields IS NOT NULL AND NOT array_contains(_places, place + 1)"
        names.append(OTHER_FIELDS)
        exprs.append(
            f"map_from_entries(filter(arrays_zip(_names, fields), (f, place) -> {is_other}))"
        )
    aliases = map(quoted, deduplicate_names(names, taken=[*keep_cols, "row_no"]))
    return records.selectExpr(
        *keep_cols,
        "row_no",
        *[f"{expr} AS {alias}" for expr, alias in zip(exprs, aliases)],
    )


def union_by_position(
    sheets: DataFrame, keep_cols: Sequence[str], types: Sequence[str]
) -> DataFrame:
    """Return one row per record, with columns typed by position and named from the first sheet's cleaned header.

    Each entry in ``types`` is a key of ``CELL_TYPES``, or 'skip' to drop the column.
    """
    unknown_types = set(types) - {*CELL_TYPES, "skip"}
    if unknown_types:
        raise ValueError(f"Unknown column types {sorted(unknown_types)}")
    ((first_sheet,),) = (
        sheets.where("size(header) > 0")
        .agg(F.min(struct(*keep_cols, "header")))
        .collect()
    )
    header = dict(enumerate(first_sheet.header if first_sheet else []))
    names = deduplicate_names(
        (clean_name(header.get(index) or "") for index in range(len(types))),
        taken=[*keep_cols, "row_no"],
    )

    def parse_column(index: int) -> Column:
        is_numeric = substring("kinds", index + 1, 1).isin(NUMBER_CELL, DATE_CELL)
        return CELL_TYPES[types[index]](get("fields", index), is_numeric).alias(
            names[index]
        )

    columns = [
        parse_column(index)
        for index, type_name in enumerate(types)
        if type_name != "skip"
    ]
    return sheets.select(*keep_cols, inline("records")).select(
        *keep_cols, "row_no", *columns
    )


def explode_named_cells(grids: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``row_no``, ``column_no``, ``header`` and ``cell_text`` for each non-null cell in a named column."""
    records = grids.select(*keep_cols, "header", inline("records"))
    cells = records.select(
        *keep_cols,
        "row_no",
        posexplode(arrays_zip("header", "fields")).alias("index", "cell"),
    )
    return cells.where(
        "cell.header IS NOT NULL AND cell.fields IS NOT NULL"
    ).selectExpr(
        *keep_cols,
        "row_no",
        "index + 1 AS column_no",
        "cell.header",
        "cell.fields AS cell_text",
    )


def check_files(
    grids: DataFrame,
    file_keys: Sequence[str],
    expected_cols: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Validate each file, identified by ``file_keys``, against the expected columns.

    Returns one row per file with ``missing_columns``, ``extra_count`` (unknown or duplicate names), ``record_count``,
    ``ragged_count``, ``null_id_count`` (well-formed records with a null ``id_col``) and ``passed``.
    """
    missing_cols = array_except(lit(sorted(expected_cols)), "header")
    id_index = array_position("header", id_col).cast("int") - 1
    null_ids = F.filter(
        "records",
        lambda record: fits_header(record) & get(record["fields"], id_index).isNull(),
    )
    by_file = grids.groupBy(
        *file_keys,
        array_join(missing_cols, ",").alias("missing_columns"),
        (size("header") - len(expected_cols) + size(missing_cols)).alias("extra_count"),
    )
    metrics = by_file.agg(
        F.sum(size("records")).alias("record_count"),
        F.sum(ragged_count()).alias("ragged_count"),
        F.sum(size(null_ids)).alias("null_id_count"),
    )
    return metrics.selectExpr(
        "*",
        "missing_columns = '' AND extra_count + ragged_count + null_id_count = 0 AS passed",
    )


def with_dates_as_text(sheets: DataFrame) -> DataFrame:
    """Format date cells as ISO strings and drop ``kinds``, so sheets have the same schema as CSV grids."""

    def format_cell(record: Column, text: Column, index: Column) -> Column:
        time = when(
            substring(record["kinds"], index + 1, 1) == DATE_CELL,
            spreadsheet_time(decimal_number(text)),
        )
        return coalesce(regexp_replace(time.cast("string"), " 00:00:00$", ""), text)

    def to_csv_record(record: Column) -> Column:
        fields = transform(
            record["fields"], lambda text, index: format_cell(record, text, index)
        )
        return struct(record["row_no"].alias("row_no"), fields.alias("fields"))

    return sheets.withColumn("records", transform("records", to_csv_record))
