"""Load delivered files into staging. Invalid input is recorded in the quarantine table, never silently dropped."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, map_from_entries, map_keys, size

from quayside.functions.geometry import to_wkt
from quayside.functions.names import deduplicate_name_array, deduplicate_names
from quayside.functions.text import WINDOWS_1252
from quayside.operators import grids
from quayside.operators.columns import (
    GEOGRAPHY,
    LONG_TEXT,
    OTHER_FIELDS,
    tag_columns,
    rename_columns,
    with_computed_columns,
)
from quayside.operators.guessing import with_inferred_types
from quayside.operators.joins import dimension_join
from quayside.operators.profiles import find_wide_columns
from quayside.operators.records import records_to_table
from quayside.plans.database_loads import stage
from quayside.plans.upserts import upsert_newer
from quayside.session import cached, checkpoint_rows, create_small_dataframe
from quayside.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    parse_csv_grids,
    read_large_csv,
)
from quayside.sources.geojson import (
    MALFORMED,
    explode_feature_collections,
    decode_geojson_files,
)
from quayside.sources.landing import (
    PROBLEM_COLUMNS,
    has_extension,
    find_unsupported_files,
)
from quayside.sources.large_csv import split_csv
from quayside.sources.large_geojson import InvalidFeatureCollectionError, split_geojson
from quayside.sources.pieces import CHUNK_BYTES
from quayside.sources.workbooks import parse_sheet_grids
from quayside.warehouse import Feed, Table


@dataclass(frozen=True)
class TextStagingOptions:
    """Options for staging text data from CSV files and worksheets.

    ``guess_types`` infers the narrowest type that fits all values in each column. ``long_text`` columns are moved to
    the end. By default, column order is preserved and columns with a value over 255 characters are tagged as long text.
    """

    guess_types: bool = False
    long_text: Sequence[str] | None = None

    def stage(
        self, df: DataFrame, feed: Feed, table: str, origin: Sequence[str] = ()
    ) -> Table:
        """Overwrite the staging table. ``origin`` lists the lineage columns, which are excluded from type inference."""
        if self.guess_types:
            df = with_inferred_types(
                df, [name for name in df.columns if name not in origin]
            )
        if self.long_text is None:
            return stage(tag_columns(df, find_wide_columns(df), LONG_TEXT), feed, table)
        return stage(df, feed, table, self.long_text)


def load_csv(
    files: DataFrame,
    feed: Feed,
    table: str,
    *,
    expected: Sequence[str] = (),
    others_as_columns: bool = False,
    encoding: str = WINDOWS_1252,
    snake_case: bool = True,
    layout: TextStagingOptions = TextStagingOptions(),
) -> Table:
    """Stage the records of all CSV files, matching columns by name.

    If ``expected`` is given, extra columns go into the 'other_fields' map unless ``others_as_columns`` is set, so
    unexpected files cannot widen the schema. Records whose field count differs from the header's are quarantined.
    """
    with cached(
        parse_csv_grids(
            files.where(has_extension("csv")), encoding, snake_case=snake_case
        )
    ) as parsed_df:
        feed.quarantine(table).overwrite(
            grids.find_ragged_records(parsed_df, ["file_id"])
        )
        valid_df = grids.union_well_formed_records(
            parsed_df, ["file_id"], expected, others_as_columns
        )
        return layout.stage(valid_df, feed, table, origin=["file_id", "row_no"])


def load_large_csv(
    path: str,
    feed: Feed,
    table: str,
    *,
    encoding: str = WINDOWS_1252,
    line_breaks: bool = False,
    layout: TextStagingOptions = TextStagingOptions(),
) -> Table:
    """Like ``load_csv``, for a directory of files that share a header and are too large to fit in memory.

    With ``line_breaks`` (multiline fields), each file is read by one task. ``load_split_csv`` parallelizes such reads.
    """
    with cached(
        read_large_csv(feed.warehouse.spark, path, encoding, line_breaks)
    ) as parsed_df:
        feed.quarantine(table).overwrite(
            parsed_df.select(col(CORRUPT_RECORD_COLUMN).alias("line")).dropna()
        )
        return layout.stage(
            rename_columns(
                parsed_df.where(isnull(CORRUPT_RECORD_COLUMN)).drop(
                    CORRUPT_RECORD_COLUMN
                ),
                "snake",
            ),
            feed,
            table,
        )


def load_split_csv(
    path: str,
    feed: Feed,
    table: str,
    *,
    encoding: str = WINDOWS_1252,
    delimiter: str = ",",
    piece_bytes: int = CHUNK_BYTES,
    layout: TextStagingOptions = TextStagingOptions(),
) -> Table:
    """Stage one CSV file of any size, reading chunks in parallel and preserving quoted line breaks.

    Column names are the header names in snake case. ``record_no`` is the 1-based record position after the header.
    Records whose field count differs from the header's are quarantined with their record number. For 'Unicode text'
    exports from spreadsheets and database tools, use the 'utf-16' encoding and a tab delimiter.
    """
    header_df, records_df = split_csv(
        feed.warehouse.spark, path, encoding, piece_bytes, delimiter
    )
    header_rows = header_df.select(
        deduplicate_name_array(
            grids.fill_blank_header_names(grids.header_to_snake_case(col("fields")))
        )
    ).collect()
    column_names = deduplicate_names(
        header_rows[0][0] if header_rows else [], taken=["record_no"]
    )
    is_well_formed = size("fields") == len(column_names)
    with cached(records_df):
        feed.quarantine(table).overwrite(records_df.where(~is_well_formed))
        columns = [
            col("fields")[index].alias(name) for index, name in enumerate(column_names)
        ]
        return layout.stage(
            records_df.where(is_well_formed).select("record_no", *columns),
            feed,
            table,
            origin=["record_no"],
        )


def promote_valid_csv(
    files: DataFrame,
    feed: Feed,
    table: str,
    columns: Sequence[str],
    key: str,
    *,
    encoding: str = WINDOWS_1252,
) -> Table:
    """Upsert CSV files into the master table if they have exactly ``columns``, no ragged records and no empty keys.

    Equivalent to promoting the files in order: each key keeps its records from the last valid file that contains it.
    Invalid files are quarantined with the failure reason.
    """
    failure_reason = expr("""concat_ws('; ',
            'missing columns: ' || nullif(missing_columns, ''),
            nullif(extra_count, 0) || ' extra columns',
            nullif(ragged_count, 0) || ' ragged records',
            nullif(null_id_count, 0) || ' records without a key')""")
    master = feed.master(table)
    quarantine = feed.quarantine(table)
    with cached(
        parse_csv_grids(files.where(has_extension("csv")), encoding)
    ) as parsed_df:
        failed_df = grids.check_files(
            parsed_df, ["file_id", "name"], columns, key
        ).where("NOT passed")
        quarantine.overwrite(
            failed_df.select("file_id", "name", failure_reason.alias("problem"))
        )
        quarantined_ids_df = quarantine.read().select("file_id")
        valid_df = dimension_join(
            parsed_df,
            quarantined_ids_df,
            ["file_id"],
            "anti",
            rows_per_task=grids.GRIDS_PER_TASK,
        )
        records_df = grids.union_by_header(valid_df, ["file_id"], columns).drop(
            "row_no", OTHER_FIELDS
        )
        upsert_newer(master, records_df, [key], col("file_id"), whole_versions=True)
    return master


def load_typed_sheets(
    files: DataFrame,
    feed: Feed,
    table: str,
    types: Sequence[str],
    *,
    sheet: int | str = 1,
    skip: int = 0,
    mode: str = "overwrite",
) -> Table:
    """Stage one sheet from each '.xlsx' file (case-sensitive), assigning column types by position."""
    is_workbook = has_extension("xlsx", any_case=False)
    with cached(parse_sheet_grids(files.where(is_workbook), sheet, skip)) as sheets_df:
        unreadable_df = sheets_df.where("problem IS NOT NULL").select(*PROBLEM_COLUMNS)
        feed.quarantine(table).write(
            unreadable_df.union(find_unsupported_files(files, is_workbook)), mode
        )
        return stage(
            grids.union_by_position(sheets_df, ["file_id"], types),
            feed,
            table,
            mode=mode,
        )


def load_sheets(
    files: DataFrame,
    feed: Feed,
    table: str,
    *,
    sheet: int | str = 1,
    skip: int = 0,
    drop_unnamed: bool = False,
    expected: Sequence[str] = (),
    snake_case: bool = False,
    layout: TextStagingOptions = TextStagingOptions(long_text=()),
) -> DataFrame:
    """Stage one sheet, or ``ALL_SHEETS``, from each workbook, with one column per header name.

    Returns the parsed sheets so that callers can trace each value back to its source cell.
    """
    parsed_df = parse_sheet_grids(files.where(has_extension("xlsx")), sheet, skip)
    sheets_df = checkpoint_rows(
        grids.clear_unnamed_headers(parsed_df) if drop_unnamed else parsed_df
    )
    feed.quarantine(table).overwrite(
        sheets_df.where("problem IS NOT NULL").select(*PROBLEM_COLUMNS)
    )
    renamed_df = (
        sheets_df.withColumn("header", grids.header_to_snake_case(col("header")))
        if snake_case
        else sheets_df
    )
    cells_df = (
        grids.with_dates_as_text(renamed_df) if layout.guess_types else renamed_df
    )
    records_df = grids.union_by_header(
        cells_df, ["file_id", "sheet_name"], expected, others_as_columns=True
    )
    layout.stage(records_df, feed, table, origin=["file_id", "sheet_name", "row_no"])
    return sheets_df


def load_geojson(
    files: DataFrame,
    feed: Feed,
    table: str,
    *,
    expected: Sequence[str] = (),
    others_as_columns: bool = False,
    snake_case: bool = True,
) -> Table:
    """Stage the features of all GeoJSON files with their properties, full ``geometry`` and ``geometry_wkt``.

    ``expected`` properties become text columns and the rest go into the 'other_fields' map. If ``expected`` is empty
    or ``others_as_columns`` is set, each remaining property gets its own column with an inferred type. Files that are
    not a FeatureCollection are quarantined.
    """
    with cached(
        decode_geojson_files(files.where(has_extension("geojson")))
    ) as decoded_df:
        feed.quarantine(table).overwrite(
            decoded_df.where("problem IS NOT NULL").select(*PROBLEM_COLUMNS)
        )
        features_df = explode_feature_collections(
            decoded_df.where("problem IS NULL"), col("text"), ["file_id"]
        )
        return _stage_features(
            features_df, feed, table, expected, others_as_columns, snake_case
        )


def load_split_geojson(
    path: str,
    feed: Feed,
    table: str,
    *,
    piece_bytes: int = CHUNK_BYTES,
    expected: Sequence[str] = (),
    others_as_columns: bool = False,
    snake_case: bool = True,
) -> Table:
    """Like ``load_geojson``, for one file of any size and line layout, reading chunks in parallel.

    If the file is truncated, is malformed at any point or has no features, it is quarantined and the task fails
    without staging anything.
    """
    spark = feed.warehouse.spark
    quarantine_schema = "name string, problem string"
    try:
        with cached(split_geojson(spark, path, piece_bytes)) as features_df:
            if features_df.where("is_malformed").count():
                raise InvalidFeatureCollectionError(MALFORMED)
            feed.quarantine(table).overwrite(
                create_small_dataframe(spark, [], quarantine_schema)
            )
            return _stage_features(
                features_df.drop("is_malformed"),
                feed,
                table,
                expected,
                others_as_columns,
                snake_case,
            )
    except InvalidFeatureCollectionError as error:
        feed.quarantine(table).overwrite(
            create_small_dataframe(spark, [(path, str(error))], quarantine_schema)
        )
        error.add_note(f"Nothing of {path} was staged")
        raise


def _stage_features(
    features_df: DataFrame,
    feed: Feed,
    table: str,
    expected: Sequence[str],
    others_as_columns: bool,
    snake_case: bool,
) -> Table:
    features_df = _with_snake_case_fields(features_df) if snake_case else features_df
    df = records_to_table(
        features_df, None, dict.fromkeys(expected, "text"), others_as_columns
    )
    df = tag_columns(
        df.withColumn("geometry_wkt", to_wkt(col("geometry"))),
        ["geometry_wkt"],
        GEOGRAPHY,
    )
    return stage(df, feed, table)


def _with_snake_case_fields(features_df: DataFrame) -> DataFrame:
    """Convert property names to snake case, keeping the first property when names collide."""
    snake_case_names = grids.header_to_snake_case(map_keys("fields"))
    entries_sql = "transform(array_distinct(_names), n -> (n, map_values(fields)[int(array_position(_names, n)) - 1]))"
    with_names_df = with_computed_columns(features_df, _names=snake_case_names)
    return with_names_df.withColumn("fields", map_from_entries(expr(entries_sql))).drop(
        "_names"
    )


def load_file(
    files: DataFrame,
    feed: Feed,
    name: str,
    table: str | None = None,
    *,
    sheet: int | str = 1,
    snake_case: bool = True,
    layout: TextStagingOptions = TextStagingOptions(),
) -> Table:
    """Stage all files with the given name, choosing the loader by extension. ``table`` defaults to the file stem."""
    stem, _, extension = name.rpartition(".")
    loaders = {
        "csv": partial(load_csv, layout=layout),
        "xlsx": partial(load_sheets, layout=layout, sheet=sheet),
        "geojson": load_geojson,
    }
    if extension.lower() not in loaders:
        raise ValueError(
            f"Cannot read {name!r}: the extension is not one of {sorted(loaders)}"
        )
    matching_files_df = files.where(col("name") == name)
    if matching_files_df.isEmpty():
        raise FileNotFoundError(f"{name!r} has not been delivered")
    loaders[extension.lower()](
        matching_files_df, feed, table or stem, snake_case=snake_case
    )
    return feed.staging(table or stem)
