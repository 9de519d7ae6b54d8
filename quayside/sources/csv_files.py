"""Parse delivered CSV files whose headers may differ.

Spark's CSV reader applies one column order to all files in a scan. To handle schema drift, files are instead split
into fields with regular expressions inside the JVM, and columns are matched by name afterwards.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    struct,
    transform,
    when,
)

from quayside.functions.names import column_named
from quayside.functions.text import (
    LATIN_1,
    WINDOWS_1252,
    decode_text,
    latin_1_as_windows_1252,
)
from quayside.operators.columns import with_computed_columns
from quayside.operators.grids import RECORDS_PER_GRID, header_to_snake_case
from quayside.session import get_shuffle_partitions, spread

CORRUPT_RECORD_COLUMN = "_ragged_line"

# Lenient RFC 4180: a quote is special only at the start of a field, and a truncated file may lack the closing quote.
# Possessive quantifiers keep matching linear in time and avoid stack overflows.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_PART = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+'
_FIELD = rf"{_QUOTED_PART}[^,\r\n]*+"
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def _unquote_field(field: Column) -> Column:
    quoted, suffix = (
        regexp_extract(field, rf'"({_QUOTED_CONTENT_PATTERN})"?((?s).*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def split_fields(delimiter: str, text: Column) -> Column:
    """Split a record into fields. ``text`` must be prefixed with the delimiter and may have trailing line breaks."""
    sep = rf"\x{{{ord(delimiter):x}}}"
    return transform(
        regexp_extract_all(text, lit(rf"{sep}({_QUOTED_PART}[^{sep}\r\n]*+)")),
        _unquote_field,
    )


def _fields(record: Column) -> Column:
    return split_fields(",", concat(lit(","), record))


def record_count(content: Column, encoding: str = WINDOWS_1252) -> Column:
    """Count the records in a file, including the header."""
    return regexp_count(decode_text(content, encoding), lit(_RECORD))


def _header(first_record: Column) -> Column:
    return coalesce(_fields(first_record), array())


def parse_csv_headers(files: DataFrame, encoding: str = WINDOWS_1252) -> DataFrame:
    """Replace ``content`` with ``header``, the column names exactly as they appear in the file."""
    first_record = regexp_substr(decode_text(col("content"), encoding), lit(_RECORD))
    return with_computed_columns(files, header=_header(first_record)).drop("content")


def _split_into_chunks(
    files: DataFrame, encoding: str, records_per_grid: int | None
) -> DataFrame:
    """Split each file into chunks of records, each with a copy of the header line."""
    lines = regexp_extract_all(decode_text(col("content"), encoding), lit(_RECORD), 0)
    lines_df = with_computed_columns(files, _all=coalesce(lines, array())).drop(
        "content"
    )
    chunk_size = records_per_grid or "size(_all) + 1"
    chunks_sql = f"""inline(transform(sequence(2, greatest(2, size(_all)), {chunk_size}), start ->
        named_struct('_header', get(_all, 0), '_start', start, '_lines', slice(_all, start, {chunk_size}))))"""
    return lines_df.selectExpr("*", chunks_sql).drop("_all")


def parse_csv_grids(
    files: DataFrame,
    encoding: str = WINDOWS_1252,
    *,
    snake_case: bool = True,
    split_over: int = 4 << 20,
) -> DataFrame:
    """Replace ``content`` with a grid's ``header`` and ``records``. Blank lines are skipped; the header is row 1.

    Files larger than ``split_over`` bytes are split into several grids. Only those are shuffled, to balance the load.
    """

    def parse_record(line: Column, index: Column) -> Column:
        fields = transform(_fields(line), lambda field: when(field != "", field))
        return struct((col("_start") + index).alias("row_no"), fields.alias("fields"))

    is_large = coalesce(length("content") > split_over, lit(False))
    large_file_chunks = _split_into_chunks(
        files.where(is_large), encoding, RECORDS_PER_GRID
    )
    partitioned_df = large_file_chunks.repartition(
        get_shuffle_partitions(files.sparkSession), "file_id", "_start"
    )
    chunks = _split_into_chunks(spread(files.where(~is_large)), encoding, None).union(
        partitioned_df
    )
    header = _header(col("_header"))
    if snake_case:
        header = header_to_snake_case(header)
    parsed_df = with_computed_columns(
        chunks, header=header, records=transform("_lines", parse_record)
    )
    return parsed_df.drop("_header", "_start", "_lines")


def read_large_csv(
    spark: SparkSession,
    path: str,
    encoding: str = WINDOWS_1252,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files of any size that share one header as string columns, using Spark's built-in reader.

    The raw line of a malformed record is kept in ``CORRUPT_RECORD_COLUMN``. Files are split across tasks unless
    ``multiline`` is set to allow line breaks within fields.
    """
    is_cp1252 = encoding.lower() == WINDOWS_1252
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multiline,
        "encoding": LATIN_1 if is_cp1252 else encoding,
    }
    schema = spark.read.csv(path, **options).schema.add(CORRUPT_RECORD_COLUMN, "string")
    df = spark.read.csv(
        path,
        schema,
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        **options,
    )
    if is_cp1252:
        return df.withColumns(
            {name: latin_1_as_windows_1252(column_named(name)) for name in df.columns}
        )
    return df
