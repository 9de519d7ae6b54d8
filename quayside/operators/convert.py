"""Column type conversions. Each operator is a single projection; values that cannot be converted become null."""

import re
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import (
    BinaryType,
    ByteType,
    DateType,
    IntegerType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.dates import (
    DEFAULT_STYLE,
    julian_date,
    styled_time,
    utc_clock_time,
)
from quayside.functions.names import column_named
from quayside.functions.numbers import decimal_number, truncated_int
from quayside.functions.text import WINDOWS_1252, decode_text


def _convert_columns(
    df: DataFrame, columns: Collection[str], converter: Callable[[Column], Column]
) -> DataFrame:
    return (
        df.withColumns({name: converter(column_named(name)) for name in columns})
        if columns
        else df
    )


def get_columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Return the names of the columns that have any of the given types."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def parse_times(
    df: DataFrame,
    columns: Collection[str] | Mapping[str, int],
    style: int = DEFAULT_STYLE,
) -> DataFrame:
    """Parse string columns as timestamps using one date style, or per-column styles if ``columns`` is a mapping.

    Existing timestamp columns are left unchanged, so the operation is idempotent.
    """
    styles = columns if isinstance(columns, Mapping) else dict.fromkeys(columns, style)
    timestamp_cols = {
        name.lower()
        for name in get_columns_of_type(df, TimestampNTZType, TimestampType)
    }
    parsed_cols = {
        name: styled_time(column_named(name).cast("string"), col_style)
        for name, col_style in styles.items()
    }
    return df.withColumns(
        {
            name: parsed
            for name, parsed in parsed_cols.items()
            if name.lower() not in timestamp_cols
        }
    )


def add_calendar_date(
    df: DataFrame, julian_col: str, output_col: str = "date"
) -> DataFrame:
    """Add a date column parsed from a CYYDDD Julian date column."""
    return df.withColumn(output_col, julian_date(column_named(julian_col)))


def cast_numeric_columns(
    df: DataFrame, int_cols: Collection[str] = (), float_cols: Collection[str] = ()
) -> DataFrame:
    """Cast sparse columns to fixed numeric types for a consistent schema across loads. Missing columns are ignored."""
    df = _convert_columns(
        df, [name for name in int_cols if name in df.columns], truncated_int
    )
    return _convert_columns(
        df, [name for name in float_cols if name in df.columns], decimal_number
    )


def reencode_text(df: DataFrame, encoding: str = WINDOWS_1252) -> DataFrame:
    """Decode all binary columns using ``encoding``, and replace invalid UTF-8 in all string columns."""
    df = _convert_columns(df, get_columns_of_type(df, StringType), make_valid_utf8)
    return _convert_columns(
        df, get_columns_of_type(df, BinaryType), lambda c: decode_text(c, encoding)
    )


def cast_to_dashboard_types(
    df: DataFrame,
    float_cols: Collection[str] = (),
    *,
    fix_dates: bool = True,
    dates_by_name: bool = False
) -> DataFrame:
    """Cast columns to types that dashboards handle consistently.

    Timezone-aware timestamps become UTC wall-clock timestamps. With ``fix_dates``, dates become timestamps at midnight.
    With ``dates_by_name``, string columns with 'date' or 'time' in their name become timestamps. Integers of up to
    32 bits and ``float_cols`` become doubles.
    """
    date_cols = get_columns_of_type(df, DateType) if fix_dates else []
    if dates_by_name:
        date_cols += [
            name
            for name in get_columns_of_type(df, StringType)
            if re.search("date|time", name.lower())
        ]
    df = _convert_columns(df, date_cols, lambda c: c.try_cast("timestamp_ntz"))
    df = _convert_columns(df, get_columns_of_type(df, TimestampType), utc_clock_time)
    numeric_cols = {
        *get_columns_of_type(df, ByteType, ShortType, IntegerType),
        *float_cols,
    }
    return _convert_columns(df, numeric_cols, lambda c: c.try_cast("double"))
