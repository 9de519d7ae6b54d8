"""Parse dates and timestamps from source system formats. Invalid values return null instead of raising.

All results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    expr,
    floor,
    lit,
    make_date,
    pmod,
    regexp_replace,
    substring,
    timestamp_add,
    timestamp_millis,
    trim,
    unix_micros,
    unix_millis,
    when,
)

# Date formats keyed by SQL Server CONVERT style code.
DATE_STYLES = {
    20: "yyyy-MM-dd",
    21: "yyyy-MM-dd",
    23: "yyyy-MM-dd",
    101: "MM/dd/yyyy",
    103: "dd/MM/yyyy",
    104: "dd.MM.yyyy",
    110: "MM-dd-yyyy",
    111: "yyyy/MM/dd",
    112: "yyyyMMdd",
    120: "yyyy-MM-dd",
    121: "yyyy-MM-dd",
    126: "yyyy-MM-dd",
}
DEFAULT_STYLE = 121
ISO_8601_STYLE = 126

_ISO_DATE = "yyyy-MM-dd"
_LAYOUT_PATTERNS = {
    ".": r"\.",
    "dd": "(?<day>[0-9]{2})",
    "MM": "(?<month>[0-9]{2})",
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
}
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_MILLIS_PER_DAY = 86_400_000
# Valid epoch millisecond and spreadsheet serial date ranges, covering years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
_SPREADSHEET_DAY_RANGE = (-693_593, 2_958_465)


def _parse_timestamp(text: Column, layout: str, time_pattern: str) -> Column:
    date_pattern = layout
    for token, replacement in _LAYOUT_PATTERNS.items():
        date_pattern = date_pattern.replace(token, replacement)
    pattern = rf"\A{date_pattern}(?<time>{time_pattern}|)\z"
    iso_text = (
        text
        if layout == _ISO_DATE
        else regexp_replace(text, pattern, "${year}-${month}-${day}${time}")
    )
    return when(text.rlike(pattern), iso_text.try_cast("timestamp_ntz"))


def styled_time(text: Column, style: int = DEFAULT_STYLE) -> Column:
    """Trim spaces and parse a CONVERT-style date with optional HH:mm:ss and up to six fractional digits."""
    if style not in DATE_STYLES:
        raise ValueError(f"Date style {style} is not one of {sorted(DATE_STYLES)}")
    separator = "[T ]" if style == ISO_8601_STYLE else " "
    return _parse_timestamp(
        trim(text),
        DATE_STYLES[style],
        rf"{separator}{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?",
    )


def iso_time(text: Column) -> Column:
    """Parse yyyy-MM-dd, optionally followed by 'T', HH:mm:ss and fractional seconds."""
    return _parse_timestamp(text, _ISO_DATE, rf"T{_TIME_PATTERN}(?:\.[0-9]+)?")


def leading_iso_date(text: Column) -> Column:
    """Parse the yyyy-MM-dd prefix of a string as a date, ignoring the rest."""
    return _parse_timestamp(substring(text, 1, len(_ISO_DATE)), _ISO_DATE, "").cast(
        "date"
    )


def julian_date(number: Column) -> Column:
    """Parse a CYYDDD Julian date, where CYY is years since 1900 and DDD is the day of year."""
    julian = number.try_cast("int")
    year = (julian / 1000).cast("int") + 1900
    date = date_add(make_date(year, lit(1), lit(1)), julian % 1000 - 1)
    return when(julian.between(1, 999_999), when(F.year(date) == year, date))


def from_epoch_millis(number: Column) -> Column:
    """Convert Unix epoch milliseconds to a timestamp."""
    millis = number.try_cast("bigint")
    return when(millis.between(*_EPOCH_MILLIS_RANGE), timestamp_millis(millis))


def utc_midnight(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    millis = unix_millis(instant)
    return timestamp_millis(millis - pmod(millis, lit(_MILLIS_PER_DAY)))


def utc_clock_time(instant: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def spreadsheet_date(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date, discarding the time of day."""
    days = floor(serial)
    return when(
        days.between(*_SPREADSHEET_DAY_RANGE),
        date_add(expr("DATE '1899-12-30'"), days.cast("int")),
    )


def spreadsheet_time(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a ``timestamp_ntz`` with millisecond precision."""
    millis = F.round(serial * _MILLIS_PER_DAY).cast("bigint")
    timestamp = timestamp_add("MILLISECOND", millis, expr("TIMESTAMP_NTZ '1899-12-30'"))
    return when(floor(serial).between(*_SPREADSHEET_DAY_RANGE), timestamp)


def to_spreadsheet_serial(timestamp: Column) -> Column:
    """Convert a date or ``timestamp_ntz`` to a spreadsheet serial number."""
    elapsed = timestamp.cast("timestamp_ntz") - expr("TIMESTAMP_NTZ '1899-12-30'")
    return elapsed.cast("decimal(18, 3)").cast("double") * 1000 / _MILLIS_PER_DAY
