"""String decoding, escaping and address formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    decode,
    lit,
    lower,
    ltrim,
    make_valid_utf8,
    regexp_replace,
    replace,
    translate,
    trim,
    url_encode,
    when,
)

WINDOWS_1252 = "windows-1252"
LATIN_1 = "iso-8859-1"
UTF_8 = "utf-8"

# Windows-1252 differs from Latin-1 only in bytes 0x80-0x9F. The five unassigned bytes keep their Latin-1 code points.
_WINDOWS_1252_EXTRAS = {
    chr(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(0x80, 0xA0)
}
# HTML and XML special characters. The ampersand must be replaced first to avoid double escaping.
_MARKUP_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}
# Replacements that convert form encoding to RFC 3986 percent-encoding.
_FORM_TO_PERCENT = {"+": "%20", "*": "%2A", "%7E": "~"}


def _replace_each(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def decode_text(data: Column, encoding: str = WINDOWS_1252) -> Column:
    """Decode bytes to a string. For UTF-8, strip the byte order mark and replace invalid sequences with U+FFFD."""
    if encoding.lower() == UTF_8:
        return ltrim(make_valid_utf8(data.cast("string")), lit("\N{BYTE ORDER MARK}"))
    if encoding.lower() != WINDOWS_1252:
        return decode(data, encoding)
    return latin_1_as_windows_1252(decode(data, LATIN_1))


def latin_1_as_windows_1252(text: Column) -> Column:
    """Repair Windows-1252 text that was decoded as Latin-1, the closest encoding Spark supports."""
    translated = translate(
        text, "".join(_WINDOWS_1252_EXTRAS), "".join(_WINDOWS_1252_EXTRAS.values())
    )
    return when(text.rlike(r"[\x80-\x9f]"), translated).otherwise(text)


def percent_encode(text: Column) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits and ``-._~``."""
    return _replace_each(url_encode(text), _FORM_TO_PERCENT)


def escape_markup(text: Column) -> Column:
    """Escape a string for use in HTML or XML, including attribute values."""
    return _replace_each(text, _MARKUP_ESCAPES)


def full_address(
    number: str, street: str, city: str, state: str, zip_code: str
) -> Column:
    """'{number} {street} {city}, {state} {zip}' from five columns. Null parts are empty and outer spaces go."""
    space = lit(" ")
    return trim(
        concat_ws(
            "", number, space, street, space, city, lit(", "), state, space, zip_code
        )
    )


def plain_address(address: Column) -> Column:
    """Normalize an address for matching: lowercase, trim and collapse repeated spaces."""
    trimmed = trim(lower(address))
    return when(
        trimmed.contains("  "), regexp_replace(trimmed, " {2,}", " ")
    ).otherwise(trimmed)
