"""Parse JSON with a partially known schema.

Records are maps from field name to variant, so numbers remain distinguishable from numeric strings until the column
type is resolved.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    schema_of_variant,
    substring,
    transform,
    when,
)

from quayside.functions.dates import from_epoch_millis

RECORD_TYPE = "map<string, variant>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_well_formed(text: Column) -> Column:
    """Check whether a string contains exactly one valid JSON value.

    Spark's parsers stop after the first value. Wrapping the input and selecting only a trailing sentinel field forces
    them to validate the entire string without materializing it.
    """
    wrapped = concat(lit('{"document":'), text, lit(',"is_complete":true}'))
    return from_json(wrapped, "is_complete boolean", _STRICT_JSON_OPTIONS)[
        "is_complete"
    ].isNotNull()


def json_at(text: Column, path: Sequence[str], data_type: str) -> Column:
    """Extract the value at a field path, or null if it is missing or does not match ``data_type``."""
    if not path:
        # Wrap the root value, since Spark would accept a top-level object as a single-element array.
        return json_at(
            concat(lit('{"document":'), text, lit("}")), ["document"], data_type
        )
    for name in reversed(path):
        data_type = f"struct<`{name}`: {data_type}>"
    value = from_json(text, data_type)
    for name in path:
        value = value[name]
    return value


def json_objects(
    text: Column, path: Sequence[str], element_type: str = RECORD_TYPE
) -> Column:
    """Extract the array of objects at a path. Non-object elements become empty objects without affecting the rest."""
    per_element = transform(
        json_at(text, path, "array<string>"),
        lambda element: from_json(element, element_type),
    )
    return coalesce(json_at(text, path, f"array<{element_type}>"), per_element)


def json_length(text: Column, path: Sequence[str]) -> Column:
    """Return the length of the array at a path, or 0 if there is no array."""
    return coalesce(
        array_size(json_objects(text, path, "struct<unread: string>")), lit(0)
    )


def json_type_of(value: Column) -> Column:
    """Return 'whole', 'fraction', 'text', 'boolean', 'object' or 'array'; null for a missing value or JSON null."""
    type_by_prefix = expr(
        "map('STR', 'text', 'BIG', 'whole', 'DEC', 'fraction', 'DOU', 'fraction',"
        " 'BOO', 'boolean', 'OBJ', 'object', 'ARR', 'array')"
    )
    return type_by_prefix[substring(schema_of_variant(value), 1, 3)]


def as_text(value: Column) -> Column:
    """Return strings unchanged and serialize other values as JSON."""
    return value.try_cast("string")


def as_number(value: Column) -> Column:
    """Cast a JSON number to double. Strings return null, even numeric ones."""
    return when(json_type_of(value).isin("whole", "fraction"), value.try_cast("double"))


def as_whole(value: Column) -> Column:
    """Cast an integer or integer string to bigint."""
    return as_text(value).try_cast("bigint")


def as_boolean(value: Column) -> Column:
    """Cast JSON true or false to boolean. Other values return null."""
    return when(json_type_of(value) == "boolean", value.try_cast("boolean"))


def as_instant(value: Column) -> Column:
    """Convert a JSON number of epoch milliseconds to a timestamp."""
    return from_epoch_millis(as_number(value))


def as_record(value: Column) -> Column:
    """Cast a nested JSON object to a map from field name to variant."""
    return value.try_cast(RECORD_TYPE)
