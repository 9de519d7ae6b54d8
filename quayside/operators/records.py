"""Schema inference and flattening for JSON records.

Records arrive in the map column ``fields``. One aggregation profiles every field, a rule maps each profile to an
action, and one projection applies the actions. Types are thus inferred from all values and are consistent across pages.

Column names are case-insensitive and nested fields are flattened, so names can collide. A column whose name differs
from its source field stores the field's path in its comment, so later loads into the same table reuse the mapping.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    expr,
    lit,
    lower,
    map_from_arrays,
    map_keys,
    posexplode,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructField

from quayside.functions import json_values as json
from quayside.functions.dates import from_epoch_millis, iso_time, leading_iso_date
from quayside.functions.names import column_named, deduplicate_names
from quayside.functions.numbers import MAX_EXACT_DOUBLE_INT, digits_number
from quayside.operators.columns import (
    OTHER_FIELDS,
    collect_discovered_columns,
    get_column_tag,
)

# Actions that produce one column per field. 'drop' produces none, 'point' two and 'object' one per nested field.
FIELD_PARSERS = {
    "text": json.as_text,
    "whole": json.as_whole,
    "double": json.as_number,
    "boolean": json.as_boolean,
    "epoch": json.as_instant,
    "number": lambda value: json.as_text(value).try_cast("decimal(38, 0)"),
    "digits": lambda value: digits_number(json.as_text(value)),
    "date": lambda value: leading_iso_date(json.as_text(value)),
    "timestamp": lambda value: iso_time(json.as_text(value)),
}
# Identifies the computed fields that Socrata adds to a dataset automatically.
COMPUTED_FIELD_PREFIX = ":@computed"

_ORIGIN_PREFIX = "field "


def profile_fields(records_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and observed field (``column_name``), with value counts by JSON type."""
    values_df = records_df.select(
        *group_by, posexplode("fields").alias("position", "column_name", "value")
    )
    values_df = values_df.withColumn("kind", json.json_type_of(col("value")))
    number_sql = "if(kind IN ('whole', 'fraction'), try_cast(value AS double), NULL)"
    metrics = [
        "min(position) AS position",
        "count(kind) AS value_count",
        "count_if(kind = 'whole') AS whole_count",
        "count_if(kind IN ('whole', 'fraction')) AS number_count",
        "count_if(kind = 'boolean') AS boolean_count",
        "count_if(kind = 'object') AS object_count",
        r"count_if(kind = 'text' AND try_cast(value AS string) RLIKE r'\A[0-9]+\z') AS digits_count",
        r"bool_or(kind = 'text' AND try_cast(value AS string) RLIKE r'\A0*+[0-9]{39}') AS has_huge_digits",
        rf"bool_or(abs({number_sql}) >= {MAX_EXACT_DOUBLE_INT} AND try_cast(value AS string) RLIKE r'\A-?[0-9]+\z')"
        " AS has_huge_whole",
        f"min({number_sql}) AS least",
        f"max({number_sql}) AS greatest",
    ]
    return values_df.groupBy(*group_by, "column_name").agg(*map(expr, metrics))


def json_type_rule() -> Column:
    """Return the default rule: use the JSON type shared by all of a field's values, falling back to text."""
    return expr(
        """CASE value_count WHEN 0 THEN 'text' WHEN whole_count THEN 'whole' WHEN number_count THEN 'double'
                WHEN boolean_count THEN 'boolean' WHEN object_count THEN 'object' ELSE 'text' END"""
    )


def open_dataset_rule() -> Column:
    """Return the rule for Socrata, which sends only strings: infer types from field names and all-digit values."""
    name = col("column_name")
    return (
        when(name.contains(COMPUTED_FIELD_PREFIX), "drop")
        .when(col("digits_count") == col("value_count"), "number")
        .when(name.contains("date"), "timestamp")
        .when(name.contains("latitude") & name.contains("longitude"), "point")
        .otherwise("text")
    )


def _is_epoch_field(listed: Collection[str]) -> Column:
    name = col("column_name")
    is_candidate = lower(name).contains("date") | (
        name.isin(*listed) & (col("value_count") > 0)
    )
    return is_candidate & (col("number_count") == col("value_count"))


def map_layer_rule() -> Column:
    """Return the rule for map layers: parse numeric fields with 'date' in their name as epoch milliseconds."""
    return when(_is_epoch_field(()), "epoch").otherwise(json_type_rule())


def profile_epoch_fields(
    records_df: DataFrame, group_by: Sequence[str] = (), listed: Collection[str] = ()
) -> DataFrame:
    """Report per group whether each field is ``converted`` from epoch millis, with its ``earliest`` and ``latest``."""
    is_epoch = _is_epoch_field(listed)
    return profile_fields(records_df, group_by).select(
        *group_by,
        "column_name",
        is_epoch.alias("converted"),
        when(is_epoch, from_epoch_millis(col("least"))).alias("earliest"),
        when(is_epoch, from_epoch_millis(col("greatest"))).alias("latest"),
    )


def _resolve_field_actions(
    records_df: DataFrame, fields: Column, rule: Column
) -> dict[str, str]:
    profile_df = profile_fields(records_df.select(fields.alias("fields")))
    # Keep a field as text if its numeric type would lose integer precision.
    loses_precision = ((rule == "number") & col("has_huge_digits")) | (
        (rule == "double") & col("has_huge_whole")
    )
    action = when(loses_precision, "text").otherwise(rule)
    discovered_fields = collect_discovered_columns(
        profile_df.select("column_name", "position", action.alias("action"))
    )
    return {field.column_name: field.action for field in discovered_fields}


def _encode_origin(path: Sequence[str]) -> str:
    return _ORIGIN_PREFIX + "/".join(quote(name, safe="") for name in path)


def _flatten_field(
    records_df: DataFrame, path: Sequence[str], value: Column, action: str, rule: Column
) -> list[tuple[str, str, Column]]:
    """Return a (preferred name, origin, value) tuple for each column derived from a field."""
    if action == "drop":
        return []
    if action == "point":
        return [
            (
                axis,
                _encode_origin([*path, axis]),
                try_variant_get(value, f"$.coordinates[{index}]", "double"),
            )
            for index, axis in enumerate(("longitude", "latitude"))
        ]
    if action == "object":
        nested_fields = json.as_record(value)
        return [
            column
            for child_name, child_action in _resolve_field_actions(
                records_df, nested_fields, rule
            ).items()
            for column in _flatten_field(
                records_df,
                [*path, child_name],
                nested_fields[child_name],
                child_action,
                rule,
            )
        ]
    return [("_".join(path) or "x", _encode_origin(path), FIELD_PARSERS[action](value))]


def records_to_table(
    records_df: DataFrame,
    rule: Column | None = None,
    declared: Mapping[str, str] | None = None,
    others_as_columns: bool = True,
    stored: Iterable[StructField] = (),
) -> DataFrame:
    """Flatten ``fields`` into one typed column per field; a nested field ``a.b`` becomes ``a_b``.

    ``declared`` overrides the rule's action for specific fields. Declared fields get a column even if absent from the
    data, and take precedence in name collisions. If any are declared and ``others_as_columns`` is false, the remaining
    fields are stored as strings in the ``OTHER_FIELDS`` map, which skips the profiling pass.

    When loading into an existing table, pass its schema as ``stored``. Known fields then map to their existing
    columns, and a new field never reuses another field's column.
    """
    fields, rule, declared = (
        col("fields"),
        json_type_rule() if rule is None else rule,
        dict(declared or {}),
    )
    others_as_map = bool(declared) and not others_as_columns
    actions = (
        declared
        if others_as_map
        else _resolve_field_actions(records_df, fields, rule) | declared
    )
    passthrough_columns = [name for name in records_df.columns if name != "fields"]
    used_names = list(passthrough_columns)
    name_by_origin = {}
    columns_by_field = {}
    for column in stored:
        if column.name not in (*passthrough_columns, *[OTHER_FIELDS] * others_as_map):
            used_names.append(column.name)
            name_by_origin[
                (
                    get_column_tag(column)
                    if str(get_column_tag(column)).startswith(_ORIGIN_PREFIX)
                    else _encode_origin([column.name])
                )
            ] = column.name

    def assign_column_name(preferred_name: str, origin: str, value: Column) -> Column:
        used_names.append(
            name := name_by_origin.get(origin)
            or deduplicate_names([preferred_name], used_names)[0]
        )
        return value.alias(
            name,
            metadata=None if origin == _encode_origin([name]) else {"comment": origin},
        )

    for field in declared | actions:
        columns_by_field[field] = [
            assign_column_name(*spec)
            for spec in _flatten_field(
                records_df, [field], fields[field], actions[field], rule
            )
        ]
    columns = [column for field in actions for column in columns_by_field[field]]
    if others_as_map:
        # JSON allows duplicate keys, which Spark's map functions reject.
        other_keys = array_except(map_keys(fields), lit(list(declared)))
        other_fields_map = map_from_arrays(
            other_keys, transform(other_keys, lambda name: json.as_text(fields[name]))
        )
        columns.append(
            other_fields_map.alias(*deduplicate_names([OTHER_FIELDS], used_names))
        )
    return records_df.select(*map(column_named, passthrough_columns), *columns)
