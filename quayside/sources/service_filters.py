"""Translate Spark filters into a paginated service's query dialect for predicate pushdown.

Spark reapplies every filter to the returned rows, so a condition is pushed down whenever it cannot exclude rows that
Spark would keep. Collation and case sensitivity vary by service, so string comparisons are pushed down only for
equality, never for ranges or inequality.
"""

import json
import math
import re
from collections.abc import Collection, Iterable
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import datasource as filters

# Maps each filter type to its (operator, negated operator).
_COMPARISON_OPERATORS = {
    filters.EqualTo: ("=", "<>"),
    filters.GreaterThan: (">", "<="),
    filters.GreaterThanOrEqual: (">=", "<"),
    filters.LessThan: ("<", ">="),
    filters.LessThanOrEqual: ("<=", ">"),
    filters.In: ("IN", "NOT IN"),
}
# Longer conditions, such as an IN list with thousands of IDs, would exceed server URL length limits.
_MAX_CONDITION_LENGTH = 1_000


def _format_literal(dialect: str, value: object) -> str | None:
    """Format a value as a SoQL or feature service SQL literal. Return None if it cannot be represented exactly."""
    if isinstance(value, bool):
        return str(value).lower() if dialect == "socrata" else None
    if isinstance(value, (int, float, Decimal)):
        return f"{Decimal(str(value)):f}" if math.isfinite(value) else None
    if isinstance(value, datetime):
        timestamp = (
            value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
        )
        literal = (
            f"'{timestamp.isoformat()}'"
            if dialect == "socrata"
            else f"TIMESTAMP '{timestamp}'"
        )
        return None if timestamp.microsecond else literal
    if isinstance(value, date):
        # A field read as a date may be stored as a timestamp by the service.
        return None
    return "'" + value.replace("'", "''") + "'" if isinstance(value, str) else None


def _translate_filter(
    dialect: str, name: str, predicate: filters.Filter, is_negated: bool
) -> str | None:
    # Never push down IS NULL: a value that fails the cast to its declared type is null in Spark but not in the service.
    if (
        isinstance(predicate, filters.IsNotNull)
        and not is_negated
        and dialect != "ckan"
    ):
        return f"{name} IS NOT NULL"
    if type(predicate) not in _COMPARISON_OPERATORS:
        return None
    operator = _COMPARISON_OPERATORS[type(predicate)][is_negated]
    values = predicate.value if isinstance(predicate, filters.In) else [predicate.value]
    is_equality = operator in ("=", "IN")
    literals = [_format_literal(dialect, value) for value in values]
    if (
        None in literals
        or not values
        or (isinstance(values[0], str) and not is_equality)
    ):
        return None
    if dialect == "ckan":
        return (
            json.dumps({name: values})
            if is_equality and isinstance(values[0], (str, int, float))
            else None
        )
    return f"{name} {operator} " + (
        f"({', '.join(literals)})" if isinstance(predicate, filters.In) else literals[0]
    )


def get_pushdown_conditions(
    dialect: str, spark_filters: Iterable[filters.Filter], fields: Collection[str]
) -> set[str]:
    """Translate the filters on the service's ``fields`` that the dialect supports, omitting redundant null checks."""
    by_field = {
        name: set()
        for name in fields
        if dialect == "ckan" or re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII)
    }
    for spark_filter in spark_filters:
        predicate = (
            spark_filter.child
            if isinstance(spark_filter, filters.Not)
            else spark_filter
        )
        name, *nested_path = predicate.attribute
        if name in by_field and not nested_path:
            condition = _translate_filter(
                dialect, name, predicate, predicate is not spark_filter
            )
            by_field[name] |= (
                {condition}
                if condition and len(condition) <= _MAX_CONDITION_LENGTH
                else set()
            )
    return {
        clause
        for name, clauses in by_field.items()
        for clause in (clauses - {f"{name} IS NOT NULL"} or clauses)
    }


def combine_filters(
    dialect: str, user_filter: str | None, conditions: Collection[str]
) -> str | None:
    """Combine ``user_filter`` (in the service's syntax) and the ``get_pushdown_conditions`` output into one filter."""
    if not conditions:
        return user_filter
    if dialect == "ckan":
        parts = [*sorted(conditions), user_filter or "{}"]
        return json.dumps(
            {
                name: values
                for part in parts
                for name, values in json.loads(part).items()
            }
        )
    return " AND ".join([f"({user_filter})"] * bool(user_filter) + sorted(conditions))
