"""Lossless type casts."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import lit, raise_error, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from quayside.functions.names import column_named


def _is_lossless_cast(converted: Column, text: Column, target: DataType) -> Column:
    """Check that a cast value equals its source string when both are parsed as the widest types in its family."""
    if isinstance(target, NumericType):
        wide_types = (
            ["double"]
            if isinstance(target, (FloatType, DoubleType))
            else ["double", "decimal(38, 18)"]
        )
    else:
        wide_types = ["timestamp_ntz"] if isinstance(target, DateType) else []
    checks = [
        converted.cast("string").try_cast(dtype).eqNullSafe(text.try_cast(dtype))
        for dtype in wide_types
    ]
    return reduce(and_, checks, converted.isNotNull())


def exact_cast(field: StructField, target: DataType) -> Column:
    """Cast a column to the target type, failing the job on an invalid or lossy cast such as 1.5 to an integer."""
    value = column_named(field.name)
    converted = value.try_cast(target)
    is_string = isinstance(field.dataType, StringType)
    is_exact = (
        _is_lossless_cast(converted, value, target)
        if is_string
        else converted.try_cast(field.dataType) == value
    )
    error_message = lit(
        f"The column {field.name} has a value that does not fit the type {target.simpleString()}"
    )
    return when(value.isNull() | is_exact, converted).otherwise(
        raise_error(error_message)
    )
