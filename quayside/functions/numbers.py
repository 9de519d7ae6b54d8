"""Parse numbers from loosely typed values. Non-numeric input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Every integer with a smaller magnitude is exactly representable as a double.
MAX_EXACT_DOUBLE_INT = 1 << 53

# Stricter than Spark's cast, which also accepts 'NaN', 'Infinity', '1d' and hexadecimal.
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def decimal_number(value: Column) -> Column:
    """Cast a number or decimal string to double."""
    text = value.cast("string")
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def truncated_int(value: Column) -> Column:
    """Cast a number or decimal string to int, truncating toward zero. Returns null on 32-bit overflow."""
    return decimal_number(value).try_cast("int")


def digits_number(value: Column) -> Column:
    """Parse a value of 1 to 18 ASCII digits as a bigint."""
    text = value.cast("string")
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Returns null for null input."""
    return F.abs(number) < float("inf")
