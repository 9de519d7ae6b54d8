"""Measure a DataFrame to decide whether it is small enough to broadcast.

Spark's own size estimate uses compressed file sizes and ignores filters, so it overestimates a small selection from a
large table. A row count is not enough either, because a single string can be arbitrarily long.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    expr,
    lit,
    octet_length,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from quayside.functions.names import column_named

BROADCAST_LIMIT_CONF = "spark.quayside.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# Hash table overhead per row and per value, excluding variable-length content.
_BYTES_PER_ROW = 24
_BYTES_PER_VALUE = 16


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's limit on the measured size of a broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        content_bytes = octet_length(value).cast("bigint")
    elif isinstance(data_type, (MapType, VariantType)):
        content_bytes = octet_length(to_json(value)).cast("bigint")
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            expr("0L"),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    else:
        return lit(_BYTES_PER_VALUE)
    return coalesce(content_bytes, lit(0)) + _BYTES_PER_VALUE


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` when broadcast."""
    value_sizes = [
        _estimate_value_bytes(column_named(field.name), field.dataType)
        for field in df.schema
    ]
    return zeroifnull(F.sum(sum(value_sizes, lit(_BYTES_PER_ROW))))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits within the session's broadcast limit. Scans the data once."""
    ((total_bytes,),) = df.agg(estimate_total_bytes(df)).collect()
    return total_bytes <= get_broadcast_limit(df.sparkSession)
