"""The document schema shared by all operators, and helpers for adding result columns.

A documents DataFrame has an integer ``doc_id`` and a string ``text``. Unless an operator states otherwise:

- All input rows and columns are preserved. A result column overwrites an input column of the same name; no other
  name collisions can occur.
- Null text is treated as empty, and text is never truncated.
- Rows with the same id are parts of one document, and duplicate rows get the same result.
- Null ids are treated as a single id that sorts last.
- Empty input produces an empty result with the same columns.
"""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    decode,
    encode,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    transform,
    translate,
    xxhash64,
)

from quayside.session import default_setting, checkpoint_rows, new_scratch_dir

NULL_ID_SENTINEL = (1 << 63) - 1
ROW_KEY = ("doc", "version")
ASCII_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def non_null_id() -> Column:
    """Return ``doc_id`` as a bigint, with nulls replaced by ``NULL_ID_SENTINEL``."""
    return coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def concat_binary(parts: Column) -> Column:
    """Concatenate an array of binary values. Only strings join in linear time, and Latin-1 round-trips every byte."""
    return encode(
        array_join(transform(parts, lambda part: decode(part, "ISO-8859-1")), ""),
        "ISO-8859-1",
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, which is evaluated once per row however often array functions reference it."""
    return transform(array(value), lambda x: func(x))[0]


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint with ``checkpoint_rows`` and have Spark delete the upstream shuffle files immediately."""
    with default_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        # The config is read when a DataFrame is created, so create a new one with select("*").
        return checkpoint_rows(df.select("*"))


def stored(df: DataFrame) -> DataFrame:
    """Like ``checkpoint_and_clean_shuffle``, but write Parquet, which is 10x smaller for columns of small numbers."""
    spark = df.sparkSession
    scratch_dir = new_scratch_dir(df.sparkSession)
    with default_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.select("*").write.parquet(scratch_dir, compression="zstd")
    return spark.read.schema(df.schema).parquet(scratch_dir)


def repartition_to_cores(materialized_df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if there are fewer non-empty partitions than cores.

    Like ``spread``, but uses only the DataFrame API. Counting the non-empty partitions reads no columns.
    """
    num_cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = materialized_df.select(spark_partition_id()).distinct().count()
    return (
        materialized_df
        if num_partitions >= num_cores
        else materialized_df.repartition(num_cores)
    )


def select_with_row_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``ROW_KEY``, the join key used by ``join_results``, along with the given columns."""
    return docs.select(
        non_null_id().alias("doc"), xxhash64(text_or_empty()).alias("version"), *columns
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores so that it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def with_struct_fields(
    df: DataFrame, struct_col: Column, fields: Sequence[str] = ()
) -> DataFrame:
    """Add the given struct fields (all by default) as top-level columns, evaluating the struct once."""
    temp_name = unused_column_name(df, "record")
    with_struct = df.withColumn(temp_name, struct_col)
    fields = fields or with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_results(
    docs: DataFrame, results: DataFrame, to_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` (at most one per ``ROW_KEY``) to ``docs`` and add the fields of ``to_struct(result)``."""
    doc, version, result = (
        unused_column_name(docs, name) for name in (*ROW_KEY, "found")
    )
    left = docs.withColumns({doc: non_null_id(), version: xxhash64(text_or_empty())})
    values = struct(*results.drop(*ROW_KEY).columns)
    right = results.select(
        col("doc").alias(doc), col("version").alias(version), values.alias(result)
    )
    return with_struct_fields(
        left.join(right, [doc, version], "left"), to_struct(col(result))
    ).drop(doc, version, result)


def passing(
    docs: DataFrame, filter_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter documents on ``doc_id`` and ``text`` with ``filter_func``, returning only their original columns."""
    return filter_func(
        docs.select("doc_id", "text", struct("*").alias("original"))
    ).select("original.*")
