"""Row numbering, ranking and sampling without moving an entire table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc_nulls_last,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from quayside.functions.names import column_named
from quayside.session import checkpoint_rows, create_small_dataframe

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str = "row_no"
) -> DataFrame:
    """Prepend a column of consecutive, 1-based row numbers in the given sort order.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the preceding ones. The
    input partition id breaks ties, so a long run of equal rows can be split across several partitions.
    """
    sort_keys = [*order_by, col("_split")]
    partitioned = df.withColumn("_split", spark_partition_id()).repartitionByRange(
        *sort_keys
    )
    indexed = checkpoint_rows(
        partitioned.sortWithinPartitions(*sort_keys).withColumns(
            {
                "_range": spark_partition_id(),
                "_place": monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK),
            }
        )
    )
    partition_sizes = sorted(indexed.groupBy("_range").count().collect())
    starts = accumulate((size for _, size in partition_sizes), initial=1)
    offsets = [
        (partition_id, start)
        for (partition_id, _), start in zip(partition_sizes, starts)
    ]
    offsets_df = broadcast(
        create_small_dataframe(df.sparkSession, offsets, "_range int, _first bigint")
    )
    row_number = (col("_first") + col("_place")).alias(output_col)
    return indexed.join(offsets_df, "_range").select(
        row_number, *map(column_named, df.columns)
    )


def get_latest_files(
    listing: DataFrame, limit: int, name_pattern: str | None = None
) -> DataFrame:
    """Return the latest ``limit`` files with their ``position``, optionally filtering names by regex first.

    ``listing`` must have ``file_id``, ``name`` and ``created_at``. Null timestamps sort last, and ties are broken by
    lowest id.
    """
    files = (
        listing
        if name_pattern is None
        else listing.where(col("name").rlike(name_pattern))
    )
    top = (
        files.select("file_id", "name", "created_at")
        .orderBy(desc_nulls_last("created_at"), "file_id")
        .limit(limit)
    )
    age = lit("1970-01-01").cast(top.schema["created_at"].dataType) - col("created_at")
    entry = struct(
        isnull("created_at").alias("undated"),
        age.alias("age"),
        "file_id",
        "name",
        "created_at",
    )
    ranked = top.agg(sort_array(collect_list(entry)).alias("files")).select(
        posexplode("files")
    )
    return ranked.select(
        (col("pos") + 1).alias("position"), "col.file_id", "col.name", "col.created_at"
    )


def sample_row_per_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], seed: int = 0
) -> DataFrame:
    """Sample one row uniformly from each group and return its ``columns`` with the group's ``row_count``.

    Each distinct row gets an exponentially distributed score derived from a hash of its values, with its duplicate
    count as the rate, and the lowest score is selected. The sample therefore depends only on the seed and the data, not
    on row order or partitioning.
    """
    weighted = df.groupBy(*keys, *columns).agg(count("*").alias("_repeats"))
    row_json = to_json(struct(*keys, *columns))
    uniform = (shiftrightunsigned(xxhash64(lit(seed), row_json), 12) + 0.5) / (1 << 52)
    score = -log(uniform) / col("_repeats")
    sampled = weighted.groupBy(*keys).agg(
        F.sum("_repeats").alias("row_count"),
        F.min(struct(score.alias("_wait"), *columns)).alias("_pick"),
    )
    return sampled.select(
        *keys, "row_count", *[col("_pick")[name].alias(name) for name in columns]
    )
