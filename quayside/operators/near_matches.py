"""Fuzzy matching to suggest corrections for mistyped addresses.

A candidate has the same first and last word (usually house number and ZIP code) and is within a maximum edit distance.
Reference addresses are blocked by those words and by length. In a small block, an address is compared with every entry.
In a hot block, it is compared only with entries that share a deletion variant (symmetric delete): two strings within
k edits can always be made equal by deleting at most k characters from each. Both strategies find every candidate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    levenshtein,
    lit,
    sequence,
    struct,
    substring_index,
    xxhash64,
)

from quayside.functions.text import plain_address
from quayside.operators.geocode import get_valid_address_points
from quayside.operators.joins import salted_join
from quayside.session import checkpoint_rows, get_shuffle_partitions

HOT_BLOCK_THRESHOLD = 64

_BLOCKING_KEY = ["first_word", "last_word", "length"]


def _with_blocking_keys(
    df: DataFrame, text_col: str, length_tolerance: int
) -> DataFrame:
    length = F.length(text_col)
    return df.select(
        "*",
        substring_index(text_col, " ", 1).alias("first_word"),
        substring_index(text_col, " ", -1).alias("last_word"),
        explode(sequence(length - length_tolerance, length + length_tolerance)).alias(
            "length"
        ),
    )


def _explode_deletion_variants(
    df: DataFrame, text_col: str, max_deletions: int
) -> DataFrame:
    """Return one row per way of deleting up to ``max_deletions`` characters.

    ``variant`` is a hash of the remaining text and the original first and last words.
    """
    variants = df.select(text_col, col(text_col).alias("rest"), lit(1).alias("cut"))
    for _ in range(max_deletions):
        # Delete left to right so each set of positions is generated only once. Deleting past the end is a no-op.
        variants = variants.withColumn(
            "cut", expr("explode(sequence(cut, length(rest) + 1))")
        )
        variants = variants.withColumn(
            "rest", expr("left(rest, cut - 1) || substring(rest, cut + 1)")
        )
    blocking_words = substring_index(text_col, " ", 1), substring_index(
        text_col, " ", -1
    )
    return variants.select(text_col, xxhash64(*blocking_words, "rest").alias("variant"))


def _generate_candidate_pairs(
    unmatched: DataFrame, entries: DataFrame, max_edits: int, crowded_block: int
) -> DataFrame:
    queries = _with_blocking_keys(
        unmatched.select("plain_address"), "plain_address", max_edits
    )
    reference = _with_blocking_keys(entries.select("entry"), "entry", 0)
    hot_blocks = (
        reference.groupBy(*_BLOCKING_KEY)
        .count()
        .where(col("count") > crowded_block)
        .drop("count")
    )
    if hot_blocks.isEmpty():
        return salted_join(queries, reference, _BLOCKING_KEY, "inner").select(
            "plain_address", "entry"
        )

    hot_blocks = checkpoint_rows(hot_blocks)
    by_block = salted_join(
        queries,
        salted_join(reference, hot_blocks, _BLOCKING_KEY, "anti"),
        _BLOCKING_KEY,
        "inner",
    )
    hot_queries = (
        salted_join(queries, hot_blocks, _BLOCKING_KEY, "semi")
        .select("plain_address")
        .distinct()
    )
    hot_reference = salted_join(reference, hot_blocks, _BLOCKING_KEY, "semi")
    num_partitions = get_shuffle_partitions(unmatched.sparkSession)
    by_variant = _explode_deletion_variants(
        hot_queries.repartition(num_partitions), "plain_address", max_edits
    ).join(
        _explode_deletion_variants(
            hot_reference.repartition(num_partitions), "entry", max_edits
        ).hint("merge"),
        "variant",
    )
    return by_block.select("plain_address", "entry").union(
        by_variant.select("plain_address", "entry").distinct()
    )


def suggest_addresses(
    addresses: DataFrame,
    address_points: DataFrame,
    max_edits: int = 2,
    crowded_block: int = HOT_BLOCK_THRESHOLD,
) -> DataFrame:
    """Suggest the closest reference address for each normalized ``full_address`` that has no exact match.

    Returns one row per ``plain_address`` with its ``row_count``. ``point_id``, ``suggestion`` and ``edits`` describe
    the candidate with the smallest edit distance, with ties broken by lowest id, or are null if there is no candidate.
    """
    counts = addresses.groupBy(
        plain_address(col("full_address")).alias("plain_address")
    ).agg(count("*").alias("row_count"))
    reference = (
        get_valid_address_points(address_points)
        .groupBy("plain_address")
        .agg(
            F.min(struct("point_id", col("address").alias("suggestion"))).alias("point")
        )
    )
    joined = checkpoint_rows(counts.join(reference, "plain_address", "full"))
    unmatched = joined.where("point IS NULL").drop("point")
    entries = joined.where("point IS NOT NULL").select(
        col("plain_address").alias("entry"), "point.*"
    )

    pairs = _generate_candidate_pairs(unmatched, entries, max_edits, crowded_block)
    matches = pairs.withColumn(
        "edits", levenshtein("plain_address", "entry", max_edits)
    ).where("edits >= 0")
    by_address = matches.join(entries, "entry").groupBy("plain_address")
    best_matches = by_address.agg(
        F.min(struct("edits", "point_id", "suggestion")).alias("best")
    )
    return unmatched.join(best_matches, "plain_address", "left").select(
        "plain_address", "row_count", "best.point_id", "best.suggestion", "best.edits"
    )
