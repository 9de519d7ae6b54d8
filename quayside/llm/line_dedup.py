"""Line-level deduplication across documents, for boilerplate such as menus, footers and licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    left,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
)

from quayside.llm.documents import (
    ASCII_SPACE,
    ROW_KEY,
    ascii_lower,
    select_with_row_key,
    let,
    text_or_empty,
    join_results,
)
from quayside.operators.joins import salted_join
from quayside.session import checkpoint_rows


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = select_with_row_key(docs, text_or_empty().alias("text")).select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("place", "line")
    )
    trimmed = btrim("line", lit(ASCII_SPACE))
    # Use 128 bits: 64-bit hashes would collide in a corpus with a trillion lines.
    line_hash = unhex(left(sha2(ascii_lower(trimmed), 256), lit(32)))
    return lines.where(length(trimmed) >= min_chars).select(
        *ROW_KEY, "place", line_hash.alias("line_hash")
    )


def _reassemble_text(lines: Column, dropped_positions: Column) -> Column:
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
    return struct(
        array_join(transform(kept_positions, lambda pos: lines[pos]), "\n").alias(
            "kept_text"
        ),
        size(lines).cast("bigint").alias("n_lines"),
        dropped_positions.alias("dropped_lines"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 2, min_chars: int = 10
) -> DataFrame:
    """Add ``kept_text``, ``n_lines`` and ``dropped_lines`` (zero-based positions of the removed lines).

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_chars`` characters that appears in at least ``min_documents`` documents is kept only in the document with the
    smallest id, which retains every occurrence. A null or empty text counts as one empty line. See ``documents`` for
    the handling of null ids, duplicate rows, other columns and empty input.

    Duplicate detection shuffles line hashes rather than text. Hashes are counted with partial aggregation, and the join
    back is salted for hot keys.
    """
    line_hashes = checkpoint_rows(_hash_lines(docs, min_chars))
    line_stats = line_hashes.groupBy("line_hash").agg(
        count_distinct("doc").alias("documents"), F.min("doc").alias("keeper")
    )
    duplicate_hashes = checkpoint_rows(
        line_stats.where(col("documents") >= min_documents).drop("documents")
    )
    lines_to_drop = salted_join(
        line_hashes, duplicate_hashes, ["line_hash"], "inner"
    ).where("doc != keeper")
    dropped_by_doc = lines_to_drop.groupBy(*ROW_KEY).agg(
        sort_array(collect_set("place")).alias("places")
    )

    def build_result(matched: Column) -> Column:
        dropped_positions = coalesce(matched["places"], array().cast("array<int>"))
        return let(
            split(text_or_empty(), "\n"),
            lambda lines: _reassemble_text(lines, dropped_positions),
        )

    return join_results(docs, dropped_by_doc, build_result)
