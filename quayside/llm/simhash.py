"""Group near-duplicate documents by SimHash fingerprint.

A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, counting repeats.
Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words than the shingle size is
treated as a single shingle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    greatest,
    lit,
    nullif,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from quayside.llm.arrays import list_sums, sizes_to_offsets, chunk_slices
from quayside.llm.components import connected_components
from quayside.llm.documents import (
    ASCII_SPACE,
    NULL_ID_SENTINEL,
    ROW_KEY,
    ascii_lower,
    select_with_row_key,
    let,
    text_or_empty,
    join_results,
)
from quayside.llm.hamming_join import link_fingerprints
from quayside.operators.joins import salted_join
from quayside.session import checkpoint_rows

_HASHES_PER_CHUNK = 1 << 16


def _shingle_hashes(text: Column, shingle_words: int) -> Column:
    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                concat_ws(" ", F.slice(words, start, shingle_words))
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    return let(
        regexp_extract_all(ascii_lower(text), lit(f"[^{ASCII_SPACE}]+"), 0),
        hash_shingles,
    )


def _majority_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["hashes"].value_lengths().to_numpy()
        fingerprints = np.zeros(len(sizes), np.int64)
        for rows in chunk_slices(sizes, _HASHES_PER_CHUNK):
            hashes = batch["hashes"][rows].flatten().to_numpy()
            offsets = sizes_to_offsets(sizes[rows])
            for bit in range(64):
                fingerprints[rows] |= (
                    2 * list_sums(hashes >> bit & 1, offsets) > sizes[rows]
                ).astype(np.int64) << bit
        yield batch.select(ROW_KEY).append_column("fingerprint", pa.array(fingerprints))


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and distinct fingerprints with their ``first`` row key and component ``root``."""
    hashes = select_with_row_key(
        docs, _shingle_hashes(text_or_empty(), shingle_words).alias("hashes")
    )
    fingerprints = checkpoint_rows(
        hashes.mapInArrow(
            _majority_bits, "doc bigint, version bigint, fingerprint bigint"
        )
    )
    distinct = checkpoint_rows(
        fingerprints.groupBy("fingerprint").agg(F.min(struct(*ROW_KEY)).alias("first"))
    )
    roots = connected_components(
        link_fingerprints(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return fingerprints, distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest id in the row's group of near-duplicates.

    Rows are linked if their fingerprints are within Hamming distance ``max_distance``, and groups are the connected
    components. Null texts and texts without words all have fingerprint 0, so they share a group. Each row is grouped by
    its own text, and a group with only null ids has a null ``component_id``. See ``documents`` for how duplicate rows,
    other columns and empty tables are handled. Fingerprints are deduplicated before comparison.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    clusters = checkpoint_rows(clusters)
    component_ids = clusters.groupBy("root").agg(
        nullif(F.min("first.doc"), lit(NULL_ID_SENTINEL)).alias("component_id")
    )
    labeled = salted_join(
        clusters, checkpoint_rows(component_ids), ["root"], "inner"
    ).select("fingerprint", "component_id")
    members = salted_join(
        fingerprints, labeled, ["fingerprint"], "inner"
    ).dropDuplicates(list(ROW_KEY))
    return join_results(docs, members, lambda result: result)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unchanged row per ``group_near_duplicates`` group, choosing one with the smallest id."""
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    canonical_keys = (
        clusters.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    canonical_rows = select_with_row_key(docs, struct("*").alias("original")).join(
        canonical_keys, list(ROW_KEY), "semi"
    )
    return canonical_rows.dropDuplicates(list(ROW_KEY)).select("original.*")
