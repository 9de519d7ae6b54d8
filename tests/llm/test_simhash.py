"""Test SimHash fingerprints, the grid join and connected components against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from quayside.llm import queries
from quayside.llm.components import connected_components
from quayside.llm.hamming_join import (
    grid_masks,
    link_fingerprints,
    manhattan_distance,
    segment_counts,
)
from quayside.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm import support
from tests.llm.support import DOCS_SCHEMA, doc_id_sort_key
from tests.support import assert_rows, read_raw_rows


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_groups(fingerprints, max_distance=4):
    groups = {bits: frozenset([bits]) for bits in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_near_duplicates(rows):
    fingerprints = sorted(
        ((doc_id, reference_fingerprint(text)) for doc_id, text in rows),
        key=lambda row: doc_id_sort_key(row[0]),
    )
    groups = reference_groups(bits for _, bits in fingerprints)
    component_ids = {}
    return [
        (doc_id, bits, component_ids.setdefault(groups[bits], doc_id))
        for doc_id, bits in fingerprints
    ], list(component_ids.values())


def test_groups_match_reference(frame, no_broadcast):
    rows = support.make_edge_case_corpus()
    result = group_near_duplicates(
        support.with_conflicting_columns(frame(DOCS_SCHEMA, rows))
    )
    expected = [
        (doc_id, signed(bits), component_id)
        for doc_id, bits, component_id in reference_near_duplicates(rows)[0]
    ]
    assert_rows(result.select("doc_id", "fingerprint", "component_id"), expected)
    support.assert_preserves_other_columns(result)


def test_drop_near_duplicates_keeps_one_row_per_group(frame):
    rows = support.make_edge_case_corpus()
    docs_df = support.with_conflicting_columns(frame(DOCS_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in reference_near_duplicates(rows)[1]],
    )


@pytest.mark.parametrize(("max_distance", "tile_points"), [(4, 7), (7, 2048)])
def test_components_match_reference_for_chains_and_dense_clusters(
    frame, max_distance, tile_points
):
    rng = random.Random(2)
    fingerprints = [0, (1 << 64) - 1]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 1))
        fingerprints.append(
            rng.choice([fingerprints[-1], rng.choice(fingerprints)])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints_df = frame(
        "fingerprint bigint", [(signed(bits),) for bits in set(fingerprints)]
    )
    roots = {
        signed(bits): min(map(signed, group))
        for bits, group in reference_groups(fingerprints, max_distance).items()
    }
    result = connected_components(
        link_fingerprints(fingerprints_df, max_distance, tile_points)
    )
    assert_rows(result, [(node, root) for node, root in roots.items() if node != root])


def test_embedding_counts_bits_and_lower_bounds_hamming_distance(frame):
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    embedded_df = frame(
        "bits bigint", [(signed(bits),) for bits in fingerprints]
    ).select(segment_counts(col("bits")))
    points = embedded_df.toArrow()[0].to_numpy().view(np.uint64)
    counts = np.array(
        [
            [(bits >> shift & 3).bit_count() for shift in range(0, 64, 2)]
            for bits in fingerprints
        ]
    )
    distances = manhattan_distance(points[:-1], points[1:])
    assert distances.tolist() == np.abs(np.diff(counts, axis=0)).sum(axis=1).tolist()
    assert all(
        bound <= (left ^ right).bit_count()
        for bound, left, right in zip(distances, fingerprints, fingerprints[1:])
    )


@pytest.mark.parametrize("points", [10**3, 10**7, 10**10])
def test_any_four_axes_are_masked_out_by_at_least_one_grid(points):
    masks = grid_masks(points, 4)
    rng = random.Random(4)
    for _ in range(500):
        changed_bits = sum(0b11 << 2 * axis for axis in rng.sample(range(32), 4))
        assert any(mask & changed_bits == 0 for mask in masks)


def test_empty_input(frame):
    assert_rows(group_near_duplicates(frame(DOCS_SCHEMA, [])), [])


def test_report_matches_reference(spark, data_dir):
    groups, _ = reference_near_duplicates(
        [(row["doc_id"], row["text"]) for row in read_raw_rows(data_dir, "documents")]
    )
    assert_rows(
        queries.near_duplicate_groups(spark, data_dir),
        [
            (doc_id, f"{bits:016x}", component_id)
            for doc_id, bits, component_id in groups
        ],
    )
