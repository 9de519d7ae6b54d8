"""Test sequence packing against a piece-by-piece reference, and the document-to-sequence round trip."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_packing,
    tokenize_into_pieces,
)
from quayside.llm.tokenizer import get_tokenizer_path
from tests.llm import support
from tests.llm.support import DOCS_SCHEMA
from tests.llm.test_tokens import WORD_LEVEL, reference_token_ids
from tests.support import assert_rows, read_raw_rows, collect_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_bin_fills(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fills = []
    while large_lengths:
        fills.append(large_lengths.pop())
        if paired_length := max(
            (length for length in large_lengths if fills[-1] + length <= capacity),
            default=0,
        ):
            large_lengths.remove(paired_length)
            fills[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (fill for fill in fills if fill + length <= capacity), default=0
        ):
            fills.remove(best_fit)
        fills.append(best_fit + length)
    return sorted(fills)


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(WORD_LEVEL, text), 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def get_contiguous_bin_fills(placements):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return sorted(fills.values())


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_packing_plan_matches_reference(case):
    capacity, lengths = case
    placements = {
        (run.length, run.first_rank + i): (
            run.first_sequence + i // run.per_sequence,
            run.first_offset + i % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_packing(Counter(lengths), capacity)
        for i in range(run.pieces)
    }
    assert set(placements) == {
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    }
    assert get_contiguous_bin_fills(placements.values()) == reference_bin_fills(
        lengths, capacity
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            plan_packing(
                {length: 10**9 + 7919 * length for length in range(1, 4097)}, 4096
            )
        )
        < 20 * 4096
    )


def test_sequences_contain_each_token_exactly_once(frame):
    rows = support.make_edge_case_corpus()
    pieces_df = tokenize_into_pieces(
        support.with_conflicting_columns(frame(DOCS_SCHEMA, rows)),
        get_tokenizer_path(WORD_LEVEL),
        300,
        end_id=1,
    )
    expected = list(reference_pieces(rows, 300))
    assert_rows(pieces_df, expected)
    unpacked = [
        (doc_id, part.tobytes())
        for _, ids, doc_ids, lengths in collect_rows(
            assemble_sequences(pack_pieces(pieces_df, 300))
        )
        for doc_id, part in zip(
            doc_ids,
            np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths)[:-1]),
            strict=True,
        )
    ]
    assert Counter(unpacked) == Counter((piece[0], piece[-1]) for piece in expected)


def test_packing_skewed_lengths_is_independent_of_partitioning(frame, no_broadcast):
    rows = [(doc_id, 0, 7 if doc_id % 3 else 1 + doc_id % 50) for doc_id in range(3000)]
    pieces_df = support.with_conflicting_columns(frame(PIECES_SCHEMA, rows))
    packed_df = pack_pieces(pieces_df, 50)
    placements = collect_rows(
        packed_df.select("doc_id", "sequence_id", "offset", "length")
    )
    assert get_contiguous_bin_fills(
        placement[1:] for placement in placements
    ) == reference_bin_fills([row[2] for row in rows], 50)
    assert_rows(
        pack_pieces(pieces_df.repartition(3), 50).select(
            "doc_id", "sequence_id", "offset", "length"
        ),
        placements,
    )
    support.assert_preserves_other_columns(packed_df)


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(frame, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(frame(PIECES_SCHEMA, [(1, 0, length)]), 10)


def test_empty_input(frame):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            frame(DOCS_SCHEMA, []), get_tokenizer_path(WORD_LEVEL), 10, 1
        ),
        10,
    )
    assert_rows(packed_df, [])
    assert_rows(assemble_sequences(packed_df), [])


def test_report_matches_reference(spark, data_dir):
    pieces = list(
        reference_pieces(
            [
                (row["doc_id"], row["text"])
                for row in read_raw_rows(data_dir, "documents")
            ],
            4096,
        )
    )
    layout = collect_rows(queries.sequence_layout(spark, data_dir))
    assert sorted(row[:5] for row in layout) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert get_contiguous_bin_fills(
        (*row[5:], row[3]) for row in layout
    ) == reference_bin_fills([piece[3] for piece in pieces], 4096)
