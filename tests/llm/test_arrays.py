"""Tests for the batching helpers that limit per-task memory usage."""

from itertools import batched, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.arrays import rebatch_by_key
from quayside.llm.texts import iter_text_batches


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 12), st.binary(max_size=6))).map(sorted),
    st.integers(1, 30),
)
def test_rebatch_keeps_groups_intact_and_exceeds_budget_only_for_single_key(
    rows, batch_size
):
    records = [{"key": key, "value": value} for key, value in rows]
    batches = [
        pa.RecordBatch.from_pylist(list(chunk))
        for chunk in batched(records, batch_size)
    ]
    rebatched = [
        batch.to_pydict()
        for batch in rebatch_by_key(batches, "key", 10, sized_by="value")
    ]
    assert [
        row for batch in rebatched for row in zip(batch["key"], batch["value"])
    ] == rows
    assert all(
        previous["key"][-1] < current["key"][0]
        for previous, current in pairwise(rebatched)
    )
    assert all(
        len(b"".join(batch["value"])) <= 10 or len(set(batch["key"])) == 1
        for batch in rebatched
    )


def test_text_batches_do_not_split_texts():
    texts = pa.array(["skipped", "ab", None, "cd", "too long", "é"])[1:]
    actual = [
        (row_slice, batch.to_arrow().to_pylist())
        for row_slice, batch in iter_text_batches(texts, budget=4)
    ]
    assert actual == [
        (slice(0, 3), [b"ab", b"", b"cd"]),
        (slice(3, 4), [b"too long"]),
        (slice(4, 5), [b"\xc3\xa9"]),
    ]
