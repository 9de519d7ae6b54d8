"""Test Lyndon and prefix-doubling suffix array construction against a naive suffix sort."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.suffix_arrays import (
    build_doubling_suffix_array,
    build_lyndon_suffix_arrays,
)
from quayside.llm.texts import Texts

TEXTS = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab", b"\x00", b"\xff"]), max_size=20
).map(b"".join)


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.lists(TEXTS, max_size=4), max_size=4))
def test_lyndon_grouping_sorts_each_shard(shards):
    shard_texts = [
        (shard, text) for shard, texts in enumerate(shards) for text in texts
    ]
    suffixes = [
        (shard, text[start:])
        for shard, text in shard_texts
        for start in range(len(text))
    ]
    texts = Texts.of(pa.array([text for _, text in shard_texts], pa.binary()))
    actual = build_lyndon_suffix_arrays(
        texts, np.array(list(map(len, shards)), np.int64)
    )
    assert actual.tolist() == sorted(range(len(suffixes)), key=suffixes.__getitem__)


@settings(deadline=None, max_examples=200, database=None)
@given(TEXTS)
def test_prefix_doubling_sorts_zero_terminated_suffixes(text):
    positions = [pos for pos, symbol in enumerate(text) if symbol]
    expected = sorted(positions, key=lambda pos: text[pos:].partition(b"\x00")[0])
    assert build_doubling_suffix_array(np.array([*text, 0])).tolist() == expected
