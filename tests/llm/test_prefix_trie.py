"""Test balanced parentheses and the prefix trie against stack and dict references. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from quayside.llm.parentheses import BalancedParentheses
from quayside.llm.prefix_trie import (
    SHARD_TURNS,
    build_prefix_trie,
    distinct_turns,
    with_ending_checksums,
)
from tests.llm import support
from tests.support import assert_rows, collect_rows

CONVERSATIONS_SCHEMA = "conv_id bigint, turns array<struct<role string, text string>>"
TURNS = [
    ("user", "hello there"),
    ("assistant", "hello there"),
    ("user", "né  ka\tlo"),
    ("user", ""),
]


def fill_null_turns(turns):
    return tuple(
        tuple(field or "" for field in turn or (None, None)) for turn in turns or ()
    )


def reference_trie(rows):
    """Yield the expected rows of ``with_ending_checksums``, excluding the ``tokens`` column."""
    ids_by_prefix = defaultdict(list)
    ending_ids = defaultdict(list)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for conv_id, raw_turns in sorted(
        rows, key=lambda row: support.doc_id_sort_key(row[0])
    ):
        turns = fill_null_turns(raw_turns)
        ending_ids[turns] += [] if conv_id is None else [str(conv_id)]
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        leaf_counts[prefix] += not child_counts[prefix]
        if prefix:
            saved_tokens[prefix] += (len(ids_by_prefix[prefix]) - 1) * len(
                support.split_words(prefix[-1][1])
            )
            leaf_counts[prefix[:-1]] += leaf_counts[prefix]
            saved_tokens[prefix[:-1]] += saved_tokens[prefix]
        node_fields = (
            ids_by_prefix[prefix][0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        checksum = hashlib.sha256(",".join(ending_ids[prefix]).encode()).hexdigest()
        yield *node_fields, len(ids_by_prefix[prefix]), child_counts[
            prefix
        ], leaf_counts[prefix], saved_tokens[prefix], checksum


def make_branching_conversations(seed):
    """Generate conversations where a third are identical and the rest share prefixes of every length with them."""
    rng = random.Random(seed)
    paths = [
        rng.choices(TURNS, [5, 1, 1, 1], k=rng.randint(0, 7)) for _ in range(200)
    ] + [TURNS[:1] * 3] * 100
    paths += [
        None,
        [None],
        [(None, None)],
        [("user", None)],
        [("us", "er")],
        [("user", "word " * 50_000)] * 2,
    ]
    paths += [TURNS * 100, TURNS * 100, TURNS * 99 + TURNS[::-1]]
    return list(zip(rng.sample(range(-500, 500), len(paths)), paths))


@pytest.mark.parametrize(
    ("nodes", "descent"),
    [(1, 0), (4, 1), (5, 0), (64, 1), (3000, 0.5), (3000, 0.7), (3000, 0.2)],
)
def test_balanced_parentheses_match_stack_reference(nodes, descent):
    rng = random.Random(nodes)
    sequence = [True]
    stack = [0]
    closes = {}
    parents = {}
    while stack:
        if len(parents) < nodes - 1 and (len(stack) == 1 or rng.random() < descent):
            parents[len(sequence)] = stack[-1]
            stack.append(len(sequence))
        else:
            closes[stack.pop()] = len(sequence)
        sequence.append(len(sequence) in parents)
    tree = BalancedParentheses(np.array(sequence))
    opens = np.flatnonzero(sequence)
    assert tree.find_close(opens).tolist() == [closes[pos] for pos in opens]
    assert tree.find_close(opens[1:], levels_up=1).tolist() == [
        closes[parents[pos]] for pos in opens[1:]
    ]
    is_leaf = [closes.get(pos) == pos + 1 for pos in range(len(sequence))]
    assert (
        tree.leaves_before(np.arange(1, len(sequence) + 1)).tolist()
        == np.cumsum(is_leaf).tolist()
    )


@pytest.mark.parametrize("shard_turns", [1, 12, 70, SHARD_TURNS])
def test_trie_is_independent_of_shard_boundaries(frame, shard_turns):
    rows = make_branching_conversations(shard_turns)
    rows += [rows[3], (None, TURNS[:2]), (None, [("tool", "only here")])]
    trie = build_prefix_trie(
        support.with_conflicting_columns(frame(CONVERSATIONS_SCHEMA, rows)),
        shard_turns=shard_turns,
    )
    assert_rows(with_ending_checksums(trie).drop("tokens"), reference_trie(rows))


def test_duplicate_conversations_are_split_across_shards(frame, either_join):
    rows = make_branching_conversations(0)
    trie = build_prefix_trie(frame(CONVERSATIONS_SCHEMA, rows), shard_turns=40)
    assert_rows(with_ending_checksums(trie).drop("tokens"), reference_trie(rows))
    assert trie.endings.where("depth = 3").agg(F.max(size("ending"))).first()[0] <= 10


def test_distinct_turns_reconstruct_all_conversations(frame):
    rows = make_branching_conversations(1)
    conversations_df = frame(CONVERSATIONS_SCHEMA, rows)
    trie = build_prefix_trie(conversations_df, count_tokens=F.length, shard_turns=50)
    nodes = {
        (node.conv_id, node.depth): node
        for node in distinct_turns(trie, conversations_df).collect()
    }
    rebuilt = {}
    for conv_id, length, ending_ids in collect_rows(trie.endings):
        turns = ()
        for depth in range(length, 0, -1):
            node = nodes[conv_id, depth]
            conv_id, turns = node.parent_conv_id, ((node.role, node.text), *turns)
        rebuilt |= dict.fromkeys(ending_ids, turns)
    assert rebuilt == {conv_id: fill_null_turns(turns) for conv_id, turns in rows}
    total_tokens = sum(len(text) for turns in rebuilt.values() for _, text in turns)
    stored_tokens = sum(len(node.text) for node in nodes.values())
    assert_rows(
        trie.nodes.where("depth = 0").select("saved_tokens"),
        [(total_tokens - stored_tokens,)],
    )


@pytest.mark.parametrize("rows", [[], [(7, [])]], ids=["empty", "turnless"])
def test_input_without_turns(frame, rows):
    assert_rows(
        with_ending_checksums(
            build_prefix_trie(frame(CONVERSATIONS_SCHEMA, rows))
        ).drop("tokens"),
        reference_trie(rows),
    )
