"""Build a prefix trie of conversation turns and count the tokens saved by processing each shared prefix once.

Each conversation is encoded as a path of turn digests to avoid shuffling text. Sorting by path and id puts the
conversations in trie preorder, so any contiguous range can be a shard and a hot prefix simply spans many shards.
Each shard is encoded as balanced parentheses: a closing parenthesis delimits a subtree, the rank of '()' counts its
leaves, and preorder prefix sums give its conversation count and token savings.

Only nodes on a shard's *spines*, the paths of its first and last conversation, can also appear in another shard. These
nodes are emitted with partial aggregates of their off-spine subtrees and then merged in Spark.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from quayside.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    chunk_slices,
    concat_ranges,
)
from quayside.llm.documents import NULL_ID_SENTINEL, WORD, checkpoint_and_clean_shuffle
from quayside.llm.parentheses import BalancedParentheses
from quayside.llm.texts import Texts
from quayside.operators.joins import dimension_join
from quayside.session import checkpoint_rows, get_shuffle_partitions

SHARD_TURNS = 1 << 18
NODE_KEY = ["conv_id", "depth"]

_DIGEST_BYTES = 16
_COUNT_COLUMNS = ["tokens", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_SHARD_NODES_SCHEMA = f"""conv_id bigint, depth bigint, parent_conv_id bigint, {" bigint, ".join(_COUNT_COLUMNS)} bigint,
    ending array<bigint>, prefix binary, parent_prefix binary, spines array<bigint>"""


@dataclass(frozen=True)
class PrefixTrie:
    """Result of ``build_prefix_trie``. Each node is keyed by the minimum ``conv_id`` in its subtree and its ``depth``.

    ``nodes`` holds ``parent_conv_id``, ``tokens`` (for the node's last turn), ``n_convs`` and ``n_children``, plus
    ``n_leaves`` and ``saved_tokens`` (the sum of ``(n_convs - 1) * tokens``) over the node and its descendants.
    ``endings`` lists the conversations that end at each node in its ``ending`` column. Long lists are split across
    rows, each holding an ascending range of ids.
    """

    nodes: DataFrame
    endings: DataFrame


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD))


def _common_prefix_lengths(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each path's longest common prefix (LCP) length with the previous path.

    The first path gets -1 because it does not even share the root.
    """
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths[:-1], lengths[1:])
    pair_idx = parent_indices(sizes_to_offsets(lcp))
    prev_idx = concat_ranges(offsets[:-2], lcp)
    is_mismatch = (digests[prev_idx] != digests[prev_idx + lengths[pair_idx]]).any(
        axis=1
    )
    np.minimum.at(
        lcp, pair_idx[is_mismatch], (prev_idx - offsets[pair_idx])[is_mismatch]
    )
    return np.append(-1, lcp)


def _prefix_hashes(digests: np.ndarray) -> Iterator[bytes]:
    """Yield a hash for the root and each node on a path. The hashes identify nodes across shards."""
    hasher = hashlib.sha256()
    yield hasher.digest()
    for digest in digests:
        hasher.update(digest)
        yield hasher.digest()


def _build_shard_nodes(shard: pa.RecordBatch, shard_id: int) -> pa.RecordBatch:
    """Build trie nodes from sorted conversations. Child aggregates of a spine node cover only off-spine children."""
    ids = shard["conv_id"].to_numpy()
    paths = Texts.of(shard["path"])
    digests = paths.data.reshape(-1, _DIGEST_BYTES)
    offsets = paths.offsets // _DIGEST_BYTES
    lengths = np.diff(offsets)
    lcp = _common_prefix_lengths(digests, offsets)
    n_opens = lengths - lcp
    n_closes = lengths - np.append(lcp[1:], -1)
    parens = np.tile([True, False], len(ids)).repeat(
        np.column_stack([n_opens, n_closes]).ravel()
    )
    tree = BalancedParentheses(parens)
    open_pos = np.flatnonzero(parens)
    close_pos = tree.find_close(open_pos)
    n_nodes = len(open_pos)
    # In preorder, the subtree of node ``i`` is the index range ``[i, subtree_end[i])``.
    subtree_end = tree.nodes_before(close_pos)
    node_by_close = np.zeros(len(parens), np.int64)
    node_by_close[close_pos] = np.arange(n_nodes)
    parent_idx = np.append(0, node_by_close[tree.find_close(open_pos[1:], levels_up=1)])

    depth = concat_ranges(lcp + 1, n_opens)
    tokens = np.append(0, shard["tokens"].flatten().to_numpy())[
        offsets[:-1].repeat(n_opens) + depth
    ]
    ending_offsets = sizes_to_offsets(
        np.bincount(n_opens.cumsum() - 1, minlength=n_nodes)
    )
    conv_start = ending_offsets[:-1]
    conv_end = ending_offsets[subtree_end]
    min_ids = np.minimum.reduceat(
        np.append(ids, 0), np.column_stack([conv_start, conv_end]).ravel()
    )[::2]
    cum_saved = sizes_to_offsets((conv_end - conv_start - 1) * tokens)
    spine_flags = np.column_stack([conv_start == 0, conv_end == len(ids)])
    on_spine = spine_flags.any(axis=1)

    def sum_off_spine_children(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(n_nodes, np.int64)
        np.add.at(sums, parent_idx[~on_spine], values[~on_spine])
        return sums

    leaves = tree.leaves_before(close_pos) - tree.leaves_before(open_pos)
    saved = cum_saved[subtree_end] - cum_saved[:-1]
    hashes = pa.array(
        [
            *_prefix_hashes(digests[: offsets[1]]),
            *_prefix_hashes(digests[offsets[-2] :]),
        ]
    )
    prefix = hashes.take(
        pa.array(
            np.where(spine_flags[:, 0], depth, lengths[0] + 1 + depth), mask=~on_spine
        )
    )
    nullable_parent_idx = pa.array(parent_idx, mask=depth == 0)
    return pa.record_batch(
        {
            "conv_id": min_ids,
            "depth": depth,
            "parent_conv_id": pc.take(min_ids, nullable_parent_idx),
            "tokens": tokens,
            "n_convs": conv_end - conv_start,
            "n_children": sum_off_spine_children(np.ones(n_nodes, np.int64)),
            "n_leaves": np.where(on_spine, sum_off_spine_children(leaves), leaves),
            "saved_tokens": np.where(on_spine, sum_off_spine_children(saved), saved),
            "ending": to_list_array(ending_offsets, ids),
            "prefix": prefix,
            "parent_prefix": prefix.take(nullable_parent_idx),
            "spines": to_list_array(
                sizes_to_offsets(spine_flags.sum(axis=1)),
                2 * shard_id + spine_flags.nonzero()[1],
            ),
        }
    )


def _encode_shards(
    shard_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shards = (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(
            batch["tokens"].value_lengths().to_numpy() + 1, shard_turns
        )
    )
    for shard_idx, shard in enumerate(shards):
        yield _build_shard_nodes(shard, shard["task"][0].as_py() << 32 | shard_idx)


def _merge_spines(shard_nodes: DataFrame) -> DataFrame:
    """Merge per-shard partial aggregates into one row per spine node.

    Each merged node is assigned to the last spine that passes through it. A running sum from the deepest node of each
    spine gives that spine's contribution to a subtree, and summing over all spines through a node gives its total.
    """
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS[1:]]
    merged = shard_nodes.groupBy("prefix", "parent_prefix", "depth", "tokens").agg(
        F.min("conv_id").alias("conv_id"),
        F.max(array_max("spines")).alias("spine"),
        *sums,
    )
    assigned = merged.select("spine", "depth", "prefix", struct("*").alias("node"))
    memberships = shard_nodes.select(
        explode("spines").alias("spine"), "depth", "prefix"
    )
    spine_nodes = memberships.unionByName(
        assigned, allowMissingColumns=True
    ).repartition("spine")
    spine_nodes = spine_nodes.groupBy("spine", "depth", "prefix").agg(
        F.max("node").alias("node")
    )

    bottom_up = Window.partitionBy("spine").orderBy(desc("depth"))
    is_assigned = isnotnull("node").cast("bigint")
    # Conversations that continue past a node sort last, so a non-leaf node has a child in the shard of its last spine.
    is_leaf = (row_number().over(bottom_up) == 1) & (col("node.n_children") == 0)
    subtotals = spine_nodes.withColumn(
        "leaves", col("node.n_leaves") + is_leaf.cast("bigint")
    ).select(
        "prefix",
        "node",
        (
            zeroifnull("node.n_children") + lag(is_assigned, default=0).over(bottom_up)
        ).alias("n_children"),
        F.sum("leaves").over(bottom_up).alias("n_leaves"),
        F.sum(expr("node.saved_tokens + (node.n_convs - 1) * node.tokens"))
        .over(bottom_up)
        .alias("saved_tokens"),
    )
    totals = subtotals.groupBy("prefix").agg(F.max("node").alias("node"), *sums[1:])
    node_fields = [
        f"node.{name}" for name in (*NODE_KEY, "tokens", "n_convs", "parent_prefix")
    ]
    return totals.select("prefix", *node_fields, *_COUNT_COLUMNS[2:])


def _normalized_turns() -> Column:
    def fill_nulls(turn: Column) -> Column:
        return struct(
            *[coalesce(turn[name], lit("")).alias(name) for name in ("role", "text")]
        )

    return coalesce(transform("turns", fill_nulls), array())


def _hash_turn(turn: Column) -> Column:
    # Length-prefix the role so the boundary between role and text is unambiguous.
    serialized = concat_ws(":", octet_length(turn["role"]), turn["role"], turn["text"])
    return substring(sha2(serialized, 256), 1, 2 * _DIGEST_BYTES)


def _restore_null_id(conv_id: Column) -> Column:
    return when(conv_id != NULL_ID_SENTINEL, conv_id)


def build_prefix_trie(
    conversations: DataFrame,
    count_tokens: Callable[[Column], Column] = word_count,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build a trie from ``conv_id`` and ``turns`` (an array of ``role`` and ``text``). Other columns are ignored.

    Each distinct prefix of turns is a node representing the conversations that start with it, and the root is the empty
    prefix. Turns are compared by SHA-256 truncated to 128 bits. A shard holds at most ``shard_turns`` turns, or a
    single longer conversation; the shard size does not affect the result.

    Null roles and texts are treated as empty, and conversations with null or empty turns end at the root. Duplicate
    rows are counted separately. Null ids sort last. Empty input produces no nodes, not even a root.
    """
    paths = conversations.select(
        coalesce(col("conv_id").cast("bigint"), lit(NULL_ID_SENTINEL)).alias("conv_id"),
        unhex(array_join(transform(_normalized_turns(), _hash_turn), "")).alias("path"),
        transform(
            _normalized_turns(),
            lambda turn: coalesce(count_tokens(turn["text"]), expr("0L")),
        ).alias("tokens"),
    )
    # Checkpoint first because range partitioning reads its input twice.
    sort_keys = ["path", "conv_id"]
    n_partitions = get_shuffle_partitions(conversations.sparkSession)
    ordered = (
        checkpoint_and_clean_shuffle(paths)
        .repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = ordered.withColumn("task", spark_partition_id())
    shard_nodes = checkpoint_and_clean_shuffle(
        shards.mapInArrow(partial(_encode_shards, shard_turns), _SHARD_NODES_SCHEMA)
    )
    spines = checkpoint_rows(_merge_spines(shard_nodes.where("prefix IS NOT NULL")))

    def resolve_ids(df: DataFrame, join_key: str, conv_id: str) -> DataFrame:
        """Replace each spine node's shard-local minimum id with the global minimum."""
        joined = dimension_join(
            df,
            spines.selectExpr(f"prefix AS {join_key}", "conv_id AS smallest"),
            [join_key],
        )
        return joined.withColumn(
            conv_id, _restore_null_id(coalesce("smallest", conv_id))
        )

    nodes = shard_nodes.where("prefix IS NULL").unionByName(
        spines, allowMissingColumns=True
    )
    nodes = resolve_ids(nodes, "parent_prefix", "parent_conv_id").withColumn(
        "conv_id", _restore_null_id(col("conv_id"))
    )
    endings = resolve_ids(shard_nodes.where("size(ending) > 0"), "prefix", "conv_id")
    return PrefixTrie(
        nodes.select(*NODE_KEY, "parent_conv_id", *_COUNT_COLUMNS),
        endings.select(
            *NODE_KEY, transform("ending", _restore_null_id).alias("ending")
        ),
    )


def distinct_turns(trie: PrefixTrie, conversations: DataFrame) -> DataFrame:
    """Deduplicate shared prefixes, returning each non-root node with its ``role`` and ``text``.

    A conversation can be reconstructed by following ``parent_conv_id`` up from its terminal node, provided that ids are
    unique and non-null.
    """
    turns = conversations.select("conv_id", posexplode(_normalized_turns()))
    return trie.nodes.join(
        turns.selectExpr("conv_id", "pos + 1 AS depth", "col.*"), NODE_KEY
    )


def with_ending_checksums(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the sorted, comma-separated non-null ids ending at each.

    Partial SHA-256 hashes cannot be merged, so one task hashes a node's id lists incrementally, one list at a time.
    """

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = hashlib.sha256()
        for batch in batches:
            digests = []
            for ids, is_last in zip(
                batch["ids"].to_pylist(), batch["is_last"].to_pylist()
            ):
                hasher.update(ids if is_last else ids + b",")
                if is_last:
                    digests.append(hasher.hexdigest())
                    hasher = hashlib.sha256()
            yield batch.filter(batch["is_last"]).select(NODE_KEY).append_column(
                "sum", pa.array(digests, pa.string())
            )

    is_last = (
        lead(lit(False), default=True)
        .over(Window.partitionBy(*NODE_KEY).orderBy("ending"))
        .alias("is_last")
    )
    ids = (
        array_join(col("ending").cast("array<string>"), ",").cast("binary").alias("ids")
    )
    id_lists = trie.endings.where("ending[0] IS NOT NULL").select(
        *NODE_KEY, ids, is_last
    )
    joined = trie.nodes.join(
        id_lists.mapInArrow(hash_ids, "conv_id bigint, depth bigint, sum string"),
        NODE_KEY,
        "left",
    )
    return joined.withColumn("ends_sha256", coalesce("sum", sha2(lit(""), 256))).drop(
        "sum"
    )
