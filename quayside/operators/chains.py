"""Traverse many linked lists (chains) in parallel, such as the pagination cursors of multiple listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    col,
    collect_list,
    element_at,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    struct,
)

from quayside.operators.joins import salted_join
from quayside.session import checkpoint_rows

START_NODE = "start"
MAX_SHORT_CHAIN_LENGTH = 256


def _traverse_short_chains(links: DataFrame, chain_keys: Sequence[str]) -> DataFrame:
    """Collect each short chain into one row and traverse it. Steps past the end or around a cycle add no new nodes."""
    successor_maps = links.groupBy(*chain_keys).agg(
        map_from_entries(collect_list(struct("node", "next"))).alias("next_of")
    )
    traversal = aggregate(
        map_keys("next_of"),
        array(lit(START_NODE)).cast("array<string>"),
        lambda path, _: array_append(path, col("next_of")[element_at(path, -1)]),
    )
    visited = successor_maps.select(
        *chain_keys,
        posexplode(array_distinct(array_compact(traversal))).alias("step", "node"),
    )
    return visited.select(*chain_keys, "node", (col("step") + 1).alias("position"))


def _traverse_by_pointer_jumping(
    links: DataFrame, chain_keys: Sequence[str]
) -> DataFrame:
    """Traverse chains by doubling the stride on each pass, so n links take O(log n) joins on (chain, node)."""
    node_keys = [*chain_keys, "node"]
    visited = links.where(col("node") == START_NODE).select(
        *node_keys, lit(1).alias("position")
    )
    jumps, stride = links, 1
    while True:
        successors = visited.join(jumps.where("next IS NOT NULL"), node_keys).select(
            *chain_keys, "next", col("position") + stride
        )
        visited = checkpoint_rows(
            visited.union(successors)
            .groupBy(*node_keys)
            .agg(F.min("position").alias("position"))
        )
        if visited.where(col("position") == 2 * stride).isEmpty():
            return visited
        first_hop = jumps.select(
            *chain_keys, col("node").alias("origin"), col("next").alias("node")
        )
        jumps = checkpoint_rows(
            first_hop.join(jumps, node_keys).select(
                *chain_keys, col("origin").alias("node"), "next"
            )
        )
        stride *= 2


def compute_chain_positions(
    links: DataFrame,
    chain_keys: Sequence[str],
    max_short_length: int = MAX_SHORT_CHAIN_LENGTH,
) -> DataFrame:
    """Return the 1-based ``position`` of every ``node`` reachable from ``START_NODE`` in its chain.

    ``links`` has one row per chain and ``node``, with the ``next`` node or null. Traversal stops at a null, at a node
    with no row of its own (which is still included in the result), or at an already visited node.
    """
    links = links.select(*chain_keys, "node", "next")
    long_chains = (
        links.groupBy(*chain_keys)
        .count()
        .where(col("count") > max_short_length)
        .drop("count")
    )
    if long_chains.isEmpty():
        return _traverse_short_chains(links, chain_keys)
    tagged = checkpoint_rows(
        salted_join(links, long_chains.withColumn("is_long", lit(True)), chain_keys)
    )
    short_links, long_links = (
        tagged.where(f"is_long IS {null_check}").drop("is_long")
        for null_check in ("NULL", "NOT NULL")
    )
    return _traverse_short_chains(short_links, chain_keys).union(
        _traverse_by_pointer_jumping(long_links, chain_keys)
    )
