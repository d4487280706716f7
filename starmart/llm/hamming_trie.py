"""Exact Hamming distance self-join of 64-bit fingerprints, using a pairwise traversal of their binary trie.

Each pair of trie nodes tracks the bits in which their prefixes differ. Their children are paired recursively, and any
pair that exceeds the distance limit is pruned along with its descendants.

Few pairs could be pruned near the root, so the limit is applied in two stages. By the pigeonhole principle, two matching
fingerprints differ by at most half the maximum distance in one of their halves. The traversal runs on two tries, one
starting with each half, and allows only that many mismatches in the first 32 levels (Mihov and Schulz, 2004).

Spark traverses the upper levels, with one row per fingerprint and node pair it belongs to, until a pair is small enough
for a task to finish locally. Oversized pairs are split further, so no cluster of similar fingerprints has to fit into
a single task.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from starmart.llm.linkage import DisjointSets
from starmart.llm.tasks import repartition_and_group
from starmart.operators.joins import skew_join
from starmart.runtime import materialize

MAX_ROWS_PER_TASK = 1 << 16

_BITS = 64
_HALF_BITS = 32
_STRIDE = 4
_PAIR_BATCH_SIZE = 1 << 16
_PAIR_KEYS = ["trie", "depth", "prefix", "errors"]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return spanning edges ``(a, b)`` between the nodes of distinct ``(fingerprint, node)`` rows.

    The edges give the same connected components as all pairs within Hamming distance ``max_distance``, but their count
    is linear in cluster size. No task holds more than ``task_rows`` fingerprints at once.
    """
    if task_rows < 2:
        raise ValueError("a task must hold at least two fingerprints")
    swapped_halves = shiftleft("fingerprint", _HALF_BITS).bitwiseOR(
        shiftrightunsigned("fingerprint", _HALF_BITS)
    )
    keys = posexplode(array("fingerprint", swapped_halves)).alias("trie", "key")
    members = fingerprints.select("node", keys, lit(0).cast("long").alias("errors"))

    depth = 0
    stride = min(
        _HALF_BITS, max(_STRIDE, (4 * fingerprints.count() // task_rows).bit_length())
    )
    small_pair_dfs = []
    while True:
        members = _descend(members, depth, stride, max_distance)
        depth += stride
        stride = min(_STRIDE, _BITS - depth)
        # A pair of distinct nodes cannot produce matches if either node is empty.
        can_match = (col("errors") == 0) | (
            F.min(_prefix(depth)) != F.max(_prefix(depth))
        )
        pair_stats_df = members.groupBy(*_PAIR_KEYS).agg(
            count("*").alias("rows"), can_match.alias("is_live")
        )
        oversized_df = materialize(pair_stats_df.where(col("rows") > task_rows))
        small_pair_dfs.append(skew_join(members, oversized_df, _PAIR_KEYS, "anti"))
        if oversized_df.where("is_live").isEmpty():
            break
        members = materialize(
            skew_join(members, oversized_df.where("is_live"), _PAIR_KEYS, "semi")
        )
    groups = repartition_and_group(
        reduce(DataFrame.unionByName, small_pair_dfs), *_PAIR_KEYS
    )
    return groups.applyInArrow(
        lambda pair: _link_pair(pair, max_distance), "a long, b long"
    )


class BinaryTrie:
    """Path-compressed binary trie over sorted, distinct keys.

    Node i is the leaf for key i, and node ``len(keys) + i`` is the branch node between keys i and i + 1.
    """

    def __init__(self, keys: np.ndarray):
        self.leaves = len(keys)
        suffix_mask = keys[1:] ^ keys[:-1]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> shift
        self.mask = ~np.concatenate([np.zeros_like(keys), suffix_mask])
        self.prefix = np.concatenate([keys, keys[:-1]]) & self.mask

        # A node's parent is the deeper of the two branch nodes that bound its key range. The root has neither.
        start = np.searchsorted(keys, self.prefix)
        end = np.searchsorted(keys, self.prefix | ~self.mask, "right")
        boundary_depth = np.concatenate([[-1], np.bitwise_count(~suffix_mask), [-1]])
        self.left, self.right = np.zeros((2, len(self.mask)), np.intp)
        for children, boundary, other_boundary in (
            (self.left, end, start),
            (self.right, start, end),
        ):
            nodes = np.flatnonzero(
                boundary_depth[boundary] > boundary_depth[other_boundary]
            )
            children[self.leaves - 1 + boundary[nodes]] = nodes

    def close_leaves(
        self, branch_nodes: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of leaf pairs that diverge at one of ``branch_nodes`` and satisfy the two-stage distance limit."""
        stack = [(self.left[branch_nodes], self.right[branch_nodes])]
        while stack:
            a, b = stack.pop()
            diff_bits = (self.prefix[a] ^ self.prefix[b]) & self.mask[a] & self.mask[b]
            within_limit = (np.bitwise_count(diff_bits) <= max_distance) & (
                np.bitwise_count(diff_bits >> _HALF_BITS) <= max_distance // 2
            )
            a, b = a[within_limit], b[within_limit]
            shallower = np.where(self.mask[a] <= self.mask[b], a, b)
            deeper = a + b - shallower
            is_leaf_pair = shallower < self.leaves
            yield shallower[is_leaf_pair], deeper[is_leaf_pair]

            shallower = shallower[~is_leaf_pair]
            deeper = np.tile(deeper[~is_leaf_pair], 2)
            children = np.concatenate([self.left[shallower], self.right[shallower]])
            for offset in range(0, len(children), _PAIR_BATCH_SIZE):
                stack.append(
                    (
                        children[offset : offset + _PAIR_BATCH_SIZE],
                        deeper[offset : offset + _PAIR_BATCH_SIZE],
                    )
                )


def _descend(
    members: DataFrame, depth: int, stride: int, max_distance: int
) -> DataFrame:
    """Descend ``stride`` levels, exploding each member into one row per node pair still within the distance limit."""
    next_depth = depth + stride
    max_mismatches = max_distance if next_depth > _HALF_BITS else max_distance // 2
    bit_masks = [1 << bit for bit in range(stride)]
    flip_masks = [
        sum(subset)
        for num_flips in range(max_mismatches + 1)
        for subset in combinations(bit_masks, num_flips)
    ]
    prefix = _prefix(next_depth)
    diff_bits = col("errors")
    first_half_diff = shiftrightunsigned(diff_bits, max(0, next_depth - _HALF_BITS))
    return (
        members.withColumn("choice", explode(lit(flip_masks).cast("array<long>")))
        .select(
            "node",
            "trie",
            "key",
            shiftleft(diff_bits, stride).bitwiseOR(col("choice")).alias("errors"),
        )
        .where(
            (bit_count(diff_bits) <= max_distance)
            & (bit_count(first_half_diff) <= max_distance // 2)
        )
        .withColumns(
            {
                "depth": lit(next_depth),
                "prefix": least(prefix, prefix.bitwiseXOR(diff_bits)),
            }
        )
    )


def _prefix(depth: int) -> Column:
    return shiftrightunsigned("key", _BITS - depth)


def _link_pair(members: pa.Table, max_distance: int) -> pa.Table:
    """Finish the traversal below one node pair and return its spanning edges.

    A self-pair is searched at every branch node. For distinct nodes, only matches across the two subtrees are considered.
    """
    keys = members["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    nodes = members["node"].to_numpy()[order]
    trie = BinaryTrie(keys[order])
    diff_bits = members["errors"][0].as_py()
    depth = members["depth"][0].as_py()
    branch_nodes = np.arange(trie.leaves, len(trie.mask))
    if diff_bits:
        branch_nodes = branch_nodes[np.bitwise_count(trie.mask[branch_nodes]) < depth]

    clusters = DisjointSets(len(nodes))
    for left, right in trie.close_leaves(branch_nodes, max_distance):
        clusters.link(left, right)
    component_ids = clusters.smallest(nodes)
    return pa.table(
        {"a": component_ids[component_ids != nodes], "b": nodes[component_ids != nodes]}
    )
