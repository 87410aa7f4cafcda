"""Hamming distance search over 64-bit fingerprints, using a self-join of their binary trie.

The trie is traversed in node pairs, accumulating the Hamming distance between their prefixes; a
pair that exceeds the maximum distance is pruned with its subtrees. Spark expands the upper levels
as a DataFrame of node pairs until both nodes of a pair fit in one task, so skewed regions of the
trie are split further. Each task then traverses the remaining levels locally.

A matching pair differs by at most half the maximum distance in one of its two 32-bit halves. Two
tries are therefore searched, one starting with each half, and their upper 32 levels allow only half
the maximum distance. No match is missed, and with a maximum distance of two, the number of
comparisons per node is linear in its depth rather than quadratic.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    shiftrightunsigned,
    struct,
)

from protkin.llm.ragged import lengths_to_offsets
from protkin.llm.tasks import ship_library
from protkin.scratch import save

# Maximum fingerprints per node for a local search. A task holds two such nodes at a time.
NODE_SIZE = 250_000

_LEVELS_PER_PASS = 4
_PAIRS_PER_STEP = 100_000


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_node_size: int = NODE_SIZE
) -> DataFrame:
    """Return edges (``src``, ``dst``) that connect fingerprints within ``max_distance``.

    ``fingerprints`` must be a saved table of distinct ``fingerprint`` values. Each task reduces its
    matching pairs to a spanning forest, which preserves the connected components exactly without
    emitting every pair in a dense cluster.
    """
    if max_distance < 0 or max_node_size < 1:
        raise ValueError(
            "the distance must not be negative, and a node must hold a fingerprint"
        )
    spark = fingerprints.sparkSession
    ship_library(spark)
    swapped_halves = "shiftleft(fingerprint, 32) | shiftrightunsigned(fingerprint, 32)"
    keys = fingerprints.selectExpr(
        f"posexplode(array(fingerprint, {swapped_halves})) AS (trie, key)"
    )
    pairs = spark.range(0, 2, 1, 1).selectExpr(
        "int(id) trie", "0L a", "0L b", "0 errors"
    )
    remaining_keys, edges = keys, []
    for depth in count(_LEVELS_PER_PASS, _LEVELS_PER_PASS):
        level = save(
            _child_pairs(pairs, remaining_keys, depth, max_node_size).filter(
                col("errors") <= _max_distance_at_depth(depth, max_distance)
            ),
            crowded=count_if("crowded"),
        )
        edges.append(
            _search_subtrees(
                level.frame.filter("NOT crowded"), keys, depth, max_distance
            )
        )
        if not level.totals["crowded"]:
            return reduce(DataFrame.union, edges)
        pairs = level.frame.filter("crowded").drop("crowded")
        remaining_keys = _filter_keys_by_pairs(pairs, keys, depth).drop("node")


def _max_distance_at_depth(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= 32 else max_distance


def _with_node(keys: DataFrame, depth: int) -> DataFrame:
    return keys.withColumn("node", shiftrightunsigned("key", 64 - depth))


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "trie", "a", "b", "explode(array_distinct(array(a, b))) AS node"
    )


def _filter_keys_by_pairs(pairs: DataFrame, keys: DataFrame, depth: int) -> DataFrame:
    return _with_node(keys, depth).join(
        _explode_pair_nodes(pairs), ["trie", "node"], "left_semi"
    )


def _child_pairs(
    pairs: DataFrame, keys: DataFrame, depth: int, max_node_size: int
) -> DataFrame:
    """Expand ``pairs`` into pairs of non-empty children at ``depth``; a node has at most 16."""
    parent = shiftrightunsigned("node", _LEVELS_PER_PASS)
    nodes = _with_node(keys, depth).groupBy("trie", "node").count()
    children = nodes.select("trie", parent, struct("node", "count"))
    return (
        pairs.join(children.toDF("trie", "a", "x"), ["trie", "a"])
        .join(children.toDF("trie", "b", "y"), ["trie", "b"])
        .filter("x.node <= y.node")
        .selectExpr(
            "trie",
            "x.node AS a",
            "y.node AS b",
            f"errors + bit_count((x.node ^ y.node) & {(1 << _LEVELS_PER_PASS) - 1}) AS errors",
            f"greatest(x.count, y.count) > {max_node_size:d} AS crowded",
        )
    )


def _search_subtrees(
    pairs: DataFrame, keys: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    def build_edges(node_pair: pa.Table) -> pa.Table:
        leaves = np.sort(
            node_pair["keys"].combine_chunks().flatten().to_numpy().view(np.uint64)
        )
        roots = _find_component_roots(
            len(leaves), _find_close_leaf_pairs(leaves, depth, max_distance)
        )
        if node_pair["trie"][0].as_py():
            leaves = leaves << 32 | leaves >> 32
        is_non_root = roots != np.arange(len(leaves))
        fingerprints = leaves.view(np.int64)
        return pa.table(
            {"src": fingerprints[is_non_root], "dst": fingerprints[roots[is_non_root]]}
        )

    nodes = _filter_keys_by_pairs(pairs, keys, depth).groupBy("trie", "node")
    return (
        nodes.agg(collect_list("key").alias("keys"))
        .join(_explode_pair_nodes(pairs), ["trie", "node"])
        .groupBy("trie", "a", "b")
        .applyInArrow(build_edges, "src long, dst long")
    )


def _find_close_leaf_pairs(
    leaves: np.ndarray, depth: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of matching leaves within one node, or across two nodes, at ``depth``.

    A node is a range of the sorted ``leaves``. The frontier has one column per node pair, holding
    each node's start and end and the accumulated distance. It is traversed depth first in batches,
    which bounds its size.
    """
    size = len(leaves)
    first_end = np.count_nonzero((leaves ^ leaves[0]) >> (64 - depth) == 0)
    distance = np.bitwise_count((leaves[0] ^ leaves[-1]) >> (64 - depth))
    stack = [
        (
            depth,
            np.array(
                [[0], [first_end], [first_end % size], [size], [distance]], np.int64
            ),
        )
    ]
    while stack:
        depth, frontier = stack.pop()
        # When both nodes hold a single leaf the paths no longer branch, so compare them directly.
        is_leaf_pair = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        leaf_pairs = frontier[[0, 2]][:, is_leaf_pair]
        yield leaf_pairs[
            :,
            np.bitwise_count(leaves[leaf_pairs[0]] ^ leaves[leaf_pairs[1]])
            <= max_distance,
        ]
        if is_leaf_pair.all():
            continue
        a, a_end, b, b_end, distance = frontier[:, ~is_leaf_pair]
        zero_counts = lengths_to_offsets(leaves >> (63 - depth) & 1 == 0)
        a_split = a + zero_counts[a_end] - zero_counts[a]
        b_split = b + zero_counts[b_end] - zero_counts[b]
        children = np.hstack(
            [
                (a, a_split, b, b_split, distance),
                (a, a_split, b_split, b_end, distance + 1),
                (a_split, a_end, b, b_split, distance + 1),
                (a_split, a_end, b_split, b_end, distance),
            ]
        )
        a, a_end, b, b_end, distance = children
        is_candidate = (
            (a < a_end)
            & (b < b_end)
            & (a <= b)
            & (distance <= _max_distance_at_depth(depth + 1, max_distance))
        )
        children = children[:, is_candidate]
        for start in range(0, children.shape[1], _PAIRS_PER_STEP):
            stack.append((depth + 1, children[:, start : start + _PAIRS_PER_STEP]))


def _find_component_roots(size: int, pair_batches: Iterator[np.ndarray]) -> np.ndarray:
    """Map each index to the smallest index in its connected component, using union-find."""
    roots = np.arange(size)
    for pairs in pair_batches:
        while (
            pairs := np.sort(
                roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]], axis=0
            )
        ).size:
            np.minimum.at(roots, pairs[1], pairs[0])
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
    return roots
