"""Find connected components by contracting the graph until no edges remain.

Edges are partitioned by one endpoint. Each task merges the nodes connected by its own edges, in
chunks of bounded size. When a node appears in several chunks, the links between its roots become
the edges of the next, smaller graph. Roots are chosen in a new random order on each pass, so on
average at least a quarter of the nodes are eliminated and even a long chain needs only O(log n)
passes (randomised contraction: Bögeholz, Brand and Todor, 2020).
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from protkin.operators.skew import lookup_join
from protkin.scratch import save

# Approximate limit on the edges a task holds in memory, regardless of partition size.
EDGES_PER_CHUNK = 1_000_000

_Batches = Iterator[pa.RecordBatch]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``src`` or ``dst`` to the representative node of its ``component``."""
    node_type = edges.schema["src"].dataType.simpleString()
    mappings = []
    while True:
        merged = save(
            _partition_by_higher_ranked_endpoint(edges, seed=len(mappings))
            .mapInArrow(
                _make_chunk_merger(EDGES_PER_CHUNK),
                f"node {node_type}, root {node_type}",
            )
            .groupBy("node")
            .agg(expr("collect_set(root) AS roots")),
            tied=expr("count_if(size(roots) > 1)"),
        )
        mappings.append(merged.frame.selectExpr("node", "roots[0] AS component"))
        if not merged.totals["tied"]:
            return reduce(_compose_component_mappings, reversed(mappings))
        edges = merged.frame.selectExpr("roots[0] AS src", "explode(roots) dst").filter(
            "src != dst"
        )


def _partition_by_higher_ranked_endpoint(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each endpoint a random rank and partition the edges by the higher one.

    The rebalance hint lets Spark split partitions skewed by high-degree nodes. The sort is a total
    order, so a task retried after executor loss produces the same chunks.
    """
    return (
        edges.selectExpr(
            "src",
            "dst",
            f"xxhash64({seed}, src) AS src_rank",
            f"xxhash64({seed}, dst) AS dst_rank",
        )
        .selectExpr("*", "greatest(src_rank, dst_rank) AS later")
        .hint("rebalance", "later")
        .sortWithinPartitions("later", "src_rank", "dst_rank")
    )


def _make_chunk_merger(edges_per_chunk: int) -> Callable[[_Batches], _Batches]:
    """Build the ``mapInArrow`` function as a closure so executors do not need this package."""

    def merge_chunk(edges: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            edges["src"].chunks + edges["dst"].chunks
        ).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = np.concatenate(
            [edges["src_rank"], edges["dst_rank"]]
        )
        rank_order = np.argsort(ranks)
        src, dst = np.argsort(rank_order)[endpoints.indices].reshape(2, -1)
        roots = np.arange(len(ranks))
        while (is_unmerged := src != dst).any():
            src, dst = src[is_unmerged], dst[is_unmerged]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
            src, dst = roots[src], roots[dst]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.record_batch({"node": nodes, "root": nodes.take(roots)})

    def merge_chunks(batches: _Batches) -> _Batches:
        chunk, row_count = [], 0
        for batch in batches:
            chunk.append(batch)
            row_count += batch.num_rows
            if row_count >= edges_per_chunk:
                yield merge_chunk(pa.Table.from_batches(chunk))
                chunk, row_count = [], 0
        if row_count:
            yield merge_chunk(pa.Table.from_batches(chunk))

    return merge_chunks


def _compose_component_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = lookup_join(
        earlier, later.toDF("component", "merged_into"), "component", how="left"
    )
    return joined.selectExpr("node", "coalesce(merged_into, component) AS component")
