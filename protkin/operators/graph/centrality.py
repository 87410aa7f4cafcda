"""Betweenness centrality: how many shortest paths between other proteins pass through a protein.

Edges are directed and unweighted, parallel edges are deduplicated, and scores are not normalised.
Uses Brandes' algorithm (2001) on batches of sources: a breadth-first search, then a backward pass
from the deepest level that accumulates each source's *dependency* on each node. A batch's tables
are discarded once its scores are accumulated, so storage scales with the batch size rather than
the number of connected pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, pmod, xxhash64

from protkin.operators.graph.iteration import expand_frontier
from protkin.operators.graph.model import Graph
from protkin.operators.graph.paths import shortest_paths, build_simple_arcs
from protkin.operators.ranking import top_n_overall
from protkin.operators.skew import SkewedRows
from protkin.scratch import ScratchTable, materialize, save, temporary_tables

# Target number of (source, reachable node) pairs per batch of sources.
PAIRS_PER_BLOCK = 200_000_000

_MAX_BLOCK_GROWTH = 8
# Scores equal to this many decimals are tied; smaller differences come from summation order.
_RANKING_DECIMALS = 6
_HASH_RANGE = 1 << 53


def _sources(arcs: SkewedRows) -> ScratchTable:
    """Return each ``source`` that can contribute to a score, with its count of two-hop ``walks``.

    Sources with no incoming edges and identical successors have the same dependencies, so they
    are deduplicated to one representative. ``twins`` is the number of sources it represents.
    """
    out_degrees = materialize(arcs.rows.groupBy(col("node").alias("next")).count())
    targets = arcs.rows.selectExpr("next AS node", "next AS entered").distinct()
    successors_hash = "struct(bit_xor(xxhash64(1, next)), bit_xor(xxhash64(2, next)))"
    return save(
        arcs.rows.join(out_degrees, "next", "left")
        .groupBy("node")
        .agg(expr("sum(count) AS walks"), expr(f"{successors_hash} AS successors"))
        .filter("walks > 0")
        .join(targets, "node", "left")
        .groupBy("entered", "successors")
        .agg(
            expr("min(node) AS source"),
            expr("count(1) twins"),
            expr("sum(walks) walks"),
        )
        .drop("entered", "successors"),
        walks=F.sum("walks"),
    )


def _sum_dependencies(
    arcs: SkewedRows, sources: ScratchTable, **metrics: Column
) -> DataFrame:
    """Sum ``metrics``, which are expressions on ``dependency``, over all sources per protein.

    The first batch is sized for the worst case, where every source reaches every node. Later
    batches are sized from the previous batch's pair count. Sources are assigned by hash, so
    batches have similar distributions.
    """
    sum_exprs = [F.sum(name).alias(name) for name in metrics]
    source_hash = _source_hash_fraction(-1)
    totals = None
    offset = 0.0
    fraction = max(PAIRS_PER_BLOCK / max(arcs.rows.count(), 1), 1) / max(
        sources.rows, 1
    )
    while offset < 1:
        batch = sources.frame.filter(
            (source_hash >= offset) & (source_hash < offset + fraction)
        )
        with temporary_tables() as temp_tables:
            dependencies, pair_count = _compute_dependencies(arcs, batch)
            scores = (
                dependencies.join(batch, "source")
                .withColumns(metrics)
                .select("node", *metrics)
            )
            if totals:
                scores = scores.union(totals.frame)
                temp_tables.append(totals)
            totals = save(scores.groupBy("node").agg(*sum_exprs))
            temp_tables.remove(totals)
        growth = min(PAIRS_PER_BLOCK / max(pair_count, 1), _MAX_BLOCK_GROWTH)
        offset = offset + fraction
        fraction = max(fraction * growth, 1 / max(sources.rows, 1))
    return totals.frame.withColumnRenamed("node", "protein_id")


def _source_hash_fraction(seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "source"), _HASH_RANGE) / _HASH_RANGE


def _compute_dependencies(
    arcs: SkewedRows, sources: DataFrame
) -> tuple[DataFrame, int]:
    """Compute the ``dependency`` of each ``source`` on each other ``node``.

    Also returns the number of pairs processed, counted as edges in the shortest-path DAGs.
    """
    paths = shortest_paths(arcs, sources)
    successors = paths.selectExpr(
        "source", "node AS next", "depth - 1 AS depth", "paths AS onward"
    )
    dag_edges = save(
        arcs.join(paths)
        .join(successors, ["source", "next", "depth"])
        .selectExpr(
            "source", "node", "next", "depth AS level", "paths / onward AS share"
        ),
        deepest=F.max("level"),
    )
    max_depth = dag_edges.totals["deepest"] or 1

    def accumulate_level(deeper_level: DataFrame, step: int) -> DataFrame:
        # The deeper level is already partitioned by the join keys, so a broadcast saves nothing.
        successor_dependencies = deeper_level.withColumnRenamed("node", "next").hint(
            "merge"
        )
        return (
            dag_edges.frame.filter(f"level = {max_depth + 1 - step}")
            .join(successor_dependencies, ["source", "next"], "left")
            .groupBy("source", "node")
            .agg(expr("sum(share * (1 + coalesce(dependency, 0))) AS dependency"))
        )

    empty_level = dag_edges.frame.selectExpr(
        "source", "node", "0D AS dependency"
    ).limit(0)
    return expand_frontier(empty_level, accumulate_level, max_depth), dag_edges.rows


def compute_betweenness(graph: Graph) -> DataFrame:
    """Return the ``protein_id``, ``entry_name`` and exact betweenness ``score`` of every node."""
    arcs = build_simple_arcs(graph.edges_between_nodes)
    return _join_scores_to_nodes(
        graph, _sum_dependencies(arcs, _sources(arcs), score=expr("twins * dependency"))
    )


def get_most_central_nodes(graph: Graph, count: int) -> DataFrame:
    """Return the top ``count`` nodes by betweenness, ranked in ``place`` with ties broken by id."""
    order = [F.round("score", _RANKING_DECIMALS).desc(), "protein_id"]
    return top_n_overall(compute_betweenness(graph), order, count)


def sampled_betweenness(graph: Graph, sources: int, seed: int = 0) -> DataFrame:
    """Estimate every node's betweenness ``score`` and ``standard_error`` from a sample of sources.

    A source's sampling probability is proportional to its outgoing two-hop walks, a cheap proxy
    for its contribution. The expected sample size is at most ``sources``, regardless of graph
    size. Inverse probability weighting makes the estimate unbiased (Horvitz and Thompson, 1952).
    Nodes that no sampled source depends on get 0 for both values, so the error is meaningful only
    for central nodes. The sample is deterministic for a given ``seed`` and graph.
    """
    if sources < 1:
        raise ValueError("the number of sources must be at least 1")
    arcs = build_simple_arcs(graph.edges_between_nodes)
    candidates = _sources(arcs)
    probability = least(
        col("walks") * (sources / (candidates.totals["walks"] or 1)), lit(1.0)
    )
    sample = save(
        candidates.frame.withColumn("chance", probability).filter(
            _source_hash_fraction(seed) < col("chance")
        )
    )
    estimate = expr("twins * dependency / chance")
    scores = _sum_dependencies(
        arcs, sample, score=estimate, variance=(1 - col("chance")) * estimate**2
    )
    with_errors = scores.selectExpr(
        "protein_id", "score", "sqrt(variance) AS standard_error"
    )
    return _join_scores_to_nodes(graph, with_errors)


def _join_scores_to_nodes(graph: Graph, scores: DataFrame) -> DataFrame:
    names = graph.nodes.select("protein_id", "entry_name")
    return names.join(scores, "protein_id", "left").fillna(0.0)
