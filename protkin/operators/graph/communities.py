"""Weighted label propagation for protein families and enzyme class scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from protkin.functions.labels import EC_CLASSES, ec_class
from protkin.operators.graph.components import assign_groups
from protkin.operators.graph.iteration import (
    build_message_arcs,
    iterate_until_converged,
)
from protkin.operators.graph.model import Graph
from protkin.operators.skew import SkewedRows
from protkin.scratch import materialize

# Both factors of a vote are scaled to integers, so sums are exact regardless of order.
_VOTE_SCALE = 100_000
# Initial steps in which neighbours may change labels at once. These do most of the work cheaply.
UNCONSTRAINED_STEPS = 6


def _build_weighted_arcs(graph: Graph) -> DataFrame:
    """Build bidirectional arcs weighted by each pair's maximum similarity, or 0 for self-loops."""
    edges = graph.edges_between_nodes.filter("similarity > 0 AND src != dst")
    return (
        build_message_arcs(edges.select("src", "dst", "similarity"), both_ways=True)
        .groupBy("sender", "receiver")
        .agg(expr("if(sender = receiver, 0, max(similarity)) AS weight"))
    )


def detect_communities(graph: Graph) -> DataFrame:
    """Return the ``community_id`` and ``community_size`` of every node.

    Each node repeatedly joins the community with the highest vote among its neighbours (label
    propagation: Raghavan, Albert and Kumara, 2007). A vote is the edge's similarity divided by the
    square root of the voter's degree, so weak edges and hubs do not merge communities. Iteration
    stops when no node would gain from moving. Communities are then split into connected
    components, each identified by its smallest id.
    """
    arcs = materialize(_build_weighted_arcs(graph))
    # Propagate on hashes, which sort faster than ids; the final split uses the original ids.
    hashed_arcs = arcs.selectExpr(
        "xxhash64(sender) sender", "xxhash64(receiver) receiver", "weight"
    )
    labels = _propagate_until_converged(SkewedRows(hashed_arcs, "sender")).select(
        "node", "label"
    )
    intra_community_edges = (
        arcs.selectExpr("sender AS src", "receiver AS dst")
        .filter("src < dst")
        .selectExpr("*", "xxhash64(src) AS src_hash", "xxhash64(dst) AS dst_hash")
        .join(labels.toDF("src_hash", "label"), "src_hash")
        .join(labels.toDF("dst_hash", "label"), ["dst_hash", "label"])
    )
    nodes = graph.nodes.selectExpr(
        "protein_id AS node", "protein_id AS smallest_id", "1 AS proteins"
    )
    return assign_groups(nodes, intra_community_edges).selectExpr(
        "node AS protein_id", "group_id AS community_id", "group_size AS community_size"
    )


def _propagate_until_converged(arcs: SkewedRows) -> DataFrame:
    """Propagate labels until every node has a label with the highest vote among its neighbours.

    After the unconstrained steps, a node changes label only for a strictly positive gain, and only
    if no neighbour has a larger gain. This guarantees termination: with each edge weighted by its
    similarity and both endpoints' vote weights (``voice``), every such step increases the total
    intra-community weight, which is a bounded integer.
    """

    def run_unconstrained_step(state: DataFrame, step: int) -> DataFrame:
        # Alternate moves to larger and smaller labels so neighbours do not just swap labels.
        sql_func = "greatest" if step % 2 else "least"
        return _propose_label_moves(
            arcs, state.withColumn("label", expr(f"{sql_func}(label, wanted)"))
        )

    def run_constrained_step(state: DataFrame, _step: int) -> DataFrame:
        proposals = state.selectExpr(
            "node AS sender", "gain", "label", "wanted", "voice"
        )
        self_filter = "FILTER (WHERE sender = receiver)"
        has_max_gain = "max(struct(gain, sender)).sender = node"
        updated_state = (
            arcs.join(proposals)
            .selectExpr("*", "receiver AS node")
            .groupBy("node")
            .agg(
                expr(
                    f"if({has_max_gain}, max(wanted) {self_filter}, max(label) {self_filter}) AS label"
                ),
                expr(f"max(voice) {self_filter} AS voice"),
            )
        )
        return _propose_label_moves(arcs, updated_state)

    vote_weight = f"ceil({_VOTE_SCALE} / sqrt(count - 1)) AS voice"
    arc_counts = arcs.rows.groupBy("sender").count()
    initial_state = arc_counts.selectExpr(
        "sender AS node", "sender AS label", "sender AS wanted", vote_weight
    )
    state = iterate_until_converged(
        initial_state,
        run_unconstrained_step,
        UNCONSTRAINED_STEPS,
        steps_per_pass=UNCONSTRAINED_STEPS,
    )
    if state.totals["changed"]:
        state = iterate_until_converged(
            state.frame, run_constrained_step, steps_per_pass=2
        )
    return state.frame


def _propose_label_moves(arcs: SkewedRows, state: DataFrame) -> DataFrame:
    """Compute each node's highest-voted label (``wanted``) and the ``gain`` from adopting it.

    The current ``label`` and vote weight (``voice``) are passed through.
    """
    vote_expr = f"ceil({_VOTE_SCALE} * least(weight, 1)) * voice"
    return (
        arcs.join(state.selectExpr("node AS sender", "label", "voice"))
        .groupBy("receiver", "label")
        .agg(
            expr(f"sum({vote_expr}) AS votes"),
            expr("max(if(sender = receiver, voice, NULL)) own"),
        )
        .groupBy(expr("receiver AS node"))
        .agg(
            expr("max_by(label, own) AS label"),
            expr("max(own) AS voice"),
            expr("max(struct(votes, own, label)).label AS wanted"),
            expr("max(votes) - max_by(votes, own) AS gain"),
        )
        .selectExpr("*", "gain > 0 AS changed")
    )


def propagate_class_scores(graph: Graph, steps: int) -> DataFrame:
    """Return each unlabelled node's positive ``score`` per ``ec_class`` after ``steps`` iterations.

    Nodes with a known class are clamped to a score of 1 for it. Each step sets every other node's
    scores to the similarity-weighted mean of its neighbours' previous scores.
    """
    classes = graph.nodes.select(
        col("protein_id").alias("receiver"), ec_class("ec_number").alias("seed_class")
    )
    # Seed nodes receive messages only from themselves, which keeps their scores fixed.
    active_arcs = (
        _build_weighted_arcs(graph)
        .join(classes, "receiver")
        .filter("(seed_class IS NOT NULL) = (sender = receiver)")
        .selectExpr("sender", "receiver", "if(sender = receiver, 1, weight) AS weight")
    )
    arcs = SkewedRows(materialize(active_arcs), "sender")
    mean_exprs = [
        expr(f"sum(weight * score_{c}) / sum(weight) AS score_{c}") for c in EC_CLASSES
    ]

    def average_scores(scores: DataFrame, _step: int) -> DataFrame:
        messages = arcs.join(scores.withColumnRenamed("receiver", "sender"))
        return messages.groupBy("receiver").agg(*mean_exprs, expr("true AS changed"))

    seed_exprs = (f"double(seed_class <=> {c}) AS score_{c}" for c in EC_CLASSES)
    final_scores = iterate_until_converged(
        classes.selectExpr("receiver", *seed_exprs), average_scores, steps
    ).frame
    stack_args = ", ".join(f"{c}, score_{c}" for c in EC_CLASSES)
    return (
        final_scores.join(classes.filter("seed_class IS NULL"), "receiver", "semi")
        .selectExpr(
            "receiver AS protein_id",
            f"stack({len(EC_CLASSES)}, {stack_args}) AS (ec_class, score)",
        )
        .filter("score > 0")
    )
