"""Connected components, strongly connected components (SCCs) and k-cores of the protein graph."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, posexplode

from protkin.operators.graph.contraction import find_connected_components
from protkin.operators.graph.iteration import (
    build_message_arcs,
    choose_steps_per_pass,
    iterate_until_converged,
)
from protkin.operators.graph.model import Graph
from protkin.operators.links import SimilarityLinks, build_similarity_links
from protkin.operators.neighbors import Neighbors
from protkin.operators.skew import SkewedRows, lookup_join
from protkin.scratch import materialize, save


def assign_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Group ``members`` by the connected component of their ``node``, which may be isolated.

    Each member represents a count of ``proteins`` whose minimum id is ``smallest_id``. Adds the
    group's minimum id as ``group_id`` and its total protein count as ``group_size``.
    """
    return _add_group_id_and_size(_with_components(members, edges))


def _add_group_id_and_size(members: DataFrame) -> DataFrame:
    assignments = materialize(members)
    groups = assignments.groupBy("component").agg(
        F.min("smallest_id").alias("group_id"), F.sum("proteins").alias("group_size")
    )
    return lookup_join(assignments, groups, "component").drop(
        "component", "smallest_id", "proteins"
    )


def _with_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    assignments = members.join(find_connected_components(edges), "node", "left")
    return assignments.withColumn("component", coalesce("component", "node"))


def assign_set_components(
    links: SimilarityLinks, thresholds: Sequence[float]
) -> DataFrame:
    """Assign each set a ``component`` per ``threshold``, using only links above that threshold.

    All sets with the same ``kind_id`` are connected if that kind links to any kind, even itself.
    """
    levels = posexplode(lit([float(t) for t in thresholds])).alias("level", "threshold")

    def build_node_key(id_col: str) -> str:
        return f"{id_col} || binary('@' || level)"

    max_similarities = links.pairs.groupBy(expr("group_id AS kind_id")).agg(
        F.max("similarity")
    )
    kind_edges = lookup_join(
        links.sets.select("kind_id", "set_id"), max_similarities, "kind_id"
    )
    edges = (
        links.pairs.filter("group_id < other")
        .select("group_id", "other", "similarity")
        .union(kind_edges)
        .select("*", levels)
        .filter("similarity > threshold")
        .selectExpr(
            f"{build_node_key('group_id')} AS src", f"{build_node_key('other')} AS dst"
        )
    )
    sets = links.sets.select("set_id", "proteins", levels).selectExpr(
        "*", f"{build_node_key('set_id')} node"
    )
    return _with_components(sets, edges).drop("level", "node")


def find_similarity_clusters(neighbors: Neighbors) -> DataFrame:
    """Assign each protein that has domains to its connected component in the similarity graph.

    Avoids generating the pairs within a shared composition or within a kind of sets.
    """
    compositions = neighbors.compositions
    min_ids = compositions.members.groupBy("set_id").agg(
        expr("min(protein_id) smallest_id")
    )
    clusters = _add_group_id_and_size(
        assign_set_components(build_similarity_links(neighbors), [0]).join(
            min_ids, "set_id"
        )
    ).selectExpr("set_id", "group_id AS cluster_id", "group_size AS cluster_size")
    members = compositions.members.select("set_id", "protein_id")
    return compositions.attach(members, clusters).drop("set_id")


def summarize_components(graph: Graph) -> DataFrame:
    """Return the size, label coverage and label consistency of each connected component."""
    edges = graph.edges_between_nodes
    nodes = graph.nodes.selectExpr("protein_id AS node", "ec_number")
    out_degrees = edges.groupBy(col("src").alias("node")).count()
    top_label_expr = (
        "min(if(ec_number IS NULL, NULL, struct(-holders AS rank, ec_number)))"
    )
    return (
        _with_components(nodes, edges)
        .join(out_degrees, "node", "left")
        .groupBy("component", "ec_number")
        .agg(
            F.min("node").alias("smallest_id"),
            count("*").alias("holders"),
            F.sum("count").alias("out_edges"),
        )
        .groupBy("component")
        .agg(
            expr("min(smallest_id) AS component_id"),
            expr("sum(holders) AS nodes"),
            expr("coalesce(sum(out_edges), 0) AS edges"),
            expr("sum(if(ec_number IS NULL, 0, holders)) AS labelled"),
            expr("count(ec_number) AS distinct_labels"),
            expr(f"{top_label_expr}.ec_number AS top_label"),
            expr(f"coalesce(-{top_label_expr}.rank, 0) AS top_label_nodes"),
        )
        .drop("component")
    )


def find_scc_members(edges: DataFrame) -> DataFrame:
    """Return ``protein_id`` and ``group_id`` for all multi-node SCC members and some singletons.

    Every multi-node SCC has a descending edge into its smallest id, so only targets of descending
    edges seed a label. Minimum labels are propagated backwards until convergence. Edges between
    different labels cannot be on a cycle and are dropped, then the process repeats in the opposite
    direction. A node that gets the same label in both directions belongs to that label's SCC and
    is excluded from later passes.
    """
    remaining_edges = edges.filter("src != dst").selectExpr(
        "dst AS src", "src AS dst", "string(NULL) AS last_label"
    )
    resolved = [edges.select("src", "dst").limit(0)]
    # Arcs are reversed on every pass, so the descending-edge condition alternates too.
    for is_descending in cycle(("sender < receiver", "sender > receiver")):
        arcs = save(
            build_message_arcs(remaining_edges, both_ways=False).distinct(),
            descending=expr(f"count_if({is_descending})"),
        )
        if not arcs.totals["descending"]:
            return reduce(DataFrame.union, resolved).toDF("protein_id", "group_id")
        roots = arcs.frame.filter(is_descending).selectExpr(
            "least(sender, receiver) AS node", "least(sender, receiver) AS label"
        )
        step = partial(_propagate_min_labels, SkewedRows(arcs.frame, "sender"))
        labels = iterate_until_converged(
            roots.distinct(), step, steps_per_pass=choose_steps_per_pass(arcs.frame)
        ).frame
        resolved.append(labels.filter("label = last_label").select("node", "label"))
        unresolved = labels.filter("label IS DISTINCT FROM last_label").select(
            "node", "label"
        )
        remaining_edges = (
            arcs.frame.join(unresolved.toDF("sender", "label"), "sender")
            .join(unresolved.toDF("receiver", "label"), ["receiver", "label"])
            .selectExpr("receiver AS src", "sender AS dst", "label AS last_label")
        )


def _propagate_min_labels(arcs: SkewedRows, labels: DataFrame, _step: int) -> DataFrame:
    """Assign each node its minimum incoming label, ignoring labels greater than its own id."""
    previous_label = "min(label) FILTER (WHERE sender = receiver)"
    return (
        arcs.join(labels.selectExpr("node AS sender", "label"))
        .filter("label <= receiver")
        .groupBy(expr("receiver AS node"), "last_label")
        .agg(
            expr("min(label) AS label"),
            expr(f"min(label) IS DISTINCT FROM {previous_label} AS changed"),
        )
    )


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the members of strongly connected components with at least two proteins."""
    members = find_scc_members(edges)
    sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(members, sizes.filter("group_size > 1"), "group_id").select(
        "protein_id", "group_id", "group_size"
    )


def dense_cores(edges: DataFrame, min_degree: int) -> DataFrame:
    """Find the k-core: the largest subgraph whose nodes all have at least ``min_degree`` neighbours.

    Iteratively removes proteins with too few neighbours. Returns each remaining protein's
    ``core_degree`` and, as ``cluster_id``, the smallest id in its connected component of the core.
    """
    distinct_arcs = build_message_arcs(
        edges.select("src", "dst"), both_ways=True
    ).distinct()
    arcs = SkewedRows(materialize(distinct_arcs), "sender")

    def compute_degrees(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy(expr("receiver AS node"))
            .agg(
                expr("count(1) - 1 AS core_degree"),
                expr("any(sender = receiver) AS remains"),
            )
            .filter("remains")
            .selectExpr(
                "node", "core_degree", f"core_degree < {min_degree:d} AS changed"
            )
        )

    def prune_nodes(degrees: DataFrame, _step: int) -> DataFrame:
        return compute_degrees(
            arcs.join(degrees.filter("NOT changed").selectExpr("node AS sender"))
        )

    core = iterate_until_converged(compute_degrees(arcs.rows), prune_nodes).frame
    core_edges = Graph(core.selectExpr("node AS protein_id"), edges).edges_between_nodes
    members = core.selectExpr(
        "node", "core_degree", "node AS smallest_id", "1 AS proteins"
    )
    return assign_groups(members, core_edges).selectExpr(
        "node AS protein_id", "core_degree", "group_id AS cluster_id"
    )
