"""Path traversal over similarity edges.

A *trail* follows edges from ``src`` to ``dst`` and uses no edge twice; proteins may repeat. The
number of trails can grow exponentially with their length. Use :func:`shortest_paths` and
:func:`~protkin.operators.graph.components.find_strongly_connected_components` to check
reachability and cycle membership without enumerating trails.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from protkin.operators.graph.components import find_scc_members
from protkin.operators.graph.iteration import choose_steps_per_pass, expand_frontier
from protkin.operators.skew import SkewedRows
from protkin.scratch import materialize


def _extend_trails(
    initial_trails: DataFrame,
    edges: DataFrame,
    max_steps: int | None = None,
    condition: str = "true",
) -> DataFrame:
    """Return all extensions of ``initial_trails`` along edges that satisfy ``condition``."""
    adjacency = SkewedRows(edges.selectExpr("src AS tip", "edge_id", "dst"), "tip")

    def extend(frontier: DataFrame, _step: int) -> DataFrame:
        return (
            adjacency.join(frontier)
            .filter(f"NOT array_contains(edge_ids, edge_id) AND {condition}")
            .selectExpr(
                "dst AS tip",
                "edge_ids || array(edge_id) AS edge_ids",
                "proteins || array(dst) AS proteins",
            )
        )

    return expand_frontier(
        initial_trails, extend, max_steps, choose_steps_per_pass(edges)
    )


def find_trails(
    edges: DataFrame,
    start_nodes: DataFrame,
    min_length: int = 1,
    max_length: int | None = None,
) -> DataFrame:
    """Return all trails from each distinct ``protein_id`` in ``start_nodes``.

    Each row lists the trail's ``edge_ids`` and ``proteins``.
    """
    initial_trails = start_nodes.selectExpr(
        "protein_id AS tip",
        "CAST(array() AS array<bigint>) AS edge_ids",
        "array(protein_id) AS proteins",
    )
    trails = _extend_trails(initial_trails, edges, max_length)
    return trails.filter(col("depth") >= min_length).selectExpr(
        "proteins[0] AS protein_id", "edge_ids", "proteins"
    )


def find_closed_trails(edges: DataFrame) -> DataFrame:
    """Return all closed trails of two or more edges, once per starting edge.

    A closed trail stays within one strongly connected component, so only edges inside components
    are traversed and an acyclic graph needs no traversal. Each closed trail is found once, from
    its smallest edge id, and then rotated.
    """
    components = find_scc_members(edges)
    cyclic_edges = materialize(
        edges.join(components.toDF("src", "src_group"), "src", "left")
        .join(components.toDF("dst", "dst_group"), "dst", "left")
        .filter("src_group = dst_group OR src = dst")
        .select("edge_id", "src", "dst")
    )
    initial_trails = cyclic_edges.selectExpr(
        "dst AS tip", "array(edge_id) AS edge_ids", "array(src, dst) AS proteins"
    )
    return (
        _extend_trails(initial_trails, cyclic_edges, condition="edge_id > edge_ids[0]")
        .filter("tip = proteins[0]")
        .selectExpr(
            "edge_ids", "proteins", "explode(sequence(1, size(edge_ids))) AS first"
        )
        .selectExpr(
            "element_at(proteins, first) AS protein_id",
            "slice(edge_ids || edge_ids, first, size(edge_ids)) AS edge_ids",
            "slice(proteins, first, size(proteins)) || slice(proteins, 2, first - 1) AS proteins",
        )
    )


def build_simple_arcs(edges: DataFrame) -> SkewedRows:
    """Materialize the distinct arcs from ``node`` to ``next``, excluding self-loops."""
    arcs = (
        edges.filter("src != dst").selectExpr("src AS node", "dst AS next").distinct()
    )
    return SkewedRows(materialize(arcs), "node")


def shortest_paths(arcs: SkewedRows, sources: DataFrame) -> DataFrame:
    """Run breadth-first search over :func:`build_simple_arcs` from each distinct ``source`` at once.

    Returns one row per source and reachable ``node`` (excluding the source itself), with the
    minimum hop count as ``depth`` and the number of shortest paths as ``paths``.
    """

    def extend(frontier: DataFrame, _step: int) -> DataFrame:
        return (
            arcs.join(frontier)
            .filter("next != source")
            .groupBy("source", expr("next AS node"))
            .agg(expr("sum(paths) AS paths"))
        )

    def keep_first_visits(frontier: DataFrame, visited: DataFrame | None) -> DataFrame:
        shortest = frontier.groupBy("source", "node").agg(
            expr("min_by(paths, depth) AS paths"), expr("min(depth) AS depth")
        )
        return (
            shortest
            if visited is None
            else shortest.join(visited, ["source", "node"], "anti")
        )

    initial_frontier = sources.selectExpr("source", "source AS node", "1D AS paths")
    return expand_frontier(
        initial_frontier,
        extend,
        steps_per_pass=choose_steps_per_pass(arcs.rows),
        prune=keep_first_visits,
    )


def find_reachable_nodes(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the other proteins reachable from each distinct ``protein_id`` in ``start_nodes``.

    ``hops`` is the length of the shortest path.
    """
    paths = shortest_paths(
        build_simple_arcs(edges), start_nodes.selectExpr("protein_id AS source")
    )
    return paths.selectExpr(
        "source AS protein_id", "node AS reached_id", "depth AS hops"
    )
