"""Compute the graph state after applying loads, updates and deletions in chronological order.

Events are not replayed individually. A load overwrites a whole node and a deletion removes all its
edges, so the final state can be derived from simple aggregates: each protein's first and last
load, last deletion and last update, and each edge's last load.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from protkin.operators.graph import mutations
from protkin.operators.graph.model import Graph
from protkin.operators.ranking import compute_running_max
from protkin.scratch import materialize


def replay_history(graph: Graph, loads: DataFrame, edits: DataFrame) -> Graph:
    """Return the graph after applying all valid ``loads`` and all ``edits``.

    Loads apply in id order: each takes effect once it and all earlier loads have arrived. Edits
    apply at their own timestamp, after any loads with the same timestamp. An edit is a no-op if
    its node does not exist at that time. Reloading a deleted protein does not restore its earlier
    edges. Duplicate rows are ignored.
    """
    valid_loads = mutations.valid_loads(loads)
    effective_times = materialize(
        compute_running_max(valid_loads, "load_id", "received_at").toDF("load_id", "at")
    )
    edge_loads = valid_loads.selectExpr(
        "load_id",
        "protein1.protein_id AS src",
        "protein2.protein_id AS dst",
        "similarity",
    ).join(effective_times, "load_id")
    event_times = materialize(
        _get_load_and_delete_times(graph.nodes, edge_loads, edits)
    )

    deletions = event_times.filter("deleted_at IS NOT NULL").select(
        "protein_id", "deleted_at"
    )
    pruned_graph = mutations.delete_nodes(graph, deletions.select("protein_id"))
    active_edges = (
        edge_loads.join(deletions.toDF("src", "src_deleted"), "src", "left")
        .join(deletions.toDF("dst", "dst_deleted"), "dst", "left")
        .filter("nvl(at > greatest(src_deleted, dst_deleted), true)")
        .select(*mutations.EDGE_KEY_COLUMNS)
        .distinct()
    )
    new_edges = mutations.number_edges(
        mutations.filter_new_edges(active_edges, pruned_graph.edges), graph.edges
    )

    active_proteins = event_times.filter("nvl(last_loaded > deleted_at, true)")
    loaded_nodes = mutations.loaded_nodes(loads).join(
        active_proteins, "protein_id", "semi"
    )
    nodes = mutations.upsert_nodes(pruned_graph.nodes, loaded_nodes)
    post_load_edits = edits.join(event_times, "protein_id").filter(
        "nvl(edited_at >= last_loaded, true)"
    )
    nodes = mutations.update_nodes(nodes, post_load_edits)
    return Graph(nodes, pruned_graph.edges.unionByName(new_edges))


def _get_load_and_delete_times(
    nodes: DataFrame, edge_loads: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return ``last_loaded`` and ``deleted_at`` for each protein referenced by an event.

    ``deleted_at`` is the time of the last deletion, or null if no deletion matched an existing node.
    """
    load_events = edge_loads.selectExpr(
        "explode(array(src, dst)) AS protein_id", "'load' AS event", "at"
    )
    events = load_events.union(
        edits.selectExpr("protein_id", "'edit ' || kind", "edited_at")
    )
    return (
        events.groupBy("protein_id")
        .agg(
            expr("min(at) FILTER (WHERE event = 'load') AS first_loaded"),
            expr("max(at) FILTER (WHERE event = 'load') AS last_loaded"),
            expr("max(at) FILTER (WHERE event = 'edit delete') AS last_deletion"),
        )
        .join(nodes.selectExpr("protein_id", "true AS stored"), "protein_id", "left")
        .selectExpr(
            "protein_id",
            "last_loaded",
            "if(stored OR first_loaded <= last_deletion, last_deletion, NULL) AS deleted_at",
        )
    )
