"""Maintenance jobs for a stored graph.

Each job writes to an open commit, so several can be combined and applied atomically. Per-row merge
outcomes are stored in separate tables, which keeps jobs idempotent: a rerun leaves the nodes and
edges unchanged. When a table is read from and written to the same store, only changed rows are
written. Node version columns are always preserved, so batch and streaming jobs can be
interleaved.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, lit

from protkin.concurrency import run_concurrently
from protkin.jobs.graph_build import GraphOptions
from protkin.jobs.reports import Report, publish_report
from protkin.operators.graph import annotating, history, mutations
from protkin.operators.graph.model import Graph
from protkin.operators.proteins import compositions_of
from protkin.schemas import EDGE_COLUMNS, EDGES, NODE_COLUMNS, NODES
from protkin.scratch import materialize, observe_metrics, save
from protkin.sources import bulk_files
from protkin.sources.store import Commit

NODE_OUTCOMES = "node_outcomes"
EDGE_OUTCOMES = "edge_outcomes"
INVALID_LOADS = "invalid_loads"
BULK_FILES = "bulk_files"
ANNOTATED_NODES = "annotated_nodes"

_CREATED_COUNT_EXPR = "count_if(outcome = 'created')"


def _is_stored_table_with_columns(
    commit: Commit, name: str, df: DataFrame, columns: list[str]
) -> bool:
    """Return whether ``df`` is an unmodified read of table ``name`` and both have ``columns``."""
    return (
        commit.has(name)
        and df.columns == columns == commit.read(name).columns
        and df.sameSemantics(commit.read(name).select(*columns))
    )


def _upsert_nodes(existing: DataFrame, updates: DataFrame, commit: Commit) -> int:
    """Upsert ``updates`` into the existing nodes and return the total node count."""
    updates = mutations.with_version_columns(updates)
    if not _is_stored_table_with_columns(commit, NODES, existing, updates.columns):
        return commit.replace(NODES, mutations.upsert_nodes(existing, updates))["rows"]
    commit.upsert(NODES, updates, "protein_id")
    return commit.read(NODES).count()


def merge_nodes(
    existing: DataFrame, incoming: DataFrame, commit: Commit, bulk: bool = False
) -> Report:
    """Upsert the ``incoming`` nodes, skipping nodes already written by a later load.

    A ``bulk`` load, such as a full release, is read only once, so it is not materialized first.
    """
    if not bulk:
        incoming = materialize(incoming)
    merged = materialize(mutations.merged_nodes(existing, incoming, bulk))
    outcomes = merged.select("protein_id", "last_load_id", "outcome")
    outcome_metrics, node_count = run_concurrently(
        commit.spark,
        lambda: commit.replace(
            NODE_OUTCOMES, outcomes, created=expr(_CREATED_COUNT_EXPR)
        ),
        lambda: _upsert_nodes(existing, merged, commit),
    )
    return publish_report(
        commit,
        "merge_nodes",
        nodes=node_count,
        created=outcome_metrics["created"],
        overwritten=outcome_metrics["rows"] - outcome_metrics["created"],
    )


def merge_edges(existing: DataFrame, incoming: DataFrame, commit: Commit) -> Report:
    """Insert edges that do not exist yet. ``incoming`` must already be deduplicated."""
    outcome_metrics = commit.replace(
        EDGE_OUTCOMES,
        mutations.with_outcomes(
            incoming, existing, mutations.EDGE_KEY_COLUMNS, "matched"
        ),
        created=expr(_CREATED_COUNT_EXPR),
    )
    new_edges = commit.read(EDGE_OUTCOMES).filter("outcome = 'created'")
    if _is_stored_table_with_columns(commit, EDGES, existing, list(EDGE_COLUMNS)):
        commit.append(EDGES, mutations.number_edges(new_edges, existing))
        edge_count = commit.read(EDGES).count()
    else:
        copy_metrics = commit.replace(
            EDGES, existing, last_id=expr(mutations.MAX_EDGE_ID_EXPR)
        )
        commit.append(EDGES, mutations.number_edges(new_edges, copy_metrics["last_id"]))
        edge_count = copy_metrics["rows"] + outcome_metrics["created"]
    return publish_report(
        commit,
        "merge_edges",
        edges=edge_count,
        created=outcome_metrics["created"],
        matched=outcome_metrics["rows"] - outcome_metrics["created"],
    )


def set_invalid_loads_aside(loads: DataFrame, commit: Commit) -> Report:
    """Quarantine loads with a missing protein or score, recording the rejection reason."""
    metrics = commit.replace(INVALID_LOADS, mutations.invalid_loads(loads))
    return publish_report(
        commit, "set_invalid_loads_aside", invalid_loads=metrics["rows"]
    )


def merge_loads(graph: Graph, loads: DataFrame, commit: Commit) -> Report:
    """Merge a batch of protein pairs into the node and edge tables."""
    invalid_report, node_report, edge_report = run_concurrently(
        commit.spark,
        lambda: set_invalid_loads_aside(loads, commit),
        lambda: merge_nodes(graph.nodes, mutations.loaded_nodes(loads), commit),
        lambda: merge_edges(graph.edges, mutations.extract_valid_edges(loads), commit),
    )
    return {**invalid_report, "merge_nodes": node_report, "merge_edges": edge_report}


def load_release(
    graph: Graph, entries: DataFrame, commit: Commit, options: GraphOptions
) -> None:
    """Build the annotated graph for a new release and merge it into the stored graph."""
    release = options.graph_of(entries, compositions_of(entries))
    run_concurrently(
        commit.spark,
        lambda: merge_nodes(
            graph.nodes, release.nodes.select(*NODE_COLUMNS), commit, bulk=True
        ),
        lambda: merge_edges(graph.edges, release.edges, commit),
    )


def update_nodes(nodes: DataFrame, edits: DataFrame, commit: Commit) -> Report:
    """Apply the latest update for each node, unless a newer one has already been applied."""
    updated = save(mutations.updated_nodes(nodes, edits))
    node_count = _upsert_nodes(nodes, updated.frame, commit)
    return publish_report(
        commit, "update_nodes", nodes=node_count, updated=updated.rows
    )


def update_protein(
    nodes: DataFrame, protein_id: str, properties: Mapping[str, Any], commit: Commit
) -> Report:
    """Overwrite a protein's editable properties. An unknown id is a no-op."""
    updated = save(mutations.build_edited_node(nodes, protein_id, properties))
    node_count = _upsert_nodes(nodes, updated.frame, commit)
    return publish_report(
        commit, "update_protein", nodes=node_count, updated=updated.rows
    )


def delete_nodes(graph: Graph, edits: DataFrame, commit: Commit) -> Report:
    """Delete the nodes marked for deletion in ``edits``, along with their incident edges."""
    ids = mutations.get_deleted_ids(graph.nodes, edits)
    return publish_report(commit, "delete_nodes", **_delete_nodes(graph, ids, commit))


def delete_protein(graph: Graph, protein_id: str, commit: Commit) -> Report:
    """Delete a protein and its incident edges. An unknown id is a no-op."""
    ids = graph.nodes.select("protein_id").filter(col("protein_id") == protein_id)
    return publish_report(commit, "delete_protein", **_delete_nodes(graph, ids, commit))


def _delete_nodes(graph: Graph, ids: DataFrame, commit: Commit) -> Report:
    deleted_ids = save(ids)
    tables = dict(zip((NODES, EDGES), graph, strict=True))
    if all(
        _is_stored_table_with_columns(commit, name, df, df.columns)
        for name, df in tables.items()
    ):
        commit.delete(
            EDGES, mutations.get_incident_edge_ids(graph.edges, deleted_ids.frame)
        )
        commit.delete(NODES, deleted_ids.frame)
        row_counts = {name: commit.read(name).count() for name in tables}
    else:
        remaining = mutations.delete_nodes(graph, deleted_ids.frame)
        row_counts = commit.replace_all(
            {NODES: remaining.nodes, EDGES: remaining.edges}
        )
    return {"deleted": deleted_ids.rows, **row_counts}


def replay_history(
    graph: Graph, loads: DataFrame, edits: DataFrame, commit: Commit
) -> Report:
    """Replay loads, updates and deletions in chronological order and write the resulting graph."""
    final_graph = history.replay_history(graph, loads, edits)
    invalid_report, row_counts = run_concurrently(
        commit.spark,
        lambda: set_invalid_loads_aside(loads, commit),
        lambda: commit.replace_all(
            {NODES: final_graph.nodes, EDGES: final_graph.edges}
        ),
    )
    return publish_report(commit, "replay_history", **invalid_report, **row_counts)


def annotate_nodes(
    graph: Graph, thresholds: Sequence[float], n_neighbors: int, commit: Commit
) -> Report:
    """Publish each node's annotation from its stored edges, once per minimum donor similarity.

    The node and edge tables are not modified, regardless of the thresholds.
    """
    thresholds = sorted(set(map(float, thresholds)))
    predicates = {
        "pairs": "protein_id < donor_id",
        "labelled_links": "ec_number IS NOT NULL",
    }
    links = save(
        annotating.neighbor_links(graph.edges, graph.nodes),
        **{
            name: array(
                *(
                    count_if(expr(predicate) & (col("similarity") >= t))
                    for t in thresholds
                )
            )
            for name, predicate in predicates.items()
        },
    )
    annotation_dfs = (
        annotating.annotate_from_links(
            links.frame, graph.nodes, n_neighbors, threshold
        ).select(lit(threshold).alias("min_similarity"), "*")
        for threshold in thresholds
    )
    annotated_counts = (
        count_if(expr("donors > 0") & (col("min_similarity") == t)) for t in thresholds
    )
    write_metrics = commit.replace(
        ANNOTATED_NODES,
        reduce(DataFrame.union, annotation_dfs),
        annotated=array(*annotated_counts),
    )
    metrics = {name: links.totals[name] for name in predicates} | {
        "annotated": write_metrics["annotated"]
    }
    return publish_report(commit, "annotate_nodes", floors=thresholds, **metrics)


def compact_edges(edges: DataFrame, commit: Commit) -> Report:
    """Deduplicate parallel edges, keeping the most recently written one."""
    metrics = commit.replace(
        EDGES, mutations.compact_parallel_edges(edges), dropped=F.sum("dropped_edges")
    )
    return publish_report(
        commit, "compact_edges", edges=metrics["rows"], dropped=metrics["dropped"] or 0
    )


def export_graph(graph: Graph, commit: Commit) -> Report:
    """Export the graph as bulk load files, excluding dangling edges because loaders reject them."""
    nodes, node_observation = observe_metrics(graph.nodes)
    edges, edge_observation = observe_metrics(graph.edges_between_nodes)
    output_dir = commit.new_location(BULK_FILES)
    bulk_files.write_graph(Graph(nodes, edges), output_dir)
    metrics = {
        "nodes": node_observation.get["rows"],
        "edges": edge_observation.get["rows"],
    }
    return publish_report(commit, "export_graph", folder=output_dir, **metrics)
