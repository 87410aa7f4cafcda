"""Streaming jobs that update a stored graph, committing each batch's nodes and edges atomically.

Each node tracks the last load and edit applied to it, so a late-arriving change cannot overwrite
a newer one. A batch writes only the rows that it changes.
"""

from pyspark.sql import DataFrame

from protkin.concurrency import run_concurrently
from protkin.jobs.graph_upkeep import INVALID_LOADS
from protkin.operators.graph import mutations
from protkin.operators.graph.model import Graph
from protkin.schemas import EDGE_COLUMNS, EDGES, NODES
from protkin.scratch import materialize
from protkin.sources.store import Commit, TableStore
from protkin.streaming.runner import StreamJob


def initialize_graph_store(graph: Graph, store: TableStore) -> None:
    """Prepare the stored graph for streaming, seeding any missing tables from ``graph``."""
    snapshot, tables = store.snapshot(), {}
    nodes = snapshot.read(NODES) if snapshot.has(NODES) else graph.nodes
    if (
        not snapshot.has(NODES)
        or nodes.columns != mutations.with_version_columns(nodes).columns
    ):
        tables[NODES] = mutations.with_version_columns(nodes)
    if not snapshot.has(EDGES) or snapshot.read(EDGES).columns != list(EDGE_COLUMNS):
        edges = snapshot.read(EDGES) if snapshot.has(EDGES) else graph.edges
        tables[EDGES] = edges.select(*EDGE_COLUMNS)
    if tables:
        with store.commit() as commit:
            commit.replace_all(tables)


def merge_loads(loads: DataFrame, store: TableStore) -> StreamJob:
    """Build a job that merges incoming protein pairs into the stored graph.

    The store must be prepared with :func:`initialize_graph_store`.
    """

    def merge_batch(batch_df: DataFrame, commit: Commit) -> None:
        run_concurrently(
            store.spark,
            lambda: commit.upsert(
                INVALID_LOADS, mutations.invalid_loads(batch_df), "load_id"
            ),
            lambda: _merge_nodes(materialize(mutations.loaded_nodes(batch_df)), commit),
            lambda: _merge_edges(
                materialize(mutations.extract_valid_edges(batch_df)), commit
            ),
        )

    return StreamJob("merge_loads", loads, store, merge_batch)


def _merge_nodes(incoming: DataFrame, commit: Commit) -> None:
    merged = mutations.merged_nodes(commit.read(NODES), incoming)
    commit.upsert(NODES, merged.drop("outcome"), "protein_id")


def _merge_edges(incoming: DataFrame, commit: Commit) -> None:
    existing = commit.read(EDGES)
    commit.append(
        EDGES,
        mutations.number_edges(
            mutations.filter_new_edges(incoming, existing), existing
        ),
    )


def apply_edits(edits: DataFrame, store: TableStore) -> StreamJob:
    """Build a job that applies incoming updates and deletes to the stored graph.

    The store must be prepared with :func:`initialize_graph_store`. Updates never insert nodes,
    so a deleted node stays deleted without needing a tombstone.
    """

    def apply_batch(batch_df: DataFrame, commit: Commit) -> None:
        nodes = commit.read(NODES)
        edges = commit.read(EDGES)
        matched_nodes = nodes.join(mutations.compact_edits(batch_df), "protein_id")
        changes = materialize(
            matched_nodes.filter(f"deleted OR {mutations.IS_CURRENT_UPDATE}")
        )
        deleted_edge_ids = mutations.get_incident_edge_ids(
            edges, changes.filter("deleted")
        )
        run_concurrently(
            store.spark,
            lambda: commit.upsert(
                NODES, mutations.apply_updates(changes), "protein_id", "deleted"
            ),
            lambda: commit.delete(EDGES, deleted_edge_ids),
        )

    return StreamJob("apply_edits", edits, store, apply_batch)
