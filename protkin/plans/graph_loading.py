"""Queries that build the graph and maintain the stored node and edge tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from protkin.concurrency import run_concurrently
from protkin.jobs import graph_build, graph_upkeep
from protkin.jobs.graph_build import GraphOptions
from protkin.operators.graph import mutations
from protkin.operators.graph.building import denormalize_edges
from protkin.operators.graph.model import Graph, with_degrees
from protkin.operators.minhash import DEFAULT_BANDS, BandingConfig
from protkin.operators.neighbors import (
    MIN_DONOR_SIMILARITY,
    NEIGHBOR_THRESHOLD,
    STRONG_THRESHOLD,
)
from protkin.operators.similarity import Threshold
from protkin.plans.binding import (
    get_output_store,
    read_entries,
    read_graph,
    read_versioned_graph,
    read_versioned_nodes,
)
from protkin.schemas import EDGES, NODE_COLUMNS, NODES
from protkin.sources import bulk_files, delimited
from protkin.sources.store import Snapshot
from protkin.sources.tables import DataDir, read_table

EXAMPLE_UPDATE = {
    "protein_names": "Tavorin kinase 2",
    "gene_names": None,
    "seq_length": "8",
    "aa_sequence": "MWCHKMYA",
    "ec_number": "2.7.91.12",
    "domains": ["IPR100102", "IPR100101"],
    "num_domains": 2,
}


def annotated_graph_build(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    threshold: float = NEIGHBOR_THRESHOLD,
    min_donor_similarity: float = MIN_DONOR_SIMILARITY,
    output: str | None = None,
) -> DataFrame:
    """Publish the export's annotated similarity graph and return its edges with both endpoints."""
    store = get_output_store(spark, output)
    options = GraphOptions(
        Threshold(threshold), min_donor_similarity=min_donor_similarity
    )
    graph_build.build_graph(read_entries(spark, data_dir), store, options)
    snapshot = store.snapshot()
    return denormalize_edges(snapshot.read(NODES), snapshot.read(EDGES))


def lsh_graph_build(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    threshold: float = NEIGHBOR_THRESHOLD,
    bands: int = DEFAULT_BANDS,
    min_donor_similarity: float = MIN_DONOR_SIMILARITY,
    output: str | None = None,
) -> DataFrame:
    """Publish an annotated graph built with MinHash LSH and return its nodes with their labels."""
    store = get_output_store(spark, output)
    options = GraphOptions(
        Threshold(threshold), BandingConfig(bands), min_donor_similarity
    )
    graph_build.build_graph(read_entries(spark, data_dir), store, options)
    return store.read(NODES).select(
        "protein_id", "own_ec_number", "ec_number", "origin", "degree"
    )


def tsv_files_to_graph(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    threshold: float = STRONG_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Publish a high-similarity graph built from the raw TSV files and return its nodes."""
    store = get_output_store(spark, output)
    records = delimited.parse_bodies(
        read_table(spark, data_dir, "export_files"), delimited.TSV
    )
    graph_build.build_graph_from_records(
        records, store, GraphOptions(Threshold(threshold))
    )
    return store.read(NODES).select(
        "protein_id", "domains", "num_domains", "own_ec_number", "ec_number", "degree"
    )


def flat_files_to_graph(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    threshold: float = NEIGHBOR_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Publish a graph from the association and enzyme files and return its annotated nodes."""
    store = get_output_store(spark, output)
    hits = read_table(spark, data_dir, "domain_hits")
    records = read_table(spark, data_dir, "enzyme_records")
    graph_build.build_graph_from_flat_files(hits, records, store, Threshold(threshold))
    return store.read(graph_build.DOMAIN_NODES).select(
        "protein_id", "num_domains", "degree", "ec_numbers", "origin"
    )


def _nodes_with_outcomes(snapshot: Snapshot) -> DataFrame:
    outcomes = snapshot.read(graph_upkeep.NODE_OUTCOMES)
    nodes = snapshot.read(NODES).select(*NODE_COLUMNS)
    return nodes.join(outcomes, "protein_id", "left").fillna("kept", ["outcome"])


def _nodes_with_edge_counts(snapshot: Snapshot) -> DataFrame:
    nodes_with_degrees = with_degrees(snapshot.read(NODES), snapshot.read(EDGES))
    return nodes_with_degrees.select(*NODE_COLUMNS, "out_edges", "in_edges")


def graph_reload(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    threshold: float = NEIGHBOR_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Merge a new release into the stored graph and return each node's merge outcome."""
    graph = read_versioned_graph(spark, data_dir)
    entries = read_entries(spark, data_dir)
    with get_output_store(spark, output).commit() as commit:
        graph_upkeep.load_release(
            graph, entries, commit, GraphOptions(Threshold(threshold))
        )
    return with_degrees(_nodes_with_outcomes(commit), commit.read(EDGES)).select(
        "protein_id", "ec_number", "num_domains", "outcome", "out_edges", "in_edges"
    )


def graph_merge_nodes(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Upsert the proteins from a batch of protein pairs into the stored nodes."""
    nodes = read_versioned_nodes(spark, data_dir)
    loads = read_table(spark, data_dir, "pair_loads")
    with get_output_store(spark, output).commit() as commit:
        run_concurrently(
            spark,
            lambda: graph_upkeep.set_invalid_loads_aside(loads, commit),
            lambda: graph_upkeep.merge_nodes(
                nodes, mutations.loaded_nodes(loads), commit
            ),
        )
    return _nodes_with_outcomes(commit).selectExpr(
        "* EXCEPT (last_load_id)", "last_load_id"
    )


def graph_merge_edges(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Merge a batch of protein pairs into the stored edges without inserting duplicates."""
    edges = read_table(spark, data_dir, EDGES)
    loads = read_table(spark, data_dir, "pair_loads")
    with get_output_store(spark, output).commit() as commit:
        run_concurrently(
            spark,
            lambda: graph_upkeep.set_invalid_loads_aside(loads, commit),
            lambda: graph_upkeep.merge_edges(
                edges, mutations.extract_valid_edges(loads), commit
            ),
        )
    merged = commit.read(EDGES).select(*mutations.EDGE_KEY_COLUMNS).distinct()
    outcomes = commit.read(graph_upkeep.EDGE_OUTCOMES)
    return merged.join(outcomes, mutations.EDGE_KEY_COLUMNS, "left").fillna(
        "kept", ["outcome"]
    )


def graph_update_nodes(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Apply the requested property updates to the stored proteins."""
    nodes = read_versioned_nodes(spark, data_dir)
    edits = read_table(spark, data_dir, "node_edits")
    with get_output_store(spark, output).commit() as commit:
        graph_upkeep.update_nodes(nodes, edits, commit)
    return commit.read(NODES).select(*NODE_COLUMNS, "last_edit_id")


def graph_delete_nodes(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Delete the requested nodes and their edges; count kept and lost edges per remaining node."""
    graph = read_versioned_graph(spark, data_dir)
    with get_output_store(spark, output).commit() as commit:
        graph_upkeep.delete_nodes(
            graph, read_table(spark, data_dir, "node_edits"), commit
        )
    old_degrees = with_degrees(commit.read(NODES), graph.edges).selectExpr(
        "protein_id", "edges AS had"
    )
    return with_degrees(old_degrees, commit.read(EDGES)).selectExpr(
        "protein_id", "out_edges", "in_edges", "had - edges AS lost_edges"
    )


def graph_edit_by_id(
    spark: SparkSession,
    data_dir: DataDir,
    values: Mapping[str, Any] = EXAMPLE_UPDATE,
    *,
    update: str = "Z0TAV0A0A2",
    delete: str = "Z0TAV0A0A1",
    output: str | None = None,
) -> DataFrame:
    """Update one stored protein by ID, delete another, and return the remaining nodes."""
    store = get_output_store(spark, output)
    graph = read_versioned_graph(spark, data_dir)
    with store.commit() as commit:
        graph_upkeep.update_protein(graph.nodes, update, values, commit)
    updated_graph = Graph(read_versioned_nodes(spark, store.root), graph.edges)
    with store.commit() as commit:
        graph_upkeep.delete_protein(updated_graph, delete, commit)
    return _nodes_with_edge_counts(commit)


def graph_history_replay(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Replay loads, updates and deletes in chronological order and return the resulting nodes."""
    loads, edits = (
        read_table(spark, data_dir, name) for name in ("pair_loads", "node_edits")
    )
    with get_output_store(spark, output).commit() as commit:
        graph_upkeep.replay_history(
            read_versioned_graph(spark, data_dir), loads, edits, commit
        )
    return _nodes_with_edge_counts(commit)


def parallel_edge_compaction(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Deduplicate parallel edges from repeated loads, keeping the last written edge per pair."""
    with get_output_store(spark, output).commit() as commit:
        graph_upkeep.compact_edges(read_table(spark, data_dir, EDGES), commit)
    return commit.read(EDGES)


def graph_bulk_export(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Export the stored graph for a graph database's bulk loader and return the nodes read back."""
    with get_output_store(spark, output).commit() as commit:
        graph_upkeep.export_graph(read_graph(spark, data_dir), commit)
    exported_graph = bulk_files.read_graph(
        spark, commit.location(graph_upkeep.BULK_FILES)
    )
    return with_degrees(*exported_graph).drop("edges")
