"""Core jobs that find similar protein pairs, annotate proteins and publish the graph."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from protkin.concurrency import run_concurrently
from protkin.jobs.ingest import REJECTED_RECORDS
from protkin.jobs.reports import Report, publish_report
from protkin.operators.annotation import assign_final_labels
from protkin.operators.compositions import Compositions, group_by_composition
from protkin.operators.graph.building import (
    build_annotated_graph,
    build_plurality_graph,
)
from protkin.operators.graph.model import Graph
from protkin.operators.graph.mutations import number_edges
from protkin.operators.minhash import BandingConfig
from protkin.operators.neighbors import NEIGHBOR_THRESHOLD, all_pairs, find_neighbors
from protkin.operators.proteins import (
    entries_to_proteins,
    compositions_of,
    domain_sets_from_hits,
)
from protkin.operators.similarity import Threshold
from protkin.schemas import EDGES, NODES
from protkin.scratch import materialize
from protkin.sources import delimited
from protkin.sources.flat_files import get_curated_ec_numbers
from protkin.sources.store import Commit, TableStore

SIMILAR_PAIRS = "similar_pairs"
ANNOTATED_PROTEINS = "annotated_proteins"
DOMAIN_NODES = "domain_nodes"


@dataclass(frozen=True)
class GraphOptions:
    """Configuration for building a similarity graph.

    Attributes:
        threshold: similarity required for two proteins to be neighbours.
        banding: MinHash banding for approximate search; by default the search is exact.
        min_donor_similarity: neighbours below this keep their edges but do not propagate labels.
    """

    threshold: Threshold = Threshold(NEIGHBOR_THRESHOLD)
    banding: BandingConfig | None = None
    min_donor_similarity: float = 0.0

    def graph_of(self, entries: DataFrame, compositions: Compositions) -> Graph:
        """Build the annotated graph for an export, given its proteins grouped by composition."""
        neighbors = find_neighbors(compositions, self.threshold, self.banding)
        return build_annotated_graph(
            entries_to_proteins(entries), neighbors, self.min_donor_similarity
        )


def build_graph(entries: DataFrame, store: TableStore, options: GraphOptions) -> Report:
    """Build an export's annotated similarity graph and publish its nodes and edges atomically."""
    compositions = compositions_of(entries)
    with store.commit() as commit:
        metrics = _write_graph(
            options.graph_of(entries, compositions), compositions, commit
        )
        return publish_report(commit, "build_graph", **metrics)


def build_graph_from_records(
    records: DataFrame, store: TableStore, options: GraphOptions
) -> Report:
    """Like :func:`build_graph`, but take raw file records and quarantine malformed ones."""
    entries = materialize(delimited.latest_entries(records))
    compositions = compositions_of(entries)
    with store.commit() as commit:
        graph_metrics, rejected_metrics = run_concurrently(
            store.spark,
            lambda: _write_graph(
                options.graph_of(entries, compositions), compositions, commit
            ),
            lambda: commit.replace(
                REJECTED_RECORDS, delimited.get_rejected_records(records)
            ),
        )
        return publish_report(
            commit,
            "build_graph",
            rejected_records=rejected_metrics["rows"],
            **graph_metrics
        )


def _write_graph(
    graph: Graph, compositions: Compositions, commit: Commit, node_table: str = NODES
) -> Report:
    propagated_count = expr("count_if(origin = 'propagated')")
    node_metrics, edge_metrics = run_concurrently(
        commit.spark,
        lambda: commit.replace(node_table, graph.nodes, annotated=propagated_count),
        lambda: commit.replace(EDGES, number_edges(graph.edges)),
    )
    compared_count = compositions.proteins - compositions.without_domains
    return {
        "proteins": compositions.proteins,
        "dropped_without_domains": compositions.without_domains,
        "dropped_without_neighbors": compared_count - node_metrics["rows"],
        "nodes": node_metrics["rows"],
        "pairs": edge_metrics["rows"],
        "annotations": node_metrics["annotated"],
    }


def list_similar_pairs(
    entries: DataFrame, store: TableStore, threshold: Threshold
) -> Report:
    """Publish every protein pair that meets the threshold, using an exact search."""
    pairs = all_pairs(find_neighbors(compositions_of(entries), threshold))
    with store.commit() as commit:
        metrics = commit.replace(SIMILAR_PAIRS, pairs)
        return publish_report(commit, "list_similar_pairs", pairs=metrics["rows"])


def publish_annotations(
    entries: DataFrame, store: TableStore, threshold: Threshold
) -> Report:
    """Publish every protein with its final label and the label's provenance."""
    compositions = compositions_of(entries)
    labels = assign_final_labels(
        find_neighbors(compositions, threshold), compositions.members
    )
    with store.commit() as commit:
        metrics = commit.replace(
            ANNOTATED_PROTEINS,
            labels.drop("set_id", "domains", "ec_number"),
            annotations=count("donor_id"),
        )
        return publish_report(
            commit, "publish_annotations", proteins=metrics.pop("rows"), **metrics
        )


def build_graph_from_flat_files(
    domain_hits: DataFrame,
    enzyme_records: DataFrame,
    store: TableStore,
    threshold: Threshold,
) -> Report:
    """Publish a graph built from domain hits, annotated from enzyme records by plurality vote.

    These sources have no names or sequences, so nodes go to a separate table with its own schema.
    """
    compositions = group_by_composition(
        domain_sets_from_hits(domain_hits)
        .selectExpr("accession AS protein_id", "domains")
        .join(get_curated_ec_numbers(enzyme_records), "protein_id", "left")
    )
    graph = build_plurality_graph(find_neighbors(compositions, threshold))
    with store.commit() as commit:
        metrics = _write_graph(graph, compositions, commit, DOMAIN_NODES)
        return publish_report(commit, "build_graph_from_flat_files", **metrics)
