"""Queries that annotate proteins with EC numbers from their neighbours."""

from pyspark.sql import DataFrame, SparkSession

from protkin.jobs import graph_build, graph_upkeep
from protkin.operators import annotation, changes
from protkin.operators.compositions import group_by_composition
from protkin.operators.minhash import BandingConfig
from protkin.operators.neighbors import (
    MIN_DONOR_SIMILARITY,
    NEIGHBOR_THRESHOLD,
    STRONG_THRESHOLD,
    find_neighbors,
)
from protkin.operators.proteins import entries_to_proteins
from protkin.operators.similarity import Threshold
from protkin.plans.binding import (
    find_approximate_neighbors,
    find_exact_neighbors,
    find_neighbors_with_feed,
    get_output_store,
    read_entries,
    read_graph,
    get_requested_proteins,
)
from protkin.sources.tables import DataDir


def pairs_with_label(
    spark: SparkSession, data_dir: DataDir, *, threshold: float = NEIGHBOR_THRESHOLD
) -> DataFrame:
    """Return similar pairs in which at least one protein has an EC number."""
    return annotation.pairs_with_label(
        find_exact_neighbors(read_entries(spark, data_dir), threshold)
    )


def annotate_nearest(
    spark: SparkSession, data_dir: DataDir, *, threshold: float = NEIGHBOR_THRESHOLD
) -> DataFrame:
    """List each protein's labelled neighbours, nearest first, with the nearest one's EC number."""
    neighbors = find_exact_neighbors(read_entries(spark, data_dir), threshold)
    return annotation.labelled_neighbor_lists(neighbors)


def annotated_protein_table(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    threshold: float = NEIGHBOR_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Publish and return all proteins with their final EC number and its origin."""
    store = get_output_store(spark, output)
    graph_build.publish_annotations(
        read_entries(spark, data_dir), store, Threshold(threshold)
    )
    return store.read(graph_build.ANNOTATED_PROTEINS)


def annotate_stored_graph(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    min_similarity: float | None = None,
    n_neighbors: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Annotate stored nodes from stored edges at the given donor threshold, or at both defaults."""
    thresholds = (
        [MIN_DONOR_SIMILARITY, STRONG_THRESHOLD]
        if min_similarity is None
        else [min_similarity]
    )
    with get_output_store(spark, output).commit() as commit:
        graph_upkeep.annotate_nodes(
            read_graph(spark, data_dir), thresholds, n_neighbors, commit
        )
    return commit.read(graph_upkeep.ANNOTATED_NODES)


def annotation_spot_check(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    protein: str | None = None,
    threshold: float = NEIGHBOR_THRESHOLD,
) -> DataFrame:
    """Return pairs involving the requested proteins, with labels before and after annotation."""
    requested = get_requested_proteins(spark, data_dir, protein).selectExpr(
        "*", "true AS requested"
    )
    proteins = (
        entries_to_proteins(read_entries(spark, data_dir))
        .join(requested, "protein_id", "left")
        .selectExpr(
            "protein_id", "ec_number", "domains", "requested IS NOT NULL AS requested"
        )
    )
    neighbors = find_neighbors(group_by_composition(proteins), Threshold(threshold))
    return annotation.spot_check(neighbors, "requested")


def annotate_majority_vote(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    voters: int = 5,
    threshold: float = NEIGHBOR_THRESHOLD,
) -> DataFrame:
    """Assign each unlabelled protein the most frequent label of its nearest labelled neighbours."""
    neighbors = find_exact_neighbors(read_entries(spark, data_dir), threshold)
    return annotation.majority_vote(neighbors, voters)


def annotate_consensus(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    voters: int = 5,
    min_agreement: float = 0.8,
    threshold: float = NEIGHBOR_THRESHOLD,
) -> DataFrame:
    """Assign each unlabelled protein the longest EC prefix on which enough neighbours agree."""
    neighbors = find_exact_neighbors(read_entries(spark, data_dir), threshold)
    return annotation.consensus_ec_prefixes(neighbors, voters, min_agreement)


def annotate_weighted_scores(
    spark: SparkSession, data_dir: DataDir, *, threshold: float = NEIGHBOR_THRESHOLD
) -> DataFrame:
    """Score each unlabelled protein's candidate EC numbers by similarity-weighted voting."""
    return annotation.weighted_scores(
        find_exact_neighbors(read_entries(spark, data_dir), threshold)
    )


def label_propagation(
    spark: SparkSession, data_dir: DataDir, *, threshold: float = NEIGHBOR_THRESHOLD
) -> DataFrame:
    """Return each protein's label after running label propagation to convergence."""
    return annotation.propagate_labels(
        find_exact_neighbors(read_entries(spark, data_dir), threshold)
    )


def approx_nearest_annotation(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    threshold: float = NEIGHBOR_THRESHOLD,
    bands: int | None = None,
) -> DataFrame:
    """Annotate unlabelled proteins from their approximate nearest donor, using MinHash LSH.

    The default band count targets 95% recall for donors just above the threshold.
    """
    bands = bands or BandingConfig.for_threshold(threshold).bands
    neighbors = find_approximate_neighbors(
        read_entries(spark, data_dir), threshold, bands
    )
    return annotation.new_annotations(neighbors)


def annotation_changes(
    spark: SparkSession, data_dir: DataDir, *, threshold: float = NEIGHBOR_THRESHOLD
) -> DataFrame:
    """Return proteins whose final EC number changes after the feed's inserts and updates."""
    return changes.annotation_changes(
        find_neighbors_with_feed(spark, data_dir, threshold)
    )
