"""Queries that evaluate annotation and approximate search and train models on labelled proteins."""

from pyspark.sql import DataFrame, SparkSession

from protkin.jobs import class_model
from protkin.operators import evaluation, models
from protkin.operators.minhash import DEFAULT_BANDS, BandingConfig
from protkin.operators.neighbors import NEIGHBOR_THRESHOLD, STRONG_THRESHOLD
from protkin.operators.proteins import entries_to_proteins, compositions_of
from protkin.operators.similarity import Threshold
from protkin.plans.binding import (
    find_exact_neighbors,
    get_output_store,
    read_entries,
    read_labelled_entries,
)
from protkin.sources.flat_files import get_curated_ec_numbers
from protkin.sources.tables import DataDir, read_table

VOTER_COUNTS = (1, 3, 5)
THRESHOLDS = (0.2, 0.5, 0.7)


def stage_counts(
    spark: SparkSession, data_dir: DataDir, *, threshold: float = NEIGHBOR_THRESHOLD
) -> DataFrame:
    """Count the rows at each pipeline stage, from the raw export to the annotated graph."""
    return evaluation.stage_counts(read_entries(spark, data_dir), Threshold(threshold))


def annotation_coverage(
    spark: SparkSession, data_dir: DataDir, *, threshold: float = NEIGHBOR_THRESHOLD
) -> DataFrame:
    """Compute the fraction of unlabelled proteins that get annotated, per organism and overall."""
    neighbors = find_exact_neighbors(
        read_entries(spark, data_dir), threshold, "organism"
    )
    return evaluation.coverage(neighbors)


def annotation_accuracy(
    spark: SparkSession, data_dir: DataDir, *, threshold: float = NEIGHBOR_THRESHOLD
) -> DataFrame:
    """Compute annotation accuracy against known labels, by similarity band and curation status."""
    neighbors = find_exact_neighbors(
        read_labelled_entries(spark, data_dir), threshold, "reviewed"
    )
    return evaluation.accuracy(neighbors)


def accuracy_by_ec_level(
    spark: SparkSession, data_dir: DataDir, *, threshold: float = NEIGHBOR_THRESHOLD
) -> DataFrame:
    """Compute the accuracy of propagated EC numbers by EC level and similarity band."""
    neighbors = find_exact_neighbors(read_labelled_entries(spark, data_dir), threshold)
    return evaluation.accuracy_by_level(neighbors)


def accuracy_against_enzyme_file(
    spark: SparkSession, data_dir: DataDir, *, threshold: float = NEIGHBOR_THRESHOLD
) -> DataFrame:
    """Compare the labels assigned to unlabelled proteins with the curated enzyme file."""
    curated = get_curated_ec_numbers(read_table(spark, data_dir, "enzyme_records"))
    neighbors = find_exact_neighbors(read_entries(spark, data_dir), threshold)
    return evaluation.compare_with_curated(neighbors, curated)


def clusters_against_enzyme_file(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score the protein clusters at each of ``THRESHOLDS`` against the curated enzyme file."""
    curated = get_curated_ec_numbers(read_table(spark, data_dir, "enzyme_records"))
    compositions = compositions_of(read_entries(spark, data_dir))
    return evaluation.score_clusters(compositions, curated, THRESHOLDS)


def vote_parameter_search(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Grid-search the voter count and threshold to maximise the number of correct predictions."""
    compositions = compositions_of(read_labelled_entries(spark, data_dir))
    return evaluation.search_vote_parameters(compositions, VOTER_COUNTS, THRESHOLDS)


def lsh_recall_report(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    threshold: float = NEIGHBOR_THRESHOLD,
    bands: int = DEFAULT_BANDS,
) -> DataFrame:
    """Report recall and precision of MinHash LSH against the exact search, by similarity band."""
    compositions = compositions_of(read_entries(spark, data_dir))
    return evaluation.recall_report(
        compositions, Threshold(threshold), BandingConfig(bands)
    )


def lsh_comparisons_saved(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    threshold: float = STRONG_THRESHOLD,
    bands: int = DEFAULT_BANDS,
) -> DataFrame:
    """Count the exact comparisons that MinHash LSH avoids relative to an all-pairs search."""
    compositions = compositions_of(read_entries(spark, data_dir))
    return evaluation.comparisons_saved(
        compositions, Threshold(threshold), BandingConfig(bands)
    )


def annotation_confidence_model(
    spark: SparkSession, data_dir: DataDir, *, threshold: float = NEIGHBOR_THRESHOLD
) -> DataFrame:
    """Estimate the probability that a propagated label is correct, given its donor's similarity."""
    neighbors = find_exact_neighbors(read_labelled_entries(spark, data_dir), threshold)
    return models.calibrate_confidence(neighbors)


def domain_ec_rules(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    min_support: int = 3,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine domain-to-EC association rules and count the proteins each rule would annotate."""
    proteins = entries_to_proteins(read_entries(spark, data_dir))
    return models.domain_ec_rules(proteins, min_support, min_confidence)


def ec_class_model(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Train on domains and predict the top-level EC class of held-out and unclassified proteins."""
    store = get_output_store(spark, output)
    class_model.train_and_predict(read_entries(spark, data_dir), store)
    return store.read(class_model.PREDICTIONS)
