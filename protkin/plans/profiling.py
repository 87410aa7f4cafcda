"""Export cleaning and data quality checks for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from protkin.operators import profiling
from protkin.operators.proteins import entries_to_proteins
from protkin.plans.binding import read_entries, read_graph
from protkin.sources.tables import DataDir, read_table


def clean_domain_lists(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each protein's non-blank domains and their count, excluding proteins with none."""
    proteins = entries_to_proteins(
        read_entries(spark, data_dir).filter("interpro IS NOT NULL")
    )
    return proteins.filter("num_domains > 0").select(
        "protein_id", "ec_number", "domains", "num_domains"
    )


def null_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the null count and null rate for each column of the export."""
    return profiling.count_nulls(read_entries(spark, data_dir))


def duplicate_domain_lists(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find domain lists shared by more than one protein."""
    return profiling.find_duplicate_domain_lists(read_entries(spark, data_dir))


def unannotated_proteins(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return proteins with no EC number and their count of domains available for annotation."""
    proteins = entries_to_proteins(
        read_entries(spark, data_dir).filter("ec_number IS NULL")
    )
    return proteins.select("protein_id", "entry_name", "organism", "num_domains")


def composition_label_conflicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find domain sets with conflicting labels, which make the nearest donor ambiguous."""
    return profiling.find_label_conflicts(
        entries_to_proteins(read_entries(spark, data_dir))
    )


def domain_frequencies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the frequency and labeled protein count for each domain."""
    hits = read_table(spark, data_dir, "domain_hits")
    return profiling.domain_frequencies(hits, read_entries(spark, data_dir))


def domain_source_differences(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find proteins whose domains differ between the export and ``domain_hits``."""
    hits = read_table(spark, data_dir, "domain_hits")
    return profiling.compare_domain_sources(
        entries_to_proteins(read_entries(spark, data_dir)), hits
    )


def graph_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report graph size, stale domain counts, missing nodes, self-loops and parallel edges."""
    return profiling.graph_audit(read_graph(spark, data_dir))
