"""Domain set similarity between proteins in the export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct

from protkin.functions import domains
from protkin.jobs import graph_build
from protkin.operators import changes, neighbors
from protkin.operators.graph import components
from protkin.operators.minhash import DEFAULT_BANDS
from protkin.operators.neighbors import (
    CLOSE_THRESHOLD,
    NEIGHBOR_THRESHOLD,
    STRONG_THRESHOLD,
)
from protkin.operators.proteins import entries_to_proteins
from protkin.operators.similarity import Threshold
from protkin.plans.binding import (
    find_approximate_neighbors,
    find_exact_neighbors,
    find_neighbors_with_feed,
    get_output_store,
    read_entries,
)
from protkin.sources.tables import DataDir


def exhaustive_jaccard_pairs(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    threshold: float = CLOSE_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Find all protein pairs with Jaccard similarity at or above the threshold."""
    store = get_output_store(spark, output)
    inclusive_threshold = Threshold(threshold, inclusive=True)
    graph_build.list_similar_pairs(
        read_entries(spark, data_dir), store, inclusive_threshold
    )
    return store.read(graph_build.SIMILAR_PAIRS)


def lsh_similar_pairs(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    threshold: float = STRONG_THRESHOLD,
    bands: int = DEFAULT_BANDS,
) -> DataFrame:
    """Find pairs above the threshold with MinHash LSH; scores are exact but pairs may be missed."""
    similarities = find_approximate_neighbors(
        read_entries(spark, data_dir), threshold, bands
    )
    return neighbors.all_pairs(similarities)


def top_neighbors(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    count: int = 5,
    threshold: float = NEIGHBOR_THRESHOLD,
) -> DataFrame:
    """Return up to ``count`` nearest neighbors per protein, with their labels."""
    return neighbors.top_neighbors(
        find_exact_neighbors(read_entries(spark, data_dir), threshold), count
    )


def strongest_pairs(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    count: int = 40,
    threshold: float = NEIGHBOR_THRESHOLD,
) -> DataFrame:
    """Return the top ``count`` edges by similarity, giving a subgraph small enough to visualize."""
    similarities = find_exact_neighbors(read_entries(spark, data_dir), threshold)
    return neighbors.find_strongest_pairs(similarities, count)


def similarity_clusters(
    spark: SparkSession, data_dir: DataDir, *, threshold: float = STRONG_THRESHOLD
) -> DataFrame:
    """Cluster all proteins that have domains into connected components of the similarity graph."""
    return components.find_similarity_clusters(
        find_exact_neighbors(read_entries(spark, data_dir), threshold)
    )


def incremental_pair_changes(
    spark: SparkSession, data_dir: DataDir, *, threshold: float = NEIGHBOR_THRESHOLD
) -> DataFrame:
    """Return the edges to add, remove or rescore after applying the feed's inserts and updates."""
    return changes.pair_changes(find_neighbors_with_feed(spark, data_dir, threshold))


def _encode_domain_sets(
    spark: SparkSession, data_dir: DataDir, encoding: Column
) -> DataFrame:
    return (
        entries_to_proteins(read_entries(spark, data_dir))
        .filter("num_domains > 0")
        .withColumn("domains", array_distinct("domains"))
        .select("protein_id", F.size("domains").alias("set_size"), encoding)
    )


def hashed_domain_vectors(
    spark: SparkSession, data_dir: DataDir, *, size: int = domains.VECTOR_SIZE
) -> DataFrame:
    """Hash each protein's domain set to the non-zero indices of a sparse binary vector."""
    indices = domains.hashed_feature_indices("domains", size).alias("positions")
    return _encode_domain_sets(spark, data_dir, indices)


def minhash_signatures(
    spark: SparkSession, data_dir: DataDir, *, length: int = domains.SIGNATURE_LENGTH
) -> DataFrame:
    """Compute each protein's MinHash signature for estimating Jaccard similarity."""
    signature = domains.minhash_signature("domains", length).alias("signature")
    return _encode_domain_sets(spark, data_dir, signature)
