"""Analytics queries on the stored graph: pairs, paths, cycles, centrality and communities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from protkin.operators.graph import (
    centrality,
    communities,
    components,
    lookups,
    pairs,
    paths,
)
from protkin.operators.neighbors import STRONG_THRESHOLD
from protkin.plans.binding import read_graph, get_requested_proteins
from protkin.schemas import EDGES, NODES
from protkin.sources.tables import DataDir, read_table


def highly_connected_nodes(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    threshold: float = STRONG_THRESHOLD,
    min_connections: int = 3,
) -> DataFrame:
    """Return nodes with ``min_connections`` or more strong outgoing edges, most connected first."""
    return lookups.find_highly_connected_nodes(
        read_graph(spark, data_dir), threshold, min_connections
    )


def rescore_stored_edges(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Recompute each edge's similarity from its nodes' current domains to detect stale scores."""
    return pairs.rescore_edges(read_graph(spark, data_dir))


def top_shared_domain_pairs(
    spark: SparkSession, data_dir: DataDir, *, count: int = 10
) -> DataFrame:
    """Return the ordered protein pairs that share the most domains, with or without an edge."""
    return pairs.find_top_shared_domain_pairs(read_table(spark, data_dir, NODES), count)


def reciprocal_pairs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return protein pairs with edges in both directions, including both similarity scores."""
    return pairs.find_reciprocal_pairs(read_table(spark, data_dir, EDGES))


def asymmetric_pairs(
    spark: SparkSession, data_dir: DataDir, *, min_difference: float = 0.25
) -> DataFrame:
    """Return reciprocal pairs whose similarity scores differ by more than ``min_difference``."""
    return pairs.find_asymmetric_pairs(
        read_table(spark, data_dir, EDGES), min_difference
    )


def similar_length_pairs(
    spark: SparkSession, data_dir: DataDir, *, tolerance: int = 2
) -> DataFrame:
    """Return same-organism protein pairs of similar sequence length, with or without an edge."""
    return pairs.similar_length_pairs(read_table(spark, data_dir, NODES), tolerance)


def indirect_paths(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    protein: str | None = None,
    max_length: int = 5,
) -> DataFrame:
    """Return the trails of 2 to ``max_length`` edges that start at each requested protein."""
    start_nodes = get_requested_proteins(spark, data_dir, protein)
    return paths.find_trails(
        read_table(spark, data_dir, EDGES), start_nodes, 2, max_length
    ).selectExpr(
        "protein_id",
        "edge_ids",
        "proteins AS path_proteins",
        "size(edge_ids) AS path_length",
    )


def transitive_paths(
    spark: SparkSession, data_dir: DataDir, *, protein: str | None = None
) -> DataFrame:
    """Return the trails of any length that start at each requested protein."""
    start_nodes = get_requested_proteins(spark, data_dir, protein)
    trails = paths.find_trails(read_table(spark, data_dir, EDGES), start_nodes)
    return trails.withColumnRenamed("proteins", "transitive_path")


def similarity_loops(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return all closed trails in the stored graph."""
    closed_trails = paths.find_closed_trails(read_table(spark, data_dir, EDGES))
    return closed_trails.withColumnRenamed("proteins", "loop_proteins")


def reachable_proteins(
    spark: SparkSession, data_dir: DataDir, *, protein: str | None = None
) -> DataFrame:
    """Return the proteins reachable from each requested protein, with the minimum hop count."""
    start_nodes = get_requested_proteins(spark, data_dir, protein)
    return paths.find_reachable_nodes(read_table(spark, data_dir, EDGES), start_nodes)


def loop_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the stored graph's strongly connected components without enumerating cycles."""
    return components.find_strongly_connected_components(
        read_table(spark, data_dir, EDGES)
    )


def betweenness_top10(
    spark: SparkSession, data_dir: DataDir, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` proteins by exact betweenness centrality."""
    return centrality.get_most_central_nodes(read_graph(spark, data_dir), count)


def sampled_betweenness(
    spark: SparkSession, data_dir: DataDir, *, sources: int = 256, seed: int = 0
) -> DataFrame:
    """Estimate each protein's betweenness and its error from a fixed-size sample of sources."""
    return centrality.sampled_betweenness(read_graph(spark, data_dir), sources, seed)


def dense_cores(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    threshold: float = STRONG_THRESHOLD,
    min_links: int = 3,
) -> DataFrame:
    """Find the k-core clusters (k = ``min_links``) among edges above ``threshold``."""
    strong_edges = read_table(spark, data_dir, EDGES).filter(
        col("similarity") > threshold
    )
    return components.dense_cores(strong_edges, min_links)


def graph_component_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the size, label coverage and label consistency of each connected component."""
    return components.summarize_components(read_graph(spark, data_dir))


def similarity_communities(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Assign each protein to a community, separating dense clusters even when hubs connect them."""
    return communities.detect_communities(read_graph(spark, data_dir))


def soft_label_spreading(
    spark: SparkSession, data_dir: DataDir, *, steps: int = 10
) -> DataFrame:
    """Propagate EC class scores along weighted edges to unclassified proteins."""
    return communities.propagate_class_scores(read_graph(spark, data_dir), steps)
