"""Node and edge lookups on the stored graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from protkin.operators.graph import lookups
from protkin.operators.graph.motifs import find_motifs
from protkin.plans.binding import DEFAULT_ORGANISM, read_graph, get_requested_proteins
from protkin.schemas import EDGES, NODES
from protkin.sources.tables import DataDir, read_table


def graph_node_listing(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return all protein nodes with their properties."""
    return read_table(spark, data_dir, NODES).drop("reviewed")


def _filter_nodes(
    spark: SparkSession, data_dir: DataDir, condition: Column
) -> DataFrame:
    return graph_node_listing(spark, data_dir).filter(condition)


def nodes_by_organism(
    spark: SparkSession, data_dir: DataDir, *, organism: str = DEFAULT_ORGANISM
) -> DataFrame:
    """Return nodes for the given organism."""
    return _filter_nodes(spark, data_dir, col("organism") == organism).drop("organism")


def nodes_with_many_domains(
    spark: SparkSession, data_dir: DataDir, *, more_than: int = 5
) -> DataFrame:
    """Return nodes whose stored domain count exceeds ``more_than``."""
    nodes = _filter_nodes(spark, data_dir, col("num_domains") > more_than)
    return nodes.select("protein_id", "entry_name", "protein_names", "num_domains")


def nodes_by_gene(
    spark: SparkSession, data_dir: DataDir, *, gene: str = "QZR1"
) -> DataFrame:
    """Return nodes with the given gene name."""
    return _filter_nodes(spark, data_dir, lookups.has_attribute("gene", gene))


def nodes_by_ec(
    spark: SparkSession, data_dir: DataDir, *, number: str = "2.7.91.1"
) -> DataFrame:
    """Return nodes whose EC numbers include ``number``."""
    return _filter_nodes(spark, data_dir, lookups.has_attribute("ec", number))


def nodes_by_motif(
    spark: SparkSession, data_dir: DataDir, *, motif: str = "WCHKMY"
) -> DataFrame:
    """Return nodes whose amino acid sequence contains ``motif``."""
    return _filter_nodes(spark, data_dir, col("aa_sequence").contains(motif))


def nodes_by_entry_name(
    spark: SparkSession, data_dir: DataDir, *, name: str = "QZR1_VELTE"
) -> DataFrame:
    """Return nodes with the given entry name."""
    return _filter_nodes(spark, data_dir, lookups.has_attribute("entry_name", name))


def nodes_by_protein_name(
    spark: SparkSession, data_dir: DataDir, *, name: str = "Tavorin kinase"
) -> DataFrame:
    """Return nodes with the given protein name."""
    return _filter_nodes(spark, data_dir, lookups.has_attribute("protein_name", name))


def nodes_by_domain(
    spark: SparkSession, data_dir: DataDir, *, domain: str = "IPR100001"
) -> DataFrame:
    """Return nodes whose domain list contains ``domain``."""
    return _filter_nodes(spark, data_dir, lookups.has_attribute("domain", domain))


def nodes_by_domain_pattern(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    pattern: str = "IPR100101;IPR100102;IPR100103"
) -> DataFrame:
    """Return nodes whose domain list exactly matches the ';'-separated pattern, in order."""
    nodes = _filter_nodes(spark, data_dir, col("domains") == lit(pattern.split(";")))
    return nodes.select("protein_id", "entry_name", "domains")


def node_text_search(
    spark: SparkSession, data_dir: DataDir, *, text: str = "tav"
) -> DataFrame:
    """Return nodes whose ID, entry name or protein name contains ``text``, with their labels."""
    matches = lookups.text_search(read_table(spark, data_dir, NODES), text)
    return matches.select(*lookups.SEARCHED_COLUMNS, "ec_number", "matched_in")


def edges_above_threshold(
    spark: SparkSession, data_dir: DataDir, *, threshold: float = 0.7
) -> DataFrame:
    """Return edges whose similarity exceeds the threshold."""
    return read_table(spark, data_dir, EDGES).filter(col("similarity") > threshold)


def pair_similarity_lookup(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    src: str | None = None,
    dst: str | None = None
) -> DataFrame:
    """Return edges from ``src`` to ``dst``, or for all requested pairs if neither is given."""
    if src is None and dst is None:
        requests = read_table(spark, data_dir, "lookup_requests")
    else:
        request_sql = (
            "SELECT 0L request_id, 'pair' kind, string(?) term, string(?) second_term"
        )
        requests = spark.sql(request_sql, args=[src, dst])
    return lookups.lookup_pair_similarities(
        read_table(spark, data_dir, EDGES), requests
    )


def outgoing_neighbors(
    spark: SparkSession, data_dir: DataDir, *, protein: str | None = None
) -> DataFrame:
    """Return out-neighbors with names and scores for ``protein`` or all requested proteins."""
    proteins = get_requested_proteins(spark, data_dir, protein)
    return lookups.outgoing_neighbors(read_graph(spark, data_dir), proteins)


def neighborhood_view(
    spark: SparkSession, data_dir: DataDir, *, protein: str | None = None
) -> DataFrame:
    """Return in- and out-neighbors of ``protein`` or all requested proteins.

    Each row includes the labels of both endpoints.
    """
    proteins = get_requested_proteins(spark, data_dir, protein)
    return lookups.get_neighborhoods(read_graph(spark, data_dir), proteins)


def batch_attribute_lookup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return matches for all gene, EC number, domain and name lookup requests."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return lookups.match_attributes(read_table(spark, data_dir, NODES), requests)


def batch_motif_search(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the first position of each requested motif in every node sequence that contains it."""
    requests = read_table(spark, data_dir, "lookup_requests")
    motifs = lookups.get_requested_terms(requests, "motif", "motif")
    return find_motifs(read_table(spark, data_dir, NODES), motifs)
