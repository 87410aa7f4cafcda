"""Input and output helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from protkin.operators.changes import protein_versions
from protkin.operators.graph.lookups import get_requested_terms
from protkin.operators.graph.model import Graph
from protkin.operators.minhash import BandingConfig
from protkin.operators.neighbors import Neighbors, find_neighbors
from protkin.operators.proteins import compositions_of
from protkin.operators.similarity import Threshold
from protkin.schemas import EDGES, NODES, VERSION_COLUMN_TYPES
from protkin.scratch import new_scratch_path
from protkin.sources.store import TableStore
from protkin.sources.tables import DataDir, read_table

DEFAULT_ORGANISM = "Velmora tessalis"


def read_entries(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the protein export, including duplicate rows."""
    return read_table(spark, data_dir, "protein_entries")


def read_labelled_entries(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the export rows with an EC number, the only ones needed for leave-one-out evaluation."""
    return read_entries(spark, data_dir).filter("ec_number IS NOT NULL")


def read_graph(spark: SparkSession, data_dir: DataDir) -> Graph:
    """Read the stored node and edge tables as a graph."""
    return Graph(read_table(spark, data_dir, NODES), read_table(spark, data_dir, EDGES))


def read_versioned_nodes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the stored nodes with their version columns, which every mutation must retain."""
    return read_table(spark, data_dir, NODES, *VERSION_COLUMN_TYPES)


def read_versioned_graph(spark: SparkSession, data_dir: DataDir) -> Graph:
    """Read the stored graph, including the node version columns."""
    return Graph(
        read_versioned_nodes(spark, data_dir), read_table(spark, data_dir, EDGES)
    )


def get_requested_proteins(
    spark: SparkSession, data_dir: DataDir, protein_id: str | None
) -> DataFrame:
    """Return ``protein_id`` if given, otherwise the distinct protein IDs in the lookup requests."""
    if protein_id is not None:
        return spark.sql("SELECT :id AS protein_id", args={"id": protein_id})
    return get_requested_terms(
        read_table(spark, data_dir, "lookup_requests"), "protein", "protein_id"
    )


def find_exact_neighbors(
    entries: DataFrame, threshold: float, *extra_cols: str
) -> Neighbors:
    """Find all neighbours in ``entries`` whose similarity exceeds ``threshold``."""
    return find_neighbors(compositions_of(entries, *extra_cols), Threshold(threshold))


def find_approximate_neighbors(
    entries: DataFrame, threshold: float, bands: int
) -> Neighbors:
    """Approximate :func:`find_exact_neighbors` with MinHash LSH; more ``bands`` improve recall."""
    return find_neighbors(
        compositions_of(entries), Threshold(threshold), BandingConfig(bands)
    )


def find_neighbors_with_feed(
    spark: SparkSession, data_dir: DataDir, threshold: float
) -> Neighbors:
    """Find neighbours across the protein versions in the export and the change feed."""
    versions = protein_versions(
        read_entries(spark, data_dir), read_table(spark, data_dir, "entry_feed")
    )
    return find_neighbors(versions, Threshold(threshold))


def get_output_store(spark: SparkSession, output: str | None) -> TableStore:
    """Return the store at ``output``, or a temporary one that lasts until the application exits."""
    return TableStore(spark, output or new_scratch_path(spark, "output"))
