"""Backfills that replay historical data through streaming jobs and return the resulting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from protkin.operators.donor_index import DonorIndex
from protkin.operators.graph.model import with_degrees
from protkin.operators.graph.mutations import EDGE_KEY_COLUMNS
from protkin.operators.neighbors import NEIGHBOR_THRESHOLD
from protkin.operators.similarity import Threshold
from protkin.plans.binding import get_output_store, read_entries, read_graph
from protkin.schemas import EDGES, ENTRY_COLUMNS, NODE_COLUMNS, NODES
from protkin.sources.store import TableStore
from protkin.sources.tables import DataDir, read_table
from protkin.streaming import entries as entry_streams
from protkin.streaming import graph as graph_streams
from protkin.streaming.runner import replay

BATCHES = 3


def _replay_table(
    data_dir: DataDir, table: str, batches: int, store: TableStore
) -> DataFrame:
    return replay(read_table(store.spark, data_dir, table), table, batches, store)


def stream_latest_entries(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream the feed into a table and return the latest version of each protein."""
    store = get_output_store(spark, output)
    feed = _replay_table(data_dir, "entry_feed", batches, store)
    entry_streams.latest_entries(feed, store).catch_up()
    latest = store.read(entry_streams.LATEST_ENTRIES)
    return latest.select(*ENTRY_COLUMNS, "delivery_id", "published_at", "deliveries")


def stream_annotate_arrivals(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    threshold: float = NEIGHBOR_THRESHOLD,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Annotate each feed record on arrival, using the export's labeled proteins as donors."""
    store = get_output_store(spark, output)
    donor_index = DonorIndex(read_entries(spark, data_dir), Threshold(threshold))
    feed = _replay_table(data_dir, "entry_feed", batches, store)
    entry_streams.annotate_arrivals(feed, donor_index, store).catch_up()
    return store.read(entry_streams.ANNOTATED_DELIVERIES)


def stream_daily_intake(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Return daily counts of proteins and of records that are late or missing labels or domains."""
    store = get_output_store(spark, output)
    entry_streams.daily_intake(
        _replay_table(data_dir, "entry_feed", batches, store), store
    ).catch_up()
    return store.read(entry_streams.DAILY_INTAKE)


def stream_graph_merge(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Merge streamed pair loads into the graph and return its edges with endpoint labels."""
    store = get_output_store(spark, output)
    graph = read_graph(spark, data_dir)
    graph_streams.initialize_graph_store(graph, store)
    graph_streams.merge_loads(
        _replay_table(data_dir, "pair_loads", batches, store), store
    ).catch_up()
    snapshot = store.snapshot()
    labels = snapshot.read(NODES).select("protein_id", "ec_number")
    initial_max_edge_id = graph.edges.agg(F.max("edge_id")).scalar()
    return (
        snapshot.read(EDGES)
        .groupBy(*EDGE_KEY_COLUMNS)
        .agg(F.min("edge_id").alias("edge_id"))
        .withColumn("is_new", coalesce(col("edge_id") > initial_max_edge_id, lit(True)))
        .join(labels.toDF("src", "src_ec_number"), "src", "left")
        .join(labels.toDF("dst", "dst_ec_number"), "dst", "left")
        .select(*EDGE_KEY_COLUMNS, "is_new", "src_ec_number", "dst_ec_number")
    )


def stream_node_edits(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Apply streamed node edits to the graph and return its nodes with their edge counts."""
    store = get_output_store(spark, output)
    graph_streams.initialize_graph_store(read_graph(spark, data_dir), store)
    graph_streams.apply_edits(
        _replay_table(data_dir, "node_edits", batches, store), store
    ).catch_up()
    snapshot = store.snapshot()
    nodes = with_degrees(snapshot.read(NODES), snapshot.read(EDGES))
    return nodes.select(*NODE_COLUMNS, "last_edit_id", "edges")
