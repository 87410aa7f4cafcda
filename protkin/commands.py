"""CLI wrappers for the jobs: read from input paths, publish the output and return a report.

Each keyword-only parameter of a command is exposed as a CLI option.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from protkin.jobs import class_model, graph_build, graph_upkeep, ingest
from protkin.jobs.graph_build import GraphOptions
from protkin.jobs.reports import Report
from protkin.operators.donor_index import DonorIndex
from protkin.operators.graph.mutations import EDITABLE_PROPERTIES
from protkin.operators.minhash import BandingConfig
from protkin.operators.neighbors import CLOSE_THRESHOLD, NEIGHBOR_THRESHOLD
from protkin.operators.similarity import Threshold
from protkin.plans.binding import (
    get_output_store,
    read_entries,
    read_versioned_graph,
    read_versioned_nodes,
)
from protkin.sources import delimited, flat_files, search_pages
from protkin.sources.store import TableStore
from protkin.sources.tables import read_parquet
from protkin.streaming import entries as entry_streams
from protkin.streaming import graph as graph_streams
from protkin.streaming.runner import StreamJob, read_file_stream

# 'tsv-lines' is for files with one record per line, which are splittable across tasks.
ProteinFormat = Literal["parquet", "tsv", "tsv-lines"]
StreamName = Literal[
    "latest-entries", "daily-intake", "annotate-arrivals", "merge-loads", "apply-edits"
]


def _read_tsv_records(
    spark: SparkSession, path: str, input_format: ProteinFormat
) -> DataFrame:
    return delimited.read_records(
        spark, path, delimited.TSV, quoted_line_breaks=input_format == "tsv"
    )


def _read_entries(
    spark: SparkSession, path: str, input_format: ProteinFormat
) -> DataFrame:
    if input_format == "parquet":
        return read_parquet(spark, path, "protein_entries")
    return delimited.latest_entries(_read_tsv_records(spark, path, input_format))


def build_graph(
    spark: SparkSession,
    *,
    input_path: str,
    output: str,
    input_format: ProteinFormat = "parquet",
    threshold: float = NEIGHBOR_THRESHOLD,
    bands: int | None = None,
    min_donor_similarity: float = 0.0,
) -> Report:
    """Build, annotate and publish the similarity graph for a protein export.

    The search is exact unless a number of MinHash bands is given.
    """
    banding = None if bands is None else BandingConfig(bands)
    options = GraphOptions(Threshold(threshold), banding, min_donor_similarity)
    store = TableStore(spark, output)
    if input_format == "parquet":
        return graph_build.build_graph(
            _read_entries(spark, input_path, input_format), store, options
        )
    records = _read_tsv_records(spark, input_path, input_format)
    return graph_build.build_graph_from_records(records, store, options)


def build_graph_from_flat_files(
    spark: SparkSession,
    *,
    associations: str,
    enzymes: str,
    output: str,
    threshold: float = NEIGHBOR_THRESHOLD,
) -> Report:
    """Publish a graph built from a protein-to-domain association file and an enzyme file."""
    return graph_build.build_graph_from_flat_files(
        flat_files.read_association_file(spark, associations),
        flat_files.read_enzyme_file(spark, enzymes),
        TableStore(spark, output),
        Threshold(threshold),
    )


def similar_pairs(
    spark: SparkSession,
    *,
    input_path: str,
    output: str | None = None,
    input_format: ProteinFormat = "parquet",
    threshold: float = CLOSE_THRESHOLD,
) -> Report:
    """Count all protein pairs at or above the similarity threshold and write them to the output."""
    return graph_build.list_similar_pairs(
        _read_entries(spark, input_path, input_format),
        get_output_store(spark, output),
        Threshold(threshold, inclusive=True),
    )


def load_export(
    spark: SparkSession,
    *,
    input_path: str,
    output: str,
    input_format: Literal["tsv", "csv"] = "tsv",
) -> Report:
    """Load plain or compressed delimited files into a table and quarantine malformed records."""
    file_format = delimited.TSV if input_format == "tsv" else delimited.CSV
    records = delimited.read_records(spark, input_path, file_format)
    return ingest.ingest_records(records, file_format, TableStore(spark, output))


def collect_pages(spark: SparkSession, *, input_path: str, output: str) -> Report:
    """Flatten a directory of JSON search responses into the protein table and publish it as CSV."""
    store = TableStore(spark, output)
    ingest.collect_pages(search_pages.read_page_files(spark, input_path), store)
    return store.snapshot().notes["collect_pages"]


def merge_loads(
    spark: SparkSession, *, input_path: str, data: list[str], output: str
) -> Report:
    """Atomically merge a table of protein pairs into the graph read from the data directories."""
    loads = read_parquet(spark, input_path, "pair_loads")
    with TableStore(spark, output).commit() as commit:
        return graph_upkeep.merge_loads(
            read_versioned_graph(spark, data), loads, commit
        )


def update_protein(
    spark: SparkSession,
    *,
    protein: str,
    data: list[str],
    output: str,
    protein_names: str | None = None,
    gene_names: str | None = None,
    seq_length: str | None = None,
    aa_sequence: str | None = None,
    ec_number: str | None = None,
    domains: list[str] | None = None,
    num_domains: int | None = None,
) -> Report:
    """Overwrite all seven editable properties of a protein. Omitted properties are set to null."""
    new_values = (
        protein_names,
        gene_names,
        seq_length,
        aa_sequence,
        ec_number,
        domains,
        num_domains,
    )
    nodes = read_versioned_nodes(spark, data)
    properties = dict(zip(EDITABLE_PROPERTIES, new_values))
    with TableStore(spark, output).commit() as commit:
        return graph_upkeep.update_protein(nodes, protein, properties, commit)


def delete_protein(
    spark: SparkSession, *, protein: str, data: list[str], output: str
) -> Report:
    """Delete a protein and its incident edges from the graph read from the data directories."""
    with TableStore(spark, output).commit() as commit:
        return graph_upkeep.delete_protein(
            read_versioned_graph(spark, data), protein, commit
        )


def predict_classes(
    spark: SparkSession,
    *,
    input_path: str,
    model: str,
    output: str,
    input_format: ProteinFormat = "parquet",
) -> Report:
    """Predict the main enzyme class of an export's proteins with a published model."""
    trained_model = class_model.load_model(TableStore(spark, model).snapshot())
    entries = _read_entries(spark, input_path, input_format)
    return class_model.predict(trained_model, entries, TableStore(spark, output))


def stream(
    spark: SparkSession,
    *,
    job: StreamName,
    input_path: str,
    output: str,
    data: list[str] | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> Report:
    """Incrementally update the output from Parquet files arriving in a directory.

    Runs on a trigger interval such as '1 minute' if given; otherwise processes the available files
    and stops. Restarting with the same output resumes the stream. The data directories hold the
    reference export used to annotate new entries, or the initial graph for loads and edits.
    """
    store = TableStore(spark, output)
    table = {"merge-loads": "pair_loads", "apply-edits": "node_edits"}.get(
        job, "entry_feed"
    )
    stream_df = read_file_stream(spark, input_path, table, files_per_batch)
    stream_job = _build_stream_job(job, stream_df, store, data or [])
    if every:
        stream_job.start(processingTime=every).awaitTermination()
    else:
        stream_job.catch_up()
    return store.snapshot().notes


def _build_stream_job(
    job: StreamName, stream_df: DataFrame, store: TableStore, data_dirs: list[str]
) -> StreamJob:
    if job == "latest-entries":
        return entry_streams.latest_entries(stream_df, store)
    if job == "daily-intake":
        return entry_streams.daily_intake(stream_df, store)
    if job == "annotate-arrivals":
        donor_index = DonorIndex(
            read_entries(store.spark, data_dirs), Threshold(NEIGHBOR_THRESHOLD)
        )
        return entry_streams.annotate_arrivals(stream_df, donor_index, store)
    graph_streams.initialize_graph_store(
        read_versioned_graph(store.spark, [store.root, *data_dirs]), store
    )
    build_job = (
        graph_streams.merge_loads if job == "merge-loads" else graph_streams.apply_edits
    )
    return build_job(stream_df, store)


def show(
    spark: SparkSession, *, output: str, table: str | None = None
) -> DataFrame | Report:
    """Show a published table, or list the output's tables and reports if no table is given."""
    snapshot = TableStore(spark, output).snapshot()
    return (
        snapshot.read(table) if table else {"tables": snapshot.tables, **snapshot.notes}
    )


COMMANDS = (
    build_graph,
    build_graph_from_flat_files,
    similar_pairs,
    load_export,
    collect_pages,
    merge_loads,
    update_protein,
    delete_protein,
    predict_classes,
    stream,
    show,
)
