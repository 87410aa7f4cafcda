"""Ingestion and export jobs for protein tables: delimited files and search service responses."""

from pyspark.sql import DataFrame

from protkin.concurrency import run_concurrently
from protkin.functions.domains import trimmed_domain_list
from protkin.jobs.reports import Report, publish_report
from protkin.operators.proteins import filter_by_organism, upsert_search_results
from protkin.scratch import materialize, observe_metrics
from protkin.sources import delimited, search_pages
from protkin.sources.delimited import CSV, TSV, ExportFormat
from protkin.sources.store import TableStore

ACCEPTED_RECORDS = "accepted_records"
REJECTED_RECORDS = "rejected_records"
FAILED_PAGES = "failed_pages"
PROTEIN_CSV = "protein_csv"
ORGANISM_DUMP = "organism_dump"
CATALOG = "protein_entries"


def ingest_records(
    records: DataFrame, export_format: ExportFormat, store: TableStore
) -> Report:
    """Publish an export's valid records, and its rejected records with their rejection reasons.

    CSV exports pad domains with spaces, so the domains are stored as a trimmed list.
    """
    accepted = delimited.get_accepted_records(records)
    if export_format is CSV:
        accepted = accepted.withColumn("domains", trimmed_domain_list("interpro")).drop(
            "interpro"
        )
    with store.commit() as commit:
        tables = {
            ACCEPTED_RECORDS: accepted,
            REJECTED_RECORDS: delimited.get_rejected_records(records),
        }
        return publish_report(commit, "ingest_records", **commit.replace_all(tables))


def collect_pages(pages: DataFrame, store: TableStore) -> DataFrame:
    """Publish the results of all successfully parsed pages as CSV, and record the failed pages.

    Returns the published rows, each with its source page and position.
    """
    parsed = materialize(search_pages.parse_pages(pages))
    results = search_pages.flatten_results(parsed)
    with store.commit() as commit:
        observed_results, observation = observe_metrics(results)
        output_dir = commit.new_location(PROTEIN_CSV)
        _, failed_page_metrics = run_concurrently(
            store.spark,
            lambda: delimited.write_export(observed_results, output_dir, CSV),
            lambda: commit.replace_all(
                {FAILED_PAGES: search_pages.failed_pages(parsed)}
            ),
        )
        publish_report(
            commit,
            "collect_pages",
            results=observation.get["rows"],
            folder=output_dir,
            **failed_page_metrics
        )
    return results


def update_catalog(entries: DataFrame, pages: DataFrame, store: TableStore) -> Report:
    """Upsert search results into the exported entries, and publish the catalog and failed pages."""
    parsed = materialize(search_pages.parse_pages(pages))
    merged = upsert_search_results(entries, search_pages.flatten_results(parsed))
    with store.commit() as commit:
        tables = {CATALOG: merged, FAILED_PAGES: search_pages.failed_pages(parsed)}
        return publish_report(commit, "update_catalog", **commit.replace_all(tables))


def dump_organism(entries: DataFrame, organism: str, store: TableStore) -> Report:
    """Publish one organism's proteins as gzip-compressed TSV files."""
    proteins, observation = observe_metrics(filter_by_organism(entries, organism))
    with store.commit() as commit:
        output_dir = commit.new_location(ORGANISM_DUMP)
        delimited.write_export(proteins, output_dir, TSV, compression="gzip")
        return publish_report(
            commit, "dump_organism", proteins=observation.get["rows"], folder=output_dir
        )


def load_dump(store: TableStore) -> DataFrame:
    """Read the proteins from the most recently published organism dump."""
    return delimited.read_export(
        store.spark, store.snapshot().location(ORGANISM_DUMP), TSV
    )
