"""Ingestion and publishing of protein tables."""

from pyspark.sql import DataFrame, SparkSession

from protkin.jobs import ingest
from protkin.operators import proteins
from protkin.plans.binding import DEFAULT_ORGANISM, get_output_store, read_entries
from protkin.schemas import SEARCH_COLUMNS
from protkin.sources import delimited, flat_files
from protkin.sources.tables import DataDir, read_table


def _ingest_export(
    spark: SparkSession,
    data_dir: DataDir,
    form: delimited.ExportFormat,
    output: str | None,
) -> DataFrame:
    store = get_output_store(spark, output)
    records = delimited.parse_bodies(read_table(spark, data_dir, "export_files"), form)
    ingest.ingest_records(records, form, store)
    return store.read(ingest.ACCEPTED_RECORDS).drop("file_name", "record_no")


def tsv_export_ingest(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Ingest the downloaded TSV exports into a table, quarantining malformed records."""
    return _ingest_export(spark, data_dir, delimited.TSV, output)


def csv_export_ingest(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Ingest the CSV exports into a table with domain lists, quarantining malformed records."""
    return _ingest_export(spark, data_dir, delimited.CSV, output)


def api_pages_to_csv(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Flatten JSON search responses into the nine-column protein table and publish it as CSV."""
    pages = read_table(spark, data_dir, "api_pages")
    return ingest.collect_pages(pages, get_output_store(spark, output)).drop(
        "fetched_at"
    )


def catalog_upsert_from_api(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Build the catalog by upserting the latest search API results into the exported entries."""
    store = get_output_store(spark, output)
    pages = read_table(spark, data_dir, "api_pages")
    ingest.update_catalog(read_entries(spark, data_dir), pages, store)
    return store.read(ingest.CATALOG)


def organism_gzip_dump(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    organism: str = DEFAULT_ORGANISM,
    output: str | None = None,
) -> DataFrame:
    """Write an organism's proteins as a gzipped TSV dump and read it back."""
    store = get_output_store(spark, output)
    ingest.dump_organism(read_entries(spark, data_dir), organism, store)
    return ingest.load_dump(store)


def organism_first_page(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    organism: str = DEFAULT_ORGANISM,
    size: int = 200,
) -> DataFrame:
    """Return an organism's first ``size`` proteins by accession, with the search API columns."""
    entries = proteins.filter_by_organism(read_entries(spark, data_dir), organism)
    return entries.select(*SEARCH_COLUMNS).orderBy("accession").limit(size)


def domain_sets_from_hits(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate domain hits into one sorted, non-empty domain set per protein."""
    hits = read_table(spark, data_dir, "domain_hits")
    return proteins.domain_sets_from_hits(hits).filter("num_domains > 0")


def enzyme_labels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse the mappings from proteins to EC numbers in the enzyme flat file."""
    return flat_files.enzyme_labels(read_table(spark, data_dir, "enzyme_records"))
