"""Transform raw export rows and association rows into one row per protein."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    replace,
    size,
    sort_array,
    struct,
    when,
)

from protkin.functions.domains import domain_list
from protkin.functions.text import is_not_blank, null_if_empty
from protkin.operators.compositions import Compositions, group_by_composition
from protkin.operators.ranking import latest_per_key
from protkin.schemas import SEARCH_COLUMNS, TEXT_PROPERTIES


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate by accession. Overlapping downloads repeat whole rows, so any copy is valid."""
    return entries.dropDuplicates(["accession"])


def entries_to_proteins(entries: DataFrame) -> DataFrame:
    """Return one row per accession in the graph node schema, with domains parsed and counted."""
    return (
        deduplicate_entries(entries)
        .select(
            col("accession").alias("protein_id"),
            *TEXT_PROPERTIES,
            domain_list("interpro").alias("domains"),
        )
        .withColumn("num_domains", size("domains"))
    )


def compositions_of(entries: DataFrame, *extra_cols: str) -> Compositions:
    """Group an export's proteins by domain set. Members keep id, label and ``extra_cols``."""
    proteins = entries.selectExpr(
        "accession AS protein_id", "ec_number", "interpro", *extra_cols
    )
    with_domains = proteins.distinct().withColumn("domains", domain_list("interpro"))
    return group_by_composition(with_domains.drop("interpro"))


def filter_by_organism(entries: DataFrame, organism: str) -> DataFrame:
    """Return the deduplicated entries that match ``organism`` exactly."""
    return deduplicate_entries(entries.filter(col("organism") == organism))


def domain_sets_from_hits(hits: DataFrame) -> DataFrame:
    """Aggregate association rows into sorted ``domains`` and their count per ``accession``.

    Null and blank domain ids are ignored, so a set may be empty.
    """
    domains = sort_array(collect_set(when(is_not_blank("domain_id"), col("domain_id"))))
    return (
        hits.groupBy("accession")
        .agg(domains.alias("domains"))
        .withColumn("num_domains", size("domains"))
    )


def get_latest_deliveries(feed: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each accession's latest version by publication time, regardless of arrival order."""
    valid_deliveries = feed.filter("accession IS NOT NULL")
    return latest_per_key(
        valid_deliveries, "accession", ["published_at", "delivery_id"], **aggregates
    )


def upsert_search_results(entries: DataFrame, results: DataFrame) -> DataFrame:
    """Upsert the latest search result for each accession into the export.

    ``outcome`` is 'inserted', 'replaced' or 'kept'. Results are normalized to the export's
    conventions: null for an empty field, and domains joined by ';'. ``reviewed`` always comes
    from the export, since results lack it.
    """
    value_cols = [name for name in SEARCH_COLUMNS if name != "accession"]
    latest_results = latest_per_key(
        results.filter("accession != ''"),
        "accession",
        ["fetched_at", "page_id", "result_no"],
    ).withColumn("interpro", replace("interpro", lit("; "), lit(";")))
    fetched_struct = struct(*(null_if_empty(name).alias(name) for name in value_cols))
    existing_entries = deduplicate_entries(entries).select(
        "accession", "reviewed", struct(*value_cols).alias("exported")
    )
    outcome = (
        when(col("fetched").isNull(), "kept")
        .when(col("exported").isNull(), "inserted")
        .otherwise("replaced")
    )
    return (
        existing_entries.join(
            latest_results.select("accession", fetched_struct.alias("fetched")),
            "accession",
            "full",
        )
        .withColumn("current", coalesce("fetched", "exported"))
        .select("accession", "reviewed", "current.*", outcome.alias("outcome"))
    )
