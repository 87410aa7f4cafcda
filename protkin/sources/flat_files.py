"""Readers for the protein-to-domain association file and the manually curated enzyme flat file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_set,
    expr,
    get,
    min_by,
    monotonically_increasing_id,
    sort_array,
    split,
    substring_index,
    transform,
    when,
)

from protkin.functions.text import strip
from protkin.operators.skew import repartition_small_scan
from protkin.schemas import TABLE_SCHEMAS

_RECORD_END = "\n//"
_LINK_COLUMNS = ("ec_number", "description", "record_id")


def read_association_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless, unquoted TSV of accession, domain ID, domain name, start and end."""
    return spark.read.schema(TABLE_SCHEMAS["domain_hits"]).csv(path, sep="\t", quote="")


def read_enzyme_file(spark: SparkSession, path: str) -> DataFrame:
    """Read an enzyme flat file as one row per record; ``record_id`` increases within each file."""
    return spark.read.text(path, lineSep=_RECORD_END).select(
        monotonically_increasing_id().alias("record_id"),
        col("value").alias("record_text"),
    )


def _extract_line_contents(line_code: str) -> Column:
    """Return the ``lines`` starting with ``line_code`` and three spaces, without that prefix."""
    prefix = f"{line_code}   "
    matching_lines = f"filter(lines, line -> startswith(line, '{prefix}'))"
    return expr(
        f"transform({matching_lines}, line -> substring(line, {len(prefix) + 1}))"
    )


def enzyme_links(records: DataFrame) -> DataFrame:
    """Explode each record into one row per distinct ``accession`` linked to its ``ec_number``."""
    descriptions = transform(_extract_line_contents("DE"), strip)
    links = split(array_join(_extract_line_contents("DR"), ";"), ";")
    accessions = transform(links, lambda link: strip(substring_index(link, ",", 1)))
    return (
        repartition_small_scan(records, "record_id")
        .select("record_id", split("record_text", "\n").alias("lines"))
        .withColumns(
            {
                "ec_number": strip(get(_extract_line_contents("ID"), 0)),
                "parts": descriptions,
            }
        )
        .withColumn(
            "description", expr("if(size(parts) > 0, array_join(parts, ' '), NULL)")
        )
        .withColumn(
            "linked", when(col("ec_number") != "", array_remove(accessions, ""))
        )
        .selectExpr("explode(array_distinct(linked)) AS accession", *_LINK_COLUMNS)
    )


def enzyme_labels(records: DataFrame) -> DataFrame:
    """Deduplicate links by accession and EC number, keeping the first record's ``description``."""
    first_description = min_by("description", "record_id").alias("description")
    return (
        enzyme_links(records).groupBy("accession", "ec_number").agg(first_description)
    )


def get_curated_ec_numbers(records: DataFrame) -> DataFrame:
    """Return the sorted, distinct ``ec_numbers`` for each linked ``protein_id``."""
    return (
        enzyme_links(records)
        .groupBy(col("accession").alias("protein_id"))
        .agg(sort_array(collect_set("ec_number")).alias("ec_numbers"))
    )
