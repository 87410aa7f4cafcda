"""Parse stored responses from the protein search service: nested JSON, up to 200 results a page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, from_json, lit, when

from protkin.operators.skew import repartition_small_scan

# The subset of the search result schema needed to build the protein table.
_RESULT_SCHEMA = """struct<
    primaryAccession: string,
    uniProtkbId: string,
    proteinDescription: struct<recommendedName: struct<
        fullName: struct<value: string>,
        ecNumbers: array<struct<value: string>>>>,
    genes: array<struct<geneName: struct<value: string>>>,
    organism: struct<scientificName: string>,
    sequence: struct<length: string, value: string>,
    uniProtKBCrossReferences: array<struct<database: string, id: string>>>"""

# SQL expressions that extract each protein table column from a search result.
_COLUMN_EXPRS = {
    "accession": "result.primaryAccession",
    "entry_name": "result.uniProtkbId",
    "protein_names": "result.proteinDescription.recommendedName.fullName.value",
    "gene_names": "array_join(result.genes.geneName.value, ' ')",
    "organism": "result.organism.scientificName",
    "seq_length": "result.sequence.length",
    "aa_sequence": "result.sequence.value",
    "ec_number": "array_join(result.proteinDescription.recommendedName.ecNumbers.value, '; ')",
    "interpro": (
        "array_join(filter(result.uniProtKBCrossReferences, x -> x.database = 'InterPro').id, '; ')"
    ),
}

_HTTP_OK = 200
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read responses stored as one JSON file each, using the pages table's schema."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS page_id",
        "_metadata.file_modification_time AS fetched_at",
        f"{_HTTP_OK} AS status_code",
        "value AS body",
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's body into a ``results`` array, or set a failure ``reason``."""
    # Spark stops after the first JSON value and returns partial results for malformed input.
    # A sentinel field after the body is parsed only if the entire body is well-formed.
    wrapped_body = concat(lit('{"body":['), "body", lit('],"is_whole":true}'))
    schema = f"body array<struct<results: array<{_RESULT_SCHEMA}>>>, is_whole boolean"
    is_success = col("status_code").eqNullSafe(_HTTP_OK)
    is_valid = F.expr(
        "page.is_whole AND size(page.body) = 1 AND get(page.body, 0) IS NOT NULL"
    )
    reason = (
        when(~is_success, "request failed")
        .when(is_valid, None)
        .otherwise("unreadable body")
    )
    page = from_json(when(is_success, wrapped_body), schema, _STRICT_JSON_OPTIONS)
    parsed_pages = repartition_small_scan(pages, "page_id").withColumn("page", page)
    return parsed_pages.select(
        "page_id",
        "fetched_at",
        "status_code",
        when(is_valid, F.expr("get(page.body, 0).results")).alias("results"),
        reason.alias("reason"),
    )


def failed_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return pages whose request or parsing failed, with their status code and ``reason``."""
    return parsed_pages.filter("reason IS NOT NULL").drop("results")


def flatten_results(parsed_pages: DataFrame) -> DataFrame:
    """Explode results into rows with the nine protein table columns; missing values become ''."""
    return parsed_pages.selectExpr(
        "page_id", "fetched_at", "posexplode(results) AS (position, result)"
    ).selectExpr(
        "page_id",
        "fetched_at",
        "position + 1 AS result_no",
        *(f"coalesce({expr}, '') AS {name}" for name, expr in _COLUMN_EXPRS.items()),
    )
