"""TSV and CSV exports of the protein table, stored as files or as text in a table column.

In both formats a field may be double-quoted, with embedded quotes doubled, and may then contain
separators and line breaks. Backslashes are literal and empty fields are null. Readers return
*records*: the parsed fields, plus a ``reason`` and the ``raw_record`` for malformed rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    unix_micros,
    when,
)

from protkin.functions.text import null_if_empty, strip_trailing_whitespace
from protkin.operators.ranking import latest_per_key
from protkin.schemas import ENTRY_COLUMNS, SEARCH_COLUMNS, build_string_schema
from protkin.scratch import materialize


@dataclass(frozen=True)
class ExportFormat:
    """A delimited export format. ``columns`` maps to the ``header`` fields by position."""

    name: str
    separator: str
    header: tuple[str, ...]
    columns: tuple[str, ...]
    trims_field_ends: bool


# Format of a full release download.
TSV = ExportFormat(
    name="tsv",
    separator="\t",
    header=(
        "Entry",
        "Reviewed",
        "Entry Name",
        "Protein names",
        "Gene Names",
        "Organism",
        "Length",
        "Sequence",
        "EC number",
        "InterPro",
    ),
    columns=ENTRY_COLUMNS,
    trims_field_ends=True,
)

# Format of the table built from search service responses.
CSV = ExportFormat(
    name="csv",
    separator=",",
    header=(
        "Entry",
        "Entry Name",
        "Protein Names",
        "Gene Names",
        "Organism",
        "Length",
        "Sequence",
        "EC Number",
        "InterPro Cross-reference",
    ),
    columns=SEARCH_COLUMNS,
    trims_field_ends=False,
)

# Sort key that orders records from oldest to newest.
RECORD_ORDER = ("file_id", "file_name", "record_no")

# Write LF line endings. With CRLF, Spark would also convert LF to CRLF inside values.
_LINE_END = "\n"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def parse_bodies(files: DataFrame, fmt: ExportFormat) -> DataFrame:
    """Parse and materialize the files in format ``fmt`` from a table with one ``body`` per file.

    Records carry ``file_id``, ``file_name`` and ``record_no``. Headers and empty lines are skipped.
    """
    field_pattern = (
        rf"(?:{_QUOTED_FIELD_PATTERN})?+(?:[^{fmt.separator}\r\n]++|\r(?!\n))*+"
    )
    record_pattern = (
        rf"(?<![^\n])(?!\r?\n|\z){field_pattern}(?:{fmt.separator}{field_pattern})*+"
    )
    raw_fields = regexp_extract_all(
        concat(lit(fmt.separator), "raw_record"),
        lit(f"{fmt.separator}({field_pattern})"),
    )
    records = (
        files.filter(col("file_format") == fmt.name)
        .select(
            "file_id",
            "file_name",
            posexplode(regexp_extract_all("body", lit(record_pattern), 0)).alias(
                "record_no", "raw_record"
            ),
        )
        .filter("record_no > 0")
        # File sizes are skewed, so spread the records of large files across partitions.
        .repartition("file_id", "record_no")
        .withColumn(
            "fields", transform(raw_fields, lambda field: _parse_field(field, fmt))
        )
    )
    column_exprs = (
        f"get(fields, {index}) AS {name}" for index, name in enumerate(fmt.columns)
    )
    is_complete = f"size(fields) = {len(fmt.columns)} AS complete"
    return materialize(
        _validate_records(
            records.selectExpr("* EXCEPT (fields)", *column_exprs, is_complete)
        )
    )


def _parse_field(raw_field: Column, fmt: ExportFormat) -> Column:
    text = strip_trailing_whitespace(raw_field) if fmt.trims_field_ends else raw_field
    unquoted = regexp_replace(text, r'^"((?:[^"]++|"")*+)"', "$1")
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return null_if_empty(when(raw_field.startswith('"'), unescaped).otherwise(text))


def read_records(
    spark: SparkSession, path: str, fmt: ExportFormat, quoted_line_breaks: bool = True
) -> DataFrame:
    """Read, validate and materialize records from plain or compressed files.

    ``file_id`` is the file's modification time, and ``record_no`` increases within each file.
    An uncompressed file is splittable only if it is known to have no ``quoted_line_breaks``;
    otherwise a large export should be supplied as many files. In a file with CRLF line endings,
    Spark reads a quoted CRLF as LF.
    """
    records = (
        spark.read.schema(build_string_schema(*fmt.header, "raw_record"))
        .options(**_csv_options(fmt), columnNameOfCorruptRecord="raw_record")
        .csv(
            path,
            multiLine=quoted_line_breaks,
            ignoreTrailingWhiteSpace=fmt.trims_field_ends,
        )
        .select(
            unix_micros("_metadata.file_modification_time"),
            "_metadata.file_path",
            monotonically_increasing_id(),
            "*",
        )
        .toDF(*RECORD_ORDER, *fmt.columns, "raw_record")
    )
    # Spark checks the field count only when all columns are read, which materializing ensures.
    return materialize(
        _validate_records(records.withColumn("complete", isnull("raw_record")))
    )


def _validate_records(records: DataFrame) -> DataFrame:
    reason = when(~col("complete"), "wrong number of fields").when(
        isnull("accession"), "no accession"
    )
    return records.withColumns(
        {"reason": reason, "raw_record": when(reason.isNotNull(), col("raw_record"))}
    ).drop("complete")


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the records that have the expected field count and an accession."""
    return records.filter("reason IS NULL").drop("reason", "raw_record")


def latest_entries(records: DataFrame) -> DataFrame:
    """Deduplicate accepted records by accession, keeping the last one in the newest file."""
    return latest_per_key(
        get_accepted_records(records), "accession", RECORD_ORDER
    ).drop(*RECORD_ORDER)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the source position, raw text and ``reason`` of each rejected record."""
    return records.filter("reason IS NOT NULL").drop(*ENTRY_COLUMNS)


def write_export(
    df: DataFrame, path: str, fmt: ExportFormat, compression: str = "none"
) -> None:
    """Write part files with headers to a new directory, preserving whitespace in values."""
    df.select(*fmt.columns).toDF(*fmt.header).write.options(**_csv_options(fmt)).csv(
        path,
        compression=compression,
        lineSep=_LINE_END,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_export(spark: SparkSession, path: str, fmt: ExportFormat) -> DataFrame:
    """Read the output of :func:`write_export`. Values round-trip, except that '' becomes null."""
    return (
        spark.read.schema(build_string_schema(*fmt.header))
        .options(
            **_csv_options(fmt), multiLine=True, lineSep=_LINE_END, mode="FAILFAST"
        )
        .csv(path)
        .toDF(*fmt.columns)
    )


def _csv_options(fmt: ExportFormat) -> dict[str, str | bool]:
    return {"header": True, "sep": fmt.separator, "quote": '"', "escape": '"'}
