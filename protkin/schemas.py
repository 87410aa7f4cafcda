"""Schemas of the tables that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Protein properties in the export, excluding accession and domains. All are strings, including
# the sequence length, because exports contain lengths such as 'n/a' and '1,204'.
TEXT_PROPERTIES = (
    "reviewed",
    "entry_name",
    "protein_names",
    "gene_names",
    "organism",
    "seq_length",
    "aa_sequence",
    "ec_number",
)
ENTRY_COLUMNS = ("accession", *TEXT_PROPERTIES, "interpro")
# The search API does not return an entry's manual review status.
SEARCH_COLUMNS = tuple(name for name in ENTRY_COLUMNS if name != "reviewed")

NODE_COLUMNS = ("protein_id", *TEXT_PROPERTIES, "domains", "num_domains")
EDGE_COLUMNS = ("edge_id", "src", "dst", "similarity")
# Published nodes track the last load and edit applied to them, so that late-arriving changes
# cannot overwrite newer ones.
VERSION_COLUMN_TYPES = {
    "last_load_id": "bigint",
    "last_edit_id": "bigint",
    "last_edited_at": "timestamp",
}

NODES = "graph_nodes"
EDGES = "graph_edges"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _texts(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, StringType())


def build_string_schema(*names: str) -> StructType:
    """Build a schema whose columns are all nullable strings."""
    return _build_schema(**_texts(*names))


_DOMAIN_FIELDS = {"domains": ArrayType(StringType()), "num_domains": IntegerType()}
_NODE_SCHEMA = _build_schema(**_texts("protein_id", *TEXT_PROPERTIES), **_DOMAIN_FIELDS)

TABLE_SCHEMAS: dict[str, StructType] = {
    "protein_entries": build_string_schema(*ENTRY_COLUMNS),
    "domain_hits": _build_schema(
        **_texts("accession", "domain_id", "domain_name"),
        start_pos=IntegerType(),
        end_pos=IntegerType(),
    ),
    "enzyme_records": _build_schema(record_id=LongType(), record_text=StringType()),
    "export_files": _build_schema(
        file_id=LongType(), **_texts("file_name", "file_format", "body")
    ),
    "api_pages": _build_schema(
        page_id=LongType(),
        fetched_at=TimestampType(),
        status_code=IntegerType(),
        body=StringType(),
    ),
    "entry_feed": _build_schema(
        delivery_id=LongType(),
        published_at=TimestampType(),
        received_at=TimestampType(),
        **_texts(*ENTRY_COLUMNS),
    ),
    NODES: _NODE_SCHEMA,
    EDGES: _build_schema(
        edge_id=LongType(), **_texts("src", "dst"), similarity=DoubleType()
    ),
    "pair_loads": _build_schema(
        load_id=LongType(),
        received_at=TimestampType(),
        protein1=_NODE_SCHEMA,
        protein2=_NODE_SCHEMA,
        similarity=DoubleType(),
    ),
    "node_edits": _build_schema(
        edit_id=LongType(),
        edited_at=TimestampType(),
        received_at=TimestampType(),
        **_texts("kind", "protein_id"),
        **_texts(
            "protein_names", "gene_names", "seq_length", "aa_sequence", "ec_number"
        ),
        **_DOMAIN_FIELDS,
    ),
    "lookup_requests": _build_schema(
        request_id=LongType(), **_texts("kind", "term", "second_term")
    ),
}
