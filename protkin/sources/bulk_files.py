"""Read and write the graph as CSV files for a property-graph database's bulk loader.

Nodes and edges are each stored as a directory of headerless part files, written in parallel, plus
a one-line header file with column names and types. Nulls are written as empty fields, empty
strings as quoted empty fields, and arrays as their non-null elements joined by ';'.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, lit

from protkin import filesystem
from protkin.concurrency import run_concurrently
from protkin.operators.graph.model import Graph
from protkin.schemas import EDGE_COLUMNS, NODE_COLUMNS, build_string_schema

NODE_LABEL = "Protein"
EDGE_TYPE = "SIMILAR_TO"

# Maps column names to header fields, which become the property names in the database.
NODE_HEADER = {
    "protein_id": "id:ID",
    "reviewed": "reviewed",
    "entry_name": "entry_name",
    "protein_names": "protein_names",
    "gene_names": "gene_names",
    "organism": "organism",
    "seq_length": "length",
    "aa_sequence": "sequence",
    "ec_number": "ec_number",
    "domains": "domains:string[]",
    "num_domains": "num_domains:int",
    "kind": ":LABEL",
}
EDGE_HEADER = {
    "src": ":START_ID",
    "dst": ":END_ID",
    "similarity": "similarity:double",
    "edge_id": "edge_id:long",
    "kind": ":TYPE",
}

_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}


def write_graph(graph: Graph, output_dir: str) -> None:
    """Write ``nodes/``, ``edges/`` and a ``*_header.csv`` for each to a new directory."""
    nodes = graph.nodes.withColumn("domains", array_join("domains", ";"))
    run_concurrently(
        nodes.sparkSession,
        partial(_write, nodes, NODE_LABEL, NODE_HEADER, f"{output_dir}/nodes"),
        partial(_write, graph.edges, EDGE_TYPE, EDGE_HEADER, f"{output_dir}/edges"),
    )


def read_graph(spark: SparkSession, input_dir: str) -> Graph:
    """Read a graph written by :func:`write_graph`."""
    nodes = _read_csv(spark, NODE_HEADER, f"{input_dir}/nodes").withColumns(
        {
            "domains": expr("if(domains = '', array(), split(domains, ';'))"),
            "num_domains": col("num_domains").cast("int"),
        }
    )
    edges = _read_csv(spark, EDGE_HEADER, f"{input_dir}/edges").withColumns(
        {
            "edge_id": col("edge_id").cast("long"),
            "similarity": col("similarity").cast("double"),
        }
    )
    return Graph(nodes.select(*NODE_COLUMNS), edges.select(*EDGE_COLUMNS))


def _write(rows: DataFrame, kind: str, header: dict[str, str], path: str) -> None:
    rows.withColumn("kind", lit(kind)).select(*header).write.options(
        **_QUOTE_OPTIONS
    ).csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    header_line = ",".join(header.values()) + "\n"
    filesystem.create_text(rows.sparkSession, f"{path}_header.csv", header_line)


def _read_csv(spark: SparkSession, header: dict[str, str], path: str) -> DataFrame:
    # Spark also reads quoted empty fields as null unless a different nullValue is set.
    reader = spark.read.schema(build_string_schema(*header)).options(
        **_QUOTE_OPTIONS, nullValue="\0"
    )
    return reader.csv(path, multiLine=True, lineSep="\n")
