"""Look up nodes and edges by a single value, or in batch from a table of requests.

Matching is exact unless stated otherwise: case and whitespace matter, and null never matches.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from protkin.functions.labels import ec_pieces, gene_pieces
from protkin.operators.graph.model import Graph
from protkin.operators.skew import salted_join, lookup_join

# Maps each request kind to a node column and an optional tokenizer that splits it into terms.
ATTRIBUTES: dict[str, tuple[str, Callable[[str], Column] | None]] = {
    "gene": ("gene_names", gene_pieces),
    "ec": ("ec_number", ec_pieces),
    "domain": ("domains", col),
    "entry_name": ("entry_name", None),
    "protein_name": ("protein_names", None),
}

SEARCHED_COLUMNS = ("protein_id", "entry_name", "protein_names")


def has_attribute(kind: str, term: str) -> Column:
    """Build a predicate that matches nodes with ``term`` among their values for ``kind``."""
    column, tokenize = ATTRIBUTES[kind]
    return array_contains(tokenize(column), term) if tokenize else col(column) == term


def text_search(nodes: DataFrame, text: str) -> DataFrame:
    """Return the nodes whose id, name or description contains ``text``, ignoring case.

    ``matched_in`` holds the name of the first matching column.
    """
    pattern = f"(?iu){re.escape(text)}"
    matches = (when(col(column).rlike(pattern), column) for column in SEARCHED_COLUMNS)
    return nodes.withColumn("matched_in", coalesce(*matches)).filter(
        "matched_in IS NOT NULL"
    )


def get_requested_terms(requests: DataFrame, kind: str, output_col: str) -> DataFrame:
    """Return the distinct non-null terms requested for ``kind``, as ``output_col``."""
    matching_requests = requests.filter((col("kind") == kind) & isnotnull("term"))
    return matching_requests.select(col("term").alias(output_col)).distinct()


def match_attributes(nodes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per requested (``kind``, ``term``) and matching node, using a single scan."""

    def build_terms_struct(kind: str) -> Column:
        column, tokenize = ATTRIBUTES[kind]
        terms = array_distinct(tokenize(column)) if tokenize else array(column)
        return struct(lit(kind).alias("kind"), terms.alias("terms"))

    node_terms = nodes.select(
        "protein_id", "entry_name", inline(array(*map(build_terms_struct, ATTRIBUTES)))
    ).select("kind", explode("terms").alias("term"), "protein_id", "entry_name")
    valid_requests = requests.filter(
        col("kind").isin(*ATTRIBUTES) & (col("term") != "")
    )
    return lookup_join(
        node_terms, valid_requests.select("kind", "term").distinct(), "kind", "term"
    )


def lookup_pair_similarities(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the edges from ``term`` to ``second_term`` for each request of kind 'pair'."""
    pair_requests = requests.filter("kind = 'pair'").selectExpr(
        "request_id", "term AS src", "second_term AS dst"
    )
    return salted_join(pair_requests, edges, "src", "dst").select(
        "request_id", *edges.columns
    )


def outgoing_neighbors(graph: Graph, proteins: DataFrame) -> DataFrame:
    """Return one row per edge from each distinct protein in ``proteins`` to an existing node."""
    existing_proteins = proteins.join(graph.nodes, "protein_id", "semi")
    out_edges = graph.edges.withColumnsRenamed(
        {"src": "protein_id", "dst": "neighbor_id"}
    )
    targets = graph.nodes.selectExpr(
        "protein_id AS neighbor_id", "entry_name", "protein_names"
    )
    return (
        lookup_join(out_edges, existing_proteins, "protein_id")
        .join(targets, "neighbor_id")
        .select(
            "protein_id",
            "edge_id",
            "neighbor_id",
            "entry_name",
            "protein_names",
            "similarity",
        )
    )


def get_neighborhoods(graph: Graph, proteins: DataFrame) -> DataFrame:
    """Return the incident edges of each distinct protein in ``proteins``, with endpoint labels."""
    query_nodes = graph.nodes.select("protein_id", "ec_number").join(
        proteins, "protein_id", "semi"
    )
    incident_edges = graph.edges.selectExpr(
        "*", "explode(array_distinct(array(src, dst))) AS protein_id"
    )
    neighbors = graph.nodes.selectExpr(
        "protein_id AS neighbor_id",
        "entry_name AS neighbor_entry_name",
        "ec_number AS neighbor_ec_number",
    )
    return (
        lookup_join(incident_edges, query_nodes, "protein_id")
        .withColumn("neighbor_id", expr("if(protein_id = src, dst, src)"))
        .join(neighbors, "neighbor_id")
        .selectExpr(
            "protein_id",
            "edge_id",
            "neighbor_id",
            "CASE src WHEN dst THEN 'self' WHEN protein_id THEN 'out' ELSE 'in' END AS direction",
            "similarity",
            "ec_number",
            "neighbor_entry_name",
            "neighbor_ec_number",
        )
    )


def find_highly_connected_nodes(
    graph: Graph, threshold: float, min_connections: int
) -> DataFrame:
    """Return the nodes with at least ``min_connections`` outgoing edges above ``threshold``.

    Results are sorted by ``connections`` in descending order.
    """
    strong_edges = graph.edges.filter(col("similarity") > threshold)
    return (
        strong_edges.join(graph.nodes.selectExpr("protein_id AS dst"), "dst", "semi")
        .groupBy(col("src").alias("protein_id"))
        .agg(count("*").alias("connections"))
        .filter(col("connections") >= min_connections)
        .join(graph.nodes, "protein_id")
        .select("protein_id", "entry_name", "connections")
        .orderBy(desc("connections"), "protein_id")
    )
