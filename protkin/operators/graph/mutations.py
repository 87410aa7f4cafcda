"""Graph mutations: upsert protein pairs, update and delete nodes, and compact edges.

Each function returns new rows without modifying its inputs. All mutations are idempotent.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from protkin.operators.graph.model import Graph
from protkin.operators.ranking import latest_per_key
from protkin.operators.skew import get_shuffle_partitions
from protkin.schemas import (
    EDGE_COLUMNS,
    NODE_COLUMNS,
    NODES,
    TABLE_SCHEMAS,
    VERSION_COLUMN_TYPES,
)

# Similarity is part of the key: the same protein pair with a different score is a parallel edge.
EDGE_KEY_COLUMNS = ["src", "dst", "similarity"]

# Aggregate for an edge table's high-water mark. New edge ids are assigned above it.
MAX_EDGE_ID_EXPR = "coalesce(max(edge_id), 0)"

# Columns overwritten by an update. Curation status, entry name and organism are not editable.
EDITABLE_PROPERTIES = (
    "protein_names",
    "gene_names",
    "seq_length",
    "aa_sequence",
    "ec_number",
    "domains",
    "num_domains",
)

# Number of independent edge id sequences (hash buckets) per shuffle partition.
_SERIES_PER_PARTITION = 4

# True if a node's `update` struct is at least as recent as its last applied edit.
IS_CURRENT_UPDATE = """update IS NOT NULL AND struct(update.edited_at, update.edit_id)
    >= struct(last_edited_at AS edited_at, last_edit_id AS edit_id)"""


def with_version_columns(nodes: DataFrame) -> DataFrame:
    """Select the node properties and version columns, adding missing version columns as null."""
    missing_exprs = (
        f"{dtype}(NULL) {c}"
        for c, dtype in VERSION_COLUMN_TYPES.items()
        if c not in nodes.columns
    )
    return nodes.selectExpr("*", *missing_exprs).select(
        *NODE_COLUMNS, *VERSION_COLUMN_TYPES
    )


def _load_rejection_reason() -> Column:
    return (
        when(isnull("protein1.protein_id"), "no source protein")
        .when(isnull("protein2.protein_id"), "no target protein")
        .when(isnull("similarity"), "no similarity")
    )


def valid_loads(loads: DataFrame) -> DataFrame:
    """Return the loads that have both protein ids and a similarity."""
    return loads.filter(_load_rejection_reason().isNull())


def invalid_loads(loads: DataFrame) -> DataFrame:
    """Return the rejected loads with their ``reason``, deduplicated by ``load_id``."""
    validated = loads.withColumn("reason", _load_rejection_reason())
    return validated.filter("reason IS NOT NULL").dropDuplicates(["load_id"])


def loaded_nodes(loads: DataFrame) -> DataFrame:
    """Return the latest version of each node in the valid loads, with its ``last_load_id``.

    Loads are applied in id order. Within a load, the source is applied before the target.
    """
    endpoints = (
        valid_loads(loads)
        .selectExpr("load_id", "posexplode(array(protein1, protein2)) AS (side, node)")
        .selectExpr("node.*", "load_id AS last_load_id", "side")
    )
    return latest_per_key(endpoints, "protein_id", ["last_load_id", "side"]).drop(
        "side"
    )


def extract_valid_edges(loads: DataFrame) -> DataFrame:
    """Return the distinct edges in the valid loads."""
    return (
        valid_loads(loads)
        .selectExpr(
            "protein1.protein_id AS src", "protein2.protein_id AS dst", "similarity"
        )
        .distinct()
    )


def upsert_nodes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` nodes (unique by id) into ``stored``, replacing matched rows in full."""
    unchanged = stored.join(incoming, "protein_id", "anti")
    return with_version_columns(unchanged).union(with_version_columns(incoming))


def merged_nodes(
    stored: DataFrame, incoming: DataFrame, bulk: bool = False
) -> DataFrame:
    """Return the rows to write for ``incoming`` nodes (unique by id), with their ``outcome``.

    Null version columns fall back to the stored values, and nodes older than the stored load are
    dropped. Stored nodes are prefiltered with a semi join, so a small batch never shuffles them.
    ``bulk`` skips the prefilter, which rescans ``incoming`` and does not help large loads.
    """
    versions = with_version_columns(stored).select(
        "protein_id", struct(*VERSION_COLUMN_TYPES).alias("known")
    )
    if not bulk:
        versions = versions.join(incoming, "protein_id", "semi")
    version_exprs = (
        f"coalesce({name}, known.{name}) AS {name}" for name in VERSION_COLUMN_TYPES
    )
    return (
        with_version_columns(incoming)
        .join(versions, "protein_id", "left")
        .filter("nvl(last_load_id >= known.last_load_id, true)")
        .selectExpr(
            *NODE_COLUMNS,
            *version_exprs,
            "nvl2(known, 'overwritten', 'created') AS outcome",
        )
    )


def with_outcomes(
    incoming: DataFrame, stored: DataFrame, key_columns: list[str], matched_outcome: str
) -> DataFrame:
    """Add ``outcome`` to ``incoming``: ``matched_outcome`` if the key is stored, else 'created'."""
    stored_keys = (
        stored.select(*key_columns)
        .distinct()
        .withColumn("outcome", lit(matched_outcome))
    )
    return incoming.join(stored_keys, key_columns, "left").fillna(
        "created", ["outcome"]
    )


def filter_new_edges(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``incoming`` edges that are not stored yet.

    Stored edges are prefiltered with a semi join, so a small batch never shuffles them.
    """
    return incoming.join(
        stored.join(incoming, EDGE_KEY_COLUMNS, "semi"), EDGE_KEY_COLUMNS, "anti"
    )


def number_edges(edges: DataFrame, after: DataFrame | int = 0) -> DataFrame:
    """Assign distinct new edges an ``edge_id`` above ``after`` (an id, or an edge table's max id).

    Ids are unique and deterministic for a given shuffle partition count, but not consecutive:
    edges are numbered per hash bucket, so no single task processes all edges, or all edges of a hub.
    The window sort also leaves each file in a few runs sorted by ``src``, enabling data skipping.
    """
    last_id = (
        lit(after)
        if isinstance(after, int)
        else after.selectExpr(MAX_EDGE_ID_EXPR).scalar()
    )
    num_buckets = get_shuffle_partitions(edges) * _SERIES_PER_PARTITION
    row_number = F.row_number().over(
        Window.partitionBy("series").orderBy(*EDGE_KEY_COLUMNS)
    )
    return (
        edges.withColumn("series", pmod(xxhash64(*EDGE_KEY_COLUMNS), num_buckets))
        .withColumn(
            "number", (row_number - 1).cast("long") * num_buckets + col("series") + 1
        )
        .withColumn("edge_id", col("number") + last_id)
        .select(*EDGE_COLUMNS)
    )


def compact_parallel_edges(edges: DataFrame) -> DataFrame:
    """Return the latest edge per ``src`` and ``dst``, with the number of ``dropped_edges``."""
    return edges.groupBy("src", "dst").agg(
        F.max("edge_id").alias("edge_id"),
        max_by("similarity", "edge_id").alias("similarity"),
        (count("*") - 1).alias("dropped_edges"),
    )


def compact_edits(edits: DataFrame) -> DataFrame:
    """Return the latest ``update`` by event time and a ``deleted`` flag per ``protein_id``."""
    update_struct = f"struct(edited_at, edit_id, {', '.join(EDITABLE_PROPERTIES)})"
    return (
        edits.filter("kind IN ('update', 'delete') AND protein_id IS NOT NULL")
        .groupBy("protein_id")
        .agg(
            expr(f"max({update_struct}) FILTER (WHERE kind = 'update') AS update"),
            expr("any(kind = 'delete') AS deleted"),
        )
    )


def apply_updates(nodes: DataFrame) -> DataFrame:
    """Apply each versioned node's ``update`` struct and record the edit, unless null or stale."""
    field_map = {name: name for name in EDITABLE_PROPERTIES}
    field_map |= {"last_edit_id": "edit_id", "last_edited_at": "edited_at"}
    values = {
        name: expr(f"if(current, update.{field}, {name})")
        for name, field in field_map.items()
    }
    flagged = nodes.withColumn("current", expr(IS_CURRENT_UPDATE))
    return flagged.withColumns(values).drop("update", "current")


def update_nodes(nodes: DataFrame, edits: DataFrame) -> DataFrame:
    """Return all nodes with their latest update applied, ignoring updates to unknown proteins."""
    updates = compact_edits(edits).drop("deleted")
    return apply_updates(
        with_version_columns(nodes).join(updates, "protein_id", "left")
    )


def updated_nodes(nodes: DataFrame, edits: DataFrame) -> DataFrame:
    """Return only the rows of :func:`update_nodes` that had an update applied."""
    matched = with_version_columns(nodes).join(
        compact_edits(edits).drop("deleted"), "protein_id"
    )
    return apply_updates(matched.filter(IS_CURRENT_UPDATE))


def build_edited_node(
    nodes: DataFrame, protein_id: str, values: Mapping[str, Any]
) -> DataFrame:
    """Return the node with this id, if any, with all editable properties set to ``values``."""
    if values.keys() != set(EDITABLE_PROPERTIES):
        raise ValueError(
            f"an update sets exactly these properties: {EDITABLE_PROPERTIES}"
        )
    literals = {
        name: lit(value).cast(TABLE_SCHEMAS[NODES][name].dataType)
        for name, value in values.items()
    }
    return (
        with_version_columns(nodes)
        .filter(col("protein_id") == protein_id)
        .withColumns(literals)
    )


def get_incident_edge_ids(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each distinct ``edge_id`` with an endpoint matching a ``protein_id`` in ``ids``."""
    endpoints = edges.selectExpr("edge_id", "explode(array(src, dst)) AS protein_id")
    return endpoints.join(ids, "protein_id", "semi").select("edge_id").distinct()


def get_deleted_ids(nodes: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the ``protein_id`` of each existing node targeted by a delete edit."""
    delete_ids = edits.filter("kind = 'delete'").select("protein_id").distinct()
    return nodes.select("protein_id").join(delete_ids, "protein_id", "semi")


def delete_nodes(graph: Graph, ids: DataFrame) -> Graph:
    """Remove the nodes whose ``protein_id`` is in ``ids``, along with their incident edges."""
    edges = graph.edges.join(ids.toDF("src"), "src", "anti").join(
        ids.toDF("dst"), "dst", "anti"
    )
    return Graph(
        graph.nodes.join(ids, "protein_id", "anti"), edges.select(*graph.edges.columns)
    )
