"""Build graph nodes and edges from protein similarity pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    expr,
    map_from_entries,
    pmod,
    struct,
    xxhash64,
)

from protkin.operators.annotation import (
    best_donor,
    first_donor,
    plurality_numbers,
    resolve_labels,
)
from protkin.operators.compositions import Compositions
from protkin.operators.graph.model import Graph
from protkin.operators.listing import KeyTierLookup
from protkin.operators.neighbors import (
    PROTEIN_COUNT_EXPR,
    Neighbors,
    symmetrize_pairs,
    expand_to_protein_pairs,
)
from protkin.schemas import NODE_COLUMNS
from protkin.scratch import materialize

# Approximate limit on both the source nodes per tile and the edges per source within a tile.
TILE_SIDE = 128

# Only a set's self-pair has similarity 1. Subtract one there so a protein does not count itself.
_DEGREE = "sum(other.proteins - int(similarity = 1)) AS degree"


def build_annotated_graph(
    proteins: DataFrame, neighbors: Neighbors, min_donor_similarity: float = 0.0
) -> Graph:
    """Build a labelled graph of the ``proteins`` that have at least one neighbour.

    Nodes carry the final label as ``ec_number``, plus ``own_ec_number``, the label's ``origin``
    and their ``degree``. Edges have no ``edge_id`` yet. Neighbours below ``min_donor_similarity``
    keep their edges but do not propagate labels. Names and sequences are joined only after the
    similarity search.
    """
    compositions = neighbors.compositions
    all_pairs = neighbors.set_pairs(PROTEIN_COUNT_EXPR, f"{first_donor()} AS donor")
    # Drop self-pairs of single-protein sets, which produce neither an edge nor a label.
    set_pairs = materialize(all_pairs.filter("similarity < 1 OR a.proteins > 1"))
    donor_expr = best_donor(
        "other.donor", f"similarity >= {float(min_donor_similarity)!r}D"
    )
    set_stats = (
        symmetrize_pairs(set_pairs)
        .groupBy("own.set_id")
        .agg(expr(_DEGREE), expr(f"{donor_expr} AS nearest"))
        .filter("degree > 0")
        .select("set_id", "degree", "nearest.*")
    )
    labels = resolve_labels(
        compositions.attach(compositions.members, set_stats)
    ).selectExpr("protein_id", "final_ec_number AS ec_number", "origin", "degree")
    nodes = (
        proteins.withColumnRenamed("ec_number", "own_ec_number")
        .join(labels, "protein_id")
        .select(*NODE_COLUMNS, "own_ec_number", "origin", "degree")
    )
    return Graph(nodes, _build_edges(compositions, set_pairs))


def build_plurality_graph(neighbors: Neighbors) -> Graph:
    """Build a graph in which unlabelled nodes get EC numbers by plurality vote of their neighbours.

    Similar to :func:`build_annotated_graph`, but for members with a nullable ``ec_numbers`` array.
    """
    compositions = neighbors.compositions
    set_pairs = materialize(neighbors.set_pairs(PROTEIN_COUNT_EXPR))
    symmetric_pairs = symmetrize_pairs(set_pairs)
    degrees = (
        symmetric_pairs.groupBy("own.set_id").agg(expr(_DEGREE)).filter("degree > 0")
    )
    set_stats = degrees.join(
        plurality_numbers(compositions, symmetric_pairs), "set_id", "left"
    )
    origin_cases = (
        "CASE WHEN ec_numbers IS NOT NULL THEN 'own' WHEN winners IS NULL THEN 'none'"
    )
    nodes = compositions.attach(compositions.members, set_stats).selectExpr(
        "protein_id",
        "domains",
        "size(domains) AS num_domains",
        "coalesce(ec_numbers, winners, array()) AS ec_numbers",
        f"{origin_cases} ELSE 'propagated' END AS origin",
        "degree",
    )
    return Graph(nodes, _build_edges(compositions, set_pairs))


def _build_edges(compositions: Compositions, set_pairs: DataFrame) -> DataFrame:
    return expand_to_protein_pairs(compositions, set_pairs).toDF(
        "src", "dst", "similarity"
    )


def denormalize_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one wide row per edge with both endpoints' properties (``a_*``, ``b_*``) and labels.

    Joining each endpoint in turn would shuffle a sequence for every edge. Instead, edges with
    shared endpoints are grouped into tiles, each node is sent once to every tile that references
    it, and the wide rows are built after the last shuffle. This also keeps a family's rows
    together, so they compress well. The nodes' ``degree`` affects only the tile size.
    """
    properties = [
        name for name in NODE_COLUMNS if name not in ("protein_id", "ec_number")
    ]
    tiles = _tile_edges(nodes, edges)
    ids_expr = "explode(array_union(fans.src, flatten(fans.links).dst)) AS protein_id"
    node_properties = _collect_by_key(
        nodes, ["protein_id"], [*properties, "ec_number"], "node"
    )
    tile_nodes = (
        tiles.selectExpr("tile", ids_expr)
        .hint("merge")
        .join(node_properties, "protein_id")
    )
    endpoints = _collect_by_key(tile_nodes, ["tile"], ["protein_id", "node"], "ends")
    return (
        tiles.hint("merge")
        .join(endpoints.withColumn("ends", map_from_entries("ends")), "tile")
        .selectExpr("ends", "inline(fans)")
        .selectExpr("*", "explode(ends[src]) AS a")
        .selectExpr("ends", "src", "a", "inline(links)")
        .selectExpr("*", "explode(ends[dst]) AS b")
        .selectExpr(
            "src AS a_protein_id",
            "dst AS b_protein_id",
            "similarity AS jaccard_similarity",
            *(
                f"{side}.{name} AS {side}_{name}"
                for side in "ab"
                for name in properties
            ),
            *(f"{side}.ec_number AS final_ec_number_{side}" for side in "ab"),
        )
    )


def _tile_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each edge to one ``tile`` of adjacency lists (``fans`` of ``src`` and ``links``).

    Edges point to the larger id, so a family's adjacency lists usually share the same maximum
    target and are grouped by it. Salting splits both the adjacency list of a high-degree source
    and the group of lists under a high-degree target.
    """
    tier_expr = f"shiftleft(1L, int(ceil(log2(max(degree) / {TILE_SIDE})))) AS grade"
    hubs = nodes.filter(col("degree") > TILE_SIDE)
    tiers = KeyTierLookup.of(
        hubs.groupBy(expr("xxhash64(protein_id) AS key")).agg(expr(tier_expr))
    )

    def add_salt(rows: DataFrame, hub_col: str, other_col: str) -> DataFrame:
        with_slices = tiers.look_up(
            rows, f"xxhash64({hub_col})", {n: n for n in tiers.grades}, 1, "slices"
        )
        return with_slices.withColumn("slice", pmod(xxhash64(other_col), "slices"))

    adjacency = _collect_by_key(
        add_salt(edges, "src", "dst"), ["src", "slice"], ["dst", "similarity"], "links"
    )
    salted = add_salt(
        adjacency.withColumn("target", array_max("links.dst")), "target", "src"
    )
    tiled = salted.withColumn("tile", xxhash64("target", "slice"))
    return _collect_by_key(tiled, ["tile"], ["src", "links"], "fans")


def _collect_by_key(
    rows: DataFrame, keys: list[str], columns: list[str], name: str
) -> DataFrame:
    """Collect ``columns`` into an array of structs per key.

    Repartitions first because partial aggregation would not reduce the shuffle size.
    """
    grouped = rows.select(*keys, *columns).repartition(*keys).groupBy(*keys)
    return grouped.agg(collect_list(struct(*columns)).alias(name))
