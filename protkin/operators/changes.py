"""Compute how a feed of new and updated proteins changes similarity edges and annotations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, when

from protkin.functions.domains import domain_list
from protkin.operators.compositions import Compositions, group_by_composition
from protkin.operators.neighbors import (
    Neighbors,
    expand_matching_pairs,
    find_neighbor_sets,
)
from protkin.operators.proteins import deduplicate_entries, get_latest_deliveries

_STATES = ("old", "new")


def protein_versions(entries: DataFrame, deliveries: DataFrame) -> Compositions:
    """Combine protein versions from before and after the deliveries so one search covers both.

    ``in_old`` and ``in_new`` flag the state a version belongs to; both are true for proteins that
    are not ``in_feed``. ``moved`` is true if the domain text differs between the two states.
    """
    version_expr = "struct(ec_number, interpro)"
    old_versions = deduplicate_entries(entries).selectExpr(
        "accession", f"{version_expr} AS old"
    )
    new_versions = get_latest_deliveries(
        deliveries.select(
            "accession", "published_at", "delivery_id", "ec_number", "interpro"
        )
    ).selectExpr("accession", f"{version_expr} AS new")
    versions = (
        old_versions.join(new_versions, "accession", "full")
        .selectExpr(
            "accession AS protein_id",
            "new IS NOT NULL AS in_feed",
            "new IS NOT NULL AND old.interpro IS DISTINCT FROM new.interpro AS moved",
            "inline(array(struct(old v, true, new IS NULL), struct(new v, false, true)))"
            " AS (version, in_old, in_new)",
        )
        .filter("version IS NOT NULL")
        .select(
            "*", "version.ec_number", domain_list("version.interpro").alias("domains")
        )
    )
    return group_by_composition(versions.drop("version"))


def pair_changes(neighbors: Neighbors) -> DataFrame:
    """Return the edges that are 'added', 'removed' or 'rescored' between the old and new states.

    An edge can only change if a protein's domains changed (``moved``), so the search is limited to
    those proteins' neighbours.
    """
    members = neighbors.compositions.members.drop("in_feed", "ec_number")
    change_kind = (
        when(isnull("old_similarity"), "added")
        .when(isnull("new_similarity"), "removed")
        .otherwise("rescored")
    )
    return (
        expand_matching_pairs(
            neighbors.compositions,
            find_neighbor_sets(neighbors, "moved"),
            members,
            "moved",
        )
        .groupBy(expr("a.protein_id AS protein1"), expr("b.protein_id AS protein2"))
        .agg(
            expr(
                "max(similarity) FILTER (WHERE a.in_old AND b.in_old) AS old_similarity"
            ),
            expr(
                "max(similarity) FILTER (WHERE a.in_new AND b.in_new) AS new_similarity"
            ),
        )
        .filter("old_similarity IS DISTINCT FROM new_similarity")
        .withColumn("change_kind", change_kind)
        .select(
            "protein1", "protein2", "change_kind", "old_similarity", "new_similarity"
        )
    )


def annotation_changes(neighbors: Neighbors) -> DataFrame:
    """Return the proteins whose final label differs between the old and new states."""
    compositions = neighbors.compositions
    old_annotations, new_annotations = (
        neighbors.nearest(
            compositions.unlabelled.filter(f"in_{state}"),
            compositions.labelled.filter(f"in_{state}"),
            count=1,
        ).selectExpr("set_id", f"neighbor_ec_number AS {state}")
        for state in _STATES
    )
    annotations = old_annotations.join(new_annotations, "set_id", "full")
    final_label_exprs = (
        expr(
            f"max(coalesce(ec_number, {state})) FILTER (WHERE in_{state}) AS {state}_ec_number"
        )
        for state in _STATES
    )
    return (
        compositions.attach(compositions.members, annotations, "left")
        .filter("in_feed OR old IS DISTINCT FROM new")
        .groupBy("protein_id", "in_feed")
        .agg(*final_label_exprs)
        .filter("old_ec_number IS DISTINCT FROM new_ec_number")
        .select("protein_id", "old_ec_number", "new_ec_number", "in_feed")
    )
