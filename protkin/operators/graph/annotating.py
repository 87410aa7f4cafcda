"""Annotate proteins from precomputed pairs, without running a similarity search."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from protkin.functions.labels import majority_label
from protkin.operators.ranking import top_n_per_group


def neighbor_links(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each neighbour's ``donor_id``, ``ec_number`` and ``similarity`` per ``protein_id``.

    Pairs are treated as undirected and deduplicated by keeping the highest similarity. Self-pairs
    and pairs with a protein missing from ``labels`` are dropped.
    """
    return (
        pairs.filter("src != dst")
        .selectExpr(
            "stack(2, src, dst, dst, src) AS (protein_id, donor_id)", "similarity"
        )
        .join(labels.selectExpr("protein_id AS donor_id", "ec_number"), "donor_id")
        .join(labels.select("protein_id"), "protein_id", "semi")
        .groupBy("protein_id", "donor_id", "ec_number")
        .agg(expr("max(similarity) AS similarity"))
    )


def annotate_from_pairs(
    pairs: DataFrame,
    labels: DataFrame,
    n_neighbors: int = 1,
    min_similarity: float | None = None,
) -> DataFrame:
    """Run :func:`annotate_from_links` on an edge table with ``src``, ``dst`` and ``similarity``."""
    return annotate_from_links(
        neighbor_links(pairs, labels), labels, n_neighbors, min_similarity
    )


def annotate_from_links(
    links: DataFrame,
    labels: DataFrame,
    n_neighbors: int = 1,
    min_similarity: float | None = None,
) -> DataFrame:
    """Return the existing, predicted and final EC number for each ``protein_id`` in ``labels``.

    ``donors`` counts the labelled neighbours at or above ``min_similarity``. ``annotation`` is the
    most common label among the ``n_neighbors`` most similar donors, and ``donor_id`` is the most
    similar donor with that label. Ties are broken by highest similarity, then by smallest id.
    Existing labels are never overwritten.
    """
    if n_neighbors < 1:
        raise ValueError("the number of neighbours must be at least 1")
    donors = links.filter("ec_number IS NOT NULL")
    if min_similarity is not None:
        donors = donors.filter(col("similarity") >= min_similarity)
    order_by = [desc("similarity"), "donor_id"]
    nearest = top_n_per_group(donors, ["protein_id"], order_by, n_neighbors)
    selected_donors = (
        nearest.groupBy("protein_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, donor_id, ec_number, similarity))) top"
            )
        )
        .select(
            "protein_id",
            col("top")[-majority_label(col("top"))["precedence"]].alias("donor"),
        )
    )
    return (
        labels.select("protein_id", "ec_number")
        .join(donors.groupBy("protein_id").count(), "protein_id", "left")
        .join(selected_donors, "protein_id", "left")
        .selectExpr(
            "protein_id",
            "ec_number AS own_ec_number",
            "nvl(count, 0) AS donors",
            "donor.donor_id",
            "donor.similarity AS donor_similarity",
            "donor.ec_number AS annotation",
            "coalesce(ec_number, donor.ec_number) AS final_ec_number",
        )
    )
