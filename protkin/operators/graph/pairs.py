"""Find related pairs of stored edges or nodes without cross joins."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, expr, isnotnull, xxhash64

from protkin.functions.domains import domain_set, jaccard
from protkin.operators.graph.model import Graph
from protkin.operators.ranking import top_n_overall, top_n_per_group
from protkin.operators.skew import salted_join, lookup_join
from protkin.scratch import materialize

# Absolute tolerance for comparing stored and recomputed scores.
SCORE_TOLERANCE = 1e-9


def rescore_edges(graph: Graph) -> DataFrame:
    """Rescore each edge from its nodes' current domains and flag ``outdated`` stored scores."""
    domain_sets = graph.nodes.select("protein_id", domain_set("domains"))
    difference = F.abs(col("stored_similarity") - col("current_similarity"))
    return (
        graph.edges.join(domain_sets.toDF("src", "src_domains"), "src", "left")
        .join(domain_sets.toDF("dst", "dst_domains"), "dst", "left")
        .select(
            "edge_id",
            "src",
            "dst",
            col("similarity").alias("stored_similarity"),
            jaccard("src_domains", "dst_domains").alias("current_similarity"),
        )
        .withColumn("outdated", difference > SCORE_TOLERANCE)
    )


def find_reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Return all ordered pairs of distinct edges where the second is the reverse of the first."""
    forward = edges.selectExpr(
        "edge_id AS edge1_id",
        "src AS protein1",
        "dst AS protein2",
        "similarity AS similarity1",
    )
    reverse = edges.selectExpr(
        "edge_id AS edge2_id",
        "dst AS protein1",
        "src AS protein2",
        "similarity AS similarity2",
    )
    # Join each pair in canonical order only, then add the mirrored rows.
    is_canonical = "protein1 <= protein2"
    return (
        salted_join(
            forward.filter(is_canonical),
            reverse.filter(is_canonical),
            "protein1",
            "protein2",
        )
        .filter("protein1 != protein2 OR edge1_id < edge2_id")
        .selectExpr("""stack(2,
                edge1_id, edge2_id, protein1, protein2, similarity1, similarity2,
                edge2_id, edge1_id, protein2, protein1, similarity2, similarity1)
            AS (edge1_id, edge2_id, protein1, protein2, similarity1, similarity2)""")
    )


def find_asymmetric_pairs(edges: DataFrame, min_difference: float) -> DataFrame:
    """Return the reciprocal pairs whose scores differ by more than ``min_difference``."""
    difference = F.abs(col("similarity1") - col("similarity2"))
    return find_reciprocal_pairs(edges).filter(difference > min_difference)


def similar_length_pairs(nodes: DataFrame, tolerance: int) -> DataFrame:
    """Return ordered pairs of same-organism nodes whose lengths differ by at most ``tolerance``.

    Joining on organism and length bucket avoids a Cartesian product within large organisms.
    Nodes whose length is not a plain integer are excluded.
    """
    if tolerance < 0:
        raise ValueError("the tolerance must not be negative")
    bucket_width = max(1, tolerance // 2)
    lengths = nodes.filter(
        isnotnull("organism") & col("seq_length").rlike(r"\A[0-9]{1,9}\z")
    ).select("protein_id", "organism", col("seq_length").try_cast("int"))
    min_bucket, max_bucket = (
        f"floor((length1 {sign} {tolerance:d}L) / {bucket_width})" for sign in "-+"
    )
    left = lengths.toDF("protein1", "organism", "length1").selectExpr(
        "*", f"explode(sequence({min_bucket}, {max_bucket})) AS bucket"
    )
    right = lengths.toDF("protein2", "organism", "length2").selectExpr(
        "*", f"floor(length2 / {bucket_width}) AS bucket"
    )
    return (
        salted_join(left, right, "organism", "bucket")
        .filter(f"protein1 != protein2 AND abs(length1 - length2) <= {tolerance:d}")
        .select("protein1", "protein2", "organism", "length1", "length2")
    )


def find_top_shared_domain_pairs(nodes: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` ordered node pairs by ``shared_domains``, with rank as ``place``.

    Duplicate domains in the first node's list count separately. A cheap lower-bound estimate sets
    a cutoff, and domains that cannot reach it are pruned before the join. The result is exact.
    """
    # Nodes with the same suffix from a domain onwards have the same overlap with any node they
    # first match on that domain. Ties are broken by id, so only the lowest ids are needed.
    postings = materialize(
        top_n_per_group(
            _build_shared_domain_postings(nodes),
            ["rest", "domain"],
            ["protein1"],
            limit + 1,
        )
    )
    sort_order = [desc("shared_domains"), "protein1", "protein2"]
    estimates = (
        postings.groupBy("protein1", expr("fellow AS protein2"))
        .agg(expr("sum(copies) AS shared_domains"))
        .orderBy(*sort_order)
        .take(limit)
    )
    pruned = (
        postings.filter(_can_reach_cutoff(estimates[-1]))
        if len(estimates) == limit > 0
        else postings
    )
    candidates = salted_join(
        pruned.select("domain", "protein1"),
        postings.selectExpr("domain", "protein1 AS protein2"),
        "domain",
    )
    domain_lists = nodes.select("protein_id", "domains")
    overlap_expr = "size(filter(domains1, domain -> array_contains(domains2, domain)))"
    scored = (
        candidates.drop("domain")
        .filter("protein1 != protein2")
        .distinct()
        .join(domain_lists.toDF("protein1", "domains1"), "protein1")
        .join(domain_lists.toDF("protein2", "domains2"), "protein2")
        .selectExpr("protein1", "protein2", f"{overlap_expr} AS shared_domains")
    )
    return top_n_overall(scored, sort_order, limit)


def _build_shared_domain_postings(nodes: DataFrame) -> DataFrame:
    """Return one row per node (``protein1``) and ``domain`` shared with another node (``fellow``).

    ``copies`` counts the domain's occurrences in the node's list. ``reach`` is the running total of
    ``copies``, most frequent domain first: an upper bound on the overlap with another node if this
    is their rarest shared domain. ``rest`` is a fingerprint of the domains and counts in that total.
    """
    occurrences = nodes.selectExpr(
        "protein_id AS protein1", "explode(domains) AS domain"
    )
    domain_stats = (
        occurrences.groupBy("domain")
        .agg(
            count("*").alias("frequency"),
            F.min("protein1").alias("first_holder"),
            F.max("protein1").alias("last_holder"),
        )
        .filter("first_holder != last_holder")
    )
    frequency_window = Window.partitionBy("protein1").orderBy(
        desc("frequency"), "domain"
    )
    return (
        lookup_join(occurrences, domain_stats, "domain")
        .withColumn(
            "fellow", expr("if(protein1 = first_holder, last_holder, first_holder)")
        )
        .repartition("protein1")
        .groupBy("protein1", "domain", "frequency", "fellow")
        .agg(count("*").alias("copies"))
        .select(
            "protein1",
            "domain",
            "fellow",
            "copies",
            F.sum("copies").over(frequency_window).alias("reach"),
            bit_xor(xxhash64("domain", "copies")).over(frequency_window).alias("rest"),
        )
    )


def _can_reach_cutoff(cutoff: Row) -> Column:
    """Return whether a posting could produce a pair ranked at least as high as ``cutoff``."""
    tie_penalty = (col("protein1") > cutoff.protein1).cast("int")
    return col("reach") >= cutoff.shared_domains + tie_penalty
