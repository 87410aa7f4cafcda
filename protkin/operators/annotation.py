"""Annotate proteins with the EC numbers of their neighbours.

Unlabelled proteins with the same composition share the same labelled neighbours, so labels are
selected once per composition and joined back to the proteins. Tie-breaking is deterministic, which
makes results independent of partitioning and retries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, explode, expr, rank

from protkin.functions import labels
from protkin.operators.compositions import Compositions
from protkin.operators.links import (
    EXPLODE_GROUP_IDS_EXPR,
    SimilarityLinks,
    build_similarity_links,
)
from protkin.operators.neighbors import (
    Neighbors,
    expand_matching_pairs,
    collect_ranked_neighbors,
    find_neighbor_sets,
)
from protkin.operators.ranking import top_n_per_group
from protkin.operators.skew import SkewedRows, salted_join, lookup_join
from protkin.scratch import materialize, read_scratch_tables, save

_LABELLED_PAIR_COLUMNS = (
    "a.protein_id AS a_protein_id",
    "b.protein_id AS b_protein_id",
    "similarity AS jaccard_similarity",
    "a.ec_number AS a_ec_number",
    "b.ec_number AS b_ec_number",
)


def first_donor() -> str:
    """Build a SQL aggregate that selects a set's labelled member with the smallest id, or null."""
    donor_expr = "struct(protein_id AS donor_id, ec_number AS annotation)"
    return f"min({donor_expr}) FILTER (WHERE ec_number IS NOT NULL)"


def best_donor(donor_col: str, condition: str) -> str:
    """Build a SQL aggregate that selects the most similar :func:`first_donor` of sets, or null."""
    candidate_expr = f"struct(-similarity AS rank, {donor_col}.donor_id, {donor_col}.annotation, similarity)"
    return (
        f"min({candidate_expr}) FILTER (WHERE {donor_col} IS NOT NULL AND {condition})"
    )


def nearest_donors(neighbors: Neighbors, targets: DataFrame) -> DataFrame:
    """Return the nearest ``donor_id``, ``annotation`` and ``similarity`` per target ``set_id``."""
    return neighbors.nearest(targets, neighbors.compositions.labelled, 1).selectExpr(
        "set_id",
        "neighbor_id AS donor_id",
        "neighbor_ec_number AS annotation",
        "similarity",
    )


def resolve_labels(df: DataFrame) -> DataFrame:
    """Resolve each row's label from its ``ec_number`` and the :func:`nearest_donors` columns.

    The donor columns are replaced by ``final_ec_number``, ``origin`` ('own', 'propagated' or
    'none'), ``donor_id`` and ``donor_similarity``. Existing labels are never overwritten.
    """
    origin_expr = (
        "CASE WHEN ec_number IS NOT NULL THEN 'own' WHEN annotation IS NULL THEN 'none'"
    )
    return df.selectExpr(
        "* EXCEPT (donor_id, annotation, similarity)",
        "coalesce(ec_number, annotation) AS final_ec_number",
        f"{origin_expr} ELSE 'propagated' END AS origin",
        "if(ec_number IS NULL, donor_id, NULL) AS donor_id",
        "if(ec_number IS NULL, similarity, NULL) AS donor_similarity",
    )


def assign_final_labels(neighbors: Neighbors, members: DataFrame) -> DataFrame:
    """Assign each member its existing label, falling back to its nearest labelled neighbour's."""
    donors = nearest_donors(neighbors, members.filter("ec_number IS NULL"))
    return resolve_labels(neighbors.compositions.attach(members, donors, "left"))


def new_annotations(neighbors: Neighbors) -> DataFrame:
    """Return the nearest labelled neighbour of each unlabelled protein that has one."""
    unlabelled = neighbors.compositions.unlabelled
    annotated = neighbors.compositions.attach(
        unlabelled, nearest_donors(neighbors, unlabelled)
    )
    return annotated.select("protein_id", "donor_id", "annotation", "similarity")


def labelled_neighbor_lists(neighbors: Neighbors) -> DataFrame:
    """Return each protein's labelled neighbours as parallel arrays, nearest first.

    ``annotation`` is the nearest neighbour's label. Arrays are collected once per composition and
    are as large as the requested output rows. If only the label is needed, use
    :func:`assign_final_labels`, which avoids collecting arrays.
    """
    compositions = neighbors.compositions
    donors = compositions.labelled.filter("set_id IS NOT NULL")
    candidates = neighbors.offers(
        compositions.members, donors.select("protein_id", "ec_number", "domains")
    )
    neighbor_expr = "struct(-similarity AS rank, protein_id, ec_number, similarity)"
    per_set = candidates.groupBy("set_id").agg(
        expr(f"sort_array(collect_list({neighbor_expr})) AS ranked")
    )
    return (
        compositions.expand(per_set, compositions.members.drop("domains"))
        .filter("size(ranked) > int(ec_number IS NOT NULL)")
        .selectExpr(
            "protein_id", "filter(ranked, n -> n.protein_id != protein_id) AS ranked"
        )
        .selectExpr(
            "protein_id",
            "ranked.protein_id AS neighbors",
            "ranked.ec_number AS neighbor_ec_numbers",
            "ranked.similarity AS similarities",
            "ranked[0].ec_number AS annotation",
        )
    )


def pairs_with_label(neighbors: Neighbors) -> DataFrame:
    """Return the neighbour pairs in which at least one protein is labelled."""
    compositions = neighbors.compositions
    is_labelled = "ec_number IS NOT NULL"
    neighbor_sets = find_neighbor_sets(neighbors, is_labelled)
    pairs = expand_matching_pairs(
        compositions, neighbor_sets, compositions.members, is_labelled
    )
    return pairs.selectExpr(*_LABELLED_PAIR_COLUMNS)


def spot_check(neighbors: Neighbors, condition: str) -> DataFrame:
    """Return pairs for members matching ``condition``, with labels before and after annotation.

    The search is limited to two hops: those proteins' neighbours, and the neighbours' donors.
    """
    compositions = neighbors.compositions
    neighbor_sets = materialize(find_neighbor_sets(neighbors, condition))
    neighbor_members = compositions.attach(
        compositions.members, neighbor_sets.selectExpr("set_b set_id").distinct()
    )
    labelled = assign_final_labels(neighbors, neighbor_members).drop(
        "domains", "origin", "donor_id"
    )
    return expand_matching_pairs(
        compositions, neighbor_sets, materialize(labelled), condition
    ).selectExpr(
        *_LABELLED_PAIR_COLUMNS,
        "a.final_ec_number AS final_ec_number_a",
        "b.final_ec_number AS final_ec_number_b",
    )


def majority_vote(neighbors: Neighbors, n_neighbors: int) -> DataFrame:
    """Annotate unlabelled proteins with the most common label of the ``n_neighbors`` nearest donors."""
    compositions = neighbors.compositions
    majority_labels = (
        collect_ranked_neighbors(
            neighbors.nearest(
                compositions.unlabelled, compositions.labelled, n_neighbors
            )
        )
        .withColumn("winner", labels.majority_label(col("nearest")))
        .selectExpr(
            "set_id",
            "winner.ec_number AS annotation",
            "winner.votes",
            "size(nearest) AS voters",
            "winner.similarity AS best_similarity",
        )
    )
    unlabelled = compositions.unlabelled.select("set_id", "protein_id")
    return compositions.attach(unlabelled, majority_labels).drop("set_id")


def consensus_ec_prefixes(
    neighbors: Neighbors, n_neighbors: int, min_agreement: float
) -> DataFrame:
    """Return the most specific consensus EC prefix for each unlabelled protein.

    A prefix qualifies if the fraction of the ``n_neighbors`` nearest donors sharing it is at least
    ``min_agreement``. Disagreement at the deeper levels yields a partial EC number such as
    '2.7.-.-'. Ties in specificity are broken by most ``votes``, then by smallest EC number.
    """
    compositions = neighbors.compositions
    nearest = neighbors.nearest(
        compositions.unlabelled, compositions.labelled, n_neighbors
    )
    order_by = [desc("level"), desc("votes"), "branch"]
    consensus_prefixes = (
        nearest.selectExpr("*", "count(1) OVER (PARTITION BY set_id) AS voters")
        .withColumn("branch", explode(labels.ec_branches("neighbor_ec_number")))
        .groupBy("set_id", "voters", "branch")
        .agg(expr("count(1) AS votes"))
        .filter(col("votes") / col("voters") >= min_agreement)
        .withColumn("level", labels.branch_level("branch"))
    )
    padding_expr = (
        f"repeat('.{labels.UNKNOWN_EC_LEVEL}', {len(labels.EC_LEVELS)} - level)"
    )
    return compositions.attach(
        compositions.unlabelled,
        top_n_per_group(consensus_prefixes, ["set_id"], order_by, 1),
    ).selectExpr(
        "protein_id",
        f"branch || {padding_expr} AS annotation",
        "level",
        "votes",
        "voters",
    )


def _count_own_labels(links: SimilarityLinks) -> DataFrame:
    """Count the labelled members (``holders``) per set and ``label``."""
    label_counts = links.compositions.labelled.groupBy("set_id", "ec_number").count()
    return links.with_kinds(label_counts.toDF("set_id", "label", "holders"))


def weighted_scores(neighbors: Neighbors) -> DataFrame:
    """Score each individual EC number found among an unlabelled protein's neighbours.

    ``votes`` counts the neighbours with that EC number and ``weight`` sums their similarities.
    ``relevance`` is that weight divided by the total weight of neighbours with any EC number.
    """
    compositions = neighbors.compositions
    links = build_similarity_links(neighbors)
    # Each neighbour also votes for a null sentinel candidate, which accumulates the total weight.
    total_weight_expr = (
        "max(if(candidate_ec IS NULL, weight, NULL)) OVER (PARTITION BY set_id)"
    )
    group_votes = links.tally(
        _count_own_labels(links)
        .withColumn("numbers", labels.ec_numbers("label"))
        .filter("size(numbers) > 0")
        .withColumn("label", expr("explode(array_append(numbers, string(NULL)))"))
    )
    targets = links.sets.filter("proteins > labelled").selectExpr(
        "set_id", EXPLODE_GROUP_IDS_EXPR
    )
    scores = (
        salted_join(targets, materialize(group_votes), "group_id")
        .groupBy("set_id", expr("label AS candidate_ec"))
        .agg(expr("sum(votes) AS votes"), expr("sum(weight) AS weight"))
        .selectExpr("*", f"weight / {total_weight_expr} AS relevance")
        .filter("candidate_ec IS NOT NULL")
    )
    unlabelled = compositions.unlabelled.select("set_id", "protein_id")
    return compositions.expand(scores, unlabelled).select(
        "protein_id", "candidate_ec", "votes", "weight", "relevance"
    )


def plurality_numbers(compositions: Compositions, links: DataFrame) -> DataFrame:
    """Return the most common neighbour EC numbers per ``set_id`` as ``winners``, including ties.

    Members must have an ``ec_numbers`` array. ``links`` holds materialized set pairs in both
    directions.
    """
    ec_counts = (
        compositions.members.selectExpr(
            "set_id AS other_set", "explode(ec_numbers) AS number"
        )
        .groupBy("other_set", "number")
        .count()
    )
    linked_sets = links.selectExpr("own.set_id", "other.set_id AS other_set")
    vote_rank = rank().over(Window.partitionBy("set_id").orderBy(desc("votes")))
    return (
        lookup_join(linked_sets, ec_counts, "other_set")
        .groupBy("set_id", "number")
        .agg(expr("sum(count) AS votes"))
        .withColumn("rank", vote_rank)
        .filter("rank = 1")
        .groupBy("set_id")
        .agg(expr("sort_array(collect_list(number)) AS winners"))
    )


def propagate_labels(neighbors: Neighbors) -> DataFrame:
    """Propagate labels one hop at a time until no more proteins can be labelled.

    At each hop, an unlabelled protein is assigned the most common label among its labelled
    neighbours. Ties are broken by highest similarity, then by smallest label. Returns each
    member's ``ec_number`` and the hop (``round_no``) at which it was assigned. Only the frontier
    (proteins labelled in the previous hop) votes, as no others can have unlabelled neighbours.
    """
    compositions = neighbors.compositions
    links = build_similarity_links(neighbors)
    targets = links.sets.selectExpr(
        "set_id", "kind_id", "proteins - labelled AS holders"
    )
    targets = SkewedRows(targets.filter("holders > 0"), "kind_id")
    hop_tables = [
        save(
            _select_plurality_labels(
                targets, links.tally(_count_own_labels(links)), hop=1
            )
        )
    ]
    while hop_tables[-1].rows:
        candidates = _select_plurality_labels(
            targets, links.tally(hop_tables[-1].frame), hop=len(hop_tables) + 1
        )
        hop_tables.append(
            save(candidates.join(read_scratch_tables(hop_tables), "set_id", "anti"))
        )
    return compositions.attach(
        compositions.members, read_scratch_tables(hop_tables), "left"
    ).selectExpr(
        "protein_id",
        "coalesce(ec_number, label) AS ec_number",
        "if(ec_number IS NULL, hop, 0) AS round_no",
    )


def _select_plurality_labels(
    targets: SkewedRows, group_votes: DataFrame, hop: int
) -> DataFrame:
    """Select the label with the most votes for each target set.

    The candidates are the top label for the set's ``kind_id`` and every label with set-level
    votes. Set-level votes are added to the kind-level votes for the same label.
    """
    top_label_expr = "min(struct(-votes AS a, -nearest AS b, label, votes, nearest))"
    top_kind_labels = group_votes.groupBy(expr("group_id AS kind_id")).agg(
        expr(f"{top_label_expr} AS best")
    )
    kind_votes = group_votes.selectExpr(
        "group_id kind_id", "label", "votes AS v", "nearest AS n"
    )
    set_candidates = (
        targets.rows.join(group_votes.withColumnRenamed("group_id", "set_id"), "set_id")
        .join(kind_votes, ["kind_id", "label"], "left")
        .selectExpr(
            *targets.rows.columns, "label", "votes + nvl(v, 0)", "greatest(nearest, n)"
        )
    )
    kind_candidates = (
        targets.join(top_kind_labels)
        .select(*targets.rows.columns, "best.*")
        .drop("a", "b")
    )
    return (
        kind_candidates.union(set_candidates)
        .groupBy(*targets.rows.columns)
        .agg(expr(f"{top_label_expr}.label AS label"), expr(f"{hop} AS hop"))
    )
