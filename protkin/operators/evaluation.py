"""Evaluate annotation and approximate search. Protein pairs are counted, never enumerated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    sort_array,
    transform,
    try_divide,
    when,
)

from protkin.functions.domains import domain_list
from protkin.functions.labels import (
    SIMILARITY_BANDS,
    branch_level,
    ec_branches,
    ec_pieces,
    majority_label,
    similarity_band,
)
from protkin.operators.annotation import nearest_donors, new_annotations
from protkin.operators.compositions import (
    Compositions,
    group_by_composition,
    aggregate_domain_sets,
)
from protkin.operators.graph.components import assign_set_components
from protkin.operators.links import EXPLODE_GROUP_IDS_EXPR, build_similarity_links
from protkin.operators.minhash import BandingConfig
from protkin.operators.neighbors import (
    PROTEIN_COUNT_EXPR,
    PROTEIN_PAIR_COUNT_EXPR,
    Neighbors,
    find_neighbors,
    find_k_nearest_neighbors,
    collect_ranked_neighbors,
)
from protkin.operators.profiling import unpivot_aggregates
from protkin.operators.ranking import top_n_overall
from protkin.operators.similarity import Threshold
from protkin.operators.skew import lookup_join
from protkin.scratch import materialize

_CLUSTER_LABEL_COLUMNS = ("component", "ec_numbers")


def stage_counts(entries: DataFrame, threshold: Threshold) -> DataFrame:
    """Return the ``row_count`` at each pipeline ``stage``, from raw export to annotated graph."""
    compositions = group_by_composition(
        entries.groupBy("accession", "ec_number", "interpro")
        .count()
        .select(
            col("count").alias("copies"),
            "ec_number",
            isnotnull("interpro").alias("has_interpro"),
            domain_list("interpro").alias("domains"),
        )
    )
    row_metrics = {
        "raw_rows": "sum(copies)",
        "proteins": "count(1)",
        "with_interpro": "count_if(has_interpro)",
    }
    # `near` includes the set's own members, so adjust the counts to exclude self-matches.
    set_metrics = {
        "with_domains": "sum(proteins)",
        "pairs": "sum(proteins * (near - 1)) DIV 2",
        "labelled_links": "sum(labelled * (near - 1))",
        "annotated": "sum(if(near_labelled > 0, proteins, 0) - if(near_labelled = 1, labelled, 0))",
        "nodes": "sum(if(near > 1, proteins, 0))",
        "isolated": "count_if(near = 1)",
    }
    links = build_similarity_links(find_neighbors(compositions, threshold))
    memberships = links.sets.selectExpr("*", EXPLODE_GROUP_IDS_EXPR)
    group_sizes = memberships.groupBy(expr("group_id AS other")).sum(
        "proteins", "labelled"
    )
    per_group = (
        lookup_join(
            links.pairs, group_sizes.toDF("other", "proteins", "labelled"), "other"
        )
        .groupBy("group_id")
        .agg(
            expr("sum(votes * proteins) near"),
            expr("sum(votes * labelled) near_labelled"),
        )
    )
    per_set = (
        lookup_join(memberships, per_group, "group_id")
        .groupBy("set_id", "proteins", "labelled")
        .agg(expr("sum(near) AS near"), expr("sum(near_labelled) AS near_labelled"))
    )
    input_counts = unpivot_aggregates(
        compositions.members, row_metrics, "stage", "row_count"
    )
    return input_counts.union(
        unpivot_aggregates(per_set, set_metrics, "stage", "row_count")
    )


def coverage(neighbors: Neighbors) -> DataFrame:
    """Compute the fraction of unlabelled proteins annotated, per ``organism`` and overall."""
    compositions = neighbors.compositions
    donors = nearest_donors(neighbors, compositions.unlabelled)
    per_organism = (
        compositions.attach(compositions.members, donors, "left")
        .groupBy(expr("coalesce(organism, '') AS organism"))
        .agg(
            expr("count(1) AS proteins"),
            expr("count_if(ec_number IS NULL) AS unannotated"),
            expr("count_if(ec_number IS NULL AND similarity IS NOT NULL) AS gained"),
        )
    )
    total_exprs = [
        f"coalesce(sum({name}), 0)" for name in ("proteins", "unannotated", "gained")
    ]
    return (
        per_organism.selectExpr("'organism' AS grain", "*")
        .union(per_organism.selectExpr("'all'", "''", *total_exprs))
        .withColumn("coverage", try_divide("gained", "unannotated"))
    )


def leave_one_out_annotations(neighbors: Neighbors) -> DataFrame:
    """Return each labelled member's ``annotation`` and ``similarity`` with its label held out."""
    nearest = find_k_nearest_neighbors(neighbors, neighbors.compositions.labelled, 1)
    return nearest.withColumnRenamed("neighbor_ec_number", "annotation")


def accuracy(neighbors: Neighbors) -> DataFrame:
    """Compute leave-one-out nearest-neighbour accuracy by similarity band and curation status."""
    has_overlap = arrays_overlap(ec_pieces("annotation"), ec_pieces("ec_number"))
    return (
        leave_one_out_annotations(neighbors)
        .groupBy(
            similarity_band(col("similarity")).alias("band"),
            col("reviewed").eqNullSafe("reviewed").alias("is_reviewed"),
        )
        .agg(
            F.count("*").alias("tested"),
            expr("count_if(annotation = ec_number) AS equal_labels"),
            count_if(has_overlap).alias("overlapping_labels"),
        )
        .withColumn("accuracy", col("equal_labels") / col("tested"))
    )


def accuracy_by_level(neighbors: Neighbors) -> DataFrame:
    """Compute leave-one-out nearest-neighbour accuracy by similarity band and EC hierarchy level.

    A protein is ``tested`` at each ``level`` specified by both its own and its neighbour's label.
    """

    def max_level(branches: Column | str) -> Column:
        return coalesce(array_max(transform(branches, branch_level)), lit(0))

    return (
        leave_one_out_annotations(neighbors)
        .withColumns(
            {"own": ec_branches("ec_number"), "given": ec_branches("annotation")}
        )
        .groupBy(
            similarity_band(col("similarity")).alias("band"),
            least(max_level("own"), max_level("given")).alias("known"),
            max_level(array_intersect("own", "given")).alias("agreed"),
        )
        .count()
        .selectExpr("*", "explode(slice(sequence(0, known), 2, known)) AS level")
        .groupBy("band", "level")
        .agg(
            expr("sum(count) AS tested"),
            expr("sum(if(level <= agreed, count, 0)) AS correct"),
        )
        .withColumn("accuracy", col("correct") / col("tested"))
    )


def compare_with_curated(neighbors: Neighbors, curated: DataFrame) -> DataFrame:
    """Compare each propagated label with the protein's sorted ``ec_numbers`` in ``curated``."""
    predicted = sort_array(array_distinct(ec_pieces("annotation")))
    verdict = (
        when(predicted == col("ec_numbers"), "equal")
        .when(arrays_overlap(predicted, "ec_numbers"), "overlap")
        .otherwise("different")
    )
    return (
        new_annotations(neighbors)
        .join(curated, "protein_id")
        .select(
            "protein_id",
            "annotation",
            "similarity",
            col("ec_numbers").alias("curated_ec_numbers"),
            verdict.alias("verdict"),
        )
    )


def score_clusters(
    compositions: Compositions, curated: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute pairwise precision and recall of the clusters at each threshold.

    Among ``curated`` proteins, pairs in the same cluster are compared with pairs that have equal
    ``ec_numbers``. Pair counts are derived from group sizes, and one search covers all thresholds.
    """
    links = build_similarity_links(
        find_neighbors(compositions, Threshold(min(thresholds)))
    )
    set_components = materialize(assign_set_components(links, thresholds))
    curated_members = compositions.members.select("protein_id", "set_id").join(
        curated, "protein_id"
    )
    contingency_counts = (
        compositions.attach(curated_members, set_components)
        .groupingSets(
            [
                ("threshold", *keys)
                for keys in (["component"], ["ec_numbers"], _CLUSTER_LABEL_COLUMNS)
            ],
            "threshold",
            *_CLUSTER_LABEL_COLUMNS,
        )
        .agg(
            expr("count(1) AS members"),
            expr("count(1) * (count(1) - 1) DIV 2 AS pairs"),
        )
    )
    cluster_sizes = set_components.groupBy("threshold", "component").agg(
        expr("sum(proteins) AS size")
    )
    has_cluster_and_label = "component IS NOT NULL AND ec_numbers IS NOT NULL"
    all_thresholds = links.sets.sparkSession.range(1, numPartitions=1).select(
        explode(lit([float(threshold) for threshold in thresholds])).alias("threshold")
    )
    return (
        contingency_counts.unionByName(cluster_sizes, allowMissingColumns=True)
        .unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            expr("count(size) AS clusters"),
            expr("nvl(max(size), 0) AS largest_cluster"),
            expr("nvl(sum(members) FILTER (WHERE component IS NULL), 0) AS curated"),
            expr(f"{_sum_pairs_where('ec_numbers IS NULL')} AS cluster_pairs"),
            expr(f"{_sum_pairs_where('component IS NULL')} AS function_pairs"),
            expr(f"{_sum_pairs_where(has_cluster_and_label)} AS agreeing_pairs"),
        )
        .withColumn("pair_precision", try_divide("agreeing_pairs", "cluster_pairs"))
        .withColumn("pair_recall", try_divide("agreeing_pairs", "function_pairs"))
    )


def search_vote_parameters(
    compositions: Compositions,
    neighbor_counts: Sequence[int],
    thresholds: Sequence[float],
) -> DataFrame:
    """Grid-search neighbour counts and thresholds using leave-one-out validation.

    One similarity search at the lowest threshold covers all combinations. ``chosen`` marks the one
    with the most correct predictions; ties are broken by fewer neighbours, then higher threshold.
    """
    param_grid = [
        (count, float(threshold))
        for count in neighbor_counts
        for threshold in thresholds
    ]
    param_structs = ", ".join(
        f"struct({n} AS n_neighbors, {t!r}D AS threshold)" for n, t in param_grid
    )
    neighbors = find_neighbors(compositions, Threshold(min(thresholds)))
    labelled = compositions.labelled
    nearest = collect_ranked_neighbors(
        neighbors.nearest(labelled, labelled, max(neighbor_counts) + 1)
    )
    eligible_expr = (
        "filter(nearest, n -> n.similarity > threshold AND n.neighbor_id != protein_id)"
    )
    # A placeholder row yields no prediction but keeps every parameter combination in the result.
    placeholder_row = labelled.sparkSession.range(1, numPartitions=1).select()
    scores = (
        compositions.attach(labelled, nearest)
        .unionByName(placeholder_row, allowMissingColumns=True)
        .selectExpr("*", f"inline(array({param_structs}))")
        .selectExpr("*", f"slice({eligible_expr}, 1, n_neighbors) AS voters")
        .withColumn("prediction", majority_label(col("voters"))["ec_number"])
        .groupBy("n_neighbors", "threshold")
        .agg(
            F.count("prediction").alias("predicted"),
            expr("count_if(prediction = ec_number) AS correct"),
        )
        .withColumn("accuracy", try_divide("correct", "predicted"))
    )
    order_by = [desc("correct"), "n_neighbors", desc("threshold")]
    ranked = top_n_overall(scores, order_by, len(param_grid))
    return ranked.withColumn("chosen", col("place") == 1).drop("place")


def recall_report(
    compositions: Compositions, threshold: Threshold, banding: BandingConfig
) -> DataFrame:
    """Run the exact and MinHash searches and compare their protein pairs by similarity band."""
    comparison = _compare_searches(
        find_neighbors(compositions, threshold).set_pairs(PROTEIN_COUNT_EXPR),
        find_neighbors(compositions, threshold, banding).set_pairs(PROTEIN_COUNT_EXPR),
        "similarity",
    )

    def build_band_struct(band: str) -> str:
        return f"""struct(
            '{band}' AS band,
            {_sum_pairs_where(f"band = '{band}' AND is_true")} AS true_pairs,
            {_sum_pairs_where(f"band = '{band}' AND is_true AND is_proposed")} AS found_pairs,
            {_sum_pairs_where(f"band = '{band}' AND NOT is_true")} AS false_pairs)"""

    return (
        comparison.withColumn("band", similarity_band(col("similarity")))
        .selectExpr(
            f"array({', '.join(map(build_band_struct, SIMILARITY_BANDS))}) AS bands"
        )
        .select(inline("bands"))
        .withColumn("recall", try_divide("found_pairs", "true_pairs"))
    )


def comparisons_saved(
    compositions: Compositions, threshold: Threshold, banding: BandingConfig
) -> DataFrame:
    """Return one row comparing the MinHash candidate pair count with total and true pair counts."""
    minhash_search = find_neighbors(compositions, threshold, banding).search
    comparison = _compare_searches(
        find_neighbors(compositions, threshold).set_pairs(PROTEIN_COUNT_EXPR),
        minhash_search.candidates(
            aggregate_domain_sets(compositions.members, PROTEIN_COUNT_EXPR)
        ),
    )
    n_proteins = compositions.proteins - compositions.without_domains
    return comparison.selectExpr(
        f"{n_proteins}L AS proteins",
        f"{n_proteins * (n_proteins - 1) // 2}L AS all_pairs",
        f"{_sum_pairs_where('is_true')} AS true_pairs",
        f"{_sum_pairs_where('is_proposed')} AS candidate_pairs",
        f"{_sum_pairs_where('is_true AND is_proposed')} AS found_pairs",
    ).withColumn("saved_share", 1 - try_divide("candidate_pairs", "all_pairs"))


def _compare_searches(
    true_pairs: DataFrame, candidate_pairs: DataFrame, *extra_cols: str
) -> DataFrame:
    """Merge both searches' set pairs, with ``is_true``, ``is_proposed`` and a ``pairs`` count."""
    pair_exprs = (
        "a.set_id AS set_a",
        "b.set_id AS set_b",
        f"{PROTEIN_PAIR_COUNT_EXPR} AS pairs",
        *extra_cols,
    )
    return (
        true_pairs.selectExpr(*pair_exprs, "true AS exact")
        .union(candidate_pairs.selectExpr(*pair_exprs, "false AS exact"))
        .groupBy("set_a", "set_b", "pairs", *extra_cols)
        .agg(expr("any(exact) AS is_true"), expr("any(NOT exact) AS is_proposed"))
    )


def _sum_pairs_where(condition: str) -> str:
    return f"coalesce(sum(pairs) FILTER (WHERE {condition}), 0)"
