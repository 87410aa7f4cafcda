"""Compressed representation of all similar set pairs, for queries that only aggregate over them.

When a few frequent domains make millions of sets similar, there are too many pairs to enumerate.
However, sets with the same size and frequent domains form an equivalence class, or *kind*: they
are equally similar to any set with which they share no rare domain. Pairs are therefore stored as
links between kinds, plus correction links between the few sets that do share a rare domain.
Each set belongs to two *groups*, its kind and itself, and its neighbours combine those of both.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr

from protkin.functions.domains import set_digest
from protkin.operators.compositions import Compositions, aggregate_domain_sets
from protkin.operators.neighbors import Neighbors
from protkin.operators.skew import salted_join
from protkin.scratch import materialize

EXPLODE_GROUP_IDS_EXPR = "explode(array(set_id, kind_id)) AS group_id"


@dataclass(frozen=True)
class SimilarityLinks:
    """Compressed similar pairs among the domain sets in ``compositions``.

    Attributes:
        sets: materialized ``set_id`` and ``kind_id``, with ``proteins`` and ``labelled`` counts.
        pairs: materialized links from each ``group_id`` to each similar group (``other``),
            including self-links. For each protein in the other group, a link adds ``votes`` to the
            neighbour count and ``weight`` to the similarity sum. ``similarity`` is its raw score.
    """

    compositions: Compositions
    sets: DataFrame
    pairs: DataFrame

    def with_kinds(self, df: DataFrame) -> DataFrame:
        """Add the ``kind_id`` of each row's ``set_id``; rows without a set are dropped."""
        return self.compositions.attach(df, self.sets.select("set_id", "kind_id"))

    def tally(self, label_counts: DataFrame) -> DataFrame:
        """Aggregate neighbour ``votes``, ``weight`` and ``nearest`` per ``group_id`` and ``label``.

        ``label_counts`` has each label's protein count (``holders``) per ``set_id`` and ``kind_id``.
        """
        group_counts = (
            label_counts.selectExpr(EXPLODE_GROUP_IDS_EXPR, "label", "holders")
            .groupBy(expr("group_id AS other"), "label")
            .agg(expr("sum(holders) AS holders"))
        )
        neighbor_labels = salted_join(self.pairs, materialize(group_counts), "other")
        return neighbor_labels.groupBy("group_id", "label").agg(
            expr("sum(holders * votes) AS votes"),
            expr("sum(holders * weight) AS weight"),
            expr("max(similarity) AS nearest"),
        )


def build_similarity_links(neighbors: Neighbors) -> SimilarityLinks:
    """Build the links for an exact search, avoiding quadratic growth from frequent domains."""
    compositions = neighbors.compositions
    search = neighbors.search
    set_counts = aggregate_domain_sets(
        compositions.members, "count(1) AS proteins", "count(ec_number) AS labelled"
    )
    # The size suffix makes a kind id longer than any set id, so the two cannot collide.
    kind_id = concat(set_digest("frequent"), expr("binary(string(size(domains)))"))
    sets = materialize(
        search.census.with_frequent(set_counts).withColumn("kind_id", kind_id)
    )
    kinds_are_similar = search.threshold.admits("by_kinds")
    pairs = search.grouped_pairs(sets).selectExpr(
        "inline(array_distinct(array(struct(a group_id, b other), struct(b group_id, a other))))",
        "similarity",
        f"if({kinds_are_similar}, 0, 1) AS votes",
        f"similarity - if({kinds_are_similar}, by_kinds, 0) AS weight",
    )
    return SimilarityLinks(
        compositions, sets.drop("domains", "frequent"), materialize(pairs)
    )
