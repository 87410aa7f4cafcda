"""Protein similarity operators, computed at the composition (domain set) level.

Only operators that return protein pairs expand set pairs to protein level. Rankings and counts
are computed per composition, so their cost does not depend on how many proteins share one.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from protkin.operators.compositions import Compositions, aggregate_domain_sets
from protkin.operators.minhash import BandingConfig
from protkin.operators.ranking import top_n_overall, top_n_per_group
from protkin.operators.similarity import Index, SimilaritySearch, Threshold

# Default similarity thresholds for annotation, family clustering, and listing close pairs.
NEIGHBOR_THRESHOLD = 0.2
STRONG_THRESHOLD = 0.5
CLOSE_THRESHOLD = 0.7
# Minimum similarity required to propagate a neighbor's label.
MIN_DONOR_SIMILARITY = 0.1

# An aggregate for :meth:`Neighbors.set_pairs`, and the number of protein pairs per resulting row.
PROTEIN_COUNT_EXPR = "count(1) AS proteins"
PROTEIN_PAIR_COUNT_EXPR = "if(a.set_id = b.set_id, a.proteins * (a.proteins - 1) DIV 2, a.proteins * b.proteins)"


@dataclass(frozen=True)
class Neighbors:
    """Protein compositions and the similarity search that defines their neighbors.

    Each method plans a separate search, restricted to the sets it needs.
    """

    compositions: Compositions
    search: SimilaritySearch

    def set_pairs(self, *agg_exprs: str) -> DataFrame:
        """Return each unordered pair of similar sets as structs ``a``, ``b`` and ``similarity``.

        Each struct holds ``set_id`` and the SQL aggregates ``agg_exprs`` over the set's members.
        Each set is also paired with itself to represent the pairs among its own members.
        """
        return self.search.pairs(
            aggregate_domain_sets(self.compositions.members, *agg_exprs)
        )

    def offers(self, query_members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Match each ``set_id`` in ``query_members`` to every similar row of ``candidates``.

        Candidates must have a ``domains`` column and be unique on their remaining columns.
        """
        return self.search.index(candidates).match(aggregate_domain_sets(query_members))

    def index_of(self, members: DataFrame, count: int) -> Index:
        """Index the ``members`` that can rank among the ``count`` nearest neighbors of any set."""
        with_domains = members.filter("set_id IS NOT NULL")
        top_members = top_n_per_group(
            with_domains, ["set_id"], ["protein_id"], count
        ).selectExpr(
            "protein_id AS neighbor_id", "ec_number AS neighbor_ec_number", "domains"
        )
        return self.search.index(top_members, best=count)

    def nearest(
        self, query_members: DataFrame, candidates: DataFrame, count: int
    ) -> DataFrame:
        """Return the ``count`` nearest ``candidates`` for each ``set_id`` in ``query_members``.

        The result has ``place``, ``neighbor_id``, ``neighbor_ec_number`` and ``similarity``.
        A set's own members are not excluded.
        """
        return keep_nearest(
            self.index_of(candidates, count).match(
                aggregate_domain_sets(query_members)
            ),
            count,
        )


def find_neighbors(
    compositions: Compositions,
    threshold: Threshold,
    banding: BandingConfig | None = None,
) -> Neighbors:
    """Build an exact neighbor search, or an approximate one if MinHash ``banding`` is given."""
    return Neighbors(
        compositions, SimilaritySearch(threshold, compositions.census, banding)
    )


def keep_nearest(matches: DataFrame, count: int) -> DataFrame:
    """Keep each set's top ``count`` matches by descending similarity, then id; add ``place``."""
    return top_n_per_group(
        matches, ["set_id"], [desc("similarity"), "neighbor_id"], count
    )


def collect_ranked_neighbors(nearest: DataFrame) -> DataFrame:
    """Collect each set's ``nearest`` neighbors into a small array sorted by rank."""
    neighbor_expr = (
        "struct(place, neighbor_id, neighbor_ec_number AS ec_number, similarity)"
    )
    return nearest.groupBy("set_id").agg(
        expr(f"sort_array(collect_list({neighbor_expr})) AS nearest")
    )


def symmetrize_pairs(set_pairs: DataFrame) -> DataFrame:
    """Emit set pairs in both directions (self-pairs once): ``similarity``, ``own``, ``other``."""
    return (
        set_pairs.selectExpr(
            "similarity", "stack(2, 1, a, b, 2, b, a) AS (side, own, other)"
        )
        .filter("side = 1 OR own.set_id != other.set_id")
        .drop("side")
    )


def expand_to_member_pairs(
    compositions: Compositions,
    set_pairs: DataFrame,
    members_a: DataFrame,
    members_b: DataFrame,
) -> DataFrame:
    """Expand set pairs into pairs of different proteins, as structs ``a`` and ``b``.

    ``a`` is one of ``members_a`` in ``set_a`` and ``b`` one of ``members_b`` in ``set_b``.
    """
    pairs = set_pairs.select("set_a", "set_b", "similarity")
    for side, members in (("a", members_a), ("b", members_b)):
        payload_cols = ", ".join(
            name for name in members.columns if name not in ("set_id", "domains")
        )
        keyed_members = members.selectExpr(
            f"set_id AS set_{side}", f"struct({payload_cols}) AS {side}"
        )
        pairs = compositions.expand(pairs, keyed_members, f"set_{side}").drop(
            f"set_{side}"
        )
    return pairs.filter("a.protein_id != b.protein_id")


def expand_to_protein_pairs(
    compositions: Compositions, set_pairs: DataFrame
) -> DataFrame:
    """Expand :meth:`Neighbors.set_pairs` into ``protein1`` < ``protein2`` and ``similarity``."""
    members = compositions.members.select("set_id", "protein_id")
    set_id_pairs = set_pairs.selectExpr(
        "a.set_id AS set_a", "b.set_id AS set_b", "similarity"
    )
    # Pairs within a set, and only those, have similarity 1 and appear in both orders. Keep one.
    return (
        expand_to_member_pairs(compositions, set_id_pairs, members, members)
        .filter("similarity < 1 OR a.protein_id < b.protein_id")
        .selectExpr(
            "least(a.protein_id, b.protein_id) AS protein1",
            "greatest(a.protein_id, b.protein_id) AS protein2",
            "similarity",
        )
    )


def all_pairs(neighbors: Neighbors) -> DataFrame:
    """Return each neighbor pair once, as ``protein1`` < ``protein2`` and ``similarity``."""
    return expand_to_protein_pairs(neighbors.compositions, neighbors.set_pairs())


def find_neighbor_sets(neighbors: Neighbors, condition: str) -> DataFrame:
    """Pair each ``set_a`` that has a member matching ``condition`` with each similar ``set_b``."""
    members = neighbors.compositions.members
    candidates = aggregate_domain_sets(members).withColumnRenamed("set_id", "set_b")
    return neighbors.offers(members.filter(condition), candidates).withColumnRenamed(
        "set_id", "set_a"
    )


def expand_matching_pairs(
    compositions: Compositions,
    neighbor_sets: DataFrame,
    members: DataFrame,
    condition: str,
) -> DataFrame:
    """Expand :func:`find_neighbor_sets` into member pairs where at least one meets ``condition``.

    Returns ``similarity`` and the members as structs ``a`` and ``b``, the smaller id first. Pairs
    in which neither protein matches are never generated.
    """
    flagged_members = members.selectExpr("*", f"{condition} AS chosen")
    return (
        expand_to_member_pairs(
            compositions,
            neighbor_sets,
            flagged_members.filter("chosen"),
            flagged_members,
        )
        .filter("a.protein_id < b.protein_id OR NOT b.chosen")
        .selectExpr(
            "if(a.protein_id < b.protein_id, a, b) AS a",
            "if(a.protein_id < b.protein_id, b, a) AS b",
            "similarity",
        )
    )


def find_k_nearest_neighbors(
    neighbors: Neighbors, members: DataFrame, count: int
) -> DataFrame:
    """Pair each protein in ``members`` with the ``count`` nearest other proteins among them."""
    nearest_per_set = neighbors.nearest(members, members, count + 1)
    # Drop the self-match and move later ranks up. Only equal sets with smaller ids rank before it.
    return (
        neighbors.compositions.attach(members, nearest_per_set)
        .withColumn(
            "place", expr("place - int(similarity < 1 OR neighbor_id > protein_id)")
        )
        .filter(f"neighbor_id != protein_id AND place <= {count:d}")
    )


def top_neighbors(neighbors: Neighbors, count: int) -> DataFrame:
    """Return each protein's top ``count`` neighbors, one per row; ties go to the smaller id."""
    return find_k_nearest_neighbors(
        neighbors, neighbors.compositions.members, count
    ).select("protein_id", "place", "neighbor_id", "similarity", "neighbor_ec_number")


def find_strongest_pairs(neighbors: Neighbors, count: int) -> DataFrame:
    """Return the top ``count`` pairs by descending similarity, then ids, ranked in ``place``."""
    members = neighbors.compositions.members.filter("set_id IS NOT NULL")
    # Identical sets have the maximum similarity, so skip the search if there are enough of them.
    shared_sets = (
        members.groupBy("set_id")
        .agg(expr(PROTEIN_COUNT_EXPR), expr("min(protein_id) AS first_id"))
        .filter(f"proteins > 1 AND {neighbors.search.threshold.admits('1')}")
        .orderBy("first_id")
        .take(count)
    )
    if len(shared_sets) == count:
        members = members.filter(
            col("set_id").isin([row.set_id for row in shared_sets])
        )
        set_structs = aggregate_domain_sets(members).selectExpr("struct(set_id) AS a")
        set_pairs = set_structs.selectExpr("a", "a AS b", "1D AS similarity")
    else:
        set_pairs = neighbors.set_pairs()
    # The first count + 1 members per set suffice: their pairs outrank those of any later member.
    top_members = top_n_per_group(members, ["set_id"], ["protein_id"], count + 1)
    pairs = expand_to_protein_pairs(
        replace(neighbors.compositions, members=top_members), set_pairs
    )
    return top_n_overall(pairs, [desc("similarity"), "protein1", "protein2"], count)
