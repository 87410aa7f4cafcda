"""Set similarity join over domain sets, implemented as one equi-join and one aggregation.

Joining sets on every domain would compare all pairs that share a frequent domain, and their
number grows quadratically with the data. Rare and frequent domains are therefore handled separately.

* Sets are joined on all their rare domains, and the matches are counted per pair. Each set also
  carries an array of its frequent domains; adding their intersection gives the exact overlap.
* A pair with no rare domain in common can be similar only through its frequent domains, which are
  ordered by frequency. The position of the first shared domain bounds the overlap by the number of
  domains from there to the end of either array: the domain's *reach*. Domains whose reach cannot
  meet the threshold are pruned before the join, and the most frequent ones have the lowest reach.
  (Prefix and positional filtering: Xiao, Wang, Lin and Yu, WWW 2008.)
* Each set also carries a 64-bit bitmap of its hashed domains. Every bit in which two bitmaps differ
  implies a domain that the sets do not share, which removes most false positives within the join.
  (Bitmap filtering: Sandes, Teodoro and Melo, 2020.)

These filters produce no false negatives. Each set is exploded into *postings* with these columns:

    item      the payload columns returned to the caller
    key       the join key: the hash of a domain or of a MinHash bucket
    counted   the rare domain that a match adds to the pair's overlap, or null
    listed    the domains whose overlap is computed by array intersection instead
    size      the number of domains in the set
    bits      the set's bitmap
    reach     the upper bound on the overlap with a set that it first matches on this key
    crowded   hot MinHash buckets, of which the two sets must share one, or null if not required

Overlaps are computed on the domain strings, so hash collisions do not affect scores.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size, struct

from protkin.operators import skew
from protkin.operators.census import FrequencyEstimates
from protkin.operators.minhash import BandingConfig, with_buckets
from protkin.operators.ranking import top_n_per_group
from protkin.scratch import materialize

# If no domain occurs in more sets than this, no key can cause a straggler and salting is skipped.
CROWDED_DOMAIN_SETS = 4096

# Column expressions for postings keyed by domain, whose position in `frequent` is 0 if it is rare,
# and for postings keyed by MinHash bucket, which carry the whole set.
_PLACE = "int(array_position(frequent, domain)) AS place"
_UNDER_DOMAIN = {
    "key": "xxhash64(domain)",
    "counted": "if(place = 0, domain, NULL)",
    "listed": "frequent",
    "reach": "if(place = 0, size, size(frequent) - place + 1)",
}
_UNDER_BUCKET = {
    "key": "bucket",
    "counted": "NULL",
    "listed": "domains",
    "reach": "size",
    "crowded": "NULL",
}
_LISTED_OVERLAP = """CASE
    WHEN size(listed_a) = 0 OR size(listed_b) = 0 THEN 0
    WHEN listed_a = listed_b THEN size(listed_a)
    ELSE size(array_intersect(listed_a, listed_b)) END"""


@dataclass(frozen=True)
class Threshold:
    """The similarity that a pair must exceed, or at least equal if ``inclusive``."""

    value: float
    inclusive: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.value <= 1 or (self.inclusive and self.value == 0):
            raise ValueError(
                "a threshold lies between 0 and 1 and must exclude disjoint sets"
            )

    def admits(self, similarity: str) -> str:
        """Return a SQL predicate that tests the ``similarity`` expression against the threshold."""
        return f"{similarity} {'>=' if self.inclusive else '>'} {float(self.value)!r}D"


@dataclass(frozen=True)
class SimilaritySearch:
    """A set similarity search: exact by default, approximate with MinHash ``banding``.

    Inputs are distinct rows with a non-empty set of ``domains``. Their other columns must uniquely
    identify each row and are passed through to the output.
    """

    threshold: Threshold
    census: FrequencyEstimates
    banding: BandingConfig | None = None

    def pairs(self, sets: DataFrame) -> DataFrame:
        """Return each unordered similar pair once, as structs ``a``, ``b`` and ``similarity``.

        Each row is also paired with itself.
        """
        # Postings imply this filter. With it on both branches, the sets are aggregated only once.
        sets = sets.filter("size(domains) > 0 AND domains IS NOT NULL")
        self_pairs = _build_items(sets).selectExpr(
            "item AS a", "item AS b", "1D AS similarity"
        )
        cross_pairs = _score_candidates(
            self._matches_within(sets), self.threshold
        ).select(*self_pairs.columns)
        return cross_pairs.union(self_pairs.filter(self.threshold.admits("similarity")))

    def grouped_pairs(self, sets: DataFrame) -> DataFrame:
        """Return the exact :meth:`pairs` as ids ``a`` and ``b`` of either two kinds or two sets.

        A kind groups sets of equal size and frequent domains; ``sets`` must be materialized with
        ``frequent`` and ``kind_id``. Kinds are scored on size and frequent domains alone, and sets
        are paired individually only if they share a rare domain. ``by_kinds`` is the kind-level
        similarity for a pair of sets, and 0 for a pair of kinds.
        """
        kinds = sets.selectExpr(
            "kind_id", "frequent", "size(domains) AS size"
        ).distinct()
        same_kind_similarity = _jaccard_expr("size(frequent)", "size", "size")
        self_pairs = kinds.selectExpr(
            "kind_id", "kind_id", same_kind_similarity, "0D"
        ).union(
            sets.withColumn("size", size("domains")).selectExpr(
                "set_id", "set_id", "1D", same_kind_similarity
            )
        )
        set_postings = _build_domain_postings(
            _build_items(sets.selectExpr("set_id id", "domains", "frequent"))
        )
        kind_sets = kinds.selectExpr(
            "kind_id AS id", "frequent AS domains", "frequent", "size"
        )
        postings = set_postings.filter("counted IS NOT NULL").union(
            _build_domain_postings(_build_items(kind_sets))
        )
        is_sampled = self.census.in_sample("item.id")
        matches = self._self_join(
            self._reaching(postings), self._reaching(postings.filter(is_sampled))
        )
        cross_pairs = _score_candidates(
            matches.filter("counted_a <=> counted_b"), self.threshold
        ).selectExpr(
            "a.id AS a",
            "b.id AS b",
            "similarity",
            f"if(shared > overlap, {_jaccard_expr('overlap')}, 0) AS by_kinds",
        )
        return cross_pairs.union(self_pairs).filter(self.threshold.admits("similarity"))

    def candidates(self, sets: DataFrame) -> DataFrame:
        """Return the candidate pairs (``a``, ``b``) that :meth:`pairs` scores, similar or not."""
        cross_pairs = self._matches_within(sets).select("a", "b").distinct()
        return cross_pairs.union(_build_items(sets).select("item", "item"))

    def index(self, rows: DataFrame, best: int | None = None) -> "Index":
        """Build an inverted index of ``rows`` for matching against other sets.

        Pass ``best`` if only that many matches per set will be kept, ranked by descending
        similarity and then by the first column of ``rows``; lower-ranked matches may be pruned.
        """
        postings = self.postings(rows)
        salt_plan = skew.SaltPlan()
        if self._may_crowd:
            sample = self.postings(self.census.sampled_sets)
            salt_plan = self._plan_grids(sample, sample)
            if salt_plan.keys and best:
                postings = _prune_postings(postings, best)
                salt_plan = self._plan_grids(sample, _prune_postings(sample, best))
        return Index(self, _build_index_side(postings), salt_plan)

    def postings(self, rows: DataFrame) -> DataFrame:
        """Build the postings that pass the prefix filter, i.e. can be a similar pair's first match.

        ``suits`` flags postings whose reach also suffices against a set at least as large. The
        smaller set's posting must have this flag, so two postings without it need not be joined.
        """
        items = _build_items(self.census.with_frequent(rows))
        if self.banding:
            return self._reaching(
                _build_bucket_postings(with_buckets(items, self.banding))
            )
        return self._reaching(_build_domain_postings(items))

    def _reaching(self, postings: DataFrame) -> DataFrame:
        can_match_larger = self.threshold.admits(_jaccard_expr("reach", "size", "size"))
        prefix_postings = postings.filter(self.threshold.admits("reach / size"))
        return prefix_postings.selectExpr("*", f"{can_match_larger} AS suits")

    @property
    def _may_crowd(self) -> bool:
        return max(self.census.frequent_domains.grades, default=0) > CROWDED_DOMAIN_SETS

    def _plan_grids(
        self, probe_sample: DataFrame, index_sample: DataFrame
    ) -> skew.SaltPlan:
        sides = _build_probe_side(probe_sample), _build_index_side(index_sample)
        return skew.plan_salting(*sides, ["key"], self.census.share)

    def _matches_within(self, sets: DataFrame) -> DataFrame:
        sample = self.postings(self.census.sampled_sets) if self._may_crowd else None
        return self._self_join(self.postings(sets), sample)

    def _self_join(self, postings: DataFrame, sample: DataFrame | None) -> DataFrame:
        def build_join_sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
            return _select_join_side(rows.filter("suits"), "a"), _select_join_side(
                rows, "b"
            )

        salt_plan = skew.SaltPlan()
        if self._may_crowd:
            salt_plan = skew.plan_salting(
                *build_join_sides(sample), ["key"], self.census.share
            )
        # Rare-domain postings all have `suits` set and need no salt, so both sides reuse one shuffle.
        # MinHash produces too few of them to justify a separate join.
        is_rare = F.expr("false" if self.banding else "counted IS NOT NULL")
        rare_postings = postings.filter(is_rare)
        other_postings = postings.filter(~is_rare)
        salted_matches = skew.join_in_cells(
            *build_join_sides(other_postings), ["key"], salt_plan, strategy="merge"
        )
        matches = (
            _select_join_side(rare_postings, "a")
            .hint("merge")
            .join(_select_join_side(rare_postings, "b"), "key")
            .unionByName(salted_matches)
        )
        return _filter_candidates(matches, self.threshold).filter(
            "size_a < size_b OR size_a = size_b AND a < b"
        )


@dataclass(frozen=True)
class Index:
    """An inverted index of postings, built by :meth:`SimilaritySearch.index`."""

    search: SimilaritySearch
    postings: DataFrame
    grids: skew.SaltPlan
    is_saved: bool = False

    def saved(self) -> Self:
        """Return a copy of the index materialized to shared storage for repeated matching."""
        return replace(self, postings=materialize(self.postings), is_saved=True)

    def match(self, sets: DataFrame, broadcast: bool = False) -> DataFrame:
        """Join ``sets`` to similar indexed rows, returning the columns of both and ``similarity``.

        Spark cannot estimate the size of postings, so they are shuffled unless the caller has
        checked that ``sets`` is small and asks to ``broadcast`` its postings.
        """
        threshold = self.search.threshold
        probe_side = _build_probe_side(self.search.postings(sets))
        salt_plan, strategy = (
            (skew.SaltPlan(), "broadcast") if broadcast else (self.grids, "merge")
        )
        by_set = not (broadcast or self.search.banding)
        # A saved index is probed by sets with no frequency estimates, so let AQE split its join.
        if by_set and not self.is_saved:
            matches = _join_on_text(probe_side, self.postings, salt_plan)
        else:
            matches = skew.join_in_cells(
                probe_side, self.postings, ["key"], salt_plan, strategy=strategy
            )
        scored_pairs = _score_candidates(
            _filter_candidates(matches, threshold), threshold, by_set
        )
        return scored_pairs.select("a.*", "b.*", "similarity")


def _jaccard_expr(overlap: str, size_a: str = "size_a", size_b: str = "size_b") -> str:
    return f"{overlap} / ({size_a} + {size_b} - {overlap})"


def _build_items(rows: DataFrame) -> DataFrame:
    """Add each set's ``size`` and bitmap ``bits``, and pack its payload columns into ``item``."""
    if "size" not in rows.columns:
        rows = rows.withColumn("size", size("domains"))
    set_cols = [
        name for name in rows.columns if name in ("domains", "frequent", "size")
    ]
    payload_cols = ", ".join(name for name in rows.columns if name not in set_cols)
    bitmap_expr = (
        "aggregate(domains, 0L, (bits, d) -> bits | shiftleft(1L, hash(d) & 63))"
    )
    return rows.selectExpr(
        f"struct({payload_cols}) AS item", *set_cols, f"{bitmap_expr} AS bits"
    )


def _build_domain_postings(items: DataFrame) -> DataFrame:
    """Emit one posting per item and domain. Any consistent choice of ``frequent`` is exact."""
    exploded = items.selectExpr("*", "explode(domains) AS domain").selectExpr(
        "*", _PLACE
    )
    posting_cols = (f"{expr} AS {name}" for name, expr in _UNDER_DOMAIN.items())
    return exploded.selectExpr(
        "item", "size", "bits", *posting_cols, "cast(NULL AS array<long>) AS crowded"
    )


def _build_bucket_postings(items: DataFrame) -> DataFrame:
    """Emit a posting per ``quiet`` bucket, plus one per domain if any bucket is ``crowded``."""
    entries_expr = (
        "transform(quiet, bucket -> struct(bucket, string(NULL) AS domain))"
        " || transform(if(size(crowded) > 0, domains, array()),"
        " domain -> struct(bigint(NULL) AS bucket, domain))"
    )
    exploded = items.selectExpr(
        "*", f"inline({entries_expr}) AS (bucket, domain)"
    ).selectExpr("*", _PLACE)
    domain_exprs = _UNDER_DOMAIN | {"crowded": "crowded"}
    posting_cols = (
        f"nvl2(bucket, {_UNDER_BUCKET[name]}, {domain_exprs[name]}) AS {name}"
        for name in domain_exprs
    )
    return exploded.selectExpr("item", "size", "bits", *posting_cols)


def _select_join_side(postings: DataFrame, side: str, key: str = "key") -> DataFrame:
    posting_cols = ("counted", "listed", "size", "bits", "reach", "crowded")
    suffixed_cols = (f"{name} AS {name}_{side}" for name in posting_cols)
    return postings.selectExpr(f"{key} AS key", f"item AS {side}", *suffixed_cols)


def _build_probe_side(postings: DataFrame) -> DataFrame:
    """Key postings without ``suits`` by ``~key``, which matches only indexed postings with it."""
    return _select_join_side(postings, "a", "if(suits, key, ~key)")


def _build_index_side(postings: DataFrame) -> DataFrame:
    keys_expr = "if(suits AND counted IS NULL, array(key, ~key), array(key))"
    return _select_join_side(postings, "b", f"explode({keys_expr})")


def _join_on_text(
    probe_side: DataFrame, index_side: DataFrame, salt_plan: skew.SaltPlan
) -> DataFrame:
    """Join the two sides, matching rare domains on the domain string with ``key`` set to 0.

    Their postings carry the string anyway, and its hash would be a fifth of their compressed size.
    """
    sides = (
        df.selectExpr(
            f"nvl({counted_col}, '') AS rare",
            f"nvl2({counted_col}, 0, key) AS key",
            f"* EXCEPT (key, {counted_col})",
        )
        for df, counted_col in ((probe_side, "counted_a"), (index_side, "counted_b"))
    )
    matches = skew.join_in_cells(
        *sides, ["key"], salt_plan, strategy="merge", subkeys=["rare"]
    )
    return matches.selectExpr(
        "*", *(f"if(key = 0, rare, NULL) AS counted_{side}" for side in "ab")
    )


def _prune_postings(postings: DataFrame, best: int) -> DataFrame:
    """Drop frequent-domain postings that cannot yield one of any set's top ``best`` matches.

    Rows with the same size and frequent domains are equally similar to a given set, unless they
    also share a rare domain with it. The first few therefore outrank the rest, and millions of
    small sets with one frequent domain reduce to a handful of postings.
    """
    frequent_postings = postings.filter("counted IS NULL")
    top_postings = top_n_per_group(
        frequent_postings, ["key", "size", "listed", "crowded"], ["item"], best
    )
    return postings.filter("counted IS NOT NULL").union(top_postings.drop("place"))


def _filter_candidates(matches: DataFrame, threshold: Threshold) -> DataFrame:
    max_overlap = (
        "least(reach_a, reach_b, (size_a + size_b - bit_count(bits_a ^ bits_b)) DIV 2)"
    )
    shares_bucket = "nvl(arrays_overlap(crowded_a, crowded_b), true)"
    return matches.filter(
        f"{threshold.admits(_jaccard_expr(max_overlap))} AND {shares_bucket}"
    )


def _score_candidates(
    matches: DataFrame, threshold: Threshold, by_set: bool = False
) -> DataFrame:
    """Return the similar pairs, dropping matches that cannot contribute before the shuffle."""
    relevant_matches = (
        matches.selectExpr("*", f"{_LISTED_OVERLAP} AS overlap")
        .filter(
            f"counted_a IS NOT NULL OR {threshold.admits(_jaccard_expr('overlap'))}"
        )
        .selectExpr(
            "*", "counted_a = counted_b AS counted", "size(listed_a) = size_a AS whole"
        )
    )
    pairs = (
        _aggregate_by_set(relevant_matches, threshold)
        if by_set
        else _aggregate_by_pair(relevant_matches)
    )
    return pairs.filter(threshold.admits("similarity"))


def _aggregate_by_pair(matches: DataFrame) -> DataFrame:
    """Aggregate matches per (``a``, ``b``) into a ``shared`` domain count and ``similarity``."""
    return (
        matches.select("a", "b", "size_a", "size_b", "overlap", "counted", "whole")
        # A pair's few matches are in different tasks, so map-side aggregation would not help.
        .repartition("a", "b")
        .groupBy("a", "b", "size_a", "size_b")
        .agg(
            F.expr(
                "nvl(max(if(whole, overlap, NULL)), count_if(counted) + max(overlap)) shared"
            ),
            F.expr("max(overlap) AS overlap"),
        )
        .selectExpr("*", f"{_jaccard_expr('shared')} AS similarity")
    )


def _aggregate_by_set(matches: DataFrame, threshold: Threshold) -> DataFrame:
    """Compute ``similarity`` per (``a``, ``b``) in an exact search, partitioning by ``a``.

    Matches are shuffled as flat rows in runs of the same ``a``, which compress well, and a set's
    pairs can be ranked or collected before the next shuffle. Rare domains have a small fan-out.
    That of frequent domains is unbounded, so pairs that could qualify on those alone are salted.
    """
    a_cols, b_cols = (matches.select(f"{side}.*").columns for side in "ab")
    needs_salt = threshold.admits(_jaccard_expr("least(size(listed_a), size_b)"))
    salt_expr = f"if({needs_salt}, hash(b), 0) AS salt"
    return (
        matches.selectExpr(
            salt_expr, "counted", "overlap", "size_a + size_b AS sizes", "a.*", "b.*"
        )
        # AQE coalesces partitions by compressed size, which would put more pairs in each task.
        .repartition(skew.get_shuffle_partitions(matches), *a_cols, "salt")
        .groupBy(*a_cols, *b_cols, "sizes", "salt")
        .agg(F.expr("count_if(counted) + max(overlap) AS shared"))
        .withColumn("similarity", F.expr("shared / (sizes - shared)"))
        .select(struct(*a_cols).alias("a"), struct(*b_cols).alias("b"), "similarity")
    )
