"""Proteins grouped by domain composition.

Proteins with identical domain sets have the same neighbours. Searching, voting and counting
therefore run once per distinct set, and the results are joined back to the proteins. Even a
composition shared by a third of all proteins is processed as one row, avoiding quadratic cost.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from protkin.functions.domains import domain_set, set_digest
from protkin.operators import skew
from protkin.operators.census import FrequencyEstimates
from protkin.scratch import save

# Upper bound on a posting's size: a few fixed fields plus the text of all the set's domains.
_POSTING_BYTES = (
    "128L + 16L * size(domains) + 2L * octet_length(concat_ws('', domains))"
)


@dataclass(frozen=True)
class Compositions:
    """A collection of proteins and their domain sets.

    Attributes:
        members: the materialized proteins with their sorted, distinct ``domains`` and ``set_id``,
            which is null for the empty set.
        census: frequency estimates for the members' domains and sets.
        proteins: the number of members.
        without_domains: the number of members with an empty domain set.
        posting_bytes: an upper bound on the size of the members' postings in a search.
    """

    members: DataFrame
    census: FrequencyEstimates
    proteins: int
    without_domains: int
    posting_bytes: int

    @property
    def labelled(self) -> DataFrame:
        """The members that already have an EC number."""
        return self.members.filter("ec_number IS NOT NULL")

    @property
    def unlabelled(self) -> DataFrame:
        """The members that lack an EC number."""
        return self.members.filter("ec_number IS NULL")

    def attach(
        self, members: DataFrame, per_set: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join ``members`` to ``per_set``, which should have few rows per set."""
        salt_plan = skew.SaltPlan()
        if self.proteins > skew.ROWS_PER_CELL:
            hot_keys = self.census.common_sets
            salt_plan = skew.plan_left_salting(
                members, hot_keys, {size: size for size in hot_keys.grades}
            )
        with_domains = members.filter("set_id IS NOT NULL")
        joined = skew.join_in_cells(with_domains, per_set, ["set_id"], salt_plan, how)
        if how == "inner":
            return joined
        return joined.unionByName(
            members.filter("set_id IS NULL"), allowMissingColumns=True
        )

    def expand(
        self, df: DataFrame, members: DataFrame, join_key: str = "set_id"
    ) -> DataFrame:
        """Join ``df`` to ``members`` many-to-many on the set id in ``join_key``."""
        # A set's members are mutual neighbours, so expect about as many rows per set as members.
        hot_keys = self.census.common_sets
        salt_plan = skew.plan_left_salting(
            members, hot_keys, {size: size**2 for size in hot_keys.grades}
        )
        return skew.join_in_cells(members, df, [join_key], salt_plan)


def group_by_composition(proteins: DataFrame) -> Compositions:
    """Group proteins by their set of ``domains``, preserving all other columns on the members."""
    members = save(
        proteins.withColumn("domains", domain_set("domains")).withColumn(
            "set_id", when(expr("size(domains) > 0"), set_digest("domains"))
        ),
        without_domains=expr("count_if(set_id IS NULL)"),
        posting_bytes=expr(f"coalesce(sum(size(domains) * ({_POSTING_BYTES})), 0)"),
    )
    return Compositions(
        members.frame,
        FrequencyEstimates(members.frame, members.rows),
        members.rows,
        members.totals["without_domains"],
        members.totals["posting_bytes"],
    )


def aggregate_domain_sets(members: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return ``set_id``, ``domains`` and any given SQL aggregates for each non-empty set."""
    with_domains = members.filter("set_id IS NOT NULL")
    if not agg_exprs:
        return with_domains.select("set_id", "domains").distinct()
    return with_domains.groupBy("set_id", "domains").agg(*map(expr, agg_exprs))
