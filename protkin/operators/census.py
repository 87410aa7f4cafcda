"""Domain and composition frequencies, estimated once from a sample and used to plan joins."""

import math
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, log, rand

from protkin.concurrency import run_concurrently
from protkin.operators.listing import KeyTierLookup
from protkin.scratch import materialize

# Target number of proteins in the sample, and the minimum sampling fraction.
SAMPLE_PROTEINS = 10_000
LEAST_SHARE = 0.05
# Minimum sets per domain, or proteins per composition, for a key to be tracked as frequent.
LEAST_FREQUENCY = 50

# Sample counts below this may be sampling noise.
_LEAST_SIGHTINGS = 10
# Ratio between consecutive frequency tiers; finer resolution is not needed.
_TIER_FACTOR = 4
# Above this fraction, the sample covers too much of the source table to be worth materializing.
_MOST_SAVED_SHARE = 0.1


class FrequencyEstimates:
    """Frequency estimates for a materialized protein table with ``set_id`` and ``domains``.

    The estimates determine the order in which domains are used as join keys and which keys are
    salted. They do not affect which pairs a search returns.

    Attributes:
        share: the fraction of sets that is sampled. Set ids are hashes, so taking the smallest
            ones gives an unbiased, deterministic sample.
    """

    def __init__(self, members: DataFrame, proteins: int) -> None:
        self._members = members.select("set_id", "domains").filter("set_id IS NOT NULL")
        n_sampled_buckets = math.ceil(
            256 * min(1, max(LEAST_SHARE, SAMPLE_PROTEINS / (proteins or 1)))
        )
        self.share = n_sampled_buckets / 256

    def in_sample(self, digest_col: str) -> str:
        """Build a SQL predicate that checks whether a hashed id falls within the sample."""
        return f"left({digest_col}, 1) <= X'{round(256 * self.share) - 1:02X}'"

    @property
    def sampled_sets(self) -> DataFrame:
        """``set_id`` and ``domains`` of the sets in the sample."""
        return self._sampled.distinct()

    @property
    def frequent_domains(self) -> KeyTierLookup:
        """Frequent domains, with their distinct set counts rounded up to a tier."""
        return self._estimates[0]

    @property
    def common_sets(self) -> KeyTierLookup:
        """Frequent composition ids, with their protein counts rounded up to a tier."""
        return self._estimates[1]

    def with_frequent(self, rows: DataFrame) -> DataFrame:
        """Add a ``frequent`` column with each row's frequent ``domains``, most frequent last.

        The input rows must be distinct.
        """
        lookup = self.frequent_domains
        tiers = {tier: tier for tier in lookup.grades}
        if lookup.table:
            exploded = rows.selectExpr(
                "struct(* EXCEPT (domains)) AS row", "explode(domains) AS d"
            )
            frequent_expr = (
                "sort_array(collect_list(struct(sets, d)) FILTER (WHERE sets > 0)).d"
            )
            return (
                lookup.look_up(exploded, "xxhash64(d)", tiers, 0, "sets")
                .groupBy("row")
                .agg(
                    expr("sort_array(collect_list(d)) domains"),
                    expr(f"{frequent_expr} frequent"),
                )
                .select("row.*", "domains", "frequent")
            )
        is_frequent = lookup.sql("xxhash64(d)", dict.fromkeys(tiers, 1), 0)
        tier_expr = lookup.sql("xxhash64(d)", tiers, min(tiers, default=0))
        tiered_domains_expr = f"transform(filter(domains, d -> {is_frequent} = 1), d -> struct({tier_expr}, d))"
        return rows.selectExpr("*", f"sort_array({tiered_domains_expr}).d AS frequent")

    @cached_property
    def _sample(self) -> DataFrame:
        """Input to all estimates: members of sampled sets, plus a random row sample (``drawn``)."""
        flagged = self._members.withColumn("drawn", rand(seed=0) < self.share)
        sample = flagged.filter(f"drawn OR {self.in_sample('set_id')}")
        return materialize(sample) if self.share <= _MOST_SAVED_SHARE else sample

    @property
    def _sampled(self) -> DataFrame:
        return self._sample.filter(self.in_sample("set_id")).drop("drawn")

    @cached_property
    def _estimates(self) -> list[KeyTierLookup]:
        domain_counts = (
            self._sampled.selectExpr("set_id", "explode(domains) AS domain")
            .groupBy(expr("xxhash64(domain) AS key"))
            .agg(expr("approx_count_distinct(set_id, 0.2) AS count"))
        )
        by_set = self._sample.filter("drawn").groupBy(expr("xxhash64(set_id) AS key"))
        tasks = (
            partial(self._often_seen, counts)
            for counts in (domain_counts, by_set.count())
        )
        return run_concurrently(self._members.sparkSession, *tasks)

    def _often_seen(self, sample_counts: DataFrame) -> KeyTierLookup:
        is_frequent = col("count") >= max(
            _LEAST_SIGHTINGS, LEAST_FREQUENCY * self.share
        )
        exponent = ceil(log(float(_TIER_FACTOR), col("count") / self.share))
        tier = F.pow(lit(_TIER_FACTOR), exponent).cast("long")
        return KeyTierLookup.of(
            sample_counts.filter(is_frequent).withColumn("grade", tier)
        )
