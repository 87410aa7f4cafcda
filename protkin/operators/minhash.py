"""Banded MinHash (locality-sensitive hashing): postings for an approximate similarity search.

Each band assigns a set to a bucket keyed by the full set's minimum-hash domains under a few fixed
hash functions. A similar pair is found if and only if its sets share a bucket, which depends only
on the two sets and the banding config. Candidates are scored exactly, so there are no false
positives or approximate scores, and identical sets always match.

A frequent domain is the minimum for a fixed fraction of the sets that contain it, creating a hot
bucket with a quadratic self-join. Frequency therefore determines the join strategy, but never
bucket membership: sets in hot buckets go through the exact search's filters, and only pairs that
share a bucket are kept.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, sequence, transform

from protkin.functions.domains import SIGNATURE_LENGTH, minhash_domain

# One band per signature value.
DEFAULT_BANDS = SIGNATURE_LENGTH


@dataclass(frozen=True)
class BandingConfig:
    """LSH parameters: each of the ``bands`` buckets a set by ``rows`` minimum-hash domains."""

    bands: int = DEFAULT_BANDS
    rows: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bands < 1 or self.rows < 1:
            raise ValueError("a banding needs at least one band of at least one row")

    @classmethod
    def for_threshold(
        cls, threshold: float, recall: float = 0.95, rows: int = 1
    ) -> Self:
        """Return the config with the fewest bands that achieves ``recall`` at ``threshold``."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie strictly between 0 and 1")
        return cls(
            math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)), rows
        )


def with_buckets(sets: DataFrame, banding: BandingConfig) -> DataFrame:
    """Add hot buckets, whose domains are all ``frequent``, as ``crowded`` and the rest as ``quiet``.

    Seed 0 uses the same hash functions as :func:`~protkin.functions.domains.minhash_signature`.
    """
    num_hashes = banding.bands * banding.rows
    hash_indices = sequence(
        lit(banding.seed * num_hashes), lit((banding.seed + 1) * num_hashes - 1)
    )
    band = f"sort_array(slice(lowest, first, {banding.rows:d}))"
    buckets = f"array_distinct(transform(sequence(1, {num_hashes}, {banding.rows:d}), first -> {band}))"
    is_hot = "forall(bucket, d -> array_contains(frequent, d))"

    def hash_buckets(condition: str) -> str:
        return f"transform(filter(buckets, bucket -> {condition}), bucket -> xxhash64(0, bucket))"

    return (
        sets.withColumn(
            "lowest", transform(hash_indices, lambda i: minhash_domain("domains", i))
        )
        .selectExpr(
            "* EXCEPT (lowest)", f"if(size(lowest) > 0, {buckets}, array()) AS buckets"
        )
        .selectExpr(
            "* EXCEPT (buckets)",
            f"sort_array({hash_buckets(is_hot)}) AS crowded",
            f"{hash_buckets(f'NOT {is_hot}')} AS quiet",
        )
    )
