"""Utilities for decoding text and sampling training data."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    row_number,
    struct,
    xxhash64,
)

_HASH_RANGE = 1 << 62


def sanitize_text(column: str) -> Column:
    """Cast a column to string, mapping null to the empty string and invalid UTF-8 to U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def character_starts(utf8: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each UTF-8 character."""
    return np.flatnonzero(utf8 & 0xC0 != 0x80)


def in_fold(column: str, num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    return (crc32(col(column).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def bounded_sample(
    df: DataFrame, size: int, stratum: str | None = None, max_strata: int = 1
) -> DataFrame:
    """Sample up to ``size`` distinct rows, overall or per non-null value of the ``stratum`` column.

    Rows with the smallest hashes are selected, so row order and duplicates do not affect the
    result. A first pass estimates the hash cutoff, so only about twice the sample is shuffled.
    Raises ``ValueError`` if there are more than ``max_strata`` strata.
    """
    group_key = col(stratum) if stratum else lit("")
    row_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE))
    hashed = df.select(
        struct("*").alias("row"), group_key.alias("stratum"), row_hash.alias("draw")
    )
    hashed = hashed.filter("stratum IS NOT NULL")
    strata = (
        hashed.groupBy("stratum")
        .agg(approx_count_distinct("draw"))
        .take(max_strata + 1)
    )
    if len(strata) > max_strata:
        raise ValueError(f"{stratum} has more than {max_strata} values")
    if not strata:
        return df.limit(0)
    cutoffs = map_from_arrays(
        lit([name for name, _ in strata]),
        lit(
            [
                _HASH_RANGE * 2.0 * size / max(num_distinct, 1)
                for _, num_distinct in strata
            ]
        ),
    )
    candidates = hashed.filter(col("draw") < cutoffs[col("stratum")]).distinct()
    if not stratum:
        return candidates.orderBy("draw").limit(size).select("row.*")
    rank = row_number().over(Window.partitionBy("stratum").orderBy("draw"))
    return (
        candidates.withColumn("place", rank)
        .filter(col("place") <= size)
        .select("row.*")
    )
