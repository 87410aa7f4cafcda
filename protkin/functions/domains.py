"""Column expressions for parsing, comparing and hashing domain lists and sets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    array_size,
    coalesce,
    concat,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    xxhash64,
)

from protkin.functions.text import empty_array_if_null, strip

VECTOR_SIZE = 1_000_000
SIGNATURE_LENGTH = 5

# Matches an entire semicolon-delimited item with at least one non-whitespace character.
_NON_BLANK_ITEM_PATTERN = r"(?U)(?<![^;])\s*+[^;]++"


def domain_list(interpro: Column | str) -> Column:
    """Split ';'-delimited text into non-blank items, preserving order, whitespace and duplicates.

    Returns an empty array for null input.
    """
    return empty_array_if_null(
        regexp_extract_all(interpro, lit(_NON_BLANK_ITEM_PATTERN), 0)
    )


def trimmed_domain_list(interpro: Column | str) -> Column:
    """Apply :func:`domain_list` and trim each item, for lists delimited by '; '."""
    return transform(domain_list(interpro), strip)


def domain_set(domains: Column | str) -> Column:
    """Return the distinct non-null elements in byte order, so equal sets yield equal arrays."""
    return empty_array_if_null(
        sort_array(array_except(domains, array(lit(None).cast("string"))))
    )


def set_digest(domains: Column | str) -> Column:
    """Hash a :func:`domain_set` to a 128-bit id that tasks can compute without coordination."""
    hex_hashes = (lpad(F.hex(xxhash64(lit(seed), domains)), 16, "0") for seed in (1, 2))
    return unhex(concat(*hex_hashes))


def jaccard(set_a: Column | str, set_b: Column | str) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if either is null or both are empty."""
    intersection_size = array_size(array_intersect(set_a, set_b))
    similarity = try_divide(
        intersection_size, array_size(set_a) + array_size(set_b) - intersection_size
    )
    return coalesce(similarity, lit(0.0))


def hashed_feature_indices(
    domains: Column | str, num_features: int = VECTOR_SIZE
) -> Column:
    """Return the sorted non-zero indices of the set's hashed binary feature vector.

    Each index depends only on the domain string, so no vocabulary is needed. Domains whose
    hashes collide share an index.
    """
    indices = transform(
        domains, lambda domain: pmod(xxhash64(domain), num_features).cast("int")
    )
    return sort_array(array_distinct(indices))


def domain_hash(domain: Column | str, seed: Column | int) -> Column:
    """Hash a domain. Each ``seed`` selects an independent, deterministic hash function."""
    return xxhash64(lit(seed), domain)


def minhash_domain(domains: Column | str, seed: Column | int) -> Column:
    """Return the domain that produces the set's MinHash value for ``seed``."""
    hashed = transform(
        domains, lambda d: struct(domain_hash(d, seed), d.alias("domain"))
    )
    return array_min(hashed)["domain"]


def minhash_signature(
    domains: Column | str, num_hashes: int = SIGNATURE_LENGTH
) -> Column:
    """Compute the set's MinHash signature using ``num_hashes`` hash functions.

    Two signatures match at a given position with probability equal to the sets' Jaccard similarity.
    """

    def compute_min_hash(seed: int) -> Column:
        return array_min(transform(domains, lambda domain: domain_hash(domain, seed)))

    return array(*map(compute_min_hash, range(num_hashes)))
