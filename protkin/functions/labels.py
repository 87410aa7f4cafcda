"""Column expressions for EC numbers, gene names and similarity reporting bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

# Delimiters for multi-valued fields in an export.
EC_SEPARATOR = "; "
GENE_SEPARATOR = " "

# The main enzyme classes: the first digit of an EC number.
EC_CLASSES = (1, 2, 3, 4, 5, 6, 7)

# The four levels of an EC number, broadest first, and the placeholder for an unknown level.
EC_LEVELS = ("class", "subclass", "sub-subclass", "serial number")
UNKNOWN_EC_LEVEL = "-"

SIMILARITY_BANDS = ("low", "middle", "high", "equal")


def ec_pieces(label: Column | str) -> Column:
    """Split a label such as '2.7.1.1; 3.1.3.9' into untrimmed items."""
    return split(label, EC_SEPARATOR)


def ec_numbers(label: Column | str) -> Column:
    """Return the distinct, non-empty EC numbers in a label."""
    return array_remove(array_distinct(ec_pieces(label)), "")


def ec_class(label: Column | str) -> Column:
    """Return the main enzyme class from a label's first character, or null if it is invalid."""
    first_char = substring(label, 1, 1)
    return when(
        first_char.between(str(EC_CLASSES[0]), str(EC_CLASSES[-1])),
        first_char.try_cast("int"),
    )


def ec_branches(label: Column | str) -> Column:
    """Return the distinct EC hierarchy prefixes in a label, e.g. '2' and '2.7' for '2.7.-.-'."""

    def extract_prefixes(level: int) -> Column:
        pattern = (
            rf"(?:^|{EC_SEPARATOR})((?:n?[0-9]+\.){{{level - 1}}}n?[0-9]+)(?![^.;])"
        )
        return regexp_extract_all(label, lit(pattern))

    return array_distinct(concat(*map(extract_prefixes, range(1, len(EC_LEVELS) + 1))))


def branch_level(branch: Column | str) -> Column:
    """Return the hierarchy depth of a prefix from :func:`ec_branches`."""
    return size(split(branch, r"\."))


def gene_pieces(gene_names: Column | str) -> Column:
    """Split a space-delimited field into individual gene names."""
    return split(gene_names, GENE_SEPARATOR)


def similarity_band(similarity: Column) -> Column:
    """Bucket a similarity as 'low' (<= 0.5), 'middle' (< 0.7), 'high' (< 1) or 'equal' (1)."""
    low, middle, high, equal = SIMILARITY_BANDS
    return (
        when(similarity <= 0.5, low)
        .when(similarity < 0.7, middle)
        .when(similarity < 1, high)
        .otherwise(equal)
    )


def majority_label(voters: Column) -> Column:
    """Pick the most common label in a short, ranked ``struct<ec_number, similarity, ...>`` array.

    Returns a struct with the label's ``votes``, its ``ec_number`` and the ``similarity`` of its
    first voter, or null if there are no voters. Ties go to the label that appears first.
    """

    def count_votes(voter: Column, index: Column) -> Column:
        matching_voters = F.filter(
            voters, lambda other: other["ec_number"] == voter["ec_number"]
        )
        return struct(
            size(matching_voters).alias("votes"),
            (-index).alias("precedence"),
            voter["ec_number"].alias("ec_number"),
            voter["similarity"].alias("similarity"),
        )

    return array_max(transform(voters, count_votes))
