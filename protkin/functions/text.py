"""Whitespace helpers. Exports contain tabs and other whitespace that the default ``trim`` keeps."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, nullif, regexp_like, rtrim, trim

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def is_not_blank(text: Column | str) -> Column:
    """Return whether ``text`` contains a non-whitespace character, or null for null input."""
    return regexp_like(text, lit(r"(?U)\S"))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return trim(text, lit(WHITE_SPACE))


def strip_trailing_whitespace(text: Column | str) -> Column:
    """Remove trailing whitespace from ``text``."""
    return rtrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def empty_array_if_null(array_col: Column | str) -> Column:
    """Replace null with an empty string array."""
    return coalesce(array_col, array().cast("array<string>"))
