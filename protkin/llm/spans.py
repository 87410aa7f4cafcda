"""Column expressions for text spans, evaluated per row without a shuffle."""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    concat,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

CONTEXT_CHARACTERS = 40

# Taking a UTF-8 substring scans from the start of the string, so split text into chunks first.
_CHUNK = 256
_MATCHES_SCHEMA = "array<struct<start: int, end: int, value: string, before: string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), body)[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running aggregates of an array of non-negative integers, with a leading 0.

    Appending to an array copies it, so the scan runs in blocks of about sqrt(n) elements.
    """

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, value: concat(acc, array(combine(element_at(acc, -1), value))),
        )

    def split_into_blocks(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 16
        block_starts = sequence(lit(1), size(values) + 1, block_size)
        return transform(block_starts, lambda start: F.slice(values, start, block_size))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda b: aggregate(b, lit(0), lambda x, y: combine(x, y))
        )
        carries = F.slice(scan(totals, lit(0)), 1, size(blocks))
        scans = zip_with(
            blocks, carries, lambda b, carry: F.slice(scan(b, carry), 2, size(b))
        )
        return concat(array(lit(0)), flatten(scans))

    return let(let(numbers, split_into_blocks), scan_blocks)


def find_matches(text: Column, searches: Sequence[tuple[str, Column]]) -> Column:
    """Return an array of leftmost non-overlapping matches for each pattern whose condition holds.

    Each match has ``start`` and ``end`` offsets in code points, the matched ``value``, and the
    preceding context in ``before``, which never extends into the previous match. Patterns must
    not match the empty string.
    """

    def extract_matches(pattern: str, condition: Column) -> Column:
        def with_gaps(values: Column) -> Column:
            segments = struct(
                values.alias("values"), split(text, pattern).alias("gaps")
            )
            return when(size(values) > 0, segments)

        return when(
            condition, let(regexp_extract_all(text, lit(pattern), 0), with_gaps)
        )

    def locate_matches(segments: Column) -> Column:
        values = segments["values"]
        gaps = segments["gaps"]

        def build_matches(ends: Column) -> Column:
            def build_match(value: Column, index: Column) -> Column:
                before = substring(gaps[index], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS)
                return struct(
                    ends[index + 1] - length(value), ends[index + 1], value, before
                )

            return transform(values, build_match).cast(_MATCHES_SCHEMA)

        lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        matches = when(
            segments.isNotNull(), let(prefix_scan(lengths, add), build_matches)
        )
        return matches.otherwise(array().cast(_MATCHES_SCHEMA))

    return transform(
        array(*(extract_matches(*search) for search in searches)), locate_matches
    )


def with_max_previous_end(spans: Column) -> Column:
    """Sort spans by start, longest first, and add ``reach``, the maximum end of preceding spans.

    A span is a struct of ``kind``, ``start`` and ``end``. Ties are broken by ascending ``kind``.
    """
    keyed = transform(spans, lambda s: struct(s["start"], -s["end"], s.alias("span")))

    def add_max_ends(sorted_spans: Column) -> Column:
        max_ends = F.slice(
            prefix_scan(sorted_spans["end"], greatest), 1, size(sorted_spans)
        )
        return zip_with(
            sorted_spans, max_ends, lambda span, end: span.withField("reach", end)
        )

    return let(sort_array(keyed)["span"], add_max_ends)


def replaced(
    text: Column, spans: Column, placeholder: Callable[[Column], Column]
) -> Column:
    """Replace each span with the ``placeholder`` for its kind, merging overlapping spans."""

    def replace_spans(chunks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = ((offset / _CHUNK).cast("int") for offset in (start, end))
            chunk_text = array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return substring(chunk_text, start % _CHUNK + 1, end - start)

        def render_segment(span: Column) -> Column:
            return concat(
                slice_text(span["reach"], span["start"]), placeholder(span["kind"])
            )

        disjoint = F.filter(
            with_max_previous_end(spans), lambda span: span["start"] >= span["reach"]
        )
        suffix = slice_text(array_max(spans["end"]), length(text))
        return concat(array_join(transform(disjoint, render_segment), ""), suffix)

    chunked = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK}}}+"), 0)
    return when(size(spans) > 0, let(chunked, replace_spans)).otherwise(text)
