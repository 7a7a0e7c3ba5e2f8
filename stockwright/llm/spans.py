"""Native column expressions for text spans: structs with a ``start`` and an exclusive ``end`` in code points.

A text may have hundreds of thousands of spans, so these helpers avoid rescanning it or copying an array per span.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 128

# Java's decoder strips a leading U+FEFF as a byte-order mark, so a real BOM is prepended to preserve the text.
_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not reuse subexpressions across lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of an integer array, including the initial 0. ``combine`` must be associative.

    Appending copies the array, so the scan runs over block totals first and then within each block.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(items, start, _BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        offsets = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(scan(block, offset), 1, _BLOCK_SIZE),
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with a ``value``. Matches must be non-empty."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.slice(prefix_scan(strides, operator.add), 2, F.size(matches))
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, build_span)
        ).otherwise(F.array())

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each run of overlapping or adjacent spans with ``replacement``. ``spans`` must be sorted by start."""

    def extract_gaps(utf32_bytes: Column) -> Column:
        gap_starts = prefix_scan(
            F.transform(spans, lambda span: span["end"].cast("int")), F.greatest
        )
        gap_ends = F.array_append(
            F.transform(spans, lambda span: span["start"].cast("int")), F.length(text)
        )
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )
        retained_gaps = F.filter(
            gaps,
            lambda gap, index: (gap["start"] < gap["end"])
            | (index == 0)
            | (index == F.size(spans)),
        )
        return F.transform(
            retained_gaps,
            lambda gap: decode_slice(utf32_bytes, gap["start"], gap["end"]),
        )

    def decode_slice(utf32_bytes: Column, start: Column, end: Column) -> Column:
        byte_slice = F.substring(utf32_bytes, start * 4 + 1, (end - start) * 4)
        return F.decode(F.concat(F.lit(_UTF32_BOM), byte_slice), "UTF-32")

    # UTF-32 allows constant-time access to any code point, whereas substring on a string scans from the start.
    return F.when(
        F.size(spans) > 0,
        F.array_join(let(F.encode(text, "UTF-32"), extract_gaps), replacement),
    ).otherwise(text)
