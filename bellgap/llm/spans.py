"""Find and replace text spans using only built-in Spark functions.

A span has a `start` and an exclusive `end`, both zero-based code point offsets. Every expression
runs in O(n log n) time, regardless of the number of spans.
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from bellgap.llm.expressions import let, prefix_scan

# UTF-32 gives O(1) access to any code point. The decoder strips one leading byte order mark.
_WIDE = "UTF-32"
_WIDE_BYTES = 4
_WIDE_MARK = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches. `pattern` must not match the empty string."""
    return regexp_extract_all(text, lit(pattern), 0)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of each match from `find_matches`."""

    def to_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        return zip_with(
            prefix_scan(lengths, operator.add),
            values,
            lambda end, value: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(find_matches(text, pattern), to_spans)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its `replacement`.

    Spans may be unsorted and may overlap. All text covered by any span is removed. A span fully
    contained in another contributes no replacement.
    """

    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"], -span["end"], span["end"], span["replacement"]
        ).cast("struct<start int, rank int, end int, replacement string>")

    def rebuild_text(encoded: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = substring(
                encoded, start * _WIDE_BYTES + 1, (end - start) * _WIDE_BYTES
            )
            return decode(concat(lit(_WIDE_MARK), part), _WIDE)

        def build_segment(span: Column, i: Column) -> Column:
            prefix = slice_text(max_ends[i], greatest(max_ends[i], span["start"]))
            return when(span["end"] > max_ends[i], concat(prefix, span["replacement"]))

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat_ws("", transform(sorted_spans, build_segment), suffix)

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(array_prepend(sorted_spans["end"], 0), greatest)
        bindings = struct(encode(text, _WIDE).alias("wide"), max_ends.alias("covered"))
        return let(
            bindings,
            lambda bound: rebuild_text(bound["wide"], sorted_spans, bound["covered"]),
        )

    return let(sort_array(transform(spans, with_sort_key)), replace_sorted_spans)
