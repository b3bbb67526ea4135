"""Find, report and redact text spans using only built-in column functions.

A span is a struct with a ``kind``, a ``start`` and an exclusive ``end``. Offsets are zero-based, in code points.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_regex_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, each with its ``value``, ``start`` and ``end``.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them. A text with no match is
    scanned only once.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _running_sums(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
        )
        return F.zip_with(
            matches,
            F.when(F.size(matches) > 0, ends).otherwise(F.array()),
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each contiguous range covered by ``spans`` with one ``placeholder``. Spans must be sorted by start."""

    def redact_spans(sorted_spans: Column) -> Column:
        def join_segments(characters: Column, max_ends: Column) -> Column:
            def build_segment(span: Column, index: Column) -> Column:
                prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
                gap_text = F.array_join(
                    F.slice(characters, prev_end + 1, span["start"] - prev_end), ""
                )
                return F.when(
                    (index == 0) | (span["start"] > prev_end),
                    F.concat(gap_text, F.lit(placeholder)),
                )

            return F.concat(
                F.array_join(F.transform(sorted_spans, build_segment), ""),
                F.substr(text, F.array_max(max_ends) + 1),
            )

        max_ends = running_max_end(sorted_spans)
        redacted = let(
            F.split(text, ""),
            lambda characters: let(
                max_ends, lambda ends: join_segments(characters, ends)
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    return let(spans, redact_spans)


def build_span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Report each row's ``base_spans`` counts by kind, a digest of ``base_spans``, and its ``spans`` as a string."""

    def format_spans(column_name: str) -> Column:
        return F.array_join(
            F.transform(
                column_name,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans("base_spans"), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id", *map(count_spans, kinds), digest, format_spans("spans").alias("spans")
    )


def running_max_end(spans: Column) -> Column:
    """Return the running maximum of ``end`` over ``spans``."""
    return _prefix_scan(spans["end"], F.greatest)


def _running_sums(numbers: Column) -> Column:
    return _prefix_scan(numbers, lambda left, right: left + right)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan of non-negative numbers in O(n log n) by doubling the stride at each step."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, scan_step
        )

    return let(numbers.cast("array<int>"), scan)
