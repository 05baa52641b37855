"""Column expressions to find, list and replace text spans. Offsets are in code points and end-exclusive."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BOM = b"\x00\x00\xfe\xff"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, using recursive doubling: O(n log n) rather than O(n²)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(elements: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(elements) + 1))),
            elements,
            scan_step,
        )

    return bind_once(values, scan)


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, using binary search."""

    def search_step(count: Column, level: Column) -> Column:
        candidate = count + F.pow(2, level).cast("int")
        return F.when(F.get(sorted_values, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(
        F.sequence(F.floor(F.log2(F.size(sorted_values) + 1)), F.lit(0)),
        F.lit(0),
        search_step,
    )


def matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost non-overlapping match. Matches must be non-empty."""

    def compute_offsets(parts: Column) -> Column:
        values, gaps = parts["found"], parts["gaps"]
        end_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            running(end_deltas, lambda acc, x: acc + x),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
            ),
        )

    matched_values = F.regexp_extract_all(text, F.lit(pattern), 0)
    return bind_once(
        F.struct(matched_values.alias("found"), F.split(text, pattern).alias("gaps")),
        compute_offsets,
    )


def running_max_end(spans: Column) -> Column:
    """For spans sorted by start, return the maximum end of the spans before each one, then the overall maximum."""
    return running(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans in the text with its ``replacement``. Overlapping spans are merged.

    Substrings are sliced from the fixed-width UTF-32 encoding, so seeking to an offset needs no scan of the text.
    """

    def apply_replacements(source: Column) -> Column:
        max_ends = source["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            encoded = F.substring(source["wide"], 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BOM), encoded), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            return F.when(
                span.start >= max_ends[i],
                F.concat(slice_text(max_ends[i], span.start), span.replacement),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    source = F.struct(
        F.encode(text, "UTF-32").alias("wide"), running_max_end(spans).alias("covered")
    )
    return F.when(F.size(spans) > 0, bind_once(source, apply_replacements)).otherwise(
        text
    )
