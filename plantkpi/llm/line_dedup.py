"""Deduplicate repeated runs of lines across documents, using only DataFrame operations.

Each line is hashed to an id, and a suffix array is built over the documents' id sequences. Suffixes that start
with the same run form a contiguous interval, whose minimum LCP (longest common prefix) is their longest shared run.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantkpi.llm.frames import join_by_id, deduplicate_by_id, with_group_aggregates
from plantkpi.llm.suffix_array import build_lcp_array, build_suffix_array
from plantkpi.operators.lookups import join_salted
from plantkpi.operators.numbering import with_sum_before
from plantkpi.sources.scratch import stored


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = 2,
    long_line_chars: int = 200,
    frequent_line_copies: int | None = None,
) -> DataFrame:
    """Remove duplicate runs of lines from documents (``doc_id``, ``text``), keeping the first occurrence.

    A run qualifies if it has at least ``min_lines`` lines or starts with a line of at least ``long_line_chars``
    characters. If ``frequent_line_copies`` is set, any line that occurs at least that many times in the corpus
    is also treated as long. The first occurrence by id and position is kept, so every distinct line is retained.
    Returns ``doc_id``, the remaining ``text``, ``n_lines`` (before removal), ``n_removed`` and ``removed``: the
    maximal removed ranges as ``first_line`` (zero-based) and ``n_lines``.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Blank lines
    neither count towards a run nor break it, and are removed only inside a run. Null text stays null and has no
    lines; fully duplicated text becomes empty. There is no limit on run length. Rows with a null id are
    dropped, and duplicate ids keep the row whose text sorts first. Empty input returns an empty result.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id")
    lines, long_lines = _find_repeated_lines(
        texts, long_line_chars, frequent_line_copies
    )
    ranges = stored(
        _merge_overlapping_runs(
            _find_duplicate_runs(build_suffix_array(lines), long_lines, min_lines)
        )
    )
    ranges_by_doc = ranges.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(start, stop))) AS stretches")
    )
    return _remove_line_ranges(
        join_by_id(texts, ranges_by_doc, "doc_id", "left", ranges.count())
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _find_repeated_lines(
    texts: DataFrame, long_line_chars: int, min_frequency: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the repeated lines and the subset treated as long. A unique line cannot be part of a duplicate run."""
    non_blank = F.array_remove(F.transform(F.split("text", "\n"), _trim_line), "")
    lines = texts.select(
        "doc_id", F.posexplode_outer(non_blank).alias("position", "line")
    ).filter("line IS NOT NULL")
    is_long = f"length(left(line, {long_line_chars})) = {long_line_chars} AS is_long"
    lines = stored(
        lines.selectExpr("doc_id", "position", "unhex(md5(line)) AS symbol", is_long)
    )
    is_frequent = (
        F.lit(False) if min_frequency is None else F.col("count") >= min_frequency
    )
    repeated = stored(
        lines.groupBy("symbol")
        .count()
        .filter("count > 1")
        .select("symbol", is_frequent.alias("many"))
    )
    lines = join_salted(lines, repeated, "symbol", ["doc_id", "position"], "inner")
    lines = stored(lines.withColumn("is_long", F.expr("is_long OR many")).drop("many"))
    return lines.drop("is_long"), lines.filter("is_long").drop("symbol")


def _find_duplicate_runs(
    suffixes: DataFrame, long_lines: DataFrame, min_lines: int
) -> DataFrame:
    """Return ``doc_id``, ``position`` and ``run`` length for every suffix except the earliest in each LCP interval.

    A suffix that starts with a long line is in two intervals: one for that line and one for ``min_lines`` lines.
    """
    lcp_df = build_lcp_array(suffixes).join(long_lines, ["doc_id", "position"], "left")
    min_run_length = F.expr(
        f"explode(array_distinct(array({min_lines}, if(is_long, 1, {min_lines}))))"
    )
    lcp_df = lcp_df.withColumn("needed", min_run_length).filter("length >= needed")
    lcp_df = stored(lcp_df.withColumn("opens", F.expr("int(lcp < needed)")))
    bucket = F.floor(F.col("rank") / (math.isqrt(suffixes.count()) + 1))
    lcp_df = with_sum_before(lcp_df, ["needed"], bucket, ["rank"], "opens", "opened")
    intervals = with_group_aggregates(
        stored(lcp_df.withColumn("number", F.expr("opened + opens"))),
        ["needed", "number"],
        ["rank"],
        "n_suffixes > 1",
        n_suffixes=F.sum("n_copies"),
        run=F.expr("min(if(opens = 1, length, lcp))"),
        earliest=F.min(F.struct("doc_id", "position")),
    )
    intervals = stored(intervals.select("rank", "run", "earliest"))
    occurrences = join_salted(
        suffixes, intervals, "rank", ["doc_id", "position"], "inner"
    )
    return occurrences.filter("struct(doc_id, position) > earliest").select(
        "doc_id", "position", "run"
    )


def _merge_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs into half-open ranges [``start``, ``stop``)."""
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    prev_max_stop = F.max(F.expr("position + run")).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = runs.withColumn(
        "start",
        F.when(
            F.col("position") > F.coalesce(prev_max_stop, F.lit(-1)), F.col("position")
        ),
    )
    runs = runs.withColumn("start", F.max("start").over(doc_window))
    return runs.groupBy("doc_id", "start").agg(F.expr("max(position + run) AS stop"))


def _remove_line_ranges(texts: DataFrame) -> DataFrame:
    """Remove the line ranges in the ``stretches`` column, whose positions index non-blank lines only."""
    line_numbers = F.array_compact(
        F.transform("lines", lambda line, index: F.when(_trim_line(line) != "", index))
    )
    removed_expr = """transform(
        stretches, s -> struct(numbers[s.start] AS first_line, numbers[s.stop - 1] - numbers[s.start] + 1 AS n_lines)
    )"""
    remaining_expr = """flatten(zip_with(
        array(0) || transform(removed, r -> r.first_line + r.n_lines),
        removed.first_line || array(size(lines)),
        (start, stop) -> slice(lines, start + 1, stop - start)
    ))"""
    texts = texts.withColumn("lines", F.split("text", "\n"))
    texts = texts.withColumn(
        "numbers", F.when(F.col("stretches").isNotNull(), line_numbers)
    )
    return texts.withColumn(
        "removed", F.expr(f"coalesce({removed_expr}, array())")
    ).selectExpr(
        "doc_id",
        f"if(stretches IS NULL, text, array_join({remaining_expr}, '\\n')) AS text",
        "bigint(coalesce(array_size(lines), 0)) AS n_lines",
        "aggregate(removed, 0L, (total, r) -> total + r.n_lines) AS n_removed",
        "removed",
    )
