"""Separate duplicate candidates from rows with unique ids, so that the unique rows can skip the shuffle."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum size of the duplicate-id bitmap filter, in 64-bit words. A prime spreads out ids that share their low bits.
FILTER_WORDS = 1_048_573


def split_duplicate_candidates(
    rows: DataFrame, id_column: str = "id", others: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose id is known to be unique across ``rows`` and ``others``, and possible duplicates.

    Ids must be integers or null, and rows with the same id stay together. Only aggregated id bitmaps are shuffled, and
    a filter of bounded size is broadcast. As it fills up, more unique rows become candidates (false positives).
    The inputs are scanned more than once, so they must be deterministic.
    """
    id_value = f"coalesce({id_column}, 0L)"
    block = f"shiftright({id_value}, 6)"
    bit = f"shiftleft(1L, int({id_value} & 63))"
    ids = (
        rows.select(id_column)
        if others is None
        else rows.select(id_column).union(others.select(id_column))
    )
    blocks = ids.groupBy(F.expr(f"{block} AS block")).agg(
        F.expr("count(*) AS n"),
        F.expr(f"bit_or({bit}) AS seen"),
        F.expr(f"bit_or({bit}) ^ bit_xor({bit}) AS even"),
    )
    # If no id in a block occurs more than twice, its duplicates are the ids with an even count. Otherwise flag them all.
    duplicate_mask = "if(n = bit_count(seen) + bit_count(even), even, seen)"
    bitmap = blocks.filter("n > bit_count(seen)").groupBy(
        F.expr(f"pmod(block, {FILTER_WORDS}) AS _word")
    )
    bitmap = F.broadcast(bitmap.agg(F.expr(f"bit_or({duplicate_mask}) AS _bits")))
    is_candidate = F.expr(
        f"_word = pmod({block}, {FILTER_WORDS}) AND (_bits & {bit}) <> 0"
    )
    return rows.join(bitmap, is_candidate, "left_anti"), rows.join(
        bitmap, is_candidate, "left_semi"
    )


def apply_with_duplicate_split(
    df: DataFrame, transform: Callable[..., DataFrame]
) -> DataFrame:
    """Apply ``transform`` separately to unique rows and duplicate candidates, and union the results.

    ``transform`` must process each id independently and accept a ``may_repeat`` keyword argument.
    """
    unique_rows, candidates = split_duplicate_candidates(df)
    return transform(unique_rows, may_repeat=False).unionByName(
        transform(candidates, may_repeat=True)
    )
