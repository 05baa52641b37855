"""DataFrame helpers that are robust to key skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantkpi.operators.lookups import salt
from plantkpi.sources.scratch import stored

MAX_BROADCAST_ROWS = 500_000
# Maximum size of the id Bloom filter, in 64-bit words. Above 32 ids per word, its false positive rate is too high.
FILTER_WORDS = 500_000
MAX_FILTERED_IDS = 32 * FILTER_WORDS


def can_broadcast(rows: DataFrame, n_rows: int | None = None) -> bool:
    """Return whether fixed-width rows can be broadcast. Pass a known upper bound as ``n_rows`` to skip the count."""
    return (
        _is_broadcast_enabled(rows)
        and (rows.count() if n_rows is None else n_rows) <= MAX_BROADCAST_ROWS
    )


def broadcast_if_small(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``can_broadcast`` allows it, to avoid shuffling the other side of the join."""
    return F.broadcast(rows) if can_broadcast(rows, n_rows) else rows


def join_by_id(
    wide_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    n_notes: int | None = None,
) -> DataFrame:
    """Join a wide table to a narrow lookup table (inner, left or left_anti), shuffling as few wide rows as possible.

    ``n_notes`` is the lookup table's row count, if known. A small lookup table is broadcast. For a larger one, a
    bounded-size Bloom filter is broadcast instead, and only the wide rows that pass it are shuffled. If the lookup
    table is too large for the filter, all rows are shuffled. Every strategy gives the same result: the columns of
    ``wide_df``, followed by any non-key columns of ``lookup_df``.
    """
    n_notes = lookup_df.count() if n_notes is None else n_notes
    lookup_cols = (
        []
        if how == "left_anti"
        else [name for name in lookup_df.columns if name != key]
    )

    def join_lookup(rows: DataFrame) -> DataFrame:
        return rows.join(broadcast_if_small(lookup_df, n_notes), key, how).select(
            wide_df["*"], *(lookup_df[c] for c in lookup_cols)
        )

    if (
        can_broadcast(lookup_df, n_notes)
        or n_notes > MAX_FILTERED_IDS
        or not _is_broadcast_enabled(lookup_df)
    ):
        return join_lookup(wide_df)
    word, mask = _bloom_word_and_mask(lookup_df[key])
    bloom = F.broadcast(
        stored(lookup_df.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits")))
    )
    word, mask = _bloom_word_and_mask(wide_df[key].cast(lookup_df.schema[key].dataType))
    might_match = (bloom["word"] == word) & (bloom["bits"].bitwiseAND(mask) == mask)
    joined_df = join_lookup(wide_df.join(bloom, might_match, "left_semi"))
    if how == "inner":
        return joined_df
    return joined_df.union(
        wide_df.join(bloom, might_match, "left_anti").select(
            "*", *[F.lit(None)] * len(lookup_cols)
        )
    )


def deduplicate_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and deduplicate the rest, keeping the row that sorts first by the other columns."""
    rows = rows.filter(F.col(id_column).isNotNull())
    duplicate_ids = (
        rows.groupBy(id_column).count().filter("count > 1").select(id_column)
    )
    n_duplicate_ids = duplicate_ids.count()
    if not n_duplicate_ids:
        return rows
    duplicate_ids = broadcast_if_small(duplicate_ids, n_duplicate_ids)
    sortable_cols = [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    first_row = F.min_by(F.struct(rows["*"]), F.struct(sortable_cols)).alias("first")
    deduplicated = (
        rows.join(duplicate_ids, id_column, "left_semi")
        .groupBy(id_column)
        .agg(first_row)
        .select("first.*")
    )
    return deduplicated.unionByName(rows.join(duplicate_ids, id_column, "left_anti"))


def select_unique_texts(rows: DataFrame, id_column: str) -> DataFrame:
    """Select ``id`` and ``text``, deduplicated by id, replacing null text with an empty string."""
    deduplicated = deduplicate_by_id(rows.select(id_column, "text"), id_column)
    return deduplicated.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    having: str = "true",
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window function, but salted so that a group can span multiple tasks.

    Keys must not be null. Only rows whose group aggregates satisfy ``having`` are returned.
    """
    salted = rows.withColumn("_salt", salt(rows, *spread_by))
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = (
        salted.groupBy(*keys)
        .agg(*agg_exprs, F.collect_set("_salt").alias("_salt"))
        .filter(having)
    )
    return salted.join(
        groups.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def exclude_doc_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``, preserving all columns."""
    return join_by_id(
        documents, stored(ids.select("doc_id").distinct()), "doc_id", "left_anti"
    )


def write_order_keys() -> list[Column]:
    """Return sort keys that restore the row order of a Spark-written table, which a plain read does not preserve."""
    part_number = F.regexp_extract(
        F.input_file_name(), r"/part-([0-9]+)[^/]*$", 1
    ).try_cast("long")
    return [part_number, F.input_file_block_start(), F.monotonically_increasing_id()]


def _is_broadcast_enabled(rows: DataFrame) -> bool:
    return rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the three bits it sets in that word."""
    positions = (
        F.pmod(F.xxhash64(F.lit(i), key), F.lit(64)).cast("int") for i in range(3)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
