"""Incremental deduplication and aggregation for row versions that can arrive out of order."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantkpi.operators.keys import first_per_key, sum_by
from plantkpi.sources.scratch import materialize
from plantkpi.sources.warehouse import Warehouse
from plantkpi.streaming.live_table import IDS_PER_SHARD, LiveTable


def resolve_version_changes(
    warehouse: Warehouse,
    ledger_name: str,
    versions_df: DataFrame,
    key: Sequence[str],
    ties: Sequence[str] = (),
    may_repeat: bool = True,
) -> DataFrame:
    """Deduplicate a batch against the ledger, keeping the earliest version per key, and return the changelog.

    Newly accepted rows have ``sign`` 1, and the stored rows they supersede are retracted with ``sign`` -1.
    The changes are appended to the ``ledger_name`` table, so its earliest row per key is the active version.
    The first key column must be an ID, which is used to range-shard the ledger. The ``ties`` columns break
    ties on ``created_at``. If ``may_repeat`` is false, keys must already be unique within the batch.
    """
    ledger = LiveTable(ledger_name, f"{key[0]} div {IDS_PER_SHARD}", by_day=False)
    order_cols = ["created_at", *ties]
    incoming_df = (
        first_per_key(versions_df, key, order_cols) if may_repeat else versions_df
    ).withColumn("sign", F.lit(1))
    if ledger_name not in warehouse:
        ledger.append(warehouse, incoming_df)
        return warehouse.read(ledger_name)

    incoming_df = materialize(incoming_df)
    existing_df = first_per_key(
        ledger.matches(warehouse, incoming_df, key), key, order_cols
    ).withColumn("sign", F.lit(-1))
    earliest_sign = F.first("sign").over(
        Window.partitionBy(*key).orderBy(*order_cols, "sign")
    )
    combined_df = incoming_df.unionByName(existing_df).withColumn(
        "winner_sign", earliest_sign
    )
    changes_df = materialize(combined_df.filter("winner_sign = 1").drop("winner_sign"))
    ledger.append(warehouse, changes_df)
    return changes_df


def add_to_totals(
    warehouse: Warehouse,
    table: LiveTable,
    changes_df: DataFrame,
    key: Sequence[str],
    measures: Sequence[str],
    finalize: Callable[[DataFrame], DataFrame],
) -> None:
    """Add the signed ``measures`` in ``changes_df`` to the stored totals for each key.

    ``finalize`` converts the updated totals into output rows and must preserve the measure columns.
    """
    deltas_df = changes_df.groupBy(*key).agg(
        *(F.expr(f"sum(sign * {measure}) AS {measure}") for measure in measures)
    )
    if table.name not in warehouse:
        table.append(warehouse, finalize(deltas_df))
        return

    deltas_df = materialize(deltas_df)
    combined_df = deltas_df.unionByName(
        table.matches(warehouse, deltas_df, key).select(deltas_df.columns)
    )
    totals_df = sum_by(combined_df, key, measures).select(
        [F.col(field.name).cast(field.dataType) for field in deltas_df.schema]
    )
    table.revise(warehouse, deltas_df, key, finalize(totals_df))
