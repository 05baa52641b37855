"""Gapless row numbers and running sums over a whole table, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plantkpi.sources.scratch import materialize


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add the column ``name`` with consecutive row numbers, starting at 1 in the given order.

    Rows are range-partitioned and numbered within each partition. The checkpoint fixes the partition
    boundaries, which Spark picks by sampling. One row per partition is then collected to compute its offset.
    """
    partitioned = rows.orderBy(*order_by).selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _position",
    )
    partitioned = materialize(partitioned)
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_position"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_position
        next_row_number += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return partitioned.withColumn(name, F.expr(f"_position + {offset_expr}")).drop(
        "_range", "_position"
    )


def with_sum_before(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Add the column ``name`` with the running sum of ``value`` per ``keys``, excluding the current row.

    ``bucket`` must be non-decreasing in ``order``. Rows are summed within each bucket, so the window over
    the whole group only processes one row per bucket.
    """

    def exclusive_sum(window: WindowSpec) -> Column:
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(value)

    bucketed = rows.withColumn("_bucket", bucket)
    totals = bucketed.groupBy(*keys, "_bucket").agg(F.sum(value).alias(value))
    offsets = totals.select(
        *keys,
        "_bucket",
        exclusive_sum(Window.partitionBy(*keys).orderBy("_bucket")).alias("_offset"),
    )
    sum_in_bucket = exclusive_sum(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    summed = bucketed.join(offsets, [*keys, "_bucket"]).withColumn(
        name, F.col("_offset") + sum_in_bucket
    )
    return summed.drop("_bucket", "_offset")
