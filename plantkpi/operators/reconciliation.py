"""Reconcile a stored table against its expected contents by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARISON_STATUSES = ["equal", "differing", "missing", "left_over"]


def compare_by_key(
    stored: DataFrame, expected: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per key in either table, with ``finding`` set to one of ``COMPARISON_STATUSES``.

    Keys must be unique and non-null in both tables. Only the columns of ``expected`` are compared, using null-safe
    equality. For rows that are not equal, ``stored_values`` and ``expected_values`` contain each side as JSON.
    """
    values = F.struct([column for column in expected.columns if column not in key])
    joined = stored.select(*key, values.alias("_old")).join(
        expected.select(*key, values.alias("_new")), [*key], "full"
    )
    status_expr = """
        CASE WHEN _old IS NULL THEN 'missing' WHEN _new IS NULL THEN 'left_over'
             WHEN _old <=> _new THEN 'equal' ELSE 'differing' END
    """

    def to_json_if_different(side: str) -> str:
        return f"if(_old <=> _new, NULL, to_json({side}, map('ignoreNullFields', 'false')))"

    return joined.selectExpr(
        *key,
        f"{status_expr} AS finding",
        f"{to_json_if_different('_old')} AS stored_values",
        f"{to_json_if_different('_new')} AS expected_values",
    )


def count_by_status(comparison: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count the rows with each comparison status per group, in columns named ``<status>_rows``."""
    return comparison.groupBy(*group_by).agg(
        *(
            F.expr(f"count_if(finding = '{status}') AS {status}_rows")
            for status in COMPARISON_STATUSES
        )
    )
