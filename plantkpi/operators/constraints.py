"""Violation counts for unique, not-null and foreign key constraints."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.operators.keys import union_all


@dataclass(frozen=True)
class TableConstraints:
    """Integrity constraints for one table.

    ``parents`` maps each foreign key column to its parent table, whose first column is the referenced key.
    Unique and foreign key columns must be integers. Nulls violate neither of those constraints.
    """

    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    parents: Mapping[str, str] = field(default_factory=dict)


class _ConstraintCheck(NamedTuple):
    table: str
    column: str
    kind: str


def count_violations(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, TableConstraints]
) -> DataFrame:
    """Return one row per check, including passing checks: ``table_name, column_name, kind, violations``.

    Checks of the same kind scan each table once and share one shuffle. Values are partially aggregated
    before the shuffle, so even a hot key on a third of the rows does not cause skew.
    """
    checks = [
        _ConstraintCheck(table, column, kind)
        for table, rules in constraints.items()
        for kind, columns in (
            ("unique", rules.unique),
            ("not_null", rules.not_null),
            ("foreign_key", rules.parents),
        )
        for column in columns
    ]

    def get_checks_by_kind(kind: str) -> dict[int, tuple[str, str]]:
        return {
            check_id: (check.table, check.column)
            for check_id, check in enumerate(checks)
            if check.kind == kind
        }

    violation_dfs = []
    if unique_checks := get_checks_by_kind("unique"):
        duplicates = _count_check_values(tables, unique_checks).filter("count > 1")
        violation_dfs.append(duplicates.selectExpr("number", "count - 1 AS violations"))
    if not_null_checks := get_checks_by_kind("not_null"):
        null_flags = _select_check_values(
            tables,
            {
                check_id: (table, f"{column} IS NULL")
                for check_id, (table, column) in not_null_checks.items()
            },
        )
        violation_dfs.append(
            null_flags.filter("value").selectExpr("number", "1L AS violations")
        )
    if foreign_key_checks := get_checks_by_kind("foreign_key"):
        parent_tables = {
            check_id: constraints[table].parents[column]
            for check_id, (table, column) in foreign_key_checks.items()
        }
        parent_keys = _select_check_values(
            tables,
            {
                check_id: (table, tables[table].columns[0])
                for check_id, table in parent_tables.items()
            },
        )
        orphan_keys = _count_check_values(tables, foreign_key_checks).join(
            parent_keys, ["number", "value"], "left_anti"
        )
        violation_dfs.append(orphan_keys.selectExpr("number", "count AS violations"))

    violation_counts = (
        union_all(violation_dfs)
        .groupBy("number")
        .agg(F.sum("violations").alias("violations"))
    )
    values_sql = ", ".join(
        repr((check_id, *check)) for check_id, check in enumerate(checks)
    )
    all_checks = violation_counts.sparkSession.sql(
        f"VALUES {values_sql} AS checks(number, table_name, column_name, kind)"
    )
    return (
        all_checks.join(violation_counts, "number", "left")
        .fillna(0, ["violations"])
        .drop("number")
    )


def _select_check_values(
    tables: Mapping[str, DataFrame], check_sources: Mapping[int, tuple[str, str]]
) -> DataFrame:
    """Unpivot each check's (table, expression) source into (``number``, ``value``) rows, where ``number`` is the check id."""
    stack_args_by_table: dict[str, list[str]] = {}
    for check_id, (table, expression) in check_sources.items():
        stack_args_by_table.setdefault(table, []).append(f"{check_id}, {expression}")
    return union_all(
        tables[table].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (number, value)"
        )
        for table, stack_args in stack_args_by_table.items()
    )


def _count_check_values(
    tables: Mapping[str, DataFrame], check_sources: Mapping[int, tuple[str, str]]
) -> DataFrame:
    return (
        _select_check_values(tables, check_sources)
        .filter("value IS NOT NULL")
        .groupBy("number", "value")
        .count()
    )
