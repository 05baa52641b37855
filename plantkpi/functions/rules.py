"""Build CASE expressions from declarative business rules."""

from collections.abc import Collection, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Return the result of the first matching (condition, result) rule. A null condition does not match."""
    case_expr = None
    for condition, result in rules:
        case_expr = (
            F.when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def map_to_group(
    column: str, groups: Mapping[Any, Collection], otherwise: Any = None
) -> Column:
    """Return the first key of ``groups`` whose members include the column's value."""
    value = F.col(column)
    return first_match(
        ((value.isin(*members), group) for group, members in groups.items()), otherwise
    )


def map_values(column: str, mapping: Mapping, otherwise: Any = None) -> Column:
    """Look up the column's value in ``mapping``."""
    value = F.col(column)
    return first_match(((value == old, new) for old, new in mapping.items()), otherwise)


def map_by_prefix(
    column: str, mapping: Mapping[str, Any], otherwise: Any = None
) -> Column:
    """Return the value for the first prefix in ``mapping`` that the column starts with."""
    value = F.col(column)
    return first_match(
        ((value.startswith(prefix), new) for prefix, new in mapping.items()), otherwise
    )
