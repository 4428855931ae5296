"""Helpers for building and aliasing columns."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, struct, when


def lookup(
    column: Column | str, mapping: Mapping[str, Any], default: Any = None
) -> Column:
    """Look up a string column in a small constant mapping by exact match, falling back to ``default``."""
    key_col = col(column) if isinstance(column, str) else column
    (first_key, first_value), *remaining_items = mapping.items()
    case_expr = when(key_col == first_key, first_value)
    for key, value in remaining_items:
        case_expr = case_expr.when(key_col == key, value)
    return case_expr.otherwise(default)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def sort_key(col_names: Sequence[str]) -> Column:
    """Combine columns into a struct sort key. A single column is not wrapped, to preserve hash aggregation."""
    return col(col_names[0]) if len(col_names) == 1 else struct(*col_names)
