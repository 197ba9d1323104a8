"""The row-level constraints of `levyline.schema`, as predicates that are true when violated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from levyline.functions.columns import any_of
from levyline.schema import Table


def missing_values(table: Table) -> dict[str, Column]:
    """Return an is-null predicate for each required column."""
    return {name: F.col(name).isNull() for name in table.required}


def values_out_of_range(table: Table) -> dict[str, Column]:
    """Return an out-of-range predicate for each bounded column. Nulls are not violations."""
    violations = {}
    for field in table.fields:
        conditions = []
        if field.minimum is not None:
            conditions.append(F.col(field.name) < field.minimum)
        if field.maximum is not None:
            conditions.append(F.col(field.name) > field.maximum)
        if conditions:
            violations[field.name] = any_of(conditions)
    return violations
