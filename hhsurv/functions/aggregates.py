"""Aggregates with survey semantics, built from mergeable Spark aggregates.

Each one is a combination of partial aggregates, so Spark can pre-aggregate
on the map side before the shuffle even when one group is very large.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col_


def count_nulls(c: str | Column) -> Column:
    return F.count_if(col_(c).isNull())


def strict_max(c: str | Column, where: Column | None = None) -> Column:
    """Maximum that is missing when any input value is missing.

    With `where`, only rows where it holds are inputs (a missing condition
    counts as false), so several filtered summaries share one aggregate.
    """
    x = col_(c)
    if where is None:
        return F.when(count_nulls(x) == 0, F.max(x))
    return F.when(F.count_if(where & x.isNull()) == 0, F.max(F.when(where, x)))


def strict_min(c: str | Column, where: Column | None = None) -> Column:
    """Minimum that is missing when any input value is missing; `where` as for strict_max."""
    x = col_(c)
    if where is None:
        return F.when(count_nulls(x) == 0, F.min(x))
    return F.when(F.count_if(where & x.isNull()) == 0, F.min(F.when(where, x)))


def share(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, missing when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
