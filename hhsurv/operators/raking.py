"""Weights that make a table's margins meet known totals, by multiplying one factor for each level."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .relational import null_safe_left_join

#: Change of a logarithm below which the search has settled, and the share of its start below which a cell counts as emptied.
SETTLED, EMPTIED = 1e-10, 1e-8
MAX_STEPS = 200


def margin_factors(levels: np.ndarray, base: np.ndarray, total: np.ndarray) -> np.ndarray | None:
    """Each cell's factor, so that base * factor adds up to `total` on every level of every column.

    levels holds each cell's level numbers (one column for each variable), base and
    total its present and wanted sums; a cell may have a base of 0. Factors are products of one positive
    number per level. None where no such factors exist.

    The factors are those that minimise a convex function, found by Newton steps. Where
    none exist, some cells shrink towards 0 or grow without end instead.
    """
    columns = [(levels[:, [j]] == np.unique(levels[:, j])).astype(float) for j in range(levels.shape[1])]
    design = np.hstack(columns)
    held = base > 0
    scale = total.sum()
    goal, start = design.T @ total / scale, base[held] / scale
    if (design[held].sum(axis=0) == 0).any():
        return None
    # the levels of all variables share one total, so only independent directions are searched
    _, size, directions = np.linalg.svd(design[held], full_matrices=False)
    directions = directions[size > size[0] * 1e-10].T
    if np.abs(goal - directions @ (directions.T @ goal)).max() > 1e-9:
        return None
    x, goal = design[held] @ directions, directions.T @ goal
    at = np.zeros(x.shape[1])
    value = lambda b: start @ np.exp(x @ b) - goal @ b
    for _ in range(MAX_STEPS):
        weight = start * np.exp(x @ at)
        if not (weight > start * EMPTIED).all():
            return None
        triangle = np.linalg.qr(np.sqrt(weight)[:, None] * x, "r")
        step = np.linalg.solve(triangle, np.linalg.solve(triangle.T, goal - x.T @ weight))
        change = np.abs(x @ step).max()
        if change < SETTLED:
            return np.exp(design @ (directions @ (at + step)))
        # no logarithm changes by more than 2 at once, and the function doesn't rise
        step *= min(1.0, 2.0 / change)
        while value(at + step) > value(at) + 1e-12:
            step /= 2
        at = at + step
    return None


def raked_weights(rows: DataFrame, weight: str, chosen: str, by: Sequence[str], name: str = "weight") -> DataFrame:
    """The rows where `chosen` is true, reweighted to stand for all rows on every level of each `by` column.

    The new weight is null in every row where no positive factors give those
    totals. Rows must have positive weights. The `by` columns are codes: only sums per
    combination of their values are gathered to find the factors.
    """
    picked = F.when(F.col(chosen), F.col(weight)).otherwise(0.0)
    cells = rows.groupBy(*by).agg(F.sum(weight).alias("total"), F.sum(picked).alias("base")).collect()
    numbers = [{v: i for i, v in enumerate({cell[c] for cell in cells})} for c in by]
    levels = np.array([[number[cell[c]] for c, number in zip(by, numbers)] for cell in cells]).reshape(-1, len(by))
    base, total = (np.array([cell[c] for cell in cells], float) for c in ("base", "total"))
    found = margin_factors(levels, base, total) if base.any() else None
    known = [] if found is None else [(*cell[: len(by)], float(f)) for cell, f in zip(cells, found)]
    schema = rows.select(*by).schema.add("__factor", "double")
    factors = rows.sparkSession.createDataFrame(known, schema)
    joined = null_safe_left_join(rows.where(chosen), F.broadcast(factors), by)
    return joined.withColumn(name, F.col(weight) * F.col("__factor")).drop("__factor")
