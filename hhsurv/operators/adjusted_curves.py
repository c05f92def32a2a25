"""Survival curves of a fitted Cox model, averaged over all rows as if they shared a level."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .cox import CoxFit, baseline_hazard, linear_predictor


@dataclass(frozen=True)
class Level:
    """A factor's level and its design column (None for the baseline)."""

    factor: str
    level: str
    column: int | None


def adjusted_curves(wide: DataFrame, fit: CoxFit, levels: Sequence[Level], columns: dict[str, list[int]]) -> DataFrame:
    """Mean survival of all rows at each event time, had every row the level, its other terms unchanged.

    wide holds time, event and the design array x; columns gives each factor's places
    in x. Coefficients that the fit left out count as 0. Each task sums its rows'
    survival for all levels and times at once and returns one row for each pair;
    levels and times are few, as they come from code sets and whole years.

    Returns factor, level, time, survival, and difference: survival less that of
    the factor's baseline level, null if levels doesn't hold the baseline.
    """
    risk = F.exp(linear_predictor("x", fit.coef, fit.means)).alias("relative_risk")
    steps = baseline_hazard(wide.select("time", "event", risk)).where("hazard > 0").select("time", "hazard").toPandas().sort_values("time")
    times, ahead = steps["time"].to_numpy(np.int32), steps["hazard"].to_numpy(float).cumsum()
    coef, factors = np.nan_to_num(fit.coef), list(columns)
    place = np.arange(len(coef))
    others = [linear_predictor("x", np.where(np.isin(place, columns[f]), np.nan, fit.coef), fit.means) for f in factors]
    shift = {f: (0.0 - coef[columns[f]] @ np.asarray(fit.means)[columns[f]]) for f in factors}
    scenarios = [(factors.index(v.factor), shift[v.factor] + (0.0 if v.column is None else coef[v.column])) for v in levels]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((len(scenarios), len(times))), 0
        for batch in batches:
            rest = batch.column(0).flatten().to_numpy().reshape(-1, len(factors))
            rows += len(rest)
            for k, (factor, effect) in enumerate(scenarios):
                total[k] += np.exp(-np.exp(rest[:, factor] + effect)[:, None] * ahead).sum(axis=0)
        scenario, time = np.divmod(np.arange(total.size), max(1, len(times)))
        if rows:
            yield pa.record_batch(
                [pa.array(scenario), pa.array(times[time]), pa.array(total.ravel()), pa.array(np.full(total.size, rows))],
                ["scenario", "time", "total", "n"],
            )

    curves = (
        wide.select(F.array(*others).alias("rest"))
        .mapInArrow(sums, "scenario long, time int, total double, n long")
        .groupBy("scenario", "time")
        .agg((F.sum("total") / F.sum("n")).alias("survival"))
    )
    named = wide.sparkSession.createDataFrame(
        [(k, v.factor, v.level, v.column is None) for k, v in enumerate(levels)],
        "scenario long, factor string, level string, baseline boolean",
    )
    same = Window.partitionBy("factor", "time")
    return curves.join(F.broadcast(named), "scenario").select(
        "factor", "level", "time", "survival",
        (F.col("survival") - F.max(F.when(F.col("baseline"), F.col("survival"))).over(same)).alias("difference"),
    )
