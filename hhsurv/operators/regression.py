"""Simple least squares and local quadratic regression (LOESS) as Spark aggregates.

OLS needs one aggregate row of centred moments (Spark's regr_* functions).
LOESS first counts rows per (series, distinct x) cell, then evaluates each
of a fixed number of grid points against those cells: the grid is a fixed
parameter (80 points), so joining it to the cells multiplies the cell count
by a constant, and every weighted moment is a grouped sum.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.distributions import t_two_sided_p


def ols_moments(df: DataFrame, y: str, x: str) -> dict:
    """n, means and centred sums of squares/products of y on x over rows with both known."""
    row = df.filter(F.col(y).isNotNull() & F.col(x).isNotNull()).agg(
        F.regr_count(y, x).alias("n"),
        F.regr_avgx(y, x).alias("mx"),
        F.regr_avgy(y, x).alias("my"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
    ).first()
    return {k: (float(row[k]) if row[k] is not None else None) for k in ("n", "mx", "my", "sxx", "syy", "sxy")}


def _ratio(a: float | None, b: float | None) -> float | None:
    return a / b if a is not None and b else None


def ols_summary(m: dict) -> dict:
    """Coefficients, errors, t and p values and fit statistics of y = a + b x.

    What the rows don't determine is None: everything if x doesn't vary, errors
    with two rows or fewer, and tests of a perfect fit.
    """
    n, sxx, syy, sxy, mx, my = m["n"] or 0, m["sxx"], m["syy"], m["sxy"], m["mx"], m["my"]
    dfr = max(n - 2, 0)
    b = _ratio(sxy, sxx)
    out = dict.fromkeys(["a", "b", "se_a", "se_b", "t_a", "t_b", "p_a", "p_b", "sigma", "r2", "adj_r2", "f"])
    out |= {"n": int(n), "df": int(dfr)}
    if b is None:
        return out
    a = my - b * mx
    rss = max(syy - b * sxy, 0.0)
    unexplained = _ratio(rss, syy)
    out |= {"a": a, "b": b, "r2": None if unexplained is None else 1.0 - unexplained}
    if not dfr:
        return out
    sigma2 = rss / dfr
    se_a, se_b = (sigma2 * (1.0 / n + mx * mx / sxx)) ** 0.5, (sigma2 / sxx) ** 0.5
    t_a, t_b = _ratio(a, se_a), _ratio(b, se_b)
    return out | {
        "se_a": se_a, "se_b": se_b, "t_a": t_a, "t_b": t_b,
        "p_a": None if t_a is None else t_two_sided_p(t_a, dfr),
        "p_b": None if t_b is None else t_two_sided_p(t_b, dfr),
        "sigma": sigma2 ** 0.5, "f": _ratio(syy - rss, sigma2),
        "adj_r2": None if unexplained is None else 1.0 - unexplained * (n - 1) / dfr,
    }


def grid_points(lo: float, hi: float, points: int) -> list[float]:
    if points == 1 or hi == lo:
        return [lo] * points
    return [lo + (hi - lo) * i / (points - 1) for i in range(points)]


def loess_curves(
    rows: DataFrame,
    series: str,
    x: str,
    y: str,
    points: int = 80,
    span: float = 0.75,
    z: float = 1.959963984540054,
) -> DataFrame:
    """Degree-2 LOESS with tricube weights at `points` evenly spaced x per series.

    The bandwidth at a point is the distance to its floor(span * n)-th nearest
    row. fit is the weighted quadratic's value at the point; the band is
    fit +/- z * sigma * ||l(x)||, with l(x) the smoother's row weights and
    sigma the residual error of the fits interpolated at the observed x.
    """
    spark = rows.sparkSession
    cells = rows.groupBy(series, F.col(x).cast("double").alias("x")).agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(F.col(y).cast("double")).alias("sy"),
        F.sum(F.col(y).cast("double") ** 2).alias("syy"),
    ).persist()
    ranges = cells.groupBy(series).agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.sum("c").alias("n")
    ).collect()
    grid_rows = []
    for r in ranges:
        for i, px in enumerate(grid_points(r.lo, r.hi, points)):
            grid_rows.append((r[series], i + 1, float(px), int(np.floor(span * r.n))))
    grid = spark.createDataFrame(grid_rows, f"{series} string, point int, px double, q long")
    # The grid has a fixed number of rows per series, so broadcasting it is bounded.
    pairs = cells.join(F.broadcast(grid), series).withColumn("dist", F.abs(F.col("x") - F.col("px")))
    nearest = Window.partitionBy(series, "point").orderBy("dist").rowsBetween(Window.unboundedPreceding, 0)
    reach = pairs.withColumn("cum", F.sum("c").over(nearest))
    bandwidth = reach.filter(F.col("cum") >= F.greatest(F.col("q"), F.lit(1))).groupBy(series, "point").agg(
        F.min("dist").alias("h")
    )
    weighted = pairs.join(bandwidth, [series, "point"]).withColumn(
        "w",
        F.when(
            (F.col("h") > 0) & (F.col("dist") < F.col("h")),
            F.pow(1 - F.pow(F.col("dist") / F.col("h"), 3), 3),
        ).when((F.col("h") == 0) & (F.col("dist") == 0), F.lit(1.0)).otherwise(F.lit(0.0)),
    ).withColumn("u", F.col("x") - F.col("px"))
    aggs = []
    for k in range(5):
        aggs.append(F.sum(F.col("c") * F.col("w") * F.pow("u", k)).alias(f"m{k}"))
        aggs.append(F.sum(F.col("c") * F.col("w") * F.col("w") * F.pow("u", k)).alias(f"q{k}"))
    for k in range(3):
        aggs.append(F.sum(F.col("w") * F.pow("u", k) * F.col("sy")).alias(f"r{k}"))
    moments = weighted.groupBy(series, "point", "px").agg(*aggs).collect()
    cells_local = {}
    fits = {}
    for m in moments:
        mat = np.array([[m[f"m{i + j}"] for j in range(3)] for i in range(3)])
        rhs = np.array([m[f"r{k}"] for k in range(3)])
        wmat = np.array([[m[f"q{i + j}"] for j in range(3)] for i in range(3)])
        try:
            inv = np.linalg.pinv(mat)
            coef = inv @ rhs
            norm = float(np.sqrt(max((inv @ wmat @ inv)[0, 0], 0.0)))
            fit = float(coef[0])
        except np.linalg.LinAlgError:
            fit, norm = float("nan"), float("nan")
        fits[(m[series], m["point"])] = (m["px"], fit, norm)
    for s in {k[0] for k in fits}:
        cells_local[s] = sorted((k[1], v) for k, v in fits.items() if k[0] == s)
    sigma = _residual_sigma(cells, series, cells_local)
    cells.unpersist()
    out = []
    for (s, p), (px, fit, norm) in fits.items():
        half = z * sigma.get(s, float("nan")) * norm
        out.append((s, int(p), float(px), fit, fit - half, fit + half))
    return spark.createDataFrame(
        out, f"{series} string, point int, x double, fit double, lower double, upper double"
    )


def _residual_sigma(cells: DataFrame, series: str, curves: dict) -> dict:
    """Residual standard error of each series against its curve interpolated at the observed x."""
    sigma = {}
    for s, pts in curves.items():
        xs = np.array([v[0] for _, v in pts])
        fs = np.array([v[1] for _, v in pts])
        order = np.argsort(xs)
        xs, fs = xs[order], fs[order]
        pairs = [(float(a), float(b)) for a, b in zip(xs, fs)]
        lookup = F.lit(None).cast("double")
        # Piecewise-linear interpolation as a chain of conditions over the grid.
        for (x0, f0), (x1, f1) in zip(pairs, pairs[1:]):
            slope = 0.0 if x1 == x0 else (f1 - f0) / (x1 - x0)
            lookup = F.when((F.col("x") >= x0) & (F.col("x") <= x1), F.lit(f0) + F.lit(slope) * (F.col("x") - x0)).otherwise(lookup)
        if len(pairs) == 1:
            lookup = F.lit(pairs[0][1])
        row = cells.filter(F.col(series) == s).select(
            (F.col("syy") - 2 * lookup * F.col("sy") + F.col("c") * lookup * lookup).alias("rss"), "c"
        ).agg(F.sum("rss").alias("rss"), F.sum("c").alias("n")).first()
        n = row["n"] or 0
        sigma[s] = float(np.sqrt(max(row["rss"], 0.0) / max(n - 3, 1))) if n else float("nan")
    return sigma


def series_rows(df: DataFrame, pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rows stacked per (pair name, x column, y column), leaving out rows with a missing x or y."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("pair"), F.col(xc).cast("double").alias("x"),
                         F.col(yc).cast("double").alias("y"))
                for name, xc, yc in pairs
            ]
        )
    ).alias("s")
    return df.select(stacked).select("s.*").filter(F.col("x").isNotNull() & F.col("y").isNotNull())
