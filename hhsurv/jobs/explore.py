"""Exploratory jobs over the analysis rows: medians, scatter cells, OLS and LOESS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quantiles import exact_medians, exact_quantiles
from ..operators.regression import loess_curves, ols_moments, ols_summary, series_rows
from ..plans.study import Study
from ..session import stored

MEDIAN_COLUMNS = ["mother_age", "mother_years_school", "father_age", "father_years_school"]
# Relative rank error of the approximate median (well inside the 1% allowed).
APPROX_ACCURACY = 10_000
SCATTER_PAIRS = [
    ("mother_age_father_age", "mother_age", "father_age"),
    ("mother_age_dropout", "mother_age", "dropout"),
]


def _parent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns to fill, stored, as they are read for the medians and again for the result."""
    return stored(Study.from_dir(spark, data_dir).imputed_rows().select("child_id", *MEDIAN_COLUMNS))


def _fill(rows: DataFrame, fills: dict) -> DataFrame:
    return rows.select(
        "child_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(fills[c]).cast("double")).alias(c) for c in MEDIAN_COLUMNS],
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing parent ages and schooling replaced by each column's exact median."""
    rows = _parent_columns(spark, data_dir)
    fills = exact_medians(rows, MEDIAN_COLUMNS)
    return _fill(rows, fills)


def median_impute_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As median_impute, with each median from a mergeable quantile sketch."""
    rows = _parent_columns(spark, data_dir)
    got = rows.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, APPROX_ACCURACY).alias(c) for c in MEDIAN_COLUMNS]
    ).first()
    return _fill(rows, {c: got[c] for c in MEDIAN_COLUMNS})


def scatter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (x, y) cell of mother's age against father's age and against dropout."""
    rows = Study.from_dir(spark, data_dir).imputed_rows()
    return series_rows(rows, SCATTER_PAIRS).groupBy("pair", "x", "y").agg(F.count(F.lit(1)).alias("n_rows"))


def loess_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local quadratic curves of father's age and of dropout on mother's age at 80 points."""
    rows = series_rows(Study.from_dir(spark, data_dir).imputed_rows(), SCATTER_PAIRS)
    return loess_curves(rows, "pair", "x", "y", points=80, span=0.75)


def _ols_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study.from_dir(spark, data_dir).imputed_rows().select(
        F.col("mother_age").cast("double").alias("y"), F.col("father_age").cast("double").alias("x")
    ).filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of mother's age on father's age: estimates, errors, t and p values."""
    s = ols_summary(ols_moments(_ols_rows(spark, data_dir), "y", "x"))
    return spark.createDataFrame(
        [("(Intercept)", s["a"], s["se_a"], s["t_a"], s["p_a"]),
         ("father_age", s["b"], s["se_b"], s["t_b"], s["p_b"])],
        "term string, estimate double, std_error double, t_value double, p_value double",
    )


def ols_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual quartiles, residual error, R-squared, adjusted R-squared and F test of that fit."""
    from ..functions.distributions import t_two_sided_p

    rows = _ols_rows(spark, data_dir).persist()
    s = ols_summary(ols_moments(rows, "y", "x"))
    resid = rows.select((F.col("y") - (F.lit(s["a"]) + F.lit(s["b"]) * F.col("x"))).alias("r"))
    q = exact_quantiles(resid, "r", [0.0, 0.25, 0.5, 0.75, 1.0])
    rows.unpersist()
    return spark.createDataFrame(
        [(s["n"], s["df"], s["sigma"], s["r2"], s["adj_r2"], s["f"], None if s["f"] is None else t_two_sided_p(s["f"] ** 0.5, s["df"]), *q)],
        "n bigint, df_residual bigint, residual_std_error double, r_squared double, adj_r_squared double, "
        "f_statistic double, f_p_value double, resid_min double, resid_q1 double, resid_median double, "
        "resid_q3 double, resid_max double",
    )
