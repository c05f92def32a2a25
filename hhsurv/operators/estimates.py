"""Population estimates from a weighted sample of units, with their sampling errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .relational import null_safe_left_join


def weighted_rates(
    rows: DataFrame, outcomes: Sequence[str], domains: Sequence[str], unit: str, weight: str
) -> DataFrame:
    """Totals and rates of 0/1 outcomes over everyone ('country', 'all') and per level of each domain.

    A row counts for an outcome that it has a value for. Rows without a level form one of their own (null). The error is that of a
    ratio under sampling of whole units without strata; it is null with one unit.
    """
    key = ["outcome", "domain", "level"]
    sums = rows.groupBy(unit, *domains).agg(*[
        F.struct(
            F.lit(name).alias("outcome"),
            F.count(name).alias("n"),
            F.sum(F.when(F.col(name).isNotNull(), F.col(weight))).alias("population"),
            F.sum(F.col(weight) * F.col(name)).alias("total"),
        ).alias(name)
        for name in outcomes
    ])
    levels = [F.struct(F.lit("country").alias("domain"), F.lit("all").alias("level"))] + [
        F.struct(F.lit(d).alias("domain"), F.col(d).cast("string").alias("level")) for d in domains
    ]
    per_unit = (
        sums.select(unit, F.array(*levels).alias("levels"), F.inline(F.array(*outcomes)))
        .where("n > 0")
        .select(unit, "outcome", "n", "population", "total", F.inline("levels"))
        .groupBy(*key, unit)
        .agg(*[F.sum(c).alias(c) for c in ("n", "population", "total")])
    )
    whole = per_unit.groupBy(*key).agg(
        F.sum("n").alias("n_rows"),
        F.sum("population").alias("whole_population"),
        F.sum("total").alias("whole_total"),
    ).withColumn("rate", F.try_divide("whole_total", "whole_population"))
    units = per_unit.where("domain = 'country'").groupBy("outcome").agg(F.count(F.lit(1)).alias("units"))
    residual = F.try_divide(F.col("total") - F.col("rate") * F.col("population"), F.col("whole_population"))
    spread = null_safe_left_join(per_unit, whole.select(*key, "rate", "whole_population"), key).groupBy(*key).agg(
        F.sum(residual * residual).alias("squares")
    )
    correction = F.try_divide(F.col("units"), F.col("units") - 1)
    return null_safe_left_join(whole, spread, key).join(units, "outcome").select(
        *key, "n_rows", F.col("whole_population").alias("population"), F.col("whole_total").alias("total"), "rate",
        F.sqrt(correction * F.col("squares")).alias("std_err"),
    )
