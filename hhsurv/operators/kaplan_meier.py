"""Kaplan-Meier product-limit curves with Greenwood standard errors.

Subjects are first counted per (stratum, time) with a map-side partial
aggregate, so the data is shuffled once as small count rows. Windows then
run over distinct times within each stratum, never over subject rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

# Two-sided 95% normal quantile used for the confidence limits.
Z95 = 1.959963984540054

CURVE_COLUMNS = ["time", "n_risk", "n_event", "n_censor", "survival", "std_err", "lower", "upper"]


def survival_pairs(df: DataFrame, time: str | Column, event: str | Column) -> DataFrame:
    """Attach a validated (time, event) response; the job fails on an event code other than 0, 1 or null."""
    t = F.col(time) if isinstance(time, str) else time
    e = F.col(event) if isinstance(event, str) else event
    checked = F.when(
        e.isNotNull() & ~e.isin(0, 1),
        F.raise_error(F.concat(F.lit("event must be 0, 1 or null, got "), e.cast("string"))),
    ).otherwise(e)
    return df.withColumns(
        {"time": t.cast("int"), "event": checked.cast("int")}
    ).withColumn("complete", F.col("time").isNotNull() & F.col("event").isNotNull())


def km_curve(
    subjects: DataFrame,
    strata: Sequence[str] = (),
    time: str = "time",
    event: str = "event",
    z: float = Z95,
) -> DataFrame:
    """One curve row per stratum and distinct time, including times with only censoring.

    Rows with a missing time, event or stratum value are left out. Where the
    survival estimate reaches 0 its error and limits are null.
    """
    strata = list(strata)
    keep = F.col(time).isNotNull() & F.col(event).isNotNull()
    for s in strata:
        keep = keep & F.col(s).isNotNull()
    counts = (
        subjects.filter(keep)
        .groupBy(*strata, F.col(time).alias("time"))
        .agg(
            F.sum(F.col(event).cast("bigint")).alias("n_event"),
            F.count(F.lit(1)).alias("n_total"),
        )
    )
    later = Window.partitionBy(*strata).orderBy(F.col("time").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    upto = Window.partitionBy(*strata).orderBy(F.col("time")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_risk = counts.withColumn("n_risk", F.sum("n_total").over(later))
    d, n = F.col("n_event").cast("double"), F.col("n_risk").cast("double")
    greenwood = F.when(F.col("n_event") == 0, F.lit(0.0)).otherwise(F.try_divide(d, n * (n - d)))
    curve = with_risk.withColumns(
        {
            "survival": F.product(F.lit(1.0) - d / n).over(upto),
            "__var": F.sum(greenwood).over(upto),
        }
    )
    positive = F.col("survival") > 0
    root = F.sqrt(F.col("__var"))
    return curve.select(
        *strata,
        F.col("time"),
        F.col("n_risk").cast("bigint"),
        F.col("n_event").cast("bigint"),
        (F.col("n_total") - F.col("n_event")).cast("bigint").alias("n_censor"),
        F.col("survival"),
        F.when(positive, F.col("survival") * root).alias("std_err"),
        F.when(positive, F.col("survival") * F.exp(-z * root)).alias("lower"),
        F.when(positive, F.least(F.lit(1.0), F.col("survival") * F.exp(z * root))).alias("upper"),
    )


def km_at_times(curve: DataFrame, times: Sequence[int], strata: Sequence[str] = ()) -> DataFrame:
    """Read curves at requested times.

    Survival, error and limits come from the last curve row at or before t
    (1, 0, 1, 1 before the first row); n_risk from the first row at or after
    t; events and censorings are summed over curve times after the previous
    requested time and up to t. Times beyond a stratum's last curve time are
    left out. Each curve row is assigned to its requested-time bucket, so the
    work is one small aggregate and a window over the requested times. The
    curve is stored first, as several steps read it.
    """
    strata, curve = list(strata), stored(curve)
    grid = F.array(*[F.lit(int(t)) for t in sorted(set(times))])
    bucket = F.array_min(F.filter(grid, lambda x: x >= F.col("time")))
    tagged = curve.withColumn("__bucket", bucket)
    state = F.struct("survival", "std_err", "lower", "upper")
    per_bucket = tagged.groupBy(*strata, "__bucket").agg(
        F.sum("n_event").alias("__events"),
        F.sum("n_censor").alias("__censored"),
        F.max_by(state, "time").alias("__state"),
        F.min_by("n_risk", "time").alias("__risk"),
        F.max(F.when(F.col("time") == F.col("__bucket"), F.col("n_risk"))).alias("__risk_at"),
    )
    per_stratum = curve.groupBy(*strata).agg(F.max("time").alias("__last_time"))
    requested = (
        per_stratum.withColumn("__t", F.explode(grid))
        .filter(F.col("__t") <= F.col("__last_time"))
    )
    inside = per_bucket.filter(F.col("__bucket").isNotNull())
    after = per_bucket.filter(F.col("__bucket").isNull()).select(
        *strata, F.col("__risk").alias("__risk_after")
    )
    if strata:
        rows = requested.join(inside.withColumnRenamed("__bucket", "__t"), [*strata, "__t"], "left")
        rows = rows.join(after, strata, "left")
    else:
        rows = requested.join(inside.withColumnRenamed("__bucket", "__t"), ["__t"], "left")
        rows = rows.withColumn("__k", F.lit(1)).join(after.withColumn("__k", F.lit(1)), ["__k"], "left")
    before = Window.partitionBy(*strata).orderBy("__t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = Window.partitionBy(*strata).orderBy("__t").rowsBetween(1, Window.unboundedFollowing)
    rows = rows.withColumns(
        {
            "__s": F.last("__state", ignorenulls=True).over(before),
            "__r": F.coalesce(
                F.col("__risk_at"), F.first("__risk", ignorenulls=True).over(ahead), F.col("__risk_after")
            ),
        }
    )
    return rows.select(
        *strata,
        F.col("__t").cast("int").alias("time"),
        F.col("__r").cast("bigint").alias("n_risk"),
        F.coalesce(F.col("__events"), F.lit(0)).cast("bigint").alias("n_event"),
        F.coalesce(F.col("__censored"), F.lit(0)).cast("bigint").alias("n_censor"),
        F.coalesce(F.col("__s.survival"), F.lit(1.0)).alias("survival"),
        F.when(F.col("__s").isNull(), F.lit(0.0)).otherwise(F.col("__s.std_err")).alias("std_err"),
        F.when(F.col("__s").isNull(), F.lit(1.0)).otherwise(F.col("__s.lower")).alias("lower"),
        F.when(F.col("__s").isNull(), F.lit(1.0)).otherwise(F.col("__s.upper")).alias("upper"),
    )


def step_plot_table(curves: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Step-plot rows per stratum: an origin (step 0, survival 1), then the curve rows in time order.

    time_end is the next row's time in the stratum; censor_mark flags rows with censoring.
    The curves are stored first, as both parts read them.
    """
    strata, curves = list(strata), stored(curves)
    origin = curves.select(*strata).distinct().select(
        *strata,
        F.lit(0).alias("step"),
        F.lit(0).cast("int").alias("time"),
        F.lit(1.0).alias("survival"),
        F.lit(1.0).alias("lower"),
        F.lit(1.0).alias("upper"),
        F.lit(0).cast("bigint").alias("n_censor"),
    )
    order = Window.partitionBy(*strata).orderBy("time")
    steps = curves.select(
        *strata,
        F.row_number().over(order).alias("step"),
        "time", "survival", "lower", "upper", "n_censor",
    )
    rows = origin.unionByName(steps)
    nxt = Window.partitionBy(*strata).orderBy("step")
    return rows.select(
        *strata,
        F.col("step").cast("int"),
        "time",
        F.lead("time").over(nxt).alias("time_end"),
        "survival", "lower", "upper", "n_censor",
        (F.col("n_censor") > 0).alias("censor_mark"),
    )
