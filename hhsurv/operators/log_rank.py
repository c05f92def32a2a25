"""Log-rank tests of whether survival curves differ between strata."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.distributions import chi2_sf

TEST_SCHEMA = (
    "fit string, stratum string, n bigint, observed bigint, expected double, "
    "df int, chisq double, p_value double"
)


def log_rank_tests(subjects: DataFrame) -> DataFrame:
    """Per fit and stratum: subjects, observed and expected events, and the fit's test.

    Takes rows of fit, stratum, time and event (0 or 1); rows missing one of them
    are left out. Subjects are counted per stratum and time with map-side sums;
    a fit's counts, not its subjects, then meet in one small group.
    """
    counts = (
        subjects.dropna(subset=["fit", "stratum", "time", "event"])
        .groupBy("fit", "stratum", "time")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("event").cast("bigint")).alias("events"))
    )
    return counts.groupBy("fit").applyInPandas(_test_fit, TEST_SCHEMA)


def _test_fit(counts: pd.DataFrame) -> pd.DataFrame:
    table = counts.pivot(index="time", columns="stratum", values=["n", "events"]).fillna(0).sort_index()
    n, events = table["n"], table["events"]
    at_risk = n.to_numpy(float)[::-1].cumsum(axis=0)[::-1]
    total, failed = at_risk.sum(axis=1), events.to_numpy(float).sum(axis=1)
    share = at_risk / total[:, None]
    expected = failed @ share
    # Weight of each time in the covariance; a time at which all or none leave says nothing.
    weight = failed * (total - failed) / np.maximum(total - 1, 1)
    covariance = np.diag(weight @ share) - share.T @ (share * weight[:, None])
    excess = events.sum().to_numpy(float) - expected

    # Strata at risk only shrink with time, so those at the first telling time are
    # all comparable, and their covariance loses one rank to the fixed total.
    df, chisq, p_value = 0, None, None
    if weight.any():
        compared = np.flatnonzero(at_risk[np.argmax(weight > 0)])
        free = np.delete(compared, np.argmax(n.sum().to_numpy()[compared]))
        df = len(free)
        if df:
            chisq = float(excess[free] @ np.linalg.solve(covariance[np.ix_(free, free)], excess[free]))
            p_value = chi2_sf(chisq, df)
    return pd.DataFrame({
        "fit": counts["fit"].iloc[0], "stratum": n.columns, "n": n.sum().to_numpy("int64"),
        "observed": events.sum().to_numpy("int64"), "expected": expected,
        "df": df, "chisq": chisq, "p_value": p_value,
    })
