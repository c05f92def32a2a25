"""Tests of curves, model assumptions, forecasts and population estimates against direct computations."""

import numpy as np
import pytest
from hhsurv.operators.estimates import weighted_rates
from hhsurv.operators.kaplan_meier import km_at_times, km_curve, step_plot_table
from hhsurv.operators.log_rank import log_rank_tests

# Published remission times in weeks of two groups of 21 patients; + marks a censored time.
TREATED = "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+"
CONTROL = "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23"


def test_log_rank_known_answer(spark):
    rows = [("drug", group, int(t.rstrip("+")), int(not t.endswith("+")))
            for group, times in (("treated", TREATED), ("control", CONTROL)) for t in times.split()]
    rows += [("drug", None, 5, 1), ("alone", "only", 3, 1), ("alone", "only", 4, 0)]
    df = spark.createDataFrame(rows, "fit string, stratum string, time int, event int")
    got = {(r.fit, r.stratum): r for r in log_rank_tests(df).collect()}
    treated, control, only = got["drug", "treated"], got["drug", "control"], got["alone", "only"]
    assert (treated.n, treated.observed, control.observed, treated.df) == (21, 9, 21, 1)
    assert treated.expected == pytest.approx(19.25, abs=0.005)
    assert treated.chisq == control.chisq == pytest.approx(16.79, abs=0.005)
    assert (only.df, only.chisq, only.p_value) == (0, None, None)


def _extended_loglik(beta, t, e, x):
    """Efron log partial likelihood in which each column counts once plainly and once times the event time."""
    total = 0.0
    for u in np.unique(t[e == 1]):
        eta = np.hstack([x, x * u]) @ beta
        risk, dying = np.exp(eta[t >= u]).sum(), (t == u) & (e == 1)
        d = dying.sum()
        total += eta[dying].sum() - sum(np.log(risk - k / d * np.exp(eta[dying]).sum()) for k in range(d))
    return total


def test_weighted_rates_by_hand(spark):
    rows = [(1, 1, 10.0, 1), (1, 1, 10.0, 0), (2, 1, 20.0, 0), (2, 6, 20.0, None), (3, 6, 40.0, 1)]
    df = spark.createDataFrame(rows, "upm int, area int, fex double, left int")
    got = {(r.domain, r.level): r for r in weighted_rates(df, ["left"], ["area"], "upm", "fex").collect()}
    assert set(got) == {("country", "all"), ("area", "1"), ("area", "6")}
    all_, town, rural = got["country", "all"], got["area", "1"], got["area", "6"]
    assert (all_.n_rows, all_.population, all_.total, all_.rate) == (4, 80.0, 50.0, 0.625)
    residuals = np.array([10 - 0.625 * 20, -0.625 * 20, 40 - 0.625 * 40]) / 80
    assert all_.std_err == pytest.approx(np.sqrt(3 / 2 * (residuals**2).sum()))
    assert town.rate == 0.25
    assert town.std_err == pytest.approx(np.sqrt(3 / 2 * 2 * (5 / 40) ** 2))
    assert (rural.n_rows, rural.rate, rural.std_err) == (1, 1.0, 0.0)


def test_curves_are_computed_once_for_all_steps_that_read_them(spark):
    subjects = spark.range(20).selectExpr("cast(id % 5 as int) AS time", "cast(id % 2 as int) AS event", "'all' AS stratum")
    curves = km_curve(subjects, ["stratum"])
    for table in (km_at_times(curves, [1, 3], ["stratum"]), step_plot_table(curves, ["stratum"])):
        assert "Range (" not in table._jdf.queryExecution().executedPlan().toString()
        assert table.count() > 0
