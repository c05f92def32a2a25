"""Jobs over the sample tables against direct computations from the rows that they should read."""

import numpy as np
import pytest

from hhsurv.jobs import explore, household
from hhsurv.plans.study import Study


@pytest.fixture(scope="module")
def children(spark, sample_dir):
    return Study.from_dir(spark, sample_dir).analysis.toPandas().set_index("child_id").sort_index()


def _known(children, x, y):
    rows = children[[x, y]].dropna().astype(float)
    return rows[x].to_numpy(), rows[y].to_numpy()


@pytest.mark.parametrize("job, method", [(explore.median_impute, "median_unbiased"), (explore.median_impute_approx, "inverted_cdf")])
def test_medians_fill_missing_values(spark, sample_dir, children, job, method):
    got = job(spark, sample_dir).toPandas().set_index("child_id").sort_index()
    for column in ("mother_age", "mother_years_school", "father_age", "father_years_school"):
        values = children[column].astype(float)
        expected = values.fillna(np.quantile(values.dropna(), 0.5, method=method))
        assert got[column].tolist() == expected.tolist()


def test_least_squares_of_mothers_age_on_fathers_age(spark, sample_dir, children):
    x, y = _known(children, "father_age", "mother_age")
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - intercept - slope * x
    r2 = 1 - resid @ resid / ((y - y.mean()) ** 2).sum()
    terms = {r.term: r for r in explore.ols_coefficients(spark, sample_dir).collect()}
    assert terms["(Intercept)"].estimate == pytest.approx(intercept)
    assert terms["father_age"].estimate == pytest.approx(slope)
    fit = explore.ols_fit_stats(spark, sample_dir).first()
    assert (fit.n, fit.df_residual) == (len(x), len(x) - 2)
    assert (fit.r_squared, fit.f_statistic) == pytest.approx((r2, r2 / (1 - r2) * (len(x) - 2)))
    assert terms["father_age"].t_value ** 2 == pytest.approx(fit.f_statistic)
    quartiles = [fit.resid_min, fit.resid_q1, fit.resid_median, fit.resid_q3, fit.resid_max]
    assert quartiles == pytest.approx(np.quantile(resid, [0, 0.25, 0.5, 0.75, 1]), abs=1e-9)


def test_smooth_curves_on_mothers_age(spark, sample_dir, children):
    got = {(r.pair, r.point): r for r in explore.loess_smooth(spark, sample_dir).collect()}
    assert len(got) == 160
    for pair, other in (("mother_age_father_age", "father_age"), ("mother_age_dropout", "dropout")):
        x, y = _known(children, "mother_age", other)
        for point in (10, 40, 70):
            at = x.min() + (x.max() - x.min()) * (point - 1) / 79
            far = np.abs(x - at) / np.sort(np.abs(x - at))[int(0.75 * len(x)) - 1]
            root = np.where(far < 1, 1 - np.minimum(far, 1) ** 3, 0) ** 1.5
            design = np.column_stack([np.ones_like(x), x - at, (x - at) ** 2])
            fit = np.linalg.lstsq(design * root[:, None], y * root, rcond=None)[0][0]
            assert (got[pair, point].x, got[pair, point].fit) == pytest.approx((at, fit), rel=1e-6)


def test_analysis_table_keeps_complete_columns(spark, sample_dir, children):
    table = household.analysis_table(spark, sample_dir)
    columns = children.reset_index()[household.ANALYSIS_COLUMNS]
    complete = {c for c in columns if columns[c].notna().all()}
    assert set(table.columns) == complete | set(household.ANALYSIS_KEEP)
    assert table.count() == len(children)
