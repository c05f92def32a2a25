"""Tail probabilities against published tables and closed forms."""

import math

import pytest

from hhsurv.functions.distributions import chi2_sf, normal_two_sided_p, t_two_sided_p


@pytest.mark.parametrize(("x", "df", "p"), [(3.841459, 1, 0.05), (5.991465, 2, 0.05), (24.99579, 15, 0.05), (23.20925, 10, 0.01), (124.3421, 100, 0.05)])
def test_chi_square_table(x, df, p):
    assert chi2_sf(x, df) == pytest.approx(p, rel=1e-5)


@pytest.mark.parametrize(("t", "df", "p"), [(12.7062, 1, 0.05), (4.302653, 2, 0.05), (2.228139, 10, 0.05), (2.750, 30, 0.01), (1.983972, 100, 0.05)])
def test_student_table(t, df, p):
    assert t_two_sided_p(t, df) == pytest.approx(p, rel=2e-4)


def test_closed_forms_and_limits():
    for t in (0.0, 0.3, 5.0, 1e6):
        assert t_two_sided_p(t, 1) == pytest.approx(2 * math.atan2(1, t) / math.pi if t else 1.0, rel=1e-10)
        assert t_two_sided_p(t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-9, abs=1e-12)
    assert t_two_sided_p(6.0, 1e9) == pytest.approx(normal_two_sided_p(6.0), rel=1e-6)
    assert chi2_sf(0, 3) == 1 and t_two_sided_p(1e200, 50) == 0
    assert math.isnan(chi2_sf(1.0, 0)) and math.isnan(t_two_sided_p(math.nan, 3))
