"""Reweighting to known margins, against plain repeated scaling, and where no weights exist."""

import numpy as np
import pytest
from hhsurv.operators.raking import margin_factors, raked_weights


def scaled(levels, base, total, rounds=20000):
    """Scale the cells to one variable's totals after the other."""
    weight = base.astype(float).copy()
    for _ in range(rounds):
        for column in levels.T:
            weight *= (np.bincount(column, total) / np.bincount(column, weight))[column]
    return weight


def test_factors_match_repeated_scaling():
    rng = np.random.default_rng(5)
    levels = np.stack(np.meshgrid(range(4), range(2), range(5), indexing="ij"), -1).reshape(-1, 3)
    total = rng.uniform(0.1, 50, len(levels))
    base = total * rng.uniform(0, 1, len(levels)) * (rng.random(len(levels)) > 0.2)
    want = scaled(levels, base, total, 500)
    np.testing.assert_allclose(base * margin_factors(levels, base, total), want, rtol=1e-7)
    np.testing.assert_allclose(base * 1e6 * margin_factors(levels, base * 1e6, total * 1e6), want * 1e6, rtol=1e-7)
    np.testing.assert_allclose(margin_factors(levels, total, total), 1, rtol=1e-9)


@pytest.mark.parametrize(
    "base, total",
    [
        ([1, 0, 1, 0], [1, 1, 1, 1]),  # nobody left on a level
        ([1, 0, 0, 1], [2, 1, 1, 1]),  # totals of 3 and 2 match
        ([1, 0, 0, 1], [2, 2, 1, 1]),  # totals of 4 and 2 on one variable, 3 and 3 on the other
        ([1, 0, 1, 1], [1, 1, 1, 1]),  # one cell would have to weigh nothing
        ([1, 0, 1, 1], [1, 3, 1, 1]),  # one cell would have to weigh less than nothing
    ],
)
def test_no_factors_where_totals_cannot_be_met(base, total):
    levels = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    found = margin_factors(levels, np.array(base, float), np.array(total, float))
    assert (found is not None) == (total == [2, 1, 1, 1])


def test_weights_of_rows(spark):
    rows = [(1, "a", 2.0, True), (1, "b", 3.0, True), (None, "a", 1.0, True), (None, "a", 4.0, False), (None, "b", 1.0, True), (1, "b", 5.0, False)]
    df = spark.createDataFrame(rows, "x int, y string, w double, ok boolean")
    got = raked_weights(df, "w", "ok", ["x", "y"], "new").collect()
    assert len(got) == 4
    for place, level, want in ((0, 1, 10), (0, None, 6), (1, "a", 7), (1, "b", 9)):
        assert sum(r.new for r in got if r[place] == level) == pytest.approx(want)
    alone = raked_weights(df.where("ok or x = 1").where("x is null or y = 'a' or not ok"), "w", "ok", ["x", "y"], "new").collect()
    assert len(alone) == 3
    assert raked_weights(df.where("not ok"), "w", "ok", ["x", "y"]).count() == 0
