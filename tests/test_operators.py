"""Distributed operators against brute-force versions on small rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from hhsurv.session import stored
from hhsurv.operators.estimates import weighted_rates
from hhsurv.operators.profile import text_code_report
from hhsurv.operators.quantiles import exact_medians, exact_quantiles
from hhsurv.operators.regression import loess_curves, ols_moments, ols_summary
from hhsurv.operators.relational import SALTS, attach_small, positions_within_groups, repeated_keys, spread_left_join, with_row_index


def test_positions_split_a_hot_group_and_number_copies(spark):
    rng = np.random.default_rng(1)
    rows = [(1, int(a), int(line)) for a, line in zip(rng.integers(7, 19, 3000), rng.integers(1, 400, 3000))]
    rows += [(1, 10, 5)] * 50 + [(g, int(rng.integers(7, 19)), j) for g in range(2, 60) for j in range(1, 6)]
    df = spark.createDataFrame(rows, "g long, age int, line long").repartition(7)
    got = positions_within_groups(df, ["g"], [F.col("age").desc(), F.col("line")], "pos").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.pos, r.age, r.line))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _, _ in items] == list(range(1, len(items) + 1))
        keys = [(-a, line) for _, a, line in items]
        assert keys == sorted(keys)
    assert len(got) == len(rows)


def test_row_index_is_dense(spark):
    df = spark.range(0, 1234, 1, 5).withColumn("v", F.col("id") % 7)
    idx = sorted(r.i for r in with_row_index(df, "i").collect())
    assert idx == list(range(1, 1235))


def test_repeated_keys_tell_copies_from_conflicts(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (2, None), (2, None), (3, "c")], "k int, v string"
    )
    got = {r.k: (r.n_rows, r.n_distinct) for r in repeated_keys(df, ["k"], ["k", "v"]).collect()}
    assert got == {1: (2, 1), 2: (4, 3)}


def _numpy_cox(t, e, x, breslow=False, iters=30):
    """Naive Efron/Breslow Newton fit looping over event times."""
    n, p = x.shape
    beta = np.zeros(p)

    def terms(b):
        eta = x @ b
        w = np.exp(eta)
        ll, u, info = 0.0, np.zeros(p), np.zeros((p, p))
        for time in np.unique(t[e == 1]):
            risk = t >= time
            dead = (t == time) & (e == 1)
            d = dead.sum()
            s0, s1 = w[risk].sum(), w[risk] @ x[risk]
            s2 = (x[risk].T * w[risk]) @ x[risk]
            d0, d1 = w[dead].sum(), w[dead] @ x[dead]
            d2 = (x[dead].T * w[dead]) @ x[dead]
            ll += eta[dead].sum()
            u += x[dead].sum(axis=0)
            for k in range(d):
                f = 0.0 if breslow else k / d
                a0, a1, a2 = s0 - f * d0, s1 - f * d1, s2 - f * d2
                ll -= math.log(a0)
                u -= a1 / a0
                info += a2 / a0 - np.outer(a1, a1) / a0 ** 2
        return ll, u, info

    for _ in range(iters):
        ll, u, info = terms(beta)
        beta = beta + np.linalg.solve(info, u)
    ll, u, info = terms(beta)
    return beta, np.sqrt(np.diag(np.linalg.inv(info))), ll


def _brute_concordance(t, e, s):
    n = len(t)
    conc = tied = disc = 0
    per = np.zeros((n, 3))
    for i in range(n):
        if not e[i]:
            continue
        for j in range(n):
            if t[j] > t[i] or (t[j] == t[i] and not e[j]):
                kind = 0 if s[i] > s[j] else (1 if s[i] == s[j] else 2)
                conc, tied, disc = conc + (kind == 0), tied + (kind == 1), disc + (kind == 2)
                per[i, kind] += 1
                per[j, kind] += 1
    pairs = conc + tied + disc
    c = (conc + tied / 2) / pairs
    u = (per[:, 0] + per[:, 1] / 2 - c * per.sum(axis=1)) / pairs
    return c, math.sqrt((u ** 2).sum()), conc, disc, tied


def test_exact_quantiles_and_medians(spark):
    rng = np.random.default_rng(7)
    vals = rng.integers(0, 50, 1001).astype(float)
    other = rng.normal(size=1000)
    df = spark.createDataFrame(
        [(float(a), float(b) if i % 10 else None) for i, (a, b) in enumerate(zip(vals, np.append(other, 0.0)))],
        "a double, b double",
    ).repartition(6)
    med = exact_medians(df, ["a", "b"])
    b_known = np.array([v for i, v in enumerate(np.append(other, 0.0)) if i % 10])
    assert med["a"] == np.median(vals)
    assert med["b"] == pytest.approx(np.median(b_known), rel=1e-12)
    q = exact_quantiles(df, "a", [0, 0.25, 0.5, 0.75, 1])
    np.testing.assert_allclose(q, np.quantile(vals, [0, 0.25, 0.5, 0.75, 1]))


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(40, 10, 500)
    y = 14 + 0.7 * x + rng.normal(0, 5, 500)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    s = ols_summary(ols_moments(df, "y", "x"))
    design = np.column_stack([np.ones_like(x), x])
    coef, rss, *_ = np.linalg.lstsq(design, y, rcond=None)
    sigma2 = rss[0] / (len(x) - 2)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(design.T @ design)))
    assert (s["a"], s["b"]) == pytest.approx(tuple(coef), rel=1e-10)
    assert (s["se_a"], s["se_b"]) == pytest.approx(tuple(se), rel=1e-8)
    assert s["r2"] == pytest.approx(1 - rss[0] / ((y - y.mean()) ** 2).sum(), rel=1e-10)


@pytest.mark.parametrize(
    "points, known",
    [
        ([(1, 3), (2, 5), (3, 7)], {"a": 1.0, "b": 2.0, "sigma": 0.0, "r2": 1.0, "adj_r2": 1.0}),
        ([(1, 3), (2, 5)], {"a": 1.0, "b": 2.0, "r2": 1.0}),
        ([(1, 4), (2, 4), (3, 4)], {"a": 4.0, "b": 0.0, "sigma": 0.0}),
        ([(2, 3), (2, 5), (2, 9)], {}),
        ([], {}),
    ],
)
def test_ols_leaves_out_what_is_undefined(spark, points, known):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in points], "x double, y double")
    s = ols_summary(ols_moments(df, "y", "x"))
    assert (s.pop("n"), s.pop("df")) == (len(points), max(len(points) - 2, 0))
    s.pop("se_a"), s.pop("se_b")
    assert {k: v for k, v in s.items() if v is not None} == pytest.approx(known)


def test_loess_fit_matches_direct_weighted_quadratic(spark):
    rng = np.random.default_rng(13)
    x = rng.integers(15, 70, 600).astype(float)
    y = 0.3 + 0.01 * x - 0.0002 * x ** 2 + rng.normal(0, 0.05, 600)
    df = spark.createDataFrame([("s", float(a), float(b)) for a, b in zip(x, y)], "pair string, x double, y double")
    got = {r.point: r for r in loess_curves(df, "pair", "x", "y", points=80).collect()}
    grid = np.linspace(x.min(), x.max(), 80)
    q = int(np.floor(0.75 * len(x)))
    for i in (0, 17, 40, 79):
        p = grid[i]
        dist = np.abs(x - p)
        h = np.sort(dist)[q - 1]
        w = np.where(dist < h, (1 - (dist / h) ** 3) ** 3, 0.0)
        design = np.column_stack([np.ones_like(x), x - p, (x - p) ** 2])
        beta = np.linalg.solve(design.T @ (design * w[:, None]), design.T @ (w * y))
        assert got[i + 1].fit == pytest.approx(beta[0], rel=1e-9, abs=1e-12)
        assert got[i + 1].lower < got[i + 1].fit < got[i + 1].upper


def test_row_index_survives_repartitioning(spark):
    df = spark.range(0, 1000, 1, 7)
    indexed = with_row_index(df, "i")
    for again in (indexed.coalesce(1), indexed.union(indexed.limit(0)), indexed.repartition(3)):
        assert sorted(r.i for r in again.collect()) == list(range(1, 1001))


def test_spread_join_splits_a_hot_key(spark):
    rows = [(1, None, i) for i in range(5000)] + [(g, g % 3, 9000 + g) for g in range(2, 50)]
    left = spark.createDataFrame(rows, "h int, d int, id int")
    sizes = left.groupBy("h", "d").agg(F.count("*").alias("n"))
    got = spread_left_join(left, sizes, ["h", "d"], ["id"])
    assert sorted((r.id, r.n) for r in got.collect()) == sorted((i, 5000 if h == 1 else 1) for h, _, i in rows)
    parts = left.groupBy("h", F.pmod(F.xxhash64("id"), F.lit(SALTS))).count()
    assert parts.agg(F.max("count")).first()[0] < 5000 * 3 / SALTS


def test_positions_with_missing_keys(spark):
    rows = [(1, None, 7), (1, None, 9), (None, None, 8), (1, 2, 5)]
    got = positions_within_groups(spark.createDataFrame(rows, "g long, h long, age int"), ["g", "h"], [F.col("age").desc()], "pos")
    assert {(r.g, r.h, r.age): r.pos for r in got.collect()} == {(1, None, 9): 1, (1, None, 7): 2, (None, None, 8): 1, (1, 2, 5): 1}


@pytest.mark.parametrize("most", [20_000, 1])
def test_attach_small_keeps_every_row_and_splits_a_hot_key(spark, most):
    rows = spark.createDataFrame([("hot", i) for i in range(3000)] + [("b", 1), ("none", 2), (None, 3)], "k string, i int")
    table = spark.createDataFrame([("hot", 10), ("b", 20)], "k string, v int")
    got = attach_small(rows, table, "k", most)
    assert got.columns == ["k", "i", "v"]
    assert sorted((r.k or "", r.v or 0) for r in got.collect()) == [("", 0), ("b", 20), *[("hot", 10)] * 3000, ("none", 0)]


def test_weighted_rates_keep_rows_without_a_level(spark):
    rows = [(1, "a", 1, 2.0), (2, "a", 0, 2.0), (2, None, 1, 4.0), (3, None, 0, 4.0)]
    table = spark.createDataFrame(rows, "unit long, area string, out int, w double")
    got = {(r.domain, r.level): (r.n_rows, r.population, r.rate) for r in weighted_rates(table, ["out"], ["area"], "unit", "w").collect()}
    assert got == {("country", "all"): (4, 12.0, 0.5), ("area", "a"): (2, 4.0, 0.5), ("area", None): (2, 8.0, 0.5)}


def test_a_value_that_changes_columns_makes_another_record(spark):
    df = spark.createDataFrame([(1, None, 5), (1, 5, None), (2, 3, 3), (2, 3, 3)], "k int, a int, b int")
    plan = repeated_keys(df, ["k"], ["a", "b"])._jdf.queryExecution().executedPlan().toString()
    assert not any("Exchange hashpartitioning" in line and "b#" in line for line in plan.splitlines())
    got = {r.k: (r.n_rows, r.n_distinct) for r in repeated_keys(df, ["k"], ["a", "b"]).collect()}
    assert got == {1: (2, 2), 2: (2, 1)}


def test_text_codes_are_read_once_for_each_value(spark):
    rows = [("99", None), (" 99 ", " "), ("+99.0", "NA"), ("7.5", "7.0"), (None, "1e3"), ("7.5", ""), ("7.5", "-.5")]
    df = spark.createDataFrame(rows, "`a.b` string, c string")
    report = text_code_report(df, ["a.b", "c"])
    assert {tuple(r) for r in report.collect()} == {("a.b", 7, 1, 0, 3, 3), ("c", 7, 1, 4, 1, 0)}
    assert {tuple(r) for r in text_code_report(df.limit(0), ["a.b", "c"]).collect()} == {("a.b", 0, 0, 0, 0, 0), ("c", 0, 0, 0, 0, 0)}
    plan = text_code_report(stored(df), ["a.b", "c"])._jdf.queryExecution().executedPlan().toString()
    before_grouping = plan[plan.index("partial_count(1)"):plan.index("FileScan")]
    assert "RLIKE" in plan and "RLIKE" not in before_grouping
