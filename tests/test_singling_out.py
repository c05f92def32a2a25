"""Which traits single a person out, against direct enumeration."""

from itertools import combinations

import numpy as np

from hhsurv.operators.singling_out import singled_out

TRAITS = ["a", "b", "c", "d"]


def brute(rows, most):
    found = set()
    for person, *_ in rows:
        alone = []
        for size in range(1, most + 1):
            for places in combinations(range(len(TRAITS)), size):
                if any(set(s) <= set(places) for s in alone):
                    continue
                values = lambda r: tuple(r[1 + i] for i in places)
                others = {values(r) for r in rows if r[0] != person}
                if any(values(r) not in others for r in rows if r[0] == person):
                    alone.append(places)
        found |= {(person, "+".join(TRAITS[i] for i in s), len(s)) for s in alone}
    return found


def test_smallest_sets_match_enumeration(spark):
    """Rows made up for the test: missing values, exact repeats, and persons with conflicting rows."""
    rng = np.random.default_rng(3)
    pick = lambda: None if rng.random() < 0.1 else int(rng.integers(0, 5))
    rows = [(int(p), pick(), pick(), pick(), str(pick())) for p in rng.integers(0, 60, 80)]
    rows += rows[:5] + [(100, *rows[7][1:]), (101, 9, 9, 9, "9"), (102, 9, 9, 9, "9")]
    table = spark.createDataFrame(rows, "person long, a int, b int, c int, d string")
    for most in (1, 3):
        got = singled_out(table, ["person"], TRAITS, most).collect()
        assert len(got) == len(set(got))
        assert {tuple(r) for r in got} == brute(rows, most)
    assert singled_out(table.limit(0), ["person"], TRAITS).count() == 0
