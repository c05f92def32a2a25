"""How the preparation moves the roster, and that large households are prepared as small ones are."""

import re
from math import ceil

import pytest

from hhsurv.plans import household as hh
from hhsurv.plans.study import Study
from hhsurv.sources.tables import DWELLING_SCHEMA, PERSON_SCHEMA
from test_edge_roster import COLUMNS, DWELLINGS, EXPECTED, ROSTER, _table


@pytest.fixture
def tables(spark):
    return _table(spark, ROSTER, PERSON_SCHEMA), _table(spark, DWELLINGS, DWELLING_SCHEMA)


@pytest.fixture
def shuffles(spark):
    """Counts the shuffles of a plan whose tables are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_roster_is_shuffled_once_for_its_features(tables, shuffles):
    # persons; dwellings as read, and by line block; and the later blocks of large households
    assert shuffles(Study(*tables).features) <= 6
    plan = Study(*tables).features._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange" in line and "REPARTITION_BY_COL" in line and "line_block" in line for line in plan.splitlines()) == 1


def test_children_meet_their_household_without_moving(tables, shuffles):
    # children, dwellings, and the roster once for mothers, fathers and stand-ins
    assert shuffles(Study(*tables).analysis) == 3


def test_large_households_give_the_same_rows(tables, monkeypatch):
    monkeypatch.setattr(hh, "BLOCK_LINES", 3)
    study = Study(*tables)
    assert study.by_size[1].select("upm", "nvivi").distinct().count() == 4
    got = {r.child_id: tuple(r[c] for c in COLUMNS) for r in study.analysis.collect()}
    assert got == EXPECTED
    assert {r.person_id: r.adv_housing for r in study.features.collect()}["1_1_1_5"] == 1


def test_households_are_dealt_to_more_partitions_as_the_roster_grows(tables, shuffles, monkeypatch):
    monkeypatch.setattr(hh, "TASK_LINES", 1)
    study = Study(*tables)
    parts = study.persons.count()
    plan = study.analysis._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(dealt) == 3 and all(f", {parts})" in line for line in dealt)
    assert {r.child_id: tuple(r[c] for c in COLUMNS) for r in study.analysis.collect()} == EXPECTED


def test_large_rosters_are_dealt_in_shares_of_few_partitions(tables, shuffles, monkeypatch):
    monkeypatch.setattr(hh, "TASK_LINES", 1)
    monkeypatch.setattr(hh, "DEALT_PARTS", 4)
    study = Study(*tables)
    shares = ceil(study.persons.count() / 4)
    plan = study.analysis._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(dealt) == 3 * shares and all(int(re.search(r", (\d+)\), REPARTITION", line)[1]) <= 4 for line in dealt)
    assert {r.child_id: tuple(r[c] for c in COLUMNS) for r in study.analysis.collect()} == EXPECTED


def test_rows_are_told_apart_only_for_averages(tables, shuffles):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "row_hash" in plan(Study(*tables).imputed_rows())
    rows = Study(*tables).caretaker_rows(ordered=True)
    assert "row_hash" not in plan(rows)
    known = ["child_id", "caretaker", "mother_age", "father_age"]
    filled = Study(*tables).imputed_rows().select("child_id", "caretaker", "own_mother_age", "own_father_age")
    assert sorted(map(str, map(tuple, rows.select(*known).collect()))) == sorted(map(str, map(tuple, filled.collect())))


def test_unordered_children_leave_unused_columns_behind(tables, shuffles):
    rows = Study(*tables).imputed_rows().select("child_id", "mother_age")
    plan = rows._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [plan[i + 1] for i, line in enumerate(plan) if "Exchange hashpartitioning" in line]
    moved = [line.split("[", 1)[1].split(" xxhash64(")[0] for line in below if "p05m" in line and "row_hash" in line.split("AS ")[-1]]
    assert len(moved) == 1 and "fex" not in moved[0] and "npad" not in moved[0]


def test_exact_repeats_count_once_without_their_unused_columns(spark):
    persons, dwellings = _table(spark, ROSTER.strip() + ROSTER, PERSON_SCHEMA), _table(spark, DWELLINGS, DWELLING_SCHEMA)
    rows = Study(persons, dwellings).imputed_rows().select("child_id", "mother_age")
    whole = Study(persons, dwellings).imputed_rows(ordered=True).select("child_id", "mother_age")
    assert sorted(map(str, rows.collect())) == sorted(map(str, whole.collect()))
