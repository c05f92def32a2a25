"""A 16-person roster built to hit the preparation's edge cases, with hand-worked answers.

Households: 1_1_1 has twins tied on age, a leaver with exactly 12 years and a
mother whose schooling code is 99; 1_2_1 has a missing enrolment code and no
man aged 14+; 2_1_1 has a missing floor code and no woman aged 14+; 2_2_1 has
a null pointer, a pointer to a line that does not exist, unknown birth dates
and unknown literacy.
"""

import pytest
from pyspark.sql import functions as F

from hhsurv.operators.kaplan_meier import km_at_times, km_curve, survival_pairs
from hhsurv.plans.study import Study
from hhsurv.sources.tables import DWELLING_SCHEMA, PERSON_SCHEMA

ROSTER = """
1;1;1;1;0;1;45;1;1;0;0;3;2;1972;0;1;3;1;19;1;12;NA;NA;100
1;1;1;2;0;1;40;2;6;0;0;9;7;1977;5;6;2;1;19;1;99;NA;NA;100
1;1;1;3;0;1;18;3;6;2;1;1;1;1999;0;1;3;1;19;2;12;NA;NA;100
1;1;1;4;0;1;10;3;1;2;1;5;5;2007;0;1;2;1;2;NA;3;NA;NA;100
1;1;1;5;0;1;10;3;6;2;1;5;5;2007;0;1;2;1;2;NA;2;NA;NA;100
1;1;1;6;0;1;6;3;1;2;1;8;8;2011;0;1;2;6;1;NA;0;NA;NA;100
1;2;1;1;2;6;35;1;6;0;0;4;4;1982;2;6;1;6;19;1;2;NA;NA;80
1;2;1;2;2;6;7;3;1;1;0;6;6;2010;17;6;1;6;NA;3;0;NA;NA;80
1;2;1;3;2;6;12;3;6;1;0;7;3;2005;20;1;3;1;2;NA;6;NA;NA;80
2;1;1;1;5;6;50;1;1;0;0;2;9;1967;5;6;1;1;19;1;6;NA;NA;120
2;1;1;2;5;6;15;3;1;0;1;11;1;2002;5;6;1;1;19;2;6;NA;NA;120
2;1;1;3;5;6;9;3;6;0;1;12;2;2008;5;6;4;1;2;NA;3;NA;NA;120
2;2;1;1;7;1;70;1;6;0;0;1;6;1947;7;6;1;NA;19;1;3;NA;NA;90
2;2;1;2;7;1;19;5;1;0;0;2;2;1998;7;1;2;1;19;1;10;NA;NA;90
2;2;1;3;7;1;17;5;6;NA;0;NA;NA;NA;3;1;3;1;18;NA;9;NA;NA;90
2;2;1;4;7;1;8;5;1;9;0;NA;NA;NA;7;1;2;1;2;NA;2;NA;NA;90
"""
DWELLINGS = """
1;1;1;6;2;5
1;2;1;1;1;1
2;1;1;1;NA;1
2;2;1;5;3;6
"""

EXPECTED = {
    # child_id: years, enrolled, never, delayed, dropout, order, twins, housing, caretaker,
    #           mother_age, father_age, mother_years, father_years, mother_ill, father_ill, no_f, no_m
    "1_1_1_3": (12, 0, 0, 0, 0, 1, 0, 1, "joint", 40, 45, 12.0, 12.0, 0, 0, 0, 0),
    "1_1_1_4": (3, 1, 0, 0, 0, 2, 1, 1, "joint", 40, 45, 12.0, 12.0, 0, 0, 0, 0),
    "1_1_1_5": (2, 1, 0, 1, 0, 3, 1, 1, "joint", 40, 45, 12.0, 12.0, 0, 0, 0, 0),
    "1_2_1_2": (0, 0, 1, 0, 1, 1, 0, 0, "mother", 35, 35, 2.0, 2.0, 1, 1, 0, 1),
    "2_1_1_2": (6, 0, 0, 0, 1, 1, 0, 0, "father", 50, 50, 6.0, 6.0, 0, 0, 1, 0),
    "2_2_1_3": (9, 1, 0, 0, 0, 1, 1, 0, "other", 70, 19, 6.0, 10.0, 0, 0, 0, 0),
    "2_2_1_4": (2, 1, 0, 0, 0, 2, 1, 0, "mother", 70, 19, 6.0, 10.0, 0, 0, 0, 0),
}
COLUMNS = [
    "years_school", "enrolled_school", "never_started_school", "delayed_school", "dropout",
    "birth_order", "twins", "adv_housing", "caretaker", "mother_age", "father_age",
    "mother_years_school", "father_years_school", "mother_illiterate", "father_illiterate",
    "no_females", "no_males",
]


def _table(spark, text, schema):
    rows = []
    for line in text.strip().splitlines():
        values = []
        for (name, kind), raw in zip(schema, line.split(";")):
            if raw == "NA":
                values.append(None)
            elif kind in ("bigint", "int"):
                values.append(int(raw))
            elif kind == "double":
                values.append(float(raw))
            else:
                values.append(raw)
        rows.append(tuple(values))
    ddl = ", ".join(f"{n} {t}" for n, t in schema)
    return spark.createDataFrame(rows, ddl)


@pytest.fixture(scope="module")
def study(spark):
    persons = _table(spark, ROSTER, PERSON_SCHEMA)
    dwellings = _table(spark, DWELLINGS, DWELLING_SCHEMA)
    return Study(persons, dwellings)


def test_children_match_worked_answers(study):
    got = {r.child_id: tuple(r[c] for c in COLUMNS) for r in study.analysis.collect()}
    assert got == EXPECTED


def test_unknown_literacy_makes_the_female_stand_in_unknown(study):
    row = study.female_proxy.filter(F.col("hhid") == "2_2_1").first()
    assert row.femcare_illiterate is None
    assert row.femcare_age == 70


def test_pointer_to_missing_line_still_counts_as_present(study):
    mothers = {r.mother_id: r for r in study.mothers.collect()}
    assert mothers["2_2_1_9"].mother_present == 1
    assert mothers["2_2_1_9"].mother_age is None
    assert "2_2_1_NA" not in mothers


def test_survival_curve_and_reading_at_times(study):
    subjects = survival_pairs(study.caretaker_rows(), "years_school", "dropout").filter("complete")
    curve = km_curve(subjects).orderBy("time").collect()
    expected = [
        (0, 7, 1, 0, 0.857143, 0.132260, 0.633447, 1.0),
        (2, 6, 0, 2, 0.857143, 0.132260, 0.633447, 1.0),
        (3, 4, 0, 1, 0.857143, 0.132260, 0.633447, 1.0),
        (6, 3, 1, 0, 0.571429, 0.249392, 0.242922, 1.0),
        (9, 2, 0, 1, 0.571429, 0.249392, 0.242922, 1.0),
        (12, 1, 0, 1, 0.571429, 0.249392, 0.242922, 1.0),
    ]
    assert [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in curve] == expected
    at = km_at_times(km_curve(subjects), range(1, 14)).orderBy("time").collect()
    assert [r.time for r in at] == list(range(1, 13))
    assert [r.n_risk for r in at] == [6, 6, 4, 3, 3, 3, 2, 2, 2, 1, 1, 1]
    assert [r.n_event for r in at] == [1, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0]


def test_curve_reaching_zero_has_null_error(spark):
    # Control arm of the remission-times example: every subject has an event by week 23.
    times = [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]
    df = spark.createDataFrame([(t, 1) for t in times], "time int, event int")
    last = km_curve(df).orderBy(F.col("time").desc()).first()
    assert last.survival == 0.0
    assert last.std_err is None and last.lower is None and last.upper is None


def test_event_codes_other_than_0_and_1_fail(spark):
    df = spark.createDataFrame([(1, 0), (2, 2)], "years_school int, dropout int")
    with pytest.raises(Exception, match="event must be 0, 1 or null"):
        survival_pairs(df, "years_school", "dropout").collect()


def test_analysis_table_prunes_columns_with_missing_values(study):
    from hhsurv.functions.columns import labelled
    from hhsurv.jobs.household import ANALYSIS_COLUMNS, ANALYSIS_KEEP
    from hhsurv.operators.profile import drop_null_columns
    from hhsurv.plans.household import LANGUAGE_LABELS

    rows = study.analysis.select(*ANALYSIS_COLUMNS).withColumn("language", labelled("language", LANGUAGE_LABELS))
    table = drop_null_columns(rows, ANALYSIS_KEEP)
    cols = table.columns
    assert "birth_day" not in cols and "reason_not_enrolled" not in cols
    assert cols[-3:] == ["line_mother", "level_grade_father", "level_grade_mother"]
    assert "femcare_age" not in cols and "mencare_age" not in cols
    assert {r.language for r in table.collect()} <= {"Guarani", "Bilingual", "Spanish"}
