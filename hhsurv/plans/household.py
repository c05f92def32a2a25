"""From the person roster and dwelling file to one analysis row per study child.

Stages, in order:

1. `housing_quality`: a 0/1 adequate-dwelling flag per household.
2. `recode_persons` and `person_features`: survey codes to named, typed flags.
3. `child_sample`: children born in the country, aged 7..18, speaking
   Guarani, both languages or Spanish at home.
4. `with_schooling_outcomes`, `with_birth_order`, `with_twin_flag`.
5. `parent_table`: one record per referenced mother or father.
6. `with_caretaker`: attach both parents and class the living arrangement.
7. `household_proxies`: oldest-woman / oldest-man stand-ins per household.
8. `with_parent_imputation`: fill parent attributes from the stand-ins.

Joins use the numeric household key (upm, nvivi, nhoga) rather than the
string ids; the string ids are kept as output columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.aggregates import strict_max, strict_min
from ..functions.columns import (
    first_known,
    flag,
    in_int_range,
    in_set,
    key_string,
    lenient_int,
    sentinel_to_null,
)
from ..operators.relational import groups_left_join, null_safe_left_join, positions_within_groups, row_hash, spread_left_join
from ..sources.tables import HOUSEHOLD_KEY, PERSON_KEY

# Home-language codes of the study and their labels, in code order.
LANGUAGE_LABELS = {"1": "Guarani", "2": "Bilingual", "3": "Spanish"}
# The nine parent attributes, as named on the person record.
PARENT_ATTRIBUTES = [
    "age", "illiterate", "language", "guarani", "spanish", "bilingual",
    "dpto_born", "area_born", "years_school",
]
# Survey code -> analysis name for the person roster.
PERSON_RENAMES = {
    "p02": "age", "p06": "sex", "ed01": "language", "p03": "hh_relation",
    "p05m": "line_mother", "p05p": "line_father", "npad": "level_grade_father",
    "nmad": "level_grade_mother", "p08d": "birth_day", "p08m": "birth_month",
    "p08a": "birth_year", "ed02": "literacy", "ed10": "reason_not_enrolled",
    "p10a": "dpto_born", "p10z": "area_born", "l02": "survey_line",
}
# Column order of the recoded person table.
PERSON_FEATURE_COLUMNS = [
    "upm", "nvivi", "nhoga", "dpto", "area", "fex", "age", "sex", "language",
    "years_school", "hh_relation", "line_mother", "line_father", "level_grade_father",
    "level_grade_mother", "birth_day", "birth_month", "birth_year", "literacy",
    "enrolled_school", "reason_not_enrolled", "dpto_born", "area_born", "survey_line",
    "hhid", "person_id", "mother_id", "father_id", "female", "guarani", "spanish",
    "bilingual", "illiterate",
]
CHILD_SAMPLE_COLUMNS = [
    "child_id", "hhid", "survey_line", "age", "female", "language", "dpto_born",
    "area_born", "years_school", "enrolled_school", "mother_id", "father_id",
    "birth_day", "birth_month", "birth_year", "adv_housing", "child_present",
]
# Roster columns that decide whether a person is a study child: age, home language and department of birth.
CHILD_CRITERIA = ["p02", "ed01", "p10a"]
BIRTH_DATE = ["birth_day", "birth_month", "birth_year"]
# Roster lines of a household that are kept in one partition; few households have more.
BLOCK_LINES = 1000
# Roster lines that a task prepares at most, so that it can sort them in memory.
TASK_LINES = 750_000
# Partitions that households are dealt to at once. To no more than these, Spark writes rows as they come (by the default of
# spark.shuffle.sort.bypassMergeThreshold); for more, each task that reads the roster would sort its share, and spill it if it is large.
DEALT_PARTS = 200


@dataclass(frozen=True)
class StudyRules:
    """Thresholds and code sets of the study, as parameters."""

    child_min_age: int = 7
    child_max_age: int = 18
    born_in_country: tuple[int, int] = (0, 17)
    study_languages: tuple[str, ...] = ("1", "2", "3")
    proxy_min_age: int = 14
    schooling_unknown: int = 99
    enrolled_codes: tuple[int, int] = (1, 18)
    female_code: int = 6
    illiterate_code: str = "6"
    adequate_roof: tuple[int, int] = (1, 6)
    adequate_wall: tuple[int, int] = (1, 5)
    earth_floor: int = 1


RULES = StudyRules()


# Names of the flags for the three study languages, and their codes.
LANGUAGE_FLAGS = {"guarani": "1", "spanish": "3", "bilingual": "2"}


def language_flags(language: str):
    """0/1 flag columns for a language code, by name."""
    return {name: flag(F.col(language) == F.lit(code)) for name, code in LANGUAGE_FLAGS.items()}


def household_id(prefix_cols=HOUSEHOLD_KEY):
    return key_string(*prefix_cols)


def by_household(df: DataFrame, parts: int | None = None) -> DataFrame:
    """Rows dealt by household to `parts` partitions, or to as many as the session's shuffles have."""
    return df.repartition(*([parts] if parts else []), *HOUSEHOLD_KEY)


def household_parts(persons: DataFrame) -> int | None:
    """Partitions that hold at most about TASK_LINES roster rows each; None if the session's shuffles have enough."""
    parts = ceil(persons.count() / TASK_LINES)
    return parts if parts > int(persons.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def household_shares(parts: int | None) -> tuple[list[Column], int | None]:
    """Conditions that split households into shares of at most DEALT_PARTS partitions each, and a share's partitions."""
    shares = ceil((parts or 1) / DEALT_PARTS)
    number = F.pmod(F.xxhash64(*HOUSEHOLD_KEY), F.lit(shares))
    return [number == k if shares > 1 else F.lit(True) for k in range(shares)], parts and ceil(parts / shares)


def housing_quality(dwellings: DataFrame, rules: StudyRules = RULES, parts: int | None = None) -> DataFrame:
    """Distinct (household, adv_housing) pairs; conflicting records give two rows.

    adv_housing is 1 for a known non-earth floor, walls in the wall set and a
    roof in the roof set; 0 otherwise, also when a code is missing.
    """
    ok = (
        F.col("v04").isNotNull()
        & (F.col("v04") != rules.earth_floor)
        & in_int_range("v05", *rules.adequate_wall)
        & in_int_range("v03", *rules.adequate_roof)
    )
    flags = dwellings.select(
        *HOUSEHOLD_KEY,
        household_id().alias("hhid"),
        F.when(ok, 1).otherwise(0).alias("adv_housing"),
    )
    return by_household(flags, parts).distinct()


def schooling_years(rules: StudyRules = RULES):
    """Years of schooling of a roster row, missing where unreadable or unknown."""
    return sentinel_to_null(lenient_int(F.col("anoest")), rules.schooling_unknown)


def recode_persons(
    persons: DataFrame, rules: StudyRules = RULES, distinct: bool = True, carry: Sequence[str] = ()
) -> DataFrame:
    """Distinct roster rows with analysis names, ids and 0/1 flags.

    Exact repeated rows count once (with `distinct=False` they are kept, for
    uses that deduplicate later anyway). Flags are null when their input is null;
    `enrolled_school` is never null (a missing or unreadable code is 'not
    enrolled'). Schooling years are read leniently and the unknown code nulled.
    Columns named by `carry` are kept at the end.
    """
    p = in_blocks(persons).distinct() if distinct else persons
    renamed = p.select(
        *[F.col(c).alias(PERSON_RENAMES.get(c, c)) for c in p.columns]
    )
    out = renamed.select(
        "*",
        schooling_years(rules).alias("years_school"),
        flag(in_int_range(lenient_int(F.col("ed08")), *rules.enrolled_codes)).alias("enrolled"),
        household_id().alias("hhid"),
        key_string(*HOUSEHOLD_KEY, "survey_line").alias("person_id"),
        key_string(*HOUSEHOLD_KEY, "line_mother").alias("mother_id"),
        key_string(*HOUSEHOLD_KEY, "line_father").alias("father_id"),
        flag(F.col("sex") == rules.female_code).alias("female"),
        flag(F.col("language") == F.lit("1")).alias("guarani"),
        flag(F.col("language") == F.lit("3")).alias("spanish"),
        flag(F.col("language") == F.lit("2")).alias("bilingual"),
        flag(F.col("literacy") == F.lit(rules.illiterate_code)).alias("illiterate"),
    )
    out = out.drop("anoest", "ed08").withColumnRenamed("enrolled", "enrolled_school")
    return out.select(*PERSON_FEATURE_COLUMNS, *carry)


def line_block(line: str):
    """Number of a roster line's block: 0 in all but large households."""
    return F.coalesce(F.floor(F.col(line) / BLOCK_LINES), F.lit(0)).alias("line_block")


def in_blocks(persons: DataFrame) -> DataFrame:
    """Roster rows dealt by household and line block, where both exact repeats and dwellings can meet them.

    Rows are shuffled once, as they were read: hardly any repeat, so counting them
    before the shuffle would only fill memory.
    """
    return persons.withColumn("line_block", line_block("l02")).repartition(*HOUSEHOLD_KEY, "line_block")


def person_features(persons: DataFrame, housing: DataFrame, rules: StudyRules = RULES) -> DataFrame:
    """Recoded distinct persons with the housing flag; one row per matching dwelling flag."""
    flags = housing.select(*HOUSEHOLD_KEY, "adv_housing")
    later = persons.select(*HOUSEHOLD_KEY, line_block("l02")).where("line_block != 0").distinct()
    flags = flags.withColumn("line_block", F.lit(0).cast("long")).unionByName(flags.join(later, HOUSEHOLD_KEY))
    housed = in_blocks(persons).distinct().join(flags, [*HOUSEHOLD_KEY, "line_block"], "left")
    return recode_persons(housed.drop("line_block"), rules, distinct=False, carry=["adv_housing"])


def family_features(
    persons: DataFrame, housing: DataFrame, rules: StudyRules = RULES, parts: int | None = None, whole: bool = True
) -> DataFrame:
    """`person_features` of households without later line blocks, each of them in one partition.

    If not `whole`, exact repeats are found by a 64-bit hash, so that columns which the caller doesn't use aren't shuffled.
    """
    flags = housing.select(*HOUSEHOLD_KEY, "adv_housing")
    if whole:
        rows = by_household(persons, parts).distinct()
    else:
        marked = persons.withColumn("row_hash", row_hash(persons.columns))
        # rows can be chosen by the columns named here before they are shuffled
        rows = by_household(marked, parts).dropDuplicates([*PERSON_KEY, *CHILD_CRITERIA, "row_hash"]).drop("row_hash")
    return recode_persons(rows.join(flags, HOUSEHOLD_KEY, "left"), rules, distinct=False, carry=["adv_housing"])


def is_study_child(rules: StudyRules = RULES):
    """Whether a row with analysis names is of a child that the study covers (never null)."""
    return (
        in_int_range("dpto_born", *rules.born_in_country)
        & in_int_range("age", rules.child_min_age, rules.child_max_age)
        & in_set("language", rules.study_languages)
    )


def child_sample(features: DataFrame, rules: StudyRules = RULES) -> DataFrame:
    """Study children, with every person_features column kept and `child_id`, `child_present` added."""
    return features.filter(is_study_child(rules)).withColumns(
        {"child_id": F.col("person_id"), "child_present": F.lit(1)}
    )


def with_schooling_outcomes(children: DataFrame) -> DataFrame:
    """never_started_school, delayed_school, dropout as three-valued 0/1 flags."""
    ys, enr, age = F.col("years_school"), F.col("enrolled_school"), F.col("age")
    return children.withColumns(
        {
            "never_started_school": flag((ys == 0) & (enr == 0)),
            "delayed_school": flag((ys < 9) & ((age - ys) > 7) & (enr == 1)),
            "dropout": flag((ys < 12) & (enr == 0)),
        }
    )


def with_birth_order(children: DataFrame) -> DataFrame:
    """Position 1..n among the household's study children, oldest first, then by roster line.

    Conflicting records of one person with the same age are ordered by their
    remaining columns, so the numbering is reproducible.
    """
    return positions_within_groups(children, HOUSEHOLD_KEY, _oldest_first(), "birth_order", tiebreak=_record_columns(children))


def _oldest_first():
    return [F.col("age").desc_nulls_last(), F.col("survey_line").asc_nulls_last()]


def _record_columns(children: DataFrame) -> list[str]:
    return [c for c in PERSON_FEATURE_COLUMNS + ["adv_housing"] if c in children.columns]


def with_family_order(children: DataFrame) -> DataFrame:
    """`with_birth_order` for children who lie in one partition with their household."""
    ties = [F.col(c).asc_nulls_first() for c in _record_columns(children)]
    order = Window.partitionBy(*HOUSEHOLD_KEY).orderBy(*_oldest_first(), *ties)
    return children.withColumn("birth_order", F.row_number().over(order))


def with_family_twins(children: DataFrame) -> DataFrame:
    """`with_twin_flag` for children who lie in one partition with their household."""
    same_date = F.count(F.lit(1)).over(Window.partitionBy(*HOUSEHOLD_KEY, *BIRTH_DATE))
    return children.withColumn("twins", F.when(same_date > 1, 1).otherwise(0))


def with_twin_flag(children: DataFrame) -> DataFrame:
    """twins = 1 when another study child shares household and full birth date (missing matches missing)."""
    key = HOUSEHOLD_KEY + BIRTH_DATE
    sizes = children.groupBy(*key).agg(F.count(F.lit(1)).alias("__same_date"))
    joined = spread_left_join(children, sizes, key, ["child_id"])
    return joined.withColumn("twins", F.when(F.col("__same_date") > 1, 1).otherwise(0)).drop(
        "__same_date"
    )


def roster_attributes(recoded: DataFrame) -> DataFrame:
    """What a parent passes on, once for each roster line and distinct combination of values."""
    return recoded.select(*HOUSEHOLD_KEY, "survey_line", *PARENT_ATTRIBUTES).distinct()


def family_roster(
    persons: DataFrame, rules: StudyRules = RULES, parts: int | None = None, averaged: bool = True
) -> DataFrame:
    """What parents and stand-ins are read from, once for each distinct roster row, each household in one partition.

    Adults' rows that differ in other columns only are told apart by a 64-bit hash, which takes less room than those
    columns. Others needn't be told apart, as only adults' values are averaged; nor need any if not `averaged`.
    """
    marked = persons.withColumn("row_hash", row_hash(persons.columns))
    recoded = recode_persons(marked, rules, distinct=False, carry=["row_hash"])
    moved = [a for a in PARENT_ATTRIBUTES if a not in LANGUAGE_FLAGS]
    told_apart = ["female", F.when(is_adult(rules), F.col("row_hash")).alias("row_hash")] if averaged else []
    rows = recoded.select(*HOUSEHOLD_KEY, "survey_line", *moved, *told_apart)
    return by_household(rows, parts).distinct().withColumns(language_flags("language"))


def family_members() -> Column:
    """Aggregate over a family roster: what each line of the household passes on, once for each distinct combination of values."""
    return F.collect_set(F.struct("survey_line", *[a for a in PARENT_ATTRIBUTES if a not in LANGUAGE_FLAGS])).alias("members")


def parent_table(recoded: DataFrame, role: str) -> DataFrame:
    """One row per referenced parent and distinct attribute combination, prefixed by role.

    A pointer is referenced when some roster row holds it (non-null, not 0). A
    pointer to a line that does not exist still gives one row with missing
    attributes; a parent whose records conflict gives several rows.

    Both sides are made distinct before the join, each with a map-side
    partial aggregate, so many copies of one roster line collapse before they
    are shuffled; the join then yields each (pointer, attributes) row once.
    """
    line = f"line_{role}"
    refs = recoded.filter(F.col(line).isNotNull() & (F.col(line) != 0)).select(*HOUSEHOLD_KEY, F.col(line).alias("survey_line")).distinct()
    matched = null_safe_left_join(refs, roster_attributes(recoded), [*HOUSEHOLD_KEY, "survey_line"])
    return matched.select(
        *HOUSEHOLD_KEY,
        F.col("survey_line").alias(line),
        key_string(*HOUSEHOLD_KEY, "survey_line").alias(f"{role}_id"),
        F.lit(1).alias(f"{role}_present"),
        *[F.col(a).alias(f"{role}_{a}") for a in PARENT_ATTRIBUTES],
    )


def with_caretaker(children: DataFrame, attributes: DataFrame) -> DataFrame:
    """Attach both parents' records and class the child as joint, mother, father or other.

    `attributes` is the table of `roster_attributes`, which both lookups share. A
    pointer (not missing, not 0) makes a parent present, even if it leads to no
    roster line; one that leads to conflicting records gives a row for each.
    Children without a pointer match nothing and stay out of the join, since one
    large household can hold very many.
    """
    out = children
    for role in ("mother", "father"):
        line = f"line_{role}"
        present = F.coalesce(F.col(line) != 0, F.lit(False))
        table = attributes.select(
            *HOUSEHOLD_KEY,
            F.col("survey_line").alias(line),
            *[F.col(a).alias(f"{role}_{a}") for a in PARENT_ATTRIBUTES],
        )
        out = out.withColumn(f"{role}_present", present.cast("int"))
        met = null_safe_left_join(out.where(present), table, [*HOUSEHOLD_KEY, line])
        out = met.unionByName(out.where(~present), allowMissingColumns=True)
    return _with_class(out)


def with_family_caretaker(children: DataFrame) -> DataFrame:
    """`with_caretaker` for children who carry their household's `family_members`, which are dropped."""
    out = children
    for role in ("mother", "father"):
        line = F.col(f"line_{role}")
        same = F.filter("members", lambda member: (line != 0) & (member["survey_line"] == line))
        out = out.withColumn(f"{role}_present", F.coalesce(line != 0, F.lit(False)).cast("int"))
        out = out.select("*", F.explode_outer(same).alias("__parent"))
        flags = language_flags("__parent.language")
        values = {f"{role}_{a}": flags[a] if a in flags else F.col(f"__parent.{a}") for a in PARENT_ATTRIBUTES}
        out = out.withColumns(values).drop("__parent")
    return _with_class(out.drop("members"))


def _with_class(out: DataFrame) -> DataFrame:
    mp, fp = F.col("mother_present"), F.col("father_present")
    caretaker = (
        F.when((mp == 1) & (fp == 1), "joint")
        .when((mp == 1) & (fp == 0), "mother")
        .when((mp == 0) & (fp == 1), "father")
        .otherwise("other")
    )
    return out.withColumn("caretaker", caretaker)


# Stand-in summaries: (female code, column prefix).
PROXY_SEXES = ((1, "femcare"), (0, "mencare"))
PROXY_COLUMNS = ["age", "illiterate", "language", "dpto_born", "area_born", "years_school",
                 "guarani", "spanish", "bilingual", "present"]


def is_adult(rules: StudyRules = RULES):
    """Whether a person is old enough to stand in for a parent."""
    return F.col("age") >= rules.proxy_min_age


def household_proxies(recoded: DataFrame, rules: StudyRules = RULES, more: Sequence[Column] = ()) -> DataFrame:
    """Per household, stand-in parents built from its members of each sex aged proxy_min_age or more.

    Oldest age; strict max of illiteracy and birth area, strict min of birth
    department and language (missing if any member's value is missing); mean
    of known schooling years. Values may come from different members. Both
    sexes come from one grouped aggregate with conditional inputs, so the
    roster is read and shuffled once; a household without members of one sex
    has that sex's columns missing, `present` included. Named aggregates in
    `more` are added at the end.
    """
    aggs = []
    for code, prefix in PROXY_SEXES:
        member = (F.col("female") == code) & is_adult(rules)
        aggs += [
            F.max(F.when(member, F.col("age"))).alias(f"{prefix}_age"),
            strict_max("illiterate", member).alias(f"{prefix}_illiterate"),
            strict_min("language", member).alias(f"{prefix}_language"),
            strict_min("dpto_born", member).alias(f"{prefix}_dpto_born"),
            strict_max("area_born", member).alias(f"{prefix}_area_born"),
            F.avg(F.when(member, F.col("years_school"))).alias(f"{prefix}_years_school"),
            F.when(F.count_if(member) > 0, F.lit(1)).alias(f"{prefix}_present"),
        ]
    agg = recoded.groupBy(*HOUSEHOLD_KEY).agg(*aggs, *more)
    cols = []
    for _, prefix in PROXY_SEXES:
        derived = language_flags(f"{prefix}_language")
        cols += [derived[c].alias(f"{prefix}_{c}") if c in derived else F.col(f"{prefix}_{c}")
                 for c in PROXY_COLUMNS]
    return agg.select(*HOUSEHOLD_KEY, household_id().alias("hhid"), *cols, *agg.columns[len(HOUSEHOLD_KEY) + len(aggs):])


def proxy_of(proxies: DataFrame, prefix: str) -> DataFrame:
    """One sex's stand-ins: households that have such members, with that sex's columns."""
    return proxies.filter(F.col(f"{prefix}_present") == 1).select(
        *HOUSEHOLD_KEY, "hhid", *[f"{prefix}_{c}" for c in PROXY_COLUMNS]
    )


def with_parent_imputation(rows: DataFrame, proxies: DataFrame) -> DataFrame:
    """Fill each parent attribute from the same-sex stand-in, then the opposite-sex one.

    `proxies` is the table of `household_proxies`, joined once. Keeps the
    parents' own values as `own_mother_*` / `own_father_*` so the source of
    each filled value can be audited. no_females / no_males are set between
    the two passes: 1 when neither the parent nor the same-sex stand-in has
    an age.
    """
    return with_family_imputation(groups_left_join(rows, proxies.drop("hhid"), HOUSEHOLD_KEY, ["child_id"]))


def with_family_imputation(out: DataFrame) -> DataFrame:
    """`with_parent_imputation` for rows that carry their household's stand-ins."""
    out = out.fillna({"femcare_present": 0, "mencare_present": 0})
    own = {f"own_{r}_{a}": F.col(f"{r}_{a}") for r in ("mother", "father") for a in PARENT_ATTRIBUTES}
    out = out.withColumns(own)
    filled = {}
    for a in PARENT_ATTRIBUTES:
        filled[f"mother_{a}"] = first_known(f"own_mother_{a}", f"femcare_{a}", f"mencare_{a}")
        filled[f"father_{a}"] = first_known(f"own_father_{a}", f"mencare_{a}", f"femcare_{a}")
    filled["mother_years_school"] = filled["mother_years_school"].cast("double")
    filled["father_years_school"] = filled["father_years_school"].cast("double")
    filled["no_females"] = F.when(
        F.col("own_mother_age").isNull() & F.col("femcare_age").isNull(), 1
    ).otherwise(0)
    filled["no_males"] = F.when(
        F.col("own_father_age").isNull() & F.col("mencare_age").isNull(), 1
    ).otherwise(0)
    return out.withColumns(filled)
