"""Reference SQL (DuckDB dialect) for the preparation jobs.

Each constant is a standalone query over views named `persons` and
`dwellings`; tests run it next to the Spark job and compare the rows.
"""

# Whitespace-trimmed text read as a decimal number and truncated toward zero.
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_LENIENT_INT = (
    "TRY_CAST(TRUNC(CASE WHEN regexp_full_match(" + _TRIM + ", '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    "THEN TRY_CAST(" + _TRIM + " AS DOUBLE) END) AS INTEGER)"
)

# Tie order of children equal on age and roster line: remaining columns, missing first.
_TIES = ", ".join(
    f"{c} NULLS FIRST"
    for c in ["upm", "nvivi", "nhoga", "dpto", "area", "fex", "age", "sex", "language",
              "years_school", "hh_relation", "line_mother", "line_father", "level_grade_father",
              "level_grade_mother", "birth_day", "birth_month", "birth_year", "literacy",
              "enrolled_school", "reason_not_enrolled", "dpto_born", "area_born", "survey_line",
              "hhid", "person_id", "mother_id", "father_id", "female", "guarani", "spanish",
              "bilingual", "illiterate", "adv_housing"]
)

HOUSING_CTE = """
housing AS (
  SELECT DISTINCT CAST(upm AS VARCHAR) || '_' || CAST(nvivi AS VARCHAR) || '_' || CAST(nhoga AS VARCHAR) AS hhid,
    CAST(CASE WHEN v04 IS NOT NULL AND v04 <> 1 AND v05 BETWEEN 1 AND 5 AND v03 BETWEEN 1 AND 6
              THEN 1 ELSE 0 END AS INTEGER) AS adv_housing
  FROM dwellings
)"""

RECODED_CTE = """
recoded AS (
  SELECT upm, nvivi, nhoga, dpto, area, fex, p02 AS age, p06 AS sex, ed01 AS language,
    NULLIF(""" + _LENIENT_INT.format(c="anoest") + """, 99) AS years_school,
    p03 AS hh_relation, p05m AS line_mother, p05p AS line_father,
    npad AS level_grade_father, nmad AS level_grade_mother,
    p08d AS birth_day, p08m AS birth_month, p08a AS birth_year, ed02 AS literacy,
    CAST(CASE WHEN """ + _LENIENT_INT.format(c="ed08") + """ BETWEEN 1 AND 18 THEN 1 ELSE 0 END AS INTEGER)
      AS enrolled_school,
    ed10 AS reason_not_enrolled, p10a AS dpto_born, p10z AS area_born, l02 AS survey_line,
    CAST(upm AS VARCHAR) || '_' || CAST(nvivi AS VARCHAR) || '_' || CAST(nhoga AS VARCHAR) AS hhid,
    CAST(upm AS VARCHAR) || '_' || CAST(nvivi AS VARCHAR) || '_' || CAST(nhoga AS VARCHAR) || '_' || CAST(l02 AS VARCHAR) AS person_id,
    CAST(upm AS VARCHAR) || '_' || CAST(nvivi AS VARCHAR) || '_' || CAST(nhoga AS VARCHAR) || '_' || COALESCE(CAST(p05m AS VARCHAR), 'NA') AS mother_id,
    CAST(upm AS VARCHAR) || '_' || CAST(nvivi AS VARCHAR) || '_' || CAST(nhoga AS VARCHAR) || '_' || COALESCE(CAST(p05p AS VARCHAR), 'NA') AS father_id,
    CAST(p06 = 6 AS INTEGER) AS female,
    CAST(ed01 = '1' AS INTEGER) AS guarani,
    CAST(ed01 = '3' AS INTEGER) AS spanish,
    CAST(ed01 = '2' AS INTEGER) AS bilingual,
    CAST(ed02 = '6' AS INTEGER) AS illiterate
  FROM (SELECT DISTINCT * FROM persons) p
)"""

FEATURES_CTE = """
features AS (
  SELECT r.*, h.adv_housing FROM recoded r LEFT JOIN housing h ON r.hhid = h.hhid
)"""

CHILDREN_CTE = """
children AS (
  SELECT person_id AS child_id, *,
    CAST(years_school = 0 AND enrolled_school = 0 AS INTEGER) AS never_started_school,
    CAST(years_school < 9 AND (age - years_school) > 7 AND enrolled_school = 1 AS INTEGER) AS delayed_school,
    CAST(years_school < 12 AND enrolled_school = 0 AS INTEGER) AS dropout,
    CAST(ROW_NUMBER() OVER (PARTITION BY hhid ORDER BY age DESC, survey_line, """ + _TIES + """) AS INTEGER) AS birth_order
  FROM features
  WHERE dpto_born BETWEEN 0 AND 17 AND age BETWEEN 7 AND 18 AND language IN ('1', '2', '3')
)"""


def _parent_cte(role: str) -> str:
    attrs = ["age", "illiterate", "language", "guarani", "spanish", "bilingual",
             "dpto_born", "area_born", "years_school"]
    cols = ", ".join(f"f.{a} AS {role}_{a}" for a in attrs)
    return f"""
{role}s AS (
  SELECT DISTINCT r.{role}_id, 1 AS {role}_present, {cols}
  FROM (SELECT DISTINCT {role}_id FROM recoded WHERE line_{role} IS NOT NULL AND line_{role} <> 0) r
  LEFT JOIN recoded f ON f.person_id = r.{role}_id
)"""


def _proxy_cte(name: str, prefix: str, female: int) -> str:
    return f"""
{name} AS (
  SELECT hhid, MAX(age) AS {prefix}_age,
    CASE WHEN COUNT(*) = COUNT(illiterate) THEN MAX(illiterate) END AS {prefix}_illiterate,
    CASE WHEN COUNT(*) = COUNT(language) THEN MIN(language) END AS {prefix}_language,
    CASE WHEN COUNT(*) = COUNT(dpto_born) THEN MIN(dpto_born) END AS {prefix}_dpto_born,
    CASE WHEN COUNT(*) = COUNT(area_born) THEN MAX(area_born) END AS {prefix}_area_born,
    AVG(years_school) AS {prefix}_years_school
  FROM recoded WHERE female = {female} AND age >= 14 GROUP BY hhid
),
{name}_flags AS (
  SELECT *, CAST({prefix}_language = '1' AS INTEGER) AS {prefix}_guarani,
    CAST({prefix}_language = '3' AS INTEGER) AS {prefix}_spanish,
    CAST({prefix}_language = '2' AS INTEGER) AS {prefix}_bilingual,
    1 AS {prefix}_present
  FROM {name}
)"""


MOTHERS_CTE = _parent_cte("mother")
FATHERS_CTE = _parent_cte("father")
FEMALE_PROXY_CTE = _proxy_cte("female_proxy", "femcare", 1)
MALE_PROXY_CTE = _proxy_cte("male_proxy", "mencare", 0)

CARETAKER_CTE = """
caretaker_rows AS (
  SELECT c.*, COALESCE(m.mother_present, 0) AS mother_present, COALESCE(f.father_present, 0) AS father_present,
    m.mother_age AS own_mother_age, m.mother_illiterate AS own_mother_illiterate,
    m.mother_language AS own_mother_language, m.mother_guarani AS own_mother_guarani,
    m.mother_spanish AS own_mother_spanish, m.mother_bilingual AS own_mother_bilingual,
    m.mother_dpto_born AS own_mother_dpto_born, m.mother_area_born AS own_mother_area_born,
    m.mother_years_school AS own_mother_years_school,
    f.father_age AS own_father_age, f.father_illiterate AS own_father_illiterate,
    f.father_language AS own_father_language, f.father_guarani AS own_father_guarani,
    f.father_spanish AS own_father_spanish, f.father_bilingual AS own_father_bilingual,
    f.father_dpto_born AS own_father_dpto_born, f.father_area_born AS own_father_area_born,
    f.father_years_school AS own_father_years_school,
    CASE WHEN m.mother_present = 1 AND f.father_present = 1 THEN 'joint'
         WHEN m.mother_present = 1 THEN 'mother'
         WHEN f.father_present = 1 THEN 'father' ELSE 'other' END AS caretaker
  FROM children c
  LEFT JOIN mothers m ON c.mother_id = m.mother_id
  LEFT JOIN fathers f ON c.father_id = f.father_id
)"""

_ATTRS = ["age", "illiterate", "language", "guarani", "spanish", "bilingual",
          "dpto_born", "area_born", "years_school"]
_FILLS = ",\n    ".join(
    [f"COALESCE(own_mother_{a}, femcare_{a}, mencare_{a}) AS mother_{a}" for a in _ATTRS[:-1]]
    + ["CAST(COALESCE(own_mother_years_school, femcare_years_school, mencare_years_school) AS DOUBLE) AS mother_years_school"]
    + [f"COALESCE(own_father_{a}, mencare_{a}, femcare_{a}) AS father_{a}" for a in _ATTRS[:-1]]
    + ["CAST(COALESCE(own_father_years_school, mencare_years_school, femcare_years_school) AS DOUBLE) AS father_years_school"]
)
ANALYSIS_CTE = """
analysis AS (
  SELECT ct.*, fp.femcare_age, fp.femcare_illiterate, fp.femcare_language, fp.femcare_guarani,
    fp.femcare_spanish, fp.femcare_bilingual, fp.femcare_dpto_born, fp.femcare_area_born,
    fp.femcare_years_school, mp.mencare_age, mp.mencare_illiterate, mp.mencare_language,
    mp.mencare_guarani, mp.mencare_spanish, mp.mencare_bilingual, mp.mencare_dpto_born,
    mp.mencare_area_born, mp.mencare_years_school,
    COALESCE(fp.femcare_present, 0) AS femcare_present, COALESCE(mp.mencare_present, 0) AS mencare_present
  FROM caretaker_rows ct
  LEFT JOIN female_proxy_flags fp ON ct.hhid = fp.hhid
  LEFT JOIN male_proxy_flags mp ON ct.hhid = mp.hhid
),
imputed AS (
  SELECT *,
    """ + _FILLS + """,
    CASE WHEN own_mother_age IS NULL AND femcare_age IS NULL THEN 1 ELSE 0 END AS no_females,
    CASE WHEN own_father_age IS NULL AND mencare_age IS NULL THEN 1 ELSE 0 END AS no_males
  FROM analysis
)"""

ALL_CTES = "WITH " + ",".join(
    [HOUSING_CTE, RECODED_CTE, FEATURES_CTE, CHILDREN_CTE, MOTHERS_CTE, FATHERS_CTE,
     FEMALE_PROXY_CTE, MALE_PROXY_CTE, CARETAKER_CTE, ANALYSIS_CTE]
)

HOUSING_QUALITY_SQL = "WITH " + HOUSING_CTE + "\nSELECT hhid, adv_housing FROM housing"

PERSON_FEATURES_SQL = ALL_CTES + """
SELECT upm, nvivi, nhoga, dpto, area, fex, age, sex, language, years_school, hh_relation,
  line_mother, line_father, level_grade_father, level_grade_mother, birth_day, birth_month,
  birth_year, literacy, enrolled_school, reason_not_enrolled, dpto_born, area_born, survey_line,
  hhid, person_id, mother_id, father_id, female, guarani, spanish, bilingual, illiterate, adv_housing
FROM features"""

CHILD_SAMPLE_SQL = ALL_CTES + """
SELECT child_id, hhid, survey_line, age, female, language, dpto_born, area_born, years_school,
  enrolled_school, mother_id, father_id, birth_day, birth_month, birth_year, adv_housing,
  1 AS child_present
FROM children"""

SCHOOLING_OUTCOMES_SQL = ALL_CTES + """
SELECT child_id, years_school, enrolled_school, age, never_started_school, delayed_school, dropout
FROM children"""

BIRTH_ORDER_SQL = ALL_CTES + """
SELECT child_id, hhid, age, survey_line, birth_order FROM children"""

BIRTH_ORDER_TOP_CODED_SQL = ALL_CTES + """
SELECT child_id, birth_order,
  CASE WHEN birth_order >= 6 THEN '6+' ELSE CAST(birth_order AS VARCHAR) END AS birth_order_group
FROM children"""

TWIN_FLAG_SQL = ALL_CTES + """
SELECT child_id, hhid, birth_day, birth_month, birth_year,
  CASE WHEN COUNT(*) OVER (PARTITION BY hhid, birth_day, birth_month, birth_year) > 1 THEN 1 ELSE 0 END AS twins
FROM children"""

MOTHER_TABLE_SQL = ALL_CTES + "\nSELECT * FROM mothers"
FATHER_TABLE_SQL = ALL_CTES + "\nSELECT * FROM fathers"

CARETAKER_TYPE_SQL = ALL_CTES + """
SELECT child_id, hhid, mother_id, father_id, mother_present, father_present, caretaker
FROM caretaker_rows"""

CARETAKER_COUNTS_SQL = ALL_CTES + """
SELECT caretaker, COUNT(*) AS n_rows FROM caretaker_rows GROUP BY caretaker"""

_PROXY_SELECT = ("SELECT hhid, {p}_age, {p}_illiterate, {p}_language, {p}_dpto_born, {p}_area_born, "
                 "{p}_years_school, {p}_guarani, {p}_spanish, {p}_bilingual, {p}_present FROM {t}")
FEMALE_PROXY_SQL = ALL_CTES + "\n" + _PROXY_SELECT.format(p="femcare", t="female_proxy_flags")
MALE_PROXY_SQL = ALL_CTES + "\n" + _PROXY_SELECT.format(p="mencare", t="male_proxy_flags")

PARENT_IMPUTATION_SQL = ALL_CTES + """
SELECT child_id, hhid, caretaker, """ + ", ".join(
    [f"mother_{a}" for a in _ATTRS] + [f"father_{a}" for a in _ATTRS]
) + """, no_females, no_males, femcare_present, mencare_present
FROM imputed"""

_AUDIT_PARTS = []
for _role, _same, _other in (("mother", "femcare", "mencare"), ("father", "mencare", "femcare")):
    for _a in _ATTRS:
        _AUDIT_PARTS.append(
            f"SELECT '{_role}_{_a}' AS column_name, CASE WHEN own_{_role}_{_a} IS NOT NULL THEN 'own' "
            f"WHEN {_same}_{_a} IS NOT NULL THEN 'same_sex_proxy' "
            f"WHEN {_other}_{_a} IS NOT NULL THEN 'opposite_sex_proxy' ELSE 'none' END AS source FROM imputed"
        )
IMPUTATION_AUDIT_SQL = ALL_CTES + """
SELECT column_name, source, COUNT(*) AS n_rows FROM (
""" + "\nUNION ALL\n".join(_AUDIT_PARTS) + """
) GROUP BY column_name, source"""

_CHILD_OUTCOMES = ["never_started_school", "delayed_school", "dropout", "twins", "adv_housing"]
_OUTCOME_PARTS = [
    f"SELECT '{o}' AS outcome, 'child' AS rows, COUNT(*) FILTER (WHERE {o} = 1) AS n_one, "
    f"COUNT(*) FILTER (WHERE {o} = 0) AS n_zero, COUNT(*) FILTER (WHERE {o} IS NULL) AS n_null FROM twins_rows"
    for o in _CHILD_OUTCOMES
] + [
    f"SELECT '{o}', 'analysis', COUNT(*) FILTER (WHERE {o} = 1), COUNT(*) FILTER (WHERE {o} = 0), "
    f"COUNT(*) FILTER (WHERE {o} IS NULL) FROM imputed"
    for o in ("no_females", "no_males")
]
OUTCOME_SUMMARY_SQL = ALL_CTES + """,
twins_rows AS (
  SELECT *, CASE WHEN COUNT(*) OVER (PARTITION BY hhid, birth_day, birth_month, birth_year) > 1
                 THEN 1 ELSE 0 END AS twins
  FROM children
)
""" + "\nUNION ALL\n".join(_OUTCOME_PARTS)

DROPOUT_RATES_BY_CARETAKER_SQL = ALL_CTES + """
SELECT caretaker, COUNT(*) AS n_rows, COUNT(dropout) AS n_known,
  COUNT(*) FILTER (WHERE dropout = 1) AS n_dropout,
  CASE WHEN COUNT(dropout) > 0 THEN (COUNT(*) FILTER (WHERE dropout = 1)) / COUNT(dropout) END AS dropout_share
FROM imputed GROUP BY caretaker"""

DROPOUT_BY_DEPARTMENT_SQL = ALL_CTES + """
SELECT dpto_born, COUNT(*) AS n_rows, COUNT(dropout) AS n_known,
  COUNT(*) FILTER (WHERE dropout = 1) AS n_dropout,
  CASE WHEN COUNT(dropout) > 0 THEN (COUNT(*) FILTER (WHERE dropout = 1)) / COUNT(dropout) END AS dropout_share
FROM children GROUP BY dpto_born"""
