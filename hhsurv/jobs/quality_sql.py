"""Reference SQL (DuckDB dialect) for the data-quality jobs."""

from .household_sql import _LENIENT_INT, _TRIM

_PERSON_COLUMNS = ["upm", "nvivi", "nhoga", "l02", "dpto", "area", "p02", "p03", "p06", "p05m",
                   "p05p", "p08d", "p08m", "p08a", "p10a", "p10z", "ed01", "ed02", "ed08", "ed10",
                   "anoest", "npad", "nmad", "fex"]

ROSTER_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, COUNT(*) AS n_rows, "
    f"COUNT(*) - COUNT({c}) AS n_null, COUNT(*) > COUNT({c}) AS has_null FROM persons"
    for i, c in enumerate(_PERSON_COLUMNS)
)

CODE_FREQUENCY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, COUNT(*) AS n_rows "
    f"FROM persons WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ["p03", "p06", "p10a", "p10z", "ed01", "ed02", "ed08", "ed10"]
)

_NUMBER = "CASE WHEN regexp_full_match(" + _TRIM + ", '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(" + _TRIM + " AS DOUBLE) END"
TEXT_CODE_PARSE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT({c}) AS n_null, "
    f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND ({_NUMBER.format(c=c)}) IS NULL) AS n_unreadable, "
    f"COUNT(*) FILTER (WHERE ({_NUMBER.format(c=c)}) <> TRUNC({_NUMBER.format(c=c)})) AS n_fractional, "
    f"COUNT(*) FILTER (WHERE {_LENIENT_INT.format(c=c)} = 99) AS n_code_99 FROM persons"
    for c in ["ed01", "ed02", "ed08", "ed10", "anoest", "npad", "nmad"]
)

DUPLICATE_PERSON_KEYS_SQL = """
SELECT upm, nvivi, nhoga, l02, COUNT(*) AS n_rows,
  COUNT(DISTINCT (""" + ", ".join(_PERSON_COLUMNS) + """)) AS n_distinct
FROM persons GROUP BY upm, nvivi, nhoga, l02 HAVING COUNT(*) > 1"""

DUPLICATE_DWELLING_KEYS_SQL = """
SELECT upm, nvivi, nhoga, COUNT(*) AS n_rows, COUNT(DISTINCT (upm, nvivi, nhoga, v03, v04, v05)) AS n_distinct
FROM dwellings GROUP BY upm, nvivi, nhoga HAVING COUNT(*) > 1"""

DANGLING_PARENT_POINTERS_SQL = """
SELECT DISTINCT p.upm, p.nvivi, p.nhoga, p.l02, p.role, p.pointer FROM (
  SELECT upm, nvivi, nhoga, l02, 'mother' AS role, p05m AS pointer FROM persons
  UNION ALL SELECT upm, nvivi, nhoga, l02, 'father', p05p FROM persons
) p
WHERE p.pointer IS NOT NULL AND p.pointer <> 0 AND NOT EXISTS (
  SELECT 1 FROM persons q WHERE q.upm = p.upm AND q.nvivi = p.nvivi AND q.nhoga = p.nhoga AND q.l02 = p.pointer)"""

HOUSEHOLD_LINK_CHECK_SQL = """
WITH pc AS (SELECT upm, nvivi, nhoga, COUNT(*) AS n FROM persons GROUP BY ALL),
dc AS (SELECT upm, nvivi, nhoga, COUNT(*) AS n, COUNT(DISTINCT (upm, nvivi, nhoga, v03, v04, v05)) AS k
       FROM dwellings GROUP BY ALL),
b AS (SELECT COALESCE(pc.upm, dc.upm) AS upm, COALESCE(pc.nvivi, dc.nvivi) AS nvivi,
        COALESCE(pc.nhoga, dc.nhoga) AS nhoga, COALESCE(pc.n, 0) AS n_person_rows,
        COALESCE(dc.n, 0) AS n_dwelling_rows, COALESCE(dc.k, 0) AS k
      FROM pc FULL OUTER JOIN dc ON pc.upm = dc.upm AND pc.nvivi = dc.nvivi AND pc.nhoga = dc.nhoga)
SELECT upm, nvivi, nhoga, 'no_dwelling' AS issue, n_person_rows, n_dwelling_rows FROM b WHERE n_dwelling_rows = 0
UNION ALL SELECT upm, nvivi, nhoga, 'no_persons', n_person_rows, n_dwelling_rows FROM b WHERE n_person_rows = 0
UNION ALL SELECT upm, nvivi, nhoga, 'conflicting_dwelling', n_person_rows, n_dwelling_rows FROM b WHERE k >= 2"""

REIDENTIFICATION_RISK_SQL = """
WITH people AS (
    SELECT DISTINCT upm, nvivi, nhoga, l02, dpto, area, p02, p03, p06, p10a, p10z, ed01 FROM persons
), alone AS (
    SELECT DISTINCT MIN((upm, nvivi, nhoga, l02)) AS person,
        255 - GROUPING_ID(dpto, area, p02, p03, p06, p10a, p10z, ed01) AS traits
    FROM people
    GROUP BY CUBE (dpto, area, p02, p03, p06, p10a, p10z, ed01)
    HAVING COUNT(DISTINCT (upm, nvivi, nhoga, l02)) = 1
), smallest AS (
    SELECT * FROM alone a WHERE BIT_COUNT(traits) BETWEEN 1 AND 3 AND NOT EXISTS (
        SELECT 1 FROM alone b
        WHERE b.person = a.person AND b.traits <> a.traits AND b.traits > 0 AND b.traits & a.traits = b.traits)
)
SELECT person[1] AS upm, person[2] AS nvivi, person[3] AS nhoga, person[4] AS l02,
    CONCAT_WS('+', CASE WHEN traits & 128 > 0 THEN 'dpto' END, CASE WHEN traits & 64 > 0 THEN 'area' END,
        CASE WHEN traits & 32 > 0 THEN 'p02' END, CASE WHEN traits & 16 > 0 THEN 'p03' END,
        CASE WHEN traits & 8 > 0 THEN 'p06' END, CASE WHEN traits & 4 > 0 THEN 'p10a' END,
        CASE WHEN traits & 2 > 0 THEN 'p10z' END, CASE WHEN traits & 1 > 0 THEN 'ed01' END) AS traits,
    CAST(BIT_COUNT(traits) AS INTEGER) AS n_traits
FROM smallest
"""
