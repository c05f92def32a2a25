"""Reference SQL (DuckDB dialect) for the exploratory jobs that SQL can state exactly."""

from .household_sql import ALL_CTES

MEDIAN_IMPUTE_SQL = ALL_CTES + """,
m AS (
  SELECT MEDIAN(CAST(mother_age AS DOUBLE)) AS ma, MEDIAN(mother_years_school) AS ms,
    MEDIAN(CAST(father_age AS DOUBLE)) AS fa, MEDIAN(father_years_school) AS fs
  FROM imputed
)
SELECT child_id, COALESCE(CAST(mother_age AS DOUBLE), m.ma) AS mother_age,
  COALESCE(mother_years_school, m.ms) AS mother_years_school,
  COALESCE(CAST(father_age AS DOUBLE), m.fa) AS father_age,
  COALESCE(father_years_school, m.fs) AS father_years_school
FROM imputed, m"""

SCATTER_COUNTS_SQL = ALL_CTES + """
SELECT pair, x, y, COUNT(*) AS n_rows FROM (
  SELECT 'mother_age_father_age' AS pair, CAST(mother_age AS DOUBLE) AS x, CAST(father_age AS DOUBLE) AS y FROM imputed
  UNION ALL
  SELECT 'mother_age_dropout', CAST(mother_age AS DOUBLE), CAST(dropout AS DOUBLE) FROM imputed
) WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY pair, x, y"""
