"""Reference SQL (DuckDB dialect) for the model's factor level table."""

from .household_sql import ALL_CTES

MODEL_FACTOR_LEVELS_SQL = ALL_CTES + """,
levels AS (
  SELECT 'language' AS factor, l.level, l.pos AS sort_num, NULL AS sort_text,
    (SELECT COUNT(*) FROM imputed i WHERE i.language = l.code) AS n_rows
  FROM (VALUES ('Guarani', 1.0, '1'), ('Bilingual', 2.0, '2'), ('Spanish', 3.0, '3')) l(level, pos, code)
  UNION ALL
  SELECT 'caretaker', caretaker, NULL, caretaker, COUNT(*) FROM imputed WHERE caretaker IS NOT NULL GROUP BY caretaker
  UNION ALL
  SELECT 'dpto_born', CAST(dpto_born AS VARCHAR), dpto_born, NULL, COUNT(*) FROM imputed
  WHERE dpto_born IS NOT NULL GROUP BY dpto_born
)
SELECT factor, level, position, n_rows, position = 1 AS baseline FROM (
  SELECT factor, level, CAST(ROW_NUMBER() OVER (PARTITION BY factor ORDER BY sort_num NULLS LAST, sort_text) AS INTEGER)
    AS position, CAST(n_rows AS BIGINT) AS n_rows
  FROM levels
)"""
