"""Reference SQL (DuckDB dialect) for the Kaplan-Meier jobs."""

from .household_sql import ALL_CTES

SUBJECTS_CTE = """,
subjects AS (
  SELECT child_id, years_school AS time, dropout AS event, language, caretaker, birth_order,
    CASE language WHEN '1' THEN 'Guarani' WHEN '2' THEN 'Bilingual' WHEN '3' THEN 'Spanish' END AS language_label
  FROM imputed WHERE years_school IS NOT NULL AND dropout IS NOT NULL
)"""


def curve_sql(stratum_expr: str, source: str = "subjects") -> str:
    """Product-limit curve per stratum over a subjects relation with time and event."""
    return f"""
SELECT stratum, time, n_risk, n_event, n_censor, survival,
  CASE WHEN survival > 0 THEN survival * SQRT(v) END AS std_err,
  CASE WHEN survival > 0 THEN survival * EXP(-1.959963984540054 * SQRT(v)) END AS lower,
  CASE WHEN survival > 0 THEN LEAST(1.0, survival * EXP(1.959963984540054 * SQRT(v))) END AS upper
FROM (
  SELECT *, PRODUCT(1.0 - n_event / n_risk) OVER w AS survival,
    SUM(CASE WHEN n_event = 0 THEN 0.0 WHEN n_risk = n_event THEN NULL
             ELSE n_event / (n_risk * (n_risk - n_event)) END) OVER w AS v
  FROM (
    SELECT *, CAST(SUM(n_total) OVER (PARTITION BY stratum ORDER BY time DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_risk
    FROM (
      SELECT {stratum_expr} AS stratum, time, CAST(SUM(event) AS BIGINT) AS n_event,
        COUNT(*) AS n_total, CAST(COUNT(*) - SUM(event) AS BIGINT) AS n_censor
      FROM {source} WHERE {stratum_expr} IS NOT NULL GROUP BY 1, 2
    )
  )
  WINDOW w AS (PARTITION BY stratum ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""


SURVIVAL_RESPONSE_SQL = ALL_CTES + """
SELECT child_id, years_school AS time, dropout AS event,
  years_school IS NOT NULL AND dropout IS NOT NULL AS complete
FROM imputed"""

_CURVE_COLS = "time, n_risk, n_event, n_censor, survival, std_err, lower, upper"

KM_OVERALL_SQL = ALL_CTES + SUBJECTS_CTE + f"\nSELECT {_CURVE_COLS} FROM (" + curve_sql("'all'") + ")"

KM_OVERALL_AT_TIMES_SQL = ALL_CTES + SUBJECTS_CTE + """,
curve AS (""" + curve_sql("'all'") + """),
grid AS (SELECT t, LAG(t) OVER (ORDER BY t) AS prev FROM range(1, 14) r(t))
SELECT CAST(g.t AS INTEGER) AS time,
  (SELECT c.n_risk FROM curve c WHERE c.time >= g.t ORDER BY c.time LIMIT 1) AS n_risk,
  CAST(COALESCE((SELECT SUM(c.n_event) FROM curve c WHERE c.time <= g.t AND (g.prev IS NULL OR c.time > g.prev)), 0) AS BIGINT) AS n_event,
  CAST(COALESCE((SELECT SUM(c.n_censor) FROM curve c WHERE c.time <= g.t AND (g.prev IS NULL OR c.time > g.prev)), 0) AS BIGINT) AS n_censor,
  COALESCE((SELECT c.survival FROM curve c WHERE c.time <= g.t ORDER BY c.time DESC LIMIT 1), 1.0) AS survival,
  CASE WHEN NOT EXISTS (SELECT 1 FROM curve c WHERE c.time <= g.t) THEN 0.0
       ELSE (SELECT c.std_err FROM curve c WHERE c.time <= g.t ORDER BY c.time DESC LIMIT 1) END AS std_err,
  CASE WHEN NOT EXISTS (SELECT 1 FROM curve c WHERE c.time <= g.t) THEN 1.0
       ELSE (SELECT c.lower FROM curve c WHERE c.time <= g.t ORDER BY c.time DESC LIMIT 1) END AS lower,
  CASE WHEN NOT EXISTS (SELECT 1 FROM curve c WHERE c.time <= g.t) THEN 1.0
       ELSE (SELECT c.upper FROM curve c WHERE c.time <= g.t ORDER BY c.time DESC LIMIT 1) END AS upper
FROM grid g WHERE g.t <= (SELECT MAX(time) FROM curve)"""

KM_AT_TIMES_STRATIFIED_SQL = ALL_CTES + SUBJECTS_CTE + """,
curve AS (
  SELECT 'language' AS fit, * FROM (""" + curve_sql("language_label") + """)
  UNION ALL SELECT 'caretaker', * FROM (""" + curve_sql("caretaker") + """)
  UNION ALL SELECT 'birth_order', * FROM (""" + curve_sql("CAST(birth_order AS VARCHAR)") + """)
),
grid AS (SELECT t, LAG(t) OVER (ORDER BY t) AS prev FROM range(1, 14) r(t)),
strata AS (SELECT fit, stratum, MAX(time) AS last_time FROM curve GROUP BY 1, 2)
SELECT s.fit, s.stratum, CAST(g.t AS INTEGER) AS time,
  (SELECT c.n_risk FROM curve c WHERE c.fit = s.fit AND c.stratum = s.stratum AND c.time >= g.t
   ORDER BY c.time LIMIT 1) AS n_risk,
  CAST(COALESCE((SELECT SUM(c.n_event) FROM curve c WHERE c.fit = s.fit AND c.stratum = s.stratum
   AND c.time <= g.t AND (g.prev IS NULL OR c.time > g.prev)), 0) AS BIGINT) AS n_event,
  CAST(COALESCE((SELECT SUM(c.n_censor) FROM curve c WHERE c.fit = s.fit AND c.stratum = s.stratum
   AND c.time <= g.t AND (g.prev IS NULL OR c.time > g.prev)), 0) AS BIGINT) AS n_censor,
  COALESCE((SELECT c.survival FROM curve c WHERE c.fit = s.fit AND c.stratum = s.stratum AND c.time <= g.t
   ORDER BY c.time DESC LIMIT 1), 1.0) AS survival,
  CASE WHEN NOT EXISTS (SELECT 1 FROM curve c WHERE c.fit = s.fit AND c.stratum = s.stratum AND c.time <= g.t)
       THEN 0.0 ELSE (SELECT c.std_err FROM curve c WHERE c.fit = s.fit AND c.stratum = s.stratum
       AND c.time <= g.t ORDER BY c.time DESC LIMIT 1) END AS std_err,
  CASE WHEN NOT EXISTS (SELECT 1 FROM curve c WHERE c.fit = s.fit AND c.stratum = s.stratum AND c.time <= g.t)
       THEN 1.0 ELSE (SELECT c.lower FROM curve c WHERE c.fit = s.fit AND c.stratum = s.stratum
       AND c.time <= g.t ORDER BY c.time DESC LIMIT 1) END AS lower,
  CASE WHEN NOT EXISTS (SELECT 1 FROM curve c WHERE c.fit = s.fit AND c.stratum = s.stratum AND c.time <= g.t)
       THEN 1.0 ELSE (SELECT c.upper FROM curve c WHERE c.fit = s.fit AND c.stratum = s.stratum
       AND c.time <= g.t ORDER BY c.time DESC LIMIT 1) END AS upper
FROM strata s JOIN grid g ON g.t <= s.last_time"""

KM_BY_LANGUAGE_SQL = ALL_CTES + SUBJECTS_CTE + "\nSELECT * FROM (" + curve_sql("language_label") + ")"
KM_BY_CARETAKER_SQL = ALL_CTES + SUBJECTS_CTE + "\nSELECT * FROM (" + curve_sql("caretaker") + ")"
KM_BY_BIRTH_ORDER_SQL = ALL_CTES + SUBJECTS_CTE + "\nSELECT * FROM (" + curve_sql("CAST(birth_order AS VARCHAR)") + ")"
KM_BY_BIRTH_ORDER_TOP_CODED_SQL = ALL_CTES + SUBJECTS_CTE + "\nSELECT * FROM (" + curve_sql(
    "CASE WHEN birth_order >= 6 THEN '6+' ELSE CAST(birth_order AS VARCHAR) END"
) + ")"

KM_STRATIFIED_SQL = ALL_CTES + SUBJECTS_CTE + """
SELECT 'language' AS fit, * FROM (""" + curve_sql("language_label") + """)
UNION ALL SELECT 'caretaker', * FROM (""" + curve_sql("caretaker") + """)
UNION ALL SELECT 'birth_order', * FROM (""" + curve_sql("CAST(birth_order AS VARCHAR)") + ")"

KM_PLOT_DATA_SQL = ALL_CTES + SUBJECTS_CTE + """,
curves AS (
  SELECT 'overall' AS fit, * FROM (""" + curve_sql("'all'") + """)
  UNION ALL SELECT 'language', * FROM (""" + curve_sql("language_label") + """)
  UNION ALL SELECT 'caretaker', * FROM (""" + curve_sql("caretaker") + """)
  UNION ALL SELECT 'birth_order', * FROM (""" + curve_sql("CAST(birth_order AS VARCHAR)") + """)
),
steps AS (
  SELECT fit, stratum, 0 AS step, 0 AS time, 1.0 AS survival, 1.0 AS lower, 1.0 AS upper, CAST(0 AS BIGINT) AS n_censor
  FROM (SELECT DISTINCT fit, stratum FROM curves)
  UNION ALL
  SELECT fit, stratum, CAST(ROW_NUMBER() OVER (PARTITION BY fit, stratum ORDER BY time) AS INTEGER),
    time, survival, lower, upper, n_censor FROM curves
)
SELECT fit, stratum, step, time, LEAD(time) OVER (PARTITION BY fit, stratum ORDER BY step) AS time_end,
  survival, lower, upper, n_censor, n_censor > 0 AS censor_mark
FROM steps"""
