"""Reference SQL (DuckDB dialect) for the raw-file ingest jobs, over a `survey_lines` view."""

from ..sources.delimited import DWELLING, ROSTER, FileLayout


def _classified(layout: FileLayout) -> str:
    """A CTE chain ending in `c_{kind}`: every data line with status, reason and typed fields."""
    k = layout.kind
    typed, bad = [], []
    for name, t in layout.columns:
        raw = f"(CASE WHEN {name}__pos > 0 THEN fields[{name}__pos] END)"
        missing = f"({raw} IS NULL OR {raw} IN ('NA', ''))"
        if t in ("bigint", "int"):
            duck = "BIGINT" if t == "bigint" else "INTEGER"
            value = f"CASE WHEN NOT {missing} AND regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS {duck}) END"
        elif t == "double":
            value = (f"CASE WHEN NOT {missing} AND regexp_full_match({raw}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                     f"THEN TRY_CAST({raw} AS DOUBLE) END")
        else:
            value = f"CASE WHEN NOT {missing} THEN {raw} END"
        typed.append(f"{value} AS {name}")
        bad.append(f"(NOT {missing} AND ({value}) IS NULL)")
    positions = ", ".join(
        f"COALESCE(list_position(h.names, '{n}'), 0) AS {n}__pos" for n in layout.names
    )
    all_present = " AND ".join(f"{n}__pos > 0" for n in layout.names)
    return f"""
l_{k} AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text
  FROM survey_lines WHERE starts_with(file_name, '{layout.prefix}')
),
h_{k} AS (
  SELECT file_name, text AS header_text, ends_with(line, chr(13)) AS crlf,
    list_transform(string_split(text, ';'),
      lambda x: CASE WHEN lower(x) IN ('añoest', 'aã±oest') THEN 'anoest' ELSE lower(x) END) AS names
  FROM l_{k} WHERE line_no = 1
),
d_{k} AS (
  SELECT l.file_name, l.line_no, l.line, l.text, h.file_name IS NOT NULL AS has_header, h.header_text,
    len(h.names) AS n_header_fields, string_split(l.text, ';') AS fields, {positions}
  FROM l_{k} l LEFT JOIN h_{k} h ON l.file_name = h.file_name WHERE l.line_no > 1
),
c_{k} AS (
  SELECT file_name, line_no, line,
    CASE WHEN text = '' OR text = header_text THEN 'skipped'
         WHEN NOT has_header OR NOT ({all_present}) THEN 'rejected'
         WHEN len(fields) <> n_header_fields THEN 'rejected'
         WHEN {" OR ".join(bad)} THEN 'rejected' ELSE 'accepted' END AS status,
    CASE WHEN text = '' OR text = header_text THEN NULL
         WHEN NOT has_header OR NOT ({all_present}) THEN 'missing_column'
         WHEN len(fields) <> n_header_fields THEN 'field_count'
         WHEN {" OR ".join(bad)} THEN 'bad_value' END AS reason,
    {", ".join(typed)}
  FROM d_{k}
)"""


_CHAIN = "WITH " + _classified(ROSTER) + "," + _classified(DWELLING)

ROSTER_FILE_INGEST_SQL = _CHAIN + "\nSELECT file_name, line_no, " + ", ".join(ROSTER.names) + (
    " FROM c_roster WHERE status = 'accepted'"
)
DWELLING_FILE_INGEST_SQL = _CHAIN + "\nSELECT file_name, line_no, " + ", ".join(DWELLING.names) + (
    " FROM c_dwelling WHERE status = 'accepted'"
)
QUARANTINED_LINES_SQL = _CHAIN + """
SELECT file_name, line_no, line, reason FROM c_roster WHERE status = 'rejected'
UNION ALL SELECT file_name, line_no, line, reason FROM c_dwelling WHERE status = 'rejected'"""


def _report(layout: FileLayout) -> str:
    k = layout.kind
    all_present = " AND ".join(f"list_position(h.names, '{n}') IS NOT NULL" for n in layout.names)
    return f"""
SELECT t.file_name, '{k}' AS kind, t.n_lines,
  COALESCE(s.n_accepted, 0) AS n_accepted, COALESCE(s.n_rejected, 0) AS n_rejected,
  COALESCE(s.n_skipped, 0) AS n_skipped,
  COALESCE({all_present}, FALSE) AS header_ok, COALESCE(h.crlf, FALSE) AS crlf
FROM (SELECT file_name, COUNT(*) AS n_lines FROM l_{k} GROUP BY file_name) t
LEFT JOIN (SELECT file_name, COUNT(*) FILTER (WHERE status = 'accepted') AS n_accepted,
             COUNT(*) FILTER (WHERE status = 'rejected') AS n_rejected,
             COUNT(*) FILTER (WHERE status = 'skipped') AS n_skipped
           FROM c_{k} GROUP BY file_name) s ON t.file_name = s.file_name
LEFT JOIN h_{k} h ON t.file_name = h.file_name"""


INGEST_FILE_REPORT_SQL = _CHAIN + _report(ROSTER) + "\nUNION ALL" + _report(DWELLING)
