"""Raw-line parsing and the streaming ingest on lines built here.

The lines are made up for the test: a roster file with a mis-decoded,
reordered header and an extra field, carriage returns, and one dirty line
of each kind.
"""

import os
import tempfile

from pyspark.sql import functions as F

from hhsurv.sources.delimited import DWELLING, ROSTER, file_report, parse_files, scan_delimited
from hhsurv.streaming.roster_stream import LINE_SCHEMA, start_line_ingest

FIELDS = ["UPM", "NVIVI", "NHOGA", "L02", "DPTO", "AREA", "P02", "P03", "P06", "P05M", "P05P",
          "P08D", "P08M", "P08A", "P10A", "P10Z", "ED01", "ED02", "ED08", "ED10", "añoest",
          "NPAD", "NMAD", "FEX"]
GOOD = ["7", "1", "1", "1", "3", "1", "40", "1", "6", "0", "0", "1", "2", "1977", "3", "1",
        "1", "1", "19", "NA", "6.0", "", "101", "88.5"]


def roster_lines():
    # File A: reordered header (FEX first), mis-decoded schooling name, extra field, CRLF.
    header_a = ["FEX"] + [f if f != "añoest" else "aÃ±oest" for f in FIELDS[:-1]] + ["P09"]
    good_a = [GOOD[-1]] + GOOD[:-1] + ["x"]
    a = [";".join(header_a)]
    a.append(";".join(good_a))
    a.append(";".join(good_a[:-3]))                       # truncated: field_count
    a.append(";".join([good_a[0].replace(".", ",")] + good_a[1:]))  # decimal comma: bad_value
    a.append(" " + ";".join(good_a))                       # leading space in UPM: bad_value
    a.append("")                                           # blank: skipped
    a.append(";".join(header_a))                           # repeated header: skipped
    a.append(";".join(good_a[:7] + [""] + good_a[8:]))     # empty P02 is missing, accepted
    rows = [("roster_a.csv", i + 1, line + "\r") for i, line in enumerate(a)]
    # File B: header lacks P06, so every data line is rejected.
    header_b = [f for f in FIELDS if f != "P06"]
    rows += [("roster_b.csv", 1, ";".join(header_b)), ("roster_b.csv", 2, ";".join(GOOD[:8] + GOOD[9:]))]
    rows += [("dwelling_a.csv", 1, "UPM;NVIVI;NHOGA;V03;V04;V05"), ("dwelling_a.csv", 2, "7;1;1;2;NA;5"),
             ("dwelling_a.csv", 3, "7;1;1;2;x;5")]
    return rows


def test_roster_parse_binds_by_name_and_sets_bad_lines_aside(spark):
    lines = spark.createDataFrame(roster_lines(), LINE_SCHEMA)
    classified = {(r.file_name, r.line_no): r for r in parse_files(lines, ROSTER).collect()}
    first = classified[("roster_a.csv", 2)]
    assert first.status == "accepted"
    assert (first.upm, first.p06, first.anoest, first.ed10, first.npad, first.fex) == (7, 6, "6.0", None, None, 88.5)
    assert classified[("roster_a.csv", 3)].reason == "field_count"
    assert classified[("roster_a.csv", 4)].reason == "bad_value"
    assert classified[("roster_a.csv", 5)].reason == "bad_value"
    assert classified[("roster_a.csv", 6)].status == "skipped"
    assert classified[("roster_a.csv", 7)].status == "skipped"
    last = classified[("roster_a.csv", 8)]
    assert last.status == "accepted" and last.p02 is None
    assert classified[("roster_b.csv", 2)].reason == "missing_column"
    dwell = {r.line_no: r for r in parse_files(lines, DWELLING).collect()}
    assert dwell[2].status == "accepted" and dwell[2].v04 is None
    assert dwell[3].reason == "bad_value"


def test_file_report_accounts_for_every_line(spark):
    lines = spark.createDataFrame(roster_lines(), LINE_SCHEMA)
    report = {r.file_name: r for r in file_report(lines).collect()}
    a = report["roster_a.csv"]
    assert (a.n_lines, a.n_accepted, a.n_rejected, a.n_skipped, a.header_ok, a.crlf) == (8, 2, 3, 2, True, True)
    b = report["roster_b.csv"]
    assert (b.n_accepted, b.n_rejected, b.header_ok, b.crlf) == (0, 1, False, False)
    for r in report.values():
        assert r.n_lines == 1 + r.n_accepted + r.n_rejected + r.n_skipped


def _land(spark, rows, folder):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(folder)


def test_stream_holds_lines_until_their_header_and_survives_a_restart(spark):
    rows = roster_lines()
    headers = [r for r in rows if r[1] == 1]
    data = [r for r in rows if r[1] != 1]
    run = tempfile.mkdtemp(prefix="hhsurv-stream-test-")
    landing, out, ckpt = f"{run}/landing", f"{run}/out", f"{run}/ckpt"
    os.makedirs(landing)
    # Data lines arrive first, their headers later; the query stops in between.
    _land(spark, data[:4], f"{landing}/a0")
    _land(spark, data[4:], f"{landing}/a1")
    q, handler = start_line_ingest(spark, f"{landing}/*", out, ckpt)
    q.awaitTermination()
    assert handler.table(spark).count() == 0
    _land(spark, headers, f"{landing}/a2")
    q, handler = start_line_ingest(spark, f"{landing}/*", out, ckpt)
    q.awaitTermination()
    streamed = sorted(tuple(r) for r in handler.table(spark).collect())
    batch = parse_files(spark.createDataFrame(rows, LINE_SCHEMA), ROSTER)
    expected = sorted(
        tuple(r) for r in batch.filter(F.col("status") == "accepted").select("file_name", "line_no", *ROSTER.names).collect()
    )
    assert streamed == expected and len(expected) == 2
    quarantined = sorted((r.file_name, r.line_no, r.reason) for r in handler.quarantine(spark).collect())
    assert len(quarantined) == 4


def test_one_carriage_return_is_removed_and_a_missing_header_is_named(spark):
    rows = [("dwelling_a.csv", 1, "UPM;NVIVI;NHOGA;V03;V04;V05\r"), ("dwelling_a.csv", 2, "7;1;1;2;3;5\r"),
            ("dwelling_a.csv", 3, "7;1;1;2;3;5\r\r"), ("dwelling_b.csv", 2, "7;1;1;2;3;5")]
    got = {(r.file_name, r.line_no): (r.status, r.reason) for r in parse_files(spark.createDataFrame(rows, LINE_SCHEMA), DWELLING).collect()}
    assert got == {
        ("dwelling_a.csv", 2): ("accepted", None),
        ("dwelling_a.csv", 3): ("rejected", "bad_value"),
        ("dwelling_b.csv", 2): ("rejected", "missing_column"),
    }


def test_files_are_read_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("UPM;NVIVI;NHOGA;V03;V04;V05\n1;2;3;4;5;6\n" + "1;2;3;4;5;NA\n" * 3, encoding="utf-8")
    (tmp_path / "b.csv").write_text("V05;V04;V03;NHOGA;NVIVI;UPM\r\n6;5;4;3;2;1\r\n6;5;4;3;2;x\r\n", encoding="utf-8")
    got = scan_delimited(spark, str(tmp_path), DWELLING).collect()
    assert sorted(tuple(r) for r in got if r.v05) == [(1, 2, 3, 4, 5, 6)] * 2
    assert len(got) == 5
