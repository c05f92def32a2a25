"""The study run on raw files gives the curves of the same records read from tables."""

import pandas as pd

from hhsurv.jobs.files import schooling_study_from_files
from hhsurv.jobs.survival import study_curves
from hhsurv.plans.study import Study
from hhsurv.sources.delimited import DWELLING, ROSTER, parse_files
from hhsurv.sources.tables import read_survey_lines


def test_study_from_files(spark, odd_dir, tmp_path):
    lines = read_survey_lines(spark, odd_dir)
    for name, rows in lines.toPandas().groupby("file_name"):
        text = "".join(line + "\n" for line in rows.sort_values("line_no")["line"])
        (tmp_path / name).write_bytes(text.encode())
    out = str(tmp_path / "out")
    got = schooling_study_from_files(spark, f"{tmp_path}/roster_*", f"{tmp_path}/dwelling_*", out).toPandas()

    tables = [parse_files(lines, kind).where("status = 'accepted'").select(*kind.names) for kind in (ROSTER, DWELLING)]
    expected = study_curves(Study(*tables).analysis).toPandas()
    key = ["fit", "stratum", "time"]
    assert set(got.fit) == {"overall", "language", "caretaker", "birth_order"}
    # Birth order may number conflicting records of one person either way.
    got, expected = (df[df.fit != "birth_order"].sort_values(key).reset_index(drop=True) for df in (got, expected))
    pd.testing.assert_frame_equal(got, expected)

    rejected = parse_files(lines, ROSTER).where("status = 'rejected'").count()
    quarantine = spark.read.parquet(f"{out}/roster_quarantine")
    assert quarantine.where("reason is not null").count() == rejected > 0
    assert "child_id" in spark.read.parquet(f"{out}/analysis").columns
    assert spark.read.parquet(f"{out}/cox_coefficients").count() > 15
