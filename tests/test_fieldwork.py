"""The fieldwork monitor's figures batch by batch, over files made up for the test."""

import os

from hhsurv.streaming.fieldwork import start_fieldwork_monitor
from hhsurv.streaming.roster_stream import LINE_SCHEMA
from test_ingest import FIELDS


def person(**values):
    """A roster line of unit 1, dwelling 1, household 1: a child of 10 with 3 years of school, unless told otherwise."""
    known = {"UPM": 1, "NVIVI": 1, "NHOGA": 1, "L02": 1, "DPTO": 0, "AREA": 1, "P02": 10, "P03": 3, "P10A": 3, "ED01": 1, "añoest": 3, "FEX": 9.5}
    return ";".join(str((known | values).get(f, "")) for f in FIELDS)


def test_figures_rise_and_fall_across_batches_and_restarts(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    os.makedirs(landing)

    def arrive(number, *lines):
        spark.createDataFrame(list(lines), LINE_SCHEMA).coalesce(1).write.parquet(f"{landing}/{number}")
        query, monitor = start_fieldwork_monitor(spark, f"{landing}/*", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        query.awaitTermination()
        return {r.upm: tuple(r)[1:] for r in monitor.figures(spark).collect()}

    header = ("roster_a.csv", 1, ";".join(FIELDS))
    child = ("roster_a.csv", 2, person(L02=2, P05M=1, P05P=0, añoest=99))
    other_unit = ("roster_a.csv", 3, person(UPM=2, P03=1, P05M=1))
    assert arrive(0, child, other_unit) == {}
    # households, persons, without head, without dwelling, conflicts, open pointers, children, unknown years
    assert arrive(1, header) == {1: (1, 1, 1, 1, 0, 1, 1, 1), 2: (1, 1, 0, 1, 0, 0, 1, 0)}
    # the mother, who is the head, arrives twice in equal records, and the child in a second, different one
    mother = person(L02=1, P02=40, P03=1)
    later = [("roster_b.csv", 1, header[2]), *[("roster_b.csv", n, mother) for n in (2, 3)], ("roster_b.csv", 4, person(L02=2, P05M=1, añoest=4))]
    assert arrive(2, *later) == {1: (1, 2, 0, 1, 1, 0, 1, 0), 2: (1, 1, 0, 1, 0, 0, 1, 0)}
    dwellings = [("dwelling_a.csv", 1, "UPM;NVIVI;NHOGA;V03;V04;V05"), ("dwelling_a.csv", 2, "1;1;1;2;2;2"), ("dwelling_a.csv", 3, "3;1;1;2;2;2")]
    assert arrive(3, *dwellings) == {1: (1, 2, 0, 0, 1, 0, 1, 0), 2: (1, 1, 0, 1, 0, 0, 1, 0)}
