"""Common-line removal against direct counting."""

import re
from collections import defaultdict

import numpy as np

from hhsurv.llm.repeated_lines import PerfectHash, drop_common_lines

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def brute(rows, fewest, shortest):
    holders = defaultdict(list)
    for doc, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        common = lambda line: len(key(line)) >= shortest and len(holders[key(line)]) >= fewest and max(holders[key(line)]) != doc
        kept = [line for line in lines if not common(line)]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_matches_direct_counting(spark):
    rng = np.random.default_rng(2)
    # lines made up for the test: shared ones in several spellings, short ones, blank ones
    pool = [f"this line number {i} is shared by some" for i in range(30)] + ["short", "", "É" * 19, "É" * 20, "x" * 19 + " "]
    dress = [str, str.upper, lambda x: f"\t{x}  ", lambda x: x + "\r", lambda x: " " + x]
    rows = [
        (i, "\n".join(dress[rng.integers(5)](pool[rng.integers(len(pool))]) for _ in range(rng.integers(0, 9)))) for i in range(-40, 40)
    ]
    rows += [(100, None), (101, "\n"), (102, "é" * 20), (103, pool[0] + "\n" + pool[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = drop_common_lines(docs).collect()
    assert {r.doc_id: (r.kept, r.n_lines, r.n_dropped) for r in got} == brute(rows, 3, 20)


def test_odd_tables(spark):
    line = "a line that is long enough"
    rows = [(None, line, "x"), (1, line, "y"), (2, line, None), (2, line, None)]
    got = drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string, kept string"))
    assert got.columns == ["doc_id", "text", "kept", "n_lines", "n_dropped"]
    assert sorted((r.doc_id or 0, r.kept) for r in got.collect()) == [(0, ""), (1, ""), (2, line), (2, line)]
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_perfect_hash_numbers_all_keys():
    keys = np.random.default_rng(0).integers(0, 1 << 63, 50_000, dtype=np.uint64)
    assert sorted(PerfectHash(keys)(keys)) == list(range(len(keys)))
    assert len(PerfectHash(keys[:0])(keys)) == len(keys)
