"""Periodic runs against a search through all periods."""

import numpy as np
from pyspark.sql import functions as F

from hhsurv.llm.periodic_runs import collapse_runs, find_runs


def brute_runs(words, least_words, least_repeats):
    """Every longest stretch that keeps a period, if no smaller period fits it."""
    n, runs = len(words), []
    keeps = lambda q, a, b: all(words[i] == words[i + q] for i in range(a, b - q))
    for q in range(1, n // least_repeats + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least_words, least_repeats * q) and not any(keeps(p, i, j + q) for p in range(1, q)):
                runs.append((i, j + q - i, q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(rng):
    """Words of a small alphabet, with repeated stretches inside."""
    words = rng.integers(0, rng.integers(1, 6) + 1, rng.integers(0, 60)).tolist()
    for _ in range(rng.integers(0, 3)):
        unit = rng.integers(0, 9, rng.integers(1, 20)).tolist()
        at = rng.integers(0, len(words) + 1)
        words[at:at] = (unit * 9)[: rng.integers(1, 5 * len(unit) + 1)]
    return words


def test_runs_match_a_search_through_all_periods():
    rng = np.random.default_rng(1)
    for least_words, least_repeats in ((24, 3), (6, 3), (8, 4)):
        documents = [made_up(rng) for _ in range(150)]
        bounds = np.cumsum([0, *map(len, documents)])
        got = find_runs(np.concatenate(documents).astype(np.uint64), bounds, least_words, least_repeats).T.tolist()
        want = [(int(a) + s, n, p) for a, d in zip(bounds, documents, strict=False) for s, n, p in brute_runs(d, least_words, least_repeats)]
        assert list(map(tuple, got)) == want
        assert want


def test_collapsed_texts(spark):
    rng = np.random.default_rng(2)
    documents = [[f"w{w}" for w in made_up(rng)] for _ in range(80)]
    rows = [(i, " \n\t"[i % 3].join(d) + "\n" * (i % 2), "a", i) for i, d in enumerate(documents)]
    long = " ".join(f"w{i % 70_000}" for i in range(220_000))  # over a megabyte, with a period of 70,000 words
    rows += [(-1, None, None, None), (-2, "", "b", 2), (None, "x " * 30, "b", 2), (None, "x " * 30, "b", 2), (-3, long, "c", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, _text int")
    found = collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "_text", "runs", "collapsed"]
    got = {}
    for r in found.collect():
        got.setdefault(r.doc_id, []).append(([tuple(x) for x in r.runs], r.collapsed))
    for i, d in enumerate(documents):
        runs = brute_runs(d, 24, 3)
        assert got[i] == [(runs, collapsed(d, runs))]
    assert got[-1] == got[-2] == [([], "")]
    assert got[None] == 2 * [([(0, 30, 1)], "x")]
    assert got[-3] == [([(0, 220_000, 70_000)], " ".join(f"w{i}" for i in range(70_000)))]
    assert collapse_runs(docs.where(F.lit(False))).count() == 0
