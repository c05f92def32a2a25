"""Passages of items in documents against direct comparison of all windows."""

import hashlib
import re

import numpy as np

from hhsurv.llm import benchmark_overlap as overlap
from hhsurv.llm.benchmark_overlap import benchmark_overlap, benchmark_overlap_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def brute(docs, items, width):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + width]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if items_here := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= items_here
        out.append((doc, len(w), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=str)


def made_up(seed, short):
    """Documents and items of few different words, some items standing in documents whole, in part or with a word changed."""
    rng = np.random.default_rng(seed)
    prose = lambda n: [f"{c}{i}" for c, i in zip(rng.choice(list("aBÉé"), n), rng.integers(0, 12, n), strict=True)]
    items = [(i, prose(n)) for i, n in enumerate([*rng.integers(10, 40, 20), *short])]
    docs = []
    for i in range(120):
        text = prose(rng.integers(0, 80))
        _, item = items[rng.integers(len(items))]
        low = rng.integers(0, len(item))
        piece = item[low : low + rng.integers(1, 40)]
        at = rng.integers(0, len(text) + 1)
        docs.append((i, ", ".join(text[:at] + piece + text[at:])))
    docs += [(500, None), (501, ""), (502, "..."), (None, " ".join(items[0][1])), (None, docs[3][1]), (3, docs[3][1]), (3, "other")]
    docs += [(503, "far " * 150_000 + " ".join(items[1][1]).upper())]
    items = [(i, " ".join(w).replace("B", "b")) for i, w in items]
    return docs, [*items, (90, None), (91, "--"), (None, items[2][1]), (5, items[6][1]), items[7]]


def test_hits_match_direct_comparison(spark, monkeypatch):
    for seed, short, broadcast in ((1, [], 500_000), (2, [1, 2, 3, 9, 9, 4], 0)):
        monkeypatch.setattr(overlap, "BROADCAST_IDS", broadcast)
        docs, items = made_up(seed, short)
        table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n_hit int, print string").repartition(3)
        got = benchmark_overlap(table, spark.createDataFrame(items, "item_id long, text string"))
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()), key=str) == brute(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlap(docs, items).collect()] == [(1, 2, 0, [])]
    assert benchmark_overlap(docs.limit(0), items).count() == 0


def test_report(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, f"so: {passage}!"), (2, "clean")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, passage), (9, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = sorted(tuple(r) for r in benchmark_overlap_report(spark, str(tmp_path)).collect())
    assert got == [(1, 13, 12, 2, digest("10,9"), True), (2, 1, 0, 0, digest(""), False)]
