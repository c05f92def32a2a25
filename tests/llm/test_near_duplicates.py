"""Near-duplicate groups against all pairs of full shingle sets."""

import re

import numpy as np
import pytest

from hhsurv.llm import near_duplicates
from hhsurv.llm.components import connected_components
from hhsurv.llm.near_duplicates import near_duplicate_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_groups(rows, size, percent):
    sets = {doc: shingles(text, size) for doc, text in rows}
    group = {doc: doc for doc in sets}
    def root(d):
        while group[d] != d:
            d = group[d]
        return d
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {d: (len(sets[d]), root(d), root(d) == d) for d in ids}


def corpus():
    """Texts made up for the test: families of edited copies, exact copies in other case, and odd rows."""
    rng = np.random.default_rng(4)
    vocabulary = ["".join(rng.choice(list("abcdefghÉé"), rng.integers(1, 6))) for _ in range(400)]
    rows = []
    for family in range(12):
        base = list(rng.choice(vocabulary, rng.integers(20, 160)))
        for _ in range(1 + 3 * family):
            words = list(base)
            for _ in range(rng.integers(0, 6)):
                words[rng.integers(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words))
    rows += [rows[5].upper().replace("É", "é"), rows[5], "Two words", "two  WORDS", "two", "É", "é", "", None, " \n"]
    return [(int(i) - 20, t) for i, t in zip(rng.permutation(len(rows)), rows, strict=True)]


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 85, 512), (5, 80, 512), (3, 60, 7)])
def test_groups_match_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_duplicates, "CLUSTER_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "POSTING_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "BROADCAST_PLACES", 1000 if percent == 85 else 0)
    rows = corpus()
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_groups(rows, size, percent)
    assert len(got) == len(rows)


def test_odd_tables(spark):
    rows = [(1, "a b c d", 1), (1, "a b c d", 1), (2, "a b c d", None), (None, "a b c d", 2), (None, None, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, kept int"), 3, 85).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got if r.doc_id) == [(1, 1, True), (1, 1, True), (2, 1, False)]
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)] * 2
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 240)]
    ring = [(i, 300 + (i - 299) % 12) for i in range(300, 312)]
    links = spark.createDataFrame([*chain, *star, *ring, (5, 5), (-3, 160)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    want = {i: -3 for i in [*range(100, 161), -3]} | {i: 7 for i in [7, *range(200, 240)]} | {i: 300 for i in range(300, 312)}
    assert found == want
