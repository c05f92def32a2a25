"""Copy removal against direct enumeration of all windows."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hhsurv.llm import repeats
from hhsurv.llm.copied_bytes import remove_copied_bytes
from hhsurv.llm.copied_passages import _words, cover_positions, remove_copied_passages
from hhsurv.llm.repeats import NO_ID, Windows, _doc_bucket_of, doc_bucket

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed: int) -> list[tuple[int, str]]:
    """Texts made up for the test: shared passages, copies, near copies, self-repeats and odd rows."""
    rng = np.random.default_rng(seed)
    word = lambda: "".join(rng.choice(list("abcdeé"), rng.integers(1, 5)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (30, 60, 90)]
    rows = []
    for _ in range(60):
        parts = [prose(rng.integers(0, 60)) for _ in range(3)]
        parts.insert(1, shared[rng.integers(3)])
        rows.append(" ".join(parts) if rng.random() < 0.7 else "\n\t".join(parts))
    rows += [rows[3], rows[3], rows[4].replace("a", "b", 2), "x " * 150, "xyz" * 90, "", None, "   ", "one"]
    return [(int(i), t) for i, t in zip(rng.permutation(len(rows)), rows, strict=True)]


def brute_bytes(rows, width):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - width + 1):
            window = data[i : i + width]
            if window in seen:
                gone[i : i + width] = True
            seen.add(window)
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out[doc] = (bytes(np.frombuffer(data, np.uint8)[~gone]), int(gone.sum()), spans)
    return out


def brute_words(rows, width):
    places = defaultdict(list)
    words = {doc: WORD.findall(text or "") for doc, text in rows}
    for doc, w in words.items():
        for i in range(len(w) - width + 1):
            places[tuple(w[i : i + width])].append((doc, i))
    gone = defaultdict(set)
    for found in places.values():
        for doc, i in found if len(found) > 1 else ():
            gone[doc].update(range(i, i + width))
    return {d: (" ".join(x for i, x in enumerate(w) if i not in gone[d]), len(w), len(gone[d])) for d, w in words.items()}


@pytest.mark.parametrize("width", [20, 100])
def test_copied_bytes_match_enumeration(spark, width):
    rows = corpus(width)
    got = remove_copied_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), width).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in got} == brute_bytes(rows, width)


@pytest.mark.parametrize("width", [4, 12, 35])
def test_copied_passages_match_enumeration(spark, width):
    rows = corpus(width)
    got = remove_copied_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), width).collect()
    assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in got} == brute_words(rows, width)


def test_odd_tables(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text, 5, "a"), (1, text, 5, "a"), (None, "short", None, None), (2, None, 1, "b")]
    schema = "doc_id long, text string, n_removed int, bucket string"
    got = remove_copied_passages(spark.createDataFrame(rows, schema))
    assert got.columns == ["doc_id", "text", "bucket", "kept", "n_words", "n_removed"]
    assert sorted((r.doc_id or 0, r.bucket or "", r.n_removed) for r in got.collect()) == [(0, "", 0), (1, "a", 0), (1, "a", 0), (2, "b", 0)]
    assert remove_copied_bytes(spark.createDataFrame([], schema)).count() == 0
    assert remove_copied_passages(spark.createDataFrame([], schema)).count() == 0


def test_ids_with_a_stride_spread_over_the_buckets(spark):
    ids = [*range(-200_000, 2_000_000, 200), None, (1 << 63) - 1]
    docs = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    rows = docs.select("doc_id", doc_bucket(F.col("doc_id"), 200).alias("bucket")).collect()
    found = np.array([r.bucket for r in rows])
    assert np.bincount(found, minlength=200).max() < 3 * len(ids) / 200
    assert (_doc_bucket_of(np.array([NO_ID if r.doc_id is None else r.doc_id for r in rows]), 200) == found).all()


def test_very_long_texts_beside_short_ones(spark):
    """Texts made up for the test: one longer than a hashing run shares passages with short texts on both sides."""
    rng = np.random.default_rng(12)
    prose = lambda n: " ".join(map(str, rng.integers(0, 10**6, n)))
    shared = prose(60)
    rows = [(3, f"{prose(40)} {shared}"), (1, f"{prose(50_000)} {shared} {prose(50_000)} {shared}"), (2, shared), (4, prose(80))]
    assert len(rows[1][1]) > 1 << 19
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = remove_copied_bytes(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in got} == brute_bytes(rows, 100)
    got = remove_copied_passages(docs).collect()
    assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in got} == brute_words(rows, 35)


def test_long_texts_are_sent_in_parts_of_bounded_size():
    # words made up for the test; each text has about 7,000 anchors
    texts = [" ".join(f"{row}w{i}" for i in range(30_000)) for row in range(80)]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    send = repeats._anchor_packets(Windows(35, _words, cover_positions, keep_first=False), buckets=1)
    sent = [sum(len(repeats.unpack(packet)) for packet in part.column("gram").to_pylist() if packet) for part in send(iter([batch]))]
    assert len(sent) > 1 and max(sent) < 1.1 * repeats.ANCHORS_HELD
