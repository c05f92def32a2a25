"""Fingerprints and the pairing of each document with its next one."""

import hashlib
import re
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hhsurv.llm.fingerprints import fingerprint_report, likeness, with_anchors


def hashed(*parts):
    """Spark's xxhash64 of strings and whole numbers."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part.encode() if isinstance(part, str) else struct.pack("<Q", part), seed)
    return seed


def brute_anchors(text):
    """Runs of five words whose least neighbouring pair, as a signed hash, is at an end."""
    signed = lambda h: h - (1 << 64) if h >> 63 else h
    low = lambda h: h & 0xFFFFFF
    words = [u for w in re.findall(r"[^\x20\x09-\x0D]+", text or "") for u in (w if len(w) > 24 else [w])]
    words = [hashed(w) for w in words]
    if len(words) < 5:
        return [low(hashed(*words))] if words else []
    pairs = [hashed(a, b) for a, b in zip(words, words[1:], strict=False)]
    runs = [pairs[i : i + 4] for i in range(len(pairs) - 3)]
    chosen = [r for r in runs if min(signed(r[0]), signed(r[3])) <= min(signed(r[1]), signed(r[2]))]
    return list(dict.fromkeys(low(hashed(*r)) for r in chosen))


def test_anchors_match_a_walk_through_the_text(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(list("abcdefgé"), n)) for n in range(40)]
    texts += [None, "two words", "".join(rng.choice(list("日本語のテキスト🇫"), 60)), "short " + "y" * 24 + " " + "z1" * 13, "far " * 50_000 + "x" * 1000]
    got = with_anchors(spark.createDataFrame(list(enumerate(texts)), "i int, text string")).orderBy("i").collect()
    assert [r.anchors for r in got] == [brute_anchors(t) for t in texts]


def test_texts_without_spaces_stay_alike_after_an_edit(spark):
    text = "".join(np.random.default_rng(9).choice(list("あいうえおかきくけこさしすせそ"), 300))
    both = spark.createDataFrame([(text, text[:150] + text[151:])], "a string, b string")
    found = with_anchors(with_anchors(both, "a", "x"), "b", "y").select(likeness(F.col("x"), F.col("y"))).first()[0]
    assert 0.9 < found < 1


def report(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string, anchors string").write.parquet(f"{tmp_path}/documents.parquet")
    return {r.doc_id: r for r in fingerprint_report(spark, str(tmp_path)).collect()}


@pytest.mark.parametrize("partitions", ["1", "2", "8"])
def test_edits_and_next_documents(spark, tmp_path, partitions):
    # texts made up for the test, some odd
    texts = [" ".join(f"w{(i * 7 + j * j) % 900}" for j in range(200)) for i in range(60)]
    texts += [texts[3], "", None, "ü", "two words", "日本 " * 9, "x" * 500]
    rows = [(i * 37 - 500, t, "kept") for i, t in enumerate(texts)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = report(spark, tmp_path, rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(rows)
    ordered = sorted(rows, key=lambda r: -r[0])
    for (doc, text, _), (following, after, _) in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[doc].n_chars == len(text)
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[doc].near_edited <= 1
        assert (got[doc].near_next == 1) == (got[doc].fingerprint == got[following].fingerprint)
    assert got[rows[3][0]].fingerprint == got[rows[60][0]].fingerprint
    alike = [(got[i * 37 - 500].near_edited, got[i * 37 - 500].near_next) for i in range(1, 60)]
    assert all(0.2 < a < 0.8 and b < 0.2 for a, b in alike)


def test_odd_ids_and_empty_tables(spark, tmp_path):
    same = "one two three four five six seven"
    spark.createDataFrame([(None, same), (5, same), (5, same), (5, "other")], "doc_id long, text string").write.parquet(f"{tmp_path}/a/documents.parquet")
    assert fingerprint_report(spark, f"{tmp_path}/a").count() == 4
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/b/documents.parquet")
    assert fingerprint_report(spark, f"{tmp_path}/b").count() == 0
