"""Packed sequences: every token once, no gaps, and few sequences."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from hhsurv.llm.packing import pack_sequences, sum_of_squares, tokenized_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_the_tokenizers_ids(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    odd = [None, "", " \n", "a <|endoftext|> b", "word " * 3000, "ü" * 500, "\u0000�", "x\r\n\n  y"]
    odd += [" " * 2_000_000 + "x", "\n" * 1_500_000, "a" + "\u3000" * 300_000 + "<|endoftext|>"]
    odd += ["z " * 99, "z " * 100]  # with the end mark, one and two pieces of at most 100 tokens at the edge
    docs = docs.union(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    found = defaultdict(list)
    for r in tokenized_pieces(docs, PATH, capacity=100).collect():
        found[r.doc_id].append((r.piece, r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
    tokenizer = Tokenizer.from_file(PATH)
    for doc, text in docs.collect():
        pieces = sorted(found.pop(doc))
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert all(length == len(ids) for _, _, length, ids in pieces)
        assert [p[1] for p in pieces] == np.cumsum([0, *(p[2] for p in pieces[:-1])]).tolist()
        assert [i for p in pieces for i in p[3]] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(p[2] == 100 for p in pieces[1:]) and 0 < pieces[0][2] <= 100
    assert not found


def test_sequences_have_no_gaps_and_few_are_used(spark):
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(5, 1.2, 5000).astype(int) + 1, 2048)
    rows = [(i, int(n), "x") for i, n in enumerate(lengths)] + [(7, int(lengths[7]), "x")]
    got = pack_sequences(spark.createDataFrame(rows, "doc_id long, length long, offset string")).collect()
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
        assert sum(n for _, n in places) <= 2048
    assert len(got) == len(rows)
    assert len(sequences) <= 1.01 * np.ceil(sum(r[1] for r in rows) / 2048) + 1


def test_placement_follows_the_sum_of_squares():
    rng = np.random.default_rng(5)
    lengths, capacity = rng.integers(1, 21, 300), 20
    bins, offsets = sum_of_squares(lengths, capacity)
    gaps = {}
    cost = lambda g: sum(n * n for gap, n in zip(*np.unique([x for x in g.values() if x], return_counts=True), strict=True) if gap)
    for length, place, offset in zip(lengths.tolist(), bins.tolist(), offsets.tolist(), strict=True):
        assert offset == capacity - gaps.get(place, capacity)
        options = [cost(gaps | {b: g - length}) for b, g in [*gaps.items(), (-1, capacity)] if g >= length]
        gaps[place] = gaps.get(place, capacity) - length
        assert cost(gaps) == min(options)


def test_empty_tables(spark):
    pieces = tokenized_pieces(spark.createDataFrame([], "doc_id long, text string"), PATH)
    assert pack_sequences(pieces).count() == 0
