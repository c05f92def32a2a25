"""Aligned tokens against a walk through each text's tokens, one by one."""

import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from hhsurv.llm import token_alignment
from hhsurv.llm.token_alignment import align_tokens, token_alignment_report

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

#: Texts made up for the test; the second vocabulary can't give back U+2581.
TEXTS = [
    None, "", " ", "Hello world, it's 2024!", "naïve café ÀÉÎ ß ﬁ Å é", "日本語のテキスト 한국어", "a▁b", "\n\n x\t",
    "<|endoftext|> and <s> inside", "👩‍👩‍👧 🇫🇷\u0000", "word " * 3000, " " * 1_000_000 + "x",
]


def walked(texts):
    """Counts and groups of each text, from the libraries' own tokens and their texts."""
    first, second = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    out, pairs = [], Counter()
    for text in texts:
        whole = " " + (text or "")
        a = first.encode(whole, add_special_tokens=False)
        b = second.encode(text or "")
        groups, links = [], []
        if text and "▁" not in text:
            ends_a, ends_b, at = [], [], 0
            for i in a.ids:
                at += len(first.id_to_token(i))  # one character for each byte
                ends_a.append(at)
            at = 0
            for i in b:
                at += 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())
                ends_b.append(at)
            left, right, j = [], [], 0
            for i, end in zip(a.ids, ends_a, strict=True):
                left.append(i)
                while j < len(b) and ends_b[j] <= end:
                    right.append(b[j])
                    j += 1
                if ends_b[j - 1] == end and right:
                    groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
                    links.append((left[-1], right[-1]))
                    left, right = [], []
        filled = bool(groups)
        out.append((len(a.ids) * filled, len(b) * filled, links, ";".join(groups)))
        pairs.update(links)
    highest = defaultdict(int)
    for (_, b), n in pairs.items():
        highest[b] = max(highest[b], n)
    return [(n_a, n_b, len(k), g, sum(pairs[x] == highest[x[1]] for x in k), sum(pairs[x] for x in k)) for n_a, n_b, k, g in out]


def test_groups_and_counts(spark, sample_dir, monkeypatch):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{sample_dir}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    want = walked(texts)
    for merged in (250, 2):  # with the smaller number, runs are merged in several steps
        monkeypatch.setattr(token_alignment, "MERGED_RUNS", merged)
        got = sorted(align_tokens(docs, *PATHS).collect())
        assert [(r.n_a, r.n_b, r.n_links, r.groups, r.n_best, r.count_sum) for r in got] == want


def test_odd_tables(spark):
    rows = [(1, "same text", "x"), (1, "same text", "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string")
    got = align_tokens(docs, *PATHS).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_links, r.n_best, r.count_sum) for r in got] == [(None, 0, 0, 0), (1, 2, 2, 4), (1, 2, 2, 4)]
    assert align_tokens(docs.limit(0), *PATHS).count() == 0


def test_report(spark, tmp_path):
    spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(token_alignment_report(spark, str(tmp_path)).collect())
    assert got[0].n_groups == got[0].n_links == got[0].n_best == got[0].count_sum == 2
    assert len(got[0].groups_sha256) == 64
    assert list(got[1]) == [2, 0, 0, 0, 0, 0, 0, ""]
