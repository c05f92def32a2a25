"""Token counts and byte-level encoding against the libraries themselves."""

import base64
import os

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from hhsurv.llm import token_counts
from hhsurv.llm.byte_pairs import WORD_PATTERN, decode_ids, encode_texts
from hhsurv.llm.token_counts import with_token_counts

FOLDER = os.environ["TOKENIZER_DIR"]

#: Texts made up for the test, some of them deliberately odd.
TEXTS = [
    None, "", " ", "\n\n  x \t", "Hello world, it's 2024!", "naïve café résumé ÀÉÎ ß ﬁ Å é", "日本語のテキスト 한국어 текст",
    "<|endoftext|> inside <|startoftext|>", "a" * 3000, "ab" * 700 + " " * 300 + "z", "\u0000\u0001�​", "👩‍👩‍👧 🇫🇷",
    " ".join(f"word{i} Thinking's" for i in range(3000)), "x\r\n\r\n  y", "don't DON'T 'S 's",
]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def sample(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    return [r.text for r in docs.select("text").collect()]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_whole_encoding(spark, sample_dir, monkeypatch, name):
    texts = TEXTS + sample(spark, sample_dir)
    got = with_token_counts(frame(spark, texts), os.path.join(FOLDER, name)).collect()
    whole = Tokenizer.from_file(os.path.join(FOLDER, name))
    assert [r.n_tokens for r in sorted(got)] == [len(whole.encode(t or "", add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_of_pieces_add_up(sample_dir, spark, name):
    whole = Tokenizer.from_file(os.path.join(FOLDER, name))
    for text in filter(None, TEXTS + sample(spark, sample_dir)):
        pieces = token_counts.safe_pieces(text, 40)
        assert "".join(pieces) == text
        count = lambda t: len(whole.encode(t, add_special_tokens=False).ids)
        assert sum(map(count, pieces)) == count(text)


def test_sentence_pieces(spark):
    import sentencepiece

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = with_token_counts(frame(spark, TEXTS), path).collect()
    assert [r.n_tokens for r in sorted(got)] == [len(model.encode(t or "")) for t in TEXTS]


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_encoding_matches_ranked_merges_and_decodes(spark, sample_dir, name):
    path = os.path.join(FOLDER, name)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    merges = tiktoken.Encoding("test", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = TEXTS + sample(spark, sample_dir)
    rng = np.random.default_rng(1)  # runs of letters without spaces make long words with many ways to split
    texts += ["".join(rng.choice(list("aeinrstéñ"), 300)) for _ in range(20)]
    got = sorted(decode_ids(encode_texts(frame(spark, texts), path), path).collect())
    for row, text in zip(got, texts, strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == merges.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()


def test_columns_with_the_results_names_give_way(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 3)], "doc_id long, text string, ids string, n_tokens int")
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    assert encode_texts(docs, path).columns == ["doc_id", "text", "n_tokens", "ids"]
    assert bytes(encode_texts(docs, path, decoded="text").first().text) == b"a b"
    assert with_token_counts(docs, os.path.join(FOLDER, "byte_bpe_50k.json")).first().n_tokens == 2
    assert with_token_counts(docs.limit(0), os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
