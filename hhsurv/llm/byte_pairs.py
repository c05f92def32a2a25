"""Byte-level BPE encoding and decoding in linear time.

A word's encoding by ranked merges is the one token sequence in which every two
neighbours would stay apart if merged on their own. So instead of merging, the
encoder takes the longest token at each place and steps back to a shorter one
where two neighbours don't agree. Agreement of a pair is worked out once and
remembered, as are the encodings of words seen before.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hhsurv.sources.tables import read_table

#: Split pattern that belongs to the rank files.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words and pairs remembered by one process before it starts anew.
MEMORY = 400_000


class BytePairs:
    """Encoder for ranks: token bytes to ids, a smaller id merging first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = WORD_PATTERN):
        self._words = regex.compile(pattern)
        self._ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._matcher = ahocorasick.Automaton()
        for token in self._ids:
            self._matcher.add_word(token, len(token))
        self._matcher.make_automaton()
        self._parts: dict[str, tuple[str, str] | None] = {}
        self._agree: dict[tuple[str, str], bool] = {}
        self._known: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _halves(self, token: str) -> tuple[str, str] | None:
        """The two parts whose merge makes a token; none for a byte, or if merging never gets there."""
        if token not in self._parts:
            parts, never = list(token), len(self._ids) + 256
            while len(parts) > 2:
                pairs = zip(parts[:-1], parts[1:], strict=True)
                rank, i = min((self._ids.get(a + b, never), i) for i, (a, b) in enumerate(pairs))
                if rank == never:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._parts[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self._parts[token]

    def _agrees(self, left: str, right: str) -> bool:
        pair = (left, right)
        if pair not in self._agree:
            if len(self._agree) >= MEMORY:
                self._agree.clear()
            self._agree[pair] = self._stay_apart(left, right)
        return self._agree[pair]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the bytes of both tokens would give just these two.

        Merges happen in order of rank. Going back in time, the later of the two
        parts at the border is undone first. Each pair of parts that meets there
        must not have merged before one of them was used up on its own side, where
        of equal ranks the one further left comes first.
        """
        if any(len(t) > 1 and not self._halves(t) for t in (left, right)):
            return False
        ids, never = self._ids, len(self._ids) + 256
        left_used = right_used = never
        while True:
            across = ids.get(left + right, never)
            if across < left_used and across <= right_used:
                return False
            if len(left) > 1 and (len(right) == 1 or ids[left] > ids[right]):
                left_used, left = ids[left], self._halves(left)[1]
            elif len(right) > 1:
                right_used, right = ids[right], self._halves(right)[0]
            else:
                return True

    def _tokens_of(self, word: str) -> list[str]:
        """Tokens of one word, given as Latin-1 characters that stand for its bytes."""
        if word in self._ids:
            return [word]
        longest = [word[end - length + 1 : end + 1] for end, length in self._matcher.iter_long(word)]
        if all(map(self._agrees, longest, longest[1:])):
            return longest
        ids, tokens = self._ids, []
        dead = set()  # places from which no way leads on
        at, end = 0, len(longest[0])
        while True:
            while end > at and (word[at:end] not in ids or end in dead or tokens and not self._agrees(tokens[-1], word[at:end])):
                end -= 1
            if end == at:  # step back, and try a shorter token there
                dead.add(at)
                at -= len(tokens.pop())
                end -= 1
                continue
            tokens.append(word[at:end])
            if end == len(word):
                return tokens
            at, end = end, end + self._matcher.longest_prefix(word[end:])

    def encode(self, text: str) -> bytes:
        """Ids of a text, each as a little-endian unsigned 32-bit number."""
        known = self._known.get
        return b"".join([known(word) or self._encoded(word) for word in self._words.findall(text)])

    def _encoded(self, word: str) -> bytes:
        if len(self._known) >= MEMORY:
            self._known.clear()
        tokens = self._tokens_of(word.encode().decode("latin-1"))
        ids = pack(f"<{len(tokens)}I", *map(self._ids.__getitem__, tokens))
        if len(word) <= 64:
            self._known[word] = ids
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(path: str) -> BytePairs:
    """One encoder for each file and Python process."""
    return BytePairs.from_file(path)


def encode_texts(docs: DataFrame, ranks: str, text_column: str = "text", result: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add each text's token ids, packed as little-endian unsigned 32-bit numbers (binary).

    ranks is the path of a `.tiktoken` file that every executor can read. No
    string is special. A null text counts as empty and gives no ids. With the name
    `decoded`, the bytes that the ids stand for are added too, by the same Python
    worker. A column of docs that has a result's name is replaced.
    """

    @F.pandas_udf("ids binary, decoded binary")
    def encode(texts: pd.Series) -> pd.DataFrame:
        encoder = _encoder(ranks)
        ids = texts.map(encoder.encode)
        return pd.DataFrame({"ids": ids, "decoded": ids.map(encoder.decode) if decoded else None})

    both = encode(F.coalesce(text_column, F.lit("")))
    names = [result, *([decoded] if decoded else [])]
    kept = [docs[f"`{c}`"] for c in docs.columns if c not in names]
    coded = docs.select(F.struct(*kept).alias("row"), both.alias("coded")) if kept else docs.select(both.alias("coded"))
    results = [F.col("coded")[part].alias(name) for part, name in zip(("ids", "decoded"), names, strict=False)]
    return coded.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in names), *results)


def decode_ids(docs: DataFrame, ranks: str, ids_column: str = "ids", result: str = "decoded") -> DataFrame:
    """Add the bytes that packed ids stand for (binary); null ids count as none."""

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(_encoder(ranks).decode)

    return docs.withColumn(result, decode(F.coalesce(ids_column, F.lit(b""))))


def byte_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, ranks, decoded="decoded").select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
