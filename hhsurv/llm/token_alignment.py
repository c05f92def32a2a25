"""Where the tokens of two vocabularies end together, and which pairs of them do so most often in a corpus."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hhsurv.llm.vocabularies import vocabulary
from hhsurv.session import checkpoint_root
from hhsurv.sources.tables import read_table

#: Bytes of text whose records make one run, runs merged by one task, and parts that the ids of the second vocabulary fall into.
RUN_BYTES, MERGED_RUNS, PARTS = 2 << 20, 250, 64
_A_BITS = 32


def _packed(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers as one zstd frame each, with their sizes in front."""
    frames = [zstandard.compress(np.ascontiguousarray(a, "<i8" if a.itemsize > 4 else "<i4").tobytes(), 1) for a in arrays]
    head = np.array([(len(f), 8 if a.itemsize > 4 else 4) for f, a in zip(frames, arrays, strict=True)], "<i8")
    return head.tobytes() + b"".join(frames)


def _unpacked(data: bytes, number: int) -> list[np.ndarray]:
    at, arrays = 16 * number, []
    for size, width in np.frombuffer(data, "<i8", 2 * number).reshape(-1, 2).tolist():
        arrays.append(np.frombuffer(zstandard.decompress(data[at : at + size]), f"<i{width}"))
        at += size
    return arrays


class _Aligner:
    """Encodes texts with both vocabularies and cuts them where tokens of both end."""

    def __init__(self, path_a: str, path_b: str):
        self._a, self._b = vocabulary(path_a), vocabulary(path_b)
        self._sizes = [np.array([len(t) for t in v.tokens]) for v in (self._a, self._b)]
        # how a token is written in a document's groups: followed by a comma, or by the mark that ends its side of the group
        self._shift = 2 * len(self._a.tokens)
        self._written = [f"{i}{end}" for v, mark in ((self._a, "|"), (self._b, ";")) for i in range(len(v.tokens)) for end in (",", mark)]

    def _ids(self, text: str | None) -> list[np.ndarray]:
        if text:
            whole = " " + text
            a, b = self._a.encode(whole, special=False), self._b.encode(text)
            data = whole.encode()
            if b"".join(map(self._a.tokens.__getitem__, a)) == data == b"".join(map(self._b.tokens.__getitem__, b)):
                return [np.array(x, np.int32) for x in (a, b)]
        return [np.zeros(0, np.int32)] * 2

    def run(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str], bytes]:
        """Tokens of either side and links of each text, its groups as text, and the records of all links.

        A record says how often a document holds a pair of linked tokens. Records are
        in order of the second side's id, then the first's, then the document.
        """
        coded = [self._ids(t) for t in texts]
        counts = np.array([[len(a), len(b)] for a, b in coded], np.int64).reshape(-1, 2).T
        ids = [np.concatenate([pair[side] for pair in coded]).astype(np.int64) for side in (0, 1)]
        ends = [np.cumsum(size[i]) for size, i in zip(self._sizes, ids, strict=True)]
        cut = [np.zeros(1 + (ends[0][-1] if len(ends[0]) else 0), bool) for _ in ends]
        for marks, end in zip(cut, ends, strict=True):
            marks[end] = True
        last_a, last_b = cut[1][ends[0]], cut[0][ends[1]]  # whether a token ends its group

        # each group's tokens of the first side, then those of the second
        before_b = np.append(0, np.flatnonzero(last_b) + 1)[np.cumsum(last_a) - last_a]
        up_to_a = (np.flatnonzero(last_a) + 1)[np.cumsum(last_b) - last_b]
        order = np.zeros(counts.sum(), np.int64)
        order[np.arange(len(ids[0])) + before_b] = 2 * ids[0] + last_a
        order[np.arange(len(ids[1])) + up_to_a] = self._shift + 2 * ids[1] + last_b
        bounds = np.append(0, np.cumsum(counts.sum(axis=0)))
        groups = ["".join(map(self._written.__getitem__, order[a:b].tolist()))[:-1] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

        document = np.repeat(np.arange(len(texts)), counts[0])[last_a]
        pair = (ids[1][last_b] << _A_BITS) | ids[0][last_a]
        by_pair = np.argsort(pair, kind="stable")
        pair, document = pair[by_pair], document[by_pair]
        starts = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(document, prepend=-1) != 0))
        times = np.diff(np.append(starts, len(pair)))
        pair, records = pair[starts], document[starts]
        first = np.flatnonzero(np.diff(pair, prepend=-1) != 0)
        links = np.bincount(document, minlength=len(texts))
        spread = np.diff(np.append(first, len(pair)))
        return *counts, links, groups, _packed(pair[first], spread.astype("i4"), records.astype("i4"), times.astype("i4"))


def _runs(docs: DataFrame, path_a: str, path_b: str, id_column: str, text_column: str) -> DataFrame:
    """One row for each run of documents: their ids, counts and groups, and the run's records."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(path_a, path_b)
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            sizes = np.cumsum([len(t or "") for t in texts])
            cuts = np.flatnonzero(np.diff(sizes // RUN_BYTES, prepend=0)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if low < high:
                    n_a, n_b, links, groups, records = aligner.run(texts[low:high])
                    text = zstandard.compress("\n".join(groups).encode(), 1)
                    lists = [ids[low:high], n_a.tolist(), n_b.tolist(), links.tolist()]
                    yield pa.record_batch([*(pa.array([x], pa.list_(pa.int64())) for x in lists), pa.array([text]), pa.array([records])], names)

    names = ["ids", "n_a", "n_b", "n_links", "groups", "records"]
    schema = "ids array<long>, n_a array<long>, n_b array<long>, n_links array<long>, groups binary, records binary"
    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(encode, schema)


def _pair_counts(runs: DataFrame) -> DataFrame:
    """How often each pair is linked in all runs, and whether that is the most of all pairs with its second token.

    Each run gives its pairs' sums in order, dealt to parts by the second token's
    id. Merging keeps the order, so a token's pairs come one after another, and its
    highest count is known at their end. A task merges MERGED_RUNS runs at most;
    where there are more, their results are merged again.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                pair, spread, _, times = _unpacked(data, 4)
                total = np.add.reduceat(times.astype("i8"), np.cumsum(spread) - spread) if len(pair) else pair
                part = (pair >> _A_BITS) % PARTS
                held = np.unique(part)
                rows = [pa.array(held, pa.int64()), pa.array([lot] * len(held), pa.int64()), pa.array([_packed(pair[part == p], total[part == p]) for p in held], pa.binary())]
                yield pa.record_batch(rows, ["part", "lot", "run"])

    def merge(group: pa.Table) -> pa.Table:
        runs = [zip(*(x.tolist() for x in _unpacked(data, 2)), strict=True) for data in group["run"].to_pylist()]
        merged = [(pair, sum(n for _, n in same)) for pair, same in groupby(heapq.merge(*runs), itemgetter(0))]
        pair, total = np.array(merged, np.int64).reshape(-1, 2).T
        return pa.table({"part": group["part"][:1], "lot": group["lot"][:1], "run": pa.array([_packed(pair, total)], pa.binary())})

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                pair, total = _unpacked(data, 2)
                first = np.flatnonzero(np.diff(pair >> _A_BITS, prepend=-1) != 0)
                highest = np.repeat(np.maximum.reduceat(total, first), np.diff(np.append(first, len(pair))))
                yield pa.record_batch([pa.array(pair), pa.array(total), pa.array(total == highest)], ["pair", "number", "is_best"])

    lots = runs.count()
    schema = "part long, lot long, run binary"
    merged = runs.select(F.monotonically_increasing_id().alias("lot"), "records").mapInArrow(sums, schema)
    while lots > 1:
        lots = ceil(lots / MERGED_RUNS)
        merged = merged.withColumn("lot", F.pmod(F.xxhash64("lot"), F.lit(lots))).groupBy("part", "lot").applyInArrow(merge, schema)
    return merged.select("run").mapInArrow(best, "pair long, number long, is_best boolean")


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Link tokens of two vocabularies that end at the same byte of a text, and weigh the links by the whole corpus.

    path_a names a byte-level `.json` file and path_b a sentencepiece `.model`
    file; every executor must be able to read both. The second puts a space before a text, so the
    first gets one too. Strings of special tokens are plain text. Places where
    tokens of both end cut a text into groups, each of which links its last two tokens.

    Returns one row for each row of docs: the id column (long), n_a and n_b
    (tokens), n_links, groups (the ids of each group, as `a1,a2|b1;a3|b2,b3`),
    n_best (links whose pair is the most frequent in the corpus among those of its second token,
    ties included) and count_sum (the pair's count in the corpus, summed over links). A text has no
    tokens if it is null or empty, or if a vocabulary doesn't give back its bytes:
    then all counts are 0 and groups is empty. Rows of one id are counted each.

    Texts are encoded once. What is counted of them goes to disk in sorted, compressed
    runs, which are read back when all counts are known. The table of counts goes to
    every task: of two tokens that end together one is the other's ending, so it has
    no more rows than the tokens of both vocabularies have endings, whatever the corpus.
    """
    checkpoint_root(docs.sparkSession)
    runs = _runs(docs, path_a, path_b, id_column, text_column).checkpoint()
    counts = _pair_counts(runs).orderBy("pair").toArrow()
    pairs, numbers, is_best = (counts[c].to_numpy() for c in ("pair", "number", "is_best"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                pair, spread, document, times = _unpacked(run["records"], 4)
                at = np.repeat(np.searchsorted(pairs, pair), spread)
                best, total = np.zeros((2, len(run["ids"])), np.int64)
                np.add.at(best, document, times * is_best[at])
                np.add.at(total, document, times * numbers[at])
                groups = zstandard.decompress(run["groups"]).decode().split("\n")
                columns = [run["ids"], run["n_a"], run["n_b"], run["n_links"], groups, best, total]
                kinds = [pa.int64()] * 4 + [pa.string()] + [pa.int64()] * 2
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    names = [id_column, "n_a", "n_b", "n_links", "groups", "n_best", "count_sum"]
    schema = f"`{id_column}` long, n_a long, n_b long, n_links long, groups string, n_best long, count_sum long"
    return runs.mapInArrow(weigh, schema)


def token_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two public vocabularies cut every document alike: counts, and a digest of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents")
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", digest.alias("groups_sha256")
    )
