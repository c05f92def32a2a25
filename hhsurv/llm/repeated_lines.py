"""Removal of lines that many documents share.

Line keys are counted in shards. In each shard a minimal perfect hash over the
distinct keys leads to compact arrays of fingerprints, document counts and
keepers; buckets of documents ask those arrays about their lines, so that no
table of lines is ever joined. A bucket asks once for each distinct line, so a
line in a third of all documents costs its shard one entry for each bucket.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hhsurv.llm.repeats import NO_ID, bucket_count, doc_bucket, pack, unpack
from hhsurv.llm.spans import SPACE_BYTES, mix
from hhsurv.sources.tables import read_table

#: A shard's arrays cover as many distinct lines as this many buckets of documents hold.
SHARD_BUCKETS = 8
_SPACE = SPACE_BYTES.decode()
_NUMBERS = ("keys", "documents", "keeper")
_PACKET = "shard int, bucket int, keys binary, documents binary, keeper binary"
_PACKET_ARROW = pa.schema([("shard", pa.int32()), ("bucket", pa.int32()), *((x, pa.binary()) for x in _NUMBERS)])


class PerfectHash:
    """Gives each of n distinct 64-bit keys its own number below n, in about three bits a key.

    Each level holds a bit for every place that exactly one remaining key hashes to;
    keys that clash go on to the next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self._levels, before = [], 0
        while len(keys):
            size = (2 * len(keys) // 64 + 1) * 64
            place = self._place(keys, len(self._levels), size)
            alone = np.bincount(place, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            ones = np.cumsum(np.bitwise_count(words).astype(np.int64))
            self._levels.append((size, words, before + np.append(0, ones[:-1])))
            before += int(ones[-1])
            keys = keys[~alone[place]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; another key gets any number, or -1."""
        number, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (size, words, before) in enumerate(self._levels):
            place = self._place(keys[open_], level, size)
            word, bit = words[place >> 6], (place & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            number[open_[here]] = (before[place >> 6] + lower)[here]
            open_ = open_[~here]
        return number


def line_keys(text: str | None, shortest: int) -> np.ndarray:
    """Hash of each line without outer white space and A-Z in lower case; 0 for one that is too short."""
    lines = [line.strip(_SPACE) for line in (text or "").split("\n")]
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(x.encode().lower()) or 1 if len(x) >= shortest else 0 for x in lines], np.uint64)


def _columns(group: pa.Table, id_column: str, text_column: str) -> tuple[pa.Array, np.ndarray, list[str | None]]:
    rows = group["row"].combine_chunks()
    ids = pc.struct_field(rows, id_column).cast(pa.int64()).fill_null(NO_ID).to_numpy()
    return rows, ids, pc.struct_field(rows, text_column).to_pylist()


def _ask(shards: int, shortest: int, id_column: str, text_column: str):
    """For one bucket of documents: each distinct line key with how many documents hold it and the largest id."""

    def ask(group: pa.Table) -> pa.Table:
        _, ids, texts = _columns(group, id_column, text_column)
        sets = [np.unique(line_keys(t, shortest)) for t in texts]
        held, owner = np.concatenate(sets), np.repeat(ids, [len(s) for s in sets])
        held, owner = held[held > 0], owner[held > 0]
        order = np.lexsort((owner, held))
        held, owner = held[order], owner[order]
        last = np.flatnonzero(np.append(held[1:] != held[:-1], True)[: len(held)])
        keys, keeper, documents = held[last], owner[last], np.diff(np.append(-1, last))
        shard = ((keys >> np.uint64(20)) % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        held_shards, starts = np.unique(shard[order], return_index=True)
        numbers = (x[order] for x in (keys, documents.astype(np.uint64), keeper.view(np.uint64)))
        parts = (map(pack, np.split(x, starts[1:])) for x in numbers)
        bucket = group["bucket"][0].as_py()
        # without keys there is one empty part, and no shard for it
        packets = [{"shard": s, "bucket": bucket} | dict(zip(_NUMBERS, part, strict=True)) for s, *part in zip(held_shards.tolist(), *parts, strict=False)]
        return pa.Table.from_pylist(packets, schema=_PACKET_ARROW)

    return ask


def _answer(fewest: int):
    """For one shard: fill the arrays, then tell each bucket which of its lines are common and who keeps them."""

    def answer(packets: pa.Table) -> pa.Table:
        columns = {x: [unpack(b.as_buffer()) for b in packets[x]] for x in _NUMBERS}
        distinct = np.unique(np.concatenate(columns["keys"]))
        number_of = PerfectHash(distinct)
        fingerprints = np.zeros(len(distinct), np.uint16)
        fingerprints[number_of(distinct)] = distinct.astype(np.uint16)
        counts, keepers = np.zeros(len(distinct), np.int64), np.full(len(distinct), NO_ID)
        for keys, documents, keeper in zip(*columns.values(), strict=True):
            at = number_of(keys)
            counts[at] += documents.view(np.int64)
            keepers[at] = np.maximum(keepers[at], keeper.view(np.int64))
        replies = []
        for bucket, keys in zip(packets["bucket"].to_pylist(), columns["keys"], strict=True):
            at = number_of(keys)
            common = (fingerprints[at] == keys.astype(np.uint16)) & (counts[at] >= fewest)
            numbers = (keys[common], counts[at[common]].astype(np.uint64), keepers[at[common]].view(np.uint64))
            replies.append({"shard": None, "bucket": bucket} | dict(zip(_NUMBERS, map(pack, numbers), strict=True)))
        return pa.Table.from_pylist(replies, schema=_PACKET_ARROW)

    return answer


def _drop(shortest: int, id_column: str, text_column: str):
    def drop(group: pa.Table, replies: pa.Table) -> pa.Table:
        rows, ids, texts = _columns(group, id_column, text_column)
        common, keeper = (np.concatenate([np.zeros(0, np.uint64), *(unpack(b.as_buffer()) for b in replies[x])]) for x in ("keys", "keeper"))
        order = np.argsort(common)
        common, keeper = np.append(common[order], np.uint64(0)), np.append(keeper[order].view(np.int64), 0)
        kept, lines, dropped = [], [], []
        for doc, text in zip(ids, texts, strict=True):
            keys = line_keys(text, shortest)
            at = np.searchsorted(common[:-1], keys)
            gone = (keys > 0) & (common[at] == keys) & (keeper[at] != doc)
            lines.append(len(keys))
            dropped.append(int(gone.sum()))
            if dropped[-1]:
                text = "\n".join(x for x, g in zip(text.split("\n"), gone, strict=True) if not g)
            kept.append(text or "")
        return pa.table({"row": rows, "kept": pa.array(kept, pa.string()), "n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})

    return drop


def drop_common_lines(
    docs: DataFrame, fewest: int = 3, shortest: int = 20, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop lines found in at least `fewest` documents, except in the document of largest id that holds them.

    Lines are compared without white space at their ends and with A-Z in lower
    case; shorter ones than `shortest` characters always stay. A null or empty text is one
    empty line. Each row counts as a document; of rows that share the largest id,
    all keep the line. Rows without an id come before all others.

    Returns the columns of docs with kept (the lines that stay), n_lines (before)
    and n_dropped. Columns of docs with these names are replaced.
    """
    buckets = bucket_count(docs, text_column)
    held = docs.select(doc_bucket(F.col(id_column).cast("long"), buckets).alias("bucket"), F.struct("*").alias("row"))
    replies = (
        held.groupBy("bucket")
        .applyInArrow(_ask(ceil(buckets / SHARD_BUCKETS), shortest, id_column, text_column), _PACKET)
        .groupBy("shard")
        .applyInArrow(_answer(fewest), _PACKET)
    )
    results = ["kept", "n_lines", "n_dropped"]
    schema = StructType([held.schema["row"], *StructType.fromDDL("kept string, n_lines long, n_dropped long")])
    done = held.groupBy("bucket").cogroup(replies.groupBy("bucket")).applyInArrow(_drop(shortest, id_column, text_column), schema)
    return done.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in results), *results)


def common_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lines, how many it loses as common lines, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
