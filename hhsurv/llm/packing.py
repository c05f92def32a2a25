"""Packing of tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hhsurv.llm.vocabularies import vocabulary
from hhsurv.session import checkpoint_root
from hhsurv.sources.tables import read_table

#: Pieces packed together by one task. Each group leaves a few sequences with gaps.
GROUP_PIECES = 10_000


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode texts, end each with end_id, and cut those longer than capacity into full pieces, the first one shorter if need be.

    tokenizer is the path of a byte-level BPE `.json` file that every executor can
    read; no special tokens are put around a text. A null text counts as empty.
    Returns the id column (long), piece (from 0), start (the document's ids before
    it), length and ids (little-endian unsigned 32-bit numbers). Rows of one id
    give pieces of the same numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary(tokenizer).encode
        for whole in batches:
            for low in range(0, len(whole), 500):
                batch, rows = whole.slice(low, 500), []
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    ids = np.array([*encode(text or ""), end_id], "<u4")
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    rows += [(doc, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
                columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    names = [id_column, "piece", "start", "length", "ids"]
    schema = f"`{id_column}` long, piece int, start long, length long, ids binary"
    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(cut, schema)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, placed in turn where the squares of open bins per gap sum to least.

    That keeps gaps of all sizes at hand instead of many alike. Of equal choices
    the smallest gap wins.
    """
    open_ = np.zeros(capacity + 1, np.int64)  # bins by gap
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    places, offsets, made = np.zeros((2, len(lengths)), np.int64).tolist() + [0]
    for i, length in enumerate(lengths.tolist()):
        rest = open_[: capacity + 1 - length]
        change = 2 * (rest - open_[length:]) + 2  # of the sum, for each gap that the item may go into
        change[0] = 1 - 2 * open_[length]
        change[open_[length:] == 0] = 2 * len(lengths) + 2  # no such bin
        change[-1] = 2 * rest[-1] + 1 if length < capacity else 0  # a new one
        gap = int(change.argmin()) + length
        if gap == capacity:
            place, made = made, made + 1
        else:
            place = bins[gap].pop()
            open_[gap] -= 1
        places[i], offsets[i] = place, capacity - gap
        if gap > length:
            bins[gap - length].append(place)
            open_[gap - length] += 1
    return np.array(places, np.int64), np.array(offsets, np.int64)


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces of given length (1 to capacity), filling as few sequences as it can.

    Pieces are dealt at random into groups of about GROUP_PIECES, each packed by
    one task, the longest first. Sequence numbers are unique but not consecutive. All other columns
    stay; columns named sequence_id and offset are replaced.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    groups = max(1, ceil(pieces.count() / GROUP_PIECES))

    def place(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        order = np.argsort(-lengths, kind="stable")
        number, offset = np.zeros((2, len(lengths)), np.int64)
        number[order], offset[order] = sum_of_squares(lengths[order], capacity)
        number = number * groups + group["pack_group"][0].as_py()
        return group.drop_columns("pack_group").append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    schema = StructType([*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")])
    return dealt.groupBy("pack_group").applyInArrow(place, schema)


def packed_sequences_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in sequences of 2,048 tokens, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = tokenized_pieces(read_table(spark, data_dir, "documents"), tokenizer)
    return pack_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
