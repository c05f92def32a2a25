"""Removal of byte strings that a corpus holds already."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hhsurv.llm.repeats import Windows, without_repeats
from hhsurv.llm.spans import SpanHash, Texts, texts
from hhsurv.sources.tables import read_table


def least_grams(data: SpanHash, bounds: np.ndarray, width: int):
    """Anchor every window at its gram of least hash (the leftmost of equals).

    The choice depends on the window's own bytes alone, so equal windows have
    equal anchors. Neighbouring windows mostly share theirs.
    """
    size = max(1, width * 4 // 9)
    grams = data.windows(size)
    windows = len(grams) - (width - size)
    if windows <= 0:
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    place = np.uint64(max(1, int(len(grams)).bit_length()))
    least = (grams >> place << place) | np.arange(len(grams), dtype=np.uint64)
    reach, span = 1, width - size + 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if span > reach:
        least = np.minimum(least[: reach - span], least[span - reach :])
    start = np.flatnonzero(np.repeat(bounds[1:], np.diff(bounds))[:windows] >= np.arange(windows) + width)
    at = (least[start] & ((np.uint64(1) << place) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (at[1:] != at[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[: len(first)] - 1
    return at[first], grams[at[first]], start[first], start[last]


def _bytes(run: Texts) -> tuple[SpanHash, np.ndarray]:
    return SpanHash.of_bytes(run.data), run.bounds


def _cut(column: pa.Array, covered) -> dict[str, pa.Array]:
    kept, removed, spans = [], [], []
    for run in texts(column):
        gone = covered(run, run.bounds)
        opens = gone.copy()
        opens[1:] &= ~gone[:-1] | np.isin(np.arange(1, len(gone)), run.bounds)
        sums, starts = (np.append(0, np.cumsum(x))[run.bounds] for x in (gone, opens))
        removed.append(np.diff(sums))
        spans.append(np.diff(starts))
        data = run.data[~gone].tobytes()
        cuts = run.bounds - sums
        kept += [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    join = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))
    return {"kept": pa.array(kept, pa.binary()), "n_removed": join(removed), "n_spans": join(spans)}


def remove_copied_bytes(docs: DataFrame, width: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every byte that lies in a string of `width` bytes which also starts earlier.

    Earlier means in a document of smaller id, or before it in the same one;
    overlapping occurrences count, and strings are judged on the input. Texts are
    UTF-8 and a cut may part a character, so the remainder is binary.

    Returns the columns of docs with kept (binary), n_removed and n_spans
    (maximal removed runs). A null text counts as empty; a text shorter than
    `width` stays whole. Rows without an id count as one document before all
    others. Rows of one id count as one document: none is a copy of the other,
    and what is cut from one is cut from all.
    """
    windows = Windows(width, _bytes, least_grams, keep_first=True)
    return without_repeats(docs, windows, _cut, "kept binary, n_removed long, n_spans long", id_column, text_column)


def copied_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, what 100-byte copy removal takes from it, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_copied_bytes(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
