"""Removal of word passages that occur more than once in a corpus."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hhsurv.llm.repeats import Windows, without_repeats
from hhsurv.llm.spans import SpanHash, Texts, texts
from hhsurv.sources.tables import read_table

#: Perfect difference sets: every remainder of the period is a difference of two members.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 6, 8, 18)}


def cover_positions(words: SpanHash, bounds: np.ndarray, width: int):
    """Anchor at the positions of a difference cover, counted from each document's start.

    Wherever two equal windows begin, some common shift within the period takes
    both to covered positions, and the gram found there lies inside both windows.
    """
    period = max((p for p in COVERS if p <= width * 2 // 3), default=1)
    size = width - period + 1
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
    chosen = np.isin(np.arange(period), COVERS.get(period, (0,)))[place % period]
    ends = np.repeat(bounds[1:], np.diff(bounds))
    at = np.flatnonzero(chosen & (np.arange(bounds[-1]) + size <= ends))
    low = np.maximum(at - place[at], at - (period - 1))
    high = np.minimum(at, ends[at] - width)
    fits = low <= high
    at, low, high = at[fits], low[fits], high[fits]
    return at, words.spans(at, at + size), low, high


def _words(run: Texts) -> tuple[SpanHash, np.ndarray]:
    starts, ends, bounds = run.words()
    return SpanHash(SpanHash.of_bytes(run.data).spans(starts, ends)), bounds


def _cut(column: pa.Array, covered) -> dict[str, pa.Array]:
    kept, number, removed = [], [], []
    for run in texts(column):
        bounds = run.words()[2]
        gone = covered(run, bounds)
        lost = np.diff(np.append(0, np.cumsum(gone))[bounds])
        number.append(np.diff(bounds))
        removed.append(lost)
        data = run.data.tobytes()
        for row in range(len(run)):
            words = data[run.bounds[row] : run.bounds[row + 1]].split()
            if lost[row]:
                words = compress(words, ~gone[bounds[row] : bounds[row + 1]])
            kept.append(b" ".join(words))
    join = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))
    return {"kept": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": join(number), "n_removed": join(removed)}


def remove_copied_passages(docs: DataFrame, width: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop every word that lies in a passage of `width` words which also starts anywhere else.

    Words are runs of characters other than space, tab, line breaks and the other
    controls from U+0009 to U+000D, compared as they are. All occurrences go, and
    passages are judged on the input.

    Returns the columns of docs with kept (the other words, joined by one space),
    n_words and n_removed. A null text has no words; a text of fewer than `width`
    words stays whole. Rows without an id count as one document, as do rows of one
    id: what is dropped from one is dropped from all, and none repeats the other.
    """
    windows = Windows(width, _words, cover_positions, keep_first=False)
    return without_repeats(docs, windows, _cut, "kept string, n_words long, n_removed long", id_column, text_column)


def copied_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, how many lie in repeated 35-word passages, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_copied_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
