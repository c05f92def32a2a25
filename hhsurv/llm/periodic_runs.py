"""Runs of words that repeat with a fixed period within a document, and texts without the repeats."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hhsurv.llm.spans import SpanHash, mix, texts

#: A run has this many words at least, and repeats its period so many times.
LEAST_WORDS, LEAST_REPEATS = 24, 3


def find_runs(words: np.ndarray, bounds: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Start, length and period of every run, in order of start, then period.

    words holds one code for each word, all documents end to end; document i is
    words[bounds[i]:bounds[i + 1]], and no run crosses into the next one.

    Factors of 1, 2, 4, ... words get names, equal factors of one document the same
    name. A name of a double length is a pair of names, so each length takes one
    sort, which also puts the successor, the next occurrence, beside each factor.
    A run of period p holds successors at distance p for all its factors of
    length p or more. These start at consecutive places, from the run's first word on until a
    factor and a period before its end. So each stretch of equal distances gives a
    run with both ends. Distances over half the factor's length, up to the whole,
    are read at each length, which finds each period once. Only factors
    that occur again are doubled; in prose hardly any are left after a few steps.
    least_repeats must be 3 or more, so that a run has room for such factors.
    """
    n = len(words)
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    room = bounds[1:][document] - np.arange(n)  # words from here to the document's end
    places, keys, size = np.arange(n), words ^ mix(document.astype(np.uint64) + np.uint64(1)), 1
    found = [np.zeros((3, 0), np.int64)]
    while len(places):
        order = np.argsort(keys, kind="stable")
        places, keys = places[order], keys[order]
        again = keys[1:] == keys[:-1]
        distance = np.diff(places)
        near = np.flatnonzero(again & (2 * distance > size) & (distance <= size))
        near = near[np.argsort(places[near])]
        start, period = places[near], distance[near]
        first = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        last = np.append(first[1:], len(near))[: len(first)] - 1
        found.append(np.stack([start[first], start[last] + period[first] + size - start[first], period[first]]))

        names = np.full(n, -1)
        repeated = np.append(again, False) | np.append(False, again)
        names[places[repeated]] = np.cumsum(np.append(0, ~again))[repeated]
        places = np.flatnonzero((names >= 0) & (room >= 2 * size))
        places = places[names[places + size] >= 0]
        keys = names[places] * n + names[places + size]
        size *= 2
    runs = np.concatenate(found, axis=1)
    runs = runs[:, runs[1] >= np.maximum(least_words, least_repeats * runs[2])]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def collapse_runs(
    docs: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS, text_column: str = "text"
) -> DataFrame:
    """Find each text's periodic runs and drop their repeats.

    Words are runs of characters other than space and U+0009 to U+000D. A run is a
    longest stretch in which words one period apart are equal, the period being
    the smallest such, of at least least_words words and least_repeats periods (3 or more).

    Returns the columns of docs with runs (array of start, length, period, in that
    order; words count from 0) and collapsed: the words that no run holds after its
    first period, joined by one space. A null or empty text has no words, no runs
    and an empty collapsed text. Rows are judged one by one, so ids may be missing or
    repeated. Columns of docs with the results' names are replaced.
    """
    results = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    fields = ("start", "length", "period")

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(1)):
                starts, ends, bounds = part.words()
                runs = find_runs(SpanHash.of_bytes(part.data).spans(starts, ends), bounds, least_words, least_repeats)
                edges = np.zeros(len(starts) + 1, np.int64)
                np.add.at(edges, runs[0] + runs[2], 1)
                np.add.at(edges, runs[0] + runs[1], -1)
                stays = np.cumsum(edges[:-1]) == 0
                data, out = part.data.tobytes(), []
                for row in range(len(part)):
                    words = data[part.bounds[row] : part.bounds[row + 1]].split()
                    out.append(b" ".join(compress(words, stays[bounds[row] : bounds[row + 1]])))
                of_row = np.searchsorted(runs[0], bounds)
                places = np.stack([runs[0] - np.repeat(bounds[:-1], np.diff(of_row)), runs[1], runs[2]])
                lists = pa.ListArray.from_arrays(pa.array(of_row, pa.int32()), pa.StructArray.from_arrays(list(map(pa.array, places)), fields))
                same = batch.column(0).slice(part.first_row, len(part)).flatten()
                yield pa.record_batch([*same, lists, pa.array(out, pa.binary()).cast(pa.string())], [*kept, "runs", "collapsed"])

    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in kept)).alias("row"), docs[f"`{text_column}`"].alias("text"))
    return rows.mapInArrow(collapsed, StructType([*rows.schema["row"].dataType, *StructType.fromDDL(results)]))


def run_summary(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repeated run, and digests of all runs and of the collapsed text.

    The most repeated run has the greatest ratio of length to period; of equal
    ones the first, then the one of smaller period. Without a run, its columns are null.
    """
    runs = F.col("runs")
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
