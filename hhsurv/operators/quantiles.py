"""Exact order statistics without gathering a column in one task.

Values of all requested columns are stacked and counted per (column,
distinct value) with a map-side partial aggregate. The counts are
range-partitioned by (column, value) and checkpointed. The row counts of each
column and partition tell which ranks a partition holds; a second pass reads it
batch by batch and returns only the values at the requested ranks. Several columns cost one
scan and two small passes in total.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root


def _stacked_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v")) for c in columns])
    ).alias("s")
    return (
        df.select(stacked)
        .select("s.name", "s.v")
        .filter(F.col("v").isNotNull() & ~F.isnan("v"))
        .groupBy("name", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def values_at_ranks(df: DataFrame, ranks: Mapping[str, Sequence[int]]) -> dict[str, dict[int, float]]:
    """Per column, the non-missing values at 0-based ranks in ascending order."""
    checkpoint_root(df.sparkSession)
    columns = list(ranks)
    part = "part"
    ranged = _stacked_counts(df, columns).repartitionByRange("name", "v").sortWithinPartitions("name", "v")
    ranged = ranged.withColumn(part, F.spark_partition_id()).checkpoint(eager=True)

    # rows of each column before each partition; partitions and columns are few
    sizes = ranged.groupBy("name", part).agg(F.sum("c").alias("n")).orderBy("name", part).collect()
    starts: dict[tuple[str, int], int] = {}
    running = dict.fromkeys(columns, 0)
    for r in sizes:
        starts[r.name, r.part] = running[r.name]
        running[r.name] += r.n
    wanted = {c: sorted({int(r) for r in rs}) for c, rs in ranks.items()}

    def pick(it):
        passed = dict(starts)
        for pdf in it:
            for (name, number), grp in pdf.groupby(["name", part]):
                ends = passed[name, number] + grp["c"].cumsum().to_numpy()
                here = [r for r in wanted[name] if passed[name, number] <= r < ends[-1]]
                if here:
                    found = grp["v"].to_numpy()[ends.searchsorted(here, side="right")]
                    yield pd.DataFrame({"name": name, "rank": here, "value": found})
                passed[name, number] = ends[-1]

    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("rank", T.LongType()),
                           T.StructField("value", T.DoubleType())])
    out: dict[str, dict[int, float]] = {c: {} for c in columns}
    for r in ranged.mapInPandas(pick, schema).collect():
        out[r.name][int(r.rank)] = r.value
    return out


def count_known(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    row = df.agg(
        *[F.count_if(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))).alias(c) for c in columns]
    ).first()
    return {c: int(row[c]) for c in columns}


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Per column the middle value, or the mean of the two middle values; None without values."""
    n = count_known(df, columns)
    ranks = {c: [(n[c] - 1) // 2, n[c] // 2] for c in columns if n[c] > 0}
    got = values_at_ranks(df, ranks) if ranks else {}
    out = {}
    for c in columns:
        if n[c] == 0:
            out[c] = None
        else:
            lo, hi = ranks[c]
            out[c] = (got[c][lo] + got[c][hi]) / 2.0
    return out


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> list[float | None]:
    """Quantiles interpolating linearly between order statistics at position (n - 1) * p."""
    n = count_known(df, [column])[column]
    if n == 0:
        return [None for _ in probs]
    positions = [(n - 1) * p for p in probs]
    ranks = set()
    for h in positions:
        ranks.add(int(math.floor(h)))
        ranks.add(min(n - 1, int(math.floor(h)) + 1))
    got = values_at_ranks(df, {column: sorted(ranks)})[column]
    out = []
    for h in positions:
        lo = int(math.floor(h))
        hi = min(n - 1, lo + 1)
        out.append(got[lo] + (h - lo) * (got[hi] - got[lo]))
    return out
