"""Joins, duplicate searches and within-group numbering.

The survey tables are skewed: one collective household can hold a large share
of all persons. Nothing here gathers a whole group into one task; groups are
counted with map-side partial aggregation and numbered after a range sort
that splits large groups across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, stored


# Parts into which a join key's rows are split.
SALTS = 64


def null_safe_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on same-named keys where a missing key matches a missing key.

    Keeps the left column order and fans out on repeated right keys. The
    condition is a conjunction of `<=>`, which Spark still plans as an equi-join.
    """
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"__r_{k}" for k in keys])


def spread_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: Sequence[str]) -> DataFrame:
    """`null_safe_left_join` with a small table of groups, for keys that hold a large share of the left rows.

    Each left row gets one of SALTS numbers from its `spread_by` columns. The
    groups are attached to the distinct (key, number) pairs first, so every key
    is joined to the rows in as many parts, whatever its size.
    """
    salt = "__salt"
    salted = left.withColumn(salt, F.pmod(F.xxhash64(*spread_by), F.lit(SALTS)).cast("int"))
    parts = salted.select(*keys, salt).distinct()
    return null_safe_left_join(salted, null_safe_left_join(parts, right, keys), [*keys, salt]).drop(salt)


def groups_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: Sequence[str], most: int = 20_000
) -> DataFrame:
    """`spread_left_join` that leaves the left rows where they are if there are at most `most` groups."""
    groups = stored(right)
    if groups.count() <= most:
        return null_safe_left_join(left, F.broadcast(groups), keys)
    return spread_left_join(left, groups, keys, spread_by)


def row_hash(columns: Sequence[str]) -> Column:
    """64-bit hash of a row; a value and a missing one that change places give another hash."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def with_place(df: DataFrame, part: str, place: str) -> DataFrame:
    """Each row's partition and its place there (from 0), fixed by a stored table that holds both."""
    at, low_bits = "__at", 33
    placed = stored(df.withColumn(at, F.monotonically_increasing_id()))
    number = F.shiftright(at, low_bits)
    return placed.withColumns({part: number.cast("int"), place: F.col(at) - F.shiftleft(number, low_bits)}).drop(at)


def positions_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    name: str,
    tiebreak: Sequence[str] | None = None,
    seed: int = 7,
) -> DataFrame:
    """Number the rows of each group 1..n in the given order.

    Equivalent to `row_number()` over `Window.partitionBy(group_cols)`, but a
    large group is not sent to one task: the rows are range-sorted on
    (group, order, random tiebreak), so a big group spans several sorted
    partitions. Each partition numbers its rows locally; a small table of
    (partition, group) counts gives every group its offset in each partition.
    Rows equal on all ordering values take consecutive positions in either
    order unless `tiebreak` columns separate them. The sorted rows are stored so that both uses see the same
    partitioning, even if executors are lost. Rows whose key is missing, wholly or in part, form groups like any other.
    """
    copy, pid, local = "__copy", "__pid", "__local"
    # Ties on the ordering values are broken by the `tiebreak` columns
    # (ascending, missing first), so distinct rows get reproducible positions;
    # the random key only separates exact copies, so many copies still split.
    ties = [F.col(c).asc_nulls_first() for c in (tiebreak or [])]
    keyed = df.withColumn(copy, F.rand(seed))
    tagged = with_place(keyed.orderBy(*[F.col(c) for c in group_cols], *order_by, *ties, F.col(copy)), pid, local)

    per_part = tagged.groupBy(pid, *group_cols).agg(
        F.min(local).alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    # A group spans at most as many rows here as there are sorted partitions.
    earlier = Window.partitionBy(*group_cols).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    numbered = groups_left_join(tagged, per_part, [pid, *group_cols], [local]).withColumn(
        name, (F.col("__before") + F.col(local) - F.col("__first") + 1).cast("int")
    )
    return numbered.select(*df.columns, name)


def repeated_keys(df: DataFrame, key_cols: Sequence[str], compare_cols: Sequence[str]) -> DataFrame:
    """Keys that occur on two or more rows, with their row count and distinct-row count.

    Distinct rows compare `compare_cols` with missing equal to missing, by a
    64-bit hash within each key, so that only keys and hashes are shuffled. Both
    counts come from aggregations that pre-aggregate on the map side, so a key
    with very many copies stays cheap.
    """
    others = [c for c in compare_cols if c not in key_cols]
    per_row = df.groupBy(*key_cols, row_hash(others).alias("__row")).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        per_row.groupBy(*key_cols)
        .agg(F.sum("__copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .filter(F.col("n_rows") > 1)
        .select(*key_cols, F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"))
    )


def group_sizes(df: DataFrame, key_cols: Sequence[str], name: str = "n") -> DataFrame:
    """Row count per key (missing keys form their own group)."""
    return df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(name))


def with_row_index(df: DataFrame, name: str) -> DataFrame:
    """Number all rows 1..n in a fixed order, without sorting.

    Each row's partition and its place there are stored with the row, so the numbers stay the same however the result is partitioned
    later. A row's number is its place plus the sizes of the earlier partitions,
    which come from a table with one row for each partition.
    """
    part, place = "__part", "__place"
    placed = with_place(df, part, place)
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(part, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    return placed.join(F.broadcast(starts), part).select(*df.columns, (F.col("__start") + F.col(place) + 1).alias(name))


def attach_small(rows: DataFrame, table: DataFrame, key: str, most: int = 20_000) -> DataFrame:
    """Left join with a table of one row per key, without shuffling the rows by that key.

    A table of at most `most` rows is broadcast. A larger one is repeated SALTS times, and
    each key's rows meet it in as many parts, so that a key with very many rows is split.
    """
    checkpoint_root(rows.sparkSession)
    table = table.checkpoint()
    if table.count() <= most:
        return rows.join(F.broadcast(table), key, "left")
    salt = "__salt"
    copies = table.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn(salt, F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    return salted.join(copies, [key, salt], "left").drop(salt)
