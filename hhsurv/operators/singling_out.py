"""Persons whom a few traits single out in a table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def singled_out(rows: DataFrame, key: Sequence[str], traits: Sequence[str], most: int = 3) -> DataFrame:
    """The smallest sets of at most `most` traits that single a person out, one row for each.

    A set singles a person out if one of the person's rows has values on it that no
    other person's row has together. Missing is a value like any other. Rows
    of one key belong to one person, whether or not they agree; key columns are numbers.

    Rows with equal values on all traits collapse first. The sets are then grouped
    with partial aggregation, so what is shuffled grows with the combinations of
    values that occur, not with the persons who share them.

    Returns the key columns, traits (names joined by '+', in the given order) and n_traits.
    """
    people = rows.select(*key, *traits).distinct()
    profiles = people.groupBy(*traits).agg(F.count(F.lit(1)).alias("__n"), *[F.min(k).alias(k) for k in key])
    sets = [[F.col(t) for t in chosen] for size in range(1, most + 1) for chosen in combinations(traits, size)]
    seen = profiles.groupingSets(sets, *traits).agg(
        F.grouping_id().alias("__left_out"),
        F.max("__n").alias("__n"),
        *[F.min(k).alias(k) for k in key],
        *[F.max(k).alias(f"__last_{k}") for k in key],
    )
    alone = F.col("__n") == 1
    for k in key:
        alone &= F.col(k) == F.col(f"__last_{k}")
    inside = (F.lit((1 << len(traits)) - 1) - F.col("__left_out")).cast("long")
    found = seen.where(alone).groupBy(*key).agg(F.collect_set(inside).alias("__sets"))
    within = lambda small, large: (small != large) & (small.bitwiseAND(large) == small)
    smallest = F.filter("__sets", lambda s: ~F.exists("__sets", lambda other: within(other, s)))
    names = [F.when(F.col("__set").bitwiseAND(1 << place) != 0, F.lit(t)) for place, t in enumerate(reversed(traits))]
    return found.select(*key, F.explode(smallest).alias("__set")).select(
        *key, F.concat_ws("+", *reversed(names)).alias("traits"), F.bit_count("__set").cast("int").alias("n_traits")
    )
