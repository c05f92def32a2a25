"""Column profiles: null counts, value frequencies and text-code readability.

Each profile is one scan. Per-column counters are computed in a single
aggregate and unpivoted afterwards, or values are stacked and counted with
map-side partial aggregation, so no column is scanned twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import lenient_double, lenient_int


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, position, n_rows, n_null, has_null) for every column, in table order."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(_quote(c)).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)
    ]
    body = ", ".join(f"'{c}', {i + 1}, `__n{i}`" for i, c in enumerate(cols))
    wide = df.agg(*aggs)
    long = wide.selectExpr("__rows", f"stack({len(cols)}, {body}) as (column_name, position, n_null)")
    return long.select(
        "column_name",
        F.col("position").cast("int"),
        F.col("__rows").cast("bigint").alias("n_rows"),
        F.col("n_null").cast("bigint"),
        (F.col("n_null") > 0).alias("has_null"),
    )


def null_columns(df: DataFrame) -> list[str]:
    """Names of the columns holding at least one missing value (one aggregate row reaches the driver)."""
    profile = null_profile(df).filter("has_null").select("column_name").collect()
    return [r.column_name for r in profile]


def drop_null_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns that hold a missing value, except those in `keep`; kept ones move to the end."""
    nulls = set(null_columns(df))
    front = [c for c in df.columns if c not in nulls]
    back = [c for c in keep if c in nulls]
    return df.select(*[_quote(c) for c in front + back])


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n_rows) per column and distinct non-null value, values as text."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(_quote(c)).cast("string").alias("value"))
                for c in columns
            ]
        )
    ).alias("cv")
    return (
        df.select(stacked)
        .select("cv.column_name", "cv.value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def text_code_report(df: DataFrame, columns: Sequence[str], unknown_code: int = 99) -> DataFrame:
    """Per text column: rows, nulls, unreadable values, fractional values and the unknown code.

    Codes repeat, so each column's values are counted first, and then read as
    numbers once for each distinct value instead of on every row.
    """
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(_quote(c)).cast("string").alias("value"))
                for c in columns
            ]
        )
    ).alias("cv")
    counts = df.select(stacked).groupBy("cv.column_name", "cv.value").agg(F.count(F.lit(1)).alias("n"))
    # columns of an empty table are reported as well
    zeros = df.sparkSession.createDataFrame([(c, None, 0) for c in columns], "column_name string, value string, n bigint")
    x, num = F.col("value"), F.col("number")
    rows = lambda where: F.sum(F.when(where, F.col("n")).otherwise(0))
    return (
        counts.unionByName(zeros)
        .withColumn("number", lenient_double(x))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            rows(x.isNull()).alias("n_null"),
            rows(x.isNotNull() & num.isNull()).alias("n_unreadable"),
            rows(num % 1 != 0).alias("n_fractional"),
            rows(lenient_int(x) == unknown_code).alias("n_code_99"),
        )
    )
