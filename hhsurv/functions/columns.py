"""Scalar column expressions for survey codes.

All of these compile to native Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional '.' part (or a bare '.5').
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Whitespace at either end of a text value.
_EDGE_SPACE = r"^\s+|\s+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with surrounding white space (spaces, tabs, line ends) removed."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def is_lenient_number(c: str | Column) -> Column:
    """True when the text reads as a decimal number once surrounding space is ignored."""
    return trimmed(c).rlike(DECIMAL_PATTERN)


def lenient_double(c: str | Column) -> Column:
    """The text read as a decimal number; null when it is not one."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def lenient_int(c: str | Column) -> Column:
    """The text read as a number and truncated toward zero; null when unreadable or out of range."""
    return lenient_double(c).try_cast("int")


def flag(predicate: Column) -> Column:
    """A three-valued predicate as 1, 0 or null."""
    return predicate.cast("int")


def in_int_range(c: str | Column, low: int, high: int) -> Column:
    """Membership of an integer column in low..high; a missing value is not a member."""
    x = col_(c)
    return F.coalesce((x >= F.lit(low)) & (x <= F.lit(high)), F.lit(False))


def in_set(c: str | Column, values: Iterable) -> Column:
    """Membership in a literal set; a missing value is not a member."""
    return F.coalesce(col_(c).isin(list(values)), F.lit(False))


def sentinel_to_null(c: str | Column, sentinel) -> Column:
    """Turn a sentinel code (such as 99 for unknown) into a missing value."""
    return F.nullif(col_(c), F.lit(sentinel))


def key_string(*parts: str | Column) -> Column:
    """Join key parts with '_' in plain decimal, writing a missing part as 'NA'."""
    return F.concat_ws("_", *[F.coalesce(col_(p).cast("string"), F.lit("NA")) for p in parts])


def labelled(c: str | Column, labels: Mapping[str, str]) -> Column:
    """Map codes to labels; codes without a label become missing."""
    pairs = []
    for code, label in labels.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), col_(c).cast("string"))


def top_coded(c: str | Column, cap: int) -> Column:
    """Integer as decimal text below the cap, and 'cap+' at or above it; missing stays missing."""
    x = col_(c)
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        x >= F.lit(cap), F.lit(f"{cap}+")
    ).otherwise(x.cast("string"))


def first_known(*columns: str | Column) -> Column:
    """The first value that isn't null."""
    return F.coalesce(*[col_(c) for c in columns])
