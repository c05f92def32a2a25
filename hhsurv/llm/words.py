"""Column expressions over the words of a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that part words: space and U+0009 to U+000D.
SPACE = " \t\n\x0b\x0c\r"


def words_of(text: Column) -> Column:
    """Runs of other characters than SPACE, in order; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))


def shifted(items: Column, width: int) -> list[Column]:
    """The array from its first, second, ... element on, `width` arrays as long as there are windows."""
    number = F.greatest(F.size(items) - (width - 1), F.lit(0))
    return [F.slice(items, F.lit(i + 1), number) for i in range(width)]
