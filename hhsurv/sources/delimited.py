"""Parse raw ';'-separated survey files held as text lines.

Input is a table of (file_name, line_no, line) rows, one per line of a file.
Line 1 of each file is its header; fields are bound to columns by header
name, never by position, so files with reordered or extra fields parse the
same way. Lines are classified as accepted (typed row), rejected (kept in a
quarantine with a reason) or skipped (blank lines and repeated headers).

The work is one pass over the lines joined to a one-row-per-file header
table, which goes to the lines, so that a very large file is parsed by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import attach_small
from .tables import DWELLING_SCHEMA, PERSON_SCHEMA

# Header names that denote the schooling column: its delivered spelling and
# the same bytes mis-decoded as Latin-1, both in lower case.
SCHOOLING_HEADER_ALIASES = ("añoest", "aã±oest")
# Field patterns: integers are an optional '-' and digits; decimals use '.'.
INTEGER_FIELD = r"^-?[0-9]+\z"
DECIMAL_FIELD = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Field texts that mean a missing value.
MISSING_FIELDS = ("NA", "")

REASON_MISSING_COLUMN = "missing_column"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_VALUE = "bad_value"


@dataclass(frozen=True)
class FileLayout:
    """Which files a layout covers and the typed columns they must carry."""

    kind: str
    prefix: str
    columns: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]


ROSTER = FileLayout("roster", "roster_", tuple(PERSON_SCHEMA))
DWELLING = FileLayout("dwelling", "dwelling_", tuple(DWELLING_SCHEMA))


def without_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def header_column_name(field: Column) -> Column:
    """Column named by a header field: its lower-case form, the schooling aliases mapped to `anoest`."""
    low = F.lower(field)
    return F.when(low.isin(*SCHOOLING_HEADER_ALIASES), F.lit("anoest")).otherwise(low)


def file_headers(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """One row per file of the layout: header text, field count, crlf flag and each column's field position."""
    first = lines.filter(F.col("file_name").startswith(layout.prefix) & (F.col("line_no") == 1))
    names = F.transform(F.split(without_cr(F.col("line")), ";", -1), header_column_name)
    with_names = first.select(
        "file_name",
        without_cr(F.col("line")).alias("header_text"),
        F.col("line").endswith("\r").alias("crlf"),
        names.alias("__names"),
    )
    positions = [F.array_position(F.col("__names"), c).cast("int").alias(f"__pos_{c}") for c in layout.names]
    present = [F.col(f"__pos_{c}") > 0 for c in layout.names]
    out = with_names.select(
        "file_name", "header_text", "crlf", F.size("__names").alias("n_header_fields"), *positions
    )
    header_ok = present[0]
    for p in present[1:]:
        header_ok = header_ok & p
    return out.withColumn("header_ok", header_ok)


def _typed_field(raw: Column, spark_type: str) -> tuple[Column, Column]:
    """(typed value, bad flag) of one raw field; 'NA' and empty fields are missing, not bad."""
    missing = raw.isNull() | raw.isin(*MISSING_FIELDS)
    if spark_type in ("bigint", "int"):
        value = F.when(~missing & raw.rlike(INTEGER_FIELD), raw.try_cast(spark_type))
    elif spark_type == "double":
        value = F.when(~missing & raw.rlike(DECIMAL_FIELD), raw.try_cast("double"))
    else:
        value = F.when(~missing, raw)
    return value, ~missing & value.isNull()


def classify_lines(
    lines: DataFrame,
    headers: DataFrame,
    layout: FileLayout,
) -> DataFrame:
    """Data lines (line_no > 1) of the layout's files with status, reason and typed columns.

    status is 'accepted', 'rejected' or 'skipped'. A line whose file has no
    header row is rejected as 'missing_column'.
    """
    data = lines.filter(F.col("file_name").startswith(layout.prefix) & (F.col("line_no") > 1))
    data = data.select("file_name", "line_no", "line", without_cr(F.col("line")).alias("__text"))
    joined = attach_small(data, headers, "file_name")
    # Staged projections: the split line, then the raw field of each column,
    # then typed values, so no intermediate is evaluated more than once.
    keep = ["file_name", "line_no", "line", "__text", "header_text", "header_ok", "n_header_fields"]
    split = joined.select(*keep, *[f"__pos_{n}" for n in layout.names],
                          F.split(F.col("__text"), ";", -1).alias("__fields"))
    raws = split.select(
        *keep,
        F.size("__fields").alias("__n_fields"),
        *[F.when(F.col(f"__pos_{n}") > 0, F.try_element_at(F.col("__fields"), F.col(f"__pos_{n}"))).alias(f"__raw_{n}")
          for n in layout.names],
    )
    typed_cols, bad_cols = [], []
    for name, spark_type in layout.columns:
        value, is_bad = _typed_field(F.col(f"__raw_{name}"), spark_type)
        typed_cols.append(value.alias(name))
        bad_cols.append(is_bad)
    any_bad = bad_cols[0]
    for b in bad_cols[1:]:
        any_bad = any_bad | b
    typed = raws.select(*keep, "__n_fields", *typed_cols, any_bad.alias("__any_bad"))
    skipped = (F.col("__text") == "") | F.coalesce(F.col("__text") == F.col("header_text"), F.lit(False))
    reason = (
        F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit(REASON_MISSING_COLUMN))
        .when(F.col("__n_fields") != F.col("n_header_fields"), F.lit(REASON_FIELD_COUNT))
        .when(F.col("__any_bad"), F.lit(REASON_BAD_VALUE))
    )
    status = F.when(skipped, F.lit("skipped")).when(reason.isNull(), F.lit("accepted")).otherwise(
        F.lit("rejected")
    )
    return typed.select(
        "file_name",
        "line_no",
        "line",
        status.alias("status"),
        F.when(~skipped, reason).alias("reason"),
        *layout.names,
    )


def accepted_rows(classified: DataFrame, layout: FileLayout) -> DataFrame:
    return classified.filter(F.col("status") == "accepted").select("file_name", "line_no", *layout.names)


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason")


def parse_files(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Classify every data line of the layout's files in one pass."""
    headers = file_headers(lines, layout)
    return classify_lines(lines, headers, layout)


def file_report(lines: DataFrame, layouts: Sequence[FileLayout] = (ROSTER, DWELLING)) -> DataFrame:
    """Per file: lines read, accepted, rejected and skipped, header coverage and line-end style."""
    parts = []
    for layout in layouts:
        headers = file_headers(lines, layout)
        classified = classify_lines(lines, headers, layout)
        counts = classified.groupBy("file_name").agg(
            F.count_if(F.col("status") == "accepted").alias("n_accepted"),
            F.count_if(F.col("status") == "rejected").alias("n_rejected"),
            F.count_if(F.col("status") == "skipped").alias("n_skipped"),
        )
        totals = (
            lines.filter(F.col("file_name").startswith(layout.prefix))
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"))
        )
        part = (
            totals.join(counts, "file_name", "left")
            .join(headers.select("file_name", "header_ok", "crlf"), "file_name", "left")
            .select(
                "file_name",
                F.lit(layout.kind).alias("kind"),
                F.col("n_lines").cast("bigint"),
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                  for c in ("n_accepted", "n_rejected", "n_skipped")],
                F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
                F.coalesce(F.col("crlf"), F.lit(False)).alias("crlf"),
            )
        )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_parsed(classified: DataFrame, layout: FileLayout, out_dir: str) -> tuple[str, str]:
    """Write the typed table and its quarantine under out_dir, replacing any earlier run's output.

    Overwrite mode makes a rerun after a stop replace, never duplicate, rows.
    """
    table_dir = f"{out_dir.rstrip('/')}/{layout.kind}"
    quarantine_dir = f"{out_dir.rstrip('/')}/{layout.kind}_quarantine"
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted_rows(classified, layout).write.mode("overwrite").parquet(table_dir)
        rejected_lines(classified).write.mode("overwrite").parquet(quarantine_dir)
    finally:
        classified.unpersist()
    return table_dir, quarantine_dir


def read_lines(spark: SparkSession, path: str, layout: FileLayout) -> DataFrame:
    """Lines of UTF-8 files as (file_name, line_no, line), to be parsed with the layout.

    Large files are split across tasks, so only a file's first line is known for
    what it is: it has line_no 1, and all others grow in order without being consecutive.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.concat(F.lit(layout.prefix), F.col("_metadata.file_path")).alias("file_name"),
        (F.col("_metadata.file_block_start") == 0).alias("opens"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    first = lines.where("opens").groupBy("file_name").agg(F.min("at").alias("first"))
    number = F.when(F.col("at") == F.col("first"), 1).otherwise(F.col("at") + 2)
    return attach_small(lines, first, "file_name").select("file_name", number.cast("long").alias("line_no"), "line")


def scan_delimited(spark: SparkSession, path: str, layout: FileLayout) -> DataFrame:
    """Typed rows of ';'-separated files straight from storage, each file bound by its own header.

    The same rules hold as for a table of lines; lines that they reject are left
    out (`parse_files` over `read_lines` shows them).
    """
    return parse_files(read_lines(spark, path, layout), layout).where("status = 'accepted'").select(*layout.names)
