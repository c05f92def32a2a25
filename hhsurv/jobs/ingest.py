"""Jobs that turn raw delimited survey files into typed tables and a quarantine."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..session import output_root, spread
from ..sources.delimited import (
    DWELLING,
    ROSTER,
    FileLayout,
    file_report,
    parse_files,
    rejected_lines,
    write_parsed,
)
from ..sources.tables import read_survey_lines


def ingest_dir(spark: SparkSession, data_dir: str) -> str:
    """Output folder of the ingest jobs for one input folder, under the session's output root."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/ingest-{tag}"


def _ingest(spark: SparkSession, data_dir: str, layout: FileLayout) -> DataFrame:
    classified = parse_files(spread(read_survey_lines(spark, data_dir)), layout)
    table_dir, _ = write_parsed(classified, layout, ingest_dir(spark, data_dir))
    return spark.read.parquet(table_dir)


def roster_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw person files into the typed roster; writes roster and quarantine, returns the roster."""
    return _ingest(spark, data_dir, ROSTER)


def dwelling_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw dwelling files into the typed dwelling table; writes it and its quarantine."""
    return _ingest(spark, data_dir, DWELLING)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line the person and dwelling parses reject, with the reason."""
    lines = spread(read_survey_lines(spark, data_dir))
    return rejected_lines(parse_files(lines, ROSTER)).unionByName(
        rejected_lines(parse_files(lines, DWELLING))
    )


def ingest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: lines read, accepted, rejected, skipped; header coverage; line-end style."""
    return file_report(spread(read_survey_lines(spark, data_dir)))
