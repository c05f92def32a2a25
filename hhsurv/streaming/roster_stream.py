"""Ingest raw person-file lines as they arrive, with the batch parse's rules.

Lines of one file may arrive in any order and across many micro-batches, so
a data line can come before its file's header. Each micro-batch:

1. records the headers it carries under `headers/batch_id=N`;
2. takes its own data lines plus the lines held back by batch N-1;
3. parses those whose header is known (any batch up to N) with
   `classify_lines`, writing typed rows to `roster/batch_id=N` and rejected
   lines to `quarantine/batch_id=N`;
4. holds the rest under `pending/batch_id=N`.

Every output of batch N is written with overwrite to a folder named by N,
and depends only on batch N's input and earlier batches' state. A batch that
is re-run after a stop therefore replaces its own output: with the query's
checkpoint this gives each line exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources.delimited import (
    ROSTER,
    FileLayout,
    accepted_rows,
    classify_lines,
    file_headers,
    rejected_lines,
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


@dataclass
class LineIngest:
    """foreachBatch handler that keeps its state in per-batch folders under `out_dir`."""

    out_dir: str
    layout: FileLayout = ROSTER

    def path(self, part: str, batch_id: int | None = None) -> str:
        base = f"{self.out_dir.rstrip('/')}/{part}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def _read_or_empty(self, spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return spark.createDataFrame([], schema)
            raise

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select("file_name", "line_no", "line").filter(
            F.col("file_name").startswith(self.layout.prefix)
        )
        new_headers = file_headers(lines, self.layout)
        new_headers.write.mode("overwrite").parquet(self.path("headers", batch_id))
        header_schema = new_headers.schema
        all_headers = self._read_or_empty(
            spark, self.path("headers"), header_schema.add("batch_id", T.LongType())
        ).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        held = (
            self._read_or_empty(spark, self.path("pending", batch_id - 1), LINE_SCHEMA)
            if batch_id > 0
            else spark.createDataFrame([], LINE_SCHEMA)
        )
        candidates = lines.filter(F.col("line_no") > 1).unionByName(held)
        known_files = all_headers.select("file_name")
        ready = candidates.join(known_files, "file_name", "left_semi")
        waiting = candidates.join(known_files, "file_name", "left_anti")
        classified = classify_lines(ready, all_headers, self.layout)
        classified = classified.persist()
        accepted_rows(classified, self.layout).write.mode("overwrite").parquet(self.path("roster", batch_id))
        rejected_lines(classified).write.mode("overwrite").parquet(self.path("quarantine", batch_id))
        waiting.write.mode("overwrite").parquet(self.path("pending", batch_id))
        classified.unpersist()

    def table(self, spark: SparkSession) -> DataFrame:
        """Typed rows of all completed batches."""
        return spark.read.parquet(self.path("roster")).select("file_name", "line_no", *self.layout.names)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("quarantine")).select("file_name", "line_no", "line", "reason")


def start_on_lines(
    spark: SparkSession,
    source_dir: str,
    handler: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Call handler(batch, batch_id) on Parquet files of (file_name, line_no, line) rows landing in source_dir."""
    source = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_line_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_location: str,
    layout: FileLayout = ROSTER,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> tuple[StreamingQuery, LineIngest]:
    """Start the ingest of one layout's files over lines landing in source_dir."""
    handler = LineIngest(out_dir, layout)
    return start_on_lines(spark, source_dir, handler, checkpoint_location, files_per_batch, available_now), handler
