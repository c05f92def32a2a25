"""From raw documents to packed training sequences, in stages that each read what the one before wrote.

STAGES lists (name, function); a function takes (spark, docs, data_dir) and
returns the next table. All but the last return the columns of documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hhsurv.llm.copied_passages import remove_copied_passages
from hhsurv.llm.near_duplicates import near_duplicate_groups
from hhsurv.llm.packing import pack_sequences, tokenized_pieces
from hhsurv.llm.quality_rules import quality_rules
from hhsurv.llm.repeated_lines import drop_common_lines
from hhsurv.session import output_root
from hhsurv.sources.tables import read_table


def _with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """The table with a new text and its length, in the given columns."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(columns)


def clean_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failing lines from the others."""
    return _with_text(quality_rules(docs).where("kept"), F.col("clean_text"), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave each widely shared line in one document only."""
    return _with_text(drop_common_lines(docs), F.col("kept"), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id of each near-duplicate group."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove long passages that stand in more than one place; other texts keep their layout."""
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return _with_text(remove_copied_passages(docs), text, docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces, with their token ids and a checksum of these, in sequences of 2,048 tokens."""
    pieces = tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality rules", clean_by_rules),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("passage dedup", drop_shared_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to documents; each stage's table is written to a new folder under the output root."""
    folder = f"{output_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
