"""Token counts of whole texts, from batched encoding that returns lengths only."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hhsurv.sources.tables import read_table

#: Characters handed to the tokenizer at a time, and the length beyond which a text is split.
BATCH_CHARS, PIECE_CHARS = 1 << 18, 1 << 16

#: A space between two ASCII letters. Splitters that treat white space as a word's
#: end, or as its start, cut here, and neither normalisation nor a merge crosses it.
_SAFE = re.compile(r"(?<=[A-Za-z])(?= [A-Za-z])")


def safe_pieces(text: str, longest: int = PIECE_CHARS) -> list[str]:
    """Cut a long text before spaces between ASCII letters, at about every `longest` characters.

    Where no such space comes, a piece runs on to the next one, however far.
    """
    pieces, start = [], 0
    while len(text) - start > longest:
        cut = _SAFE.search(text, start + longest)
        if not cut:
            break
        pieces.append(text[start : cut.start()])
        start = cut.start()
    return [*pieces, text[start:]]


@lru_cache(maxsize=4)
def _counter(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """Function from texts to token counts, and whether counts of pieces add up."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        # pieces would each get the mark that this model puts before a text
        return lambda batch: [len(x) for x in model.encode(batch, num_threads=1)], False
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda batch: [len(x) for x in tokenizer.encode_batch_fast(batch, add_special_tokens=False)], True


def _balanced(texts: Iterator[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    batch, chars = [], 0
    for row, text in texts:
        if batch and chars + len(text) > BATCH_CHARS:
            yield batch
            batch, chars = [], 0
        batch.append((row, text))
        chars += len(text)
    if batch:
        yield batch


def with_token_counts(docs: DataFrame, tokenizer: str, text_column: str = "text", result: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text, without special tokens around it.

    tokenizer is the path of a `.json` (tokenizers) or `.model` (sentencepiece)
    file that every executor can read. Special strings within a text count as the
    library's defaults have it; nothing is truncated or padded. A null text counts
    as empty. A column of docs that has the result's name is replaced.
    """

    @F.pandas_udf("long")
    def count(texts):
        encode, additive = _counter(tokenizer)
        rows = ((i, p) for i, t in enumerate(texts) for p in (safe_pieces(t) if additive else [t]) if p)
        total = [0] * len(texts)
        for batch in _balanced(rows):
            for (row, _), number in zip(batch, encode([t for _, t in batch]), strict=True):
                total[row] += number
        return pa.array(total, pa.int64()).to_pandas()

    return docs.withColumn(result, count(F.coalesce(text_column, F.lit(""))))


def token_count_report(spark: SparkSession, data_dir: str, longest: int = 2048) -> DataFrame:
    """Size and token count of every document, and whether it exceeds the context length."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > longest).alias("over_limit"))
