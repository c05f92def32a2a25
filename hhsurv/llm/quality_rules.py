"""Cleaning by rules for lines first, then for what is left of the document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hhsurv.llm.words import shifted, words_of
from hhsurv.sources.tables import read_table

_WORD = "[^\\x20\\x09-\\x0D]"
_SYMBOLS = "[^#*$%&|<>]+"
#: A sentence's end, with closing quotes and brackets after it.
_ENDS = "[.!?:;…。！？]['\"”’»)\\]]*[\\x20\\x09-\\x0D]*$"
#: Words from which on a line with a sentence's end inside it needs none at its own end.
_LONG_LINE = 20
#: Symbols and repeated marks that prose does without.
_NOISE = "[#*$%&|<>~^=_{}\\\\]+|[!?]{2,}"
_LINKS = "[|»›→•·]|::| > "
_BOILERPLATE = (
    "cookie|javascript|terms of (use|service)|privacy policy|all rights reserved|lorem ipsum|click here"
    "|subscribe to|sign (in|up)|log ?in|share (this|on)|read more|skip to|powered by|copyright|©"
)
#: Longer lines are prose, whatever they mention.
_BOILERPLATE_CHARS = 200


def passes(line: Column) -> Column:
    """Whether a line reads as prose: punctuated like a sentence, no menu and no boilerplate."""
    words = F.regexp_count(line, F.lit("[\\x20\\x09-\\x0D]+")) + 1
    ended = line.rlike(_ENDS) | ((words >= _LONG_LINE) & line.rlike("[.!?。！？]"))
    punctuated = ended & (10 * F.regexp_count(line, F.lit(_NOISE)) <= words)
    menu = 5 * F.regexp_count(line, F.lit(_LINKS)) > words
    boilerplate = (F.length(line) <= _BOILERPLATE_CHARS) & F.lower(line).rlike(_BOILERPLATE)
    return punctuated & ~menu & ~boilerplate


def _repeated(windows: Column) -> Column:
    """Start positions of windows found twice or more, from (hash, position) pairs in order of hash."""
    pairs = F.zip_with(*shifted(windows, 2), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    return F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))


def _covered(starts: Column, width: int) -> Column:
    """Words that windows at these ascending positions cover."""
    first = F.struct(F.lit(-width).alias("at"), F.lit(0).alias("words"))
    step = lambda sum_, at: F.struct(at.alias("at"), (sum_["words"] + F.least(F.lit(width), at - sum_["at"])).alias("words"))
    return F.aggregate(starts, first, step, lambda sum_: sum_["words"])


def quality_rules(docs: DataFrame, least_kept: float = 0.5, text_column: str = "text") -> DataFrame:
    """Clean each text line by line and judge the document by what is left.

    Lines fail that are short and don't end like a sentence, that are full of
    symbols, that look like a menu, or that are short and hold boilerplate. A document is kept if it
    has 50 words or more, at most half of them in 3-word windows that occur twice
    or more, and if its passing lines hold at least least_kept of its
    word characters.

    Returns the columns of docs with n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words (long), base_failed, kept (boolean) and clean_text (the passing
    lines). A null text counts as empty and is not kept. Columns of docs with
    these names are replaced.
    """
    text = F.coalesce(F.col("row")[text_column], F.lit(""))
    lines = F.split(text, "\n")
    filled = F.filter(lines, lambda line: line.rlike(_WORD))
    words = docs.select(F.struct("*").alias("row")).select("row", words_of(text).alias("words"), filled.alias("lines"))
    hashed = F.transform(F.arrays_zip(*(w.alias(c) for w, c in zip(shifted(F.col("words"), 3), "abc", strict=True))), lambda w, i: F.struct(F.xxhash64(w).alias("hash"), i.alias("at")))
    measured = words.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, _SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(hashed).alias("windows"),
        F.array_join(F.filter("lines", passes), "\n").alias("clean_text"),
    )
    results = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text"]
    counted = measured.withColumn("n_repeat_words", _covered(_repeated(F.col("windows")), 3).cast("long"))
    left = F.length(F.regexp_replace("clean_text", "[\\x20\\x09-\\x0D]+", ""))
    judged = counted.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    judged = judged.withColumn("kept", ~F.col("base_failed") & (left >= least_kept * F.col("word_chars")))
    # a filter on the verdict stays above the explode, so it doesn't evaluate the rules again
    once = judged.select(F.explode(F.array(F.struct("row", *results))).alias("doc"))
    return once.select(*(F.col("doc.row")[c].alias(c) for c in docs.columns if c not in results), *(f"doc.{r}" for r in results))


def quality_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure of every document, and their verdict."""
    return quality_rules(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text", "clean_text")
