"""Passages of benchmark items that stand in training documents, found by winnowed fingerprints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hhsurv.session import checkpoint_root
from hhsurv.sources.tables import read_table

#: Words of a passage that counts as copied.
WIDTH = 10
#: Ids of documents that may be sent to every task, some ten megabytes.
BROADCAST_IDS = 500_000
#: Runs of ASCII letters and digits and of all other characters from U+0080 on.
_WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.array().cast("array<string>"))


def _gram(width: int) -> int:
    """Words of a gram for windows of the given width: with the grams at width - gram further places they fill it."""
    return (width + 1) // 2


def _grams(hashes: Column, width: int, whole: bool = False) -> Column:
    """Hash of each gram, by position; none in a text that has no window, or, with `whole`, more than one."""
    size = _gram(width)
    starts = F.when((F.size(hashes) == width) if whole else (F.size(hashes) >= width), F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (size - 1), F.lit(0))))
    return F.transform(starts, lambda h, i: F.xxhash64(F.lit(width), h, *(hashes[i + j] for j in range(1, size))))


def _least(grams: Column, width: int, value=lambda gram, at: gram, result=lambda least: least) -> Column:
    """The least of each window's grams, as `result` of what `value` makes of them and their position, each result once."""
    reach = width - _gram(width)
    starts = F.slice(grams, F.lit(1), F.greatest(F.size(grams) - reach, F.lit(0)))
    least = lambda gram, at: F.least(value(gram, at), *(value(grams[at + i], at + i) for i in range(1, reach + 1))) if reach else value(gram, at)
    return F.array_distinct(F.transform(starts, lambda gram, at: result(least(gram, at))))


def _fingerprints(texts: DataFrame, hashes: Column, widths: dict[int, bool]) -> DataFrame:
    """The table with a row for each distinct fingerprint of its texts, in the column `print`.

    widths says of each width whether only texts of just so many words have windows of it.
    """
    hashed = texts.withColumn("hashes", hashes)
    for width, whole in widths.items():
        hashed = hashed.withColumn(f"grams{width}", _grams(F.col("hashes"), width, whole))
    none = F.array().cast("array<long>")
    prints = F.array_distinct(F.concat(*(F.coalesce(_least(F.col(f"grams{w}"), w), none) for w in widths)))
    return hashed.select(*texts.columns, F.explode(prints).alias("print"))


def _placed_fingerprints(texts: DataFrame, widths: dict[int, bool]) -> DataFrame:
    """Each text's fingerprints with their position, and the words around that a window may hold; `text` is left out."""
    others = [c for c in texts.columns if c != "text"]
    lowered = texts.select(*others, F.transform(_words(F.translate("text", _UPPER, _LOWER)), lambda w: F.xxhash64(w)).alias("hashes"))
    parts = []
    for width, whole in widths.items():
        size, reach = _gram(width), width - _gram(width)
        edge = F.array_repeat(F.lit(None).cast("long"), reach)
        grams = lowered.select(*others, _grams(F.col("hashes"), width, whole).alias("grams"), F.concat(edge, "hashes", edge).alias("edged"))
        chosen = grams.withColumn("chosen", _least(F.col("grams"), width, lambda gram, at: F.struct(gram.alias("gram"), at.alias("at")), lambda least: least["at"]))
        placed = lambda at: F.struct(
            F.col("grams")[at].alias("print"), at.alias("at"), F.lit(width).alias("width"), F.slice("edged", at + 1, F.lit(size + 2 * reach)).alias("around")
        )
        parts.append(chosen.select(*others, F.explode(F.transform("chosen", placed)).alias("found")).select(*others, "found.*"))
    return reduce(DataFrame.union, parts)


def _equal_run(a: Column, b: Column, places: list[int]) -> Column:
    """At how many of these places, from the first one on, both arrays hold the same word."""
    return reduce(lambda rest, i: F.when(a[i] == b[i], rest + 1).otherwise(0), reversed(places), F.lit(0))


def _extended(width: int) -> tuple[Column, Column]:
    """Equal words before and after a gram that two texts share."""
    size, reach = _gram(width), width - _gram(width)
    a, b = F.col("around"), F.col("item_around")
    return _equal_run(a, b, list(range(reach - 1, -1, -1))), _equal_run(a, b, list(range(reach + size, size + 2 * reach)))


def benchmark_overlap(
    docs: DataFrame, items: DataFrame, width: int = WIDTH, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """Find the words of each document that lie in a passage of a benchmark item.

    A passage is `width` consecutive words of an item; an item of fewer words is
    one passage. Words are runs of ASCII letters and digits and of characters
    from U+0080 on, with A to Z in lower case.

    Of all grams of half a passage's words, the least by hash in each window of a
    passage's width is kept as a fingerprint. The choice depends on the window alone, so
    a document that holds a passage shares a fingerprint with it. Documents that
    share none are done after one join; in the others, shared fingerprints are
    extended word by word to both sides, and count if they fill a passage.

    Returns one row for each row of docs: the id column, n_words, n_hit (long) and
    items (ids of the items found, as text and in order). A null text has no words,
    and an item without words is found nowhere. Rows of docs may repeat or lack an id.
    Items of one id count as one; those without an id add to n_hit only. items has the
    columns item_column and `text`.
    """
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    tests = items.select(F.col(item_column).cast("string").alias("item"), "text").distinct()
    sizes = tests.select(F.least(F.size(_words(F.col("text"))), F.lit(width)).alias("size")).where("size > 0").distinct()
    widths = dict.fromkeys(sorted(r["size"] for r in sizes.collect()) or [width], False)  # at most `width` numbers
    item_widths = {w: w < width for w in widths}

    folded = F.transform(_words(F.col("text")), lambda w: F.xxhash64(F.lower(w)))
    wanted = _fingerprints(tests.select("text"), folded, item_widths).select("print").distinct()
    met = _fingerprints(source, folded, widths).select("id", "print").join(wanted, "print", "left_semi").select(F.col("id").alias("met")).distinct()
    checkpoint_root(docs.sparkSession)
    met = met.checkpoint()
    few = met.count() <= BROADCAST_IDS  # then the texts needn't be shuffled to find them
    suspects = source.join(F.broadcast(met) if few else met, F.col("id").eqNullSafe(F.col("met")), "left_semi").distinct()

    marks = _placed_fingerprints(suspects.withColumn("version", F.xxhash64("text")), widths)
    item_marks = _placed_fingerprints(tests, item_widths).select("print", "width", "item", F.col("around").alias("item_around")).distinct()
    pairs = marks.join(item_marks, ["print", "width"])
    before, after, size = F.lit(0), F.lit(0), F.lit(0)
    for w in widths:
        left, right = _extended(w)
        before, after = F.when(F.col("width") == w, left).otherwise(before), F.when(F.col("width") == w, right).otherwise(after)
        size = F.when(F.col("width") == w, _gram(w)).otherwise(size)
    spans = pairs.select("id", "version", "item", "width", "at", before.alias("before"), after.alias("after"), size.alias("size"))
    spans = spans.where("before + size + after >= width")
    span = F.struct((F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("size") + F.col("after")).alias("end"))
    found = spans.groupBy("id", "version").agg(F.sort_array(F.collect_set(span)).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))

    step = lambda seen, s: F.struct(
        F.greatest(seen["end"], s["end"]).alias("end"), (seen["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["end"], s["start"]))).alias("words")
    )
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), step, lambda seen: seen["words"].cast("long"))
    hits = found.select(F.col("id").alias("hit_id"), F.col("version").alias("hit_version"), covered.alias("n_hit"), "items")

    measured = source.select("id", F.xxhash64("text").alias("version"), F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"))
    joined = measured.join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version")), "left")
    return joined.select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in how many of them."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
