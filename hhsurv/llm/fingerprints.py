"""Document fingerprints of closed syncmers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hhsurv.llm.words import shifted, words_of
from hhsurv.sources.tables import read_table

#: An anchor is a run of five words, 24 bits of its hash.
ANCHOR_WORDS, ANCHOR_BITS = 5, 24
#: Longer words, as in scripts without spaces, count as one word for each character.
LONGEST_WORD = 24
_NO_ID = -(1 << 63)


def _units(text: Column) -> Column:
    """Hashes of a text's words, very long ones character by character."""
    split = F.transform(words_of(text), lambda w: F.when(F.length(w) > LONGEST_WORD, F.split(w, "")).otherwise(F.array(w)))
    long = F.coalesce(text.rlike(f"[^\\x20\\x09-\\x0D]{{{LONGEST_WORD + 1}}}"), F.lit(False))
    return F.transform(F.when(long, F.flatten(split)).otherwise(words_of(text)), lambda w: F.xxhash64(w))


def with_anchors(docs: DataFrame, text_column: str = "text", result: str = "anchors") -> DataFrame:
    """Add a text's anchors in order (array of int), each distinct one once.

    A run of five words holds four word pairs. It is an anchor if its least pair
    by hash is the first or the last. That depends on the run alone, so an edit
    changes only anchors that it touches, and what two texts share keeps the same
    anchors in the same order. A word of more than LONGEST_WORD characters counts as that many words, so that texts
    without spaces have anchors throughout. A text of one to four words has a single anchor,
    one without words, or null, has none. A column with the result's name is replaced.
    """
    step = lambda name: f"_{result}_{name}"
    cut = lambda value: value.bitwiseAND(F.lit((1 << ANCHOR_BITS) - 1)).cast("int")
    words = docs.withColumn(step("words"), _units(F.col(text_column)))
    pairs = words.withColumn(step("pairs"), F.zip_with(*shifted(F.col(step("words")), 2), lambda a, b: F.xxhash64(a, b)))
    runs = F.arrays_zip(*(p.alias(c) for p, c in zip(shifted(F.col(step("pairs")), ANCHOR_WORDS - 1), "abcd", strict=True)))
    edged = F.filter(runs, lambda r: F.least(r["a"], r["d"]) <= F.least(r["b"], r["c"]))
    size = F.size(step("words"))
    short = F.when(size > 0, F.array(cut(F.xxhash64(step("words"))))).otherwise(F.array().cast("array<int>"))
    anchors = F.when(size < ANCHOR_WORDS, short).otherwise(F.array_distinct(F.transform(edged, lambda r: cut(F.xxhash64(r)))))
    return pairs.withColumn(result, anchors).drop(step("words"), step("pairs"))


def fingerprint(anchors: Column) -> Column:
    """Anchors as text, four characters each."""
    return F.base64(F.unhex(F.array_join(F.transform(anchors, lambda a: F.lpad(F.hex(a), ANCHOR_BITS // 4, "0")), "")))


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors among all of two texts, 0 to 1; 1 if neither has any."""
    common = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(common / (F.size(a) + F.size(b) - common))


def _ranges(docs: DataFrame) -> tuple[Column, list[int], list[int]]:
    """Ranges of id with about as many documents each: the range of a row, each range's largest id, and the range above it.

    There is one range for each shuffle partition. Cuts are kept in two levels, so
    that placing a row takes the square root of their number.
    """
    number = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / number for i in range(1, number)] or [0.5]
    cuts = sorted(set(docs.agg(F.percentile_approx("id", shares, 20 * number)).first()[0] or []))
    step = max(1, int(len(cuts) ** 0.5))
    fine = [cuts[i : i + step] for i in range(0, len(cuts), step)] or [[0]]
    below = lambda values: F.size(F.filter(values, lambda c: c < F.col("id")))
    longs = lambda values: F.array(*(F.lit(v).cast("long") for v in values))
    group = below(longs([f[-1] for f in fine[:-1]]).cast("array<long>"))
    place = group * F.lit(step) + below(F.array(*map(longs, fine))[group])
    tops = dict(docs.groupBy(place.alias("place")).agg(F.max("id")).collect())
    size = len(fine) * step + 1
    order = sorted(tops)
    above = dict(zip(order, [*order[1:], order[0]], strict=True)) if order else {}
    return place, [tops.get(i, 0) for i in range(size)], [above.get(i, -1) for i in range(size)]


def with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, Window]:
    """Put each document beside the one of next smaller id, and the last beside the first.

    Rows are shuffled once, by range of id. The first document of each range goes to the end of the range above as
    well, marked `extra`, so that every row finds its next one in its own range. Returns id, text,
    next_text, extra and the window to look at other columns of the next row.
    """
    ids = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(id_column).alias("own_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    place, tops, above = _ranges(ids.select("id"))
    lookup = lambda values: F.array(*(F.lit(v).cast("long") for v in values))[F.col("place")]
    placed = ids.withColumn("place", place)
    first = F.col("id") == lookup(tops)
    sides = F.when(first, F.array(F.struct(F.col("place").cast("long").alias("range"), F.lit(False).alias("extra")), F.struct(lookup(above).alias("range"), F.lit(True).alias("extra"))))
    sides = sides.otherwise(F.array(F.struct(F.col("place").cast("long").alias("range"), F.lit(False).alias("extra"))))
    dealt = placed.select("id", "own_id", "text", F.explode(sides).alias("side")).select("id", "own_id", "text", "side.*")
    order = Window.partitionBy("range").orderBy("extra", F.desc("id"), "text")
    return dealt.withColumn("next_text", F.lead("text").over(order)), order


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, and how alike they and the next document's are.

    The edited form has its second half replaced by the start of the next document.
    """
    docs, order = with_next(read_table(spark, data_dir, "documents"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    texts = docs.select("own_id", "id", "range", "extra", "text", F.coalesce(edited, F.lit("")).alias("edited"))
    both = with_anchors(with_anchors(texts, "text", "anchors"), "edited", "edited_anchors")
    following = both.withColumn("next_anchors", F.lead("anchors").over(order))
    return following.where("not extra").select(
        F.col("own_id").alias("doc_id"),
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("anchors")).alias("fingerprint"),
        fingerprint(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"),
    )
