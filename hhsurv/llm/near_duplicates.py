"""Groups of near-duplicate documents, by MinHash signatures in an inverted join.

1. Every text becomes its set of word shingles and a signature of MinHash
   coordinates. Documents with equal sets fold into one at once.
2. Documents are posted under their coordinate-value pairs. A true link agrees in
   at least `threshold` coordinates but for a negligible chance, so it also shares
   one of each document's rarest pairs (the prefix); frequent pairs are skipped.
3. Each posting list counts the agreements of its members. Those above the
   threshold join a cluster, with one row for each member, never one for each pair.
4. Within a cluster links are confirmed on the full shingle sets.

Long posting lists and large clusters are compared in blocks of bounded size, and
only what doesn't link to a group's first document meets more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hhsurv.llm.components import connected_components
from hhsurv.llm.spans import SpanHash, Texts, mix, texts
from hhsurv.session import checkpoint_root
from hhsurv.sources.tables import read_table

COORDINATES = 32
#: Chance that a link at the very limit of similarity agrees in too few coordinates.
MISS = 1e-7
#: Members of one block of a posting list, and documents of one block of a cluster.
POSTING_BLOCK, CLUSTER_BLOCK = 1024, 512

#: Places of documents in clusters that may be sent to every task, some ten megabytes.
BROADCAST_PLACES = 500_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFTS = np.arange(COORDINATES, dtype=np.uint64) * _STEP
_FACTORS = mix(_SHIFTS + _STEP) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def match_threshold(percent: int) -> int:
    """Fewest equal coordinates to expect of a pair with that similarity, but for a chance of MISS."""
    p, below = percent / 100, 0.0
    for least in range(COORDINATES + 1):
        below += comb(COORDINATES, least) * p**least * (1 - p) ** (COORDINATES - least)
        if below > MISS:
            return max(1, least)
    return COORDINATES


def shingle_sets(run: Texts, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles, as sorted hashes; a text of fewer words is one shingle, one of none has none."""
    run = Texts(run.first_row, _LOWER[run.data], run.bounds)
    starts, ends, bounds = run.words()
    words = SpanHash(SpanHash.of_bytes(run.data).spans(starts, ends))
    shingles = words.windows(size)
    short = words.spans(bounds[:-1], bounds[1:])
    return [
        np.unique(shingles[a : b - size + 1]) if b - a >= size else short[i : i + (b > a)]
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))
    ]


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in texts(batch.column(1)):
                sets = shingle_sets(run, size)
                number = np.array([len(x) for x in sets])
                full = np.flatnonzero(number)
                shingles = np.concatenate([np.zeros(0, np.uint64), *sets])
                first = (np.cumsum(number) - number)[full]
                digests, signature = np.zeros((2, len(sets)), np.uint64), np.zeros((len(sets), COORDINATES), np.uint64)
                if len(full):
                    for k in (0, 1):
                        digests[k, full] = np.add.reduceat(mix(shingles + _SHIFTS[k]), first)
                    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
                        signature[full, k] = mix(np.minimum.reduceat(shingles * factor, first) + shift)
                offsets = np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES
                yield pa.record_batch(
                    [
                        batch.column(0).slice(run.first_row, len(run)),
                        pa.array(number),
                        *(pa.array(x.view(np.int64)) for x in digests),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(signature.ravel().view(np.int64))),
                    ],
                    ["id", "n_shingles", "digest", "digest2", "signature"],
                )

    return sketch


def groups_of(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's connected group, from a symmetric matrix of links."""
    group = np.arange(len(linked))
    while True:
        least = np.minimum(group, np.where(linked, group, len(linked)).min(axis=1, initial=len(linked)))
        least = least[least]
        if (least == group).all():
            return group
        group = least


def _star(ids: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
    """A link from each member to the first of its group."""
    apart = group != np.arange(len(ids))
    return pa.record_batch([pa.array(ids[apart]), pa.array(ids[group[apart]])], ["a", "b"])


def _agreeing(ids: np.ndarray, signatures: np.ndarray, threshold: int) -> pa.RecordBatch:
    """Links between the documents that agree in at least `threshold` coordinates."""
    equal = np.zeros((len(ids), len(ids)), np.uint8)
    for column in signatures.reshape(-1, COORDINATES).T:
        equal += column[:, None] == column
    return _star(ids, groups_of(equal >= threshold))


def _colliding(threshold: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            bounds, rows = members.offsets.to_numpy(), members.values
            ids = rows.field("id").to_numpy()
            signatures = rows.field("signature").values.to_numpy().reshape(-1, COORDINATES)
            found = [_agreeing(ids[a:b], signatures[a:b], threshold) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield from pa.Table.from_batches(found).combine_chunks().to_batches() if found else ()

    return count


def _colliding_block(threshold: int):
    def count(block: pa.Table) -> pa.Table:
        block = block.sort_by("id").combine_chunks()
        signatures = block["signature"].combine_chunks().flatten().to_numpy()
        return pa.Table.from_batches([_agreeing(block["id"].to_numpy(), signatures, threshold)])

    return count


def _confirmed(size: int, percent: int):
    def confirm(cluster: pa.Table) -> pa.Table:
        cluster = cluster.sort_by("id")  # so that groups are named by their smallest id
        ids = cluster["id"].to_numpy()
        sets = [s for run in texts(cluster["text"]) for s in shingle_sets(run, size)]
        number = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), number)
        _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times > 1
        code, owner = (np.cumsum(shared) - 1)[code[shared[code]]], owner[shared[code]]
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(code, kind="stable")
        code, owner = code[order], owner[order]
        width = 4096
        for low in range(0, int(shared.sum()), width):
            a, b = np.searchsorted(code, (low, low + width))
            holds = np.zeros((len(sets), width), np.float32)
            holds[owner[a:b], code[a:b] - low] = 1
            common += holds @ holds.T
        linked = (100 + percent) * common.astype(np.int64) >= percent * (number[:, None] + number)
        return pa.Table.from_batches([_star(ids, groups_of(linked))])

    return confirm


def _with_content(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The texts or signatures of the given documents; unless these are very many, others aren't shuffled."""
    places = places.checkpoint()
    return docs.join(F.broadcast(places) if places.count() <= BROADCAST_PLACES else places, "id")


def _links_within(docs: DataFrame, members: DataFrame, block: int, compare) -> DataFrame:
    """Links that `compare` finds between members of one group: for each linked set in a block one link a member.

    members has id, key (of the group), first (the group's smallest id) and size. Large groups
    are dealt to blocks, each of which also gets the group's first document. What links
    to it is one set in all blocks, so only the rest has to meet the members
    of other blocks. That way copies grow with the group, not with its square,
    unless a group falls into many sets.
    """
    hashed = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.sequence(F.lit(0), F.col(blocks) - 1)
    placed = members.select("id", "key", "first", F.ceil(F.col("size") / block).cast("int").alias("blocks")).withColumn("own", hashed("blocks"))
    places = F.when(F.col("id") == F.col("first"), every("blocks")).otherwise(F.array("own"))
    start = placed.select("id", "key", F.explode(places).alias("block"))
    links = _with_content(docs, start).groupBy("key", "block").applyInArrow(compare, "a long, b long").checkpoint()

    large = placed.where("blocks > 1")
    met = links.select(F.col("a").alias("id"), F.col("b").alias("first")).distinct()
    rest = large.where("id != first").join(met, ["id", "first"], "left_anti").checkpoint()
    if rest.isEmpty():
        return links
    parts = rest.groupBy("key").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    others = large.join(parts, "key").select("id", "key", "own", F.explode(every("parts")).alias("part"))
    rest = rest.join(parts, "key").select("id", "key", F.explode(every("blocks")).alias("own"), hashed("parts").alias("part"))
    pairs = _with_content(docs, others.union(rest).distinct())
    return links.union(pairs.groupBy("key", "own", "part").applyInArrow(compare, "a long, b long"))


def _candidates(distinct: DataFrame, threshold: int) -> DataFrame:
    """Links between documents that agree in enough coordinates: for each group one link a member."""
    pairs = distinct.select("id", F.explode("signature").alias("pair"))
    shared = pairs.groupBy("pair").agg(F.count("*").alias("size")).where("size > 1")
    prefix = (
        pairs.join(shared, "pair")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("size", "pair"))).alias("pairs"))
        .where(F.size("pairs") >= threshold)
        .select("id", F.slice("pairs", F.lit(1), F.size("pairs") - threshold + 1).alias("pairs"))
        .checkpoint()
    )
    lists = (
        prefix.join(distinct, "id")
        .select("id", "signature", F.inline("pairs"))
        .where(F.col("size") <= POSTING_BLOCK)
        .groupBy("pair")
        .agg(F.collect_list(F.struct("id", "signature")).alias("members"))
        .where(F.size("members") > 1)
    )
    links = lists.select("members").mapInArrow(_colliding(threshold), "a long, b long")
    long = prefix.select("id", F.inline("pairs")).where(F.col("size") > POSTING_BLOCK)
    if long.isEmpty():
        return links
    lengths = long.groupBy("pair").agg(F.min("id").alias("first"), F.count("*").alias("size"))
    members = long.drop("size").join(lengths, "pair").withColumnRenamed("pair", "key")
    return links.union(_links_within(distinct, members, POSTING_BLOCK, _colliding_block(threshold)))


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least percent / 100.

    Words are runs of characters other than space and U+0009 to U+000D, with A-Z in
    lower case. A text of fewer than `shingle` words counts as a single shingle;
    one without words, or null, links with nothing. Links are confirmed on full
    sets; groups are what links connect.

    Returns one row for each row of docs: the id column (long), n_shingles,
    component_id (smallest id of the group) and kept (whether the row has that
    id). Rows of one id count as one document. Rows without an id are kept and
    have no component.
    """
    checkpoint_root(docs.sparkSession)
    schema = "id long, n_shingles long, digest long, digest2 long, signature array<long>"
    sketches = docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(_sketches(shingle), schema).checkpoint()
    key = ["n_shingles", "digest", "digest2"]
    linkable = sketches.where("n_shingles > 0 and id is not null")
    copies = linkable.groupBy(key).agg(F.min("id").alias("first_id"), F.first("signature").alias("signature")).checkpoint()
    distinct = copies.select(F.col("first_id").alias("id"), "signature")
    clusters = connected_components(_candidates(distinct, match_threshold(percent)))
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    members = clusters.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("key"), F.col("component").alias("first"), "size")
    held = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    confirmed = _links_within(held, members, CLUSTER_BLOCK, _confirmed(shingle, percent))
    groups = connected_components(confirmed).withColumnRenamed("node", "first_id")
    named = copies.drop("signature").join(groups, "first_id", "left").select(*key, F.coalesce("component", "first_id").alias("group"))
    own = F.when(F.col("n_shingles") > 0, F.col("group"))
    return (
        sketches.drop("signature")
        .join(named, key, "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce(own, "id")).alias("component_id"),
            F.coalesce(F.col("id") == F.coalesce(own, "id"), F.lit(True)).alias("kept"),
        )
    )


def near_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate group, by 3-word shingles and a similarity of 0.85."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, percent=85)
