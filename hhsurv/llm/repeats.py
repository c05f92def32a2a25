"""Exact search for long windows that occur more than once in a corpus.

Hashing every window of every text would shuffle many times the input. Instead
each text gives a sparse set of anchors, chosen so that equal windows share an
anchor. An anchor carries the hash of a short gram and the hash of its context,
the stretch of text that all its windows cover:

1. Anchors meet by gram. Equal contexts settle all their windows at once.
2. Where one gram has several contexts, one anchor of each context is looked at
   closely: its windows are hashed one by one and meet by window hash. The hash of
   a window's first half must agree too, so that windows are told apart by 128 bits.
3. The windows found to be repeated go back to their documents.

Hashes travel in packets, one row for each batch of texts and bucket. A batch ends
after some number of anchors, so that a task's memory doesn't grow with the texts'
length. A batch sends one witness of each context, so the inside of a passage found in a third of
all documents costs its bucket one entry for each batch, not one for each document.
Around the passage's edges every document has a context of its own. A batch that
sees several contexts of a gram knows that they need a closer look, so it sends
the gram's bucket only the two of smallest and largest hash, which tell other
batches' anchors the same. No gram costs its bucket more than two entries a batch.
Texts are shuffled by hashed bucket of doc_id, a bounded share to each group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hhsurv.llm.spans import SpanHash, Texts, texts
from hhsurv.session import checkpoint_root

#: Text that one bucket holds, about.
BUCKET_BYTES = 32 << 20
#: Anchors that a task gathers before it sends their packets.
ANCHORS_HELD = 1 << 18
#: Stands for a missing doc_id.
NO_ID = -(1 << 63)
_XXH64_PRIMES = (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)

_FIELDS = ("doc", "start", "count", "gram", "context")
_PACKET = "bucket int, closer boolean, " + ", ".join(f"{x} binary" for x in _FIELDS)
_PACKET_ARROW = pa.schema(
    [("bucket", pa.int32()), ("closer", pa.bool_()), *((x, pa.binary()) for x in _FIELDS)]
)


@dataclass(frozen=True)
class Windows:
    """What to compare.

    width: elements in a window.
    elements: gives a run of texts as hashable elements, and each row's bounds among them.
    anchors: gives positions of anchors, their grams' hashes, and the first and last
        window start that each stands for.
    keep_first: whether the earliest occurrence of a window stays (smallest doc_id, then position).
    """

    width: int
    elements: Callable[[Texts], tuple[SpanHash, np.ndarray]]
    anchors: Callable[[SpanHash, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    keep_first: bool


def pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit values in as few bytes each as the largest needs."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    raw = np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + raw.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    raw = np.frombuffer(packed, np.uint8, offset=1).reshape(-1, packed[0])
    values = np.zeros((len(raw), 8), np.uint8)
    values[:, : packed[0]] = raw
    return values.view(np.uint64)[:, 0]


def bucket_count(docs: DataFrame, text: str) -> int:
    """Buckets that hold about BUCKET_BYTES of text each, and at least one for each shuffle partition."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)


def doc_bucket(doc_id: Column, buckets: int) -> Column:
    """Bucket by hash, so that ids with a common stride spread as well as dense ones."""
    return F.pmod(F.xxhash64(F.coalesce(doc_id, F.lit(NO_ID))), F.lit(buckets)).cast("int")


def _doc_bucket_of(docs: np.ndarray, buckets: int) -> np.ndarray:
    """The same as doc_bucket: Spark's xxhash64 of a long, then the modulo."""
    p1, p2, p3, p4, p5 = map(np.uint64, _XXH64_PRIMES)
    turn = lambda x, by: x << np.uint64(by) | x >> np.uint64(64 - by)
    value = np.uint64(42 + 8) + p5 ^ turn(docs.view(np.uint64) * p2, 31) * p1
    value = turn(value, 27) * p1 + p4
    value = (value ^ value >> np.uint64(33)) * p2
    value = (value ^ value >> np.uint64(29)) * p3
    return np.mod((value ^ value >> np.uint64(32)).view(np.int64), buckets)


def _rows(bucket: np.ndarray, closer: bool | None, columns: dict[str, np.ndarray]) -> list[dict]:
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    parts = np.split(order, first[1:])
    return [
        {"bucket": int(b), "closer": closer} | {name: pack(values[part]) for name, values in columns.items()}
        for b, part in zip(found, parts, strict=False)
    ]


def _table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=_PACKET_ARROW)


def _classes(entries: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Entries by gram, context, document and start, each occurrence once; where grams and contexts begin."""
    order = np.lexsort((entries["start"], entries["doc"].view(np.int64), entries["context"], entries["gram"]))
    entries = {name: values[order] for name, values in entries.items()}
    fresh = np.ones(len(order), bool)
    same = [entries[x][1:] == entries[x][:-1] for x in ("gram", "context", "doc", "start")]
    fresh[1:] = ~np.logical_and.reduce(same)
    entries = {name: values[fresh] for name, values in entries.items()}
    gram = np.ones(int(fresh.sum()), bool)
    gram[1:] = entries["gram"][1:] != entries["gram"][:-1]
    context = gram.copy()
    context[1:] |= entries["context"][1:] != entries["context"][:-1]
    return entries, gram, context


def _repeated(context: np.ndarray, keep_first: bool) -> np.ndarray:
    """Which entries share their context with another (with an earlier one, if the first stays)."""
    if keep_first:
        return ~context
    return ~context | np.append(~context[1:], False)[: len(context)]


def _send(entries: dict[str, np.ndarray], buckets: int, keep_first: bool) -> pa.Table:
    """Packets of one batch: for each gram witnesses of its first and last context to the gram's bucket.

    What is settled goes to its document's bucket, as do witnesses of the contexts
    between, whose windows have to be compared one by one.
    """
    entries, gram, context = _classes(entries)
    witness = {x: values[context] for x, values in entries.items()}
    first = gram[context]
    outer = first | np.append(first[1:], True)[: len(first)]
    rows = _rows((witness["gram"][outer] >> np.uint64(16)) % np.uint64(buckets), None, {x: v[outer] for x, v in witness.items()})
    for closer, source, chosen in ((False, entries, _repeated(context, keep_first)), (True, witness, ~outer)):
        part = {x: source[x][chosen] for x in ("doc", "start", "count")}
        rows += _rows(_doc_bucket_of(part["doc"], buckets), closer, part)
    return _table(rows)


def _settle(buckets: int, keep_first: bool) -> Callable[[pa.Table], pa.Table]:
    """For one bucket of packets: the anchors whose windows are repeated, and those to look at closely."""

    def settle(packets: pa.Table) -> pa.Table:
        waits = pc.is_null(packets["closer"])
        settled, packets = packets.filter(pc.invert(waits)), packets.filter(waits)
        if not len(packets):
            return settled
        columns = {x: np.concatenate([unpack(b.as_buffer()) for b in packets[x]]) for x in _FIELDS}
        entries, gram, context = _classes(columns)
        first = np.flatnonzero(gram)
        several = np.add.reduceat(context.astype(np.int64), first) > 1
        mixed = np.repeat(several, np.diff(np.append(first, len(gram))))
        rows = []
        for closer, chosen in ((False, _repeated(context, keep_first)), (True, context & mixed)):
            part = {x: entries[x][chosen] for x in ("doc", "start", "count")}
            rows += _rows(_doc_bucket_of(part["doc"], buckets), closer, part)
        return pa.concat_tables([settled, _table(rows)])

    return settle


def _ids(column: pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(NO_ID).to_numpy()


def _anchor_packets(windows: Windows, buckets: int):
    def packets(found: list[tuple[np.ndarray, ...]]) -> list[pa.RecordBatch]:
        columns = dict(zip(_FIELDS, map(np.concatenate, zip(*found, strict=True)), strict=True))
        found.clear()
        return _send(columns, buckets, windows.keep_first).to_batches()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, held = _ids(batch.column(0)), [], 0
            for run in texts(batch.column(1)):
                elements, bounds = windows.elements(run)
                at, gram, low, high = windows.anchors(elements, bounds, windows.width)
                row = np.searchsorted(bounds, at, side="right") - 1
                context = elements.spans(low, high + windows.width) + (at - low).astype(np.uint64)
                doc = ids[run.first_row + row].view(np.uint64)
                found.append((doc, (low - bounds[row]).astype(np.uint64), (high - low + 1).astype(np.uint64), gram, context))
                held += len(at)
                if held >= ANCHORS_HELD:
                    yield from packets(found)
                    held = 0
            if found:
                yield from packets(found)

    return send


class Marks:
    """Marked windows of some documents, from packets."""

    def __init__(self, packets: pa.Table):
        parts = [[unpack(b.as_buffer()) for b in packets[x]] for x in ("doc", "start", "count")]
        doc, start, count = (np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64) for x in parts)
        order = np.argsort(doc, kind="stable")
        self._doc, self._start, self._count = doc[order], start[order], count[order]

    def cover(self, ids: np.ndarray, bounds: np.ndarray, more: int) -> np.ndarray:
        """Mask over a run's elements: window starts that are marked, and so many elements more after each."""
        low, high = (np.searchsorted(self._doc, ids, side=s) for s in ("left", "right"))
        number = high - low
        row = np.repeat(np.arange(len(ids)), number)
        entry = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number) + np.repeat(low, number)
        start = np.minimum(bounds[row] + self._start[entry], bounds[row + 1])
        stop = np.minimum(start + self._count[entry] + more, bounds[row + 1])
        step = np.bincount(start, minlength=bounds[-1] + 1) - np.bincount(stop, minlength=bounds[-1] + 1)
        return np.cumsum(step[:-1]) > 0


def _window_packets(windows: Windows, buckets: int, id_column: str, text_column: str):
    def send(group: pa.Table, packets: pa.Table) -> pa.Table:
        marks, rows = Marks(packets), group["row"].combine_chunks()
        ids, found = _ids(pc.struct_field(rows, id_column)), []
        for run in texts(pc.struct_field(rows, text_column)) if len(packets) else ():
            elements, bounds = windows.elements(run)
            here = ids[run.first_row : run.first_row + len(run)]
            at = np.flatnonzero(marks.cover(here, bounds, 0))
            row = np.searchsorted(bounds, at, side="right") - 1
            at, row = (x[at + windows.width <= bounds[row + 1]] for x in (at, row))
            whole, half = (elements.spans(at, at + size) for size in (windows.width, (windows.width + 1) // 2))
            found.append((here[row].view(np.uint64), (at - bounds[row]).astype(np.uint64), np.ones(len(at), np.uint64), whole, half))
        if not found:
            return _table([])
        return _send(dict(zip(_FIELDS, map(np.concatenate, zip(*found, strict=True)), strict=True)), buckets, windows.keep_first)

    return send


def without_repeats(
    docs: DataFrame,
    windows: Windows,
    finish: Callable[[pa.Array, Callable[[Texts, np.ndarray], np.ndarray]], dict[str, pa.Array]],
    results: str,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Give every document to finish with a way to ask which of its elements repeated windows cover.

    finish(texts, covered) returns the columns named in results; covered(run, bounds)
    is a mask over the run's elements. All columns of docs stay; one that has the
    name of a result gives way to it.
    """
    checkpoint_root(docs.sparkSession)
    buckets = bucket_count(docs, text_column)
    anchors = docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(_anchor_packets(windows, buckets), _PACKET)
    settled = anchors.groupBy("bucket").applyInArrow(_settle(buckets, windows.keep_first), _PACKET).checkpoint()
    held = docs.select(doc_bucket(F.col(id_column).cast("long"), buckets).alias("bucket"), F.struct("*").alias("row"))
    closer = (
        held.groupBy("bucket")
        .cogroup(settled.where("closer").groupBy("bucket"))
        .applyInArrow(_window_packets(windows, buckets, id_column, text_column), _PACKET)
        .groupBy("bucket")
        .applyInArrow(_settle(buckets, windows.keep_first), _PACKET)
    )
    names = [x.split()[0] for x in results.split(", ")]

    def close(group: pa.Table, packets: pa.Table) -> pa.Table:
        marks, rows = Marks(packets), group["row"].combine_chunks()
        ids = _ids(pc.struct_field(rows, id_column))

        def covered(run: Texts, bounds: np.ndarray) -> np.ndarray:
            return marks.cover(ids[run.first_row : run.first_row + len(run)], bounds, windows.width - 1)

        return pa.table({"row": rows} | finish(pc.struct_field(rows, text_column), covered))

    schema = StructType([held.schema["row"], *StructType.fromDDL(results)])
    marked = settled.unionByName(closer).where("not closer")
    done = held.groupBy("bucket").cogroup(marked.groupBy("bucket")).applyInArrow(close, schema)
    return done.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in names), *names)
