"""Pack token pieces into sequences of fixed capacity, with as few sequences as possible.

Only piece lengths matter for the plan, and there are at most ``capacity`` of
them.  So Spark counts the pieces of each length, a plan is made from those
counts, and every piece finds its place from its rank among the pieces of its
length.  The plan fills gaps exactly: for each length it looks up one, two or
three other lengths that sum to the rest, and uses each such combination as often
as the counts allow.  What is left is packed by best fit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibweave.llm.tokens import tokenizer
from bibweave.llm.store import stored
from bibweave.session import ship_package

CAPACITY = 2048
END_ID = 0
BATCH_BYTES = 4 << 20


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``capacity``.

    One row per piece: doc_id, piece (from 0), start (ids of the document before
    it), length and ids (little-endian unsigned 32-bit).  Each document ends with
    ``end_id``; a null or empty text is only that.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_path)
        for batch in batches:
            doc_ids, texts = batch.column(0), ["" if t is None else t for t in batch.column(1).to_pylist()]
            at = 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and size < BATCH_BYTES:
                    size += len(texts[end])
                    end += 1
                rows = [
                    (i, k, ids[k * capacity : (k + 1) * capacity])
                    for i, ids in enumerate(np.append(x, np.uint32(end_id)) for x in encoder.encode(texts[at:end]))
                    for k in range(-(-len(ids) // capacity))
                ]
                piece = pa.array([r[1] for r in rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.slice(at, end - at).take(pa.array([r[0] for r in rows], pa.int32())),
                        piece,
                        pa.array([r[1] * capacity for r in rows], pa.int64()),
                        pa.array([len(r[2]) for r in rows], pa.int64()),
                        pa.array([r[2].astype("<u4").tobytes() for r in rows], pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )
                at = end

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


class _Sums:
    """Which gaps one, two or three of the available lengths fill exactly."""

    def __init__(self, left: np.ndarray):
        self.one = left > 0
        self.index()

    def index(self) -> None:
        """Mark every sum of two and of three available lengths."""
        size, one = len(self.one), self.one.astype(np.float32)
        self.two = np.convolve(one, one)[:size] > 0.5
        self.three = np.convolve(self.two.astype(np.float32), one)[:size] > 0.5
        self.current = True

    def use_up(self, length: int) -> None:
        self.one[length] = self.current = False

    def _largest(self, gap: int, rest: np.ndarray) -> int:
        """The largest available length whose complement to ``gap`` is in ``rest``."""
        found = np.flatnonzero(self.one[1:gap] & rest[gap - 1 : 0 : -1])
        return int(found[-1]) + 1 if len(found) else 0

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """One to three lengths that sum to ``gap``; None if there are none."""
        if gap == 0 or self.one[gap]:
            return (gap,) * bool(gap)
        if self.two[gap] and (a := self._largest(gap, self.one)):
            return (a, gap - a)
        if self.three[gap]:
            if not self.current:
                self.index()
            if a := self._largest(gap, self.two):
                b = self._largest(gap - a, self.one)
                return (a, b, gap - a - b)
        return None


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Kinds of sequence, each as the lengths in it and how many there are of it."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []

    sums = _Sums(left)
    for length in range(capacity, 0, -1):
        while left[length] and (filling := sums.filling(capacity - length)) is not None:
            kind = (length, *filling)
            n = min(int(left[x]) // kind.count(x) for x in kind)
            if n:
                plan.append((kind, n))
            for x in set(kind):
                left[x] -= n * kind.count(x)
                if left[x] < max(1, kind.count(x)):  # a last one that is needed twice waits for best fit
                    sums.use_up(x)
            if not sums.one[length]:
                break

    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # by free space

    def put(kind: tuple[int, ...], n: int) -> None:
        if n:
            open_.setdefault(capacity - sum(kind), []).append((kind, n))

    for length in range(capacity, 0, -1):
        need = int(left[length])
        while need:
            if (free := min((f for f in open_ if f >= length), default=None)) is not None:
                kind, n = open_[free].pop()
                if not open_[free]:
                    del open_[free]
                fit = min(free // length, -(-need // n))
                use = min(n, need // fit)
                put(kind + (length,) * fit, use)
                put(kind, n - use)
                need -= use * fit
            else:
                fit = min(capacity // length, need)
                put((length,) * fit, need // fit)
                need %= fit
    return plan + [x for group in open_.values() for x in group]


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add sequence_id and offset to rows that have a ``length`` from 1 to ``capacity``.

    The rows are written to the checkpoint folder first, so that they are computed
    once.  Columns that have the added names are replaced.  Frequent lengths are dealt out in several groups.  Equal rows may
    change places with each other, which changes nothing.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    slots = []  # length, first rank, sequence of that rank, offset
    used, sequences = dict.fromkeys(counts, 0), 0
    for kind, n in plan_sequences(counts, capacity):
        at = 0
        for length in kind:
            slots.append((length, used[length], sequences, at))
            used[length] += n
            at += length
        sequences += n
    slots.sort()
    table = np.array(slots, np.int64)
    keys = table[:, 0] * (1 << 48) + table[:, 1]

    # No group of rows to rank holds much more than a share of one in four tasks.
    share = max(1000, sum(counts.values()) // (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    groups = spark.createDataFrame([(k, math.ceil(n / share)) for k, n in counts.items()], "length long, __groups int")
    dealt = pieces.join(F.broadcast(groups), "length").withColumn("__group", F.pmod(F.xxhash64(*order), "__groups"))
    before = (
        dealt.groupBy("length", "__group")
        .agg(F.count("*").alias("__n"))
        .withColumn("__before", F.sum("__n").over(Window.partitionBy("length").orderBy("__group")) - F.col("__n"))
        .drop("__n")
    )
    rank = F.row_number().over(Window.partitionBy("length", "__group").orderBy(*order)) - 1
    # At most one row for each length and share of the rows, as bounded above.
    ranked = dealt.withColumn("__rank", rank).join(F.broadcast(before), ["length", "__group"])

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        slot = table[np.searchsorted(keys, length * (1 << 48) + rank, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])], names=["sequence_id", "offset"])

    # Only lengths and ranks go through Python; token ids stay where they are.
    placed = ranked.withColumn("__place", place("length", F.col("__before") + F.col("__rank")))
    return placed.select(*pieces.columns, "__place.sequence_id", "__place.offset")
