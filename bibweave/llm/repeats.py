"""Remove passages that already occur earlier in the collection.

Documents are dealt into blocks by ranges of their ids.  Each block hashes every
window of consecutive words and sends each distinct hash on once, packed into
one binary value for each range of hashes.  Whoever receives a range sees all blocks,
and answers which of a block's windows an earlier block has too.  The block then
marks those windows and its own repeats, and cuts the words they cover.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibweave.llm.words import WordHasher, windows
from bibweave.session import ship_package

WINDOW = 20
BLOCK_BYTES = 4 << 20

_WORDS = WordHasher()


def _windows(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, list[int], list[int]]:
    """Hashes of all windows, and how many words and windows each text has."""
    words = [_WORDS.hashes(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
    found = [windows(h, size) for h in words]
    return np.concatenate([*found, np.empty(0, np.uint64)]), [len(h) for h in words], [len(w) for w in found]


def _in_order(table: pa.Table) -> pa.Table:
    """Rows by id, nulls last; rows with equal ids by their text."""
    return table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]))


def _cut(text: bytes, repeated: np.ndarray, size: int) -> tuple[bytes, int]:
    """The text without the words that the repeated windows cover, and their number."""
    _, starts, _ = _WORDS.spans(text)
    change = np.zeros(len(starts) + 1, np.int64)
    at = np.flatnonzero(repeated)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    gone = np.zeros(len(starts) + 2, bool)
    gone[1:-1] = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(gone[1:] != gone[:-1])
    bounds = np.append(starts, len(text))[edges]
    keep = np.concatenate([[0], bounds, [len(text)]]).reshape(-1, 2)
    return b"".join(text[a:b] for a, b in keep), int(gone.sum())


def remove_repeats(docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, any others) with repeated passages cut, plus n_words and n_removed.

    A word goes if a window of ``window`` words over it also starts earlier: in a
    document with a smaller id, or further up in its own.  Windows are judged on the
    texts as given.  White space around what stays is kept.  A null text stays
    null.  Rows without an id come after all others.  Columns that have the added
    names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / block_bytes))
    steps = [i / n for i in range(1, n)]
    bounds = docs.agg(F.percentile_approx(F.col("doc_id").cast("long"), steps, 20 * n)).first()[0] if steps else []
    bounds = np.unique(np.array(bounds or [], np.int64))

    @F.arrow_udf("int")
    def block_of(ids: pa.Array) -> pa.Array:
        last = pa.scalar(len(bounds), pa.int64())
        at = np.searchsorted(bounds, ids.fill_null(0).to_numpy(zero_copy_only=False), side="left")
        return pc.if_else(ids.is_null(), last, pa.array(at)).cast(pa.int32())

    dealt = docs.withColumn("__block", block_of(F.col("doc_id").cast("long")))
    shift = np.uint64(64 - max(1, math.ceil(math.log2(n + 1))))

    def send(table: pa.Table) -> pa.Table:
        h = np.unique(_windows(_in_order(table)["text"], window)[0])
        ranges, first = np.unique(h >> shift, return_index=True)
        parts = [p.tobytes() for p in np.split(h, first[1:])] if len(h) else []
        block = table["__block"][0].as_py()
        return pa.table({"range": pa.array(ranges.astype(np.int32)), "__block": pa.array([block] * len(parts), pa.int32()), "hashes": pa.array(parts, pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("__block", "ascending")]))
        parts = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        h = np.concatenate(parts)
        order = np.argsort(h, kind="stable")
        known = np.zeros(len(h), bool)
        known[order[1:]] = h[order[1:]] == h[order[:-1]]
        bits = [np.packbits(k).tobytes() for k in np.split(known, np.cumsum([len(p) for p in parts])[:-1])]
        return pa.table({"range": table["range"], "__block": table["__block"], "known": pa.array(bits, pa.binary())})

    names = docs.columns

    def finish(answers: pa.Table, table: pa.Table) -> pa.Table:
        table = _in_order(table)
        h, n_words, n_windows = _windows(table["text"], window)
        distinct, first, at = np.unique(h, return_index=True, return_inverse=True)
        known = np.zeros(len(distinct), bool)
        begin = np.searchsorted(distinct >> shift, answers["range"].to_numpy().astype(np.uint64), side="left")
        end = np.searchsorted(distinct >> shift, answers["range"].to_numpy().astype(np.uint64), side="right")
        for a, b, bits in zip(begin, end, answers["known"].to_pylist(), strict=True):
            known[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        repeated = known[at]
        repeated |= first[at] != np.arange(len(h))
        texts, removed, start = table["text"].cast(pa.binary()).to_pylist(), [], 0
        for i, count in enumerate(n_windows):
            mine = repeated[start : start + count]
            cut = 0
            if mine.any():
                texts[i], cut = _cut(texts[i], mine, window)
            removed.append(cut)
            start += count
        out = {name: table[name] for name in names} | {"text": pa.array(texts, pa.binary()).cast(pa.string())}
        return pa.table(out | {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    sent = dealt.groupBy("__block").applyInArrow(send, "range int, __block int, hashes binary")
    answers = sent.groupBy("range").applyInArrow(answer, "range int, __block int, known binary")
    schema = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes) + ", n_words long, n_removed long"
    return answers.groupBy("__block").cogroup(dealt.groupBy("__block")).applyInArrow(finish, schema)
