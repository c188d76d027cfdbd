"""The prefix tree of conversations: which turns many of them begin with, and what sharing those saves.

All conversations are sorted by their turns, so the members of a prefix stand together.
In blocks of the sorted order, each conversation shares a number of first turns with the
one before it.  A sparse table answers range minima over these numbers, and every prefix
finds the first and the last of its members by two binary searches in it.  All figures of
a node are then differences of running sums.

Few nodes reach over the edge of a block: those on the way to its first and its last
conversation.  Their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibweave.llm.mixing import word_count
from bibweave.llm.store import stored
from bibweave.session import checkpoint, ship_package

BLOCK_BITS = 12  # conversations in a block, as a power of two
NO_ID = (1 << 63) - 1

_PART = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, block long, node binary, parent binary, ends string"
)


def shared_turns(keys: list[np.ndarray]) -> np.ndarray:
    """For each sorted key but the first, how many turns it shares with the one before."""
    length = np.array([len(k) for k in keys], np.int64)
    flat = np.concatenate(keys)
    start = np.cumsum(length) - length
    row = np.repeat(np.arange(len(keys)), length)
    turn = np.arange(len(flat)) - start[row]
    both = (row > 0) & (turn < length[row - 1])
    same = np.zeros(len(flat), bool)
    same[both] = flat[both] == flat[start[row[both] - 1] + turn[both]]
    shared = length.copy()
    np.minimum.at(shared, row[~same], turn[~same])
    return shared[1:]


class RangeMinimum:
    """A sparse table over ``values``: the minimum of every stretch whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (step := 1 << (len(self.levels) - 1)) * 2 <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def reach(self, at: np.ndarray, least: np.ndarray, back: bool = False) -> np.ndarray:
        """How far each position can go, on or back, while all values that it passes are ``least`` or more."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            level, step = self.levels[k], 1 << k
            first = at - step if back else at
            fits = (first >= 0) & (first < len(level))
            fits[fits] = level[first[fits]] >= least[fits]
            at[fits] += -step if back else step
        return at


def _sums(x: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(x)])


def block_nodes(ids: np.ndarray, keys: list[np.ndarray], words: list[np.ndarray], before: int, after: int) -> dict:
    """All nodes with a member in one block of sorted conversations, as columns.

    ``words`` counts the words of each turn.  ``before`` and ``after`` say how many turns
    the block shares with the conversations next to it; -1 if there is none.  A node that
    reaches over an edge gets a name in ``node``, and its ends aren't summed up yet.
    """
    n, length = len(ids), np.array([len(k) for k in keys], np.int64)
    inner = shared_turns(keys)
    minima = RangeMinimum(inner)
    shared = np.concatenate([[before], inner, [after]])
    known = np.maximum(shared[:-1], 0)

    # A prefix is listed where it first occurs; the first conversation lists those from before the block too.
    least = np.concatenate([[0], inner + 1])
    count = length - least + 1
    offset = np.cumsum(count) - count
    first = np.repeat(np.arange(n), count)
    depth = np.arange(len(first)) - offset[first] + least[first]
    last = minima.reach(first, depth)
    up = np.maximum(depth - 1, 0)
    top = minima.reach(first, up, back=True)
    parent = offset[top] + up - least[top]

    members = last - first + 1
    begins = (depth > 0) & ((first > 0) | (depth > before))
    leaf_ends = _sums(shared[1:] < length)

    # Saved: the words that all members have from this depth on, less those of each distinct node.
    so_far, row = np.concatenate([_sums(w) for w in words]), _sums(length + 1)[:-1]
    total = so_far[row + length]
    all_words, new_words = _sums(total), _sums(total - so_far[row + known])
    from_here = all_words[last + 1] - all_words[first] - members * so_far[row[first] + up]
    distinct = total[first] - so_far[row[first] + np.maximum(up, known[first])] + new_words[last + 1] - new_words[first + 1]

    # Equal conversations stand together by id, before those that go on.
    ends = [""] * len(first)
    new = np.flatnonzero(np.concatenate([[-1], inner]) < length)
    for a, b in zip(new.tolist(), [*new[1:].tolist(), n], strict=True):
        ends[offset[a] + length[a] - least[a]] = ",".join(str(i) for i in ids[a:b].tolist() if i != NO_ID)

    open_ = ((first == 0) & (depth <= before)) | ((last == n - 1) & (depth <= after))
    names = [None] * len(first)
    for i in np.flatnonzero(open_).tolist():
        names[i] = hashlib.md5(keys[first[i]][: depth[i]].tobytes()).digest()
    smallest = _smallest(ids, first, members)
    return {
        "conv_id": pa.array(smallest, mask=smallest == NO_ID),
        "depth": depth,
        "parent_conv_id": pa.array(smallest[parent], mask=(depth == 0) | open_[parent] | (smallest[parent] == NO_ID)),
        "n_convs": members,
        "n_children": np.bincount(parent[begins], minlength=len(first)),
        "n_leaves": leaf_ends[last + 1] - leaf_ends[first],
        "saved_tokens": from_here - distinct,
        "ends_sha256": pa.array([None if o else hashlib.sha256(e.encode()).hexdigest() for e, o in zip(ends, open_, strict=True)], pa.string()),
        "node": pa.array(names, pa.binary()),
        "parent": pa.array([names[p] if d else None for p, d in zip(parent.tolist(), depth.tolist(), strict=True)], pa.binary()),
        "ends": pa.array([e if o else None for e, o in zip(ends, open_, strict=True)], pa.string()),
    }


def _smallest(ids: np.ndarray, first: np.ndarray, members: np.ndarray) -> np.ndarray:
    """The smallest id of each interval, from two overlapping stretches."""
    out, level = np.empty(len(first), np.int64), np.log2(members).astype(np.int64)
    for k, values in enumerate(RangeMinimum(ids).levels):
        mine = level == k
        out[mine] = np.minimum(values[first[mine]], values[first[mine] + members[mine] - (1 << k)])
    return out


def conversation_turns(rows: DataFrame) -> DataFrame:
    """conv_id and turns (role and text) of each conversation in ``rows`` (conv_id, turn, role, text).

    Turns go by ``turn``, null first, equal ones by role and text; repeated rows stay.  A
    null role or text becomes an empty one.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns"))


def _in_blocks(conversations: DataFrame) -> DataFrame:
    """Conversations in order of their turns, dealt into blocks, with what each block shares with its neighbours."""
    turn_key = F.transform("turns", lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])))
    keyed = conversations.select(
        "conv_id",
        F.unhex(F.array_join(turn_key, "")).alias("key"),
        F.transform("turns", lambda t: word_count(t["text"])).alias("words"),
    )
    place = F.monotonically_increasing_id()
    in_order = keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").withColumn("place", place)
    in_order = checkpoint(in_order.withColumn("block", F.shiftright("place", BLOCK_BITS)))

    @F.arrow_udf("long")
    def common(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
        return pa.array([-1 if None in p else len(os.path.commonprefix(p)) // 16 for p in pairs], pa.int64())

    edges = in_order.groupBy("block").agg(F.min("key").alias("low"), F.max("key").alias("high"))  # one row a block
    by_place = Window.orderBy("block")
    edges = edges.withColumn("previous", F.lag("high").over(by_place)).withColumn("next", F.lead("low").over(by_place))
    edges = edges.select("block", common("previous", "low").alias("before"), common("high", "next").alias("after"))
    return in_order.join(edges, "block")


def _joined_digests(parts: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``ends``, joined in order of their blocks; reads them one after another."""

    def digest(batches):
        node, running = None, None
        for batch in batches:
            out = []
            for name, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
                if name == node:
                    running.update(b",")
                else:
                    if node is not None:
                        out.append((node, running.hexdigest()))
                    node, running = name, hashlib.sha256()
                running.update(ends.encode())
            yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], pa.binary()), pa.array([o[1] for o in out], pa.string())], names=["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], names=["node", "ends_sha256"])

    pieces = parts.where("ends <> ''").select("node", "block", "ends")
    return pieces.repartition("node").sortWithinPartitions("node", "block").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns in ``conversations`` (conv_id, turns with role and text).

    The root is the empty sequence, which all conversations begin with, also those without
    a turn.  Columns: conv_id, the smallest member (the ids of conversations that begin so);
    depth in turns; parent_conv_id, the parent's conv_id (null for the root); n_convs;
    n_children; n_leaves, the childless nodes at or below it; saved_tokens, the words that
    needn't be read again at or below it when members share their turns; ends_sha256, a
    checksum of the ids of those that end here, in order, joined by commas.

    A repeated row is a member of its own.  A null id counts as a member and is named
    nowhere.  ``turns`` and their fields must not be null; see :func:`conversation_turns`.
    An empty table gives no node.
    """
    ship_package(conversations.sparkSession)

    def nodes(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        keys = [np.frombuffer(k, "S16") for k in table["key"].to_pylist()]
        words = [np.array(w, np.int64) for w in table["words"].to_pylist()]
        ids = table["conv_id"].fill_null(NO_ID).to_numpy()
        found = block_nodes(ids, keys, words, table["before"][0].as_py(), table["after"][0].as_py())
        found["block"] = np.full(len(found["depth"]), table["block"][0].as_py())
        return pa.table({name.split()[0]: found[name.split()[0]] for name in _PART.split(", ")})

    parts = stored(_in_blocks(conversations).groupBy("block").applyInArrow(nodes, _PART), "prefixes")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]

    # Nodes over several blocks: few, each with one row a block.
    over = parts.where("node is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = over.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), *sums)
    none = F.sha2(F.lit(""), 256)
    merged = stored(merged.join(_joined_digests(over), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none)), "wide-prefixes")
    smallest = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    # Their children ask within their block, so that those of one node don't meet in one task.
    within = over.select("block", F.col("node").alias("parent")).join(smallest, "parent")
    below = parts.where("node is null and parent is not null").drop("parent_conv_id").join(within, ["block", "parent"])
    inside = parts.where("node is null and parent is null")
    return inside.select(*columns).unionByName(below.select(*columns)).unionByName(merged.join(smallest, "parent", "left").select(*columns))
