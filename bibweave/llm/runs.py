"""Find stretches of text that repeat one period over and over, and collapse them.

A run is a longest possible stretch of consecutive words in which words one period
apart are equal, with room for the period twice.  Generated pages, stuck crawlers and
copied menus produce them.

Words are appended one by one to a suffix automaton.  Its suffix links form a tree in
which each state knows where its strings ended last.  A link-cut tree holds that: the
states on the way from a new prefix to the root fall into few segments that share a last
end, and all of them take the new one.  If the last end lies a distance back that is a
length in its segment, then the text ends in a square of that period.  The squares of a
run end at consecutive words, so they join into it.

A run of twelve words and more has only words in six-word windows that the text holds
twice.  So the automaton is built for stretches of such words alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibweave.llm.words import WordHasher, windows
from bibweave.session import ship_package

SHORTEST = 12  # words in the shortest run
WINDOW = SHORTEST // 2
_WORDS = WordHasher()

Run = tuple[int, int, int]  # first word, length, period


class LastEnds:
    """A link-cut tree over automaton states, which tells where the strings of each ended last.

    States that lie on one path and share their last end form a splay tree, ordered by
    depth; ``end`` holds for a whole splay tree and is kept at its root.  State 0 is none.
    """

    def __init__(self):
        self.parent, self.upper, self.lower, self.end = [0], [0], [0], [-1]

    def add(self, parent: int) -> int:
        """A new state below ``parent``, whose strings haven't ended anywhere yet."""
        self.parent.append(parent)
        self.upper.append(0)
        self.lower.append(0)
        self.end.append(-1)
        return len(self.end) - 1

    def add_above(self, state: int) -> int:
        """A new state between ``state`` and its parent, with the same last end."""
        self._splay(state)
        new = self.add(state)
        self.upper[new] = self.upper[state]
        self.parent[self.upper[new]] = new
        self.upper[state] = new
        return new

    def _splay(self, x: int) -> None:
        parent, upper, lower = self.parent, self.upper, self.lower
        while True:
            p = parent[x]
            left = upper[p] == x
            if not p or not (left or lower[p] == x):
                return
            g = parent[p]
            g_left = upper[g] == p
            inner = g and (g_left or lower[g] == p)
            if inner and g_left == left:  # turn the grandparent first
                self._turn(p, g, g_left)
                self._turn(x, p, left)
            elif inner:
                self._turn(x, p, left)
                self._turn(x, g, g_left)
            else:
                self._turn(x, p, left)

    def _turn(self, x: int, p: int, left: bool) -> None:
        """Rotate ``x`` above its parent ``p``."""
        parent, upper, lower = self.parent, self.upper, self.lower
        g = parent[p]
        if left:
            moved = upper[p] = lower[x]
            lower[x] = p
        else:
            moved = lower[p] = upper[x]
            upper[x] = p
        if moved:
            parent[moved] = p
        parent[p], parent[x] = x, g
        if g and upper[g] == p:
            upper[g] = x
        elif g and lower[g] == p:
            lower[g] = x
        else:
            self.end[x] = self.end[p]

    def access(self, state: int, end: int) -> list[tuple[int, int]]:
        """Let all strings of the states from ``state`` up end at ``end``; returns each segment's deepest state and old end."""
        parent, lower, ends, segments = self.parent, self.lower, self.end, []
        below, x = 0, state
        while x:
            self._splay(x)
            segments.append((x, ends[x]))
            if lower[x]:
                ends[lower[x]] = ends[x]
            lower[x] = below
            below, x = x, parent[x]
        self._splay(state)
        ends[state] = end
        return segments


def squares(word_ids: list[int]):
    """Last word and period of every square whose half is no repetition itself, in order of their ends."""
    tree = LastEnds()
    root = tree.add(0)
    length, link, follow = [0, 0], [0, 0], [{}, {}]
    last = root
    for end, word in enumerate(word_ids):
        p, size = last, length[last] + 1
        while p and word not in follow[p]:
            p = link[p]
        if not p:
            suffix = root
        else:
            suffix = follow[p][word]
            if length[suffix] != length[p] + 1:
                whole, suffix = suffix, tree.add_above(suffix)
                length.append(length[p] + 1)
                follow.append(follow[whole].copy())
                link.append(link[whole])
                link[whole] = suffix
                while p and follow[p].get(word) == whole:
                    follow[p][word] = suffix
                    p = link[p]
        new = tree.add(suffix)
        length.append(size)
        link.append(suffix)
        follow.append({})
        p = last
        while p and word not in follow[p]:
            follow[p][word] = new
            p = link[p]
        last = new
        segments = tree.access(new, end)
        shortest = 0
        for state, before in reversed(segments):
            if before >= 0 and shortest < end - before <= length[state]:
                yield end, end - before
            shortest = length[state]


def runs_of(word_ids: list[int], offset: int = 0) -> list[Run]:
    """All runs of ``SHORTEST`` words and more; ``offset`` is the number of the first word."""
    found, going = [], {}

    def close(period: int) -> None:
        first, last = going.pop(period)
        if (size := last - first + 2 * period) >= SHORTEST:
            found.append((offset + first - 2 * period + 1, size, period))

    for end, period in squares(word_ids):
        if period in going and going[period][1] == end - 1:
            going[period][1] = end
        else:
            if period in going:
                close(period)
            going[period] = [end, end]
    for period in list(going):
        close(period)
    return found


def text_runs(text: bytes) -> tuple[int, list[Run]]:
    """Number of words of a text, and its runs by start and period."""
    words = _WORDS.hashes(text)
    h = windows(words, WINDOW)
    in_order = np.sort(h)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(twice):
        return len(words), []
    covered = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(np.isin(h, twice))
    covered[at] += 1
    covered[at + WINDOW] -= 1
    inside = np.concatenate([[False], np.cumsum(covered[:-1]) > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    found = []
    for first, after in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if after - first >= SHORTEST:
            found += runs_of(np.unique(words[first:after], return_inverse=True)[1].tolist(), first)
    return len(words), sorted(found, key=lambda r: (r[0], r[2]))


def collapse(text: bytes, runs: list[Run]) -> bytes:
    """The text's words, joined by one space, with a single period left of every run."""
    words = text.split()
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()])


def find_runs(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text and any others) with n_words, runs and collapsed.

    ``runs`` lists start (from 0), length and period in words, by start and period.
    ``collapsed`` holds the words that are left when each run keeps only its first period,
    joined by one space.  A null or blank text has no words, no runs and an empty
    ``collapsed``.  Rows are judged one by one, so repeated rows have equal results and an
    empty table gives none.  Columns that have the added names are replaced.
    """
    ship_package(docs.sparkSession)
    spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    @F.arrow_udf("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def judge(texts: pa.Array) -> pa.Array:
        counts, runs, left = [], [], []
        for text in texts.cast(pa.binary()):
            text = text.as_py() or b""
            n, found = text_runs(text)
            counts.append(n)
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
            left.append(collapse(text, found))
        columns = [pa.array(counts, pa.int64()), pa.array(runs, spans), pa.array(left, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, names=["n_words", "runs", "collapsed"])

    docs = docs.drop("n_words", "runs", "collapsed")
    return docs.withColumn("__found", judge("text")).select(*docs.columns, "__found.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, its longest run, and checksums of all runs and of what collapsing leaves.

    Of equally long runs the first one counts, and of those with one start the one with
    the smallest period.
    """
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("brevity")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = find_runs(docs.select("doc_id", "text")).select("doc_id", "runs", "collapsed", longest.alias("r"))
    length, start, period = F.col("r.length"), -F.col("r.back"), -F.col("r.brevity")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
