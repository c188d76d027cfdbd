"""Link documents whose sets of word shingles are similar, and group them.

Documents with equal sets are one class from the start.  Classes that share a band
of minimum hashes are compared.  A bit sketch bounds how much two sets differ, so
most false candidates go without their sets being read.  The others are decided
exactly: the order of all shingles is cut into fragments, each fragment counts
the overlap of its part of both sets, and the parts are summed for each pair.

Many texts can share a band without being similar, as those of one template do.
They are compared only where they also share one of their rarest shingles, as
every similar pair does.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibweave.llm.store import stored
from bibweave.llm.words import WordHasher, mix, windows
from bibweave.operators.components import connected_components
from bibweave.session import ship_package

SHINGLE = 5
SIMILARITY = (3, 4)  # the least share of the union that must be common
FRAGMENTS = 16
# Three minima in each of 30 bands: a pair right at the threshold is missed with a chance under 1e-7.
BANDS, ROWS = 30, 3
PAIRED = 64  # the most members of a band that are compared with each other directly
COMMON_SHINGLES = 1 << 18  # how many of the most frequent shingles the tasks know by frequency
SKETCH_WORDS = 16  # 64-bit words of the sketch of a set

_FACTORS = np.random.default_rng(7).integers(0, 1 << 62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORDS = WordHasher(lower=True)
_SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]


def shingles(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle."""
    h = _WORDS.hashes(text)
    return np.unique(windows(h, min(size, len(h)))) if len(h) else np.empty(0, np.uint64)


def _band_keys(s: np.ndarray) -> np.ndarray:
    low = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(s), 2048):
        low = np.minimum(low, (s[at : at + 2048, None] * _FACTORS).min(0))
    own = mix(low.reshape(BANDS, ROWS) + np.arange(BANDS, dtype=np.uint64)[:, None])
    return windows(own.ravel(), ROWS)[::ROWS]


def _sketch(s: np.ndarray) -> np.ndarray:
    """One bit for each slot: whether an odd number of shingles fall into it."""
    odd = np.bincount((s % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profiles(docs: DataFrame) -> DataFrame:
    def read(batches):
        for batch in batches:
            sets = [shingles(t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()]
            sketches = np.array([_sketch(s) for s in sets]).reshape(-1, SKETCH_WORDS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([_band_keys(s).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                    *[pa.array(sketches[:, i]) for i in range(SKETCH_WORDS)],
                ],
                names=["doc_id", "n_shingles", "content", "bands", *_SKETCH],
            )

    schema = "doc_id long, n_shingles long, content binary, bands array<long>, " + ", ".join(f"{s} long" for s in _SKETCH)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, schema)


def _fragments(docs: DataFrame) -> DataFrame:
    """doc_id, fragment and part: each set, cut by ranges of the hash order."""

    def cut(batches):
        edges = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                s = shingles(text or b"")
                parts = [(i, p.view(np.int64)) for i, p in enumerate(np.split(s, np.searchsorted(s, edges))) if len(p)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id] * len(parts), pa.int64()), pa.array([i for i, _ in parts], pa.int32()), pa.array([p for _, p in parts], pa.list_(pa.int64()))],
                    names=["doc_id", "fragment", "part"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, fragment int, part array<long>")


def _difference(a: str, b: str) -> Column:
    """A lower bound of how many shingles are in one of the two sets only."""
    return reduce(Column.__add__, [F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in _SKETCH])


def _allowed(a: str, b: str) -> Column:
    """How many shingles may differ at the least similarity."""
    t, of = SIMILARITY
    return (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) * (of - t) / F.lit(of + t)


def _similar(pairs: DataFrame, docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar: the fragments' common shingles are counted apart and summed."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # A merge join at every size: the ids grow with the documents, and a broadcast would end somewhere.
    parts = stored(_fragments(docs.join(wanted.hint("merge"), "doc_id", "left_semi")), "fragments")
    sizes = profiles.select("doc_id", "n_shingles")
    overlap = (
        pairs.join(parts.select(F.col("doc_id").alias("a"), "fragment", F.col("part").alias("part_a")), "a")
        .join(parts.select(F.col("doc_id").alias("b"), "fragment", F.col("part").alias("part_b")), ["b", "fragment"])
        .groupBy("a", "b")
        .agg(F.sum(F.size(F.array_intersect("part_a", "part_b"))).alias("common"))
    )
    t, of = SIMILARITY
    return (
        overlap.join(sizes.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a")), "a")
        .join(sizes.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_b")), "b")
        .where(of * F.col("common") >= t * (F.col("n_a") + F.col("n_b") - F.col("common")))
        .select("a", "b")
    )


def _shingle_counts(sets: DataFrame, least: int = 1) -> DataFrame:
    """shingle and in how many of ``sets`` it is, counted in each task before anything is shuffled.

    A shingle counts only where one batch of a task has it in ``least`` sets or more.
    """

    def count(batches):  # texts of one template have most shingles in common, so few rows leave a task
        for batch in batches:
            found, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            often = n >= least
            yield pa.RecordBatch.from_arrays([pa.array(found[often]), pa.array(n[often])], names=["shingle", "n"])

    return sets.select("shingles").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("count"))


def _frequent(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of ``sets``, in the order of their hashes, and how many sets hold each."""
    # A frequent shingle is in several sets of nearly every batch, and one that is never so is in few sets.
    counts = stored(_shingle_counts(sets, least=2), "shingle-counts")
    powers = counts.groupBy(F.floor(F.log2("count")).alias("power")).agg(F.count("*").alias("n")).orderBy(F.desc("power")).collect()
    total = np.cumsum([r.n for r in powers])
    known = [r.power for r, t in zip(powers, total, strict=True) if t <= COMMON_SHINGLES]
    if not known:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    found = counts.where(F.col("count") >= 2 ** min(known)).orderBy("shingle").toArrow()
    return found["shingle"].to_numpy(), found["count"].to_numpy()


def _sets(docs: DataFrame) -> DataFrame:
    def read(batches):
        for batch in batches:
            sets = [shingles(t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, shingles array<long>")


def _rarest(sets: DataFrame) -> DataFrame:
    """doc_id, n, place and shingle of the rarest quarter of each set; ``place`` counts from 0 at the rarest.

    Any one order of all shingles gives right pairs.  With the frequent ones last, few sets meet.
    """
    known, count = _frequent(sets)
    t, of = SIMILARITY

    def cut(batches):
        for batch in batches:
            n, first = [], []
            for own in batch.column(1):
                own = own.values.to_numpy()
                often = np.zeros(len(own), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    often = np.where(known[at] == own, count[at], 0)
                n.append(len(own))
                first.append(own[np.lexsort((own, often))][: len(own) * (of - t) // of + 1])
            kept = [len(f) for f in first]
            place = np.concatenate([np.empty(0, np.int64), *map(np.arange, kept)])
            columns = [np.repeat(batch.column(0).to_numpy(), kept), np.repeat(np.array(n, np.int64), kept), place, np.concatenate([np.empty(0, np.int64), *first])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "n", "place", "shingle"])

    return sets.mapInArrow(cut, "doc_id long, n long, place long, shingle long")


def _pairs_by_rare_shingles(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of different groups that can be similar; ``groups`` has doc_id and group.

    What two sets have in common can't begin late in the order of both: too little would be
    left of them.  So similar sets share a shingle among the first quarter of the larger
    one and the first seventh of the smaller one.  The members of the largest group that
    holds a shingle meet only those of other groups, so no group leads to all its pairs.
    """
    sets = stored(_sets(docs.join(groups.hint("merge"), "doc_id", "left_semi")), "shingle-sets")
    rare = stored(_rarest(sets).join(groups, "doc_id"), "rare-shingles")
    by_group = rare.groupBy("shingle", "group").agg(F.count("*").alias("n"))
    shared = by_group.groupBy("shingle").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("n")).where("n > 1")
    rows = stored(rare.join(shared.drop("n"), "shingle").withColumn("in_largest", F.expr("group = largest")), "shared-rare-shingles")
    t, of = SIMILARITY
    # Ways to meet: 0 neither is in the largest group, 1 the larger set is, 2 the smaller set is.
    small = rows.where((of + t) * F.col("place") <= (of - t) * F.col("n"))
    small = small.withColumn("way", F.explode(F.when(F.col("in_largest"), F.array(F.lit(2))).otherwise(F.array(F.lit(0), F.lit(1)))))
    large = rows.withColumn("way", F.explode(F.when(F.col("in_largest"), F.array(F.lit(1))).otherwise(F.array(F.lit(0), F.lit(2)))))
    x, y = small.alias("x"), large.alias("y")
    least = t * (F.col("x.n") + F.col("y.n"))  # of + t times the shingles that must be common
    return (
        x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.way") == F.col("y.way")))
        .where((F.col("x.group") != F.col("y.group")) & (F.struct("x.n", "x.doc_id") < F.struct("y.n", "y.doc_id")))
        .where(((of + t) * (F.col("x.n") - F.col("x.place")) >= least) & ((of + t) * (F.col("y.n") - F.col("y.place")) >= least))
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .distinct()
    )


def similar_pairs(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pairs a < b of similar documents that connect all similar ones; ``profiles`` has one row per class.

    Within a band, each document is first compared with the smallest one.  After
    that, only documents of different groups are compared with each other: directly
    in bands of few members, by their rarest shingles in the others.  So neither a
    group of many near copies nor a template that many texts share leads to all
    pairs, and still no connection is lost.
    """
    bands = profiles.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    members = stored(bands.join(shared.drop("last"), "band"), "band-members")
    stars = members.where("doc_id > first").groupBy("doc_id", "first").agg(F.count("*").alias("n"))
    best = stars.groupBy("doc_id").agg(F.max_by("first", F.struct("n", -F.col("first"))).alias("first"))
    sketched = profiles.select("doc_id", "n_shingles", *_SKETCH)

    differ, allowed = _difference("x", "y"), _allowed("x", "y")
    near = stored(
        best.join(sketched.alias("x"), F.col("x.doc_id") == best["doc_id"])
        .join(sketched.alias("y"), F.col("y.doc_id") == F.col("first"))
        .where(differ <= allowed)
        .select(F.col("first").alias("a"), F.col("x.doc_id").alias("b")),
        "near-pairs",
    )
    links = stored(_similar(near, docs, profiles), "links")

    groups = connected_components(links).withColumnsRenamed({"node": "doc_id", "component": "group"})
    grouped = members.select("band", "doc_id").join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    mixed = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n")).where("low < high")
    left = stored(grouped.join(mixed.select("band", "n"), "band"), "mixed-bands")
    few = left.where(F.col("n") <= PAIRED).join(sketched, "doc_id")
    across = (
        few.alias("x")
        .join(few.alias("y"), F.col("x.band") == F.col("y.band"))
        .where((F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.group") != F.col("y.group")) & (differ <= allowed))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    )
    many = left.where(F.col("n") > PAIRED).select("doc_id", "group").distinct()
    by_shingles = _pairs_by_rare_shingles(docs, many)
    by_shingles = (
        by_shingles.join(sketched.alias("x"), F.col("a") == F.col("x.doc_id"))
        .join(sketched.alias("y"), F.col("b") == F.col("y.doc_id"))
        .where(differ <= allowed)
        .select("a", "b")
    )
    return links.unionByName(_similar(stored(across.unionByName(by_shingles).distinct(), "pairs-across"), docs, profiles))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id reachable by links) of each row.

    Words are compared without regard to the case of A to Z.  Texts without a word
    are linked with nothing.  A row without an id has no component.  Rows that
    share an id count as one document.
    """
    ship_package(docs.sparkSession)
    profiles = stored(_profiles(docs), "profiles")
    full = profiles.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = stored(full.groupBy("content").agg(F.min("doc_id").alias("class")), "copy-classes")
    chosen = Window.partitionBy("doc_id").orderBy("content")
    first = full.join(classes.select(F.col("class").alias("doc_id")).distinct(), "doc_id", "left_semi")
    first = first.withColumn("__n", F.row_number().over(chosen)).where("__n = 1").drop("__n")
    links = similar_pairs(docs.where(F.col("doc_id").isNotNull()), stored(first, "classes"))
    groups = connected_components(links).withColumnRenamed("node", "class")
    # The labels are stored, so that the only join on a key that many copies share has nothing
    # but shuffled rows on either side.  Adaptive execution can then split a large group.
    labels = stored(
        classes.join(groups, "class", "left").select("content", F.coalesce("component", "class").alias("component")), "class-labels"
    )
    return (
        profiles.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("content")).alias("content"))
        .join(labels, "content", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
    )
