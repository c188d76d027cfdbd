"""Near-duplicate titles: resource pairs whose title word sets have Jaccard
similarity at or above a threshold.

Candidates come from MinHash with banding.  Every distinct word set gets
``bands * rows`` min-hashes (one seeded 64-bit hash per position, minimised
over its words, all JVM-side); a band is ``rows`` consecutive min-hashes, and
two sets sharing any whole band become a candidate.  A pair with similarity
``s`` is a candidate with probability ``1 - (1 - s**rows) ** bands``: with the
default 20 bands of 5 rows that is 0.9997 at ``s = 0.8`` and 0.47 at
``s = 0.5``, falling to nothing for unrelated titles.  Among very many titles that
is still a lot of pairs, so a 64-bit sketch of each set, which bounds how much two
sets differ, sorts most of them out before they are shuffled.  Every candidate left is
checked with the exact Jaccard similarity, so no pair below the threshold is
returned, and a missed true pair is a 1-in-3000 event.

Unlike prefix filtering this does not depend on rare words: titles drawn from
a small vocabulary still spread over many band buckets.  Identical word sets
are collapsed before hashing, so a title repeated in thousands of records is
one set; its resources are paired only in the final output, which must list
those pairs anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibweave.functions import text

# ASCII punctuation, as Python's string.punctuation: ! through /, : through @,
# [ through `, and { through ~.
ASCII_PUNCT = r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]"


def title_words(title) -> F.Column:
    """Lower-cased words split on whitespace, edge punctuation stripped, empty words dropped."""
    words = F.split(F.lower(title), text.WS + "+")
    stripped = F.transform(words, lambda w: F.regexp_replace(w, rf"^{ASCII_PUNCT}+|{ASCII_PUNCT}+$", ""))
    return F.filter(stripped, lambda w: w != "")


def _min_overlap_size(n, t: float):
    """ceil(t * n) for a size column, robust to floating error."""
    return F.ceil(n * F.lit(t) - F.lit(1e-9)).cast("int")


def _sketch(wset) -> F.Column:
    """One bit for each of 64 slots: whether an odd number of the set's words fall into it."""
    def flip(bits, w):
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(w), F.lit(64)).cast("int")))

    return F.aggregate(wset, F.lit(0).cast("long"), flip)


def minhash_bands(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """Per set (set_id, n, sketch): ``bands`` rows with a key that hashes the band and its ``rows`` seeded min-hashes.

    The min-hashes are plain aggregates over the exploded words, so they stay
    in generated code; a set's words are adjacent within a task, so the
    partial aggregation folds them before the shuffle.
    """
    words = sets.select("set_id", "n", "sketch", F.explode("wset").alias("w"))
    mins = words.groupBy("set_id", "n", "sketch").agg(
        *[F.min(F.xxhash64("w", F.lit(seed))).alias(f"m{seed}") for seed in range(bands * rows)]
    )
    band_keys = F.array(*[
        F.xxhash64(F.lit(b), *[f"m{i}" for i in range(b * rows, (b + 1) * rows)]) for b in range(bands)
    ])
    return mins.select("set_id", "n", "sketch", F.explode(band_keys).alias("key"))


def candidate_sets(sets: DataFrame, threshold: float, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs sa < sb of ``sets`` (set_id, wset, n) that share a band and can reach ``threshold``."""
    keyed = minhash_bands(sets.withColumn("sketch", _sketch(F.col("wset"))), bands, rows)
    a = keyed.alias("a")
    b = keyed.alias("b")
    differing = (F.col("a.n") + F.col("b.n")) * F.lit((1 - threshold) / (1 + threshold))
    cond = (
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.set_id") < F.col("b.set_id"))
        & (F.col("b.n") >= _min_overlap_size(F.col("a.n"), threshold))
        & (F.col("a.n") >= _min_overlap_size(F.col("b.n"), threshold))
        & (F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch"))) <= differing + F.lit(1e-9))
    )
    return a.join(b, cond).select(F.col("a.set_id").alias("sa"), F.col("b.set_id").alias("sb")).distinct()


def near_duplicate_titles(titles: DataFrame, threshold: float = 0.8, min_words: int = 3,
                          bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs (iri_a < iri_b) of resources whose title word sets reach ``threshold``.

    ``titles`` has br_iri, title, title_defaulted.  Defaulted titles and
    titles with fewer than ``min_words`` words are left out.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    res = (
        titles.where(~F.col("title_defaulted"))
        .select("br_iri", title_words(F.col("title")).alias("words"))
        .where(F.size("words") >= min_words)
        .select("br_iri", F.array_sort(F.array_distinct("words")).alias("wset"))
        .withColumn("set_id", F.unhex(F.md5(F.array_join("wset", " "))))
    )
    sets = res.groupBy("set_id").agg(F.first("wset").alias("wset")).withColumn("n", F.size("wset"))
    cand = candidate_sets(sets, threshold, bands, rows)
    wa = sets.select(F.col("set_id").alias("sa"), F.col("wset").alias("wa"))
    wb = sets.select(F.col("set_id").alias("sb"), F.col("wset").alias("wb"))
    jac = F.size(F.array_intersect("wa", "wb")) / F.size(F.array_union("wa", "wb"))
    similar = (
        cand.join(wa, "sa")
        .join(wb, "sb")
        .select("sa", "sb", jac.cast("double").alias("jaccard"))
        .where(F.col("jaccard") >= F.lit(threshold) - F.lit(1e-12))
    )

    members = res.select("set_id", "br_iri")
    ra = members.select(F.col("set_id").alias("sa"), F.col("br_iri").alias("ia"))
    rb = members.select(F.col("set_id").alias("sb"), F.col("br_iri").alias("ib"))
    across = similar.join(ra, "sa").join(rb, "sb").select("ia", "ib", "jaccard")
    within = (
        ra.join(rb, (F.col("sa") == F.col("sb")) & (F.col("ia") < F.col("ib")))
        .select("ia", "ib", F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(within).select(
        F.least("ia", "ib").alias("iri_a"), F.greatest("ia", "ib").alias("iri_b"), "jaccard"
    )
