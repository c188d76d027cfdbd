"""Mix sources to target weights by repeating documents.

Each source gets a share of all words by its weight, but never more than
``max_repeats`` times what it holds; what it can't use goes to the others, again
by weight.  A source's repetition rate is its target over its size.  A document
is taken ``floor(rate)`` times, plus once more with the fraction as probability,
decided by a hash of its id, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibweave.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
SEED = 17


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.length(F.regexp_replace(F.regexp_replace(text, WORD, "w"), r"[\x20\x09-\x0D]+", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source_size, target and rate.

    ``sizes`` needs columns source and size.  Sources in code point order, null
    last, weigh ``weights`` in turn.  Only the one row per source is ordered
    as a whole; the documents are summed before that.  The rate of a source
    without a word is 1.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    # Sources reach their cap in the order of cap over weight.  One is capped if an
    # equal level for all that are not capped before it would lift it that far.
    before = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    zero = F.lit(0.0)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), zero)
    weighing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), zero)
    open_ = F.when(~F.col("capped"), F.lit(1.0)).otherwise(zero)
    level = (F.sum("source_size").over(everything) - F.sum(F.col("cap") * (1 - open_)).over(everything)) / F.sum(
        F.col("weight") * open_
    ).over(everything)
    return (
        per.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("capped", F.col("cap") * weighing <= left * F.col("weight"))
        .withColumn("target", F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * level))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
        .select("source", "source_size", "target", "rate")
    )


def times_taken(rate: Column, key: Column, seed: int = SEED) -> Column:
    """How often a document with this key is taken at this rate."""
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source, any others), each as often as the mix takes it.

    Null texts hold no word; rows with equal ids are drawn alike.  An empty table
    gives an empty one.
    """
    targets = source_targets(docs.select("source", word_count(F.col("text")).alias("size")), weights, max_repeats)
    # Stored, so that Spark knows its size: while that is small, texts needn't move to their source's rate.
    rates = stored(targets.select(F.col("source").alias("__source"), F.col("rate").alias("__rate")), "source-rates")
    taken = times_taken(F.col("__rate"), F.col("doc_id"), seed)
    return (
        docs.join(rates, docs["source"].eqNullSafe(F.col("__source")))
        .withColumn("__copy", F.explode(F.when(taken > 0, F.sequence(F.lit(1), taken)).otherwise(F.array().cast("array<int>"))))
        .select(*[docs[c] for c in docs.columns])
    )
