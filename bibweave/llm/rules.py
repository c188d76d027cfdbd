"""Quality rules whose thresholds follow from the documents themselves.

Counts are taken from each whole text with SQL functions.  Rates made from them
are summarised in mergeable quantile sketches, one for each language and source, and
a document fails where it lies far outside its group's usual range.  Everything
runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibweave.llm.store import stored

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
GROUP_WEIGHT = 200  # documents at which a group counts as much as its whole language

# Rate, and how far beyond the quartiles it may lie even where they coincide.
RATES = {"word_length": 2.0, "symbols_per_word": 0.2, "repeated_lines_per_word": 0.02}
SPREAD = 4.0  # multiples of the distance between the quartiles


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; a null text has none of each.

    Windows of eight words are compared by a 64-bit hash.  Only texts in which a
    hash occurs twice have theirs sorted.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    last = F.size("__words") - WINDOW
    hashes = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice("__words", i + 1, WINDOW))))
    repeats = F.size(F.array_distinct("__hashes")) < F.size("__hashes")
    ordered = F.when(repeats, F.sort_array(F.transform("__hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))

    def twice(x: Column, k: Column) -> Column:
        return (F.get("__ordered", k - 1)["h"] == x["h"]) | (F.get("__ordered", k + 1)["h"] == x["h"])

    starts = F.sort_array(F.transform(F.filter("__ordered", lambda x, k: F.coalesce(twice(x, k), F.lit(False))), lambda x: x["i"]))
    covered = F.aggregate(
        "__starts",
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    return (
        docs.withColumn("__words", F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != ""))
        .withColumn("__lines", lines)
        .withColumn("__hashes", hashes)
        .withColumn("__ordered", ordered)
        .withColumn("__starts", starts)
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"))
        .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("__words", "__lines", "__hashes", "__ordered", "__starts")
    )


def _rates() -> dict[str, Column]:
    n = F.when(F.col("n_words") > 0, F.col("n_words"))
    return {
        "word_length": F.col("word_chars") / n,
        "symbols_per_word": F.col("n_symbols") / n,
        "repeated_lines_per_word": F.col("n_dup_lines") / n,
    }


def usual_ranges(counts: DataFrame) -> DataFrame:
    """For each lang and source, the lowest and highest usual value of each rate.

    A range lies between that of the group and that of its whole language, the nearer to
    the group's own the more documents it has.  A language's sketch is merged from those
    of its sources, so the documents are summarised only once.
    """
    groups = counts.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(rate).alias(name) for name, rate in _rates().items()]
    )
    languages = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(f"all_{name}") for name in RATES])
    languages = languages.withColumnRenamed("lang", "__lang")
    both = groups.join(languages, F.col("lang").eqNullSafe(F.col("__lang")))
    ranges, own = [], F.col("n") / (F.col("n") + GROUP_WEIGHT)

    def quartile(name: str, q: float) -> Column:
        group, language = (
            F.kll_sketch_get_quantile_double(F.when(F.kll_sketch_get_n_double(s) > 0, F.col(s)), F.lit(q)) for s in (name, f"all_{name}")
        )
        return F.coalesce(own * group + (1 - own) * language, language)

    for name, slack in RATES.items():
        low, high = quartile(name, 0.25), quartile(name, 0.75)
        ranges += [(low - SPREAD * (high - low) - slack).alias(f"{name}_from"), (high + SPREAD * (high - low) + slack).alias(f"{name}_to")]
    return both.select(F.col("lang").alias("__lang"), F.col("source").alias("__source"), *ranges)


def judge_documents(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, the counts, base_failed and kept for each row of ``docs``.

    A text with fewer than 20 words, or with over 30 % of them in repeated windows,
    fails outright.  Others are kept unless a rate is out of their group's range.
    Null languages and sources form groups of their own.
    """
    counts = stored(with_text_counts(docs.select("doc_id", "lang", "source", "text")).drop("text"), "text-counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    usual = reduce(
        Column.__and__, [F.coalesce(rate.between(F.col(f"{name}_from"), F.col(f"{name}_to")), F.lit(True)) for name, rate in _rates().items()]
    )
    same = F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source"))
    return (
        counts.join(usual_ranges(counts), same, "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & usual)
        .select(*counts.columns, "base_failed", "kept")
    )
