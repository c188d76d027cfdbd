"""Ready-made jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibweave.llm import licenses, main_text, mixing, near_copies, neighbours, packing, quality, repeats, rules, toxicity
from bibweave.llm.store import labelled_sample, stored
from bibweave.plans.build import read_table
from bibweave.session import ship_package

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").where(~held_out())


def _scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality; predicted is 1 for those worth keeping."""
    docs = read_table(spark, tables_dir, "documents")
    sample = labelled_sample(docs, training_labels(spark, tables_dir), "quality", quality.TRAINING_ROWS)
    return _scored(docs, quality.quality_score(quality.fit_quality(sample))("text"), 0.5)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; predicted is 1 for those to keep out."""
    docs = read_table(spark, tables_dir, "documents")
    sample = labelled_sample(docs, training_labels(spark, tables_dir), "toxic", toxicity.TRAINING_ROWS)
    return _scored(docs, toxicity.toxicity_score(toxicity.fit_toxicity(sample))("text"), 0.7)


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words, symbols and repeats in every document and say which ones the rules keep."""
    return rules.judge_documents(read_table(spark, tables_dir, "documents")).drop("lang", "source")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path())
    packed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages that occur earlier; report the words lost and a checksum of the words left."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), f"[{rules.SPACE}]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that are near copies of each other, directly or through others."""
    return near_copies.near_copy_groups(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Say how many words of each document go into the mix of sources."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    docs = stored(docs, "sizes")
    targets = mixing.source_targets(docs).withColumnRenamed("source", "__source")
    taken = F.col("size") * mixing.times_taken(F.col("rate"), F.col("doc_id"))
    return docs.join(targets, docs["source"].eqNullSafe(F.col("__source"))).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken")
    )


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the article of every web page."""
    ship_package(spark)
    text = main_text.main_text(main_text.default_model())("html")
    return read_table(spark, tables_dir, "pages").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def license_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Say which licenses every document names and how far they restrict reuse."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 20 nearest vectors of every twentieth one among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(neighbours.index_vectors(vectors), vectors.where("vec_id % 20 = 0"), 20)
