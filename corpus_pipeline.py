"""Turn a table of documents into packed training sequences, in five stages.

Each stage takes what the one before it kept.  ``run`` writes every stage's result as
Parquet to the shared checkpoint folder and reads it back for the next one.  An empty
table passes through all stages.  A document without text counts as an empty one: the
classifier scores it like any other, it has no copies, is in the mix once if at all, and
gives a piece that holds only the separator.  Rows that share an id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibweave.llm import mixing, near_copies, packing, quality, queries, repeats
from bibweave.llm.store import labelled_sample, stored
from bibweave.plans.build import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    sample = labelled_sample(docs, queries.training_labels(spark, tables_dir), "quality", quality.TRAINING_ROWS)
    score = quality.quality_score(quality.fit_quality(sample))
    return docs.where(score("text") >= 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    others = near_copies.near_copy_groups(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that an earlier document, or the same one, has already."""
    cut = repeats.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every piece of every document its place in a sequence of 2048 tokens.

    ``ids`` holds a piece's tokens, four bytes each with the lowest first.  All pieces of
    a sequence, in order of their offset, make it up without a gap.
    """
    return packing.pack(packing.token_pieces(docs, queries.tokenizer_path()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
