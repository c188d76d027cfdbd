"""Intermediate tables in the shared checkpoint folder, and bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibweave.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: what follows rereads the table, also after the loss of
    an executor, and doesn't compute it again.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """About ``bound`` labelled texts at most, chosen by a hash of their id: text and label.

    ``labels`` has doc_id and the column ``label`` (0 or 1).  The result is stored,
    as training reads it more than once.  Only the chosen ids are broadcast.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    share = bound / max(bound, known.count())
    draw = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30))
    chosen = known.where(draw < int(share * (1 << 30)))
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), "labelled")
