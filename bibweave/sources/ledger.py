"""The processed-files ledger and the landing folder's file listing.

The ledger is a text folder with one relative path per line, appended to
after every successful run.  A listing has path, size_bytes, modified_at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from bibweave.functions import text

LEDGER_SCHEMA = "source_file string"
MONTH_PATTERN = r"(?:^|/)dump-(\d{4}-\d{2})(?:/|$)"


def clean_ledger(lines: DataFrame, column: str = "line") -> DataFrame:
    """Strip each line, drop empty ones, keep each path once, as ``source_file``."""
    cleaned = text.strip_ws(F.col(column))
    return lines.select(cleaned.alias("source_file")).where(F.col("source_file") != "").distinct()


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; a missing ledger is empty."""
    try:
        lines = spark.read.text(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise
    return clean_ledger(lines, "value")


def append_ledger(files: DataFrame, path: str) -> None:
    """Append one line per processed file; older lines are kept as they are."""
    files.select(F.col("source_file").alias("value")).write.mode("append").text(path)


def is_csv(path_col) -> F.Column:
    return F.lower(path_col).endswith(".csv")


def csv_candidates(listing: DataFrame) -> DataFrame:
    """Listed files whose name ends in ``.csv`` in any letter case."""
    return listing.where(is_csv(F.col("path"))).select(F.col("path").alias("source_file"), "size_bytes", "modified_at")


def ledger_skip(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidates the ledger does not mark as processed (exact relative path)."""
    return candidates.join(ledger, "source_file", "left_anti")


def file_limit(candidates: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` files in binary path order; None or 0 keeps all."""
    if n is not None and n < 0:
        raise ValueError("file limit must not be negative")
    files = candidates.select("source_file")
    return files.orderBy("source_file").limit(n) if n else files


def _basename(c):
    return F.substring_index(c, "/", -1)


def ledger_orphans(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Ledger paths naming no listed file, with how many listed files share their base name."""
    paths = listing.select(F.col("path").alias("source_file"))
    orphans = ledger.join(paths, "source_file", "left_anti")
    names = listing.groupBy(_basename(F.col("path")).alias("base")).agg(F.count(F.lit(1)).alias("n"))
    return orphans.join(names, _basename(F.col("source_file")) == F.col("base"), "left").select(
        "source_file", F.coalesce("n", F.lit(0)).cast("bigint").alias("basename_matches")
    )


def folder_month(path_col) -> F.Column:
    """``YYYY-MM`` of the first ``dump-YYYY-MM`` folder in the path, else null."""
    m = F.regexp_extract(path_col, MONTH_PATTERN, 1)
    return F.when(m != "", m)


def late_arrivals(listing: DataFrame) -> DataFrame:
    """CSV files modified in a later calendar month than their folder names."""
    files = csv_candidates(listing).withColumn("folder_month", folder_month(F.col("source_file")))
    fm = F.to_date(F.concat(F.col("folder_month"), F.lit("-01")))
    modified = F.to_utc_timestamp("modified_at", F.current_timezone())
    late = (F.year(modified) - F.year(fm)) * 12 + (F.month(modified) - F.month(fm))
    return (
        files.where(F.col("folder_month").isNotNull())
        .withColumn("months_late", late.cast("int"))
        .where(F.col("months_late") >= 1)
        .select("source_file", "folder_month", "modified_at", "months_late")
    )


def backlog_by_month(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per folder month: CSV files, processed, pending and pending bytes."""
    files = csv_candidates(listing).join(ledger.withColumn("done", F.lit(True)), "source_file", "left")
    done = F.coalesce(F.col("done"), F.lit(False))
    return files.groupBy(F.coalesce(folder_month(F.col("source_file")), F.lit("none")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(done).alias("n_processed"),
        F.count_if(~done).alias("n_pending"),
        F.coalesce(F.sum(F.when(~done, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes_pending"),
    )
