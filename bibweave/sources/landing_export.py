"""Enriched records as CSV files in the format of the landing folder.

Tools that read such files get the found identifiers too, and so does this library: the
written files build the same resources, titles and links again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibweave.functions import ids, text

METADATA_COLUMNS = ("author", "pub_date", "venue", "type", "publisher")
CSV_COLUMNS = ("id", "title", *METADATA_COLUMNS)


def last_metadata(rows: DataFrame) -> DataFrame:
    """Per omid, the last non-empty value of each further column in (source_file, row_no) order."""
    position = F.struct("source_file", "row_no")
    keyed = rows.withColumn("omid", ids.omid_of(text.tokens(F.col("id")))).where("omid <> ''")
    return keyed.groupBy("omid").agg(*[F.max_by(c, F.when(F.col(c) != "", position)).alias(c) for c in METADATA_COLUMNS])


def reads_back():
    """Whether a link, written as ``scheme:literal`` among other tokens, is read as the same link."""
    spaced = F.col("scheme").rlike(text.WS) | F.col("literal").rlike(text.WS)
    return ~(spaced | F.col("scheme").contains(":") | (F.concat("scheme", F.lit(":")) == ids.OMID_PREFIX))


def landing_rows(rows: DataFrame, titled: DataFrame, links: DataFrame) -> DataFrame:
    """One row per resource with the columns of a landing file.

    ``rows`` are the metadata rows with all their columns, ``titled`` has br_iri, omid,
    title and title_defaulted.  Links that wouldn't read back are left out.
    """
    token = F.concat("scheme", F.lit(":"), "literal")
    tokens = links.where(reads_back()).groupBy("br_iri").agg(F.sort_array(F.collect_set(token)).alias("tokens"))
    key = F.concat(F.lit(ids.OMID_PREFIX), F.col("omid"))
    return (
        titled.join(tokens, "br_iri", "left")
        .join(last_metadata(rows), "omid", "left")
        .select(F.concat_ws(" ", key, "tokens").alias("id"), F.when(~F.col("title_defaulted"), F.col("title")).alias("title"), *METADATA_COLUMNS)
    )


def left_out(links: DataFrame) -> DataFrame:
    """One ``not_writable`` error row per link that a CSV file can't hold."""
    return links.where(~reads_back()).select(
        F.lit("export").alias("stage"), F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("bigint").alias("row_no"),
        F.lit(None).cast("int").alias("pos"), F.concat("br_iri", F.lit(" "), "scheme", F.lit(":"), "literal").alias("item"),
        F.lit("not_writable").alias("reason"),
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header each; values stay as they are, spaces and line breaks included."""
    rows.write.mode("overwrite").csv(
        path, header=True, quoteAll=True, escape='"', encoding="UTF-8", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows that :func:`write_csv` wrote; an empty field is null."""
    schema = ", ".join(f"{c} string" for c in CSV_COLUMNS)
    rows = spark.read.csv(path, schema=schema, header=True, multiLine=True, escape='"', encoding="UTF-8")
    return rows.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in CSV_COLUMNS])
