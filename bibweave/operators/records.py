"""Metadata rows to records: selection, tokenising, record keys, parsed tokens.

Every function maps DataFrames to DataFrames and stays narrow except for the
one deduplication of re-delivered rows, which shuffles a four-column
projection, not the full row, before any per-row parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibweave.functions import ids, text

ROW_KEY = ["source_file", "row_no"]
ROW_COLUMNS = ["source_file", "row_no", "id", "title"]


def _present(rows: DataFrame, name: str):
    return F.col(name) if name in rows.columns else F.lit(None).cast("string")


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One row per (source_file, row_no): re-delivered copies collapse to one.

    Re-deliveries are exact copies, so a plain ``distinct`` over the four
    projected columns is enough; it groups on keys alone and plans as a hash
    aggregate, where keeping one arbitrary copy would need string buffers
    and a sort-based aggregate.  An absent ``id`` or ``title`` column reads
    as null.
    """
    projected = rows.select(
        "source_file", "row_no", _present(rows, "id").alias("id"), _present(rows, "title").alias("title")
    )
    return projected.distinct()


def row_select(rows: DataFrame) -> DataFrame:
    """Rows that carry an id value (blank counts), as stored."""
    return distinct_rows(rows).where(F.col("id").isNotNull() & (F.col("id") != ""))


def id_tokens(rows: DataFrame) -> DataFrame:
    """One row per whitespace-separated token of each id, with 1-based position."""
    return (
        row_select(rows)
        .select("source_file", "row_no", F.posexplode(text.tokens(F.col("id"))).alias("p", "token"))
        .select("source_file", "row_no", (F.col("p") + 1).cast("int").alias("pos"), "token")
    )


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.select(
        "source_file",
        "row_no",
        text.tokens(_present(rows, "id")).alias("tokens"),
        _present(rows, "title").alias("title"),
    ).select("*", ids.omid_of(F.col("tokens")).alias("omid"))


def record_extract(rows: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Records of rows whose last ``omid:`` token has a non-empty key.

    Rows without a key are dropped without an error.  ``deduplicate=False``
    is for inputs already unique per (source_file, row_no), such as a scan.
    Re-delivered copies collapse first, so the tokenising runs after that
    shuffle, spread over all its partitions.
    """
    source = distinct_rows(rows) if deduplicate else rows
    return (
        _keyed(source)
        .where(F.col("omid").isNotNull() & (F.col("omid") != ""))
        .select("source_file", "row_no", "omid", ids.other_ids(F.col("tokens")).alias("others"), "title")
    )


def superseded_keys(rows: DataFrame) -> DataFrame:
    """Earlier ``omid:`` tokens of a record, each mapped to the key that wins."""
    keyed = _keyed(rows).where(F.col("omid").isNotNull() & (F.col("omid") != ""))
    keys = ids.omid_tokens(F.col("tokens"))
    earlier = F.slice(keys, 1, F.size(keys) - 1)
    olds = F.array_distinct(
        F.filter(
            F.transform(earlier, lambda t: t.substr(len(ids.OMID_PREFIX) + 1, 1 << 30)), lambda k: k != ""
        )
    )
    return (
        keyed.where(F.size(keys) > 1)
        .select("source_file", "row_no", F.explode(olds).alias("old_omid"), "omid")
        .dropDuplicates(["source_file", "row_no", "old_omid"])
    )


def identifier_parse(records: DataFrame) -> DataFrame:
    """One row per element of ``others``: scheme and literal split at the first colon."""
    return (
        records.select("source_file", "row_no", "omid", F.posexplode("others").alias("p", "token"))
        .select(
            "source_file",
            "row_no",
            "omid",
            (F.col("p") + 1).cast("int").alias("pos"),
            "token",
            ids.scheme_of(F.col("token")).alias("scheme"),
            ids.literal_of(F.col("token")).alias("literal"),
            (ids.colon_at(F.col("token")) > 0).alias("ok"),
        )
    )


def record_limit(records: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` records in (source_file, row_no) order; None or 0 keeps all."""
    if n is not None and n < 0:
        raise ValueError("record limit must not be negative")
    if not n:
        return records
    return records.orderBy("source_file", "row_no").limit(n)
