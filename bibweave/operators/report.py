"""Errors, run counts and token-level reports of a build."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibweave.functions import ids
from bibweave.operators.graph import resource_iri

ERROR_SCHEMA = "stage string, source_file string, row_no bigint, pos int, item string, reason string"
ERROR_COLUMNS = ["stage", "source_file", "row_no", "pos", "item", "reason"]


def error_collect(parsed: DataFrame) -> DataFrame:
    """One ``missing_colon`` error per malformed token occurrence; the resource is kept."""
    return parsed.where(~F.col("ok")).select(
        F.lit("build").alias("stage"),
        "source_file",
        "row_no",
        "pos",
        F.col("token").alias("item"),
        F.lit("missing_colon").alias("reason"),
    )


def missing_keys(records: DataFrame) -> DataFrame:
    """One ``missing_omid`` error per supplied record without a key; such a record isn't built."""
    return records.select(
        F.lit("build").alias("stage"),
        "source_file",
        "row_no",
        F.lit(None).cast("int").alias("pos"),
        F.col("title").alias("item"),
        F.lit("missing_omid").alias("reason"),
    )


def record_outcomes(supplied: DataFrame, base_iri: str) -> DataFrame:
    """What became of each supplied record: its resource, its links, its malformed tokens, or why it wasn't built.

    ``supplied`` has source_file, row_no, omid and others.  A rejected record has no
    links and no malformed tokens of its own.
    """
    built = F.coalesce(F.col("omid") != "", F.lit(False))
    tokens = F.when(built & F.col("others").isNotNull(), F.col("others")).otherwise(F.array().cast("array<string>"))
    well = F.filter(tokens, lambda t: ids.colon_at(t) > 0)
    return supplied.select(
        "source_file",
        "row_no",
        F.when(built, resource_iri(base_iri, F.col("omid"))).alias("br_iri"),
        F.size(F.array_distinct(well)).cast("bigint").alias("n_links"),
        (F.size(tokens) - F.size(well)).cast("bigint").alias("n_malformed"),
        F.when(~built, F.lit("missing_omid")).alias("reason"),
    )


def file_outcomes(listed: DataFrame, rows: DataFrame, records: DataFrame, errors: DataFrame) -> DataFrame:
    """What became of each listed file: status, data rows, rows with undecodable text, and records.

    ``rows`` are the rows that were used and ``errors`` those of the scan.  Each part is
    one count per row, so a single grouping by file puts them together.
    """
    def counts(table: DataFrame, **ones: bool) -> DataFrame:
        names = ("broken", "n_rows", "n_damaged", "n_records")
        return table.select("source_file", *[F.lit(int(ones.get(n, False))).alias(n) for n in names])

    damaged, broken = errors.where("reason = 'invalid_utf8'"), errors.where("reason = 'unreadable_file'")
    facts = (
        counts(listed)
        .unionByName(counts(rows, n_rows=True))
        .unionByName(counts(damaged, n_rows=True, n_damaged=True))
        .unionByName(counts(records, n_records=True))
        .unionByName(counts(broken, broken=True))
    )
    sums = facts.groupBy("source_file").agg(*[F.sum(c).alias(c) for c in ("broken", "n_rows", "n_damaged", "n_records")])
    return sums.select("source_file", F.when(F.col("broken") > 0, "unreadable").otherwise("read").alias("status"), "n_rows", "n_damaged", "n_records")


def error_sample(errors: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` errors by (source_file, row_no, pos); a top-k, not a full sort."""
    return errors.orderBy("source_file", "row_no", "pos").limit(n).select(*ERROR_COLUMNS)


def malformed_token_report(errors: DataFrame) -> DataFrame:
    """Per distinct malformed token: occurrences, records, files, first file."""
    return errors.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_occurrences"),
        F.count_distinct("source_file", "row_no").alias("n_records"),
        F.count_distinct("source_file").alias("n_files"),
        F.min("source_file").alias("first_file"),
    )


def scheme_histogram(parsed: DataFrame, classes: Sequence[str] = ids.REQUIRED_CLASSES) -> DataFrame:
    """Per exact scheme spelling: its class, token occurrences, records and distinct literals."""
    return (
        parsed.where("ok")
        .groupBy("scheme")
        .agg(
            F.count(F.lit(1)).alias("n_tokens"),
            F.count_distinct("source_file", "row_no").alias("n_records"),
            F.count_distinct("literal").alias("n_distinct_literals"),
        )
        .select("scheme", ids.scheme_class(F.col("scheme"), classes).alias("class"), "n_tokens", "n_records",
                "n_distinct_literals")
    )


def scheme_classify(parsed: DataFrame, links: DataFrame, classes: Sequence[str] = ids.REQUIRED_CLASSES) -> DataFrame:
    """Every scheme seen in well-formed tokens, its class and its number of links."""
    seen = parsed.where("ok").select("scheme").distinct()
    counted = links.groupBy("scheme").agg(F.count(F.lit(1)).alias("n_links"))
    return seen.join(counted, "scheme", "left").select(
        "scheme",
        ids.scheme_class(F.col("scheme"), classes).alias("class"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
    )


def run_summary(build, with_triples: bool = True) -> DataFrame:
    """The run's headline counts as one row.

    Each count is a global aggregate of its own table; the one-row results
    are put side by side with cross joins of single rows.
    """
    complete = build.complete()
    parts = [
        build.records.agg(F.count(F.lit(1)).alias("created_br")),
        build.titled_resources.agg(
            F.count(F.lit(1)).alias("n_resources"),
            F.count_if("title_defaulted").alias("titles_defaulted"),
        ),
        build.errors().agg(F.count(F.lit(1)).alias("n_errors")),
        build.links.agg(F.count(F.lit(1)).alias("links_input")),
        build.enriched_links.agg(F.count_if(F.col("origin") == "enriched").alias("new_ids")),
        build.flags_before.agg(F.count_if(complete).alias("complete_before")),
        build.flags_after.agg(F.count_if(complete).alias("complete_after")),
    ]
    if with_triples:
        parts.append(build.triples.agg(F.count(F.lit(1)).alias("n_triples")))
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    cols = ["created_br", "n_resources", "n_errors", "titles_defaulted", "links_input", "new_ids",
            "complete_before", "complete_after",
            (F.col("n_resources") - F.col("complete_after")).alias("incomplete_after")]
    if with_triples:
        cols.append("n_triples")
    return out.select(*cols)
