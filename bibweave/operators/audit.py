"""Quality reports over a built graph: shared and colliding identifiers,
repeated keys, duplicate titles, identifier clusters, completeness breakdowns.

Grouped reports aggregate partially before the shuffle, so a hot venue ISSN
or a generic title is combined map-side.  The exception is ``shared_identifiers``,
whose rows list every resource that holds an identifier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibweave.functions import ids, text
from bibweave.operators.graph import complete_col, missing_of
from bibweave.operators.components import connected_components
from bibweave.session import checkpoint


def shared_identifiers(links: DataFrame) -> DataFrame:
    """(scheme, literal) pairs held by two or more resources, with all of them listed.

    ``links`` is unique per (br_iri, scheme, literal), so counts need no distinct.
    """
    return (
        links.groupBy("scheme", "literal")
        .agg(
            F.count(F.lit(1)).alias("n_resources"),
            F.array_sort(F.collect_list("br_iri")).alias("resources"),
            F.count_if(F.col("origin") == "enriched").alias("n_enriched"),
        )
        .where(F.col("n_resources") >= 2)
    )


def top_shared_identifiers(links: DataFrame, k: int = 10, classes: Sequence[str] = ids.REQUIRED_CLASSES) -> DataFrame:
    """Per class, the ``k`` pairs held by the most resources (ties: scheme, literal).

    The rank filter lets Spark keep only the top rows of each class inside
    every task before the shuffle (window group limit).
    """
    counts = links.groupBy("scheme", "literal").agg(F.count(F.lit(1)).alias("n_resources")).withColumn(
        "class", ids.class_or_other(F.col("scheme"), classes)
    )
    w = Window.partitionBy("class").orderBy(F.desc("n_resources"), "scheme", "literal")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("class", F.col("rank").cast("int").alias("rank"), "scheme", "literal", "n_resources")
    )


def literal_collisions(links: DataFrame) -> DataFrame:
    """Identifier IRIs minted for two or more distinct (scheme, literal) pairs."""
    return (
        links.groupBy("id_iri")
        .agg(
            F.array_sort(F.collect_set("scheme")).alias("schemes"),
            F.count_distinct("scheme", "literal").alias("n_pairs"),
            F.count_distinct("br_iri").alias("n_resources"),
        )
        .where(F.col("n_pairs") >= 2)
    )


def repeated_omid_report(records: DataFrame, parsed: DataFrame) -> DataFrame:
    """OMIDs with several accepted records: spread, first/last title, token union."""
    pos = F.struct("source_file", "row_no")
    per_omid = (
        records.groupBy("omid")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("source_file").alias("n_files"),
            F.min_by("title", pos).alias("first_title"),
            F.max_by("title", pos).alias("last_title"),
            (F.count_distinct("title") >= 2).alias("titles_differ"),
        )
        .where(F.col("n_records") >= 2)
    )
    tokens = parsed.where("ok").groupBy("omid").agg(F.count_distinct("token").alias("n_tokens_union"))
    return per_omid.join(tokens, "omid", "left").select(
        "omid", "n_records", "n_files", "first_title", "last_title", "titles_differ",
        F.coalesce("n_tokens_union", F.lit(0)).cast("bigint").alias("n_tokens_union"),
    )


def title_duplicate_candidates(titles: DataFrame) -> DataFrame:
    """Normalised titles shared by two or more non-defaulted resources."""
    return (
        titles.where(~F.col("title_defaulted"))
        .groupBy(text.title_key(F.col("title")).alias("title_key"))
        .agg(F.count(F.lit(1)).alias("n_resources"), F.min("br_iri").alias("sample_iri"))
        .where(F.col("n_resources") >= 2)
    )


def identifier_clusters(
    links: DataFrame,
    skip_classes: Sequence[str] = ("issn",),
    classes: Sequence[str] = ids.REQUIRED_CLASSES,
) -> DataFrame:
    """Connected components of resources joined by shared identifiers, however long the chains.

    Each identifier ties its resources to the smallest of them, which a partial
    aggregation finds, so a hot identifier never gathers its resources in one place.
    """
    cls = ids.scheme_class(F.col("scheme"), classes)
    held = links.where(~F.coalesce(cls.isin(list(skip_classes)), F.lit(False))).select("br_iri", "scheme", "literal")
    smallest = held.groupBy("scheme", "literal").agg(F.min("br_iri").alias("b"), F.max("br_iri").alias("last")).where("b < last")
    found = checkpoint(connected_components(held.join(smallest, ["scheme", "literal"]).select(F.col("br_iri").alias("a"), "b")))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return found.join(sizes, "component").select(F.col("node").alias("br_iri"), F.col("component").alias("cluster"), "cluster_size")


def doi_case_variants(links: DataFrame, crosswalk: DataFrame, classes: Sequence[str] = ids.REQUIRED_CLASSES) -> DataFrame:
    """DOI spellings that differ only in letter case, across links and crosswalk."""
    def is_doi(c: str):
        return ids.scheme_class(F.col(c), classes) == "doi"

    doi_links = links.where(is_doi("scheme")).select("br_iri", F.col("literal").alias("doi"))
    spellings = (
        doi_links.select("doi")
        .unionByName(crosswalk.where(is_doi("to_scheme")).select(F.col("to_literal").alias("doi")))
        .unionByName(crosswalk.where(F.col("from_scheme") == "doi").select(F.col("from_key").alias("doi")))
        .where(F.col("doi").isNotNull() & (F.col("doi") != ""))
        .distinct()
        .withColumn("doi_key", F.lower("doi"))
    )
    groups = (
        spellings.groupBy("doi_key")
        .agg(F.array_sort(F.collect_list("doi")).alias("variants"))
        .where(F.size("variants") >= 2)
    )
    holders = (
        doi_links.select("br_iri", F.lower("doi").alias("doi_key"))
        .join(groups.select("doi_key"), "doi_key", "left_semi")
        .groupBy("doi_key")
        .agg(F.count_distinct("br_iri").alias("n_resources"))
    )
    return groups.join(holders, "doi_key", "left").select(
        "doi_key", "variants", F.coalesce("n_resources", F.lit(0)).cast("bigint").alias("n_resources")
    )


def venue_completeness(links: DataFrame, flags: DataFrame, classes: Sequence[str] = ids.REQUIRED_CLASSES) -> DataFrame:
    """Per ISSN literal: resources holding it and how many are complete."""
    issn = links.where(ids.scheme_class(F.col("scheme"), classes) == "issn").select("br_iri", "literal")
    done = flags.select("br_iri", complete_col(classes).alias("complete"))
    return (
        issn.join(done, "br_iri")
        .groupBy(F.col("literal").alias("issn"))
        .agg(
            F.count_distinct("br_iri").alias("n_resources"),
            F.count_distinct(F.when(F.col("complete"), F.col("br_iri"))).alias("n_complete"),
        )
        .withColumn("share_complete", F.col("n_complete") / F.col("n_resources"))
    )


def completeness_by_scheme(
    resources: DataFrame, flags_before: DataFrame, flags_after: DataFrame, classes: Sequence[str] = ids.REQUIRED_CLASSES
) -> DataFrame:
    """Per required class: resources holding it before and after enrichment."""
    before = flags_before.agg(*[F.count_if(f"has_{c}").alias(f"b_{c}") for c in classes])
    after = flags_after.agg(*[F.count_if(f"has_{c}").alias(f"a_{c}") for c in classes])
    total = resources.agg(F.count(F.lit(1)).alias("n"))
    row = before.crossJoin(after).crossJoin(total)
    rows = F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(f"b_{c}").alias("held_before"), F.col(f"a_{c}").alias("held_after"))
        for c in classes
    ])
    return row.select(F.inline(rows), "n").select(
        "class", "held_before", "held_after",
        (F.col("held_after") - F.col("held_before")).alias("added"),
        (F.col("held_after") / F.col("n")).alias("share_after"),
    )


def completeness_by_source_file(records: DataFrame, titled: DataFrame, incomplete: DataFrame) -> DataFrame:
    """Per source file: records, resources, and how many of those end incomplete or untitled."""
    state = titled.select("br_iri", "omid", "title_defaulted").join(
        incomplete.select("br_iri", F.lit(True).alias("is_incomplete")), "br_iri", "left"
    )
    per = records.select("source_file", "omid").join(state, "omid")
    return per.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("omid").alias("n_resources"),
        F.count_distinct(F.when(F.col("is_incomplete"), F.col("omid"))).alias("n_incomplete"),
        F.count_distinct(F.when(F.col("title_defaulted"), F.col("omid"))).alias("n_defaulted"),
    )


def enrichment_delta(
    by_title: DataFrame, by_identifier: DataFrame, flags_before: DataFrame, flags_after: DataFrame,
    classes: Sequence[str] = ids.REQUIRED_CLASSES,
) -> DataFrame:
    """Per enriched resource: classes gained, whether by title, and completeness before and after."""
    found = by_title.select("br_iri", "scheme", F.lit(True).alias("t")).unionByName(
        by_identifier.select("br_iri", "scheme", F.lit(False).alias("t"))
    )
    gained = found.groupBy("br_iri").agg(
        F.array_sort(F.collect_set(ids.class_or_name(F.col("scheme"), classes))).alias("gained"),
        F.bool_or("t").alias("by_title"),
    )
    before = flags_before.select("br_iri", complete_col(classes).alias("complete_before"))
    after = flags_after.select("br_iri", complete_col(classes).alias("complete_after"))
    return gained.join(before, "br_iri").join(after, "br_iri")


def missing_pattern_counts(incomplete: DataFrame, resources: DataFrame, classes: Sequence[str] = ids.REQUIRED_CLASSES) -> DataFrame:
    """Incomplete resources per exact combination of lacking classes."""
    total = resources.agg(F.count(F.lit(1)).alias("n_all"))
    return (
        incomplete.groupBy(F.array_join(missing_of(classes), ",").alias("missing_key"))
        .agg(F.count(F.lit(1)).alias("n_resources"))
        .crossJoin(total)
        .select("missing_key", "n_resources", (F.col("n_resources") / F.col("n_all")).alias("share"))
    )


def identifier_syntax_report(links: DataFrame, classes: Sequence[str] = ids.REQUIRED_CLASSES) -> DataFrame:
    """Per scheme spelling of a required class: links, distinct literals and those breaking the class's syntax.

    Found and read links are counted apart, so a crosswalk that answers
    malformed identifiers shows up on its own.
    """
    cls = ids.scheme_class(F.col("scheme"), classes)
    checked = links.select("scheme", cls.alias("class"), "literal", "origin").where(F.col("class").isNotNull())
    bad = ~ids.literal_well_formed(F.col("class"), F.col("literal"))
    return checked.groupBy("class", "scheme", "origin").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count_distinct("literal").alias("n_literals"),
        F.count_if(bad).alias("n_malformed"),
        F.count_distinct(F.when(bad, F.col("literal"))).alias("n_malformed_literals"),
    )
