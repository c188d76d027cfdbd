"""Records to graph tables: resources, links, identifier nodes and scheme flags.

Each table is keyed as documented on its builder.  All grouping is partial
(map-side) aggregation, so a hot identifier or OMID is combined before the
shuffle rather than landing whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibweave.functions import ids, text
from bibweave.operators.records import identifier_parse
from bibweave.vocab import DEFAULT_TITLE

LINK_COLUMNS = ["br_iri", "id_iri", "scheme", "literal", "origin"]


def resource_iri(base_iri: str, omid):
    return F.concat(F.lit(base_iri), text.iri_escape(omid))


def identifier_iri(base_iri: str, literal):
    return F.concat(F.lit(base_iri + "id/"), text.iri_escape(literal))


def check_base_iri(base_iri: str) -> str:
    if not base_iri:
        raise ValueError("base IRI is required")
    return base_iri


def resource_build(records: DataFrame, base_iri: str) -> DataFrame:
    """One resource per OMID: IRI, last non-empty title in (source_file, row_no) order, record count.

    A whitespace-only title counts as set here; defaulting happens later.
    """
    check_base_iri(base_iri)
    title = F.col("title")
    order = F.when(title.isNotNull() & (title != ""), F.struct("source_file", "row_no"))
    return (
        records.groupBy("omid")
        .agg(F.max_by(title, order).alias("raw_title"), F.count(F.lit(1)).alias("n_records"))
        .select(resource_iri(base_iri, F.col("omid")).alias("br_iri"), "omid", "raw_title", "n_records")
    )


def title_default(resources: DataFrame, keep: Sequence[str] = ("br_iri",)) -> DataFrame:
    """Final title: a null, empty or whitespace-only raw title becomes ``Untitled``."""
    blank = text.is_blank(F.col("raw_title"))
    return resources.select(
        *keep,
        F.when(blank, F.lit(DEFAULT_TITLE)).otherwise(F.col("raw_title")).alias("title"),
        blank.alias("title_defaulted"),
    )


def identifier_link(records: DataFrame, base_iri: str, parsed: DataFrame | None = None) -> DataFrame:
    """Distinct (resource, scheme, literal) links of well-formed tokens, origin ``input``."""
    check_base_iri(base_iri)
    parsed = identifier_parse(records) if parsed is None else parsed
    return (
        parsed.where("ok")
        .select("omid", "scheme", "literal")
        .distinct()
        .select(
            resource_iri(base_iri, F.col("omid")).alias("br_iri"),
            identifier_iri(base_iri, F.col("literal")).alias("id_iri"),
            "scheme",
            "literal",
            F.lit("input").alias("origin"),
        )
    )


def identifier_build(links: DataFrame) -> DataFrame:
    """One node per distinct (scheme, literal), with the number of resources holding it."""
    return links.groupBy("scheme", "literal").agg(
        F.first("id_iri").alias("id_iri"), F.countDistinct("br_iri").alias("n_resources")
    ).select("id_iri", "scheme", "literal", "n_resources")


def scheme_flags(
    resources: DataFrame, links: DataFrame, classes: Sequence[str] = ids.REQUIRED_CLASSES
) -> DataFrame:
    """Per resource, whether any of its links has a scheme of each required class.

    Resources and link classes are unioned and grouped once by ``br_iri``;
    that is a single shuffle where a join would take two, and a resource
    without links gets all flags false.
    """
    cls = links.select("br_iri", ids.scheme_class(F.col("scheme"), classes).alias("cls")).where(
        F.col("cls").isNotNull()
    )
    both = cls.unionByName(resources.select("br_iri", F.lit(None).cast("string").alias("cls")))
    return both.groupBy("br_iri").agg(
        *[F.coalesce(F.bool_or(F.col("cls") == c), F.lit(False)).alias(f"has_{c}") for c in classes]
    )


def complete_col(classes: Sequence[str] = ids.REQUIRED_CLASSES):
    out = None
    for c in classes:
        out = F.col(f"has_{c}") if out is None else out & F.col(f"has_{c}")
    return out


def incomplete_filter(flags: DataFrame, classes: Sequence[str] = ids.REQUIRED_CLASSES) -> DataFrame:
    """Flag rows of resources lacking at least one required class."""
    return flags.where(~complete_col(classes))


def missing_of(classes: Sequence[str] = ids.REQUIRED_CLASSES):
    return ids.missing_classes({c: F.col(f"has_{c}") for c in classes}, classes)
