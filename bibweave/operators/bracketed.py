"""Identifiers that free-text columns name in brackets, as in ``Some Journal [issn:1234-5678]``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibweave.functions import ids, text
from bibweave.operators.graph import identifier_iri, resource_iri

_CLOSING = rf"(?s)\A(.*)\[([^\[]*)\]{text.WS}*\z"


def name_part(value: Column) -> Column:
    """What stands before the closing brackets, trimmed; the whole text if there are none."""
    named = F.regexp_extract(value, _CLOSING, 1)
    return text.strip_ws(F.when(value.rlike(_CLOSING), named).otherwise(value))


def bracketed_ids(value: Column, scheme: str) -> Column:
    """Literals of ``scheme``, in any letter case, between the last ``[`` and a ``]`` that ends the text."""
    found = F.filter(text.tokens(F.regexp_extract(value, _CLOSING, 2)), lambda t: F.lower(t).startswith(f"{scheme}:"))
    return F.filter(F.transform(found, lambda t: t.substr(len(scheme) + 2, 1 << 30)), lambda t: t != "")


def _records_with(rows: DataFrame, column: str) -> DataFrame:
    """source_file, row_no, omid and one more column of the rows that make records."""
    keyed = rows.select("source_file", "row_no", ids.omid_of(text.tokens(F.col("id"))).alias("omid"), column)
    return keyed.where(F.col("omid") != "")


def venue_issn_links(rows: DataFrame, links: DataFrame, base_iri: str) -> DataFrame:
    """Links to the ISSNs that a resource's own records name as its venue, for resources that have none.

    ``rows`` has source_file, row_no, id and venue.  The check digit isn't verified.
    """
    named = _records_with(rows, "venue").select("omid", F.explode(bracketed_ids(F.col("venue"), "issn")).alias("literal")).distinct()
    found = named.select(
        resource_iri(base_iri, F.col("omid")).alias("br_iri"),
        identifier_iri(base_iri, F.col("literal")).alias("id_iri"),
        F.lit("issn").alias("scheme"),
        "literal",
        F.lit("enriched").alias("origin"),
    )
    return found.join(links.where(ids.scheme_class(F.col("scheme")) == "issn").select("br_iri"), "br_iri", "left_anti")


def author_links(rows: DataFrame, base_iri: str) -> DataFrame:
    """Authors of each resource in order: br_iri, pos (from 1), name and orcid.

    They come from the last record that names any, split at ``;``.  ``rows`` has
    source_file, row_no, id and author.
    """
    named = _records_with(rows, "author").where(~text.is_blank(F.col("author")))
    last = named.groupBy("omid").agg(F.max_by("author", F.struct("source_file", "row_no")).alias("author"))
    entries = F.filter(F.split("author", ";"), lambda a: ~text.is_blank(a))
    name = name_part(F.col("entry"))
    return last.select(resource_iri(base_iri, F.col("omid")).alias("br_iri"), F.posexplode(entries).alias("p", "entry")).select(
        "br_iri",
        (F.col("p") + 1).cast("int").alias("pos"),
        F.when(name != "", name).alias("name"),
        F.get(bracketed_ids(F.col("entry"), "orcid"), F.lit(0)).alias("orcid"),
    )
