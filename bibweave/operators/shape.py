"""Checking a stored graph against the shape that the graph builder gives and expects.

A resource has a type and one title, and points to identifiers; an identifier has a type,
a scheme and a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibweave.functions import text
from bibweave.vocab import DCT_TITLE, EXPRESSION_CLASS, HAS_IDENTIFIER, HAS_LITERAL, IDENTIFIER_CLASS, RDF_TYPE, USES_SCHEME


def shape_problems(triples: DataFrame) -> DataFrame:
    """One row per node and problem: node_iri, problem.  A sound graph gives none.

    * ``no_title``, ``several_titles``: a resource whose titles that aren't blank are none
      or differ;
    * ``no_scheme``, ``no_literal``: an identifier without one;
    * ``no_type``: something that has an identifier but isn't a resource;
    * ``missing_identifier``: something that is pointed to as an identifier but isn't one.

    Titles and literals must be literals, all other objects IRIs.  Each triple says one
    thing about its subject, and a link also one about its object.  So one grouping by node
    finds everything, with little left of a much used identifier after its partial step.
    """
    p, is_iri = F.col("predicate"), F.col("is_iri")
    has_link = is_iri & (p == HAS_IDENTIFIER)
    facts = F.array(
        F.struct(
            F.col("subject").alias("node_iri"),
            (is_iri & (p == RDF_TYPE) & (F.col("object") == EXPRESSION_CLASS)).alias("resource"),
            (is_iri & (p == RDF_TYPE) & (F.col("object") == IDENTIFIER_CLASS)).alias("identifier"),
            (is_iri & (p == USES_SCHEME)).alias("scheme"),
            (~is_iri & (p == HAS_LITERAL)).alias("literal"),
            F.when(~is_iri & (p == DCT_TITLE) & ~text.is_blank(F.col("object")), F.col("object")).alias("title"),
            has_link.alias("links"),
            F.lit(False).alias("linked"),
        )
    )
    no = F.lit(False)
    target = F.struct(
        F.col("object").alias("node_iri"), no.alias("resource"), no.alias("identifier"), no.alias("scheme"), no.alias("literal"),
        F.lit(None).cast("string").alias("title"), no.alias("links"), F.lit(True).alias("linked"),
    )
    flags = ("resource", "identifier", "scheme", "literal", "links", "linked")
    nodes = (
        triples.select(F.inline(F.when(has_link, F.concat(facts, F.array(target))).otherwise(facts)))
        .groupBy("node_iri")
        .agg(*[F.bool_or(f).alias(f) for f in flags], F.min("title").alias("first"), F.max("title").alias("last"))
    )
    problems = {
        "no_title": F.col("resource") & F.col("first").isNull(),
        "several_titles": F.col("resource") & (F.col("first") < F.col("last")),
        "no_scheme": F.col("identifier") & ~F.col("scheme"),
        "no_literal": F.col("identifier") & ~F.col("literal"),
        "no_type": F.col("links") & ~F.col("resource"),
        "missing_identifier": F.col("linked") & ~F.col("identifier"),
    }
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in problems.items()]))
    return nodes.select("node_iri", F.explode(found).alias("problem"))
