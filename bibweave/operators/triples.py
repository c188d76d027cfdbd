"""Graph tables to RDF triples, triple patterns, unions and subgraphs.

A triple table has columns subject, predicate, object, is_iri, datatype.
Literals carry ``is_iri = false`` and a datatype IRI; IRIs carry a null
datatype.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibweave.functions import text
from bibweave.session import checkpoint
from bibweave.vocab import (
    DATACITE,
    DCT_TITLE,
    EXPRESSION_CLASS,
    HAS_IDENTIFIER,
    HAS_LITERAL,
    IDENTIFIER_CLASS,
    RDF_TYPE,
    RDFS_LABEL,
    USES_SCHEME,
    XSD_STRING,
)

TRIPLE_COLUMNS = ["subject", "predicate", "object", "is_iri", "datatype"]
TRIPLE_SCHEMA = "subject string, predicate string, object string, is_iri boolean, datatype string"


def _iri_triple(s, p: str, o):
    return F.struct(
        s.alias("subject"), F.lit(p).alias("predicate"), o.alias("object"),
        F.lit(True).alias("is_iri"), F.lit(None).cast("string").alias("datatype"),
    )


def _lit_triple(s, p: str, o):
    return F.struct(
        s.alias("subject"), F.lit(p).alias("predicate"), o.alias("object"),
        F.lit(False).alias("is_iri"), F.lit(XSD_STRING).alias("datatype"),
    )


def resource_triples(titles: DataFrame) -> DataFrame:
    """Type and title of each resource; unique per resource, so no deduplication."""
    br = F.col("br_iri")
    return titles.select(
        F.inline(F.array(_iri_triple(br, RDF_TYPE, F.lit(EXPRESSION_CLASS)), _lit_triple(br, DCT_TITLE, F.col("title"))))
    )


def _node_parts(labels: bool):
    i = F.col("id_iri")
    parts = [
        _iri_triple(i, RDF_TYPE, F.lit(IDENTIFIER_CLASS)),
        _iri_triple(i, USES_SCHEME, F.concat(F.lit(DATACITE), text.iri_escape(F.col("scheme")))),
        _lit_triple(i, HAS_LITERAL, F.col("literal")),
    ]
    if labels:
        parts.append(_lit_triple(i, RDFS_LABEL, F.concat(F.lit("identifier "), F.col("literal"))))
    return parts


def expand_links(links: DataFrame, labels: bool = False) -> DataFrame:
    """The edge of each link and the triples of its identifier node, repeated for every holder."""
    return links.select(F.inline(F.array(_iri_triple(F.col("br_iri"), HAS_IDENTIFIER, F.col("id_iri")), *_node_parts(labels))))


def link_triples(links: DataFrame, labels: bool = False) -> DataFrame:
    """Link edges and identifier-node triples, deduplicated.

    Each link expands to its edge and the three (or four, with labels)
    triples of its identifier node; one distinct over that expansion is a
    single shuffle, and its map-side half folds repeats of a hot identifier
    before they leave the task.
    """
    return expand_links(links, labels).distinct()


def edge_triples(links: DataFrame) -> DataFrame:
    """The resource-to-identifier edges of ``links``, deduplicated."""
    return links.select(F.inline(F.array(_iri_triple(F.col("br_iri"), HAS_IDENTIFIER, F.col("id_iri"))))).distinct()


def node_triples(links: DataFrame, labels: bool = False) -> DataFrame:
    """The identifier-node triples of the nodes ``links`` reference, deduplicated."""
    return links.select(F.inline(F.array(*_node_parts(labels)))).distinct()


def graph_triples(titles: DataFrame, links: DataFrame, labels: bool = False) -> DataFrame:
    """All triples of a graph given its final titles and its links, as a set."""
    return resource_triples(titles).unionByName(link_triples(links, labels))


def updated_graph(earlier: DataFrame, titles: DataFrame, links: DataFrame) -> DataFrame:
    """An earlier graph brought up to date: all its triples, but for the titles of resources, and those of ``titles`` and ``links``.

    Citations, labels and identifiers that nothing uses stay.  All parts are made one set
    in a single step.
    """
    is_title = F.col("predicate") == DCT_TITLE
    others = earlier.where(is_title).join(titles.select(F.col("br_iri").alias("subject")), "subject", "left_anti")
    return graph_union(earlier.where(~is_title), others, resource_triples(titles), expand_links(links))


def triple_match(
    triples: DataFrame,
    s: str | None = None,
    p: str | None = None,
    o: str | None = None,
    o_is_iri: bool | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Triples matching a pattern; None leaves a term unbound.

    A bound object needs ``o_is_iri`` too, so an IRI never matches a literal
    with the same text.  The filters reach the scan.
    """
    if o is not None and o_is_iri is None:
        raise ValueError("say with o_is_iri whether the object is an IRI or a literal")
    cond = F.lit(True)
    if s is not None:
        cond = cond & (F.col("subject") == s)
    if p is not None:
        cond = cond & (F.col("predicate") == p)
    if o is not None:
        cond = cond & (F.col("object") == o)
    if o_is_iri is not None:
        cond = cond & (F.col("is_iri") == F.lit(o_is_iri))
    out = triples.where(cond).select(*TRIPLE_COLUMNS)
    return out.distinct() if distinct else out


def graph_union(*graphs: DataFrame) -> DataFrame:
    """Set union over all five columns."""
    out = graphs[0].select(*TRIPLE_COLUMNS)
    for g in graphs[1:]:
        out = out.unionByName(g.select(*TRIPLE_COLUMNS))
    return out.distinct()


def incomplete_subgraph(graph: DataFrame, incomplete: DataFrame) -> DataFrame:
    """Triples whose subject, or IRI object, is an incomplete resource (one hop).

    ``graph`` must be a set of triples, best a written one; ``incomplete`` has a ``br_iri`` column.
    Two equi semi-joins replace an OR condition (which would plan a nested
    loop).  Very many triples share an object: a class, or an identifier that
    many resources hold.  So each distinct object is looked up once, and only
    the objects found, which are written first, meet the triples.  Incoming
    edges whose subject is itself incomplete are already in the outgoing half,
    so an anti-join replaces a distinct over the whole result.
    """
    keys = incomplete.select("br_iri").distinct()
    out_edges = graph.join(keys.withColumnRenamed("br_iri", "subject"), "subject", "left_semi")
    links = graph.where("is_iri")
    referenced = checkpoint(links.select("object").distinct().join(keys.withColumnRenamed("br_iri", "object"), "object", "left_semi"))
    in_edges = links.join(referenced, "object", "left_semi").join(keys.withColumnRenamed("br_iri", "subject"), "subject", "left_anti")
    return out_edges.select(*TRIPLE_COLUMNS).unionByName(in_edges.select(*TRIPLE_COLUMNS))
