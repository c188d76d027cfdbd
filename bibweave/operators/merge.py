"""Merging resources that are the same publication.

Two resources are the same if they share an identifier that only one publication can
have, in any letter case, directly or through others.  The smallest IRI of a group stays;
all links and citations move to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibweave.functions import ids
from bibweave.operators import triples
from bibweave.operators.components import connected_components
from bibweave.operators.graph import LINK_COLUMNS
from bibweave.session import checkpoint
from bibweave.vocab import CITES, DEFAULT_TITLE

# Classes whose identifiers name one publication; an ISSN names a whole journal.
UNIQUE_CLASSES = ("doi", "wikidata", "openalex")


def same_publication(links: DataFrame, classes: Sequence[str] = UNIQUE_CLASSES) -> DataFrame:
    """br_iri and kept_iri of every resource that is the same as another one.

    Each identifier ties its resources to the smallest of them, which a partial
    aggregation finds, so they never gather in one place.
    """
    held = (
        links.select("br_iri", ids.scheme_class(F.col("scheme")).alias("cls"), F.lower("literal").alias("key"))
        .where(F.col("cls").isin(list(classes)) & (F.col("key") != ""))
        .distinct()
    )
    shared = held.groupBy("cls", "key").agg(F.min("br_iri").alias("b"), F.max("br_iri").alias("last")).where("b < last")
    edges = held.join(shared, ["cls", "key"]).select(F.col("br_iri").alias("a"), "b")
    return checkpoint(connected_components(edges)).select(F.col("node").alias("br_iri"), F.col("component").alias("kept_iri"))


def move_iris(table: DataFrame, column: str, moved: DataFrame) -> DataFrame:
    """``table`` with the IRIs in ``column`` replaced by those that ``moved`` (br_iri, kept_iri) gives them."""
    to = moved.where("br_iri <> kept_iri").select(F.col("br_iri").alias(column), F.col("kept_iri").alias("__kept"))
    names = [F.coalesce("__kept", column).alias(column) if c == column else F.col(c) for c in table.columns]
    return table.join(to, column, "left").select(*names)


def merge_titles(titles: DataFrame, moved: DataFrame) -> DataFrame:
    """One title per kept resource: that of the smallest IRI in its group that has one of its own."""
    own = F.when(~F.col("title_defaulted"), F.struct(F.col("was").alias("was"), F.col("title").alias("title")))
    kept = move_iris(titles.withColumn("was", F.col("br_iri")), "br_iri", moved)
    return (
        kept.groupBy("br_iri")
        .agg(F.min(own).alias("first"))
        .select("br_iri", F.coalesce("first.title", F.lit(DEFAULT_TITLE)).alias("title"), F.col("first").isNull().alias("title_defaulted"))
    )


def merged_graph(titles: DataFrame, links: DataFrame, earlier: DataFrame, classes: Sequence[str] = UNIQUE_CLASSES) -> DataFrame:
    """The triples of a graph after merging, with the citations of an ``earlier`` graph moved to the kept resources.

    Citations between merged resources stay, as citations of itself.
    """
    moved = same_publication(links, classes)
    kept_links = move_iris(links, "br_iri", moved).select(*LINK_COLUMNS)
    cited = earlier.where((F.col("predicate") == CITES) & F.col("is_iri")).select(*triples.TRIPLE_COLUMNS).distinct()
    cited = move_iris(move_iris(cited, "subject", moved), "object", moved).distinct()
    return triples.graph_triples(merge_titles(titles, moved), kept_links).unionByName(cited.select(*triples.TRIPLE_COLUMNS))
