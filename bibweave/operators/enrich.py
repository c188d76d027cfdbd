"""Filling in missing identifiers from a crosswalk, as bulk joins.

A crosswalk row answers a lookup key (a normalised title or a
``scheme:literal``) with another identifier.  Enrichment runs in rounds:

* round 1 looks up each resource's normalised title;
* round 2 looks up every identifier held after round 1;
* :func:`enrich_until_stable` keeps repeating round 2 until nothing changes.

A round only adds classes the resource does not hold yet (the class of an
unclassified scheme is its own name), at most one link per resource and
class, and never changes an existing link.  Among competing answers the
lowest priority wins (null last), then the smallest literal, then the
smallest answered scheme.

Scale: the crosswalk is first reduced to its best answer per (key, class)
with a partial aggregation, so a generic title with thousands of answers
contributes a handful of rows to the join.  Hot keys (a venue ISSN held by a
large share of resources) stay on the big side of the join, where adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

import itertools

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibweave.functions import ids, text
from bibweave.operators.graph import LINK_COLUMNS, identifier_iri
from bibweave.session import checkpoint

TITLE_SCHEME = "title"


def usable_answers(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk rows that can be used: a key and a non-empty answered literal."""
    return crosswalk.where(
        F.col("from_key").isNotNull() & F.col("to_literal").isNotNull() & (F.col("to_literal") != "")
    )


def _rank(priority="priority", literal="to_literal", scheme="to_scheme"):
    """Sort key of an answer: priority (null last), literal, scheme."""
    return F.struct(
        F.col(priority).isNull().alias("no_priority"),
        F.col(priority).alias("priority"),
        F.col(literal).alias("to_literal"),
        F.col(scheme).alias("to_scheme"),
    )


def best_answers(crosswalk: DataFrame, classes: Sequence[str] = ids.REQUIRED_CLASSES) -> DataFrame:
    """Best usable answer per (from_scheme, from_key, answered class).

    Columns: from_scheme, from_key, cls, to_scheme, to_literal, priority.
    """
    return (
        usable_answers(crosswalk)
        .select(
            "from_scheme",
            "from_key",
            ids.class_or_name(F.col("to_scheme"), classes).alias("cls"),
            _rank().alias("r"),
        )
        .groupBy("from_scheme", "from_key", "cls")
        .agg(F.min("r").alias("r"))
        .select("from_scheme", "from_key", "cls", "r.to_scheme", "r.to_literal", "r.priority")
    )


def _as_links(chosen: DataFrame, base_iri: str) -> DataFrame:
    return chosen.select(
        "br_iri",
        identifier_iri(base_iri, F.col("to_literal")).alias("id_iri"),
        F.col("to_scheme").alias("scheme"),
        F.col("to_literal").alias("literal"),
        F.lit("enriched").alias("origin"),
    )


def _pick_unheld(cand: DataFrame, held: DataFrame, classes: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Best candidate per (resource, class), for classes the resource does not hold.

    Candidates and held classes are unioned and grouped once on
    ``(br_iri, cls)``: a single shuffle stands in for an anti-join (a distinct
    and a join) followed by a group-by.  It comes before the grouping, so that
    the sort for it is spread evenly: a task that joined an identifier which
    very many resources hold would otherwise sort all of their answers.
    """
    rank = F.struct(
        F.col("priority").isNull().alias("no_priority"), F.col("priority").alias("priority"),
        F.col("to_literal").alias("to_literal"), F.col("to_scheme").alias("to_scheme"),
        *[F.col(c).alias(c) for c in carry],
    )
    c = cand.select("br_iri", "cls", rank.alias("r"), F.lit(False).alias("held"))
    h = held.select(
        "br_iri", ids.class_or_name(F.col("scheme"), classes).alias("cls"),
        F.lit(None).cast(c.schema["r"].dataType).alias("r"), F.lit(True).alias("held"),
    )
    return (
        c.unionByName(h)
        .repartition("br_iri", "cls")
        .groupBy("br_iri", "cls")
        .agg(F.min("r").alias("r"), F.bool_or("held").alias("held"))
        .where(~F.col("held") & F.col("r").isNotNull())
        .select("br_iri", "cls", "r.to_scheme", "r.to_literal", "r.priority", *[f"r.{c}" for c in carry])
    )


def title_candidates(
    titles: DataFrame, links: DataFrame, best: DataFrame, classes: Sequence[str] = ids.REQUIRED_CLASSES
) -> DataFrame:
    """Chosen title answers per resource and class, before turning them into links.

    ``titles`` has br_iri, title, title_defaulted; ``best`` comes from
    :func:`best_answers`.  Columns: br_iri, cls, to_scheme, to_literal,
    priority, from_key, from_scheme.
    """
    keys = titles.where(~F.col("title_defaulted")).select(
        "br_iri", text.title_key(F.col("title")).alias("from_key")
    )
    answers = best.where(F.col("from_scheme") == TITLE_SCHEME).drop("from_scheme")
    cand = keys.join(answers, "from_key")
    return _pick_unheld(cand, links, classes, carry=("from_key",)).withColumn("from_scheme", F.lit(TITLE_SCHEME))


def enrich_by_title(
    titles: DataFrame,
    links: DataFrame,
    crosswalk: DataFrame,
    base_iri: str,
    classes: Sequence[str] = ids.REQUIRED_CLASSES,
    best: DataFrame | None = None,
) -> DataFrame:
    """Round 1: links found by looking up each resource's normalised title."""
    best = best_answers(crosswalk, classes) if best is None else best
    return _as_links(title_candidates(titles, links, best, classes), base_iri)


def identifier_candidates(
    held: DataFrame, best: DataFrame, classes: Sequence[str] = ids.REQUIRED_CLASSES
) -> DataFrame:
    """Chosen identifier answers per resource and class.

    Columns: br_iri, cls, to_scheme, to_literal, priority.
    """
    answers = best.where(F.col("from_scheme") != TITLE_SCHEME)
    cand = held.select(
        "br_iri", F.col("scheme").alias("from_scheme"), F.col("literal").alias("from_key")
    ).join(answers, ["from_scheme", "from_key"])
    return _pick_unheld(cand, held, classes)


def enrich_by_identifier(
    held: DataFrame,
    crosswalk: DataFrame,
    base_iri: str,
    classes: Sequence[str] = ids.REQUIRED_CLASSES,
    best: DataFrame | None = None,
) -> DataFrame:
    """Round 2: links found by looking up every held (scheme, literal), once."""
    best = best_answers(crosswalk, classes) if best is None else best
    return _as_links(identifier_candidates(held, best, classes), base_iri)


def enrich(
    titles: DataFrame,
    links: DataFrame,
    crosswalk: DataFrame,
    base_iri: str,
    classes: Sequence[str] = ids.REQUIRED_CLASSES,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Both rounds.  Returns (title links, identifier links, all links).

    The three parts are disjoint by construction (a round only adds classes
    that are not held), so the final table is a plain union.  Each part is read
    several times and therefore written once.
    """
    best = checkpoint(best_answers(crosswalk, classes))
    links = checkpoint(links.select(*LINK_COLUMNS))
    by_title = checkpoint(enrich_by_title(titles, links, crosswalk, base_iri, classes, best))
    held = links.unionByName(by_title)
    by_id = checkpoint(enrich_by_identifier(held, crosswalk, base_iri, classes, best))
    return by_title, by_id, held.unionByName(by_id)


def add_links(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """``earlier`` links and those of ``new`` whose (br_iri, scheme, literal) they lack; an earlier link keeps its node."""
    both = earlier.select(*LINK_COLUMNS, F.lit(0).alias("part")).unionByName(new.select(*LINK_COLUMNS, F.lit(1).alias("part")))
    return (
        both.groupBy("br_iri", "scheme", "literal")
        .agg(F.min(F.struct("part", "id_iri", "origin")).alias("first"))
        .select("br_iri", "first.id_iri", "scheme", "literal", "first.origin")
    )


def merge_links(*parts: DataFrame) -> DataFrame:
    """Union of link tables, one row per (br_iri, scheme, literal); ``input`` beats ``enriched``."""
    out = parts[0].select(*LINK_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*LINK_COLUMNS))
    return out.groupBy("br_iri", "scheme", "literal").agg(
        F.min("id_iri").alias("id_iri"), F.max("origin").alias("origin")
    ).select(*LINK_COLUMNS)


def retry_incomplete(
    titles: DataFrame,
    links: DataFrame,
    incomplete: DataFrame,
    crosswalk: DataFrame,
    base_iri: str,
    classes: Sequence[str] = ids.REQUIRED_CLASSES,
) -> DataFrame:
    """Links that both rounds now find for the resources in ``incomplete``, on top of the links they hold.

    Only these resources are looked up; no held link changes.
    """
    keys = incomplete.select("br_iri")
    mine = links.join(keys, "br_iri", "left_semi")
    by_title, by_id, _ = enrich(titles.join(keys, "br_iri", "left_semi"), mine, crosswalk, base_iri, classes)
    return by_title.unionByName(by_id)


def enrich_until_stable(
    titles: DataFrame,
    links: DataFrame,
    crosswalk: DataFrame,
    base_iri: str,
    classes: Sequence[str] = ids.REQUIRED_CLASSES,
) -> DataFrame:
    """Repeat identifier lookups until a round adds nothing; adds ``round_no``.

    Each round's link table is checkpointed to the session's checkpoint
    folder, so the lineage stays one round deep however long the chain.
    The loop on the driver only counts rounds; no data passes through it.
    """
    best = checkpoint(best_answers(crosswalk, classes))
    held = links.select(*LINK_COLUMNS, F.lit(0).alias("round_no"))
    by_title = enrich_by_title(titles, links, crosswalk, base_iri, classes, best)
    held = checkpoint(held.unionByName(by_title.withColumn("round_no", F.lit(1))))
    for round_no in itertools.count(2):  # ends by itself: each round adds a class to some resource
        found = checkpoint(
            enrich_by_identifier(held.drop("round_no"), crosswalk, base_iri, classes, best).withColumn(
                "round_no", F.lit(round_no)
            )
        )
        if found.isEmpty():
            return held
        held = checkpoint(held.unionByName(found))
