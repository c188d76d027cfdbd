"""Earlier graphs and their history: citations, snapshot audits, new snapshots,
and reading a stored graph back into resources and links."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibweave.operators.graph import LINK_COLUMNS
from bibweave.vocab import (
    BUILT_PREDICATES,
    CITES,
    DATACITE,
    DCT_TITLE,
    EXPRESSION_CLASS,
    HAS_IDENTIFIER,
    HAS_LITERAL,
    RDF_TYPE,
    USES_SCHEME,
)

SNAPSHOT_COLUMNS = ["entity_iri", "snapshot_no", "change", "agent", "generated_at"]


def citations(triples: DataFrame) -> DataFrame:
    """Distinct citation edges (citing_iri, cited_iri)."""
    return (
        triples.where((F.col("predicate") == CITES) & F.col("is_iri"))
        .select(F.col("subject").alias("citing_iri"), F.col("object").alias("cited_iri"))
        .distinct()
    )


def citation_counts(triples: DataFrame, resources: DataFrame) -> DataFrame:
    """Per cited resource: distinct citing resources, and whether it is among ``resources``."""
    counts = citations(triples).groupBy("cited_iri").agg(F.count(F.lit(1)).alias("n_citing"))
    known = resources.select(F.col("br_iri").alias("cited_iri"), F.lit(True).alias("in_records"))
    return counts.join(known, "cited_iri", "left").select(
        "cited_iri", "n_citing", F.coalesce("in_records", F.lit(False)).alias("in_records")
    )


def citation_count_quantiles(counts: DataFrame, probs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``n_citing``; each value is an observed count.

    ``percentile_approx`` keeps a mergeable sketch per task, so this is one
    pass with no sort; the rank error is at most 1/accuracy of the count.
    """
    q = counts.agg(F.percentile_approx("n_citing", list(probs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("v").alias("value"))
    return q.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("value").cast("bigint"))


def citations_into(triples: DataFrame, flags_missing: DataFrame) -> DataFrame:
    """Citations whose cited resource is in ``flags_missing`` (br_iri, missing)."""
    return citations(triples).join(
        flags_missing.select(F.col("br_iri").alias("cited_iri"), "missing"), "cited_iri"
    ).select("citing_iri", "cited_iri", "missing")


def distinct_history(history: DataFrame) -> DataFrame:
    return history.select(*SNAPSHOT_COLUMNS).distinct()


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Per entity: the snapshot with the largest number, and how many numbers it has."""
    h = distinct_history(history)
    return h.groupBy("entity_iri").agg(
        F.max_by(F.struct(*SNAPSHOT_COLUMNS[1:]), F.col("snapshot_no")).alias("s"),
        F.count_distinct("snapshot_no").alias("n_snapshots"),
    ).select("entity_iri", "s.*", "n_snapshots")


def audit_history(history: DataFrame) -> DataFrame:
    """Entities whose history has numbering gaps, wrong labels or time running backwards."""
    h = distinct_history(history)
    w = Window.partitionBy("entity_iri").orderBy("snapshot_no")
    steps = h.withColumn("prev_at", F.lag("generated_at").over(w))
    bad_label = F.when(F.col("snapshot_no") == 1, F.col("change") != "created").otherwise(F.col("change") != "modified")
    per = steps.groupBy("entity_iri").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count_distinct("snapshot_no").alias("n_numbers"),
        F.min("snapshot_no").alias("lo"),
        F.max("snapshot_no").alias("hi"),
        F.bool_or(bad_label).alias("bad_label"),
        F.coalesce(F.bool_or(F.col("generated_at") < F.col("prev_at")), F.lit(False)).alias("time_back"),
    )
    gap = ~((F.col("lo") == 1) & (F.col("hi") == F.col("n_snapshots")) & (F.col("n_numbers") == F.col("n_snapshots")))
    return (
        per.select("entity_iri", gap.alias("gap"), "bad_label", "time_back", "n_snapshots")
        .where(F.col("gap") | F.col("bad_label") | F.col("time_back"))
    )


def activity_by_agent(history: DataFrame) -> DataFrame:
    """Snapshots per agent and UTC calendar month."""
    h = distinct_history(history)
    return h.groupBy("agent", F.date_format(F.to_utc_timestamp("generated_at", F.current_timezone()), "yyyy-MM").alias("month")).agg(
        F.count_if(F.col("change") == "created").alias("n_created"),
        F.count_if(F.col("change") == "modified").alias("n_modified"),
        F.count_distinct("entity_iri").alias("n_entities"),
    )


def new_snapshots(
    changed: DataFrame,
    prior: DataFrame,
    history: DataFrame,
    agent: str,
    at: dt.datetime | None = None,
) -> DataFrame:
    """One snapshot per changed entity: 1/'created' if new to ``prior``, else next number/'modified'.

    ``changed`` has an ``entity_iri`` column; ``at`` defaults to now (UTC).
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    ents = changed.select("entity_iri").distinct()
    known = prior.select(F.col("subject").alias("entity_iri")).distinct().withColumn("known", F.lit(True))
    last = history.groupBy("entity_iri").agg(F.max("snapshot_no").alias("last_no"))
    j = ents.join(known, "entity_iri", "left").join(last, "entity_iri", "left")
    is_known = F.coalesce(F.col("known"), F.lit(False))
    return j.select(
        "entity_iri",
        F.when(is_known, F.coalesce(F.col("last_no"), F.lit(0)) + 1).otherwise(F.lit(1)).cast("int").alias("snapshot_no"),
        F.when(is_known, F.lit("modified")).otherwise(F.lit("created")).alias("change"),
        F.lit(agent).alias("agent"),
        F.lit(at).cast("timestamp").alias("generated_at"),
    )


def prior_resources(triples: DataFrame) -> DataFrame:
    """Resources of a stored graph: br_iri and its (smallest) title."""
    typed = triples.where((F.col("predicate") == RDF_TYPE) & (F.col("object") == EXPRESSION_CLASS)).select(
        F.col("subject").alias("br_iri")
    ).distinct()
    titles = triples.where((F.col("predicate") == DCT_TITLE) & ~F.col("is_iri")).groupBy(
        F.col("subject").alias("br_iri")
    ).agg(F.min("object").alias("prior_title"))
    return typed.join(titles, "br_iri", "left")


def prior_links(triples: DataFrame, resources: DataFrame) -> DataFrame:
    """Links of a stored graph: resource to identifier node, with the node's scheme and literal."""
    edges = triples.where((F.col("predicate") == HAS_IDENTIFIER) & F.col("is_iri")).select(
        F.col("subject").alias("br_iri"), F.col("object").alias("id_iri")
    ).join(resources.select("br_iri"), "br_iri", "left_semi")
    schemes = triples.where((F.col("predicate") == USES_SCHEME) & F.col("object").startswith(DATACITE)).select(
        F.col("subject").alias("id_iri"), F.col("object").substr(len(DATACITE) + 1, 1 << 30).alias("scheme")
    )
    literals = triples.where((F.col("predicate") == HAS_LITERAL) & ~F.col("is_iri")).select(
        F.col("subject").alias("id_iri"), F.col("object").alias("literal")
    )
    nodes = schemes.join(literals, "id_iri").distinct()
    return edges.distinct().join(nodes, "id_iri").select(*LINK_COLUMNS[:-1], F.lit("input").alias("origin"))


def carried_triples(triples: DataFrame) -> DataFrame:
    """Triples of a stored graph that the builder does not produce (citations, labels, ...)."""
    return triples.where(~F.col("predicate").isin(list(BUILT_PREDICATES)))
