"""Growing a graph over time: extending an earlier graph with new records,
the triple-level difference of a rebuild, incremental merges of resource and
link tables, and stable numbering of newly found identifier nodes.

Every merge is keyed: resources by ``br_iri``, links by
``(br_iri, scheme, literal)``.  Merges are single full outer joins or
group-bys on those keys, so a batch costs one shuffle of the stored table
plus the batch, and a hot key is folded map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibweave.functions import ids
from bibweave.operators import enrich, graph, provenance, triples
from bibweave.operators.graph import LINK_COLUMNS
from bibweave.session import checkpoint

RESOURCE_STATE_SCHEMA = (
    "br_iri string, omid string, raw_title string, "
    "title_pos struct<source_file: string, row_no: bigint>, n_records bigint"
)
APPLIED_FILES_SCHEMA = "source_file string"


# extending an earlier graph --------------------------------------------------

@dataclass
class ExtendedGraph:
    """An earlier graph merged with new records, then enriched.

    ``resources``: br_iri, omid, title, title_defaulted, source ('prior',
    'new' or 'both').  ``links``: the enriched link table.
    """

    resources: DataFrame
    links: DataFrame
    by_title: DataFrame
    by_identifier: DataFrame

    def titles(self) -> DataFrame:
        return self.resources.select("br_iri", "title", "title_defaulted")

    def triples(self) -> DataFrame:
        """The merged graph in the builder's vocabulary (no carried triples)."""
        return triples.graph_triples(self.titles(), self.links)


def merge_resources(old: DataFrame, new_resources: DataFrame) -> DataFrame:
    """Resources of an earlier graph (br_iri, prior_title) and newly built ones, one row per IRI.

    A new title that isn't empty replaces the earlier one.  Resources without a
    new record have a null omid and ``n_records`` 0.
    """
    new = new_resources.withColumn("in_new", F.lit(True))
    n_records = F.col("n_records") if "n_records" in new.columns else F.lit(None)
    return old.withColumn("in_prior", F.lit(True)).join(new, "br_iri", "full_outer").select(
        "br_iri",
        "omid",
        F.coalesce("raw_title", "prior_title").alias("raw_title"),
        F.coalesce(n_records, F.lit(0)).cast("bigint").alias("n_records"),
        F.when(F.col("in_prior") & F.col("in_new"), F.lit("both"))
        .when(F.col("in_new"), F.lit("new"))
        .otherwise(F.lit("prior"))
        .alias("source"),
    )


def extend_graph(
    prior: DataFrame,
    new_resources: DataFrame,
    new_links: DataFrame,
    crosswalk: DataFrame,
    base_iri: str,
    classes: Sequence[str] = ids.REQUIRED_CLASSES,
) -> ExtendedGraph:
    """Merge resources by IRI, unite links, then run both enrichment rounds.

    ``new_resources`` comes from ``resource_build`` (br_iri, omid, raw_title);
    the title is the last non-empty new title, else the earlier graph's title,
    then defaulted.
    """
    old = provenance.prior_resources(prior)
    res = graph.title_default(merge_resources(old, new_resources), keep=("br_iri", "omid", "source"))
    links = enrich.merge_links(provenance.prior_links(prior, old), new_links)
    by_title, by_id, enriched = enrich.enrich(res, links, crosswalk, base_iri, classes)
    return ExtendedGraph(res, enriched, by_title, by_id)


def resource_states(
    resources: DataFrame, links: DataFrame, classes: Sequence[str] = ids.REQUIRED_CLASSES
) -> DataFrame:
    """Per resource: its title, link count and completeness, in one group-by.

    Links (one per key) and resources are unioned and grouped once by
    ``br_iri``, so a resource without links still gets a row.
    """
    cls = ids.scheme_class(F.col("scheme"), classes)
    parts = links.select("br_iri", cls.alias("cls"), F.lit(1).alias("is_link")).unionByName(
        resources.select("br_iri", F.lit(None).cast("string").alias("cls"), F.lit(0).alias("is_link"))
    )
    agg = parts.groupBy("br_iri").agg(
        F.sum("is_link").cast("bigint").alias("n_links"),
        *[F.coalesce(F.bool_or(F.col("cls") == c), F.lit(False)).alias(f"has_{c}") for c in classes],
    )
    return resources.join(agg, "br_iri").select(
        "br_iri", "title", "title_defaulted", "source", "n_links", graph.complete_col(classes).alias("complete")
    )


def rebuilt_graph(prior: DataFrame, extended: ExtendedGraph) -> DataFrame:
    """The triples after a rebuild: the merged graph plus the earlier graph's carried triples.

    Carried triples have predicates that the merged graph never has, so the two
    parts are disjoint; triples that ``prior`` repeats stay repeated.
    """
    return extended.triples().unionByName(provenance.carried_triples(prior).select(*triples.TRIPLE_COLUMNS))


def graph_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Triples only in ``after`` ('added') or only in ``before`` ('removed'), as sets.

    Both sides are tagged and grouped once on all five columns: a single
    shuffle with map-side folding, and duplicates on either side collapse.
    """
    cols = triples.TRIPLE_COLUMNS
    tagged = before.select(*cols, F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        after.select(*cols, F.lit(0).alias("b"), F.lit(1).alias("a"))
    )
    return (
        tagged.groupBy(*cols)
        .agg(F.max("b").alias("in_before"), F.max("a").alias("in_after"))
        .where(F.col("in_before") != F.col("in_after"))
        .select(*cols, F.when(F.col("in_after") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change"))
    )


# incremental merges --------------------------------------------------------

def resource_state(records: DataFrame, base_iri: str) -> DataFrame:
    """Mergeable per-resource state: the winning title with its position, and the record count."""
    title = F.col("title")
    pos = F.when(title.isNotNull() & (title != ""), F.struct("source_file", "row_no"))
    return (
        records.groupBy("omid")
        .agg(
            F.max_by(title, pos).alias("raw_title"),
            F.max(pos).alias("title_pos"),
            F.count(F.lit(1)).alias("n_records"),
        )
        .select(graph.resource_iri(base_iri, F.col("omid")).alias("br_iri"), "omid", "raw_title", "title_pos",
                "n_records")
    )


def unapplied(batch_records: DataFrame, applied_files: DataFrame) -> DataFrame:
    """Batch records from files the stored table has not absorbed yet."""
    return batch_records.join(applied_files.select("source_file").distinct(), "source_file", "left_anti")


def merge_resource_state(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored state plus batch state, as if all records had been processed together.

    The later title position wins (a missing position loses); counts add.
    """
    s = stored.alias("s")
    b = batch.alias("b")
    batch_wins = F.col("b.title_pos").isNotNull() & (
        F.col("s.title_pos").isNull() | (F.col("b.title_pos") > F.col("s.title_pos"))
    )
    return s.join(b, F.col("s.br_iri") == F.col("b.br_iri"), "full_outer").select(
        F.coalesce("s.br_iri", "b.br_iri").alias("br_iri"),
        F.coalesce("s.omid", "b.omid").alias("omid"),
        F.when(batch_wins, F.col("b.raw_title")).otherwise(F.col("s.raw_title")).alias("raw_title"),
        F.when(batch_wins, F.col("b.title_pos")).otherwise(F.col("s.title_pos")).alias("title_pos"),
        (F.coalesce("s.n_records", F.lit(0)) + F.coalesce("b.n_records", F.lit(0))).alias("n_records"),
    )


def upsert_links(
    stored_links: DataFrame,
    batch_records: DataFrame,
    titles_after: DataFrame,
    crosswalk: DataFrame,
    base_iri: str,
    classes: Sequence[str] = ids.REQUIRED_CLASSES,
) -> DataFrame:
    """Stored links, the batch's input links and what enrichment now finds for the batch's resources.

    Only resources with a batch record are looked up again, with the stored
    and the batch input links as held and their title after the batch.
    'input' beats 'enriched' on the same key, and no stored link is dropped,
    so applying the same batch twice gives the same table.
    """
    batch_links = graph.identifier_link(batch_records, base_iri)
    touched = batch_records.select(graph.resource_iri(base_iri, F.col("omid")).alias("br_iri")).distinct()
    held = (
        stored_links.select(*LINK_COLUMNS)
        .unionByName(batch_links)
        .join(touched, "br_iri", "left_semi")
    )
    titles = titles_after.join(touched, "br_iri", "left_semi")
    by_title, by_id, _ = enrich.enrich(titles, held, crosswalk, base_iri, classes)
    return enrich.merge_links(stored_links, batch_links, by_title, by_id)


# numbering new identifier nodes ---------------------------------------------

def identifier_sequence(links: DataFrame, base_iri: str) -> DataFrame:
    """Number the identifier pairs that enrichment found and no input link holds.

    Numbers start above the largest ``{base}id/{N}`` in use by input links.
    The order is the first two hex digits of ``md5(scheme:literal)``, then
    scheme, then literal, so the result does not depend on partitioning.

    The pairs are range-sorted across tasks; each task's rows are counted,
    the per-task counts (one row per task) give each task's starting offset,
    and a row's number is its task offset plus its position in the task.
    No step gathers the pairs in one place.
    """
    prefix = base_iri + "id/"
    inputs = links.where(F.col("origin") == "input")
    new = (
        links.where(F.col("origin") == "enriched")
        .select("scheme", "literal")
        .distinct()
        .join(inputs.select("scheme", "literal"), ["scheme", "literal"], "left_anti")
    )
    tail = F.col("id_iri").substr(len(prefix) + 1, 1 << 30)
    start = inputs.where(F.col("id_iri").startswith(prefix) & tail.rlike("^[0-9]+$")).agg(
        F.coalesce(F.max(tail.try_cast("bigint")), F.lit(0)).alias("start")  # longer numbers are no sequence numbers
    )
    bucket = F.substring(F.md5(F.concat("scheme", F.lit(":"), "literal")), 1, 2)
    ordered = new.withColumn("bucket", bucket).orderBy("bucket", "scheme", "literal")
    tagged = checkpoint(
        ordered.select(
            "scheme", "literal", F.spark_partition_id().alias("pid"), F.monotonically_increasing_id().alias("mid")
        )
    )
    per_task = tagged.groupBy("pid").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_task.select(
        "pid",
        F.coalesce(
            F.sum("n").over(Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
    )
    in_task = F.col("mid") - F.shiftleft(F.col("pid").cast("bigint"), 33)
    seq = F.col("start") + F.col("offset") + in_task + 1
    return (
        tagged.join(F.broadcast(offsets), "pid")
        .crossJoin(F.broadcast(start))
        .select("scheme", "literal", seq.cast("bigint").alias("seq_no"))
        .withColumn("id_iri", F.concat(F.lit(prefix), F.col("seq_no").cast("string")))
    )


def renumber_links(links: DataFrame, sequence: DataFrame) -> DataFrame:
    """Links with found identifiers moved to their numbered IRIs (sequence mode).

    An identifier that an input link holds already keeps that link's IRI.
    """
    held = links.where(F.col("origin") == "input").groupBy("scheme", "literal").agg(F.min("id_iri").alias("seq_iri"))
    seq = sequence.select("scheme", "literal", F.col("id_iri").alias("seq_iri")).unionByName(held)
    return links.join(seq, ["scheme", "literal"], "left").select(
        "br_iri",
        F.when(F.col("origin") == "enriched", F.coalesce("seq_iri", "id_iri")).otherwise(F.col("id_iri")).alias(
            "id_iri"
        ),
        "scheme",
        "literal",
        "origin",
    )
