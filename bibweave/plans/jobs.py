"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the folder
holds ``meta_rows``, ``id_crosswalk``, ``prior_triples``, ``prov_history``,
``file_listing`` and ``ingest_ledger`` as ``{name}.parquet``.  The jobs read
whole tables; the only row limits are those that are the feature itself
(trial limits, the error sample, top-k reports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt

from bibweave.functions import ids
from bibweave.operators import (
    audit, bracketed, crosswalk, enrich, extend, graph, merge, provenance, records, report, resolver, shape, similarity, triples,
)
from bibweave.plans import incremental
from bibweave.plans.build import DEFAULT_BASE_IRI, GraphBuild, read_table
from bibweave.session import checkpoint, scratch_path
from bibweave.sources import landing_export, ledger, tables, turtle
from bibweave.vocab import CITES

# Batches of the incremental jobs: folders dated from this month on arrive
# after the stored tables were built.
BATCH_FROM_MONTH = "2025-07"

# Agent and time stamped on the snapshots of a rebuild.
SNAPSHOT_AGENT = "EnricherSupport"
SNAPSHOT_AT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


# Answers fetched before this time are those that an earlier enrichment had.
EARLIER_ANSWERS = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _build(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> GraphBuild:
    return GraphBuild.from_tables(spark, tables_dir, base_iri)


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meta_rows")


# rows and records --------------------------------------------------------

def row_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.row_select(_rows(spark, tables_dir))


def id_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.id_tokens(_rows(spark, tables_dir))


def record_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build(spark, tables_dir).records


def superseded_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.superseded_keys(_rows(spark, tables_dir).select("source_file", "row_no", "id", "title"))


def identifier_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build(spark, tables_dir).parsed.drop("omid")


def record_limit(spark: SparkSession, tables_dir: str, n: int | None = 1000) -> DataFrame:
    return records.record_limit(_build(spark, tables_dir).records, n)


# resources, links, flags -------------------------------------------------

def resource_build(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    return _build(spark, tables_dir, base_iri).resources


def title_default(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    return _build(spark, tables_dir, base_iri).titles


def identifier_link(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    return _build(spark, tables_dir, base_iri).links


def identifier_build(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    return graph.identifier_build(_build(spark, tables_dir, base_iri).links)


def scheme_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _build(spark, tables_dir)
    return report.scheme_classify(b.parsed, b.links, b.classes)


def scheme_flags(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    return _build(spark, tables_dir, base_iri).flags_before


# enrichment ----------------------------------------------------------------

def enrich_by_title(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    return _build(spark, tables_dir, base_iri).by_title


def enrich_by_identifier(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    return _build(spark, tables_dir, base_iri).by_identifier


def enriched_links(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    return _build(spark, tables_dir, base_iri).enriched_links


def incomplete_filter(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    return _build(spark, tables_dir, base_iri).incomplete


def incomplete_resources(
    spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI, enriched: bool = True
) -> DataFrame:
    """Incomplete resources with their final title and the classes they lack."""
    b = _build(spark, tables_dir, base_iri)
    b.store("records")
    inc = graph.incomplete_filter(b.flags(enriched), b.classes)
    missing = b.missing()
    return (
        inc.join(b.titled_resources, "br_iri")
        .select("br_iri", "omid", "title", missing.alias("missing"))
        .withColumn("n_missing", F.size("missing").cast("int"))
    )


def incomplete_retry(
    spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI, before: dt.datetime = EARLIER_ANSWERS
) -> DataFrame:
    """Resources that answers from ``before`` a time left incomplete, looked up again with all answers."""
    now = _build(spark, tables_dir, base_iri)
    now.store("records")
    then = GraphBuild(now.rows, now.crosswalk.where(F.col("fetched_at") < F.lit(before)), base_iri)
    then.records = now.records
    held = checkpoint(then.enriched_links)
    left = checkpoint(graph.incomplete_filter(graph.scheme_flags(then.resources, held, now.classes), now.classes))
    found = checkpoint(enrich.retry_incomplete(now.titles, held, left, now.crosswalk, base_iri, now.classes))
    gained = found.groupBy("br_iri").agg(
        F.collect_set(ids.scheme_class(F.col("scheme"), now.classes)).alias("gained"), F.count(F.lit(1)).alias("n_new")
    )
    missing = now.missing()
    return left.select("br_iri", missing.alias("missing_before")).join(gained, "br_iri", "left").select(
        "br_iri",
        "missing_before",
        F.array_except("missing_before", F.coalesce("gained", F.array().cast("array<string>"))).alias("missing_after"),
        F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
    ).withColumn("complete", F.size("missing_after") == 0)


def venue_issn_links(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """ISSNs that records name in their venue, for resources that carry none."""
    return bracketed.venue_issn_links(_rows(spark, tables_dir), _build(spark, tables_dir, base_iri).links, base_iri)


def author_links(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """The authors of every resource in order, with their ORCID."""
    return bracketed.author_links(_rows(spark, tables_dir), base_iri)


def lookup_accuracy(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """How often each lookup service answers with an identifier that the records know already."""
    b = _build(spark, tables_dir, base_iri)
    b.store("records")
    return crosswalk.lookup_accuracy(b.titles, b.links, b.crosswalk, b.classes)


# triples -------------------------------------------------------------------

def graph_triples(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    return _build(spark, tables_dir, base_iri).triples


def graph_triples_labelled(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    b = _build(spark, tables_dir, base_iri).shared()
    return triples.graph_triples(b.titles, b.enriched_links, labels=True)


def graph_triples_numbered(spark: SparkSession, tables_dir: str, out: str | None = None, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """Save the enriched graph with found identifiers as ``id/1``, ``id/2`` and so on; returns what was saved."""
    out = out or scratch_path(spark, "numbered")
    turtle.write_turtle(GraphBuild.from_tables(spark, tables_dir, base_iri, numbered_ids=True).triples, out)
    return turtle.read_turtle(spark, out)


def triple_match(
    spark: SparkSession, tables_dir: str, s: str | None = None, p: str | None = CITES, o: str | None = None,
    o_is_iri: bool | None = None,
) -> DataFrame:
    return triples.triple_match(read_table(spark, tables_dir, "prior_triples"), s, p, o, o_is_iri)


def graph_union(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    b = _build(spark, tables_dir, base_iri)
    return triples.graph_union(read_table(spark, tables_dir, "prior_triples"), b.triples)


def incomplete_subgraph(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """Triples of and to incomplete resources, in the built graph and the stored earlier one.

    Each graph is cut down to those resources before the two are made one set.
    """
    b = _build(spark, tables_dir, base_iri).shared()
    keys = checkpoint(b.incomplete.select("br_iri"))
    return triples.graph_union(*[triples.incomplete_subgraph(g, keys) for g in (b.triples, _prior(spark, tables_dir))])


# reports -----------------------------------------------------------------

def error_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build(spark, tables_dir).errors()


def error_sample(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return report.error_sample(_build(spark, tables_dir).errors(), n)


def malformed_token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.malformed_token_report(_build(spark, tables_dir).errors())


def scheme_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _build(spark, tables_dir)
    return report.scheme_histogram(b.parsed, b.classes)


def run_summary(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    return report.run_summary(_build(spark, tables_dir, base_iri).shared())


# identifier and title audits ------------------------------------------------

def shared_identifiers(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    return audit.shared_identifiers(_build(spark, tables_dir, base_iri).enriched_links)


def top_shared_identifiers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return audit.top_shared_identifiers(_build(spark, tables_dir).links, k)


def literal_collisions(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    return audit.literal_collisions(_build(spark, tables_dir, base_iri).enriched_links)


def repeated_omid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _build(spark, tables_dir)
    return audit.repeated_omid_report(b.records, b.parsed)


def title_duplicate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.title_duplicate_candidates(_build(spark, tables_dir).titles)


def identifier_clusters(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    return audit.identifier_clusters(_build(spark, tables_dir, base_iri).enriched_links)


def doi_case_variants(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    b = _build(spark, tables_dir, base_iri).shared()
    return audit.doi_case_variants(b.enriched_links, b.crosswalk, b.classes)


def venue_completeness(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    b = _build(spark, tables_dir, base_iri)
    return audit.venue_completeness(b.enriched_links, b.flags_after, b.classes)


def completeness_by_scheme(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _build(spark, tables_dir).shared()
    return audit.completeness_by_scheme(b.resources, b.flags_before, b.flags_after, b.classes)


def completeness_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _build(spark, tables_dir).shared()
    return audit.completeness_by_source_file(b.records, b.titled_resources, b.incomplete)


def enrichment_delta(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    b = _build(spark, tables_dir, base_iri).shared()
    return audit.enrichment_delta(b.by_title, b.by_identifier, b.flags_before, b.flags_after, b.classes)


def missing_pattern_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _build(spark, tables_dir).shared()
    return audit.missing_pattern_counts(b.incomplete, b.resources, b.classes)


def redelivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_file, row_no) positions delivered more than once, and whether the copies agree."""
    rows = _rows(spark, tables_dir)
    return (
        rows.groupBy("source_file", "row_no")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.count_distinct(F.struct(*rows.columns)).alias("n_versions"))
        .where(F.col("n_copies") >= 2)
        .select("source_file", "row_no", "n_copies", (F.col("n_versions") == 1).alias("identical"))
    )


def approx_distinct_identifiers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (scheme, literal) pairs per class, from one HyperLogLog++ sketch per class."""
    b = _build(spark, tables_dir)
    links = b.enriched_links
    return links.groupBy(ids.class_or_other(F.col("scheme"), b.classes).alias("class")).agg(
        F.approx_count_distinct(F.xxhash64("scheme", "literal"), rsd).alias("approx_distinct")
    )


# enrichment and crosswalk ---------------------------------------------------

def enrich_until_stable(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    b = _build(spark, tables_dir, base_iri)
    out = enrich.enrich_until_stable(b.titles, b.links, b.crosswalk, base_iri, b.classes)
    return out.withColumn("round_no", F.col("round_no").cast("int"))


def crosswalk_best_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crosswalk.best_candidate(read_table(spark, tables_dir, "id_crosswalk"))


def crosswalk_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crosswalk.conflicts(read_table(spark, tables_dir, "id_crosswalk"))


def crosswalk_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _build(spark, tables_dir)
    return crosswalk.coverage(b.crosswalk, b.titles, b.links)


def crosswalk_latest_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crosswalk.latest_answers(read_table(spark, tables_dir, "id_crosswalk"))


def enrichment_gain_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _build(spark, tables_dir)
    for table in ("records", "links", "best"):
        b.store(table)
    title_choice = enrich.title_candidates(b.titles, b.links, b.best, b.classes)
    id_choice = enrich.identifier_candidates(b.held_after_title, b.best, b.classes)
    return crosswalk.gain_by_service(title_choice, id_choice, b.held_after_title, b.crosswalk, b.classes)


# earlier graph, citations, provenance --------------------------------------

def _prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prior_triples")


def citation_counts(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    return provenance.citation_counts(_prior(spark, tables_dir), _build(spark, tables_dir, base_iri).resources)


def citation_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provenance.citation_count_quantiles(citation_counts(spark, tables_dir))


def citations_into_incomplete(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    b = _build(spark, tables_dir, base_iri)
    return provenance.citations_into(_prior(spark, tables_dir), b.incomplete.withColumn("missing", b.missing()))


def provenance_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provenance.latest_snapshot(read_table(spark, tables_dir, "prov_history"))


def provenance_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provenance.audit_history(read_table(spark, tables_dir, "prov_history"))


def snapshot_activity_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provenance.activity_by_agent(read_table(spark, tables_dir, "prov_history"))


def graph_shape_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes of the earlier graph that a run shouldn't extend as they are, with what is wrong."""
    return shape.shape_problems(_prior(spark, tables_dir))


def duplicate_merge(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """The graph after resources that are the same publication became one, citations included."""
    b = _build(spark, tables_dir, base_iri)
    b.store("records")
    return merge.merged_graph(b.titles, b.links, _prior(spark, tables_dir))


# landing folder and ledger ------------------------------------------------

def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_listing")


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.clean_ledger(read_table(spark, tables_dir, "ingest_ledger"))


def ledger_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ledger(spark, tables_dir)


def ledger_skip(spark: SparkSession, tables_dir: str) -> DataFrame:
    pending = ledger.ledger_skip(ledger.csv_candidates(_listing(spark, tables_dir)), _ledger(spark, tables_dir))
    return pending.select("source_file", "modified_at")


def ledger_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.ledger_orphans(_ledger(spark, tables_dir), _listing(spark, tables_dir))


def late_file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.late_arrivals(_listing(spark, tables_dir))


def ingest_backlog_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.backlog_by_month(_listing(spark, tables_dir), _ledger(spark, tables_dir))


def file_limit(spark: SparkSession, tables_dir: str, n: int | None = 25) -> DataFrame:
    return ledger.file_limit(ledger.csv_candidates(_listing(spark, tables_dir)), n)


# exports ---------------------------------------------------------------------

def graph_tables_export(spark: SparkSession, tables_dir: str, out: str | None = None,
                        base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """Write resources, links, identifiers and errors as Parquet; row counts read back.

    ``out`` defaults to a fresh folder under the session's checkpoint folder.
    Each table is replaced on a re-run, never appended to.
    """
    b = _build(spark, tables_dir, base_iri).shared()
    resources = b.titled_resources.select("br_iri", "omid", "title", "title_defaulted").join(
        b.flags_after.withColumn("complete", b.complete()), "br_iri"
    )
    return tables.export_tables(
        {
            "resources": resources,
            "links": b.enriched_links,
            "identifiers": graph.identifier_build(b.enriched_links),
            "errors": b.errors(),
        },
        out or scratch_path(spark, "graph-tables"),
    )


def enriched_turtle_export(spark: SparkSession, tables_dir: str, out: str | None = None,
                           base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """Save the enriched graph as Turtle part files; the triples parsed back from them."""
    out = out or scratch_path(spark, "enriched-ttl")
    turtle.write_turtle(_build(spark, tables_dir, base_iri).triples, out)
    return turtle.read_turtle(spark, out)


def enriched_csv_export(spark: SparkSession, tables_dir: str, out: str | None = None, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """Save every resource with all its identifiers as CSV in the landing format; the rows read back from the files.

    The files lie in ``out/records``, and links that CSV can't hold are reported in ``out/errors``.
    """
    out = out or scratch_path(spark, "enriched-csv")
    b = _build(spark, tables_dir, base_iri).shared()
    titled = b.titled_resources.select("br_iri", "omid", "title", "title_defaulted")
    landing_export.write_csv(landing_export.landing_rows(_rows(spark, tables_dir), titled, b.enriched_links), f"{out}/records")
    landing_export.left_out(b.enriched_links).write.mode("overwrite").parquet(f"{out}/errors")
    return landing_export.read_csv(spark, f"{out}/records")


def incomplete_turtle_export(spark: SparkSession, tables_dir: str, out: str | None = None,
                             base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """Save the incomplete subgraph as Turtle only if it has a triple; report what was written.

    The subgraph is materialised once in the checkpoint folder, so the
    emptiness test, the write and the counts share one computation.
    """
    out = out or scratch_path(spark, "incomplete-ttl")
    sub = checkpoint(incomplete_subgraph(spark, tables_dir, base_iri))
    written = turtle.write_turtle_nonempty(sub, out)
    counts = sub.agg(
        F.count(F.lit(1)).alias("n_triples"), F.count_distinct("subject").alias("n_subjects")
    )
    return counts.select(
        F.lit(written).alias("written"),
        F.when(F.lit(written), F.col("n_triples")).otherwise(F.lit(0)).cast("bigint").alias("n_triples"),
        F.when(F.lit(written), F.col("n_subjects")).otherwise(F.lit(0)).cast("bigint").alias("n_subjects"),
    )


# growing the graph -------------------------------------------------------------

def _extended(spark: SparkSession, tables_dir: str, base_iri: str) -> extend.ExtendedGraph:
    b = _build(spark, tables_dir, base_iri)
    b.store("records")
    return extend.extend_graph(_prior(spark, tables_dir), b.resources, b.links, b.crosswalk, base_iri, b.classes)


def identifier_sequence(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """Stable numbers id/1, id/2, ... for the identifier pairs only enrichment found."""
    return extend.identifier_sequence(_build(spark, tables_dir, base_iri).enriched_links, base_iri)


def prior_graph_extend(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """Every resource of the earlier graph and the new records after merging and enrichment."""
    g = _extended(spark, tables_dir, base_iri)
    return extend.resource_states(g.resources, g.links)


def graph_diff(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """Triples the rebuild adds to or removes from the earlier graph."""
    prior = _prior(spark, tables_dir)
    return extend.graph_diff(prior, extend.rebuilt_graph(prior, _extended(spark, tables_dir, base_iri)))


def provenance_snapshots(
    spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI, agent: str = SNAPSHOT_AGENT,
    at: dt.datetime = SNAPSHOT_AT, history_out: str | None = None,
) -> DataFrame:
    """One new snapshot per entity the rebuild created or changed, appended to a history table.

    ``history_out`` is the history table to append to; by default a fresh
    folder under the checkpoint folder.  Numbers go on from what it holds, and
    a run with the same agent and time adds its snapshots only once.
    """
    changed = graph_diff(spark, tables_dir, base_iri).select(F.col("subject").alias("entity_iri"))
    history, done = read_table(spark, tables_dir, "prov_history"), None
    if history_out and tables.exists(spark, history_out):
        appended = spark.read.parquet(history_out)
        done = appended.where((F.col("agent") == agent) & (F.col("generated_at") == F.lit(at))).select("entity_iri")
        # This run's own snapshots don't count, so that a repeated run gives the same rows.
        earlier = appended.where((F.col("agent") != agent) | (F.col("generated_at") != F.lit(at)))
        history = history.unionByName(earlier.select(*history.columns))
    snaps = checkpoint(provenance.new_snapshots(changed, _prior(spark, tables_dir), history, agent, at))
    new = snaps.join(checkpoint(done), "entity_iri", "left_anti").select(*snaps.columns) if done is not None else snaps
    new.write.mode("append").parquet(history_out or scratch_path(spark, "prov-history"))
    return snaps


def _split_by_month(recs: DataFrame, month: str) -> tuple[DataFrame, DataFrame]:
    early = incremental.folder_month_before(month)
    return recs.where(early), recs.where(~early)


def resources_upsert(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI,
                     store: str | None = None, batch_from: str = BATCH_FROM_MONTH) -> DataFrame:
    """Merge the later folders' records into a resource table built from the earlier ones.

    The store is seeded from the earlier records, then the batch is applied
    once; records of files the store already absorbed are never counted again.
    """
    store = store or scratch_path(spark, "resource-store")
    old, batch = _split_by_month(_build(spark, tables_dir, base_iri).records, batch_from)
    incremental.apply_resource_batch(spark, store, old, base_iri)
    incremental.apply_resource_batch(spark, store, batch, base_iri)
    return incremental.resource_table(incremental.stored_resources(spark, store))


def links_upsert(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI,
                 store: str | None = None, batch_from: str = BATCH_FROM_MONTH) -> DataFrame:
    """Merge the later folders' input and newly found links into the earlier folders' enriched links."""
    store = store or scratch_path(spark, "link-store")
    whole = _build(spark, tables_dir, base_iri)
    early = incremental.folder_month_before(batch_from)
    old_build = GraphBuild(whole.rows.where(early), whole.crosswalk, base_iri)
    batch = whole.records.where(~early)
    incremental.seed_links(spark, store, old_build.enriched_links, old_build.records)
    incremental.apply_link_batch(spark, store, batch, whole.titles, whole.crosswalk, base_iri)
    return incremental.stored_links(spark, store)


# near duplicates ---------------------------------------------------------------

def approx_near_duplicate_titles(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Resource pairs whose title word sets have Jaccard similarity of at least ``threshold``."""
    return similarity.near_duplicate_titles(_build(spark, tables_dir).titles, threshold)


# lookups ---------------------------------------------------------------------

RESOLVER_SERVICE = "normalizer"
CACHE_MAX_AGE_DAYS = 365


def _as_of(crosswalk_df: DataFrame):
    """The crosswalk's newest answer time: the refresh runs 'now' relative to the cache."""
    return crosswalk_df.agg(F.max("fetched_at")).first()[0]


def resolver_lookup(spark: SparkSession, tables_dir: str, lookup=resolver.normalizing_resolver,
                    errors_out: str | None = None, partitions: int | None = None) -> DataFrame:
    """Crosswalk rows a lookup function gives for the graph's keys the crosswalk lacks.

    Every distinct title and identifier key of the built graph that has no
    row in the crosswalk is looked up once; failed lookups are written as
    ``lookup_failed`` error rows to ``errors_out`` (default: a fresh folder
    under the checkpoint folder).
    """
    b = _build(spark, tables_dir)
    keys = resolver.lookup_keys(b.titles, b.links)
    found, errors = resolver.resolver_lookup(
        keys, lookup, b.crosswalk, RESOLVER_SERVICE, _as_of(b.crosswalk), partitions
    )
    errors.write.mode("overwrite").parquet(errors_out or scratch_path(spark, "lookup-errors"))
    return found


def resolver_cache_refresh(spark: SparkSession, tables_dir: str, lookup=resolver.normalizing_resolver,
                           max_age_days: int = CACHE_MAX_AGE_DAYS, partitions: int | None = None,
                           errors_out: str | None = None) -> DataFrame:
    """The crosswalk after looking up again every key whose answers are old or all failed."""
    cache = read_table(spark, tables_dir, "id_crosswalk")
    as_of = _as_of(cache)
    calls = resolver.call_resolver(resolver.stale_keys(cache, as_of, max_age_days), lookup, partitions)
    resolver.as_errors(calls).write.mode("overwrite").parquet(errors_out or scratch_path(spark, "refresh-errors"))
    return resolver.merge_answers(cache, resolver.as_crosswalk(calls, RESOLVER_SERVICE, as_of))


def identifier_syntax_report(spark: SparkSession, tables_dir: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """Links of the enriched graph whose literals break their identifier system's syntax, counted per scheme."""
    return audit.identifier_syntax_report(_build(spark, tables_dir, base_iri).enriched_links)
