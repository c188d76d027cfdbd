"""Whole runs over a landing folder of CSV files.

``folder_to_graph`` turns the folder into the enriched graph and writes the
outputs of a run under one output folder:

* ``enriched/``   the whole enriched graph as gzipped Turtle parts;
* ``incomplete/`` the incomplete subgraph likewise, only when non-empty;
* ``errors/``     build and scan errors (Parquet);
* ``summary/``    the run's headline counts (Parquet, one row);
* ``files/``      what became of each CSV file (Parquet).

``incremental_run`` does the same for the files the ledger has not seen yet
and appends them to the ledger only after every output is written, so a
failed run leaves the ledger as it was and the next run retries the files.

Both can extend an earlier graph, given as its triple table (``read_turtle``
reads what a run wrote; write the new run to another folder).  The outputs then
cover old and new resources together.

The scanned rows, the records, the enriched links and the triples are written to the
checkpoint folder once, because each has several consumers (triples, flags,
errors, summary); that also cuts their lineage, so a lost executor re-reads a
written table instead of re-parsing CSV.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bibweave.operators import graph, records, report, saved_runs, service, triples, withdraw
from bibweave.operators.resolver import Resolver
from bibweave.plans.build import DEFAULT_BASE_IRI, GraphBuild
from bibweave.session import checkpoint
from bibweave.sources import landing, ledger, turtle

CROSSWALK_SCHEMA = (
    "fetch_id bigint, from_scheme string, from_key string, to_scheme string, to_literal string, "
    "priority int, service string, fetched_at timestamp"
)


@dataclass
class RunResult:
    build: GraphBuild
    files: list[str]
    incomplete_written: bool

    @property
    def triples(self) -> DataFrame:
        return self.build.triples

    @property
    def records(self) -> DataFrame:
        return self.build.records


def build_from_files(
    spark: SparkSession, root: str, files: list[str], crosswalk: DataFrame, base_iri: str = DEFAULT_BASE_IRI,
    record_limit: int | None = None, tolerant: bool = False, prior: DataFrame | None = None,
    numbered_ids: bool = False,
) -> tuple[GraphBuild, DataFrame]:
    """Scan the files and assemble the graph build; returns it with the scan errors.

    Files that can't be read are reported and left out.  ``tolerant`` does the same
    with rows that hold undecodable bytes.
    """
    graph.check_base_iri(base_iri)
    opened = landing.open_files(spark, root, files)
    scan_errors = landing.unreadable_errors(spark, opened)
    rows = checkpoint(landing.scan(spark, opened))
    if tolerant:
        rows, undecodable = landing.quarantine(rows)
        scan_errors = scan_errors.unionByName(undecodable)
    build = GraphBuild(rows, crosswalk, base_iri, rows_unique=True, prior=prior, numbered_ids=numbered_ids)
    if record_limit:
        build.records = records.record_limit(build.records, record_limit)
    return build.shared(), scan_errors


def write_incomplete(whole: DataFrame, incomplete: DataFrame, path: str) -> bool:
    """Write what a graph says about its incomplete resources; without any, leave ``path`` as it is and return False.

    Every resource of the graph has a type and a title, so the subgraph is empty only if no
    resource is incomplete, and needn't be written to find out.
    """
    if incomplete.isEmpty():
        return False
    turtle.write_turtle(triples.incomplete_subgraph(whole, incomplete), path)
    return True


def write_outputs(build: GraphBuild, scan_errors: DataFrame, out: str, files: list[str] | None = None) -> bool:
    """Write the run's outputs under ``out``; returns whether the incomplete part was written."""
    out = out.rstrip("/")
    build.store("flags_after")
    turtle.write_turtle(build.store("triples"), f"{out}/enriched")
    written = write_incomplete(build.triples, build.incomplete, f"{out}/incomplete")
    build.errors().unionByName(scan_errors).write.mode("overwrite").parquet(f"{out}/errors")
    report.run_summary(build).write.mode("overwrite").parquet(f"{out}/summary")
    if files is not None:
        listed = scan_errors.sparkSession.createDataFrame([(f,) for f in files], landing.FILES_SCHEMA)
        outcomes = report.file_outcomes(listed, build.rows, build.records, scan_errors)
        outcomes.write.mode("overwrite").parquet(f"{out}/files")
    return written


def records_to_graph(
    spark: SparkSession, supplied: DataFrame, out: str, crosswalk: DataFrame | None = None, base_iri: str = DEFAULT_BASE_IRI
) -> DataFrame:
    """Build, enrich and save the graph of records made elsewhere; returns what became of each of them.

    ``supplied`` has source_file, row_no, omid, others and title.  Records without a key
    and malformed tokens are among the errors.  Without a ``crosswalk`` nothing is looked up.
    """
    graph.check_base_iri(base_iri)
    supplied = checkpoint(supplied)
    crosswalk = spark.createDataFrame([], CROSSWALK_SCHEMA) if crosswalk is None else crosswalk
    build = GraphBuild.from_records(supplied, crosswalk, base_iri=base_iri).shared()
    write_outputs(build, spark.createDataFrame([], landing.ERRORS_SCHEMA), out)
    return report.record_outcomes(supplied, base_iri)


def folder_to_graph(
    spark: SparkSession, root: str, crosswalk: DataFrame, out: str, base_iri: str = DEFAULT_BASE_IRI,
    file_limit: int | None = None, record_limit: int | None = None, tolerant: bool = False,
    prior: DataFrame | None = None, numbered_ids: bool = False,
) -> RunResult:
    """Discover, scan, build, enrich and save; an empty folder adds nothing to the ``prior`` graph."""
    if not root:
        raise ValueError("input folder is required")
    graph.check_base_iri(base_iri)
    if file_limit is not None and file_limit < 0:
        raise ValueError("file limit must not be negative")
    files = landing.list_csv(spark, root)
    if file_limit:
        files = files[:file_limit]
    build, scan_errors = build_from_files(spark, root, files, crosswalk, base_iri, record_limit, tolerant, prior, numbered_ids)
    written = write_outputs(build, scan_errors, out, files)
    return RunResult(build, files, written)


def incremental_run(
    spark: SparkSession, root: str, ledger_path: str, crosswalk: DataFrame, out: str,
    base_iri: str = DEFAULT_BASE_IRI, prior: DataFrame | None = None, numbered_ids: bool = False,
) -> RunResult:
    """Process only files the ledger lacks; record them in the ledger after the outputs exist.

    With no new file nothing is written and the ledger is left alone.  Files that
    can't be read stay out of the ledger, so that the next run tries them again.
    """
    if not root:
        raise ValueError("input folder is required")
    graph.check_base_iri(base_iri)
    pending = ledger.ledger_skip(landing.csv_discover(spark, root), ledger.read_ledger(spark, ledger_path))
    files = sorted(r.source_file for r in pending.toLocalIterator())
    if not files:
        nothing = spark.createDataFrame([], landing.ROWS_SCHEMA)
        return RunResult(GraphBuild(nothing, crosswalk, base_iri, rows_unique=True), files, False)
    build, scan_errors = build_from_files(
        spark, root, files, crosswalk, base_iri, prior=prior, numbered_ids=numbered_ids
    )
    written = write_outputs(build, scan_errors, out, files)
    done = spark.createDataFrame([(f,) for f in files], "source_file string")
    broken = scan_errors.where("reason = 'unreadable_file'").select("source_file")
    ledger.append_ledger(done.join(broken, "source_file", "left_anti"), ledger_path)
    return RunResult(build, files, written)


def file_report(spark: SparkSession, out: str) -> DataFrame:
    """What became of each CSV file of the run that wrote ``out``."""
    return spark.read.parquet(f"{out.rstrip('/')}/files")


def summary(spark: SparkSession, out: str) -> DataFrame:
    """The summary row a run wrote under ``out``."""
    return spark.read.parquet(f"{out.rstrip('/')}/summary")


def save_graph(titles: DataFrame, links: DataFrame, out: str) -> DataFrame:
    """Write a graph's Turtle under ``out/enriched`` and its incomplete part under ``out/incomplete``; returns its triples."""
    out = out.rstrip("/")
    whole = checkpoint(triples.graph_triples(titles, links))
    turtle.write_turtle(whole, f"{out}/enriched")
    incomplete = checkpoint(graph.incomplete_filter(graph.scheme_flags(titles, links)).select("br_iri"))
    write_incomplete(whole, incomplete, f"{out}/incomplete")
    return whole


def withdraw_files(build: GraphBuild, files: DataFrame, out: str) -> DataFrame:
    """Take ``files`` (source_file) back out of a built graph and save what remains; returns its triples."""
    titles, links = withdraw.withdraw_files(
        build.titles, build.enriched_links, build.records, files, build.crosswalk, build.base_iri, build.classes
    )
    return save_graph(checkpoint(titles), checkpoint(links), out)


def merge_saved_runs(spark: SparkSession, folders: Sequence[str], out: str, base_iri: str = DEFAULT_BASE_IRI) -> DataFrame:
    """Merge the Turtle graphs of several runs, earliest first, into ``out``, which must be another folder."""
    merged = saved_runs.merge_runs([turtle.read_turtle(spark, f, distinct=False) for f in folders], base_iri)
    turtle.write_turtle(merged, out)
    return turtle.read_turtle(spark, out)


def enrich_from_service(build: GraphBuild, lookup: Resolver, out: str, cls: str = "wikidata", wave_keys: int = service.WAVE_KEYS) -> DataFrame:
    """Ask a lookup service for every resource that lacks an identifier of class ``cls``.

    Returns one row per such resource: br_iri, n_keys, n_failed, literal, state and complete.
    Replies are saved under ``out/replies`` while the run goes on.  Call this again with the
    same ``out`` to continue a stopped run, or to ask again for what failed.  The graph
    with all gained links and the failed lookups (``out/errors``) are written at the end.
    """
    out = out.rstrip("/")
    links, titles = build.shared().enriched_links, build.titles
    lacking = checkpoint(service.without_class(titles, links, cls))
    keys = checkpoint(service.resource_keys(lacking, links.join(lacking, "br_iri", "left_semi")))
    replies = service.ask_service(keys, lookup, f"{out}/replies", wave_keys)
    # Earlier runs may have saved replies to keys that the graph no longer has.
    outcomes = checkpoint(service.key_outcomes(replies, cls).join(keys, service.KEY, "left_semi"))
    service.failed_lookups(outcomes).write.mode("overwrite").parquet(f"{out}/errors")
    found = checkpoint(service.lookup_outcomes(lacking, keys, outcomes))
    links = links.unionByName(service.gained_links(found, cls, build.base_iri))
    save_graph(titles, links, out)
    return service.with_completeness(found, links)
