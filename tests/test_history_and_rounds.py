"""Histories that go on, months outside UTC, long lookup chains and gains by service.  All rows are made up for the tests."""

import datetime as dt

import compare as C
from bibweave.operators import enrich, provenance
from bibweave.plans import jobs
from bibweave.plans.build import DEFAULT_BASE_IRI as BASE

CROSSWALK = (
    "fetch_id bigint, from_scheme string, from_key string, to_scheme string, to_literal string, "
    "priority int, service string, fetched_at timestamp"
)
LINKS = "br_iri string, id_iri string, scheme string, literal string, origin string"


def test_snapshots_go_on_from_an_appended_history(spark, scratch):
    folder, out = C.tables_dir("sf0.001"), f"{scratch}/history"
    first = {r.entity_iri: r.snapshot_no for r in jobs.provenance_snapshots(spark, folder, history_out=out).collect()}
    again = {r.entity_iri: r.snapshot_no for r in jobs.provenance_snapshots(spark, folder, history_out=out).collect()}
    assert again == first and spark.read.parquet(out).count() == len(first)
    later = jobs.SNAPSHOT_AT + dt.timedelta(days=1)
    known = {r.subject for r in spark.read.parquet(f"{folder}/prior_triples.parquet").select("subject").distinct().collect()}
    for r in jobs.provenance_snapshots(spark, folder, at=later, history_out=out).collect():
        assert r.snapshot_no == (first[r.entity_iri] + 1 if r.entity_iri in known else 1)
    assert spark.read.parquet(out).count() == 2 * len(first)


def test_months_are_those_of_utc(spark):
    rows = [("e1", 1, "created", "a", dt.datetime(2025, 3, 1, 0, 30, tzinfo=dt.timezone.utc))]
    history = spark.createDataFrame(rows, "entity_iri string, snapshot_no int, change string, agent string, generated_at timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.month for r in provenance.activity_by_agent(history).collect()] == ["2025-03"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_chain_of_lookups_takes_as_many_rounds(spark):
    steps = [("pmid", "1", "doi", "d"), ("doi", "d", "issn", "i"), ("issn", "i", "wikidata", "w"), ("wikidata", "w", "openalex", "o")]
    answers = spark.createDataFrame([(i, *s, 1, "s", None) for i, s in enumerate(steps)], CROSSWALK)
    links = spark.createDataFrame([("r", f"{BASE}id/1", "pmid", "1", "input")], LINKS)
    titles = spark.createDataFrame([("r", "Untitled", True)], "br_iri string, title string, title_defaulted boolean")
    got = {r.scheme: r.round_no for r in enrich.enrich_until_stable(titles, links, answers, BASE).collect()}
    assert got == {"pmid": 0, "doi": 2, "issn": 3, "wikidata": 4, "openalex": 5}


def test_gains_count_for_each_service_that_gave_the_answer(spark, scratch):
    rows = [("a.csv", 1, "omid:br/1", "One"), ("a.csv", 2, "omid:br/2 pmid:7", "Two"), ("a.csv", 3, "omid:br/3", "One")]
    spark.createDataFrame(rows, "source_file string, row_no bigint, id string, title string").write.parquet(f"{scratch}/meta_rows.parquet")
    answers = [
        ("title", "one", "doi", "d", 1, "alpha"), ("title", "one", "doi", "d", 1, "beta"), ("title", "one", "doi", "c", 2, "gamma"),
        ("pmid", "7", "arxiv", "x", None, "beta"),
    ]
    spark.createDataFrame([(i, *a, None) for i, a in enumerate(answers)], CROSSWALK).write.parquet(f"{scratch}/id_crosswalk.parquet")
    assert C.spark_rows(jobs.enrichment_gain_by_service(spark, scratch)) == C.Counter(
        [("title", "alpha", "doi", 2, 2), ("title", "beta", "doi", 2, 2), ("identifier", "beta", "arxiv", 1, 1)]
    )
