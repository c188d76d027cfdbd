"""Physical-plan rules of the table jobs: no nested-loop or Cartesian joins
except one-row cross joins, no Python evaluation, and only the needed
columns read from the metadata table."""

import inspect
import re

import pytest

import compare as C
from bibweave.plans import jobs
from bibweave.plans.build import GraphBuild

# Jobs that put one-row aggregates side by side, or broadcast a per-task offset table.
ONE_ROW_CROSS_JOINS = {"run_summary", "completeness_by_scheme", "missing_pattern_counts", "identifier_sequence"}
# Jobs that write or materialise before returning, so their returned plan reads a written table.
EAGER = {
    "graph_tables_export", "enriched_turtle_export", "incomplete_turtle_export", "provenance_snapshots",
    "resources_upsert", "links_upsert", "enrich_until_stable", "identifier_clusters", "resolver_lookup",
    "resolver_cache_refresh",
}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
DATA_ONLY_COLUMNS = {"author", "pub_date", "venue", "type", "publisher"}
# Jobs about one of these columns, which read that one and no other.
NEEDED = {"author_links": {"author"}, "venue_issn_links": {"venue"}}

NAMES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in EAGER
    and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]
)


@pytest.mark.parametrize("name", NAMES)
def test_plan_rules(spark, name):
    df = getattr(jobs, name)(spark, C.tables_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    if name not in ONE_ROW_CROSS_JOINS:
        assert "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    if name != "redelivered_rows":
        for schema in re.findall(r"meta_rows\.parquet.*?ReadSchema: struct<([^>]*)>", plan):
            read = {c.split(":")[0] for c in schema.split(",")}
            assert not read & DATA_ONLY_COLUMNS - NEEDED.get(name, set()), (name, read)


def test_flags_need_no_grouping_of_records_first(spark):
    rows = [("a.csv", 1, "omid:br/1 doi:10.1/a", "One"), ("b.csv", 1, "omid:br/1 issn:1234-5679", "One"), ("b.csv", 2, "omid:br/2", None)]
    build = GraphBuild(spark.createDataFrame(rows, "source_file string, row_no long, id string, title string"))
    flags = build.flags_before
    plan = flags._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(br_iri#" in plan and not re.search(r"hashpartitioning\(omid#\d+, \d+\)", plan)
    got = {(r.br_iri.rsplit("/", 1)[-1], r.has_doi, r.has_issn) for r in flags.collect()}
    assert got == {("1", True, True), ("2", False, False)}


def test_second_lookup_reads_the_written_links(spark):
    held = GraphBuild.from_tables(spark, C.tables_dir("sf0.001")).held_after_title
    plan = held._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
