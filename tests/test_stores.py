"""Stores rewrite only the parts that a batch touches.  All records are made up for the tests."""

import os

from pyspark.sql import functions as F

import compare as C
from bibweave import session
from bibweave.plans import incremental
from bibweave.plans.build import DEFAULT_BASE_IRI, GraphBuild

RECORDS = "source_file string, row_no bigint, omid string, others array<string>, title string"


def records(spark, *rows):
    return spark.createDataFrame([(f, n, omid, ["doi:10.1/" + omid], title) for f, n, omid, title in rows], RECORDS)


def test_a_small_batch_writes_one_part(spark, scratch):
    many = records(spark, *[("a.csv", i, f"br/{i}", f"T{i}") for i in range(300)])
    assert incremental.apply_resource_batch(spark, scratch, many, DEFAULT_BASE_IRI) == 1
    before = incremental.open_store(spark, scratch)
    one = records(spark, ("b.csv", 1, "br/7", "New"))
    assert incremental.apply_resource_batch(spark, scratch, one, DEFAULT_BASE_IRI) == 2
    after = incremental.open_store(spark, scratch)
    changed = [key for key, version in after.written.items() if before.written.get(key) != version]
    assert sorted(t for t, _ in changed) == ["files", "resources"]
    assert sum(v == 1 for (t, _), v in after.written.items() if t == "resources") >= 40
    titles = {r.omid: (r.raw_title, r.n_records) for r in after.read("resources").collect()}
    assert len(titles) == 300 and titles["br/7"] == ("New", 2) and titles["br/8"] == ("T8", 1)


def test_repeated_and_empty_batches_change_nothing(spark, scratch):
    one = records(spark, ("b.csv", 1, "br/7", "New"))
    for batch in (one, one, one.where("false")):
        incremental.apply_resource_batch(spark, scratch, batch, DEFAULT_BASE_IRI)
    state = incremental.stored_resources(spark, scratch)
    assert [(r.omid, r.n_records) for r in state.collect()] == [("br/7", 1)]


def test_an_unfinished_version_is_replaced(spark, scratch):
    incremental.apply_resource_batch(spark, scratch, records(spark, ("a.csv", 1, "br/1", "A")), DEFAULT_BASE_IRI)
    want = C.spark_rows(incremental.stored_resources(spark, scratch))
    spark.range(3).write.parquet(f"{scratch}/v000002/resources")  # a run that broke off left this
    assert C.spark_rows(incremental.stored_resources(spark, scratch)) == want
    incremental.apply_resource_batch(spark, scratch, records(spark, ("b.csv", 1, "br/2", "B")), DEFAULT_BASE_IRI)
    assert {r.omid for r in incremental.stored_resources(spark, scratch).collect()} == {"br/1", "br/2"}


def test_checkpoint_takes_little_disk(spark):
    table = session.checkpoint(spark.range(50_000).select("id", F.lit("https://meta.example.org/" * 4).alias("iri")))
    assert table.count() == 50_000
    files = [f.removeprefix("file:") for f in table.inputFiles()]
    assert files and sum(os.path.getsize(f) for f in files) < 1_000_000


def test_enriched_links_are_computed_once(spark):
    build = GraphBuild.from_tables(spark, C.tables_dir("sf0.001"))
    assert "Join" not in build.enriched_links._jdf.queryExecution().executedPlan().toString()
