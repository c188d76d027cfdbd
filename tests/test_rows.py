"""Row-level rules of the build, one case per rule, on rows made up for the tests."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bibweave.functions import text
from bibweave.operators import report, triples
from bibweave.plans.build import GraphBuild

B = "https://meta.example.org/"
ROWS = "source_file string, row_no bigint, id string, title string"
CW = (
    "fetch_id bigint, from_scheme string, from_key string, to_scheme string, to_literal string, "
    "priority int, service string, fetched_at timestamp"
)


def build(spark, rows, crosswalk=()):
    df = spark.createDataFrame([("f.csv", i + 1, r[0], r[1]) for i, r in enumerate(rows)], ROWS)
    return GraphBuild(df, spark.createDataFrame(list(crosswalk), CW), B)


def records(spark, id_value, title="T"):
    return [(r.omid, list(r.others)) for r in build(spark, [(id_value, title)]).records.collect()]


def test_complete_record(spark):
    b = build(spark, [("omid:br/1 doi:10.5/a issn:1 wikidata:Q1 openalex:W1", "T")])
    assert b.triples.count() == 18
    assert b.incomplete.count() == 0
    assert triples.incomplete_subgraph(b.triples, b.incomplete).count() == 0


def test_key_only_record(spark):
    b = build(spark, [("omid:br/1", "T")])
    assert [list(r.others) for r in b.records.collect()] == [[]]
    assert b.incomplete.count() == 1 and b.triples.count() == 2


@pytest.mark.parametrize("value", [None, "", "   ", "doi:10.5/a", "omid:br/1 omid:", "OMID:br/1"])
def test_rows_without_usable_key_are_dropped(spark, value):
    assert records(spark, value) == []


def test_last_key_wins(spark):
    assert records(spark, "omid:br/1 omid:br/2") == [("br/2", [])]


def test_odd_separators_split(spark):
    assert records(spark, "omid:br/1\tdoi:a\npmid:b mag:c\u001fissn:d") == [
        ("br/1", ["doi:a", "pmid:b", "mag:c", "issn:d"])
    ]


def test_literal_keeps_later_colons_and_empty_halves_parse(spark):
    b = build(spark, [("omid:br/1 doi:10.5/a:b doi: :x", "T")])
    got = sorted((r.scheme, r.literal, r.id_iri) for r in b.links.collect())
    assert got == [("", "x", B + "id/x"), ("doi", "", B + "id/"), ("doi", "10.5/a:b", B + "id/10.5/a:b")]


def test_missing_colon_is_an_error_and_resource_is_kept(spark):
    b = build(spark, [("omid:br/1 junk", "T")])
    assert b.resources.count() == 1
    assert [(r.item, r.reason) for r in b.errors().collect()] == [("junk", "missing_colon")]


def test_literal_collision_shares_one_node(spark):
    b = build(spark, [("omid:br/1 pmid:7 mag:7", "T")])
    assert b.links.count() == 2
    assert [r.id_iri for r in b.links.select("id_iri").distinct().collect()] == [B + "id/7"]


def test_unsafe_iri_characters_are_escaped(spark):
    b = build(spark, [("omid:br/1 doi:10.5/a<b>", "T")])
    r = b.links.collect()[0]
    assert r.id_iri == B + "id/10.5/a%3Cb%3E" and r.literal == "10.5/a<b>"


def test_first_class_in_order_wins(spark):
    flags = build(spark, [("omid:br/1 DOI-issn:x", "T")]).flags_before.collect()[0]
    assert flags.has_doi and not flags.has_issn


@pytest.mark.parametrize("title", [None, "", "\t"])
def test_missing_title_defaults(spark, title):
    assert [r.title for r in build(spark, [("omid:br/1", title)]).titles.collect()] == ["Untitled"]


def test_padded_title_kept(spark):
    assert [r.title for r in build(spark, [("omid:br/1", " T ")]).titles.collect()] == [" T "]


def test_repeated_key_merges(spark):
    b = build(spark, [("omid:br/1 doi:a", "T"), ("omid:br/1 issn:b", None)])
    assert [r.title for r in b.titles.collect()] == ["T"]
    assert b.links.count() == 2
    assert report.run_summary(b).collect()[0].created_br == 2


def test_untitled_decoy_never_matches(spark):
    import datetime as dt

    cw = [(1, "title", "untitled", "doi", "10.5555/decoy", 1, "s", dt.datetime(2025, 1, 1))]
    b = build(spark, [("omid:br/1", None)], cw)
    assert b.by_title.count() == 0


@settings(max_examples=40, deadline=None)
@given(st.lists(st.sampled_from(["a", "b:c", "omid:x", " ", "\t", "\n", " ", " ", "\u001f", "\x85"]),
                max_size=12))
def test_tokens_agree_with_python_split(spark, parts):
    s = "".join(parts)
    got = spark.createDataFrame([(s,)], "s string").select(text.tokens(F.col("s")).alias("t")).collect()[0].t
    assert list(got) == s.split()


def test_union_is_idempotent_and_enrichment_keeps_links(spark):
    import datetime as dt

    cw = [(1, "doi", "a", "wikidata", "Q1", 1, "s", dt.datetime(2025, 1, 1)),
          (2, "title", "t", "openalex", "W1", 1, "s", dt.datetime(2025, 1, 1))]
    b = build(spark, [("omid:br/1 doi:a", "T"), ("omid:br/2 doi:a issn:x", "t ")], cw)
    g = b.triples
    assert sorted(triples.graph_union(g, g).collect()) == sorted(g.collect())
    before = {(r.br_iri, r.scheme, r.literal) for r in b.links.collect()}
    after = {(r.br_iri, r.scheme, r.literal) for r in b.enriched_links.collect()}
    assert before < after
    sub = triples.incomplete_subgraph(g, b.incomplete)
    assert sub.exceptAll(g).count() == 0


def test_saved_output_shape_and_sequence_mode(spark):
    import datetime as dt

    from bibweave.operators import extend

    # Made-up titles; four of them resolve to a DOI.
    rows = [(f"omid:br/{i}", f"Title {i}") for i in range(10)]
    cw = [(i, "title", f"title {i}", "doi", f"10.5555/t{i}", 1, "s", dt.datetime(2025, 1, 1)) for i in range(4)]
    b = build(spark, rows, cw)
    sub = triples.incomplete_subgraph(b.triples, b.incomplete)
    assert sub.count() == 10 + 10 + 4
    seq = extend.identifier_sequence(b.enriched_links, B)
    renumbered = extend.renumber_links(b.enriched_links, seq)
    assert sorted(r.id_iri for r in renumbered.collect()) == sorted(f"{B}id/{n}" for n in range(1, 5))


def test_supplied_records_without_a_key_are_reported(spark):
    rows = [("f", 1, "br/1", ["doi:10.1/x", "odd"], "One"), ("f", 2, None, ["doi:10.1/y"], "Two"), ("f", 3, "", [], None)]
    supplied = spark.createDataFrame(rows, "source_file string, row_no long, omid string, others array<string>, title string")
    b = GraphBuild.from_records(supplied, base_iri=B)
    assert [(r.br_iri, r.literal) for r in b.links.collect()] == [(f"{B}br/1", "10.1/x")]
    assert b.resources.count() == 1
    assert sorted((r.row_no, r.item, r.reason) for r in b.errors().collect() if r.item) == [
        (1, "odd", "missing_colon"), (2, "Two", "missing_omid"),
    ]
    assert b.errors().count() == 3
