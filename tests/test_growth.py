"""Growing and exporting a graph: near-duplicate titles, incremental merges,
Turtle round trips and stable identifier numbering."""

import itertools
import random
import string

import pytest

import compare as C
from bibweave.operators import extend, similarity
from bibweave.plans import incremental, jobs
from bibweave.plans.build import DEFAULT_BASE_IRI, GraphBuild
from bibweave.vocab import DCT_TITLE, XSD_STRING

SMALL = "sf0.001"


def _words(title):
    out = [w.strip(string.punctuation) for w in title.lower().split()]
    return [w for w in out if w]


def brute_force_pairs(rows, threshold=0.8):
    sets = {}
    for iri, title, defaulted in rows:
        if defaulted:
            continue
        words = _words(title)
        if len(words) >= 3:
            sets[iri] = set(words)
    out = set()
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out.add((a, b, round(j, 9)))
    return out


def test_near_duplicates_match_brute_force(spark):
    folder = C.tables_dir(SMALL)
    titles = GraphBuild.from_tables(spark, folder).titles
    want = brute_force_pairs(titles.collect())
    got = {(r.iri_a, r.iri_b, round(r.jaccard, 9)) for r in jobs.approx_near_duplicate_titles(spark, folder).collect()}
    assert got == want


def test_near_duplicates_edge_cases(spark):
    # Made-up titles: punctuation at word edges, repeats, short and defaulted titles.
    rows = [
        ("r1", "Deep learning for graphs, a survey", False),
        ("r2", "deep LEARNING for graphs: a survey!", False),
        ("r3", "Deep learning for graphs a survey today", False),
        ("r4", "Deep learning for graphs", False),
        ("r5", "Untitled", True),
        ("r6", "two words", False),
        ("r7", "(deep) learning for graphs a survey", False),
        ("r8", "Deep learning for graphs, a survey", False),
    ]
    df = spark.createDataFrame(rows, "br_iri string, title string, title_defaulted boolean")
    got = {(r.iri_a, r.iri_b, round(r.jaccard, 9)) for r in similarity.near_duplicate_titles(df).collect()}
    assert got == brute_force_pairs(rows)
    assert ("r1", "r8", 1.0) in got


def test_unrelated_titles_are_no_candidates(spark):
    # Made-up titles from few words, so that many unrelated ones share a band.
    r = random.Random(3)
    titles = {tuple(sorted(r.sample([f"w{i}" for i in range(24)], 8))) for _ in range(400)}
    titles |= {(*t, "more") for t in sorted(titles)[:20]}
    sets = spark.createDataFrame([(" ".join(t), list(t), len(t)) for t in titles], "set_id string, wset array<string>, n int")
    near = {tuple(sorted((" ".join(a), " ".join(b)))) for a, b in itertools.combinations(titles, 2)
            if 5 * len(set(a) & set(b)) >= 4 * len(set(a) | set(b))}
    found = {(c.sa, c.sb) for c in similarity.candidate_sets(sets, 0.8).collect()}
    assert near <= found
    assert len(found) < 8 * len(near)


def test_resources_upsert_is_idempotent_and_whole(spark, scratch):
    folder = C.tables_dir(SMALL)
    store = f"{scratch}/resources"
    got = C.spark_rows(jobs.resources_upsert(spark, folder, store=store))
    whole = C.spark_rows(jobs.resource_build(spark, folder))
    assert got == whole
    recs = GraphBuild.from_tables(spark, folder).records
    _, batch = jobs._split_by_month(recs, jobs.BATCH_FROM_MONTH)
    incremental.apply_resource_batch(spark, store, batch, DEFAULT_BASE_IRI)
    again = C.spark_rows(incremental.resource_table(incremental.stored_resources(spark, store)))
    assert again == whole


def test_links_upsert_laws(spark, scratch):
    folder = C.tables_dir(SMALL)
    store = f"{scratch}/links"
    merged = jobs.links_upsert(spark, folder, store=store)
    got = C.spark_rows(merged)
    keys = [(r.br_iri, r.scheme, r.literal) for r in merged.collect()]
    assert len(keys) == len(set(keys))

    whole = GraphBuild.from_tables(spark, folder)
    early = incremental.folder_month_before(jobs.BATCH_FROM_MONTH)
    old = GraphBuild(whole.rows.where(early), whole.crosswalk)
    stored = {(r.br_iri, r.scheme, r.literal) for r in old.enriched_links.collect()}
    assert stored <= set(keys)
    inputs = {(r.br_iri, r.scheme, r.literal) for r in whole.links.collect()}
    assert inputs <= set(keys)
    origin = {(r.br_iri, r.scheme, r.literal): r.origin for r in merged.collect()}
    assert all(origin[k] == "input" for k in inputs)

    batch = whole.records.where(~early)
    incremental.apply_link_batch(spark, store, batch, whole.titles, whole.crosswalk, DEFAULT_BASE_IRI)
    assert C.spark_rows(incremental.stored_links(spark, store)) == got


def test_enriched_turtle_round_trip(spark, scratch):
    folder = C.tables_dir(SMALL)
    got = C.spark_rows(jobs.enriched_turtle_export(spark, folder, out=f"{scratch}/ttl"))
    assert got == C.spark_rows(jobs.graph_triples(spark, folder))


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_identifier_sequence_ignores_partitioning(spark, parts):
    links = GraphBuild.from_tables(spark, C.tables_dir(SMALL)).enriched_links
    base = C.spark_rows(jobs.identifier_sequence(spark, C.tables_dir(SMALL)))
    got = C.spark_rows(extend.identifier_sequence(links.repartition(parts), DEFAULT_BASE_IRI))
    assert got == base
    seqs = sorted(r[2] for r in base)
    assert seqs == list(range(seqs[0], seqs[0] + len(seqs)))
