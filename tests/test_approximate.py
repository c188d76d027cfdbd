"""Approximate and iterative jobs, checked against exact brute force on the small tables."""

import math
from collections import defaultdict

import pytest

import compare as C
from bibweave.functions import ids
from bibweave.plans import jobs


@pytest.fixture(scope="module")
def folder():
    return C.tables_dir("sf0.001")


def test_approx_distinct_within_five_percent(spark, folder):
    links = jobs.enriched_links(spark, folder).collect()
    exact = defaultdict(set)
    for r in links:
        low = r.scheme.lower()
        cls = next((c for c in ids.REQUIRED_CLASSES if c in low), "other")
        exact[cls].add((r.scheme, r.literal))
    got = {r["class"]: r.approx_distinct for r in jobs.approx_distinct_identifiers(spark, folder).collect()}
    assert set(got) == set(exact)
    for cls, pairs in exact.items():
        assert abs(got[cls] - len(pairs)) <= 0.05 * len(pairs), cls


def test_citation_quantiles_rank_within_one_percent(spark, folder):
    counts = sorted(r.n_citing for r in jobs.citation_counts(spark, folder).collect())
    n = len(counts)
    for r in jobs.citation_count_quantiles(spark, folder).collect():
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(counts) if v == r.value]
        assert ranks, r
        assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), r


def test_clusters_match_union_find(spark, folder):
    links = jobs.enriched_links(spark, folder).collect()
    holders = defaultdict(set)
    for r in links:
        if "issn" in r.scheme.lower() and "doi" not in r.scheme.lower():
            continue
        holders[(r.scheme, r.literal)].add(r.br_iri)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for brs in holders.values():
        brs = sorted(brs)
        for b in brs[1:]:
            ra, rb = find(brs[0]), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(set)
    for x in list(parent):
        comps[find(x)].add(x)
    want = {(b, min(c), len(c)) for c in comps.values() if len(c) >= 2 for b in c}
    got = {tuple(r) for r in jobs.identifier_clusters(spark, folder).collect()}
    assert got == want


def test_until_stable_contains_two_round_links(spark, folder):
    two = {tuple(r) for r in jobs.enriched_links(spark, folder).collect()}
    stable = jobs.enrich_until_stable(spark, folder).collect()
    by_key = {(r.br_iri, r.scheme, r.literal): r for r in stable}
    assert len(by_key) == len(stable)
    for row in two:
        r = by_key[(row[0], row[2], row[3])]
        assert r.round_no <= 2 and r.origin == row[4]
