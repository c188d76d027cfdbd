"""Repeated stretches against a brute-force search.  All texts are made up for the tests."""

import hashlib
import random

import pytest

from bibweave.llm import runs


def brute_force(w):
    """Try every period at every place; keep the stretches that no smaller period explains."""
    found = set()
    for p in range(1, len(w) // 2 + 1):
        i = 0
        while i + p < len(w):
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            size = j - i + p
            smaller = any(all(w[k] == w[k + q] for k in range(i, i + size - q)) for q in range(1, p))
            if j > i and size >= max(12, 2 * p) and not smaller:
                found.add((i, size, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(r):
    size, kinds, w = r.choice((0, 5, 12, 30, 90, 160)), r.choice((1, 2, 3, 8, 60)), []
    while len(w) < size:
        w += [f"w{r.randrange(kinds)}" for _ in range(r.randrange(1, 9))]
        w += w[-r.randrange(1, 26) :] * r.randrange(4)
    return w


def test_runs_equal_brute_force():
    r = random.Random(5)
    for _ in range(600):
        w = random_words(r)
        assert runs.text_runs(" \n".join(w).encode()) == (len(w), brute_force(w))


@pytest.mark.parametrize("period", [1, 7, 9000])
def test_long_texts(period):
    w = [f"w{i % period}" for i in range(40_000)]
    assert runs.text_runs(" ".join(w).encode())[1] == [(0, 40_000, period)]


def test_whole_table(spark):
    r = random.Random(6)
    texts = [None, "", " \t\n", "one", "É x " * 12, *[" ".join(random_words(r)) for _ in range(40)]]
    texts += texts[-3:]
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start string").repartition(3)
    found = {x.doc_id: x for x in runs.find_runs(docs).collect()}
    digests = {x.doc_id: x for x in runs.run_digests(docs).collect()}
    for i, t in enumerate(texts):
        w = (t or "").encode().split()
        want = brute_force(w)
        kept = b" ".join(x for j, x in enumerate(w) if not any(s + p <= j < s + n for s, n, p in want))
        assert [tuple(x) for x in found[i].runs] == want and found[i].collapsed.encode() == kept and found[i].n_words == len(w)
        best = min(want, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        d = digests[i]
        assert (d.n_runs, d.start, d.length, d.period) == (len(want), *best)
        assert d.exponent_milli == (best[1] and 1000 * best[1] // best[2])
        assert d.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in want).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
    assert runs.run_digests(docs.where("false")).count() == 0
