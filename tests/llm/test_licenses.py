"""License notices and expressions.  All texts are made up for the tests."""

import random
import re

import pytest

from bibweave.llm import licenses

BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@pytest.mark.parametrize(
    ("text", "labels", "restriction"),
    [
        ("MIT", "mit", 0.1),
        ("GPL-3.0-or-later OR MIT", "gpl,mit", 0.1),
        ("MIT AND CC-BY-NC-4.0", "cc-by-nc,mit", 0.9),
        ("MIT OR ISC AND GPL-2.0", "gpl,isc,mit", 0.1),  # "and" binds closer than "or"
        ("(MIT OR ISC) AND GPL-2.0", "gpl,isc,mit", 0.6),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", "gpl-with-classpath-exception,mit", 0.3),
        ("Apache-2.0, see the file", "apache-2", 0.15),
        ("MIT and see below", "mit", 0.1),
        ("((MIT) OR", "mit", 0.1),
        ("LicenseRef-own", "licenseref-own", 0.5),
        ("MIT\nGPL-3.0", "mit", 0.1),
    ],
)
def test_expressions(text, labels, restriction):
    terms = licenses.evaluate(text)
    assert ",".join(sorted(terms.labels)) == labels and terms.restriction == pytest.approx(restriction)


@pytest.mark.parametrize("text", ["", ")", "or MIT", "( )", "\n", "?"])
def test_no_expression(text):
    assert licenses.evaluate(text) is None


def test_base_phrases_equal_brute_force(spark):
    r = random.Random(8)
    pieces = ["under the", "MIT", "license", "Apache License,", "version 2", "CC BY-NC", "cc", "by\n", "nc.", "é", " ", "0", "under the mit license"]
    texts = [None, "", "...", "under the mit license", "xunder the mit license", "SPDX-License-Identifier:", "K " * 30000 + "cc by nc"]
    texts += [r.choice((" ", "  ", "-")).join(r.choices(pieces, k=r.randrange(30))) for _ in range(200)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string").repartition(3)
    found = {x.doc_id: x for x in licenses.scan_licenses(docs).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(j, label) for phrase, label in BASE.items() for j in range(len(w)) if w[j : j + len(phrase.split())] == phrase.split()]
        got = found[i]
        assert (got.n_words, got.n_base) == (len(w), len(places))
        assert (got.first_word, got.last_word) == (min(places, default=(None,))[0], max(places, default=(None,))[0])
        assert got.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, got.base_labels.split(","))) <= set(got.labels.split(",")) and 0 <= got.score <= 1
    assert licenses.scan_licenses(docs.where("false")).count() == 0


def test_tags_and_notices_add_labels(spark):
    text = "Released under the MIT License.\n# SPDX-License-Identifier: (Apache-2.0 OR GPL-3.0-only)\nSome text. Mozilla Public License"
    row = licenses.scan_licenses(spark.createDataFrame([(text,)], "text string")).first()
    assert (row.base_labels, row.labels, row.score) == ("mit", "apache-2,gpl,mit,mpl", 0.4)
