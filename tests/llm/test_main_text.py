"""The main text of hand-written pages, in layouts that the training pages don't have.  All made up for the tests."""

import time

import pytest

from bibweave.llm import main_text

LONG = "The boats left early in the morning, and nobody on the pier could say when they would be back."
NAV = "<nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li><li><a href=/s>Sport</a></li></ul></nav>"
FOOTER = "<footer><p>Copyright 2020 The Paper. All rights reserved.</p></footer>"


def page(*blocks):
    head = "<!doctype html><html><head><title>Boats</title><style>p{}</style></head><body>"
    return f"{head}{NAV}<article><h1>Boats at sea</h1><p>{LONG}</p>{''.join(blocks)}<p>{LONG}</p></article>{FOOTER}</body></html>"


@pytest.mark.parametrize(
    ("block", "texts"),
    [
        ("<table><tr><th>Boat</th><th>Crew</th></tr><tr><td>Ada</td><td>4</td></tr></table>", ["Boat", "Crew", "Ada", "4"]),
        ("<figure><img src=a.jpg><figcaption>Three boats near the pier</figcaption></figure>", ["Three boats near the pier"]),
        ("<ul><li><a href=/ada>The Ada</a></li><li>The Bea, which is older</li></ul>", ["The Ada", "The Bea, which is older"]),
        ("<p>We saw <span class=text>three boats</span> near the <span class='author'>old</span> pier.</p>", ["We saw three boats near the old pier."]),
        ("<p>Speed is <math><mi>v</mi><mo>=</mo><mn>3</mn></math> knots &amp; falling.</p>", ["Speed is v=3 knots & falling."]),
        ("<pre><code>sail --fast\n  now</code></pre>", ["sail --fast now"]),
        ("<dl><dt>Knot</dt><dd>A unit of speed at sea</dd></dl>", ["Knot", "A unit of speed at sea"]),
    ],
)
def test_the_whole_article_stays(block, texts):
    want = "\n\n".join(["Boats at sea", LONG, *texts, LONG])
    assert main_text.extract(page(block), main_text.default_model()) == want


@pytest.mark.parametrize("source", [f"<p>{LONG}</p>", f"<p>{LONG}", f"<html><body><p>{LONG}</p></body></html>"])
def test_a_lone_paragraph_is_the_article(source):
    assert main_text.extract(source, main_text.default_model()) == LONG


@pytest.mark.parametrize("piece", ["<a ", "<a '", '<a "x', "<!x", "<script ", "<div>", "<x><p>", "</p><b>", "<li><ul>", "&amp"])
def test_broken_markup_takes_linear_time(piece):
    began = time.process_time()
    main_text.extract("<p>" + piece * (1_000_000 // len(piece)), main_text.default_model())
    assert time.process_time() - began < 60
