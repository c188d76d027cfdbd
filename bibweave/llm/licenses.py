"""Find license notices and identifier tags in texts, and rate how far they restrict reuse.

One Aho-Corasick automaton finds all notice phrases and tags in one pass over a text's
words.  What follows a tag is a license expression such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND CC-BY-4.0``; a shunting-yard
parser evaluates it.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibweave.session import ship_package

# Words that stand one after another in a notice, and the license that it names.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons zero": "cc0",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "released into the public domain": "public-domain",
}
TAGS = ("spdx license identifier", "license expression")

# How far a license restricts reuse: 0 not at all, 1 no reuse.  A name counts by its
# longest beginning in this table; others count as UNKNOWN.
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.1, "bsd": 0.1, "isc": 0.1, "zlib": 0.1, "apache": 0.15, "cc-by": 0.2,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.45, "cc-by-sa": 0.5, "gpl": 0.6, "agpl": 0.7,
    "cc-by-nd": 0.8, "cc-by-nc": 0.9,
}
UNKNOWN = 0.5
EXCEPTION_FACTOR = 0.5  # an exception ("with ...") gives part of a restriction back

_OPERATORS = {"or": 1, "and": 2, "with": 3}
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_TO_WORDS = bytes.maketrans(bytes(range(65, 91)) + _SEPARATORS, bytes(range(97, 123)) + b" " * len(_SEPARATORS))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_VERSION = re.compile(r"(?:-(?:only|or-later))?\+?$")


@dataclass(frozen=True)
class Terms:
    """The licenses that an expression names, and how far it restricts reuse."""

    labels: frozenset[str]
    restriction: float


def license_label(name: str) -> str:
    """One label for the spellings of a license: lower case, without a version (but for Apache's)."""
    name = _VERSION.sub("", name.lower())
    if name.startswith("apache"):
        return re.sub(r"(?:\.0)+$", "", name)
    return re.sub(r"-v?[0-9].*", "", name)


def known_license(label: str) -> str | None:
    """The longest name in ``RESTRICTION`` that ``label`` is or begins with."""
    return max((k for k in RESTRICTION if label == k or label.startswith(k + "-")), key=len, default=None)


def restriction(label: str) -> float:
    return RESTRICTION.get(known_license(label), UNKNOWN)


def _apply(operator: str, a: Terms, b: Terms) -> Terms:
    if operator == "with":  # a license and the exception from it
        labels = frozenset(f"{x}-with-{y}" for x in a.labels for y in b.labels)
        return Terms(labels, a.restriction * EXCEPTION_FACTOR)
    pick = min if operator == "or" else max
    return Terms(a.labels | b.labels, pick(a.restriction, b.restriction))


def evaluate(text: str) -> Terms | None:
    """Evaluate the license expression that ``text`` begins with, by the shunting-yard algorithm.

    ``with`` binds closest, then ``and``, then ``or``; equal ones go from left to right.
    Whoever accepts an ``or`` takes the mildest side, an ``and`` binds to the strictest
    one.  The expression ends with its line or where it can't go on, as at a word that is
    no license known here and has no digit or hyphen; an unfinished end is left out.  None if there is no license.
    """
    values: list[Terms] = []
    waiting: list[str] = []
    expects_name = True

    def settle(level: int) -> None:
        while waiting and waiting[-1] != "(" and _OPERATORS[waiting[-1]] >= level:
            b = values.pop()
            values.append(_apply(waiting.pop(), values.pop(), b))

    at = 0
    while m := _TOKEN.match(text, at):
        token = m[1]
        word = token.lower()
        if expects_name:
            if word in _OPERATORS or token == ")":
                break
            if token == "(":
                waiting.append(token)
            else:
                label = license_label(token.rstrip(".:-"))
                if not (known_license(label) or re.search("[-0-9]", token)):
                    break  # prose
                values.append(Terms(frozenset([label]), restriction(label)))
                expects_name = False
        elif word in _OPERATORS:
            settle(_OPERATORS[word])
            waiting.append(word)
            expects_name = True
        elif token == ")" and "(" in waiting:
            settle(0)
            waiting.pop()
        else:
            break
        at = m.end()
    while expects_name and waiting:  # operators and brackets that nothing follows
        expects_name = waiting.pop() == "("
    for operator in reversed(waiting):
        if operator != "(":
            b = values.pop()
            values.append(_apply(operator, values.pop(), b))
    return values[0] if values else None


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**BASE_PHRASES, **NOTICE_PHRASES} | dict.fromkeys(TAGS):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str) -> dict:
    """What one text says about its license; see :func:`scan_licenses` for the fields."""
    words = text.encode().translate(_TO_WORDS).split()
    joined = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    places, base, labels, limits = [], set(), set(), []
    for end, phrase in _automaton().iter(joined):
        first = joined.count(" ", 0, end - len(phrase) - 1)
        if phrase in TAGS:
            last = next(itertools.islice(_WORD.finditer(text), first + phrase.count(" "), None))
            if terms := evaluate(text[last.end() :].lstrip(": \t\"'=")):
                labels |= terms.labels
                limits.append(terms.restriction)
            continue
        label = BASE_PHRASES.get(phrase) or NOTICE_PHRASES[phrase]
        if phrase in BASE_PHRASES:
            places.append(first)
            base.add(label)
        labels.add(label)
        limits.append(restriction(label))
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(labels)),
        "score": max(limits, default=0.0),
    }


_FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text and any others) with what their texts say about licenses.

    n_words; n_base, the places where a base phrase stands, and first_word and last_word,
    the first and last of them (null if none); base_labels, their licenses; labels, those
    of all notices and tags; score, how far the strictest one restricts reuse (0 if there
    is none).  Labels are distinct, sorted and joined by commas.  A null text counts as
    empty.  Repeated rows have equal results, and an empty table gives none.  Columns that
    have the added names are replaced.
    """
    ship_package(docs.sparkSession)
    names = [field.split()[0] for field in _FOUND.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    fields = pa.struct([(name, types[field.split()[1]]) for name, field in zip(names, _FOUND.split(", "), strict=True)])

    @F.arrow_udf(_FOUND)
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array([scan(text.as_py() or "") for text in texts], fields)

    docs = docs.drop(*names)
    return docs.withColumn("__found", judge("text")).select(*docs.columns, "__found.*")
