"""String helpers shared by every stage, all as JVM-side Column expressions.

Whitespace follows Python's ``str.isspace``: tab to carriage return,
U+001C to U+001F, U+0085 and every Unicode separator (``\\p{Z}``).  Neither
``\\s`` nor ``trim`` covers that set in Spark, so it is spelt out here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One whitespace character, as a Java regular-expression class.
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

# Characters an IRI may not carry in Turtle: U+0000 to U+0020 and < > " { } | ^ ` \
IRI_UNSAFE_CHARS = [chr(c) for c in range(0x21)] + list('<>"{}|^`\\')
IRI_UNSAFE = r'[\x00-\x20<>"{}|^`\\]'


def tokens(col: Column) -> Column:
    """Split on runs of whitespace and drop empty pieces; null stays null."""
    return F.filter(F.split(col, WS + "+"), lambda t: t != "")


def is_blank(col: Column) -> Column:
    """True for null, empty or whitespace-only text."""
    return col.isNull() | col.rlike(r"\A" + WS + r"*\z")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace of the ``str.strip`` kind."""
    return F.regexp_replace(col, r"\A" + WS + r"+|" + WS + r"+\z", "")


def title_key(col: Column) -> Column:
    """Lookup key of a title: lower case, whitespace runs collapsed, trimmed."""
    return F.trim(F.regexp_replace(F.lower(col), WS + "+", " "))


def iri_escape(col: Column) -> Column:
    """Percent-encode what Turtle forbids inside an IRI; leave the rest alone.

    The replace chain only runs on the rare values that hold such a character.
    """
    escaped = col
    for ch in IRI_UNSAFE_CHARS:
        escaped = F.replace(escaped, F.lit(ch), F.lit("%%%02X" % ord(ch)))
    return F.when(col.rlike(IRI_UNSAFE), escaped).otherwise(col)


def turtle_string(col: Column) -> Column:
    """Quote a literal with Turtle escapes for backslash, quote, LF, CR and tab."""
    s = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    s = F.replace(s, F.lit('"'), F.lit('\\"'))
    s = F.replace(s, F.lit("\n"), F.lit("\\n"))
    s = F.replace(s, F.lit("\r"), F.lit("\\r"))
    s = F.replace(s, F.lit("\t"), F.lit("\\t"))
    return F.concat(F.lit('"'), s, F.lit('"'))


def turtle_unescape(col: Column) -> Column:
    """Inverse of :func:`turtle_string` for the text between the quotes.

    Splitting on the escaped backslash first keeps ``\\\\n`` apart from ``\\n``.
    """

    def one(part: Column) -> Column:
        p = F.replace(part, F.lit('\\"'), F.lit('"'))
        p = F.replace(p, F.lit("\\n"), F.lit("\n"))
        p = F.replace(p, F.lit("\\r"), F.lit("\r"))
        return F.replace(p, F.lit("\\t"), F.lit("\t"))

    return F.array_join(F.transform(F.split(col, r"\\\\"), one), "\\")
