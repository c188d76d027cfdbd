"""Identifier parsing: record keys, other tokens, scheme and literal, scheme class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

OMID_PREFIX = "omid:"

# The four identifier classes a resource needs to be complete, in report order.
REQUIRED_CLASSES = ("doi", "issn", "wikidata", "openalex")


def omid_of(tokens: Column) -> Column:
    """The last token starting with ``omid:`` (case-sensitive), prefix removed once.

    Null when there is no such token.  An empty remainder comes back as ``''``.
    """
    keys = F.filter(tokens, lambda t: t.startswith(OMID_PREFIX))
    return F.try_element_at(keys, F.lit(-1)).substr(len(OMID_PREFIX) + 1, 1 << 30)


def omid_tokens(tokens: Column) -> Column:
    """All ``omid:`` tokens, in order."""
    return F.filter(tokens, lambda t: t.startswith(OMID_PREFIX))


def other_ids(tokens: Column) -> Column:
    """Every token that is not a record key, in order, duplicates kept."""
    return F.filter(tokens, lambda t: ~t.startswith(OMID_PREFIX))


def colon_at(token: Column) -> Column:
    return F.instr(token, ":")


def scheme_of(token: Column) -> Column:
    """Text before the first colon; null when there is none."""
    return F.when(colon_at(token) > 0, F.substring_index(token, ":", 1))


def literal_of(token: Column) -> Column:
    """Text after the first colon, further colons kept; null when there is none."""
    at = colon_at(token)
    return F.when(at > 0, token.substr(at + 1, F.length(token)))


def scheme_class(scheme: Column, classes: Sequence[str] = REQUIRED_CLASSES) -> Column:
    """First class name found as a substring of the lower-cased scheme, else null."""
    low = F.lower(scheme)
    out = None
    for c in classes:
        out = F.when(low.contains(c), F.lit(c)) if out is None else out.when(low.contains(c), F.lit(c))
    return out


def class_or_name(scheme: Column, classes: Sequence[str] = REQUIRED_CLASSES) -> Column:
    """The scheme's class, or the scheme itself when it has none."""
    return F.coalesce(scheme_class(scheme, classes), scheme)


def class_or_other(scheme: Column, classes: Sequence[str] = REQUIRED_CLASSES) -> Column:
    return F.coalesce(scheme_class(scheme, classes), F.lit("other"))


def missing_classes(flags: dict[str, Column], classes: Sequence[str] = REQUIRED_CLASSES) -> Column:
    """Array of the classes whose flag is false, in the fixed class order."""
    return F.filter(
        F.array(*[F.when(~flags[c], F.lit(c)) for c in classes]), lambda x: x.isNotNull()
    )


# Syntax rules per class, as published for each identifier system: a DOI is
# "10." + a 4 to 9 digit registrant code + "/" + a suffix; an ISSN is seven
# digits and a check character; Wikidata items are Q + digits; OpenAlex ids
# are one of W, A, S, I, C, P, F (works, authors, sources, institutions,
# concepts, publishers, funders) + digits.
DOI_PATTERN = r"^10\.[0-9]{4,9}/\S+$"
ISSN_PATTERN = r"^[0-9]{4}-?[0-9]{3}[0-9Xx]$"
WIKIDATA_PATTERN = r"^Q[0-9]+$"
OPENALEX_PATTERN = r"^[WASICPF][0-9]+$"


def issn_check_ok(literal: Column) -> Column:
    """True when the ISSN's last character is its mod-11 check digit (10 written as X)."""
    digits = F.regexp_replace(literal, "-", "")
    weighted = F.aggregate(
        F.sequence(F.lit(0), F.lit(6)),
        F.lit(0),
        lambda acc, i: acc + F.substring(digits, i + 1, 1).cast("int") * (F.lit(8) - i),
    )
    check = (F.lit(11) - weighted % 11) % 11
    want = F.when(check == 10, F.lit("X")).otherwise(check.cast("string"))
    return F.upper(F.substring(digits, 8, 1)) == want


def literal_well_formed(cls: Column, literal: Column) -> Column:
    """Whether a literal follows its class's syntax; null for classes without a rule."""
    return (
        F.when(cls == "doi", literal.rlike(DOI_PATTERN))
        .when(cls == "issn", literal.rlike(ISSN_PATTERN) & F.coalesce(issn_check_ok(literal), F.lit(False)))
        .when(cls == "wikidata", literal.rlike(WIKIDATA_PATTERN))
        .when(cls == "openalex", literal.rlike(OPENALEX_PATTERN))
    )
