"""Extract the main text of web pages with boosted trees over their elements.

A page is read into a tree of elements.  Each element is described by its tag, the
words in its attributes and its ancestors', its depth and siblings, and how its
subtree is filled with text, links and tags.  Trees score how likely it belongs to
the article.  The decoding then chooses for the whole page at once: outside, then
inside, then cut out again on the way down, so an element is never kept under one
that was cut.

The model is trained here on pages that ``training_page`` composes from common
layouts, with or without telling tags and class names.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from bibweave.llm.trees import BoostedTrees, fit_trees

TRAINING_PAGES = 800

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(?P<raw>script|style|template|svg|iframe|textarea|title|select|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*)>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
                    "math semantics mrow mi mn mo mtext mfrac msqrt mroot msub msup msubsup munder mover munderover mtable mtr mtd".split())
# An opening tag also closes an open element of these kinds, up to the next limiting one.
_CLOSES = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
_LIMIT = {"li": "ul ol", "dt": "dl", "dd": "dl", "tr": "table", "td": "table", "th": "table", "option": "select"}

# Words in attributes, by the part of a page that they speak of.
_PARTS = {
    "menu": "nav menu breadcrumb breadcrumbs navigation navbar topbar toc pagination pager",
    "header": "header masthead banner logo branding",
    "footer": "footer copyright colophon legal bottom",
    "side": "sidebar aside widget related recommended complementary trending popular more archive",
    "advert": "ad ads advert advertisement promo promotion sponsor sponsored adsense partner",
    "comment": "comment comments reply replies discussion disqus respond responses feedback",
    "form": "form subscribe newsletter login search signup register contact",
    "notice": "cookie cookies notice consent alert popup modal gdpr overlay warning toast",
    "share": "share social sharing tags meta byline author rating tools print",
    "article": "article articlebody content main post entry story body text hentry maincontent",
}
_PART_OF = {word: i for i, words in enumerate(_PARTS.values()) for word in words.split()}
_TAGS = {t: i for i, names in enumerate(("article main", "nav menu", "header", "footer", "aside", "form button fieldset", "p", "h1 h2 h3 h4 h5 h6", "ul ol dl li", "table tr td th tbody thead tfoot caption", "blockquote pre figure figcaption dl dt dd", "div section", "html body")) for t in names.split()}
_N_TAGS = max(_TAGS.values()) + 2


class Page:
    """The elements of a page in order, each after its parent, and its pieces of text.

    Elements that only mark up words in a line belong to the text around them.  The markup
    is read in one forward pass.  A tag that never ends takes the rest of the page with it.
    """

    def __init__(self, source: str):
        self.parent, self.tag, self.parts = [-1], ["html"], [0]
        self.pieces: list[tuple[int, int, bool, str]] = []  # element, block, whether in a link, text
        self.block, self.link, stack, at = 0, False, [0], 0
        self.open: Counter[str] = Counter()
        for m in _MARKUP.finditer(source, 0, source.rfind(">") + 1):
            self._text(stack, source[at : m.start()])
            at, tag = m.end(), (m["tag"] or "").lower()
            if m["raw"]:
                self.block += m["raw"].lower() not in ("script", "style", "template")
            elif tag == "br" or (tag in _VOID and tag != "hr"):
                self._text(stack, " ")
            elif tag:
                if tag not in _INLINE:
                    self.block, self.link = self.block + 1, False
                elif tag == "a":
                    self.link = not m["end"]
                if m["end"]:
                    self._close(stack, {tag}, frozenset())
                elif tag in ("html", "body"):
                    self.parts[0] |= self._words(m["attrs"])
                elif tag != "hr":
                    if tag not in _INLINE:
                        self._close(stack, {"p"}, frozenset(("div", "td", "th", "li", "section", "article", "blockquote", "button")))
                    if tag in _CLOSES:
                        self._close(stack, set(_CLOSES[tag].split()), frozenset(_LIMIT[tag].split()), every=True)
                    if tag not in _INLINE:
                        self.parent.append(stack[-1])
                        self.tag.append(tag)
                        self.parts.append(self._words(m["attrs"]))
                        self.open[tag] += 1
                        stack.append(len(self.tag) - 1)
        self._text(stack, re.split("<[a-zA-Z/!]", source[at:], maxsplit=1)[0])

    @staticmethod
    def _words(attrs: str) -> int:
        found = 0
        for value in _ATTRIBUTE.findall(attrs) if "=" in attrs else ():
            for word in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower()):
                if word in _PART_OF:
                    found |= 1 << _PART_OF[word]
        return found

    def _close(self, stack: list[int], tags: set[str], limit: frozenset[str], every: bool = False) -> None:
        if not any(self.open[t] for t in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            name = self.tag[stack[depth]]
            if name in tags:
                self.open.subtract(self.tag[i] for i in stack[depth:])
                del stack[depth:]
                if not every:
                    return
            elif name in limit:
                return

    def _text(self, stack: list[int], text: str) -> None:
        if text:
            self.pieces.append((stack[-1], self.block, self.link, html.unescape(text) if "&" in text else text))


FEATURES = 12 + _N_TAGS + 3 * len(_PARTS)


def element_features(page: Page) -> np.ndarray:
    """One row per element: density of its subtree, attributes, depth, and place among its siblings."""
    n = len(page.tag)
    parent = np.array(page.parent)
    tag = np.array([_TAGS.get(t, _N_TAGS - 1) for t in page.tag])
    chars, stops, linked, size, paragraphs, first = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n), np.zeros(n), np.full(n, np.inf)
    above, depth, index, siblings = [0] * n, [0] * n, [0] * n, [0] * n
    for i in range(1, n):
        p = page.parent[i]
        above[i] = above[p] | page.parts[p] | _tag_part(page.tag[p])
        depth[i] = depth[p] + 1
        index[i] = siblings[p]
        siblings[p] += 1
        paragraphs[i] = page.tag[i] == "p"
    total = 0
    for element, _, link, text in page.pieces:
        length = len(text.strip())
        chars[element] += length
        stops[element] += text.count(".") + text.count(",")
        linked[element] += length * link
        first[element] = min(first[element], total)
        total += length
    below = np.zeros(n, np.int64)
    for i in range(n - 1, 0, -1):
        p = page.parent[i]
        for x in (chars, stops, linked, size, paragraphs):
            x[p] += x[i]
        first[p] = min(first[p], first[i])
        below[p] |= below[i] | page.parts[i]
    total = max(total, 1)
    among = np.array(siblings)[parent]
    among[0] = 1
    own = np.array(page.parts)
    numbers = np.stack(
        [
            np.log1p(chars), chars / total, chars / size, stops / np.maximum(chars, 1), linked / np.maximum(chars, 1), np.log1p(size),
            np.log1p(paragraphs), np.array(depth), np.array(index) / np.maximum(among, 1), np.log1p(among),
            np.where(np.isinf(first), 1, first / total), chars / np.maximum(chars[parent], 1),
        ],
        1,
    )
    bits = np.arange(len(_PARTS))
    words = [(np.asarray(x)[:, None] >> bits) & 1 for x in (own, above, below)]
    return np.hstack([numbers, tag[:, None] == np.arange(_N_TAGS), *words]).astype(float)


def _tag_part(tag: str) -> int:
    part = {"nav": "menu", "header": "header", "footer": "footer", "aside": "side", "form": "form", "article": "article", "main": "article"}.get(tag)
    return 1 << list(_PARTS).index(part) if part else 0


def decode(page: Page, probability: np.ndarray) -> list[bool]:
    """Which elements belong to the article, by the most likely consistent choice for the whole page.

    States on the way down are outside (0), inside (1) and cut (2); only outside may
    turn to inside, and only inside to cut.
    """
    inside = np.log(np.clip(probability, 1e-6, 1))
    other = np.log(np.clip(1 - probability, 1e-6, 1))
    gain = np.stack([other, inside, other], 1)
    n = len(gain)
    for i in range(n - 1, 0, -1):
        o, k, c = gain[i]
        p = page.parent[i]
        gain[p] += (max(o, k), max(k, c), c)
    state = [int(gain[0, 1] > gain[0, 0])] + [0] * (n - 1)
    for i in range(1, n):
        above = state[page.parent[i]]
        state[i] = above if above == 2 or gain[i, above] >= gain[i, above + 1] else above + 1
    return [s == 1 for s in state]


def article_text(page: Page, kept: list[bool]) -> str:
    """The blocks of the kept elements, with single spaces inside and two line feeds between."""
    blocks: dict[int, list[str]] = {}
    for element, block, _, text in page.pieces:
        if kept[element]:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(x for x in (" ".join("".join(b).split()) for b in blocks.values()) if x)


def training_page(seed: int) -> tuple[str, list[int]]:
    """A made-up page, and for each element (in page order) whether it belongs to the article."""
    r = random.Random(seed)
    out: list[str] = []
    labels: list[int] = []
    telling = r.random() < 0.75  # whether tags and class names say what a part is

    def words(n: int) -> str:
        text = [("".join(r.choice(("an", "ter", "o", "re", "li", "st", "e", "mu")) for _ in range(r.randint(1, 4)))) + r.choice(("", "", "", "", "", ",", ".")) for _ in range(n)]
        return " ".join(text).capitalize()

    def element(tag: str, label: int, body: Callable[[], object] | str, part: str = "") -> None:
        name = f' {r.choice(("class", "id"))}="{r.choice(_PARTS[part].split())}{r.choice(("", "-1", " x"))}"' if part and telling else r.choice(("", "", ' class="c1"'))
        if tag not in _INLINE:
            labels.append(label)
        out.append(f"<{tag}{name}>")
        out.append(body) if isinstance(body, str) else body()
        if tag != "p" or r.random() < 0.8:  # authors forget some of these
            out.append(f"</{tag}>")

    def several(low: int, high: int, make: Callable[[], object]) -> None:
        for _ in range(r.randint(low, high)):
            make()

    def links(n: int = 8) -> None:
        element("ul", 0, lambda: several(2, n, lambda: element("li", 0, lambda: element("a", 0, words(r.randint(1, 4))))))

    def boilerplate(*parts: str) -> None:
        part = r.choice(parts)
        tag = {"menu": "nav", "header": "header", "footer": "footer", "side": "aside", "form": "form"}.get(part, "div")
        tag = tag if telling and r.random() < 0.6 else "div"
        fill = {
            "menu": links,
            "side": lambda: (element("h3", 0, words(2)), links(6)),
            "comment": lambda: several(1, 6, lambda: element("div", 0, lambda: (element("span", 0, words(1)), element("p", 0, words(r.randint(3, 50)))), "comment")),
            "form": lambda: (element("label", 0, words(2)), element("button", 0, words(1))),
            "header": lambda: (element("a", 0, words(2)), r.random() < 0.5 and links()),
        }
        if part == "comment" and not telling:
            part = "menu"
        element(tag, 0, fill.get(part, lambda: out.append(words(r.randint(3, 25))) if r.random() < 0.5 else element("p", 0, words(r.randint(3, 25)))), part)

    def article() -> None:
        if r.random() < 0.8:
            element(r.choice(("h1", "h1", "h2")), 1, words(r.randint(2, 12)))

        def item(tag: str) -> None:
            link = r.random()
            n = words(r.randint(1, 20))
            element(tag, 1, (lambda: element("a", 1, n)) if link < 0.35 else (lambda: (element("a", 1, n), out.append(words(6)))) if link < 0.5 else n)

        def table() -> None:
            columns = r.randint(2, 4)
            rows = lambda: several(2, 6, lambda: element("tr", 1, lambda: several(columns, columns, lambda: element(r.choice(("td", "td", "th")), 1, words(r.randint(1, 4))))))
            r.random() < 0.3 and element("caption", 1, words(5))
            element("tbody", 1, rows) if r.random() < 0.4 else rows()

        def block() -> None:
            kind = r.random()
            if kind < 0.66:
                inline = r.choice(("b", "a", "em", "span", "code"))
                element("p", 1, lambda: (out.append(words(r.choice((2, 8, 30, 60, 120)))), r.random() < 0.3 and element(inline, 1, words(3)), out.append(words(5))))
            elif kind < 0.74:
                element(r.choice(("ul", "ol")), 1, lambda: several(1, 6, lambda: item("li")))
            elif kind < 0.78:
                element("table", 1, table)
            elif kind < 0.82:
                element("figure", 1, lambda: (out.append("<img src=x>"), element("figcaption", 1, words(r.randint(2, 15)))))
            elif kind < 0.84:
                element("dl", 1, lambda: several(1, 4, lambda: (element("dt", 1, words(2)), item("dd"))))
            elif kind < 0.86:
                element("pre", 1, lambda: element("code", 1, words(r.randint(2, 40))))
            elif kind < 0.9:
                element(r.choice(("h2", "h3")), 1, words(4))
            elif kind < 0.93:
                element("blockquote", 1, words(20))
            elif telling:
                boilerplate("advert", "share", "form", "notice", "side")

        several(1, r.choice((2, 6, 14)), block)
        if telling and r.random() < 0.2:
            boilerplate("comment")

    def middle() -> None:
        tag = r.choice(("article", "main", "div", "section")) if telling else "div"
        element(tag, 1, article, "article" if tag in ("div", "section") or r.random() < 0.3 else "")
        several(0, 2, lambda: boilerplate("side", "comment", "advert", "form"))

    if r.random() < 0.12:  # nothing but the article
        several(1, r.choice((1, 1, 3)), lambda: element("p", 1, words(r.choice((2, 10, 60)))))
        return "".join(out), [0, *labels]
    several(0, 3, lambda: boilerplate("header", "menu", "notice", "advert", "form"))
    if r.random() < 0.5:
        element("div", 0, middle)
    else:
        middle()
    several(0, 2, lambda: boilerplate("footer", "menu", "notice"))
    return "<body>" + "".join(out) + "</body>", [0, *labels]


@cache
def default_model(pages: int = TRAINING_PAGES) -> BoostedTrees:
    """The extractor, fitted on composed pages; the same in every process."""
    made = [training_page(seed) for seed in range(pages)]
    x = np.vstack([element_features(Page(source)) for source, _ in made])
    return fit_trees(x, np.array([v for _, labels in made for v in labels], float), trees=60, depth=5)


def extract(source: str | None, model: BoostedTrees) -> str:
    """The main text of one page; empty if it has none."""
    page = Page(source or "")
    return article_text(page, decode(page, model.probability(element_features(page))))


def main_text(model: BoostedTrees) -> Callable[[Column | str], Column]:
    """A column function from a page's HTML to its main text; a null page has an empty one."""

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        read = [Page(p or "") for p in pages.to_pylist()]
        rows = [element_features(p) for p in read]
        if not rows:
            return pa.array([], pa.string())
        scores = np.split(model.probability(np.vstack(rows)), np.cumsum([len(r) for r in rows])[:-1])
        return pa.array([article_text(p, decode(p, s)) for p, s in zip(read, scores, strict=True)], pa.string())

    return text
