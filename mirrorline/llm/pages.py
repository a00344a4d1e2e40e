"""Extracting the main text of web pages.

A page is flattened into text blocks. A decision tree, trained on a small table
of labelled blocks, keeps or drops each one by its word count and link density,
those of its neighbours, and what the page's markup says about the block.
"""

from __future__ import annotations

from collections import Counter
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose text is never shown as part of a page's body.
UNSEEN = {"head", "title", "script", "style", "noscript", "template", "svg", "select", "textarea", "iframe", "button"}
#: Elements that can stand in the head; any other ends it.
HEAD_CONTENT = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements that do not interrupt a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements and names (in class, id or role) that announce something other than the article.
ASIDE_ELEMENTS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "cookie", "cookies", "disclaimer", "footer", "header", "login", "masthead", "menu", "modal",
               "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies",
               "reply", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget"}
ARTICLE_ELEMENTS = {"article", "main"}
#: First words of names that tell what a page has, not what the element is, as in "has-sidebar".
STATES = {"has", "no", "with", "without"}
MARK_WEIGHT = 8  # text within an announced aside must be so many times longer to be taken for the article
#: Elements whose end tag may be left out, and the start tags that end them; any block ends a paragraph.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "tr": {"tr"}}

#: Labelled blocks: words, link density, words and link density before, the same
#: after, in an element announced as aside, in an article element (-1: outside the
#: one that holds the page's article); is it content?
LABELLED_BLOCKS = [
    # articles: long, short and linking paragraphs, titles
    (80, .00, 60, .00, 95, .00, 0, 1, 1), (45, .05, 9, .00, 70, .00, 0, 1, 1), (9, .00, 8, .00, 80, .00, 0, 1, 1),
    (2, .00, 60, .00, 40, .00, 0, 1, 1), (3, .00, 2, .00, 4, .00, 0, 1, 1), (12, .30, 50, .00, 33, .00, 0, 1, 1),
    (1, .00, 70, .00, 12, .00, 0, 1, 1), (150, .02, 0, .00, 0, .00, 0, 1, 1), (7, .00, 90, .00, 12, .00, 0, 1, 1),
    (6, 1.0, 40, .00, 30, .00, 0, 1, 1), (30, .10, 1, 1.0, 20, .00, 0, 1, 1), (4, .00, 1, 1.0, 25, .00, 0, 1, 1),
    # pages without an article element
    (70, .00, 50, .00, 65, .00, 0, 0, 1), (40, .04, 6, .00, 55, .00, 0, 0, 1), (25, .00, 30, .00, 3, 1.0, 0, 0, 1),
    (18, .10, 44, .00, 60, .00, 0, 0, 1), (6, .00, 45, .00, 52, .00, 0, 0, 1), (8, .00, 2, 1.0, 60, .00, 0, 0, 1),
    (120, .01, 0, .00, 0, .00, 0, 0, 1), (33, .00, 2, 1.0, 4, .50, 0, 0, 1), (4, .00, 38, .00, 41, .00, 0, 0, 1),
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0), (1, 1.0, 1, 1.0, 3, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 45, .00, 0, 0, 0),
    (5, .80, 60, .00, 3, 1.0, 0, 0, 0), (9, .70, 4, 1.0, 6, .90, 0, 0, 0), (4, .00, 2, 1.0, 3, 1.0, 0, 0, 0),
    (6, .00, 3, 1.0, 0, .00, 0, 0, 0), (14, .60, 12, .70, 11, .80, 0, 0, 0), (20, .90, 40, .00, 18, .95, 0, 0, 0),
    (3, .00, 1, 1.0, 2, .00, 0, 0, 0), (5, .00, 3, .00, 4, 1.0, 0, 0, 0),
    # menus, adverts, notices, comments and footers, within articles or not
    (2, 1.0, 1, 1.0, 2, 1.0, 1, 0, 0), (12, .00, 2, 1.0, 10, .00, 1, 0, 0), (35, .00, 80, .00, 20, .00, 1, 0, 0),
    (60, .00, 55, .00, 48, .00, 1, 0, 0), (10, .20, 70, .00, 0, .00, 1, 0, 0), (90, .02, 100, .00, 4, .00, 1, 0, 0),
    (25, .00, 60, .00, 75, .00, 1, 1, 0), (4, .00, 60, .00, 75, .00, 1, 1, 0), (110, .00, 30, .00, 90, .00, 1, 1, 0),
    (3, 1.0, 60, .00, 3, 1.0, 1, 1, 0), (8, .00, 6, .00, 9, .00, 1, 1, 0), (1, .00, 0, .00, 0, .00, 1, 0, 0),
]


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree by Gini impurity: (feature, threshold, tree below or at it, tree above), or a label."""
    share = labels.mean()
    if share in (0, 1) or not depth:
        return bool(share >= 0.5)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            left = rows[:, feature] <= threshold
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (left, ~left))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, threshold, left
    if best is None:
        return bool(share >= 0.5)
    _, feature, threshold, left = best
    return (feature, float(threshold), grow_tree(rows[left], labels[left], depth - 1),
            grow_tree(rows[~left], labels[~left], depth - 1))


@cache
def block_tree() -> tuple | bool:
    # What would be content on a page without an article element is a notice or comment outside of one.
    outside = [(*block[:-2], -1, 0) for block in LABELLED_BLOCKS if block[-2:] == (0, 1)]
    table = np.array(LABELLED_BLOCKS + outside, float)
    return grow_tree(table[:, :-1], table[:, -1])


def is_content(tree: tuple | bool, features: tuple) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return tree


class Mark(NamedTuple):
    """What announces an element as aside; elements announced alike are equal."""

    tag: str
    names: frozenset[str]
    may_wrap: bool  # a form, or an element with other names too, can also be a wrapper of the article


def mark_of(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> Mark | None:
    """The element's mark, if it has one. The page, its main part and its articles have none,
    but an article within an article is a comment or a teaser if its names say so."""
    if tag in ("html", "body", "main") or (tag == "article" and not in_article) or not (attrs or tag in ASIDE_ELEMENTS):
        return None
    names = {n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()}
    parts = {n: n.replace("_", "-").split("-") for n in names}
    aside = frozenset(n for n, p in parts.items() if p[0] not in STATES and not ASIDE_NAMES.isdisjoint(p))
    if tag not in ASIDE_ELEMENTS and not aside:
        return None
    return Mark(tag, aside, (tag == "form" or tag not in ASIDE_ELEMENTS) and (not aside or len(aside) < len(names)))


class Element(NamedTuple):
    tag: str = ""
    unseen: bool = False
    marks: tuple[Mark, ...] = ()  # its own and those of the elements around it
    in_article: bool = False
    article: int = 0  # number of the article element around it, if no mark lies between


class Flattener(HTMLParser):
    """Collects a page's text blocks as (text, words, words in links, marks, in article)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.parts: list[str] = []
        self.linked = 0
        self.link: int | None = None  # how many elements were open when the open link began
        self.blocks: list[tuple[str, int, int, tuple[Mark, ...], bool]] = []
        self.articles = 0
        self.prose: Counter[tuple[tuple[Mark, ...], int]] = Counter()  # words outside links by marks and article

    def flush(self) -> None:
        words = "".join(self.parts).split()
        if words:
            around = self.open[-1] if self.open else Element()
            linked = min(self.linked, len(words))
            self.blocks.append((" ".join(words), len(words), linked, around.marks, around.in_article))
            self.prose[around.marks, around.article] += len(words) - linked
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_CONTENT:
            self.end_head()
        if tag == "a":  # a link ends the one before it, and an anchor is none
            self.link = len(self.open) if any(name == "href" for name, _ in attrs) else None
        if tag not in INLINE:
            self.flush()
            if tag not in VOID:
                while self.open and (self.open[-1][0] == "p" or tag in ENDED_BY.get(self.open[-1][0], ())):
                    self.end(len(self.open) - 1)
                around = self.open[-1] if self.open else Element()
                mark = mark_of(tag, attrs, any(e.tag == "article" for e in self.open))
                is_article = tag in ARTICLE_ELEMENTS
                self.articles += is_article
                self.open.append(Element(tag, around.unseen or tag in UNSEEN, (*around.marks, mark) if mark else around.marks,
                                         around.in_article or is_article,
                                         0 if mark else self.articles if is_article else around.article))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        if tag not in INLINE:
            self.flush()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    self.end(i)
                    break

    def end(self, i: int) -> None:
        """End the ``i``-th open element, and with it all that began within."""
        del self.open[i:]
        if self.link is not None and self.link > i:
            self.link = None

    def end_head(self) -> None:
        if self.open and self.open[-1].tag == "head":
            self.end(len(self.open) - 1)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)
            if self.link is not None:
                self.linked += len(data.split())

    def place(self) -> tuple[set[Mark], bool]:
        """Where the page's article is: the marks around it, which therefore announce nothing,
        and whether it has an article element.

        The article is the longest text, where each mark around it and the lack of
        an article element count against it. Text that directly belongs to an
        element that can only be an aside is no article.
        """
        found = {(marks, article): words / MARK_WEIGHT ** (len(marks) + (not article))
                 for (marks, article), words in self.prose.items() if article or not marks or marks[-1].may_wrap}
        marks, article = max(found, key=found.__getitem__) if found else ((), 0)
        return set(marks), article > 0


def main_text(html: str | None) -> str:
    """The content blocks in page order, one per line."""
    html = html or ""
    cut = html.rfind("<")
    if cut >= 0 and ">" not in html[cut:] and (html[cut + 1:cut + 2].isalpha() or html[cut + 1:cut + 2] in ("/", "!")):
        html = html[:cut]  # the page breaks off within a tag
    page = Flattener()
    page.feed(html)
    page.close()
    page.flush()
    sizes = [(0, 0.0), *((n, linked / n) for _, n, linked, _, _ in page.blocks), (0, 0.0)]
    tree, (wrappers, has_element) = block_tree(), page.place()
    return "\n".join(text for i, (text, _, _, marks, article) in enumerate(page.blocks)
                     if is_content(tree, (*sizes[i + 1], *sizes[i], *sizes[i + 2], not wrappers.issuperset(marks),
                                          1 if article else -has_element)))


def main_text_of(html: Column | str) -> Column:
    """The main text of each whole page.

    Character references are decoded, white space within a block is one blank,
    and blocks are joined by line feeds. A null, empty or textless page gives
    the empty text; broken markup is read as browsers do, as far as it goes.
    """
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x) for x in pages.to_pylist()], pa.string())

    return extract(html)
