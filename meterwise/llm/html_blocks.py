"""Main text of web pages from flat text blocks and a small decision tree.

A page is read as a flat sequence of text blocks: runs of text without a block
tag in between. Each block is described by its own word count and link density,
those of the blocks before and after it, and two flags for the elements around
it: whether they name something that is not the article (navigation, a footer, an
advert, comments, ...), and whether they name the article. Elements around the
page's main element or first article are never beside it, whatever they are called.
A decision tree trained on the labelled blocks below tells text from the rest.

Character references are decoded, white space inside a block becomes one space,
and the kept blocks are joined by line feeds.

Defined cases: null or text-free pages give an empty text; unclosed and
misnested tags end with the element around them; an unclosed script, style or
comment runs to the end of the page; repeated rows are each returned.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Content of these elements is never text.
HIDDEN = "script style noscript template svg iframe object select button textarea title head".split()
RAW = "script style textarea title".split()
BLOCK = (
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul"
).split()
VOID = "area base br col embed hr img input link meta param source track wbr".split()
OUTSIDE = "nav footer aside form menu dialog".split()
OUTSIDE_ROLES = "navigation banner contentinfo complementary search dialog alert form".split()
# Words in a class or id that mark something beside the article.
OUTSIDE_NAMES = (
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header login menu modal nav navbar navigation newsletter notice popup promo related share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget"
).split()

# These mark something beside the article only alone or with a word for a part of a page: not "share-price".
COMMON_WORDS = "login notice related share sharing social".split()
PART_WORDS = (
    "area articles bar block box button buttons container content form icons items links list media message panel posts "
    "section stories tools wrap wrapper"
).split()

# A class such as "has-sidebar" tells what an element holds, not what it is.
_HOLDS = re.compile(r"(?<!\S)(?:has|with)[-_]\S+", re.IGNORECASE)
# An article in one of these is a teaser.
TEASER_PLACES = "nav footer aside menu dialog".split()

ARTICLE_NAMES = "article entry post story".split()

# A quote only opens a value after an equals sign. Possessive repeats never read a character twice.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>", re.DOTALL
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in RAW}

FEATURES = [
    "words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
    "outside", "article",
]

# Labelled pages: one page a line, one block a word, in page order. A block is
# <words>/<words in links><place><label>; the place is "o" inside an element
# beside the article, "a" inside the article, "-" where neither is named; the
# label is "+" for main text.
LABELLED_PAGES = """
1/1o 1/1o 1/1o 8/0o 9/0a+ 45/0a+ 80/2a+ 3/0a+ 60/0a+ 12/0o
1/1o 2/2o 30/0o 5/0a+ 1/0a+ 25/0a+ 2/0a+ 140/0a+ 1/0a+ 9/1o 40/0o
2/2o 4/0a+ 12/12a+ 70/5a+ 15/0a+ 20/0o 35/0o 6/0o
3/0o 6/0a+ 50/0a+ 1/0a+ 1/0o
1/1o 1/1o 8/0o 14/0a+ 4/0a+ 2/0a+ 3/0a+ 10/0o
9/0o 12/0a+ 60/0a+ 30/0a+ 28/0a+ 20/0a+ 16/0o
2/2o 7/0o 3/3a+ 25/0a+ 22/20a+ 18/0a+ 6/6a+ 11/0o
5/0o 60/0a+ 90/0a+ 75/0a+ 40/0a+ 130/0a+ 70/0a+ 5/0o
70/0o 60/0o 80/0o 45/0o 90/0o 66/3o
2/2- 2/2- 1/1- 7/0-+ 60/1-+ 90/0-+ 14/0-+ 75/3-+ 4/4- 5/5- 6/0-
1/1- 3/3- 9/0-+ 40/0-+ 35/2-+ 3/3- 2/2- 7/1-
5/5- 4/4- 3/3- 55/0-+ 18/0-+ 62/4-+ 2/2- 8/2-
2/2- 3/0- 2/2- 3/0- 2/2- 48/0-+ 52/1-+ 33/0-+ 3/2- 4/4-
25/0o 60/0o 30/2o 11/0o 85/0a+ 24/1a+ 16/0o 70/0o
1/1- 6/6- 30/28- 44/0-+ 10/0-+ 58/0-+ 22/20- 3/3-
2/2- 2/2- 12/0-+ 24/0-+ 18/0-+ 30/2-+ 15/0-+ 26/0-+ 3/3- 2/2-
3/3- 2/2- 16/0-+ 21/0-+ 19/1-+ 28/0-+ 4/4- 4/4- 5/0-
"""


def _place(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element names something beside the article, and whether it names the article."""
    if tag in ("html", "body"):
        return False, False
    outside, article = tag in OUTSIDE or tag == "header" and not in_article, tag in ("article", "main")
    for name, *values in _NAMES.findall(attributes):
        for value in _HOLDS.sub("", "".join(values)).split():
            # The header of an article has its title.
            words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value)} - ({"header"} if in_article else set())
            marks = words.intersection(OUTSIDE_ROLES if name.lower() == "role" else OUTSIDE_NAMES)
            outside |= bool(marks) and (not marks.issubset(COMMON_WORDS) or words.issubset([*COMMON_WORDS, *PART_WORDS]))
            article |= not words.isdisjoint(ARTICLE_NAMES)
    return outside, article


def blocks(html: str) -> list[tuple[str, int, bool, bool]]:
    """``(text, words in links, outside, article)`` for every text block of a page."""
    found: list[tuple[str, int, int, bool]] = []  # text, words in links, element, article
    stack: list[tuple[str, bool, int, bool, bool]] = []  # tag, hidden, element, article, in a teaser's place
    opened: Counter[str] = Counter()
    # The elements around the article, counted from the page, that are known not to stand beside it.
    cleared = 0
    # Each element's parent and whether it stands beside the article; element 0 is the page.
    parents, beside = [0], [False]
    hidden = article = linked = reached = False
    element = 0
    pieces: list[str] = []
    link_words = at = 0

    def close() -> None:
        nonlocal link_words
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append((text, link_words, element, article))
        pieces.clear()
        link_words = 0

    last = html.rfind(">") + 1
    while at < len(html):
        tag = _TAG.search(html, at, last) if at < last else None
        text = html[at : tag.start() if tag else len(html)]
        if text and not hidden:
            pieces.append(text)
            if linked:
                link_words += len(unescape(text).split())
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                at = len(html)
            continue
        name = tag[2].lower()
        if name == "body":
            stack.clear()
            opened.clear()
            cleared = 0
        if name in BLOCK:
            close()
        elif name == "br":
            pieces.append(" ")
        if name == "a":
            linked = not tag[1]
        if tag[1]:
            while opened[name]:
                closed = stack.pop()[0]
                opened[closed] -= 1
                if closed == name:
                    break
            cleared = min(cleared, len(stack))
        elif name in RAW:
            end = _RAW_END[name].search(html, at)
            at = end.end() if end else len(html)
            continue
        elif name not in VOID and (name in BLOCK or name in HIDDEN) and name != "p":
            named, inside = _place(name, tag[3], article)
            parents.append(element)
            beside.append(named)
            teaser = name in TEASER_PLACES or bool(stack) and stack[-1][4]
            stack.append((name, hidden or name in HIDDEN, len(parents) - 1, article or inside, teaser))
            opened[name] += 1
            if name == "main" or name == "article" and not (reached or teaser):
                reached = True
                for _, _, around, *_ in stack[cleared:]:
                    beside[around] = False
                cleared = len(stack)
        _, hidden, element, article, _ = stack[-1] if stack else ("", False, 0, False, False)
    close()
    for i, parent in enumerate(parents):
        beside[i] |= beside[parent]
    return [(text, linked, beside[i], article and not beside[i]) for text, linked, i, article in found]


def features(described: list[tuple[int, int, bool, bool]]) -> np.ndarray:
    """The features of blocks given as ``(words, words in links, outside, article)``."""
    table = np.array(described, dtype=float).reshape(-1, 4)
    own = np.stack([table[:, 0], table[:, 1] / np.maximum(table[:, 0], 1)], axis=1)
    edge = np.zeros((1, 2))
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), table[:, 2:]])


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the labelled pages."""
    rows, labels = [], []
    for page in LABELLED_PAGES.split("\n"):
        read = re.findall(r"(\d+)/(\d+)([oa-])(\+?)", page)
        if read:
            rows.append(features([(int(w), int(n), place == "o", place == "a") for w, n, place, _ in read]))
            labels += [label == "+" for *_, label in read]
    return np.vstack(rows), np.array(labels)


def train(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree: ``(feature, limit, at most, above)``, or a label at a leaf.

    Each split takes the limit that leaves the least Gini impurity; ties go to
    the first feature and the lowest limit.
    """
    if depth == 0 or y.all() or not y.any():
        return bool(2 * y.sum() > len(y))
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(limit), low)
    if best is None:
        return bool(2 * y.sum() > len(y))
    _, feature, limit, low = best
    return feature, limit, train(x[low], y[low], depth - 1), train(x[~low], y[~low], depth - 1)


@cache
def default_tree() -> tuple | bool:
    return train(*labelled_blocks())


def classify(tree: tuple | bool, x: np.ndarray) -> np.ndarray:
    """The label of each row of features."""
    if isinstance(tree, bool):
        return np.full(len(x), tree)
    feature, limit, at_most, above = tree
    low = x[:, feature] <= limit
    out = np.empty(len(x), dtype=bool)
    out[low], out[~low] = classify(at_most, x[low]), classify(above, x[~low])
    return out


def main_text_of(html: str | None, tree: tuple | bool) -> str:
    found = blocks(html or "")
    if not found:
        return ""
    described = [(len(text.split()), linked, outside, article) for text, linked, outside, article in found]
    return "\n".join(block[0] for block, kept in zip(found, classify(tree, features(described))) if kept)


def main_text(html: Column, tree: tuple | bool | None = None) -> Column:
    """The main text of each page, by the default tree or one made by :func:`train`."""
    chosen = default_tree() if tree is None else tree

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in pages:
            yield pd.Series([main_text_of(page, chosen) for page in part], dtype="object")

    return extract(html)
