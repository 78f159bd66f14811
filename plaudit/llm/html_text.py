"""Main text of web pages by two passes over their text blocks.

A page is cut into blocks at its block-level tags.  The first pass decides the
clear blocks: text in menus, footers and similar elements, or mostly made of
links, is boilerplate; long text, and text rich in stop words, is content.
Forms, and elements whose class, id or role hints at boilerplate, hold no
content beside an article; on a page without one, their long running text is
content.  Such a hint says nothing if the element holds the page's article or
nearly all of its text.  Short blocks between are open, and so is a lone link in
an article.  The second pass gives each open block the label of its nearest
decided neighbour, blocks of the same page region first.

Defined results: a null or empty page has no text.  Unclosed or stray tags are
tolerated.  Repeated rows are extracted one by one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from plaudit.llm.quality_rules import STOP_WORDS

LONG_WORDS = 12  # a block of so many words is decided by its own text
HINTED_WORDS = 40  # the same for a block inside an element that hints at boilerplate
STOP_SHARE = 0.15  # of a shorter block that counts as running text
ARTICLE_SHARE = 0.2  # of a page's text, from which its longest article is what the page is about
TEASER_CHARS = 500  # an article of so many characters counts whatever its share
LINK_SHARE = 0.5  # of characters inside links, from which a block is boilerplate

# Elements whose content is never shown as text.  A head holds only these and empty elements, and may stay open.
_HIDDEN = ("script", "style", "noscript", "template", "svg", "title", "iframe", "object", "canvas")
# Elements that hold no part of an article.
_BOILERPLATE = frozenset("nav footer aside button select menu dialog textarea fieldset".split())
# Elements that make a region of their own.
_REGIONS = _BOILERPLATE | {"form", "article", "main", "header", "section"}
# Words in class, id or role that hint at boilerplate.
_MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer "
    "footer masthead menu nav navbar navigation newsletter notice notices popup promo related respond share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget complementary contentinfo search".split()
)
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section select "
    "summary table tbody td textarea tfoot th thead title tr ul".split()
)
# Block elements that often stay open: they end with the next one.
_LOOSE = frozenset("p li dd dt hr td th tr tbody thead tfoot option h1 h2 h3 h4 h5 h6 body html".split())

_ATTRS = r"(?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+"
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<hidden>{'|'.join(_HIDDEN)})(?![\w-])(?:{_ATTRS}(?<=/)>|[^>]*>.*?(?:</(?P=hidden)\s*>|\Z))"
    rf"|<(?P<close>/?)(?P<name>[a-z][a-z0-9-]*)(?P<attrs>{_ATTRS})>"
    r"|<[!?/a-z][^>]*>",
    re.I | re.S,
)
_ATTR = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_STOP = frozenset(STOP_WORDS)


@dataclass
class Block:
    text: str
    link_chars: int
    boilerplate: bool  # by the elements around it
    article: bool
    region: int
    hints: tuple[int, ...]  # elements around it that hint at boilerplate


def _marked(attrs: str) -> bool:
    return any(w in _MARKS for v in _ATTR.findall(attrs) for w in re.split(r"[^a-z]+", v.lower()))


def blocks(html: str) -> list[Block]:
    """Text blocks in page order, white space folded and character references decoded."""
    out: list[Block] = []
    parts: list[str] = []
    # Open elements: name, boilerplate, article, region, hints, number of the outermost article.
    stack: list[tuple[str, bool, bool, int, tuple[int, ...], int]] = [("", False, False, 0, (), -1)]
    articles: list[tuple[tuple[int, ...], bool]] = []  # the hints of each outermost article, and whether it has one itself
    article_chars: list[int] = []
    hint_chars: list[int] = []
    in_link, links, regions, at = False, [], 0, 0

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            _, bad, article, region, hints, number = stack[-1]
            out.append(Block(text, sum(len(" ".join(unescape(x).split())) for x in links), bad, article, region, hints))
            if not bad:
                own = max(0, len(text) - out[-1].link_chars)
                for h in hints:
                    hint_chars[h] += own
                if number >= 0:
                    article_chars[number] += own
        parts.clear()
        links.clear()

    for m in _TAG.finditer(html):
        if m.start() > at:
            piece = html[at : m.start()]
            parts.append(piece)
            if in_link:
                links.append(piece)
        at = m.end()
        name = (m["name"] or "").lower()
        if name == "a":
            in_link = not m["close"]
        elif name == "br":
            parts.append(" ")
        if name not in _BLOCKS:
            continue
        close_block()
        in_link = False
        if name in _LOOSE:
            continue
        if m["close"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif not (m["attrs"] or "").endswith("/"):
            _, bad, article, region, hints, number = stack[-1]
            if name in _REGIONS:
                regions += 1
                region = regions
            page_header = name == "header" and not article
            bad = bad or name in _BOILERPLATE or page_header
            marked = name == "form" or bool(m["attrs"]) and _marked(m["attrs"])
            if marked:
                hints += (len(hint_chars),)
                hint_chars.append(0)
            if name in ("article", "main") and not article:
                article, number = True, len(articles)
                articles.append((hints, marked))
                article_chars.append(0)
            stack.append((name, bad, article, region, hints, number))
    parts.append(html[at:])
    close_block()
    total = sum(max(0, len(b.text) - b.link_chars) for b in out if not b.boilerplate)
    void: set[int] = set()
    clear = sum(max(0, len(b.text) - b.link_chars) for b in out if not b.boilerplate and not b.hints)
    # Comments can be articles of their own.  They stand inside more elements with hints than the page's article,
    # and where that is no such element, it is the text without hints.
    full = [(len(hints), -n, hints) for (hints, marked), n in zip(articles, article_chars)
            if n and n >= min(TEASER_CHARS, ARTICLE_SHARE * total) and not (marked and clear >= ARTICLE_SHARE * total)]
    if full:
        void.update(min(full)[2])
    if max(article_chars, default=0) < ARTICLE_SHARE * total:
        void |= {h for h, n in enumerate(hint_chars) if n > (1 - ARTICLE_SHARE) * total}
    for b in out:
        b.hints = tuple(h for h in b.hints if h not in void)
    return out


def _mostly_link(b: Block) -> bool:
    return b.link_chars > LINK_SHARE * len(b.text)


def _own_label(b: Block) -> bool | None:
    """True: content, False: boilerplate, None: open."""
    if b.boilerplate or _mostly_link(b):
        return False
    words = b.text.lower().split()
    if len(words) >= LONG_WORDS and not b.hints:
        return True
    stops = sum(w.strip(".,;:!?") in _STOP for w in words)
    if b.hints:
        return len(words) >= HINTED_WORDS and stops >= STOP_SHARE * len(words)
    return True if len(words) > 3 and stops >= STOP_SHARE * len(words) else None


def _first_pass(found: list[Block]) -> list[bool | None]:
    """Each block's own label, minding what else the page holds."""
    labels = [_own_label(b) for b in found]
    for k, b in enumerate(found):
        if b.article and not b.boilerplate and not b.hints and _mostly_link(b):
            # Menus and lists of related pages have several links in a row.
            beside = found[max(0, k - 1) : k] + found[k + 1 : k + 2]
            if not any(_mostly_link(n) for n in beside if n.region == b.region):
                labels[k] = None
    clear = sum(len(b.text) for b, good in zip(found, labels) if good and not b.hints)
    hinted = sum(len(b.text) for b, good in zip(found, labels) if good and b.hints)
    if clear >= ARTICLE_SHARE * (clear + hinted):
        labels = [good and not b.hints if good is not None else None for b, good in zip(found, labels)]
    return labels


def _second_pass(found: list[Block], labels: list[bool | None]) -> list[bool]:
    """Open blocks take the nearest decided label of their region, else of the page; content wins a tie."""
    far = len(found) + 1
    best: list[list[tuple[bool, int, bool]]] = [[] for _ in found]
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        near: dict[int, int] = {}
        last = None
        for k in order:
            if labels[k] is None:
                if found[k].region in near:
                    j = near[found[k].region]
                    best[k].append((False, abs(k - j), not labels[j]))
                if last is not None:
                    best[k].append((True, abs(k - last), not labels[last]))
            else:
                near[found[k].region] = last = k
    out = []
    for k, b in enumerate(found):
        if labels[k] is not None:
            out.append(labels[k])
            continue
        other, _, bad = min(best[k], default=(True, far, not b.article))
        out.append(b.article if other and b.article else not bad)
    return out


def main_text(html: str | None) -> str:
    """The content blocks of a page, one to a line."""
    found = blocks(html or "")
    keep = _second_pass(found, _first_pass(found))
    return "\n".join(b.text for b, k in zip(found, keep) if k)


def extract(html: Column) -> Column:
    """Column expression for ``main_text``."""

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return texts(html)
