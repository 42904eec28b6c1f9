"""Pages as trees of block elements, with the features and the text of each element."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset((
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var br wbr").split())
#: Elements whose text is never part of a page's prose.
UNSEEN = frozenset("script style noscript template head title select button textarea option svg iframe object".split())
#: Elements that can stand in a head. Any other one ends an open head, as do words: its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: An opening tag of the key ends an open element of the value, unless an element of ``SCOPES`` lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
SCOPES = frozenset("ul ol dl table div section article main body aside nav header footer form".split())

CONTENT_TOKENS = frozenset("article content main post entry story text prose blog".split())
OTHER_TOKENS = frozenset((
    "nav navbar navigation menu header masthead top footer bottom copyright sidebar side aside ad ads advert advertisement "
    "banner promo promotion sponsor sponsored cookie cookies consent notice alert popup modal gdpr comment comments reply "
    "replies discussion respond share sharing social related recommended more tags breadcrumb breadcrumbs pagination form "
    "subscribe newsletter signup login search widget toolbar legal disclaimer author meta").split())
TAG_KINDS = (
    {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl", "li", "dt", "dd"},
    {"div", "section"}, {"article", "main"}, {"nav", "header", "footer", "aside", "form"}, {"table", "tr", "td", "th"})
FEATURES = ("text", "own_text", "links", "link_share", "density", "marks", "words_per_block", "depth", "siblings", "place",
            "alike", "before", "after", "paragraphs", "fields", "content_tokens", "other_tokens",
            "content_above", "other_above", "text_above", "share",
            *(f"kind_{i}" for i in range(len(TAG_KINDS))))
_KIND = {tag: [float(tag in kind) for kind in TAG_KINDS] for kind in TAG_KINDS for tag in kind}
_NO_KIND = [0.0] * len(TAG_KINDS)
_TOKEN = re.compile(r"[a-z]+")


@lru_cache(maxsize=10_000)
def _hints(tokens: str) -> tuple[int, int]:
    """How many words of an element's tag and names speak for the article, and how many against."""
    found = set(_TOKEN.findall(tokens)) - {"body"}
    return len(found & CONTENT_TOKENS), len(found & OTHER_TOKENS)




#: A comment or declaration, or a tag: its slash, name, attributes and end.
_COMMENT, _TAG = r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|", r"<(/?)([a-zA-Z][^\s/>]*+)"
_MARKUP = re.compile(_COMMENT + _TAG + r"""((?:[^>"']|"[^"]*+"|'[^']*+')*+)(>?)""", re.S)
#: The same without regard to quotes, for what follows a quote that never ends.
_UNQUOTED = re.compile(_COMMENT + _TAG + r"([^>]*+)(>?)", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: Elements whose content is not markup, up to their own end tag.
_RAW = {tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I) for tag in ("script", "style", "textarea", "title")}


class Page:
    """Reads a page once. Element 0 is the document; the text of inline elements belongs to their block element."""

    def __init__(self, page: str | None) -> None:
        self.tag, self.parent, self.tokens, self.marked = ["#"], [-1], [""], [False]
        self.pieces: list[tuple[int, int, bool, str]] = []  # element, block, inside a link, text
        self.fields = [0]
        self.stack: list[tuple[str, int]] = [("#", 0)]
        self.block = self.unseen = self.links = 0
        page, at, markup = page or "", 0, _MARKUP
        while found := markup.search(page, at):
            if found[2] and not found[4]:  # each may happen once, so reading stays linear
                if markup is _UNQUOTED:
                    break  # no tag ends from here on: the rest is text
                markup = _UNQUOTED
                continue
            if found.start() > at:
                self._text(page[at:found.start()])
            at = found.end()
            if found[2]:
                tag = found[2].lower()
                if found[1]:
                    self._end(tag)
                else:
                    self._start(tag, found[3])
                    if tag in _RAW:
                        at = _RAW[tag].search(page, at).start()
        self._text(page[at:])

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "br":
            self._text(" ")
        if tag == "input":
            self.fields[self.stack[-1][1]] += 1
        if tag in VOID:
            return
        if tag not in INLINE:
            if tag not in UNSEEN:
                self._end_open({"p"})
            if tag in ENDS:
                self._end_open(ENDS[tag])
            self.block += 1
            named = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
            self.tag.append(tag)
            self.parent.append(self.stack[-1][1])
            self.tokens.append(" ".join([tag, *(named.get(k, "") for k in ("class", "id", "role"))]).lower())
            self.marked.append("data-kept" in named)
            self.fields.append(0)
            self.stack.append((tag, len(self.tag) - 1))
        else:
            self.stack.append((tag, self.stack[-1][1]))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def _end_head(self) -> None:
        if self.stack[-1][0] == "head":
            self._cut(len(self.stack) - 1)

    def _end_open(self, tags: set[str]) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] in tags:
                self._cut(i)
                return
            if self.stack[i][0] in SCOPES:
                return

    def _cut(self, size: int) -> None:
        for tag, _ in self.stack[size:]:
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
            self.block += tag not in INLINE
        del self.stack[size:]

    def _end(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                self._cut(i)
                return
            if tag in INLINE and self.stack[i][0] not in INLINE:
                return

    def _text(self, data: str) -> None:
        if self.unseen and data.strip(" \t\n\f\r"):
            self._end_head()
        if data and not self.unseen:
            self.pieces.append((self.stack[-1][1], self.block, self.links > 0, html.unescape(data) if "&" in data else data))

    def features(self) -> np.ndarray:
        """One row of ``FEATURES`` per element; sums run over the element and all below it."""
        n, parent = len(self.tag), self.parent
        sums = [[0.0] * 7 for _ in range(n)]  # text, linked text, marks, blocks, elements, fields, paragraphs
        last = -1
        for element, block, link, text in self.pieces:
            of, size = sums[element], len(text) - text.count(" ")
            of[0] += size
            of[1] += size * link
            of[2] += text.count(".") + text.count(",")
            of[3] += block != last and size > 0
            last = block
        own = [of[0] for of in sums]
        for i in range(n - 1, -1, -1):
            of = sums[i]
            of[4] += 1
            of[5] += self.fields[i]
            of[6] += self.tag[i] == "p"
            if i:
                sums[parent[i]] = [a + b for a, b in zip(sums[parent[i]], of)]
        children, kinds, previous = [0] * n, Counter(zip(parent, self.tag)), [-1] * n
        depth, place, before, after = [0] * n, [0] * n, [0.0] * n, [0.0] * n
        hints, above = [_hints(t) for t in self.tokens], [(0, 0)] * n
        for i in range(1, n):
            p = parent[i]
            depth[i], place[i] = depth[p] + 1, children[p]
            children[p] += 1
            if previous[p] >= 0:
                before[i], after[previous[p]] = sums[previous[p]][0], sums[i][0]
            previous[p] = i
            above[i] = above[p][0] + hints[p][0], above[p][1] + hints[p][1]
        text, links, marks, blocks, size, fields, paragraphs = np.array(sums).T
        siblings, some = np.maximum(np.array([children[p] for p in parent]), 1), np.maximum(text, 1)
        alike = np.array([kinds[key] for key in zip(parent, self.tag)]) / siblings
        logs = np.log1p([text, own, links, text / size, text / np.maximum(blocks, 1), siblings, before, after, paragraphs,
                         text[parent]])
        kind = np.array([_KIND.get(t, _NO_KIND) for t in self.tag]).T
        return np.stack([
            logs[0], logs[1], logs[2], links / some, logs[3], marks / some * 10, logs[4], depth, logs[5], place / siblings, alike,
            logs[6], logs[7], logs[8], fields, *np.array(hints).T, *np.array(above).T, logs[9], text / max(text[0], 1), *kind],
            axis=1)

    def consistent(self, odds: np.ndarray) -> list[bool]:
        """The most likely choice of elements in which nothing is kept below an element that is not.

        ``odds`` are log odds of being kept. A subtree is worth keeping if the sum of its own best choice
        is above 0; the document itself always is.
        """
        worth = odds.tolist()
        for i in range(len(worth) - 1, 0, -1):
            if worth[i] > 0:
                worth[self.parent[i]] += worth[i]
        kept = [True] * len(worth)
        for i in range(1, len(kept)):
            kept[i] = worth[i] > 0 and kept[self.parent[i]]
        return kept

    def text(self, kept: list[bool]) -> str:
        """The text of the kept elements, one line per block, white space within a block as one space."""
        lines: list[list[str]] = []
        last = -1
        for element, block, _, text in self.pieces:
            if kept[element]:
                if block != last:
                    lines.append([])
                lines[-1].append(text)
                last = block
        return "\n".join(line for line in (" ".join("".join(parts).split()) for parts in lines) if line)
