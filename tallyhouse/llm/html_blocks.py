"""Parse an HTML page into text blocks, dropping boilerplate identified by its markup."""

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import accumulate
from operator import attrgetter, mul

# Standard HTML elements grouped by how they are handled, and common names for page sections.
_NON_RENDERED_TAGS_PATTERN = "script|style|title|textarea|noscript|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
)
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus footer gdpr masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"\b(?:article|entry|post|story)[-_]*(?:body|content|text)\b", re.I
)
# Class names that describe the page or its topic rather than the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*"
)

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({_NON_RENDERED_TAGS_PATTERN})(?=[\s/>]) .*? (?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
            | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_ARTICLE_KEYWORDS = frozenset(["article", "entry", "post", "story"])
# _FURNITURE marks boilerplate. _SUSPECT is also boilerplate unless it wraps the whole article.
_PLAIN, _FURNITURE, _SUSPECT, _HEADER, _STORY, _MAIN = range(6)
# Maximum fraction of link text in a block, inside (True) and outside (False) a marked article.
_MAX_LINK_DENSITY = {True: 0.9, False: 0.5}


def extract_text_blocks(html: str) -> tuple[list[str], bool]:
    """Return the candidate main text blocks and whether markup identifies them as an article."""
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(html)
    parser.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish().main_text()


@dataclass(slots=True)
class _Element:
    """An element spanning blocks ``first:end``; ``prose`` is its own non-link text length."""

    tag: str
    kind: int
    is_furniture: bool
    block_tag: str
    first: int
    end: int = 0
    prose: int = 0


class _PageParser:
    """A stack-based HTML parser that tracks open elements and infers missing end tags."""

    def __init__(self):
        self._stack = [_Element("", _PLAIN, False, "", 0)]
        self._containers = self._stack[:]
        self._open = Counter()
        self._texts, self._link_chars = [], 0
        self._outline = _Outline()

    def add_text(self, text: str) -> None:
        if not self._stack[-1].is_furniture:
            self._texts.append(unescape(text))
            if self._open["a"]:
                self._link_chars += len(self._texts[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag not in _INLINE_TAGS
        if is_block:
            self._end_block()
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and (tag == "svg" or self._open["svg"])
        ):
            return
        if is_block:
            siblings = _CLOSED_BY_SIBLING.get(tag, ())
            while (
                inner_tag := self._stack[-1].block_tag
            ) == "p" or inner_tag in siblings:
                self.close(inner_tag)
        parent = self._stack[-1]
        kind = _classify_element(tag, attributes)
        if kind == _HEADER and not (self._open["article"] or self._open["main"]):
            kind = _SUSPECT
        if kind == _SUSPECT and not is_block:
            kind = _FURNITURE
        is_boilerplate = kind == _FURNITURE or (parent.is_furniture and kind != _MAIN)
        block_tag = tag if is_block else parent.block_tag
        self._stack.append(
            _Element(tag, kind, is_boilerplate, block_tag, len(self._outline.blocks))
        )
        self._open[tag] += 1
        if tag in _CONTAINER_TAGS:
            self._containers.append(self._stack[-1])

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def finish(self) -> "_Outline":
        self._end_block()
        while self._stack:
            self._pop()
        return self._outline

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            if self._open["h1"]:
                self._outline.headings.append(len(self._outline.blocks))
                self._link_chars = 0
            self._outline.blocks.append(text)
            self._outline.link_shares.append(self._link_chars / len(text))
            self._containers[-1].prose += max(len(text) - self._link_chars, 0)
        self._texts, self._link_chars = [], 0

    def _pop(self) -> str:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        if element is self._containers[-1]:
            self._containers.pop()
        element.end = len(self._outline.blocks)
        if element.first < element.end:
            self._outline.elements.append(element)
        return element.tag


class _Outline:
    """A page's text blocks, the indices of its ``h1`` blocks, and its elements in post-order."""

    def __init__(self):
        self.blocks = []
        self.link_shares = []
        self.headings = []
        self.elements = []

    def main_text(self) -> tuple[list[str], bool]:
        """Extract the marked articles, or else the smallest element with the title and body."""
        keep_mask = self._unsuspected()
        headings = [i for i in self.headings if keep_mask[i]]
        char_offsets = [0, *accumulate(map(mul, map(len, self.blocks), keep_mask))]
        elements = [
            elem
            for elem in self.elements
            if char_offsets[elem.first] < char_offsets[elem.end]
        ]
        articles = [
            elem
            for elem in elements
            if elem.kind == _STORY
            and (
                _contains_any_block(elem, headings)
                or 4 * _size(elem, char_offsets) >= char_offsets[-1]
            )
        ]
        body = max(articles or elements, key=attrgetter("prose"), default=None)
        if body is None:
            return [], False
        title = [i for i in headings if i < body.end][-1:]
        enclosing = [
            elem
            for elem in elements
            if elem.first <= body.first and body.end <= elem.end
        ]
        content_roots = [
            elem
            for elem in enclosing
            if elem.kind == _MAIN or _contains_any_block(elem, title)
        ]
        content_mask = _block_coverage_mask(
            articles or (content_roots or enclosing[-1:])[:1], len(keep_mask)
        )
        max_link_density = _MAX_LINK_DENSITY[bool(articles)]
        return [
            text
            for i, text in enumerate(self.blocks)
            if keep_mask[i]
            and (content_mask[i] or i in title)
            and self.link_shares[i] <= max_link_density
        ], bool(articles)

    def _unsuspected(self) -> list[bool]:
        char_offsets = [0, *accumulate(map(len, self.blocks))]
        main_starts = sorted(elem.first for elem in self.elements if elem.kind == _MAIN)
        boilerplate = [
            elem
            for elem in self.elements
            if elem.kind == _SUSPECT
            and not _contains_any_block(elem, main_starts)
            and not (
                _contains_any_block(elem, self.headings)
                and 2 * _size(elem, char_offsets) > char_offsets[-1]
            )
        ]
        return [
            not is_boilerplate
            for is_boilerplate in _block_coverage_mask(boilerplate, len(self.blocks))
        ]


def _size(element: _Element, char_offsets: list[int]) -> int:
    return char_offsets[element.end] - char_offsets[element.first]


def _contains_any_block(element: _Element, block_indices: list[int]) -> bool:
    return bisect_left(block_indices, element.first) < bisect_left(
        block_indices, element.end
    )


def _block_coverage_mask(elements: list[_Element], num_blocks: int) -> list[bool]:
    deltas = [0] * (num_blocks + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> int:
    attr_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if tag in ("html", "body"):
        return _PLAIN
    if tag == "main" or attr_values.get("role") == "main":
        return _MAIN
    is_hidden = "hidden" in attr_values or attr_values.get("aria-hidden") == "true"
    if (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
    ):
        return _FURNITURE
    names = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    tokens = set(
        map(
            str.lower,
            re.findall("[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_CLASS_PATTERN.sub("", names)),
        )
    )
    if tag == "form" or tokens & _BOILERPLATE_NAMES:
        return _SUSPECT
    if (tag == "header" or "header" in tokens) and not tokens & _ARTICLE_KEYWORDS:
        return _HEADER
    return _STORY if tag == "article" or _ARTICLE_NAME_PATTERN.search(names) else _PLAIN
