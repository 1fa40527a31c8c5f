"""Extract visible text from HTML as one line per block element, annotated with its markup context."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# As in a browser, unterminated markup extends to the end of the page. This avoids regex backtracking.
_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*"""
_MARKUP = re.compile(
    rf"<(?P<raw>script|style|title|textarea)(?![^\s/>]){_ATTRIBUTES}>?(?P<content>.*?)(?:</(?P=raw)[^>]*>?|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?"
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{20,};?")

_INVISIBLE_TAGS = frozenset(
    "template noscript svg iframe object canvas select button".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p li dt dd td th pre blockquote caption figcaption article".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_CONTAINER_TAGS = "body main section div center hgroup ul ol dl table tr figure fieldset legend details summary address"
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | frozenset(_CONTAINER_TAGS.split())
_VOID_TAGS = frozenset(
    "html head area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("li dt dd td th tr".split())

# Keywords in a class, id or role that indicate main content, secondary content, adverts and boilerplate.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_SECONDARY_CONTENT_WORDS = frozenset(
    "comment comments reply replies related recommended".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """banner masthead header footer contentinfo nav navbar navigation menu breadcrumb breadcrumbs pagination
    sidebar complementary widget cookie cookies consent notice alert popup modal dialog newsletter subscribe
    share social search""".split()
)
# Class names that describe the layout or the topic rather than the element, such as has-sidebar.
_INCIDENTAL_NAME = re.compile(
    r"(?<![\w-])(?:has|with|no|tag|category|content-sidebar)-\S+"
)


class Zone(IntEnum):
    """The page region of a line, ordered from least to most likely to contain the main content."""

    INVISIBLE = 0
    FOREIGN = 1
    FURNITURE = 2
    UNMARKED = 3
    MAIN = 4
    ARTICLE = 5


class Line(NamedTuple):
    text: str
    zone: Zone
    tag: str
    only_links: bool


class Page:
    """An HTML page parsed into its ``title`` and ``lines``. Unclosed and unmatched tags are tolerated."""

    def __init__(self, html: str) -> None:
        self.title = ""
        self.lines: list[Line] = []
        self._open: list[tuple[str, Zone]] = [("", Zone.UNMARKED)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._in_link = self._has_plain_word = False
        offset = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[offset : markup.start()])
            offset = markup.end()
            if markup["end"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"].lower())
            elif markup["raw"] and markup["raw"].lower() == "title":
                self.title = self.title or markup["content"]
        self._add_text(html[offset:])
        self._end_line()

    def _start(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a" and "href" in attributes
        if tag in ("br", "hr"):
            self._parts.append(" ")
        if tag in _VOID_TAGS or attributes.endswith("/") and tag not in _BLOCK_TAGS:
            return
        if tag in _BLOCK_TAGS and self._open[-1][0] == "p":
            self._close("p")
        if tag in _CLOSED_BY_SIBLING and self._open[-1][0] == tag:
            self._close(tag)
        zone = self._zone_of(tag, dict(_ATTRIBUTE.findall(attributes)))
        if tag in _BLOCK_TAGS:
            self._end_line()
        if tag in _BLOCK_TAGS or zone != self._open[-1][1] or self._open_tags[tag]:
            self._open.append((tag, zone))
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in _BLOCK_TAGS:
            self._end_line()
        target_depth = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_depth:
            self._open_tags[self._open.pop()[0]] -= 1

    def _add_text(self, escaped_text: str) -> None:
        if escaped_text and self._open[-1][1] != Zone.INVISIBLE:
            self._parts.append(unescape(_OVERLONG_CHAR_REF.sub("�", escaped_text)))
            self._has_plain_word |= not self._in_link and any(
                map(str.isalnum, self._parts[-1])
            )

    def _zone_of(self, tag: str, attributes: dict[str, str]) -> Zone:
        parent_tag, parent_zone = self._open[-1]
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        if parent_zone == Zone.INVISIBLE or tag in _INVISIBLE_TAGS or is_hidden:
            return Zone.INVISIBLE
        words = (
            _extract_attribute_words(attributes)
            if attributes and tag != "body" and tag not in _HEADING_TAGS
            else set()
        )
        if tag not in _BLOCK_TAGS:
            return Zone.INVISIBLE if words & _ADVERT_WORDS else parent_zone
        if (
            parent_zone == Zone.FOREIGN
            or tag == "aside"
            or words & _SECONDARY_CONTENT_WORDS
        ):
            return Zone.FOREIGN
        if (
            tag == "article"
            or (tag == "h1" or tag in _HEADING_TAGS and parent_tag == "header")
            and self._open_tags["article"]
        ):
            return Zone.ARTICLE
        if tag == "main" or "main" in attributes.get("role", ""):
            return max(parent_zone, Zone.MAIN)
        if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
            return Zone.FURNITURE
        # Some sites wrap the whole page in a form.
        return (
            self._open[-2][1]
            if parent_tag == "form" and words & _CONTENT_WORDS
            else parent_zone
        )

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            tag, zone = next(
                entry for entry in reversed(self._open) if entry[1] != Zone.INVISIBLE
            )
            self.lines.append(
                Line(
                    text,
                    zone,
                    tag,
                    not self._has_plain_word and any(map(str.isalnum, text)),
                )
            )
        self._parts, self._has_plain_word = [], False


def _extract_attribute_words(attributes: dict[str, str]) -> set[str]:
    """Return the words in an element's class, role and id attributes.

    Ids of more than two words are ignored, since they are usually anchor slugs derived from the text.
    """
    names = _INCIDENTAL_NAME.sub(
        "", f"{attributes.get('class', '')} {attributes.get('role', '')}"
    )
    id_words = re.findall("[a-z]+", attributes.get("id", ""))
    return {*re.findall("[a-z]+", names), *(id_words if len(id_words) <= 2 else ())}
