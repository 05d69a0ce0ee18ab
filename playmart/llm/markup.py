"""Parse an HTML page into text blocks, each linked to its containing element.

Like a browser, the parser tolerates missing or unmatched end tags and truncated pages. It runs in time linear in the
page length, however deep or malformed the nesting.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML element categories: hidden (not rendered as text), void (no content) and inline (no break in the text).
_HIDDEN_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby rp rt s samp small span "
    "strike strong sub sup time tt u var".split()
)

# The open elements that each start tag implicitly closes. Any block-level element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr", "td", "th"),
    "option": ("option",),
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_HIDDEN_TAGS_PATTERN})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)|[!?][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Modifier classes such as "has-sidebar" and "tag-cookies" describe an element's content or topic, not its role.
_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Element(NamedTuple):
    """``marks`` holds markup tokens: the tag, as ``<div>``, and class, id and role words. Parents precede children."""

    parent: int
    marks: tuple[str, ...]


class Block(NamedTuple):
    element: int
    text: str
    link_share: float


class Page:
    """A parsed page: its ``elements``, starting with the document root, and its ``blocks`` in document order."""

    def __init__(self, html: str):
        self.elements, self.blocks = [Element(0, ())], []
        self._open, self._open_tags = [("", 0)], Counter()
        self._texts = []
        self._linked = 0
        self._in_link = False
        parts = _MARKUP_PATTERN.split(html)
        for text, closing_slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            self._add_text(text)
            if tag:
                self._add_tag(tag.lower(), bool(closing_slash), attributes)
        self._add_text(parts[-1])
        self._end_block()
        self._unmark_frame()

    def inherited(self, token_flags: dict[str, int]) -> list[int]:
        """Return a bitmask per block: the bitwise OR of the flags of all markup tokens on its tag path."""
        path_masks = [0]
        for parent, tokens in self.elements[1:]:
            mask = path_masks[parent]
            for token in tokens:
                mask |= token_flags.get(token, 0)
            path_masks.append(mask)
        return [path_masks[block.element] for block in self.blocks]

    def _unmark_frame(self) -> None:
        """Clear the tokens of ``main``'s ancestors. They are only layout wrappers, even forms or "sidebar" elements."""
        ancestor = next(
            (parent for parent, tokens in self.elements if "<main>" in tokens), 0
        )
        while ancestor:
            self.elements[ancestor] = Element(self.elements[ancestor].parent, ())
            ancestor = self.elements[ancestor].parent

    def _add_text(self, text: str) -> None:
        if text:
            self._texts.append(_unescape_html(text))
            self._linked += len(self._texts[-1]) * self._in_link

    def _add_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_closing
        elif tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in _INLINE_TAGS and tag not in _VOID_TAGS:
            if is_closing:
                self._close(tag)
            else:
                self._start(tag, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        while self._open[-1][0] in ("p", "head", *_IMPLIED_END_TAGS.get(tag, ())):
            if self._open[-1][0] == "p" and tag in (
                "button",
                "label",
                "select",
                "svg",
                "math",
            ):
                break
            self._close(self._open[-1][0])
        self.elements.append(
            Element(self._open[-1][1], _extract_markup_tokens(tag, attributes))
        )
        if not attributes.endswith("/"):
            self._open.append((tag, len(self.elements) - 1))
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._end_block()
            closed_tag = None
            while closed_tag != tag:
                closed_tag, _ = self._open.pop()
                self._open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        if self._texts:
            raw = "".join(self._texts)
            if text := " ".join(raw.split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, self._linked / len(raw))
                )
            self._texts, self._linked = [], 0


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # References with thousands of digits exceed Python's int conversion limit and are invalid code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "�", text))


@lru_cache(maxsize=1024)
def _extract_markup_tokens(tag: str, attributes: str) -> tuple[str, ...]:
    tokens = [f"<{tag}>"]
    # Skip the attributes of these tags, since their classes describe the whole page.
    if tag in ("html", "body"):
        return tuple(tokens)
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            tokens.extend(
                part.lower()
                for part in _NAME_PART_PATTERN.findall(_MODIFIER_PATTERN.sub("", value))
            )
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            tokens.append("hidden")
    return tuple(tokens)
