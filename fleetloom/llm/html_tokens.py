"""Tokenize HTML, including malformed markup, into balanced block-level tags and text blocks."""

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from fleetloom.llm.wrappers import FLOW_TAGS, TEXT_TAG, Term, fold

HIDDEN_MARKER = "[hidden]"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags that start a text block. All others are inline, except custom elements outside of text.
_BLOCK_TAGS = FLOW_TAGS | frozenset("""
    address article aside center details dialog div fieldset footer form header hgroup legend main
    menu nav noscript section summary table td template th tr
    """.split())
# Inline tags whose content is not readable text, and void tags, which have no content.
_NON_TEXT_TAGS = frozenset("audio button canvas iframe object select svg video".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Start tag -> (open tags it implicitly closes, enclosing tags that limit the search scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | [!?][^>]*>?
        | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_AD_PATTERN = re.compile(r"\bads?\b|advert|sponsored", re.IGNORECASE)
_WORD_CHAR_PATTERN = re.compile(r"\w")
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+|\d{3,}")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    """A text block with character references decoded and whitespace collapsed.

    ``linked`` is the link density. It is 1 if every word is in a link, regardless of punctuation.
    """

    text: str
    linked: float
    key: int


class Page:
    """A parsed page: its ``blocks`` in document order and the ``wrapper`` built from its tokens."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.wrapper = Term("html")
        self._open = [("html", self.wrapper)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._linked = 0
        self._in_link = self._after_break = self._has_own_words = False
        self._muting_tag, self._muted = "", 0

        parts = _MARKUP_PATTERN.split(
            _OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff"))
        )
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            *(parts[offset::5] for offset in range(2, 6))
        ):
            if tag:
                self._add_tag(tag.lower(), bool(slash), attributes)
            if text and not self._muted:
                self._add_text(text)
        self._end_block()
        self._close_from(1)
        self._finish(self.wrapper)
        self._record_values()

    def _add_text(self, text: str) -> None:
        self._text.append(text := unescape(text))
        if self._in_link:
            self._linked += len(text.strip())
        elif not self._has_own_words:
            self._has_own_words = bool(_WORD_CHAR_PATTERN.search(text))
        self._after_break &= text.isspace()

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS or (
            "-" in tag and self._is_custom_block(tag, is_end_tag)
        ):
            self._end_block()
            self._muted = 0
            if is_end_tag:
                self._close(tag)
            else:
                self._start(tag, attributes)
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._text.append(" ")
            self._after_break = True
        elif self._muted:
            if tag == self._muting_tag:
                self._muted += -1 if is_end_tag else 1
        elif not is_end_tag and _is_hidden_or_ad(tag, attributes):
            self._muting_tag, self._muted = tag, 1
        elif tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()

    def _is_custom_block(self, tag: str, is_end_tag: bool) -> bool:
        if is_end_tag:
            return bool(self._depths[tag])
        current_tag = self._open[-1][0]
        follows_text = self._has_own_words or self._linked
        return not (current_tag == "p" or current_tag in HEADING_TAGS or follows_text)

    def _start(self, tag: str, attributes: str) -> None:
        current_tag = self._open[-1][0]
        if current_tag == "p" or (current_tag in HEADING_TAGS and tag in FLOW_TAGS):
            self._close_from(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, Term(_build_label(tag, attributes))))

    def _innermost(self, tags: set[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close(self, tag: str) -> None:
        if self._depths[tag]:
            self._close_from(self._depths[tag][-1])

    def _close_from(self, depth: int) -> None:
        self._in_link = False
        while len(self._open) > depth:
            tag, term = self._open.pop()
            self._depths[tag].pop()
            if term.children:
                self._finish(term)
                self._open[-1][1].children.append(term)

    def _finish(self, term: Term) -> None:
        for child in term.children:
            term.texts += child.texts
            term.chars += child.chars
            term.linked += child.linked
        if len(term.children) > 1:
            term.children = fold(term.children)

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            link_chars = min(self._linked, len(text))
            slot = Term(
                TEXT_TAG,
                texts=1,
                chars=len(text),
                linked=link_chars,
                blocks=[len(self.blocks)],
            )
            self._open[-1][1].children.append(slot)
            link_density = (
                link_chars / len(text) if self._has_own_words else float(link_chars > 0)
            )
            self.blocks.append(
                Block(text, link_density, xxh3_64_intdigest(text.encode()))
            )
        self._text, self._linked, self._has_own_words = [], 0, False

    def _record_values(self) -> None:
        # Fingerprint the page by its title and longest block, so that duplicates of one article
        # are not mistaken for a template.
        terms = list(self.wrapper.walk())
        titles = [
            self.blocks[i]
            for node in terms
            if node.tag == "h1"
            for i in node.children[0].blocks
        ]
        longest = sorted(self.blocks, key=lambda block: len(block.text))[-1:]
        fingerprint = frozenset([sum(block.key for block in titles + longest) % 2**32])
        for term in terms:
            if term.blocks:
                term.fixed = frozenset(self.blocks[index].key for index in term.blocks)
                term.witnesses = fingerprint


def strip_element_id(label: str) -> str:
    """Remove the ``#id`` tokens from a label."""
    return " ".join(name for name in label.split() if not name.startswith("#"))


@lru_cache(maxsize=4096)
def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag, class, role, itemprop and #id, stripping per-page serial numbers.

    Heading ids are omitted because they only repeat the heading text.
    """
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "role", "itemprop"))
    if "id" in values and tag not in HEADING_TAGS:
        names += "".join(
            f" #{name}" for name in _SERIAL_NUMBER_PATTERN.sub("", values["id"]).split()
        )
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return " ".join(
        [
            tag,
            *sorted(set(_SERIAL_NUMBER_PATTERN.sub("", names).split())),
            *[HIDDEN_MARKER] * bool(is_hidden),
        ]
    )


def _is_hidden_or_ad(tag: str, attributes: str) -> bool:
    if tag in _VOID_TAGS or attributes.endswith("/"):
        return False
    if tag in _NON_TEXT_TAGS:
        return True
    if not (
        "hidden" in attributes or "none" in attributes or _AD_PATTERN.search(attributes)
    ):
        return False
    label = _build_label(tag, attributes)
    return label.endswith(HIDDEN_MARKER) or bool(
        _AD_PATTERN.search(strip_element_id(label))
    )
