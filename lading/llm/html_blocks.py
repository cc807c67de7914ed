"""Parse an HTML page into leaf blocks: runs of text not interrupted by a block-level tag."""

import re
from dataclasses import dataclass
from html import unescape

# Tag categories from the HTML standard.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp"
    " small span strike strong sub sup time tt u var".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = "script style title textarea iframe noscript noembed noframes".split()
_NON_TEXT_TAGS = frozenset(
    "template svg select datalist object canvas audio video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Unterminated markup matches to the end of the page, so no input is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    |({"|".join(_RAW_TEXT)})(?![^\s/>]).*?(?:</\1(?![^\s/>])[^>]*+>?|\Z)
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: Element


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser, position = _ParserState(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _ParserState:
    """Tracks the open elements and the current block's text while a page is parsed."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._texts, self._link_chars = [], 0
        # One entry per open tag: (name, block-level element, in_link, hidden).
        self._stack = [("", Element("body", {}, None), False, False)]
        self._open_counts: dict[str, int] = {}

    def add_text(self, text: str) -> None:
        _, _, in_link, hidden = self._stack[-1]
        if not hidden:
            self._texts.append(_decode_entities(text))
            self._link_chars += len(text) if in_link else 0

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(Block(text, self._link_chars, self._stack[-1][1]))
            self._texts, self._link_chars = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _VOID or (tag == "svg" and raw_attrs.endswith("/")):
            if tag in ("br", "hr"):
                self.add_text(" ")
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        is_block = (
            tag not in _INLINE and tag not in _NON_TEXT_TAGS and not self._is_embedded()
        )
        if is_block:
            self.end_block()
            while _is_implicitly_closed(open_tag := self._stack[-1][1].tag, tag):
                self.close(open_tag)
        _, element, in_link, hidden = self._stack[-1]
        if is_block:
            element = Element(tag, attributes, element)
        hidden = (
            hidden
            or tag in _NON_TEXT_TAGS
            or (bool(attributes) and _is_hidden(attributes))
        )
        self._stack.append((tag, element, in_link or "href" in attributes, hidden))
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        while self._open_counts.get(tag):
            open_tag, element, _, _ = self._stack[-1]
            if element is not self._stack[-2][1]:
                if tag in _INLINE and tag != "a":
                    return
                self.end_block()
            self._stack.pop()
            self._open_counts[open_tag] -= 1
            if open_tag == tag:
                return
        if tag in ("p", "br"):
            self.add_text(" ")

    def _is_embedded(self) -> bool:
        return self._stack[-1][3] and any(map(self._open_counts.get, _NON_TEXT_TAGS))


def _is_implicitly_closed(open_tag: str, next_tag: str) -> bool:
    return open_tag in ("p", "head") or next_tag in _IMPLICITLY_CLOSED_BY.get(
        open_tag, ()
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, which aren't valid code points anyway.
        return unescape(re.sub(r"&#\d{99,};?", "\ufffd", text))
