"""Parse HTML into visible text blocks, each linked to its node in the element tree. Tolerates malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML tags grouped by how they affect text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY["tr"] = {"td", "th", "tr"}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?![\w-]) (?:[^<>]*/> | .*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*"[^"]*" | =\s*'[^']*' | =)*+) (?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s="'/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ADVERT_CLASS = re.compile(
    r"(?<![^\s_-])(?:ads?|advert|advertisement|sponsored)(?![^\s_-])", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element.

    ``names`` holds its class, id, role and itemprop values. ``holder`` is the nearest block-level ancestor, or None
    if the element is itself block-level.
    """

    tag: str
    parent: Element | None = None
    names: str = ""
    is_hidden: bool = False
    is_link: bool = False
    holder: Element | None = None


@dataclass(eq=False)
class Block:
    """Text between two block-level tags, with its innermost enclosing element and its link density."""

    text: str
    element: Element
    link_share: float

    @property
    def holder(self) -> Element:
        return self.element.holder or self.element


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the blocks and elements in document order, with entities decoded and whitespace collapsed."""
    parser, end = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > end:
            parser.add_text(html[end : match.start()])
        end = match.end()
        _, slash, tag, attributes = match.groups()
        if tag and slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[end:])
    parser.end_block()
    return parser.blocks, parser.elements


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("")]
        self._current = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[tuple[str, Element]] = []
        self._after_break = False

    def add_text(self, text: str) -> None:
        if not self._current.is_hidden:
            self._parts.append((_decode_entities(text), self._current))
            self._after_break = self._after_break and text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # Treat a single <br> as whitespace and two in a row as a paragraph break.
            if self._after_break:
                self.end_block()
            self.add_text(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                container := self._holder()
            ).tag == "p" or container.tag in _CLOSED_BY.get(tag, ()):
                self.close(container.tag)
        elif tag == "a" and self._current.tag == "a":
            self.close("a")
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and tag in _INVISIBLE_TAGS
        ):
            self._enter(tag, attributes)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        is_open = self._open_tags[tag] > 0
        while is_open:
            self._open_tags[self._current.tag] -= 1
            is_open, self._current = self._current.tag != tag, self._current.parent

    def end_block(self) -> None:
        parts, self._parts = self._parts, []
        if parts and (text := " ".join("".join(part for part, _ in parts).split())):
            nonblank = [(len(part), element) for part, element in parts if part.strip()]
            link_share = sum(
                size for size, element in nonblank if element.is_link
            ) / sum(size for size, _ in nonblank)
            first = nonblank[0][1]
            is_single_element = all(element is first for _, element in nonblank)
            self.blocks.append(
                Block(
                    text,
                    first if is_single_element else first.holder or first,
                    link_share,
                )
            )

    def _holder(self) -> Element:
        return self._current.holder or self._current

    def _enter(self, tag: str, attributes: str) -> None:
        parent = self._current
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        is_hidden = tag in _INVISIBLE_TAGS or (
            tag not in ("html", "body")
            and (
                "hidden" in attrs
                or ("style" in attrs and bool(_HIDING_STYLE.search(attrs["style"])))
            )
        )
        # Inline adverts do not form their own blocks, so block classification could not remove them later.
        is_advert = (
            tag == "span"
            and self._holder().tag == "p"
            and bool(_ADVERT_CLASS.search(attrs.get("class", "")))
        )
        self._current = Element(
            tag,
            parent,
            names=" ".join(
                attrs[name]
                for name in ("class", "id", "role", "itemprop")
                if name in attrs
            ),
            is_hidden=parent.is_hidden or is_hidden or is_advert,
            is_link=parent.is_link or (tag == "a" and "href" in attrs),
            holder=None if tag in _BLOCK_TAGS else self._holder(),
        )
        self.elements.append(self._current)
        self._open_tags[tag] += 1


def _decode_entities(text: str) -> str:
    """Decode HTML entities.

    Overlong numeric references become U+FFFD, as they are invalid and can exceed Python's integer parsing limit.
    """
    return unescape(re.sub(r"&#[0-9]{20,};?", "\ufffd", text)) if "&" in text else text
