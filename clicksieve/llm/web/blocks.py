"""Split HTML into a flat list of visible text blocks. Tolerates malformed markup and runs in linear time."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Tags that start a new text block. All others are treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section "
    "select summary table tbody td tfoot th thead tr ul".split()
)
# Maps a start tag to the tags it implicitly closes when they are the innermost open elements.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
}
_IMPLICITLY_CLOSED_BY |= {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|template|iframe|svg) (?=[\s/>]) {_ATTRIBUTES}
            (?: (?<=/)> | >? (.*?) (?:</\1(?=[\s/>])[^>]*+>?|\Z) )
      | (/?) ([a-z][^\s/>]*+) ({_ATTRIBUTES}) >?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{32,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element with its raw attribute string."""

    tag: str
    attributes: str
    parent: Element | None


@dataclass(slots=True)
class Block:
    text: str
    words: int
    linked_words: int
    element: Element


@dataclass
class Page:
    """A parsed page. ``elements`` is in pre-order from the root; ``anchors`` holds each link's raw attribute string."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=lambda: [Element("", "", None)])
    anchors: list[str] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks, decoding character references and collapsing whitespace."""
    page = Page()
    current = page.elements[0]
    open_tags = Counter()
    in_link = False
    leading_text, *tokens = _MARKUP.split(html.removeprefix("\ufeff"))
    text_parts = [leading_text] if leading_text else []
    link_parts = []
    for hidden_tag, content, is_end_tag, tag, attributes, text in zip(
        *[iter(tokens)] * 6
    ):
        if tag is None:
            if hidden_tag and hidden_tag.lower() == "title" and not page.title:
                page.title = " ".join(_split_words([content or ""]))
        elif (tag := tag.lower()) in BLOCK_TAGS:
            if text_parts:
                _add_block(page, text_parts, link_parts, current)
            if is_end_tag:
                in_link = False
                while open_tags[tag]:
                    closed_tag, current = current.tag, current.parent
                    open_tags[closed_tag] -= 1
                    if closed_tag == tag:
                        break
            else:
                while current.tag == "p" or current.tag in _IMPLICITLY_CLOSED_BY.get(
                    tag, ()
                ):
                    open_tags[current.tag] -= 1
                    current = current.parent
                if tag != "hr":
                    current = Element(tag, attributes, current)
                    page.elements.append(current)
                    open_tags[tag] += 1
        elif tag == "a":
            if in_link := not is_end_tag and "href" in attributes.lower():
                page.anchors.append(attributes)
        elif tag == "br":
            text = " " + text
        if text:
            text_parts.append(text)
            if in_link:
                link_parts += (text, " ")
    _add_block(page, text_parts, link_parts, current)
    return page


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse an attribute string into a dict keyed by lowercase name, keeping the first value of any duplicate."""
    matches = reversed(_ATTRIBUTE.findall(attributes))
    return {name.lower(): _decode_entities("".join(value)) for name, *value in matches}


def _add_block(
    page: Page, text_parts: list[str], link_parts: list[str], element: Element
) -> None:
    if words := _split_words(text_parts):
        linked_words = (
            min(len(_split_words(link_parts)), len(words)) if link_parts else 0
        )
        page.blocks.append(Block(" ".join(words), len(words), linked_words, element))
    text_parts.clear()
    link_parts.clear()


def _split_words(text_parts: list[str]) -> list[str]:
    return "".join(map(_decode_entities, text_parts)).split()


def _decode_entities(text: str) -> str:
    # Replace overlong numeric references first: they can exceed Python's int digit limit and are not valid code points.
    return (
        unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )
