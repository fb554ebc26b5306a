"""Shallow text features for HTML blocks, based on Kohlschütter et al. (2010), plus DOM structure features."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np

from clicksieve.llm.web.blocks import Block, Element, Page, parse_attributes

FEATURES = (
    "words",
    "link_density",
    "heading_level",
    "is_paragraph",
    "is_headline",
    "in_furniture",
    "page_furniture",
    "page_has_headline",
    "article_marking",
    "outside_marked_article",
    "depth_in_core",
    "depth_in_headline_section",
    "holder_words",
    "holder_share",
    "holder_link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)

# Tags and class/id/role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header "
    "legal login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo "
    "rail recommended related replies reply respond responses search share sharing side sidebar signup social sponsor "
    "sponsored subscribe tags teaser toolbar topbar trending widget".split()
)
# A name containing one of these words describes layout state (e.g. "has-sidebar"), not boilerplate.
_STATE_WORDS = frozenset(
    "closed disabled enabled free has no open with without".split()
)
# How strongly a tag or keyword indicates article content.
_ARTICLE_TAG_SCORES = {"main": 1, "article": 2}
_ARTICLE_WORD_SCORES = {
    "main": 1,
    "content": 1,
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}

_ROOT_TAGS = frozenset({"", "html", "body"})
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
# Tags that structure body text. A block's container is its nearest enclosing element that is not one of these.
_TEXT_TAGS = (
    frozenset("blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split())
    | _HEADING_LEVELS.keys()
)
_TABLE_PART_TAGS = frozenset("caption tbody td tfoot th thead tr".split())

_BOILERPLATE_HINT = -1
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def block_features(page: Page) -> np.ndarray:
    """Return a feature matrix with one row of ``FEATURES`` per block.

    The main container (``core`` in feature names) is the element that most directly contains the most non-link text.
    The headline section is the smallest element containing the headline and additional text. Depth features give the
    depth of the block's container (``holder``) below these elements, or -1 if it is outside them. Boilerplate blocks
    (``furniture``), such as menus and ads, get no tag or container features.
    """
    if not page.blocks:
        return np.zeros((0, len(FEATURES)))
    hints = _propagate_content_hints(page)
    candidates = [
        block for block in page.blocks if hints[block.element] != _BOILERPLATE_HINT
    ]
    paragraph_like = _find_paragraph_divs(page, candidates) | _find_data_tables(
        page, candidates
    )
    containers = {}
    for element in page.elements:
        is_text = (element.tag in _TEXT_TAGS or element in paragraph_like) and hints[
            element
        ] != _BOILERPLATE_HINT
        containers[element] = containers[element.parent] if is_text else element
    unlinked_counts = Counter()
    linked_counts = Counter()
    for block in candidates:
        unlinked_counts[containers[block.element]] += block.words - block.linked_words
        linked_counts[containers[block.element]] += block.linked_words
    total_unlinked = max(unlinked_counts.total(), 1)
    headline = _headline(candidates, hints)
    section = _find_headline_section(headline, _count_subtree_words(page, candidates))
    main_container = _find_main_container(unlinked_counts, section, hints)
    main_depths = _compute_depths(page, main_container)
    section_depths = _compute_depths(page, section)
    main_hint = hints.get(main_container, 0)

    def featurize(block: Block) -> tuple:
        hint = hints[block.element]
        tag, container = (
            (None, None)
            if hint == _BOILERPLATE_HINT
            else (block.element.tag, containers[block.element])
        )
        return (
            block.words,
            block.linked_words / block.words,
            _HEADING_LEVELS.get(tag, 0),
            tag in _PARAGRAPH_TAGS or block.element in paragraph_like,
            block is headline,
            hint == _BOILERPLATE_HINT,
            len(page.blocks) - len(candidates),
            headline is not None,
            max(hint, 0),
            hint < main_hint,
            main_depths.get(container, -1),
            section_depths.get(container, -1),
            unlinked_counts[container],
            unlinked_counts[container] / total_unlinked if container else -1,
            linked_counts[container]
            / max(unlinked_counts[container] + linked_counts[container], 1),
        )

    features = np.zeros((len(page.blocks), len(FEATURES)))
    features[:, :-4] = list(map(featurize, page.blocks))
    features[1:, -4:-2], features[:-1, -2:] = features[:-1, :2], features[1:, :2]
    return features


def _propagate_content_hints(page: Page) -> dict[Element, int]:
    """Map each element to ``_BOILERPLATE_HINT`` if it is within boilerplate, otherwise to its article score.

    Regardless of its name, an element is treated as a layout wrapper if it contains ``<main>`` or meets two of three
    conditions: it has most of the text, a headline, or an article-like name. An article's own header is not
    boilerplate either.
    """
    word_counts = _count_subtree_words(page, page.blocks)
    ancestors = {tag: _find_ancestors(page, tag) for tag in ("main", "h1")}
    root = page.elements[0]
    hints = {root: 0}
    for element in page.elements[1:]:
        (is_boilerplate, score), parent_hint = (
            _get_content_hints(element.tag, element.attributes),
            hints[element.parent],
        )
        if is_boilerplate:
            has_most_text = 2 * word_counts[element] > word_counts[root]
            has_headline = element in ancestors["h1"]
            is_wrapper = (
                element in ancestors["main"]
                or has_most_text + has_headline + (score > 0) >= 2
            )
            is_article_header = (
                has_headline
                and parent_hint > 0
                and "header" in f"{element.tag} {element.attributes}".lower()
            )
            is_boilerplate = not is_wrapper and not is_article_header
        hints[element] = (
            _BOILERPLATE_HINT
            if is_boilerplate or parent_hint == _BOILERPLATE_HINT
            else max(score, parent_hint)
        )
    return hints


@lru_cache(maxsize=4096)
def _get_content_hints(tag: str, attributes: str) -> tuple[bool, int]:
    """Return an element's boilerplate flag and article score. Mixed names like "post-comments" are boilerplate."""
    if tag in _ROOT_TAGS:
        return False, 0
    attrs = parse_attributes(attributes)
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    article_score = _ARTICLE_TAG_SCORES.get(tag, 0)
    for name in " ".join(
        attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if not words & _BOILERPLATE_WORDS:
            article_score = max(
                [article_score, *(_ARTICLE_WORD_SCORES.get(word, 0) for word in words)]
            )
        elif not words & _STATE_WORDS:
            is_boilerplate = True
    return is_boilerplate, 0 if is_boilerplate and tag == "article" else article_score


def _find_paragraph_divs(page: Page, blocks: list[Block]) -> set[Element]:
    """Find leaf ``div`` elements used as paragraphs: those with a same-attribute sibling and no ``p`` sibling.

    Top-level divs only qualify if they have a heading sibling, because they are usually layout columns or bars.
    """
    parents = {element.parent for element in page.elements}
    paragraph_parents = {
        block.element.parent for block in blocks if block.element.tag == "p"
    }
    heading_parents = {
        block.element.parent for block in blocks if block.element.tag in _HEADING_LEVELS
    }
    sibling_groups = defaultdict(list)
    for block in blocks:
        element, parent = block.element, block.element.parent
        if (
            element.tag == "div"
            and element not in parents
            and block.linked_words < block.words
        ):
            if parent not in paragraph_parents and (
                parent.tag not in _ROOT_TAGS or parent in heading_parents
            ):
                sibling_groups[parent, element.attributes].append(element)
    return {
        element
        for siblings in sibling_groups.values()
        if len(siblings) > 1
        for element in siblings
    }


def _find_data_tables(page: Page, blocks: list[Block]) -> set[Element]:
    """Find tables with paragraph siblings, including their rows and cells. Other tables are assumed to be layout."""
    paragraph_parents = {
        block.element.parent for block in blocks if block.element.tag == "p"
    }
    table_elements = set()
    for element in page.elements:
        if (
            element.tag == "table"
            and element.parent in paragraph_parents
            and element.parent.tag not in _ROOT_TAGS
        ):
            table_elements.add(element)
        elif element.tag in _TABLE_PART_TAGS and element.parent in table_elements:
            table_elements.add(element)
    return table_elements


def _headline(blocks: list[Block], hints: dict[Element, int]) -> Block | None:
    """Return the non-link ``h1`` block with the highest article score, breaking ties by non-link word count."""
    headings = (
        block
        for block in reversed(blocks)
        if block.element.tag == "h1" and block.linked_words < block.words
    )
    return max(
        headings,
        key=lambda block: (hints[block.element], block.words - block.linked_words),
        default=None,
    )


def _find_headline_section(
    headline: Block | None, word_counts: Counter
) -> Element | None:
    element = headline and headline.element
    while element and (
        word_counts[element] <= headline.words or element.tag in ("header", "hgroup")
    ):
        element = element.parent
    return element


def _find_main_container(
    word_counts: Counter, section: Element | None, hints: dict[Element, int]
) -> Element | None:
    """Return the container with the highest weighted word count.

    Words count fully toward their container and half toward its parent (fully if the container is a ``<section>``).
    The headline section and elements with an article hint get a higher weight.
    """
    scores = Counter(word_counts)
    for container, num_words in word_counts.items():
        if container.parent:
            scores[container.parent] += (
                num_words / 2 if container.tag != "section" else num_words
            )

    def weighted_score(element: Element) -> float:
        is_headline_section = element is section and element.tag not in _ROOT_TAGS
        return (
            scores[element]
            * (1 + 5 * is_headline_section)
            * (1 + 2 * max(hints[element], 0))
        )

    return max(scores, key=weighted_score, default=None)


def _count_subtree_words(page: Page, blocks: list[Block]) -> Counter:
    """Count the non-link words of ``blocks`` in each element's subtree."""
    word_counts = Counter()
    for block in blocks:
        word_counts[block.element] += block.words - block.linked_words
    for element in reversed(page.elements[1:]):
        word_counts[element.parent] += word_counts[element]
    return word_counts


def _find_ancestors(page: Page, tag: str) -> set[Element]:
    ancestors = set()
    for element in reversed(page.elements):
        if element.tag == tag or element in ancestors:
            ancestors |= {element, element.parent}
    return ancestors


def _compute_depths(page: Page, root: Element | None) -> dict[Element, int]:
    depths = {root: 0} if root else {}
    for element in page.elements:
        if element.parent in depths:
            depths[element] = depths[element.parent] + (element.tag != "section")
    return depths
