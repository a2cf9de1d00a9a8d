"""Use a page's DOM tree to classify its text blocks as boilerplate, article content or neither."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from enum import Enum
from itertools import dropwhile, pairwise, takewhile

from tillstream.llm.html_blocks import HEADINGS, Block, Element

# Tags, and keywords in a class, id or role, that usually indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog aside banner breadcrumb
    breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie cookies copyright crumbs
    dialog disclaimer discussion disqus foot footer gdpr login masthead menu menubar modal nav navbar navigation
    newsletter notice overlay pager pagination paywall popup promo rail recommended related replies reply respond
    search share sharing side sidebar signup skip social sponsor sponsored subscribe tags toolbar topbar trending
    widget""".split()
)
_HEADER_WORDS = frozenset("head header".split())
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

# Keywords that also occur in ordinary headings, such as "Side effects".
_AMBIGUOUS_WORDS = frozenset("foot head rail related search side social".split())

# Headings that mark the rest of their container as reader comments.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+|readers?'?) (?:comments?|replies)|(?:comments|replies) \(\d+\)|leave a (?:comment|reply)",
    re.IGNORECASE,
)

# Headings that start a boilerplate container, regardless of its class, id or role.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|replies|responses)(?: \(\d+\))?|leave a (?:comment|reply)|advertisement"
    r"|related(?: articles| posts| stories)?|share(?: this)?|most (?:popular|read)|you (?:may|might) also like",
    re.IGNORECASE,
)

# Names such as "has-sidebar" or "tag-social" describe the page, not the element.
_MODIFIER = re.compile(r"(?<!\S)(?:has|no|with|without|category|tag)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Tags that structure body text rather than define a page region.
_TEXT_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup li ol p pre ul".split()
)


class Zone(Enum):
    FURNITURE = "marked as a menu, advert, comment or the like"
    ARTICLE = "in the marked article"
    LIKELY = "in the unmarked region with the most running text"
    OUTSIDE = "anywhere else"


def assign_zones(blocks: Sequence[Block], elements: Sequence[Element]) -> list[Zone]:
    """Return the zone of each block. ``elements`` must be in document order, with parents before their children."""
    words = {element: _name_words(element) for element in elements}
    for element in _find_heading_anchors(blocks):
        words[element] -= _AMBIGUOUS_WORDS
    has_article_hint = {
        e: e.tag in ("article", "main") or not _ARTICLE_WORDS.isdisjoint(words[e])
        for e in elements
    }
    boilerplate = _find_boilerplate(blocks, elements, words, has_article_hint)
    candidates = [block for block in blocks if block.element not in boilerplate]
    roots = _find_article_roots(candidates, elements, has_article_hint)
    region = set(roots)
    for element in elements:
        if element.parent in region:
            region.add(element)
    region.update(_find_preceding_headline(candidates, region))
    content_zone = (
        Zone.ARTICLE if any(has_article_hint[root] for root in roots) else Zone.LIKELY
    )
    return [
        (
            Zone.FURNITURE
            if block.element in boilerplate
            else content_zone if block.element in region else Zone.OUTSIDE
        )
        for block in blocks
    ]


def _name_words(element: Element) -> frozenset[str]:
    if not element.names or element.tag in ("html", "body"):
        return frozenset()
    return frozenset(
        word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", element.names))
    )


def _find_heading_anchors(blocks: Sequence[Block]) -> Iterator[Element]:
    """Yield the headings and sections whose name is only a slug of the heading text, used as a link anchor."""
    for block in blocks:
        if (
            block.holder.tag in HEADINGS
            and " " in block.text
            and not _BOILERPLATE_HEADING.fullmatch(block.text)
        ):
            slug = "-".join(re.findall(r"\w+", block.text.lower()))
            yield from (
                element
                for element in (block.holder, block.holder.parent)
                if element.names == slug
            )


def _find_boilerplate(
    blocks: Sequence[Block],
    elements: Sequence[Element],
    words: dict[Element, frozenset[str]],
    has_article_hint: dict[Element, bool],
) -> set[Element]:
    """Return all elements in boilerplate subtrees, ignoring boilerplate hints on elements that wrap the article."""
    text_lengths: Counter[Element | None] = Counter()
    for block in blocks:
        text_lengths[block.element] += (
            0 if block.holder.tag == "h1" else len(block.text) * (1 - block.link_share)
        )
    with_headline, with_article = set(), set()
    for element in reversed(elements):
        text_lengths[element.parent] += text_lengths[element]
        if element.tag == "h1" or element in with_headline:
            with_headline.add(element.parent)
        if element.tag == "main" or (
            element.tag == "article" and element in with_headline
        ):
            with_article.add(element)
        if (
            element in with_article
            and element.parent
            and element.parent.tag not in ("aside", "footer", "nav")
        ):
            with_article.add(element.parent)
    inferred = (
        _find_boilerplate_by_heading(blocks)
        | _find_comment_containers(blocks)
        | _find_trailing_comments(blocks, elements)
    )
    wrapper_candidates = with_headline | _find_article_wrappers(
        elements, words, has_article_hint
    )
    with_heading = with_headline | {
        block.holder.parent for block in blocks if block.holder.tag == "h2"
    }

    boilerplate, in_article = set(), set()
    for element in elements:
        if element.parent in in_article or has_article_hint[element]:
            in_article.add(element)
        is_header = element.tag == "header" or not _HEADER_WORDS.isdisjoint(
            words[element]
        )
        is_flagged = (
            element.tag in _BOILERPLATE_TAGS
            or element in inferred
            or bool(_BOILERPLATE_WORDS & words[element])
        )
        # An article's own header contains its headline, so it is exempt from the header rule.
        is_flagged = is_flagged or (
            is_header and not (element.parent in in_article and element in with_heading)
        )
        is_wrapper = (
            element in wrapper_candidates
            and 2 * text_lengths[element] > text_lengths[None]
            and not is_header
        )
        if element.parent in boilerplate or (
            is_flagged and not is_wrapper and element not in with_article
        ):
            boilerplate.add(element)
    return boilerplate


def _find_article_wrappers(
    elements: Sequence[Element],
    words: dict[Element, frozenset[str]],
    has_article_hint: dict[Element, bool],
) -> set[Element]:
    """Return the forms and parents of sidebars that contain every element marked as article content."""
    hint_counts: Counter[Element | None] = Counter()
    for element in reversed(elements):
        hint_counts[element.parent] += hint_counts[element] + (
            has_article_hint[element] and _BOILERPLATE_WORDS.isdisjoint(words[element])
        )
    candidates = {e for e in elements if e.tag == "form"} | {
        e.parent for e in elements if e.tag == "aside"
    }
    return {
        candidate
        for candidate in candidates
        if hint_counts[candidate] == hint_counts[None] > 0
    }


def _find_trailing_comments(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> set[Element]:
    """Return headings such as "3 comments" that follow a sibling paragraph, along with their subsequent siblings."""
    comments = set()
    with_paragraph = set()
    containers = set()
    for block in blocks:
        holder = block.holder
        if holder.tag == "p":
            with_paragraph.add(holder.parent)
        elif (
            holder.tag in HEADINGS
            and holder.parent in with_paragraph
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            comments.add(holder)
    for element in elements if comments else ():
        if element.tag in ("h1", "main"):
            containers.discard(element.parent)
        elif element in comments or element.parent in containers:
            comments.add(element)
            containers.add(element.parent)
    return comments


def _find_boilerplate_by_heading(blocks: Sequence[Block]) -> set[Element]:
    """Return the containers whose first block is a boilerplate heading such as "3 comments"."""
    containers, seen = set(), set()
    for block in blocks:
        container = _find_container(block)
        is_heading = block.holder.tag in HEADINGS and block.holder.tag != "h1"
        if (
            is_heading
            and container not in seen
            and not _is_page_root(container)
            and _BOILERPLATE_HEADING.fullmatch(block.text)
        ):
            containers.add(container)
        seen.update(
            takewhile(
                lambda element: element not in seen, _self_and_ancestors(container)
            )
        )
    return containers


def _find_comment_containers(blocks: Sequence[Block]) -> set[Element]:
    """Detect reader comments: matching sibling containers after body text, each with a short line then more text."""
    contents = defaultdict(list)
    sibling_groups = defaultdict(list)
    for block in dropwhile(lambda block: block.holder.tag not in ("h1", "p"), blocks):
        contents[_find_container(block)].append(block)
    for container, (first, *rest) in contents.items():
        if (
            rest
            and container.names
            and len(first.text) < 60
            and first.holder.tag not in _TEXT_TAGS
        ):
            sibling_groups[container.parent, container.tag, container.names].append(
                container
            )
    return {
        container
        for siblings in sibling_groups.values()
        if len(siblings) > 1
        for container in siblings
    }


def _find_article_roots(
    blocks: Sequence[Block],
    elements: Sequence[Element],
    has_article_hint: dict[Element, bool],
) -> list[Element]:
    """Find the element that directly contains the most body text, then expand to the enclosing article."""
    weights: Counter[Element] = Counter()
    for block in blocks:
        weights[_find_container(block)] += len(block.text) * (1 - block.link_share)
    if not weights:
        return []
    # The site name is often an h1 too, but in that case it is a link or the first of two h1s.
    headlines = [
        block for block in blocks if block.holder.tag == "h1" and block.link_share < 0.5
    ][:2]
    headline = max(
        map(_find_container, reversed(headlines)), key=weights.get, default=None
    )
    if (
        len(headlines) == 1
        and headline.tag == "article"
        and weights[headline] > len(headlines[0].text)
    ):
        return [headline]
    headline_path = set(_self_and_ancestors(headline))

    def score_candidate(element: Element) -> float:
        nearby = (element, element.parent or element)
        has_headline = element is headline or (
            element.parent in headline_path and not _is_page_root(element.parent)
        )
        return (
            weights[element]
            * (8 if has_headline else 1)
            * (8 if any(has_article_hint[e] for e in nearby) else 1)
        )

    best = max(weights, key=score_candidate)
    ancestors = [
        element for element in _self_and_ancestors(best) if not _is_page_root(element)
    ]
    root_candidates = (
        *(
            element
            for element in (*ancestors, *_self_and_ancestors(headline))
            if element.tag == "article"
        ),
        *(element for element in ancestors[:3] if element is headline),
        *(
            element
            for element in ancestors[:3]
            if element in headline_path and has_article_hint[element]
        ),
    )
    if root_candidates:
        return [root_candidates[0]]
    if _is_page_root(best):
        return [block.holder for block in blocks if _find_container(block) is best]
    roots = [next(filter(has_article_hint.get, ancestors[:2]), best)]
    if best.names or best.tag == "section":
        roots += [
            e
            for e in elements
            if (e.parent, e.tag, e.names) == (best.parent, best.tag, best.names)
        ]
    return roots + _find_paragraph_containers(blocks, best)


def _find_paragraph_containers(blocks: Sequence[Block], best: Element) -> list[Element]:
    """Return unnamed sibling divs with one paragraph each, if there are at least three and ``best`` is among them."""
    block_counts = Counter(
        _find_container(block) for block in blocks if block.link_share < 0.5
    )
    siblings = [
        e
        for e in block_counts
        if (e.parent, e.tag, e.names, block_counts[e]) == (best.parent, "div", "", 1)
    ]
    return (
        siblings
        if best in siblings and len(siblings) > 2 and not _is_page_root(best.parent)
        else []
    )


def _find_preceding_headline(
    blocks: Sequence[Block], region: set[Element]
) -> list[Element]:
    """Return the headline immediately before ``region``, unless the region starts with its own."""
    for previous, block in pairwise(blocks):
        if previous.element in region:
            break
        follows_headline, is_headline = (
            b.holder.tag in ("h1", "h2") for b in (previous, block)
        )
        if (
            block.element in region
            and follows_headline
            and not is_headline
            and previous.link_share < 0.5
        ):
            return [previous.element]
    return []


def _find_container(block: Block) -> Element:
    """Return the block's nearest layout container.

    The depth limit avoids quadratic time on malformed pages; lists and quotes rarely nest that deeply in practice.
    """
    element = block.holder
    for _ in range(16):
        if element.tag not in _TEXT_TAGS and element.holder is None:
            break
        element = element.parent
    return element


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _is_page_root(element: Element) -> bool:
    return element.tag in ("", "html", "body")
