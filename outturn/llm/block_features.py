"""Text, markup and DOM position features for classifying blocks as content or boilerplate."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

from outturn.llm.html_blocks import HEADING_TAGS, Block, Element

_PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "li",
    "ul",
    "ol",
    "dl",
    "dt",
    "dd",
}
_PAGE_WRAPPER_TAGS = ("root", "html", "body", "form")
_POST_TAGS = ("div", "li", "article", "section")
_MAX_BYLINE_LENGTH = 60
_MAX_NOTICE_LENGTH = 250
_NOTICE = re.compile(
    "©|all rights reserved|cookies|privacy policy|newsletter|^advertisement"
)
_THREAD_HEADING = re.compile(
    r"(reader |\d+ )?comments( \(\d+\))?|1 comment|\d+ (replies|responses)|leave a (comment|reply)",
    re.IGNORECASE,
)


def extract_features(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> Iterator[dict[str, float]]:
    """Yield a feature dictionary for each block."""
    boilerplate, articles = _classify_regions(elements, blocks)
    threads = _find_comment_threads(elements, blocks)
    candidates = [
        b for b in blocks if b.element not in boilerplate and b.element not in threads
    ]
    article_blocks = [block for block in candidates if block.element in articles]
    body = _find_body(elements, article_blocks or candidates)
    title = _find_title(candidates, body)
    # Article text that mentions cookies is not a notice, but a flat page has no article to exempt.
    notice_exempt = (
        set() if any(element.tag in _PAGE_WRAPPER_TAGS for element in body) else body
    )
    for block in blocks:
        element, text = block.element, block.text
        yield {
            "block": 1,
            "length": min(math.log1p(len(text) / 40), 2.5),
            "links": 0 if block is title else block.link_share,
            "furniture": element in boilerplate,
            "in_article": element in articles,
            "outside_article": bool(article_blocks) and element not in articles,
            "in_body": element in body,
            "title": block is title,
            "notice": element not in notice_exempt and _is_notice(text),
            "in_thread": element in threads,
        }


def _is_notice(text: str) -> bool:
    return len(text) < _MAX_NOTICE_LENGTH and _NOTICE.search(text.lower()) is not None


def _find_comment_threads(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> set[Element]:
    """Return the elements in comment threads that the markup does not identify.

    Matches containers starting with a heading such as "3 comments", and sibling posts with bylines.
    """
    first_block_index: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        container = block.element
        while container is not None and container not in first_block_index:
            first_block_index[container], container = index, container.parent
    posts = [
        element
        for element, index in first_block_index.items()
        if element.tag in _POST_TAGS
        and _starts_with_byline(element, blocks[index : index + 2])
    ]
    # A comment count above the headline belongs to the article's own container.
    headline_index = max(
        (i for i, block in enumerate(blocks) if block.element.tag == "h1"), default=0
    )
    comment_sections = {
        element
        for element, index in first_block_index.items()
        if index > headline_index and blocks[index].element.tag in HEADING_TAGS
        if _THREAD_HEADING.fullmatch(blocks[index].text)
    }
    sibling_counts = Counter(
        element.parent for element in first_block_index if element.tag in _POST_TAGS
    )
    byline_counts = Counter(post.parent for post in posts)
    comment_posts = {
        post
        for post in posts
        if 1 < byline_counts[post.parent] >= 0.8 * sibling_counts[post.parent]
    }
    return _with_descendants(comment_sections | comment_posts, elements)


def _starts_with_byline(post: Element, leading_blocks: Sequence[Block]) -> bool:
    if len(leading_blocks) < 2:
        return False
    byline, content = (block.element for block in leading_blocks)
    common_ancestor_depth = (
        byline.depth + content.depth - leading_blocks[1].distance
    ) // 2
    return (
        common_ancestor_depth >= post.depth
        and len(leading_blocks[0].text) <= _MAX_BYLINE_LENGTH
        and leading_blocks[1].link_share < 0.5
        and byline.tag not in _PARAGRAPH_TAGS
        and content.tag in _PARAGRAPH_TAGS - HEADING_TAGS
    )


def _with_descendants(
    selected: set[Element], elements: Sequence[Element]
) -> set[Element]:
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected


def _classify_regions(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> tuple[set, set]:
    """Return the elements in boilerplate regions and those in regions marked up as articles.

    A form or a class such as "sidebar-layout" may wrap the whole page, so an element is exempt if
    it contains the headline or the main element, and most of the text outside other boilerplate.
    """
    non_link_chars: Counter[Element | None] = Counter()
    for block in blocks:
        non_link_chars[block.element] += len(block.text) * (1 - block.link_share)
    main_containers = set()
    for element in reversed(elements):
        if element.tag in ("h1", "main") or element in main_containers:
            main_containers.update((element, element.parent))
        if element in main_containers or not element.furniture:
            non_link_chars[element.parent] += non_link_chars[element]
    boilerplate, articles = set(), set()
    for element in elements:
        if element.article or element.parent in articles:
            articles.add(element)
        has_boilerplate_markup = element.furniture or (
            element.header and element not in articles
        )
        wraps_page = (
            element in main_containers
            and 2 * non_link_chars[element] > non_link_chars[None]
        )
        if element.parent in boilerplate or (has_boilerplate_markup and not wraps_page):
            boilerplate.add(element)
    return boilerplate, articles


def _find_body(elements: Sequence[Element], blocks: Sequence[Block]) -> set[Element]:
    """Return the subtree of the container with the most non-link text near its top level.

    The headline's container is weighted 3x. A match inside an <article> expands to that article.
    """
    scores: Counter[Element] = Counter()
    for block in blocks:
        non_link_chars = len(block.text) * (1 - block.link_share)
        container = (
            block.element.parent
            if block.element.tag in _PARAGRAPH_TAGS
            else block.element
        )
        for weight in (
            (1.0, 0.5, 0.25)
            if block.element.tag in _PARAGRAPH_TAGS
            else (1.0, 0.9, 0.45)
        ):
            if container is not None:
                scores[container] += weight * non_link_chars
                container = container.parent
    for container in {
        block.element.parent for block in blocks if block.element.tag == "h1"
    }:
        scores[container] *= 1 if container.tag in _PAGE_WRAPPER_TAGS else 3
    best = max(scores, key=scores.get, default=None)
    if not scores[best]:
        return set()
    article = best
    while article is not None and article.tag != "article":
        article = article.parent
    return _with_descendants({article or best}, elements)


def _find_title(blocks: Sequence[Block], body: set[Element]) -> Block | None:
    """Return the last <h1> block at or before the start of the body."""
    title = None
    for block in blocks:
        if block.element.tag == "h1":
            title = block
        if block.element in body:
            return title
    return None
