"""Parse a web page into visible text blocks, each with its position in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass

from outturn.llm.html_tokens import EndTag, StartTag, tokenize


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML element categories.
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = HEADING_TAGS | _name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HIDDEN_TAGS = _name_set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video"
)
_BOILERPLATE_TAGS = _name_set("aside dialog footer form menu nav")
_CLOSED_BY_SIBLING = {"li": "li", "dt": "dd", "dd": "dd", "td": "td", "th": "td"}

# Attribute keywords that identify ads, other boilerplate and article content.
_NAMING_ATTRIBUTES = _name_set("class id itemprop role")
_ADVERT_WORDS = _name_set("ad ads adsbygoogle adsense advert advertisement advertising")
_BOILERPLATE_WORDS = _ADVERT_WORDS | _name_set(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies copyright dialog discussion disqus foot footer gdpr login masthead menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo recommended related replies"
    " reply respond share sharing side sidebar signup social sponsor sponsored subscribe tags"
    " toolbar topbar widget"
)
_ARTICLE_WORDS = _name_set("article content entry main post story")

# Classes such as "has-sidebar" and "tag-social" describe a layout or topic, not the element's role.
_STATE_OR_TOPIC = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element with flags derived from its markup.

    `furniture` marks boilerplate. `unseen` (hidden) and `link` are also inherited from ancestors.
    """

    tag: str
    parent: "Element | None" = None
    depth: int = 0
    inline: bool = False
    furniture: bool = False
    article: bool = False
    header: bool = False
    unseen: bool = False
    link: bool = False


@dataclass
class Block:
    """A run of text in a block-level `element`, `distance` tree edges from the previous block."""

    text: str
    link_share: float
    element: Element
    distance: int


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Return block elements (parents first) and text blocks in page order. Accepts any string."""
    builder = _PageBuilder()
    for token in tokenize(html):
        match token:
            case StartTag(tag, attributes):
                builder.open(tag, attributes)
            case EndTag(tag):
                builder.close(tag)
            case text:
                builder.add_text(text)
    builder.end_text()
    return builder.elements, builder.blocks


class _PageBuilder:
    """Incrementally builds a page's elements and text blocks from its tokens."""

    def __init__(self):
        self.elements = [Element("root")]
        self.blocks: list[Block] = []
        self._block = self.elements[0]
        self._open = [self._block]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False
        self._last_depth = self._least_depth = 0

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            self._break_line()
        elif tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.end_text()
        if tag in _BLOCK_TAGS and self._ends_before(tag):
            self.close(self._block.tag)
        if tag in _VOID_TAGS:
            return
        enclosing = self._open[-1]
        element = Element(tag, self._block, self._block.depth + 1)
        _classify_element(element, attributes)
        element.unseen |= enclosing.unseen
        element.link |= enclosing.link
        self._open.append(element)
        self._open_tags[tag] += 1
        if not element.inline:
            if not enclosing.unseen:
                self.end_text()
            self.elements.append(element)
            self._block = element

    def close(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._block:
                if not element.unseen:
                    self.end_text()
                self._block = element.parent
                self._least_depth = min(self._least_depth, self._block.depth)
            if element.tag == tag:
                return

    def add_text(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if element.link:
                self._link_chars += len(data.strip())

    def _ends_before(self, tag: str) -> bool:
        """Return whether opening `tag` implicitly closes the current block."""
        if self._open[-1].unseen and not self._block.unseen:
            return False
        current = self._block.tag
        return current == "p" or _CLOSED_BY_SIBLING.get(
            current, ""
        ) == _CLOSED_BY_SIBLING.get(tag)

    def _break_line(self) -> None:
        """Treat a single `<br>` as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self.end_text()
        self._parts.append(" ")
        self._after_break = True

    def end_text(self) -> None:
        if not self._parts:
            return
        text = " ".join("".join(self._parts).split())
        if text:
            depth = self._block.depth
            distance = self._last_depth + depth - 2 * self._least_depth
            link_density = min(self._link_chars / len(text), 1)
            self.blocks.append(Block(text, link_density, self._block, distance))
            self._last_depth = self._least_depth = depth
        self._parts, self._link_chars = [], 0


def _classify_element(element: Element, attributes: dict[str, str]) -> None:
    tag = element.tag
    is_custom = "-" in tag
    words = set(tag.split("-") if is_custom else ())
    element.unseen = tag in _HIDDEN_TAGS
    for name, value in attributes.items():
        if name in _NAMING_ATTRIBUTES and tag not in ("html", "body"):
            words.update(
                word.lower() for word in _WORD.findall(_STATE_OR_TOPIC.sub("", value))
            )
        elif name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            element.unseen = True
        elif name == "href":
            element.link = True
    element.furniture = tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(
        words
    )
    element.article = tag in ("article", "main") or not _ARTICLE_WORDS.isdisjoint(words)
    element.header = tag == "header" or "header" in words
    element.inline = tag not in _BLOCK_TAGS and not (is_custom and element.furniture)
    if element.inline:
        # Drop inline ads. Other inline boilerplate may be real content (e.g. a comment in
        # highlighted code), so keep it but count it towards link density.
        element.unseen |= not _ADVERT_WORDS.isdisjoint(words)
        element.link |= element.furniture
