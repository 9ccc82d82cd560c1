"""A single-pass HTML tokenizer.

The standard library's parser rescans the rest of the page for every piece of unterminated markup,
so one malformed page can stall a task for hours. Like a browser, this tokenizer treats such markup
as extending to the end of the page.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?: (?P<closes>/?) (?P<tag>[A-Za-z][^\s/>]*+)
             (?P<inside>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | !-- (?: -?> | .*?(?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")

# Raw text elements contain code, in which only their own end tag is recognized as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in ("script", "style")
}

# These are not valid code points, and the longest exceed Python's integer parsing limit.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class StartTag(NamedTuple):
    """A start tag. Names are lowercased, and attributes without a value map to an empty string."""

    tag: str
    attributes: dict[str, str]


class EndTag(NamedTuple):
    """An end tag, also emitted for self-closing tags."""

    tag: str


def tokenize(html: str) -> Iterator[StartTag | EndTag | str]:
    """Yield tags and decoded text in page order.

    Skips comments, declarations and the contents of scripts and styles.
    """
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield _decode_entities(html[position : markup.start()])
        position = markup.end()
        if not markup["tag"]:
            continue
        tag = markup["tag"].lower()
        attr_text = markup["inside"]
        if markup["closes"]:
            yield EndTag(tag)
            continue
        attrs = _ATTRIBUTE.findall(attr_text)
        yield StartTag(
            tag, {name.lower(): value.strip("\"'") for name, value in reversed(attrs)}
        )
        if attr_text.endswith("/") and not (
            attrs and _ends_in_value(attr_text, attrs[-1][1])
        ):
            yield EndTag(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    if position < len(html):
        yield _decode_entities(html[position:])


def _ends_in_value(attr_text: str, last_value: str) -> bool:
    """Return whether the tag ends in an attribute value, e.g. `<a href=/>` (not self-closing)."""
    return bool(last_value) and attr_text.endswith(last_value)


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
