"""Parse an HTML page into text blocks in nested containers, with boilerplate removed.

The parser makes a single lenient pass over the tags in linear time. It tracks only elements that
can contain an article or must be excluded. Other elements at most mark a block boundary.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

CONTAINER_TAGS = frozenset(
    "article blockquote center div dl main ol section table td ul".split()
)
# Other elements whose start and end tags terminate a text block.
BLOCK_TAGS = frozenset(
    """address body br caption dd details dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr
    legend li p pre summary th tr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Tags, and words in roles, classes and ids, that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav object select svg
    template video""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion foot footer header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply respond share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Identifiers containing these words describe an element's state or topic rather than its purpose.
MODIFIERS = frozenset("category free has is no tag with without".split())
# Paths keep only their innermost segments, so deep nesting adds no extra cost.
MAX_PATH_DEPTH = 8

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits. Truncating is safe because any character
# reference this long is already out of range.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#0*+([0-9]{8})[0-9]*|&#0+(?=[0-9])")


@dataclass(eq=False)
class Container:
    """An element with its normalized ``path`` and character counts for its direct text."""

    tag: str
    path: tuple[str, ...]
    parent: Container | None = field(repr=False)
    is_furniture: bool = False
    has_headline: bool = False
    chars: int = 0
    link_chars: int = 0


@dataclass(frozen=True)
class Page:
    """A parsed page: ``containers`` (parents first) and text ``blocks`` in document order."""

    containers: list[Container]
    blocks: list[tuple[Container, str]]


def parse_page(html: str) -> Page:
    """Parse HTML into containers and text blocks, tolerating unmatched and missing end tags."""
    parser = _PageParser()
    position = 0
    for match in _MARKUP_PATTERN.finditer(html):
        if position < match.start():
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self.current = Container("", ("page",), None)
        self.containers, self.blocks = [self.current], []
        self.open_tags = Counter()
        self.frames, self.headline_of = set(), None
        self.pieces = []
        self.link_chars = 0
        self.in_link = False

    def add_text(self, raw: str) -> None:
        text = unescape(
            _OVERSIZED_CHARREF_PATTERN.sub(r"&#\1", raw) if "&#" in raw else raw
        )
        self.pieces.append(text)
        self.link_chars += len(text.strip()) if self.in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        segment, is_boilerplate = _classify_element(tag, attributes)
        ends_block = (
            tag in BLOCK_TAGS or tag in CONTAINER_TAGS or tag in BOILERPLATE_TAGS
        )
        if ends_block or is_boilerplate:
            self._end_block()
        # End tags are optional for paragraphs and list items.
        current_tag = self.current.tag
        if (
            current_tag == "p" and ends_block and tag != "br"
        ) or current_tag == tag == "li":
            self.close(current_tag)

        # Track elements nested in one with the same tag, or their end tag would close the outer one.
        is_nested = tag != "p" and self.open_tags.get(tag)
        if (
            tag in CONTAINER_TAGS or is_boilerplate or is_nested
        ) and not attributes.endswith("/"):
            path = (*self.current.path[1 - MAX_PATH_DEPTH :], segment)
            self.current = Container(tag, path, self.current, is_boilerplate)
            self.containers.append(self.current)
            self.open_tags[tag] += 1
        if tag == "h1":
            # Keep the headline from an article's header, even though the header is boilerplate.
            in_article_header = (
                self.current.tag == "header" and self.current.parent.tag == "article"
            )
            self.headline_of = (
                self.current.parent if in_article_header else self.current
            )
            self.headline_of.has_headline = True
        if tag in ("main", "h1"):
            self._keep_frame()

    def close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if self.open_tags.get(tag):
            self._end_block()
            self.in_link, closed_tag = False, None
            while closed_tag != tag:
                closed_tag, self.current = self.current.tag, self.current.parent
                self.open_tags[closed_tag] -= 1
        elif tag in BLOCK_TAGS:
            self._end_block()

    def finish(self) -> Page:
        self._end_block()
        for container in self.containers[1:]:
            container.is_furniture |= container.parent.is_furniture
        return Page(
            [container for container in self.containers if not container.is_furniture],
            [block for block in self.blocks if not block[0].is_furniture],
        )

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            container = self.headline_of or self.current
            self.blocks.append((container, text))
            container.chars += len(text)
            container.link_chars += min(self.link_chars, len(text))
        self.pieces, self.link_chars, self.headline_of = [], 0, None

    def _keep_frame(self) -> None:
        """Clear the boilerplate flag on the current container's ancestors.

        For a headline, ancestors with a boilerplate tag other than ``form`` stay flagged. For
        ``main``, the flag is cleared regardless of tag.
        """
        container = self.current.parent
        is_main = self.current.tag == "main"
        while container and container not in self.frames:
            self.frames.add(container)
            if (
                is_main
                or container.tag == "form"
                or container.tag not in BOILERPLATE_TAGS
            ):
                container.is_furniture = False
            container = container.parent


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's path segment, such as ``div.post``, and whether it is boilerplate.

    Digits are dropped from classes and ids, since they tend to differ from page to page.
    """
    if len(attributes) < 2 or tag in VOID_TAGS or tag in ("a", "body", "html"):
        return tag, tag in BOILERPLATE_TAGS
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes, ids, roles = (
        [_split_identifier(name) for name in values.get(key, "").split()]
        for key in ("class", "id", "role")
    )
    # Ignore heading and paragraph ids: they are anchors, often generated from the element's text.
    names = classes + roles + (ids if tag in CONTAINER_TAGS else [])
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or any(
            BOILERPLATE_WORDS.intersection(name) and MODIFIERS.isdisjoint(name)
            for name in names
        )
        or "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", "")))
    )
    segment = ".".join(
        [tag, *sorted({"-".join(name) for name in classes or ids if name})]
    )
    return segment, is_boilerplate and tag != "main"


def _split_identifier(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
