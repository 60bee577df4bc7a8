"""Split a web page into text blocks and extract text and DOM features for each block."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Block-level elements, void elements, and elements whose content is not rendered as text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Raw text elements, whose content is neither rendered nor parsed as markup.
RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Tags, ARIA roles and class or id tokens that mark boilerplate or content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising alert alertdialog aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot "
    "footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice notification "
    "pager pagination popup promo recommended related replies reply respond search share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_TAGS = frozenset(["article", "main"])
CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())

# A start tag (key) implicitly closes the innermost open block if that block's tag is among its values.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DESCRIPTIVE_NAME = re.compile(r"(?:has|with|no|tag|category)[-_]", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LEGAL_NOTICE = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)"
)
_MAX_NOTICE_CHARS = 300
_WRAPPER_SHARE = 0.7
_MAIN_SHARE = 0.6


@dataclass(eq=False)
class Element:
    """A DOM node. `prose` is the number of non-link text characters in its subtree.

    `scope` is the tag of the nearest block-level or invisible element at or above it, which a new block may
    implicitly close.
    """

    tag: str
    parent: Element | None = None
    depth: int = 0
    scope: str = ""
    unseen: bool = False
    linked: bool = False
    boilerplate: bool = False
    content: bool = False
    main: bool = False
    prose: int = 0
    headlines: int = 0


class Block(NamedTuple):
    """Text directly inside `element`. `steps` is the tree distance from the previous block."""

    text: str
    link_share: float
    element: Element
    steps: int


def split_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return visible text blocks and block elements in document order, tolerating missing and unmatched end tags."""
    html = _OVERLONG_REFERENCE.sub(
        "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    )
    builder, position = _PageBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["end"]:
            builder.close(tag)
        elif tag in _RAW_END:
            position = _RAW_END[tag].search(html, position).end()
        elif tag:
            builder.open(tag, markup["attributes"])
            if tag in INVISIBLE_TAGS and markup["attributes"].endswith("/"):
                builder.close(tag)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.blocks, builder.elements


def extract_block_features(
    blocks: list[Block], elements: list[Element]
) -> list[dict[str, float]]:
    """Return the features of each block. Mutates `elements` by propagating markers to descendants."""
    _propagate_markers(blocks, elements)
    _mark_main_container(blocks, elements)
    has_content = any(
        block.element.content and not block.element.boilerplate for block in blocks
    )
    return [
        {
            "marked_boilerplate": element.boilerplate,
            "marked_content": element.content and not element.boilerplate,
            "beside_content": has_content and not element.content,
            "bias": 1,
            "in_main_container": element.main,
            "length": min(round(math.log2(len(text))), 9) / 3,
            "link_share": link_density,
            "sentence": text[-1] in '.!?…。"”',
            "headline": element.tag == "h1",
            "legal_wording": len(text) < _MAX_NOTICE_CHARS
            and bool(_LEGAL_NOTICE.search(text.lower())),
        }
        for text, link_density, element, _ in blocks
    ]


def _propagate_markers(blocks: list[Block], elements: list[Element]) -> None:
    """Propagate boilerplate and content markers to descendants.

    A boilerplate marker is ignored on a wrapper containing most of the non-link text and all headlines, and on an
    article's headline.
    """
    for block in blocks:
        block.element.prose += int(len(block.text) * (1 - block.link_share))
    for element in reversed(elements[1:]):
        element.parent.prose += element.prose
    _count_headlines(elements)
    root = elements[0]
    for element in elements[1:]:
        parent = element.parent
        is_wrapper = (
            element.headlines == root.headlines > 0
            and element.prose > _WRAPPER_SHARE * root.prose
        )
        element.boilerplate = parent.boilerplate or (
            element.boilerplate and not is_wrapper
        )
        element.content = parent.content or (
            element.content and not element.boilerplate
        )
        if element.tag == "h1" and parent.content and not parent.parent.boilerplate:
            element.boilerplate = False


def _count_headlines(elements: list[Element]) -> None:
    """Count the `h1` and content elements in each subtree.

    Content elements in a small boilerplate container are skipped, since they are comments or teasers.
    """
    excluded = set()
    for element in elements[1:]:
        if element.parent in excluded or (
            element.boilerplate and element.prose <= _WRAPPER_SHARE * elements[0].prose
        ):
            excluded.add(element)
    for element in reversed(elements[1:]):
        element.headlines += element.tag == "h1" or (
            element.tag in CONTENT_TAGS and element not in excluded
        )
        element.parent.headlines += element.headlines


def _mark_main_container(blocks: list[Block], elements: list[Element]) -> None:
    """Mark the innermost container with most of the non-link, non-boilerplate text, and its descendants, as `main`."""
    char_counts = Counter()
    for text, link_density, element, _ in blocks:
        if not element.boilerplate:
            char_counts[element.parent or element] += len(text) * (1 - link_density)
    total_chars = char_counts.total()
    for element in reversed(elements):
        if char_counts[element] > _MAIN_SHARE * total_chars:
            element.main = True
            break
        char_counts[element.parent] += char_counts[element]
    for element in elements[1:]:
        element.main |= element.parent.main


class _PageBuilder:
    """Accumulates a page's blocks and elements during parsing."""

    def __init__(self):
        root = Element("")
        self.elements, self.blocks = [root], []
        # The stack of open elements, their counts by tag, and the stack of open visible block elements.
        self.stack = [root]
        self.open_tags = Counter()
        self.holders = [root]
        self.parts, self.linked_chars = [], 0
        self.last_depth = self.least_depth = 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                scope := self.stack[-1].scope
            ) == "p" or scope in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(scope)
            if not self.stack[-1].unseen:
                self.end_block()
        elif tag == "br":
            self.add_text(" ")
        elif tag == "a" and self.stack[-1].tag == "a":
            self.close("a")
        if tag in VOID_TAGS:
            return
        attribute_pairs = (
            [] if tag in ("html", "body") else _ATTRIBUTE.findall(raw_attributes)
        )
        attributes = {
            name.lower(): value.strip("\"'") for name, value in attribute_pairs
        }
        # Heading ids repeat the heading text, and classes in code are for syntax highlighting: neither marks boilerplate.
        if tag in _HEADINGS:
            attributes.pop("id", None)
        is_code = self.open_tags["pre"] or self.open_tags["code"]
        name_tokens = (
            _extract_name_tokens(attributes) if attributes and not is_code else set()
        )
        is_hidden = (
            "hidden" in attributes
            or "style" in attributes
            and bool(_HIDDEN_STYLE.search(attributes["style"]))
        )
        element = Element(tag, self.holders[-1], len(self.holders))
        element.scope = (
            tag if tag in BLOCK_TAGS or tag in INVISIBLE_TAGS else self.stack[-1].scope
        )
        element.unseen = self.stack[-1].unseen or tag in INVISIBLE_TAGS or is_hidden
        element.linked = self.stack[-1].linked or (tag == "a" and "href" in attributes)
        element.boilerplate = tag in BOILERPLATE_TAGS or bool(
            name_tokens & BOILERPLATE_NAMES
        )
        element.content = tag in CONTENT_TAGS or bool(name_tokens & CONTENT_NAMES)
        self.stack.append(element)
        self.open_tags[tag] += 1
        if tag not in BLOCK_TAGS:
            element.unseen |= element.boilerplate
        elif not element.unseen:
            self.holders.append(element)
            self.elements.append(element)

    def close(self, tag: str) -> None:
        if tag in _HEADINGS and self.holders[-1].tag in _HEADINGS:
            tag = self.holders[-1].tag
        # Browsers insert the missing start tag for an unmatched `</br>` or `</p>`.
        if tag in ("br", "p") and not self.open_tags[tag]:
            self.open(tag, "")
        while self.open_tags[tag]:
            element = self.stack[-1]
            if element is self.holders[-1]:
                if tag not in BLOCK_TAGS:
                    return
                self.end_block()
                self.holders.pop()
                self.least_depth = min(self.least_depth, element.depth - 1)
            self.open_tags[self.stack.pop().tag] -= 1
            if element.tag == tag:
                return

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self.stack[-1].unseen:
            self.parts.append(unescape(raw_text))
            self.linked_chars += len(self.parts[-1].strip()) * self.stack[-1].linked

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            container = self.holders[-1]
            tree_distance = self.last_depth + container.depth - 2 * self.least_depth
            self.blocks.append(
                Block(
                    text,
                    min(self.linked_chars / len(text), 1),
                    container,
                    tree_distance,
                )
            )
            self.last_depth = self.least_depth = container.depth
        self.parts, self.linked_chars = [], 0


def _extract_name_tokens(attributes: dict[str, str]) -> set[str]:
    """Tokenise an element's class, id, role and itemprop values.

    Names like `has-sidebar` are skipped because they do not identify the element itself.
    """
    names = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    return {
        token.lower()
        for name in names
        if not _DESCRIPTIVE_NAME.match(name)
        for token in _NAME_PART.findall(name)
    }
