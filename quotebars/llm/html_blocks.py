"""Parse a web page into leaf text blocks and extract the features used to classify them."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import pairwise

# Elements whose content is never shown as text.
NON_TEXT_TAGS = frozenset(
    "script style title template noscript svg iframe object select textarea button".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to `p`.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in class names, ids and roles that indicate each page zone.
ZONE_KEYWORDS = {
    "content": "article body content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toc toolbar",
    "head": "header masthead topbar",
    "foot": "colophon contentinfo copyright foot footer legal",
    "side": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsense advert advertisement advertising banner promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "about": "byline share sharing social tags",
}
# Keywords that identify short boilerplate blocks, and headings that mark the end of an article.
NOTICE_KEYWORDS = "advertisement cookies copyright login newsletter privacy reply reserved sponsored subscribe".split()
CLOSING_HEADINGS = (
    "comments discussion popular recommended related replies responses".split()
)
CONTENT_TAGS = frozenset(("article", "main"))
BOILERPLATE_TAGS = frozenset(
    ("nav", "menu", "header", "footer", "aside", "form", "dialog")
)

_ZONE_BY_KEYWORD = {
    word: f".{zone}" for zone, words in ZONE_KEYWORDS.items() for word in words.split()
}
_CONTAINER_TAGS = CONTENT_TAGS | BOILERPLATE_TAGS | {"body", "div", "section", "td"}
_NOTICE = re.compile(rf"©|\b(?:{'|'.join(NOTICE_KEYWORDS)})\b", re.IGNORECASE)
_CLOSING_HEADING = re.compile(
    rf"(?:\S+ )?(?:{'|'.join(CLOSING_HEADINGS)}):?(?: \S+)?", re.IGNORECASE
)
_MAX_NOTICE_LENGTH = 300
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as `tag-social` or `has-comments` describe the page, not the element.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with)-\S*")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the block indices from `first` (inclusive) to `end` (exclusive).

    `zones` holds the enclosing landmarks up to the nearest article or main element; `outer_zones` holds those above it.
    """

    tag: str
    parent: "Element | None" = None
    container: "Element | None" = None
    zones: frozenset[str] = frozenset()
    outer_zones: frozenset[str] = frozenset()
    first: int = 0
    end: int = 0

    def enclosing(self, block_count: int) -> "Element":
        """Return the nearest container with more than `block_count` blocks, or the root if there is none."""
        container = self.container
        while container.end - container.first <= block_count and container.parent:
            container = container.parent.container
        return container


@dataclass(slots=True)
class Block:
    """A run of text uninterrupted by block-level elements."""

    text: str
    element: Element
    link_share: float

    @property
    def furniture(self) -> frozenset[str]:
        """The boilerplate (non-content) zones that enclose the block."""
        return self.element.zones - CONTENT_TAGS - {".content"}


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Sanitise input that makes HTMLParser raise but that browsers treat as a comment or a replacement character.
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("&#65533", html.replace("<![", "<! [")))
    parser.close()
    return parser.blocks


def block_features(blocks: list[Block]) -> list[list[str]]:
    """Return each block's feature names, based on its ancestors, text and position relative to the main container."""
    after_closing_flags = _after_closing_headings(blocks)
    main_container = _find_main_container(blocks, after_closing_flags)
    has_article = any(block.element.zones & CONTENT_TAGS for block in blocks)
    features = []
    for index, block in enumerate(blocks):
        element = block.element
        position = (
            "before"
            if index < main_container.first
            else "inside" if index < main_container.end else "after"
        )
        zone_type = (
            "furniture"
            if block.furniture
            else "content" if element.zones else f"bare/{has_article}"
        )
        link_bucket = (
            "no"
            if block.link_share == 0
            else "some" if block.link_share < 0.6 else "all"
        )
        features.append(
            [
                "block",
                f"tag {element.tag}",
                *(f"in {zone}" for zone in element.zones),
                *(f"beyond {zone}" for zone in element.outer_zones),
                *(f"title in {zone}" for zone in element.zones if element.tag == "h1"),
                f"setting {zone_type}",
                f"{position} bulk",
                f"{position} bulk, {zone_type}",
                f"{position} bulk, {element.tag}",
                f"child of bulk {element.enclosing(1) is main_container}",
                f"words {min((block.text.count(' ') + 1).bit_length(), 7)}",
                f"{link_bucket} links",
                f"{link_bucket} links, {element.tag}",
                f"last block {index == len(blocks) - 1}, {zone_type}",
                f"sentence {block.text[-1] in '.!?'}",
                f"notice {len(block.text) < _MAX_NOTICE_LENGTH and bool(_NOTICE.search(block.text))}, {position} bulk",
                f"after closing heading {after_closing_flags[index]}",
            ]
        )
    return features


def step_kinds(blocks: list[Block]) -> list[int]:
    """Return the transition type for each pair of adjacent blocks: 1 if they share a container, else 0."""
    return [
        int(prev.element.enclosing(1) is curr.element.enclosing(1))
        for prev, curr in pairwise(blocks)
    ]


def _after_closing_headings(blocks: list[Block]) -> list[bool]:
    """Flag each block that is inside a container starting with a closing heading such as "3 comments"."""
    section_end, flags = 0, []
    for index, block in enumerate(blocks):
        container = block.element.container
        if (
            container.first == index
            and "article" not in container.zones
            and _CLOSING_HEADING.fullmatch(block.text)
        ):
            section_end = max(section_end, container.end)
        flags.append(index < section_end)
    return flags


def _find_main_container(
    blocks: list[Block], after_closing_flags: list[bool]
) -> Element:
    """Return the container with the most non-link text, boosting the one that holds the title.

    Text counts fully towards its nearest multi-block container and at half weight towards the next one up. Boilerplate
    and text under a closing heading are heavily down-weighted.
    """
    weights = Counter()
    for block, is_after_closing in zip(blocks, after_closing_flags, strict=True):
        weight = (
            len(block.text)
            * (1 - block.link_share)
            * (0.01 if block.furniture or is_after_closing else 1)
        )
        weights[block.element.enclosing(1)] += weight
    for container, weight in list(weights.items()):
        weights[container.enclosing(container.end - container.first)] += weight / 2
    title = next(
        (
            block
            for block in reversed(blocks)
            if block.element.tag == "h1" and not block.furniture
        ),
        None,
    )
    if title is not None:
        weights[title.element.enclosing(1)] *= 4
    return max(weights, key=weights.get, default=Element(""))


def _element_zones(tag: str, attributes: dict[str, str | None]) -> set[str]:
    zones = {tag} & (CONTENT_TAGS | BOILERPLATE_TAGS)
    if attributes and tag != "body":
        names = _DESCRIPTIVE_NAME.sub(
            "", " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        )
        zones.update(
            filter(
                None,
                (
                    _ZONE_BY_KEYWORD.get(word.lower())
                    for word in _NAME_WORD.findall(names)
                ),
            )
        )
    return zones


class _BlockParser(HTMLParser):
    """Tracks the stack of open elements, tolerating missing and unmatched end tags. Plain inline markup is skipped."""

    def __init__(self) -> None:
        super().__init__()
        root = Element("")
        root.container = root
        self.blocks: list[Block] = []
        self._open = [root]
        self._open_tags: Counter[str] = Counter()
        self._unseen_from: Element | None = None
        self._in_link = self._after_break = False
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        is_hidden = (
            tag in NON_TEXT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._close_innermost()
        if tag == "a":
            self._in_link = "href" in attributes
        elif tag == "br":
            self._break_line()
        if tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or is_hidden or self._open_tags[tag]
        ):
            self._open_element(tag, _element_zones(tag, attributes))
            if is_hidden and not self._unseen_from:
                self._unseen_from = self._open[-1]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag == "a" or tag in _CONTAINER_TAGS:
            self._in_link = False
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen_from:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            self._link_chars += len(data.strip()) if self._in_link else 0

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two consecutive ones as a paragraph boundary."""
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = True

    def _open_element(self, tag: str, zones: set[str]) -> None:
        parent = self._open[-1]
        element = Element(
            tag,
            parent,
            parent.container,
            parent.zones | zones,
            parent.outer_zones,
            len(self.blocks),
        )
        if tag in CONTENT_TAGS and not parent.zones & {
            "aside",
            "footer",
            "nav",
            ".comments",
        }:
            element.zones, element.outer_zones = (
                frozenset(zones),
                parent.outer_zones | parent.zones,
            )
        if tag in _CONTAINER_TAGS:
            element.container = element
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close_innermost(self) -> str:
        element = self._open[-1]
        self._end_block()
        self._open.pop()
        self._open_tags[element.tag] -= 1
        element.end = len(self.blocks)
        if element is self._unseen_from:
            self._unseen_from = None
        return element.tag

    def _end_block(self) -> None:
        if self._unseen_from or not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._open[-1], min(self._link_chars / len(text), 1))
            )
        self._pieces, self._link_chars = [], 0
