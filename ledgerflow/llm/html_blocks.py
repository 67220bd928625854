"""Split an HTML page into blocks of visible text, annotated with features from the markup."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)

# Start tags that implicitly close an element whose end tag was omitted.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class or id keywords used to classify elements.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = _BOILERPLATE_TAGS | frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
    disclaimer discussion disqus foot gdpr login masthead menubar modal navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond responses search
    share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar
    widget""".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Modifier names such as "has-comments" or "tag-social" don't describe the element's own role.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,}")
_UNFINISHED_MARKUP = re.compile("<[A-Za-z/!?]")

# Main container scoring weights, relative to text in an element's direct child blocks: one for
# text that is a sibling of an h1, and one for text nested a level deeper.
_BESIDE_TITLE, _ONE_LEVEL_DOWN = 2.0, 0.6


class Block(NamedTuple):
    """A run of text between block-level tags.

    ``parent`` identifies the parent of the block's element, and ``steps`` is the tree distance from
    the previous block. ``in_furniture`` flags boilerplate, and ``in_core`` flags the main
    container: the element with the most non-link text.
    """

    text: str
    tag: str
    link_share: float
    parent: int
    steps: int
    in_furniture: bool = False
    in_article: bool = False
    in_content: bool = False
    in_core: bool = False
    has_article: bool = False

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


_EMPTY_BLOCK = Block("", "", 0.0, 0, 0)


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    number: int
    outer: _Element | None
    first_block: int
    end_block: int = 0
    purpose: str | None = None
    is_block: bool = True
    is_unseen: bool = False
    is_link: bool = False
    region: str | None = None

    @property
    def block(self) -> _Element:
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self if self.is_block else self.outer


class _ContentStats:
    """Per-element text statistics, computed from prefix sums over the page's blocks."""

    def __init__(self, blocks: list[Block]) -> None:
        self._prose = [0, *accumulate(block.prose for block in blocks)]
        self._titles = [0, *accumulate(block.tag == "h1" for block in blocks)]

    def share(self, element: _Element) -> float:
        """Return the fraction of the page's non-link text that is inside the element."""
        element_chars = (
            self._prose[element.end_block] - self._prose[element.first_block]
        )
        return element_chars / (self._prose[-1] or 1)

    def has_title(self, element: _Element) -> bool:
        """Return whether the element contains an ``h1``."""
        return self._titles[element.end_block] > self._titles[element.first_block]


def split_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # Unlike browsers, HTMLParser fails on unknown marked sections and overlong numeric references.
    parser.feed(
        _OVERLONG_CHAR_REF.sub(
            "&#0", html.removeprefix("\ufeff").replace("<![", "<!-[")
        )
    )
    parser.close()
    blocks = parser.blocks

    def build_block_mask(elements: Iterable[_Element]) -> list[bool]:
        depth_deltas = [0] * (len(blocks) + 1)
        for element in elements:
            depth_deltas[element.first_block] += 1
            depth_deltas[element.end_block] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]

    boilerplate_mask = build_block_mask(
        _find_boilerplate(parser.marked["furniture"], blocks)
    )
    content_blocks = [
        _EMPTY_BLOCK if masked else block
        for block, masked in zip(blocks, boilerplate_mask, strict=True)
    ]
    articles = _find_articles(parser.marked, content_blocks, parser.owners)
    regions = (
        articles,
        parser.marked["content"],
        _find_main_container(content_blocks, parser.owners),
    )
    flagged_blocks = zip(
        blocks, boilerplate_mask, *map(build_block_mask, regions), strict=True
    )
    return [
        Block(*block[:5], *flags, bool(articles)) for block, *flags in flagged_blocks
    ]


def _find_boilerplate(
    candidates: list[_Element], blocks: list[Block]
) -> Iterator[_Element]:
    """Yield the boilerplate elements among the candidates, skipping page wrappers.

    A form or "sidebar-layout" that contains the title and most of the text is not boilerplate.
    """
    stats = _ContentStats(blocks)
    for element in candidates:
        wraps_page = stats.has_title(element) and stats.share(element) > 0.5
        if element.tag in _BOILERPLATE_TAGS - {"form"} or not wraps_page:
            yield element


def _find_main_container(blocks: list[Block], owners: list[_Element]) -> list[_Element]:
    """Return the element with the highest non-link text score as a list, empty without blocks."""
    title_parents = {owner.outer for owner in owners if owner.tag == "h1"}
    scores: Counter[_Element] = Counter()
    for block, owner in zip(blocks, owners, strict=True):
        container = owner.outer or owner
        scores[container] += block.prose * (
            _BESIDE_TITLE if container in title_parents else 1
        )
        scores[container.outer or container] += block.prose * _ONE_LEVEL_DOWN
    return [element for element, _ in scores.most_common(1)]


def _find_articles(
    elements_by_purpose: dict[str, list[_Element]],
    blocks: list[Block],
    owners: list[_Element],
) -> list[_Element]:
    """Return the elements marked up as the page's article, plus the preceding title if needed.

    Teasers and comments also use article markup, so prefer articles that contain the title, then
    those with over a quarter of the text, and only then fall back to the main region.
    """
    stats = _ContentStats(blocks)
    for elements in (elements_by_purpose["article"], elements_by_purpose["main"]):
        if titled_elements := list(filter(stats.has_title, elements)):
            return titled_elements
        if large_elements := [
            element for element in elements if stats.share(element) > 0.25
        ]:
            titles = [
                owner
                for owner in owners[: large_elements[0].first_block]
                if owner.tag == "h1"
            ]
            return large_elements + titles[-1:]
    return []


class _BlockParser(HTMLParser):
    """Collects text ``blocks``, their elements (``owners``) and elements by purpose (``marked``)."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.owners: list[_Element] = []
        self.marked: dict[str, list[_Element]] = defaultdict(list)
        self._open = [_Element("", 0, None, 0)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._elements = 0
        # Block-level nesting depths: current, at the previous block, and the minimum since then.
        self._depth = self._last_depth = self._least_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].is_unseen:
            self._end_block()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block.tag, ()):
            self.handle_endtag(self._open[-1].block.tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        self._elements += 1
        element = _Element(tag, self._elements, parent.block, len(self.blocks))
        element.purpose = _classify_element(tag, attributes, parent.region)
        # Custom element layout depends on CSS, so treat those with a known purpose as block-level.
        element.is_block = tag in _BLOCK_TAGS or (
            "-" in tag and element.purpose is not None
        )
        element.is_unseen = (
            parent.is_unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        )
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        is_region = (
            element.purpose in ("article", "main") and parent.region != "article"
        )
        element.region = element.purpose if is_region else parent.region
        if element.is_block and not element.is_unseen:
            self._end_block()
            element.first_block = len(self.blocks)
        self._depth += element.is_block
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) * self._open[-1].is_link

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, don't emit the partial markup as text.
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            super().close()
        while self._open:
            self._close_innermost()

    def _close_innermost(self) -> str:
        element = self._open[-1]
        if element.is_block and not element.is_unseen:
            self._end_block()
            element.end_block = len(self.blocks)
            if element.purpose:
                self.marked[element.purpose].append(element)
        self._depth -= element.is_block
        self._least_depth = min(self._least_depth, self._depth)
        self._open_tags[self._open.pop().tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            owner = self._open[-1].block
            link_density = min(self._link_chars / len(text), 1.0)
            tree_distance = self._last_depth + self._depth - 2 * self._least_depth
            parent_id = (owner.outer or owner).number
            self.blocks.append(
                Block(text, owner.tag, link_density, parent_id, tree_distance)
            )
            self.owners.append(owner)
            self._last_depth = self._least_depth = self._depth
        self._parts, self._link_chars = [], 0


def _classify_element(
    tag: str, attributes: dict[str, str], region: str | None
) -> str | None:
    """Classify an element as "furniture" (boilerplate), "article", "main", "content" or None."""
    if tag in ("html", "body"):
        return None
    words = set(tag.split("-")) if "-" in tag or tag in _BOILERPLATE_TAGS else set()
    # Ignore heading ids, which are anchor slugs derived from the heading text.
    for name in attributes.keys() & (
        {"class"} if tag in _HEADING_TAGS else {"class", "id", "role"}
    ):
        words.update(
            map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", attributes[name])))
        )
    if region or words & {"article", "entry", "post", "story"}:
        words.discard("header")
    if words & _BOILERPLATE_WORDS:
        return "furniture"
    declared_roles = {tag, attributes.get("role"), attributes.get("itemprop")}
    if declared_roles & {"article", "main", "articleBody"}:
        return "article" if "article" in declared_roles else "main"
    return "content" if words & _CONTENT_WORDS else None


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE.search(style))
