"""Split an HTML page into text blocks annotated with features from the markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block zones: boilerplate, outside the article, on a page with no article markup, in the article.
FURNITURE, OUTSIDE, UNMARKED, ARTICLE = range(4)

BLOCKS_SCHEMA = (
    "array<struct<text: string, words: int, linked: int, zone: int, heading: int>>"
)

# HTML tags, grouped by how they affect text extraction.
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_IMPLICITLY_CLOSED_TAGS = set("dd dt li option p td th tr".split())
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}

# Tags and role, class and id keywords that commonly identify page sections.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement breadcrumb breadcrumbs comment comments consent
    contentinfo cookie cookies copyright disclaimer disqus footer gdpr masthead nav navbar
    newsletter pager pagination popup promo sidebar signup sponsored subscribe toolbar topbar
    widget""".split()
)
# These can also be article topics, so they indicate boilerplate only in names with no unknown words.
_AMBIGUOUS_WORDS = set(
    """advertising alert banner complementary dialog discussion foot header menu modal navigation
    notice recommended related replies reply share sharing side social sponsor""".split()
)
_LAYOUT_WORDS = set(
    """area articles bar block body bottom box button buttons col column container form global
    icons info inner item items left legal link links list media mobile outer page panel posts
    primary privacy reader right secondary section site slot stories text thread top unit user wrap
    wrapper""".split()
)
_ARTICLE_WORDS = set("article articlebody entry post story".split())
_MAIN_WORDS = set("content main".split())
_KNOWN_WORDS = (
    _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS | _LAYOUT_WORDS | _ARTICLE_WORDS | _MAIN_WORDS
)
_STATE_PREFIXES = ("has-", "no-", "with-", "is-", "tag-", "category-")
_STATE_SUFFIXES = ("-open", "-closed", "-enabled", "-disabled", "-free")
# A whole page may be wrapped in a form, or in an element named after its boilerplate's position.
_WRAPPER_WORDS = set("form layout left right wrap wrapper".split())

_NO_CUE, _MAIN_CUE, _ARTICLE_CUE, _FURNITURE_CUE = range(4)
_MIN_ARTICLE_WORDS = 25
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integers with thousands of digits; eight digits already exceed every code point.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class _Region:
    """An element with a content or boilerplate cue, and its word counts."""

    parent: _Region | None
    cue: int
    is_header: bool = False
    may_wrap: bool = False
    words: int = 0
    # Word count excluding links, headings and nested boilerplate.
    prose: int = 0
    has_headline: bool = False
    has_article: bool = False


@dataclass(frozen=True)
class _Element:
    """An open element and the state its children inherit."""

    tag: str
    region: _Region
    unseen: bool = False
    linked: bool = False
    heading: int = 0


def split_blocks(html: str) -> list[dict]:
    """Split the visible text at block element boundaries, in document order.

    Each block has its ``text``, word count (``words``), linked word count (``linked``), ``zone``
    and ``heading`` level (0 for non-headings). Malformed HTML is accepted, as in a browser.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html))
    parser.close()
    return parser.finish()


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._regions = [_Region(None, _NO_CUE)]
        self._open = [_Element("", self._regions[0])]
        self._open_tags = Counter()
        self._parts = []
        self._linked = 0
        self._blocks = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
            return
        if tag not in _INLINE_TAGS:
            innermost = self._open[-1].tag
            if (
                innermost == "p"
                and tag not in _IGNORED_TAGS
                or innermost == tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.handle_endtag(innermost)
            self._end_block()
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag != "br":
            self._end_block()
        while self._open_tags[tag]:
            if self._open[-1].tag not in _INLINE_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if self._open[-1].linked:
                self._linked += len(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> list[dict]:
        self._end_block()
        page, *regions = self._regions
        for region in reversed(regions):
            region.parent.words += region.words
            region.parent.has_headline |= region.has_headline
            if region.cue != _FURNITURE_CUE:
                region.parent.prose += region.prose
                region.parent.has_article |= region.prose > 0
        for region in regions:
            if region.cue == _FURNITURE_CUE and _wraps_article(region, page):
                region.cue = _NO_CUE
            region.cue = max(region.cue, region.parent.cue)
        cues = [_get_block_cue(block, region) for block, region in self._blocks]
        words_by_cue = Counter()
        for (block, _), cue in zip(self._blocks, cues):
            words_by_cue[cue] += (block["words"] - block["linked"]) * (
                cue != _FURNITURE_CUE
            )
        # A cue that covers very little of the text marks a title or a teaser, not the article.
        content_cues = [
            cue
            for cue in (_ARTICLE_CUE, _MAIN_CUE)
            if 10 * words_by_cue[cue] > words_by_cue.total()
        ]

        def get_zone(cue: int) -> int:
            if cue == _FURNITURE_CUE:
                return FURNITURE
            return (
                (ARTICLE if cue >= content_cues[0] else OUTSIDE)
                if content_cues
                else UNMARKED
            )

        return [
            block | {"zone": get_zone(cue)}
            for (block, _), cue in zip(self._blocks, cues)
        ]

    def _element(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        region = self._open[-1].region
        if tag not in _INLINE_TAGS and tag not in ("html", "body"):
            names = _extract_label_words(attrs) | {tag}
            if cue := _classify_element(tag, names):
                region = _Region(
                    region, cue, "header" in names, bool(names & _WRAPPER_WORDS)
                )
                self._regions.append(region)
        hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style") or "")
        return _Element(
            tag,
            region,
            unseen=parent.unseen or tag in _IGNORED_TAGS or bool(hidden),
            linked=parent.linked or tag == "a" and "href" in attrs,
            heading=_HEADING_LEVELS.get(tag, parent.heading),
        )

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            element = self._open[-1]
            element.region.words += len(words)
            element.region.has_headline |= element.heading == 1
            block = {
                "text": " ".join(words),
                "words": len(words),
                "linked": min(self._linked, len(words)),
                "heading": element.heading,
            }
            element.region.prose += (
                0 if element.heading else block["words"] - block["linked"]
            )
            self._blocks.append((block, element.region))
        self._parts, self._linked = [], 0


def _wraps_article(region: _Region, page: _Region) -> bool:
    """Return whether word counts suggest a region marked as boilerplate contains the article."""
    if region.has_headline and 2 * region.words > page.words:
        return True
    has_most_prose = region.prose > max(2 * page.prose, _MIN_ARTICLE_WORDS)
    return (
        (region.may_wrap or region.has_article)
        and has_most_prose
        and not page.has_article
    )


def _get_block_cue(block: dict, region: _Region) -> int:
    """Return the region's cue, or its parent's cue for a heading in an article's header."""
    if (
        region.is_header
        and block["heading"]
        and region.parent.cue in (_MAIN_CUE, _ARTICLE_CUE)
    ):
        return region.parent.cue
    return region.cue


def _extract_label_words(attrs: dict[str, str | None]) -> set[str]:
    """Extract words from class, id, role and itemprop values, skipping possible topic words."""
    names = set()
    for attribute in ("class", "id", "role", "itemprop"):
        for label in (attrs.get(attribute) or "").split():
            if not (
                label.startswith(_STATE_PREFIXES) or label.endswith(_STATE_SUFFIXES)
            ):
                parts = {part.lower() for part in _NAME_PARTS.findall(label)}
                if not parts <= _KNOWN_WORDS:
                    # Ids are often generated from headings, so any word in an id may be a topic.
                    parts -= _AMBIGUOUS_WORDS | (
                        _BOILERPLATE_WORDS if attribute == "id" else set()
                    )
                names |= parts
    return names


def _classify_element(tag: str, names: set[str]) -> int:
    if (
        tag in _BOILERPLATE_TAGS
        or names & _BOILERPLATE_WORDS
        or names & _AMBIGUOUS_WORDS
    ):
        return _FURNITURE_CUE
    if tag == "p" or tag in _HEADING_LEVELS:
        return _NO_CUE
    if names & _ARTICLE_WORDS:
        return _ARTICLE_CUE
    return _MAIN_CUE if names & _MAIN_WORDS else _NO_CUE
