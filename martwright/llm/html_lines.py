"""Parse HTML into lines of text using the standard library's event-based parser.

A line corresponds to one rendered block, regardless of line breaks in the source. The parser
tracks only the stack of open elements and does not build a DOM tree.
"""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# Region id for lines outside any container element.
WHOLE_PAGE = 0

# Elements that begin and end a block of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements with no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable text.
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Container elements that define a region, ranked by how strongly they indicate main content.
_REGION_PRIORITY = {"div": 0, "section": 0, "td": 0, "main": 1, "article": 2}
# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies search share sidebar
    social sponsor sponsored subscribe""".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Classes such as has-sidebar describe a page's layout or subject, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Decimal character references this long are invalid and may exceed Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Line(NamedTuple):
    """A block of text with its tag count and enclosing page region.

    Boilerplate blocks, such as menus, adverts and comments, count as markup and have no text.
    """

    text: str
    tags: int
    link_chars: int
    region: int
    standing: int


def parse_lines(html: str) -> list[Line]:
    """Parse HTML into lines in document order, tolerating malformed markup."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.lines


class _Element(NamedTuple):
    tag: str = ""
    unread: bool = False
    link: bool = False
    furniture: bool = False
    region: int = WHOLE_PAGE
    standing: int = 0


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._regions = count(WHOLE_PAGE + 1)
        self._texts: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        elif tag == "br":
            self._texts.append(" ")
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._pop()
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(self._describe(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unread and not element.furniture:
            self._texts.append(data)
            self._link_chars += len(data.strip()) * element.link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_line(self) -> None:
        text = " ".join("".join(self._texts).split())
        element = self._open[-1]
        if text or element.furniture:
            region_fields = element.region, element.standing
            self.lines.append(Line(text, self._tags, self._link_chars, *region_fields))
            self._tags = 0
        self._texts.clear()
        self._link_chars = 0

    def _describe(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        kind = "main" if attrs.get("role") == "main" else tag
        region, priority = parent.region, parent.standing
        # All elements nested in an article share the article's region.
        if kind in _REGION_PRIORITY and (
            priority == 0 or _REGION_PRIORITY[kind] > priority
        ):
            region = next(self._regions)
            priority = _REGION_PRIORITY[kind]
        is_boilerplate = kind not in ("html", "body", "main") and (
            parent.furniture
            or _is_boilerplate(tag, attrs, priority == _REGION_PRIORITY["article"])
        )
        is_skipped = parent.unread or tag in _SKIPPED_TAGS or _is_hidden(attrs)
        is_link = parent.link or (tag == "a" and "href" in attrs)
        return _Element(tag, is_skipped, is_link, is_boilerplate, region, priority)


def _is_boilerplate(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    markers = {tag} & _BOILERPLATE_TAGS
    if attrs:
        attr_text = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        words = _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", attr_text))
        markers |= _BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
    if in_article:
        # A header inside an article holds the headline, so it is not boilerplate.
        markers.discard("header")
    return bool(markers)


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(
        " ", ""
    )
