"""Parse a web page into *lines*, one per text block, using parser events so that minified pages also work.

Each line references its element, and each element its ``box``: the nearest enclosing element that is outside the
normal text flow (unlike a paragraph or section). Markup that suggests boilerplate, such as a menu, ad or comment, gives
an element a penalty factor, ``doubt``. It drops nothing here: the text must be that many times denser to be selected.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag categories.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
ROOT_TAGS = {"", "html", "body"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_GROUPING_TAGS = set("dl ol section table tbody tfoot thead tr ul".split())
_TEXT_TAGS = (_PROSE_TAGS - _GROUPING_TAGS) | _INLINE_TAGS | {"td", "th"}
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = dict(
    li={"li"},
    dd={"dd", "dt"},
    dt={"dd", "dt"},
    td={"td", "th", "tr"},
    th={"td", "th", "tr"},
    tr={"tr"},
)

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_HEADER_WORDS = set("banner header masthead".split())
_ADVERT_WORDS = set("ad ads advert advertisement adverts sponsor sponsored".split())
_BOILERPLATE_WORDS = (
    _HEADER_WORDS
    | _ADVERT_WORDS
    | set(
        "alert breadcrumb breadcrumbs comment comments consent cookie cookies copyright footer menu modal nav navbar "
        "navigation newsletter notice pagination popup promo related replies reply share sidebar signup social "
        "subscribe toolbar widget".split()
    )
)
# Class name prefixes and suffixes that describe an element's topic or state rather than its purpose.
_QUALIFIER_WORDS = set("category has no tag with without".split())
_STATE_WORDS = set("closed disabled enabled layout open".split())
# Labels that introduce boilerplate, matched against the entire text.
_BOILERPLATE_LABEL = re.compile(
    r"(\d+ |reader |user )?(comments?|replies)( ?\(\d+\))?:?|leave a (comment|reply)|advertisement|sponsored( content)?"
    r"|related (articles|posts|stories)|share this( article| post| story)?:?",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Python rejects very long integer strings. Eight significant digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Penalties for a class/id keyword, a label or teaser structure, and explicit boilerplate markup, respectively.
_HINTED = 8.0
_ANNOUNCED = 100.0
_DECLARED = 10_000.0


@dataclass(eq=False)
class Element:
    """An HTML element and its inherited state. For prose elements, ``holder`` is the nearest non-prose ancestor.

    ``lines`` counts the lines from ``first_line`` to ``last_line``; ``plain_lines`` excludes penalized descendants.
    """

    tag: str
    parent: Element | None = None
    names: str = ""
    is_unseen: bool = False
    is_link: bool = False
    is_header: bool = False
    is_furniture: bool = False
    may_be_wrapper: bool = False
    own_doubt: float = 1.0
    doubt: float = 1.0
    article: Element | None = None
    holder: Element | None = None
    box: Element | None = None
    has_headline: bool = False
    has_paragraph: bool = False
    first_line: int = sys.maxsize
    last_line: int = -1
    lines: int = 0
    plain_lines: int = 0
    chars: int = 0
    link_chars: int = 0
    has_twin: bool = False
    in_region: bool | None = None

    @property
    def kind(self) -> tuple:
        """Grouping key shared by siblings with similar markup, such as the sections of one article."""
        return self.parent, self.tag, self.names

    def lies_in(self, regions: set[Element]) -> bool:
        """Return whether this element or an ancestor is in ``regions``. Cached, because pages can be deeply nested."""
        path, element = [], self
        while element and element.in_region is None and element not in regions:
            path.append(element)
            element = element.parent
        in_region = element is not None and (element in regions or element.in_region)
        for visited in path:
            visited.in_region = in_region
        return in_region


@dataclass(frozen=True)
class Line:
    """A block of text. ``tags`` is the number of tags since the previous line."""

    text: str
    links: int
    link_chars: int
    has_own_words: bool
    tags: int
    element: Element


def read_lines(html: str) -> list[Line]:
    """Return a page's visible lines in order, with character references decoded and whitespace collapsed."""
    reader = _LineReader()
    reader.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    reader.close()
    _classify_elements(reader.elements, reader.lines)
    return reader.lines


class _LineReader(HTMLParser):
    """Parser that collects the ``lines`` and ``elements`` of one page, listing parents before their children."""

    def __init__(self):
        super().__init__()
        self.elements, self.lines = [Element("")], []
        self._open, self._blocks, self._open_tags = (
            self.elements[:],
            self.elements[:],
            Counter(),
        )
        self._pieces = []
        self._links = 0
        self._link_chars = 0
        self._has_own_words = False
        self._tags, self._follows_break = 0, False

    def close(self) -> None:
        super().close()
        self._end_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break()
        elif (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._open[-1].is_unseen
        ):
            self._end_line()
            while (
                block_tag := self._blocks[-1].tag
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(block_tag, ()):
                self._close(block_tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            element = _create_element(tag, dict(attrs), self._open[-1])
            if element.own_doubt > 1 or not (tag in _INLINE_TAGS or element.is_unseen):
                self._end_line()
                self._blocks.append(element)
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            self._links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if self._open[-1].is_unseen:
            return
        self._pieces.append(data)
        self._follows_break &= data.isspace()
        if self._open[-1].is_link:
            self._link_chars += len(data.strip())
        else:
            self._has_own_words = self._has_own_words or any(map(str.isalnum, data))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The standard parser raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def _break(self) -> None:
        """Treat a single ``<br>`` as a space and two consecutive ones as a paragraph break."""
        if self._follows_break:
            self._end_line()
        self._pieces.append(" ")
        self._follows_break = True

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._blocks[-1]:
                self._end_line()
                self._blocks.pop()
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_stats = self._links, self._link_chars, self._has_own_words
            self.lines.append(Line(text, *link_stats, self._tags, self._blocks[-1]))
            self._tags = 0
        self._pieces, self._links, self._link_chars, self._has_own_words = (
            [],
            0,
            0,
            False,
        )


def _create_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    element = Element(tag, parent)
    element.is_unseen = parent.is_unseen or tag in _HIDDEN_TAGS
    element.is_link = "href" in attributes or (parent.is_link and tag in _INLINE_TAGS)
    hints = (
        _read_attributes(element, attributes)
        if attributes and tag not in ROOT_TAGS and tag != "main"
        else set()
    )
    in_article = parent.article is not None and parent.article.tag == "article"
    # Per the HTML standard, articles grouped in their own container inside another article are comments on it.
    is_comment = tag == "article" and in_article and parent is not parent.article
    if parent.article and (tag == "header" or (hints and hints <= _HEADER_WORDS)):
        element.is_header = True
    elif (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or hints & _ADVERT_WORDS
    ):
        element.own_doubt, element.may_be_wrapper = (
            _DECLARED,
            tag not in _BOILERPLATE_TAGS and "role" not in attributes,
        )
    elif is_comment or _BOILERPLATE_LABEL.fullmatch(attributes.get("aria-label") or ""):
        element.own_doubt, element.may_be_wrapper = _ANNOUNCED, is_comment
    elif hints or tag == "form":
        element.own_doubt, element.may_be_wrapper = (
            _HINTED,
            not hints or not hints <= _HEADER_WORDS,
        )
    element.holder = (
        (parent.holder or parent) if tag in _PROSE_TAGS or tag in _INLINE_TAGS else None
    )
    is_article = tag in ("article", "main") or attributes.get("role") == "main"
    element.article = element if is_article and not in_article else parent.article
    return element


def _read_attributes(element: Element, attributes: dict[str, str | None]) -> set[str]:
    """Update an element from its attributes and return the boilerplate keywords found in its class and id."""
    classes, element_id, style = (
        attributes.get(key) or "" for key in ("class", "id", "style")
    )
    # The id of a section within an article describes its topic, whereas a div's id describes its purpose.
    element_id = (
        ""
        if element.tag == "section" and element.parent.tag not in ROOT_TAGS
        else element_id
    )
    element.names = re.sub(
        "[0-9]+", "", classes or (element_id if element.tag == "div" else "")
    )
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(style)
    )
    element.is_unseen |= bool(is_hidden)
    is_text = element.tag in _INLINE_TAGS or element.tag in HEADING_TAGS
    return _name_words(f"{classes} {element_id}") & (
        _ADVERT_WORDS if is_text else _BOILERPLATE_WORDS
    )


def _name_words(names: str) -> set[str]:
    tokenized = (
        re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())
        for name in names.split()
    )
    relevant = (
        words
        for words in tokenized
        if words and words[0] not in _QUALIFIER_WORDS and words[-1] not in _STATE_WORDS
    )
    return {word for words in relevant for word in words}


def _classify_elements(elements: list[Element], lines: list[Line]) -> None:
    """Aggregate content statistics, then assign a penalty and a box to each element that contains text."""
    _aggregate_element_stats(elements, lines)
    root = elements[0].box = elements[0]
    kind_counts = Counter(
        element.kind
        for element in elements
        if element.plain_lines and not element.holder
    )
    for element in (element for element in elements[1:] if element.lines):
        parent = element.parent
        first_line = lines[element.first_line]
        element.has_twin = kind_counts[element.kind] > 1
        if root.has_headline and _is_teaser(element, first_line):
            element.own_doubt = max(element.own_doubt, _ANNOUNCED)
        element.doubt = min(parent.doubt * element.own_doubt, _DECLARED**2)
        element.is_furniture = parent.is_furniture or element.own_doubt == _DECLARED
        element.box = parent.box if _is_in_text_flow(element, first_line) else element


def _aggregate_element_stats(elements: list[Element], lines: list[Line]) -> None:
    """Aggregate line statistics bottom-up. A possible article wrapper that contains the headline loses its penalty."""
    for index, line in enumerate(lines):
        line.element.first_line, line.element.last_line = (
            min(line.element.first_line, index),
            index,
        )
        line.element.lines += 1
        line.element.plain_lines += 1
        line.element.chars += len(line.text)
        line.element.link_chars += line.link_chars
    for element in (element for element in reversed(elements[1:]) if element.lines):
        parent = element.parent
        element.has_headline |= element.tag in ("h1", "main")
        if element.may_be_wrapper and element.has_headline:
            element.own_doubt = 1
        if _has_boilerplate_label(element, lines[element.first_line]):
            element.own_doubt = max(element.own_doubt, _ANNOUNCED)
        parent.has_headline |= element.has_headline and element.own_doubt == 1
        parent.has_paragraph |= element.tag == "p"
        parent.plain_lines += element.plain_lines * (element.own_doubt == 1)
        parent.first_line = min(parent.first_line, element.first_line)
        parent.last_line = max(parent.last_line, element.last_line)
        parent.lines += element.lines
        parent.chars += element.chars
        parent.link_chars += element.link_chars


def _is_in_text_flow(element: Element, first_line: Line) -> bool:
    """Return whether an element is part of the surrounding text, rather than a box that is scored separately."""
    tag, parent = element.tag, element.parent
    if element.own_doubt > 1 or (
        parent.is_header and first_line.element.tag not in HEADING_TAGS
    ):
        return False
    if tag == "p":
        return first_line.has_own_words or first_line.links < 2
    if tag in _TEXT_TAGS or element.is_header:
        return True
    is_grouping = tag in _GROUPING_TAGS or (
        tag == "article" and element.article is not element
    )
    is_paragraph = element.lines == 1 and not parent.has_paragraph
    is_repeated = element.has_twin and (
        is_paragraph or first_line.element.tag in HEADING_TAGS
    )
    return (is_grouping or is_repeated) and 2 * element.link_chars <= element.chars


def _has_boilerplate_label(element: Element, first_line: Line) -> bool:
    """Return whether an element is a section with a heading like "Comments" or a div labeled like "Advertisement"."""
    if element.has_headline or element.tag in ROOT_TAGS or element is element.article:
        return False
    is_section = (
        first_line.element.tag in HEADING_TAGS and first_line.element.holder is element
    )
    is_text_div = element.tag == "div" and element is first_line.element
    return (is_section or is_text_div) and bool(
        _BOILERPLATE_LABEL.fullmatch(first_line.text)
    )


def _is_teaser(element: Element, first_line: Line) -> bool:
    """Return whether an element is one of several sibling articles and its heading links to another page."""
    if element.tag != "article" or not element.has_twin or element.has_headline:
        return False
    return (
        first_line.element.tag in HEADING_TAGS
        and first_line.links > 0
        and not first_line.has_own_words
    )
