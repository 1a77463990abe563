"""Parse an HTML page into lines of visible text, annotated with metadata from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain prose.
_PROSE_TAGS = HEADINGS | frozenset(
    "p li dt dd blockquote pre td th caption figcaption".split()
)
# Block-level elements, which start and end a line.
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """address article aside body br center details dialog div dl fieldset figure footer form header hgroup hr
    html legend main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
# Void elements, which have no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the extracted text.
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg template
    textarea title video""".split()
)
# Elements and ARIA roles that mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Class and id keywords that indicate ads or user comments, followed by those for boilerplate in general.
_AD_AND_COMMENT_WORDS = frozenset(
    "ad ads advert adverts advertisement comment comments disqus replies".split()
)
_BOILERPLATE_WORDS = _AD_AND_COMMENT_WORDS | frozenset(
    """advertising banner breadcrumb breadcrumbs consent cookie cookies foot footer header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related share sharing side sidebar social
    sponsor sponsored subscribe topbar widget""".split()
)
# Keywords that only describe position or layout.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block bottom box buttons col column container form inline inner item items js left
    links list main outer page panel post posts primary reader right secondary section signup site slot top unit
    user wrap wrapper""".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Python refuses to parse integers with thousands of digits. Truncated to eight, the code point is still out of range.
_OVERLONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{99})0*([0-9]{1,8})[0-9]*")
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class BoilerplateHint(IntEnum):
    """How strongly an element's own markup indicates that it is boilerplate."""

    NONE = 0
    # A class such as ``has-sidebar`` or ``side-effects``, where the other words may change the meaning.
    MENTIONED = 1
    # A class such as ``sidebar`` or ``related-posts``, a form, or an article's own header.
    NAMED = 2
    # A class such as ``ad`` or ``comments``, which rarely describes the topic of a section.
    FOREIGN = 3
    # An element or role with semantics defined by the HTML standard, such as ``nav``.
    DECLARED = 4


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: "Element | None"
    first: int = 0
    end: int = 0
    hint: BoilerplateHint = BoilerplateHint.NONE
    unread: bool = False
    in_link: bool = False
    # Among this element and its ancestors: the outermost article, the outermost prose element and the main element.
    article: "Element | None" = None
    prose: "Element | None" = None
    main: "Element | None" = None

    def holds(self, line: "Line") -> bool:
        return self.first <= line.number < self.end


class Line(NamedTuple):
    """The text between two block boundaries, with character references decoded and whitespace collapsed."""

    number: int
    text: str
    element: Element
    mostly_links: bool

    @property
    def kind(self) -> str | None:
        """The tag of the enclosing prose element, if any."""
        return self.element.prose and self.element.prose.tag


class Page(HTMLParser):
    """Parses possibly malformed HTML into its visible ``lines`` and its ``elements`` in document order."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element("", None)]
        self.lines: list[Line] = []
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._runs: list[tuple[str, Element]] = []
        self.feed(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", html))
        # An unterminated tag or comment consumes the remaining input, as in a browser. ``close`` would emit it
        # as text and rescan to the end of the page from every ``<`` it contains.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self._end_line()
        while self._current:
            self._close_current()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br":
                self._imply_ends(tag)
        if tag in _VOID_TAGS:
            return
        element = _build_element(
            tag, {name: value or "" for name, value in attrs}, self._current
        )
        element.first = len(self.lines)
        self.elements.append(element)
        self._current = element
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        elif self._current.tag in _BLOCK_TAGS and tag not in _SKIPPED_TAGS:
            # An unmatched inline end tag does not close the enclosing block.
            return
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_depth, 0):
            self._close_current()

    def handle_data(self, data: str) -> None:
        if not self._current.unread:
            self._runs.append((data, self._current))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, instead of raising like the base class."""
        return self.parse_bogus_comment(i, report)

    def _imply_ends(self, tag: str) -> None:
        if self._open_tags["p"] and not self._current.unread:
            self.handle_endtag("p")
        while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_current()

    def _close_current(self) -> None:
        self._current.end = len(self.lines)
        self._open_tags[self._current.tag] -= 1
        self._current = self._current.parent

    def _end_line(self) -> None:
        if not self._runs:
            return
        runs, self._runs = self._runs, []
        if text := " ".join("".join(data for data, _ in runs).split()):
            first_element = next(element for data, element in runs if data.strip())
            link_chars = sum(
                len(data.strip()) for data, element in runs if element.in_link
            )
            self.lines.append(
                Line(len(self.lines), text, first_element, link_chars > 0.6 * len(text))
            )


def _hint_from_names(names: str) -> BoilerplateHint:
    hint = BoilerplateHint.NONE
    for name in names.split():
        words = {word.lower() for word in _NAME_WORD.findall(name)} - _LAYOUT_WORDS
        if words and words <= _BOILERPLATE_WORDS:
            hint = max(
                hint,
                (
                    BoilerplateHint.FOREIGN
                    if words & _AD_AND_COMMENT_WORDS
                    else BoilerplateHint.NAMED
                ),
            )
        elif words & _BOILERPLATE_WORDS:
            hint = max(hint, BoilerplateHint.MENTIONED)
    return hint


def _hint_from_markup(
    tag: str, attrs: dict[str, str], parent: Element
) -> BoilerplateHint:
    # An article's own header may contain its headline. A nested article is treated as a user comment.
    is_article_header = tag == "header" and bool(parent.article or parent.main)
    is_nested = tag == "article" and bool(parent.article)
    if (
        (tag in _BOILERPLATE_TAGS and not is_article_header)
        or is_nested
        or attrs.get("role", "").lower() in _BOILERPLATE_ROLES
    ):
        return BoilerplateHint.DECLARED
    if is_article_header or tag == "form":
        return BoilerplateHint.NAMED
    is_code = bool(parent.prose) and parent.prose.tag == "pre"
    if not attrs or tag in ("html", "body", "main") or tag in HEADINGS or is_code:
        return BoilerplateHint.NONE
    # Ignore the id of an inline element: it is a link anchor, named after the topic.
    return _hint_from_names(
        f"{attrs.get('class', '')} {attrs.get('id', '') if tag in _BLOCK_TAGS else ''}"
    )


def _build_element(tag: str, attrs: dict[str, str], parent: Element) -> Element:
    element = Element(tag, parent, hint=_hint_from_markup(tag, attrs, parent))
    role = attrs.get("role", "").lower()
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    is_hidden = is_hidden or bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))
    if tag not in _BLOCK_TAGS and parent.prose:
        # Drop inline ads within prose. Weaker inline hints are ignored, as they do not describe the whole line.
        is_hidden, element.hint = (
            is_hidden or element.hint >= BoilerplateHint.FOREIGN,
            BoilerplateHint.NONE,
        )
    element.unread = parent.unread or is_hidden or tag in _SKIPPED_TAGS
    element.in_link = parent.in_link or (tag == "a" and "href" in attrs)
    element.prose = parent.prose or (element if tag in _PROSE_TAGS else None)
    element.article = parent.article or (element if "article" in (tag, role) else None)
    element.main = element if "main" in (tag, role) else parent.main
    return element
