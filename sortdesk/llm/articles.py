"""Article extraction from the lines that remain after page diffing.

Diffing cannot detect boilerplate that varies between pages, such as ads and comments, so the remaining lines are
filtered by their markup. Class names are a weak signal: the article is located first, and neither it nor its
ancestors are removed based on a name. A section within it is removed only if it also has no prose of its own.
"""

from collections import Counter
from collections.abc import Collection, Iterable
from itertools import accumulate

from sortdesk.llm.html_lines import HEADINGS, Element, BoilerplateHint, Line, Page

# Lines with at least this many characters are treated as sentences rather than labels.
MIN_SENTENCE_CHARS = 25
# Text scores are multiplied by this inside an article element, and divided by it under each boilerplate name.
_MARKUP_WEIGHT = 4


class _CharCounts:
    """Per-element character counts for a subset of a page's lines, backed by prefix sums."""

    def __init__(self, page: Page, lines: Iterable[Line]) -> None:
        line_lengths = {line.number: len(line.text) for line in lines}
        self._before = [
            0,
            *accumulate(
                line_lengths.get(number, 0) for number in range(len(page.lines))
            ),
        ]

    def __getitem__(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.first]


def select_content_lines(page: Page) -> list[Line]:
    """Return the candidate article lines, before the article is located.

    Link-heavy lines are kept only in an article's body text. An element with a boilerplate name is retained if it
    is or contains a heading, an article, an article section or the main element, or if it is outside any article
    and contains paragraphs.
    """
    paragraphs = (
        line
        for line in page.lines
        if line.kind == "p" and is_sentence(line) and not line.element.article
    )
    paragraph_counts = Counter(line.element.prose.parent for line in paragraphs)
    wrappers = {block for block, count in paragraph_counts.items() if count > 1}
    for element in reversed(page.elements):
        is_semantic = element in (element.article, element.main) or (
            element.tag == "section" and element.article
        )
        if is_semantic or element.tag in HEADINGS or element in wrappers:
            wrappers |= {element, element.parent}
    flagged = (
        element for element in page.elements if element.hint >= BoilerplateHint.NAMED
    )
    boilerplate = _with_descendants(
        page,
        (e for e in flagged if e.hint == BoilerplateHint.DECLARED or e not in wrappers),
    )
    candidate_lines = (line for line in page.lines if line.element not in boilerplate)
    return [
        line for line in candidate_lines if is_body_text(line) or not line.mostly_links
    ]


def is_body_text(line: Line) -> bool:
    """Return whether the markup identifies a line as article body text."""
    return bool(line.element.article and line.element.prose)


def is_sentence(line: Line) -> bool:
    """Return whether a line is a non-heading that is long enough to be a sentence or ends with a period."""
    return line.kind not in HEADINGS and (
        len(line.text) >= MIN_SENTENCE_CHARS or line.text.endswith(".")
    )


def select_article_lines(
    page: Page, content_lines: list[Line], deleted_numbers: Collection[int] = ()
) -> list[Line]:
    """Extract the article from the output of :func:`select_content_lines`, excluding lines deleted by diffing."""
    remaining_lines = [
        line for line in content_lines if line.number not in deleted_numbers
    ]
    if not remaining_lines:
        return []
    main_element = _find_main_element(page, remaining_lines)
    headline = _find_headline(remaining_lines, main_element)
    anchor_lines = [
        line
        for line in (headline, next(filter(main_element.holds, remaining_lines)))
        if line
    ]
    flagged = (
        e for e in page.elements if e.hint and not any(map(e.holds, anchor_lines))
    )
    text_chars = _CharCounts(
        page, (line for line in page.lines if line.kind not in HEADINGS)
    )
    prose_chars = _CharCounts(page, filter(_is_prose, remaining_lines))
    boilerplate = _with_descendants(
        page,
        (
            e
            for e in flagged
            if not _may_be_section(e) or text_chars[e] and not prose_chars[e]
        ),
    )
    filtered_lines = [
        line for line in remaining_lines if line.element not in boilerplate
    ]

    root = main_element.article or main_element.main
    if not root:
        required = [
            line.number
            for line in filtered_lines
            if line in anchor_lines or line.kind or is_sentence(line)
        ]
        root = main_element if headline else page.elements[0]
        first = min(required, default=0)
        last = max(required, default=0)
        while root.first > first or root.end <= last:
            root = root.parent
    return list(filter(root.holds, filtered_lines))


def _with_descendants(page: Page, elements: Iterable[Element]) -> set[Element]:
    result = set(elements)
    for element in page.elements:
        if element.parent in result:
            result.add(element)
    return result


def _find_main_element(page: Page, lines: list[Line]) -> Element:
    """Return the article element or paragraph block with the most text, weighted by its markup."""
    weights = {None: 1.0}
    for element in page.elements:
        weights[element] = weights[element.parent] / _MARKUP_WEIGHT ** max(
            element.hint - BoilerplateHint.MENTIONED, 0
        )
    scores, h1_blocks = Counter(), set()
    for line in lines:
        block = line.element.article or (
            line.element.prose.parent if line.element.prose else line.element
        )
        while not block.holds(line):
            block = block.parent
        scores[block] += (
            len(line.text) * weights[block] * (_MARKUP_WEIGHT if block.article else 1)
        )
        if line.kind == "h1":
            h1_blocks.add(block)
    return max(
        scores,
        key=lambda e: (
            e in h1_blocks and bool(e.article),
            scores[e] * (1 + (e in h1_blocks)),
        ),
    )


def _find_headline(lines: list[Line], main_element: Element) -> Line | None:
    """Return the element's highest-level heading if it is an article or starts with a heading.

    Otherwise, fall back to the last ``h1`` in or before it.
    """
    if main_element.article or next(filter(main_element.holds, lines)).kind in HEADINGS:
        headings = (
            line for line in lines if line.kind in HEADINGS and main_element.holds(line)
        )
        return min(headings, key=lambda line: line.kind, default=None)
    return next(
        (
            line
            for line in reversed(lines)
            if line.kind == "h1" and line.number < main_element.end
        ),
        None,
    )


def _may_be_section(element: Element) -> bool:
    """Return whether an element's boilerplate name could instead be the topic of an article section."""
    is_article_part = bool(element.article) or element.tag == "section"
    return element.hint == BoilerplateHint.MENTIONED or (
        element.hint == BoilerplateHint.NAMED
        and is_article_part
        and element.tag != "form"
    )


def _is_prose(line: Line) -> bool:
    """Return whether a line is body text or an untagged sentence, excluding headings and link-heavy lines."""
    return not line.mostly_links and (
        line.kind not in HEADINGS if line.kind else is_sentence(line)
    )
