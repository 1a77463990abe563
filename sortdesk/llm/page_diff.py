"""Extract main text by diffing each page against the page with the most similar URL on the same host.

Pages on a site share a template, and pages with similar paths share most of it. All visible lines of a page are
therefore aligned with those of its neighbour, and the shared lines are removed regardless of their markup.
Boilerplate that varies from page to page is handled by :mod:`sortdesk.llm.articles`.
"""

from collections import deque
from collections.abc import Hashable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from os.path import commonprefix
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortdesk.functions.expressions import nested_literal
from sortdesk.llm.articles import (
    select_article_lines,
    select_content_lines,
    is_body_text,
    is_sentence,
)
from sortdesk.llm.html_lines import Line, Page
from sortdesk.llm.support.batches import map_tuples
from sortdesk.llm.support.ranges import KeyRanges
from sortdesk.llm.support.text import to_valid_utf8, url_host, url_path

# Number of pages compared on each side, to distinguish the site template from another version of the same article.
NEIGHBOUR_RADIUS = 3
# A neighbour containing at least this fraction of a page's sentence text is treated as the same article.
SAME_ARTICLE_THRESHOLD = 0.8


class _WindowPage(NamedTuple):
    host: str
    path: str
    page_id: int | None
    url: str | None
    is_guest: bool
    page: Page
    content: list[Line]
    texts: set[str]

    @classmethod
    def of(cls, row: tuple) -> Self:
        page = Page(row[-1])
        return cls(
            *row[:-1],
            page,
            select_content_lines(page),
            {line.text for line in page.lines},
        )

    def share_of(self, lines: Sequence[Line]) -> float:
        """Return the fraction of ``lines``, weighted by length, that also occur on this page (1 if empty)."""
        total_chars = sum(len(line.text) for line in lines)
        return (
            sum(len(line.text) for line in lines if line.text in self.texts)
            / total_chars
            if total_chars
            else 1
        )


def extract_main_text(
    pages_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Extract the article text from each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text`` (the article on a single line), ``partner_id`` (the page it was aligned
    with) and ``n_shared_lines`` (the number of lines removed by that alignment).

    Pages are range-partitioned by host and path into ``num_partitions`` partitions (default: the session's shuffle
    partition count), so large hosts do not cause skew. Each partition also receives the pages just outside its
    boundaries, so the result is independent of the partition count. A task holds seven pages at a time.

    Pages are never truncated. Null, empty or boilerplate-only HTML yields empty text. A page that has no host, is
    the only page on its host, or has only versions of itself as neighbours gets no partner and is extracted from
    its markup alone. Equal paths are ordered by ``page_id``, and ties between equally close neighbours go to the
    earlier page. An unterminated tag or comment is treated as markup up to the end of the page. Invalid UTF-8 is
    replaced with U+FFFD. All rows are preserved, including duplicates; empty input yields empty output, and other
    columns are ignored.
    """
    key_cols = (
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        F.col("page_id").cast("bigint"),
    )
    keyed_df = pages_df.select(
        *key_cols,
        F.make_valid_utf8("url").alias("url"),
        to_valid_utf8("html").alias("html"),
    )
    target_partitions = num_partitions or int(
        pages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ranges = KeyRanges.sample(
        keyed_df.drop("url", "html"), keyed_df.count(), target_partitions
    )
    assigned_df = keyed_df.withColumns(
        {"home": ranges.number(), "mark": F.xxhash64(*ranges.keys)}
    )
    partitioned_df = assigned_df.withColumn(
        "range", F.explode(_target_ranges(assigned_df, ranges))
    ).repartitionById(len(ranges), "range")
    sorted_df = partitioned_df.sortWithinPartitions(
        *ranges.keys, "url", F.xxhash64("html")
    )
    input_df = sorted_df.select(
        *ranges.keys, "url", (F.col("range") != F.col("home")).alias("is_guest"), "html"
    )
    output_schema = "page_id bigint, url string, text string, partner_id bigint, n_shared_lines bigint"
    return map_tuples(input_df, _extract_partition, output_schema)


def _target_ranges(assigned_df: DataFrame, ranges: KeyRanges) -> Column:
    """Return each row's own range and any range that starts or ends within ``NEIGHBOUR_RADIUS`` rows of it.

    Collects six keys per range to the driver.
    """
    sort_orders = [list(map(direction, ranges.keys)) for direction in (F.asc, F.desc)]
    asc_df, desc_df = (
        assigned_df.withColumn(
            "n", F.row_number().over(Window.partitionBy("home").orderBy(order))
        )
        for order in sort_orders
    )
    boundary_df = (
        asc_df.where(f"n <= {NEIGHBOUR_RADIUS}")
        .union(desc_df.where(f"n <= {NEIGHBOUR_RADIUS}"))
        .select(*ranges.keys, "home", "mark")
    )
    boundary_rows = (
        boundary_df.distinct()
        .repartition(1)
        .sortWithinPartitions(ranges.keys)
        .select("home", "mark")
        .collect()
    )
    replicas_by_range = [[] for _ in range(len(ranges))]
    for i, (source_range, key_hash) in enumerate(boundary_rows):
        nearby_ranges = {
            row.home
            for row in boundary_rows[
                max(i - NEIGHBOUR_RADIUS, 0) : i + NEIGHBOUR_RADIUS + 1
            ]
        } - {source_range}
        replicas_by_range[source_range] += (
            {"mark": key_hash, "range": target_range} for target_range in nearby_ranges
        )
    replicas = F.get(
        nested_literal(
            replicas_by_range, "array<array<struct<mark: bigint, range: int>>>"
        ),
        "home",
    )
    return F.array_append(
        F.filter(replicas, lambda replica: replica["mark"] == F.col("mark"))["range"],
        F.col("home"),
    )


def _extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
    window = deque([None] * 2 * NEIGHBOUR_RADIUS, maxlen=2 * NEIGHBOUR_RADIUS + 1)
    for next_page in chain(map(_WindowPage.of, rows), [None] * NEIGHBOUR_RADIUS):
        window.append(next_page)
        if (current := window[NEIGHBOUR_RADIUS]) and not current.is_guest:
            candidates = (
                window[NEIGHBOUR_RADIUS + direction * distance]
                for distance in range(1, NEIGHBOUR_RADIUS + 1)
                for direction in (-1, 1)
            )
            neighbours = [
                other
                for other in candidates
                if other and current.host and other.host == current.host
            ]
            neighbours.sort(
                key=lambda other: -len(commonprefix([other.path, current.path]))
            )
            distinct_neighbours = _filter_distinct_neighbours(current, neighbours)
            template_indices = (
                _find_template_lines(current, distinct_neighbours)
                if distinct_neighbours
                else set()
            )
            text = " ".join(
                line.text
                for line in select_article_lines(
                    current.page, current.content, template_indices
                )
            )
            yield current.page_id, current.url, text, (
                distinct_neighbours[0].page_id if distinct_neighbours else None
            ), len(template_indices)


def _filter_distinct_neighbours(
    current: _WindowPage, neighbours: list[_WindowPage]
) -> list[_WindowPage]:
    """Return the neighbours that are not duplicates or near-duplicates (e.g. print versions) of the current page.

    Sentences common to all neighbours are treated as template text and excluded from the comparison. This requires
    either at least two neighbours and some other sentence on the current page, or at least three neighbours that
    do not all share its headline.
    """
    candidates = [other for other in neighbours if other.share_of(current.content) < 1]
    common_texts = current.texts.intersection(*(other.texts for other in candidates))
    sentences = list(filter(is_sentence, current.content))
    non_template_sentences = [
        line for line in sentences if line.text not in common_texts
    ]
    has_common_headline = any(
        line.kind == "h1" and line.text in common_texts for line in current.content
    )
    if (len(candidates) >= 2 and non_template_sentences) or (
        len(candidates) >= 3 and not has_common_headline
    ):
        sentences = non_template_sentences
    return [
        other
        for other in candidates
        if not sentences or other.share_of(sentences) < SAME_ARTICLE_THRESHOLD
    ]


def _find_template_lines(
    current: _WindowPage, neighbours: list[_WindowPage]
) -> set[int]:
    """Return the indices of the template lines, found by aligning the page with its first neighbour.

    Articles can quote each other and share subheadings and list items. Body text therefore counts as template only
    if it is a paragraph that occurs on every neighbour and the site's pages have a similar layout.
    """
    lines, partner = current.page.lines, neighbours[0]
    shared_indices = longest_common_subsequence(
        [line.text for line in lines], [line.text for line in partner.page.lines]
    )
    has_similar_layout = (
        3 * partner.share_of([line for line in lines if not line.element.article]) >= 1
    )

    def is_boilerplate_paragraph(line: Line) -> bool:
        return (
            has_similar_layout
            and line.kind == "p"
            and all(line.text in other.texts for other in neighbours)
        )

    return {
        i
        for i in shared_indices
        if not is_body_text(lines[i]) or is_boilerplate_paragraph(lines[i])
    }


def longest_common_subsequence(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> list[int]:
    """Return the indices in ``source`` of a longest common subsequence of ``source`` and ``target``."""
    codes = {item: code for code, item in enumerate(set(source) & set(target))}
    source_indices = [i for i, item in enumerate(source) if item in codes]
    left, right = (
        np.array([codes[item] for item in items if item in codes], np.int32)
        for items in (source, target)
    )
    return [source_indices[i] for i in _hirschberg_align(left, right, 0)]


def _hirschberg_align(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    """Align two sequences with Hirschberg's divide-and-conquer algorithm, which stores only one DP table row."""
    min_length = min(len(left), len(right))
    prefix_length = int(
        np.argmin(np.append(left[:min_length] == right[:min_length], False))
    )
    indices = list(range(offset, offset + prefix_length))
    left = left[prefix_length:]
    right = right[prefix_length:]
    offset = offset + prefix_length
    if prefix_length == min_length:
        return indices
    if len(left) == 1:
        return indices + [offset] * (left[0] in right)
    mid = len(left) // 2
    split = np.argmax(
        _lcs_lengths(left[:mid], right)
        + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    return (
        indices
        + _hirschberg_align(left[:mid], right[:split], offset)
        + _hirschberg_align(left[mid:], right[split:], offset + mid)
    )


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``.

    Each DP table row is a bit vector with a zero bit wherever the length increases (Crochemore, Iliopoulos,
    Pinzon and Reid, "A fast and practical bit-vector algorithm for the longest common subsequence problem", 2001).
    """

    @lru_cache(maxsize=256)
    def get_match_mask(item: int) -> int:
        return int.from_bytes(
            np.packbits(right == item, bitorder="little").tobytes(), "little"
        )

    row = full_mask = (1 << len(right)) - 1
    for item in left.tolist():
        matches = row & get_match_mask(item)
        row = ((row + matches) | (row - matches)) & full_mask
    packed = np.frombuffer(
        (row ^ full_mask).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return np.append(
        0,
        np.unpackbits(packed, count=len(right), bitorder="little").cumsum(
            dtype=np.int64
        ),
    )
