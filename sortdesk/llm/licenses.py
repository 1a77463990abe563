"""Detect the licenses declared in a text and determine the terms under which it may be reused.

An Aho-Corasick automaton over the text's words finds all notice phrases and SPDX identifier tags in a single
pass, regardless of the number of phrases. Each tag's value is parsed as a license expression. Tags and notices
are then combined into one expression per document, which is evaluated.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sortdesk.llm.license_expressions import (
    AND,
    OR,
    TERMS_BY_LABEL,
    WITH,
    Expression,
    Terms,
    evaluate,
    parse,
    tokenize,
)
from sortdesk.llm.support.batches import append_columns
from sortdesk.llm.support.text import null_to_empty
from sortdesk.schema import InputError

RESERVED = "all-rights-reserved"
# Notice phrases that identify each license, keyed by label.
NOTICES = {
    "agpl": ("gnu affero general public license",),
    RESERVED: (
        "all rights reserved",
        "alle rechte vorbehalten",
        "todos los derechos reservados",
        "tous droits réservés",
    ),
    "apache-2": ("apache license version 2", "apache license 2", "apache 2 0 license"),
    "bsd": (
        "under the bsd license",
        "redistribution and use in source and binary forms",
    ),
    "bsd-2-clause": ("bsd 2 clause license", "2 clause bsd license"),
    "bsd-3-clause": ("bsd 3 clause license", "3 clause bsd license"),
    "cc-by": ("cc by 2 0", "cc by 3 0", "cc by 4 0", "creative commons attribution"),
    "cc-by-nc": (
        "cc by nc",
        "creative commons attribution noncommercial",
        "creative commons attribution non commercial",
    ),
    "cc-by-nc-nd": ("cc by nc nd",),
    "cc-by-nc-sa": ("cc by nc sa",),
    "cc-by-nd": (
        "cc by nd",
        "creative commons attribution noderivatives",
        "creative commons attribution noderivs",
    ),
    "cc-by-sa": (
        "cc by sa",
        "creative commons attribution sharealike",
        "creative commons attribution share alike",
    ),
    "cc0": ("cc0 1 0", "creative commons zero"),
    "epl": ("eclipse public license",),
    "gfdl": ("gnu free documentation license",),
    "gpl": ("gnu general public license",),
    "gpl-2": (
        "gnu general public license version 2",
        "gnu general public license v2",
        "gnu general public license as published by the free software foundation either version 2",
    ),
    "gpl-3": (
        "gnu general public license version 3",
        "gnu general public license v3",
        "gnu general public license as published by the free software foundation either version 3",
    ),
    "isc": ("under the isc license",),
    "lgpl": ("gnu lesser general public license", "gnu library general public license"),
    "mit": (
        "under the mit license",
        "mit license",
        "mit licence",
        "permission is hereby granted free of charge",
    ),
    "mpl": ("mozilla public license",),
    "public-domain": (
        "released into the public domain",
        "dedicated to the public domain",
    ),
}
# Phrases that identify each license exception, keyed by label.
EXCEPTIONS = {
    "classpath-exception-2": ("classpath exception",),
    "font-exception-2": ("font exception",),
    "gcc-exception-3.1": ("gcc runtime library exception",),
    "linux-syscall-note": ("linux syscall note",),
    "llvm-exception": ("llvm exception", "llvm exceptions"),
}
# Tags that are followed by a colon and a license expression.
SPDX_TAGS = ("spdx license identifier", "spdx licence identifier")
# Maximum gap in words for "or" to join two notices, or for "with" to join a notice and an exception.
MAX_JOIN_GAP_WORDS = 6
# A copyright line and a license grant that start at most this many words apart belong to the same header.
HEADER_WORDS = 20

SCAN_COLUMNS = """
    n_words bigint,
    notices array<struct<label: string, phrase: string, word: bigint, begin: bigint, end: bigint>>,
    tags array<struct<expression: string, word: bigint, begin: bigint>>,
    licenses array<string>,
    license_expression string,
    chosen_licenses array<string>,
    license_terms string,
    license_score double
"""

# Lowercases A-Z and maps every non-alphanumeric ASCII character to a space.
_CASE_FOLD_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_COPYRIGHT = re.compile("copyright|©".encode())
_COPYRIGHT_LINE_BYTES = 160
_VERSION = re.compile(r"-\d.*")
_TAG_VALUE = re.compile(rb"""["']?[ \t]*[:=][ \t"']*([^\r\n]*)""")


class _Match(NamedTuple):
    """A matched notice, exception or tag (``label`` is None), with its first word index and half-open byte range."""

    label: str | None
    phrase: str
    word: int
    begin: int
    end: int


class LicenseScanner:
    """Matches the ``notices`` phrases, ignoring case and punctuation, and classifies their labels using ``terms``."""

    def __init__(
        self,
        notices: Mapping[str, Sequence[str]] = NOTICES,
        terms: Mapping[str, Terms] = TERMS_BY_LABEL,
    ) -> None:
        self._terms = dict(terms)
        self._automaton = ahocorasick.Automaton()
        for label, phrases in [
            *EXCEPTIONS.items(),
            *notices.items(),
            (None, SPDX_TAGS),
        ]:
            if label is not None and parse(tokenize(label)) != Expression(
                [label], [label]
            ):
                raise InputError(
                    f"{label!r} is not a licence label, such as 'apache-2'"
                )
            for phrase in phrases:
                if not (words := phrase.encode().translate(_CASE_FOLD_TABLE).split()):
                    raise InputError(f"a notice of {label} has no word")
                self._automaton.add_word(
                    _join_padded(words), (label, b" ".join(words).decode(), len(words))
                )
        self._automaton.make_automaton()

    def scan(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the columns below without a shuffle. A word is a run of ASCII alphanumeric or non-ASCII characters.

        ``n_words``
            The number of words. Word indices are zero-based.
        ``notices``, ``tags``
            Every occurrence of a phrase or tag, with its word index and byte offsets. Notices with the same start
            are ordered longest first. A tag's ``expression`` is null if it is malformed.
        ``licenses``
            The sorted license labels found in the text. A notice nested within a longer one is ignored.
        ``license_expression``
            All declarations joined by AND, or null if there are none. "Or" between two notices makes them
            alternatives, and "with" attaches an exception. A notice is omitted if a tag names the same license, or
            if it is unversioned and another declaration gives the version. "All rights reserved" in the copyright
            line of a license grant is also omitted.
        ``chosen_licenses``, ``license_terms``
            The least restrictive licenses that satisfy the expression, and the name of their :class:`Terms`.
            Empty and null, respectively, if there is no expression.
        ``license_score``
            Confidence that a license is declared: 1 with a valid tag, otherwise ``1 - 0.5 ** n``, where ``n`` is
            the total word count of the distinct notice phrases.

        Texts of any length are scanned in full as bytes, so invalid UTF-8 counts as part of a word. Null text is
        treated as empty. All rows are preserved, including duplicates, and empty input produces empty output.
        Existing columns with these names are overwritten.
        """
        result_type = to_arrow_type(StructType.fromDDL(SCAN_COLUMNS))

        def scan_batch(texts: pa.Array) -> list[pa.Array]:
            return pa.array(map(self._scan, texts.to_pylist()), result_type).flatten()

        return append_columns(
            df, null_to_empty(text_col).cast("binary"), scan_batch, SCAN_COLUMNS
        )

    def _scan(self, text: bytes) -> tuple:
        normalized = text.translate(_CASE_FOLD_TABLE)
        words = normalized.split()
        matches = sorted(
            self._matches(normalized, words),
            key=lambda match: (match.begin, -match.end),
        )
        notices = [
            match for match in matches if match.label and match.label not in EXCEPTIONS
        ]
        tags = [match for match in matches if not match.label]
        value_ends = [*(tag.begin for tag in tags[1:]), len(text)]
        tag_values = [
            _parse_tag_value(text, tag.end, end) for tag, end in zip(tags, value_ends)
        ]
        fields = (
            len(words),
            notices,
            [
                (expr and str(expr), tag.word, tag.begin)
                for tag, expr in zip(tags, tag_values)
            ],
        )

        tag_exprs = list(filter(None, tag_values))
        outer_notices = list(_drop_nested_notices(notices))
        if not tag_exprs and not outer_notices:
            return *fields, [], None, [], None, 0.0
        effective = _drop_pro_forma_reservations(
            outer_notices,
            [tag for tag, expr in zip(tags, tag_values) if expr],
            normalized,
        )
        exceptions = [match for match in matches if match.label in EXCEPTIONS]
        labels = {match.label for match in outer_notices}.union(
            *(expr.licenses() for expr in tag_exprs)
        )
        combined = _combine_expressions(
            tag_exprs, _group_alternatives(effective + exceptions, normalized), labels
        )
        choice = evaluate(combined, self._terms)
        uncertainty = (
            0
            if tag_exprs
            else 0.5
            ** sum(
                len(phrase.split(" "))
                for phrase in {match.phrase for match in outer_notices}
            )
        )
        return (
            *fields,
            sorted(labels),
            str(combined),
            sorted(choice.labels),
            choice.terms.name.lower(),
            1 - uncertainty,
        )

    def _matches(self, normalized: bytes, words: list[bytes]) -> Iterator[_Match]:
        padded_text = _join_padded(words)
        if not (hits := list(self._automaton.iter(padded_text))):
            return
        in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
        begins, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        separator_offsets = np.cumsum(ends - begins + 1)
        for end_offset, (label, phrase, num_words) in hits:
            last_word = int(separator_offsets.searchsorted(end_offset))
            first_word = last_word - num_words + 1
            yield _Match(
                label, phrase, first_word, int(begins[first_word]), int(ends[last_word])
            )


def is_reusable(
    max_terms: Terms = Terms.PERMISSIVE, *, unstated: bool = False
) -> Column:
    """Check that ``license_terms`` is no stricter than ``max_terms``; ``unstated`` is the result when it is null."""
    allowed_terms = [terms.name.lower() for terms in Terms if terms <= max_terms]
    return F.coalesce(F.col("license_terms").isin(allowed_terms), F.lit(unstated))


def _join_padded(words: list[bytes]) -> str:
    """Join and pad words with single spaces so phrases match whole words only. Each byte maps to one character."""
    return f" {b' '.join(words).decode('latin-1')} "


def _parse_tag_value(text: bytes, begin: int, end: int) -> Expression | None:
    match = _TAG_VALUE.match(text, begin, end)
    return match and parse(tokenize(match[1].decode("ascii", "replace")))


def _drop_nested_notices(notices: list[_Match]) -> Iterator[_Match]:
    max_end = 0
    for notice in notices:
        if notice.end > max_end:
            max_end = notice.end
            yield notice


def _drop_pro_forma_reservations(
    notices: list[_Match], tags: list[_Match], normalized: bytes
) -> list[_Match]:
    """Drop "all rights reserved" notices that appear in a copyright line near a license grant.

    Most BSD and many MIT and Apache headers reserve all rights in the copyright line and then grant them.
    """
    grants = sorted(match.word for match in notices + tags if match.label != RESERVED)

    def is_pro_forma(notice: _Match) -> bool:
        has_grant = bisect_left(grants, notice.word - HEADER_WORDS) < bisect_right(
            grants, notice.word + HEADER_WORDS
        )
        return has_grant and bool(
            _COPYRIGHT.search(
                normalized, max(notice.begin - _COPYRIGHT_LINE_BYTES, 0), notice.begin
            )
        )

    return [
        notice
        for notice in notices
        if notice.label != RESERVED or not is_pro_forma(notice)
    ]


def _group_alternatives(matches: list[_Match], normalized: bytes) -> list[list[str]]:
    """Group notice labels into lists of OR alternatives, attaching any exception to its license."""
    groups, previous = [], None
    for match in sorted(matches, key=lambda match: match.begin):
        gap_words = (
            normalized[previous.end : match.begin].split(None, MAX_JOIN_GAP_WORDS)
            if previous
            else []
        )
        connectors = gap_words if len(gap_words) <= MAX_JOIN_GAP_WORDS else []
        if match.label not in EXCEPTIONS:
            # "Or later" refers to another version, not an alternative license.
            if b"or" not in connectors or b"later" in connectors:
                groups.append([])
            groups[-1].append(match.label)
            previous = match
        elif b"with" in connectors and previous.label not in EXCEPTIONS:
            groups[-1][-1] += f" {WITH} {match.label}"
            previous = match
        else:
            previous = None
    return groups


def _combine_expressions(
    tag_exprs: list[Expression], notice_groups: list[list[str]], labels: set[str]
) -> Expression:
    covered = set(chain.from_iterable(expr.licenses() for expr in tag_exprs))
    covered |= {_VERSION.sub("", label) for label in labels if _VERSION.search(label)}
    uncovered = (
        group
        for group in notice_groups
        if not covered.issuperset(choice.partition(" ")[0] for choice in group)
    )
    notice_clauses = (f" {OR} ".join(dict.fromkeys(group)) for group in uncovered)
    clauses = dict.fromkeys([*map(str, tag_exprs), *notice_clauses])
    parenthesized = (
        f"({clause})" if f" {OR} " in clause and len(clauses) > 1 else clause
        for clause in clauses
    )
    return parse(tokenize(f" {AND} ".join(parenthesized)))
