"""Split a ticket body into blocks of lines and extract the message text from them."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortdesk.functions import patterns as P
from sortdesk.functions.expressions import if_else, let
from sortdesk.functions.text import trim


def _build_line_pattern(first_words: Sequence[str], whole_lines: Sequence[str]) -> str:
    """Build a regex for a line that, when trimmed, is empty, is in ``whole_lines`` or starts with a listed word."""
    word_pattern = "|".join(map(re.escape, first_words))
    line_pattern = "|".join(map(re.escape, whole_lines))
    return rf"\A{P.SPACE}*+(?:(?:{word_pattern}) |(?:{word_pattern}|{line_pattern})?{P.SPACE}*+\z)"


_GREETING_PATTERN = _build_line_pattern(P.GREETING_WORDS, P.GREETING_LINES)
_BOILERPLATE_PATTERN = _build_line_pattern(
    P.GREETING_WORDS + P.HEADER_WORDS, P.GREETING_LINES + P.CLOSING_LINES
)

# Marks blocks that need no contact name lookup. Splitting a body replaces carriage returns, so this cannot collide.
_RESOLVED_MARKER = "\r"


def is_greeting(line: Column) -> Column:
    """Check whether a lowercase line is blank, a greeting or a pipe-separated contact line."""
    return F.rlike(line, F.lit(_GREETING_PATTERN)) | F.contains(line, F.lit("|"))


def is_boilerplate_line(line: Column) -> Column:
    """Check whether a lowercase line is a greeting or starts a header, closing or signature."""
    return F.rlike(line, F.lit(_BOILERPLATE_PATTERN)) | F.contains(line, F.lit("|"))


def _split_block_texts(body: Column) -> Column:
    return F.transform(
        F.split(body, r"[\n\r]\n"),
        lambda block: F.replace(block, F.lit("\r"), F.lit("\n")),
    )


def split_blocks(body: Column) -> Column:
    """Split a body into an array of blocks, each an array of lines. Empty blocks and lines are preserved."""
    return F.transform(_split_block_texts(body), lambda block: F.split(block, "\n"))


def _first_line(block: Column) -> Column:
    return F.substring_index(block, "\n", 1)


def _first_clause(first_line: Column) -> Column:
    return trim(F.substring_index(first_line, ",", 1))


def block_head(lines: Column) -> Column:
    """Return the block's first line up to the first comma, which is where a signature has the sender's name."""
    return _first_clause(F.get(lines, 0))


def _strip_greeting(lines: Column) -> Column:
    """Return the text after a greeting: the rest of its line if the line continues, otherwise the remaining lines."""

    def join_tail(segments: Column) -> Column:
        tail = F.array_join(F.slice(segments, 2, F.size(segments)), " ")
        return F.when(~is_boilerplate_line(F.get(segments, 1)), tail)

    first_line_clauses = F.split(F.get(lines, 0), "[,.!]")
    return let(
        let(
            first_line_clauses,
            lambda clauses: if_else(F.size(clauses) > 2, clauses, lines),
        ),
        join_tail,
    )


def prefilter_blocks(body: Column) -> Column:
    """Split a body into one string per block and apply the rules that do not need the contact name list.

    A block that starts with a boilerplate line is reduced to its message content and marked as resolved.
    """

    def prefilter_block(block: Column) -> Column:
        first_line = _first_line(block)
        content = F.when(is_greeting(first_line), _strip_greeting(F.split(block, "\n")))
        return if_else(
            is_boilerplate_line(first_line),
            F.concat_ws("", F.lit(_RESOLVED_MARKER), content),
            block,
        )

    return F.transform(_split_block_texts(body), prefilter_block)


def _is_unresolved(block: Column) -> Column:
    return ~block.startswith(_RESOLVED_MARKER)


def open_heads(sifted: Column) -> Column:
    """Return the head of each unresolved block from :func:`prefilter_blocks`, for the contact name lookup."""
    return F.transform(
        F.filter(sifted, _is_unresolved),
        lambda block: _first_clause(_first_line(block)),
    )


def build_message_text(sifted: Column, is_name: Callable[[Column], Column]) -> Column:
    """Join the output of :func:`prefilter_blocks` into one line, dropping any remaining signature blocks.

    Every block adds one space, even if its content is dropped. ``is_name`` checks whether
    a block's head is a contact name; null is treated as false.
    """

    def strip_signature(block: Column) -> Column:
        return if_else(
            _is_unresolved(block) & is_name(_first_clause(_first_line(block))),
            F.lit(""),
            block,
        )

    text = F.concat(F.lit(" "), F.array_join(F.transform(sifted, strip_signature), " "))
    return F.replace(F.replace(text, F.lit(_RESOLVED_MARKER)), F.lit("\n"), F.lit(" "))
