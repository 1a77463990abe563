"""SentencePiece text normalisation that tracks the source offset of every output byte."""

import heapq
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np

# Represents a space inside pieces.
SPACE_SYMBOL = "▁".encode()
_SPACE = ord(" ")

# (start, end, replacement) for a span of source bytes.
Rewrite = tuple[int, int, bytes]


class CharacterMap:
    """A model's precompiled normalisation rules: a double-array trie of byte strings followed by their replacements.

    A trie unit stores its label in bits 0-7, an end-of-rule flag in bit 8, and the offset of its children in
    bits 10 and up, scaled by 256 if bit 9 is set. Bit 31 marks a unit that stores a value instead.

    The model's ``user_defined_symbols`` take precedence over all rules and are left unchanged.
    """

    def __init__(
        self, precompiled_charsmap: bytes, user_defined_symbols: Iterable[bytes] = ()
    ) -> None:
        symbol_pattern = b"|".join(
            map(re.escape, sorted(user_defined_symbols, key=len, reverse=True))
        )
        self._shielded = (
            re.compile(b"(?=(%b))" % symbol_pattern) if symbol_pattern else None
        )
        trie_size = int.from_bytes(precompiled_charsmap[:4], "little")
        units = np.frombuffer(precompiled_charsmap, "<u4", trie_size // 4, 4).astype(
            np.int64
        )
        self._labels = units & 0x800000FF
        self._ends_rule = (units & 0x100) > 0
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._values = units & 0x7FFFFFFF
        self._replacements = precompiled_charsmap[4 + trie_size :]

    def apply(self, source: bytes, widths: np.ndarray) -> bytes:
        """Apply the rules from left to right, always taking the longest match.

        ``widths`` holds each character's output length in bytes, at the index of its first byte. It is
        updated in place so that each replacement is attributed to the first byte of the span it replaces.
        """
        parts, cursor = [], 0
        symbol_matches = self._longest_symbols(source)
        rule_matches = self._longest_rules(source, np.flatnonzero(widths))
        for start, end, replacement in heapq.merge(
            symbol_matches, rule_matches, key=itemgetter(0)
        ):
            if start >= cursor:
                parts += source[cursor:start], replacement
                widths[start], widths[start + 1 : end] = len(replacement), 0
                cursor = end
        return b"".join([*parts, source[cursor:]])

    def _longest_symbols(self, source: bytes) -> Iterator[Rewrite]:
        matches = self._shielded.finditer(source) if self._shielded else ()
        return ((*match.span(1), match[1]) for match in matches)

    def _longest_rules(self, source: bytes, starts: np.ndarray) -> Iterator[Rewrite]:
        """Yield the longest matching rule, if any, at each start offset, using one vectorised trie traversal."""
        data = np.frombuffer(source, np.uint8)
        ends = np.zeros_like(starts)
        values = np.zeros_like(starts)
        active = np.arange(len(starts))
        bases = np.full(len(starts), self._children[0])
        depth = 0
        while len(active):
            pos = starts[active] + depth
            byte = data.take(pos, mode="clip")
            nodes = bases ^ byte
            is_match = (self._labels[nodes] == byte) & (pos < len(data))
            active = active[is_match]
            nodes = nodes[is_match]
            depth = depth + 1
            bases = self._children[nodes]
            is_terminal = self._ends_rule[nodes]
            ends[active[is_terminal]] = starts[active[is_terminal]] + depth
            values[active[is_terminal]] = self._values[bases[is_terminal]]
        for start, end, value in np.column_stack([starts, ends, values])[
            ends > 0
        ].tolist():
            yield start, end, self._replacements[
                value : self._replacements.index(0, value)
            ]


@dataclass(frozen=True)
class Normalizer:
    """A model's normalisation settings. Without a character map, only spaces are normalised.

    If ``whitespace_as_suffix`` is set, the dummy prefix is appended to the end of the text instead.
    """

    character_map: CharacterMap | None
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool
    whitespace_as_suffix: bool = False

    def normalize(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Normalise valid UTF-8 and return the result with the source offset of each byte, plus the end offset."""
        text, widths = source, _character_widths(source)
        if self.character_map:
            text = self.character_map.apply(source, widths)
        source_offsets = np.repeat(np.arange(len(source), dtype=np.int32), widths)
        content_start = 0
        if self.remove_extra_whitespaces:
            content_start = _end_of_leading_spaces(source, text, widths)
            text, source_offsets = _collapse_spaces(text, source_offsets)
        needs_dummy_prefix = self.add_dummy_prefix and content_start < len(source)
        if needs_dummy_prefix and not self.whitespace_as_suffix:
            text = b" " + text
            source_offsets = np.append(np.int32(content_start), source_offsets)
        is_space = np.frombuffer(text, np.uint8) == _SPACE
        source_offsets = np.append(
            np.repeat(source_offsets, np.where(is_space, len(SPACE_SYMBOL), 1)),
            np.int32(len(source)),
        )
        text = text.replace(b" ", SPACE_SYMBOL)
        end = len(text)
        while self.remove_extra_whitespaces and text.endswith(SPACE_SYMBOL, 0, end):
            end -= len(SPACE_SYMBOL)
        if needs_dummy_prefix and self.whitespace_as_suffix:
            return text[:end] + SPACE_SYMBOL, np.pad(
                source_offsets[: end + 1], (0, len(SPACE_SYMBOL)), "edge"
            )
        return text[:end], source_offsets[: end + 1]


# UTF-8 character length indexed by leading byte; 0 for continuation bytes.
_WIDTH_BY_BYTE = np.repeat(np.array([1, 0, 2, 3, 4], np.int32), [128, 64, 32, 16, 16])


def _character_widths(source: bytes) -> np.ndarray:
    return _WIDTH_BY_BYTE.take(np.frombuffer(source, np.uint8))


def _end_of_leading_spaces(source: bytes, text: bytes, widths: np.ndarray) -> int:
    """Return the offset of the first source character that does not normalise to a single space."""
    char_starts = np.flatnonzero(_character_widths(source))
    leading_starts = char_starts[: len(text) - len(text.lstrip(b" "))]
    return np.append(char_starts, len(source))[
        np.argmin(np.append(widths[leading_starts] == 1, False))
    ]


def _collapse_spaces(
    text: bytes, source_offsets: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces and reduce each remaining run of spaces to those produced by its first source character."""
    data = np.frombuffer(text, np.uint8)
    is_space = data == _SPACE
    run_start = np.maximum.accumulate(
        np.where(is_space, 0, np.arange(1, len(data) + 1))
    )
    keep_mask = ~is_space | (
        (run_start > 0)
        & (source_offsets == source_offsets.take(run_start, mode="clip"))
    )
    return data[keep_mask].tobytes(), source_offsets[keep_mask]
