"""The text encoder interface shared by all jobs, and a mean-pooling implementation."""

import hashlib
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers.models import WordPiece

from sortdesk.models.arrays import to_matrix
from sortdesk.schema import InputError
from sortdesk.session import collect_small

MAX_TOKEN_LIMIT = 512
DEFAULT_TOKEN_LIMIT = 100
PAD, UNKNOWN, START, END = SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")

# The vocabulary is capped because every task holds all of it in memory.
MAX_VOCABULARY = 300_000
MAX_VOCABULARY_BYTES = 512 << 20

_PUNCTUATION_CHARS = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = rf"[{_PUNCTUATION_CHARS}]|[^\p{{White_Space}}{_PUNCTUATION_CHARS}]+"


@dataclass(frozen=True)
class TokenWindow:
    """A model's maximum sequence length, and whether a truncated sequence still ends in ``[SEP]``."""

    limit: int = DEFAULT_TOKEN_LIMIT
    keep_end: bool = True

    def __post_init__(self) -> None:
        if self.limit < 2:
            raise InputError("a token limit must leave room for [CLS] and [SEP]")
        object.__setattr__(self, "limit", min(self.limit, MAX_TOKEN_LIMIT))


BOARD_WINDOW = TokenWindow(256, keep_end=False)


class Encoder(Protocol):
    """Encodes a batch of texts as one embedding each. Instances are serialized and sent to the executors."""

    # Files from which the encoder can be reloaded, if any.
    files: tuple[str, ...]

    @property
    def digest(self) -> str:
        """A hash of everything that affects the embeddings."""

    def embed(
        self, texts: pa.Array, windows: Sequence[TokenWindow]
    ) -> list[np.ndarray]:
        """Return one embedding matrix per window, with one row per text. Null texts are treated as empty."""


class TokenBatch(NamedTuple):
    """Concatenated token sequences, stored as vocabulary row indices, and the length of each sequence."""

    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> Self:
        return cls(lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy())

    def to_arrow(self) -> pa.Array:
        offsets = np.append(0, np.cumsum(self.lengths)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.tokens)

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def mean_of(self, vectors: np.ndarray, block_size: int = 256) -> np.ndarray:
        """Mean-pool each sequence's vectors, summing in token order so that equal texts give identical results."""
        totals = np.zeros((len(self.lengths), vectors.shape[1]))
        longest_first = np.argsort(-self.lengths)
        all_starts = self.starts
        for block_start in range(0, len(longest_first), block_size):
            rows = longest_first[block_start : block_start + block_size]
            lengths = self.lengths[rows]
            starts = all_starts[rows]
            sums = totals[rows]
            positions = np.arange(lengths[0])
            tokens_by_position = self.tokens.take(
                starts + positions[:, None], mode="clip"
            ).astype(np.intp)
            for tokens, num_active in zip(
                tokens_by_position, np.searchsorted(-lengths, -positions).tolist()
            ):
                active_sums = sums[:num_active]
                active_sums += vectors.take(tokens[:num_active], axis=0)
            totals[rows] = sums
        return totals / self.lengths[:, None]


@dataclass(frozen=True, eq=False)
class MeanEncoder:
    """Embeds a text as the mean of the pretrained vectors of its WordPiece tokens."""

    row_of: dict[str, int]
    token_ids: np.ndarray
    vectors: np.ndarray
    files = ()

    @classmethod
    def from_table(cls, vocabulary: DataFrame) -> Self:
        """Load a table of ``token``, ``token_id`` and ``vector``; continuation subwords start with ``##``."""
        vocabulary_df = vocabulary.select("token", "token_id", "vector")
        table = collect_small(vocabulary_df, MAX_VOCABULARY, "the vocabulary").sort_by(
            "token_id"
        )
        token_to_row = {
            token: row for row, token in enumerate(table["token"].to_pylist())
        }
        missing_tokens = [
            token for token in SPECIAL_TOKENS if token not in token_to_row
        ]
        if missing_tokens:
            raise InputError(f"the vocabulary lacks {', '.join(missing_tokens)}")
        vectors = to_matrix(table["vector"].combine_chunks())
        if vectors.nbytes > MAX_VOCABULARY_BYTES:
            raise InputError(
                f"token vectors may take {MAX_VOCABULARY_BYTES:,} bytes at most"
            )
        return cls(token_to_row, table["token_id"].to_numpy().astype(np.int64), vectors)

    @cached_property
    def digest(self) -> str:
        tokens = ascii(sorted(self.row_of.items())).encode()
        return hashlib.sha256(tokens + self.vectors.astype("<f8").tobytes()).hexdigest()

    @property
    def padding_id(self) -> int:
        return int(self.token_ids[self.row_of[PAD]])

    def with_vectors(self, vectors: np.ndarray) -> Self:
        """Return a copy with the same vocabulary and new, typically fine-tuned, vectors."""
        return replace(self, vectors=vectors)

    def embed(
        self, texts: pa.Array, windows: Sequence[TokenWindow]
    ) -> list[np.ndarray]:
        """Return one embedding matrix per window. Texts that fit in every window are pooled only once."""
        subwords = self.pieces(texts)
        is_truncated = subwords.lengths + 2 > min(window.limit for window in windows)
        long_sequences = TokenBatch(
            subwords.tokens[np.repeat(is_truncated, subwords.lengths)],
            subwords.lengths[is_truncated],
        )
        embeddings = [self.frame(subwords, windows[0]).mean_of(self.vectors)]
        for window in windows[1:]:
            embeddings.append(embeddings[0].copy())
            embeddings[-1][is_truncated] = self.frame(long_sequences, window).mean_of(
                self.vectors
            )
        return embeddings

    def tokenize(self, texts: pa.Array, window: TokenWindow) -> TokenBatch:
        return self.frame(self.pieces(texts), window)

    def frame(self, subwords: TokenBatch, window: TokenWindow) -> TokenBatch:
        """Add ``[CLS]`` and ``[SEP]`` to each sequence and truncate it to the window, without padding."""
        lengths = np.minimum(subwords.lengths + 2, window.limit)
        starts = np.cumsum(lengths) - lengths
        source_indices = np.arange(lengths.sum()) + np.repeat(
            subwords.starts - starts, lengths
        )
        tokens = np.pad(subwords.tokens, 1)[source_indices]
        tokens[starts] = self.row_of[START]
        has_end_token = window.keep_end | (subwords.lengths + 2 <= window.limit)
        tokens[(starts + lengths - 1)[has_end_token]] = self.row_of[END]
        return TokenBatch(tokens, lengths)

    def pieces(self, texts: pa.Array) -> TokenBatch:
        """Split texts into subwords without truncation. Python tokenizes each distinct word once; Arrow does the rest."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded_words = words.flatten().dictionary_encode()
        dictionary_tokens = pa.array(
            map(self._cut_word, encoded_words.dictionary.to_pylist()),
            pa.list_(pa.int32()),
        )
        tokens_by_word = dictionary_tokens.take(encoded_words.indices)
        text_offsets = tokens_by_word.offsets.to_numpy()[words.offsets.to_numpy()]
        return TokenBatch(tokens_by_word.flatten().to_numpy(), np.diff(text_offsets))

    @cached_property
    def _cut_word(self) -> Callable[[str], list[int]]:
        word_piece = WordPiece(
            self.row_of, unk_token=UNKNOWN, max_input_chars_per_word=100
        )
        accent_regex = regex.compile(r"\p{Mn}")
        word_regex = regex.compile(_WORD_PATTERN)

        @lru_cache(maxsize=1 << 17)
        def tokenize_word(text: str) -> list[int]:
            normalized = text.lower()
            if not normalized.isascii():
                normalized = accent_regex.sub(
                    "", unicodedata.normalize("NFD", normalized)
                )
            return [
                subword.id
                for word in word_regex.findall(normalized)
                for subword in word_piece.tokenize(word)
            ]

        return tokenize_word

    def __reduce__(self) -> tuple:
        """Exclude the tokenization cache when the encoder is pickled for a task."""
        return type(self), (self.row_of, self.token_ids, self.vectors)
