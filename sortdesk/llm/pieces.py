"""SentencePiece encoding and decoding, with token offsets into the original text."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sortdesk.llm.piece_normalizer import CharacterMap, Normalizer
from sortdesk.llm.support.batches import append_columns
from sortdesk.llm.support.text import to_valid_utf8
from sortdesk.schema import InputError
from sortdesk.sources.storage import qualify_path, read_bytes

# Protobuf field numbers for the model, its trainer spec and its normaliser spec, respectively.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_WHITESPACE_AS_SUFFIX = 24
_CHARACTER_MAP, _DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES = (
    2,
    3,
    4,
    5,
)
# Field number of a piece's type, and the enum value for user-defined symbols.
_PIECE_TYPE, _USER_DEFINED = 3, 4
# Appending this to a serialised model disables its normalisation rules, dummy prefix and whitespace trimming.
_NO_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialised Protocol Buffers message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size


class PieceModel:
    """A SentencePiece model. Normalisation and offset alignment happen here; the library only segments the result."""

    def __init__(self, model_proto: bytes) -> None:
        self._content = model_proto
        fields = list(_fields(model_proto))
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        precompiled_charsmap = normalizer_spec.get(_CHARACTER_MAP)
        user_defined_symbols = [
            piece[1] for piece in pieces if piece.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        self.normalizer = Normalizer(
            (
                CharacterMap(precompiled_charsmap, user_defined_symbols)
                if precompiled_charsmap
                else None
            ),
            bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            bool(normalizer_spec.get(_REMOVE_EXTRA_WHITESPACES, True)),
            bool(trainer_spec.get(_WHITESPACE_AS_SUFFIX)),
        )
        if not normalizer_spec.get(_ESCAPE_WHITESPACES, True):
            raise InputError(
                "only models whose pieces spell a space as U+2581 are supported"
            )
        processor = SentencePieceProcessor(model_proto=model_proto)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self._unknown_id = processor.unk_id()
        self._piece_bytes = np.array(
            [
                1 if processor.is_byte(piece_id) else len(piece[1])
                for piece_id, piece in enumerate(pieces)
            ]
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content + _NO_NORMALIZATION)

    def encode(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the n token IDs of ``source`` and the n + 1 byte offsets of their boundaries."""
        text, source_offsets = self.normalizer.normalize(source)
        ids = np.asarray(self._segmenter.encode_as_numpy(text), np.int32)
        piece_lengths = self._piece_bytes.take(ids)
        if self._unknown_id in ids:
            piece_lengths = [
                len(piece.encode())
                for piece in self._segmenter.encode_as_pieces(text.decode())
            ]
        return ids, np.append(
            source_offsets[0], source_offsets.take(np.cumsum(piece_lengths))
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text, mapping out-of-vocabulary IDs to the unknown token."""
        in_vocab = (ids >= 0) & (ids < len(self._piece_bytes))
        return (
            self._library.decode(
                np.where(in_vocab, ids, self._unknown_id).astype(np.int32)
            )
            if len(ids)
            else ""
        )


class PieceTokenizer:
    """Applies the SentencePiece model at ``model_path``. Encoding and decoding are row-wise and need no shuffle."""

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        model = PieceModel(read_bytes(qualify_path(spark, model_path)))
        self._begin_id = model.begin_id
        self._end_id = model.end_id
        self._model = spark.sparkContext.broadcast(model)

    def encode(
        self,
        df: DataFrame,
        text_col: str = "text",
        *,
        begin: bool = False,
        end: bool = True,
        decoded: bool = False
    ) -> DataFrame:
        """Add ``token_ids``, matching the sentencepiece library's output, and ``token_offsets``.

        Token i spans bytes ``token_offsets[i]`` up to ``token_offsets[i + 1]`` of the UTF-8 text before
        normalisation. The BOS (``begin``) and EOS (``end``) tokens have empty spans. If one character produces
        several tokens, the last one gets its span. Set ``decoded`` to also run :meth:`decode` in the same pass.

        Texts are never truncated. Null is treated as empty text and yields only the requested BOS and EOS tokens;
        invalid UTF-8 is replaced with U+FFFD. All rows are preserved, including duplicates; empty input yields
        empty output. Existing columns with the same names are replaced.
        """
        bos_ids = np.int32([self._begin_id] * begin)
        eos_ids = np.int32([self._end_id] * end)
        if -1 in bos_ids or -1 in eos_ids:
            raise InputError("the model has no begin or end id to add")
        broadcast_model = self._model

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            all_ids, all_offsets = [], []
            for source in texts.to_pylist():
                ids, offsets = broadcast_model.value.encode(source)
                all_ids.append(np.concatenate([bos_ids, ids, eos_ids]))
                all_offsets.append(
                    np.concatenate(
                        [offsets[: len(bos_ids)], offsets, offsets[-1:][: len(eos_ids)]]
                    )
                )
            decoded_arrays = (
                [pa.array(map(broadcast_model.value.decode, all_ids), pa.string())]
                if decoded
                else []
            )
            return [
                _to_list_array(all_ids),
                _to_list_array(all_offsets),
                *decoded_arrays,
            ]

        source_bytes = to_valid_utf8(text_col).cast("binary")
        output_schema = "token_ids array<int>, token_offsets array<int>" + (
            ", decoded string" if decoded else ""
        )
        return append_columns(df, source_bytes, encode_batch, output_schema)

    def decode(self, df: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Decode each list of token IDs with sentencepiece into ``decoded``, replacing any column of that name.

        A null or empty list yields an empty string. Null and out-of-vocabulary IDs are mapped to the
        unknown token.
        """
        broadcast_model = self._model

        def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
            flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
            end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
            return [
                pa.array(
                    [
                        broadcast_model.value.decode(ids)
                        for ids in np.split(flat_ids, end_offsets[:-1])
                    ],
                    pa.string(),
                )
            ]

        return append_columns(df, F.col(ids_col), decode_batch, "decoded string")


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays)
    )
