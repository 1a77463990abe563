"""Tokenize and embed a text column in Arrow batches, without a shuffle."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortdesk.models.arrays import to_lists
from sortdesk.models.encoder import (
    DEFAULT_TOKEN_LIMIT,
    Encoder,
    MeanEncoder,
    TokenBatch,
    TokenWindow,
)
from sortdesk.session import spread


def map_batches(
    function: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    """Apply a pure function to columns, one Arrow batch at a time.

    The UDF is marked non-deterministic only to stop the optimizer from inlining it, along with
    the entire upstream cleaning expression, into every expression that references its result.
    """

    @F.arrow_udf(result_type)
    def per_batch(*batches: pa.Array) -> pa.Array:
        return function(*batches)

    return per_batch.asNondeterministic()(*columns)


def embed_text_per_window(
    text: Column | str,
    encoder: Encoder,
    windows: Sequence[TokenWindow],
    *,
    single_precision: bool = False,
) -> Column:
    """Return one embedding per token window, computed in a single pass over the text."""
    dtype, element_type = (
        (np.float32, "float") if single_precision else (np.float64, "double")
    )

    def embed(texts: pa.Array) -> pa.Array:
        return to_lists(np.stack(encoder.embed(texts, windows), axis=1, dtype=dtype))

    return map_batches(embed, f"array<array<{element_type}>>", text)


def embed_text(
    text: Column | str, encoder: Encoder, window: TokenWindow = TokenWindow()
) -> Column:
    """Return the text's embedding as ``array<double>``."""
    return F.get(embed_text_per_window(text, encoder, [window]), 0)


def embed_text_pair(
    text: Column | str, encoder: Encoder, first: TokenWindow, second: TokenWindow
) -> Column:
    """Return a struct of the text's float32 embeddings for the ``first`` and ``second`` windows.

    The ``second`` field is null when it equals ``first``, which is common because most texts fit both windows.
    """

    def embed(texts: pa.Array) -> pa.Array:
        first_vectors, second_vectors = (
            vectors.astype(np.float32)
            for vectors in encoder.embed(texts, [first, second])
        )
        differing_indices = pa.array(
            np.arange(len(texts)), mask=(first_vectors == second_vectors).all(axis=1)
        )
        return pa.StructArray.from_arrays(
            [to_lists(first_vectors), to_lists(second_vectors).take(differing_indices)],
            ["first", "second"],
        )

    return map_batches(embed, "struct<first: array<float>, second: array<float>>", text)


def load_transformer(
    spark: SparkSession, model_path: str, tokenizer_path: str
) -> Encoder:
    """Load an encoder from an ONNX model and its tokenizer."""
    # Import lazily because ONNX Runtime is an optional dependency.
    from sortdesk.models.transformer import TransformerEncoder

    return TransformerEncoder.from_files(spark, model_path, tokenizer_path)


def with_transformer_embedding(
    tickets: DataFrame,
    model_path: str,
    tokenizer_path: str,
    token_limit: int = DEFAULT_TOKEN_LIMIT,
) -> DataFrame:
    """Add an ONNX model's first-token ``embedding`` to cleaned tickets.

    Texts are truncated to ``min(token_limit, 512)`` tokens, including the start and end special tokens.
    """
    encoder = load_transformer(tickets.sparkSession, model_path, tokenizer_path)
    vectors = embed_text_per_window(
        "combined_text", encoder, [TokenWindow(token_limit)], single_precision=True
    )
    return tickets.withColumn("embedding", F.get(vectors, 0))


def vocabulary_indices(
    text: Column | str, encoder: MeanEncoder, window: TokenWindow
) -> Column:
    """Return the text's unpadded tokens as row indices into the encoder's embedding matrix, for fine-tuning."""
    return map_batches(
        lambda texts: encoder.tokenize(texts, window).to_arrow(), "array<int>", text
    )


def token_count(text: Column | str, encoder: MeanEncoder) -> Column:
    """Return the token count of the untruncated text, including ``[CLS]`` and ``[SEP]``."""
    return map_batches(
        lambda texts: pa.array(encoder.pieces(texts).lengths + 2), "int", text
    )


def with_token_ids(
    df: DataFrame, text: Column, encoder: MeanEncoder, window: TokenWindow
) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask``, padded to the window length, and the truncation flag ``was_clipped``."""

    def tokenize_unpadded(texts: pa.Array) -> pa.Array:
        pieces = encoder.pieces(texts)
        window_tokens = encoder.frame(pieces, window)
        ids = TokenBatch(
            encoder.token_ids[window_tokens.tokens], window_tokens.lengths
        ).to_arrow()
        return pa.StructArray.from_arrays(
            [ids, pieces.lengths + 2 > window.limit], ["ids", "clipped"]
        )

    def build_padding(value: Column) -> Column:
        return F.array_repeat(value, window.limit - F.size("_tokens.ids"))

    tokens = map_batches(
        tokenize_unpadded, "struct<ids: array<bigint>, clipped: boolean>", text
    )
    token_columns = {
        "input_ids": F.concat(
            "_tokens.ids", build_padding(F.lit(encoder.padding_id).cast("bigint"))
        ),
        "attention_mask": F.concat(
            F.array_repeat(F.lit(1), F.size("_tokens.ids")), build_padding(F.lit(0))
        ),
        "was_clipped": F.col("_tokens.clipped"),
    }
    return (
        spread(df)
        .withColumn("_tokens", tokens)
        .withColumns(token_columns)
        .drop("_tokens")
    )


def with_embedding_and_token_count(
    df: DataFrame, text: Column, encoder: MeanEncoder, window: TokenWindow
) -> DataFrame:
    """Add the mean-pooled ``embedding`` and ``n_tokens``, the number of tokens pooled."""

    def count_and_embed(texts: pa.Array) -> pa.Array:
        tokens = encoder.tokenize(texts, window)
        columns = [
            tokens.lengths.astype(np.int32),
            to_lists(tokens.mean_of(encoder.vectors)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "embedding"])

    embedding_struct = map_batches(
        count_and_embed, "struct<n_tokens: int, embedding: array<double>>", text
    )
    return (
        spread(df)
        .withColumn("_embedded", embedding_struct)
        .select("*", "_embedded.*")
        .drop("_embedded")
    )
