"""Tests for the mean-pooling encoder, using a synthetic vocabulary."""

import numpy as np
import pyarrow as pa
import pytest

from sortdesk.models.encoder import SPECIAL_TOKENS, MeanEncoder, TokenBatch, TokenWindow

TOKEN_WINDOWS = [TokenWindow(6, keep_end=False), TokenWindow(4), TokenWindow(9)]


@pytest.mark.parametrize(
    ("texts", "cut"), [([None, "", "a b", "b a a", "a b b a b b"], 2), (["a", ""], 0)]
)
def test_text_that_fits_all_windows_is_pooled_once(monkeypatch, texts, cut):
    token_to_index = {
        token: index for index, token in enumerate([*SPECIAL_TOKENS, "a", "b"])
    }
    encoder, texts = MeanEncoder(
        token_to_index, np.arange(6), np.random.default_rng(0).normal(size=(6, 3))
    ), pa.array(texts)
    expected = [
        encoder.tokenize(texts, window).mean_of(encoder.vectors)
        for window in TOKEN_WINDOWS
    ]
    pooled_lengths = []
    original_mean_of = TokenBatch.mean_of
    monkeypatch.setattr(
        TokenBatch,
        "mean_of",
        lambda *args: pooled_lengths.extend(args[0].lengths) or original_mean_of(*args),
    )
    assert np.array_equal(encoder.embed(texts, TOKEN_WINDOWS), expected)
    assert len(pooled_lengths) == len(texts) + 2 * cut
