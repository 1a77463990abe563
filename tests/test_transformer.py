"""Tests for the sample transformer on ONNX Runtime, compared against a NumPy forward pass using its raw weights."""

import os
import uuid
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sortdesk.models import passes
from sortdesk.queries.training import train_transformer_cascade
from sortdesk.schema import TARGETS
from tests.support import plain_models
from tests.support.compare import read_rows


@pytest.fixture(scope="module")
def files(data_dir, tmp_path_factory):
    """Write the model and tokenizer to a temporary folder and return their paths."""
    folder = tmp_path_factory.mktemp("transformer")
    for row in read_rows(data_dir, "transformer_files"):
        (folder / row["file_name"]).write_bytes(row["content"])
    return f"{folder}/model.onnx", f"{folder}/tokenizer.json"


@pytest.fixture(scope="module")
def first_token_vector(data_dir, files):
    """Return a reference forward pass that computes the first-token embedding of one unpadded token sequence."""
    tensors = read_rows(data_dir, "transformer_weights")
    weights = {
        row["tensor_name"]: np.reshape(row["numbers"], row["shape"]) for row in tensors
    }
    vocab = Tokenizer.from_file(files[1]).get_vocab()

    def dense(name, x):
        return x @ weights[f"{name}.weight"].T + weights[f"{name}.bias"]

    def layer_norm(name, x):
        normalized = (x - x.mean(axis=1, keepdims=True)) / np.sqrt(
            x.var(axis=1, keepdims=True) + 1e-5
        )
        return normalized * weights[f"{name}.gain"] + weights[f"{name}.bias"]

    def attention(queries, keys, values):
        exp_scores = np.exp(queries @ keys.T / 4)
        return exp_scores @ values / exp_scores.sum(axis=1, keepdims=True)

    def forward(tokens):
        x = layer_norm(
            "input_norm",
            weights["token"][[vocab[token] for token in tokens]]
            + weights["position"][: len(tokens)],
        )
        for layer in ("layer0.", "layer1."):
            heads = (
                np.hsplit(dense(layer + name, x), 4)
                for name in ("query", "key", "value")
            )
            x = layer_norm(
                layer + "mix_norm",
                x + dense(layer + "mix", np.hstack(list(map(attention, *heads)))),
            )
            x = layer_norm(
                layer + "down_norm",
                x + dense(layer + "down", dense(layer + "up", x).clip(min=0)),
            )
        return dense("output", x[0])

    return forward


def test_transformer_cascade_learns_all_three_targets(spark, data_dir):
    rows = train_transformer_cascade(spark, data_dir).collect()
    assert sum(row.subset == "Train" for row in rows) == len(rows) * 4 // 5
    for subset in ("Train", "Test"):
        board_pairs, *level_pairs = (
            [(row[t], row[f"{t}_predicted"]) for row in rows if row.subset == subset]
            for t in TARGETS
        )
        assert (
            plain_models.accuracy(board_pairs) > 0.85
            and min(map(plain_models.mean_recall, level_pairs)) > 0.65
        )
    for row in rows:
        label, probs = plain_models.one_vs_one_vote(row.severity_margins)
        assert (row.severity_predicted, row.severity_probability) == (
            label,
            pytest.approx(max(probs)),
        )
