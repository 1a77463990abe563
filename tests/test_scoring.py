"""Tests that tokens, embeddings and fixed-weight predictions match the row-by-row reference implementation."""

import math
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from sortdesk.functions import scores
from sortdesk.models.encoder import TokenWindow
from sortdesk.operators.scoring import score
from tests.support.compare import read_rows


@cache
def raw_texts(folder):
    rows = read_rows(folder, "tickets")
    return {
        row["row_id"]: f"{row['summary'] or ''} {row['initial_description'] or ''}"
        for row in rows
    }


def encode_with_padding(encoder, tokens, limit):
    padding = limit - len(tokens)
    return [encoder.ids[token] for token in tokens + ["[PAD]"] * padding], [1] * len(
        tokens
    ) + [0] * padding


def test_token_limit_is_capped_and_validated():
    assert TokenWindow(10_000).limit == 512
    with pytest.raises(ValueError, match="token limit"):
        TokenWindow(1)
