"""Test token IDs, byte spans and decoded text against the sentencepiece library."""

import os
from functools import cache
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from sortdesk.llm.pieces import PieceModel, PieceTokenizer
from sortdesk.llm.queries import PIECE_MODEL, token_digests
from sortdesk.schema import InputError
from tests.llm import plain

EDGE_CASE_CHARS = " ▁\t\n\0aeA.1é\u0301\u0323ﬁ㍿Ａ\u3000\u00a0\u00a8\u200bｶﾞ한\u1100\u1161𝔘😀\ufffd<s>"
SYMBOLS = ("ﬁＡ", "ﬁＡﬁ", "Ａe", "\u200b.")
TEXTS = st.text(
    st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8"), max_size=30
)


def model_path():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@cache
def models(rules, trims, symbols=(), space_as_suffix=False):
    """Load the sample model in both implementations; `rules` overrides its character map with a built-in one."""
    model_bytes = model_path().read_bytes()
    for symbol in map(str.encode, symbols):
        model_bytes += (
            bytes([0x0A, len(symbol) + 4, 0x0A, len(symbol)])
            + symbol
            + bytes.fromhex("1804")
        )
    if space_as_suffix:
        model_bytes += bytes.fromhex("1203 c00101")
    if rules:
        options = {
            "add_dummy_prefix": True,
            "escape_whitespaces": True,
            "remove_extra_whitespaces": trims,
        }
        spec = SentencePieceNormalizer(
            rule_name=rules, **options
        ).serialized_normalizer_spec()
        model_bytes += (
            bytes(
                [
                    0x1A,
                    len(spec) & 0x7F | 0x80,
                    len(spec) >> 7 & 0x7F | 0x80,
                    len(spec) >> 14,
                ]
            )
            + spec
        )
    return PieceModel(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


def assert_matches_sentencepiece(model, reference, text):
    ids, offsets = model.encode(text.encode())
    expected = reference.encode_as_offset_mapping(text.encode())
    assert ids.tolist() == expected["ids"]
    assert list(pairwise(offsets.tolist())) == expected["offsets"]
    assert model.decode(ids) == reference.decode(expected["ids"] + [reference.eos_id()])


@pytest.mark.parametrize("space_as_suffix", [False, True])
@pytest.mark.parametrize(
    ("rules", "trims"), [(None, False), ("nmt_nfkc", True), ("nmt_nfkc_cf", False)]
)
@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(text=TEXTS)
@example(text="  two  spaces ▁ " + " " * 40)
@example(text=" \x01 ")
def test_ids_and_spans_match_sentencepiece(rules, trims, space_as_suffix, text):
    assert_matches_sentencepiece(
        *models(rules, trims, space_as_suffix=space_as_suffix), text
    )


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    parts=st.lists(
        st.sampled_from(SYMBOLS) | st.sampled_from(EDGE_CASE_CHARS), max_size=12
    )
)
@example(parts=["Ａe", "\u0301", "ﬁＡ", "ﬁＡﬁ", "Ａe"])
def test_user_defined_symbols_are_not_normalized(parts):
    assert_matches_sentencepiece(*models("nmt_nfkc", True, SYMBOLS), "".join(parts))


def test_spans_refer_to_text_before_normalization():
    model, reference = models("nmt_nfkc", True)
    source = "ﬁrst   Ｃａｔ".encode()
    ids, offsets = model.encode(source)
    assert reference.id_to_piece(ids.tolist()) == ["▁first", "▁Cat"]
    assert [source[start:end].decode() for start, end in pairwise(offsets)] == [
        "ﬁrst",
        "   Ｃａｔ",
    ]


def test_rejects_model_with_unescaped_whitespace():
    with pytest.raises(InputError):
        PieceModel(model_path().read_bytes() + bytes.fromhex("1a02 2800"))


def test_edge_case_rows_round_trip(spark, table):
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "héllo 😀\n",
        "long words " * 150_000,
        "x" * 50_000,
    ]
    df = table(
        [(text, 1, 2) for text in texts], "text string, TOKEN_IDS int, `a.b` int"
    )
    tokenizer = PieceTokenizer(spark, str(model_path()))
    result_df = tokenizer.decode(tokenizer.encode(df, begin=True))
    assert result_df.columns == ["text", "a.b", "token_ids", "token_offsets", "decoded"]
    for text, row in zip(texts, result_df.toArrow().to_pylist(), strict=True):
        source = (text or "").encode()
        ids = row["token_ids"]
        offsets = row["token_offsets"]
        assert ids == models(None, False)[1].encode(
            text or "", add_bos=True, add_eos=True
        )
        assert (
            offsets[:2] == [0, 0]
            and offsets[-2:] == [len(source)] * 2
            and len(offsets) == len(ids) + 1
        )
        assert row["decoded"] == (text or "")
    assert tokenizer.decode(tokenizer.encode(df.limit(0))).collect() == []


def test_decodes_null_and_out_of_vocabulary_ids(spark, table):
    df = table([(None,), ([],), ([None],), ([99_999],)], "token_ids array<bigint>")
    decoded_df = PieceTokenizer(spark, str(model_path())).decode(df)
    assert [row.decoded for row in decoded_df.collect()] == ["", "", " ⁇ ", " ⁇ "]


def test_token_digests(spark, data_dir, documents):
    reference = models(None, False)[1]
    encoded = {
        doc_id: reference.encode(row["text"], add_eos=True)
        for doc_id, row in documents.items()
    }
    actual = sorted(token_digests(spark, data_dir).collect())
    assert [row[:4] for row in actual] == [
        (
            doc_id,
            len(ids),
            plain.sha256(" ".join(map(str, ids))),
            plain.sha256(reference.decode(ids)),
        )
        for doc_id, ids in sorted(encoded.items())
    ]
    for row in actual:
        source = documents[row.doc_id]["text"].encode()
        offsets = [*models(None, False)[0].encode(source)[1], len(source)]
        assert row.offsets_sha256 == plain.sha256(" ".join(map(str, offsets)))
