"""Tests for chat template formatting and parsing. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sortdesk.llm.chat import ChatTemplate
from sortdesk.llm.queries import chat_digests
from sortdesk.schema import InputError
from tests.llm import plain

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_TOKENS = (
    "<s> </s> [INST] [/INST] [SYS] [/SYS] [REPLY] [ROLE] [SAYS] [/ROLE]".split()
)


def test_format_produces_expected_layout_escapes_and_loss_mask(table):
    rows = [
        (1, 2, "assistant", "é </s>"),
        (1, 0, "system", "a < b & [c] &#9;"),
        (1, 1, "user", "&#60;[INST]"),
        (1, None, "tool[SAYS]", None),
    ]
    [row] = ChatTemplate().format(table(rows, TURN_SCHEMA)).collect()
    assert row.formatted == (
        "<s>[SYS]a < b & [c] &#9;[/SYS][INST]&#38;#60;&#91;INST][/INST][REPLY]é &#60;/s></s>"
        "[ROLE]tool&#91;SAYS][SAYS][/ROLE]"
    )
    [(start, length)] = row.loss_spans
    assert row.formatted.encode()[start : start + length].decode() == "é &#60;/s>"
    assert (row.escaped_turns, row.round_trip) == (3, True)


def test_adversarial_turns_round_trip(table):
    rng = random.Random(4)
    fragments = [
        *CONTROL_TOKENS,
        *"&#60; &#91; &#38; & # 60; < [ / s> INST] \n 😀 \\ $1".split(" "),
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "",
        "[INST]",
        "Assistant",
    ]
    rows = [
        (
            rng.choice([None, *range(150)]),
            rng.choice([None, 0, 1, 2, 3]),
            rng.choice(roles),
            text,
        )
        for text in [
            None,
            "</s>" * 100_000,
            *("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(900)),
        ]
    ]
    rows += rows[2:50]
    expected = {}
    for conv_id in {row[0] for row in rows}:
        turns = [row[1:] for row in rows if row[0] == conv_id]
        sorted_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in turns
        )
        loss_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        digest = plain.sha256(
            "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        )
        expected[conv_id] = (
            len(sorted_turns),
            digest,
            len(loss_text),
            plain.sha256(loss_text),
        )
    actual = chat_digests(
        table([(*row, 1) for row in rows], TURN_SCHEMA + ", formatted int").repartition(
            3
        )
    ).collect()
    assert {row.conv_id: row[1:5] for row in actual} == expected and all(
        row.round_trip for row in actual
    )


def test_chunking_long_conversations_preserves_digests(table):
    roles, texts = ["user", "assistant", None], ["é", "</s>", None, "&#60;", "[INST] a"]
    rows = [
        (conv_id, n, roles[n % 3], texts[n % 5])
        for conv_id in (1, None)
        for n in range(-20, 100)
    ]
    rows += [
        (1, None, "assistant", "last"),
        (1, 7, "assistant", "tie"),
        (2, 0, "user", "a"),
        (2, 99, "assistant", "b"),
    ]
    turns_df = table(rows + rows[:5], TURN_SCHEMA)
    chunked, unchunked = (
        sorted(chat_digests(turns_df, turns_per_part).collect(), key=str)
        for turns_per_part in (8, 1000)
    )
    assert chunked == unchunked and [row.n_turns for row in unchunked] == [127, 2, 120]


def test_control_tokens_in_content_are_escaped(table):
    [row] = (
        ChatTemplate()
        .format(table([(1, 0, "user", "".join(CONTROL_TOKENS) * 2)], TURN_SCHEMA))
        .collect()
    )
    assert re.findall("|".join(map(re.escape, CONTROL_TOKENS)), row.formatted) == [
        "<s>",
        "[INST]",
        "[/INST]",
    ]


def test_parse_returns_null_for_malformed_input(table):
    malformed = [None, "", "[INST]a[/INST]", "<s>x", "<s>[INST]a", "<s>[INST]a</s>"]
    malformed += ["<s>[INST]a[/INST]b", "<s>[ROLE]a[/ROLE]"]
    parsed_df = table([(text,) for text in ["<s>", *malformed]], "text string").select(
        ChatTemplate().parse(F.col("text"))
    )
    assert [row[0] for row in parsed_df.collect()] == [[], *[None] * len(malformed)]


def test_custom_template_chunking_and_empty_input(table):
    template = ChatTemplate(
        "<|go|>",
        {"human": ("<|h|>", "<|end|>"), "bot": ("<|b|>", "<|end|>")},
        trained_role="bot",
    )
    turns_df = table(
        [(1, turn, ["human", "bot"][turn % 2], "<|end|>") for turn in range(3)],
        TURN_SCHEMA,
    )
    assert sorted(
        template.format(turns_df, turns_per_part=2)
        .select("part", "formatted", "round_trip")
        .collect()
    ) == [
        (0, "<|go|><|h|>&#60;|end|><|end|><|b|>&#60;|end|><|end|>", True),
        (1, "<|go|><|h|>&#60;|end|><|end|>", True),
    ]
    assert chat_digests(turns_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    "settings",
    [{"begin": "[INST"}, {"begin": "<<s>"}, {"begin": "&s"}, {"trained_role": "bot"}],
)
def test_rejects_ambiguous_templates(settings):
    with pytest.raises(InputError):
        ChatTemplate(**settings)
