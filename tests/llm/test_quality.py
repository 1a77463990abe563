"""Test quality metrics and thresholds on synthetic texts, some of them deliberately low quality."""

import random

import pytest

from sortdesk.llm.quality import Threshold, evaluate_quality
from sortdesk.llm.queries import quality_verdicts
from sortdesk.schema import InputError
from tests.llm import plain

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def prose(n_words=60, gap=" ", end=""):
    return gap.join(f"the word{i}{end}" for i in range(n_words // 2))


def test_counts_match_hand_computed_values(table):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n\t\n": (0, 0, 0, 0, 0),
        "a\u00a0b\x0bc😀 #*<>": (3, 9, 4, 0, 0),
        "x\nx\n\n\nx \nx": (4, 4, 0, 2, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e X a b c d e": (11, 11, 0, 0, 10),
        "one two three " * 40_000: (120_000, 440_000, 0, 0, 120_000),
    }
    result_df = evaluate_quality(table([(text,) for text in expected], "text string"))
    assert result_df.select(COUNT_COLUMNS).collect() == list(expected.values())


def test_counts_match_reference_on_random_texts(table):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(["a ", "b ", "\n", "é", "\r", "#"], k=rng.randrange(90)))
        for _ in range(400)
    ]
    result_df = evaluate_quality(table([(text,) for text in texts], "text string"))
    assert result_df.select(COUNT_COLUMNS).collect() == list(
        map(plain.quality_counts, texts)
    )


def test_each_rule_triggers_independently(table):
    expected = {
        prose(): [],
        prose(10): [],
        prose(8): ["too_short"],
        f"{prose()} {prose(20)}": ["repeated_passages"],
        prose(end="x" * 20): ["word_length"],
        prose() + "#" * 6: [],
        prose() + "#" * 7: ["symbols"],
        prose(end=" 12"): ["letterless_words"],
        prose().replace("the", "tha"): ["no_stop_words"],
        prose(200) + "\nagain" * 5: ["repeated_lines"],
        "• " + prose(300).replace("0 the", "0\n• the"): ["bullet_lines"],
        prose(gap="\n", end="... "): ["ellipsis_lines"],
    }
    actual = evaluate_quality(
        table([(text,) for text in expected], "text string")
    ).collect()
    assert [(row.failed_rules, row.kept) for row in actual] == [
        (rules, not rules) for rules in expected.values()
    ]


def test_stop_word_rule_applies_only_to_scripts_in_stop_word_list(table):
    df = table(
        [(" ".join(f"слово{i}" for i in range(n_words)),) for n_words in (49, 80, 900)],
        "text string",
    )
    assert [row.kept for row in evaluate_quality(df).collect()] == [True] * 3
    russian_df = evaluate_quality(df, stop_words=["и", "в", "не", "на"])
    assert [row.failed_rules for row in russian_df.collect()] == [["no_stop_words"]] * 3


def test_threshold_tolerance_is_independent_of_text_length(table):
    cases = [
        (n_words, n_words // 5 + extra)
        for n_words in (20, 45, 50, 55, 500)
        for extra in (3, 4)
    ]
    texts = [
        (" ".join(f"{'' if i < n_numeric else 'w'}{i}" for i in range(n_words)),)
        for n_words, n_numeric in cases
    ]
    actual = evaluate_quality(table(texts, "text string")).collect()
    assert ["letterless_words" in row.failed_rules for row in actual] == [
        False,
        True,
    ] * 5


def test_custom_thresholds_column_collisions_and_empty_input(table):
    df = table([("a b", "mine", 1)] * 2, "body string, kept string, `x.y` int")
    result_df = evaluate_quality(df, "body", [Threshold("wordy", "n_words", most=1)])
    assert (
        result_df.select("`x.y`", "failed_rules", "kept").collect()
        == [(1, ["wordy"], False)] * 2
    )
    assert evaluate_quality(df, "body", []).first().kept
    assert evaluate_quality(df.limit(0), "body").collect() == []
    with pytest.raises(InputError):
        Threshold("unknown", "n_vowels")


def test_plan_computes_metrics_once_without_python_udf_or_shuffle(spark, data_dir):
    filtered_df = evaluate_quality(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).where("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("array_remove(") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_sample_documents_match_reference_counts_and_labels(spark, data_dir, documents):
    results_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, data_dir).collect()
    }
    for doc_id, document in documents.items():
        counts = plain.quality_counts(document["text"])
        base_failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        assert results_by_id[doc_id][1:7] == (*counts, base_failed) and not (
            base_failed and results_by_id[doc_id].kept
        )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").collect()
    label_matches = [
        results_by_id[row.doc_id].kept == row.quality
        for row in labels
        if not results_by_id[row.doc_id].base_failed
    ]
    assert sum(label_matches) > 0.99 * len(label_matches)
