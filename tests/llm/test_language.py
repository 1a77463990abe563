"""Tests for language identification: the string kernel, the kernel ridge regression fit and holdout accuracy."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sortdesk.llm.language import LanguageModel, SpectrumKernel
from sortdesk.llm.queries import document_languages, is_held_out, read_table

LABELLED_TEXTS = [
    ("the quick brown fox jumps over the lazy dog", "en"),
    ("this is another sentence with the usual words", "en"),
    ("der schnelle braune fuchs springt über den faulen hund", "de"),
    ("das ist noch ein satz mit den üblichen wörtern", "de"),
    ("быстрая бурая лиса прыгает через ленивую собаку", "ru"),
]


@pytest.fixture(scope="module")
def model(table):
    invalid_rows = [
        (None, "en"),
        ("123", "xx"),
        ("no label", None),
        ("undecided", "und"),
    ]
    return LanguageModel.fit(
        table(LABELLED_TEXTS * 2 + invalid_rows, "text string, lang string")
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        return {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}

    kernel = SpectrumKernel(hash_bits=22)
    left_vector, right_vector = kernel.vectors(
        kernel.passages("Banana, bandana!") + kernel.passages("a ban 42 on ánanas")
    )
    left_ngrams = extract_ngrams(" banana bandana ")
    right_ngrams = extract_ngrams(" a ban on ánanas ")
    assert left_vector @ right_vector == pytest.approx(
        len(left_ngrams & right_ngrams)
        / math.sqrt(len(left_ngrams) * len(right_ngrams)),
        rel=1e-5,
    )


def test_fit_matches_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    def vectorize(texts):
        return model.kernel.vectors(
            [model.kernel.passages(text)[0] for text in texts]
        ).astype(float)

    train_vectors = vectorize([text for text, _ in LABELLED_TEXTS])
    test_texts = ["the dog", "über wörter", "лиса"]
    targets = np.array(
        [
            [label == language for language in model.languages]
            for _, label in LABELLED_TEXTS
        ],
        float,
    )
    dual_coef = np.linalg.solve(
        train_vectors @ train_vectors.T + 0.05 * np.eye(len(train_vectors)), targets
    )
    assert model.languages == ["de", "en", "ru"]
    assert np.allclose(
        model.kernel.project(test_texts, model.weights),
        vectorize(test_texts) @ train_vectors.T @ dual_coef,
        atol=1e-4,
    )


def test_identify_handles_edge_cases(model, table):
    german_with_english_prefix = (
        "the lazy dog " * 2000 + "über den faulen hund " * 60_000
    )
    expected = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 \u0301", "und"),
        *[("лиса", "ru")] * 2,
        (german_with_english_prefix, "de"),
    ]
    df = table(expected, "text string, score string")
    predictions = model.identify(df).collect()
    assert [(row.text, row.lang_pred) for row in predictions] == expected
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )
    assert model.identify(df.limit(0)).collect() == []


def test_landmarks_are_sampled_from_entire_text(table):
    kernel = SpectrumKernel(passage_chars=40)
    shared_prefix = "the same opening words " * 4
    train_rows = [
        (shared_prefix + (text + " ") * (20 + i), lang)
        for i, (text, lang) in enumerate(LABELLED_TEXTS * 4)
    ]
    model = LanguageModel.fit(
        table(train_rows, "text string, lang string"), kernel=kernel
    )
    predictions = model.identify(
        table(LABELLED_TEXTS, "text string, lang string")
    ).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.8 for row in predictions)


def test_ties_resolve_to_first_language(model, table):
    uniform_model = LanguageModel(
        model.kernel, ["aa", "bb"], np.ones((len(model.weights), 2), np.float32)
    )
    assert uniform_model.identify(table([("word",)], "text string")).collect() == [
        ("word", "aa", 0.5)
    ]


def test_predicts_undetermined_when_fit_without_labels(table):
    df = table([("some words", None)], "text string, lang string")
    assert LanguageModel.fit(df).identify(df).select(
        "lang_pred", "score"
    ).collect() == [("und", 0)]


def test_holdout_accuracy(spark, data_dir, documents):
    predictions = document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(documents)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == documents[row.doc_id]["lang"]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_predictions_are_independent_of_holdout_labels_and_partitioning(
    spark, small_dir, tmp_path
):
    relabeled_df = read_table(spark, small_dir, "documents").withColumn(
        "lang", F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    )
    relabeled_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    expected, actual = (
        sorted(document_languages(spark, input_dir).collect())
        for input_dir in (small_dir, str(tmp_path))
    )
    assert expected == actual
