"""Tests that validate each corpus pipeline stage against the output of the previous stage."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from sortdesk.llm.queries import PIECE_MODEL
from tests.llm import plain

# The document columns, plus extras whose names collide with columns the stages use internally.
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    + ", ".join(
        f"{name} int"
        for name in (
            "score",
            "position",
            "kept",
            "document",
            "row",
            "key",
            "id",
            "`a.b`",
        )
    )
)


@pytest.fixture(scope="module")
def stages(spark, table, small_dir, tmp_path_factory):
    """Run the pipeline on sample data plus synthetic edge cases, and return the input and each stage's output."""
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ]
    most_diverse_text = max(rows, key=lambda row: len(set(plain.split_words(row[1]))))[
        1
    ]
    all_english_text = "\n".join(row[1] for row in rows if row[2] == "en")
    rows += [
        (900, None, None, None, None),
        (901, "", "en", "a", 0),
        (902, "12 34", "en", "a", 5),
        rows[0],
    ]
    rows += [
        (903, most_diverse_text + " ", None, None, 0),
        (904, most_diverse_text + " the end", None, None, 0),
    ]
    rows += [(None, all_english_text, "en", None, None)]
    output_dir = tmp_path_factory.mktemp("pipeline")
    docs_df = table([(*row, *range(8)) for row in rows], DOCUMENT_SCHEMA)
    results = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, small_dir).write.parquet(str(output_dir / name))
        docs_df = spark.read.parquet(str(output_dir / name))
        results[name] = docs_df.collect()
    return results


def test_intermediate_stages_preserve_row_values_and_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert (
            set(stages[name]) <= set(stages["input"])
            and stages[name][0].__fields__ == stages["input"][0].__fields__
        )


def test_language_id_drops_undetermined_documents(stages):
    dropped_ids = {row.doc_id for row in stages["input"]} - {
        row.doc_id for row in stages["language_id"]
    }
    assert {900, 901, 902} <= dropped_ids and len(dropped_ids) <= 5


def test_exact_dedup_keeps_one_row_per_normalized_text(stages):
    sorted_rows = sorted(
        stages["language_id"], key=lambda row: (len(row.text), -(row.doc_id or 0))
    )
    canonical_rows = {"".join(plain.split_words(row.text)): row for row in sorted_rows}
    assert Counter(stages["exact_dedup"]) == Counter(canonical_rows.values())


def test_near_dedup_keeps_one_document_per_cluster(stages):
    clusters = plain.find_near_duplicates(
        {
            row.doc_id: row.text
            for row in stages["exact_dedup"]
            if row.doc_id is not None
        },
        5,
    )
    id_counts = Counter(row.doc_id for row in stages["near_dedup"])
    assert (
        id_counts == Counter({None, *(component for _, component in clusters.values())})
        and 904 not in id_counts
    )


def test_mix_upsamples_documents_to_target_volume(stages):
    input_words, mixed_words = (
        sum(len(plain.split_words(row.text)) for row in stages[name])
        for name in ("near_dedup", "mix_sources")
    )
    assert (
        max(Counter(stages["mix_sources"]).values()) == 2
        and 1.2 * input_words < mixed_words < 1.8 * input_words
    )


def test_every_mixed_row_is_tokenized(stages):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    expected = Counter(
        (row.doc_id, *tokenizer.encode(row.text, add_eos=True))
        for row in stages["mix_sources"]
    )
    assert (
        Counter((row.doc_id, *row.token_ids) for row in stages["tokenize"]) == expected
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", {3: 2, 4: 1, 5: 1, None: 1}),
        ("exact_dedup", {2: 1, 3: 1, 5: 1, None: 1}),
        ("near_dedup", {1: 2, 2: 1, 3: 2, 5: 1, None: 1}),
        ("mix_sources", {3: 4, 4: 2, 5: 1, None: 2}),
        ("tokenize", {1: 2, 2: 1, 3: 2, 4: 1, 5: 1, None: 1}),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(
    spark, table, small_dir, name, expected
):
    rows = [(1, None, None, None), (3, "the same few words", "en", None)] * 2
    rows += [
        (2, " ", "en", None),
        (4, "the same few words", "en", None),
        (None, "the one without an id", None, None),
    ]
    rows += [(5, "the very long one " * 50_000, "en", "long")]
    docs_df = table([(*row, None, *range(8)) for row in rows], DOCUMENT_SCHEMA)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_dir)
    assert Counter(row.doc_id for row in result_df.collect()) == expected


def test_empty_input_returns_no_rows(spark, table, tmp_path):
    table([], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
