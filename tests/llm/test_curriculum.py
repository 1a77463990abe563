"""Tests for the per-source targets, epoch limits and training positions of a data mix."""

from collections import Counter
from itertools import cycle

import pytest

from sortdesk.llm import curriculum
from sortdesk.llm.curriculum import Curriculum, assign_schedules_by_name
from sortdesk.llm.queries import source_mix, standard_curriculum
from sortdesk.llm.support import joins
from sortdesk.schema import InputError
from tests.llm import plain

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"


def assert_standard_mix(plan_rows, documents):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for _, source, text in documents:
        source_sizes[source] += len(plain.split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(plain.split_words(text)))
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets = plain.compute_mix_targets(source_sizes, weights, 1.5, 2)
    expected_doc_sizes = Counter(
        (doc_id, len(plain.split_words(text))) for doc_id, _, text in documents
    )
    assert Counter((row.doc_id, row.size) for row in plan_rows) == expected_doc_sizes
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size) and all(
            0 < position < 1 for position in row.positions
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in source_sizes
    )


def test_source_mix_matches_reference_on_sample_data(spark, data_dir, documents):
    plan_rows = source_mix(spark, data_dir).collect()
    assert_standard_mix(
        plan_rows,
        [(doc_id, row["source"], row["text"]) for doc_id, row in documents.items()],
    )
    first_positions = [row.positions[0] for row in plan_rows if row.positions]
    assert first_positions == sorted(first_positions)


def test_plan_is_deterministic_with_edge_cases_and_skew(table, monkeypatch):
    rows = [(n, "hot", "w " * (n % 9)) for n in range(900)]
    rows += [
        (n, ["😀", "\uff5e", "Z", "", None][n % 5], "w " * (n % 40))
        for n in range(900, 1200)
    ]
    rows += [
        (None, "Z", "no id"),
        (None, "Z", "none either"),
        (2000, "blank", None),
        (2001, "blank", " "),
    ]
    rows += [(2002, "hot", "twice")] * 2
    docs_df = table([(*row, 1) for row in rows], DOCUMENT_SCHEMA + ", size int")
    plan_rows = standard_curriculum().plan(docs_df).collect()
    assert_standard_mix(plan_rows, rows)
    monkeypatch.setattr(curriculum, "MIN_SLICES", 4)
    assert sorted(
        map(str, standard_curriculum().plan(docs_df.repartition(5)).collect())
    ) == sorted(map(str, plan_rows))
    assert standard_curriculum().plan(docs_df.limit(0)).collect() == []


def test_positions_follow_inverse_cdf_of_schedule(table):
    schedules = {"rising": (0, 2), "steady": (1,), "late": (0, 0, 4)}
    rows = [
        (n, source, "word", "mine")
        for source in [*schedules, "unlisted"]
        for n in range(50)
    ]
    mixed_rows = (
        Curriculum(assign_schedules_by_name(schedules), volume=0.75)
        .mix(table(rows, DOCUMENT_SCHEMA + ", position string"))
        .collect()
    )
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )
    quantiles = [(n + 0.5) / 50 for n in range(50)]
    expected = {
        "rising": [q**0.5 for q in quantiles],
        "steady": quantiles,
        "late": [(1 + q**0.5) / 2 for q in quantiles],
    }
    for source, positions in (expected | {"unlisted": []}).items():
        assert [
            row.position for row in mixed_rows if row.source == source
        ] == pytest.approx(positions)


def test_equal_positions_are_ordered_by_id(table):
    docs_df = table(
        [(doc_id, source, "word") for doc_id, source in zip([3, 1, 2], "abc")],
        DOCUMENT_SCHEMA,
    )
    mixed_rows = (
        Curriculum(
            assign_schedules_by_name(dict.fromkeys("abc", (1,))), volume=2, max_epochs=2
        )
        .mix(docs_df)
        .collect()
    )
    assert [row.doc_id for row in mixed_rows] == [1, 2, 3] * 2 and len(
        {row.position for row in mixed_rows}
    ) == 2


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_mix_matches_plan_with_balanced_range_partitions(
    table, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", broadcast_rows)
    rows = [
        (n, ["hot", "hot", "", None, "long " * 999][n % 5], "w " * (n % 7))
        for n in range(800)
    ]
    rows += [
        (None, None, "no id"),
        (None, "", "no id"),
        (900, "hot", None),
        *[(901, "hot", "twice")] * 2,
    ]
    docs_df = table(
        [(*row, 1, 2) for row in rows], DOCUMENT_SCHEMA + ", at int, range int"
    )
    plan_rows = standard_curriculum().plan(docs_df).collect()
    partitions = standard_curriculum().mix(docs_df).rdd.glom().collect()
    mixed_rows = [row for partition in partitions for row in partition]
    expected = Counter(
        (row.doc_id, row.source, 1, 2, position)
        for row in plan_rows
        for position in row.positions
    )
    assert (
        Counter(
            (row.doc_id, row.source, row.at, row.range, row.position)
            for row in mixed_rows
        )
        == expected
    )
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )
    assert len(partitions) > 1 and max(map(len, partitions)) < 1.5 * len(
        mixed_rows
    ) / len(partitions)


def test_long_document_is_sampled_whole_and_capped_at_max_epochs(table):
    docs_df = table([(1, "a", "word " * 300_000)], DOCUMENT_SCHEMA)
    plan_df = Curriculum(
        assign_schedules_by_name({"a": (1,)}), volume=9, max_epochs=3
    ).plan(docs_df)
    assert plan_df.select("target", "taken").collect() == [(900_000, 900_000)]


def test_rejects_invalid_schedules_and_too_many_sources(table, monkeypatch):
    for schedule in (), (1, -1), (float("nan"),):
        with pytest.raises(InputError):
            assign_schedules_by_name({"a": schedule})
    monkeypatch.setattr(curriculum, "MAX_SOURCES", 1)
    with pytest.raises(InputError):
        standard_curriculum().plan(
            table([(1, "a", "x"), (2, "b", "x")], DOCUMENT_SCHEMA)
        )
