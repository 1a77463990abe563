"""End-to-end tests of job results, persisted outputs and model quality."""

import json
import random
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from sortdesk.models import passes
from sortdesk.queries import training as training_queries
from sortdesk.schema import TARGETS
from tests.support import plain_models as plain
from tests.support.compare import assert_same_rows, read_rows
from tests.support.plain_desk import get_reference_pipeline


def is_refit_metric(column, subsets):
    return column.startswith(subsets) and column.endswith(
        ("custom_metric", "f1_weighted")
    )


def test_quarterly_retraining_backtest_meets_thresholds(spark, data_dir):
    rows = training_queries.backtest_retraining(spark, data_dir).collect()
    quarter_starts = [f"2024-{month:02}-01" for month in (1, 4, 7, 10)]
    periods = [
        (cutoff, start)
        for cutoff in quarter_starts
        for start in quarter_starts
        if cutoff <= start
    ]
    assert_same_rows(
        [row[:3] for row in rows],
        [(*period, target) for period in periods for target in TARGETS],
    )
    assert all(
        min(row.accuracy, row.f1_weighted) >= (0.8 if row.target == "board" else 0.7)
        for row in rows
    )


def test_in_sample_recall_meets_threshold(spark, data_dir):
    predictions = (
        training_queries.train_all_models(spark, data_dir).toArrow().to_pylist()
    )
    expected_texts = {
        t["row_id"]: " ".join(t["combined_text"].split()[:512])
        for t in get_reference_pipeline(data_dir).cleaned("tickets")
    }
    assert all(
        row["combined_text"] == expected_texts[row["row_id"]] for row in predictions
    )
    for target in TARGETS:
        assert (
            plain.mean_recall(
                [(row[target], row[f"predicted_{target}"]) for row in predictions]
            )
            > 0.75
        )


@pytest.mark.parametrize(
    "query",
    [
        training_queries.train_and_evaluate,
        training_queries.evaluate_corrected_rules,
        training_queries.dashboard_run,
        training_queries.ten_fold_report,
    ],
)
def test_holdout_metrics_meet_thresholds(spark, data_dir, query):
    (row,) = query(spark, data_dir).collect()
    metrics = {
        name: value
        for name, value in row.asDict().items()
        if isinstance(value, float) and "_low_" not in name
    }
    assert len(metrics) >= 8
    assert all(
        (0.85 if "board" in name else 0.75) < value <= 1
        for name, value in metrics.items()
    )


def test_released_bundle_predicts_every_class_on_new_tickets(spark, data_dir):
    rows = training_queries.evaluate_refit_and_predict(spark, data_dir).collect()
    expected_ids = [row["message_id"] for row in read_rows(data_dir, "new_tickets")]
    assert sorted(row.message_id for row in rows) == sorted(expected_ids)
    assert [
        len({row[f"{target}_predicted"] for row in rows}) for target in TARGETS
    ] == [3, 3, 3]
