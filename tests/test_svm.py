"""Tests for distributed SVM training, compared against an exact dual solver and MLlib."""

import numpy as np
import pytest
from sortdesk.models.passes import passes_over
from sortdesk.queries import training
from tests.support import plain_models as plain
from tests.support.compare import assert_same_rows
from tests.support.plain_desk import get_reference_pipeline


def make_blobs(num_samples, cluster_std, num_features=6):
    """Generate three imbalanced classes, appending a constant feature that is collinear with the bias."""
    rng = np.random.default_rng(4)
    labels = np.append([0, 1, 2], rng.choice(3, num_samples - 3, p=[0.7, 0.2, 0.1]))
    features = rng.normal(size=(3, num_features))[labels] + cluster_std * rng.normal(
        size=(num_samples, num_features)
    )
    return np.column_stack([features, np.ones(num_samples)]), labels


def as_rows(features, labels):
    return [
        {"features": x, "label": y} for x, y in zip(features.tolist(), labels.tolist())
    ]


def assert_near_minimum(fit, features, labels, cost):
    for pair_index, pair in enumerate(plain.CLASS_PAIRS):
        problem = plain.build_pairwise_problem(features, labels, pair, cost)
        objective = plain.svm_objective(
            fit.model.weights[pair_index], fit.model.bias[pair_index], *problem
        )
        assert (fit.pair_rows[pair_index], fit.objectives[pair_index]) == (
            len(problem[1]),
            pytest.approx(objective),
        )
        assert objective <= 1.0101 * plain.solve_min_svm_objective(*problem)


def test_tree_aggregation_sums_across_many_partitions(spark):
    def count_and_sum(batches):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        return np.array([len(ids), sum(ids)], dtype=np.float64)

    with passes_over(spark.range(15, numPartitions=20), fan_in=3) as run_pass:
        assert run_pass(count_and_sum).tolist() == [15, 105]


@pytest.mark.parametrize(
    ("query", "target"),
    [(training.train_severity_svm, "severity"), (training.train_impact_svm, "impact")],
)
def test_severity_and_impact_models_reach_minimum_mean_recall(
    spark, data_dir, query, target
):
    rows = query(spark, data_dir).collect()
    labels = {
        t["row_id"]: t[target]
        for t in get_reference_pipeline(data_dir).cleaned("tickets")
        if t[target] in (0, 1, 2)
    }
    votes = ((row, *plain.one_vs_one_vote(row[2:5])) for row in rows)
    assert_same_rows(
        rows,
        [
            (row.row_id, labels[row.row_id], *row[2:5], *probs, label)
            for row, label, probs in votes
        ],
    )
    assert len(rows) == len(labels)
    assert plain.mean_recall([(row.actual, row.predicted) for row in rows]) > 0.7


def test_cross_validation_on_sample_data(spark, data_dir):
    rows = training.cross_validate_svm(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (target, fold) for target in ("impact", "severity") for fold in range(5)
    ]
    assert all(min(row.mean_custom_metric, row.mean_f1_weighted) > 0.75 for row in rows)


def test_tuning_scores_poorly_with_five_token_limit(spark, data_dir):
    rows = training.tune_svm_settings(spark, data_dir).collect()
    labels = {
        t["row_id"]: t["severity"]
        for t in get_reference_pipeline(data_dir).cleaned("tickets")
        if t["severity"] in (0, 1, 2)
    }
    holdout_size = list(plain.assign_stratified_folds(labels, 5).values()).count(0)
    assert [(row.train_rows, row.test_rows) for row in rows] == [
        (len(labels) - holdout_size, holdout_size)
    ] * 6
    assert all(
        row.f1_weighted < 0.65 if row.token_limit == 5 else row.f1_weighted > 0.75
        for row in rows
    )
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda r: (-r.f1_weighted, r.token_limit, r.cost))
    ]
