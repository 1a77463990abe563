"""Classification metrics.

:func:`count_confusions` reduces each group to its nine confusion counts, ``n_<actual><predicted>``,
in one aggregation with map-side partial aggregation. Every metric is derived from that row, so any
number of metrics costs a single shuffle of a few rows, regardless of data skew.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortdesk.functions.labels import actual_labels, class_index, class_label
from sortdesk.schema import LEVELS, PREDICTED_LABEL_COLUMNS, TARGETS

_CONFUSION_CELLS = tuple(product(LEVELS, LEVELS))
_CORRECT_COUNT_SQL = "(n_00 + n_11 + n_22)"


def attach_labels(
    predictions: DataFrame, tickets: DataFrame, *extra_columns: str, how: str = "left"
) -> DataFrame:
    """Join predictions to tickets on ``row_id``, adding the actual labels, ``ticket_found`` and ``extra_columns``."""
    labels = (label.alias(target) for target, label in actual_labels().items())
    labels_df = tickets.select(
        "row_id", F.lit(True).alias("_found"), *labels, *extra_columns
    )
    return predictions.join(labels_df, "row_id", how).select(
        "model_name",
        "row_id",
        "subset",
        F.expr("_found IS NOT NULL AS ticket_found"),
        *extra_columns,
        *TARGETS,
        *PREDICTED_LABEL_COLUMNS,
    )


def label_pairs(results: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Unpivot to one row per result and ``target``, with ``actual`` and ``predicted`` as class indices.

    ``results`` must have ``<target>`` and ``predicted_<target>`` columns. An index is null if the value
    is not a valid class; ``labelled`` indicates whether the actual value is non-null.
    """
    pairs = (
        F.struct(
            F.lit(target).alias("target"),
            class_index(target, target).alias("actual"),
            class_index(f"predicted_{target}", target).alias("predicted"),
            F.isnotnull(target).alias("labelled"),
        )
        for target in targets
    )
    return results.select("*", F.inline(F.array(*pairs)))


def count_confusions(
    pairs_df: DataFrame, *keys: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Compute the nine confusion counts, their sum ``n`` and any ``extra`` SQL aggregates per group.

    A pair is counted only if both labels are valid classes; groups with no valid pairs have ``n = 0``.
    """
    cell_exprs = (
        f"count_if(actual = {a} AND predicted = {p}) AS n_{a}{p}"
        for a, p in _CONFUSION_CELLS
    )
    return pairs_df.groupBy(*keys).agg(
        *map(F.expr, ["count(actual + predicted) AS n", *cell_exprs, *extra])
    )


def count_confusions_by_target(
    results: DataFrame, *keys: str, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Apply :func:`count_confusions` per group and ``target``, dropping groups with no valid pairs."""
    return count_confusions(label_pairs(results, targets), *keys, "target").where(
        "n > 0"
    )


def _actual_count_sql(label: int) -> str:
    return f"(n_{label}0 + n_{label}1 + n_{label}2)"


def _predicted(label: int) -> str:
    return f"(n_0{label} + n_1{label} + n_2{label})"


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _f1_sql(label: int) -> str:
    return _safe_divide_sql(
        f"2 * n_{label}{label}", f"{_actual_count_sql(label)} + {_predicted(label)}"
    )


def accuracy() -> Column:
    """Return the fraction of correct predictions."""
    return F.expr(f"try_divide({_CORRECT_COUNT_SQL}, n)")


def f1_micro() -> Column:
    """Return the micro-averaged F1, which equals accuracy for single-label classification."""
    return F.expr(f"try_divide(2 * {_CORRECT_COUNT_SQL}, n + n)")


def f1_weighted(by: str = "actual") -> Column:
    """Return the mean per-class F1, weighted by the ``actual`` or ``predicted`` class counts."""
    support = {"actual": _actual_count_sql, "predicted": _predicted}[by]
    return F.expr(
        "try_divide({}, n)".format(
            " + ".join(f"{support(c)} * {_f1_sql(c)}" for c in LEVELS)
        )
    )


def tolerant_accuracy(near_miss_credit: float = 1, penalty: float = 0) -> Column:
    """Return the service desk's custom metric for severity and impact.

    An exact match scores 1 and a prediction one level too high scores ``near_miss_credit``. An actual high
    subtracts ``penalty`` if predicted low, and half of ``penalty`` if predicted medium.
    """
    score_sql = f"{_CORRECT_COUNT_SQL} + {float(near_miss_credit)}D * (n_01 + n_12) - {float(penalty)}D * (n_20 + n_21 / 2)"
    return F.expr(f"try_divide({score_sql}, n)")


def medium_baseline_score() -> Column:
    """Return the default :func:`tolerant_accuracy` of a baseline that always predicts "medium"."""
    return F.expr(f"try_divide({_actual_count_sql(0)} + {_actual_count_sql(1)}, n)")


def underprediction_count() -> Column:
    """Return the number of predictions below the actual level."""
    return F.expr("n_10 + n_20 + n_21")


def overprediction_count() -> Column:
    """Return the number of predictions above the actual level."""
    return F.expr("n_01 + n_02 + n_12")


def summary_metrics(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Compute accuracy, weighted F1 and, for severity and impact, tolerant accuracy from confusion counts."""
    return counts_df.select(
        *keys,
        "target",
        "n",
        accuracy().alias("accuracy"),
        f1_weighted().alias("f1_weighted"),
        F.when(F.col("target") != "board", tolerant_accuracy()).alias("custom_metric"),
    )


def confusion_matrix(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Unpivot confusion counts to nine rows per group, including cells with a zero count.

    Each row has the ``actual`` and ``predicted`` classes, ``n`` and the matrix row sum ``actual_total``.
    """
    stack_args = ", ".join(
        f"{a}, {p}, n_{a}{p}, {_actual_count_sql(a)}" for a, p in _CONFUSION_CELLS
    )
    matrix_df = counts_df.selectExpr(
        *keys,
        "target",
        f"stack(9, {stack_args}) AS (actual, predicted, n, actual_total)",
    )
    return matrix_df.withColumns(
        {
            name: class_label(F.col(name), F.col("target"))
            for name in ("actual", "predicted")
        }
    )


def full_confusion_matrices(
    results: DataFrame, key: str, groups: Sequence[str]
) -> DataFrame:
    """Return the :func:`confusion_matrix` of every target for each of ``groups``, including groups with no results."""
    # Placeholder rows with null labels ensure that every group appears, without affecting the counts.
    placeholder_df = results.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(groups))).alias(key)
    )
    padded_df = results.select(key, *TARGETS, *PREDICTED_LABEL_COLUMNS).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    return confusion_matrix(
        count_confusions(label_pairs(padded_df), key, "target"), key
    )


def classification_report(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Return per-class counts, precision, recall and F1, as three rows per row of confusion counts."""

    def class_metrics_sql(c: int) -> str:
        counts = [_actual_count_sql(c), _predicted(c), f"n_{c}{c}"]
        ratios = [
            _safe_divide_sql(f"n_{c}{c}", _predicted(c)),
            _safe_divide_sql(f"n_{c}{c}", _actual_count_sql(c)),
            _f1_sql(c),
        ]
        return ", ".join([str(c), *counts, *ratios])

    column_names = "label, n_actual, n_predicted, n_correct, precision, recall, f1"
    report_df = counts_df.selectExpr(
        *keys,
        "target",
        f"stack(3, {', '.join(map(class_metrics_sql, LEVELS))}) AS ({column_names})",
    )
    return report_df.withColumn("label", class_label(F.col("label"), F.col("target")))
