"""Compute ensembles, cross-entropy and calibration from logged class probabilities.

A log has the columns ``row_id``, ``model_name``, ``target`` and ``pr_0`` to ``pr_2``. Retries produce duplicate rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortdesk.functions.labels import actual_labels, class_index
from sortdesk.functions.scores import argmax
from sortdesk.operators import metrics
from sortdesk.schema import LEVEL_TARGETS, LEVELS, TARGETS

PROBABILITY_FLOOR = 1e-15
MIDDLE_CLASS = 1

_IS_VALID = " AND ".join(f"pr_{c} BETWEEN 0 AND 1" for c in LEVELS)
_PROBABILITIES = "array(pr_0, pr_1, pr_2)"


def _with_actual(df: DataFrame, tickets: DataFrame, how: str) -> DataFrame:
    """Add ``actual``, the class index of the ticket's label for the row's ``target``."""
    class_by_target = F.create_map(
        *(
            column
            for target in TARGETS
            for column in (F.lit(target), class_index(target, target))
        )
    )
    labels_df = tickets.withColumns(actual_labels()).select("row_id", *TARGETS)
    return (
        df.join(labels_df, "row_id", how)
        .withColumn("actual", F.try_element_at(class_by_target, "target"))
        .drop(*TARGETS)
    )


def _get_valid_labelled_rows(log_df: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the valid, deduplicated log rows whose ticket has a known label."""
    deduplicated_df = log_df.where(_IS_VALID).dropDuplicates(
        ["row_id", "model_name", "target"]
    )
    return _with_actual(deduplicated_df, tickets, "inner").where("actual IS NOT NULL")


def _class_or_default(threshold: Column | float, default: int) -> Column:
    return F.when(F.col("max_pr") < threshold, default).otherwise(
        argmax("array(mean_0, mean_1, mean_2)")
    )


def ensemble_predictions(
    log_df: DataFrame,
    tickets: DataFrame,
    models: Sequence[str],
    threshold: float = 0.5,
    default: int = MIDDLE_CLASS,
) -> DataFrame:
    """Average the probabilities of ``models`` for each ticket and target where all of them logged valid values.

    ``predicted`` is the most probable class, or ``default`` if its mean is below ``threshold``.
    """
    indexed_df = log_df.where(_IS_VALID).withColumn(
        "member", F.array_position(F.lit(list(models)), F.col("model_name"))
    )

    # Taking one value per ensemble member deduplicates retries and keeps the summation order deterministic.
    def mean_probability(label: int) -> Column:
        sum_sql = " + ".join(
            f"max(if(member = {m + 1}, pr_{label}, NULL))" for m in range(len(models))
        )
        return F.expr(f"({sum_sql}) / {len(models)} AS mean_{label}")

    means_df = (
        indexed_df.where(F.col("model_name").isin(*models))
        .groupBy("row_id", "target")
        .agg(*map(mean_probability, LEVELS))
        .where("mean_0 IS NOT NULL")
        .withColumn("max_pr", F.greatest("mean_0", "mean_1", "mean_2"))
        .withColumn("predicted", _class_or_default(threshold, default))
    )
    return _with_actual(means_df, tickets, "left")


def threshold_sweep(
    ensemble_df: DataFrame,
    threshold_percents: Sequence[int],
    default: int = MIDDLE_CLASS,
) -> DataFrame:
    """Compute accuracy and tolerant accuracy per threshold for severity and impact from :func:`ensemble_predictions`."""
    threshold = F.col("threshold_percent") / 100
    pairs_df = (
        ensemble_df.where(F.col("target").isin(*LEVEL_TARGETS) & F.isnotnull("actual"))
        .withColumn("threshold_percent", F.explode(F.lit(list(threshold_percents))))
        .withColumns(
            {
                "predicted": _class_or_default(threshold, default),
                "defaulted": F.col("max_pr") < threshold,
            }
        )
    )
    return metrics.count_confusions(
        pairs_df,
        "target",
        "threshold_percent",
        extra=["count_if(defaulted) AS n_defaulted"],
    ).select(
        "target",
        "threshold_percent",
        "n",
        "n_defaulted",
        metrics.accuracy().alias("accuracy"),
        metrics.tolerant_accuracy().alias("custom_metric"),
    )


def log_loss(log_df: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute mean cross-entropy per model and target, and count the probabilities clipped to :data:`PROBABILITY_FLOOR`."""
    true_class_probability = F.expr(f"{_PROBABILITIES}[actual]")
    return (
        _get_valid_labelled_rows(log_df, tickets)
        .groupBy("model_name", "target")
        .agg(
            F.count("*").alias("n"),
            F.count_if(true_class_probability < PROBABILITY_FLOOR).alias("n_floored"),
            F.avg(
                -F.ln(F.greatest(true_class_probability, F.lit(PROBABILITY_FLOOR)))
            ).alias("log_loss"),
        )
    )


def calibration_report(
    log_df: DataFrame, tickets: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compare mean confidence (the top class probability) with accuracy per model, target and confidence bin."""
    confidence = F.greatest("pr_0", "pr_1", "pr_2")
    return (
        _get_valid_labelled_rows(log_df, tickets)
        .groupBy(
            "model_name",
            "target",
            F.least(F.floor(confidence * num_bins), F.lit(num_bins - 1))
            .cast("int")
            .alias("band"),
        )
        .agg(
            F.count("*").alias("n"),
            F.avg(confidence).alias("mean_probability"),
            F.avg((argmax(_PROBABILITIES) == F.col("actual")).cast("double")).alias(
                "accuracy"
            ),
        )
    )
