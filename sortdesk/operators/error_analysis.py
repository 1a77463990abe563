"""Error analysis and model comparison. ``results`` holds predictions joined with their actual labels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortdesk.functions.expressions import utc_month
from sortdesk.models.encoder import Encoder
from sortdesk.models.weights import ModelBundle
from sortdesk.operators import metrics
from sortdesk.operators.scoring import predicted_labels, score_with_bundles
from sortdesk.schema import (
    BOARDS,
    LEVEL_TARGETS,
    PREDICTED_LABEL_COLUMNS,
    TARGETS,
    InputError,
)

_BOARDS_KNOWN = f"board IN {BOARDS} AND predicted_board IN {BOARDS}"


def cascade_errors(results: DataFrame) -> DataFrame:
    """Summarize severity and impact errors, grouped by whether the upstream board prediction was correct."""
    keys = ["model_name", "subset"]
    known_boards_df = results.where(_BOARDS_KNOWN).withColumn(
        "board_correct", F.expr("board = predicted_board")
    )
    return metrics.count_confusions_by_target(
        known_boards_df, *keys, "board_correct", targets=LEVEL_TARGETS
    ).select(
        *keys,
        "target",
        "board_correct",
        "n",
        metrics.underprediction_count().alias("n_too_low"),
        metrics.overprediction_count().alias("n_too_high"),
        metrics.accuracy().alias("accuracy"),
    )


def underrated_by_company(results: DataFrame) -> DataFrame:
    """Count misrouted tickets and underpredicted high-severity or high-impact tickets per model and ``company_name``."""
    count_exprs = [
        "count(*) AS n",
        f"count_if({_BOARDS_KNOWN} AND board != predicted_board) AS n_misrouted",
    ]
    for target in LEVEL_TARGETS:
        count_exprs.append(f"count_if({target} = 2) AS n_high_{target}")
        count_exprs.append(
            f"count_if({target} = 2 AND predicted_{target} IN (0, 1)) AS n_missed_{target}"
        )
    return results.groupBy("model_name", "company_name").agg(*map(F.expr, count_exprs))


def monthly_accuracy(results: DataFrame) -> DataFrame:
    """Compute accuracy per model, target and UTC month of ``date_entered``, with the previous available month's value."""
    dated_df = results.where("date_entered IS NOT NULL").withColumn(
        "month", utc_month(F.col("date_entered"))
    )
    month_window = Window.partitionBy("model_name", "target").orderBy("month")
    return (
        metrics.count_confusions_by_target(dated_df, "model_name", "month")
        .select(
            "model_name", "target", "month", "n", metrics.accuracy().alias("accuracy")
        )
        .withColumn("previous_accuracy", F.lag("accuracy").over(month_window))
    )


def compare_bundle_predictions(
    messages: DataFrame,
    encoder: Encoder,
    bundles: Mapping[str, ModelBundle],
    baseline: str,
) -> DataFrame:
    """Compare every other bundle's predictions on cleaned messages with those of the ``baseline``.

    Returns confusion matrices in which ``actual`` is the baseline's prediction. Only labels are shuffled,
    and duplicate deliveries of a message are deduplicated to one entry per bundle.
    """
    if baseline not in bundles:
        raise InputError(f"no model is saved under the name {baseline!r}")
    scored_df = score_with_bundles(messages, encoder, bundles).withColumns(
        predicted_labels()
    )
    is_baseline = F.col("model_name") == baseline
    comparison_df = scored_df.groupBy("message_id").agg(
        *(
            F.max(F.when(is_baseline, F.col(f"predicted_{target}"))).alias(target)
            for target in TARGETS
        ),
        F.collect_set(
            F.when(~is_baseline, F.struct("model_name", *PREDICTED_LABEL_COLUMNS))
        ).alias("others"),
    )
    other_models = [name for name in bundles if name != baseline]
    return metrics.full_confusion_matrices(
        comparison_df.select(*TARGETS, F.inline("others")), "model_name", other_models
    )


def prediction_profile(scored_df: DataFrame) -> DataFrame:
    """Compute the count and mean probability per ``model_name``, target and predicted class."""
    stack_args = ", ".join(
        f"'{target}', {target}_predicted, {target}_probability" for target in TARGETS
    )
    return (
        scored_df.selectExpr(
            "model_name",
            f"stack({len(TARGETS)}, {stack_args}) AS (target, predicted, probability)",
        )
        .groupBy("model_name", "target", "predicted")
        .agg(F.count("*").alias("n"), F.avg("probability").alias("mean_probability"))
    )
