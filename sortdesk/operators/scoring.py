"""Score cleaned tickets with the model cascade: board first, then severity and impact given that board.

Text is sent to the Python workers once, for encoding and the models' matrix products. Labels, votes
and probabilities are native Spark expressions. Tickets are never shuffled.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortdesk.functions import labels, scores
from sortdesk.models.arrays import to_lists, to_matrix
from sortdesk.models.descent import input_vectors
from sortdesk.models.encoder import BOARD_WINDOW, Encoder, TokenWindow
from sortdesk.models.weights import CLASS_PAIRS, BoardHead, ModelBundle, PairwiseSvm
from sortdesk.operators.encoding import map_batches
from sortdesk.schema import LEVEL_TARGETS, PREDICTED_LABEL_COLUMNS, TARGETS, InputError

PREDICTION_COLUMNS = tuple(
    f"{target}_{suffix}"
    for target in TARGETS
    for suffix in ("predicted", "probability")
)


def _encode(
    texts: pa.Array,
    encoder: Encoder,
    heads: Sequence[BoardHead],
    token_limits: Sequence[int] = (),
) -> tuple[list[np.ndarray], dict[int, np.ndarray]]:
    """Return each head's inputs and the text vectors keyed by token limit, computing each embedding only once."""
    limits = sorted(set(token_limits))
    frozen_embeddings, *vectors = encoder.embed(
        texts, [BOARD_WINDOW, *map(TokenWindow, limits)]
    )
    if any(
        head.hidden_weights.shape[1] != frozen_embeddings.shape[1] for head in heads
    ):
        raise InputError("the model was trained with an encoder of another width")

    def get_head_inputs(head: BoardHead) -> np.ndarray:
        tuned_vectors = head.token_vectors
        return (
            frozen_embeddings
            if tuned_vectors is None
            else encoder.with_vectors(tuned_vectors).embed(texts, [BOARD_WINDOW])[0]
        )

    return list(map(get_head_inputs, heads)), dict(zip(limits, vectors))


def board_scores(encoder: Encoder, heads: Sequence[BoardHead]) -> Column:
    """Return each head's three board scores for ``combined_text``."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return to_lists(
            np.stack(
                list(map(BoardHead.scores, heads, _encode(texts, encoder, heads)[0])),
                axis=1,
            )
        )

    return map_batches(score_batch, "array<array<double>>", "combined_text")


def board_scores_of_input(head: BoardHead) -> Column:
    """Return the three board scores for ``board_input``, the text as encoded for training."""
    return map_batches(
        lambda batch: to_lists(head.scores(input_vectors(head, batch))),
        "array<double>",
        "board_input",
    )


def pair_margins(
    features_column: str, models: Sequence[PairwiseSvm], model_index: Column | int = 0
) -> Column:
    """Return the margins of ``models[model_index]`` for the class pairs 01, 02 and 12."""

    def compute_margins(feature_batch: pa.Array, index_batch: pa.Array) -> pa.Array:
        features = to_matrix(feature_batch)
        indices = index_batch.to_numpy()
        margins = np.empty((len(feature_batch), len(CLASS_PAIRS)))
        for index in np.unique(indices):
            margins[indices == index] = models[index].margins(
                features[indices == index]
            )
        return to_lists(margins)

    return map_batches(
        compute_margins, "array<double>", features_column, F.lit(model_index)
    )


def with_board_prediction(df: DataFrame, logits: Column) -> DataFrame:
    """Add ``board_predicted``, ``board_probabilities`` and their maximum, ``board_probability``."""
    outputs = {
        "board_predicted": labels.board_from_index(scores.argmax("_scores")),
        "board_probabilities": scores.softmax("_scores"),
    }
    scored = df.withColumn("_scores", logits).withColumns(outputs).drop("_scores")
    return scored.withColumn("board_probability", F.array_max("board_probabilities"))


def with_pairwise_predictions(
    df: DataFrame, margins: Mapping[str, Column]
) -> DataFrame:
    """Add each target's ``_margins`` column and the ``_predicted`` class and ``_probabilities`` derived from it.

    ``_probability`` is the maximum probability, which may not belong to the predicted class if the vote is tied.
    """
    return (
        df.withColumns({f"{t}_margins": margins[t] for t in margins})
        .withColumns(
            {f"{t}_predicted": scores.voted_class(f"{t}_margins") for t in margins}
            | {
                f"{t}_probabilities": scores.vote_scores(f"{t}_margins")
                for t in margins
            }
        )
        .withColumns(
            {
                f"{t}_probabilities": scores.softmax(f"{t}_probabilities")
                for t in margins
            }
        )
        .withColumns(
            {f"{t}_probability": F.array_max(f"{t}_probabilities") for t in margins}
        )
    )


def with_level_predictions(
    df: DataFrame, models: Mapping[str, PairwiseSvm]
) -> DataFrame:
    """Score ``features`` with each target's model; see :func:`with_pairwise_predictions` for the output columns."""
    return with_pairwise_predictions(
        df,
        {target: pair_margins("features", [model]) for target, model in models.items()},
    )


def level_features(text_vector: Column | str) -> Column:
    """Build the severity and impact feature vector from the text vector, source flags and predicted board."""
    flags = [
        *labels.source_flags().values(),
        *labels.board_flags("board_predicted").values(),
    ]
    return F.concat(text_vector, F.array(*flags).cast("array<float>"))


def with_features(
    tickets: DataFrame, encoder: Encoder, head: BoardHead, **token_limits: int
) -> DataFrame:
    """Add the board prediction columns to cleaned tickets, plus a :func:`level_features` column per named token limit."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        (inputs,), vectors = _encode(
            texts, encoder, [head], list(token_limits.values())
        )
        columns = [
            head.scores(inputs),
            np.stack([vectors[limit] for limit in token_limits.values()], axis=1),
        ]
        return pa.StructArray.from_arrays(
            list(map(to_lists, columns)), ["board", "vectors"]
        )

    encoded = map_batches(
        encode_batch,
        "struct<board: array<double>, vectors: array<array<double>>>",
        "combined_text",
    )
    features = {
        name: level_features(F.get("_encoded.vectors", index))
        for index, name in enumerate(token_limits)
    }
    with_board = with_board_prediction(
        tickets.withColumn("_encoded", encoded), F.col("_encoded.board")
    )
    return with_board.withColumns(features).drop("_encoded")


def _apply_cascade(
    bundle: ModelBundle,
    board_inputs: np.ndarray,
    text_vectors: np.ndarray,
    source_flags: pa.Array,
) -> np.ndarray:
    """Return the board scores, severity margins and impact margins for each ticket."""
    board_logits = bundle.board.scores(board_inputs)
    features = np.hstack(
        [text_vectors, to_matrix(source_flags), np.eye(3)[board_logits.argmax(axis=1)]]
    )
    return np.stack(
        [
            board_logits,
            bundle.severity.margins(features),
            bundle.impact.margins(features),
        ],
        axis=1,
    )


def _source_flags() -> Column:
    return F.array(*labels.source_flags().values())


def _cascade_outputs(encoder: Encoder, bundles: Sequence[ModelBundle]) -> Column:
    """Return each bundle's :func:`_apply_cascade` outputs for ``combined_text``."""
    for bundle in bundles:
        bundle.check_encoder(encoder)

    def score_batch(texts: pa.Array, source_flags: pa.Array) -> pa.Array:
        inputs, vectors = _encode(
            texts, encoder, [b.board for b in bundles], [b.token_limit for b in bundles]
        )
        outputs = [
            _apply_cascade(
                bundle,
                bundle.as_in_training(board_inputs),
                bundle.as_in_training(vectors[bundle.token_limit]),
                source_flags,
            )
            for bundle, board_inputs in zip(bundles, inputs)
        ]
        return to_lists(np.stack(outputs, axis=1))

    return map_batches(
        score_batch, "array<array<array<double>>>", "combined_text", _source_flags()
    )


def _cascade_outputs_from_encoded(bundle: ModelBundle) -> Column:
    """Return one bundle's :func:`_apply_cascade` outputs from precomputed ``board_input`` and ``text_vector``."""

    def score_batch(
        inputs: pa.Array, vectors: pa.Array, source_flags: pa.Array
    ) -> pa.Array:
        board_inputs = bundle.as_in_training(input_vectors(bundle.board, inputs))
        return to_lists(
            _apply_cascade(bundle, board_inputs, to_matrix(vectors), source_flags)
        )

    return map_batches(
        score_batch,
        "array<array<double>>",
        "board_input",
        "text_vector",
        _source_flags(),
    )


def _with_cascade_predictions(df: DataFrame) -> DataFrame:
    margins = {
        target: F.get("_outputs", TARGETS.index(target)) for target in LEVEL_TARGETS
    }
    return with_pairwise_predictions(
        with_board_prediction(df, F.get("_outputs", 0)), margins
    ).drop("_outputs")


def score(tickets: DataFrame, encoder: Encoder, bundle: ModelBundle) -> DataFrame:
    """Add :data:`PREDICTION_COLUMNS`, margins and per-class probabilities to cleaned tickets."""
    return _with_cascade_predictions(
        tickets.withColumn("_outputs", F.get(_cascade_outputs(encoder, [bundle]), 0))
    )


def score_encoded(encoded: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Like :func:`score`, for tickets that already have ``board_input`` and ``text_vector`` columns."""
    return _with_cascade_predictions(
        encoded.withColumn("_outputs", _cascade_outputs_from_encoded(bundle))
    )


def predict_encoded_labels(
    encoded: DataFrame, bundle: ModelBundle, *keep_columns: str
) -> DataFrame:
    """Score encoded tickets, returning only ``keep_columns`` and the three ``predicted_<target>`` labels."""
    board_logits, *level_margins = (
        f"_outputs[{index}]" for index in range(len(TARGETS))
    )
    predictions = [
        labels.board_from_index(scores.argmax(board_logits)),
        *map(scores.voted_class, level_margins),
    ]
    return (
        encoded.withColumn("_outputs", _cascade_outputs_from_encoded(bundle))
        .select(*keep_columns, *predictions)
        .toDF(*keep_columns, *PREDICTED_LABEL_COLUMNS)
    )


def score_with_bundles(
    tickets: DataFrame, encoder: Encoder, bundles: Mapping[str, ModelBundle]
) -> DataFrame:
    """Like :func:`score`, with one row per ticket and ``model_name``. Each text is encoded once."""
    if len({bundle.corrected_rules for bundle in bundles.values()}) != 1:
        raise InputError(
            "scoring side by side needs at least one bundle, and the same cleaning rules for all"
        )
    per_bundle = F.explode(F.map_from_arrays(F.lit(list(bundles)), "_by_bundle")).alias(
        "model_name", "_outputs"
    )
    outputs = tickets.withColumn(
        "_by_bundle", _cascade_outputs(encoder, list(bundles.values()))
    )
    return _with_cascade_predictions(outputs.select("*", per_bundle).drop("_by_bundle"))


def margin_columns(target: str) -> list[Column]:
    """Return a scored target's margins as columns ``d01``, ``d02`` and ``d12``."""
    return [
        F.expr(f"{target}_margins[{pair_index}] AS d{i}{j}")
        for pair_index, (i, j) in enumerate(CLASS_PAIRS)
    ]


def probability_columns(target: str) -> list[Column]:
    """Return a scored target's probabilities as columns ``pr_0``, ``pr_1`` and ``pr_2``."""
    return [
        F.expr(f"{target}_probabilities[{index}] AS pr_{index}") for index in range(3)
    ]


def predicted_labels() -> dict[str, Column]:
    """Return the three predicted label columns, keyed by the names that the metrics expect."""
    return {f"predicted_{target}": F.col(f"{target}_predicted") for target in TARGETS}


def compare_checkpoints(
    tickets: DataFrame, encoder: Encoder, heads: Mapping[int, BoardHead]
) -> DataFrame:
    """Compute the loss and accuracy of each epoch's board head on cleaned tickets with a known ``board``.

    ``improved`` marks epochs with a lower loss than all earlier ones, and ``is_best`` marks the last of those.
    Losses are rounded to nine decimals for comparison, because further digits depend on summation order.
    """
    labelled = tickets.withColumn("actual", labels.class_index("board", "board")).where(
        "actual IS NOT NULL"
    )
    epoch_metrics = (
        labelled.select(
            "actual", board_scores(encoder, list(heads.values())).alias("heads")
        )
        .select("actual", F.posexplode("heads").alias("number", "scores"))
        .groupBy(F.get(F.lit(list(heads)), "number").cast("bigint").alias("epoch"))
        .agg(
            F.count("*").alias("n"),
            F.avg(scores.cross_entropy("scores", "actual")).alias("valid_loss"),
            F.avg((scores.argmax("scores") == F.col("actual")).cast("double")).alias(
                "accuracy"
            ),
        )
    )
    # Unpartitioned windows are safe here: there is only one row per epoch.
    loss = F.round("valid_loss", 9)
    previous_best_loss = F.min(loss).over(
        Window.orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    )
    return epoch_metrics.withColumns(
        {
            "improved": F.coalesce(loss < previous_best_loss, F.lit(True)),
            "is_best": F.row_number().over(Window.orderBy(loss, "epoch")) == 1,
        }
    )
