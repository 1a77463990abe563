"""Fitted weights for the board network, the pairwise linear models and the bundle of all three.

Weights are applied with ``einsum``, which gives bitwise-identical results for a row in any batch.
BLAS matrix multiplication does not guarantee that, and duplicate tickets must get identical scores.
"""

from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any, Self

import numpy as np

from sortdesk.functions.phrases import SitePhrases
from sortdesk.models.encoder import DEFAULT_TOKEN_LIMIT, Encoder
from sortdesk.schema import LEVEL_TARGETS, InputError

NORM_EPSILON = 1e-5
CLASS_PAIRS = ((0, 1), (0, 2), (1, 2))

# Small enough that a batch's hidden activations fit in the CPU cache.
SCORING_BATCH_SIZE = 256

Record = Mapping[str, Any]


@dataclass(frozen=True, eq=False)
class BoardHead:
    """The board classifier: a dense layer, layer normalisation, tanh and three outputs.

    ``token_vectors`` is set only if the encoder was fine-tuned along with the layers.
    """

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    norm_gain: np.ndarray
    norm_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    token_vectors: np.ndarray | None = None

    @classmethod
    def from_record(cls, record: Record) -> Self:
        names = [
            field.name for field in fields(cls) if record.get(field.name) is not None
        ]
        return cls(**{name: np.array(record[name], dtype=np.float64) for name in names})

    def to_record(self) -> dict[str, np.ndarray]:
        return {
            name: values for name, values in vars(self).items() if values is not None
        }

    def scores(self, inputs: np.ndarray, *, in_bulk: bool = False) -> np.ndarray:
        """Return the three board scores for each row of ``inputs``.

        ``in_bulk`` uses BLAS, which is faster, but rounding may then depend on a row's position in the batch.
        Use it for aggregates, not for predictions.
        """
        batches = np.split(
            inputs, range(SCORING_BATCH_SIZE, len(inputs), SCORING_BATCH_SIZE)
        )
        return np.concatenate([self._block_scores(batch, in_bulk) for batch in batches])

    def _block_scores(self, inputs: np.ndarray, in_bulk: bool) -> np.ndarray:
        weights = self.hidden_weights
        hidden = (
            inputs @ weights.T if in_bulk else np.einsum("ni,ui->nu", inputs, weights)
        )
        hidden += self.hidden_bias
        hidden -= hidden.mean(axis=1, keepdims=True)
        hidden /= np.sqrt(np.square(hidden).mean(axis=1, keepdims=True) + NORM_EPSILON)
        hidden *= self.norm_gain
        hidden += self.norm_bias
        return (
            np.einsum("nu,bu->nb", np.tanh(hidden, out=hidden), self.output_weights)
            + self.output_bias
        )


@dataclass(frozen=True, eq=False)
class PairwiseSvm:
    """A one-vs-one linear SVM over three classes; a positive margin favours the lower class."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def from_record(cls, record: Record, prefix: str = "") -> Self:
        return cls(
            *(
                np.array(record[prefix + name], dtype=np.float64)
                for name in ("weights", "bias")
            )
        )

    def to_record(self, prefix: str = "") -> dict[str, np.ndarray]:
        return {prefix + "weights": self.weights, prefix + "bias": self.bias}

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the margins of :data:`CLASS_PAIRS` for each row of ``features``."""
        return np.einsum("nf,pf->np", features, self.weights) + self.bias


@dataclass(frozen=True, eq=False)
class ModelBundle:
    """The three models of the cascade, plus the training settings that scoring must match.

    A bundle trained by this package also stores the ``phrases`` used for text cleaning, the ``encoder_digest``,
    and a ``loss_curve`` (step, training loss and validation loss per epoch). ``encoder_files`` lists a transformer
    encoder's files, and ``single_precision`` records whether the models were fitted on float32 embeddings.
    """

    board: BoardHead
    severity: PairwiseSvm
    impact: PairwiseSvm
    token_limit: int = DEFAULT_TOKEN_LIMIT
    corrected_rules: bool = False
    trained_rows: int = 0
    loss_curve: np.ndarray | None = None
    phrases: SitePhrases | None = None
    encoder_digest: str | None = None
    encoder_files: tuple[str, ...] = ()
    single_precision: bool = False

    @classmethod
    def from_record(cls, record: Record) -> Self:
        """Deserialize the flat record format shared by the model store and weight tables."""
        return cls(
            BoardHead.from_record(record),
            *(
                PairwiseSvm.from_record(record, f"{target}_")
                for target in LEVEL_TARGETS
            ),
            token_limit=int(record.get("token_limit", DEFAULT_TOKEN_LIMIT)),
            corrected_rules=bool(record.get("corrected_rules", False)),
            trained_rows=int(record.get("trained_rows", 0)),
            loss_curve=(
                np.array(record["loss_curve"]) if "loss_curve" in record else None
            ),
            phrases=(
                SitePhrases.from_json(record["phrases"])
                if record.get("phrases")
                else None
            ),
            encoder_digest=record.get("encoder_digest"),
            encoder_files=tuple(record.get("encoder_files") or ()),
            single_precision=bool(record.get("single_precision", False)),
        )

    def to_record(self) -> Record:
        return {
            **self.board.to_record(),
            **self.severity.to_record("severity_"),
            **self.impact.to_record("impact_"),
            "token_limit": self.token_limit,
            "corrected_rules": self.corrected_rules,
            "trained_rows": self.trained_rows,
            "single_precision": self.single_precision,
            **({"encoder_files": self.encoder_files} if self.encoder_files else {}),
            **({} if self.loss_curve is None else {"loss_curve": self.loss_curve}),
            **({} if self.phrases is None else {"phrases": self.phrases.to_json()}),
            **(
                {}
                if self.encoder_digest is None
                else {"encoder_digest": self.encoder_digest}
            ),
        }

    def as_in_training(self, vectors: np.ndarray) -> np.ndarray:
        """Round embeddings to the precision used in training, to avoid training-serving skew."""
        return (
            vectors.astype(np.float32).astype(np.float64)
            if self.single_precision
            else vectors
        )

    def check_encoder(self, encoder: Encoder) -> None:
        """Raise if ``encoder`` differs from the training encoder, as its embeddings would silently give wrong scores."""
        if self.encoder_digest is not None and self.encoder_digest != encoder.digest:
            raise InputError("the model was trained with another encoder")
