"""Predict board, severity and impact for raw tickets."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from sortdesk.models.encoder import Encoder
from sortdesk.models.weights import ModelBundle
from sortdesk.operators.cleaning import RAW_BODY, Cleaner
from sortdesk.operators.encoding import load_transformer
from sortdesk.operators.names import NameList
from sortdesk.operators.ranking import with_row_number
from sortdesk.operators.scoring import PREDICTION_COLUMNS, score
from sortdesk.plans.desk import Desk
from sortdesk.schema import (
    IDENTITY_COLUMNS,
    TEXT_COLUMNS,
    InputError,
    present_columns,
    require_columns,
)
from sortdesk.sources.tickets import TicketSource


@dataclass(frozen=True)
class Predictor:
    """A loaded model bundle paired with the cleaning rules used to train it."""

    cleaner: Cleaner
    encoder: Encoder
    bundle: ModelBundle
    names: NameList | None = None

    @classmethod
    def load(cls, desk: Desk, model_name: str) -> Self:
        """Load a saved bundle, falling back to the desk's site phrases if it has none (as with external bundles)."""
        bundle = desk.models.load(model_name)
        if desk.encoder is None and not bundle.encoder_files:
            raise InputError(
                f"the model {model_name!r} needs the encoder that it was trained with"
            )
        encoder = desk.encoder or load_transformer(desk.spark, *bundle.encoder_files)
        bundle.check_encoder(encoder)
        cleaner = Cleaner(
            bundle.phrases or desk.cleaner.phrases, bundle.corrected_rules
        )
        return cls(
            desk.cleaner if cleaner == desk.cleaner else cleaner, encoder, bundle
        )

    def with_contacts_of(self, tickets: DataFrame) -> Self:
        """Pin the name list to the contacts in ``tickets``, so a ticket's prediction does not depend on its batch."""
        return replace(
            self, names=NameList(self.cleaner.contact_names(tickets)).prepared()
        )

    def __call__(self, tickets: DataFrame, *keep: str) -> DataFrame:
        """Return each ticket's ``keep`` columns and its three predicted labels with their probabilities."""
        input_df = tickets.select(*dict.fromkeys([*keep, *TEXT_COLUMNS]))
        cleaned = self.cleaner.with_text(
            input_df, self.names, keep_raw=RAW_BODY in keep
        )
        return score(cleaned, self.encoder, self.bundle).select(
            *keep, *PREDICTION_COLUMNS
        )


def predict(
    desk: Desk, source: TicketSource, model_name: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Score every ticket in ``source`` with a saved bundle. Only the five text columns are required.

    The result includes the input's ID columns, the ``keep`` columns and ``ticketnbr``. If the input has no
    ID columns, the result includes a zero-based ``row_no`` in input order and the five text columns instead.
    """
    predictor = Predictor.load(desk, model_name)
    tickets = desk.load(source, for_training=False)
    keep = [name.lower() for name in keep]
    require_columns(tickets, keep)
    id_columns = present_columns(tickets, IDENTITY_COLUMNS)
    if not id_columns:
        tickets = with_row_number(tickets, "row_no")
        id_columns = ["row_no", *TEXT_COLUMNS]
    columns = list(dict.fromkeys([*id_columns, *keep, "ticketnbr"]))
    return predictor(tickets, *columns)
