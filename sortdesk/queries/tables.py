"""Access to a directory of service desk Parquet tables and the configuration stored in them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sortdesk.functions.labels import actual_labels
from sortdesk.functions.phrases import SitePhrases
from sortdesk.models.encoder import MeanEncoder
from sortdesk.models.weights import ModelBundle
from sortdesk.operators.cleaning import Cleaner
from sortdesk.operators.scoring import with_features
from sortdesk.plans.desk import Desk
from sortdesk.schema import RUN_PREDICTION_SCHEMA, InputError
from sortdesk.session import scratch_folder
from sortdesk.sources.exports import unpack_files
from sortdesk.sources.model_store import bundles_from_table

PRODUCTION_MODEL = "prod"

# Tables with a fixed schema. The others use schema inference so that missing columns are detected.
_SCHEMAS = {
    "site_phrases": "phrase_id bigint, kind string, phrase string, replacement string",
    "encoder_vocab": "token string, token_id bigint, vector array<double>",
    "past_predictions": RUN_PREDICTION_SCHEMA,
    "past_probabilities": "row_id bigint, model_name string, target string, pr_0 double, pr_1 double, pr_2 double",
    "ticket_files": "file_name string, content binary",
    "dashboard_lines": "line_no bigint, line string",
}


class Tables:
    """Reads ``<data_dir>/<name>.parquet`` on demand. No state is shared between instances."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.folder = spark, data_dir

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.load(self.path(name), "parquet", _SCHEMAS.get(name))

    def cleaned_tickets(self) -> DataFrame:
        """Return the labelled tickets with ``combined_text``, board, and zero-based severity and impact labels."""
        return self.cleaner.with_text(self.read("tickets")).withColumns(actual_labels())

    def featured_tickets(self) -> DataFrame:
        """Return the cleaned tickets with the predicted board and ``features`` from the production bundle."""
        return self.with_features(self.cleaned_tickets())

    def with_features(self, cleaned_df: DataFrame) -> DataFrame:
        """Add the predicted board and ``features`` to the given cleaned tickets using the production bundle."""
        bundle = self.bundle_in_use
        return with_features(
            cleaned_df, self.encoder, bundle.board, features=bundle.token_limit
        )

    def export_folder(self) -> str:
        """Unpack ``ticket_files`` to a new scratch directory and return its path."""
        export_dir = scratch_folder(self.spark, "exports")
        unpack_files(self.read("ticket_files"), export_dir)
        return export_dir

    def transformer_files(self) -> tuple[str, str]:
        """Unpack ``transformer_files`` to a new scratch directory and return the model and tokenizer paths."""
        model_dir = scratch_folder(self.spark, "transformer")
        unpack_files(self.read("transformer_files"), model_dir)
        return f"{model_dir}/model.onnx", f"{model_dir}/tokenizer.json"

    @cached_property
    def phrases(self) -> SitePhrases:
        return SitePhrases.from_table(self.read("site_phrases"))

    @cached_property
    def cleaner(self) -> Cleaner:
        return Cleaner(self.phrases)

    @cached_property
    def encoder(self) -> MeanEncoder:
        return MeanEncoder.from_table(self.read("encoder_vocab"))

    @cached_property
    def bundles(self) -> dict[str, ModelBundle]:
        return bundles_from_table(self.read("saved_models"))

    @property
    def bundle_in_use(self) -> ModelBundle:
        if PRODUCTION_MODEL not in self.bundles:
            raise InputError(f"no model is saved under the name {PRODUCTION_MODEL!r}")
        return self.bundles[PRODUCTION_MODEL]

    def new_desk(self, *, with_saved_models: bool = False) -> Desk:
        """Create a ``Desk`` with a new output directory, optionally seeding its model store from ``saved_models``."""
        desk = Desk(
            self.spark, self.cleaner, self.encoder, scratch_folder(self.spark, "desk")
        )
        for name, bundle in self.bundles.items() if with_saved_models else ():
            desk.models.save(name, bundle)
        return desk
