"""Save and load fitted models by name."""

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from sortdesk.models.weights import BoardHead, ModelBundle, PairwiseSvm, Record
from sortdesk.schema import InputError
from sortdesk.session import collect_small
from sortdesk.sources import storage

# Weight tables are collected to the driver in full and sent to every task.
MAX_MODELS = 1_000


class ModelStore:
    """A folder of model bundles and standalone linear models.

    Each model is one atomically written Parquet file, so an interrupted save leaves the
    previous version in place. Saving under an existing name supersedes that model entirely.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = storage.qualify_path(spark, folder)

    def save(self, name: str, bundle: ModelBundle) -> None:
        storage.write_record(self._path("bundle", name), bundle.to_record())

    def load(self, name: str) -> ModelBundle:
        return ModelBundle.from_record(self._read("bundle", name))

    def names(self) -> list[str]:
        """Return the names of the stored bundles."""
        bundle_dirs = (
            entry
            for entry in storage.list_folder(self.folder)
            if entry.name.startswith("bundle=")
        )
        return [
            unquote(entry.name.removeprefix("bundle="))
            for entry in bundle_dirs
            if storage.list_folder(entry.path)
        ]

    def save_svm(self, name: str, model: PairwiseSvm) -> None:
        storage.write_record(self._path("svm", name), model.to_record())

    def load_svm(self, name: str) -> PairwiseSvm:
        return PairwiseSvm.from_record(self._read("svm", name))

    def _path(self, model_type: str, name: str) -> str:
        return f"{self.folder}/{model_type}={quote(name, safe='')}"

    def _read(self, model_type: str, name: str) -> Record:
        record = storage.read_latest_record(self._path(model_type, name))
        if record is None:
            raise InputError(f"no model is saved under the name {name!r}")
        return record


def bundles_from_table(weights_df: DataFrame) -> dict[str, ModelBundle]:
    """Load model bundles from a table with one row of weights per ``model_name``."""
    rows = (
        collect_small(weights_df, MAX_MODELS, "the table of saved models")
        .sort_by("model_name")
        .to_pylist()
    )
    return {row["model_name"]: ModelBundle.from_record(row) for row in rows}


def heads_from_table(checkpoints_df: DataFrame) -> dict[int, BoardHead]:
    """Load board heads from a table with one row of weights per ``epoch``."""
    rows = (
        collect_small(checkpoints_df, MAX_MODELS, "the table of checkpoints")
        .sort_by("epoch")
        .to_pylist()
    )
    return {row["epoch"]: BoardHead.from_record(row) for row in rows}
