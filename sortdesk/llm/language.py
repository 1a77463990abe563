"""Language identification using kernel ridge regression with a string kernel.

Each passage is represented as the set of its hashed character n-grams of every length up to ``longest_gram``.
The kernel of two passages is the number of n-grams they share, normalized so that self-similarity is 1
(a blended-spectrum presence kernel). A text is the length-weighted mean of its passage vectors, so the whole
text contributes and long texts do not saturate the feature space.

Training uses the Nyström approximation: each language's one-vs-rest function is a linear combination of the
kernels with a few landmark passages. Executors aggregate the normal equations, whose size depends on the number
of landmarks rather than the number of training rows.
"""

import math
import unicodedata
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortdesk.functions.expressions import nested_literal
from sortdesk.llm.support.batches import append_columns, map_tuples, slice_batches
from sortdesk.llm.support.text import to_valid_utf8
from sortdesk.session import checkpoint, collect_small

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PASSAGES_PER_BATCH = 32

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Nearly all higher code points are also ideographs, so category lookups are clipped to this one.
_FIRST_EXTRA_IDEOGRAPH = 0x20000


class SpectrumKernel:
    """Explicit feature map for the kernel: the kernel of two texts is the dot product of their vectors."""

    def __init__(
        self, longest_gram: int = 4, hash_bits: int = 15, passage_chars: int = 4096
    ) -> None:
        self.longest_gram = longest_gram
        self.hash_bits = hash_bits
        self.passage_chars = passage_chars
        categories = map(
            unicodedata.category, map(chr, range(_FIRST_EXTRA_IDEOGRAPH + 1))
        )
        self._in_words = np.array([category[0] in "LM" for category in categories])

    def passages(self, text: str) -> list[np.ndarray]:
        """Lowercase the text, delimit its words with single spaces and split the code points into equal chunks."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        in_word = self._in_words.take(code_points, mode="clip")
        code_points = np.where(in_word, code_points, _SPACE)[
            in_word | np.append(True, in_word[:-1])
        ]
        return np.array_split(
            code_points, math.ceil(len(code_points) / self.passage_chars)
        )

    def vectors(self, passages: Sequence[np.ndarray]) -> np.ndarray:
        """Return one L2-normalized row per passage, indicating which hashed n-grams it contains."""
        presence = np.zeros((len(passages), 1 << self.hash_bits), bool)
        for row, code_points in zip(presence, passages):
            hashes = np.zeros(len(code_points) + 1, np.uint32)
            for offset in range(self.longest_gram):
                hashes = (
                    hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[offset:]
                ) * _HASH_MULTIPLIER
                row[(hashes >> (32 - self.hash_bits)).astype(np.intp)] = True
        return presence * np.float32(
            [[np.count_nonzero(row) ** -0.5] for row in presence]
        )

    def project(self, texts: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Multiply each text's feature vector by ``matrix``, processing the passages in small batches."""
        sums = np.zeros((len(texts), matrix.shape[1]))
        lengths = np.zeros((len(texts), 1))
        indexed_passages = (
            (i, passage)
            for i, text in enumerate(texts)
            for passage in self.passages(text)
        )
        for batch in batched(indexed_passages, PASSAGES_PER_BATCH):
            text_indices, passages = map(list, zip(*batch))
            weights = np.array([[len(passage)] for passage in passages], float)
            np.add.at(sums, text_indices, weights * (self.vectors(passages) @ matrix))
            np.add.at(lengths, text_indices, weights)
        return sums / lengths


@dataclass(frozen=True)
class LanguageModel:
    """A trained one-vs-rest language classifier.

    ``weights`` has one column per language: the sum of the landmark vectors, weighted by that language's
    coefficients. Multiplying by it is equivalent to combining the kernels with all landmarks, but cheaper.
    """

    kernel: SpectrumKernel
    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        *,
        sample_per_language: int = 1000,
        landmarks: int = 256,
        ridge: float = 0.05,
        kernel: SpectrumKernel | None = None,
    ) -> Self:
        """Train a model on the ``text`` and ``lang`` columns; no other column is read.

        At most ``sample_per_language`` distinct texts per language are sampled by hash, so the model does not
        depend on row order and duplicates count once. The ``landmarks`` are divided equally among the
        languages; each is a passage selected by hash from anywhere in one of the sampled texts.

        Rows with a null or ``und`` label, or with no letters, are ignored. If no rows remain, the model always
        predicts ``und``.
        """
        kernel = kernel or SpectrumKernel()
        sample, languages = _sample_per_language(training_df, sample_per_language)
        if not languages:
            return cls(
                kernel, [UNDETERMINED], np.zeros((1 << kernel.hash_bits, 1), np.float32)
            )
        landmark_texts = sample.where(
            F.col("rank") <= max(1, landmarks // len(languages))
        )
        passages = _sample_passages(landmark_texts, kernel)
        basis = kernel.vectors(passages)
        gram, moments = np.hsplit(
            _build_normal_equations(sample, languages, kernel, passages), [len(basis)]
        )
        coefficients = np.linalg.lstsq(
            gram + ridge * (basis @ basis.T), moments, rcond=1e-10
        )[0]
        return cls(kernel, languages, basis.T @ coefficients.astype(np.float32))

    def identify(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, the predicted language's share of all positive one-vs-rest outputs.

        Texts are scored in full, without a shuffle. Null text or text with no letters gets ``und`` and score 0.
        Ties are broken alphabetically by language. All rows are preserved, including duplicates, and empty input
        produces empty output. Existing columns with these names are overwritten.
        """
        broadcast_model = df.sparkSession.sparkContext.broadcast(self)
        return append_columns(
            df,
            to_valid_utf8(text_col),
            lambda texts: broadcast_model.value._predict(texts.to_pylist()),
            "lang_pred string, score double",
        )

    def _predict(self, texts: list[str]) -> list[pa.Array]:
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        outputs = self.kernel.project(texts, self.weights)
        positive_outputs = outputs.clip(min=0)
        scores = positive_outputs.max(axis=1) / positive_outputs.sum(axis=1).clip(
            min=1e-12
        )
        predictions = np.where(
            has_letter, np.array(self.languages)[outputs.argmax(axis=1)], UNDETERMINED
        )
        return [
            pa.array(predictions, pa.string()),
            pa.array(np.where(has_letter, scores, 0).round(4)),
        ]


def _sample_per_language(
    training_df: DataFrame, sample_size: int
) -> tuple[DataFrame, list[str]]:
    """Return up to ``sample_size`` texts per language, with their ``rank`` by hash, and the sorted languages.

    Hashes are uniform, so a filter can downsample each language to about twice that size before any shuffle.
    """
    valid_df = training_df.select(F.col("lang").cast("string"), "text").where(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    )
    counts = valid_df.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    counts = (
        collect_small(counts, MAX_LANGUAGES, "the list of languages")
        .sort_by("lang")
        .to_pydict()
    )
    rates = [2 * sample_size / max(num_texts, 1) for num_texts in counts["texts"]]
    rate_map = F.map_from_arrays(
        nested_literal(counts["lang"], "array<string>"),
        nested_literal(rates, "array<double>"),
    )
    hashed = valid_df.withColumn(
        "draw", F.pmod(F.xxhash64("text"), 1 << 53) / (1 << 53)
    )
    downsampled = hashed.where(F.col("draw") < rate_map[F.col("lang")]).distinct()
    ranked = downsampled.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    )
    sample = ranked.where(F.col("rank") <= sample_size).select(
        "lang", "rank", F.make_valid_utf8("text").alias("text")
    )
    return checkpoint(sample), counts["lang"]


def _sample_passages(df: DataFrame, kernel: SpectrumKernel) -> list[np.ndarray]:
    """Return the passage with the smallest hash from each text."""

    def select_passages(rows: Iterator[tuple[str]]) -> Iterator[tuple[bytes]]:
        return (
            (min(kernel.passages(text), key=zlib.crc32).tobytes(),) for (text,) in rows
        )

    passage_rows = sorted(
        map_tuples(df.select("text"), select_passages, "passage binary").collect()
    )
    return [np.frombuffer(row.passage, np.uint32) for row in passage_rows]


def _build_normal_equations(
    sample: DataFrame,
    languages: list[str],
    kernel: SpectrumKernel,
    landmarks: list[np.ndarray],
) -> np.ndarray:
    """Compute K'[K Y], where K is the sample-by-landmark kernel matrix and Y holds the one-hot labels."""
    shape = len(landmarks), len(landmarks) + len(languages)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        basis, sums = None, np.zeros(shape)
        for batch in slice_batches(batches):
            if basis is None:
                basis = kernel.vectors(landmarks)
            kernel_matrix = kernel.project(batch["text"].to_pylist(), basis.T)
            one_hot = np.array(batch["lang"].to_pylist())[:, None] == np.array(
                languages
            )
            sums += kernel_matrix.T @ np.hstack([kernel_matrix, one_hot])
        if basis is not None:
            yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = (
        sample.mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    return cells.toArrow().sort_by("cell").column(1).to_numpy().reshape(shape)
