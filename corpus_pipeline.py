"""Pipeline that turns raw documents into the token ids of a deduplicated, weighted training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. Every stage but the last returns
rows of ``docs`` with the input schema unchanged, including extra columns with arbitrary names.
Empty input produces empty output. No stage truncates text, regardless of its length.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortdesk.llm.digest_index import DigestIndex
from sortdesk.llm.language import UNDETERMINED, LanguageModel
from sortdesk.llm.near_duplicates import NearDuplicates
from sortdesk.llm.queries import (
    is_held_out,
    read_table,
    standard_curriculum,
    with_token_digests,
)
from sortdesk.session import scratch_folder, spread

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_SCORE`` for every language.

    The language model is fitted on the documents' own labels, so nothing is recognised if there are no labels.
    Duplicate rows are either all kept or all dropped.
    """
    model = LanguageModel.fit(docs.where(~is_held_out()))
    predictions_df = model.identify(
        spread(docs).select(F.struct("*").alias("document")), "document.text"
    )
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions_df.where(is_known_language).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are equal ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return DigestIndex(spark, scratch_folder(spark, "digest-index")).drop_copies(
        spread(docs)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (80% similarity on five-word shingles).

    Rows with null or blank text, or a null id, are kept. Duplicate rows are either all kept or all dropped.
    """
    return NearDuplicates().drop_copies(spread(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each once or twice according to the mix. Blank texts are dropped.

    Null text counts as blank. Duplicate rows each count towards their source's size and are sampled identically.
    """
    return standard_curriculum().mix(docs, position=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids, token count and digests per row, duplicates included. Null text yields only the end token."""
    tokenized_df = with_token_digests(docs.select("doc_id", "text"))
    return tokenized_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. Each result is written to the shared folder and reread."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
