"""Queries that run the corpus operators on a directory containing the ``documents`` and ``pages`` tables.

Each query takes ``(spark, data_dir)``, processes its whole table and returns one row per input row.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortdesk.llm.chat import ChatTemplate
from sortdesk.llm.curriculum import Curriculum, assign_schedules_round_robin
from sortdesk.llm.digest_index import DigestIndex, compute_fingerprints
from sortdesk.llm.language import LanguageModel
from sortdesk.llm.licenses import LicenseScanner
from sortdesk.llm.manifest import (
    LEAF_FIELDS,
    MerkleManifest,
    root_from_proof,
    leaf_digest,
)
from sortdesk.llm.near_duplicates import NearDuplicates
from sortdesk.llm.page_diff import extract_main_text
from sortdesk.llm.periodic_runs import PeriodicRuns
from sortdesk.llm.pieces import PieceTokenizer
from sortdesk.llm.quality import evaluate_quality
from sortdesk.llm.support.joins import broadcast_if_small
from sortdesk.llm.url_filter import ALLOW, BLOCK, UrlClassifier, UrlRule, filter_urls
from sortdesk.llm.warc import WarcWriter, list_archive
from sortdesk.schema import InputError
from sortdesk.session import checkpoint, scratch_folder, spread

PIECE_MODEL = "piece_bpe_32k.model"
# Sampling weight schedules over training: decaying (mean 5), constant (mean 2) and back-loaded (mean 1).
SCHEDULES = ((7, 5, 3), (2,), (0.5, 0.5, 2.5))
LONG_DOCUMENT_CHARS = 2000
TURNS_PER_PART = 2000
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Notice phrases whose occurrences are counted in the license report.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def standard_curriculum() -> Curriculum:
    """Build a curriculum of 150% of the corpus, capped at two epochs, with ``SCHEDULES`` assigned round-robin."""
    return Curriculum(assign_schedules_round_robin(SCHEDULES), volume=1.5, max_epochs=2)


def is_held_out() -> Column:
    """Return a predicate that selects the 25% of documents held out from language model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def with_token_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode ``text``, adding the tokenizer's columns, ``n_tokens`` and three SHA-256 digests.

    ``ids_sha256`` and ``offsets_sha256`` hash space-separated decimal values; ``decoded_sha256`` hashes the
    decoded text. ``tokenizer_dir`` must contain ``PIECE_MODEL`` and defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL}")
    tokenizer = PieceTokenizer(documents.sparkSession, f"{model_dir}/{PIECE_MODEL}")
    return tokenizer.encode(documents, decoded=True).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("bigint"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
            ),
            "offsets_sha256": F.sha2(
                F.array_join(F.col("token_offsets").cast("array<string>"), " "), 256
            ),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def chat_digests(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Format conversations, then compute counts and digests by parsing the formatted text.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text selected by the loss mask.

    Conversations with more than ``turns_per_part`` turns are split into parts that are escaped, rendered and
    parsed in parallel, with identical results. Only the strings to be hashed are reassembled, because SHA-256
    cannot be computed from partial digests.
    """
    template = ChatTemplate()
    turn_counts = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = checkpoint(
        turn_counts.where(F.col("count") > turns_per_part).select("long_id")
    )
    if long_ids.isEmpty():
        chats_df = _parse_formatted_chats(template, template.format(turns))
    else:
        long_ids = broadcast_if_small(long_ids)
        join_cond = F.col("conv_id").eqNullSafe(F.col("long_id"))
        short_df = _parse_formatted_chats(
            template, template.format(turns.join(long_ids, join_cond, "left_anti"))
        )
        parts_df = _parse_formatted_chats(
            template,
            template.format(
                turns.join(long_ids, join_cond, "left_semi"), turns_per_part
            ),
        )
        chats_df = short_df.unionByName(_merge_conversation_parts(parts_df))
    return chats_df.select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        (F.col("turn_chars") + len(template.begin)).alias("formatted_chars"),
        "escaped_turns",
        "round_trip",
    )


def _parse_formatted_chats(template: ChatTemplate, chats_df: DataFrame) -> DataFrame:
    """Replace the formatted text and loss mask with size metrics and the parsed ``lines`` and ``trained`` text."""
    formatted = F.col("formatted")
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    derived_cols = {
        "n_turns": F.size("turns").cast("bigint"),
        "lines": F.array_join(lines, ""),
        "trained": F.array_join(
            template.trained_texts(formatted, F.col("loss_spans")), ""
        ),
        "turn_chars": F.length(formatted).cast("bigint") - len(template.begin),
    }
    parsed_df = chats_df.withColumn("turns", template.parse(formatted))
    return parsed_df.withColumns(derived_cols).drop("formatted", "loss_spans", "turns")


def _merge_conversation_parts(parts_df: DataFrame) -> DataFrame:
    """Aggregate the per-part output of :func:`_parse_formatted_chats` into one row per conversation."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(F.isnull("part"), "part", "lines", "trained"))
    ).alias("parts")
    totals = (
        F.sum(name).alias(name) for name in ("n_turns", "turn_chars", "escaped_turns")
    )
    merged_df = parts_df.groupBy("conv_id").agg(
        sorted_parts, *totals, F.bool_and("round_trip").alias("round_trip")
    )
    text_cols = {
        name: F.array_join(f"parts.{name}", "") for name in ("lines", "trained")
    }
    return merged_df.withColumns(text_cols).drop("parts")


def classify_urls(pages: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Classify each page's URL with ``URL_RULES``, falling back to a classifier trained on ``labelled_df``."""
    classified_df = filter_urls(
        pages.select("page_id", "url"), URL_RULES, UrlClassifier.fit(labelled_df)
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run are broken by earliest start, then smallest period. Its four columns are null if
    the document has no runs. ``runs_sha256`` hashes one ``start,length,period`` line per run.
    """
    runs_df = PeriodicRuns().find(documents.select("doc_id", "text"))
    sort_keys = F.transform(
        "runs", lambda run: F.struct(-run["length"], run.alias("run"))
    )
    lines = F.transform(
        "runs",
        lambda run: F.printf(
            F.lit("%s,%s,%s\n"), run["start"], run["length"], run["period"]
        ),
    )
    return runs_df.withColumn("longest", F.array_min(sort_keys)["run"]).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def verify_copies(documents: DataFrame, copy_col: str = "copy") -> DataFrame:
    """Write a Merkle manifest of the documents and verify the copy of each text in ``copy_col`` against it.

    Each output row has its ``leaf``, ``subroot`` and ``root``, a digest of the proof's sibling hashes in bottom-up
    order, the ``folded_root`` recomputed from the copy and the proof, and whether it matches ``root``.
    """
    copy_leaf = leaf_digest(
        *(copy_col if field == "text" else field for field in LEAF_FIELDS)
    )
    hashed_df = documents.select(*LEAF_FIELDS, copy_leaf.alias("copy_leaf"))
    manifest = MerkleManifest.write(
        hashed_df,
        scratch_folder(documents.sparkSession, "manifest"),
        keep=["copy_leaf"],
    )
    siblings = F.array_join(
        F.transform("proof", lambda level: F.concat(level["left"], level["right"])), ""
    )
    digests = F.sha2(siblings, 256).alias("proof_sha256"), root_from_proof(
        "copy_leaf", "proof"
    ).alias("folded_root")
    proofs_df = manifest.proofs().select("doc_id", "leaf", "subroot", "root", *digests)
    return proofs_df.withColumn("verified", F.col("folded_root") == F.col("root"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token IDs, decoded text and offsets."""
    encoded_df = with_token_digests(
        spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    )
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "offsets_sha256"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, its length, the page it was compared with and their shared line count."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    length = F.length("text").cast("bigint")
    return texts_df.select(
        "page_id",
        "url",
        "text",
        length.alias("n_chars"),
        "partner_id",
        "n_shared_lines",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive, then read it back and list its records."""
    warc_dir = scratch_folder(spark, "archive")
    WarcWriter().write(read_table(spark, data_dir, "pages"), warc_dir)
    return list_archive(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(documents.where(~is_held_out()))
    predictions_df = model.identify(spread(documents.select("doc_id", "text")))
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and its overall quality result."""
    evaluated_df = evaluate_quality(
        spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_passages"])
    )
    return evaluated_df.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", "failed_rules"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the standard curriculum, ordered by first use."""
    plan_df = standard_curriculum().plan(
        spread(read_table(spark, data_dir, "documents"))
    )
    ordered_df = plan_df.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")
    return ordered_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace.

    A new index is loaded in two batches. Long documents are loaded first because earlier batches take
    precedence and the longest duplicate should be retained.
    """
    index = DigestIndex(spark, scratch_folder(spark, "digest-index"))
    fingerprints_df = compute_fingerprints(
        spread(read_table(spark, data_dir, "documents"))
    )
    is_long = F.col("length") >= LONG_DOCUMENT_CHARS
    index.add(fingerprints_df.where(is_long))
    index.add(fingerprints_df.where(~is_long))
    return (
        index.resolve(fingerprints_df)
        .withColumn("text_sha256", F.lower(F.hex("digest")))
        .drop("digest")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, transitively linking documents that share at least 80% of their four-word shingles."""
    return NearDuplicates(shingle_words=4).groups(
        spread(read_table(spark, data_dir, "documents"))
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and terms, plus the count and first and last positions of ``BASE_NOTICES``."""
    scan_df = LicenseScanner().scan(
        spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    )
    base_labels = F.array_distinct("base.label")
    return scan_df.withColumn(
        "base", F.filter("notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base_labels, "licenses")), ",").alias(
            "labels"
        ),
        F.col("license_score").alias("score"),
        "license_expression",
        "license_terms",
    )
