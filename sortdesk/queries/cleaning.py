"""Queries for each stage of ticket cleaning, and reports on its effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortdesk.functions.expressions import utc_date
from sortdesk.functions.labels import class_index
from sortdesk.functions.text import join_first_words, split_words
from sortdesk.operators import cleaning, text_audits
from sortdesk.operators.cleaning import Cleaner
from sortdesk.operators.name_leaks import find_leaked_names
from sortdesk.operators.names import NameList
from sortdesk.plans.incremental import CleanTicketTable
from sortdesk.plans.quarantine import quarantine
from sortdesk.plans.training import BOARD_WORD_LIMIT
from sortdesk.queries.tables import Tables
from sortdesk.schema import TEXT_COLUMNS
from sortdesk.session import scratch_folder
from sortdesk.sources.outputs import VersionedTable

PREVIEW_ROWS = 5


def classify_body_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per body line, with flags for greetings and for header or signature lines."""
    return cleaning.explode_body_lines(Tables(spark, data_dir).read("tickets"))


def match_contact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks that start with any contact name and are therefore treated as signatures."""
    return cleaning.find_contact_name_blocks(Tables(spark, data_dir).read("tickets"))


def extract_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket body with its greeting, header and signature blocks removed."""
    return (
        Cleaner()
        .with_body(Tables(spark, data_dir).read("tickets"))
        .select("row_id", "body")
    )


def clean_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's message, cleaned and truncated at its sign-off."""
    tables = Tables(spark, data_dir)
    return tables.cleaner.with_description(tables.read("tickets")).select(
        "row_id", "description"
    )


def clean_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model-ready table: combined cleaned text, shifted labels and one-hot encoded source and board."""
    tables = Tables(spark, data_dir)
    return tables.cleaner.clean(tables.read("tickets"))


def clean_tickets_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned text and severity flags using the corrected rules, which preserve more of each message."""
    tables = Tables(spark, data_dir)
    cleaned = Cleaner(tables.phrases, corrected=True).clean(tables.read("tickets"))
    return cleaned.select("row_id", "combined_text", "low_vs_medhigh", "lowmed_vs_high")


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's shifted labels and its source, board and severity flags."""
    return (
        Tables(spark, data_dir)
        .read("tickets")
        .select("row_id", *cleaning.label_columns())
    )


def preview_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned text of the first five tickets, using the full table's name list."""
    tables = Tables(spark, data_dir)
    tickets = tables.read("tickets")
    names = NameList(tables.cleaner.contact_names(tickets))
    cleaned = tables.cleaner.with_text(
        tickets.orderBy("row_id").limit(PREVIEW_ROWS), names, keep_raw=True
    )
    return cleaned.select(
        "row_id", "summary", "initial_description", "source", "combined_text"
    )


def prepare_board_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the board classifier's input: each ticket's first 512 words and its board as a class index."""
    return (
        Tables(spark, data_dir)
        .cleaned_tickets()
        .withColumn("words", split_words(F.col("combined_text")))
        .select(
            "row_id",
            join_first_words(F.col("words"), BOARD_WORD_LIMIT).alias("text"),
            F.size("words").alias("word_count"),
            class_index("board", "board").alias("board_index"),
        )
    )


def quarantine_bad_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected tickets to separate tables and return the label validation errors."""
    folder = scratch_folder(spark, "quarantine")
    valid_table, rejected_table = (
        VersionedTable(spark, f"{folder}/{name}") for name in ("usable", "rejected")
    )
    return quarantine(
        Tables(spark, data_dir).read("tickets"), valid_table, rejected_table
    )


def incremental_clean_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tickets into a cleaned table in yearly batches and flag those revised by a later batch."""
    tables = Tables(spark, data_dir)
    year = F.coalesce(F.year(utc_date(F.col("date_entered"))), F.lit(0))
    tickets = tables.read("tickets").select(
        "row_id", year.alias("load_year"), *TEXT_COLUMNS
    )
    folder = scratch_folder(spark, "clean-tickets")
    for load_year in sorted(
        tables.read("tickets").select(F.collect_set(year)).first()[0]
    ) or [0]:
        # Reopen the table for each batch to simulate separate runs of a scheduled job.
        table = CleanTicketTable(spark, folder, tables.cleaner)
        table.apply(tickets.where(F.col("load_year") == load_year), f"year-{load_year}")
    return table.read().select("row_id", "load_year", "combined_text", "revised")


def board_severity_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket count and the mean and maximum cleaned text length per board and severity."""
    return text_audits.text_profile(Tables(spark, data_dir).cleaned_tickets())


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, how much text cleaning removes and how often the corrected rules change the result."""
    tables = Tables(spark, data_dir)
    return text_audits.cleaning_loss(tables.read("tickets"), tables.phrases)


def find_surviving_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contact and company names that remain in the cleaned text and so leak into models and prediction files."""
    tables = Tables(spark, data_dir)
    return find_leaked_names(tables.read("tickets"), tables.cleaner)


def site_phrase_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each configured phrase, so that unused ones can be removed."""
    tables = Tables(spark, data_dir)
    return text_audits.phrase_usage(tables.read("tickets"), tables.read("site_phrases"))


def approx_name_list_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly growth of the name list used for signature removal, with about 1% error."""
    return text_audits.name_list_growth(Tables(spark, data_dir).read("tickets"))
