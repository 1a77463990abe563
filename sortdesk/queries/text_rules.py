"""Queries that apply each group of text rules in isolation to all tickets, to inspect its effect on real text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortdesk.functions import patterns, stages, text
from sortdesk.operators.cleaning import Cleaner
from sortdesk.operators.text_audits import raw_text
from sortdesk.queries.tables import Tables
from sortdesk.session import spread


def _select_ticket_columns(tables: Tables, **columns: Column) -> DataFrame:
    """Select ``row_id`` and the named columns. Later columns may reference earlier ones."""
    # Individual rules are cheap, so repartitioning is only worth the shuffle if the input is too small to use all cores.
    tickets = spread(tables.read("tickets"), bytes_per_core=4 << 20)
    return tickets.select(
        "row_id", *(column.alias(name) for name, column in columns.items())
    )


def _body() -> Column:
    return F.col("initial_description")


def preclean_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase ticket bodies and remove delimiters and image placeholders, preserving line structure."""
    return _select_ticket_columns(
        Tables(spark, data_dir), text=stages.preclean_body(_body())
    )


def strip_emails_and_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove host names and email addresses from ticket bodies and, in a separate column, remove links."""
    tables = Tables(spark, data_dir)
    return _select_ticket_columns(
        tables, no_emails=text.strip_emails(_body()), no_links=text.strip_links(_body())
    )


def strip_form_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase ticket bodies and remove web form prompts, then common greetings, with one column per step."""
    tables = Tables(spark, data_dir)
    no_prompts = text.strip_form_prompts(F.lower(_body()), tables.phrases)
    return _select_ticket_columns(
        tables,
        no_prompts=no_prompts,
        no_greetings=text.strip_greetings(F.col("no_prompts")),
    )


def scrub_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each body to one lowercase ASCII line without email addresses, links, long numbers or prompts."""
    tables = Tables(spark, data_dir)
    return _select_ticket_columns(
        tables, text=stages.scrub_text(_body(), tables.phrases)
    )


def cut_at_signoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase ticket bodies, truncate them at the sign-off or legal notice, and flag the truncated rows."""
    full_body = F.col("whole")
    return _select_ticket_columns(
        Tables(spark, data_dir),
        whole=F.lower(_body()),
        text=text.truncate_at_signoff(full_body),
        was_cut=F.col("text") != full_body,
    ).drop("whole")


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the sender's name, company and hyphen-delimited prefix from subject lines."""
    return _select_ticket_columns(Tables(spark, data_dir), summary=Cleaner().summary())


def strip_postal_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase ticket bodies and remove postal codes, local place names and address keywords."""
    return _select_ticket_columns(
        Tables(spark, data_dir),
        text=text.strip_locations(text.strip_postal_codes(F.lower(_body()))),
    )


def tidy_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove signature artifacts from ticket bodies, then stray dots, dashes and spaces, with one column per step."""
    no_artifacts = text.strip_signature_artifacts(_body())
    return _select_ticket_columns(
        Tables(spark, data_dir),
        no_noise=no_artifacts,
        tidy=text.clean_residue(F.col("no_noise")),
    )


def apply_site_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove footers and normalize automated notices in the combined subject and body."""
    tables = Tables(spark, data_dir)
    return _select_ticket_columns(
        tables,
        text=stages.apply_site_phrases(raw_text(". ", lower_body=True), tables.phrases),
    )


def final_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the final cleaning stage to the raw subject and body."""
    tables = Tables(spark, data_dir)
    combined_text = F.concat(raw_text(". ", lower_body=True), F.lit("."))
    return _select_ticket_columns(
        tables, text=stages.final_scrub(combined_text, tables.phrases)
    )


def strip_mail_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase ticket bodies and remove banners, header lines, IP and email addresses, tags and phone numbers."""
    tables = Tables(spark, data_dir)
    return _select_ticket_columns(
        tables, text=text.strip_mail_artifacts(_body(), tables.phrases)
    )


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation in two variants, keeping either sentence punctuation or only exclamation marks and apostrophes."""
    return _select_ticket_columns(
        Tables(spark, data_dir),
        keep_sentence_marks=text.strip_punctuation(
            _body(), patterns.SENTENCE_PUNCTUATION
        ),
        keep_words=text.strip_punctuation(_body(), patterns.WORD_PUNCTUATION),
    )


def strip_layout_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove bullets, image placeholders and backslashes from ticket bodies."""
    plain_text = text.strip_backslashes(
        text.strip_image_tags(text.strip_bullets(_body()))
    )
    return _select_ticket_columns(Tables(spark, data_dir), text=plain_text)
