"""Text profiling reports for maintaining cleaning rules and encoder settings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortdesk.functions.expressions import nested_literal, utc_month
from sortdesk.functions.phrases import SitePhrases
from sortdesk.models.encoder import MeanEncoder
from sortdesk.operators.cleaning import Cleaner
from sortdesk.operators.encoding import token_count
from sortdesk.operators.names import NameList
from sortdesk.schema import SOURCES
from sortdesk.session import spread

TOKEN_LIMITS = (100, 256, 512)
PERCENTILES = (50, 90, 99)
# 2^14 registers give a relative standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def raw_text(separator: str, *, lower_body: bool = False) -> Column:
    """Concatenate the raw subject and body with ``separator``, treating nulls as empty strings."""
    summary, body = (
        F.coalesce(name, F.lit("")) for name in ("summary", "initial_description")
    )
    return F.concat_ws(separator, summary, F.lower(body) if lower_body else body)


def text_profile(clean_tickets: DataFrame) -> DataFrame:
    """Return the ticket count and the mean and maximum cleaned text length per board and severity."""
    return (
        clean_tickets.select(
            "board", "severity", F.length("combined_text").alias("length")
        )
        .groupBy("board", "severity")
        .agg(
            F.count("*").alias("n"),
            F.avg("length").alias("mean_length"),
            F.max("length").alias("max_length"),
        )
    )


def cleaning_loss(tickets: DataFrame, phrases: SitePhrases) -> DataFrame:
    """Report, per source, how much text cleaning removes and how often the corrected rules change the result."""
    standard_cleaner = Cleaner(phrases)
    corrected_df = Cleaner(phrases, corrected=True).with_text(tickets, keep_raw=True)
    corrected_df = corrected_df.withColumnRenamed("combined_text", "corrected_text")
    names = NameList(standard_cleaner.contact_names(tickets))
    ticket_metrics = standard_cleaner.with_text(
        corrected_df, names, keep_raw=True, keep_description=True
    ).selectExpr(
        "source",
        "nvl(length(summary), 0) + nvl(length(initial_description), 0) AS raw_chars",
        "length(combined_text) AS clean_chars",
        "if(initial_description RLIKE '[A-Za-z]' AND description NOT RLIKE '[A-Za-z]', 1, 0) AS n_body_lost",
        "if(combined_text = 'renewal', 1, 0) AS n_fallback",
        "if(combined_text != corrected_text, 1, 0) AS n_changed_by_correction",
    )
    totals = (F.sum(name).alias(name) for name in ticket_metrics.columns[1:])
    return ticket_metrics.groupBy("source").agg(F.count("*").alias("n"), *totals)


def phrase_usage(tickets: DataFrame, phrase_table: DataFrame) -> DataFrame:
    """Count each configured phrase's occurrences in the raw text, and the tickets and companies it appears in."""
    entries = SitePhrases.from_table(phrase_table).entries
    phrases = F.transform(
        nested_literal(
            [{"id": e.phrase_id, "text": e.phrase} for e in entries],
            "array<struct<id: bigint, text: string>>",
        ),
        lambda phrase: phrase.withField("text", F.lower(phrase["text"])),
    )
    matched_bytes_sql = "octet_length(text) - octet_length(replace(text, phrase.text))"
    usage = (
        spread(tickets)
        .select("company_name", F.lower(raw_text(". ")).alias("text"))
        .select(
            "*",
            F.explode(
                F.filter(phrases, lambda phrase: F.contains("text", phrase["text"]))
            ).alias("phrase"),
        )
        .groupBy(F.col("phrase.id").alias("phrase_id"))
        .agg(
            F.count("*").alias("n_tickets"),
            F.expr(
                f"sum(({matched_bytes_sql}) div greatest(octet_length(phrase.text), 1)) AS n_occurrences"
            ),
            F.count_distinct("company_name").alias("n_companies"),
        )
    )
    return (
        phrase_table.select("phrase_id", "kind")
        .join(usage, "phrase_id", "left")
        .fillna(0)
    )


def token_lengths(clean_tickets: DataFrame, encoder: MeanEncoder) -> DataFrame:
    """Return token length quantiles and the number of texts over each token limit, per source and overall (``all``)."""
    source = F.col("source")
    lengths = clean_tickets.select(
        F.when(source.isin(*SOURCES.values()), source)
        .otherwise("other")
        .alias("source_group"),
        token_count("combined_text", encoder).alias("length"),
    )
    counts = {"n": F.count("*")} | {
        f"n_over_{limit}": F.expr(f"count_if(length > {limit})")
        for limit in TOKEN_LIMITS
    }
    quantiles = F.percentile_approx(
        "length", [percent / 100 for percent in PERCENTILES], accuracy=2_000
    )
    return (
        lengths.rollup("source_group")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            quantiles.alias("quantiles"),
        )
        .select(
            F.coalesce("source_group", F.lit("all")).alias("source_group"),
            *counts,
            *(
                F.get("quantiles", index).alias(f"p{percent}")
                for index, percent in enumerate(PERCENTILES)
            ),
        )
    )


def name_list_growth(tickets: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct contact names.

    Each month is aggregated into one HyperLogLog sketch, so names are never shuffled and the
    cumulative window only processes one row per month.
    """
    # Hash the names because sketches ignore empty strings, and the empty name counts as a name list entry.
    name_hash = F.xxhash64(Cleaner().own_name())
    monthly_sketches = (
        tickets.where("date_entered IS NOT NULL")
        .groupBy(utc_month(F.col("date_entered")).alias("month"))
        .agg(
            F.count("*").alias("n_tickets"),
            F.hll_sketch_agg(name_hash, HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return monthly_sketches.select(
        "month",
        "n_tickets",
        F.hll_sketch_estimate("sketch").alias("names_in_month"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(Window.orderBy("month"))
        ).alias("names_so_far"),
    )
