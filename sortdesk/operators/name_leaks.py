"""Find customer and company names that remain in the text after cleaning.

The name list grows with the number of tickets and a name can have any number of words, so this module avoids
broadcasting the list or shuffling every n-gram. It broadcasts two bounded-size prefilters instead: a lookup from a
name's first word to its possible word counts, and a Bloom filter of full names. Neither has false negatives, and
only the n-grams that pass both are joined with the name list.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortdesk.functions.text import ascii_lower
from sortdesk.operators.cleaning import Cleaner
from sortdesk.schema import IDENTITY_COLUMNS, TEXT_COLUMNS, present_columns
from sortdesk.session import meanwhile, stored

NAME_COLUMNS = {"contact": "contact_name", "company": "company_name"}

# Maximum number of rows in each prefilter. Hash collisions only let more false positives through to the join.
BLOOM_FILTER_SLOTS = 1 << 19


def find_leaked_names(tickets: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Return one row per raw ticket, ``kind`` and ``name`` found in its cleaned text, checking names from all tickets.

    Names and texts are compared as sequences of lowercase ASCII words. ``n_occurrences`` includes overlapping and
    nested matches; ``own_name`` indicates whether the match is the ticket's own name of that ``kind``.
    """
    id_columns = present_columns(tickets, IDENTITY_COLUMNS)
    with meanwhile(lambda: stored(_names(tickets))) as get_names:
        cleaned_df = cleaner.with_text(tickets.select(*id_columns, *TEXT_COLUMNS))
    texts_df = cleaned_df.withColumn("_ticket", F.monotonically_increasing_id())
    ticket_columns = ["_ticket", *id_columns, *NAME_COLUMNS.values()]
    matches_df = _find_candidate_names(texts_df, ticket_columns, get_names()).join(
        get_names(), "name"
    )
    counts_df = matches_df.groupBy(*ticket_columns, "kind", "name").agg(
        F.count("*").alias("n_occurrences")
    )
    is_own_name = F.col("name").eqNullSafe(
        _normalize_name(_own_names_by_kind()[F.col("kind")])
    )
    return counts_df.select(
        *id_columns, "kind", "name", "n_occurrences", is_own_name.alias("own_name")
    )


def _ascii_words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit("[a-z]+"), 0)


def _normalize_name(text: Column) -> Column:
    return F.array_join(_ascii_words(text), " ")


def _own_names_by_kind() -> Column:
    raw_names = (F.col(column).cast("string") for column in NAME_COLUMNS.values())
    return F.map_from_arrays(F.lit(list(NAME_COLUMNS)), F.array(*raw_names))


def _names(tickets: DataFrame) -> DataFrame:
    raw_names_df = tickets.select(
        F.explode(_own_names_by_kind()).alias("kind", "name")
    ).distinct()
    return (
        raw_names_df.withColumn("name", _normalize_name(F.col("name")))
        .where("name != ''")
        .distinct()
    )


def _bloom_slot(text: Column | str) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(BLOOM_FILTER_SLOTS))


def _bloom_bitmask(column_name: str) -> Column:
    """Return a 64-bit mask with up to three bits set, derived from hash bits not used for the slot index."""
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright(xxhash64({column_name}), {shift}) & 63))")
        for shift in (46, 52, 58)
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _find_candidate_names(
    texts_df: DataFrame, keep_columns: Sequence[str], names_df: DataFrame
) -> DataFrame:
    """Return ``keep_columns`` and a candidate ``name`` for each n-gram occurrence that passes both prefilters."""
    by_first_word = names_df.groupBy(
        _bloom_slot(F.substring_index("name", " ", 1)).alias("opening")
    )
    lengths_df = by_first_word.agg(
        F.collect_set(F.size(F.split("name", " "))).alias("lengths")
    )
    bitmask = _bloom_bitmask("name")
    bloom_filter = names_df.groupBy(_bloom_slot("name").alias("slot")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    # Use an outer explode: the optimizer would infer a filter from an inner one and clean every text again to evaluate it.
    return (
        texts_df.select(
            *keep_columns, _ascii_words(F.col("combined_text")).alias("words")
        )
        .select("*", F.posexplode_outer("words").alias("at", "word"))
        .join(F.broadcast(lengths_df), _bloom_slot("word") == F.col("opening"))
        .withColumn("length", F.explode("lengths"))
        .where("at + length <= size(words)")
        .selectExpr(
            *keep_columns, "concat_ws(' ', slice(words, at + 1, length)) AS name"
        )
        .join(
            F.broadcast(bloom_filter),
            (_bloom_slot("name") == F.col("slot"))
            & (bitmask.bitwiseAND(F.col("bits")) == bitmask),
        )
        .select(*keep_columns, "name")
    )
