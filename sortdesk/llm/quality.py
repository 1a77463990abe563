"""Heuristic text quality rules, defined as thresholds and compiled into a single projection of built-in functions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortdesk.functions.expressions import if_else, let
from sortdesk.llm.support.text import null_to_empty, split_words
from sortdesk.schema import InputError

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was with as be by are this from
    der die das und zu den von mit ist im ein eine nicht auf für dem als
    le la les de des du et un une en est que qui dans pour pas par sur
    el los las del y una es por con para se al no su lo
    """.split())
REPEAT_WINDOW = 5

MEASURES = {
    "n_words": "runs between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_stop_words": "words that are a stop word, as listed or capitalised",
    "n_covered_words": "words with a letter of some stop word, and so in a script that the list covers",
    "n_letterless_words": "words without a letter",
    "n_repeat_words": "words within a five-word window that occurs more than once",
    "n_lines": "lines with a word",
    "n_dup_lines": "of those, the ones equal to an earlier line",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}


@dataclass(frozen=True)
class Threshold:
    """A rule that passes if ``measure``, divided by the ``per`` measure, is between ``least`` and ``most`` inclusive.

    ``leeway`` is an absolute tolerance on the count, independent of text length, since a difference of one word is
    just noise. The rule is skipped if the denominator is 0.
    """

    name: str
    measure: str
    per: str | None = None
    least: float = 0.0
    most: float = float("inf")
    leeway: float = 0

    def __post_init__(self) -> None:
        if self.measure not in MEASURES or self.per not in (None, *MEASURES):
            raise InputError(
                f"the rule {self.name!r} may use only these measures: {', '.join(MEASURES)}"
            )

    def broken(self, measures: Column) -> Column:
        count = measures[self.measure]
        denominator = measures[self.per] if self.per else F.lit(1)
        max_ratio, min_ratio = (
            F.try_divide(count + tolerance, denominator)
            for tolerance in (self.leeway, -self.leeway)
        )
        return (max_ratio < self.least) | (min_ratio > self.most)


THRESHOLDS = (
    Threshold("too_short", "n_words", least=10),
    Threshold("repeated_passages", "n_repeat_words", per="n_words", most=0.2),
    Threshold("word_length", "word_chars", per="n_words", least=2.5, most=12),
    Threshold("symbols", "n_symbols", per="n_words", most=0.1),
    Threshold(
        "letterless_words", "n_letterless_words", per="n_words", most=0.2, leeway=3
    ),
    Threshold(
        "no_stop_words", "n_stop_words", per="n_covered_words", least=0.04, leeway=1.5
    ),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def evaluate_quality(
    df: DataFrame,
    text_col: str = "text",
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add a column for each of ``MEASURES``, plus ``failed_rules`` (rule names, in ``thresholds`` order) and ``kept``.

    Texts are measured in full, without a shuffle. Null is treated as empty text, so all its measures are 0.
    Thresholds are inclusive. The stop word ratio only considers words in scripts that the stop word list covers.
    All rows are preserved, including duplicates; empty input yields empty output. Existing columns with the same
    names are replaced.
    """

    def apply_rules(measures: Column) -> Column:
        rule_results = F.array(
            *(F.when(rule.broken(measures), rule.name) for rule in thresholds)
        )
        failed_rules = F.array_compact(rule_results.cast("array<string>"))
        measure_cols = (measures[name].alias(name) for name in MEASURES)
        return F.struct(
            *measure_cols,
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    output_cols = [*MEASURES, "failed_rules", "kept"]
    # Unpack with ``inline`` so the struct is computed only once, even when filtering on one of its fields.
    quality_fields = F.inline(
        F.array(
            let(_compute_measures(null_to_empty(text_col), stop_words), apply_rules)
        )
    )
    result_df = df.select(
        "*", quality_fields.alias(*(f"_{name}" for name in output_cols))
    ).drop(*output_cols)
    return result_df.toDF(*result_df.columns[: -len(output_cols)], *output_cols)


def _compute_measures(text: Column, stop_words: Iterable[str]) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    alphabet = "".join(sorted(set(filter(str.isalpha, "".join(stop_word_variants)))))

    def build_measures(tokens: Column, lines: Column) -> Column:
        measure_exprs = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_stop_words": F.size(
                F.filter(tokens, lambda word: word.isin(stop_word_variants))
            ),
            "n_covered_words": (
                F.regexp_count(text, F.lit(rf"[{alphabet}]\S*"))
                if alphabet
                else F.lit(0)
            ),
            "n_letterless_words": F.size(F.filter(tokens, _lacks_letter)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.ltrim(line).substr(1, 2).rlike("^[-*•●‣] ")
                )
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *(measure_exprs[name].cast("bigint").alias(name) for name in MEASURES)
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        split_words(text),
        lambda tokens: let(
            non_blank_lines, lambda lines: build_measures(tokens, lines)
        ),
    )


def _lacks_letter(word: Column) -> Column:
    # Fast path: most words start with a lowercase ASCII letter, and a range check is much cheaper than a regex.
    return ~word.between("a", "zz") & ~word.rlike(r"\p{L}")


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, so the cost is O(n log n)."""
    starts = F.sequence(F.lit(1), F.size(tokens) - (REPEAT_WINDOW - 1))

    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.arrays_zip(ngrams, starts).cast("array<struct<text:string,start:int>>")
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return if_else(
            all_distinct,
            F.lit(0),
            let(let(sorted_ngrams, _repeat_starts), _count_covered_words),
        )

    all_ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(tokens, start, REPEAT_WINDOW))
    )
    return if_else(
        F.size(tokens) > REPEAT_WINDOW, let(all_ngrams, count_from_ngrams), F.lit(0)
    )


def _repeat_starts(in_order: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        return (ngram["text"] == F.get(in_order, i - 1)["text"]) | (
            ngram["text"] == F.get(in_order, i + 1)["text"]
        )

    return F.sort_array(F.filter(in_order, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at ``starts``, clipping each at the next start to avoid overlap."""
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)
