"""Text cleaning rules, each a ``Column -> Column`` function composed of built-in expressions.

A rule replaces all non-overlapping matches from left to right, propagates nulls, does not
trim, and evaluates its input only once, so rules can be nested freely.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from itertools import takewhile

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortdesk.functions import patterns as P
from sortdesk.functions.expressions import if_else, nested_literal, let
from sortdesk.functions.phrases import SitePhrases

Rule = Callable[[Column], Column]

# From this many literals on, a single regex scan is cheaper than searching for each one separately.
_MANY_LITERALS = 10


def apply_if(text: Column, predicate: Callable[[Column], Column], rule: Rule) -> Column:
    """Apply ``rule`` only where the cheaper ``predicate`` holds. It must hold for every text the rule would change."""
    return let(text, lambda t: if_else(predicate(t), rule(t), t))


def apply_with_prefilter(
    text: Column, prefilter: str, rule: Rule, mark: str = ""
) -> Column:
    """Apply ``rule`` only to texts that match the cheap regex ``prefilter`` and contain the literal ``mark``.

    Every text that the rule would change must pass both checks.
    """
    return apply_if(text, lambda t: _matches_prefilter(t, prefilter, mark), rule)


def _matches_prefilter(text: Column, prefilter: str, mark: str) -> Column:
    return (
        _contains_literal(text, mark) & text.rlike(prefilter)
        if mark
        else text.rlike(prefilter)
    )


def _contains_literal(text: Column, literal: Column | str) -> Column:
    """Test for a substring. ``contains`` is much cheaper than ``replace`` or a regex, especially on binary values."""
    return F.contains(text.cast("binary"), F.lit(literal).cast("binary"))


def may_contain_any(text: Column, literals: Sequence[str]) -> Column:
    """Check for any of the literals in a single scan, with few false positives and no false negatives."""
    return (
        _matches_prefilter(
            text, P.build_literal_prefilter(literals), _common_prefix(literals)
        )
        if literals
        else F.lit(False)
    )


def _common_prefix(literals: Sequence[str]) -> str:
    return "".join(
        chars[0]
        for chars in takewhile(
            lambda characters: len(set(characters)) == 1, zip(*literals)
        )
    )


def _fold_rules(
    text: Column, entries: Sequence[tuple[str, ...]], rule: Callable[..., Column]
) -> Column:
    """Apply ``rule(text, *entry)`` for each tuple of literals in order, keeping the query plan depth constant."""
    if not entries:
        return text
    return F.aggregate(
        nested_literal(list(entries), "array<array<string>>"),
        text,
        lambda acc, entry: rule(
            acc, *(F.get(entry, index) for index in range(len(entries[0])))
        ),
    )


def _fold_matching_rules(
    text: Column, entries: Sequence[tuple[str, ...]], rule: Callable[..., Column]
) -> Column:
    """Like :func:`_fold_rules`, but skip entries whose first literal is absent, or the whole fold if all are."""

    def apply_if_present(acc: Column, *entry: Column) -> Column:
        return if_else(_contains_literal(acc, entry[0]), rule(acc, *entry), acc)

    literals = [entry[0] for entry in entries if entry[0] is not None]
    if len(literals) >= _MANY_LITERALS or (
        len(literals) > 2 and _common_prefix(literals)
    ):
        return apply_if(
            text,
            lambda t: may_contain_any(t, literals),
            lambda t: _fold_rules(t, entries, apply_if_present),
        )
    return _fold_rules(text, entries, apply_if_present)


def _has_non_ascii(text: Column) -> Column:
    return F.length(text) < F.octet_length(text)


def _replace_if_contains(text: Column, *rules: tuple[str, str, str]) -> Column:
    """Run expensive (literal, pattern, replacement) rules only on texts that contain the literal.

    The literal must be a substring of every match of the pattern.
    """
    return _fold_matching_rules(
        text,
        rules,
        lambda t, _, pattern, replacement: F.regexp_replace(t, pattern, replacement),
    )


def _replace_if_matches(
    text: Column, prefilter: str, pattern: str, replacement: str, mark: str = ""
) -> Column:
    """Run an expensive regex replacement only on texts that match the cheap regex ``prefilter``."""
    return apply_with_prefilter(
        text, prefilter, lambda t: F.regexp_replace(t, pattern, replacement), mark
    )


def replace_phrases(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    """Replace literal phrases in order; each replacement operates on the output of the previous one."""
    return _fold_matching_rules(text, replacements, F.replace)


def replace_with_space(text: Column, literals: Iterable[str]) -> Column:
    """Replace each literal, in order, with a single space."""
    return replace_phrases(text, [(literal, " ") for literal in literals])


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(P.SPACE_CHARACTERS))


def strip_non_ascii(text: Column) -> Column:
    """Remove all non-ASCII characters; accented letters are dropped, not transliterated."""
    return let(
        text,
        lambda t: if_else(_has_non_ascii(t), F.regexp_replace(t, P.NON_ASCII, ""), t),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase the text, then remove non-ASCII characters."""
    return strip_non_ascii(F.lower(text))


def strip_delimiters(text: Column, *, keep_lines: bool) -> Column:
    """Replace asterisks, slashes, separating hyphens and, unless ``keep_lines`` is set, newlines with a space."""
    hyphen_pattern, delimiters = (
        (P.SEPARATING_HYPHEN, "*/")
        if keep_lines
        else (P.SEPARATING_HYPHEN_WITHIN_LINE, "*/\n")
    )
    return replace_with_space(
        _replace_if_matches(text, P.HYPHEN_PREFILTER, hyphen_pattern, " ", mark="-"),
        delimiters,
    )


def strip_emails(text: Column, *, stop_at_space: bool = False) -> Column:
    """Remove hostnames (by default with the following words), then replace words containing ``@`` with a space."""
    host_pattern = P.HOST_AND_PATH if stop_at_space else P.HOST_AND_WORDS
    text = _replace_if_matches(text, P.DOMAIN_PREFILTER, host_pattern, "")
    return _replace_if_contains(text, ("@", P.WORD_WITH_AT_SIGN, " "))


def strip_links(text: Column) -> Column:
    """Replace links and ``www.`` hosts with a space."""
    text = _replace_if_matches(text, P.DOMAIN_PREFILTER, P.LINK, " ")
    host_rules = [(prefix, pattern, "$1 ") for prefix, pattern in P.WEB_HOSTS.items()]
    return _replace_if_contains(text, *host_rules)


def strip_bullets(text: Column) -> Column:
    """Replace each bullet with a space."""
    return replace_with_space(text, P.BULLETS)


def strip_image_tags(text: Column, tags: Iterable[str] = P.IMAGE_TAGS) -> Column:
    """Replace image placeholders with a space. Matching is case-sensitive."""
    return replace_with_space(text, tags)


def strip_backslashes(text: Column) -> Column:
    """Replace each backslash with a space."""
    return replace_with_space(text, ["\\"])


def strip_form_prompts(text: Column, phrases: SitePhrases) -> Column:
    """Remove the web form's fixed questions, leaving the answers."""
    return replace_phrases(text, phrases.of_kind("form_prompt"))


def strip_greetings(text: Column) -> Column:
    """Replace common greetings such as "good morning" with a space."""
    return replace_with_space(text, P.COMMON_GREETINGS)


def strip_long_numbers(text: Column) -> Column:
    """Replace each run of three or more digits with a space."""
    return F.regexp_replace(text, P.DIGIT + "{3,}", " ")


def strip_digits(text: Column) -> Column:
    """Replace each digit with a space."""
    return F.regexp_replace(text, P.DIGIT, " ")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of two or more whitespace characters with one space. ASCII text uses a cheaper regex."""
    patterns = [f"{space}{space}+" for space in (P.SPACE, P.ASCII_SPACE)]
    return let(
        text,
        lambda t: if_else(
            _has_non_ascii(t),
            *(F.regexp_replace(t, pattern, " ") for pattern in patterns),
        ),
    )


def collapse_numbers_and_whitespace(text: Column) -> Column:
    """Apply :func:`strip_long_numbers` and then :func:`collapse_whitespace` to ASCII text in a single scan."""
    return F.regexp_replace(text, P.LONG_NUMBERS_AND_WHITESPACE, " ")


def strip_signature_artifacts(text: Column) -> Column:
    """Replace the pipes, labels and empty brackets left over from a signature with a space."""
    return replace_with_space(text, P.SIGNATURE_ARTIFACTS)


def clean_residue(text: Column) -> Column:
    """Remove the stray dots, dashes, isolated characters and spaces left by other rules."""
    text = F.regexp_replace(
        F.regexp_replace(text, P.STRAY_PUNCTUATION, " "), P.ISOLATED_CHARACTERS, ""
    )
    text = collapse_whitespace(replace_phrases(text, [("..", ""), (". .", ".")]))
    return replace_phrases(text, [(" .", "")])


def has_remaining_residue(cleaned: Column) -> Column:
    """Check whether a second pass of :func:`clean_residue` would change its output.

    The output has no whitespace runs and no space before a dot, and all but two of the steps require one of those.
    """
    return _contains_literal(cleaned, "..") | cleaned.rlike(P.ISOLATED_CHARACTERS)


def truncate_at_signoff(text: Column) -> Column:
    """Truncate lowercase text at its sign-off or legal notice."""
    markers = [(marker,) for marker in P.SIGNOFF_MARKERS]
    return _fold_matching_rules(
        text,
        markers,
        lambda t, marker: F.call_function("substring_index", t, marker, F.lit(1)),
    )


def strip_postal_codes(text: Column) -> Column:
    """Remove postal codes, including those embedded in words."""
    return _replace_if_matches(text, P.POSTAL_CODE_PREFILTER, P.POSTAL_CODE, "")


def strip_locations(text: Column) -> Column:
    """Replace local place names and address abbreviations with a space."""
    return replace_with_space(text, P.ADDRESS_WORDS)


def strip_hashes(text: Column) -> Column:
    """Remove the ``###`` prefix of web form headings."""
    return replace_phrases(text, [("###", "")])


def strip_bracketed(text: Column) -> Column:
    """Remove everything from a ``[`` to the last ``]`` that precedes any ``)``."""
    return _replace_if_contains(text, ("[", P.BRACKETS_UP_TO_LAST, "$1"))


def normalize_alert(
    text: Column, phrases: SitePhrases, *, lower_case: bool = False
) -> Column:
    """Replace a text that contains an alert phrase with that alert's canonical text."""

    def replace_if_alert(acc: Column, phrase: Column, canonical_text: Column) -> Column:
        has_phrase = F.contains(acc, F.lower(phrase) if lower_case else phrase)
        return if_else(has_phrase, canonical_text, acc)

    return _fold_rules(text, phrases.of_kind("alert"), replace_if_alert)


def normalize_renewal(text: Column, phrases: SitePhrases) -> Column:
    """Remove expiry notices and the preceding month; an empty result becomes ``renewal``."""
    notice_rules = [
        (
            phrase,
            r"(?: -[A-z]{3}- )?" + re.escape(phrase),
            re.sub(r"[\\$]", r"\\\g<0>", replacement),
        )
        for phrase, replacement in phrases.of_kind("renewal")
    ]
    return F.regexp_replace(
        _replace_if_contains(text, *notice_rules), r"\A\z", "renewal"
    )


def normalize_escalation(text: Column, phrases: SitePhrases) -> Column:
    """Replace the fixed suffix of escalation notices."""
    return replace_phrases(text, phrases.of_kind("escalation"))


def strip_mail_artifacts(text: Column, phrases: SitePhrases) -> Column:
    """Lowercase the text, then remove banners, header lines, IP and email addresses, tags and phone numbers."""
    text = replace_phrases(
        F.lower(text), [(banner, "") for banner, _ in phrases.of_kind("banner")]
    )
    text = _replace_if_matches(text, P.IP_ADDRESS_PREFILTER, P.IP_ADDRESS, "")
    text = _replace_if_matches(text, P.HEADER_PREFILTER, P.HEADER_LINE, "", mark=":")
    text = _replace_if_contains(text, ("@", P.EMAIL_ADDRESS, "$1"))
    text = _replace_if_contains(text, ("[", P.BRACKETS_WITHIN_LINE, "$1"))
    return apply_with_prefilter(text, P.PHONE_NUMBER, _strip_phone_numbers)


def _strip_phone_numbers(text: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(text, P.LONG_DISTANCE_NUMBER, ""), P.PHONE_NUMBER, ""
    )


def strip_punctuation(text: Column, keep: str = P.SENTENCE_PUNCTUATION) -> Column:
    """Replace each run of non-word characters, except those in ``keep``, with one space."""
    return F.regexp_replace(text, f"[^{P.WORD}{re.escape(keep)}]+", " ")


def split_words(text: Column) -> Column:
    """Split the text on whitespace into an array of words."""
    return F.regexp_extract_all(text, F.lit(P.NON_SPACE + "+"), 0)


def join_first_words(word_array: Column, limit: int) -> Column:
    """Join the first ``limit`` words of a :func:`split_words` array with single spaces."""
    return F.array_join(F.slice(word_array, 1, limit), " ")
