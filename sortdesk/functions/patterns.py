"""Regex patterns and word lists for the text cleaning rules.

Patterns use Java regex syntax. Lookbehinds and possessive quantifiers do not change
what is matched; they keep matching linear-time on very long words.
"""

import re
from collections.abc import Sequence
from itertools import groupby
from string import ascii_lowercase, digits

# Explicit character classes, because Java's \s, \d and \w match only ASCII.
_ASCII_SPACES = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f "
_SPACES = _ASCII_SPACES + r"\x85\p{Z}"
ASCII_SPACE = f"[{_ASCII_SPACES}]"
SPACE = f"[{_SPACES}]"
NON_SPACE = f"[^{_SPACES}]"
DIGIT = r"\p{Nd}"
WORD = r"\p{L}\p{N}_"
# The same whitespace set as literal characters, for trimming.
SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

NON_ASCII = r"[^\x00-\x7f]+"

# A run of whitespace and numbers of three or more digits in ASCII text. Single characters do not match.
LONG_NUMBERS_AND_WHITESPACE = (
    2 * f"[{digits}{_ASCII_SPACES}]"
    + rf"(?:(?<=\D\D)|(?<=\d\d)\d++|(?<=\D\d)\d\d++)(?:{ASCII_SPACE}|\d\d\d++)*+"
)

# Runs of hyphens, and hyphens adjacent to whitespace.
SEPARATING_HYPHEN = f"--+|{SPACE}-|-{SPACE}"
SEPARATING_HYPHEN_WITHIN_LINE = rf"--+|(?!\n){SPACE}-|-{SPACE}"

# A hostname plus either all following words or only its path.
_HOST_CHAR = f"[[{ascii_lowercase}.-]{DIGIT}]"
_HOST = rf"(?:https?://|(?<!{_HOST_CHAR})){_HOST_CHAR}+\.[a-z.]{{2,6}}"
HOST_AND_WORDS = rf"{_HOST}[/{WORD} .-]*"
HOST_AND_PATH = rf"{_HOST}[/{WORD}.-]*"
WORD_WITH_AT_SIGN = rf"(?<!{NON_SPACE})[^@{_SPACES}]*+@{NON_SPACE}*+{SPACE}?"
LINK = (
    rf"(?:https?://)?[-a-zA-Z0-9.]{{2,256}}\.[a-z]{{2,4}}(?![{WORD}])"
    r"(?:/[-a-zA-Z0-9@:%_+.~#?&/=]*)?"
)
# The first "www." host in a word, with surrounding whitespace. Group 1 captures the preceding part of the word.
# It wraps the atomic group because Java would retain a capture inside that group after a failed match attempt.
WEB_HOSTS = {
    prefix: (
        rf"(?:(?<!{SPACE}){SPACE}++|(?<!{NON_SPACE})((?>{NON_SPACE}*?(?={prefix}\.))))"
        rf"{prefix}\.{NON_SPACE}*\.[A-Za-z]{{2,5}}{SPACE}*"
    )
    for prefix in ("www", "WWW")
}

# Canadian postal codes: unseparated, split into two halves, or with a space between all characters.
POSTAL_CODE = (
    rf"\p{{Alpha}}(?:\d\p{{Alpha}}(?:{SPACE}*+|-)\d\p{{Alpha}}\d"
    r"| \d \p{Alpha} \d \p{Alpha} \d)"
)

# Bracketed text. Group 1 captures text after an unclosed bracket, so it is scanned only once and preserved.
BRACKETS_UP_TO_LAST = r"\[[^)]*\]|(\[[^)]*+)"
BRACKETS_WITHIN_LINE = r"\[[^\n\]]*+\]|(\[[^\n]*+)"

# Headers and contact details added by mail systems and signatures.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)"
_EMAIL_HEADER_NAMES = "from|sent|to|cc|bcc|subject|importance"
_PHONE_SEPARATOR = r"[ ().-]*+"
# Java checks enumerated characters with a single lookup, but tests ranges sequentially.
_LOCAL_PART_CHAR = f"[{ascii_lowercase}{digits}_.+-]"
IP_ADDRESS = r"(?=\d)" + r"\.".join([_OCTET] * 4)
HEADER_LINE = rf"(?<![^\n])(?:{_EMAIL_HEADER_NAMES}):[^\n]*"
# Group 1 captures all words before the next word containing "@", preserving them without a match attempt on each.
EMAIL_ADDRESS = rf"\G([^@]* )|(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[a-z0-9-]++\.[a-z0-9.-]+"
PHONE_NUMBER = (
    rf"{3 * DIGIT}{_PHONE_SEPARATOR}{DIGIT}{{3}}{_PHONE_SEPARATOR}{DIGIT}{{4}}"
)
LONG_DISTANCE_NUMBER = rf"{DIGIT}{_PHONE_SEPARATOR}{PHONE_NUMBER}"

# Residue from other rules: standalone dashes, dots and plus signs, and pairs of isolated characters.
STRAY_PUNCTUATION = (
    r" (?=[-.+ ])(?:-(?<!- - -) (?:- )*+|\.++|\+(?<!\+ \+ \+) (?:\+ )*+| ) "
)
ISOLATED_CHARACTERS = r"(?d) . . "

# Prefilters: fragments of the patterns above that start with a rare character and are much cheaper to search for.
HYPHEN_PREFILTER = f"-(?:-|{SPACE}|(?<={SPACE}-))"
DOMAIN_PREFILTER = r"\.[a-z.]{2}"
_POSTAL_MIDDLE = rf" ?\p{{Alpha}}(?:{SPACE}*+|-)\d"
POSTAL_CODE_PREFILTER = rf"\d{_POSTAL_MIDDLE}"
IP_ADDRESS_PREFILTER = r"\.\d{1,3}\.\d"
HEADER_PREFILTER = f":(?<=(?:{_EMAIL_HEADER_NAMES}):)"

# Prefilters shared by several rules. The first covers delimiters, hosts, links and "@" in lowercase text;
# the second covers postal codes, hashes, brackets, hosts and "@".
DELIMITER_OR_LINK_PREFILTER = r"[-*/\n@.](?:(?<!\.)|[a-z.]{2})"
ADDRESS_OR_MARKUP_PREFILTER = (
    rf"[{digits}.#\[@](?:(?<=[#\[@])|[a-z.]{{2}}|{_POSTAL_MIDDLE})"
)

# Punctuation that can be preserved when other punctuation is stripped.
SENTENCE_PUNCTUATION = "!'?,.:()"
WORD_PUNCTUATION = "!'"

BULLETS = ("•", "●")

# Placeholders that mail clients substitute for images.
IMAGE_TAGS = (
    "[Spacer]",
    "[Twitter]",
    "[Linkedin]",
    "[Instagram]",
    "[Email Signature]",
    "[logo]",
    "[Logo]",
    "[Image removed by sender. Logo]",
    "[Email Logo Template]",
    "[image]",
    "[]",
)
# The placeholders that the standard rules remove from a body.
PLAIN_IMAGE_TAGS = ("[logo]", "[image]")

# Greetings that are removed anywhere in the text.
COMMON_GREETINGS = ("good morning", "good afternoon", "good evening", "good day")

# Phrases that mark the start of a sign-off or legal disclaimer.
SIGNOFF_MARKERS = (
    "thank",
    "regards",
    "sincerely",
    "cheers",
    "confidential",
    "the information contained in this",
    "this email and any files transmitted",
    "this email originated",
    "this message is",
)

# Local place names and street address abbreviations.
ADDRESS_WORDS = (
    "alberta",
    "edmonton",
    "calgary",
    " ab ",
    " sw ",
    " nw ",
    " ne ",
    " se ",
    " ca ",
    " ave ",
)

# Signature fragments that remain after digits are stripped.
SIGNATURE_ARTIFACTS = ("|", "tel:", "cell:", "( )", "()", "```", "\t", ": :")

# Whole lines and first words that identify a greeting.
GREETING_LINES = (
    "good morning",
    "good morning,",
    "good afternoon",
    "good afternoon,",
    "good evening,",
    "good day",
    "good day,",
    "have a great day",
    "have a great day,",
    "hello,",
    "hi,",
)
GREETING_WORDS = ("hi", "hello", "morning", "hey")

# Whole lines and first words that identify an email header, closing or signature. Single
# letters label phone numbers and addresses; "a" and "i" are excluded because they are words.
CLOSING_LINES = (
    "let me know",
    "this message is intended",
    "if you have any questions or concerns please let me know.",
)
HEADER_WORDS = (
    "to",
    "from",
    "cc",
    "http",
    "ph",
    "sent",
    "ok",
    "ext",
    *"bcdefghjklmnopqrstuvwxyz",
)

# Common English characters in ascending order of frequency. The order affects only prefilter performance.
_CHARS_BY_FREQUENCY = "kv,by.wgpfmucdlhrsnioate "
_PREFILTER_LENGTH = 12


def build_literal_prefilter(literals: Sequence[str]) -> str:
    """Build a regex that matches every text containing any of the literals, with few false positives.

    Each literal is represented by a substring that starts with a rare character. One character class per substring
    position rejects most candidates quickly, and a lookbehind verifies the few that remain.
    """
    length = min(_PREFILTER_LENGTH, *map(len, literals))

    def find_rarest_substring(literal: str) -> str:
        substrings = (
            literal[start : start + length]
            for start in range(len(literal) - length + 1)
        )
        return min(
            substrings,
            key=lambda substring: list(map(_CHARS_BY_FREQUENCY.find, substring)),
        )

    substrings = sorted(set(map(find_rarest_substring, literals)))
    return (
        "".join(map(_build_char_class, zip(*substrings)))
        + f"(?<={_build_trie_pattern(substrings)})"
    )


def _build_char_class(characters: Sequence[str]) -> str:
    """Build a character class that matches at least the given characters.

    Characters beyond Latin-1 are collapsed into one range because Java would test them sequentially.
    """
    members = {
        re.escape(character) if character <= "\xff" else r"\x{100}-\x{10ffff}"
        for character in characters
    }
    return f"[{''.join(sorted(members))}]"


def _build_trie_pattern(strings: Sequence[str]) -> str:
    """Build a regex matching any of the sorted, distinct, equal-length strings, comparing common prefixes once."""
    if len(strings) == 1:
        return re.escape(strings[0])
    by_first_char = groupby(strings, lambda s: s[0])
    branches = (
        re.escape(char) + _build_trie_pattern([s[1:] for s in group])
        for char, group in by_first_char
    )
    return f"(?:{'|'.join(branches)})"
