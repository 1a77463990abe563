"""Text normalization, word splitting and URL parsing expressions shared by the corpus operators."""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only ASCII whitespace delimits words. Other spaces, such as U+00A0, count as part of a word.
WHITESPACE = " \t\n\x0b\x0c\r"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Replace null with the empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def replace_whitespace(text: Column | str, replacement: str) -> Column:
    """Replace each whitespace character. Literal replacements operate on bytes and are faster than a single regex."""
    search_chars = (F.lit(char) for char in WHITESPACE if char != replacement)
    return reduce(
        lambda acc, char: F.replace(acc, char, F.lit(replacement)),
        search_chars,
        null_to_empty(text),
    )


def split_words(text: Column | str) -> Column:
    """Split text into words on whitespace. Null gives an empty array."""
    return F.array_remove(F.split(replace_whitespace(text, " "), " "), "")


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty for null or a URL without ``://``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)
