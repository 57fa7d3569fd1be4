"""Helpers for splitting, trimming and tokenizing text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters U+0000 to U+001F, plus the space character.
TRIM_CHARS = "".join(map(chr, range(0x21)))

TERM_PATTERN = r"[\p{L}\p{N}]+"


def split_fields(text: Column, delimiter: str) -> Column:
    """Split on a single-character delimiter and drop trailing empty fields.

    ``'a|b||'`` yields two fields and ``'||'`` yields none, but an empty string yields one empty field.
    """
    trimmed = F.rtrim(text, F.lit(delimiter))
    return F.when((trimmed == "") & (text != ""), F.array()).otherwise(
        F.split(trimmed, re.escape(delimiter))
    )


def trim_padding(text: Column) -> Column:
    """Strip spaces and control characters from both ends; Spark's ``trim`` strips only spaces."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def search_terms(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric terms, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def normalize_genres(genres: Column) -> Column:
    """Split a pipe-delimited genre string into distinct lowercase genres."""
    return F.array_distinct(split_fields(F.lower(genres), "|"))


def preferred_genre(preference: Column) -> Column:
    """Return the genre list key for an account's preference: its first word, lowercased."""
    return F.lower(F.substring_index(preference, " ", 1))
