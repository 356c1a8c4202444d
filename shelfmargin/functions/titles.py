"""Tokenize product titles into words and numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from shelfmargin.functions.arrays import coalesce_to_empty_array


def extract_title_words(title: Column) -> Column:
    """Return the distinct lowercase words, or an empty array for a null title."""
    return _extract_distinct_matches(lower(title), r"\p{L}+")


def extract_title_numbers(title: Column) -> Column:
    return _extract_distinct_matches(title, r"[0-9]+(?:\.[0-9]+)?")


def normalize_identifier(text: Column) -> Column:
    """Lowercase a brand or model identifier and strip non-alphanumeric characters."""
    return regexp_replace(lower(text), r"[^\p{L}\p{N}]+", "")


def _extract_distinct_matches(text: Column, pattern: str) -> Column:
    return coalesce_to_empty_array(
        array_distinct(regexp_extract_all(text, lit(pattern), 0))
    )
