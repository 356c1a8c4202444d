"""Extract the multipack quantity from a product title."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    least,
    length,
    lit,
    regexp_extract_all,
    rlike,
    split,
    struct,
    when,
)

from shelfmargin.functions.arrays import last_element
from shelfmargin.functions.values import integer

# Quantity patterns in priority order. {n} captures the number. {lead} captures the first number after
# the pattern's previous match that is followed by the keyword anywhere on the same line.
QUANTITY_PATTERNS = (
    "set.of.{n}",
    "{lead}set",
    "pack.of.{n}",
    "box.of.{n}",
    "bag.of.{n}",
    "{n}.pc",
    "{n}.piece",
    "{n}.drops",
    "{lead}count",
    "{lead}ct",
    "{lead}cnt",
    "{lead}pack",
    "{lead}pk",
    "{lead}pck",
    r",\s{n}",
    "{lead}box",
    "{lead}bx",
    "{n}.bag",
    "{n}.ea",
    "{n}.sheet",
    "{n}.pair",
    "{n}.capsule",
    r"\s\({n}\)",
)

_NUMBER = "([0-9]+)"
# Anchored and possessive, so a long title without the keyword is scanned once rather than once per number.
_LEADING_NUMBER = r"\G(?:(?s:.*?)\n)??[^0-9\n]*+([0-9]++).*?"
# Unicode-aware case-insensitive matching, with a dot matching everything except line feeds.
_FLAGS = "(?iud)"


def pack_size(title: Column) -> Column:
    """Extract the pack size from the title, or return null if there is none.

    Take each pattern's last match and select the one with the rightmost start, breaking ties by pattern
    priority. A {lead} match starts where its search began, so ``Soap 3 oz 12 pack`` returns 3.
    """
    matches = [
        _last_match(title, _build_regex(pattern), priority)
        for priority, pattern in enumerate(QUANTITY_PATTERNS)
    ]
    return when(title.rlike("[0-9]"), integer(least(*matches)["number"]))


def _build_regex(pattern: str) -> Column:
    """Expand a pattern into a regex. A leading {n} gets a lookbehind to skip redundant attempts mid-number."""
    lookbehind = "(?<![0-9])" if pattern.startswith("{n}") else ""
    return lit(_FLAGS + lookbehind + pattern.format(n=_NUMBER, lead=_LEADING_NUMBER))


def _last_match(title: Column, pattern: Column, priority: int) -> Column:
    matched_text = last_element(regexp_extract_all(title, pattern, 0))
    trailing_text = last_element(split(title, pattern))
    return when(
        rlike(title, pattern),
        struct(
            length(concat(matched_text, trailing_text)).alias("distance_from_end"),
            lit(priority).alias("priority"),
            last_element(regexp_extract_all(title, pattern, 1)).alias("number"),
        ),
    )
