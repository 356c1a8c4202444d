"""Parse strings into typed values. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract, regexp_replace, when

from shelfmargin.schemas import MONEY

_WHOLE_NUMBER = r"\A(-?[0-9]+)(?:\.0)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_US_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_SHORT_US_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"


def non_empty(text: Column) -> Column:
    return when(text != "", text)


def money(text: Column) -> Column:
    return text.try_cast(MONEY)


def integer(text: Column) -> Column:
    return text.try_cast("bigint")


def whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer from ASCII digits, allowing a minus sign and the ``.0`` suffix that spreadsheets append."""
    return regexp_extract(text, _WHOLE_NUMBER, 1).try_cast(data_type)


def flag(text: Column, yes: str = "true", no: str = "false") -> Column:
    """Parse a boolean by comparing the lowercased text with ``yes`` and ``no``. Other values return null."""
    lowercased = lower(text)
    return when(lowercased == yes, True).when(lowercased == no, False)


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def calendar_date(text: Column, short_years: bool = False) -> Column:
    """Parse a valid yyyy-MM-dd or M/d/yyyy date. With ``short_years``, also accept M/d/yy as year 20yy."""
    iso = when(text.rlike(_ISO_DATE), text).when(
        text.rlike(_US_DATE), regexp_replace(text, _US_DATE, "$3-$1-$2")
    )
    if short_years:
        iso = iso.when(
            text.rlike(_SHORT_US_DATE),
            regexp_replace(text, _SHORT_US_DATE, "20$3-$1-$2"),
        )
    return iso.try_cast("date")
