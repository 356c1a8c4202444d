"""Parse and format expiry lot strings such as ``7/9/2024:3, 8/2/24 : 1``."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    date_format,
    forall,
    isnotnull,
    regexp_extract,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from shelfmargin.functions.arrays import bind_once
from shelfmargin.functions.values import calendar_date, integer
from shelfmargin.schemas import LOTS


def parse_lots(text: Column, separators: str = ",;") -> Column:
    """Parse lots in input order. Return an empty array for blank text, or null if any entry is invalid."""
    entries = split(text, f"[{re.escape(separators)}]")
    parsed_lots = bind_once(
        transform(entries, _parse_lot), lambda lots: when(forall(lots, isnotnull), lots)
    )
    return when(trim(text) != "", parsed_lots).otherwise(array().cast(LOTS))


def format_lot_labels(lots: Column) -> Column:
    """Format each dated lot as ``MM/dd/yyyy:qty``, or as just the date if the quantity is null."""
    dated_lots = F.filter(lots, lambda lot: lot["date"].isNotNull())
    return transform(
        dated_lots,
        lambda lot: concat_ws(
            ":", date_format(lot["date"], "MM/dd/yyyy"), lot["qty"].cast("string")
        ),
    )


def _parse_lot(piece: Column) -> Column:
    date = calendar_date(trim(substring_index(piece, ":", 1)), short_years=True)
    qty = integer(regexp_extract(piece, r"\A[^:]*: *([0-9]+) *\z", 1))
    is_valid = date.isNotNull() & (qty.isNotNull() | ~piece.contains(":"))
    return when(is_valid, struct(date.alias("date"), qty.alias("qty")))
