"""Row-level unit counts for the purchase ledger. Null counts are treated as 0."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit


def total_units(*columns: str) -> Column:
    first, *rest = (coalesce(name, lit(0)) for name in columns)
    return sum(rest, first)


def units_enroute() -> Column:
    return total_units("bought") - total_units("received", "cancelled")


def units_in_stock() -> Column:
    return total_units("received") - total_units(
        "packed", "returned", "lost", "diff_channel"
    )
